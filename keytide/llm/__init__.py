"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with the columns ``doc_id`` (bigint) and ``text``. All operators handle
edge cases as follows, and each documents any additional behaviour of its own:

- Null text is treated as an empty string. Text is never truncated. Empty input produces empty output.
- Per-document operators process every row, including duplicate rows and rows with a null id.
- Cross-document operators first deduplicate their input with ``corpus.deduplicate_by_doc_id``.
- Extra columns are never interpreted, regardless of their names and values. Filters pass them through unchanged.
"""
