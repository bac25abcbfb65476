"""DuckDB equivalents of the parts of the corpus queries that can be expressed in SQL."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TEXTS = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"
_LINES = f"""(
    SELECT doc_id, generate_subscripts(lines, 1) AS place, unnest(lines) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM {_TEXTS}))"""

DEDUPLICATED_LINES = rf"""
    WITH keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
        FROM {_LINES}),
    boilerplate AS (
        SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
        GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper <> doc_id) AS n_dropped,
           sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (coalesce(keeper, doc_id) = doc_id), ''))
               AS kept_sha256
    FROM keyed LEFT JOIN boilerplate USING (line_key)
    GROUP BY doc_id"""

RULE_STATISTICS = f"""
    WITH worded AS (SELECT *, regexp_extract_all(text, '{_WORD_PATTERN}') AS words FROM {_TEXTS}),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER reading || ' ' || lead(word, 2) OVER reading AS three
        FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded)
        WINDOW reading AS (PARTITION BY doc_id ORDER BY place)),
    repeats AS (
        SELECT doc_id, count(DISTINCT covered) AS repeat_words
        FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM windows WHERE three IS NOT NULL
              QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1)
        GROUP BY doc_id),
    duplicates AS (
        SELECT doc_id, count(*) - count(DISTINCT line) AS dup_lines FROM {_LINES} WHERE regexp_matches(line, '{_WORD_PATTERN}')
        GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, length(text) - length(regexp_replace(text, '{_WORD_PATTERN}', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, coalesce(dup_lines, 0) AS n_dup_lines,
           coalesce(repeat_words, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM worded LEFT JOIN repeats USING (doc_id) LEFT JOIN duplicates USING (doc_id)"""
