"""DuckDB reference SQL for the list queries."""

from keytide.plans.shared_sql import KEY_WINDOW

LIST_SPLIT_JOB = """
    SELECT log_offset, record_key, CAST(generate_subscripts(elements, 1) - 1 AS INTEGER) AS element_pos,
           unnest(elements) AS element
    FROM (SELECT *, string_split(record_value, ',') AS elements FROM list_records)"""

_ELEMENTS = f"(SELECT DISTINCT * FROM ({LIST_SPLIT_JOB}))"

KEY_COUNT_JOB = f"""
    SELECT log_offset, record_key, row_number() {KEY_WINDOW} AS running_count
    FROM (SELECT DISTINCT * FROM list_records WHERE record_key IS NOT NULL AND record_value IS NOT NULL)"""

LIST_FLAT_MAP_PAIRS = f"SELECT log_offset, element_pos, element AS new_key, record_key AS new_value FROM {_ELEMENTS}"

USER_FUNCTION_CHAIN = f"""
    SELECT lower(trim(element, ' ')) AS tag, count(*) AS occurrences, count(DISTINCT record_key) AS owner_count
    FROM {_ELEMENTS} WHERE tag <> '' GROUP BY tag"""
