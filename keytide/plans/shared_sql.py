"""DuckDB table expressions that decode the raw topics, shared by each query module's SQL counterpart."""

IS_TOMBSTONE = r"(record_value IS NULL OR regexp_full_match(record_value, '([ \t\r\n]*null[ \t\r\n]*)?'))"

# DuckDB also accepts NaN, infinities and trailing commas, so reject these when they appear outside string literals.
_IS_STANDARD_JSON = r"""json_valid(record_value) AND NOT regexp_matches(
    regexp_replace(record_value, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}]')"""
_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "DOUBLE": "'DOUBLE', 'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
}


def _extract_field_sql(name: str, sql_type: str) -> str:
    return f"TRY_CAST(json_extract_string(doc, '$.{name}') AS {sql_type})"


def _type_check_sql(name: str, sql_type: str) -> str:
    actual_type = f"coalesce(json_type(doc, '$.{name}'), 'NULL')"
    return f"({actual_type} = 'NULL' OR {actual_type} IN ({_JSON_TYPES[sql_type]}) AND {_extract_field_sql(name, sql_type)} IS NOT NULL)"


def _field_with_default_sql(name: str, sql_type: str, default: str) -> str:
    is_missing = f"(json_type(doc, '$.{name}') IS NULL)"
    return f"""
        CASE WHEN status = 'valid' THEN if({is_missing}, {default}, {_extract_field_sql(name, sql_type)}) END AS {name},
        CASE WHEN status = 'valid' THEN {is_missing} END AS {name}_defaulted"""


def _with_status_sql(topic: str, *conditions: str) -> str:
    return f"""(
        SELECT *, CASE WHEN {IS_TOMBSTONE} THEN 'tombstone'
                       WHEN json_type(doc) = 'OBJECT' AND {" AND ".join(conditions)} THEN 'valid'
                       ELSE 'malformed' END AS status
        FROM (SELECT *, CASE WHEN {_IS_STANDARD_JSON} THEN record_value END AS doc FROM {topic}))"""


def sales(topic: str) -> str:
    """Return SQL that decodes every row of a sales topic into ``status``, its fields and their ``_defaulted`` flags."""
    return f"""(
        SELECT *, {_field_with_default_sql("country", "VARCHAR", "''")}, {_field_with_default_sql("amount", "DOUBLE", "0")}
        FROM {_with_status_sql(topic, _type_check_sql("country", "VARCHAR"), _type_check_sql("amount", "DOUBLE"))})"""


def clicks(topic: str) -> str:
    """Return SQL that decodes every row of a clicks topic into ``status`` and ``place``."""
    return f"""(
        SELECT *, {_field_with_default_sql("place", "VARCHAR", "''")}
        FROM {_with_status_sql(topic, _type_check_sql("place", "VARCHAR"))})"""


def money_sum(amount: str, over: str = "", sign: str = "1") -> str:
    """Return SQL for an exact sum rounded to two decimals, as an aggregate or, with ``over``, a window function.

    ``sign`` is -1 for a row that retracts an earlier one.
    """
    exact_sum = f"sum(CAST(CAST(if(abs({amount}) < 1e18, {amount}, 0) AS VARCHAR) AS DECIMAL(38, 10))) {over}"
    overflow_sum, overflow_count = (
        f"sum(if(abs({amount}) >= 1e18, {expr}, 0)) {over}" for expr in (amount, sign)
    )
    overflow_total = f"if({overflow_count} = 0, 0, {overflow_sum})"
    return f"(CAST(round({exact_sum}, 2) AS DOUBLE) + {overflow_total})"


_READING_RULES = (
    "json_type(doc, '$.station') = 'VARCHAR'",
    _type_check_sql("temperature", "DOUBLE"),
    _type_check_sql("timestamp", "BIGINT"),
)
READINGS = f"""(
    SELECT *, {_extract_field_sql("station", "VARCHAR")} AS station, {_extract_field_sql("temperature", "DOUBLE")} AS temperature,
           {_extract_field_sql("timestamp", "BIGINT")} AS measured_ms
    FROM {_with_status_sql("temperature_readings", *_READING_RULES)})"""

NUMBERS = """(
    SELECT *, if(regexp_full_match(record_value, '[+-]?[0-9]+'), TRY_CAST(record_value AS INTEGER), NULL) AS number
    FROM number_records)"""

# record_ts as a UTC wall-clock time, regardless of the connection's time zone.
UTC_TS = "make_timestamp(epoch_us(record_ts))"
UTC_DATE = f"CAST({UTC_TS} AS DATE)"
KEY_WINDOW = "OVER (PARTITION BY record_key ORDER BY log_offset)"
