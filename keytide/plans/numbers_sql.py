"""DuckDB SQL equivalents of the number queries."""

from keytide.plans.shared_sql import KEY_WINDOW, NUMBERS

_KEYED = f"(SELECT DISTINCT * FROM {NUMBERS} WHERE record_key IS NOT NULL)"
_KEYED_INTEGERS = f"(SELECT * FROM {_KEYED} WHERE number IS NOT NULL)"


def _wrap_int32_sql(expr: str) -> str:
    return f"CAST((({expr} + 2147483648) & 4294967295) - 2147483648 AS INTEGER)"


def _multiply_sql(factor: int) -> str:
    product = _wrap_int32_sql(f"CAST(number AS BIGINT) * {factor}")
    return f"""
        SELECT log_offset, record_key, CAST({product} AS VARCHAR) AS record_value
        FROM {NUMBERS} WHERE number IS NOT NULL"""


NUMBER_FILTER_JOB = (
    f"SELECT log_offset, record_key, record_value FROM {NUMBERS} WHERE number <> 123"
)

NUMBER_DOUBLE_JOB = _multiply_sql(2)

NUMBER_TRIPLE_JOB = _multiply_sql(3)

NUMBER_SUM_JOB = f"""
    SELECT log_offset, record_key, {_wrap_int32_sql("exact_sum")} AS running_sum, exact_sum
    FROM (SELECT *, CAST(sum(number) {KEY_WINDOW} AS BIGINT) AS exact_sum FROM {_KEYED_INTEGERS})"""

COUNT_BY_VALUE = """
    SELECT record_value, count(DISTINCT log_offset) AS record_count
    FROM number_records WHERE record_value IS NOT NULL GROUP BY record_value"""

NUMBER_NAMED_REDUCERS = f"""
    SELECT record_key, count(*) AS value_count, CAST(sum(number) AS BIGINT) AS value_sum,
           min(number) AS min_value, max(number) AS max_value,
           arg_min(number, log_offset) AS first_number, arg_max(number, log_offset) AS last_number
    FROM {_KEYED_INTEGERS} GROUP BY record_key"""

NUMBER_ORDERED_REDUCE = f"""
    SELECT record_key, count(*) AS value_count,
           list_reduce(list(CAST(number AS BIGINT) ORDER BY log_offset),
                       lambda s, x: ((31 * s + x) % 1000003 + 1000003) % 1000003) AS checksum
    FROM {_KEYED_INTEGERS} GROUP BY record_key"""

QUARANTINE_REPAIR_REPLAY = rf"""
    SELECT record_key, CAST(coalesce(sum(number), 0) AS BIGINT) AS sum_before,
           count(repaired) - count(number) AS repaired_count, count(*) - count(repaired) AS still_bad_count,
           CAST(coalesce(sum(repaired), 0) AS BIGINT) AS sum_after
    FROM (SELECT *, TRY_CAST(regexp_extract(record_value, '^[ \t\r\n]*([+-]?[0-9]+)[ \t\r\n]*$', 1) AS INTEGER)
                    AS repaired
          FROM {_KEYED})
    GROUP BY record_key"""
