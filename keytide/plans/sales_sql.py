"""DuckDB SQL equivalents of the exact (non-approximate) sales queries."""

from keytide.plans.shared_sql import KEY_WINDOW, UTC_TS, money_sum, sales

_SALES = sales("country_sales")
_WELL_FORMED = f"(SELECT *, status = 'tombstone' AS is_tombstone FROM {_SALES} WHERE status <> 'malformed')"
SUMMABLE_SALES = (
    f"(SELECT * FROM {_SALES} WHERE record_key IS NOT NULL AND amount IS NOT NULL)"
)

SALES_ROUTING_JOB = f"""
    SELECT log_offset,
           'output-' || if(record_key IN ('brazil', 'argentina', 'mexico'), record_key, 'unknown') AS route,
           record_key, is_tombstone, country, amount
    FROM {_WELL_FORMED}"""

SALES_TOTAL_JOB = f"""
    SELECT log_offset, record_key, country, {money_sum("amount", KEY_WINDOW)} AS total_amount FROM {SUMMABLE_SALES}"""

SALES_COUNT_JOB = f"""
    SELECT log_offset, record_key, row_number() {KEY_WINDOW} AS running_count
    FROM {_WELL_FORMED} WHERE record_key IS NOT NULL"""

SALES_TABLE_REPUBLISH_JOB = f"""
    SELECT log_offset, record_key, is_tombstone, country, amount FROM {_WELL_FORMED} WHERE record_key IS NOT NULL"""

STREAM_LATEST_SALES_TABLE = f"""
    SELECT record_key, country, amount FROM ({SALES_TABLE_REPUBLISH_JOB})
    QUALIFY lead(log_offset) {KEY_WINDOW} IS NULL AND NOT is_tombstone"""

STREAM_HOURLY_SALES_WITH_GRACE = f"""
    WITH clocked AS (
        SELECT record_key, amount, date_trunc('hour', {UTC_TS}) AS window_start,
               max({UTC_TS}) OVER (ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time
        FROM {SUMMABLE_SALES}),
    marked AS (SELECT *, coalesce(stream_time >= window_start + INTERVAL 70 MINUTE, false) AS is_late FROM clocked)
    SELECT record_key, window_start, count(*) FILTER (NOT is_late) AS sale_count,
           {money_sum("if(is_late, 0, amount)")} AS total_amount, count(*) FILTER (is_late) AS late_count
    FROM marked GROUP BY record_key, window_start"""

SALES_DECODE = f"""
    SELECT log_offset, record_key, if(status = 'valid', 'sale', status) AS status,
           country, amount, country_defaulted, amount_defaulted
    FROM {_SALES}"""

SALES_REKEY_BY_COUNTRY = f"""
    SELECT log_offset, record_key AS old_key, country AS new_key, amount,
           record_key IS DISTINCT FROM country AS key_changed
    FROM {_SALES} WHERE status = 'valid'"""

SALES_BRANCH_FIRST_MATCH = f"""
    SELECT log_offset,
           CASE WHEN amount >= 500 THEN 'large' WHEN record_key = 'brazil' THEN 'home' WHEN amount < 0 THEN 'refund'
           END AS route,
           record_key, amount
    FROM {_WELL_FORMED} WHERE route IS NOT NULL"""

SALES_TOTALS_FINAL = f"""
    SELECT record_key, count(*) AS sale_count, {money_sum("amount")} AS total_amount,
           arg_max_null(country, log_offset) AS last_country
    FROM {SUMMABLE_SALES} GROUP BY record_key"""

SALES_REPLAY_FROM_TIME = f"""
    SELECT record_key, min(log_offset) AS first_offset, count(*) AS sale_count, {money_sum("amount")} AS total_amount
    FROM {SUMMABLE_SALES}
    WHERE log_offset >= (SELECT min(log_offset) FROM country_sales WHERE {UTC_TS} >= TIMESTAMP '2025-03-17')
    GROUP BY record_key"""
