"""DuckDB SQL equivalents of the person table queries."""

from keytide.plans.shared_sql import KEY_WINDOW, UTC_DATE, UTC_TS, money_sum, sales

_CHANGES = f"""(
    SELECT log_offset, record_ts, record_key, status = 'valid' AS is_present, country, amount,
           lag(status = 'valid', 1, false) {KEY_WINDOW} AS was_present,
           lag(country) {KEY_WINDOW} AS old_country, lag(amount) {KEY_WINDOW} AS old_amount,
           lead(log_offset) {KEY_WINDOW} AS next_offset
    FROM {sales("person_sales")} WHERE record_key IS NOT NULL AND status <> 'malformed')"""

_RETRACTION_LOG = f"""(
    SELECT log_offset, record_ts, 'subtract' AS step, record_key, old_country AS country, 0 - old_amount AS delta
    FROM {_CHANGES} WHERE old_country IS NOT NULL AND old_amount IS NOT NULL
    UNION ALL
    SELECT log_offset, record_ts, 'add', record_key, country, amount
    FROM {_CHANGES} WHERE country IS NOT NULL AND amount IS NOT NULL)"""

_SIGN = "if(step = 'add', 1, -1)"
_COUNTRY_WINDOW = "OVER (PARTITION BY country ORDER BY log_offset, step DESC)"

_CHANGE_TYPE = """CASE WHEN was_present AND is_present THEN 'update' WHEN is_present THEN 'insert'
                       WHEN was_present THEN 'delete' ELSE 'noop' END"""

COUNTRY_TOTALS_JOB = f"""
    SELECT log_offset, step, country, {money_sum("delta", _COUNTRY_WINDOW, _SIGN)} AS total_amount FROM {_RETRACTION_LOG}"""

STREAM_PERSON_TABLE_ANY_ORDER = f"""
    SELECT record_key AS person_key, log_offset, NOT is_present AS is_deleted, country, amount
    FROM {_CHANGES} WHERE next_offset IS NULL"""

PERSON_TABLE_LATEST = f"""
    SELECT person_key, country, amount, log_offset FROM ({STREAM_PERSON_TABLE_ANY_ORDER}) WHERE NOT is_deleted"""

PERSON_TABLE_CHANGES = f"""
    SELECT log_offset, record_key AS person_key, {_CHANGE_TYPE} AS change_type,
           old_country, old_amount, country AS new_country, amount AS new_amount
    FROM {_CHANGES}"""

PERSON_TABLE_HISTORY = f"""
    SELECT record_key AS person_key, log_offset AS from_offset, lead(log_offset) {KEY_WINDOW} AS to_offset,
           country, amount
    FROM {_CHANGES}
    WHERE is_present <> was_present OR country IS DISTINCT FROM old_country OR amount IS DISTINCT FROM old_amount
    QUALIFY is_present"""

PERSON_TABLE_AS_OF = f"""
    SELECT as_of, record_key AS person_key, country, amount, log_offset
    FROM {_CHANGES}
    JOIN (VALUES (TIMESTAMP '2025-03-10'), (TIMESTAMP '2025-03-17'), (TIMESTAMP '2025-03-24')) moments(as_of)
      ON {UTC_TS} < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, record_key ORDER BY log_offset DESC) = 1 AND is_present"""

PERSON_SNAPSHOT_MERGE = f"""
    {PERSON_TABLE_LATEST}
    UNION ALL
    SELECT person_key, country, amount, NULL FROM person_snapshot
    WHERE person_key NOT IN (SELECT record_key FROM {_CHANGES})"""

PERSON_SNAPSHOT_DIFF = f"""
    SELECT person_key, {_CHANGE_TYPE} AS change_type, old_country, old_amount, new_country, new_amount
    FROM (SELECT coalesce(s.person_key, m.person_key) AS person_key,
                 s.person_key IS NOT NULL AS was_present, m.person_key IS NOT NULL AS is_present,
                 s.country AS old_country, s.amount AS old_amount, m.country AS new_country, m.amount AS new_amount
          FROM person_snapshot s FULL JOIN ({PERSON_SNAPSHOT_MERGE}) m ON s.person_key = m.person_key)
    WHERE was_present <> is_present OR old_country IS DISTINCT FROM new_country
       OR old_amount IS DISTINCT FROM new_amount"""

PERSON_REGROUP_DELTAS = f"SELECT log_offset, step, record_key AS person_key, country, delta FROM {_RETRACTION_LOG}"


def _country_totals_sql(final_rows: str, all_rows: str) -> str:
    return f"""
        SELECT country, count(counted) AS person_count, {money_sum("counted")} AS total_amount
        FROM (SELECT country, amount, amount AS counted FROM ({final_rows})
              UNION ALL SELECT country, amount, NULL FROM ({all_rows}))
        WHERE country IS NOT NULL AND amount IS NOT NULL
        GROUP BY country"""


_WRITTEN_ROWS = f"SELECT country, amount FROM {_CHANGES}"

COUNTRY_TOTALS_FINAL = _country_totals_sql(PERSON_TABLE_LATEST, _WRITTEN_ROWS)

STREAM_COUNTRY_TOTALS_FROM_SNAPSHOT = _country_totals_sql(
    PERSON_SNAPSHOT_MERGE,
    f"{_WRITTEN_ROWS} UNION ALL SELECT country, amount FROM person_snapshot",
)

COUNTRY_MAX_CHANGELOG = f"""
    SELECT touch.log_offset, touch.country, max(living.amount) AS max_amount
    FROM (SELECT DISTINCT log_offset, country FROM {_RETRACTION_LOG}) touch
    LEFT JOIN {_CHANGES} living
      ON living.country = touch.country AND living.log_offset <= touch.log_offset
     AND touch.log_offset <= coalesce(living.next_offset - 1, 9223372036854775807)
    GROUP BY ALL"""

COUNTRY_MAX_JOB = COUNTRY_MAX_CHANGELOG

COUNTRY_CUSTOM_AGGREGATE_JOB = f"""
    SELECT log_offset, step, country, person_count, max(person_count) {_COUNTRY_WINDOW} AS peak_count,
           total / nullif(person_count, 0) AS mean_amount
    FROM (SELECT *, CAST(sum({_SIGN}) {_COUNTRY_WINDOW} AS BIGINT) AS person_count,
                 {money_sum("delta", _COUNTRY_WINDOW, _SIGN)} AS total
          FROM {_RETRACTION_LOG})"""

COUNTRY_DAILY_BALANCES = f"""
    SELECT DISTINCT country, booking_date, count(*) OVER one_day AS booking_count,
           {money_sum("delta", "OVER one_day")} AS net_change,
           {money_sum("delta", "OVER so_far", _SIGN)} AS closing_total
    FROM (SELECT *, {UTC_DATE} AS booking_date FROM {_RETRACTION_LOG})
    WINDOW one_day AS (PARTITION BY country, booking_date), so_far AS (PARTITION BY country ORDER BY booking_date)"""

COUNTRY_MOVE_FLOWS = f"""
    SELECT old_country AS from_country, country AS to_country, count(*) AS move_count,
           count(DISTINCT record_key) AS person_count,
           {money_sum("old_amount")} AS amount_out, {money_sum("amount")} AS amount_in
    FROM {_CHANGES} WHERE old_country <> country GROUP BY old_country, country"""
