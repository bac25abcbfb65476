"""DuckDB SQL equivalents of the topic queries that have exact results."""

from keytide.plans.persons_sql import COUNTRY_TOTALS_JOB
from keytide.plans.shared_sql import (
    IS_TOMBSTONE,
    KEY_WINDOW,
    NUMBERS,
    READINGS,
    UTC_DATE,
    UTC_TS,
    clicks,
    sales,
)
from keytide.plans.words_sql import WORD_COUNT_JOB

_FORMATTED_RECORD = "'key=' || coalesce(record_key, 'null') || ', value=' || coalesce(record_value, 'null')"

TOPIC_COPY_JOB = f"SELECT log_offset, {UTC_TS} AS record_ts, record_key, record_value FROM merchant_events"

RECORD_PEEK_JOB = f"SELECT log_offset, record_key, record_value, {_FORMATTED_RECORD} AS trace_line FROM number_records"

RECORD_FOREACH_JOB = (
    f"SELECT log_offset, {_FORMATTED_RECORD} AS printed_text FROM list_records"
)

STREAM_RESEND_DEDUP = f"""
    SELECT min(log_offset) AS log_offset, {UTC_TS} AS record_ts, record_key, record_value
    FROM order_feed GROUP BY ALL"""

PERSON_LOG_COMPACTION = f"""
    SELECT record_key, log_offset, {UTC_TS} AS record_ts, record_value
    FROM person_sales WHERE record_key IS NOT NULL
    QUALIFY lead(log_offset) {KEY_WINDOW} IS NULL AND NOT {IS_TOMBSTONE}"""

TYPED_TOPIC_COMPACTION = f"""
    SELECT 'word-counts' AS topic_name, word AS record_key, max(log_offset) AS source_offset,
           max(running_count) AS long_value, CAST(NULL AS DOUBLE) AS double_value
    FROM ({WORD_COUNT_JOB}) GROUP BY word
    UNION ALL
    SELECT 'country-totals', country, max(log_offset), NULL, last(total_amount ORDER BY log_offset, step DESC)
    FROM ({COUNTRY_TOTALS_JOB}) GROUP BY country"""

PRODUCER_LINES_LOAD = """
    SELECT line_id, topic_name, row_number() OVER (PARTITION BY topic_name ORDER BY line_id) - 1 AS new_offset,
           split_part(line_text, ':', 1) AS record_key, substr(line_text, strpos(line_text, ':') + 1) AS record_value
    FROM producer_lines WHERE contains(line_text, ':')"""

_WITH_STATUS = {
    "merchant_events": clicks("merchant_events"),
    "order_feed": clicks("order_feed"),
    "country_sales": sales("country_sales"),
    "person_sales": sales("person_sales"),
    "temperature_readings": READINGS,
    "number_records": f"""(
        SELECT *, CASE WHEN record_value IS NULL THEN 'tombstone' WHEN number IS NULL THEN 'malformed' ELSE 'valid'
                  END AS status
        FROM {NUMBERS})""",
}

TOPIC_QUALITY_REPORT = " UNION ALL ".join(f"""
    SELECT '{name}' AS topic_name, count(*) AS row_count, count(DISTINCT log_offset) AS record_count,
           count(DISTINCT log_offset) FILTER (record_key IS NULL) AS null_keys,
           count(DISTINCT log_offset) FILTER (status = 'valid') AS valid_values,
           count(DISTINCT log_offset) FILTER (status = 'tombstone') AS tombstones,
           count(DISTINCT log_offset) FILTER (status = 'malformed') AS bad_values
    FROM {subquery}""" for name, subquery in _WITH_STATUS.items())

TOPIC_KEY_SKEW_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS topic_name, CAST(coalesce(sum(size), 0) AS BIGINT) AS keyed_rows, count(*) AS key_count,
           first(record_key ORDER BY size DESC, record_key) AS busiest_key, coalesce(max(size), 0) AS busiest_rows,
           keyed_rows // greatest(busiest_rows, 1) AS useful_shards
    FROM (SELECT record_key, count(*) AS size FROM {name} WHERE record_key IS NOT NULL GROUP BY record_key)"""
    for name in _WITH_STATUS
)

COMPACTION_BACKLOG_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS topic_name, count(*) AS keyed_records,
           count(*) FILTER (is_last AND NOT is_tombstone) AS live_keys,
           count(*) FILTER (is_last AND is_tombstone) AS deleted_keys,
           keyed_records - live_keys AS obsolete_records,
           obsolete_records / greatest(keyed_records, 1) AS dirty_ratio, dirty_ratio > 0.005 AS compaction_due
    FROM (SELECT lead(log_offset) {KEY_WINDOW} IS NULL AS is_last, {IS_TOMBSTONE} AS is_tombstone
          FROM {name} WHERE record_key IS NOT NULL)"""
    for name in ("country_sales", "person_sales")
)

TOPIC_LATENESS_PROFILE = f"""
    SELECT event_date, count(*) AS record_count, count(*) FILTER (lateness > 0) AS late_count,
           count(*) FILTER (lateness > 60000000) AS over_minute, count(*) FILTER (lateness > 3600000000) AS over_hour,
           max(lateness) AS max_lateness_us
    FROM (SELECT {UTC_DATE} AS event_date,
                 max(epoch_us(record_ts)) OVER (ORDER BY log_offset) - epoch_us(record_ts) AS lateness
          FROM merchant_events)
    GROUP BY event_date"""

_DECLARED_FIELDS = {
    "merchant_events": ["place"],
    "order_feed": ["place"],
    "country_sales": ["country", "amount"],
    "person_sales": ["country", "amount"],
    "temperature_readings": ["station", "temperature", "timestamp"],
}

TOPIC_FIELD_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS topic_name, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type,
           count(*) AS record_count, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
           list_contains({declared_fields}, member.key) AS is_declared
    FROM (SELECT DISTINCT log_offset, doc FROM {_WITH_STATUS[name]} WHERE json_type(doc) = 'OBJECT'),
         json_each(doc) AS member
    GROUP BY ALL""" for name, declared_fields in _DECLARED_FIELDS.items())
