"""Window, session and deduplication state for a click topic, bounded by a retention period.

The *watermark* is the maximum event time so far minus the retention period. Unlike Spark's watermark, it
advances per record, so results do not depend on batch boundaries. Clicks older than the watermark go to a
side output, so a state entry is final once the watermark passes it. Tables are partitioned by each entry's
end hour, so a batch reads only the partitions that it updates or expires, and drops expired partitions whole.
"""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from keytide.formats.base import PassthroughFormat
from keytide.formats.payloads import CLICK
from keytide.functions.clock import (
    DAY,
    HOUR,
    to_micros,
    shift_timestamp,
    tumbling_window_start,
)
from keytide.jobs.merchants import SESSION_GAP
from keytide.operators.aggregates import drop_null_keys_and_values
from keytide.operators.running import Measure, with_running_aggregates
from keytide.records import union_with_label, to_records
from keytide.sources.stored_table import ALL_PARTITIONS, TableSpec, period_index_sql
from keytide.streaming.batch import Batch
from keytide.streaming.config import JobConfig
from keytide.streaming.runner import start_per_record
from keytide.streaming.stateful import merge_with_stored_sessions

TOO_LATE = "too-late"
EXPIRED = "expired"
ENTRY_SCHEMA = "kind string, merchant_id string, start_ts timestamp, end_ts timestamp, click_count bigint"

WINDOWS = TableSpec(
    "open-windows",
    keys="merchant_id string, end_ts timestamp",
    values="click_count bigint",
    period=period_index_sql("end_ts", HOUR),
)
SEEN_CLICKS = replace(WINDOWS, name="seen-clicks", keys=f"{WINDOWS.keys}, sent string")
SESSIONS = TableSpec(
    "open-sessions",
    keys="merchant_id string, session_end timestamp",
    values="session_start timestamp, click_count bigint",
    period=period_index_sql("session_end", HOUR),
)


def track_recent_activity(
    spark: SparkSession,
    config: JobConfig,
    retention: timedelta = DAY,
    gap: timedelta = SESSION_GAP,
) -> StreamingQuery:
    """Count deduplicated clicks per hour and per session, evicting state older than ``retention``.

    Closed windows and sessions go to the ``expired`` side output, and late clicks go to ``too-late``.
    """

    def process_batch(records: DataFrame, batch: Batch) -> None:
        clicks = drop_null_keys_and_values(records)
        event_time_us = unix_micros("record_ts")
        prev_stream_time_us = lit(batch.notes.get("stream_time_us")).cast("bigint")
        if (
            stream_time_us := clicks.agg(
                greatest(F.max(event_time_us), prev_stream_time_us)
            ).first()[0]
        ) is None:
            return
        batch.notes["stream_time_us"], watermark_us = (
            stream_time_us,
            stream_time_us - to_micros(retention),
        )
        with_stream_time = batch.keep(
            with_running_aggregates(
                clicks, [], {"stream_time_us": Measure(F.max, event_time_us)}
            )
        )
        is_late = event_time_us < greatest(
            "stream_time_us", prev_stream_time_us
        ) - to_micros(retention)
        batch.set_aside(TOO_LATE, to_records(with_stream_time.filter(is_late)))

        on_time = with_stream_time.filter(~is_late).select(
            "record_key", "record_ts", "record_value", lit(1).cast("bigint")
        )
        on_time = on_time.toDF(*SEEN_CLICKS.key_names(), "click_count")
        new_clicks = batch.keep(
            on_time.distinct().join(
                batch.stored(SEEN_CLICKS, touched_by=on_time),
                SEEN_CLICKS.key_names(),
                "left_anti",
            )
        )
        _upsert_and_evict(
            batch, SEEN_CLICKS, new_clicks, new_clicks.limit(0), watermark_us
        )

        windowed_clicks = new_clicks.withColumn(
            "end_ts", shift_timestamp(tumbling_window_start(col("end_ts"), HOUR), HOUR)
        ).drop("sent")
        stored_counts = batch.stored(WINDOWS, touched_by=windowed_clicks)
        closed_windows = _upsert_and_evict(
            batch,
            WINDOWS,
            batch.keep(_sum_click_counts(windowed_clicks.unionByName(stored_counts))),
            stored_counts,
            watermark_us,
        )

        click_sessions = new_clicks.selectExpr(
            "merchant_id",
            "end_ts AS session_start",
            "end_ts AS session_end",
            "click_count",
        )
        merged_sessions, reopened_sessions = merge_with_stored_sessions(
            batch, SESSIONS, HOUR, click_sessions, gap
        )
        closed_sessions = _upsert_and_evict(
            batch,
            SESSIONS,
            batch.keep(merged_sessions),
            reopened_sessions,
            watermark_us - to_micros(gap),
        )
        batch.set_aside(EXPIRED, _union_state_entries(closed_windows, closed_sessions))

    return start_per_record(spark, config, PassthroughFormat(CLICK), process_batch)


def read_state_entries(spark: SparkSession, config: JobConfig) -> DataFrame:
    """Read the job's current state using the ``expired`` schema. Seen clicks are counted per merchant and timestamp."""
    windows, sessions, seen_clicks = (
        config.table(spark, table).read() for table in (WINDOWS, SESSIONS, SEEN_CLICKS)
    )
    return _union_state_entries(windows, sessions).unionByName(
        _sum_click_counts(seen_clicks).selectExpr(
            "'seen' AS kind", "end_ts AS start_ts", "*"
        )
    )


def _sum_click_counts(entries: DataFrame) -> DataFrame:
    return entries.groupBy("merchant_id", "end_ts").agg(
        F.sum("click_count").alias("click_count")
    )


def _upsert_and_evict(
    batch: Batch,
    table: TableSpec,
    updates: DataFrame,
    replaced_rows: DataFrame,
    cutoff_us: int,
) -> DataFrame:
    """Replace ``replaced_rows`` with ``updates``, then evict and return entries that end before the cutoff."""
    keys = table.key_names()
    cutoff_hour = cutoff_us // to_micros(HOUR)
    is_expired = col(keys[1]) < timestamp_micros(lit(cutoff_us))
    expired_rows = batch.stored(
        table, partitions=range(ALL_PARTITIONS.start, cutoff_hour + 1), where=is_expired
    )
    is_retained = expr(table.period) >= cutoff_hour
    deletes = replaced_rows.filter(is_retained).unionByName(
        batch.stored(table, partitions=[cutoff_hour], where=is_expired)
    )
    batch.upsert(
        table,
        updates.filter(~is_expired),
        deletes,
        retained=range(cutoff_hour, ALL_PARTITIONS.stop),
    )
    return updates.filter(is_expired).unionByName(
        expired_rows.join(replaced_rows, keys, "left_anti")
    )


def _union_state_entries(windows: DataFrame, sessions: DataFrame) -> DataFrame:
    window_start = shift_timestamp(col("end_ts"), -HOUR)
    entries_by_kind = {
        "window": windows.select(
            "merchant_id", window_start.alias("start_ts"), "end_ts", "click_count"
        ),
        "session": sessions.withColumnsRenamed(
            {"session_start": "start_ts", "session_end": "end_ts"}
        ),
    }
    return union_with_label("kind", entries_by_kind)
