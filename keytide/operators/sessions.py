"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from keytide.functions.clock import shift_timestamp, tumbling_window_start


def merge_sessions(
    intervals_df: DataFrame, key: str, gap: timedelta, counter_cols: Sequence[str]
) -> DataFrame:
    """Merge each key's intervals that are at most ``gap`` apart and sum their ``counter_cols``.

    An interval runs from ``session_start`` to ``session_end``; it can be one event or an earlier session.
    Intervals that start in the same gap-sized time bucket always share a session and are merged before the
    shuffle. The window therefore sees one row per key and bucket, even for hot keys.
    """
    agg_exprs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *(F.sum(name).alias(name) for name in counter_cols),
    ]
    buckets_df = intervals_df.groupBy(
        key, tumbling_window_start(col("session_start"), gap).alias("slot")
    ).agg(*agg_exprs)
    window = Window.partitionBy(key).orderBy("session_start")
    session_expiry = shift_timestamp(
        F.max("session_end").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        gap,
    )
    sessionized_df = buckets_df.withColumn(
        "follows_pause", col("session_start") > session_expiry
    ).withColumn(
        "session",
        count_if("follows_pause").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    return sessionized_df.groupBy(key, "session").agg(*agg_exprs).drop("session")
