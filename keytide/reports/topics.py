"""Health metrics for stored topics."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract,
    schema_of_variant,
    struct,
    try_divide,
    unix_micros,
    when,
)

from keytide.formats.base import ValueFormat, with_columns_evaluated_once
from keytide.formats.json_object import JsonFormat
from keytide.functions.clock import HOUR, to_micros, utc_date
from keytide.functions.json_text import (
    is_tombstone,
    parse_json_with_sentinel,
    extract_json_object,
)
from keytide.operators.running import Measure, with_running_aggregates
from keytide.records import drop_null_keys, log_position, order_columns

# A changelog is due for compaction when its fraction of obsolete records exceeds this threshold.
MAX_DIRTY_RATIO = 0.005


def count_records(
    df: DataFrame, value_format: ValueFormat, deduplicate: bool
) -> DataFrame:
    """Return one row with a raw topic's row and record counts, and how many records are null-keyed or tombstones."""
    flags = df.select(
        *order_columns(df),
        col("record_key").isNull().alias("null_key"),
        value_format.is_tombstone(col("record_value")).alias("tombstone"),
    )
    per_record = (
        flags.groupBy(*flags.columns).count()
        if deduplicate
        else flags.withColumn("count", lit(1))
    )
    return per_record.agg(
        coalesce(F.sum("count"), lit(0)).alias("row_count"),
        count("*").alias("record_count"),
        count_if("null_key").alias("null_keys"),
        count_if("tombstone").alias("tombstones"),
    )


def profile_fields(records: DataFrame, value_format: JsonFormat) -> DataFrame:
    """Profile a raw topic's top-level JSON fields by name and type, flagging those declared in ``value_format``."""
    text = col("record_value")
    kind = regexp_extract(schema_of_variant("token"), "^[A-Z]+", 0)
    fields = extract_json_object(col("sealed"), text).cast("map<string, variant>")
    parsed = with_columns_evaluated_once(
        records, {"sealed": parse_json_with_sentinel(text)}, {"fields": fields}
    )
    json_type = when(
        kind.isin("STRING", "BOOLEAN", "ARRAY", "OBJECT"), lower(kind)
    ).when(kind != "VOID", "number")
    exploded = parsed.select(
        "log_offset", explode("fields").alias("field_name", "token")
    )
    return exploded.groupBy(
        "field_name", json_type.otherwise("null").alias("json_type")
    ).agg(
        count("*").alias("record_count"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        col("field_name")
        .isin(*(field.name for field in value_format.fields))
        .alias("is_declared"),
    )


def compute_compaction_backlog(
    records: DataFrame, max_dirty_ratio: float = MAX_DIRTY_RATIO
) -> DataFrame:
    """Return a one-row summary of how much compaction would remove from a raw JSON changelog."""
    is_deleted = max_by(is_tombstone(col("record_value")), log_position(records))
    per_key = (
        drop_null_keys(records)
        .groupBy("record_key")
        .agg(count("*").alias("size"), is_deleted.alias("deleted"))
    )
    totals = per_key.agg(
        coalesce(F.sum("size"), lit(0)).alias("keyed_records"),
        count_if(~col("deleted")).alias("live_keys"),
        count_if("deleted").alias("deleted_keys"),
    )
    return (
        totals.withColumn("obsolete_records", col("keyed_records") - col("live_keys"))
        .withColumn(
            "dirty_ratio",
            coalesce(try_divide("obsolete_records", "keyed_records"), lit(0.0)),
        )
        .withColumn("compaction_due", col("dirty_ratio") > max_dirty_ratio)
    )


def compute_key_skew(df: DataFrame) -> DataFrame:
    """Return a one-row summary of key skew in a topic's delivered rows.

    A key cannot be split across consumers, so the hottest key limits the speedup from sharding.
    ``useful_shards`` is the number of keyed rows divided by that key's row count, rounded down.
    """
    per_key = drop_null_keys(df).groupBy("record_key").count()
    keyed_rows, busiest_rows = (
        coalesce(agg_fn("count"), lit(0)) for agg_fn in (F.sum, F.max)
    )
    return per_key.agg(
        keyed_rows.alias("keyed_rows"),
        count("*").alias("key_count"),
        min_by("record_key", struct(-col("count"), "record_key")).alias("busiest_key"),
        busiest_rows.alias("busiest_rows"),
    ).withColumn("useful_shards", expr("keyed_rows DIV greatest(busiest_rows, 1)"))


def compute_daily_lateness(records: DataFrame) -> DataFrame:
    """Summarize lateness per UTC day, relative to stream time (the maximum timestamp so far in the log)."""
    event_time_us = unix_micros("record_ts")
    with_stream_time = with_running_aggregates(
        records, [], {"stream_time_us": Measure(F.max, event_time_us)}
    )
    lateness_us = col("stream_time_us") - event_time_us
    return with_stream_time.groupBy(utc_date(col("record_ts")).alias("event_date")).agg(
        count("*").alias("record_count"),
        count_if(lateness_us > 0).alias("late_count"),
        count_if(lateness_us > to_micros(timedelta(minutes=1))).alias("over_minute"),
        count_if(lateness_us > to_micros(HOUR)).alias("over_hour"),
        F.max(lateness_us).alias("max_lateness_us"),
    )
