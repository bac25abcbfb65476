"""Jobs for a sales topic keyed by country."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from keytide.formats.payloads import PRICED_SALE, SALE
from keytide.functions.clock import DAY, HOUR, shift_timestamp, tumbling_window_start
from keytide.operators import tables
from keytide.operators.running import (
    AMOUNT_COLUMNS,
    Measure,
    amount_measures,
    count_where,
    with_running_aggregates,
    finalize_amount,
)
from keytide.operators.stateless import always, map_values, unchanged
from keytide.records import drop_null_keys, to_records
from keytide.reports.sales import sales_totals, filter_summable_sales
from keytide.sources import files
from keytide.sources.folder_topic import FolderTopic
from keytide.sources.stored_table import TableSpec, period_index_sql
from keytide.streaming.batch import Batch
from keytide.streaming.config import JobConfig
from keytide.streaming.runner import start_per_record, start_relay
from keytide.streaming.stateful import (
    accumulate,
    merge_into_table,
    update_counts,
    update_running_totals,
)

COUNTRY_ROUTES = {
    "output-brazil": lambda key, _: key == "brazil",
    "output-argentina": lambda key, _: key == "argentina",
    "output-mexico": lambda key, _: key == "mexico",
    "output-unknown": always,
}
SALES_TOTALS = "sales-totals"
SALES_COUNTS = "sales-counts"
SALES_CHANGELOG = "sales-table"
TOO_LATE = "too-late"
GRACE_PERIOD = timedelta(minutes=10)

SALE_ROW_SCHEMA = "record_value struct<country: string, amount: double>"
TOTALS_TABLE = TableSpec("totals", keys="record_key string", values=AMOUNT_COLUMNS)
LATEST_SALES = TableSpec(
    "latest-sales", keys="record_key string", values=SALE_ROW_SCHEMA
)
HOURLY_SALES = TableSpec(
    "hourly-sales",
    keys="record_key string, window_start timestamp",
    values=f"sale_count bigint, late_count bigint, {AMOUNT_COLUMNS}",
    period=period_index_sql("window_start", DAY),
)


def route_sales(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Route each sale or tombstone to the topic for its country key, or to the catch-all topic."""
    return start_relay(spark, config, SALE, COUNTRY_ROUTES, unchanged)


def total_sales(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Publish each sale to ``sales-totals`` with its amount replaced by the running total for its key."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        totals = update_running_totals(
            batch,
            TOTALS_TABLE,
            filter_summable_sales(records),
            amount_measures(col("amount")),
        )
        updates = to_records(
            totals, value=struct("country", finalize_amount().alias("amount"))
        )
        batch.publish(SALES_TOTALS, map_values(updates, SALE.encode))

    return start_per_record(spark, config, PRICED_SALE, process_batch)


def count_sales(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Publish the running count per key to ``sales-counts`` after each sale or tombstone."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        batch.publish(SALES_COUNTS, update_counts(batch, drop_null_keys(records)))

    return start_per_record(spark, config, SALE, process_batch)


def republish_sales_table(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Read the topic as a changelog, republish its upserts and deletes, and materialize it in ``latest-sales``."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        batch.publish(SALES_CHANGELOG, map_values(drop_null_keys(records), SALE.encode))
        merge_into_table(batch, LATEST_SALES, tables.latest(records))

    return start_per_record(spark, config, SALE, process_batch)


def total_hourly_sales(
    spark: SparkSession, config: JobConfig, grace: timedelta = GRACE_PERIOD
) -> StreamingQuery:
    """Maintain hourly totals per key in ``hourly-sales``. Sales for closed windows go to the ``too-late`` side output.

    A window closes once stream time (the maximum event time so far) reaches its end plus ``grace``. Stream time
    advances per record. Spark's watermark advances only between batches, which would make results depend on batch size.
    """

    def process_batch(records: DataFrame, batch: Batch) -> None:
        sales = filter_summable_sales(records)
        event_time_us = unix_micros("record_ts")
        prev_stream_time_us = lit(batch.notes.get("stream_time_us")).cast("bigint")
        batch.notes["stream_time_us"] = sales.agg(
            greatest(F.max(event_time_us), prev_stream_time_us)
        ).first()[0]

        with_stream_time = with_running_aggregates(
            sales, [], {"stream_time_us": Measure(F.max, event_time_us)}
        )
        window_start = tumbling_window_start(col("record_ts"), HOUR)
        is_window_closed = greatest(
            "stream_time_us", prev_stream_time_us
        ) >= unix_micros(shift_timestamp(window_start, HOUR + grace))
        windowed_sales = batch.keep(
            with_stream_time.withColumns(
                {"window_start": window_start, "is_late": is_window_closed}
            )
        )

        is_late = col("is_late")
        batch.set_aside(
            TOO_LATE,
            to_records(
                windowed_sales.filter(is_late),
                value=SALE.encode(struct("country", "amount")),
            ),
        )
        measures = {
            "sale_count": count_where(~is_late),
            "late_count": count_where(is_late),
            **amount_measures(when(~is_late, col("amount"))),
        }
        accumulate(batch, HOURLY_SALES, windowed_sales, measures)

    return start_per_record(spark, config, SALE, process_batch)


def replay_sales(
    spark: SparkSession, source: FolderTopic, since: datetime, path: str
) -> DataFrame:
    """Recompute totals per key from empty state, starting at the first record with a timestamp at or after ``since``.

    All records from that offset onward are included, even late ones. Each replay writes its totals to a new
    folder under ``path`` and shares no state with other runs.
    """
    start_offset = source.offset_at(spark, since)
    records = (
        source.read(spark).limit(0)
        if start_offset is None
        else replace(source, start_offset=start_offset).read_distinct(spark)
    )
    totals = sales_totals(filter_summable_sales(SALE.decode(records))).drop(
        "last_country"
    )
    output_path = files.next_numbered_path(spark, path, "replay")
    files.write_once(totals, output_path)
    return spark.read.schema(totals.schema).parquet(output_path)
