"""Jobs for click topics keyed by merchant."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, unix_micros, unix_millis, when
from pyspark.sql.streaming import StreamingQuery

from keytide.formats.json_object import Field, JsonFormat
from keytide.formats.payloads import CLICK
from keytide.functions.clock import DAY, HOUR, tumbling_window_start
from keytide.operators.aggregates import count_by
from keytide.operators.running import Measure, count_where, row_count, value_at_max
from keytide.operators.stateless import always, branch, map_values, unchanged
from keytide.records import drop_null_keys, to_records
from keytide.reports.merchants import (
    MENU,
    ORDER,
    extract_merchant_clicks,
    filter_orders_and_menus,
)
from keytide.sources import files
from keytide.sources.stored_table import TableSpec, period_index_sql
from keytide.streaming.batch import INITIAL_VERSION, Batch
from keytide.streaming.config import JobConfig
from keytide.streaming.runner import start_per_record, start_relay
from keytide.streaming.stateful import (
    COUNTS_TABLE,
    accumulate,
    merge_with_stored_sessions,
    update_counts,
    update_running_totals,
)

ORDER_EVENTS = "merchant-order-count-events"
MENU_EVENTS = "merchant-menu-access-count-events"
OTHER_EVENTS = "events-unknown"
ORDER_COUNTS = "merchant-order-count"
MENU_COUNTS = "merchant-menu-access-count"
SUMMARIES = "merchant-summaries"
WINDOW_COUNTS = "merchant-window-counts"
ENRICHED_ORDERS = "enriched-orders"

PLACE_ROUTES = {
    ORDER_EVENTS: lambda _, click: click["place"] == ORDER,
    MENU_EVENTS: lambda _, click: click["place"] == MENU,
    OTHER_EVENTS: always,
}
SESSION_GAP = timedelta(minutes=30)

SUMMARY = JsonFormat((Field("order_count", "bigint"), Field("menu_count", "bigint")))
WINDOW_COUNT = JsonFormat(
    (Field("window_start_ms", "bigint"), Field("click_count", "bigint"))
)
ENRICHED_ORDER = JsonFormat(
    (*CLICK.fields, Field("menu_offset", "bigint"), Field("gap_us", "bigint"))
)

ORDERS_TABLE = TableSpec(
    "orders-table",
    keys="record_key string",
    values="log_offset bigint, record_ts timestamp, update_count bigint",
)
MENUS_TABLE = replace(ORDERS_TABLE, name="menus-table")
SUMMARY_TABLE = TableSpec(
    "summaries",
    keys="record_key string",
    values="order_count bigint, menu_count bigint",
)
WINDOW_TABLE = TableSpec(
    "window-counts",
    keys="record_key string, window_start timestamp",
    values="click_count bigint",
    period=period_index_sql("window_start", DAY),
)
LAST_MENUS = TableSpec(
    "last-menus",
    keys="record_key string",
    values="menu_offset bigint, menu_ts timestamp",
)
SESSIONS = TableSpec(
    "sessions",
    keys="merchant_id string, session_end timestamp",
    values="session_start timestamp, click_count bigint, order_count bigint",
    period=period_index_sql("session_end", DAY),
)


def route_clicks(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Route orders and menu accesses to separate topics, and all other clicks and tombstones to a catch-all.

    The topics are created up front so that consumers can start before the first click arrives.
    """
    for topic in PLACE_ROUTES:
        files.make_folder(spark, config.topic_path(topic))
    return start_relay(spark, config, CLICK, PLACE_ROUTES, unchanged)


def count_orders(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Publish the merchant's running count after each click in an order topic, regardless of its ``place``."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        batch.publish(
            ORDER_COUNTS, update_counts(batch, extract_merchant_clicks(records))
        )

    return start_per_record(spark, config, CLICK, process_batch)


def count_menu_accesses(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Publish the merchant's running count after each menu access, ignoring other clicks."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        menu_accesses = extract_merchant_clicks(records).filter(col("place") == MENU)
        batch.publish(MENU_COUNTS, update_counts(batch, menu_accesses))

    return start_per_record(spark, config, CLICK, process_batch)


def build_chain_configs(config: JobConfig) -> tuple[JobConfig, JobConfig, JobConfig]:
    """Build configs for the router, order counter and menu counter. Each stage can run independently."""
    router_config = config.stage("router", config.source)
    order_config = config.stage(
        "order-counter", router_config.output_topic(ORDER_EVENTS)
    )
    menu_config = config.stage("menu-counter", router_config.output_topic(MENU_EVENTS))
    return router_config, order_config, menu_config


def run_chain(spark: SparkSession, config: JobConfig) -> list[StreamingQuery]:
    """Start the router and its two downstream counters.

    Without an ``interval``, the router runs to completion first so that the counters consume all its output.
    """
    router_config, order_config, menu_config = build_chain_configs(config)
    router_query = route_clicks(spark, router_config)
    if config.interval is None:
        router_query.awaitTermination()
    return [
        router_query,
        count_orders(spark, order_config),
        count_menu_accesses(spark, menu_config),
    ]


def backfill_order_counts(
    spark: SparkSession, config: JobConfig, until: datetime
) -> JobConfig | None:
    """Backfill counts from a folder topic in one batch run and return the config for resuming ``count_orders``.

    The cutover is the first record with a timestamp at or after ``until``. Its offset and the preceding counts
    are stored once and reused by later calls. Returns None if there is no such record yet.
    """
    resume_config = config.starting_at(spark, until)
    if resume_config is not None:
        history = config.source.read_distinct(spark).filter(
            col("log_offset") < resume_config.source.start_offset
        )
        counts = count_by(
            extract_merchant_clicks(CLICK.decode(history)),
            "record_key",
            "running_count",
        )
        config.table(spark, COUNTS_TABLE).replace(INITIAL_VERSION, counts)
    return resume_config


def keep_click_tables(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Maintain tables of each merchant's latest order and latest menu access, and forward all other records."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        routed = branch(records, PLACE_ROUTES)
        other_events = to_records(routed.filter(col("route") == OTHER_EVENTS))
        batch.publish(OTHER_EVENTS, map_values(other_events, CLICK.encode))
        measures = {
            "log_offset": Measure(F.max, col("log_offset")),
            "record_ts": value_at_max("log_offset", col("record_ts")),
            "update_count": row_count(),
        }
        for route, table in ((ORDER_EVENTS, ORDERS_TABLE), (MENU_EVENTS, MENUS_TABLE)):
            accumulate(
                batch,
                table,
                drop_null_keys(routed).filter(col("route") == route),
                measures,
            )

    return start_per_record(spark, config, CLICK, process_batch)


def summarize_merchants(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Publish a JSON summary of the merchant's order and menu counts after each order or menu access."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        place = col("place")
        measures = {
            "order_count": count_where(place == ORDER),
            "menu_count": count_where(place == MENU),
        }
        counts = update_running_totals(
            batch,
            SUMMARY_TABLE,
            filter_orders_and_menus(extract_merchant_clicks(records)),
            measures,
        )
        batch.publish(
            SUMMARIES, to_records(counts, value=SUMMARY.encode(struct(*measures)))
        )

    return start_per_record(spark, config, CLICK, process_batch)


def count_clicks_per_window(
    spark: SparkSession, config: JobConfig, size: timedelta = HOUR
) -> StreamingQuery:
    """Publish the running count per merchant and tumbling window after each click, with no lateness limit."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        clicks = extract_merchant_clicks(records).withColumn(
            "window_start", tumbling_window_start(col("record_ts"), size)
        )
        counts = update_running_totals(
            batch, WINDOW_TABLE, clicks, {"click_count": row_count()}
        )
        payload = struct(
            unix_millis("window_start").alias("window_start_ms"), "click_count"
        )
        batch.publish(
            WINDOW_COUNTS, to_records(counts, value=WINDOW_COUNT.encode(payload))
        )

    return start_per_record(spark, config, CLICK, process_batch)


def enrich_orders(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Publish each order with the offset of the merchant's preceding menu access and the time elapsed since it."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        is_order = col("place") == ORDER
        measures = {
            "menu_offset": Measure(F.max, when(~is_order, col("log_offset"))),
            "menu_ts": value_at_max("menu_offset", col("record_ts")),
        }
        enriched = update_running_totals(
            batch,
            LAST_MENUS,
            filter_orders_and_menus(extract_merchant_clicks(records)),
            measures,
        )
        gap_us = unix_micros("record_ts") - unix_micros("menu_ts")
        payload = struct("place", "menu_offset", gap_us.alias("gap_us"))
        batch.publish(
            ENRICHED_ORDERS,
            to_records(enriched.filter(is_order), value=ENRICHED_ORDER.encode(payload)),
        )

    return start_per_record(spark, config, CLICK, process_batch)


def keep_sessions(
    spark: SparkSession, config: JobConfig, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Sessionize each merchant's clicks into the ``sessions`` table.

    There is no lateness limit, so sessions are never final. Each batch merges its clicks with the stored
    sessions within ``gap`` of them and replaces those sessions with the result.
    """

    def process_batch(records: DataFrame, batch: Batch) -> None:
        clicks = extract_merchant_clicks(records).select(
            col("record_key").alias("merchant_id"),
            col("record_ts").alias("session_start"),
            col("record_ts").alias("session_end"),
            lit(1).alias("click_count"),
            col("place").eqNullSafe(ORDER).cast("int").alias("order_count"),
        )
        merged_sessions, reopened_sessions = merge_with_stored_sessions(
            batch, SESSIONS, DAY, clicks, gap
        )
        batch.upsert(SESSIONS, merged_sessions, deleted=reopened_sessions)

    return start_per_record(spark, config, CLICK, process_batch)
