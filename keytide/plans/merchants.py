"""Queries on ``merchant_events`` and ``order_feed``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, max_by, timestamp_millis, try_divide

from keytide.formats.payloads import CLICK
from keytide.jobs import merchants as jobs
from keytide.jobs import retention, sketches
from keytide.jobs.topics import join_tables, read_joined_rows
from keytide.operators.aggregates import count_by
from keytide.plans.datasets import (
    WEEK_4,
    run_from_empty_state,
    create_run_config,
    records,
    run_to_end,
    topic,
)
from keytide.records import log_position, union_with_label
from keytide.reports import merchants as reports
from keytide.session import new_shared_path
from keytide.sources import files
from keytide.sources.folder_topic import FolderTopic
from keytide.streaming.config import JobConfig
from keytide.streaming.progress import PROGRESS, PROGRESS_SCHEMA


def _read_decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return CLICK.decode(records(spark, data_dir, "merchant_events"))


def _read_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.extract_merchant_clicks(_read_decoded_events(spark, data_dir))


def _merchant_id() -> Column:
    return col("record_key").alias("merchant_id")


def _read_published_counts(
    spark: SparkSession, run: JobConfig, name: str, count_name: str
) -> DataFrame:
    updates = run.read_topic(spark, name, "bigint")
    return updates.select(
        "log_offset", _merchant_id(), col("record_value").alias(count_name)
    )


def merchant_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job and return the union of its three output topics."""
    run = run_from_empty_state(
        spark, jobs.route_clicks, topic(data_dir, "merchant_events")
    )
    outputs = CLICK.parse(
        union_with_label(
            "route",
            {route: run.read_topic(spark, route) for route in jobs.PLACE_ROUTES},
        )
    )
    return outputs.select("log_offset", "route", _merchant_id(), "value.place")


def merchant_order_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order count job on ``order_feed`` and return every published count."""
    run = run_from_empty_state(spark, jobs.count_orders, topic(data_dir, "order_feed"))
    return _read_published_counts(spark, run, jobs.ORDER_COUNTS, "order_count")


def merchant_menu_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the menu count job on all clicks and return every published count."""
    run = run_from_empty_state(
        spark, jobs.count_menu_accesses, topic(data_dir, "merchant_events")
    )
    return _read_published_counts(spark, run, jobs.MENU_COUNTS, "menu_count")


def merchant_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three chained jobs and return the final count and number of updates per counter and merchant."""
    run = run_from_empty_state(
        spark, jobs.run_chain, topic(data_dir, "merchant_events", ordered=False)
    )
    _, order_config, menu_config = jobs.build_chain_configs(run)
    stages = {jobs.ORDER_COUNTS: order_config, jobs.MENU_COUNTS: menu_config}
    updates = union_with_label(
        "counter",
        {
            name: stage.read_topic(spark, name, "bigint")
            for name, stage in stages.items()
        },
    )
    return updates.groupBy("counter", _merchant_id()).agg(
        max_by("record_value", log_position(updates)).alias("final_count"),
        count("*").alias("updates_published"),
    )


def merchant_apps_recovery_job(
    spark: SparkSession, data_dir: str, rewind_to: datetime = WEEK_4
) -> DataFrame:
    """Return the running counts of two independent counters after a router replay, with each click's delivery count."""
    router = run_from_empty_state(
        spark, jobs.route_clicks, topic(data_dir, "merchant_events")
    )
    if replay_config := router.rewound_to(spark, rewind_to):
        run_to_end(spark, jobs.route_clicks, replay_config)
    outputs = {}
    for job, source_name, name in (
        (jobs.count_orders, jobs.ORDER_EVENTS, jobs.ORDER_COUNTS),
        (jobs.count_menu_accesses, jobs.MENU_EVENTS, jobs.MENU_COUNTS),
    ):
        source = FolderTopic(router.topic_path(source_name), redelivers=True)
        counts = _read_published_counts(
            spark, run_from_empty_state(spark, job, source), name, "running_count"
        )
        outputs[name] = counts.join(
            count_by(source.read(spark), "log_offset", "delivery_count"), "log_offset"
        )
    return union_with_label("counter", outputs).select(
        "log_offset", "counter", "merchant_id", "running_count", "delivery_count"
    )


def merchant_count_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's latest counts and their ratio from the stored table-table join of the two count topics."""
    topics = []
    for job, source_name, name in (
        (jobs.count_orders, "order_feed", jobs.ORDER_COUNTS),
        (jobs.count_menu_accesses, "merchant_events", jobs.MENU_COUNTS),
    ):
        topics.append(
            run_from_empty_state(spark, job, topic(data_dir, source_name)).output_topic(
                name, "bigint"
            )
        )
        files.make_folder(spark, topics[-1].path)
    order_topic, menu_topic = topics
    joined = read_joined_rows(
        spark,
        run_from_empty_state(spark, join_tables, order_topic, menu_topic),
        menu_topic,
    )
    counts = joined.toDF("merchant_id", "order_count", "menu_count")
    return counts.withColumn("orders_per_menu", try_divide("order_count", "menu_count"))


def merchant_branch_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's latest order and latest menu access from the stored tables."""
    run = run_from_empty_state(
        spark, jobs.keep_click_tables, topic(data_dir, "merchant_events")
    )
    tables = {
        spec.name: run.table(spark, spec).read()
        for spec in (jobs.ORDERS_TABLE, jobs.MENUS_TABLE)
    }
    return union_with_label("table_name", tables).withColumnRenamed(
        "record_key", "merchant_id"
    )


def merchant_cogroup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant summary published after each order or menu access."""
    run = run_from_empty_state(
        spark, jobs.summarize_merchants, topic(data_dir, "merchant_events")
    )
    return jobs.SUMMARY.parse(run.read_topic(spark, jobs.SUMMARIES)).select(
        "log_offset", _merchant_id(), "value.*"
    )


def merchant_window_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merchant's hourly order count published after each click in the order topic."""
    run = run_from_empty_state(
        spark, jobs.count_clicks_per_window, topic(data_dir, "order_feed")
    )
    updates = jobs.WINDOW_COUNT.parse(run.read_topic(spark, jobs.WINDOW_COUNTS))
    window_start = timestamp_millis("value.window_start_ms").alias("window_start")
    return updates.select(
        "log_offset", _merchant_id(), window_start, "value.click_count"
    )


def stream_backfill_handover(
    spark: SparkSession, data_dir: str, handover: datetime = WEEK_4
) -> DataFrame:
    """Return the order counts the stream publishes after a batch backfill of everything before ``handover``."""
    config = create_run_config(spark, topic(data_dir, "order_feed"))
    if resume_config := jobs.backfill_order_counts(spark, config, handover):
        run_to_end(spark, jobs.count_orders, resume_config)
    return _read_published_counts(spark, config, jobs.ORDER_COUNTS, "order_count")


def stream_merchant_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's stored click sessions, split on inactivity gaps longer than 30 minutes."""
    run = run_from_empty_state(
        spark, jobs.keep_sessions, topic(data_dir, "merchant_events", ordered=False)
    )
    sessions = run.table(spark, jobs.SESSIONS).read()
    return sessions.select(
        "merchant_id", "session_start", "session_end", "click_count", "order_count"
    )


def stream_state_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows and sessions evicted after the one-day retention period, plus the entries still in state."""
    run = run_from_empty_state(
        spark, retention.track_recent_activity, topic(data_dir, "merchant_events")
    )
    expired = run.read_side(
        spark, retention.EXPIRED, retention.ENTRY_SCHEMA
    ).withColumn("is_expired", lit(True))
    return expired.unionByName(
        retention.read_state_entries(spark, run).withColumn("is_expired", lit(False))
    )


def stream_orders_with_last_menu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published orders, each enriched with the preceding menu access."""
    run = run_from_empty_state(
        spark, jobs.enrich_orders, topic(data_dir, "merchant_events")
    )
    orders = jobs.ENRICHED_ORDER.parse(run.read_topic(spark, jobs.ENRICHED_ORDERS))
    return orders.select(
        "log_offset", _merchant_id(), "value.menu_offset", "value.gap_us"
    )


def stream_progress_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the router's progress metrics per micro-batch, reading one input file per core in each batch."""
    source = topic(
        data_dir,
        "merchant_events",
        ordered=False,
        files_per_batch=spark.sparkContext.defaultParallelism,
    )
    run = run_to_end(
        spark, jobs.route_clicks, create_run_config(spark, source, record_progress=True)
    )
    order_count, menu_count, unknown_count = (
        col("written")[route] for route in jobs.PLACE_ROUTES
    )
    return run.read_side(spark, PROGRESS, PROGRESS_SCHEMA).select(
        "batch_id",
        "records_read",
        (order_count + menu_count + unknown_count).alias("records_routed"),
        order_count.alias("routed_orders"),
        menu_count.alias("routed_menus"),
        unknown_count.alias("routed_unknown"),
        "records_quarantined",
        "backlog_records",
    )


def merchant_cogroup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's order and menu access counts, and which of the two event types came last."""
    return reports.summarize_orders_and_menus(_read_clicks(spark, data_dir))


def merchant_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each merchant's clicks in hourly event-time windows (UTC)."""
    return reports.window_counts(_read_clicks(spark, data_dir))


def place_count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running count per place after each click, as a changelog over a few very large groups."""
    return reports.compute_place_count_updates(_read_decoded_events(spark, data_dir))


def merchant_menu_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each merchant's conversion rate: the share of menu accesses followed by an order within 30 minutes."""
    return reports.compute_menu_conversion(_read_clicks(spark, data_dir))


def approx_active_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct merchants per place, by day and across all days, from stored daily sketches."""
    path = new_shared_path(spark, "sketches")
    sketches.store_daily_merchants(_read_clicks(spark, data_dir), path)
    return sketches.estimate_active_merchants(spark, path)


def approx_merchant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate clicks per merchant from a stored count-min sketch, which never undercounts."""
    path = new_shared_path(spark, "sketches")
    clicks = _read_clicks(spark, data_dir)
    sketches.store_click_counters(clicks, path)
    return sketches.estimate_click_counts(clicks.select(_merchant_id()), path)


def merchant_order_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = WEEK_4
) -> DataFrame:
    """Forecast a week of daily orders per merchant from the days before ``cutoff`` and compare with actuals."""
    return reports.backtest_order_forecast(_read_clicks(spark, data_dir), cutoff.date())


def merchant_hour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchants with enough clicks into four segments by their click distribution over UTC hours."""
    return reports.segment_by_hourly_activity(_read_clicks(spark, data_dir))
