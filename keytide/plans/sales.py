"""Queries on ``country_sales``."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from keytide.formats.payloads import SALE
from keytide.jobs import sales as jobs
from keytide.operators.running import finalize_amount
from keytide.operators.stateless import branch
from keytide.plans.datasets import WEEK_3, run_from_empty_state, records, topic
from keytide.records import union_with_label
from keytide.reports import sales as reports
from keytide.session import new_shared_path

LARGE_AMOUNT = 500


def _read_decoded_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return SALE.decode(records(spark, data_dir, "country_sales"))


def _sale_or_tombstone() -> list[Column]:
    sale = col("value")
    return [
        sale.isNull().alias("is_tombstone"),
        sale["country"].alias("country"),
        sale["amount"].alias("amount"),
    ]


def sales_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the routing job and return the union of its four output topics."""
    run = run_from_empty_state(
        spark, jobs.route_sales, topic(data_dir, "country_sales")
    )
    outputs = {route: run.read_topic(spark, route) for route in jobs.COUNTRY_ROUTES}
    return SALE.parse(union_with_label("route", outputs)).select(
        "log_offset", "route", "record_key", *_sale_or_tombstone()
    )


def sales_total_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published running total, with the country of the sale that triggered it."""
    run = run_from_empty_state(
        spark, jobs.total_sales, topic(data_dir, "country_sales")
    )
    updates = SALE.parse(run.read_topic(spark, jobs.SALES_TOTALS))
    return updates.select(
        "log_offset",
        "record_key",
        "value.country",
        col("value.amount").alias("total_amount"),
    )


def sales_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales count job and return every published count. Tombstones are counted too."""
    run = run_from_empty_state(
        spark, jobs.count_sales, topic(data_dir, "country_sales")
    )
    updates = run.read_topic(spark, jobs.SALES_COUNTS, "bigint")
    return updates.select(
        "log_offset", "record_key", col("record_value").alias("running_count")
    )


def sales_table_republish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the topic as a table and return the republished upserts and deletes."""
    run = run_from_empty_state(
        spark, jobs.republish_sales_table, topic(data_dir, "country_sales")
    )
    changelog = SALE.parse(run.read_topic(spark, jobs.SALES_CHANGELOG))
    return changelog.select("log_offset", "record_key", *_sale_or_tombstone())


def stream_latest_sales_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest sale per key from the republishing job's compacted table, excluding deleted keys."""
    run = run_from_empty_state(
        spark, jobs.republish_sales_table, topic(data_dir, "country_sales")
    )
    return (
        run.table(spark, jobs.LATEST_SALES)
        .read()
        .select("record_key", "record_value.*")
    )


def stream_hourly_sales_with_grace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate accepted sales per key and hourly window, and count those that arrived after the grace period."""
    run = run_from_empty_state(
        spark, jobs.total_hourly_sales, topic(data_dir, "country_sales")
    )
    windows = run.table(spark, jobs.HOURLY_SALES).read()
    return windows.select(
        "record_key",
        "window_start",
        "sale_count",
        finalize_amount().alias("total_amount"),
        "late_count",
    )


def sales_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each record as a sale, a tombstone or malformed, and flag fields filled with defaults."""
    return reports.classify_sales(records(spark, data_dir, "country_sales"))


def sales_rekey_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey each sale by the country in its payload and flag whether the key changed."""
    return reports.rekey_by_country(_read_decoded_sales(spark, data_dir))


def sales_branch_first_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each record to the first matching branch (large, home, then refund) and drop unmatched records."""
    conditions = {
        "large": lambda _, sale: sale["amount"] >= LARGE_AMOUNT,
        "home": lambda key, _: key == "brazil",
        "refund": lambda _, sale: sale["amount"] < 0,
    }
    routed = branch(_read_decoded_sales(spark, data_dir), conditions)
    return routed.select("log_offset", "route", "record_key", "record_value.amount")


def sales_totals_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sale count, total amount and country of the latest sale per key."""
    return reports.sales_totals(
        reports.filter_summable_sales(_read_decoded_sales(spark, data_dir))
    ).drop("first_offset")


def sales_replay_from_time(
    spark: SparkSession, data_dir: str, since: datetime = WEEK_3
) -> DataFrame:
    """Replay the topic from the timestamp ``since`` and return the total per key."""
    return jobs.replay_sales(
        spark,
        topic(data_dir, "country_sales"),
        since,
        new_shared_path(spark, "replays"),
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per key, using sketches that merge across tasks."""
    return reports.estimate_amount_quantiles(
        reports.filter_summable_sales(_read_decoded_sales(spark, data_dir))
    )
