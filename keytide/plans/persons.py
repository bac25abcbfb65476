"""Queries on the person table's changelog (``person_sales``) and initial snapshot (``person_snapshot``)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from keytide.formats.payloads import SALE
from keytide.jobs import persons as jobs
from keytide.jobs.loading import publish_table
from keytide.models.head_count import HEAD_COUNT
from keytide.operators import tables
from keytide.operators.running import finalize_balance
from keytide.operators.skew import HotKeySplits, plan_hot_key_splits
from keytide.plans.datasets import (
    WEEK_2,
    WEEK_3,
    WEEK_4,
    run_from_empty_state,
    records,
    table,
    topic,
)
from keytide.reports import persons as reports
from keytide.session import new_shared_path


def _read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return SALE.decode(records(spark, data_dir, "person_sales"))


def _plan_person_splits(spark: SparkSession, data_dir: str) -> HotKeySplits:
    """Plan splits for hot keys (shared accounts), using the raw topic to avoid decoding payloads."""
    return plan_hot_key_splits(
        records(spark, data_dir, "person_sales"), ["record_key"], ["log_offset"]
    )


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.compute_changes(
        _read_updates(spark, data_dir), stretches=_plan_person_splits(spark, data_dir)
    )


def _person_key() -> Column:
    return col("record_key").alias("person_key")


def country_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every country total published by the retracting aggregation, with its add or subtract step."""
    run = run_from_empty_state(
        spark, jobs.total_by_country, topic(data_dir, "person_sales")
    )
    return run.read_topic(spark, jobs.COUNTRY_TOTALS, "double", "step string").select(
        "log_offset",
        "step",
        col("record_key").alias("country"),
        col("record_value").alias("total_amount"),
    )


def country_custom_aggregate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every person count, peak count and mean amount published by a job with a custom adder and subtractor."""
    run = run_from_empty_state(
        spark, jobs.count_heads_by_country, topic(data_dir, "person_sales")
    )
    states = HEAD_COUNT.parse(
        run.read_topic(spark, jobs.GROUP_STATES, "string", "step string")
    )
    return states.select(
        "log_offset", "step", col("record_key").alias("country"), "value.*"
    )


def country_max_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published update to a country's maximum current amount, which is null once no persons remain."""
    run = run_from_empty_state(
        spark, jobs.track_country_maxima, topic(data_dir, "person_sales")
    )
    maxima = run.read_topic(spark, jobs.COUNTRY_MAXIMA, "double")
    return maxima.selectExpr(
        "log_offset", "record_key AS country", "record_value AS max_amount"
    )


def stream_country_totals_from_snapshot(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Bootstrap the stream from the snapshot and return the stored person count and total per country."""
    snapshot = table(spark, data_dir, "person_snapshot")
    run = run_from_empty_state(
        spark, jobs.keep_country_table, topic(data_dir, "person_sales"), snapshot
    )
    countries = run.table(spark, jobs.COUNTRY_TABLE).read()
    return countries.select(
        "country", "person_count", finalize_balance().alias("total_amount")
    )


def stream_person_table_any_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored person table, including soft deletes. The result is independent of file arrival order."""
    run = run_from_empty_state(
        spark, jobs.keep_person_table, topic(data_dir, "person_sales", ordered=False)
    )
    return run.table(spark, jobs.SOFT_DELETE_PERSONS).read()


def sales_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the snapshot to a topic as JSON sales and return the published records."""
    snapshot = table(spark, data_dir, "person_snapshot")
    output_topic = publish_table(
        snapshot, "person_key", SALE, new_shared_path(spark, "published-table")
    )
    return output_topic.read(spark).select("record_key", "record_value")


def person_table_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the person table after applying the full changelog."""
    return tables.get_current_rows(_read_updates(spark, data_dir)).select(
        _person_key(), "record_value.*", "log_offset"
    )


def person_table_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed, with each record's change type and before and after values."""
    return _read_changes(spark, data_dir).select(
        "log_offset", *reports.change_columns()
    )


def person_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row version with the offset range in which it was valid (SCD Type 2)."""
    versions = tables.versions(
        _read_updates(spark, data_dir), _plan_person_splits(spark, data_dir)
    )
    return versions.select(
        _person_key(),
        col("log_offset").alias("from_offset"),
        "to_offset",
        "record_value.*",
    )


def person_table_as_of(
    spark: SparkSession,
    data_dir: str,
    moments: Sequence[datetime] = (WEEK_2, WEEK_3, WEEK_4),
) -> DataFrame:
    """Return the table as of each timestamp, using all records with an earlier event time, including late arrivals."""
    snapshots = tables.get_rows_as_of(_read_updates(spark, data_dir), moments)
    return snapshots.select("as_of", _person_key(), "record_value.*", "log_offset")


def person_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the changelog into the stored snapshot and return the result."""
    path = new_shared_path(spark, "person-table")
    jobs.write_initial_snapshot(table(spark, data_dir, "person_snapshot"), path)
    jobs.merge_changelog(records(spark, data_dir, "person_sales"), path)
    return jobs.read_persons(spark, path)


def person_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimal set of inserts, updates and deletes that brings the snapshot up to date."""
    snapshot = reports.snapshot_to_records(table(spark, data_dir, "person_snapshot"))
    return tables.compute_net_changes(snapshot, _read_updates(spark, data_dir)).select(
        *reports.change_columns()
    )


def person_regroup_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's signed amount deltas per country, for downstream aggregation."""
    return reports.compute_country_deltas(_read_changes(spark, data_dir))


def country_totals_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each country's final person count and total, with zeros for countries where no persons remain."""
    return reports.country_totals(_read_updates(spark, data_dir))


def country_max_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum current amount after each record for the countries it affects."""
    return reports.country_maxima(
        tables.lifetimes(
            _read_updates(spark, data_dir), _plan_person_splits(spark, data_dir)
        )
    )


def country_daily_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's daily bookings and closing balance, by the UTC date of the source records."""
    return reports.compute_daily_balances(_read_changes(spark, data_dir))


def country_move_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate moves, distinct persons and amounts by origin and destination country."""
    return reports.compute_move_flows(_read_changes(spark, data_dir))


def country_long_run_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's steady-state share of persons, assuming the observed transition rates continue."""
    return reports.compute_long_run_shares(_read_changes(spark, data_dir))
