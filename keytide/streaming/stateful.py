"""Stateful versions of the batch operators that carry state across micro-batches.

Spark's streaming aggregations emit one row per key per batch, and its custom stateful functions send all
rows for a key to one task. A changelog needs one row per *record*, even for a key that makes up a third
of the topic. These functions therefore run the skew-safe batch operator on each micro-batch, loading the
affected keys' initial state from a state table and writing their final state back.

The input is scanned twice: once for per-key aggregates and once for the changelog. Only hot keys need more scans.
A step's records are cached, so filters and projections on them are cheap; cache any input that requires a shuffle
with ``Batch.keep`` first.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_micros

from keytide.functions.clock import to_micros, shift_timestamp
from keytide.operators import tables
from keytide.operators.folds import Fold, fold_changelog
from keytide.operators.running import (
    Measure,
    combine,
    with_measure_inputs,
    row_count,
    with_running_aggregates,
)
from keytide.operators.sessions import merge_sessions
from keytide.operators.skew import KeySizes, plan_hot_key_splits
from keytide.records import drop_null_keys, order_columns, to_records
from keytide.sources.stored_table import ALL_PARTITIONS, TableSpec
from keytide.streaming.batch import KEY_ROWS, Batch

COUNTS_TABLE = TableSpec(
    "counts", keys="record_key string", values="running_count bigint"
)


def accumulate(
    batch: Batch, table_spec: TableSpec, df: DataFrame, measures: Mapping[str, Measure]
) -> tuple[DataFrame, KeySizes]:
    """Aggregate ``measures`` into the matching table columns; return ``Batch.open``'s initial state and key sizes."""
    keys = table_spec.key_names()
    measures_with_count = {**measures, KEY_ROWS: row_count()}
    summary_df = combine(
        with_measure_inputs(df, keys, measures_with_count), keys, measures_with_count
    )
    initial_state_df, key_sizes = batch.open(table_spec, summary_df)
    batch.upsert(
        table_spec,
        combine(
            summary_df.drop(KEY_ROWS).unionByName(initial_state_df), keys, measures
        ),
    )
    return initial_state_df, key_sizes


def update_running_totals(
    batch: Batch, table_spec: TableSpec, df: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    """Apply ``with_running_aggregates`` across micro-batches. The state table holds each key's current aggregates."""
    keys, (initial_state_df, key_sizes) = table_spec.key_names(), accumulate(
        batch, table_spec, df, measures
    )
    hot_key_splits = plan_hot_key_splits(df, keys, order_columns(df), key_sizes)
    return with_running_aggregates(
        df, keys, measures, opening=initial_state_df, stretches=hot_key_splits
    )


def update_counts(batch: Batch, records_df: DataFrame) -> DataFrame:
    """Return one record per keyed input record with its key's running count. Counts are stored in ``COUNTS_TABLE``."""
    counts_df = update_running_totals(
        batch,
        COUNTS_TABLE,
        records_df.drop("record_value"),
        {"running_count": row_count()},
    )
    return to_records(counts_df, value=col("running_count"))


def update_fold_state(
    batch: Batch,
    table_spec: TableSpec,
    df: DataFrame,
    value_columns: Sequence[str],
    fold: Fold,
) -> DataFrame:
    """Apply ``fold_changelog`` across micro-batches. The state table holds each key's current state."""
    (key,) = table_spec.key_names()
    changelog_df = batch.keep(
        fold_changelog(
            df,
            key,
            value_columns,
            fold,
            opening=batch.stored(table_spec, touched_by=df),
        )
    )
    batch.upsert(table_spec, tables.latest(changelog_df, key))
    return changelog_df


def merge_into_table(batch: Batch, table_spec: TableSpec, latest_df: DataFrame) -> None:
    """Merge the latest record per key into a table, upserting values and deleting keys with tombstones."""
    is_tombstone = col("record_value").isNull()
    batch.upsert(
        table_spec,
        latest_df.filter(~is_tombstone),
        deleted=latest_df.filter(is_tombstone),
    )


def merge_and_get_changes(
    batch: Batch, table_spec: TableSpec, records_df: DataFrame
) -> DataFrame:
    """Merge records into a table and return each with the ``old_value`` that it replaced or deleted."""
    latest_df = tables.latest(records_df, "record_key", count("*").alias(KEY_ROWS))
    initial_state_df, key_sizes = batch.open(table_spec, latest_df)
    merge_into_table(batch, table_spec, latest_df)
    hot_key_splits = plan_hot_key_splits(
        drop_null_keys(records_df), ["record_key"], order_columns(records_df), key_sizes
    )
    return tables.compute_changes(records_df, initial_state_df, hot_key_splits)


def merge_with_stored_sessions(
    batch: Batch,
    table_spec: TableSpec,
    period: timedelta,
    spans_df: DataFrame,
    gap: timedelta,
) -> tuple[DataFrame, DataFrame]:
    """Merge new spans with stored sessions within ``gap``; return the merged and the reopened stored sessions.

    The table has the same columns as ``spans_df`` and is keyed by one of them plus ``session_end``. It is partitioned
    by ``session_end`` in intervals of ``period``, so sessions too old to merge with the earliest span are pruned.
    """
    key, _ = table_spec.key_names()
    counter_columns = [
        name
        for name in spans_df.columns
        if name not in (key, "session_start", "session_end")
    ]
    new_sessions_df = batch.keep(
        merge_sessions(spans_df, key, gap, counter_columns), now=False
    )
    earliest = shift_timestamp(F.min("session_start"), -gap)
    latest = shift_timestamp(F.max("session_end"), gap)
    cutoff_us = new_sessions_df.agg(unix_micros(earliest)).first()[0] or 0
    partitions = range(cutoff_us // to_micros(period), ALL_PARTITIONS.stop)
    is_recent = col("session_end") >= timestamp_micros(lit(cutoff_us))
    stored_df = batch.stored(
        table_spec, new_sessions_df.select(key), partitions, is_recent
    )
    bounds_df = new_sessions_df.groupBy(key).agg(
        earliest.alias("earliest"), latest.alias("latest")
    )
    overlapping_df = stored_df.join(bounds_df, key).filter(
        "session_end >= earliest AND session_start <= latest"
    )
    reopened_df = overlapping_df.select(*new_sessions_df.columns)
    return (
        merge_sessions(
            new_sessions_df.unionByName(reopened_df), key, gap, counter_columns
        ),
        reopened_df,
    )
