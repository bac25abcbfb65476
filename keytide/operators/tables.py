"""Read a topic as a table: each record upserts its key's row, and a null value (tombstone) deletes it.

The operators take decoded records. Records with a null key are ignored.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, max_by, struct, when

from keytide.functions.json_text import is_tombstone
from keytide.operators.running import Measure, with_running_aggregates
from keytide.operators.skew import HotKeySplits, plan_hot_key_splits
from keytide.records import drop_null_keys, log_position, order_columns
from keytide.session import materialize


def latest(df: DataFrame, key: str = "record_key", *aggregates: Column) -> DataFrame:
    """Return each key's latest row in log order, including tombstones, with any extra per-key ``aggregates``."""
    latest_exprs = [
        max_by(name, log_position(df)).alias(name) for name in df.columns if name != key
    ]
    return df.filter(col(key).isNotNull()).groupBy(key).agg(*latest_exprs, *aggregates)


def get_current_rows(records: DataFrame) -> DataFrame:
    """Return the current table snapshot: the latest record per key, excluding deleted keys."""
    return latest(records).filter(col("record_value").isNotNull())


def compact(raw_records: DataFrame) -> DataFrame:
    """Compact an undecoded topic, like ``get_current_rows``. Values are preserved, even malformed ones.

    String values are checked for JSON tombstones; for other types, only null is a tombstone.
    """
    if dict(raw_records.dtypes)["record_value"] != "string":
        return get_current_rows(raw_records)
    return latest(raw_records).filter(~is_tombstone(col("record_value")))


def get_rows_as_of(records: DataFrame, timestamps: Sequence[datetime]) -> DataFrame:
    """Build a table snapshot from the records before each ``as_of`` timestamp, all in a single aggregation."""
    version = struct("log_offset", "record_value")
    position = log_position(records)
    latest_versions = [
        struct(
            lit(as_of).alias("as_of"),
            max_by(version, when(col("record_ts") < as_of, position)).alias("version"),
        )
        for as_of in timestamps
    ]
    per_key_df = (
        drop_null_keys(records)
        .groupBy("record_key")
        .agg(array(*latest_versions).alias("winners"))
    )
    snapshots_df = per_key_df.select("record_key", inline("winners")).select(
        "as_of", "record_key", "version.*"
    )
    return snapshots_df.filter(col("record_value").isNotNull())


def compute_changes(
    records: DataFrame,
    opening: DataFrame | None = None,
    stretches: HotKeySplits | None = None,
) -> DataFrame:
    """Add ``old_value`` to every record: the row it replaces or deletes, or null if there was none.

    ``opening`` is the table snapshot before these records, as ``record_key`` and ``record_value``.
    """
    order = order_columns(records)
    version = struct(*order, "record_value")
    if opening is not None:
        null_order_cols = {
            name: lit(None).cast(records.schema[name].dataType) for name in order
        }
        opening = opening.withColumns(null_order_cols).withColumn("previous", version)
    measures = {"previous": Measure(F.max, version)}
    lagged_df = with_running_aggregates(
        drop_null_keys(records),
        ["record_key"],
        measures,
        opening=opening,
        include_self=False,
        stretches=stretches,
    )
    return lagged_df.withColumn("old_value", col("previous.record_value")).drop(
        "previous"
    )


def change_type() -> Column:
    """Classify a row from ``compute_changes`` or ``compute_net_changes`` as insert, update, delete or noop."""
    has_old = col("old_value").isNotNull()
    has_new = col("record_value").isNotNull()
    return (
        when(has_old & has_new, "update")
        .when(has_new, "insert")
        .when(has_old, "delete")
        .otherwise("noop")
    )


def is_value_changed() -> Column:
    """Return whether the new value differs from the old one, using null-safe comparison."""
    return ~col("record_value").eqNullSafe(col("old_value"))


def compute_net_changes(snapshot_df: DataFrame, records: DataFrame) -> DataFrame:
    """Return the minimal changes, at most one per key, equivalent to applying all ``records`` to ``snapshot_df``."""
    old_values_df = snapshot_df.select(
        "record_key", col("record_value").alias("old_value")
    )
    return (
        latest(records)
        .join(old_values_df, "record_key", "left")
        .filter(is_value_changed())
    )


def lifetimes(records: DataFrame, stretches: HotKeySplits | None = None) -> DataFrame:
    """Return every upsert with ``to_offset``, the offset of its key's next record, or null if it is still current."""
    measures = {"to_offset": Measure(F.min, col("log_offset"))}
    intervals_df = with_running_aggregates(
        drop_null_keys(records),
        ["record_key"],
        measures,
        include_self=False,
        backward=True,
        stretches=stretches,
    )
    return intervals_df.filter(col("record_value").isNotNull())


def versions(records: DataFrame, stretches: HotKeySplits | None = None) -> DataFrame:
    """Return ``lifetimes`` with each key's consecutive duplicate values merged into one version."""
    stretches = stretches or plan_hot_key_splits(
        drop_null_keys(records), ["record_key"], order_columns(records)
    )
    changed_df = (
        compute_changes(records, stretches=stretches)
        .filter(is_value_changed())
        .drop("old_value")
    )
    return lifetimes(materialize(changed_df, "altering-changes"), stretches)
