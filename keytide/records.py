"""Schema and helpers for topics, which are ordered logs of keyed records.

``log_offset``
    The record's position in the log. Rows with the same offset are duplicate deliveries of one record.
``record_ts``
    The producer timestamp. It may be out of order relative to the offsets.
``record_key``, ``record_value``
    Both are nullable. When the topic is read as a table, a null value is a tombstone that deletes its key.
``sub_offset``
    Present once a record has been exploded into several: the path of element indexes that orders the
    resulting records within their ``log_offset``. It preserves a total order without reassigning offsets.
``epoch``
    Present in a job's output when input offsets may arrive out of order. It increases with each batch and is
    the leading sort key, so a key's most recent update sorts last even if an older offset triggered it.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, element_at, lit, struct

RAW_SCHEMA = (
    "log_offset bigint, record_ts timestamp, record_key string, record_value string"
)


def topic_schema(value_type: str = "string", *extra_columns: str) -> str:
    """Return the DDL schema of a job's output topic for the given value type."""
    columns = "epoch bigint, log_offset bigint, sub_offset array<int>, record_ts timestamp, record_key string"
    return ", ".join([columns, f"record_value {value_type}", *extra_columns])


def order_columns(records: DataFrame) -> list[str]:
    """Return the names of the columns that sort ``records`` in log order."""
    return [
        name
        for name in ("epoch", "log_offset", "sub_offset")
        if name in records.columns
    ]


def epoch_column(records: DataFrame) -> Column:
    """Return each record's epoch, defaulting to 0 if it is null or the column is missing."""
    return (
        coalesce("epoch", lit(0))
        if "epoch" in records.columns
        else lit(0).cast("bigint")
    )


def fill_missing_epochs(records: DataFrame) -> DataFrame:
    """Replace null epochs with 0 in records read from files, since most files have no epochs."""
    return (
        records.withColumn("epoch", epoch_column(records))
        if "epoch" in records.columns
        else records
    )


def log_position(records: DataFrame) -> Column:
    """Return a single sort key that increases in log order."""
    sort_columns = [
        epoch_column(records) if name == "epoch" else name
        for name in order_columns(records)
    ]
    return struct(*sort_columns) if len(sort_columns) > 1 else col("log_offset")


def element_position() -> Column:
    """Return a record's 0-based element index from its most recent explode."""
    return element_at("sub_offset", -1)


def to_records(
    df: DataFrame,
    *extra_columns: str | Column,
    key: Column | None = None,
    value: Column | None = None,
) -> DataFrame:
    """Select the topic columns and ``extra_columns`` from ``df``, optionally replacing the key or value."""
    return df.select(
        *order_columns(df),
        "record_ts",
        "record_key" if key is None else key.alias("record_key"),
        "record_value" if value is None else value.alias("record_value"),
        *extra_columns,
    )


def drop_null_keys(records: DataFrame) -> DataFrame:
    """Drop records with a null key, since they cannot belong to a group or a table row."""
    return records.filter("record_key IS NOT NULL")


def union_with_label(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, storing the name of each row's source DataFrame in ``label_column``."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()),
    )
