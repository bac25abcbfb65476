"""Final aggregates per key. All use map-side partial aggregation, so hot keys add no extra cost."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, row_number

from keytide.records import drop_null_keys, log_position

# Each reducer takes the record's value and log position.
REDUCERS: Mapping[str, Callable[[Column, Column], Column]] = {
    "count": lambda value, _: count(value),
    "sum": lambda value, _: F.sum(value),
    "min": lambda value, _: F.min(value),
    "max": lambda value, _: F.max(value),
    "first": min_by,
    "last": max_by,
}


def drop_null_keys_and_values(records: DataFrame) -> DataFrame:
    """Drop records with a null key or value, which stream aggregations ignore."""
    return drop_null_keys(records).filter(col("record_value").isNotNull())


def count_by(df: DataFrame, group_col: str, count_col: str) -> DataFrame:
    """Count rows per non-null value of ``group_col``. Also supports streaming DataFrames."""
    return (
        df.filter(col(group_col).isNotNull())
        .groupBy(group_col)
        .agg(count("*").alias(count_col))
    )


def reduce_by_key(records: DataFrame, **reducers: str) -> DataFrame:
    """Aggregate values per key. Each keyword argument maps an output column to a reducer name in ``REDUCERS``."""
    if unknown := set(reducers.values()) - set(REDUCERS):
        raise ValueError(
            f"unknown reducers {sorted(unknown)}; choose from {list(REDUCERS)}"
        )
    value = col("record_value")
    position = log_position(records)
    agg_exprs = [
        REDUCERS[reducer](value, position).alias(name)
        for name, reducer in reducers.items()
    ]
    return drop_null_keys_and_values(records).groupBy("record_key").agg(*agg_exprs)


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group with their 1-based rank.

    Spark also applies the row number limit before the shuffle, so each task sends at most ``n``
    rows per group.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= n)
