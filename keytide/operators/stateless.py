"""Stateless per-record operators. They never shuffle and support both batch and streaming DataFrames.

Each takes a function that maps the key and value columns to a column. ``make_python_udf`` turns
arbitrary Python code into such a function.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    udf,
    when,
)

from keytide.functions.text import trace_line
from keytide.records import order_columns

ValueFunction = Callable[[Column], Column]
RecordFunction = Callable[[Column, Column], Column]
RecordMapper = Callable[[Column, Column], tuple[Column, Column]]


def make_python_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a Python function as an Arrow-optimized UDF for use with these operators.

    The UDF is marked nondeterministic so that the optimizer does not duplicate the call in a downstream filter.
    """
    return udf(func, return_type, useArrow=True).asNondeterministic()


def filter_records(records: DataFrame, predicate: RecordFunction) -> DataFrame:
    """Keep the records for which ``predicate(key, value)`` is true."""
    return records.filter(predicate(col("record_key"), col("record_value")))


def map_records(records: DataFrame, mapper: RecordMapper) -> DataFrame:
    """Replace the key and value with the pair returned by ``mapper(key, value)``."""
    key, value = mapper(col("record_key"), col("record_value"))
    return records.withColumns({"record_key": key, "record_value": value})


def map_values(records: DataFrame, mapper: ValueFunction) -> DataFrame:
    """Replace the value with ``mapper(value)``."""
    return records.withColumn("record_value", mapper(col("record_value")))


def explode_records(records: DataFrame, elements: Column) -> DataFrame:
    """Explode the array ``elements`` into the column ``piece``, tracking element order in ``sub_offset``."""
    sub_offset = array("_position")
    if "sub_offset" in records.columns:
        sub_offset = coalesce(concat("sub_offset", sub_offset), sub_offset)
    exploded_df = records.select("*", posexplode(elements).alias("_position", "piece"))
    return exploded_df.withColumn("sub_offset", sub_offset).drop("_position")


def flat_map_values(records: DataFrame, mapper: ValueFunction) -> DataFrame:
    """Emit one record per element of the array ``mapper(value)``, preserving the key."""
    return (
        explode_records(records, mapper(col("record_value")))
        .withColumn("record_value", col("piece"))
        .drop("piece")
    )


def flat_map(records: DataFrame, mapper: RecordFunction) -> DataFrame:
    """Emit one record per element of ``mapper(key, value)``, an array of structs with ``key`` and ``value``."""
    exploded_df = explode_records(
        records, mapper(col("record_key"), col("record_value"))
    )
    return exploded_df.withColumns(
        {"record_key": col("piece.key"), "record_value": col("piece.value")}
    ).drop("piece")


def always(_key: Column, _value: Column) -> Column:
    """Match every record; use as the predicate of a catch-all route."""
    return lit(True)


def unchanged(key: Column, value: Column) -> tuple[Column, Column]:
    """Return the key and value unchanged (the identity mapper)."""
    return key, value


def first_match(
    conditions: Mapping[str, RecordFunction], key: Column, value: Column
) -> Column:
    """Return the name of the first matching condition, or null if none match. A null result counts as false."""
    if not conditions:
        raise ValueError("at least one condition is needed")
    return coalesce(
        *(when(condition(key, value), name) for name, condition in conditions.items())
    )


def branch(records: DataFrame, conditions: Mapping[str, RecordFunction]) -> DataFrame:
    """Add each record's ``first_match`` as its ``route``, and drop unmatched records."""
    route = first_match(conditions, col("record_key"), col("record_value"))
    return records.withColumn("route", route).filter("route IS NOT NULL")


def trace(records: DataFrame) -> DataFrame:
    """Return the log position and formatted ``trace_line`` of every record."""
    line = trace_line(col("record_key"), col("record_value"))
    return records.select(*order_columns(records), line.alias("trace_line"))
