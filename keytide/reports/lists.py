"""Reports on a log of comma-separated lists, each keyed by its owner."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_distinct,
    explode_outer,
    struct,
    transform,
)

from keytide.functions.text import list_elements
from keytide.operators.components import find_connected_groups
from keytide.operators.stateless import (
    ValueFunction,
    filter_records,
    flat_map,
    flat_map_values,
    map_values,
)
from keytide.records import drop_null_keys


def invert_lists(records: DataFrame) -> DataFrame:
    """Return one record per list element, with the element as the key and the list's owner as the value."""

    def build_inverted_pairs(owner: Column, value: Column) -> Column:
        return transform(
            list_elements(value),
            lambda element: struct(element.alias("key"), owner.alias("value")),
        )

    return flat_map(records, build_inverted_pairs)


def count_tags(
    records: DataFrame, split: ValueFunction, clean: ValueFunction, keep: ValueFunction
) -> DataFrame:
    """Split, clean and filter values with the given functions, then count occurrences and distinct keys per tag.

    Each function can be a column expression or any Python code wrapped in ``make_python_udf``.
    """
    raw_tags = flat_map_values(records.filter("record_value IS NOT NULL"), split)
    tags = filter_records(map_values(raw_tags, clean), lambda _, tag: keep(tag))
    return tags.groupBy(col("record_value").alias("tag")).agg(
        count("*").alias("occurrences"),
        count_distinct("record_key").alias("owner_count"),
    )


def find_owner_components(records: DataFrame) -> DataFrame:
    """Find the connected components of owners, where two owners are linked if they share a non-empty element."""
    elements = array_remove(list_elements(col("record_value")), "")
    memberships = drop_null_keys(records).select(
        col("record_key").alias("member"), explode_outer(elements).alias("element")
    )
    return find_connected_groups(memberships).select(
        col("member").alias("record_key"), "group_key", "group_size"
    )
