"""Connected components of keys that are transitively linked by shared elements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from keytide.operators.skew import KeySizes, lookup_join, plan_hot_key_splits
from keytide.session import materialize


def find_connected_groups(memberships: DataFrame) -> DataFrame:
    """Return each ``member`` with its component's smallest member (``group_key``) and ``group_size``.

    ``memberships`` pairs a non-null string ``member`` with an ``element``; null elements create no edges.
    Members that share an element are linked only to the smallest of them, so a frequent element produces
    one edge per member rather than one per pair.
    """
    memberships = materialize(
        memberships.select("member", "element").distinct(), "memberships"
    )
    non_null_memberships = memberships.filter(col("element").isNotNull())
    min_members = non_null_memberships.groupBy("element").agg(
        F.min("member").alias("other")
    )
    edges = lookup_join(non_null_memberships, min_members, "element").select(
        col("member").alias("node"), "other"
    )
    labels = label_connected_components(edges).withColumnRenamed("node", "member")
    members = memberships.select("member").distinct().join(labels, "member", "left")
    members = materialize(
        members.withColumn("label", coalesce("label", "member")), "members"
    )
    groups = members.groupBy("label").agg(
        F.min("member").alias("group_key"), count("*").alias("group_size")
    )
    return lookup_join(members, groups, "label").drop("label")


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge to an ``other`` node, with its component's representative as ``label``.

    Each contraction round merges every node into its neighbor with the lowest random priority, which shrinks
    any graph, even a long chain, by a constant factor. Once no edges remain, labels are propagated back
    through the rounds to the original nodes.
    """
    edges = _simplify_graph(edges)
    contractions: list[DataFrame] = []
    while not contractions or edges.count():
        contractions.append(_choose_representatives(edges, seed=len(contractions)))
        edges = _simplify_graph(_relabel(edges, contractions[-1], "node", "other"))
    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = materialize(_relabel(representatives, labels, "label"), "labels")
    return labels


def _simplify_graph(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "other").alias("node"), greatest("node", "other").alias(
        "other"
    )
    return materialize(
        edges.filter(col("node") != col("other")).select(*endpoints).distinct(), "edges"
    )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = ("node", "other")
    ranked = [
        struct(
            xxhash64(lit(seed), endpoint).alias("priority"), col(endpoint).alias("name")
        )
        for endpoint in endpoints
    ]
    candidates = edges.select(
        explode(array(*endpoints)).alias("end"), least(*ranked).alias("offer")
    )
    representatives = candidates.groupBy(col("end").alias("node")).agg(
        F.min("offer")["name"].alias("label")
    )
    return materialize(representatives, "leaders")


def _relabel(materialized_df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` with their labels, leaving unlabeled nodes unchanged."""
    df = materialized_df
    row_count = materialized_df.count()
    for column in columns:
        lookup = labels.select(
            col("node").alias(column), col("label").alias("replacement")
        )
        joined = lookup_join(
            df,
            lookup,
            column,
            "left",
            plan_hot_key_splits(
                materialized_df, [column], (), KeySizes(row_count, row_count)
            ),
        )
        df = joined.withColumn(column, coalesce("replacement", column)).drop(
            "replacement"
        )
    return df
