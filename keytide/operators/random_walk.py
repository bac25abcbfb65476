"""Weighted PageRank: the stationary distribution of a random walk over weighted edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, inline, lit, struct, when

from keytide.operators.skew import lookup_join, plan_hot_key_splits
from keytide.session import materialize

_ITERATIONS_PER_CHECKPOINT = 4
# Auxiliary state for teleports. Node states are prefixed with a plus sign, so they cannot collide with it.
_TELEPORT_STATE = "jumping"


def compute_stationary_distribution(
    edges: DataFrame, damping: float, tolerance: float = 1e-9
) -> DataFrame:
    """Return each ``node`` with its ``weight_out``, ``weight_in`` and stationary probability ``share``.

    ``edges`` has string columns ``source`` and ``target`` and a positive ``weight``. With probability ``damping``
    the walk follows an edge chosen by weight; otherwise, or at a dangling node, it teleports to a random node.

    Teleports go through one auxiliary state, so each power iteration is a join and an aggregation with no
    global sum. Each iteration scales the error by at most ``damping``, so the latest change bounds the
    remaining error. Iteration stops once that bound, summed over all nodes, is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    edges = materialize(edges.select("source", "target", "weight"), "walk-edges")
    endpoints = array(
        struct(
            col("source").alias("node"),
            col("weight").alias("leaving"),
            lit(0).alias("arriving"),
        ),
        struct(
            col("target").alias("node"),
            lit(0).alias("leaving"),
            col("weight").alias("arriving"),
        ),
    )
    weights = F.sum("leaving").alias("weight_out"), F.sum("arriving").alias("weight_in")
    nodes = edges.select(inline(endpoints)).groupBy("node").agg(*weights)
    nodes = materialize(nodes.withColumn("state", expr("'+' || node")), "walk-nodes")
    transitions = materialize(_build_transitions(edges, nodes, damping), "walk-moves")
    splits = plan_hot_key_splits(transitions, ["state"])
    masses = edges.sparkSession.range(1).select(
        lit(_TELEPORT_STATE).alias("state"), lit(1.0).alias("mass")
    )
    contraction_factor = damping**_ITERATIONS_PER_CHECKPOINT
    l1_delta = 1.0
    total_node_mass = 0.0
    while (
        total_node_mass is not None
        and l1_delta * contraction_factor
        > tolerance * (1 - contraction_factor) * total_node_mass
    ):
        next_masses = masses
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            contributions = lookup_join(
                transitions, next_masses, "state", stretches=splits
            )
            next_masses = contributions.groupBy(col("next").alias("state")).agg(
                expr("sum(mass * chance) AS mass")
            )
        previous_masses = masses.withColumnRenamed("mass", "before")
        masses = materialize(next_masses, "walk-masses")
        convergence_exprs = (
            "sum(abs(mass - coalesce(before, 0)))",
            f"sum(mass) FILTER (WHERE state != '{_TELEPORT_STATE}')",
        )
        l1_delta, total_node_mass = (
            masses.join(previous_masses, "state", "left")
            .selectExpr(*convergence_exprs)
            .first()
        )
    distribution = nodes.join(masses, "state").withColumn(
        "share", col("mass") / total_node_mass
    )
    return distribution.select("node", "weight_out", "weight_in", "share")


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Build the transition probabilities (``chance``) from ``state`` to ``next``.

    Every state can transition to the teleport state, including the teleport state itself.
    """
    teleport = lit(_TELEPORT_STATE)
    weighted_edges = lookup_join(
        edges.withColumnRenamed("source", "node"), nodes, "node"
    )
    edge_transitions = weighted_edges.select(
        "state", expr("'+' || target"), damping * col("weight") / col("weight_out")
    )
    to_teleport = nodes.select(
        "state", teleport, when(col("weight_out") > 0, 1 - damping).otherwise(1.0)
    )
    from_teleport = nodes.select(
        teleport, "state", lit(damping / max(1, nodes.count()))
    )
    self_loop = edges.sparkSession.range(1).select(teleport, teleport, lit(1 - damping))
    return (
        edge_transitions.union(to_teleport)
        .union(from_teleport)
        .union(self_loop)
        .toDF("state", "next", "chance")
        .hint("rebalance")
    )
