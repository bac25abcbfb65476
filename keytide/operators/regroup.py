"""Aggregate a changelog table by a grouping key other than its primary key.

When a row changes, its old value must be retracted from one group and its new value added to another.
A row contributes to a group only while both its grouping key and its value are non-null.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, max_by, struct, when

from keytide.operators.folds import Fold
from keytide.operators.stateless import ValueFunction, explode_records
from keytide.records import drop_null_keys, log_position, to_records

ADD = "add"
SUBTRACT = "subtract"


def build_retraction_log(
    changes: DataFrame, group: ValueFunction, value: ValueFunction
) -> DataFrame:
    """Convert a table's ``changes`` into retraction and addition records keyed by group.

    Each change emits the ``step`` "subtract" with ``value(old row)`` and then "add" with ``value(new row)``,
    skipping steps with a null group or value. ``table_key`` is the changed row's key.
    """
    steps = [
        struct(
            lit(step).alias("step"),
            group(col(row_col)).alias("group"),
            value(col(row_col)).alias("value"),
        )
        for step, row_col in ((SUBTRACT, "old_value"), (ADD, "record_value"))
    ]
    new_key = col("piece.group")
    new_value = col("piece.value")
    valid_steps = explode_records(changes, array(*steps)).filter(
        new_key.isNotNull() & new_value.isNotNull()
    )
    return to_records(
        valid_steps,
        "piece.step",
        col("record_key").alias("table_key"),
        key=new_key,
        value=new_value,
    )


def apply_step_sign(value: Column) -> Column:
    """Return ``value`` for an addition in the retraction log and its negation for a subtraction."""
    return when(col("step") == ADD, value).otherwise(0 - value)


@dataclass(frozen=True)
class RetractableAggregate:
    """A user-defined aggregate that supports retraction, built from column expressions.

    ``adder(total, value)`` and ``subtractor(total, value)`` must apply an order-independent operation.
    ``combine`` is the matching Spark aggregate: ``F.sum`` for addition and subtraction, ``F.product`` for
    multiplication and division, ``F.bit_xor`` for a checksum. ``neutral`` is the operation's identity element.
    Use ``build_retracting_fold`` for other aggregates.
    """

    initial: Column
    adder: Callable[[Column, Column], Column]
    subtractor: Callable[[Column, Column], Column]
    combine: Callable[[Column], Column] = F.sum
    neutral: int | float = 0


def aggregate_table(
    records: DataFrame,
    group: ValueFunction,
    value: ValueFunction,
    aggregates: Mapping[str, RetractableAggregate],
) -> DataFrame:
    """Compute the final aggregates of a table's decoded changelog, with each group in ``record_key``.

    Additions and their retractions cancel out, so only each key's latest row has an effect. One extra row per
    group is added and retracted to carry the initial value and keep emptied groups in the result. Both kinds of
    row are found in one pass with map-side aggregation, so skewed keys and groups are not a problem.
    """
    row = struct(
        group(col("record_value")).alias("group"),
        value(col("record_value")).alias("value"),
    )
    contribution = when(row["group"].isNotNull() & row["value"].isNotNull(), row)
    duplicated_df = (
        drop_null_keys(records)
        .withColumn("row", contribution)
        .withColumn("stays", explode(lit([True, False])))
    )
    is_retained = col("stays")
    row_value = col("row.value")
    grouped = duplicated_df.groupBy(
        "stays",
        when(is_retained, col("record_key")),
        when(~is_retained, col("row.group")),
    )
    latest_df = grouped.agg(max_by("row", log_position(records)).alias("row")).filter(
        "row IS NOT NULL"
    )
    agg_exprs = []
    for name, aggregate in aggregates.items():
        retracted_total = aggregate.subtractor(
            aggregate.adder(aggregate.initial, row_value), row_value
        )
        partial_total = when(
            is_retained, aggregate.adder(lit(aggregate.neutral), row_value)
        ).otherwise(retracted_total)
        agg_exprs.append(aggregate.combine(partial_total).alias(name))
    return latest_df.groupBy(col("row.group").alias("record_key")).agg(*agg_exprs)


def build_retracting_fold(
    columns: str,
    initial: tuple,
    adder: Callable[[tuple, object], tuple],
    subtractor: Callable[[tuple, object], tuple],
    merge: Callable[[tuple, tuple], tuple] | None = None,
) -> Fold:
    """Build a ``Fold`` over a retraction log's ``step`` and ``record_value`` from any Python adder and subtractor."""

    def apply_step(state: tuple, step: str, value: object) -> tuple:
        return adder(state, value) if step == ADD else subtractor(state, value)

    return Fold(columns, initial, apply_step, merge)
