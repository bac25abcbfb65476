"""Per-key running aggregates: the changelog of a count, sum, maximum or minimum."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    desc_nulls_first,
    lit,
    max_by,
    when,
)

from keytide.functions import amounts
from keytide.operators.skew import HotKeySplits, group_window, plan_hot_key_splits
from keytide.records import order_columns


@dataclass(frozen=True)
class Measure:
    """An aggregate of ``value`` that can also merge its own partial results, such as sum, min or max."""

    aggregate: Callable[[Column], Column]
    value: Column


def row_count() -> Measure:
    """Return a measure that counts rows."""
    return Measure(F.sum, lit(1).cast("bigint"))


def count_where(condition: Column) -> Measure:
    """Return a measure that counts the rows where ``condition`` is true."""
    return Measure(F.sum, condition.eqNullSafe(True).cast("bigint"))


def value_at_max(position_col: str, value: Column) -> Measure:
    """Return a measure of ``value`` at the greatest ``position_col``, which must name another max measure."""
    return Measure(lambda values: max_by(values, position_col), value)


AMOUNT_COLUMNS = f"exact_amount {amounts.DECIMAL_TYPE}, vast_amount double"


def amount_measures(amount: Column) -> dict[str, Measure]:
    """Return measures for the exact and oversized parts of a monetary sum, named as in ``AMOUNT_COLUMNS``."""
    return {
        "exact_amount": Measure(F.sum, amounts.exact_part(amount)),
        "vast_amount": Measure(F.sum, amounts.vast_part(amount)),
    }


def finalize_amount() -> Column:
    """Combine the results of ``amount_measures`` into a rounded total."""
    return amounts.rounded_total(col("exact_amount"), col("vast_amount"))


BALANCE_COLUMNS = f"{AMOUNT_COLUMNS}, vast_count bigint"


def balance_measures(amount: Column, sign: Column) -> dict[str, Measure]:
    """Return retractable ``amount_measures``: ``sign`` is 1 for an addition and -1 for a retraction."""
    oversized_count = Measure(
        F.sum,
        when(amounts.exceeds_decimal_limit(amount), sign).otherwise(0).cast("bigint"),
    )
    return {**amount_measures(sign * amount), "vast_count": oversized_count}


def finalize_balance() -> Column:
    """Combine the results of ``balance_measures`` into a rounded total.

    Floating-point residue is discarded once all oversized amounts have been retracted.
    """
    oversized_amount = when(col("vast_count") != 0, col("vast_amount")).otherwise(0.0)
    return amounts.rounded_total(col("exact_amount"), oversized_amount)


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Return one row per key with the final value of each measure."""
    return df.groupBy(*keys).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )


def combine(
    partials_df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Merge partial results of the measures into one row per key."""
    return aggregate_by_key(
        partials_df,
        keys,
        {
            name: Measure(measure.aggregate, col(name))
            for name, measure in measures.items()
        },
    )


def with_measure_inputs(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    opening: DataFrame | None = None,
) -> DataFrame:
    """Add each measure's input column, then append the ``opening`` keys and results with other columns null."""
    inputs_df = df.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    return (
        inputs_df
        if opening is None
        else inputs_df.unionByName(
            opening.select(*keys, *measures), allowMissingColumns=True
        )
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    *,
    order: Sequence[str] | None = None,
    opening: DataFrame | None = None,
    include_self: bool = True,
    backward: bool = False,
    stretches: HotKeySplits | None = None,
) -> DataFrame:
    """Add the per-key running value of each measure to every row.

    This is a skew-aware window aggregate: no task processes an entire hot key. Each split of a hot key
    is its own window partition, starting with a seed row that aggregates the preceding splits. The rows
    are shuffled once, into a number of partitions that scales with the row count.

    Args:
        keys: The grouping columns; if empty, the measures run over all rows.
        order: Non-null sort columns, starting with integer columns. Defaults to log order.
        opening: Initial state (keys and measures) from earlier rows, one row per key.
        include_self: Whether the window frame includes the current row.
        backward: Aggregate the following rows instead of the preceding ones.
        stretches: Hot-key splits precomputed on a cheaper form of ``df``.
    """
    if backward and opening is not None:
        raise ValueError(
            "opening values belong before the rows, so they cannot be carried backward"
        )
    order = order or order_columns(df)
    stretches = stretches or plan_hot_key_splits(df, keys, order)
    sort_direction = desc_nulls_first if backward else asc_nulls_first

    def accumulate(
        input_df: DataFrame,
        partition_cols: Sequence[str],
        order_cols: Sequence[str],
        frame_end: int,
    ) -> DataFrame:
        window = (
            group_window(partition_cols)
            .orderBy(*map(sort_direction, order_cols))
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return input_df.withColumns(
            {
                name: measure.aggregate(col(name)).over(window)
                for name, measure in measures.items()
            }
        )

    # Seed rows have null order columns, so they sort first and can be filtered out afterwards.
    seeded_df = with_measure_inputs(df, keys, measures, opening)
    group_cols = list(keys)
    if stretches.cuts:
        group_cols.append("_stretch")
        seeded_df = stretches.number(seeded_df, "_stretch")
        partials_df = combine(
            seeded_df.filter(stretches.is_hot()), group_cols, measures
        )
        seeded_df = seeded_df.unionByName(
            accumulate(partials_df, keys, ["_stretch"], -1), allowMissingColumns=True
        )
    running_df = accumulate(
        stretches.spread(seeded_df, group_cols),
        group_cols,
        order,
        0 if include_self else -1,
    )
    return running_df.filter(col(order[0]).isNotNull()).drop("_stretch")
