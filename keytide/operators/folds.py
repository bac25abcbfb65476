"""Fold each key's values in log order with a user-defined Python function.

Rows stream through the function in Arrow batches, so memory use does not grow with a key's row count.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit, row_number, struct
from pyspark.sql.types import StructType

from keytide.operators.skew import HotKeySplits, plan_hot_key_splits
from keytide.records import order_columns


@dataclass(frozen=True)
class Fold:
    """An order-sensitive aggregate whose state is a tuple.

    Attributes:
        columns: The state schema as a DDL string.
        initial: The state before a key's first row.
        step: ``step(state, *values)`` returns the state after the next row.
        merge: ``merge(left, right)`` combines the states of two consecutive non-empty runs of rows,
            each folded from ``initial``. If provided, a hot key is folded by many tasks in parallel.
            Otherwise a single task processes all of the key's rows sequentially.
    """

    columns: str
    initial: tuple
    step: Callable[..., tuple]
    merge: Callable[[tuple, tuple], tuple] | None = None


def fold_from_reducer(
    result_ddl: str,
    reducer: Callable[[Any, Any], Any],
    merge: Callable[[Any, Any, int], Any] | None = None,
) -> Fold:
    """Build a fold that starts from a key's first value and applies ``reducer(result, value)`` to the rest.

    Its state is ``value_count`` and the column defined by ``result_ddl``. ``merge`` takes the results of two
    consecutive runs and the length of the second.
    """

    def step(state: tuple, value: Any) -> tuple:
        count, result = state
        return count + 1, reducer(result, value) if count else value

    def merge_states(left: tuple, right: tuple) -> tuple:
        return left[0] + right[0], merge(left[1], right[1], right[0])

    return Fold(
        f"value_count bigint, {result_ddl}",
        (0, None),
        step,
        merge_states if merge else None,
    )


def fold_final(
    df: DataFrame, key: str, value_cols: Sequence[str], fold: Fold
) -> DataFrame:
    """Return one row per key with its final state."""
    order_cols = order_columns(df)
    splits = _plan_fold_splits(df, key, fold)
    states = _apply_fold(
        _build_fold_input(df, key, value_cols, fold, splits),
        [key, "_stretch"],
        order_cols,
        value_cols,
        fold,
        final=True,
    )
    if splits.cuts:
        states = _apply_fold(states, [key], ["_stretch"], [], fold, final=True)
    return states.select(key, "_state.*")


def fold_changelog(
    df: DataFrame,
    key: str,
    value_cols: Sequence[str],
    fold: Fold,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Return ``df`` with the key's running state after each row.

    ``opening`` holds the per-key states to resume from, in the format returned by ``fold_final``.
    """
    order_cols = order_columns(df)
    splits = _plan_fold_splits(df, key, fold)
    fold_input = _build_fold_input(df, key, df.columns, fold, splits, opening)
    if splits.cuts:
        partial_states = _apply_fold(
            fold_input.filter(splits.is_hot()),
            [key, "_stretch"],
            order_cols,
            value_cols,
            fold,
            final=True,
        )
        cumulative_states = _apply_fold(
            partial_states, [key], ["_stretch"], [], fold, final=False
        )
        seeds = cumulative_states.withColumn(
            "_state", lag("_state").over(Window.partitionBy(key).orderBy("_stretch"))
        )
        fold_input = fold_input.unionByName(
            seeds.filter(col("_state").isNotNull()), allowMissingColumns=True
        )
    folded = _apply_fold(
        fold_input, [key, "_stretch"], order_cols, value_cols, fold, final=False
    )
    return folded.filter(col("log_offset").isNotNull()).select(*df.columns, "_state.*")


def _plan_fold_splits(df: DataFrame, key: str, fold: Fold) -> HotKeySplits:
    return (
        plan_hot_key_splits(df, [key], order_columns(df))
        if fold.merge
        else HotKeySplits([key])
    )


def _build_fold_input(
    df: DataFrame,
    key: str,
    selected_cols: Sequence[str],
    fold: Fold,
    splits: HotKeySplits,
    opening: DataFrame | None = None,
) -> DataFrame:
    """Union the data rows, which have a null ``_state``, with any seed rows, which have a state but no log position."""
    state_type = StructType.fromDDL(fold.columns)
    columns = dict.fromkeys([key, *order_columns(df), *selected_cols])
    fold_input = df.select(*columns, lit(None).cast(state_type).alias("_state"))
    if opening is not None:
        seeds = opening.select(key, struct(*state_type.names).alias("_state"))
        fold_input = fold_input.unionByName(seeds, allowMissingColumns=True)
    return splits.number(fold_input, "_stretch")


def _apply_fold(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    fold: Fold,
    *,
    final: bool,
) -> DataFrame:
    """Set ``_state`` to the group's running state after each row. If ``final``, return only each group's last state."""

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = fold.initial
        for batch in batches:
            states = []
            columns = (
                batch[name].to_pylist() for name in ("_is_first", "_state", *value_cols)
            )
            for is_first, input_state, *values in zip(*columns, strict=True):
                if input_state is None:
                    state = fold.step(fold.initial if is_first else state, *values)
                elif is_first:
                    state = tuple(input_state.values())
                else:
                    state = fold.merge(state, tuple(input_state.values()))
                states.append(state)
            state_index = batch.schema.get_field_index("_state")
            folded_batch = batch.set_column(
                state_index, "_state", pa.array(states, batch["_state"].type)
            )
            yield folded_batch.filter(batch["_is_last"]) if final else folded_batch

    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    boundary_flags = {
        "_is_first": row_number().over(window) == 1,
        "_is_last": lead(lit(0)).over(window).isNull(),
    }
    flagged = df.withColumns(boundary_flags).sortWithinPartitions(
        *group_cols, *order_cols
    )
    folded = flagged.mapInArrow(fold_partition, flagged.schema)
    return (
        folded.select(*group_cols, "_state") if final else folded.drop(*boundary_flags)
    )
