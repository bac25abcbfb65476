"""Compute the maximum over a group's active rows after each insertion and retraction.

A maximum cannot be retracted by subtraction. Instead, each row is modeled as an offset interval, and the
result at an offset is the maximum value of the intervals covering it. Hot groups are divided into
splits. Each split receives the intervals that start or end inside it, plus a single *baseline*: the
maximum value of the intervals that span it entirely.

Each task runs a sweep line over its splits in sorted Arrow batches. Between batches it retains
only the intervals that could still become the maximum: those that end after every higher-valued interval.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lead,
    lit,
    row_number,
    when,
)

from keytide.operators.skew import HotKeySplits, plan_hot_key_splits

_MIN_OFFSET = -(2**63)
_MAX_OFFSET = 2**63 - 1


def compute_active_maximum(lifetimes: DataFrame) -> DataFrame:
    """Return one row per group and offset where an interval starts or ends, with the ``max_value`` as of that offset.

    ``lifetimes`` has the group in ``record_key``, a finite double in ``record_value``, and the bounds
    ``log_offset`` (inclusive, null for pre-existing rows) and ``to_offset`` (exclusive, null while the row is
    active). It is scanned several times, so it should be materialized. ``max_value`` is null when the group is empty.
    """
    endpoints = lifetimes.select(
        "record_key", explode(array("log_offset", "to_offset")).alias("at")
    )
    splits = plan_hot_key_splits(
        endpoints.where("at IS NOT NULL"), ["record_key"], ["at"]
    )
    intervals = lifetimes.withColumn(
        "last", coalesce(col("to_offset") - 1, lit(_MAX_OFFSET))
    )
    intervals = splits.number(intervals, "starts_in", col("log_offset"))
    intervals = splits.number(intervals, "ends_in", coalesce("to_offset", "last"))
    # Emit start and end events per interval. If it ends in a later split, also reopen it at the start of that split.
    events_expr = """inline(array(
        struct(starts_in AS stretch, log_offset AS at, record_value AS value),
        struct(nvl2(to_offset, ends_in, NULL) AS stretch, to_offset AS at, NULL AS value),
        struct(nvl2(to_offset, nullif(ends_in, starts_in), NULL) AS stretch, NULL AS at, record_value AS value)))"""
    events = intervals.selectExpr("record_key", "last", events_expr).where(
        "stretch IS NOT NULL"
    )
    if splits.cuts:
        events = events.unionByName(
            _build_baseline_intervals(intervals, splits), allowMissingColumns=True
        )
    window = Window.partitionBy("record_key", "stretch").orderBy("at")
    should_emit = col("at").isNotNull() & ~lead("at").over(window).eqNullSafe(col("at"))
    flagged = events.withColumns(
        {"is_first": row_number().over(window) == 1, "is_shown": should_emit}
    )
    ordered = flagged.sortWithinPartitions("record_key", "stretch", "at")
    return ordered.mapInArrow(
        _sweep_maxima, "log_offset bigint, record_key string, max_value double"
    )


def _build_baseline_intervals(intervals: DataFrame, splits: HotKeySplits) -> DataFrame:
    """Build one unbounded interval per split of a hot group, with the maximum value of the intervals spanning it."""
    start_split = col("starts_in") + 1
    stop_split = col("ends_in") + col("to_offset").isNull().cast("int")
    # As in a sparse table, two overlapping spans of power-of-two length cover any range. A group with n splits
    # has at most n log n such spans, which bounds the input to a single task.
    length = when(
        stop_split > start_split,
        F.pow(lit(2), F.length(F.bin(stop_split - start_split)) - 1).cast("int"),
    )
    spans = (
        intervals.where(splits.is_hot())
        .withColumn("length", length)
        .withColumn(
            "first",
            explode(
                when(col("length") > 0, array(start_split, stop_split - col("length")))
            ),
        )
        .groupBy("record_key", "first", "length")
        .agg(F.max("record_value").alias("value"))
    )
    baselines = spans.groupBy("record_key").applyInPandas(
        _compute_split_baselines, "record_key string, stretch int, value double"
    )
    return baselines.withColumn("last", lit(_MAX_OFFSET))


def _compute_split_baselines(key: tuple, spans: pd.DataFrame) -> pd.DataFrame:
    min_split = spans["first"].min()
    starts = spans["first"].to_numpy() - min_split
    stops = starts + spans["length"].to_numpy()
    baselines = compute_covering_maximum(
        stops.max(), starts, stops, spans["value"].to_numpy()
    )
    split_ids = min_split + np.arange(len(baselines))
    return pd.DataFrame(
        {"record_key": key[0], "stretch": split_ids, "value": baselines}
    ).dropna()


def _sweep_maxima(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    values = np.empty(0)
    last_offsets = np.empty(0, np.int64)
    for batch in batches:
        is_first = batch["is_first"].to_numpy(zero_copy_only=False)
        maxima = np.empty(len(batch))
        for begin, end in pairwise(
            sorted({0, *np.flatnonzero(is_first).tolist(), len(batch)})
        ):
            rows = batch[begin:end]
            carryover_count = 0 if is_first[begin] else len(values)
            offsets = rows["at"].fill_null(_MIN_OFFSET).to_numpy()
            values = np.concatenate(
                [values[:carryover_count], rows["value"].to_numpy(zero_copy_only=False)]
            )
            last_offsets = np.concatenate(
                [last_offsets[:carryover_count], rows["last"].to_numpy()]
            )
            starts = np.maximum(0, np.arange(-carryover_count, len(rows)))
            stops = np.maximum(
                starts, np.searchsorted(offsets, last_offsets, side="right")
            )
            maxima[begin:end] = compute_covering_maximum(
                len(rows), starts, stops, values
            )
            is_active = (stops == len(rows)) & ~np.isnan(values)
            values, last_offsets = _prune_dominated_intervals(
                values[is_active], last_offsets[is_active]
            )
        columns = {"log_offset": batch["at"], "record_key": batch["record_key"]}
        yield pa.record_batch(
            {**columns, "max_value": pa.array(maxima, from_pandas=True)}
        ).filter(batch["is_shown"])


def _prune_dominated_intervals(
    values: np.ndarray, last_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep only the intervals whose value exceeds that of every interval ending later."""
    order = np.lexsort((values, last_offsets))[::-1]
    candidate_indices = order[
        np.unique(np.maximum.accumulate(values[order]), return_index=True)[1]
    ]
    return values[candidate_indices], last_offsets[candidate_indices]


def compute_covering_maximum(
    size: int, starts: np.ndarray, stops: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """For each index below ``size``, return the maximum value whose range [start, stop) covers it, or NaN if none does.

    ``maxima[i]`` represents the span of the current width starting at ``i``. Each range is applied at the
    largest power-of-two width that fits inside it, and each span pushes its value down to its two halves.
    """
    maxima = np.full(size, np.nan)
    lengths = stops - starts
    for level in reversed(range(int(size).bit_length())):
        width = 1 << level
        maxima[width:] = np.fmax(maxima[width:], maxima[: size - width])
        level_mask = lengths >> level == 1
        with np.errstate(invalid="ignore"):
            np.fmax.at(maxima, starts[level_mask], values[level_mask])
            np.fmax.at(maxima, stops[level_mask] - width, values[level_mask])
    return maxima
