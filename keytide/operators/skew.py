"""Mitigate data skew so that a hot key does not cause a straggler task.

Order-dependent operations on a key, such as a running total, cannot use random salting. A hot key's rows
are instead divided into *splits*: contiguous ranges of its sort order, each a fraction of a shuffle
partition. Operators process all splits in parallel and link them through one partial aggregate each.
Other keys are not split and incur no overhead.

Split boundaries are chosen from a small sample, as in range partitioning. They only distribute the work:
every row is processed, and any choice of boundaries gives the same result.

A task sorts all the keys and splits it receives, so the plan also specifies the number of partitions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import array, broadcast, col, expr, get, lit, when, xxhash64

# A key with fewer rows than this is never split, because a single task processes it faster.
HOT_ROWS_SETTING = "spark.keytide.hotKey.minRows"
# Partitions are added until they hold no more rows than this on average. A hot key would fill a quarter of one.
TASK_ROWS_SETTING = "spark.keytide.rowsPerTask"

_DEFAULT_HOT_ROWS = 50_000
_DEFAULT_TASK_ROWS = 500_000
# Together these three bound the sample at about a million rows of a few integers each.
_MAX_HOT_KEYS = 2**14
_MIN_SPLITS_PER_HOT_KEY = 4
_SAMPLES_PER_SPLIT = 16


def _key_hash(keys: Sequence[str]) -> Column:
    return xxhash64(lit(0), *keys)


def group_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``group_cols``.

    Their hash comes first because Spark sorts fastest on an eight-byte prefix, which keys often share.
    """
    return Window.partitionBy(_key_hash(group_cols), *group_cols)


@dataclass(frozen=True)
class HotKeySplits:
    """A plan for splitting hot keys. Each boundary in ``cuts`` is a key hash followed by ``order`` column values.

    ``partitions`` is the required number of shuffle partitions, or None if Spark's default is sufficient.
    """

    keys: Sequence[str]
    order: Sequence[str] = ()
    cuts: Sequence[tuple[int, ...]] = ()
    partitions: int | None = None

    def is_hot(self) -> Column:
        """Return whether a row belongs to a hot key."""
        hashes = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary[0] for boundary in self.cuts})
        )
        hash_args = ", ".join(["0", *(f"`{key}`" for key in self.keys)])
        # A SQL string sends thousands of hashes to the JVM in one call instead of one call each.
        return expr(f"xxhash64({hash_args}) IN ({hashes})") if hashes else lit(False)

    def number(self, df: DataFrame, output_col: str, *position: Column) -> DataFrame:
        """Add ``output_col`` with the split index of each row, or of the given ``position`` within the row's key.

        A key's splits are numbered consecutively in sort order; a null position falls in the first. The
        binary search over the boundaries is unrolled so that it stays in generated code.
        """
        if not self.cuts:
            return df.withColumn(output_col, lit(0))
        # Use a scalar subquery: as a literal, the boundaries for a large cluster would take minutes to optimize.
        boundaries = df.sparkSession.createDataFrame(
            pa.table({"cuts": [list(self.cuts)]})
        ).scalar()
        search_key = col("_place")
        split_index = col(output_col)
        search_key_expr = when(
            self.is_hot(), array(_key_hash(self.keys), *(position or self.order))
        )
        df = df.withColumns({"_place": search_key_expr, output_col: lit(0)})
        for bit in reversed(range(len(self.cuts).bit_length())):
            # Setting bits instead of adding avoids overflow checks, which would make the code too long for the JIT.
            reaches_boundary = search_key >= get(
                boundaries, split_index.bitwiseOR(2**bit - 1)
            )
            df = df.withColumn(
                output_col,
                when(reaches_boundary, split_index.bitwiseOR(2**bit)).otherwise(
                    split_index
                ),
            )
        return df.drop("_place")

    def spread(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Repartition ``df`` into ``partitions``, replacing the shuffle that ``group_window(group_cols)`` would cause.

        Spark never adds partitions on its own, and coalesces them by their compressed size, which can be
        a tenth of the memory needed to sort them.
        """
        return (
            df.repartition(self.partitions, _key_hash(group_cols), *group_cols)
            if self.partitions
            else df
        )


@dataclass(frozen=True)
class KeySizes:
    """The total row count and the row count of the most frequent key."""

    total: int
    busiest: int


def plan_hot_key_splits(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = (),
    sizes: KeySizes | None = None,
) -> HotKeySplits:
    """Detect the hot keys in ``df`` and choose split boundaries on the leading integer columns of ``order``.

    This scans ``df`` twice, so pass a cheap input: stored or cached rows, or the raw topic that contains
    them. Passing ``sizes`` saves one scan, or both if no key is hot. Order columns must not be null.
    """
    conf = df.sparkSession.conf
    dtypes = dict(df.dtypes)
    order = list(takewhile(lambda name: dtypes[name] in ("int", "bigint"), order))
    total_rows = sizes.total if sizes else df.count()
    min_rows = int(conf.get(HOT_ROWS_SETTING, str(_DEFAULT_HOT_ROWS)))
    shuffle_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    required_partitions = math.ceil(
        total_rows / int(conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    )
    # When Spark coalesces small partitions, it keeps one per core.
    guaranteed_partitions = min(
        shuffle_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    partitions = (
        max(shuffle_partitions, required_partitions)
        if required_partitions > guaranteed_partitions
        else None
    )
    hot_threshold = max(
        1,
        min_rows,
        total_rows // _MAX_HOT_KEYS,
        total_rows // (partitions or shuffle_partitions) // 4,
    )
    if (sizes.busiest if sizes else total_rows) <= hot_threshold:
        return HotKeySplits(keys, order, partitions=partitions)
    stride = min(_SAMPLES_PER_SPLIT, math.ceil(hot_threshold / _MIN_SPLITS_PER_HOT_KEY))
    sample_threshold = _MIN_SPLITS_PER_HOT_KEY * stride
    sample = (
        df.select(_key_hash(keys), *order)
        .sample(fraction=min(1.0, sample_threshold / hot_threshold), seed=0)
        .collect()
    )
    boundaries = set()
    for _, key_group in groupby(sorted(map(tuple, sample)), key=lambda row: row[0]):
        if len(key_samples := list(key_group)) > sample_threshold:
            boundaries.update(key_samples[stride::stride])
    return HotKeySplits(keys, order, sorted(boundaries), partitions)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    how: str = "inner",
    stretches: HotKeySplits | None = None,
) -> DataFrame:
    """Perform a skew-aware inner or left join with ``lookup_df``, which must have one row per ``join_key``.

    Hot keys use a broadcast join to avoid a shuffle. The broadcast holds one row per hot key, so its size
    is bounded by the number of splits. The remaining rows use a regular join.
    """
    stretches = stretches or plan_hot_key_splits(df, [join_key])
    if not stretches.cuts:
        return df.join(lookup_df, join_key, how)
    is_hot = stretches.is_hot()
    hot_joined_df = df.filter(is_hot).join(
        broadcast(lookup_df.filter(is_hot)), join_key, how
    )
    return hot_joined_df.unionByName(df.filter(~is_hot).join(lookup_df, join_key, how))
