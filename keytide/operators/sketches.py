"""Fixed-size, mergeable sketches for approximate counting."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    hll_sketch_agg,
    lit,
    pmod,
    posexplode,
    when,
    xxhash64,
)

# 2**14 registers: at most 8 KB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate values into a HyperLogLog sketch, hashing them first because the sketch ignores empty strings."""
    return hll_sketch_agg(xxhash64(value), _HLL_PRECISION)


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch stored as a table of at most ``depth * width`` counters.

    It never underestimates. The probability of overestimating by more than ``e / width`` of the total
    item count is at most ``exp(-depth)``.
    """

    depth: int = 5
    width: int = 2**16

    def __post_init__(self) -> None:
        if not 0 < self.depth * self.width <= 2**22:
            raise ValueError(
                "a sketch must have between 1 and 2**22 counters, so that it can be broadcast"
            )

    def build(self, df: DataFrame, item_col: str) -> DataFrame:
        """Compute the non-zero counters (``lane``, ``slot``, ``total``) for the values of ``item_col``."""
        counts_df = df.groupBy(item_col).count()
        cells_df = counts_df.select(
            posexplode(self._slots(item_col)).alias("lane", "slot"), "count"
        )
        return cells_df.groupBy("lane", "slot").agg(F.sum("count").alias("total"))

    def estimate(self, sketch_df: DataFrame, df: DataFrame, item_col: str) -> DataFrame:
        """Return each distinct value of ``item_col`` with its ``count_estimate``."""
        cells_df = (
            df.select(item_col)
            .distinct()
            .select(item_col, posexplode(self._slots(item_col)).alias("lane", "slot"))
        )
        joined_df = cells_df.join(broadcast(sketch_df), ["lane", "slot"], "left")
        return joined_df.groupBy(item_col).agg(
            F.min(coalesce("total", lit(0))).alias("count_estimate")
        )

    @staticmethod
    def item_count(sketch_df: DataFrame) -> int:
        """Return the exact number of items in the sketch; each ``lane`` counts every item once."""
        return sketch_df.filter(col("lane") == 0).agg(F.sum("total")).first()[0] or 0

    def _slots(self, item_col: str) -> Column:
        return array(
            *(
                pmod(xxhash64(lit(hash_index), item_col), lit(self.width))
                for hash_index in range(self.depth)
            )
        )


def find_frequent_items(
    weighted_df: DataFrame, item_col: str, weight_col: str, capacity: int
) -> DataFrame:
    """Build a Misra-Gries summary of at most ``capacity`` rows from weighted items and earlier summaries.

    The weight of the heaviest item beyond the capacity is subtracted from all weights. Regardless of the
    number of merges, an item is undercounted by at most ``1 / (capacity + 1)`` of the total weight ever seen.
    """
    totals_df = weighted_df.groupBy(item_col).agg(F.sum(weight_col).alias(weight_col))
    top_items_df = totals_df.orderBy(desc(weight_col), item_col).limit(capacity + 1)
    global_window = Window.partitionBy()
    decrement = when(
        count("*").over(global_window) > capacity, F.min(weight_col).over(global_window)
    ).otherwise(0)
    return top_items_df.withColumn(weight_col, col(weight_col) - decrement).filter(
        col(weight_col) > 0
    )
