"""Size-bounded sharding with extendible hashing, using only DataFrame operations.

A bucket holds the documents whose id hashes share a bit prefix. Only buckets over the byte limit are split on the
next bit, so as the corpus grows, a document stays in its shard until that shard itself splits.

A bucket id is its prefix with a leading 1 bit: the root is 1, and the children of ``b`` are ``2b`` and ``2b + 1``.
The *directory* maps each prefix at a given depth (a ``slot``) to the ``shard`` that covers it. One pass over the
document sizes resolves many levels; the few slots that are still oversized are split further on the next page.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    substr,
    xxhash64,
)

from keytide.llm.corpus import deduplicate_by_doc_id
from keytide.session import materialize

SHARD_BYTES = 32 * 2**20

_HASH_BITS = 62
_MAX_PAGE_BITS = 24


@dataclass(frozen=True)
class ShardDirectory:
    """An extendible hashing directory. Each page is a depth and a materialized ``slot`` to ``shard`` lookup table."""

    pages: list[tuple[int, DataFrame]]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``shard_id`` column. ``docs`` must be the documents this directory was planned for."""
        df = docs.drop("shard_id").select(
            struct("*").alias("row"), _hash_address().alias("address")
        )
        for depth, page_df in self.pages:
            entries_df = page_df.select(
                col("slot").alias(f"slot_{depth}"), col("shard").alias(f"shard_{depth}")
            )
            df = df.join(
                entries_df, _directory_slot(depth) == col(f"slot_{depth}"), "left"
            )
        return df.select(
            "row.*",
            coalesce(*(f"shard_{depth}" for depth, _ in self.pages)).alias("shard_id"),
        )


def text_bytes() -> Column:
    """Return the document size used for sharding: the text length in bytes, or 0 for null."""
    return coalesce(octet_length("text"), lit(0)).cast("bigint")


def hash_prefix(shard_id: Column) -> Column:
    """Return a shard's hash prefix as a bit string."""
    return substr(F.bin(shard_id), lit(2))


def assign_shards(docs: DataFrame, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Deduplicate documents by ``doc_id`` and add a ``shard_id``, keeping all other columns.

    No shard exceeds ``max_bytes``, except that a single oversized document gets its own shard. Only ids are hashed,
    so sources and duplicate texts do not skew the assignment. Texts are not shuffled as long as the directory is small.
    """
    docs = deduplicate_by_doc_id(docs)
    return plan_directory(docs, max_bytes).assign(docs)


def write_shards(docs: DataFrame, path: str, max_bytes: int = SHARD_BYTES) -> DataFrame:
    """Write each shard from ``assign_shards`` as one Parquet file sorted by id, and return a DataFrame over them."""
    assigned_df = assign_shards(docs, max_bytes)
    sorted_df = assigned_df.repartition("shard_id").sortWithinPartitions(
        "shard_id", "doc_id"
    )
    sorted_df.write.parquet(path, partitionBy="shard_id")
    return docs.sparkSession.read.schema(assigned_df.schema).parquet(path)


def plan_directory(docs: DataFrame, max_bytes: int) -> ShardDirectory:
    """Build the shard directory. Document ids must be unique."""
    if max_bytes < 1:
        raise ValueError("max_bytes must be positive")
    pending_df = materialize(
        docs.select(_hash_address().alias("address"), text_bytes().alias("bytes")),
        "sizes",
    )
    pages = []
    resolved_depth = -1
    largest_bytes = pending_df.agg(F.sum("bytes")).first()[0] or 0
    is_oversized = _must_split(col("bytes"), col("lowest"), col("highest"), max_bytes)
    while largest_bytes is not None:
        depth = min(
            _HASH_BITS,
            resolved_depth
            + min(_MAX_PAGE_BITS, (largest_bytes // max_bytes).bit_length() + 2),
        )
        agg_exprs = (
            F.sum("bytes").alias("bytes"),
            F.min("address").alias("lowest"),
            F.max("address").alias("highest"),
        )
        slots_df = materialize(
            pending_df.groupBy(_directory_slot(depth).alias("slot")).agg(*agg_exprs),
            "slots",
        )
        pages.append(
            (
                depth,
                materialize(
                    _build_page(slots_df, depth - resolved_depth, max_bytes),
                    "directory",
                ),
            )
        )
        oversized_df = slots_df.filter(is_oversized)
        pending_df = pending_df.join(
            oversized_df.select("slot"),
            _directory_slot(depth) == col("slot"),
            "left_semi",
        )
        resolved_depth = depth
        largest_bytes = oversized_df.agg(F.max("bytes")).first()[0]
    return ShardDirectory(pages)


def _build_page(slots_df: DataFrame, levels: int, max_bytes: int) -> DataFrame:
    """Map slots to shards: the buckets within ``levels`` tree levels that need no split but whose parent does."""
    agg_exprs = {
        "bytes": F.sum("bytes"),
        "lowest": F.min("lowest"),
        "highest": F.max("highest"),
    }
    exploded_df = slots_df.withColumn(
        "height", explode(sequence(lit(0), lit(levels - 1)))
    )
    buckets = exploded_df.groupBy(
        "height", F.expr("shiftright(slot, height)").alias("shard")
    )
    buckets = buckets.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    sibling_window = Window.partitionBy(shiftright("shard", 1))
    bucket_exists = (col("shard") == 1) | _must_split(
        *(expr.over(sibling_window) for expr in agg_exprs.values()), max_bytes
    )
    shards_df = buckets.withColumn(
        "is_shard", bucket_exists & ~_must_split(*map(col, agg_exprs), max_bytes)
    ).filter("is_shard")
    covered_slots = "sequence(shiftleft(shard, height), shiftleft(shard, height) | (shiftleft(1L, height) - 1))"
    return shards_df.selectExpr(f"explode({covered_slots}) AS slot", "shard")


def _must_split(
    size: Column, min_address: Column, max_address: Column, max_bytes: int
) -> Column:
    return (size > max_bytes) & (min_address != max_address)


def _hash_address() -> Column:
    return shiftrightunsigned(
        xxhash64(col("doc_id").cast("bigint")), 64 - _HASH_BITS
    ).bitwiseOR(2**_HASH_BITS)


def _directory_slot(depth: int) -> Column:
    return shiftright("address", _HASH_BITS - depth)
