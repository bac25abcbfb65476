"""Near-duplicate detection with SimHash, using a grid index over the fingerprints' bit counts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments' popcounts.
Flipping a bit moves the point one step, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. Each point is replicated to all grid cells within half the maximum
distance, so any two points in range share a cell. These candidate pairs are then verified by Hamming distance.

Only distinct fingerprints are indexed, so exact duplicates add no cost to the grid search.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from keytide.llm.corpus import deduplicate_by_doc_id, sanitized_text
from keytide.llm.kernels import apply_in_slices
from keytide.operators.components import label_connected_components
from keytide.operators.skew import lookup_join, plan_hot_key_splits
from keytide.session import materialize

_BITS = 64
_HASH_SEED = 42
_HASHES_AT_ONCE = 2**16 - 1


@dataclass(frozen=True)
class SimHashConfig:
    """Similarity and search settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle.
        max_distance: Maximum Hamming distance between near-duplicate fingerprints.
        segment_bits: 2, 4, 8, 16 or 32. Narrower segments mean more cells per fingerprint but fewer false
            candidates: at 2 bits, two unrelated fingerprints map to the same point with probability 1 in 4e13.
        crowd: Cells with more fingerprints than this are subdivided by a second grid. Neither this nor
            ``segment_bits`` changes the result.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segment_bits: int = 2
    crowd: int = 256

    def __post_init__(self):
        if self.segment_bits not in (2, 4, 8, 16, 32):
            raise ValueError("segment_bits must be 2, 4, 8, 16 or 32")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash of a non-null text: the bits set in more than half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than a shingle is treated as a
    single shingle, and a text with no words has fingerprint 0.
    """

    def hash_text(text_bytes: bytes) -> bytes:
        words = text_bytes.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
        bit_counts = np.zeros(_BITS, np.int64)
        num_shingles = 0
        while len(chunk := np.fromiter(islice(hashes, _HASHES_AT_ONCE), "<u8")):
            bit_counts += (
                np.unpackbits(chunk.view(np.uint8))
                .reshape(-1, _BITS)
                .sum(axis=0, dtype=np.uint16)
            )
            num_shingles += len(chunk)
        return np.packbits(2 * bit_counts > num_shingles).tobytes()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(hash_text, texts.cast(pa.binary()).to_pylist())), "<i8"
            )
        )

    return apply_in_slices(hash_batch, "bigint", text)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Deduplicate documents by ``doc_id`` and return each one's ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest ``doc_id`` in the document's connected component, including its own. Null, empty
    and blank texts all have fingerprint 0 and are matched like any other text.
    """
    return _compute_groups(deduplicate_by_doc_id(docs), config)


def drop_near_copies(
    docs: DataFrame, config: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group from ``find_near_duplicate_groups``, with all columns."""
    docs = deduplicate_by_doc_id(docs)
    duplicates_df = materialize(
        _compute_groups(docs, config).filter("doc_id != component_id").select("doc_id"),
        "near-copies",
    )
    return docs.join(
        duplicates_df, docs["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def _compute_groups(docs: DataFrame, config: SimHashConfig) -> DataFrame:
    fingerprints_df = docs.select(
        "doc_id",
        fingerprint(sanitized_text(), config.shingle_words).alias("fingerprint"),
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    first_ids_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "first-ids",
    )
    labels_df = label_connected_components(
        find_near_duplicate_pairs(first_ids_df, config)
    ).withColumnRenamed("node", "fingerprint")
    labelled_df = first_ids_df.join(labels_df, "fingerprint", "left").withColumn(
        "label", coalesce("label", "fingerprint")
    )
    labelled_df = materialize(labelled_df, "labelled-fingerprints")
    component_ids_df = labelled_df.groupBy("label").agg(
        F.min("first_id").alias("component_id")
    )
    components_df = lookup_join(labelled_df, component_ids_df, "label").select(
        "fingerprint", "component_id"
    )
    return lookup_join(fingerprints_df, components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def find_near_duplicate_pairs(df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Return all ``fingerprint`` pairs ``node < other`` within the maximum distance. Pairs may be duplicated.

    Duplicate fingerprints count once but are shuffled to the same task, so deduplicate large groups beforehand.
    """
    shared_df = materialize(
        _filter_shared_cells(assign_grid_cells(df, config), config.crowd), "grid"
    )
    # The second grid offsets the segment boundaries by one bit. Fingerprints that match in both grids are
    # nearly identical, so even adversarial collisions are spread across subcells.
    rotated = shiftleft("fingerprint", 1).bitwiseOR(
        shiftrightunsigned("fingerprint", _BITS - 1)
    )
    subdivided_df = _explode_to_nearby_cells(
        shared_df.filter("is_crowded"), "subcell", rotated, config
    )
    cells_df = (
        shared_df.filter("NOT is_crowded")
        .withColumn("subcell", lit(0).cast("bigint"))
        .unionByName(subdivided_df)
    )
    left, right = (
        cells_df.select("cell", "subcell", col("fingerprint").alias(name))
        for name in ("node", "other")
    )
    is_near_duplicate = (
        bit_count(col("node").bitwiseXOR(col("other"))) <= config.max_distance
    )
    return (
        left.join(right, ["cell", "subcell"])
        .filter("node < other")
        .filter(is_near_duplicate)
        .select("node", "other")
    )


def assign_grid_cells(df: DataFrame, config: SimHashConfig) -> DataFrame:
    """Explode each distinct ``fingerprint`` into one row per nearby ``cell``, using all shuffle partitions.

    Without the explicit repartition, Spark would size tasks by their input, although each fingerprint expands to
    about 49 rows.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fingerprints_df = (
        df.select("fingerprint").repartition(num_partitions, "fingerprint").distinct()
    )
    return _explode_to_nearby_cells(fingerprints_df, "cell", col("fingerprint"), config)


def _filter_shared_cells(cells_df: DataFrame, crowd: int) -> DataFrame:
    """Keep rows whose cell has more than one fingerprint, and add an ``is_crowded`` flag.

    Hot cells are flagged as crowded without being counted, which avoids shuffling all their rows to a single task.
    """
    is_hot = plan_hot_key_splits(cells_df, ["cell"]).is_hot()
    counted_df = cells_df.filter(~is_hot).withColumn(
        "visitors", count("*").over(Window.partitionBy("cell"))
    )
    non_hot_df = (
        counted_df.filter("visitors > 1")
        .withColumn("is_crowded", col("visitors") > crowd)
        .drop("visitors")
    )
    return non_hot_df.unionByName(
        cells_df.filter(is_hot).withColumn("is_crowded", lit(True))
    )


def _explode_to_nearby_cells(
    df: DataFrame, cell_col: str, bits: Column, config: SimHashConfig
) -> DataFrame:
    """Replicate each row for every cell within half the maximum distance of the grid point for ``bits``.

    The cell is stored in ``cell_col`` as one integer, with each coordinate packed into its segment's bit range.
    """
    radius = (config.max_distance + 1) // 2
    width = config.segment_bits
    shifts = range(0, _BITS, width)
    mask = 2**width - 1
    popcounts = (
        bit_count(shiftrightunsigned(bits, shift).bitwiseAND(mask)).cast("bigint")
        for shift in shifts
    )
    df = df.withColumn(
        cell_col, reduce(lambda a, b: a.bitwiseOR(b), map(shiftleft, popcounts, shifts))
    )
    deltas = [(0, 0), *((shift, step) for shift in shifts for step in (-1, 1))]
    deltas_expr = expr(
        f"inline(array({', '.join(f'struct({shift}, {step})' for shift, step in deltas)}))"
    )
    coord_sql = f"(shiftrightunsigned({cell_col}, shift) & {mask}L)"
    for hop in range(radius):
        exploded_df = df.select("*", deltas_expr.alias("shift", "step")).filter(
            f"{coord_sql} + step BETWEEN 0 AND {width}"
        )
        neighbors_df = exploded_df.withColumn(
            cell_col,
            expr(f"{cell_col} ^ shiftleft({coord_sql} ^ ({coord_sql} + step), shift)"),
        )
        df = (
            neighbors_df.drop("shift", "step").distinct()
            if hop
            else neighbors_df.drop("shift", "step")
        )
    return df
