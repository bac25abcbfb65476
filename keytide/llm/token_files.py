"""Compact storage for token ids, sorted by document id.

Token ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one byte. Each rank is
stored in one to four little-endian bytes. The byte lengths of four ranks are packed into one *control* byte (two
bits each, least significant first), and control bytes are stored separately from the data. This makes decoding
branchless: one table lookup per control byte gives the positions of the data bytes. A document's last group is
padded with rank 0.

A store consists of two Parquet directories, so Spark handles commits, retries and file system access:

``tokens``
    Files range-partitioned and sorted by ``doc_id``, with one row per document: ``doc_id``, ``start``,
    ``n_tokens``, ``control`` and ``data``.
``ranks``
    ``rank``, ``token_id`` and ``frequency``. It is written last, so only a complete store can be read.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from keytide.llm.corpus import deduplicate_by_doc_id, sanitized_text
from keytide.llm.kernels import (
    apply_in_slices,
    lengths_to_offsets,
    slice_by_bytes,
    to_binary,
    to_ragged,
)
from keytide.llm.token_ids import ID_TYPE, Vocabulary
from keytide.operators.running import Measure, with_running_aggregates
from keytide.session import materialize

_RANKS_SCHEMA = "rank int, token_id bigint, frequency bigint"
_TOKENS_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, control binary, data binary"
)

_GROUP_SIZE = 4
_CODE_SHIFTS = 2 * np.arange(_GROUP_SIZE, dtype=np.uint8)
# For each control byte, a mask of which of the 16 bytes of its four 32-bit ranks are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _CODE_SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def write_tokens(
    docs: DataFrame,
    vocabulary: Vocabulary,
    path: str,
    tokens_per_file: int = 2**24,
    max_files: int = 2**17,
) -> None:
    """Deduplicate ``docs`` by ``doc_id`` and write their token ids to ``path``, which must not contain a store yet.

    Null or empty text is stored as just the end-of-document id, and documents are never split across files.
    Frequency ties are broken by ascending token id. Texts are tokenized once and only the encoded form is shuffled.

    If the corpus would need more than ``max_files`` files, the file size is increased instead. This caps the file
    boundary table, which every task holds in memory, at ``16 * max_files`` bytes.
    """
    spark = docs.sparkSession
    id_type = vocabulary.narrowest_type()
    ids = vocabulary.ids(spark, sanitized_text(), id_type).alias("ids")
    tokenized = deduplicate_by_doc_id(docs).select(col("doc_id").cast("bigint"), ids)
    tokenized = tokenized.withColumn(
        "n_tokens", expr(f"length(ids) DIV {id_type.itemsize}")
    )
    tokenized = materialize(tokenized, "token-ids", compression="zstd")
    token_ids, frequencies = _rank_tokens_by_frequency(tokenized, id_type)
    rank_by_id = np.zeros(token_ids.max(initial=0) + 1, ID_TYPE)
    rank_by_id[token_ids] = np.arange(len(token_ids))
    first_doc_ids, file_starts = _compute_file_boundaries(
        tokenized, max(tokens_per_file, int(frequencies.sum()) // max_files + 1)
    )

    def encode_batch(ids: pa.Array, doc_ids: pa.Array) -> pa.Array:
        values, offsets = to_ragged(ids)
        control, data = encode(
            rank_by_id[values.view(id_type)], np.diff(offsets) // id_type.itemsize
        )
        file_index = (
            np.searchsorted(first_doc_ids, doc_ids.to_numpy(), "right").astype(np.int32)
            - 1
        )
        return pa.StructArray.from_arrays(
            [file_index, file_starts[file_index], control, data],
            ["file", "base", "control", "data"],
        )

    fields = apply_in_slices(
        encode_batch,
        "file int, base bigint, control binary, data binary",
        col("ids"),
        col("doc_id"),
    )
    encoded = tokenized.withColumn("fields", fields).select(
        "doc_id", "n_tokens", "fields.*"
    )
    running_window = (
        Window.partitionBy("file")
        .orderBy("doc_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    start = (
        col("base") + F.sum("n_tokens").over(running_window) - col("n_tokens")
    ).alias("start")
    partitioned = encoded.repartitionById(max(1, len(first_doc_ids)), "file").select(
        "*", start
    )
    ordered = partitioned.sortWithinPartitions("file", "doc_id").select(
        "doc_id", "start", "n_tokens", "control", "data"
    )
    ordered.write.parquet(f"{path}/tokens", compression="zstd")
    ranks = pa.table(
        {
            "rank": rank_by_id[token_ids].astype(np.int32),
            "token_id": token_ids,
            "frequency": frequencies,
        }
    )
    spark.createDataFrame(ranks, _RANKS_SCHEMA).coalesce(1).write.parquet(
        f"{path}/ranks"
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a store's documents as ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids``."""
    rank_rows = sorted(
        spark.read.schema(_RANKS_SCHEMA).parquet(f"{path}/ranks").collect()
    )
    token_ids = np.array([row.token_id for row in rank_rows], ID_TYPE)

    def decode_batch(data: pa.Array, control: pa.Array, lengths: pa.Array) -> pa.Array:
        return to_binary(
            token_ids[decode(control, data, lengths.to_numpy())],
            lengths_to_offsets(lengths.to_numpy()),
        )

    ids = apply_in_slices(
        decode_batch, "binary", col("data"), col("control"), col("n_tokens")
    ).alias("ids")
    return (
        spark.read.schema(_TOKENS_SCHEMA)
        .parquet(f"{path}/tokens")
        .select("doc_id", "start", "n_tokens", ids)
    )


def _rank_tokens_by_frequency(tokenized: DataFrame, id_type: np.dtype) -> np.ndarray:
    """Collect the observed token ids and their counts, most frequent first. The vocabulary size bounds the result."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for ids in (
            batch["ids"][row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["ids"])
        ):
            slice_counts = np.bincount(
                to_ragged(ids)[0].view(id_type), minlength=len(counts)
            )
            counts = slice_counts + np.pad(counts, (0, len(slice_counts) - len(counts)))
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "frequency": counts[counts > 0]}
        )

    partial_counts = tokenized.select("ids").mapInArrow(
        count_tokens, "token_id bigint, frequency bigint"
    )
    total_counts = partial_counts.groupBy("token_id").sum("frequency").collect()
    return (
        np.array(sorted(total_counts, key=lambda row: (-row[1], row[0])), np.int64)
        .reshape(-1, 2)
        .T
    )


def _compute_file_boundaries(tokenized: DataFrame, tokens_per_file: int) -> np.ndarray:
    """Return the first ``doc_id`` and ``start`` offset of each output file."""
    measures = {"end": Measure(F.sum, col("n_tokens"))}
    end_offsets = with_running_aggregates(
        tokenized.select("doc_id", "n_tokens"), [], measures, order=["doc_id"]
    )
    per_file = end_offsets.selectExpr("doc_id", "end - n_tokens AS start").groupBy(
        expr(f"start DIV {tokens_per_file}")
    )
    boundaries = per_file.agg(F.min("doc_id"), F.min("start")).collect()
    return np.array(sorted(boundaries), np.int64).reshape(-1, 3).T[1:]


def encode(ranks: np.ndarray, lengths: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode ``ranks`` as per-document control and data bytes. ``lengths`` holds each document's token count."""
    is_token, group_offsets = _compute_group_layout(lengths)
    padded = np.zeros(len(is_token), ID_TYPE)
    padded[is_token] = ranks
    length_codes = (
        sum((padded >= 256**width).view(np.uint8) for width in (1, 2, 3))
        .reshape(-1, _GROUP_SIZE)
        .T
    )
    control = sum(
        column << shift
        for column, shift in zip(length_codes, _CODE_SHIFTS, strict=True)
    )
    data = padded.view(np.uint8)[_STORED_BYTE_MASKS[control].ravel()]
    return to_binary(control, group_offsets), to_binary(
        data, lengths_to_offsets(sum(length_codes) + _GROUP_SIZE)[group_offsets]
    )


def decode(control: pa.Array, data: pa.Array, lengths: np.ndarray) -> np.ndarray:
    """Decode control and data bytes back into ranks. Inverse of ``encode``."""
    is_stored = _STORED_BYTE_MASKS[to_ragged(control)[0]].ravel()
    padded = np.zeros(len(is_stored), np.uint8)
    padded[np.flatnonzero(is_stored)] = to_ragged(data)[0]
    return padded.view(ID_TYPE)[_compute_group_layout(lengths)[0]]


def _compute_group_layout(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the non-padding slots across all groups, and each document's group offset."""
    padding = -lengths % _GROUP_SIZE
    is_token = np.repeat(
        np.tile([True, False], len(lengths)),
        np.stack([lengths, padding], axis=1).ravel(),
    )
    return is_token, lengths_to_offsets((lengths + padding) // _GROUP_SIZE)
