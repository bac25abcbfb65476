"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Let ``N(g)`` be the number of open sequences with a gap of ``g`` tokens. Each piece is assigned so as to minimize the
sum of ``N(g)`` squared. This keeps many gap sizes available, so most pieces find an exact fit.
A new sequence is opened only when a piece fits no gap: pieces are processed longest first, so a gap opened just
to balance the counts would never be filled.

Pieces are hash-partitioned into groups, so every group has the corpus's length distribution regardless of the input's
sources or layout. Each task streams through its groups, longest pieces first, keeping only open sequences in memory.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    struct,
    substring,
    xxhash64,
)
from pyspark.sql.types import StructType

from keytide.llm.corpus import deduplicate_by_doc_id, sanitized_text
from keytide.llm.token_ids import ID_TYPE, Vocabulary

DOCUMENTS_PER_GROUP = 16_000

_SEQUENCES_PER_GROUP = 2**36


def split_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize deduplicated documents into rows of ``doc_id``, zero-based ``piece``, ``start``, ``length`` and ``ids``.

    Only documents with more than ``capacity`` tokens are split, and only their first piece can be shorter than that.
    A null or empty text yields one piece containing just the end token.
    """
    encoded = deduplicate_by_doc_id(docs).select(
        "doc_id", vocabulary.ids(docs.sparkSession, sanitized_text()).alias("ids")
    )
    last_index_sql = f"(length(ids) DIV {ID_TYPE.itemsize} - 1)"
    ends = expr(
        f"sequence({last_index_sql} % {capacity} + 1, {last_index_sql} + 1, {capacity})"
    )
    start = greatest(col("end") - capacity, lit(0))
    length = col("end") - start
    ids = substring(
        "ids",
        (start * ID_TYPE.itemsize + 1).cast("int"),
        (length * ID_TYPE.itemsize).cast("int"),
    )
    pieces = encoded.select("doc_id", "ids", posexplode(ends).alias("piece", "end"))
    return pieces.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        ids.alias("ids"),
    )


def pack_pieces(pieces: DataFrame, capacity: int, groups: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``. Pieces in a sequence are contiguous from offset 0.

    ``pieces`` has a row per ``doc_id`` and ``piece`` with a ``length`` from 1 to ``capacity``; other columns are
    passed through. Equal-length pieces are ordered by id, and ties between gaps go to the tightest fit, so the
    result depends only on the pieces and the number of ``groups``. Groups are distributed evenly across the
    session's shuffle partitions.
    """
    pieces = pieces.drop("sequence_id", "offset")
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("sequence_id bigint, offset bigint")]
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_group, sequences = None, None
        for batch in batches:
            assignments = np.empty((2, len(batch)), np.int64)
            for row, (group, length) in enumerate(
                zip(batch["sequence_id"].to_pylist(), batch["length"].to_pylist())
            ):
                if group != current_group:
                    current_group = group
                    sequences = OpenSequences(
                        capacity, first_id=group * _SEQUENCES_PER_GROUP
                    )
                assignments[:, row] = sequences.place(length)
            yield pa.record_batch(
                [*batch.columns[:-1], *map(pa.array, assignments)], names=schema.names
            )

    grouped = pieces.withColumn(
        "sequence_id", pmod(xxhash64("doc_id", "piece"), lit(groups))
    )
    num_partitions = min(
        groups, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    partitioned = grouped.repartitionById(
        num_partitions, col("sequence_id").cast("int")
    )
    return partitioned.sortWithinPartitions(
        "sequence_id", desc("length"), "doc_id", "piece"
    ).mapInArrow(pack_partition, schema)


def compute_group_count(
    docs: DataFrame, documents_per_group: int = DOCUMENTS_PER_GROUP
) -> int:
    """Return the group count for ``pack_pieces``. A document adds at most one open sequence, bounding task memory."""
    return docs.count() // documents_per_group + 1


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int = 1024
) -> DataFrame:
    """Split documents with ``split_into_pieces`` and assign each piece to a sequence of at most ``capacity`` tokens."""
    return pack_pieces(
        split_into_pieces(docs, vocabulary, capacity),
        capacity,
        compute_group_count(docs),
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return a row per ``sequence_id`` with its ``ids``, plus the ``doc_ids`` and ``offsets`` for attention masks."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    ).alias("ids")
    metadata_cols = col("parts.doc_id").alias("doc_ids"), col("parts.offset").alias(
        "offsets"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, *metadata_cols)
    )


class OpenSequences:
    """The partially filled sequences of one group, indexed by remaining capacity (gap)."""

    def __init__(self, capacity: int, first_id: int = 0):
        self._capacity = capacity
        self._next_id = first_id
        self._counts = np.zeros(capacity, np.int64)
        self._ids: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a sequence and return the sequence id and offset."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"a piece of length {length} cannot go into a sequence of {self._capacity}"
            )
        gap = self._best_gap(length)
        if gap == self._capacity:
            sequence_id, self._next_id = self._next_id, self._next_id + 1
        else:
            sequence_id = self._ids[gap].pop()
            self._counts[gap] -= 1
        if gap > length:
            self._ids[gap - length].append(sequence_id)
            self._counts[gap - length] += 1
        return sequence_id, self._capacity - gap

    def _best_gap(self, length: int) -> int:
        """Return the gap that minimizes the sum of squares, or the full capacity if a new sequence is needed."""
        gaps = length + np.flatnonzero(self._counts[length:])
        if not len(gaps):
            return self._capacity
        cost_deltas = (
            1
            - 2 * self._counts[gaps]
            + (gaps > length) * (2 * self._counts[gaps - length] + 1)
        )
        return int(gaps[cost_deltas.argmin()])
