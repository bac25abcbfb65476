"""Test that packing stores every token exactly once, without gaps, in a near-minimal number of sequences."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from keytide.llm import queries
from keytide.llm.packing import (
    OpenSequences,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, prose, load_texts_by_id


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that each sequence is contiguous from offset 0 and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        sequences[sequence_id].append((offset, length))
    for offsets, lengths in (
        zip(*pieces, strict=True) for pieces in sequences.values()
    ):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    return len(sequences)


def expected_pieces(texts: dict[int, str | None], capacity: int = 1024) -> list[tuple]:
    rows = []
    for doc_id, token_ids in brute_force.token_ids(texts).items():
        for piece_index, end in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, end - capacity)
            rows.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    end - start,
                    zlib.crc32(np.array(token_ids[start:end], "<u4")),
                )
            )
    return rows


@given(st.lists(st.integers(1, 12), max_size=60))
def test_placement_minimizes_sum_of_squares(lengths):
    def sum_squared_gap_counts(gaps: dict[int, int]) -> int:
        return sum(count**2 for gap, count in Counter(gaps.values()).items() if gap)

    sequences, gaps = OpenSequences(12), {}
    for length in lengths:
        candidate_costs = [
            sum_squared_gap_counts({**gaps, candidate_id: gap - length})
            for candidate_id, gap in gaps.items()
            if gap >= length
        ]
        sequence_id, offset = sequences.place(length)
        assert offset == 12 - gaps.get(sequence_id, 12) and (
            sequence_id in gaps
        ) == bool(candidate_costs)
        gaps[sequence_id] = 12 - offset - length
        assert not candidate_costs or sum_squared_gap_counts(gaps) == min(
            candidate_costs
        )


def test_groups_use_disjoint_sequences_and_ignore_input_partitioning(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, 0, rng.choice([50, rng.randint(1, 100)])) for doc_id in range(3000)
    ]
    pieces_df = spark.createDataFrame(rows, "doc_id bigint, piece int, length bigint")
    packed_df = pack_pieces(pieces_df, 100, groups=3)
    assert (
        validate_and_count_sequences(packed_df, 100)
        <= 1.03 * sum(row[2] for row in rows) / 100
    )
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(5), 100, groups=3), collect_rows(packed_df)
    )


def test_groups_sharing_a_partition_are_packed_independently(spark):
    pieces_df = spark.range(2000).selectExpr(
        "id AS doc_id", "0 AS piece", "id * 37 % 100 + 1 AS length"
    )
    packed_df = pack_pieces(pieces_df, 100, groups=50)
    assert packed_df.selectExpr("spark_partition_id()").distinct().count() == 8

    packers = [OpenSequences(100, first_id=group_id << 36) for group_id in range(50)]
    expected = []
    for row in (
        pieces_df.selectExpr("*", "pmod(xxhash64(doc_id, piece), 50)")
        .orderBy(-pieces_df.length, "doc_id")
        .collect()
    ):
        expected.append((*row[:3], *packers[row[3]].place(row.length)))
    assert_rows_equal(packed_df, expected)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="length 13"):
        OpenSequences(12).place(13)


def test_document_tokens_round_trip_through_packed_sequences(spark):
    texts = dict(
        enumerate([*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127, prose(1, 3000)])
    )
    packed_df = pack_documents(
        documents(spark, texts), queries.byte_vocabulary(), 64
    ).cache()
    assert_rows_equal(
        packed_df.selectExpr("doc_id", "piece", "start", "length", "crc32(ids)"),
        expected_pieces(texts, 64),
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    reconstructed = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        reconstructed[row.doc_id] += sequences[row.sequence_id][row.offset :][
            : row.length
        ].tolist()
    assert reconstructed == brute_force.token_ids(texts) and len(
        sequences
    ) == validate_and_count_sequences(packed_df, 64)


def test_packing_is_near_optimal_on_sample_data(spark, medium_dir):
    packed_df = queries.packed_pieces(spark, medium_dir).cache()
    expected = expected_pieces(load_texts_by_id(medium_dir))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed_df, 1024)
        <= 1.005 * sum(row[3] for row in expected) / 1024
    )
