"""Test the binary encoding and write/read round trips of token files."""

import zlib
from collections import Counter
from itertools import accumulate, chain

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyarrow import parquet
from pyspark.errors import AnalysisException

from keytide.llm import queries
from keytide.llm.token_files import decode, encode, read_tokens, write_tokens
from tests.compare import assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, prose, load_texts_by_id


def expected_rows(texts: dict[int, str | None]) -> list[tuple]:
    tokenized_docs = sorted(brute_force.token_ids(texts).items())
    offsets = accumulate((len(ids) for _, ids in tokenized_docs), initial=0)
    return [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, ids), offset in zip(tokenized_docs, offsets)
    ]


def test_encodes_lengths_in_control_bytes_and_ranks_in_data_bytes():
    control, data = encode(
        np.array([255, 256, 65536, 2**24, 7], np.uint32), np.array([5])
    )
    assert control.to_pylist() == [bytes([0b11_10_01_00, 0])]
    assert data.to_pylist() == [bytes.fromhex("ff 0001 000001 00000001 07 00 00 00")]


@given(
    st.lists(
        st.lists(st.integers(0, 300) | st.integers(0, 2**32 - 1), max_size=11),
        max_size=6,
    )
)
def test_encode_decode_round_trip(rows):
    ranks = np.array(list(chain(*rows)), np.uint32)
    lengths = np.array([len(row) for row in rows], np.int64)
    assert decode(*encode(ranks, lengths), lengths).tolist() == ranks.tolist()


def test_token_files_are_sorted_and_round_trip(spark, tmp_path, tiny_stretches):
    texts = dict(enumerate([*map(prose, range(30)), *EDGE_CASE_TEXTS], -20)) | {
        2**63 - 1: "last",
        -(2**63): prose(0, 4000),
    }
    write_tokens(
        documents(spark, texts).repartition(4),
        queries.byte_vocabulary(),
        str(tmp_path),
        tokens_per_file=2000,
    )
    assert_rows_equal(read_tokens(spark, str(tmp_path)), expected_rows(texts))

    doc_ids_per_file = [
        parquet.read_table(path)["doc_id"].to_pylist()
        for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    assert len(doc_ids_per_file) > 5 and list(chain(*doc_ids_per_file)) == sorted(texts)
    token_counts = Counter(chain(*brute_force.token_ids(texts).values()))
    ranked_tokens = sorted(
        token_counts.items(), key=lambda entry: (-entry[1], entry[0])
    )
    assert_rows_equal(
        parquet.read_table(tmp_path / "ranks"),
        [(rank, *entry) for rank, entry in enumerate(ranked_tokens)],
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            documents(spark, ["other"]), queries.byte_vocabulary(), str(tmp_path)
        )


def test_max_files_overrides_tokens_per_file(spark, tmp_path):
    texts = dict(enumerate(map(prose, range(30))))
    write_tokens(
        documents(spark, texts),
        queries.byte_vocabulary(),
        str(tmp_path),
        tokens_per_file=1,
        max_files=3,
    )
    assert len(list(tmp_path.glob("tokens/*.parquet"))) == 3
    assert_rows_equal(read_tokens(spark, str(tmp_path)), expected_rows(texts))


def test_stored_tokens_on_sample_data(spark, small_dir):
    expected = [
        (*row[:3], zlib.crc32(row[3]))
        for row in expected_rows(load_texts_by_id(small_dir))
    ]
    assert_rows_equal(queries.stored_tokens(spark, small_dir), expected)
