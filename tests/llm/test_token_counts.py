"""Test token counts against the SentencePiece library."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from keytide.llm import queries
from keytide.llm.token_counts import MergeTable, count_tokens
from tests.compare import assert_rows_equal
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_texts_by_id,
    edge_case_text_strategy,
)

MODEL_PATH = queries.get_tokenizer_path("piece_bpe_32k.model")
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=MODEL_PATH)


@pytest.fixture(scope="module")
def merges():
    return MergeTable(Path(MODEL_PATH).read_bytes())


def expected_rows(texts: dict[int, str | None]) -> list[tuple]:
    sizes = {
        doc_id: (
            len((text or "").encode()),
            len(REFERENCE_TOKENIZER.encode(text or "")),
        )
        for doc_id, text in texts.items()
    }
    return [
        (doc_id, num_bytes, num_tokens, num_tokens > 4096)
        for doc_id, (num_bytes, num_tokens) in sizes.items()
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(edge_case_text_strategy, max_size=4))
def test_token_counts_match_sentencepiece(merges, texts):
    assert merges.count(pa.array(texts, pa.string())).to_pylist() == [
        len(REFERENCE_TOKENIZER.encode(text)) for text in texts
    ]


@pytest.mark.parametrize("unit", [" ", "a", "ab", "=", "-", "the", "字", "\r", "😀"])
def test_vectorized_and_queue_merges_match_sentencepiece_on_repetitive_text(
    merges, unit
):
    texts = [unit * repeats for repeats in (*range(1, 40), 127, 255, 256, 257, 3000)]
    assert merges.count(pa.array(texts)).to_pylist() == [
        len(REFERENCE_TOKENIZER.encode(text)) for text in texts
    ]


def test_token_counts_on_edge_cases_and_at_token_limit(spark):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " ".join(["a"] * 4096),
                " ".join(["a"] * 4097),
                prose(1, 50_000),
            ]
        )
    )
    assert_rows_equal(
        count_tokens(documents(spark, texts), MODEL_PATH), expected_rows(texts)
    )


def test_token_counts_on_sample_data(spark, small_dir):
    assert_rows_equal(
        queries.token_counts(spark, small_dir),
        expected_rows(load_texts_by_id(small_dir)),
    )
