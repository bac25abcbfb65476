"""Test that word-by-word encoding produces the same token IDs as the reference tokenizer does on full texts."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keytide.llm import token_ids
from keytide.llm.queries import get_tokenizer_path
from keytide.llm.token_ids import ID_TYPE, ChunkEncoder
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, prose, edge_case_text_strategy


@cache
def encoder_and_library(name: str) -> tuple[ChunkEncoder, Tokenizer]:
    tokenizer_json = Path(get_tokenizer_path(name)).read_text(encoding="utf-8")
    return ChunkEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    encoder, reference_tokenizer = encoder_and_library(name)
    actual = [
        np.frombuffer(ids, ID_TYPE).tolist()
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]
    assert actual == [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=600)
@given(st.lists(edge_case_text_strategy, max_size=4))
def test_token_ids_match_reference_on_arbitrary_text(texts):
    assert_matches_reference_tokenizer("byte_bpe_50k.json", texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_each_tokenizer_matches_reference_when_word_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(token_ids, "_MEMO_WORDS", 200)
    encoder_and_library.cache_clear()
    for seed, edge_case_text in enumerate(EDGE_CASE_TEXTS[1:]):
        assert_matches_reference_tokenizer(
            name, [edge_case_text, prose(0, 40), prose(seed, 40)]
        )
