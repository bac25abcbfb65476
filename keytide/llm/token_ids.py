"""Tokenize text into token ids with the ``tokenizers`` library.

Ids are packed into binary values as little-endian unsigned 32-bit integers. Read them with
``numpy.frombuffer(ids, ID_TYPE)``.
"""

import json
import re
import string
from dataclasses import dataclass
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from keytide.llm.kernels import (
    apply_in_slices,
    lengths_to_offsets,
    cache_per_worker,
    to_binary,
    to_ragged,
    split_word_chunks,
)
from keytide.llm.memo import DirectMappedCache

ID_TYPE = np.dtype("<u4")

_MEMO_WORDS = 2**21
_WORDS_PER_CALL = 16
# Latin letters with an optional leading space, which the pre-tokenizer regex never splits.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# A separator character and its byte-level token. No longer token contains it, so BPE never merges across it.
_SEPARATOR, _SEPARATOR_TOKEN = "\0", "Ā"


@dataclass(frozen=True)
class Vocabulary:
    """The path to a tokenizer's JSON file and the end-of-document id. Only the submitting process reads the file."""

    path: str
    end_id: int = 2

    def ids(
        self, spark: SparkSession, text: Column, id_type: np.dtype = ID_TYPE
    ) -> Column:
        """Tokenize non-null ``text`` and append ``end_id``, without truncating or adding other special tokens."""
        get_encoder = cache_per_worker(
            spark, ChunkEncoder, Path(self.path).read_text(encoding="utf-8"), id_type
        )
        end_id_bytes = np.array(self.end_id, id_type).tobytes()

        def encode(texts: pa.Array) -> pa.Array:
            return compute.binary_join_element_wise(
                get_encoder().encode(texts), end_id_bytes, b""
            )

        return apply_in_slices(encode, "binary", text)

    def narrowest_type(self) -> np.dtype:
        """Return the smallest unsigned dtype that can hold every token id."""
        max_id = max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())
        return np.min_scalar_type(max_id).newbyteorder("<")


class ChunkEncoder:
    """Tokenizes each distinct word once if the tokenizer encodes words independently, otherwise each full text."""

    def __init__(self, tokenizer_json: str, id_type: np.dtype = ID_TYPE):
        self._id_type = id_type
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(tokenizer_json))
        self._merger = Tokenizer(self._tokenizer.model)
        self._merger.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._marks = "".join(set(string.punctuation) - set(added_token_chars))
        vocab = self._tokenizer.get_vocab()
        self._bytes_of = np.zeros(max(vocab.values()) + 1, np.int64)
        self._bytes_of[list(vocab.values())] = [len(token) for token in vocab]
        self._memo = DirectMappedCache(_MEMO_WORDS)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        if not self._by_word:
            ids_per_text = (
                _ids(self._tokenizer, [text]).astype(self._id_type)
                for text in texts.to_pylist()
            )
            return pa.array([ids.tobytes() for ids in ids_per_text], pa.binary())
        chunks, offsets = split_word_chunks(texts, self._marks)
        dict_encoded = chunks.dictionary_encode()
        data, starts = to_ragged(
            self._memo.results(self._encode_words, dict_encoded.dictionary).take(
                dict_encoded.indices
            )
        )
        return to_binary(data, starts[offsets])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = np.array(
            compute.match_substring_regex(words.cast(pa.string()), _PLAIN_WORD)
        )
        ids = pa.concat_arrays(
            [
                self._split_and_merge(words.filter(~is_plain)),
                self._merge(words.filter(is_plain)),
            ]
        )
        return ids.take(np.argsort(np.argsort(is_plain, stable=True)))

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode words that need no splitting by passing them to the BPE model as one string, which halves the time."""
        ids = _ids(
            self._merger, [_SEPARATOR.join(batch) for batch in _batch_words(words)]
        )
        return self._per_word(
            ids[ids != self._merger.token_to_id(_SEPARATOR_TOKEN)], words
        )

    def _split_and_merge(self, words: pa.Array) -> pa.Array:
        return self._per_word(
            _ids(self._tokenizer, _batch_words(words), is_pretokenized=True), words
        )

    def _per_word(self, ids: np.ndarray, words: pa.Array) -> pa.Array:
        """Split ``ids`` by word using byte offsets, since a word's tokens cover exactly its bytes."""
        offsets = np.searchsorted(
            lengths_to_offsets(self._bytes_of[ids]), to_ragged(words)[1]
        )
        return to_binary(ids.astype(self._id_type), offsets)


def _batch_words(words: pa.Array) -> list[tuple[str, ...]]:
    return list(
        batched(words.cast(pa.string()).to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
    )


def _ids(tokenizer: Tokenizer, inputs: list, **options) -> np.ndarray:
    encodings = (
        tokenizer.encode_batch_fast([sequence], add_special_tokens=False, **options)[0]
        for sequence in inputs
    )
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), ID_TYPE
    )


def _encodes_words_independently(config: dict) -> bool:
    """Return whether a text and its ``split_word_chunks`` encode to the same ids, as with plain byte-level BPE."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    unsupported_options = (
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
        "dropout",
    )
    if (
        config.get("normalizer")
        or model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        return False
    if sum(_SEPARATOR_TOKEN in token for token in model["vocab"]) != 1:
        return False
    return all(char in model["vocab"] for char in ByteLevel.alphabet()) and all(
        re.fullmatch("<[!-~]+>", token["content"])
        and not (token["lstrip"] or token["rstrip"] or token["single_word"])
        for token in config["added_tokens"]
    )
