"""Vectorized token counting for SentencePiece BPE models, without encoding each text separately.

The distinct pre-tokens in a batch of texts are stored in one ragged array of symbols. Each iteration merges the
lowest-ranked pair in every pre-token at once. Pre-tokens with no merges left are counted and removed from the array.
"""

import heapq
import re
import string
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, octet_length
from sentencepiece import SentencePieceProcessor

from keytide.llm.corpus import sanitized_text
from keytide.llm.kernels import (
    BATCH_BYTES,
    apply_in_slices,
    lengths_to_offsets,
    cache_per_worker,
    split_word_chunks,
)

_SPACE_MARK = "▁"
_NO_MERGE = 2**30
# The vectorized path needs one iteration per merge, so longer pre-tokens apply the same merges with a priority queue.
_MAX_LOCKSTEP_LENGTH = 256


def count_tokens(docs: DataFrame, model_path: str, max_tokens: int = 4096) -> DataFrame:
    """Return each row's ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (``n_tokens > max_tokens``).

    Counts match the SentencePiece library without BOS and EOS tokens; a literal ``<s>`` is treated as plain text.
    Null and empty texts have 0 tokens. The model must be a BPE model with byte fallback. No shuffle is required.
    """
    model = Path(model_path).read_bytes()
    MergeTable(model).verify()
    get_merge_table = cache_per_worker(docs.sparkSession, MergeTable, model)
    token_count = apply_in_slices(
        lambda texts: get_merge_table().count(texts),
        "bigint",
        sanitized_text(),
        size=BATCH_BYTES,
    ).alias("n_tokens")
    counts_df = docs.select(
        "doc_id",
        octet_length(sanitized_text()).cast("bigint").alias("n_bytes"),
        token_count,
    )
    return counts_df.withColumn("over_limit", col("n_tokens") > max_tokens)


class MergeTable:
    """BPE merge rules as arrays. Symbols are piece ids, plus four extra ids for unknown characters of 1 to 4 bytes."""

    def __init__(self, model: bytes):
        self._library = processor = SentencePieceProcessor(model_proto=model)
        vocab_size = processor.get_piece_size()
        reserved_checks = processor.is_control, processor.is_unknown, processor.is_byte
        regular_ids = [
            piece_id
            for piece_id in range(vocab_size)
            if not any(check(piece_id) for check in reserved_checks)
        ]
        self._pieces = piece_to_id = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in regular_ids
        }
        self._marks = "".join(
            set(string.punctuation)
            - set(re.findall("(?<=[A-Za-z]).", " ".join(piece_to_id)))
        )
        self._tokens = np.concatenate([np.ones(vocab_size, np.int64), [1, 2, 3, 4]])
        self._symbol_of = vocab_size + np.digitize(
            np.arange(0x110000), [0x80, 0x800, 0x10000]
        )
        for piece, piece_id in piece_to_id.items():
            if len(piece) == 1:
                self._symbol_of[ord(piece)] = piece_id
        merges = {
            self._pair(piece_to_id[piece[:split]], piece_to_id[piece[split:]]): piece_id
            for piece, piece_id in piece_to_id.items()
            for split in range(1, len(piece))
            if piece[:split] in piece_to_id and piece[split:] in piece_to_id
        }
        # Equal scores share a rank, and ties go to the leftmost pair. The last entries are sentinels for unmergeable pairs.
        _, ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in merges.values()],
            return_inverse=True,
        )
        self._pairs = pd.Index(list(merges))
        self._ranks = np.append(ranks, _NO_MERGE)
        self._merged = np.array([*merges.values(), 0])

    def verify(self) -> None:
        """Raise ``ValueError`` for an unsupported model, such as a unigram model or one without byte fallback."""
        pieces = list(self._pieces)
        probes = [
            "\U0010fffd\U0010fffd",
            *("".join(pieces[start::997]) for start in range(50)),
        ]
        counts_match = self.count(pa.array(probes)).to_pylist() == [
            len(self._library.encode(probe)) for probe in probes
        ]
        if not counts_match or any(re.search(r"\S[ \n]", piece) for piece in pieces):
            raise ValueError(
                "only BPE models with byte fallback whose pieces stay within words are supported"
            )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        normalized = [
            self._library.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        chunks, offsets = split_word_chunks(
            pa.array(normalized, pa.string()), self._marks
        )
        encoded = chunks.dictionary_encode()
        pre_tokens = encoded.dictionary.cast(pa.string())
        indices = encoded.indices.to_numpy()
        lengths = compute.utf8_length(pre_tokens).to_numpy().astype(np.int64)
        symbols = self._symbol_of[
            np.frombuffer("".join(pre_tokens.to_pylist()).encode("utf-32-le"), "<u4")
        ]
        is_short = lengths <= _MAX_LOCKSTEP_LENGTH
        starts = lengths_to_offsets(lengths)
        counts = np.zeros_like(lengths)
        counts[is_short] = self._count_in_step(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for row in np.flatnonzero(~is_short):
            counts[row] = self._count_by_queue(
                symbols[starts[row] : starts[row + 1]].tolist()
            )
        return pa.array(np.diff(lengths_to_offsets(counts[indices])[offsets]))

    def _pair(self, left, right):
        return left * len(self._tokens) + right

    def _count_in_step(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        counts = np.zeros_like(lengths)
        active_rows = np.arange(len(lengths))
        # For each symbol, the id of the rule that merges it with the next symbol in the same row, or -1 if none.
        merge_ids = self._pairs.get_indexer(self._pair(symbols, np.roll(symbols, -1)))
        while len(active_rows):
            offsets = lengths_to_offsets(lengths)
            merge_ids[offsets[1:] - 1] = -1
            best_merges = np.minimum.reduceat(
                self._ranks[merge_ids] << 32 | np.arange(len(symbols)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < _NO_MERGE
            keep_mask = np.repeat(has_merge, lengths)
            counts[active_rows[~has_merge]] = np.diff(
                lengths_to_offsets(self._tokens[symbols[~keep_mask]])[
                    lengths_to_offsets(lengths[~has_merge])
                ]
            )
            positions = best_merges[has_merge] & 0xFFFFFFFF
            symbols[positions], keep_mask[positions + 1] = (
                self._merged[merge_ids[positions]],
                False,
            )
            symbols = symbols[keep_mask]
            merge_ids = merge_ids[keep_mask]
            active_rows = active_rows[has_merge]
            lengths = lengths[has_merge] - 1
            positions += lengths_to_offsets(lengths)[:-1] - offsets[:-1][has_merge]
            stale_positions = np.concatenate([positions - 1, positions])
            merge_ids[stale_positions] = self._pairs.get_indexer(
                self._pair(
                    symbols[stale_positions],
                    symbols.take(stale_positions + 1, mode="wrap"),
                )
            )
        return counts

    def _count_by_queue(self, symbols: list[int | None]) -> int:
        end, heap = len(symbols), []
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_merge_id(pos: int) -> int:
            if pos < 0 or symbols[pos] is None or next_pos[pos] == end:
                return -1
            pair = self._pair(symbols[pos], symbols[next_pos[pos]])
            return self._pairs.get_loc(pair) if pair in self._pairs else -1

        def push_merge(pos: int) -> None:
            if (merge_id := get_merge_id(pos)) >= 0:
                heapq.heappush(heap, int(self._ranks[merge_id]) << 32 | pos)

        for pos in range(end):
            push_merge(pos)
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if self._ranks[merge_id := get_merge_id(pos)] == rank:
                symbols[pos], symbols[next_pos[pos]] = int(self._merged[merge_id]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                push_merge(prev_pos[pos])
                push_merge(pos)
        return self._tokens[[symbol for symbol in symbols if symbol is not None]].sum()
