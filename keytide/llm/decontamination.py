"""Benchmark decontamination using approximate substring matching.

If an item occurs with at most ``k`` edits and is split into ``k + 1`` pieces, at least one piece matches exactly
(pigeonhole principle). An Aho-Corasick automaton finds the exact hits for all pieces, and Myers' bit-parallel
algorithm computes the edit distance around them. Short pieces produce false positives, so verification has two
stages. By the same principle, some run of ``r`` adjacent pieces has fewer than ``r`` edits; a run fits in a machine
word, so this check is vectorized over the hits with NumPy. Only candidates that pass are compared with the full item.
Neither stage produces false negatives.

Items are broadcast in blocks of bounded size, so documents are never shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline_outer, size, xxhash64

from keytide.llm.corpus import sanitized_text
from keytide.llm.kernels import apply_in_slices, lengths_to_offsets, cache_per_worker
from keytide.operators.running import Measure, with_running_aggregates
from keytide.session import materialize

_MATCH_FIELDS = ("item_id", "distance", "budget")
_WORD_BITS = 64
_PIECES_PER_RUN = 4
# Runs are compared by code point modulo this number, which keeps lookup tables small and can only lower a distance.
_SYMBOL_CLASSES = 64
_HITS_PER_BATCH = 2**14


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching benchmark items. Matching is case-insensitive and normalizes whitespace.

    Attributes:
        error_percent: Edit budget (character insertions, deletions and substitutions) as a percentage of item length.
        min_chars: Minimum item length. Shorter items are skipped because they would match by chance.
        block_chars: Maximum item characters a task holds in memory, exceeded by at most one item. A larger
            benchmark takes one pass over the documents per block, with the same result.
    """

    error_percent: int = 10
    min_chars: int = 20
    block_chars: int = 4_000_000

    def __post_init__(self):
        if not 0 <= self.error_percent < 100 or self.min_chars < 1:
            raise ValueError(
                "error_percent must be from 0 to 99 and min_chars at least 1"
            )


def find_benchmark_matches(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per match between a document row and one of the benchmark ``items`` (``item_id``, ``text``).

    ``distance`` is the minimum edit distance between the item and any substring of the text, at most ``budget``.
    Null and empty texts never match, on either side. Item rows are deduplicated, and null ids are passed through.
    """
    match_dfs = (
        docs.select("doc_id", inline_outer(matches))
        for matches in _matches_by_block(items, config)
    )
    return reduce(DataFrame.unionByName, match_dfs).filter("distance IS NOT NULL")


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_benchmark_matches`` finds no match, preserving all columns."""
    for block_idx, matches in enumerate(_matches_by_block(items, config)):
        # Materialize the remaining documents so that each block runs in its own stage and no task holds two blocks.
        docs = (materialize(docs, "uncontaminated") if block_idx else docs).filter(
            size(matches) == 0
        )
    return docs


def _matches_by_block(items: DataFrame, config: MatchConfig) -> Iterator[Column]:
    """Yield an array column of each text's matches per block of items. Always yields at least one column."""
    items = items.select(
        col("item_id").cast("bigint"), sanitized_text().alias("text")
    ).distinct()
    hashed = items.withColumn("place", xxhash64("item_id", "text"))
    cumulative = with_running_aggregates(
        hashed,
        [],
        {"reach": Measure(F.sum, F.length("text") + 1)},
        order=["place", "text"],
    )
    blocks = materialize(
        cumulative.withColumn("block", expr(f"reach DIV {config.block_chars}")),
        "benchmark",
    )
    for block_id in sorted(
        row.block for row in blocks.select("block").distinct().collect()
    ) or [0]:
        block_items = [
            tuple(row)
            for row in blocks.filter(col("block") == block_id)
            .select("item_id", "text")
            .collect()
        ]
        get_index = cache_per_worker(
            items.sparkSession,
            PieceIndex,
            block_items,
            config.error_percent,
            config.min_chars,
        )
        fields = ", ".join(f"{name} bigint" for name in _MATCH_FIELDS)
        yield apply_in_slices(
            lambda texts, get_index=get_index: get_index().matches(texts),
            f"array<struct<{fields}>>",
            sanitized_text(),
        )


def normalize_text(text: str) -> str:
    """Case-fold ``text`` and collapse its whitespace so that items and documents can be compared."""
    return " ".join(text.casefold().split())


def _myers_distances[T](eq_masks: Iterable[T], length: T, all_ones: T) -> Iterator[T]:
    """Yield, for each text position, the minimum edit distance between a pattern and a substring ending there.

    ``eq_masks`` holds one bitmask per position, marking the pattern characters equal to the text character.
    ``all_ones`` has all ``length`` bits set. Values are either arbitrary-width Python integers, or arrays of
    64-bit words for vectorized searches.
    """
    # v_pos/v_neg and h_pos/h_neg mark the +1/-1 vertical and horizontal deltas of the edit distance matrix.
    v_pos = all_ones
    v_neg = all_ones ^ all_ones
    distance = length
    high_bit = length - 1
    for eq_mask in eq_masks:
        diag_zero = (((eq_mask & v_pos) + v_pos) ^ v_pos) | eq_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        distance = distance + (h_pos >> high_bit & 1) - (h_neg >> high_bit & 1)
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_ones
        v_neg = h_pos << 1 & diag_zero & all_ones
        yield distance


def min_substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    masks = defaultdict(int)
    for position, char in enumerate(pattern):
        masks[char] |= 1 << position
    return min(
        _myers_distances(
            map(masks.__getitem__, text), len(pattern), (1 << len(pattern)) - 1
        ),
        default=len(pattern),
    )


class PieceIndex:
    """Search index over the pieces of one block of benchmark items."""

    def __init__(
        self, items: list[tuple[int | None, str]], error_percent: int, min_chars: int
    ):
        normalized = ((item_id, normalize_text(text)) for item_id, text in items)
        self._items = [
            (item_id, text, len(text) * error_percent // 100)
            for item_id, text in normalized
            if len(text) >= min_chars
        ]
        piece_indices_by_text = defaultdict(list)
        pieces = []
        runs = []
        masks = []
        for item_idx, (_, text, budget) in enumerate(self._items):
            bounds = [
                len(text) * piece_idx // (budget + 1) for piece_idx in range(budget + 2)
            ]
            pieces_per_run = max(1, min(_PIECES_PER_RUN, _WORD_BITS // (bounds[1] + 1)))
            for run_pieces in np.array_split(
                range(budget + 1), budget // pieces_per_run + 1
            ):
                run_start = bounds[run_pieces[0]]
                run_text = text[run_start : bounds[run_pieces[-1] + 1]][:_WORD_BITS]
                for piece_idx in run_pieces:
                    piece_indices_by_text[
                        text[bounds[piece_idx] : bounds[piece_idx + 1]]
                    ].append(len(pieces))
                    pieces.append((item_idx, len(runs), bounds[piece_idx + 1] - 1))
                runs.append((run_start, len(run_text), len(run_pieces) - 1))
                masks.append(np.zeros(_SYMBOL_CLASSES, np.uint64))
                np.bitwise_or.at(
                    masks[-1],
                    _encode_symbols(run_text),
                    1 << np.arange(len(run_text), dtype=np.uint64),
                )
        self._pieces = np.array(pieces)
        self._runs = np.array(runs)
        self._masks = np.array(masks)
        self._automaton = ahocorasick.Automaton()
        for piece_text, piece_indices in piece_indices_by_text.items():
            self._automaton.add_word(piece_text, piece_indices)
        self._automaton.make_automaton()

    def matches(self, texts: pa.Array) -> pa.Array:
        """Return, for each text, the items that match within their edit budgets."""
        texts = [normalize_text(text) for text in texts.to_pylist()]
        results = [[] for _ in texts]
        for (text_idx, item_idx), starts in sorted(self._likely_starts(texts).items()):
            item_id, pattern, budget = self._items[item_idx]
            windows = _merged(
                (max(0, start - budget), start + len(pattern) + budget)
                for start in sorted(starts)
            )
            distance = min(
                min_substring_edit_distance(pattern, texts[text_idx][start:end])
                for start, end in windows
            )
            if distance <= budget:
                results[text_idx].append((item_id, distance, budget))
        return pa.array(
            results, pa.list_(pa.struct([(name, pa.int64()) for name in _MATCH_FIELDS]))
        )

    def _likely_starts(self, texts: list[str]) -> dict[tuple[int, int], set[int]]:
        """Map (text index, item index) to candidate item start offsets, from piece hits that pass the run check."""
        joined = "\n".join(texts)
        offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        symbols = _encode_symbols(joined)
        candidate_starts = defaultdict(set)
        exact_hits = self._automaton.iter(joined) if self._items else ()
        hits = chain.from_iterable(
            (end, piece_idx)
            for end, piece_indices in exact_hits
            for piece_idx in piece_indices
        )
        while len(
            hit_batch := np.fromiter(islice(hits, 2 * _HITS_PER_BATCH), np.int64)
        ):
            item_indices, run_indices, piece_ends = self._pieces[hit_batch[1::2]].T
            starts = hit_batch[::2] - piece_ends
            text_indices = np.searchsorted(offsets, hit_batch[::2], "right") - 1
            candidates = np.stack(
                [text_indices, item_indices, starts - offsets[text_indices]], axis=1
            )[self._run_is_close(symbols, run_indices, starts)]
            for text_idx, item_idx, start in candidates.tolist():
                candidate_starts[text_idx, item_idx].add(start)
        return candidate_starts

    def _run_is_close(
        self, symbols: np.ndarray, run_indices: np.ndarray, item_starts: np.ndarray
    ) -> np.ndarray:
        run_starts, lengths, budgets = self._runs[run_indices].T
        window_starts = item_starts + run_starts - budgets
        num_bits = lengths.astype(np.uint64)
        steps = range((lengths + 2 * budgets).max())
        eq_masks = (
            self._masks[run_indices, symbols.take(window_starts + step, mode="clip")]
            for step in steps
        )
        return (
            reduce(
                np.minimum,
                _myers_distances(
                    eq_masks, num_bits, ~np.uint64(0) >> (_WORD_BITS - num_bits)
                ),
            )
            <= budgets
        )


def _encode_symbols(text: str) -> np.ndarray:
    return (np.frombuffer(text.encode("utf-32-le"), "<u4") % _SYMBOL_CLASSES).astype(
        np.uint8
    )


def _merged(windows: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping windows, which must be sorted in ascending order."""
    merged = []
    for start, end in windows:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = end
        else:
            merged.append([start, end])
    return merged
