"""Text quality filtering using rule-based statistics and an isolation forest.

Two fixed rules reject texts that are too short or too repetitive. No other thresholds need manual tuning: a forest
is trained on the statistics of documents labelled good, and the anomaly threshold is calibrated from the labels.
Only the statistics are shuffled, never the texts.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col

from keytide.llm.corpus import bounded_sample, sanitized_text
from keytide.llm.isolation_forest import IsolationForest
from keytide.llm.kernels import build_byte_mask, apply_in_slices, to_ragged
from keytide.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WINDOW_WORDS = 3
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": string.punctuation,
}
STATISTICS = (
    *(
        "n_words",
        "word_chars",
        "n_repeat_words",
        "n_letterless_words",
        "n_lines",
        "n_dup_lines",
    ),
    *_CHARACTER_CLASSES,
)
# Model features as (numerator, denominator) pairs. Length is excluded: long texts are outliers but not low quality.
_RATIO_FEATURES = (
    ("n_words", "word_chars"),
    ("n_symbols", "n_words"),
    ("n_letterless_words", "n_words"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_capitals", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_punctuation", "word_chars"),
)
_THRESHOLD_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the maximum accepted anomaly score. If ``forest`` is None, every score is 0."""

    forest: IsolationForest | None
    threshold: float = 1.0

    def verdicts(self, statistics: pa.Array) -> pa.Array:
        """Return the ``kept`` flag and ``anomaly_score`` (0 to 1) for each ``rule_statistics`` struct."""
        scores = (
            self.forest.scores(_compute_ratios(statistics))
            if self.forest
            else np.zeros(len(statistics))
        )
        is_kept = ~np.array(statistics.field("base_failed")) & (
            scores <= self.threshold
        )
        return pa.StructArray.from_arrays([is_kept, scores], ["kept", "anomaly_score"])

    def judge(self, stats_df: DataFrame) -> DataFrame:
        """Add a ``verdict`` struct column computed from the ``statistics`` column."""

        def score_batch(statistics: pa.Array) -> pa.Array:
            return self.verdicts(statistics)

        return stats_df.withColumn(
            "verdict",
            arrow_udf(score_batch, "kept boolean, anomaly_score double")("statistics"),
        )


def rule_statistics(text: Column) -> Column:
    """Return a struct of ``STATISTICS`` for a non-null text, splitting words on ASCII whitespace.

    ``word_chars`` counts code points. ``n_repeat_words`` counts words covered by a trigram that occurs more than
    once in the text. ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``base_failed`` is true if the text is too short or too repetitive.
    """
    return apply_in_slices(
        _compute_text_statistics,
        "".join(f"{name} bigint, " for name in STATISTICS) + "base_failed boolean",
        text,
    )


def score_quality(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Return ``doc_id``, ``STATISTICS``, ``base_failed``, ``kept`` and ``anomaly_score`` for each row.

    Null and empty texts have no words and fail the base rules. Identical texts get the same result regardless of
    their ids. See ``fit_quality`` for how the model is trained.
    """
    stats_df = compute_document_statistics(docs)
    return (
        fit_quality(stats_df, labels, **fit_kwargs)
        .judge(stats_df)
        .select("doc_id", "statistics.*", "verdict.*")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, **fit_kwargs) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all columns.

    Statistics are computed twice to avoid shuffling the texts in a join.
    """
    model = fit_quality(compute_document_statistics(docs), labels, **fit_kwargs)
    return docs.where(
        apply_in_slices(
            lambda texts: model.verdicts(_compute_text_statistics(texts)).field("kept"),
            "boolean",
            sanitized_text(),
        )
    )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return a materialized DataFrame of each row's ``doc_id`` and ``statistics``."""
    return materialize(
        docs.select("doc_id", rule_statistics(sanitized_text()).alias("statistics")),
        "statistics",
    )


def fit_quality(
    stats_df: DataFrame, labels: DataFrame, trees: int = 100, rows_per_tree: int = 256
) -> QualityModel:
    """Fit a model on the ``stats_df`` rows that pass the base rules, using ``labels`` (``doc_id``, ``quality`` 1 or 0).

    The forest is trained on at most ``trees * rows_per_tree`` good rows. The threshold minimizes misclassifications
    over *all* labelled rows; ties resolve to the middle candidate. Null labels are ignored, and conflicting labels
    resolve to bad. Unless both good and bad rows are present, the model applies only the base rules.
    """
    resolved_labels = (
        labels.where("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
    )
    labelled_df = stats_df.where("NOT statistics.base_failed").join(
        resolved_labels, "doc_id"
    )
    labelled_df = materialize(labelled_df, "labelled-statistics")
    sample_df = bounded_sample(
        labelled_df.where("is_good"), trees * rows_per_tree, "doc_id", "statistics"
    )
    good_statistics = sample_df.toArrow()["statistics"].combine_chunks()
    if not len(good_statistics):
        return QualityModel(None)
    model = QualityModel(
        IsolationForest.grow(_compute_ratios(good_statistics), trees, rows_per_tree)
    )
    score_bin = ceil(col("verdict.anomaly_score") * _THRESHOLD_STEPS)
    bad_counts, good_counts = counts = np.zeros((2, _THRESHOLD_STEPS + 1), np.int64)
    for is_good, bin_index, count in (
        model.judge(labelled_df).groupBy("is_good", score_bin).count().collect()
    ):
        counts[int(is_good), bin_index] = count
    errors = bad_counts.cumsum() + good_counts.sum() - good_counts.cumsum()
    best_bins = np.flatnonzero(errors == errors.min())
    return (
        replace(model, threshold=int(best_bins[len(best_bins) // 2]) / _THRESHOLD_STEPS)
        if bad_counts.any()
        else model
    )


def _compute_ratios(statistics: pa.Array) -> np.ndarray:
    numerators, denominators = (
        np.column_stack([statistics.field(name) for name in names])
        for names in zip(*_RATIO_FEATURES, strict=True)
    )
    return np.minimum(1, numerators / np.maximum(1, denominators))


def _compute_text_statistics(texts: pa.Array) -> pa.Array:
    def count_per_text(
        row_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_indices, weights, len(texts)).astype(np.int64)

    vocabulary, word_ids, word_rows = _dictionary_encode_parts(
        compute.ascii_split_whitespace(texts)
    )
    has_letter = compute.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    _, line_ids, line_rows = _dictionary_encode_parts(
        compute.split_pattern(texts, "\n")
    )
    stats = {
        "n_words": count_per_text(word_rows),
        "word_chars": count_per_text(
            word_rows, compute.utf8_length(vocabulary).to_numpy()[word_ids]
        ),
        "n_repeat_words": count_per_text(word_rows[_is_repeated(word_ids, word_rows)]),
        "n_letterless_words": count_per_text(word_rows[~has_letter[word_ids]]),
        "n_lines": count_per_text(line_rows),
        "n_dup_lines": count_per_text(
            line_rows[pd.Index(line_rows * len(line_ids) + line_ids).duplicated()]
        ),
    }
    data, offsets = to_ragged(texts)
    for name, chars in _CHARACTER_CLASSES.items():
        stats[name] = np.diff(
            np.searchsorted(np.flatnonzero(build_byte_mask(chars).take(data)), offsets)
        )
    is_repetitive = (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )
    base_failed = (stats["n_words"] < MIN_WORDS) | is_repetitive
    return pa.StructArray.from_arrays(
        [*map(stats.get, STATISTICS), base_failed], [*STATISTICS, "base_failed"]
    )


def _dictionary_encode_parts(
    parts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Dictionary-encode the non-blank parts. Return the dictionary, each part's index in it, and its source row."""
    flat_parts = parts.flatten()
    is_non_blank = compute.not_equal(compute.ascii_trim_whitespace(flat_parts), "")
    encoded = flat_parts.filter(is_non_blank).dictionary_encode()
    row_indices = parts.value_parent_indices().filter(is_non_blank)
    return encoded.dictionary, encoded.indices.to_numpy(), row_indices.to_numpy()


def _is_repeated(word_ids: np.ndarray, word_rows: np.ndarray) -> np.ndarray:
    """Return a mask of words in an n-gram that repeats within the same text. N-gram ids are exact, not hashed."""
    starts = np.flatnonzero(
        word_rows[_WINDOW_WORDS - 1 :] == word_rows[: 1 - _WINDOW_WORDS]
    )
    ngram_ids = word_rows[starts]
    for offset in range(_WINDOW_WORDS):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(word_ids) + word_ids[starts + offset]
        )
    is_repeated = np.zeros(len(word_ids), bool)
    is_repeated[
        starts[np.bincount(ngram_ids)[ngram_ids] > 1, None] + np.arange(_WINDOW_WORDS)
    ] = True
    return is_repeated
