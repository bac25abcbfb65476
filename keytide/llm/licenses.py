"""Detect licence notices with a trained paragraph classifier. The scan uses DataFrame operations only.

A logistic regression on word unigrams and bigrams predicts each paragraph's licence family, or ``unknown``. The
``unknown`` class is trained on corpus paragraphs and calibrated on held-out examples. A prediction is confirmed
only if the paragraph also contains most of the n-grams of one of its family's templates.

Paragraph n-grams are joined against the model, which is small and broadcast. Only matching n-grams are shuffled.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_max,
    array_position,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    exp,
    explode,
    get,
    inline,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    split,
    struct,
    xxhash64,
)

from keytide.llm.corpus import (
    bounded_sample,
    nested_literal,
    deduplicate_by_doc_id,
    sanitized_text,
)
from keytide.llm.license_notices import NOTICES, NEGATIVE_EXAMPLES
from keytide.llm.logistic import SparseRows, softmax
from keytide.session import materialize

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.5

# A blank line, or a line break after a sentence. Other line breaks are treated as line wrapping.
_PARAGRAPH_END_PATTERN = r"\n(?:(?<=[.!?]\r?\n)|[ \t\r]*+\n)"
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# N-grams found in more than this fraction of background paragraphs are uninformative and not used as features.
_COMMON_SHARE = 0.02
_FOLDS = 3
_VARIANTS = 8
_DROPOUT = 0.2
_PENALTY = 0.1

type _Example = tuple[str, frozenset[int]]


@dataclass(frozen=True)
class LicenseModel:
    """Template n-grams and classifier weights: a row per n-gram hash plus an intercept row, and a column per class."""

    classes: list[str]
    grams: list[int]
    weights: np.ndarray
    templates: list[_Example]


def scan_licenses(docs: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """Deduplicate by ``doc_id`` and summarize each document's confirmed notices. Fit a model if none is given.

    ``family``, ``probability`` and ``similarity`` describe the most probable notice, with ties going to the first.
    ``families`` lists all families, sorted and comma-separated, and ``n_notices`` counts the notice paragraphs.
    Documents with no notices, including null or empty ones, get the family ``unknown`` and null scores.
    """
    docs = deduplicate_by_doc_id(docs)
    notices = find_license_paragraphs(docs, model or fit_license_model(docs)).filter(
        "is_confirmed"
    )
    best = max_by(
        struct("family", "probability", "similarity"),
        struct("probability", -col("paragraph")),
    )
    families = array_join(array_sort(collect_set("family")), ",")
    summary = notices.groupBy("doc_id").agg(
        best.alias("best"), families.alias("families"), F.count("*").alias("count")
    )
    return (
        docs.select("doc_id")
        .join(summary, "doc_id", "left")
        .select(
            "doc_id",
            coalesce("best.family", lit(UNKNOWN)).alias("family"),
            "best.probability",
            "best.similarity",
            coalesce("families", lit("")).alias("families"),
            coalesce("count", lit(0)).alias("n_notices"),
        )
    )


def find_license_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the paragraphs classified as licence notices. ``docs`` must have unique ids.

    Rows have ``doc_id``, ``paragraph`` (zero-based), ``family``, ``probability``, ``similarity`` and ``is_confirmed``.
    The similarity is the highest fraction of a template's n-grams contained in the paragraph.
    """
    spark = docs.sparkSession
    class_indices = range(len(model.classes))
    keys = ("doc_id", "paragraph")
    rows = [
        {"gram": gram, "weights": weights}
        for gram, weights in zip(model.grams, model.weights.tolist())
    ]
    features = _create_model_df(spark, rows, "gram bigint, weights array<double>")
    rows = [
        {"family": family, "template": sorted(grams)}
        for family, grams in model.templates
    ]
    templates = _create_model_df(spark, rows, "family string, template array<bigint>")

    matched_grams = _hash_ngrams(_split_paragraphs(docs), *keys).join(
        features, "gram", "left_semi"
    )
    distinct_grams = matched_grams.groupBy(*keys).agg(
        explode(array_sort(collect_set("gram"))).alias("gram")
    )
    logits = array(
        *(F.sum(col("weights")[i]) + float(model.weights[-1, i]) for i in class_indices)
    )
    grouped = distinct_grams.join(features, "gram").groupBy(*keys)
    scored = grouped.agg(logits.alias("logits"), collect_list("gram").alias("grams"))
    scored = scored.withColumn("top", array_max("logits"))
    family = element_at(
        lit(model.classes), array_position("logits", col("top")).cast("int")
    )
    probability = F.round(
        1 / sum(exp(col("logits")[i] - col("top")) for i in class_indices), 6
    )
    predictions = scored.select(
        *keys, family.alias("family"), probability.alias("probability"), "grams"
    )
    candidates = predictions.filter(col("probability") >= MIN_PROBABILITY).join(
        templates, "family"
    )
    similarity = F.max(
        size(array_intersect("template", "grams")) / size("template")
    ).alias("similarity")
    notices = candidates.groupBy(*keys, "family", "probability").agg(similarity)
    return notices.withColumn("is_confirmed", col("similarity") >= MIN_SIMILARITY)


def fit_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    negative_examples: Sequence[str] = NEGATIVE_EXAMPLES,
    max_background_paragraphs: int = 2000,
) -> LicenseModel:
    """Train on each family's ``notices`` against ``negative_examples`` and background paragraphs from ``docs``.

    At most ``max_background_paragraphs`` are sampled; those that resemble a notice are excluded.
    """
    texts = [
        (family, text)
        for family, samples in {**notices, UNKNOWN: negative_examples}.items()
        for text in samples
    ]
    exploded = posexplode(
        nested_literal([text for _, text in texts], "array<string>")
    ).alias("number", "text")
    gram_sets = (
        _hash_ngrams(docs.sparkSession.range(1).select(exploded), "number")
        .groupBy("number")
        .agg(collect_set("gram"))
    )
    examples = [
        (texts[i][0], frozenset(grams)) for i, grams in sorted(gram_sets.collect())
    ]
    vocabulary = frozenset().union(*(grams for _, grams in examples))
    positives = [
        (family, grams) for family, grams in examples if family != UNKNOWN and grams
    ]
    background = [
        paragraph
        for paragraph in _sample_paragraphs(docs, max_background_paragraphs, vocabulary)
        if all(
            len(paragraph & grams) < MIN_SIMILARITY * len(grams)
            for _, grams in positives
        )
    ]
    frequencies = Counter(gram for paragraph in background for gram in paragraph)
    features = frozenset(
        gram
        for gram in vocabulary
        if frequencies[gram] <= _COMMON_SHARE * max_background_paragraphs
    )
    trainer = _Trainer(
        [UNKNOWN, *notices], sorted(features), background or [frozenset()]
    )
    templates = [
        (family, grams & features) for family, grams in positives if grams & features
    ]
    return LicenseModel(
        trainer.classes,
        sorted(features),
        trainer.calibrated_weights(examples),
        templates,
    )


class _Trainer:
    """Trains on examples augmented with n-gram dropout and the n-grams of a random background paragraph."""

    def __init__(
        self, classes: list[str], grams: list[int], background: list[frozenset[int]]
    ):
        self.classes = classes
        self._numbers = {gram: i for i, gram in enumerate(grams)}
        self._background = background
        self._random = np.random.default_rng(0)

    def calibrated_weights(self, examples: list[_Example]) -> np.ndarray:
        """Fit weights on all examples, with a scale and an ``unknown`` intercept shift chosen by cross-validation."""
        logits, targets = [], []
        for fold in range(_FOLDS):
            rows, counts = self._rows(
                [example for i, example in enumerate(examples) if i % _FOLDS != fold],
                fold,
            )
            validation_rows, validation_counts = self._rows(
                examples[fold::_FOLDS], fold + 1
            )
            logits.append(validation_rows.logits(rows.fit(counts, _PENALTY)))
            targets.append(validation_counts)
        logits, targets, is_unknown = (
            np.concatenate(logits),
            np.concatenate(targets),
            np.equal(self.classes, UNKNOWN),
        )

        def log_likelihood(params: tuple[float, float]) -> float:
            return (
                targets
                * np.log(softmax(params[0] * logits + params[1] * is_unknown) + 1e-12)
            ).sum()

        scale, shift = max(
            product(np.linspace(0.25, 2, 8), np.linspace(-4, 4, 17)), key=log_likelihood
        )
        rows, counts = self._rows(examples, None)
        weights = scale * rows.fit(counts, _PENALTY)
        weights[-1] += shift * is_unknown
        return weights

    def _rows(
        self, examples: list[_Example], fold: int | None
    ) -> tuple[SparseRows, np.ndarray]:
        """Build feature rows and class counts from augmented examples and one background ``fold`` (all if None)."""
        background = (
            self._background
            if fold is None
            else self._background[fold % _FOLDS :: _FOLDS]
        )
        row_counts = Counter((UNKNOWN, self._features(grams)) for grams in background)
        for (family, grams), _ in product(examples, range(_VARIANTS)):
            sampled_grams = [
                gram for gram in sorted(grams) if self._random.random() >= _DROPOUT
            ]
            context_grams = self._background[
                self._random.integers(len(self._background))
            ]
            row_counts[family, self._features(context_grams.union(sampled_grams))] += 1
        counts = np.array(
            [
                np.equal(self.classes, family) * count
                for (family, _), count in row_counts.items()
            ]
        )
        rows = SparseRows([features for _, features in row_counts], len(self._numbers))
        return rows, counts.reshape(-1, len(self.classes))

    def _features(self, grams: frozenset[int]) -> tuple[int, ...]:
        return tuple(
            sorted(self._numbers[gram] for gram in grams if gram in self._numbers)
        )


def _sample_paragraphs(
    docs: DataFrame, limit: int, vocabulary: frozenset[int]
) -> list[frozenset[int]]:
    """Sample one paragraph each from at most ``limit`` documents and return their n-grams found in ``vocabulary``."""
    paragraphs = _split_paragraphs(
        bounded_sample(docs.select("doc_id", "text"), limit, "doc_id")
    )
    sampled = paragraphs.groupBy("doc_id").agg(
        min_by("text", xxhash64("doc_id", "text")).alias("text")
    )
    known_grams = array_intersect(
        collect_set("gram"), nested_literal(sorted(vocabulary), "array<bigint>")
    )
    rows = (
        _hash_ngrams(sampled, "doc_id")
        .groupBy("doc_id")
        .agg(array_sort(known_grams).alias("grams"))
        .collect()
    )
    return [frozenset(grams) for grams in sorted(row.grams for row in rows)]


def _split_paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        posexplode(split(sanitized_text(), _PARAGRAPH_END_PATTERN)).alias(
            "paragraph", "text"
        ),
    )


def _hash_ngrams(df: DataFrame, *keys: str) -> DataFrame:
    """Hash each word unigram and bigram in ``text``."""
    # posexplode_outer stops Spark from tokenizing every text a second time just to filter out those without words.
    tokenized = df.select(
        *keys, regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words")
    )
    exploded = tokenized.select("*", posexplode_outer("words").alias("place", "word"))
    bigram_hash = xxhash64("word", get("words", col("place") + 1))
    return exploded.select(
        *keys, explode(array(xxhash64("word"), bigram_hash)).alias("gram")
    )


def _create_model_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """Create a DataFrame of model rows for a broadcast join. Its size depends on the examples, not on the corpus."""
    model_df = spark.range(1, numPartitions=1).select(
        inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )
    return broadcast(materialize(model_df, "license-model"))
