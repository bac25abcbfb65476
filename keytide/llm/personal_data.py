"""Detect and mask personal data (PII) using weak supervision, without labelled examples.

Strict patterns produce *base* spans, which are always accepted. Looser patterns add candidates, and regex, gazetteer
and context labelers vote on all of them. Expectation-maximisation estimates each labeler's reliability from their
agreement across the corpus, turning the votes into probabilistic labels. These train a span classifier, which also
uses shape and context-word features that the labelers lack, and makes the final decision on non-base candidates.

Texts are read once and never shuffled. Votes are aggregated by vote pattern, of which there are a few hundred at most.
"""

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, exists, inline, lit, transform, when

from keytide.llm.corpus import bounded_sample, nested_literal, sanitized_text
from keytide.llm.kernels import apply_in_slices
from keytide.llm.logistic import SparseRows
from keytide.llm.span_labelers import PII_KINDS, LABELERS, Span, find_spans
from keytide.session import materialize

_CANDIDATE_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_base": pa.bool_(),
        "votes": pa.list_(pa.int32()),
        "features": pa.list_(pa.int32()),
    }
)
_CANDIDATES_SCHEMA = "array<struct<kind string, start int, end int, is_base boolean, votes array<int>, features array<int>>>"
_NUM_FEATURES = 2**12
_PENALTY = 1.0
# Prior pseudo-counts for each labeler's reliability: correct votes and total votes.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated accuracy, and the classifier weights with the intercept last."""

    reliabilities: dict[str, float]
    weights: np.ndarray
    min_probability: float = 0.6

    def spans(self, candidates: Column) -> Column:
        """Filter ``span_candidates`` to base and accepted spans, keeping ``kind``, ``start``, ``end``, ``is_base``."""
        weights = nested_literal(self.weights.round(6).tolist(), "array<double>")
        threshold = float(
            np.log(self.min_probability / (1 - self.min_probability)) - self.weights[-1]
        )

        def is_accepted(span: Column) -> Column:
            return span.is_base | (
                aggregate(span.features, lit(0.0), lambda acc, i: acc + weights[i])
                >= threshold
            )

        return transform(
            F.filter(candidates, is_accepted),
            lambda span: span.dropFields("votes", "features"),
        )


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, ordered by kind and then position. Fit a model if none is given.

    Offsets are in code points, end-exclusive. Spans of different kinds may overlap. Null and empty texts have no spans.
    """
    candidates_df = docs.select(
        "doc_id", span_candidates(sanitized_text()).alias("candidates")
    )
    if model is None:
        candidates_df = materialize(candidates_df, "span-candidates")
        model = fit_span_model(candidates_df)
    return candidates_df.select("doc_id", model.spans(col("candidates")).alias("spans"))


def mask_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Replace each PII span with its kind, such as ``<email>``. Overlapping spans are merged; null texts stay null."""
    candidates = span_candidates(sanitized_text())
    model = model or fit_span_model(
        materialize(docs.select(candidates.alias("candidates")), "span-candidates")
    )

    def mask_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(_masked, texts.to_pylist(), spans.to_pylist()), pa.string())

    masked = apply_in_slices(
        mask_batch, "string", sanitized_text(), model.spans(candidates)
    )
    return docs.withColumn("text", when(col("text").isNotNull(), masked))


def span_candidates(text: Column) -> Column:
    """Extract base and candidate spans from a non-null text, with their labeler votes and classifier features."""

    def extract_candidates(texts: pa.Array) -> pa.Array:
        candidates = [[] for _ in range(len(texts))]
        trigger_masks = {
            pattern: compute.match_substring_regex(texts, pattern)
            for pattern in {kind.trigger for kind in PII_KINDS}
        }
        for kind in PII_KINDS:
            for i in compute.indices_nonzero(trigger_masks[kind.trigger]).to_pylist():
                for span in find_spans(texts[i].as_py(), kind):
                    votes = [labeler(span) for labeler in LABELERS]
                    candidates[i].append(
                        (
                            kind.name,
                            span.start,
                            span.end,
                            span.is_base,
                            votes,
                            _features(span, votes),
                        )
                    )
        return pa.array(candidates, pa.list_(_CANDIDATE_ARROW_TYPE))

    return apply_in_slices(extract_candidates, _CANDIDATES_SCHEMA, text)


def fit_span_model(
    candidates_df: DataFrame, max_training_spans: int = 20_000
) -> SpanModel:
    """Estimate reliabilities from all materialized ``candidates``; train on up to ``max_training_spans`` distinct ones.

    The classifier uses the labeler weights as its prior, so it follows their weighted vote on a corpus with few spans.
    """
    candidates = candidates_df.select(inline("candidates"))
    patterns = sorted(candidates.groupBy("votes").count().collect())
    reliabilities = estimate_reliabilities(
        _vote_matrix(patterns), np.array([row["count"] for row in patterns])
    )
    labeler_weights = np.log(reliabilities / (1 - reliabilities))
    labeled = candidates.filter(exists("votes", lambda vote: vote != 0)).select(
        "votes", "features", "is_base"
    )
    sample = bounded_sample(
        labeled.distinct(), max_training_spans, "features", "is_base"
    ).collect()
    pii_probs = np.maximum(
        _sigmoid(_vote_matrix(sample) @ labeler_weights),
        [row.is_base for row in sample],
    )
    prior_weights = np.zeros((_NUM_FEATURES + 1, 2))
    prior_weights[: 2 * len(LABELERS), 1] = np.concatenate(
        [labeler_weights, -labeler_weights]
    )
    rows = SparseRows([row.features for row in sample], _NUM_FEATURES)
    weights = rows.fit(
        np.stack([1 - pii_probs, pii_probs], axis=1), _PENALTY, prior=prior_weights
    )
    reliability_by_name = {
        labeler.__name__: float(value)
        for labeler, value in zip(LABELERS, reliabilities, strict=True)
    }
    return SpanModel(reliability_by_name, weights[:, 1] - weights[:, 0])


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, from the rows of ``votes`` and their ``counts``, without labels.

    Labeler errors are assumed to be independent. The expectation step weights the votes by the current estimates, and
    the maximisation step counts how often each labeler agrees with the resulting soft labels.
    """
    reliabilities = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    previous = 0
    while np.abs(reliabilities - previous).max() > tolerance:
        pii_probs = _sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))
        num_correct = (counts * pii_probs) @ (votes > 0) + (
            counts * (1 - pii_probs)
        ) @ (votes < 0)
        reliabilities, previous = (num_correct + _PRIOR_RIGHT) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        ), reliabilities
    return reliabilities


def _vote_matrix(rows: list) -> np.ndarray:
    return np.array([row.votes for row in rows]).reshape(-1, len(LABELERS))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


def _features(span: Span, votes: list[int]) -> list[int]:
    """Return a span's feature indices: positive and negative votes first, then hashed shape and context features."""
    shape = regex.sub(r"\pL+", "a", regex.sub("[0-9]", "9", span.value))
    before, after = (
        regex.findall(r"\pL+", context.lower()) for context in (span.before, span.after)
    )
    terms = [
        f"shape {shape}",
        *(f"before {word}" for word in before[-2:]),
        *(f"after {word}" for word in after[:1]),
    ]
    reserved = 2 * len(votes)
    hashed = (
        zlib.crc32(f"{span.kind.name} {term}".encode()) % (_NUM_FEATURES - reserved)
        + reserved
        for term in terms
    )
    return sorted(
        {
            *(i + len(votes) * (vote < 0) for i, vote in enumerate(votes) if vote),
            *hashed,
        }
    )


def _masked(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span["start"]):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]
