"""Test base PII spans against reference regexes, and the learned model on unseen examples.

All names, addresses, numbers and keys in this file are synthetic test data.
"""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keytide.llm import queries
from keytide.llm.personal_data import (
    estimate_reliabilities,
    find_personal_data,
    mask_personal_data,
)
from keytide.llm.span_labelers import PII_KINDS, find_spans
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, prose, load_texts_by_id

MASKING_CASES = {
    "Write to jo.doe@example.org today.": "Write to <email> today.",
    "Contact: jo [at] example [dot] org": "Contact: <email>",
    "😀 Host 192.0.2.7 is down.": "😀 Host <ip> is down.",
    "My card is 4111 1111 1111 1111.": "My card is <card>.",
    "Visa 4532 7153 3790 1245 was mistyped.": "Visa <card> was mistyped.",
    "Call (202) 555-0143 or +44 20 7946 0958.": "Call <phone> or <phone>.",
    "Her SSN is 219-09-9998.": "Her SSN is <national_id>.",
    'token = "0123456789abcdef0123456789abcdef01234567"': 'token = "<secret>"',
    "The letter was signed by Maria Example.": "The letter was signed by <name>.",
}
FRAGMENTS = [*"@.+- (_a0é٣\n", "b.c", "1.", "255", "256.", "0000", "4111111111111111"]
TEXTS_WITHOUT_PII = [
    "Version 300.1.2.3 is out.",
    "Your order 9876543210986 has shipped.",
    "See commit 0123456789abcdef0123456789abcdef0123456/src for it.",
    "Pi is 3.1415926535897932 or so.",
    "It is under the General Public License.",
    "the bird said Coo Coo all day",
    prose(1),
]


def expected_base_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char in "0123456789"]

    def is_valid_card_number(value: str) -> bool:
        luhn_terms = [
            digit * (1 + position % 2)
            for position, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            13 <= len(luhn_terms) <= 19
            and sum(term - 9 * (term > 9) for term in luhn_terms) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@settings(deadline=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_base_spans_match_reference_regexes(fragments):
    text = "".join(fragments)
    actual = [
        (kind.name, span.start, span.end)
        for kind in PII_KINDS
        for span in find_spans(text, kind)
        if span.is_base
    ]
    assert actual == expected_base_spans(text)


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "a.", "+1", "Aa", "a-1"])
def test_long_repetitive_text_does_not_cause_catastrophic_backtracking(spark, unit):
    pii_df = find_personal_data(
        documents(spark, [f"@ x Y 1 {unit * 100_000} jo@example.org"])
    )
    assert [
        span.end - span.start for span in pii_df.first().spans if span.kind == "email"
    ] == [14]


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.85, 0.7, 0.55])
    labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < reliabilities, labels, -labels) * (
        rng.random((20_000, 4)) < 0.7
    )
    assert estimate_reliabilities(
        *np.unique(votes, axis=0, return_counts=True)
    ) == pytest.approx(reliabilities, abs=0.02)


def test_masks_pii_and_preserves_non_pii(spark):
    masked_df = mask_personal_data(
        documents(spark, [*MASKING_CASES, *TEXTS_WITHOUT_PII, *EDGE_CASE_TEXTS])
    )
    assert_rows_equal(
        masked_df,
        enumerate([*MASKING_CASES.values(), *TEXTS_WITHOUT_PII, *EDGE_CASE_TEXTS]),
    )


def test_pii_spans_on_sample_data(spark, medium_dir):
    texts = load_texts_by_id(medium_dir)
    rows = collect_rows(queries.personal_data_spans(spark, medium_dir))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, *counts, digest, spans in rows:
        base_spans = [
            ":".join(map(str, span)) for span in expected_base_spans(texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in base_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == hashlib.sha256(",".join(base_spans).encode()).hexdigest()
        card_spans = [
            f"card:{m.start()}:{m.end()}"
            for m in re.finditer(r"\b[0-9]{16}\b", texts[doc_id])
        ]
        secret_spans = [
            f"secret:{m.start()}:{m.end()}"
            for m in re.finditer("[0-9a-fA-F]{40}", texts[doc_id])
        ]
        assert set(spans.split(",")) - {""} == {*base_spans, *card_spans, *secret_spans}
