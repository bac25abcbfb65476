"""Test benchmark matching against a brute-force edit distance, using synthetic items and edited copies."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keytide.llm import queries
from keytide.llm.decontamination import (
    MatchConfig,
    PieceIndex,
    find_benchmark_matches,
    drop_contaminated,
    min_substring_edit_distance,
    normalize_text,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, prose, load_texts_by_id


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "q", "!"])
            + text[position + rng.randrange(2) :]
        )
    return text


def expected_matches(
    texts, items, max_edit_percent: int, min_chars: int
) -> list[tuple]:
    patterns = {
        item_id: normalize_text(item or "") for item_id, item in enumerate(items)
    }
    return [
        (doc_id, item_id, distance, len(pattern) * max_edit_percent // 100)
        for doc_id, text in enumerate(texts)
        for item_id, pattern in patterns.items()
        if len(pattern) >= min_chars
        and (
            distance := brute_force.least_distance(pattern, normalize_text(text or ""))
        )
        <= len(pattern) * max_edit_percent // 100
    ]


@given(st.text("abé", min_size=1, max_size=150), st.text("abé", max_size=150))
def test_bit_parallel_edit_distance_matches_brute_force(pattern, text):
    assert min_substring_edit_distance(pattern, text) == brute_force.least_distance(
        pattern, text
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 10**6),
    st.sampled_from([0, 1, 5, 10, 30, 60]),
    st.sampled_from(["ab", "abcdefgh ", "a!é"]),
)
def test_finds_all_matches_within_edit_budget(seed, max_edit_percent, alphabet):
    rng = random.Random(seed)
    items = ["".join(rng.choices(alphabet, k=rng.randint(1, 130))) for _ in range(2)]
    texts = [
        rng.choice(["", "zz "])
        + apply_random_edits(
            item, rng.randint(0, len(item) * max_edit_percent // 70), rng
        )
        for item in items
    ]
    matches_per_doc = (
        PieceIndex(list(enumerate(items)), max_edit_percent, 1)
        .matches(pa.array(texts))
        .to_pylist()
    )
    actual = [
        (doc_id, *match.values())
        for doc_id, matches in enumerate(matches_per_doc)
        for match in matches
    ]
    assert actual == expected_matches(texts, items, max_edit_percent, 1)


@pytest.mark.parametrize("block_chars", [250, 10**6])
def test_finds_edited_copies_regardless_of_block_size(spark, block_chars):
    rng = random.Random(1)
    config = MatchConfig(block_chars=block_chars)
    items = [prose(seed, 20) for seed in range(4)] + [None, " ", "one"]
    texts = [
        f"{prose(n, 10)} {apply_random_edits(items[n % 4], n, rng).upper()}\n{prose(-n, 5)}"
        for n in range(4, 30, 2)
    ]
    texts += [items[0] + items[1], *EDGE_CASE_TEXTS[:9]]
    docs = documents(spark, texts)
    benchmark = documents(spark, items, "item_id")
    expected = expected_matches(texts, items, 10, 20)
    assert 5 < len(expected) < 15
    assert_rows_equal(
        find_benchmark_matches(docs, benchmark.union(benchmark), config), expected
    )
    clean_rows = [
        row
        for row in enumerate(texts)
        if row[0] not in {match[0] for match in expected}
    ]
    assert_rows_equal(drop_contaminated(docs, benchmark, config), clean_rows)


def test_finds_item_at_end_of_long_text(spark):
    item = prose(1, 20)
    matches_df = find_benchmark_matches(
        documents(spark, [f"{prose(2, 200_000)} {item}"]),
        documents(spark, [item], "item_id"),
    )
    assert_rows_equal(matches_df.drop("budget"), [(0, 0, 0)])


def test_empty_benchmark_drops_no_documents(spark):
    assert (
        drop_contaminated(
            documents(spark, ["text"]), documents(spark, [], "item_id")
        ).count()
        == 1
    )


def test_finds_exactly_the_verbatim_matches_in_sample_data(spark, small_dir):
    texts, items = (
        load_texts_by_id(small_dir, table) for table in ("documents", "benchmark")
    )
    texts = {doc_id: normalize_text(text) for doc_id, text in texts.items()}
    expected = {
        (doc_id, item_id)
        for item_id, item in items.items()
        for doc_id in texts
        if normalize_text(item) in texts[doc_id]
    }
    assert (
        expected
        and {row[:2] for row in collect_rows(queries.benchmark_leaks(spark, small_dir))}
        == expected
    )
