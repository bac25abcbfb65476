"""Test line deduplication against SQL and Python references, and test the underlying line index."""

import random

import pytest

from keytide.llm import line_dedup, queries
from keytide.llm.line_dedup import (
    LineIndex,
    BoilerplateRule,
    IndexRun,
    dedup_lines,
    drop_repeated_lines,
    hash_lines,
)
from keytide.llm.queries_sql import DEDUPLICATED_LINES
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm import brute_force
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, prose

RULE = BoilerplateRule(min_chars=3, min_docs=3)


def test_line_dedup_matches_sql_on_sample_data(spark, medium_dir):
    assert_matches_sql(
        queries.deduplicated_lines(spark, medium_dir), medium_dir, DEDUPLICATED_LINES
    )


@pytest.mark.parametrize("batches", [1, 5])
def test_applies_normalization_and_thresholds_regardless_of_batch_count(
    spark, tiny_stretches, batches
):
    rng = random.Random(6)
    variants = ["hot line " * 5, "\tHOT LINE" + " hot line" * 4 + "\r"]
    variants += ["é" * 39, "é" * 40, "É" * 40, " " + "é" * 40, ""]
    lines = variants + [f"{i:040d}" for i in range(25)]
    texts = [
        "\n".join(
            rng.choice(rng.choice([lines, variants])) for _ in range(rng.randrange(8))
        )
        for _ in range(70)
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                "\n".join([variants[0], prose(1, 8)] * 20_000),
                *texts[:3],
            ],
            -30,
        )
    )
    retained_lines = brute_force.remove_boilerplate_lines(texts)
    line_counts = {
        doc_id: (text or "").count("\n") + 1 for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            line_counts[doc_id],
            line_counts[doc_id] - len(doc_lines),
            "\n".join(doc_lines),
        )
        for doc_id, doc_lines in retained_lines.items()
    ]
    assert_rows_equal(dedup_lines(documents(spark, texts), batches=batches), expected)


def test_preserves_repeats_in_canonical_document_and_null_text(spark):
    docs = documents(
        spark, ["same\nown", "same", "same\nsame", None, "twice\ntwice\ntwice"]
    )
    expected = ["own", "", "same\nsame", None, "twice\ntwice\ntwice"]
    assert_rows_equal(drop_repeated_lines(docs, RULE, batches=2), enumerate(expected))


def test_flags_first_occurrence_per_document_without_shuffle(spark, capsys):
    lines_df = hash_lines(
        documents(spark, ["one\ntwo\nno\n ONE\ntwo", "two", None]), RULE
    )
    lines_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_rows_equal(
        lines_df.drop("line_hash"),
        [(0, 0, True), (0, 1, True), (0, 3, False), (0, 4, False), (1, 0, True)],
    )


def test_index_compacts_runs_and_skips_known_boilerplate(spark, tmp_path):
    path = str(tmp_path / "index with space")
    batches = [
        {9: "old", 8: "old", 7: "old\nlate"},
        {5: "old\nlate"},
        {4: "old\nnew"},
        {20: "old\nlate"},
    ]
    expected_levels = [[0], [1], [1, 0], [2]]
    for batch_id, texts in enumerate(batches):
        for _ in range(2):
            index = LineIndex(spark, path, RULE, fanout=2)
            index.add(batch_id, hash_lines(documents(spark, texts), RULE))
        assert [run.level for run in index.runs()] == expected_levels[batch_id]
    assert spark.read.parquet(f"{path}/{IndexRun(2, 2, 0).folder()}").count() == 1
    assert_rows_equal(index.boilerplate().select("keeper"), [(20,), (20,)])
    assert not spark.catalog.listTables()
    with pytest.raises(ValueError, match="rule"):
        LineIndex(spark, path)


def test_sort_merge_join_does_not_shuffle_index_run(spark, tmp_path, capsys):
    index = LineIndex(spark, str(tmp_path), RULE)
    lines_df = hash_lines(documents(spark, ["line"] * 3), RULE)
    index.add(0, lines_df)
    hashes_df = spark.range(5).selectExpr("unhex(md5(string(id))) AS line_hash")
    index.unsettled(hashes_df.selectExpr("*", "0L AS keeper")).explain()
    plan = capsys.readouterr().out
    assert (
        "SortMergeJoin" in plan and "LeftAnti" in plan and plan.count("Exchange") == 1
    )


def test_merges_index_runs_without_shuffle(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(line_dedup, "materialize", lambda df, label: df)
    index = LineIndex(spark, str(tmp_path), RULE, fanout=4)
    text = "\n".join(f"line {n}" for n in range(30))
    assert_rows_equal(index.boilerplate(), [])
    for batch_id in range(3):
        index.add(batch_id, hash_lines(documents(spark, {batch_id: text}), RULE))
    index.boilerplate().explain()
    assert "Exchange" not in capsys.readouterr().out
    assert_rows_equal(index.boilerplate().select("keeper"), [(2,)] * 30)
