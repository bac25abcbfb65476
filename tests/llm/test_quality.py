"""Test quality rule statistics against SQL, and isolation forest predictions against held-out labels."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, xxhash64

from keytide.llm import queries
from keytide.llm.isolation_forest import IsolationForest
from keytide.llm.quality import drop_low_quality, score_quality
from keytide.llm.queries_sql import RULE_STATISTICS
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.llm.made_up_corpus import EDGE_CASE_TEXTS, documents, prose

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def test_statistics_match_sql_on_sample_data(spark, small_dir):
    assert_matches_sql(
        queries.quality_verdicts(spark, small_dir).select(BASE_COLUMNS),
        small_dir,
        RULE_STATISTICS,
    )


def test_statistics_match_sql_on_edge_cases_and_at_thresholds(spark, tmp_path):
    half_repeated = " ".join([*map(str, range(25)), *["x"] * 25])
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        "a a a a",
        "a b c d a b c",
        "x\n\n \n \nx\nx \n<|>",
    ]
    texts += [
        prose(1, 49),
        prose(1, 50),
        half_repeated,
        f"{half_repeated} x",
        prose(2, 100_000),
    ]
    docs = documents(spark, texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    scored_df = score_quality(
        docs, spark.createDataFrame([], "doc_id bigint, quality int")
    )
    assert_matches_sql(scored_df.select(BASE_COLUMNS), str(tmp_path), RULE_STATISTICS)
    assert scored_df.filter("kept = base_failed").isEmpty()


def test_predictions_match_held_out_labels(spark, medium_dir):
    docs = queries.table(spark, medium_dir)
    labels = queries.table(spark, medium_dir, "labels")
    is_train = xxhash64("doc_id") > 0
    scored_df = score_quality(docs, labels.filter(is_train))
    held_out_df = scored_df.filter("NOT base_failed").join(
        labels.filter(~is_train), "doc_id"
    )
    retention_by_label = dict(
        collect_rows(held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_by_label[1] >= 0.97 and retention_by_label[0] <= 0.1
    filtered_df = drop_low_quality(docs, labels.filter(is_train))
    assert_rows_equal(
        filtered_df.select("doc_id"),
        collect_rows(scored_df.filter("kept").select("doc_id")),
    )


@pytest.mark.parametrize(
    ("junk_labels", "keeps_junk"), [([0, 1, None], False), ([None], True)]
)
def test_negative_label_takes_precedence_and_is_required_for_rejection(
    spark, junk_labels, keeps_junk
):
    # The last two texts are synthetic low-quality examples, generated by corrupting prose.
    texts = [
        *map(prose, range(60)),
        *(prose(seed).replace(" ", " | ") for seed in (60, 61)),
    ]
    label_rows = (
        [(doc_id, 1) for doc_id in range(50)]
        + [(60, label) for label in junk_labels]
        + [(None, 0), (999, 0)]
    )
    scored_df = score_quality(
        documents(spark, texts),
        spark.createDataFrame(label_rows, "doc_id bigint, quality int"),
    )
    assert_rows_equal(
        scored_df.filter("NOT kept").select("doc_id"),
        [] if keeps_junk else [(60,), (61,)],
    )


def test_anomaly_scores_increase_with_distance_from_training_data():
    inliers = np.column_stack(
        [np.random.default_rng(1).uniform(0.1, 0.2, 500), np.zeros(500)]
    )
    forest = IsolationForest.grow(inliers, trees=50, rows_per_tree=64)
    assert (
        np.diff(
            forest.scores(
                np.array([[0.15, 0], [0.21, 0], [0.3, 0], [0.9, 0], [0.9, 0.9]])
            )
        )
        > 0
    ).all()
