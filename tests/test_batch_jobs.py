"""Tests for the load, compaction, merge and repair jobs. All records, including malformed ones, are synthetic."""

import math
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, median, raise_error, regexp_extract

from keytide.formats.payloads import SALE
from keytide.functions.text import strip_white_space
from keytide.jobs import loading, persons, sketches, topics
from keytide.jobs.repair import RepairableSums
from keytide.operators.skew import TASK_ROWS_SETTING
from keytide.plans.datasets import records, table
from keytide.plans.persons_sql import PERSON_SNAPSHOT_MERGE
from keytide.plans.topics_sql import PERSON_LOG_COMPACTION
from keytide.session import default_settings
from keytide.sources.lines import read_lines
from keytide.sources.stored_table import StoredTable
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.feeding import collect_in_log_order, create_records
from tests.made_up_data import START_TIME


def test_repeated_load_appends_only_new_lines(spark, tmp_path):
    lines = [
        (3, "a", "k:v:w"),
        (5, "a", "no colon"),
        (7, "../B", ":"),
        (9, "a", "k:v:w"),
    ]
    for batch in (lines[:3], lines[:3], lines):
        lines_df = spark.createDataFrame(
            batch, "line_id bigint, topic_name string, line_text string"
        )
        loading.load_lines(lines_df.withColumn("origin", lit("test")), str(tmp_path))
    columns = "log_offset", "record_key", "record_value"
    safe_name_df, unsafe_name_df = (
        loading.get_loaded_topic(str(tmp_path), name).read(spark)
        for name in ("a", "../B")
    )
    assert collect_in_log_order(safe_name_df, *columns) == [
        (0, "k", "v:w"),
        (1, "k", "v:w"),
    ]
    assert collect_in_log_order(unsafe_name_df, *columns) == [(0, "", "")]
    assert_rows_equal(
        loading.read_quarantined_lines(spark, str(tmp_path)),
        [("test", 5, "a", "no colon")],
    )


def test_load_preserves_line_order_across_files_and_splits(spark, tmp_path):
    pairs = [(f"key{i}", "x" * (i % 7)) for i in range(500)]
    lines = [":".join(pair) for pair in pairs]
    topics_path = str(tmp_path / "topics")
    (tmp_path / "a.txt").write_text("\n".join(lines[:100]))
    (tmp_path / "b.txt").write_text("\r\n".join(lines[100:]) + "\n")
    with default_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        loading.load_lines(
            read_lines(spark, f"{tmp_path}/*.txt").withColumn("topic_name", lit("t")),
            topics_path,
        )
    loaded_df = loading.get_loaded_topic(topics_path, "t").read(spark).drop("record_ts")
    assert_rows_equal(loaded_df, [(offset, *pair) for offset, pair in enumerate(pairs)])


def test_new_or_appended_file_does_not_shift_existing_offsets(spark, tmp_path):
    topics_path = str(tmp_path / "topics")
    for name, content in [("b", "b:1\n"), ("a", "a:1\n"), ("a", "a:1\na:2\n")]:
        (tmp_path / f"{name}.txt").write_text(content)
        loading.load_lines(
            read_lines(spark, f"{tmp_path}/*.txt").withColumn("topic_name", lit("t")),
            topics_path,
        )
    loaded_df = loading.get_loaded_topic(topics_path, "t").read(spark).drop("record_ts")
    assert_rows_equal(loaded_df, [(0, "b", "1"), (1, "a", "1"), (2, "a", "2")])


def test_non_finite_amounts_are_quarantined(spark, tmp_path):
    rows = [("a", "x", math.nan), ("b", "x", -math.inf), ("c", None, None)]
    snapshot_df = spark.createDataFrame(
        rows, "person_key string, country string, amount double"
    )
    published_topic = loading.publish_table(
        snapshot_df, "person_key", SALE, str(tmp_path)
    )
    assert collect_in_log_order(published_topic.read(spark)) == [
        ("c", '{"country":null,"amount":null}')
    ]
    assert_rows_equal(spark.read.parquet(str(tmp_path / "quarantine")), rows[:2])


def test_incremental_compaction_matches_full_compaction(spark, small_dir, tmp_path):
    log_df = records(spark, small_dir, "person_sales")
    path = str(tmp_path)
    is_first_half = col("log_offset") < log_df.agg(median("log_offset")).first()[0]
    initial_topic = topics.compact_topic(log_df.filter(is_first_half), path)
    with pytest.raises(Exception, match="interrupted"):
        topics.compact_topic(
            log_df.withColumn(
                "record_value", raise_error("interrupted").cast("string")
            ),
            path,
        )
    assert topics.get_compacted_topic(spark, path) == initial_topic
    combined_df = initial_topic.read(spark).unionByName(
        log_df.filter(~is_first_half), allowMissingColumns=True
    )
    recompacted_df = topics.compact_topic(
        topics.compact_topic(combined_df, path).read(spark), path
    ).read(spark)
    columns = "record_key", "log_offset", "record_ts", "record_value"
    assert_matches_sql(
        recompacted_df.select(*columns), small_dir, PERSON_LOG_COMPACTION
    )


def test_changelog_merge_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    log_df = records(spark, awkward_dir, "person_sales")
    path = str(tmp_path)
    persons.write_initial_snapshot(table(spark, awkward_dir, "person_snapshot"), path)
    for predicate in ("log_offset < 0", "log_offset >= 0", "log_offset < 0"):
        persons.merge_changelog(log_df.filter(predicate), path)
    assert_matches_sql(
        persons.read_persons(spark, path), awkward_dir, PERSON_SNAPSHOT_MERGE
    )
    quarantined_df = StoredTable(spark, path, persons.MERGE_QUARANTINE).read()
    assert quarantined_df.count() == log_df.count() - SALE.decode(log_df).count() > 0


def test_each_shard_is_independently_readable(spark, tmp_path):
    path = str(tmp_path / "shards")
    topics.publish_shards(
        create_records(spark, [("k", "1"), ("k", "2")]), path, shard_count=3
    )
    shards = [
        collect_in_log_order(
            topics.shard_topic(path, shard).read(spark), "shard_offset"
        )
        for shard in range(3)
    ]
    assert sorted(shards) == [[], [], [(0,), (1,)]]


def test_sharding_large_topic_limits_rows_per_task(spark, tmp_path, tiny_stretches):
    path = str(tmp_path / "shards")
    log_df = spark.range(6_000).selectExpr(
        "id AS log_offset", "string(nullif(id % 50, 0)) AS record_key"
    )
    with default_settings(spark, {TASK_ROWS_SETTING: "200"}):
        topics.publish_shards(log_df, path, shard_count=3)
    task_id_col = regexp_extract("_metadata.file_name", r"^part-(\d+)", 1)
    rows = sorted(
        collect_rows(
            spark.read.parquet(path).select(
                "log_offset", "shard", "shard_offset", task_id_col
            )
        )
    )
    assert [offset for offset, *_ in rows] == list(range(6_000))
    for shard in range(3):
        shard_offsets = [
            shard_offset for _, row_shard, shard_offset, _ in rows if row_shard == shard
        ]
        assert shard_offsets == list(range(len(shard_offsets)))
    assert max(Counter(task_id for *_, task_id in rows).values()) < 500


def test_interrupted_or_repeated_replay_applies_each_record_once(
    spark, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("simulated crash")

    store = RepairableSums(spark, str(tmp_path))
    store.first_run(
        create_records(spark, [("a", "1"), ("a", " 2\n"), ("b", "x"), ("b", None)])
    )
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(store.quarantine, "replace", simulate_crash)
        store.replay(strip_white_space)
    for _ in range(2):
        store.replay(strip_white_space)
        assert_rows_equal(store.sums.read(), [("a", 1, 1, 3), ("b", 0, 0, 0)])
        assert collect_in_log_order(store.quarantine.read()) == [
            ("b", "x"),
            ("b", None),
        ]


def test_daily_sketches_can_be_stored_incrementally(spark, tmp_path):
    for day, merchants in [(0, "ab"), (1, "bc"), (1, "bc")]:
        rows = [
            (merchant, START_TIME + timedelta(day), "MENU") for merchant in merchants
        ]
        clicks_df = spark.createDataFrame(
            rows, "record_key string, record_ts timestamp, place string"
        )
        sketches.store_daily_merchants(clicks_df, str(tmp_path))
    estimates_df = sketches.estimate_active_merchants(spark, str(tmp_path)).drop(
        "place"
    )
    assert_rows_equal(
        estimates_df, [("2025-03-03", 2, 2), ("2025-03-04", 2, 2), ("all", 4, 3)]
    )
