"""Test stored tables and their underlying atomic writes."""

import random
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from keytide.formats.payloads import TEXT
from keytide.operators.running import row_count
from keytide.session import resolve_hadoop_path, new_shared_path
from keytide.sources.stored_table import StoredTable, TableSpec
from keytide.streaming.batch import INITIAL_VERSION
from keytide.streaming.runner import start_per_record
from keytide.streaming.stateful import COUNTS_TABLE, accumulate
from tests.compare import assert_rows_equal

SCORES_TABLE = TableSpec(
    "scores", keys="name string", values="score bigint", snapshot_every=3
)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path), SCORES_TABLE)


def create_scores_df(spark, scores: dict):
    return spark.createDataFrame(
        list(scores.items()), "name string, score int"
    ).coalesce(1)


def test_upserts_and_deletes_match_dict_semantics(spark, table, tmp_path):
    rng, expected = random.Random(4), {}
    assert_rows_equal(table.read(), [])
    for version in range(8):
        previous_state = dict(expected)
        deletes, upserts = (
            dict.fromkeys(rng.sample("abcdefg", 3), version) for _ in range(2)
        )
        table.upsert(
            version,
            create_scores_df(spark, upserts),
            deleted=create_scores_df(spark, deletes),
        )
        expected = {
            name: score for name, score in expected.items() if name not in deletes
        } | upserts
        assert_rows_equal(table.read(), expected.items())
        assert_rows_equal(table.read(before=version), previous_state.items())


def test_superseded_versions_are_eventually_deleted(spark, table, tmp_path):
    for version in range(8):
        table.upsert(version, create_scores_df(spark, {"a": version}))
    assert min(int(path.name) for path in (tmp_path / "scores").iterdir()) == 3


def test_single_key_batch_reads_and_rewrites_only_its_partition(spark, feed):
    counts_spec = replace(COUNTS_TABLE, snapshot_every=3)
    counts_table = feed.config.table(spark, counts_spec)
    counts_table.replace(
        INITIAL_VERSION,
        spark.range(1000).selectExpr("string(id) AS record_key", "id AS running_count"),
    )
    target_partition = f"part={counts_table.read().filter('running_count = 7').select(counts_table.partition()).first()[0]}"
    other_files = [
        path
        for path in Path(counts_table.path).glob("*/part=*/*.parquet")
        if path.parent.name != target_partition
    ]
    for path in other_files:
        # Corrupt the other partitions so that any attempt to read them fails.
        path.write_bytes(b"unreadable")

    def process_batch(df, batch):
        accumulate(batch, counts_spec, df, {"running_count": row_count()})

    for _ in range(4):
        feed.send(("7", "v"))
        feed.run(start_per_record, TEXT, process_batch)
    assert len({path.parent.name for path in other_files}) == 7
    assert {path.name for path in Path(counts_table.path).glob("*[1-9]/part=*")} == {
        target_partition
    }
    assert (
        len(counts_table.read(partitions=[int(target_partition[5:])]).inputFiles()) == 2
    )
    assert_rows_equal(
        counts_table.lookup(spark.createDataFrame([("7",)], "record_key string")),
        [("7", 11)],
    )


def test_cleanup_preserves_versions_from_previous_run(spark, table, tmp_path):
    table.replace(0, create_scores_df(spark, {"a": 0}))
    reopened_table = StoredTable(spark, str(tmp_path), SCORES_TABLE)
    for version in range(1, 7):
        reopened_table.replace(version, create_scores_df(spark, {"a": version}))
    assert sorted(int(path.name[:10]) for path in (tmp_path / "scores").iterdir()) == [
        0,
        3,
        4,
        5,
        6,
    ]


def test_upsert_is_idempotent_per_version(spark, table):
    for version in (0, 1):
        assert table.upsert(version, create_scores_df(spark, {"a": version}))
        assert not table.upsert(version, create_scores_df(spark, {"a": 99}))
    assert_rows_equal(table.read(), [("a", 1)])


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(0, create_scores_df(spark, {"a": 1}))
    with pytest.raises(Exception, match="lost"):
        table.upsert(
            1,
            create_scores_df(spark, {"a": 2}).withColumn("score", raise_error("lost")),
        )
    assert_rows_equal(table.read(), [("a", 1)])
    assert table.next_version() == 1


def test_only_current_run_scratch_dir_is_deleted_on_exit(spark):
    file_system, scratch_path = resolve_hadoop_path(
        spark, new_shared_path(spark, "scratch")
    )
    assert file_system.cancelDeleteOnExit(scratch_path.getParent())
    assert not file_system.cancelDeleteOnExit(scratch_path.getParent().getParent())
