"""Streaming job output is unaffected by batch boundaries, restarts and crashes."""

import random
import threading
from bisect import bisect
from dataclasses import replace

import pyarrow as pa
import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException

from keytide.plans import datasets, merchants
from keytide.plans.datasets import run_to_end
from keytide.sources import files
from keytide.sources.folder_topic import FolderTopic
from tests.compare import assert_matches_sql, assert_rows_equal, collect_rows
from tests.feeding import TopicFeed
from tests.queries import QUERIES, SQL_BY_QUERY, STREAMING_QUERY_NAMES

CRASH_MESSAGE = "simulated crash"
# Queries whose input has no offset ordering guarantee across batches, regardless of job configuration.
ORDER_INDEPENDENT_QUERIES = {
    "approx_heavy_words",
    "list_split_job",
    "merchant_chain_job",
    "merchant_routing_job",
    "number_double_job",
    "number_filter_job",
    "number_triple_job",
    "record_foreach_job",
    "record_peek_job",
    "sales_routing_job",
    "station_learned_alarms",
    "stream_merchant_sessions",
    "stream_person_table_any_order",
    "stream_station_hopping_stats",
    "stream_word_count_table",
    "temperature_alarm_job",
    "topic_copy_job",
}


def split_into_batches(source: FolderTopic, interleaved: bool) -> list[pa.Table]:
    """Split the topic's rows into three batches, randomly if ``interleaved``; otherwise only duplicates arrive late."""
    rng = random.Random(1)
    rows = parquet.read_table(source.path, coerce_int96_timestamp_unit="us").sort_by(
        "log_offset"
    )
    offsets = rows["log_offset"].to_pylist()
    indices_by_batch = [[], [], []]
    for index, offset in enumerate(offsets):
        on_time_batch = bisect([len(rows) // 4, len(rows) * 7 // 8], index)
        is_duplicate = index > 0 and offset == offsets[index - 1]
        candidate_batches = (
            range(3)
            if interleaved
            else range(on_time_batch, 3) if is_duplicate else [on_time_batch]
        )
        indices_by_batch[rng.choice(candidate_batches)].append(index)
    return [
        rows.take(rng.sample(indices, len(indices))) for indices in indices_by_batch
    ]


@pytest.fixture
def interrupt_runs(tmp_path_factory, monkeypatch):
    """Return a function that patches jobs to consume their topic over three runs.

    Each attempt at the second run commits one write and then crashes.
    """
    original_commit = files._reveal
    write_permits = threading.Semaphore(0)

    def commit_and_crash(*args):
        if write_permits.acquire(blocking=False):
            original_commit(*args)
        raise RuntimeError(CRASH_MESSAGE)

    def run_with_crashes(spark, *args):
        with monkeypatch.context() as patch:
            patch.setattr(files, "_reveal", commit_and_crash)
            for _ in range(20):
                write_permits.release()
                try:
                    return run_to_end(spark, *args)
                except StreamingQueryException as error:
                    assert CRASH_MESSAGE in str(error)
                    for query in spark.streams.active:
                        query.stop()
        pytest.fail("the job makes no progress between crashes")

    def enable_interruptions(interleaved: bool, **topic_options):
        def run_in_batches(spark, job, config, *args):
            feed = TopicFeed(spark, tmp_path_factory.mktemp("feed"))
            feed_config = replace(
                config,
                source=replace(config.source, path=str(feed.input), **topic_options),
            )
            runners = run_to_end, run_with_crashes, run_to_end
            for batch, runner in zip(
                split_into_batches(config.source, interleaved), runners, strict=True
            ):
                feed.deliver(batch)
                runner(spark, job, feed_config, *args)
            return feed_config

        for module in (datasets, merchants):
            monkeypatch.setattr(module, "run_to_end", run_in_batches)

    return enable_interruptions


@pytest.mark.parametrize("name", STREAMING_QUERY_NAMES)
def test_interrupted_job_matches_sql(spark, awkward_dir, interrupt_runs, name):
    interrupt_runs(interleaved=name in ORDER_INDEPENDENT_QUERIES)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, SQL_BY_QUERY[name]
    )


@pytest.mark.parametrize(
    "name", ["country_totals_job", "sales_routing_job", "word_count_job"]
)
def test_interrupted_job_with_offset_ranges_matches_sql(
    spark, awkward_dir, interrupt_runs, name
):
    interrupt_runs(interleaved=False, records_per_batch=160)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, SQL_BY_QUERY[name]
    )


@pytest.mark.parametrize("name", ["approx_heavy_words", "station_learned_alarms"])
def test_interrupted_job_matches_uninterrupted_run(
    spark, awkward_dir, interrupt_runs, name
):
    expected = collect_rows(QUERIES[name](spark, awkward_dir))
    interrupt_runs(interleaved=name in ORDER_INDEPENDENT_QUERIES)
    assert expected
    assert_rows_equal(QUERIES[name](spark, awkward_dir), expected)
