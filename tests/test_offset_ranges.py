"""A backlog that is worked off in ranges of offsets gives the same outputs as one batch. All records are made up."""

import random
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from keytide.cli import main
from keytide.jobs import lists, topics
from keytide.plans import datasets, merchants
from keytide.plans.datasets import run_to_end
from keytide.sources import files
from keytide.sources.folder_topic import FolderTopic
from keytide.streaming.runner import start_batches
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.feeding import TopicFeed, collect_in_log_order
from tests.made_up_data import START_TIME, to_arrow
from tests.queries import QUERIES, SQL_BY_QUERY


def deliver_shuffled(feed: TopicFeed, offsets: list[int], file_count: int) -> None:
    shuffled = random.Random(1).sample(offsets, len(offsets))
    for file_index in range(file_count):
        feed.deliver(
            to_arrow(
                [
                    (offset, START_TIME, "k", "v")
                    for offset in shuffled[file_index::file_count]
                ]
            )
        )


def test_offset_ranges_are_ordered_and_close_to_target_size(feed):
    def process_batch(df, batch):
        batches.append(
            (
                batch.number,
                *df.agg(F.min("log_offset"), F.max("log_offset"), count("*")).first(),
            )
        )

    batches = []
    deliver_shuffled(feed, [number**3 for number in range(10_000)], file_count=3)
    feed.declare(records_per_batch=2000)
    feed.run(
        lambda spark, config: start_batches(
            config, config.source.stream(spark), process_batch
        )
    )
    batch_ids, min_offsets, max_offsets, sizes = zip(*batches, strict=True)
    assert batch_ids == tuple(range(len(batches))) and sum(sizes) == 10_000
    assert all(end < start for end, start in zip(max_offsets, min_offsets[1:]))
    assert min(sizes[:-1]) > 1500 and max(sizes) < 2500


def test_counts_resume_across_restarts_with_different_batch_sizes_and_duplicates(
    spark, feed
):
    for offsets, batch_size in (
        ([*range(8), 3], "3"),
        ([8], "5"),
        ([2, *range(9, 13)], "2"),
    ):
        deliver_shuffled(feed, offsets, file_count=min(2, len(offsets)))
        main(["count-keys", *feed.locations(), "--records-per-batch", batch_size])
    counts_df = feed.config.read_topic(spark, lists.KEY_COUNTS, "bigint")
    assert collect_in_log_order(counts_df, "log_offset", "record_value") == [
        (offset, offset + 1) for offset in range(13)
    ]
    assert (
        len(files.list_children(spark, feed.config.topic_path(lists.KEY_COUNTS))) == 7
    )


def test_restart_resumes_from_failed_offset_range(feed):
    def process_batch(df, batch):
        attempts.append((batch.number, df.count()))
        if len(attempts) == 2:
            raise RuntimeError("simulated crash")

    def start_job(spark, config):
        return start_batches(config, config.source.stream(spark), process_batch)

    attempts = []
    deliver_shuffled(feed, list(range(6)), file_count=2)
    feed.declare(records_per_batch=2)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        feed.run(start_job)
    feed.declare(records_per_batch=100)
    feed.run(start_job)
    assert attempts == [(0, 2), (1, 2), (1, 2), (2, 2)]


@pytest.mark.parametrize(
    "name", ["merchant_chain_job", "stream_hourly_sales_with_grace", "topic_copy_job"]
)
def test_job_with_offset_ranges_matches_sql(spark, awkward_dir, monkeypatch, name):
    def run_with_offset_ranges(spark, job, config, *args):
        source = replace(config.source, ordered=True, records_per_batch=150)
        return run_to_end(spark, job, replace(config, source=source), *args)

    for module in (datasets, merchants):
        monkeypatch.setattr(module, "run_to_end", run_with_offset_ranges)
    assert_matches_sql(
        QUERIES[name](spark, awkward_dir), awkward_dir, SQL_BY_QUERY[name]
    )


def test_joins_two_topics_with_offset_ranges(spark, feed, tmp_path):
    right_feed = TopicFeed(spark, tmp_path / "right")
    feed.send(("a", "old"), ("b", "only"), ("a", "new"))
    right_feed.send(("a", "other"))
    feed.declare(records_per_batch=2)
    run = feed.run(topics.join_tables, right_feed.config.source)
    assert_rows_equal(
        topics.read_joined_rows(spark, run, right_feed.config.source),
        [("a", "new", "other"), ("b", "only", None)],
    )


@pytest.mark.parametrize(("first", "then"), [(None, 1), (1, None)])
def test_rejects_batch_numbering_change_on_restart(feed, first, then):
    feed.send(("k", "v"), ("k", "v"))
    feed.declare(records_per_batch=first)
    feed.run(topics.copy_topic)
    feed.send(("k", "v"))
    feed.declare(records_per_batch=then)
    with pytest.raises(StreamingQueryException, match="every start"):
        feed.run(topics.copy_topic)


@pytest.mark.parametrize("job", [topics.drop_resends, topics.for_each_record])
def test_unsupported_jobs_reject_offset_ranges(feed, job):
    feed.declare(records_per_batch=1)
    with pytest.raises(ValueError, match="ranges of offsets"):
        feed.run(job)


@pytest.mark.parametrize(
    "options", [{"records_per_batch": 0}, {"records_per_batch": 1, "ordered": False}]
)
def test_offset_ranges_require_ordered_topic_and_positive_batch_size(options):
    with pytest.raises(ValueError, match="records_per_batch"):
        FolderTopic("topic", **options)
