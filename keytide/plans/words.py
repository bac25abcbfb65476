"""Queries on ``text_lines`` and ``documents``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keytide.functions.text import all_words
from keytide.jobs import words as jobs
from keytide.plans.datasets import run_from_empty_state, records, table, topic
from keytide.records import element_position
from keytide.reports import words as reports
from keytide.streaming.config import JobConfig

REPORTED_SHARE = 0.0005


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every update published by the word count job; trailing spaces produce no tokens."""
    return _read_published_counts(
        spark,
        run_from_empty_state(spark, jobs.count_words, topic(data_dir, "text_lines")),
    )


def word_count_keep_trailing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every update published by the word count job when trailing empty tokens are also counted."""
    return _read_published_counts(
        spark,
        run_from_empty_state(
            spark, jobs.count_words_keeping_trailing, topic(data_dir, "text_lines")
        ),
    )


def _read_published_counts(spark: SparkSession, run: JobConfig) -> DataFrame:
    return run.read_topic(spark, jobs.WORD_COUNTS, "bigint").select(
        "log_offset",
        element_position().alias("word_pos"),
        col("record_key").alias("word"),
        col("record_value").alias("running_count"),
    )


def stream_word_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored table of current word counts, built from batches that may arrive out of order."""
    run = run_from_empty_state(
        spark, jobs.keep_word_table, topic(data_dir, "text_lines", ordered=False)
    )
    return run.table(spark, jobs.WORD_TABLE).read()


def approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stream's heavy hitters: all words with a frequency of at least 0.1%, and none below 0.05%."""
    run = run_from_empty_state(
        spark, jobs.track_frequent_words, topic(data_dir, "text_lines", ordered=False)
    )
    summary = run.table(spark, jobs.WORD_SUMMARY).read()
    return summary.filter(col("count_estimate") > REPORTED_SHARE * col("total_words"))


def word_count_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the word histogram of the stored documents."""
    return reports.compute_word_histogram(
        table(spark, data_dir, "documents"), "text", all_words
    )


def word_daily_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent words per UTC day, breaking ties lexicographically."""
    return reports.find_daily_top_words(records(spark, data_dir, "text_lines"))
