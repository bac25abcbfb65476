"""Helpers to read a data directory's topics and tables and run streaming jobs on them to completion."""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keytide.records import RAW_SCHEMA
from keytide.session import new_shared_path
from keytide.sources.folder_topic import FolderTopic
from keytide.streaming.config import JobConfig

# The Mondays that start the second, third and fourth weeks of the month covered by the dataset.
WEEK_2, WEEK_3, WEEK_4 = (datetime(2025, 3, day, tzinfo=UTC) for day in (10, 17, 24))

_EXACTLY_ONCE_TOPICS = {
    "merchant_events",
    "order_feed",
    "country_sales",
    "person_sales",
}
_TABLE_SCHEMAS = {
    "documents": "text string",
    "person_snapshot": "person_key string, country string, amount double",
    "producer_lines": "line_id bigint, topic_name string, line_text string",
}


def topic(data_dir: str, name: str, **options) -> FolderTopic:
    """Return a raw topic in the data directory; ``options`` are passed to ``FolderTopic``."""
    return FolderTopic(
        f"{data_dir}/{name}.parquet",
        RAW_SCHEMA,
        redelivers=name not in _EXACTLY_ONCE_TOPICS,
        **options,
    )


def records(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the deduplicated records of a raw topic."""
    return topic(data_dir, name).read_distinct(spark)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory using its predefined schema."""
    return spark.read.schema(_TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_run_config(
    spark: SparkSession, source: FolderTopic, **settings
) -> JobConfig:
    """Create a job config for ``source`` with new output and checkpoint paths in the shared directory."""
    run_dir = new_shared_path(spark, "run")
    return JobConfig(source, f"{run_dir}/output", f"{run_dir}/checkpoint", **settings)


def run_to_end(
    spark: SparkSession, job: Callable, config: JobConfig, *arguments
) -> JobConfig:
    """Start a job, wait for all its queries to terminate, and return ``config`` for reading the outputs."""
    queries: StreamingQuery | list[StreamingQuery] = job(spark, config, *arguments)
    for query in queries if isinstance(queries, list) else [queries]:
        query.awaitTermination()
    return config


def run_from_empty_state(
    spark: SparkSession, job: Callable, source: FolderTopic, *arguments
) -> JobConfig:
    """Run a job to completion, starting from empty state."""
    return run_to_end(spark, job, create_run_config(spark, source), *arguments)
