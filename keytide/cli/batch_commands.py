"""CLI subcommands for batch jobs."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc, lit

from keytide.cli.arguments import add_command, add_value_type, moment
from keytide.formats import payloads
from keytide.functions.text import strip_white_space
from keytide.jobs import loading, persons, sales, sketches, topics
from keytide.jobs.repair import RepairableSums
from keytide.models import daily_cycle
from keytide.plans.catalog import discover_queries
from keytide.records import order_columns, topic_schema
from keytide.reports.merchants import extract_merchant_clicks
from keytide.reports.stations import filter_complete_readings
from keytide.sources.folder_topic import FolderTopic
from keytide.sources.lines import read_lines

_FORMATS = {
    "click": payloads.CLICK,
    "sale": payloads.SALE,
    "reading": payloads.READING,
    "integer": payloads.INTEGER,
}


def register(subparsers) -> None:
    """Register the batch subcommands."""

    def add(name: str, handler: Callable) -> ArgumentParser:
        parser = add_command(subparsers, name, handler)
        parser.add_argument("--output", required=True, help="the folder to write to")
        return parser

    add("load-lines", _run_load_lines).add_argument(
        "--topic", required=True, help="the topic to append to"
    )
    add("publish-sales", _run_publish_sales).add_argument(
        "--key", required=True, help="the table's key column"
    )
    add_value_type(add("shard-topic", _run_shard_topic)).add_argument(
        "--shards", type=int, required=True
    )
    add_value_type(add("compact-topic", _run_compact_topic))
    add("check-topic", _run_check_topic).add_argument(
        "--format", choices=list(_FORMATS), required=True
    )
    add("merge-persons", _run_merge_persons).add_argument(
        "--snapshot", help="the Parquet table to start from"
    )
    add("replay-sales", _run_replay_sales).add_argument(
        "--since", type=moment, required=True
    )
    add("repair-sums", _run_repair_sums)
    add("sketch-clicks", _run_sketch_clicks)
    add("train-station-models", _run_train_station_models).add_argument(
        "--until", type=moment, required=True
    )
    add("query", _run_query).add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    add_command(subparsers, "tail-topic", _run_tail_topic).add_argument(
        "--records", type=int, default=20, help="how many"
    )
    add_command(subparsers, "estimate-clicks", _run_estimate_clicks).add_argument(
        "merchants", nargs="+", metavar="MERCHANT"
    )


def _run_load_lines(spark: SparkSession, options: Namespace) -> None:
    """Append key:value lines from text files to a topic, skipping lines that were already loaded."""
    loading.load_lines(
        read_lines(spark, options.input).withColumn("topic_name", lit(options.topic)),
        options.output,
    )


def _run_publish_sales(spark: SparkSession, options: Namespace) -> None:
    """Publish a Parquet table with country and amount columns as a topic of JSON sales records."""
    loading.publish_table(
        spark.read.parquet(options.input), options.key, payloads.SALE, options.output
    )


def _run_shard_topic(spark: SparkSession, options: Namespace) -> None:
    """Republish a topic as ordered shards, partitioned by key."""
    records = FolderTopic(options.input, topic_schema(options.value_type)).read(spark)
    topics.publish_shards(records, options.output, options.shards)


def _run_compact_topic(spark: SparkSession, options: Namespace) -> None:
    """Compact a changelog into a new generation, keeping the latest record for each non-deleted key."""
    topics.compact_topic(
        FolderTopic(options.input, topic_schema(options.value_type)).read(spark),
        options.output,
    )


def _run_check_topic(spark: SparkSession, options: Namespace) -> None:
    """Count a topic's valid, tombstone and malformed records, and save the malformed ones with their errors."""
    topics_to_validate = {
        options.input: (FolderTopic(options.input), _FORMATS[options.format])
    }
    topics.validate_topics(spark, topics_to_validate, options.output).show(
        vertical=True, truncate=False
    )


def _run_merge_persons(spark: SparkSession, options: Namespace) -> None:
    """Merge a sales changelog into the stored person table."""
    if options.snapshot:
        persons.write_initial_snapshot(
            spark.read.parquet(options.snapshot), options.output
        )
    persons.merge_changelog(FolderTopic(options.input).read(spark), options.output)


def _run_replay_sales(spark: SparkSession, options: Namespace) -> None:
    """Replay a sales topic from a timestamp to compute totals per key, keeping the results of earlier replays."""
    sales.replay_sales(spark, FolderTopic(options.input), options.since, options.output)


def _run_repair_sums(spark: SparkSession, options: Namespace) -> None:
    """Sum a numeric topic per key if not already done, then replay quarantined records with whitespace trimmed."""
    store = RepairableSums(spark, options.output)
    store.first_run(FolderTopic(options.input).read_distinct(spark))
    store.replay(strip_white_space)


def _run_sketch_clicks(spark: SparkSession, options: Namespace) -> None:
    """Write fixed-size sketches of a topic's clicks per merchant and distinct merchants per place and day."""
    clicks = extract_merchant_clicks(
        payloads.CLICK.decode(FolderTopic(options.input).read_distinct(spark))
    )
    sketches.store_click_counters(clicks, options.output)
    sketches.store_daily_merchants(clicks, options.output)


def _run_estimate_clicks(spark: SparkSession, options: Namespace) -> None:
    """Print some merchants' click counts as the output of sketch-clicks estimates them."""
    merchants = spark.createDataFrame(
        [(merchant,) for merchant in options.merchants], "merchant_id string"
    )
    sketches.estimate_click_counts(merchants, options.input).show(
        len(options.merchants), truncate=False
    )


def _run_train_station_models(spark: SparkSession, options: Namespace) -> None:
    """Train a daily cycle model for each station from a topic of readings."""
    readings = filter_complete_readings(
        payloads.NULLABLE_READING.decode(
            FolderTopic(options.input).read_distinct(spark)
        )
    )
    daily_cycle.train(readings, options.until, options.output)


def _run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query over a data directory and write the result as Parquet."""
    discover_queries()[options.name](spark, options.input).write.parquet(options.output)


def _run_tail_topic(spark: SparkSession, options: Namespace) -> None:
    """Print the last records of a topic directory or side output, regardless of value type."""
    records = spark.read.parquet(options.input, recursiveFileLookup=True)
    sort_cols = order_columns(records)
    records.orderBy(*map(desc, sort_cols)).limit(options.records).orderBy(
        *sort_cols
    ).show(options.records, truncate=False)
