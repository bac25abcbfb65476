"""General-purpose queries for copying, loading and inspecting topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from keytide.formats.json_object import JsonFormat
from keytide.formats.payloads import CLICK, INTEGER, READING, SALE
from keytide.jobs import loading, persons, words
from keytide.jobs import topics as jobs
from keytide.operators.skew import lookup_join
from keytide.plans.datasets import run_from_empty_state, records, table, topic
from keytide.records import RAW_SCHEMA, union_with_label
from keytide.reports import topics as reports
from keytide.session import new_shared_path
from keytide.streaming.config import TRACE_SCHEMA
from keytide.streaming.journal import JOURNAL_SCHEMA

TOPIC_FORMATS = {
    "merchant_events": CLICK,
    "order_feed": CLICK,
    "country_sales": SALE,
    "person_sales": SALE,
    "temperature_readings": READING,
    "number_records": INTEGER,
}
CHANGELOGS = ("country_sales", "person_sales")


def topic_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``merchant_events`` and return the output topic."""
    run = run_from_empty_state(
        spark, jobs.copy_topic, topic(data_dir, "merchant_events")
    )
    return run.read_topic(spark, jobs.OUTPUT).drop("epoch", "sub_offset")


def record_peek_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forwarded ``number_records`` row with its trace line (null if trace and output counts differ)."""
    run = run_from_empty_state(
        spark, jobs.peek_records, topic(data_dir, "number_records")
    )
    forwarded = run.read_topic(spark, jobs.OUTPUT)
    traces = run.read_side(spark, jobs.TRACE, TRACE_SCHEMA)
    combined = traces.unionByName(
        forwarded.select("log_offset"), allowMissingColumns=True
    )
    trace_line = when(2 * count("trace_line") == count("*"), F.max("trace_line")).alias(
        "trace_line"
    )
    traced = lookup_join(
        forwarded, combined.groupBy("log_offset").agg(trace_line), "log_offset", "left"
    )
    return traced.select("log_offset", "record_key", "record_value", "trace_line")


def record_foreach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a print action on every row of ``list_records`` and return its output."""
    run = run_from_empty_state(
        spark, jobs.for_each_record, topic(data_dir, "list_records")
    )
    return run.read_side(spark, jobs.PRINTED, JOURNAL_SCHEMA)


def stream_resend_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate producer resends in ``order_feed`` and return the output topic."""
    run = run_from_empty_state(spark, jobs.drop_resends, topic(data_dir, "order_feed"))
    return run.read_topic(spark, jobs.OUTPUT).drop("epoch", "sub_offset")


def keyed_shard_publish(
    spark: SparkSession, data_dir: str, shard_count: int = 12
) -> DataFrame:
    """Publish ``merchant_events`` to ordered shards and read them back."""
    path = new_shared_path(spark, "shards")
    jobs.publish_shards(records(spark, data_dir, "merchant_events"), path, shard_count)
    shards = spark.read.schema(f"{RAW_SCHEMA}, shard_offset bigint, shard int").parquet(
        path
    )
    return shards.select(
        "log_offset", "record_key", "record_value", "shard", "shard_offset"
    )


def person_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact ``person_sales`` to the latest raw record of each non-deleted key."""
    compacted = jobs.compact_topic(
        records(spark, data_dir, "person_sales"), new_shared_path(spark, "compacted")
    )
    return compacted.read(spark).select(
        "record_key", "log_offset", "record_ts", "record_value"
    )


def typed_topic_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the word count and country total topics to the latest update per key."""
    compacted_by_topic = {}
    for job, source_topic, output_topic, value_type in (
        (words.count_words, "text_lines", words.WORD_COUNTS, "bigint"),
        (persons.total_by_country, "person_sales", persons.COUNTRY_TOTALS, "double"),
    ):
        updates = run_from_empty_state(
            spark, job, topic(data_dir, source_topic)
        ).read_topic(spark, output_topic, value_type)
        value_columns = [
            expr(
                f"{'record_value' if column_type == value_type else 'NULL'}::{column_type} AS {column}"
            )
            for column, column_type in (
                ("long_value", "bigint"),
                ("double_value", "double"),
            )
        ]
        compacted = jobs.compact_topic(
            updates, new_shared_path(spark, "compacted")
        ).read(spark)
        compacted_by_topic[output_topic] = compacted.select(
            "record_key", col("log_offset").alias("source_offset"), *value_columns
        )
    return union_with_label("topic_name", compacted_by_topic)


def producer_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid lines of ``producer_lines`` into their target topics and read them back."""
    path = new_shared_path(spark, "loaded")
    loading.load_lines(
        table(spark, data_dir, "producer_lines").withColumn(
            "origin", lit("producer_lines")
        ),
        path,
    )
    loaded = loading.read_loaded_records(spark, path)
    return loaded.select(
        "line_id",
        "topic_name",
        col("log_offset").alias("new_offset"),
        "record_key",
        "record_value",
    )


def topic_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, tombstone and malformed values per typed topic, and store malformed records with their errors."""
    typed_topics = {
        name: (topic(data_dir, name), value_format)
        for name, value_format in TOPIC_FORMATS.items()
    }
    return jobs.validate_topics(
        spark, typed_topics, new_shared_path(spark, "bad-records")
    )


def topic_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and types observed in each JSON topic, including misspelled and new fields."""
    json_formats = {
        name: fmt for name, fmt in TOPIC_FORMATS.items() if isinstance(fmt, JsonFormat)
    }
    profiles = {
        name: reports.profile_fields(records(spark, data_dir, name), fmt)
        for name, fmt in json_formats.items()
    }
    return union_with_label("topic_name", profiles)


def topic_key_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each typed topic's hottest key and the shard count beyond which that key becomes the bottleneck."""
    return union_with_label(
        "topic_name",
        {
            name: reports.compute_key_skew(topic(data_dir, name).read(spark))
            for name in TOPIC_FORMATS
        },
    )


def compaction_backlog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each sales changelog is obsolete and whether compaction is due."""
    backlogs = {
        name: reports.compute_compaction_backlog(records(spark, data_dir, name))
        for name in CHANGELOGS
    }
    return union_with_label("topic_name", backlogs)


def topic_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the daily event-time lateness of ``merchant_events`` to help choose a grace period."""
    return reports.compute_daily_lateness(records(spark, data_dir, "merchant_events"))
