"""Payload-agnostic topic jobs: copy, trace, deduplicate, join, shard, compact and validate."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from keytide.formats.base import ValueFormat
from keytide.operators import tables
from keytide.operators.aggregates import count_by
from keytide.operators.running import Measure, row_count, with_running_aggregates
from keytide.operators.stateless import trace
from keytide.records import (
    epoch_column,
    drop_null_keys,
    order_columns,
    union_with_label,
    to_records,
    topic_schema,
)
from keytide.reports.topics import count_records
from keytide.sources import files
from keytide.sources.broker import BrokerTopic
from keytide.sources.folder_topic import FolderTopic
from keytide.sources.stored_table import TableSpec
from keytide.streaming.batch import Batch
from keytide.streaming.config import JobConfig
from keytide.streaming.journal import PrintJournal, create_print_journal
from keytide.streaming.runner import reject_offset_ranges, start_batches, start_writer
from keytide.streaming.stateful import accumulate

OUTPUT = "output"
TRACE = "trace"
PRINTED = "printed"


def copy_topic(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Copy every row to the ``output`` topic without decoding it."""
    return start_batches(
        config, config.source.stream(spark), lambda df, batch: batch.publish(OUTPUT, df)
    )


def peek_records(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Copy every row to the ``output`` topic and also print it to the ``trace`` side output."""

    def process_batch(df: DataFrame, batch: Batch) -> None:
        batch.publish(OUTPUT, df)
        batch.set_aside(TRACE, trace(df))

    return start_batches(config, config.source.stream(spark), process_batch)


def for_each_record(
    spark: SparkSession,
    config: JobConfig,
    action: Callable[[Row], None] | PrintJournal | None = None,
) -> StreamingQuery:
    """Run ``action`` on the executors for every row; by default, print the row to the ``printed`` side output.

    ``action`` is either a function that takes a row or a writer with ``open``, ``process`` and ``close`` methods.
    Processing is at-least-once: rows are never skipped, but may be replayed after a failure.
    """
    reject_offset_ranges(config)
    action = action or create_print_journal(spark, config.side_path(PRINTED))
    return start_writer(
        spark, config, config.source.stream(spark).writeStream.foreach(action)
    )


def drop_resends(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Deduplicate records by timestamp, key and value, forwarding only the first occurrence.

    Duplicates can arrive arbitrarily far apart, so the state store keeps one entry per distinct record.
    """
    records = config.source.stream(spark)
    dedup_state = (
        records.withColumn("batch_time", current_timestamp())
        .groupBy("record_ts", "record_key", "record_value")
        .agg(
            F.min(struct(*order_columns(records))).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    # Every micro-batch that updates a group emits it again; is_new is true only in the first of those batches.
    deduplicated = to_records(dedup_state.filter("is_new").select("*", "first.*"))
    return start_batches(
        config,
        deduplicated,
        lambda df, batch: batch.publish(OUTPUT, df),
        uses_state_store=True,
    )


def join_tables(
    spark: SparkSession, config: JobConfig, right: FolderTopic | BrokerTopic
) -> StreamingQuery:
    """Read two topics as tables and maintain their full outer join on the record key in the ``joined`` table.

    Each side of a row stores the log position of its latest update and is overwritten only by a later one,
    so the result is unaffected by how the two streams interleave or by duplicate updates.
    """
    sources = {"left_side": config.source, "right_side": right}
    streams = []
    for side, source in sources.items():
        records = drop_null_keys(source.stream(spark))
        sub_offset = (
            col("sub_offset")
            if "sub_offset" in records.columns
            else lit(None).cast("array<int>")
        )
        update = struct(
            epoch_column(records).alias("epoch"),
            "log_offset",
            sub_offset.alias("sub_offset"),
            "record_value",
        )
        streams.append(records.select("log_offset", "record_key", update.alias(side)))
    table = _build_joined_table(config, right)
    measures = {side: Measure(F.max, col(side)) for side in sources}

    def process_batch(updates: DataFrame, batch: Batch) -> None:
        accumulate(batch, table, updates, measures)

    return start_batches(
        config,
        streams[0].unionByName(streams[1], allowMissingColumns=True),
        process_batch,
    )


def read_joined_rows(
    spark: SparkSession, config: JobConfig, right: FolderTopic | BrokerTopic
) -> DataFrame:
    """Read the ``join_tables`` result: each non-deleted ``record_key`` with its ``left_value`` and ``right_value``."""
    value_columns = (
        col(f"{side}_side.record_value").alias(f"{side}_value")
        for side in ("left", "right")
    )
    joined = (
        config.table(spark, _build_joined_table(config, right))
        .read()
        .select("record_key", *value_columns)
    )
    return joined.filter("left_value IS NOT NULL OR right_value IS NOT NULL")


def _build_joined_table(
    config: JobConfig, right: FolderTopic | BrokerTopic
) -> TableSpec:
    side_type = "struct<epoch bigint, log_offset bigint, sub_offset array<int>, record_value {}>"
    value_schema = f"left_side {side_type.format(config.source.value_type)}, right_side {side_type.format(right.value_type)}"
    return TableSpec("joined", keys="record_key string", values=value_schema)


def publish_shards(records: DataFrame, path: str, shard_count: int) -> None:
    """Write ``records`` to the partitions ``shard=0``, ``shard=1``, ... under ``path``, unless it already exists.

    Records are hash-partitioned by key alone; those with a null key are distributed evenly. ``shard_offset``
    numbers each shard's records from 0 in log order and is computed in parallel within each shard.
    """
    shard_key = coalesce("record_key", col("log_offset").cast("string"))
    sharded = records.withColumn(
        "shard", pmod(xxhash64(shard_key), lit(shard_count)).cast("int")
    )
    numbered = with_running_aggregates(
        sharded, ["shard"], {"shard_offset": row_count()}
    )
    files.write_once(
        numbered.withColumn("shard_offset", col("shard_offset") - 1), path, "shard"
    )
    for shard in range(shard_count):
        files.make_folder(records.sparkSession, f"{path}/shard={shard}")


def shard_topic(path: str, shard: int, value_type: str = "string") -> FolderTopic:
    """Return a shard written by ``publish_shards`` as a topic."""
    return FolderTopic(
        f"{path}/shard={shard}", topic_schema(value_type, "shard_offset bigint")
    )


def compact_topic(records: DataFrame, path: str) -> FolderTopic:
    """Write the latest raw record for each non-deleted key as a new generation under ``path``, for any value type.

    A generation becomes visible only once complete. Earlier generations are retained for active readers.
    """
    spark = records.sparkSession
    files.write_once(
        to_records(tables.compact(records)),
        files.next_numbered_path(spark, path, "generation"),
    )
    return get_compacted_topic(spark, path, dict(records.dtypes)["record_value"])


def get_compacted_topic(
    spark: SparkSession, path: str, value_type: str = "string"
) -> FolderTopic:
    """Return the latest complete generation written by ``compact_topic``."""
    generations = files.list_children(spark, path)
    if not generations:
        raise FileNotFoundError(f"no compacted log under {path}")
    return FolderTopic(
        f"{path}/{generations[-1]}", topic_schema(value_type), redelivers=False
    )


def validate_topics(
    spark: SparkSession,
    topics: Mapping[str, tuple[FolderTopic, ValueFormat]],
    path: str,
) -> DataFrame:
    """Validate named topics against their formats and return one row of counts per topic.

    Every bad record is written with its ``topic_name`` and ``problem`` to a new folder under ``path``.
    Values are parsed only in that step; the valid count is the total minus bad records and tombstones.
    """
    counts, bad_records = {}, {}
    for name, (source, value_format) in topics.items():
        df = source.read(spark)
        counts[name] = count_records(df, value_format, source.redelivers)
        bad_records[name] = value_format.malformed(
            df.filter(~value_format.is_tombstone(col("record_value")))
        )
    output_path = files.next_numbered_path(spark, path, "check")
    files.write_once(
        union_with_label("topic_name", bad_records).distinct(), output_path
    )
    bad_counts = count_by(
        files.read_parquet_or_empty(spark, output_path, "topic_name string"),
        "topic_name",
        "bad_values",
    )
    report = (
        union_with_label("topic_name", counts)
        .join(bad_counts, "topic_name", "left")
        .fillna({"bad_values": 0})
    )
    valid_count = expr("record_count - tombstones - bad_values").alias("valid_values")
    return report.select(
        "topic_name",
        "row_count",
        "record_count",
        "null_keys",
        valid_count,
        "tombstones",
        "bad_values",
    )
