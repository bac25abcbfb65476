"""Entry points for each type of streaming job. Each starts a job and returns its running query.

``start_relay``
    Decode, route and map individual rows statelessly.
``start_per_record``, ``start_per_row``
    Run a *step* (a batch function with persisted state) on the decoded records of each micro-batch.
``start_batches``
    Run a step on any streaming DataFrame, such as a native Spark aggregation. The other entry points build on this.
"""

import time
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keytide.formats.base import ValueFormat
from keytide.operators.stateless import RecordFunction, RecordMapper, first_match
from keytide.records import to_records
from keytide.session import default_settings
from keytide.sources import files
from keytide.streaming import intake
from keytide.streaming.batch import Batch
from keytide.streaming.config import JobConfig
from keytide.streaming.offset_ranges import run_in_ranges
from keytide.streaming.progress import TopicRowCounter, record_progress

Step = Callable[[DataFrame, Batch], None]

# Each query runs in a cloned session. These defaults apply there unless the user has overridden them.
_QUERY_SETTINGS = {
    # State grows with key cardinality, so store it on disk rather than on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    # Caches live for one batch, and compressing them takes longer than all their reads combined.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # Let AQE scale the number of tasks and output files to the batch size, including for cached plans.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Spark 4.1 can skip the shuffle after a union of columnar caches even though their partitions were not combined.
    "spark.sql.unionOutputPartitioning": "false",
    # Lets a task write all routes of a batch without first sorting its rows by route.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def start_relay(
    spark: SparkSession,
    config: JobConfig,
    value_format: ValueFormat,
    routes: Mapping[str, RecordFunction],
    mapper: RecordMapper | None = None,
) -> StreamingQuery:
    """Route each row to the first topic in ``routes`` whose predicate matches its key and typed value, if any.

    Publishes the key and re-encoded value returned by ``mapper``, or the unchanged row if there is no mapper.
    Invalid records are quarantined and duplicates are preserved. A ``make_python_udf`` UDF in a route or
    mapper is also called for invalid records, with a null value, and that result is ignored.
    """
    key = col("record_key")
    value = col("value")
    encoded_value = col("record_value")
    is_valid = col("problem").isNull()
    route = when(is_valid, first_match(routes, key, value)).alias("route")
    if mapper is not None:
        new_key, new_value = mapper(key, value)
        key = when(is_valid, new_key.cast("string")).otherwise(key)
        encoded_value = when(is_valid, value_format.encode(new_value)).otherwise(
            encoded_value
        )
    routed_df = to_records(
        value_format.parse(config.source.stream(spark)),
        route,
        "problem",
        key=key,
        value=encoded_value,
    )
    return start_batches(
        config, routed_df, lambda df, batch: batch.distribute(list(routes), df)
    )


def start_per_row(
    spark: SparkSession, config: JobConfig, value_format: ValueFormat, step: Step
) -> StreamingQuery:
    """Run ``step`` on the typed records as delivered, including duplicates. Invalid records are quarantined."""
    parsed_df = intake.parse_for_intake(config.source.stream(spark), value_format)
    return start_batches(
        config, parsed_df, lambda df, batch: step(intake.ingest_batch(df, batch), batch)
    )


def start_per_record(
    spark: SparkSession, config: JobConfig, value_format: ValueFormat, step: Step
) -> StreamingQuery:
    """Like ``start_per_row``, but deduplicate the input so that ``step`` sees each record exactly once."""
    parsed_df = intake.parse_for_intake(config.source.stream(spark), value_format)
    return start_batches(
        config,
        parsed_df,
        lambda df, batch: step(
            intake.ingest_deduplicated(df, batch, value_format), batch
        ),
    )


def start_batches(
    config: JobConfig, stream_df: DataFrame, step: Step, uses_state_store: bool = False
) -> StreamingQuery:
    """Run ``step`` on each micro-batch. Expects one row per source row unless ``uses_state_store`` is set."""
    if uses_state_store:
        reject_offset_ranges(config)
    tables, row_counter = {}, TopicRowCounter()

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        _bind_output_to_checkpoint(df.sparkSession, config, micro_batch_id)
        if config.source.records_per_batch:
            run_in_ranges(df, micro_batch_id, config, run_batch)
        else:
            run_batch(df, micro_batch_id)

    def run_batch(df: DataFrame, batch_id: int) -> None:
        with Batch(df.sparkSession, config, batch_id, tables) as batch:
            records_read = None
            if uses_state_store:
                # Evaluating the batch commits the state, so materialize it once no matter how many writes run or are
                # skipped. The coalesce merges no partitions: it hides a sort order that Spark 4.1 fails to cache.
                df = batch.keep(df.coalesce(2**31 - 1))
            elif config.record_progress:
                records_read = batch.keep(df, now=False).count()
            step(df, batch)
            if config.record_progress:
                record_progress(batch, records_read, row_counter)

    return start_writer(
        stream_df.sparkSession,
        config,
        stream_df.writeStream.outputMode("update").foreachBatch(process_micro_batch),
    )


def start_writer(
    spark: SparkSession, config: JobConfig, writer: DataStreamWriter
) -> StreamingQuery:
    """Start ``writer`` with the job's checkpoint and trigger."""
    trigger = (
        {"processingTime": config.interval}
        if config.interval
        else {"availableNow": True}
    )
    with default_settings(spark, _QUERY_SETTINGS):
        return (
            writer.option("checkpointLocation", config.checkpoint)
            .trigger(**trigger)
            .start()
        )


def reject_offset_ranges(config: JobConfig) -> None:
    """Reject ``records_per_batch`` for jobs whose micro-batches are processed natively by Spark and cannot be split."""
    if config.source.records_per_batch:
        raise ValueError(
            "this job cannot work in ranges of offsets; bound it with files_per_batch"
        )


def stop_after_batch(query: StreamingQuery) -> None:
    """Stop a job after its current batch completes. ``query.stop()`` is equally safe but discards in-flight work."""

    def get_last_batch_id() -> int | None:
        return (
            progress["batchId"]
            if (progress := query.lastProgress) and progress["numInputRows"]
            else None
        )

    initial_batch_id = get_last_batch_id()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        time.sleep(0.02)
    query.stop()


def _bind_output_to_checkpoint(
    spark: SparkSession, config: JobConfig, micro_batch_id: int
) -> None:
    """Bind the output directory to the checkpoint on the first batch, and reject any other pairing.

    A different checkpoint maps the same batch IDs to different records, and a different directory lacks the state.
    Batch IDs also depend on whether micro-batches are split into offset ranges.
    """
    path = config.note_path("owner")
    query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    query_metadata = {
        "query_id": query_id,
        "in_ranges": bool(config.source.records_per_batch),
    }
    owner = (
        files.read_json_file(spark, path)
        if micro_batch_id
        else files.write_json_file_once(spark, path, query_metadata)
    )
    if owner is None or owner["query_id"] != query_id:
        raise ValueError(
            f"the output {config.output} does not belong to the checkpoint {config.checkpoint}"
        )
    if owner.get("in_ranges", False) != query_metadata["in_ranges"]:
        raise ValueError(
            "records_per_batch must be given at every start of a job or at none"
        )
