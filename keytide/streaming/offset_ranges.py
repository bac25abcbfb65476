"""Backlog processing for ordered topics in batches of bounded size.

Spark can limit a micro-batch only by files, and file listings carry no offset information. Each micro-batch therefore
reads all new files and is split here into consecutive offset ranges. Each range runs as a regular batch with its
own ID, outputs and state, so after a crash the job resumes from the interrupted range.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keytide.session import new_shared_path
from keytide.sources import files
from keytide.streaming.config import JobConfig

_SAMPLES_PER_RANGE = 256


def run_in_ranges(
    df: DataFrame,
    micro_batch_id: int,
    config: JobConfig,
    run_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``run_batch`` with the rows and batch ID of each unfinished offset range of a micro-batch, in order.

    The input is scanned twice regardless of the number of ranges: once to sample offsets and once to stage the ranges.
    """
    spark = df.sparkSession
    plan = _plan_ranges(df, micro_batch_id, config)
    first_batch_id = plan["first_batch"]
    boundaries = plan["borders"]
    if not boundaries:
        run_batch(df, first_batch_id)
        return
    staging_path = new_shared_path(spark, "offset-ranges")
    try:
        df.withColumn(
            "batch", expr(_batch_number_sql(boundaries, first_batch_id))
        ).write.parquet(staging_path, partitionBy="batch")
        for batch_id in range(first_batch_id, first_batch_id + len(boundaries) + 1):
            marker_path = config.note_path(f"finished-{batch_id:010d}")
            if not files.exists(spark, marker_path):
                run_batch(
                    files.read_parquet_or_empty(
                        spark, f"{staging_path}/batch={batch_id}", df.schema.toDDL()
                    ),
                    batch_id,
                )
                files.write_json_file_once(spark, marker_path, {})
    finally:
        files.remove_owned_folder(spark, staging_path)


def _plan_ranges(df: DataFrame, micro_batch_id: int, config: JobConfig) -> dict:
    """Return the first range's batch ID and the other ranges' start offsets. Retries reuse the persisted plan."""
    spark = df.sparkSession
    batch_size = config.source.records_per_batch
    path, previous_path = (
        config.note_path(f"ranges-{plan_id:010d}")
        for plan_id in (micro_batch_id, micro_batch_id - 1)
    )
    if saved_plan := files.read_json_file(spark, path):
        return saved_plan
    previous_plan = files.read_json_file(spark, previous_path)
    first_batch_id = (
        previous_plan["first_batch"] + len(previous_plan["borders"]) + 1
        if micro_batch_id
        else 0
    )
    stride = min(batch_size, _SAMPLES_PER_RANGE)
    sample = sorted(
        row.log_offset
        for row in df.select("log_offset").sample(stride / batch_size, seed=0).collect()
    )
    return files.write_json_file_once(
        spark,
        path,
        {"first_batch": first_batch_id, "borders": sorted(set(sample[stride::stride]))},
    )


def _batch_number_sql(boundaries: list[int], first_batch_id: int) -> str:
    """Build a SQL expression that maps ``log_offset`` to a batch ID by binary search over the range boundaries."""
    if not boundaries:
        return str(first_batch_id)
    mid = len(boundaries) // 2
    left_sql = _batch_number_sql(boundaries[:mid], first_batch_id)
    right_sql = _batch_number_sql(boundaries[mid + 1 :], first_batch_id + mid + 1)
    return f"IF(log_offset < {boundaries[mid]}L, {left_sql}, {right_sql})"
