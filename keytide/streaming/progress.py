"""Persistent per-batch progress metrics for streaming jobs."""

from urllib.parse import unquote

from pyspark.sql.functions import create_map, current_timestamp, lit

from keytide.sources.folder_topic import FolderTopic
from keytide.streaming.batch import Batch
from keytide.streaming.config import QUARANTINE

PROGRESS = "progress"
PROGRESS_SCHEMA = (
    "batch_id bigint, finished_at timestamp, records_read bigint, records_quarantined bigint, "
    "written map<string, bigint>, backlog_records bigint"
)


class TopicRowCounter:
    """Incremental row counter for a folder topic that counts each file only once."""

    def __init__(self):
        self._counted: set[str] = set()
        self._rows = 0

    def now(self, batch: Batch) -> int:
        """Return the row count as of this batch. An ``availableNow`` run ignores new files, so it lists files once."""
        if batch.config.interval or not self._counted:
            source = batch.config.source
            if new_files := set(source.read(batch.spark).inputFiles()) - self._counted:
                self._rows += source.read(batch.spark, *map(unquote, new_files)).count()
                self._counted |= new_files
        return self._rows


def record_progress(
    batch: Batch, records_read: int | None, row_counter: TopicRowCounter
) -> None:
    """Append the batch's metrics to the ``progress`` side output.

    ``written`` holds the row count per topic and side output. ``backlog_records`` is the number of unread
    rows in a folder topic. It is null for broker topics and, like ``records_read``, for jobs whose rows
    pass through Spark's state store first; use the streaming query's own progress metrics for those.
    """
    backlog = None
    if records_read is not None and isinstance(batch.config.source, FolderTopic):
        batch.notes["records_read"] = batch.notes.get("records_read", 0) + records_read
        backlog = row_counter.now(batch) - batch.notes["records_read"]
    batch.await_writes()
    written_counts = create_map(
        *(lit(item) for entry in batch.written.items() for item in entry)
    )
    progress_df = batch.spark.range(1, numPartitions=1).select(
        lit(batch.number).cast("bigint").alias("batch_id"),
        current_timestamp().alias("finished_at"),
        lit(records_read).cast("bigint").alias("records_read"),
        lit(batch.written.get(QUARANTINE, 0))
        .cast("bigint")
        .alias("records_quarantined"),
        written_counts.cast("map<string, bigint>").alias("written"),
        lit(backlog).cast("bigint").alias("backlog_records"),
    )
    batch.set_aside(PROGRESS, progress_df)
