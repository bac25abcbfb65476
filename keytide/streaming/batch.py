"""State access and output writes for a single micro-batch.

After a crash, Spark replays the uncommitted batch with the same batch ID and records. Every output
is named after that ID and written at most once, and state is always read as it was *before* the
batch. A retry therefore performs only the writes that the first attempt did not complete, and a
batch's outputs can be written in any order or concurrently.
"""

from collections.abc import Callable, Container, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_if,
    lit,
    nvl2,
)

from keytide.formats.base import get_rejected_records
from keytide.operators.skew import KeySizes
from keytide.sources import files
from keytide.sources.broker import order_within_keys
from keytide.sources.stored_table import ALL_PARTITIONS, StoredTable, TableSpec
from keytide.streaming.config import QUARANTINE, JobConfig

# Table version of the initial state, loaded before the first batch. Batch n writes version n + 1.
INITIAL_VERSION = 0

# Name of the row count column in a per-key batch summary.
KEY_ROWS = "key_rows"

_CONCURRENT_WRITES = 4


class BadRecordError(ValueError):
    """Raised when a job with ``stop_on_bad_record`` enabled encounters a bad record."""


class Batch:
    """The context in which a job step reads state and writes results. A step writes each output in a single call.

    File and table writes run concurrently in background threads. Exiting the ``with`` block waits for
    all of them and raises the first failure, so Spark commits a batch only after every write succeeds.

    Attributes:
        notes: Small JSON metadata saved by the previous batch. Updates carry over to the next batch.
        written: Row counts for each completed topic and side output, if ``record_progress`` is enabled.
    """

    def __init__(
        self,
        spark: SparkSession,
        config: JobConfig,
        batch_id: int,
        tables: dict[TableSpec, StoredTable],
    ):
        self.spark = spark
        self.config = config
        self.number = batch_id
        self.notes = files.read_json_file(spark, self._note_path(batch_id - 1)) or {}
        self.written: dict[str, int] = {}
        self._tables = tables
        self._version = INITIAL_VERSION + 1 + batch_id
        self._folder = f"{config.pass_name}batch-{batch_id:010d}"
        self._cached: list[DataFrame] = []
        self._writers = ThreadPoolExecutor(_CONCURRENT_WRITES)
        self._writes: list[Future] = []

    def __enter__(self) -> "Batch":
        return self

    def __exit__(self, exc_type, *_) -> None:
        self._writers.shutdown(cancel_futures=exc_type is not None)
        for df in reversed(self._cached):
            df.unpersist()
        if exc_type is None:
            self.await_writes()
            if self.notes:
                files.write_json_file_once(
                    self.spark, self._note_path(self.number), self.notes
                )

    def await_writes(self) -> None:
        """Wait for all submitted writes, and raise the first failure."""
        for future in self._writes:
            future.result()

    def keep(self, df: DataFrame, *, now: bool = True) -> DataFrame:
        """Cache a reused DataFrame until the batch ends. Lost partitions are recomputed.

        Caching is eager so that concurrent writes do not race to compute the data. Pass ``now=False`` if the
        caller's next action will populate the cache.
        """
        if not df.is_cached:
            self._cached.append(df.persist())
            if now:
                df.count()
        return df

    def publish(self, topic: str, records: DataFrame) -> None:
        """Append records to an output topic."""
        if self.config.broker:
            records = self.keep(records) if self.config.record_progress else records
            self._send(
                topic, order_within_keys(records.withColumn("topic", lit(topic)))
            )
            if self.config.record_progress:
                self.written[topic] = records.count()
        else:
            self._submit(self._append, topic, records, self._topic_folder(topic))

    def set_aside(self, name: str, df: DataFrame) -> None:
        """Append rows to a side output, which is always file-based."""
        self._submit(self._append, name, df, self._side_folder(name))

    def quarantine(self, bad_records: DataFrame) -> None:
        """Quarantine records that have a ``problem``, or raise on the first one if ``stop_on_bad_record`` is set."""
        if not self.config.stop_on_bad_record:
            # Rebalance so that each task does not write a tiny file for its few bad records.
            self.set_aside(QUARANTINE, bad_records.hint("rebalance"))
        elif (
            first := bad_records.select("log_offset", "problem")
            .orderBy("log_offset")
            .first()
        ):
            raise BadRecordError(
                f"bad record at offset {first.log_offset}: {first.problem}"
            )

    def distribute(self, topics: Sequence[str], df: DataFrame) -> None:
        """Route each row to one of ``topics`` by its ``route`` column, and quarantine rows with a ``problem``.

        At most one of ``route`` and ``problem`` may be set per row, and ``df`` must preserve the source's
        partitioning and order. When all outputs are file-based, they are written in a single pass.
        """
        if self.config.record_progress:
            counts = df.agg(
                *(count_if(col("route") == topic) for topic in topics), count("problem")
            ).first()
            self.written.update(zip([*topics, QUARANTINE], counts, strict=True))
        if self.config.broker or self.config.stop_on_bad_record:
            self.quarantine(get_rejected_records(self.keep(df)))
        if self.config.broker:
            routed = df.filter("route IS NOT NULL").withColumnRenamed("route", "topic")
            self._send(
                topics[0],
                (
                    routed
                    if self.config.source.reads_in_key_order
                    else order_within_keys(routed)
                ),
            )
        else:
            output_paths = [
                self._side_folder(QUARANTINE),
                *map(self._topic_folder, topics),
            ]
            path_index = nvl2(
                "problem", lit(0), array_position(lit(list(topics)), col("route"))
            )
            self._submit(
                files.write_each_once,
                df.withColumn("route", path_index),
                "route",
                output_paths,
            )

    def stored(
        self,
        spec: TableSpec,
        touched_by: DataFrame | None = None,
        partitions: Container[int] | None = None,
        where: Column | str = "true",
    ) -> DataFrame:
        """Read a table as it was before this batch, optionally filtered by ``partitions`` and ``where``.

        If ``touched_by`` is given, semi-join against it on whichever key columns it contains.
        """
        table = self._table(spec)
        if touched_by is None or table.is_blank(self._version):
            return table.read(
                self._version, ALL_PARTITIONS if partitions is None else partitions
            ).filter(where)
        # Caching gives Spark the size of the key set, so it can broadcast a small one and avoid shuffling the table.
        keys_df = touched_by.select(
            *(key for key in table.keys if key in touched_by.columns)
        ).distinct()
        keys_df = self.keep(keys_df, now=partitions is not None)
        return self.keep(table.lookup(keys_df, self._version, partitions).filter(where))

    def open(
        self, spec: TableSpec, key_summary: DataFrame
    ) -> tuple[DataFrame, KeySizes]:
        """Return the pre-batch state for the keys in ``key_summary``, along with key size statistics.

        ``key_summary`` must have one row per key and a ``KEY_ROWS`` column. It is cached as a side effect, so a
        single pass over the batch finds the affected keys, their partitions and whether any key is hot.
        """
        table = self._table(spec)
        aggregates = collect_set(table.partition()), F.sum(KEY_ROWS), F.max(KEY_ROWS)
        partitions, total_rows, max_key_rows = (
            self.keep(key_summary, now=False).agg(*aggregates).first()
        )
        key_sizes = KeySizes(total_rows or 0, max_key_rows or 0)
        if table.is_blank(self._version):
            return table.read(self._version), key_sizes
        return (
            self.keep(
                table.lookup(
                    key_summary.select(*table.keys), self._version, set(partitions)
                )
            ),
            key_sizes,
        )

    def upsert(
        self,
        spec: TableSpec,
        df: DataFrame,
        deleted: DataFrame | None = None,
        retained: Container[int] = ALL_PARTITIONS,
    ) -> None:
        """Apply upserts and deletes to a table; see ``StoredTable.upsert``."""
        self._submit(self._table(spec).upsert, self._version, df, deleted, retained)

    def replace(self, spec: TableSpec, df: DataFrame) -> None:
        """Overwrite a table with ``df``."""
        self._submit(self._table(spec).replace, self._version, df)

    def _submit(self, write_fn: Callable, *args) -> None:
        # The thread inherits the query's job group, so stopping the query cancels its writes too.
        self._writes.append(
            self._writers.submit(inheritable_thread_target(self.spark)(write_fn), *args)
        )

    def _append(self, name: str, df: DataFrame, path: str) -> None:
        files.write_once(df, path)
        if self.config.record_progress:
            # The count comes from the Parquet footers, even if an earlier attempt wrote the files.
            self.written[name] = self.spark.read.schema(df.schema).parquet(path).count()

    def _send(self, label: str, records: DataFrame) -> None:
        """Publish unless a commit marker exists. Only a failure before the marker is written can cause duplicates."""
        marker_path = f"{self.config.output}/receipts/{label}/{self._folder}.json"
        if not files.exists(self.spark, marker_path):
            self.config.broker.publish(
                records.replace(dict(self.config.topic_names), subset="topic")
            )
            files.write_json_file_once(
                self.spark, marker_path, {"servers": self.config.broker.servers}
            )

    def _table(self, spec: TableSpec) -> StoredTable:
        if spec not in self._tables:
            self._tables[spec] = self.config.table(self.spark, spec)
        return self._tables[spec]

    def _topic_folder(self, topic: str) -> str:
        return f"{self.config.topic_path(topic)}/{self._folder}"

    def _side_folder(self, name: str) -> str:
        return f"{self.config.side_path(name)}/{self._folder}"

    def _note_path(self, batch_id: int) -> str:
        return self.config.note_path(f"batch-{batch_id:010d}")
