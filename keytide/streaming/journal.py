"""A foreach sink that logs formatted records to Parquet files so they can be read back."""

import uuid

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import Row, SparkSession

from keytide.sources import files

JOURNAL_SCHEMA = "log_offset bigint, printed_text string"

_ENTRIES_PER_WRITE = 50_000


class PrintJournal:
    """Writes ``key=K, value=V`` for each record, directly from the executor that processes it.

    Implements the open/process/close protocol of ``DataStreamWriter.foreach``. Each task commits its
    file to the directory ``uri`` on success, overwriting the output of any previous attempt.
    """

    def __init__(self, uri: str):
        self._uri = uri
        self._schema = pa.schema(
            [("log_offset", pa.int64()), ("printed_text", pa.large_string())]
        )

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self._file_system, output_dir = fs.FileSystem.from_uri(self._uri)
        self._draft = f"{output_dir}/_draft-{uuid.uuid4().hex}"
        self._final = (
            f"{output_dir}/batch-{epoch_id:010d}-part-{partition_id:06d}.parquet"
        )
        self._writer = parquet.ParquetWriter(
            self._draft, self._schema, filesystem=self._file_system
        )
        self._offsets, self._lines = [], []
        return True

    def process(self, record: Row) -> None:
        key, value = (
            "null" if field is None else field
            for field in (record["record_key"], record["record_value"])
        )
        self._offsets.append(record["log_offset"])
        self._lines.append(f"key={key}, value={value}")
        if len(self._lines) >= _ENTRIES_PER_WRITE:
            self._flush()

    def close(self, error: BaseException | None) -> None:
        self._flush()
        self._writer.close()
        if error is None:
            self._file_system.move(self._draft, self._final)

    def _flush(self) -> None:
        if self._lines:
            self._writer.write_table(
                pa.table([self._offsets, self._lines], schema=self._schema)
            )
            self._offsets, self._lines = [], []


def create_print_journal(spark: SparkSession, path: str) -> PrintJournal:
    """Create a journal at ``path``, resolving the path as Spark does and creating the directory if needed."""
    files.make_folder(spark, path)
    return PrintJournal(files.qualify_path(spark, path).replace("s3a://", "s3://", 1))
