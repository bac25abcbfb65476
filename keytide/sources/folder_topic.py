"""Topics stored as Parquet files."""

import re
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from keytide.records import topic_schema, fill_missing_epochs
from keytide.sources import files


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file, directory or glob, read from its earliest record.

    Attributes:
        ordered: Whether files arrive in offset order, so later files never add a new record with a lower
            offset. Rows may be in any order within the files available at a given time.
        redelivers: Whether a record can be delivered more than once, as exact duplicate rows. Disable
            this for exactly-once topics to avoid a shuffle in counting jobs.
        start_offset: Skip records below this offset.
        files_per_batch: Maximum files per micro-batch; defaults to all new files. Files are picked by
            modification time rather than offset, so this cannot be combined with ``ordered``.
        records_per_batch: Limit the batch size of an ``ordered`` topic by processing the backlog in offset
            ranges of about this many rows. The value may change between restarts, but cannot be added or removed.
    """

    path: str
    schema: str = topic_schema()
    ordered: bool = True
    redelivers: bool = True
    start_offset: int | None = None
    files_per_batch: int | None = None
    records_per_batch: int | None = None

    reads_in_key_order: ClassVar[bool] = False

    def __post_init__(self) -> None:
        if self.ordered and self.files_per_batch:
            raise ValueError(
                "taking some files at a time breaks the order of offsets; declare the topic unordered"
            )
        if self.records_per_batch is not None and (
            self.records_per_batch < 1 or not self.ordered
        ):
            raise ValueError(
                "records_per_batch must be positive, and bounds only an ordered topic"
            )

    @property
    def value_type(self) -> str:
        """The Spark SQL type of the topic's values."""
        return StructType.fromDDL(self.schema)["record_value"].dataType.simpleString()

    def read(self, spark: SparkSession, *file_paths: str) -> DataFrame:
        """Read the topic's current rows, restricted to ``file_paths`` if given."""
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return self._from_start(reader.parquet(*(file_paths or [self.path])))

    def read_distinct(self, spark: SparkSession) -> DataFrame:
        """Read the topic's current records, deduplicating any redeliveries."""
        df = self.read(spark)
        return df.distinct() if self.redelivers else df

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a streaming DataFrame."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        # By default, the file source ignores new files last modified over a week before the newest one.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file source only accepts directories and globs, so turn a single file into an exact-match glob.
        path = (
            re.sub(r"([^/]+)$", r"{\1}", self.path)
            if files.is_file(spark, self.path)
            else self.path
        )
        df = self._from_start(reader.parquet(path))
        return df.drop("epoch") if self.ordered else df

    def offset_at(self, spark: SparkSession, timestamp: datetime) -> int | None:
        """Return the lowest offset with ``record_ts`` at or after ``timestamp``, or None if there is none."""
        return (
            self.read(spark)
            .filter(col("record_ts") >= timestamp)
            .agg(F.min("log_offset"))
            .first()[0]
        )

    def _from_start(self, df: DataFrame) -> DataFrame:
        df = fill_missing_epochs(df)
        return (
            df
            if self.start_offset is None
            else df.filter(col("log_offset") >= self.start_offset)
        )
