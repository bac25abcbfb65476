"""Helpers for supplying hand-written test records to operators and streaming jobs."""

import json
import os
from collections.abc import Callable, Iterable
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from keytide.plans.datasets import run_to_end
from keytide.records import RAW_SCHEMA, order_columns
from keytide.sources.folder_topic import FolderTopic
from keytide.streaming.config import JobConfig
from tests.made_up_data import START_TIME, to_arrow

ORDER = '{"place":"ORDER"}'
MENU = '{"place":"MENU"}'


def sale(country: str, amount: float | None) -> str:
    """Serialize a sale as compact JSON."""
    return json.dumps({"country": country, "amount": amount}, separators=(",", ":"))


def create_records(
    spark: SparkSession, pairs: Iterable[tuple], start_offset: int = 0
) -> DataFrame:
    """Create a DataFrame of records with consecutive offsets from (key, raw value) pairs."""
    rows = [
        (offset, START_TIME, *pair) for offset, pair in enumerate(pairs, start_offset)
    ]
    return spark.createDataFrame(to_arrow(rows), RAW_SCHEMA)


def collect_in_log_order(records_df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (key and value by default) as tuples in log order."""
    sorted_df = records_df.orderBy(*order_columns(records_df)).select(
        *(columns or ("record_key", "record_value"))
    )
    return [tuple(row) for row in sorted_df.collect()]


class TopicFeed:
    """A test producer for a folder topic, with the config of one job that consumes it."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.input = base_dir / "input"
        self.input.mkdir(parents=True)
        self.config = JobConfig(
            FolderTopic(str(self.input)),
            str(base_dir / "output"),
            str(base_dir / "checkpoint"),
        )
        self._next_offset = 0
        self._file_count = 0

    def declare(self, **topic_options) -> None:
        """Override the source topic options in the job config."""
        self.config = replace(
            self.config, source=replace(self.config.source, **topic_options)
        )

    def send(self, *pairs: tuple) -> None:
        """Append one file containing the given (key, value) pairs at the next offsets."""
        self.deliver(
            to_arrow(
                [
                    (offset, START_TIME, *pair)
                    for offset, pair in enumerate(pairs, self._next_offset)
                ]
            )
        )
        self._next_offset += len(pairs)

    def deliver(self, table: pa.Table) -> None:
        """Append ``table`` unchanged as one file, with a later modification time than all previous files."""
        self._file_count += 1
        temp_path = self.input / "_draft"
        parquet.write_table(table, temp_path)
        os.utime(temp_path, (START_TIME.timestamp() + self._file_count,) * 2)
        temp_path.rename(self.input / f"part-{self._file_count}.parquet")

    def locations(self) -> list[str]:
        """Return the CLI arguments for the job's input, output and checkpoint paths."""
        return [
            "--input",
            str(self.input),
            "--output",
            self.config.output,
            "--checkpoint",
            self.config.checkpoint,
        ]

    def run(self, job: Callable, *arguments, **config_overrides) -> JobConfig:
        """Run a job until it has processed all available input."""
        return run_to_end(
            self.spark, job, replace(self.config, **config_overrides), *arguments
        )
