"""Source, output and checkpoint configuration for streaming jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from keytide.records import topic_schema, fill_missing_epochs
from keytide.sources import files
from keytide.sources.broker import Broker, BrokerTopic
from keytide.sources.folder_topic import FolderTopic
from keytide.sources.stored_table import StoredTable, TableSpec

QUARANTINE = "quarantine"
QUARANTINE_SCHEMA = topic_schema("string", "problem string")
TRACE_SCHEMA = "log_offset bigint, sub_offset array<int>, trace_line string"


@dataclass(frozen=True)
class JobConfig:
    """Configuration common to all streaming jobs.

    Attributes:
        source: The input topic.
        output: A dedicated directory for the job's ``topics/``, ``tables/`` and ``side/`` outputs.
        checkpoint: The Spark checkpoint location. Output and checkpoint are paired: reuse both to
            resume, or use two new locations to reprocess the topic.
        interval: The processing-time trigger interval, such as "10 seconds". If unset, the job
            processes the available records and stops.
        stop_on_bad_record: Fail the batch on an invalid record instead of quarantining the record.
        broker: Publish topics to this broker instead of to directories.
        record_progress: Write per-batch row counts to the ``progress`` side output.
        topic_names: Output topic name overrides, for example to match topics that consumers already read.
        pass_name: A prefix that distinguishes a rewound job's batches and metadata files from those of earlier runs.
    """

    source: FolderTopic | BrokerTopic
    output: str
    checkpoint: str
    interval: str | None = None
    stop_on_bad_record: bool = False
    broker: Broker | None = None
    record_progress: bool = False
    topic_names: Mapping[str, str] = field(default_factory=dict)
    pass_name: str = ""

    def topic_name(self, name: str) -> str:
        """Return the published name of an output topic, applying any override."""
        return self.topic_names.get(name, name)

    def topic_path(self, name: str) -> str:
        """Return the directory of an output topic."""
        return f"{self.output}/topics/{self.topic_name(name)}"

    def side_path(self, name: str) -> str:
        """Return the directory of a side output, such as the quarantine or a trace."""
        return f"{self.output}/side/{name}"

    def note_path(self, name: str) -> str:
        """Return the path of one of the job's JSON metadata files."""
        return f"{self.output}/notes/{self.pass_name}{name}.json"

    def table(self, spark: SparkSession, table_spec: TableSpec) -> StoredTable:
        """Return one of the job's state tables, which can be read while the job runs."""
        return StoredTable(spark, f"{self.output}/tables", table_spec)

    def output_topic(
        self, name: str, value_type: str = "string"
    ) -> FolderTopic | BrokerTopic:
        """Return an output topic as a source for a downstream job."""
        if self.broker:
            return BrokerTopic(
                self.broker, self.topic_name(name), value_type, redelivers=True
            )
        return FolderTopic(
            self.topic_path(name),
            topic_schema(value_type),
            ordered=self.source.ordered,
            redelivers=self.source.redelivers or bool(self.pass_name),
            records_per_batch=self.source.records_per_batch,
        )

    def read_topic(
        self,
        spark: SparkSession,
        name: str,
        value_type: str = "string",
        *extra_columns: str,
    ) -> DataFrame:
        """Read all records published to a topic directory so far."""
        schema = topic_schema(value_type, *extra_columns)
        return fill_missing_epochs(
            files.read_parquet_or_empty(spark, self.topic_path(name), schema)
        )

    def read_side(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        """Read all rows written to a side output so far."""
        return files.read_parquet_or_empty(spark, self.side_path(name), schema)

    def starting_at(
        self, spark: SparkSession, timestamp: datetime
    ) -> "JobConfig | None":
        """Return a config that starts at a folder topic's first record at or after ``timestamp``, if there is one.

        The offset is resolved once and persisted in the output, so restarts reuse it without another lookup.
        """
        metadata = files.read_json_file(spark, self.note_path("start")) or {
            "offset": self.source.offset_at(spark, timestamp)
        }
        if metadata["offset"] is None:
            return None
        offset = files.write_json_file_once(spark, self.note_path("start"), metadata)[
            "offset"
        ]
        return replace(self, source=replace(self.source, start_offset=offset))

    def rewound_to(
        self, spark: SparkSession, timestamp: datetime
    ) -> "JobConfig | None":
        """Like ``starting_at``, but replay a stateless job that has already run, appending to its existing topics.

        Downstream consumers see duplicate deliveries. The replay has its own checkpoint nested in the
        original one; pass the same ``timestamp`` to resume it.
        """
        name = f"rewind-{timestamp.astimezone(UTC):%Y%m%dT%H%M%S%f}"
        return replace(
            self, checkpoint=f"{self.checkpoint}/{name}", pass_name=f"{name}-"
        ).starting_at(spark, timestamp)

    def stage(self, name: str, source: FolderTopic | BrokerTopic) -> "JobConfig":
        """Return the config for one pipeline stage, with its own output and checkpoint subdirectories."""
        return replace(
            self,
            source=source,
            output=f"{self.output}/{name}",
            checkpoint=f"{self.checkpoint}/{name}",
        )
