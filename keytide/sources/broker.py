"""Read and write broker topics through Spark's ``spark-sql-kafka`` connector.

The connector provides at-least-once delivery, so each message carries its record's log position in a header.
Downstream jobs use that header to deduplicate.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    from_json,
    get,
    lit,
    raise_error,
    struct,
    timestamp_micros,
    to_json,
    unix_micros,
    when,
)

from keytide.functions.wire import from_bytes, to_bytes
from keytide.records import order_columns, fill_missing_epochs

MAX_PARTITIONS = 2**16
POSITION_HEADER = "source-position"

_POSITION_SCHEMA = (
    "epoch bigint, log_offset bigint, sub_offset array<int>, record_us bigint"
)
# A single task must send all updates for a key within a batch, so batch size is capped by default.
_DEFAULT_READ_OPTIONS = {
    "startingOffsets": "earliest",
    "includeHeaders": "true",
    "maxOffsetsPerTrigger": "10000000",
}
_SPLITTING_OPTIONS = {"minpartitions", "maxrecordsperpartition"}


@dataclass(frozen=True)
class Broker:
    """Broker connection settings. ``options``, such as TLS or rate limits, are passed through to the connector."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        """Return the raw message stream. By default, a job without a checkpoint starts at the earliest offset."""
        options = {"subscribe": topic, **_DEFAULT_READ_OPTIONS, **self._connection()}
        return spark.readStream.format(self.connector).options(**options).load()

    def publish(self, records: DataFrame) -> None:
        """Publish each record to the topic named in its ``topic`` column.

        Each task sends its partition's records in their existing order; see ``order_within_keys``.
        """
        to_messages(records).write.format(self.connector).options(
            **self._connection()
        ).mode("append").save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class BrokerTopic:
    """A broker topic with string keys and values serialized as ``value_type``.

    Messages are ordered per key, which is sufficient for per-key jobs. Partitions advance
    independently, so the topic has no global ordering.

    Attributes:
        redelivers: Whether the topic is written by a single keytide job, which may resend messages after
            a failure. If so, records are identified by their position header instead of broker offsets.
    """

    broker: Broker
    name: str
    value_type: str = "string"
    redelivers: bool = False

    ordered: ClassVar[bool] = False
    records_per_batch: ClassVar[None] = None

    @property
    def reads_in_key_order(self) -> bool:
        """Whether each key's records are read in order by one task. True unless the options split partitions."""
        return _SPLITTING_OPTIONS.isdisjoint(map(str.lower, self.broker.options))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic's records, with offsets that are unique and increase within each partition."""
        messages = self.broker.subscribe(spark, self.name)
        key = from_bytes(col("key"), "string").alias("record_key")
        value = from_bytes(col("value"), self.value_type).alias("record_value")
        if not self.redelivers:
            offset = col("offset") * MAX_PARTITIONS + col("partition")
            return messages.select(
                offset.alias("log_offset"),
                col("timestamp").alias("record_ts"),
                key,
                value,
            )
        header = get(F.filter("headers", lambda h: h["key"] == POSITION_HEADER), 0)[
            "value"
        ].cast("string")
        position_json = coalesce(
            header,
            raise_error(f"a message in {self.name} has no header {POSITION_HEADER}"),
        )
        with_position = messages.withColumn(
            "position", from_json(position_json, _POSITION_SCHEMA)
        )
        record_ts = timestamp_micros("position.record_us").alias("record_ts")
        return fill_missing_epochs(
            with_position.select("position.*", record_ts, key, value).drop("record_us")
        )


def to_messages(records: DataFrame) -> DataFrame:
    """Serialize records with a ``topic`` column to the connector's message schema."""
    dtypes = dict(records.dtypes)
    position_json = to_json(
        struct(*order_columns(records), unix_micros("record_ts").alias("record_us"))
    )
    return records.select(
        "topic",
        to_bytes(col("record_key"), dtypes["record_key"]).alias("key"),
        to_bytes(col("record_value"), dtypes["record_value"]).alias("value"),
        array(
            struct(
                lit(POSITION_HEADER).alias("key"),
                position_json.cast("binary").alias("value"),
            )
        ).alias("headers"),
    )


def order_within_keys(records: DataFrame) -> DataFrame:
    """Repartition by ``topic`` and key, then sort so that each key's records are sent in log order.

    The broker appends a key's messages to one partition in arrival order, so a single task must
    send them. That task streams them from a sort that can spill to disk. Records with a null key
    need no ordering and are salted by offset to spread them across partitions.
    """
    null_key_salt = when(col("record_key").isNull(), col("log_offset"))
    return records.repartition(
        "topic", "record_key", null_key_salt
    ).sortWithinPartitions(*order_columns(records))
