"""Tests for jobs on broker topics, using a fake connector with the Kafka connector's options and schema."""

import pickle
import struct
import uuid
from collections import namedtuple
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from pyspark.sql.datasource import (
    DataSource,
    DataSourceWriter,
    SimpleDataSourceStreamReader,
    WriterCommitMessage,
)

from keytide.cli import main
from keytide.cli.streaming_commands import STREAMING_JOBS
from keytide.jobs import merchants
from keytide.sources.broker import Broker, BrokerTopic, order_within_keys
from tests.feeding import create_records
from tests.made_up_data import START_TIME

SERVERS = "broker.invalid:9092"
MESSAGE_SCHEMA = (
    "partition int, offset bigint, key binary, value binary, headers array<struct<key: string, value: binary>>, "
    "topic string, timestamp timestamp"
)
Message = namedtuple("Message", "partition offset key value headers", defaults=[None])


@pytest.fixture
def run_on_broker(spark, feed, tmp_path):
    """Run a job on ``Message``s and return the produced (topic, key, value, headers) tuples, ordered per key."""

    def run(job, messages, redelivers=False, **config_overrides):
        output_dir = tmp_path / f"sent-by-{job.__name__}"
        output_dir.mkdir()
        rows = [(*Message(*message), "clicks", START_TIME) for message in messages]

        class FakeConsumer(SimpleDataSourceStreamReader):
            def initialOffset(self):
                return {"read": 0}

            def read(self, start):
                end = {"read": min(start["read"] + 2, len(rows))}
                return self.readBetweenOffsets(start, end), end

            def readBetweenOffsets(self, start, end):
                return iter(rows[start["read"] : end["read"]])

        class FakeProducer(DataSourceWriter):
            def write(self, iterator):
                Path(output_dir, uuid.uuid4().hex).write_bytes(
                    pickle.dumps([tuple(row) for row in iterator])
                )
                return WriterCommitMessage()

        class Connector(DataSource):
            def schema(self):
                return MESSAGE_SCHEMA

            def simpleStreamReader(self, schema):
                assert (self.options["subscribe"], self.options["startingOffsets"]) == (
                    "clicks",
                    "earliest",
                )
                return FakeConsumer()

            def writer(self, schema, overwrite):
                assert self.options["kafka.bootstrap.servers"] == SERVERS
                assert schema.names == ["topic", "key", "value", "headers"]
                return FakeProducer()

        spark.dataSource.register(Connector)
        broker = Broker(SERVERS, connector="Connector")
        config = feed.config.stage(
            job.__name__, BrokerTopic(broker, "clicks", redelivers=redelivers)
        )
        query = job(
            spark,
            replace(config, broker=broker, interval="0 seconds", **config_overrides),
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return [
            message
            for path in output_dir.iterdir()
            for message in pickle.loads(path.read_bytes())
        ]

    return run


def test_each_route_is_written_to_its_topic(run_on_broker):
    messages = [
        (0, 0, b"m", b'{ "place": "ORDER" }'),
        (0, 1, None, None),
        (1, 0, b"n", b"\xff"),
        (1, 1, b"", b"{}"),
    ]
    assert {
        message[:3] for message in run_on_broker(merchants.route_clicks, messages)
    } == {
        (merchants.ORDER_EVENTS, b"m", b'{"place":"ORDER"}'),
        (merchants.OTHER_EVENTS, None, None),
        (merchants.OTHER_EVENTS, b"", b'{"place":""}'),
    }


def test_counts_are_produced_as_longs_despite_partition_lag(run_on_broker):
    messages = [(0, 500, b"m", b"{}"), (0, 501, b"m", b"{}"), (1, 0, b"n", b"{}")]
    produced = [
        message[:3] for message in run_on_broker(merchants.count_orders, messages)
    ]
    assert sorted(produced, key=lambda message: message[1]) == [
        (merchants.ORDER_COUNTS, key, struct.pack(">q", count))
        for key, count in [(b"m", 1), (b"m", 2), (b"n", 1)]
    ]


def test_linked_job_deduplicates_redelivered_messages(run_on_broker):
    routed = run_on_broker(
        merchants.route_clicks,
        [(0, offset, b"m", b'{"place":"ORDER"}') for offset in range(2)],
    )
    redelivered = [
        (0, offset, *message[1:]) for offset, message in enumerate(routed + routed)
    ]
    counts = run_on_broker(merchants.count_orders, redelivered, redelivers=True)
    assert [value for _, _, value, _ in counts] == [
        struct.pack(">q", count) for count in (1, 2)
    ]


def test_linked_input_flag_enables_deduplication(run_on_broker, feed, monkeypatch):
    def count_orders(_, config):
        """Capture the source configured by the CLI."""
        captured_sources.append(config.source)
        return []

    captured_sources = []
    monkeypatch.setitem(STREAMING_JOBS, "count-orders", count_orders)
    main(
        ["count-orders", *feed.locations(), "--input-broker", SERVERS, "--linked-input"]
    )
    (routed,) = run_on_broker(
        merchants.route_clicks, [(0, 0, b"m", b'{"place":"ORDER"}')]
    )
    redelivered = [(0, offset, *routed[1:]) for offset in range(3)]
    assert (
        len(
            run_on_broker(
                merchants.count_orders,
                redelivered,
                redelivers=captured_sources[0].redelivers,
            )
        )
        == 1
    )


def test_output_topic_can_be_renamed(run_on_broker):
    produced = run_on_broker(
        merchants.route_clicks,
        [(0, 0, b"m", None)],
        topic_names={merchants.OTHER_EVENTS: "rest"},
    )
    assert [message[:3] for message in produced] == [("rest", b"m", None)]


def test_order_within_keys_partitions_by_key_and_sorts_by_offset(spark):
    records_df = create_records(
        spark, [(f"k{offset % 3}", str(offset)) for offset in range(60)]
    ).repartition(5)
    ordered_df = order_within_keys(records_df.withColumn("topic", lit("t"))).withColumn(
        "task", spark_partition_id()
    )
    for _, key_group in ordered_df.toPandas().groupby("record_key"):
        assert key_group.task.nunique() == 1
        assert key_group.log_offset.is_monotonic_increasing


def test_min_partitions_disables_key_order_guarantee():
    assert BrokerTopic(Broker(SERVERS), "t").reads_in_key_order
    assert not BrokerTopic(
        Broker(SERVERS, {"minPartitions": "64"}), "t"
    ).reads_in_key_order
