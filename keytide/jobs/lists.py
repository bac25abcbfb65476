"""Jobs for topics whose values are comma-separated lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from keytide.formats.payloads import TEXT
from keytide.functions.text import list_elements
from keytide.operators.aggregates import drop_null_keys_and_values
from keytide.operators.stateless import flat_map_values, trace
from keytide.streaming.batch import Batch
from keytide.streaming.config import JobConfig
from keytide.streaming.runner import start_batches, start_per_record
from keytide.streaming.stateful import update_counts

ELEMENTS = "elements"
KEY_COUNTS = "key-counts"
LIST_TRACE = "list-trace"
ELEMENT_TRACE = "element-trace"


def split_lists(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Publish one record per list element to ``elements``, tracing records before and after the split."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        elements = flat_map_values(records, list_elements)
        batch.publish(ELEMENTS, elements)
        batch.set_aside(LIST_TRACE, trace(records))
        batch.set_aside(ELEMENT_TRACE, trace(elements))

    return start_batches(config, config.source.stream(spark), process_batch)


def count_keys(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Publish a key's running count to ``key-counts`` for each record with a non-null value, without decoding it."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        batch.publish(
            KEY_COUNTS, update_counts(batch, drop_null_keys_and_values(records))
        )

    return start_per_record(spark, config, TEXT, process_batch)
