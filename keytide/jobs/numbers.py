"""Jobs for topics of text-encoded integers. Any other value, including null, is treated as malformed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from keytide.formats.payloads import REQUIRED_INTEGER
from keytide.functions.integers import multiply_int32, wrap_int32
from keytide.operators.running import Measure
from keytide.operators.stateless import RecordMapper, ValueFunction, always
from keytide.records import drop_null_keys, to_records
from keytide.sources.stored_table import TableSpec
from keytide.streaming.batch import Batch
from keytide.streaming.config import JobConfig
from keytide.streaming.runner import start_per_record, start_relay
from keytide.streaming.stateful import update_running_totals

NUMBERS = "numbers"
SUMS = "sums"
SUM_TABLE = TableSpec("sums", keys="record_key string", values="exact_sum bigint")
EXCLUDED_NUMBER = 123


def filter_numbers(
    spark: SparkSession, config: JobConfig, unwanted: int = EXCLUDED_NUMBER
) -> StreamingQuery:
    """Forward records whose value is not ``unwanted`` to ``numbers``, preserving their original text."""
    return start_relay(
        spark, config, REQUIRED_INTEGER, {NUMBERS: lambda _, number: number != unwanted}
    )


def map_numbers(
    spark: SparkSession, config: JobConfig, mapper: RecordMapper
) -> StreamingQuery:
    """Apply ``mapper(key, number)`` to each record and publish the resulting key and value to ``numbers``."""
    return start_relay(spark, config, REQUIRED_INTEGER, {NUMBERS: always}, mapper)


def map_number_values(
    spark: SparkSession, config: JobConfig, mapper: ValueFunction
) -> StreamingQuery:
    """Apply ``mapper`` to each value and publish the result to ``numbers`` under the same key."""
    return map_numbers(spark, config, lambda key, number: (key, mapper(number)))


def double_numbers(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Double each record's value with 32-bit wraparound, preserving its key."""
    return map_numbers(
        spark, config, lambda key, number: (key, multiply_int32(number, 2))
    )


def triple_numbers(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Triple each record's value with 32-bit wraparound, preserving its key."""
    return map_number_values(spark, config, lambda number: multiply_int32(number, 3))


def sum_numbers(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Publish the running sum per key to ``sums`` after each record.

    The value is a 32-bit integer that wraps on overflow. Folder topics also include ``exact_sum``.
    """

    def process_batch(records: DataFrame, batch: Batch) -> None:
        measures = {"exact_sum": Measure(F.sum, col("record_value").cast("bigint"))}
        running_sums = update_running_totals(
            batch, SUM_TABLE, drop_null_keys(records), measures
        )
        batch.publish(
            SUMS,
            to_records(running_sums, "exact_sum", value=wrap_int32(col("exact_sum"))),
        )

    return start_per_record(spark, config, REQUIRED_INTEGER, process_batch)
