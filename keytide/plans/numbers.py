"""Queries on ``number_records``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keytide.formats.payloads import INTEGER
from keytide.functions.text import strip_white_space
from keytide.functions.wire import from_bytes
from keytide.jobs import numbers as jobs
from keytide.jobs.loading import write_wire_encoded
from keytide.jobs.repair import RepairableSums
from keytide.models.checksum import rolling_checksum
from keytide.operators.aggregates import (
    count_by,
    drop_null_keys_and_values,
    reduce_by_key,
)
from keytide.operators.folds import fold_final
from keytide.plans.datasets import run_from_empty_state, records, topic
from keytide.session import materialize, new_shared_path


def number_filter_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the filter job and return its output: all integers except 123."""
    return _run_and_read_numbers(spark, data_dir, jobs.filter_numbers)


def number_double_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the doubling job and return the published numbers."""
    return _run_and_read_numbers(spark, data_dir, jobs.double_numbers)


def number_triple_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the tripling job and return the published numbers."""
    return _run_and_read_numbers(spark, data_dir, jobs.triple_numbers)


def _run_and_read_numbers(
    spark: SparkSession, data_dir: str, job: Callable
) -> DataFrame:
    run = run_from_empty_state(spark, job, topic(data_dir, "number_records"))
    return run.read_topic(spark, jobs.NUMBERS).select(
        "log_offset", "record_key", "record_value"
    )


def number_sum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every published running sum, both with 32-bit wraparound and as an exact value."""
    run = run_from_empty_state(
        spark, jobs.sum_numbers, topic(data_dir, "number_records")
    )
    updates = run.read_topic(spark, jobs.SUMS, "int", "exact_sum bigint")
    return updates.select(
        "log_offset",
        "record_key",
        col("record_value").alias("running_sum"),
        "exact_sum",
    )


def count_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated records for each raw value."""
    values = (
        topic(data_dir, "number_records")
        .read(spark)
        .select("log_offset", "record_value")
        .distinct()
    )
    return count_by(values, "record_value", "record_count")


def _read_keyed_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records with a non-null key and an integer value, pruning columns before the deduplication shuffle."""
    integers = drop_null_keys_and_values(
        INTEGER.decode(topic(data_dir, "number_records").read(spark))
    )
    return integers.drop("record_ts").distinct()


def number_named_reducers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, min, max, first and last value per key."""
    return reduce_by_key(
        _read_keyed_integers(spark, data_dir),
        value_count="count",
        value_sum="sum",
        min_value="min",
        max_value="max",
        first_number="first",
        last_number="last",
    )


def number_ordered_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an order-sensitive rolling checksum of each key's numbers."""
    integers = materialize(_read_keyed_integers(spark, data_dir), "integers")
    return fold_final(integers, "record_key", ["record_value"], rolling_checksum())


def typed_wire_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each key's count, last value and sum as a long, an integer and a double, and return the bytes as hex."""
    results = reduce_by_key(
        _read_keyed_integers(spark, data_dir), count="count", last="last", sum="sum"
    )
    wire_types = {"key": "string", "count": "bigint", "last": "int", "sum": "double"}
    encoded = write_wire_encoded(
        results.withColumnRenamed("record_key", "key"),
        wire_types,
        new_shared_path(spark, "typed"),
    )
    hex_columns = [F.hex(name).alias(f"{name}_hex") for name in wire_types]
    return encoded.select(
        from_bytes(col("key"), "string").alias("record_key"), *hex_columns
    )


def quarantine_repair_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's sum before and after trimming whitespace from its quarantined values and replaying them."""
    store = RepairableSums(spark, new_shared_path(spark, "repair"))
    store.first_run(records(spark, data_dir, "number_records"))
    store.replay(strip_white_space)
    return store.report()
