"""Queries on ``list_records``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keytide.functions.text import list_elements
from keytide.jobs import lists as jobs
from keytide.operators.stateless import make_python_udf
from keytide.plans.datasets import run_from_empty_state, records, topic
from keytide.records import element_position
from keytide.reports import lists as reports


def list_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the list-splitting job and return the published elements with their list positions."""
    config = run_from_empty_state(
        spark, jobs.split_lists, topic(data_dir, "list_records")
    )
    return config.read_topic(spark, jobs.ELEMENTS).select(
        "log_offset",
        "record_key",
        element_position().alias("element_pos"),
        col("record_value").alias("element"),
    )


def key_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the per-key count job and return every running count it publishes."""
    config = run_from_empty_state(
        spark, jobs.count_keys, topic(data_dir, "list_records")
    )
    updates_df = config.read_topic(spark, jobs.KEY_COUNTS, "bigint")
    return updates_df.select(
        "log_offset", "record_key", col("record_value").alias("running_count")
    )


def list_flat_map_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invert the lists into one record per element, with the element as key and the list's owner as value."""
    return reports.invert_lists(records(spark, data_dir, "list_records")).select(
        "log_offset",
        element_position().alias("element_pos"),
        col("record_key").alias("new_key"),
        col("record_value").alias("new_value"),
    )


def user_function_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences and distinct owners per tag, trimming and lowercasing tags with a Python UDF."""
    return reports.count_tags(
        records(spark, data_dir, "list_records"),
        split=list_elements,
        clean=make_python_udf(lambda element: element.strip(" ").lower(), "string"),
        keep=lambda tag: tag != "",
    )


def list_key_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of owners linked by shared elements."""
    return reports.find_owner_components(topic(data_dir, "list_records").read(spark))
