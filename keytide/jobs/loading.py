"""Ingest ``key:value`` text lines and typed tables into topics, and serialize typed results."""

import hashlib
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    sha2,
    split,
    struct,
    when,
)

from keytide.formats.json_object import JsonFormat
from keytide.functions.json_text import is_finite
from keytide.functions.wire import to_bytes
from keytide.operators.running import row_count, with_running_aggregates
from keytide.records import RAW_SCHEMA
from keytide.session import materialize
from keytide.sources import files
from keytide.sources.folder_topic import FolderTopic

_LINE_ID_SCHEMA = "origin string, line_id bigint, topic_name string"
_SAFE_TOPIC_NAME_PATTERN = "[a-z0-9][a-z0-9._-]{0,62}"


def load_lines(lines: DataFrame, path: str) -> None:
    """Append ``key:value`` lines to their topics under ``path``.

    ``lines`` has the columns ``origin``, ``line_id``, ``topic_name`` and ``line_text``. Each line is split
    at its first colon; lines without a colon are quarantined. Offsets are contiguous within each topic and
    assigned in order of origin and line ID. Lines already loaded into a topic are skipped, so the load is
    idempotent and can be rerun after the input has grown.
    """
    spark = lines.sparkSession
    dedup_keys = ["topic_name", "origin", "line_id"]
    has_separator = col("line_text").contains(":")
    invalid_lines = lines.filter(~has_separator).join(
        read_quarantined_lines(spark, path), dedup_keys, "left_anti"
    )
    files.write_once(
        invalid_lines, files.next_numbered_path(spark, f"{path}/quarantine", "load")
    )

    new_lines = lines.filter(has_separator)
    loaded_records = read_loaded_records(spark, path)
    if files.list_children(spark, f"{path}/topics"):
        new_lines = materialize(
            new_lines.join(loaded_records, dedup_keys, "left_anti"), "new-lines"
        )
    numbered_lines = with_running_aggregates(
        new_lines,
        ["topic_name", "origin"],
        {"size": row_count()},
        order=["line_id"],
        opening=_compute_topic_sizes(loaded_records, new_lines),
    )
    key_value = split("line_text", ":", 2)
    records = numbered_lines.select(
        (col("size") - 1).alias("log_offset"),
        current_timestamp().alias("record_ts"),
        key_value[0].alias("record_key"),
        key_value[1].alias("record_value"),
        "origin",
        "line_id",
        "topic_name",
        _safe_folder_name(col("topic_name")).alias("topic"),
    )
    files.write_once(
        records, files.next_numbered_path(spark, f"{path}/topics", "load"), "topic"
    )


def get_loaded_topic(path: str, topic_name: str) -> FolderTopic:
    """Return a topic written by ``load_lines``."""
    is_safe_name = re.fullmatch(_SAFE_TOPIC_NAME_PATTERN, topic_name)
    folder = (
        topic_name if is_safe_name else hashlib.sha256(topic_name.encode()).hexdigest()
    )
    return FolderTopic(
        f"{path}/topics/load-*/topic={folder}", RAW_SCHEMA, redelivers=False
    )


def read_loaded_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of all loaded topics, including their source line identifiers."""
    return files.read_parquet_or_empty(
        spark, f"{path}/topics", f"{RAW_SCHEMA}, {_LINE_ID_SCHEMA}"
    )


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines quarantined by ``load_lines``."""
    return files.read_parquet_or_empty(
        spark, f"{path}/quarantine", f"{_LINE_ID_SCHEMA}, line_text string"
    )


def _compute_topic_sizes(loaded_records: DataFrame, new_lines: DataFrame) -> DataFrame:
    """Compute each topic's record count (``size``) before each origin's new lines are appended."""
    lines = new_lines.select("topic_name", "origin").unionByName(
        loaded_records.select("topic_name"), allowMissingColumns=True
    )
    preceding_origins = (
        Window.partitionBy("topic_name")
        .orderBy("origin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        lines.groupBy("topic_name", "origin")
        .count()
        .withColumn("size", F.sum("count").over(preceding_origins))
    )


def _safe_folder_name(topic_name: Column) -> Column:
    """Hash topic names that are not portable folder names, since they come from the input data."""
    return when(
        topic_name.rlike(rf"\A{_SAFE_TOPIC_NAME_PATTERN}\z"), topic_name
    ).otherwise(sha2(topic_name, 256))


def publish_table(
    table: DataFrame, key: str, value_format: JsonFormat, path: str
) -> FolderTopic:
    """Write a table with a unique ``key`` and the format's fields as the topic ``path/topic``, unless it exists.

    Rows with NaN or infinite values, which JSON cannot represent, are written to ``path/quarantine``.
    """
    is_serializable = lit(True)
    for field in value_format.fields:
        if field.type == "double":
            is_serializable &= col(field.name).isNull() | is_finite(col(field.name))
    files.write_once(table.filter(~is_serializable), f"{path}/quarantine")
    records = table.filter(is_serializable).select(
        monotonically_increasing_id().alias("log_offset"),
        current_timestamp().alias("record_ts"),
        col(key).alias("record_key"),
        value_format.encode(
            struct(*(field.name for field in value_format.fields))
        ).alias("record_value"),
    )
    files.write_once(records, f"{path}/topic")
    return FolderTopic(f"{path}/topic", RAW_SCHEMA, redelivers=False)


def write_wire_encoded(
    df: DataFrame, wire_types: dict[str, str], path: str
) -> DataFrame:
    """Write the named columns as bytes of their declared wire types, unless ``path`` exists, and read them back."""
    encoded = df.select(
        *(
            to_bytes(col(name), wire_type).alias(name)
            for name, wire_type in wire_types.items()
        )
    )
    files.write_once(encoded, path)
    return df.sparkSession.read.schema(encoded.schema).parquet(path)
