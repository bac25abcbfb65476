"""Read plain text files as numbered lines."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from keytide.session import materialize


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line_text`` under ``path``, with its source file as ``origin`` and a zero-based ``line_id``.

    IDs are per file, so they are stable when a file grows or other files are added. Each task numbers the
    lines in its own file splits, and a per-split offset converts those numbers to positions in the file.
    """
    lines = spark.read.text(path).select(
        col("value").alias("line_text"),
        col("_metadata.file_path").alias("origin"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("task_line"),
    )
    lines = materialize(lines, "lines")
    splits = lines.groupBy("origin", "split").agg(
        F.min("task_line").alias("first"), count("*").alias("size")
    )
    lines_before = F.sum("size").over(
        Window.partitionBy("origin").orderBy("split")
    ) - col("size")
    split_offsets = splits.select(
        "origin", "split", (lines_before - col("first")).alias("shift")
    )
    line_id = (col("task_line") + col("shift")).alias("line_id")
    return lines.join(split_offsets, ["origin", "split"]).select(
        "origin", line_id, "line_text"
    )
