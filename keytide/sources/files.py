"""Atomic, idempotent writes to the cluster's file system.

Output is written to a hidden staging path and then renamed, so readers never see partial data and
retrying a committed write is a no-op. This gives exactly-once output across restarts. It requires
atomic directory renames, as provided by HDFS and object stores with a hierarchical namespace.
"""

import json
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keytide.session import create_empty_df, resolve_hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, including its file system's scheme and host."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def to_absolute_path(spark: SparkSession, path: str) -> str:
    """Like ``qualify_path``, but without percent-encoding, as Spark's readers and writers expect."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def next_numbered_path(spark: SparkSession, path: str, label: str) -> str:
    """Return the next path in the sequence ``label-0000000000``, ``label-0000000001``, ... under ``path``."""
    existing = list_children(spark, path)
    next_number = int(existing[-1].removeprefix(f"{label}-")) + 1 if existing else 0
    return f"{path}/{label}-{next_number:010d}"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read the Parquet files under ``path``, or return an empty DataFrame if it does not exist."""
    if not exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def remove_owned_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory that the caller created earlier in this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def _reveal(spark: SparkSession, draft: str, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise OSError(
            f"could not publish {path}; is another run writing to the same place?"
        )


@contextmanager
def _staging_path(spark: SparkSession, path: str) -> Iterator[str]:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    staging_path = f"{fs.makeQualified(hadoop_path).getParent().toString()}/_draft-{uuid.uuid4().hex}"
    try:
        yield staging_path
    finally:
        remove_owned_folder(spark, staging_path)


@contextmanager
def appearing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging path that is atomically renamed to ``path`` if the block succeeds."""
    with _staging_path(spark, path) as staging_path:
        yield staging_path
        _reveal(spark, staging_path, path)


def write_once(rows: DataFrame, path: str, *partition_by: str) -> bool:
    """Atomically write ``rows`` as Parquet unless ``path`` exists. Return whether this call wrote it."""
    spark = rows.sparkSession
    if exists(spark, path):
        return False
    with appearing(spark, path) as staging_path:
        rows.write.parquet(staging_path, partitionBy=list(partition_by))
    return True


def write_each_once(rows: DataFrame, column: str, paths: Sequence[str]) -> None:
    """Like ``write_once`` for all ``paths`` in one pass. ``column`` holds each row's path index, or null to skip it."""
    spark = rows.sparkSession
    missing_paths = {
        index: path for index, path in enumerate(paths) if not exists(spark, path)
    }
    if not missing_paths:
        return
    with _staging_path(spark, paths[0]) as staging_path:
        rows.filter(col(column).isin(*missing_paths)).write.parquet(
            staging_path, partitionBy=column
        )
        for index, path in missing_paths.items():
            make_folder(spark, f"{staging_path}/{column}={index}")
            _reveal(spark, f"{staging_path}/{column}={index}", path)


def read_json_file(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, or return None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json_file(spark: SparkSession, path: str, note: Mapping) -> None:
    """Write a small JSON file. The write is not atomic, so ``path`` must not be visible to readers yet."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(json.dumps(note).encode()))
    finally:
        stream.close()


def write_json_file_once(spark: SparkSession, path: str, note: Mapping) -> dict:
    """Atomically write a small JSON file unless it exists, and return the file's contents."""
    if (existing := read_json_file(spark, path)) is not None:
        return existing
    with appearing(spark, path) as staging_path:
        write_json_file(spark, staging_path, note)
    return dict(note)
