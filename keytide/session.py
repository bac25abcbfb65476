"""SparkSession helpers and shared scratch storage for data that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A micro-batch is often one small file, whose row groups Spark would otherwise decode in a single task.
    "spark.sql.files.openCostInBytes": "512k",
    # These two settings let each micro-batch reuse the code generated for the previous one.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "keytide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for this library. Any other session produces the same results."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_shared_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under ``spark.checkpoint.dir``, accessible to all executors.

    The setting is required except in local mode, which falls back to a temporary directory. Data
    written to the path is deleted when the application exits.
    """
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that the whole cluster shares"
            )
        root = tempfile.mkdtemp(prefix="keytide-")
        spark.conf.set(CHECKPOINT_DIR, root)
    path = f"{root.rstrip('/')}/keytide/{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{path}/data"


def materialize(df: DataFrame, label: str, **write_options) -> DataFrame:
    """Write ``df`` to shared storage and read it back, passing ``write_options`` to ``DataFrameWriter.parquet``.

    This truncates the lineage, survives executor loss, and gives downstream joins accurate size statistics.
    """
    path = new_shared_path(df.sparkSession, label)
    df.write.parquet(path, **write_options)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for any config keys that are unset in the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
