"""Queries on ``temperature_readings``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from keytide.formats.payloads import READING, NULLABLE_READING
from keytide.jobs import stations as jobs
from keytide.models import daily_cycle
from keytide.models.smoothing import exponential_smoothing
from keytide.operators.folds import fold_changelog
from keytide.plans.datasets import WEEK_4, run_from_empty_state, topic
from keytide.reports import stations as reports
from keytide.session import materialize, new_shared_path


def _read_complete_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate the complete readings, pruning columns before the shuffle."""
    readings = reports.filter_complete_readings(
        NULLABLE_READING.decode(topic(data_dir, "temperature_readings").read(spark))
    )
    return readings.select(
        "log_offset", "station", "temperature", "timestamp"
    ).distinct()


def temperature_alarm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alarm job and return the published readings above 25 degrees."""
    run = run_from_empty_state(
        spark, jobs.raise_alarms, topic(data_dir, "temperature_readings")
    )
    alarms = READING.parse(run.read_topic(spark, jobs.ALARMS))
    return alarms.select("log_offset", "record_key", "value.*").withColumnRenamed(
        "timestamp", "measured_ms"
    )


def stream_station_hopping_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored statistics per station for six-hour hopping windows that advance by two hours."""
    run = run_from_empty_state(
        spark,
        jobs.keep_window_stats,
        topic(data_dir, "temperature_readings", ordered=False),
    )
    window_stats = (
        run.table(spark, jobs.WINDOW_STATS)
        .read()
        .withColumnRenamed("temperature_sum", "mean_temperature")
    )
    return window_stats.withColumn(
        "mean_temperature", col("mean_temperature") / col("reading_count")
    )


def station_smoothing_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's exponentially smoothed temperature after every reading, in one batch run."""
    readings = materialize(
        _read_complete_readings(spark, data_dir).drop("timestamp"), "readings"
    )
    smoothed = fold_changelog(
        readings,
        "station",
        ["temperature"],
        exponential_smoothing(jobs.SMOOTHING_WEIGHT),
    )
    return smoothed.select("log_offset", "station", "reading_count", "smoothed")


def stream_station_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming equivalent of ``station_smoothing_fold``, which keeps state across micro-batches."""
    run = run_from_empty_state(
        spark, jobs.smooth_temperatures, topic(data_dir, "temperature_readings")
    )
    return run.read_topic(
        spark, jobs.SMOOTHED, "double", "reading_count bigint"
    ).select(
        "log_offset",
        col("record_key").alias("station"),
        "reading_count",
        col("record_value").alias("smoothed"),
    )


def temperature_alarm_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's runs of consecutive readings above 25 degrees, in order of measurement time."""
    return reports.find_alarm_episodes(_read_complete_readings(spark, data_dir))


def station_daily_cycle_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily temperature cycle for each station with readings in at least half of the hours of the day."""
    models = daily_cycle.fit(_read_complete_readings(spark, data_dir))
    return models.filter(col("base_level").isNotNull()).drop("mean_temperature")


def station_learned_alarms(
    spark: SparkSession, data_dir: str, cutoff: datetime = WEEK_4
) -> DataFrame:
    """Train daily cycle models on the readings before ``cutoff`` and score the rest in a streaming job."""
    model_path = new_shared_path(spark, "station-models")
    daily_cycle.train(_read_complete_readings(spark, data_dir), cutoff, model_path)
    run = run_from_empty_state(
        spark,
        jobs.raise_learned_alarms,
        topic(data_dir, "temperature_readings", ordered=False),
        model_path,
    )
    return run.read_side(spark, jobs.SCORES, jobs.SCORE_SCHEMA)
