"""Reports on a log of temperature readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from keytide.formats.base import flatten_values
from keytide.operators.running import Measure, with_running_aggregates
from keytide.session import materialize

ALARM_TEMPERATURE = 25.0


def exceeds_alarm_threshold(
    temperature: Column, threshold: float = ALARM_TEMPERATURE
) -> Column:
    """Return whether ``temperature`` is strictly above the alarm threshold."""
    return temperature > threshold


def filter_complete_readings(decoded: DataFrame) -> DataFrame:
    """Flatten records decoded as ``NULLABLE_READING`` and keep those with a non-null temperature and timestamp."""
    return flatten_values(decoded).filter(
        "temperature IS NOT NULL AND timestamp IS NOT NULL"
    )


def find_alarm_episodes(readings: DataFrame) -> DataFrame:
    """Find each station's runs of consecutive alarms, in order of measurement time.

    Expects the deduplicated output of ``filter_complete_readings``. Alarms belong to the same episode
    when they are cleared by the same subsequent non-alarm reading.
    """
    is_alarm = exceeds_alarm_threshold(col("temperature"))
    sort_key = struct("timestamp", "log_offset")
    with_cleared_by = with_running_aggregates(
        materialize(readings, "readings"),
        ["station"],
        {"cleared_by": Measure(F.min, when(~is_alarm, sort_key))},
        order=["timestamp", "log_offset"],
        backward=True,
    )
    by_episode = with_cleared_by.filter(is_alarm).groupBy("station", "cleared_by")
    episodes = by_episode.agg(
        F.min(sort_key)["log_offset"].alias("first_offset"),
        F.min("timestamp").alias("start_ms"),
        F.max("timestamp").alias("end_ms"),
        count("*").alias("reading_count"),
        F.max("temperature").alias("peak_temperature"),
    )
    return episodes.withColumn("cleared_ms", col("cleared_by.timestamp")).drop(
        "cleared_by"
    )
