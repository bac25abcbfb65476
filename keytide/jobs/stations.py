"""Streaming jobs for a topic of temperature readings."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct
from pyspark.sql.streaming import StreamingQuery

from keytide.formats.json_object import Field, JsonFormat
from keytide.formats.payloads import READING, REQUIRED_READING, NULLABLE_READING
from keytide.functions.clock import DAY, hopping_window_starts, to_millis
from keytide.models import daily_cycle
from keytide.models.smoothing import exponential_smoothing
from keytide.operators.running import Measure, count_where, row_count
from keytide.operators.stateless import unchanged
from keytide.records import to_records
from keytide.reports.stations import (
    ALARM_TEMPERATURE,
    filter_complete_readings,
    exceeds_alarm_threshold,
)
from keytide.sources.stored_table import TableSpec
from keytide.streaming.batch import Batch
from keytide.streaming.config import JobConfig
from keytide.streaming.runner import start_per_record, start_relay
from keytide.streaming.stateful import accumulate, update_fold_state

ALARM_DEVIATION = 8.0
SMOOTHING_WEIGHT = 0.2
WINDOW_SIZE = timedelta(hours=6)
WINDOW_HOP = timedelta(hours=2)

ALARMS = "alarms"
SCORES = "scores"
SMOOTHED = "smoothed"
SCORE_SCHEMA = "log_offset bigint, station string, temperature double, expected_temperature double, is_alarm boolean"
SCORED_READING = JsonFormat((*READING.fields, Field("expected_temperature", "double")))
WINDOW_STATS = TableSpec(
    "window-stats",
    keys="station string, window_start_ms bigint",
    values="reading_count bigint, min_temperature double, max_temperature double, temperature_sum double, "
    "alarm_count bigint",
    # Partition by day, modulo 1024 to bound the partition count, because devices can report arbitrary timestamps.
    period=f"pmod(window_start_ms DIV {to_millis(DAY)}, 1024)",
)


def raise_alarms(
    spark: SparkSession, config: JobConfig, threshold: float = ALARM_TEMPERATURE
) -> StreamingQuery:
    """Publish readings above ``threshold`` degrees to ``alarms``. Tombstones are treated as bad records."""
    routes = {
        ALARMS: lambda _, reading: exceeds_alarm_threshold(
            reading["temperature"], threshold
        )
    }
    return start_relay(spark, config, REQUIRED_READING, routes, unchanged)


def keep_window_stats(
    spark: SparkSession,
    config: JobConfig,
    size: timedelta = WINDOW_SIZE,
    hop: timedelta = WINDOW_HOP,
) -> StreamingQuery:
    """Maintain statistics per station and hopping event-time window in the ``window-stats`` table.

    Windows never close, so late readings are always included.
    """
    temperature = col("temperature")
    measures = {
        "reading_count": row_count(),
        "min_temperature": Measure(F.min, temperature),
        "max_temperature": Measure(F.max, temperature),
        "temperature_sum": Measure(F.sum, temperature),
        "alarm_count": count_where(exceeds_alarm_threshold(temperature)),
    }

    def process_batch(records: DataFrame, batch: Batch) -> None:
        window_starts = explode(hopping_window_starts(col("timestamp"), size, hop))
        windowed = filter_complete_readings(records).withColumn(
            "window_start_ms", window_starts
        )
        accumulate(
            batch,
            WINDOW_STATS,
            windowed.filter("window_start_ms IS NOT NULL"),
            measures,
        )

    return start_per_record(spark, config, NULLABLE_READING, process_batch)


def smooth_temperatures(
    spark: SparkSession, config: JobConfig, weight: float = SMOOTHING_WEIGHT
) -> StreamingQuery:
    """Publish a station's exponentially smoothed temperature to ``smoothed`` after each of its readings."""
    fold = exponential_smoothing(weight)
    state_table = TableSpec("levels", keys="station string", values=fold.columns)

    def process_batch(records: DataFrame, batch: Batch) -> None:
        smoothed = update_fold_state(
            batch, state_table, filter_complete_readings(records), ["temperature"], fold
        )
        batch.publish(
            SMOOTHED,
            to_records(
                smoothed, "reading_count", key=col("station"), value=col("smoothed")
            ),
        )

    return start_per_record(spark, config, NULLABLE_READING, process_batch)


def raise_learned_alarms(
    spark: SparkSession,
    config: JobConfig,
    model_path: str,
    deviation: float = ALARM_DEVIATION,
) -> StreamingQuery:
    """Publish readings that differ from the saved model's prediction by more than ``deviation`` to ``alarms``.

    All scores are written to the ``scores`` side output. Readings from unknown stations or from the training
    period are not scored.
    """

    def process_batch(records: DataFrame, batch: Batch) -> None:
        predictions = daily_cycle.predict(
            filter_complete_readings(records), daily_cycle.load(batch.spark, model_path)
        )
        is_alarm = F.abs(col("temperature") - col("expected_temperature")) > deviation
        scores = batch.keep(predictions.withColumn("is_alarm", is_alarm))
        batch.set_aside(SCORES, scores)
        payload = SCORED_READING.encode(
            struct("station", "temperature", "timestamp", "expected_temperature")
        )
        batch.publish(ALARMS, to_records(scores.filter("is_alarm"), value=payload))

    return start_per_record(spark, config, NULLABLE_READING, process_batch)
