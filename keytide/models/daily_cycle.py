"""Per-station harmonic regression: temperature = base_level + sin_weight * sin(x) + cos_weight * cos(x).

``x`` is the UTC time of day as an angle in [0, 2 * pi). The least-squares solution depends only on the means and
covariances of a station's readings, so a single aggregation fits all stations, regardless of their row counts.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    cos,
    count,
    covar_pop,
    lit,
    pmod,
    sin,
    sqrt,
    unix_millis,
    when,
)

from keytide.functions.clock import DAY, HOUR, to_millis
from keytide.functions.json_text import is_finite
from keytide.operators.skew import lookup_join
from keytide.sources.stored_table import StoredTable, TableSpec

# Minimum number of distinct hours of the day that the readings must cover to fit a cycle.
MIN_HOURS = 12
MIN_TRAINING_READINGS = 48

_MODELS_TABLE = TableSpec(
    "daily-cycles",
    keys="station string",
    values="base_level double, sin_weight double, cos_weight double, trained_until_ms bigint",
)


def _time_of_day_ms() -> Column:
    return pmod("timestamp", lit(to_millis(DAY)))


def _time_of_day_angle() -> Column:
    return _time_of_day_ms() * (2 * math.pi / to_millis(DAY))


def fit(readings: DataFrame) -> DataFrame:
    """Fit a model per station and return its ``reading_count``, ``mean_temperature``, coefficients and ``rmse``.

    The coefficients and ``rmse`` are null if the readings cover fewer than ``MIN_HOURS`` distinct hours of the day.
    """
    hour_bit = call_function(
        "shiftleft", lit(1), (_time_of_day_ms() / to_millis(HOUR)).cast("int")
    )
    features = readings.withColumns(
        {
            "s": sin(_time_of_day_angle()),
            "c": cos(_time_of_day_angle()),
            "t": col("temperature"),
        }
    )
    covariance_pairs = ("ss", "cc", "sc", "st", "ct", "tt")
    moments = features.groupBy("station").agg(
        count("*").alias("reading_count"),
        bit_count(bit_or(hour_bit)).alias("hours"),
        *(avg(name).alias(f"mean_{name}") for name in "sct"),
        *(covar_pop(*pair).alias(pair) for pair in covariance_pairs),
    )
    ss, cc, sc, st, ct, tt = map(col, covariance_pairs)
    determinant = when(col("hours") >= MIN_HOURS, ss * cc - sc * sc)
    sin_weight = (st * cc - ct * sc) / determinant
    cos_weight = (ct * ss - st * sc) / determinant
    return moments.select(
        "station",
        "reading_count",
        col("mean_t").alias("mean_temperature"),
        (col("mean_t") - sin_weight * col("mean_s") - cos_weight * col("mean_c")).alias(
            "base_level"
        ),
        sin_weight.alias("sin_weight"),
        cos_weight.alias("cos_weight"),
        # For a perfect fit, floating-point error can make the residual variance slightly negative.
        sqrt(F.abs(tt - sin_weight * st - cos_weight * ct)).alias("rmse"),
    )


def train(readings: DataFrame, cutoff: datetime, path: str) -> None:
    """Fit the stations with enough readings before ``cutoff`` and save the models as a new version under ``path``.

    If a cycle cannot be fitted for a station, its model falls back to predicting the mean.
    """
    has_cycle = is_finite(
        F.abs("base_level") + F.abs("sin_weight") + F.abs("cos_weight")
    )
    mean = when(is_finite(col("mean_temperature")), col("mean_temperature")).otherwise(
        0.0
    )
    fallbacks = {"base_level": mean, "sin_weight": 0.0, "cos_weight": 0.0}
    cutoff_ms = unix_millis(lit(cutoff))
    fitted = fit(readings.filter(col("timestamp") < cutoff_ms)).filter(
        col("reading_count") >= MIN_TRAINING_READINGS
    )
    models = fitted.withColumns(
        {
            name: when(has_cycle, col(name)).otherwise(value)
            for name, value in fallbacks.items()
        }
    )
    table = StoredTable(readings.sparkSession, path, _MODELS_TABLE)
    table.replace(
        table.next_version(), models.withColumn("trained_until_ms", cutoff_ms)
    )


def load(spark: SparkSession, path: str) -> DataFrame:
    """Load the latest models saved by ``train``, one row per station."""
    return StoredTable(spark, path, _MODELS_TABLE).read_existing()


def predict(readings: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``expected_temperature``, dropping readings that have no station model or predate its training cutoff."""
    prediction = (
        col("base_level")
        + col("sin_weight") * sin(_time_of_day_angle())
        + col("cos_weight") * cos(_time_of_day_angle())
    )
    out_of_sample = lookup_join(readings, models, "station").filter(
        col("timestamp") >= col("trained_until_ms")
    )
    return out_of_sample.select(
        *readings.columns, prediction.alias("expected_temperature")
    )
