"""Reports on a log in which every sale is an independent event."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, percentile_approx, when

from keytide.formats.base import flatten_values
from keytide.formats.payloads import SALE
from keytide.functions.amounts import sum_amounts
from keytide.records import drop_null_keys, log_position

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of each key's estimated quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def filter_summable_sales(decoded: DataFrame) -> DataFrame:
    """Return the sales that count toward totals (non-null key and amount), flattened to one column per field."""
    return flatten_values(drop_null_keys(decoded)).filter("amount IS NOT NULL")


def classify_sales(raw_records: DataFrame) -> DataFrame:
    """Classify each record as a sale, a tombstone or malformed, and flag the fields that were defaulted."""
    status = when(col("problem").isNotNull(), "malformed").when(
        col("value").isNull(), "tombstone"
    )
    return SALE.parse_with_absences(raw_records).select(
        "log_offset",
        "record_key",
        status.otherwise("sale").alias("status"),
        "value.*",
        *(
            col("absent")[field.name].alias(f"{field.name}_defaulted")
            for field in SALE.fields
        ),
    )


def rekey_by_country(decoded: DataFrame) -> DataFrame:
    """Rekey each sale by the country in its payload and flag whether the key changed."""
    return flatten_values(decoded).select(
        "log_offset",
        col("record_key").alias("old_key"),
        col("country").alias("new_key"),
        "amount",
        (~col("record_key").eqNullSafe(col("country"))).alias("key_changed"),
    )


def sales_totals(sales: DataFrame) -> DataFrame:
    """Aggregate the output of ``filter_summable_sales`` per key: first offset, count, total and latest country."""
    return sales.groupBy("record_key").agg(
        F.min("log_offset").alias("first_offset"),
        count("*").alias("sale_count"),
        sum_amounts(col("amount")).alias("total_amount"),
        max_by("country", log_position(sales)).alias("last_country"),
    )


def estimate_amount_quantiles(
    sales: DataFrame, quantiles: Mapping[str, float] = QUANTILES
) -> DataFrame:
    """Estimate ``quantiles`` of each key's amounts using bounded-size sketches that are merged across tasks."""
    estimates = percentile_approx("amount", list(quantiles.values()), QUANTILE_ACCURACY)
    quantile_columns = (
        estimates[index].alias(name) for index, name in enumerate(quantiles)
    )
    return sales.groupBy("record_key").agg(
        count("*").alias("sale_count"), *quantile_columns
    )
