"""Store fixed-size sketches of a click log and answer approximate queries without rescanning it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from keytide.operators.sketches import CountMin
from keytide.reports.merchants import active_merchants, build_daily_merchant_sketches
from keytide.sources.stored_table import StoredTable, TableSpec

DAILY_MERCHANTS = TableSpec(
    "daily-merchants",
    keys="place string, day date",
    values="clicks bigint, merchants binary",
)
CLICK_COUNTERS = TableSpec(
    "click-counters", keys="lane int, slot bigint", values="total bigint"
)

# Fewer than 1% of merchants have their count overestimated by more than 0.005% of total clicks.
_CLICK_SKETCH = CountMin(depth=5, width=2**16)


def store_daily_merchants(clicks: DataFrame, path: str) -> None:
    """Upsert merchant sketches per place and day. ``clicks`` must contain complete days; other days are preserved."""
    table = StoredTable(clicks.sparkSession, path, DAILY_MERCHANTS)
    table.upsert(table.next_version(), build_daily_merchant_sketches(clicks))


def estimate_active_merchants(spark: SparkSession, path: str) -> DataFrame:
    """Estimate the distinct merchant count per place, for each stored day and across all days."""
    return active_merchants(StoredTable(spark, path, DAILY_MERCHANTS).read_existing())


def store_click_counters(clicks: DataFrame, path: str) -> None:
    """Store a Count-Min sketch of clicks per merchant, overwriting any previous sketch."""
    table = StoredTable(clicks.sparkSession, path, CLICK_COUNTERS)
    table.replace(table.next_version(), _CLICK_SKETCH.build(clicks, "record_key"))


def estimate_click_counts(merchants: DataFrame, path: str) -> DataFrame:
    """Return each distinct ``merchant_id`` with an upper-bound ``count_estimate`` and the exact ``total_clicks``."""
    counters = StoredTable(merchants.sparkSession, path, CLICK_COUNTERS).read_existing()
    total_clicks = lit(_CLICK_SKETCH.item_count(counters)).cast("bigint")
    return _CLICK_SKETCH.estimate(counters, merchants, "merchant_id").withColumn(
        "total_clicks", total_clicks
    )
