"""What a log of clicks tells about merchants. Unless stated otherwise, ``clicks`` come from ``merchant_clicks``."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    transform,
    unix_micros,
    when,
)

from keytide.formats.base import flatten_values
from keytide.functions.clock import (
    HOUR,
    to_micros,
    shift_timestamp,
    tumbling_window_start,
    utc_date,
    utc_hour,
)
from keytide.models.forecast import forecast_orders
from keytide.models.segments import segment_profiles
from keytide.operators.running import Measure, row_count, with_running_aggregates
from keytide.operators.sketches import distinct_sketch
from keytide.records import drop_null_keys, log_position, order_columns
from keytide.session import materialize

ORDER = "ORDER"
MENU = "MENU"

CONVERSION_WINDOW = timedelta(minutes=30)


def extract_merchant_clicks(decoded: DataFrame) -> DataFrame:
    """The clicks that name a merchant, with the column ``place``."""
    return flatten_values(drop_null_keys(decoded))


def filter_orders_and_menus(clicks: DataFrame) -> DataFrame:
    """The clicks that are orders or menu accesses."""
    return clicks.filter(col("place").isin(ORDER, MENU))


def _merchant_id() -> Column:
    return col("record_key").alias("merchant_id")


def summarize_orders_and_menus(clicks: DataFrame) -> DataFrame:
    """Each merchant's orders and menu accesses in one row, and which of the two came last."""
    is_order = col("place") == ORDER
    by_merchant = filter_orders_and_menus(clicks).groupBy(_merchant_id())
    return by_merchant.agg(
        count_if(is_order).alias("order_count"),
        count_if(~is_order).alias("menu_count"),
        # A flag instead of the text keeps this a hash aggregate.
        when(max_by(is_order, log_position(clicks)), ORDER)
        .otherwise(MENU)
        .alias("last_place"),
    )


def window_counts(clicks: DataFrame, size: timedelta = HOUR) -> DataFrame:
    """Each merchant's clicks per tumbling window of their timestamps."""
    window_start = tumbling_window_start(col("record_ts"), size).alias("window_start")
    counts = clicks.groupBy(_merchant_id(), window_start).agg(
        F.count("*").alias("click_count")
    )
    window_end = shift_timestamp(col("window_start"), size).alias("window_end")
    return counts.select("merchant_id", "window_start", window_end, "click_count")


def compute_place_count_updates(decoded: DataFrame) -> DataFrame:
    """Each of the decoded clicks, with or without a merchant, and the ``running_count`` of its place."""
    places = decoded.select(*order_columns(decoded), "record_value.place").filter(
        "place IS NOT NULL"
    )
    return with_running_aggregates(
        materialize(places, "places"), ["place"], {"running_count": row_count()}
    )


def compute_menu_conversion(
    clicks: DataFrame, within: timedelta = CONVERSION_WINDOW
) -> DataFrame:
    """The share of each merchant's menu accesses that an order follows ``within`` the given time.

    Only the next order decides, so one backward pass replaces a join of accesses with orders.
    """
    timeline = filter_orders_and_menus(clicks).select(
        _merchant_id(),
        unix_micros("record_ts").alias("at_us"),
        (col("place") == ORDER).cast("int").alias("is_order"),
        "log_offset",
    )
    followed = with_running_aggregates(
        materialize(timeline, "timeline"),
        ["merchant_id"],
        {"next_order_us": Measure(F.min, when(col("is_order") == 1, col("at_us")))},
        order=["at_us", "is_order", "log_offset"],
        backward=True,
    )
    menu_count = F.count("*")
    converted_count = count_if(col("next_order_us") - col("at_us") <= to_micros(within))
    by_merchant = followed.filter(col("is_order") == 0).groupBy("merchant_id")
    return by_merchant.agg(
        menu_count.alias("menu_count"),
        converted_count.alias("converted_count"),
        (converted_count / menu_count).alias("conversion_rate"),
    )


def build_daily_merchant_sketches(clicks: DataFrame) -> DataFrame:
    """Per ``place`` and UTC ``day``, the number of ``clicks`` and a fixed-size summary of the ``merchants``."""
    by_day = clicks.filter("place IS NOT NULL").groupBy(
        "place", utc_date(col("record_ts")).alias("day")
    )
    return by_day.agg(
        F.count("*").alias("clicks"),
        distinct_sketch(col("record_key")).alias("merchants"),
    )


def active_merchants(daily_sketches: DataFrame) -> DataFrame:
    """The estimated distinct merchants per place on each day and in the period "all", from the summaries alone."""
    periods = explode(array(col("day").cast("string"), lit("all")))
    by_period = daily_sketches.withColumn("period", periods).groupBy("place", "period")
    return by_period.agg(
        F.sum("clicks").alias("click_count"),
        hll_sketch_estimate(hll_union_agg("merchants")).alias("merchant_estimate"),
    )


def backtest_order_forecast(
    clicks: DataFrame, first_day: date, days: int = 7
) -> DataFrame:
    """Each merchant's daily orders from ``first_day`` on as forecast from the days before, next to what happened."""
    orders = clicks.filter(col("place") == ORDER)
    by_day = orders.groupBy(
        _merchant_id(), utc_date(col("record_ts")).alias("order_date")
    )
    daily = materialize(by_day.agg(F.count("*").alias("orders")), "daily-orders")
    actual = daily.filter(col("order_date") >= first_day).toDF(
        "merchant_id", "forecast_date", "actual_orders"
    )
    forecast = forecast_orders(daily, first_day, days)
    return forecast.join(actual, ["merchant_id", "forecast_date"], "left").fillna(
        {"actual_orders": 0}
    )


def segment_by_hourly_activity(
    clicks: DataFrame, segment_count: int = 4, min_clicks: int = 20
) -> DataFrame:
    """The merchants with at least ``min_clicks``, segmented by the shares of their clicks in each UTC hour."""
    per_hour = [expr(f"count_if(hour = {hour})") for hour in range(24)]
    by_merchant = clicks.withColumn("hour", utc_hour(col("record_ts"))).groupBy(
        _merchant_id()
    )
    profiles = (
        by_merchant.agg(
            F.count("*").alias("click_count"), array(*per_hour).alias("profile")
        )
        .filter(col("click_count") >= min_clicks)
        .withColumn(
            "profile", transform("profile", lambda count: count / col("click_count"))
        )
    )
    return segment_profiles(profiles, segment_count).select(
        "merchant_id", "click_count", "segment", "distance"
    )
