"""Top-down forecast of daily orders per merchant.

A single merchant's daily orders are too noisy to show weekly seasonality, but the total across merchants
shows it clearly. The forecast is therefore the average total for the weekday times the merchant's share.
"""

from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct


def forecast_orders(
    daily_orders: DataFrame, start_date: date, horizon_days: int
) -> DataFrame:
    """Return ``predicted_orders`` per ``forecast_date`` for each merchant with an order before ``start_date``.

    ``daily_orders`` has ``merchant_id``, ``order_date`` and ``orders``, and is scanned twice. Rows on or
    after ``start_date`` are ignored.
    """
    history = daily_orders.filter(col("order_date") < start_date)
    daily_totals = dict(history.groupBy("order_date").agg(F.sum("orders")).collect())
    predictions = [
        struct(
            lit(day).alias("forecast_date"),
            (
                col("past_orders")
                * _average_weekday_share(day, daily_totals, start_date)
            ).alias("predicted_orders"),
        )
        for day in (start_date + timedelta(offset) for offset in range(horizon_days))
    ]
    merchant_totals = history.groupBy("merchant_id").agg(
        F.sum("orders").alias("past_orders")
    )
    return merchant_totals.select("merchant_id", inline(array(*predictions)))


def _average_weekday_share(
    forecast_date: date, daily_totals: dict[date, int], history_end: date
) -> float:
    """Return the mean orders for the weekday of ``forecast_date`` as a fraction of all orders in ``daily_totals``."""
    if not daily_totals:
        return 0.0
    history_start = min(daily_totals)
    history_dates = [
        history_start + timedelta(offset)
        for offset in range((history_end - history_start).days)
    ]
    matching_dates = [
        day for day in history_dates if day.weekday() == forecast_date.weekday()
    ] or history_dates
    return fmean(daily_totals.get(day, 0) for day in matching_dates) / sum(
        daily_totals.values()
    )
