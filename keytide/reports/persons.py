"""Country-level reports on the person table, which holds one sale per person.

``changes`` are decoded records paired with the rows they replace, as returned by ``operators.tables.compute_changes``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from keytide.functions.amounts import exact_part, sum_amounts, vast_part
from keytide.functions.clock import utc_date
from keytide.operators import tables
from keytide.operators.aggregates import drop_null_keys_and_values
from keytide.operators.live_maximum import compute_active_maximum
from keytide.operators.random_walk import compute_stationary_distribution
from keytide.operators.regroup import (
    RetractableAggregate,
    aggregate_table,
    build_retraction_log,
    apply_step_sign,
)
from keytide.operators.running import (
    balance_measures,
    row_count,
    finalize_amount,
    finalize_balance,
    aggregate_by_key,
)
from keytide.operators.stateless import ValueFunction, map_records
from keytide.session import materialize

MOVE_PROBABILITY = 0.85


def snapshot_to_records(snapshot: DataFrame) -> DataFrame:
    """Convert a snapshot with ``person_key``, ``country`` and ``amount`` columns to decoded key-value records."""
    return snapshot.select(
        col("person_key").alias("record_key"),
        F.struct("country", "amount").alias("record_value"),
    )


def change_columns() -> list[Column]:
    """Return the columns that flatten a change: the person key, change type, and old and new field values."""
    struct_by_prefix = {"old": "old_value", "new": "record_value"}
    fields = [
        col(struct)[name].alias(f"{prefix}_{name}")
        for prefix, struct in struct_by_prefix.items()
        for name in ("country", "amount")
    ]
    return [
        col("record_key").alias("person_key"),
        tables.change_type().alias("change_type"),
        *fields,
    ]


def country_of(sale: Column) -> Column:
    """Return the sale's country, which is the grouping key."""
    return sale["country"]


def amount_of(sale: Column) -> Column:
    """Return the sale's amount, which is the value to aggregate."""
    return sale["amount"]


def build_country_retraction_log(changes: DataFrame) -> DataFrame:
    """Build a retraction log of the amounts that ``changes`` subtract from and add to each country."""
    return build_retraction_log(changes, country_of, amount_of)


def compute_country_deltas(changes: DataFrame) -> DataFrame:
    """Compute each record's signed amount deltas by country, for downstream aggregation."""
    return build_country_retraction_log(changes).select(
        "log_offset",
        "step",
        col("table_key").alias("person_key"),
        col("record_key").alias("country"),
        apply_step_sign(col("record_value")).alias("delta"),
    )


def country_totals(updates: DataFrame) -> DataFrame:
    """Compute each country's final person count and total from decoded ``updates``; both are 0 if no persons remain."""

    def make_sum_aggregate(value_fn: ValueFunction) -> RetractableAggregate:
        return RetractableAggregate(
            initial=lit(0),
            adder=lambda total, amount: total + value_fn(amount),
            subtractor=lambda total, amount: total - value_fn(amount),
        )

    aggregates = {
        "person_count": make_sum_aggregate(lambda _: lit(1)),
        "exact_amount": make_sum_aggregate(exact_part),
        "vast_amount": make_sum_aggregate(vast_part),
    }
    totals = aggregate_table(updates, country_of, amount_of, aggregates)
    return totals.select(
        col("record_key").alias("country"),
        "person_count",
        finalize_amount().alias("total_amount"),
    )


def build_country_intervals(intervals: DataFrame) -> DataFrame:
    """Convert the table's validity ``intervals`` to amounts keyed by country, dropping null countries and amounts."""
    by_country = drop_null_keys_and_values(
        map_records(intervals, lambda _, sale: (country_of(sale), amount_of(sale)))
    )
    return by_country.select("record_key", "record_value", "log_offset", "to_offset")


def country_maxima(intervals: DataFrame) -> DataFrame:
    """Compute a country's maximum active amount whenever one of its validity ``intervals`` starts or ends."""
    maxima = compute_active_maximum(
        materialize(build_country_intervals(intervals), "lifetimes")
    )
    return maxima.withColumnsRenamed(
        {"record_key": "country", "max_value": "max_amount"}
    )


def compute_daily_balances(changes: DataFrame) -> DataFrame:
    """Compute each country's booking count, net change and closing total per UTC day of the source records."""
    group_keys = {
        "country": col("record_key"),
        "booking_date": utc_date(col("record_ts")),
    }
    balance_aggs = balance_measures(col("record_value"), apply_step_sign(lit(1)))
    measures = {"booking_count": row_count(), **balance_aggs}
    daily_totals = aggregate_by_key(
        build_country_retraction_log(changes).withColumns(group_keys),
        list(group_keys),
        measures,
    )
    running_totals = {
        name: F.sum(name).over(Window.partitionBy("country").orderBy("booking_date"))
        for name in balance_aggs
    }
    closing_balances = daily_totals.withColumn(
        "net_change", finalize_amount()
    ).withColumns(running_totals)
    return closing_balances.select(
        *group_keys,
        "booking_count",
        "net_change",
        finalize_balance().alias("closing_total"),
    )


def compute_move_flows(changes: DataFrame) -> DataFrame:
    """Aggregate the move count, distinct persons and amounts for each origin and destination country pair."""
    by_pair = _filter_country_moves(changes).groupBy("from_country", "to_country")
    return by_pair.agg(
        count("*").alias("move_count"),
        count_distinct("record_key").alias("person_count"),
        sum_amounts(col("old_value.amount")).alias("amount_out"),
        sum_amounts(col("record_value.amount")).alias("amount_in"),
    )


def compute_long_run_shares(
    changes: DataFrame, move_probability: float = MOVE_PROBABILITY
) -> DataFrame:
    """Compute the stationary distribution of persons across countries, given the observed moves plus random jumps."""
    flows = (
        _filter_country_moves(changes)
        .groupBy("from_country", "to_country")
        .count()
        .toDF("source", "target", "weight")
    )
    return compute_stationary_distribution(flows, move_probability).toDF(
        "country", "moves_out", "moves_in", "long_run_share"
    )


def _filter_country_moves(changes: DataFrame) -> DataFrame:
    country_columns = {
        "from_country": col("old_value.country"),
        "to_country": col("record_value.country"),
    }
    return changes.withColumns(country_columns).filter("from_country <> to_country")
