"""Check the physical plan properties that determine whether queries scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from keytide.operators.running import row_count, with_running_aggregates
from keytide.operators.skew import TASK_ROWS_SETTING, HotKeySplits
from keytide.session import default_settings
from tests.queries import QUERIES


@pytest.fixture
def plan_of(spark, medium_dir, capsys):
    """Return a function that captures the physical plan of a DataFrame or a named query."""

    def get_plan(query: DataFrame | str) -> str:
        (
            QUERIES[query](spark, medium_dir) if isinstance(query, str) else query
        ).explain("formatted")
        return capsys.readouterr().out

    return get_plan


def extract_plan_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name", ["sales_decode", "sales_rekey_by_country", "sales_branch_first_match"]
)
def test_stateless_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert set(extract_plan_operators(plan_of(name))) <= {
        "Scan",
        "ColumnarToRow",
        "Project",
        "Filter",
        "Generate",
    }


@pytest.mark.parametrize(
    "name",
    [
        "approx_sales_quantiles",
        "merchant_cogroup_summary",
        "merchant_hourly_counts",
        "person_table_as_of",
        "person_table_latest",
        "sales_totals_final",
    ],
)
def test_final_aggregates_push_down_filters_and_preaggregate_before_single_shuffle(
    plan_of, name
):
    plan = plan_of(name)
    operators = extract_plan_operators(plan)
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")
    assert "PushedFilters: [IsNotNull(record_key)]" in plan


def test_final_country_totals_use_one_scan_and_no_window(spark, awkward_dir, plan_of):
    operators = extract_plan_operators(
        plan_of(QUERIES["country_totals_final"](spark, awkward_dir))
    )
    assert operators.count("Scan") == 1 and "Window" not in operators
    assert all(
        operators[index - 1].endswith("Aggregate")
        for index, op in enumerate(operators)
        if op == "Exchange"
    )


@pytest.mark.parametrize("name", ["person_table_history", "country_max_changelog"])
def test_hot_key_splitting_adds_exactly_one_scan(spark, awkward_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert "stretch" in plan and extract_plan_operators(plan).count("Scan") == 2


def test_unused_columns_are_pruned(plan_of):
    assert "record_ts" not in plan_of("person_table_latest")
    assert "record_value" not in plan_of("topic_lateness_profile")


def test_top_words_limit_is_applied_before_shuffle(plan_of):
    assert "WindowGroupLimit Exchange" in " ".join(
        extract_plan_operators(plan_of("word_daily_top"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "merchant_menu_conversion",
        "number_ordered_reduce",
        "person_table_changes",
        "place_count_changelog",
        "station_smoothing_fold",
        "temperature_alarm_episodes",
        "topic_lateness_profile",
    ],
)
def test_ordered_queries_partition_hot_keys_by_split_without_joins(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert re.search(r"hashpartitioning\(.*_stretch", plan)
    assert not [
        op for op in extract_plan_operators(plan) if op.endswith(("Join", "Product"))
    ]


@pytest.mark.parametrize("keys", [[], ["hot_key"], ["rare_key"]])
def test_increasing_parallelism_adds_no_shuffle(spark, tiny_stretches, plan_of, keys):
    df = spark.range(4_000).selectExpr(
        "id AS log_offset", "id % 2 AS hot_key", "id % 1000 AS rare_key"
    )
    baseline_plan = plan_of(with_running_aggregates(df, keys, {"seen": row_count()}))
    with default_settings(spark, {TASK_ROWS_SETTING: "100"}):
        repartitioned_plan = plan_of(
            with_running_aggregates(df, keys, {"seen": row_count()})
        )
    assert re.search(r"hashpartitioning\(.*, 40\)", repartitioned_plan)
    assert extract_plan_operators(repartitioned_plan).count(
        "Exchange"
    ) == extract_plan_operators(baseline_plan).count("Exchange")


def test_plan_stays_small_with_many_split_boundaries(spark, plan_of):
    splits = HotKeySplits([], ["log_offset"], [(0, offset) for offset in range(60_000)])
    assert (
        len(plan_of(splits.number(spark.range(10).toDF("log_offset"), "stretch")))
        < 30_000
    )


def test_two_split_lookups_with_many_boundaries_fit_jit_method_size_limit(
    spark, capsys
):
    splits = HotKeySplits([], ["log_offset"], [(0, offset) for offset in range(60_000)])
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        split_df = splits.number(spark.range(10).toDF("log_offset"), "first")
        splits.number(split_df, "second", -col("log_offset")).groupBy(
            "first", "second"
        ).count().explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
