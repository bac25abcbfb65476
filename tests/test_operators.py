"""Compare operators with plain Python reference implementations, with hot keys divided into many splits."""

import operator
import random
from collections import Counter
from datetime import timedelta
from functools import reduce

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    every,
    floor,
    lit,
    pmod,
    spark_partition_id,
    split,
)

from keytide.operators import stateless, tables
from keytide.operators.aggregates import reduce_by_key
from keytide.operators.components import find_connected_groups
from keytide.operators.folds import fold_changelog, fold_final, fold_from_reducer
from keytide.operators.live_maximum import (
    compute_covering_maximum,
    compute_active_maximum,
)
from keytide.operators.random_walk import compute_stationary_distribution
from keytide.operators.regroup import (
    RetractableAggregate,
    aggregate_table,
    build_retracting_fold,
    build_retraction_log,
)
from keytide.operators.running import Measure, row_count, with_running_aggregates
from keytide.operators.sessions import merge_sessions
from keytide.operators.sketches import CountMin, find_frequent_items
from keytide.operators.skew import (
    TASK_ROWS_SETTING,
    HotKeySplits,
    lookup_join,
    plan_hot_key_splits,
)
from keytide.session import default_settings
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows
from tests.feeding import collect_in_log_order, create_records
from tests.made_up_data import START_TIME

pytestmark = pytest.mark.usefixtures("tiny_stretches")


@pytest.fixture(scope="module")
def numbers():
    """Return (offset, key, value) rows in log order. About half share a hot key, and offsets are heavily skewed."""
    rng = random.Random(11)
    return [
        (index**6, rng.choice(["hot", f"k{rng.randrange(90)}"]), rng.randrange(-9, 10))
        for index in range(1200)
    ]


@pytest.fixture(scope="module")
def number_rows(spark, numbers):
    shuffled = random.Random(1).sample(numbers, len(numbers))
    return spark.createDataFrame(
        shuffled, "log_offset bigint, record_key string, record_value bigint"
    ).cache()


def test_only_hot_keys_are_split_and_splits_are_small(number_rows, numbers):
    splits = plan_hot_key_splits(number_rows, ["record_key"], ["log_offset"])
    sizes = collect_rows(
        splits.number(number_rows, "stretch").groupBy("record_key", "stretch").count()
    )
    assert max(size for *_, size in sizes) < len(numbers) / 16
    assert all(split_id == 0 for key, split_id, _ in sizes if key != "hot")


def test_split_boundaries_are_deterministic(spark):
    offsets_df = spark.range(100_000).toDF("log_offset")
    assert plan_hot_key_splits(offsets_df, [], ["log_offset"]) == plan_hot_key_splits(
        offsets_df, [], ["log_offset"]
    )


def test_splits_break_ties_on_second_order_column(number_rows, numbers):
    tied_df = number_rows.withColumn("moment", lit(0))
    splits = plan_hot_key_splits(tied_df, [], ["moment", "log_offset"])
    sizes = collect_rows(splits.number(tied_df, "stretch").groupBy("stretch").count())
    assert max(size for _, size in sizes) < len(numbers) / 16


def test_split_lookup_handles_many_boundaries(spark):
    offsets_df = spark.range(200_000).toDF("log_offset")
    key_hash = plan_hot_key_splits(offsets_df, [], ["log_offset"]).cuts[0][0]
    splits = HotKeySplits(
        [], ["log_offset"], [(key_hash, offset) for offset in range(4, 200_000, 4)]
    )
    split_df = splits.number(offsets_df, "stretch")
    assert split_df.agg(every(col("stretch") == floor(col("log_offset") / 4))).first()[
        0
    ]


@pytest.mark.parametrize("backward", [False, True])
@pytest.mark.parametrize("include_self", [False, True])
def test_running_aggregates_match_brute_force(
    number_rows, numbers, include_self, backward
):
    measures = {
        "total": Measure(F.sum, col("record_value")),
        "top": Measure(F.max, col("record_value")),
    }
    expected, values_by_key = [], {}
    for offset, key, value in numbers[:: -1 if backward else 1]:
        values_by_key.setdefault(key, []).append(value)
        window = values_by_key[key] if include_self else values_by_key[key][:-1]
        expected.append(
            (
                offset,
                key,
                value,
                sum(window) if window else None,
                max(window, default=None),
            )
        )
    assert_rows_equal(
        with_running_aggregates(
            number_rows,
            ["record_key"],
            measures,
            include_self=include_self,
            backward=backward,
        ),
        expected,
    )


@pytest.mark.parametrize("size", [2_000, 12_000])
@pytest.mark.parametrize("key_count", [1, 1_000], ids=["cut", "whole"])
def test_running_aggregate_partition_size_stays_bounded_as_input_grows(
    spark, size, key_count
):
    df = spark.range(size).selectExpr(
        "id AS log_offset", f"nullif(id % {key_count}, 0) AS record_key"
    )
    with default_settings(spark, {TASK_ROWS_SETTING: "200"}):
        counts_df = with_running_aggregates(df, ["record_key"], {"seen": row_count()})
        actual = collect_rows(
            counts_df.select("log_offset", "seen", spark_partition_id())
        )
    assert sorted(row[:2] for row in actual) == [
        (offset, offset // key_count + 1) for offset in range(size)
    ]
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_plain_join(spark, number_rows, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k1", 2), ("absent", 3)], "record_key string, found int"
    )
    joined_df = lookup_join(number_rows, lookup_df, "record_key", how)
    assert_rows_equal(
        joined_df, collect_rows(number_rows.join(lookup_df, "record_key", how))
    )


@pytest.mark.parametrize(
    "merge", [None, lambda left, right, _: left + right], ids=["streamed", "cut"]
)
def test_folds_preserve_order_across_arrow_batches(spark, number_rows, numbers, merge):
    concat_fold = fold_from_reducer("joined string", operator.add, merge)
    strings_df = number_rows.withColumn(
        "record_value", col("record_value").cast("string")
    )
    updates, states = [], {}
    for offset, key, value in numbers:
        count, concatenated = states.get(key, (0, ""))
        states[key] = count + 1, concatenated + str(value)
        updates.append((offset, key, str(value), *states[key]))
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            fold_changelog(strings_df, "record_key", ["record_value"], concat_fold),
            updates,
        )
        final_df = fold_final(strings_df, "record_key", ["record_value"], concat_fold)
        assert_rows_equal(final_df, [(key, *state) for key, state in states.items()])


def test_rejects_unknown_reducer(number_rows):
    with pytest.raises(ValueError, match="median"):
        reduce_by_key(number_rows, middle="median")


def test_nested_flat_maps_preserve_order(spark):
    sentences_df = stateless.flat_map_values(
        create_records(spark, [("k", "a b.c"), ("k", "d")]), lambda v: split(v, r"\.")
    )
    split_udf = stateless.make_python_udf(str.split, "array<string>")
    words = collect_in_log_order(
        stateless.flat_map_values(sentences_df, split_udf),
        "log_offset",
        "sub_offset",
        "record_value",
    )
    assert words == [
        (0, [0, 0], "a"),
        (0, [0, 1], "b"),
        (0, [1, 0], "c"),
        (1, [0, 0], "d"),
    ]


def test_map_records_can_swap_key_and_value(spark):
    swapped_df = stateless.map_records(
        create_records(spark, [("k", "v")]), lambda key, value: (value, key)
    )
    assert collect_in_log_order(swapped_df) == [("v", "k")]


def test_branch_uses_first_match_and_treats_null_as_false(spark):
    records_df = create_records(spark, [("a", "x"), (None, "x"), ("b", None)])
    conditions = {
        "by-key": lambda key, _: key == "a",
        "by-value": lambda _, value: value == "x",
    }
    assert collect_in_log_order(stateless.branch(records_df, conditions), "route") == [
        ("by-key",),
        ("by-value",),
    ]
    with_default_df = stateless.branch(
        records_df, {**conditions, "rest": stateless.always}
    )
    assert collect_in_log_order(with_default_df, "route") == [
        ("by-key",),
        ("by-value",),
        ("rest",),
    ]


@pytest.fixture
def steps_by_parity(number_rows):
    changes_df = tables.compute_changes(
        number_rows.withColumn("record_ts", lit(START_TIME))
    )
    return build_retraction_log(
        changes_df, group=lambda value: pmod(value, 2), value=lambda value: value
    )


def final_values_by_parity(numbers) -> dict[int, list[int]]:
    latest_by_key = {key: value for _, key, value in numbers}
    return {
        parity: sorted(value for value in latest_by_key.values() if value % 2 == parity)
        for parity in (0, 1)
    }


def test_retractable_aggregates_match_final_table_aggregates(number_rows, numbers):
    def xor(acc, value):
        return acc.bitwiseXOR(value)

    aggregates = {
        "budget": RetractableAggregate(
            lit(100), adder=operator.sub, subtractor=operator.add
        ),
        "checksum": RetractableAggregate(lit(5), xor, xor, combine=bit_xor),
    }
    final_groups = final_values_by_parity(numbers).items()
    expected = [
        (parity, 100 - sum(values), reduce(operator.xor, values, 5))
        for parity, values in final_groups
    ]
    assert_rows_equal(
        aggregate_table(
            number_rows, lambda value: pmod(value, 2), lambda value: value, aggregates
        ),
        expected,
    )


def test_retracting_fold_supports_arbitrary_python_state(steps_by_parity, numbers):
    def add(state, value):
        return (sorted([*state[0], value]),)

    def subtract(state, value):
        index = state[0].index(value)
        return (state[0][:index] + state[0][index + 1 :],)

    members_fold = build_retracting_fold("members array<bigint>", ([],), add, subtract)
    final_df = fold_final(
        steps_by_parity, "record_key", ["step", "record_value"], members_fold
    )
    assert_rows_equal(final_df, final_values_by_parity(numbers).items())


@given(
    st.integers(0, 40),
    st.lists(st.tuples(st.integers(0, 40), st.integers(0, 40), st.integers(-5, 5))),
)
def test_covering_maximum_matches_brute_force(size, candidates):
    ranges = np.array(
        [interval for interval in candidates if interval[0] <= interval[1] <= size],
        dtype=int,
    ).reshape(-1, 3)
    expected = [
        max((v for start, stop, v in ranges if start <= index < stop), default=np.nan)
        for index in range(size)
    ]
    np.testing.assert_array_equal(compute_covering_maximum(size, *ranges.T), expected)


def test_active_maximum_preserves_state_across_arrow_batches(spark):
    rng = random.Random(3)
    intervals = [sorted(rng.sample(range(300), 2)) for _ in range(400)]
    rows = [
        (
            rng.choice("hhhab"),
            rng.randrange(400) - end + 0.5,
            rng.choice([start] * 9 + [None]),
            rng.choice([end, None]),
        )
        for start, end in intervals
    ]
    expected = []
    for key, offset in {
        (key, offset)
        for key, _, *bounds in rows
        for offset in bounds
        if offset is not None
    }:
        active_values = [
            value
            for row_key, value, start, end in rows
            if row_key == key and (start or 0) <= offset < (end or 999)
        ]
        expected.append((offset, key, max(active_values, default=None)))
    schema = (
        "record_key string, record_value double, log_offset bigint, to_offset bigint"
    )
    with default_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_rows_equal(
            compute_active_maximum(spark.createDataFrame(rows, schema)), expected
        )


def test_session_gap_is_inclusive(spark):
    gap = timedelta(minutes=30)
    microsecond = timedelta(microseconds=1)
    timestamps = [
        START_TIME,
        START_TIME,
        START_TIME + gap,
        START_TIME + 2 * gap + microsecond,
    ]
    schema = "key string, session_start timestamp, session_end timestamp, clicks int"
    sessions_df = spark.createDataFrame([("k", ts, ts, 1) for ts in timestamps], schema)
    assert_rows_equal(
        merge_sessions(sessions_df, "key", gap, ["clicks"]).select("clicks"),
        [(3,), (1,)],
    )


def test_connected_components_handle_long_chains_and_hubs(spark):
    names = [f"m{number}" for number in random.Random(2).sample(range(1000), 300)]
    chain = [
        (name, f"link{index + side}")
        for index, name in enumerate(names[:120])
        for side in (0, 1)
    ]
    hub = [(name, "popular") for name in names[120:250]]
    pairs = [(name, f"pair{index // 2}") for index, name in enumerate(names[250:])]
    memberships = [
        *chain,
        *hub,
        *pairs,
        ("", None),
        ("alone", "own"),
        ("popular", None),
    ]
    components_df = find_connected_groups(
        spark.createDataFrame(memberships, "member string, element string")
    )
    assert_rows_equal(components_df, brute_force.find_connected_components(memberships))


def test_stationary_distribution_handles_hub_and_dangling_nodes(spark):
    edges = [("hub", f"n{number}", number + 1) for number in range(12)] + [
        ("n1", "hub", 3),
        ("n2", "n1", 1),
    ]
    edges_df = spark.createDataFrame(
        edges, "source string, target string, weight bigint"
    )
    actual = collect_rows(
        compute_stationary_distribution(edges_df, damping=0.2, tolerance=1e-5)
    )
    for row, expected in zip(
        sorted(actual),
        brute_force.solve_stationary_distribution(edges, 0.2),
        strict=True,
    ):
        assert row == (*expected[:3], pytest.approx(expected[3], abs=1e-5))


def test_count_min_sketch_with_collisions_never_underestimates(number_rows, numbers):
    sketch = CountMin(depth=3, width=32)
    counters_df = sketch.build(number_rows, "record_key")
    exact_counts = Counter(key for _, key, _ in numbers)
    estimates = dict(
        collect_rows(sketch.estimate(counters_df, number_rows, "record_key"))
    )
    assert counters_df.count() <= 96 and sketch.item_count(counters_df) == len(numbers)
    assert estimates.keys() == exact_counts.keys() and estimates != exact_counts
    assert all(
        exact_counts[key] <= estimate <= len(numbers)
        for key, estimate in estimates.items()
    )


def test_merged_frequent_item_summaries_respect_capacity_and_error_bound(
    spark, numbers
):
    capacity, summary = 9, []
    for start in range(0, len(numbers), 300):
        weighted_items = summary + [
            (key, 1) for _, key, _ in numbers[start : start + 300]
        ]
        df = spark.createDataFrame(weighted_items, "item string, weight bigint")
        summary = collect_rows(find_frequent_items(df, "item", "weight", capacity))
        assert len(summary) <= capacity
    for key, count in Counter(key for _, key, _ in numbers).items():
        assert 0 <= count - dict(summary).get(key, 0) <= len(numbers) / (capacity + 1)
