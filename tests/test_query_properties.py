"""Check queries with no SQL equivalent using brute-force references, round trips or accuracy bounds."""

import json
import struct
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyarrow import parquet

from keytide.plans import (
    lists,
    merchants,
    numbers,
    persons,
    sales,
    stations,
    topics,
    words,
)
from keytide.plans.datasets import WEEK_4
from keytide.plans.merchants_sql import MERCHANT_CLICKS, MERCHANT_ROUTING_JOB
from keytide.plans.numbers_sql import NUMBER_NAMED_REDUCERS
from keytide.plans.persons_sql import COUNTRY_MOVE_FLOWS
from keytide.plans.sales_sql import SUMMABLE_SALES
from keytide.plans.stations_sql import COMPLETE_READINGS
from keytide.plans.words_sql import DAILY_WORD_COUNTS
from tests import brute_force
from tests.compare import assert_rows_equal, collect_rows, collect_sql_rows
from tests.made_up_data import START_TIME, to_arrow


def group_by_key(rows) -> dict:
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values[0] if len(values) == 1 else tuple(values))
    return groups


def test_serialized_values_match_struct_pack(spark, data_dir):
    expected = [
        (
            key,
            *(
                data.hex().upper()
                for data in (
                    key.encode(),
                    *map(struct.pack, (">q", ">i", ">d"), (n, last, total)),
                )
            ),
        )
        for key, n, total, _, _, _, last in collect_sql_rows(
            data_dir, NUMBER_NAMED_REDUCERS
        )
    ]
    assert_rows_equal(numbers.typed_wire_values(spark, data_dir), expected)


def test_encoded_snapshot_round_trips(spark, data_dir):
    decoded = {
        key: json.loads(value)
        for key, value in collect_rows(persons.sales_encode(spark, data_dir))
    }
    snapshot = collect_sql_rows(
        data_dir, "SELECT person_key, country, amount FROM person_snapshot"
    )
    assert decoded == {
        key: {"country": country, "amount": amount} for key, country, amount in snapshot
    }


def test_sharding_colocates_keys_and_preserves_order(spark, data_dir):
    rows = sorted(collect_rows(topics.keyed_shard_publish(spark, data_dir)))
    source_rows = collect_sql_rows(
        data_dir,
        "SELECT log_offset, record_key, record_value FROM merchant_events ORDER BY 1",
    )
    assert [row[:3] for row in rows] == source_rows
    shards_by_key = group_by_key(
        (key, shard) for _, key, _, shard, _ in rows if key is not None
    )
    assert all(len(set(shards)) == 1 for shards in shards_by_key.values())
    for shard, shard_offsets in group_by_key(row[3:] for row in rows).items():
        assert 0 <= shard < 12
        assert shard_offsets == list(range(len(shard_offsets)))


def test_key_groups_match_brute_force_connected_components(spark, data_dir):
    records = collect_sql_rows(
        data_dir,
        "SELECT record_key, record_value FROM list_records WHERE record_key IS NOT NULL",
    )
    memberships = [
        (key, element or None)
        for key, value in records
        for element in (value or "").split(",")
    ]
    assert_rows_equal(
        lists.list_key_groups(spark, data_dir),
        brute_force.find_connected_components(memberships),
    )


def test_key_groups_merge_long_chain_into_one_component(spark, tmp_path):
    chain = [
        (
            index,
            START_TIME,
            f"owner{index * 37 % 501:03d}",
            f"tag{index},tag{index + 1}",
        )
        for index in range(501)
    ]
    parquet.write_table(to_arrow(chain), tmp_path / "list_records.parquet")
    assert_rows_equal(
        lists.list_key_groups(spark, str(tmp_path)),
        [(key, "owner000", 501) for _, _, key, _ in chain],
    )


def test_long_run_shares_match_stationary_distribution(spark, data_dir):
    flows = [row[:3] for row in collect_sql_rows(data_dir, COUNTRY_MOVE_FLOWS)]
    assert_rows_equal(
        persons.country_long_run_shares(spark, data_dir),
        brute_force.solve_stationary_distribution(flows, 0.85),
    )


def test_daily_cycles_match_least_squares(spark, data_dir):
    expected = []
    readings = collect_sql_rows(
        data_dir, f"SELECT station, measured_ms, temperature FROM {COMPLETE_READINGS}"
    )
    for station, points in group_by_key(readings).items():
        timestamps_ms, temperatures = np.array(points).T
        day_fraction = timestamps_ms % 86_400_000 / 86_400_000
        if len(set(timestamps_ms // 3_600_000 % 24)) >= 12:
            angle = 2 * np.pi * day_fraction
            design_matrix = np.column_stack(
                [np.ones(len(angle)), np.sin(angle), np.cos(angle)]
            )
            weights, (squared_error,), *_ = np.linalg.lstsq(design_matrix, temperatures)
            expected.append(
                (
                    station,
                    len(points),
                    *weights.tolist(),
                    float(np.sqrt(squared_error / len(points))),
                )
            )
    assert expected
    assert_rows_equal(stations.station_daily_cycle_model(spark, data_dir), expected)


def test_predictions_outperform_mean_baseline_on_held_out_readings(spark, data_dir):
    cutoff_ms = WEEK_4.timestamp() * 1000
    readings = collect_sql_rows(data_dir, f"SELECT * FROM {COMPLETE_READINGS}")
    training = group_by_key(
        (station, temperature)
        for _, station, temperature, measured_ms in readings
        if measured_ms < cutoff_ms
    )
    predictions = collect_rows(stations.station_learned_alarms(spark, data_dir))
    held_out = [
        row[:3]
        for row in readings
        if row[3] >= cutoff_ms and len(training[row[1]]) >= 48
    ]
    assert sorted(row[:3] for row in predictions) == sorted(held_out)
    assert all(
        is_alarm == (abs(actual - predicted) > 8)
        for _, _, actual, predicted, is_alarm in predictions
    )
    total_error = sum(
        abs(actual - predicted) for _, _, actual, predicted, _ in predictions
    )
    assert (
        0
        < total_error
        <= 0.8
        * sum(
            abs(actual - np.mean(training[station])) for _, station, actual in held_out
        )
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    sql = f"SELECT merchant_id, CAST(clicked_at AS DATE) FROM {MERCHANT_CLICKS} WHERE place = 'ORDER'"
    order_counts = Counter(collect_sql_rows(medium_dir, sql))
    forecast_days = [
        date(2025, 3, 24) + timedelta(day_offset) for day_offset in range(7)
    ]
    known_merchants = {
        merchant for merchant, day in order_counts if day < forecast_days[0]
    }
    forecast = collect_rows(merchants.merchant_order_forecast(spark, medium_dir))
    expected = [
        (merchant, day, order_counts[merchant, day])
        for merchant in known_merchants
        for day in forecast_days
    ]
    assert sorted(
        (merchant, day, actual) for merchant, day, _, actual in forecast
    ) == sorted(expected)
    predicted, actual = np.array([row[2:] for row in forecast]).T
    last_week_counts = [
        order_counts[merchant, day - timedelta(7)] for merchant, day, _, _ in forecast
    ]
    assert (predicted >= 0).all()
    assert abs(predicted - actual).sum() <= 0.95 * abs(last_week_counts - actual).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.2)


def test_segments_are_a_fixed_point_of_k_means(spark, data_dir):
    hours_by_merchant = group_by_key(
        collect_sql_rows(
            data_dir, f"SELECT merchant_id, hour(clicked_at) FROM {MERCHANT_CLICKS}"
        )
    )
    rows = collect_rows(merchants.merchant_hour_segments(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(hours))
        for key, hours in hours_by_merchant.items()
        if len(hours) >= 20
    )
    profiles = np.array(
        [
            np.bincount(hours_by_merchant[merchant], minlength=24) / count
            for merchant, count, _, _ in rows
        ]
    )
    segments = np.array([row[2] for row in rows])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert [row[3] for row in rows] == pytest.approx(
        distances[np.arange(len(rows)), segments], abs=1e-9
    )
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99


def test_active_merchant_estimates_are_within_tolerance(spark, data_dir):
    exact_rows = collect_sql_rows(
        data_dir,
        f"""SELECT place, period, count(*), count(DISTINCT merchant_id)
            FROM (SELECT *, unnest([strftime(clicked_at, '%Y-%m-%d'), 'all']) AS period FROM {MERCHANT_CLICKS})
            WHERE place IS NOT NULL GROUP BY ALL""",
    )
    estimated_rows = collect_rows(merchants.approx_active_merchants(spark, data_dir))
    for estimated, exact in zip(
        sorted(estimated_rows), sorted(exact_rows), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3] >= 1 and estimated[3] == pytest.approx(
            exact[3], rel=0.05, abs=2
        )


def test_approx_merchant_counts_never_underestimate(spark, data_dir):
    exact_counts = dict(
        collect_sql_rows(
            data_dir,
            f"SELECT merchant_id, count(*) FROM {MERCHANT_CLICKS} GROUP BY ALL",
        )
    )
    total = sum(exact_counts.values())
    rows = collect_rows(merchants.approx_merchant_counts(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(exact_counts)
    assert all(
        exact_counts[merchant] <= estimate <= total == reported_total
        for merchant, estimate, reported_total in rows
    )
    assert (
        np.mean(
            [
                estimate - exact_counts[merchant] <= 0.0001 * total
                for merchant, estimate, _ in rows
            ]
        )
        >= 0.99
    )


def test_heavy_hitters_include_all_frequent_words_and_exclude_rare_words(
    spark, data_dir
):
    exact_counts = dict(
        collect_sql_rows(
            data_dir,
            f"SELECT word, sum(word_count)::BIGINT FROM ({DAILY_WORD_COUNTS}) GROUP BY ALL",
        )
    )
    total = sum(exact_counts.values())
    rows = collect_rows(words.approx_heavy_words(spark, data_dir))
    assert {row[0] for row in rows} >= {
        word for word, count in exact_counts.items() if count >= 0.001 * total
    }
    for word, estimate, reported_total in rows:
        assert reported_total == total
        assert (
            abs(estimate - exact_counts[word]) <= 0.0005 * total <= exact_counts[word]
        )


def test_quantile_rank_error_is_within_tolerance(spark, data_dir):
    amounts = group_by_key(
        collect_sql_rows(
            data_dir, f"SELECT record_key, amount FROM {SUMMABLE_SALES} ORDER BY amount"
        )
    )
    rows = collect_rows(sales.approx_sales_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (key, len(values)) for key, values in amounts.items()
    )
    for key, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts[key], estimate) + 1
            max_rank = bisect_right(amounts[key], estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_progress_accounts_for_every_record(spark, data_dir):
    progress = (
        merchants.stream_progress_monitor(spark, data_dir)
        .orderBy("batch_id")
        .toPandas()
    )
    ((total,),) = collect_sql_rows(data_dir, "SELECT count(*) FROM merchant_events")
    routed_counts = Counter(
        row[1] for row in collect_sql_rows(data_dir, MERCHANT_ROUTING_JOB)
    )
    assert (
        progress.records_read == progress.records_routed + progress.records_quarantined
    ).all()
    assert (progress.backlog_records == total - progress.records_read.cumsum()).all()
    assert progress.records_read.sum() == total
    assert progress.records_routed.sum() == routed_counts.total()
    assert progress.routed_orders.sum() == routed_counts["merchant-order-count-events"]
