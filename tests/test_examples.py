"""Tests of each job's output on a few synthetic records against hand-computed results."""

import pytest

from keytide.jobs import merchants, numbers, sales, stations
from tests.compare import assert_rows_equal
from tests.feeding import MENU, ORDER, collect_in_log_order, sale

SALES = [
    ("brazil", sale("brazil", 40.0)),
    ("mexico", sale("mexico", 7.5)),
    ("brazil", sale("chile", 2.0)),
    ("brazil", "null"),
    ("null", sale("argentina", 3.0)),
    ("", sale("argentina", 3.0)),
    (None, sale("brazil", 9.0)),
]


@pytest.mark.parametrize(
    ("job", "published"),
    [
        (numbers.filter_numbers, ["01", "-5", "2147483647"]),
        (numbers.double_numbers, ["2", "246", "-10", "-2"]),
        (numbers.triple_numbers, ["3", "369", "-15", "2147483645"]),
    ],
)
def test_numbers_are_filtered_and_mapped(spark, feed, job, published):
    feed.send(*(("k", text) for text in ("01", "+123", "-5", "x", "2147483647")))
    assert collect_in_log_order(feed.run(job).read_topic(spark, numbers.NUMBERS)) == [
        ("k", text) for text in published
    ]


def test_sums_wrap_on_int32_overflow(spark, feed):
    feed.send(("a", "1"), ("b", "-5"), ("a", "2147483647"), ("a", "-1"))
    sums_df = feed.run(numbers.sum_numbers).read_topic(spark, numbers.SUMS, "int")
    assert collect_in_log_order(sums_df) == [
        ("a", 1),
        ("b", -5),
        ("a", -(2**31)),
        ("a", 2**31 - 1),
    ]


def test_only_temperatures_above_threshold_raise_alarms(spark, feed):
    readings = [
        f'{{"station":"north","temperature":{degrees},"timestamp":4}}'
        for degrees in (21.7, 25.0, 25.1)
    ]
    feed.send(*(('"north"', reading) for reading in readings))
    alarms_df = feed.run(stations.raise_alarms).read_topic(spark, stations.ALARMS)
    assert collect_in_log_order(alarms_df) == [('"north"', readings[2])]


def test_sales_are_routed_by_key_only(spark, feed):
    feed.send(*SALES)
    config = feed.run(sales.route_sales)
    keys_by_route = {
        route: [key for key, _ in collect_in_log_order(config.read_topic(spark, route))]
        for route in sales.COUNTRY_ROUTES
    }
    assert keys_by_route == {
        "output-brazil": ["brazil"] * 3,
        "output-argentina": [],
        "output-mexico": ["mexico"],
        "output-unknown": ["null", "", None],
    }


def test_sales_totals_skip_tombstones(spark, feed):
    feed.send(*SALES)
    totals = collect_in_log_order(
        feed.run(sales.total_sales).read_topic(spark, sales.SALES_TOTALS)
    )
    assert totals == [*SALES[:2], ("brazil", sale("chile", 42.0)), *SALES[4:6]]


def test_sales_counts_include_tombstones(spark, feed):
    feed.send(*SALES)
    counts = collect_in_log_order(
        feed.run(sales.count_sales).read_topic(spark, sales.SALES_COUNTS, "bigint")
    )
    assert counts == [
        ("brazil", 1),
        ("mexico", 1),
        ("brazil", 2),
        ("brazil", 3),
        ("null", 1),
        ("", 1),
    ]


def test_tombstone_deletes_key_from_table(spark, feed):
    for batch in (SALES[:3], SALES[3:]):
        feed.send(*batch)
        config = feed.run(sales.republish_sales_table)
    latest_df = (
        config.table(spark, sales.LATEST_SALES)
        .read()
        .select("record_key", "record_value.amount")
    )
    assert_rows_equal(latest_df, [("mexico", 7.5), ("null", 3.0), ("", 3.0)])


def test_count_orders_includes_menu_clicks_without_upstream_router(spark, feed):
    feed.send(("m1", ORDER), ("m2", ORDER), ("m1", MENU))
    standalone_counts_df = feed.run(merchants.count_orders).read_topic(
        spark, merchants.ORDER_COUNTS, "bigint"
    )
    assert collect_in_log_order(standalone_counts_df) == [
        ("m1", 1),
        ("m2", 1),
        ("m1", 2),
    ]
    _, order_config, menu_config = merchants.build_chain_configs(
        feed.run(merchants.run_chain)
    )
    assert collect_in_log_order(
        order_config.read_topic(spark, merchants.ORDER_COUNTS, "bigint")
    ) == [("m1", 1), ("m2", 1)]
    assert collect_in_log_order(
        menu_config.read_topic(spark, merchants.MENU_COUNTS, "bigint")
    ) == [("m1", 1)]


def test_unmatched_clicks_are_forwarded_to_other_events(spark, feed):
    unmatched_clicks = [("m", '{"place":"CART"}'), ("m", '{"place":null}'), ("m", None)]
    feed.send(("m", ORDER), (None, MENU), *unmatched_clicks)
    assert (
        collect_in_log_order(
            feed.run(merchants.keep_click_tables).read_topic(
                spark, merchants.OTHER_EVENTS
            )
        )
        == unmatched_clicks
    )
