"""Tests for streaming job side outputs, state and recovery. Malformed records are synthetic."""

import threading
import time
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error, upper

from keytide.formats.payloads import INTEGER, SALE, TEXT
from keytide.jobs import (
    lists,
    merchants,
    numbers,
    persons,
    retention,
    sales,
    stations,
    topics,
    words,
)
from keytide.operators import tables
from keytide.operators.regroup import build_retracting_fold
from keytide.operators.running import finalize_amount
from keytide.plans.datasets import run_to_end
from keytide.records import to_records, topic_schema
from keytide.reports.persons import build_country_retraction_log
from keytide.sources.stored_table import TableSpec
from keytide.streaming.config import QUARANTINE, QUARANTINE_SCHEMA, TRACE_SCHEMA
from keytide.streaming.intake import REDELIVERED
from keytide.streaming.progress import PROGRESS, PROGRESS_SCHEMA
from keytide.streaming.runner import start_per_record, stop_after_batch
from keytide.streaming.stateful import (
    update_counts,
    update_fold_state,
    merge_and_get_changes,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.feeding import MENU, ORDER, collect_in_log_order, sale
from tests.made_up_data import START_TIME, to_arrow


def read_trace_lines(spark, run, name: str) -> list[str]:
    return [
        line
        for (line,) in collect_in_log_order(
            run.read_side(spark, name, TRACE_SCHEMA), "trace_line"
        )
    ]


def test_word_counts_persist_across_runs_and_compact_to_final_counts(spark, feed):
    feed.send(("1", "Quick Fox Runs"))
    feed.run(words.count_words)
    feed.send(("2", "Fox fox jumps runs"))
    published_df = feed.run(words.count_words).read_topic(
        spark, words.WORD_COUNTS, "bigint"
    )
    updates = [
        ("quick", 1),
        ("fox", 1),
        ("runs", 1),
        ("fox", 2),
        ("fox", 3),
        ("jumps", 1),
        ("runs", 2),
    ]
    assert collect_in_log_order(published_df) == updates
    assert_rows_equal(
        tables.get_current_rows(published_df).select("record_key", "record_value"),
        dict(updates).items(),
    )


def test_country_change_publishes_retraction_then_addition(spark, feed):
    feed.send(
        ("ana", sale("brazil", 100.0)),
        ("bo", sale("mexico", 10.0)),
        ("ana", sale("argentina", 1.0)),
    )
    feed.run(persons.total_by_country)
    feed.send(
        ("bo", sale("brazil", 11.0)),
        ("cy", sale("brazil", 1.0)),
        ("ana", "null"),
        ("bo", None),
        ("cy", ""),
    )
    feed.send(("nobody", None))
    run = feed.run(persons.total_by_country)
    totals = [
        ("brazil", 100.0),
        ("mexico", 10.0),
        ("brazil", 0.0),
        ("argentina", 1.0),
        ("mexico", 0.0),
    ]
    totals += [
        ("brazil", 11.0),
        ("brazil", 12.0),
        ("argentina", 0.0),
        ("brazil", 1.0),
        ("brazil", 0.0),
    ]
    assert (
        collect_in_log_order(run.read_topic(spark, persons.COUNTRY_TOTALS, "double"))
        == totals
    )
    assert read_trace_lines(spark, run, persons.TOTAL_TRACE) == [
        f"key={key}, value={total}" for key, total in totals
    ]
    assert read_trace_lines(spark, run, persons.CHANGE_TRACE)[4:6] == [
        f"key=cy, value={sale('brazil', 1.0)}",
        "key=ana, value=null",
    ]


def test_custom_retracting_fold_state_persists_across_runs(spark, feed):
    product_fold = build_retracting_fold(
        "product double",
        (1.0,),
        lambda acc, x: (acc[0] * x,),
        lambda acc, x: (acc[0] / x,),
    )
    products_spec = TableSpec(
        "products", keys="record_key string", values=product_fold.columns
    )

    def process_batch(updates_df, batch):
        retraction_log_df = batch.keep(
            build_country_retraction_log(
                merge_and_get_changes(batch, persons.PERSONS, updates_df)
            )
        )
        products_df = update_fold_state(
            batch,
            products_spec,
            retraction_log_df,
            ["step", "record_value"],
            product_fold,
        )
        batch.publish("products", to_records(products_df, value=col("product")))

    for records in (
        [("ana", sale("peru", 2.0)), ("bo", sale("peru", 3.0))],
        [("ana", sale("peru", 4.0)), ("bo", None)],
    ):
        feed.send(*records)
        run = feed.run(start_per_record, SALE, process_batch)
    assert collect_in_log_order(run.read_topic(spark, "products", "double")) == [
        ("peru", value) for value in (2, 6, 3, 12, 4)
    ]


def test_lists_are_traced_and_equal_elements_are_not_deduplicated_downstream(
    spark, feed
):
    feed.send(("k", "a,a"), (None, None))
    split_run = feed.run(lists.split_lists)
    assert read_trace_lines(spark, split_run, lists.LIST_TRACE) == [
        "key=k, value=a,a",
        "key=null, value=null",
    ]
    assert (
        read_trace_lines(spark, split_run, lists.ELEMENT_TRACE)
        == ["key=k, value=a"] * 2
    )
    count_run = run_to_end(
        spark,
        lists.count_keys,
        split_run.stage("counter", split_run.output_topic(lists.ELEMENTS)),
    )
    assert collect_in_log_order(
        count_run.read_topic(spark, lists.KEY_COUNTS, "bigint")
    ) == [("k", 1), ("k", 2)]


def test_bad_records_are_quarantined_with_error_reason(spark, feed):
    feed.send(
        ("k", sale("peru", None)), ("k", "{"), ("k", None), ("k", sale("peru", 2))
    )
    run = feed.run(sales.total_sales)
    quarantined_rows = collect_in_log_order(
        run.read_side(spark, QUARANTINE, QUARANTINE_SCHEMA), "record_value", "problem"
    )
    assert quarantined_rows == [
        (sale("peru", None), "amount is null"),
        ("{", "not a JSON object"),
    ]
    assert collect_in_log_order(run.read_topic(spark, sales.SALES_TOTALS)) == [
        ("k", sale("peru", 2.0))
    ]


def test_job_can_fail_on_bad_record_and_resume(spark, feed):
    feed.send(("k", "1"), ("k", None), ("k", "x"))
    with pytest.raises(
        StreamingQueryException, match="bad record at offset 1: value is missing"
    ):
        feed.run(numbers.double_numbers, stop_on_bad_record=True)
    assert feed.config.read_topic(spark, numbers.NUMBERS).isEmpty()
    assert collect_in_log_order(
        feed.run(numbers.double_numbers).read_topic(spark, numbers.NUMBERS)
    ) == [("k", "2")]


def test_tombstones_are_republished_as_null_values(spark, feed):
    feed.send(("a", " null "), ("b", ""), (None, None), ("c", "{}"))
    published_df = feed.run(sales.republish_sales_table).read_topic(
        spark, sales.SALES_CHANGELOG
    )
    assert collect_in_log_order(published_df) == [
        ("a", None),
        ("b", None),
        ("c", sale("", 0.0)),
    ]


def test_redelivered_record_goes_to_side_output_and_is_not_counted(spark, feed):
    for _ in range(2):
        feed.deliver(to_arrow([(5, START_TIME, "k", "v")]))
        run = feed.run(lists.count_keys)
    assert collect_in_log_order(run.read_topic(spark, lists.KEY_COUNTS, "bigint")) == [
        ("k", 1)
    ]
    assert collect_in_log_order(run.read_side(spark, REDELIVERED, topic_schema())) == [
        ("k", "v")
    ]


def test_out_of_order_offset_in_exactly_once_topic_fails_job(feed):
    feed.declare(redelivers=False)
    feed.deliver(to_arrow([(5, START_TIME, "k", "v")]))
    feed.run(lists.count_keys)
    feed.deliver(to_arrow([(4, START_TIME, "k", "v")]))
    with pytest.raises(
        StreamingQueryException, match="offset 4 arrived after offset 5"
    ):
        feed.run(lists.count_keys)


@pytest.mark.parametrize("ordered", [True, False])
def test_deduplicates_across_batches_at_any_offset_and_records_redeliveries(
    spark, feed, ordered
):
    feed.declare(ordered=ordered)
    rows = [
        (offset, START_TIME, "k", "word")
        for offset in (-(2**63), -1, 0, 1, 10**6, 2**63 - 1)
    ]
    for row_count in (2, 3, 5, 6, 6):
        feed.deliver(to_arrow(rows[:row_count]))
        run = feed.run(words.keep_word_table)
        tracker_run = run_to_end(
            spark,
            words.track_frequent_words,
            feed.config.stage("tracker", feed.config.source),
        )
    assert_rows_equal(run.table(spark, words.WORD_TABLE).read(), [("word", 6)])
    assert_rows_equal(
        tracker_run.table(spark, words.WORD_SUMMARY).read(), [("word", 6, 6)]
    )
    assert run.read_side(spark, REDELIVERED, topic_schema()).count() == 2 + 3 + 5 + 6


def test_bounded_batches_require_unordered_source_and_lose_no_interleaved_records(
    spark, feed
):
    with pytest.raises(ValueError, match="unordered"):
        feed.declare(files_per_batch=1)
    feed.declare(ordered=False, files_per_batch=1)
    for start_offset in (2, 1, 0):
        feed.deliver(
            to_arrow(
                [
                    (offset, START_TIME, "k", "v")
                    for offset in range(start_offset, 12, 3)
                ]
            )
        )
    counts_df = feed.run(lists.count_keys).read_topic(spark, lists.KEY_COUNTS, "bigint")
    assert collect_in_log_order(counts_df) == [("k", count) for count in range(1, 13)]


def test_updates_for_unordered_input_compact_to_stored_values(spark, feed, tmp_path):
    feed.declare(ordered=False, files_per_batch=1)
    for offset, person in ((9, "ana"), (1, "bo")):
        feed.deliver(to_arrow([(offset, START_TIME, person, sale("peru", 2.0))]))
    count_run = feed.run(words.count_words)
    compacted_topic = topics.compact_topic(
        count_run.read_topic(spark, words.WORD_COUNTS, "bigint"), str(tmp_path / "last")
    )
    assert collect_in_log_order(
        compacted_topic.read(spark), "log_offset", "record_value"
    ) == [(1, 2)]
    totals_run = run_to_end(
        spark, persons.total_by_country, feed.config.stage("totals", feed.config.source)
    )
    totals_df = tables.get_current_rows(
        totals_run.read_topic(spark, persons.COUNTRY_TOTALS, "double")
    )
    stored_df = (
        totals_run.table(spark, persons.RUNNING_TOTALS)
        .read()
        .select("record_key", finalize_amount())
    )
    assert collect_in_log_order(totals_df) == collect_rows(stored_df) == [("peru", 4.0)]

    downstream_config = count_run.stage(
        "next", count_run.output_topic(words.WORD_COUNTS, "bigint")
    )
    key_counts_df = run_to_end(spark, lists.count_keys, downstream_config).read_topic(
        spark, lists.KEY_COUNTS, "bigint"
    )
    assert collect_in_log_order(key_counts_df, "log_offset", "record_value") == [
        (9, 1),
        (1, 2),
    ]


def test_country_total_resets_to_zero_when_all_amounts_are_retracted(spark, feed):
    feed.send(
        ("ana", sale("peru", 1e40)),
        ("bo", sale("peru", 2e18)),
        ("ana", None),
        ("bo", None),
    )
    feed.send(("cy", sale("peru", 0.1)))
    totals_df = feed.run(persons.total_by_country).read_topic(
        spark, persons.COUNTRY_TOTALS, "double"
    )
    assert collect_in_log_order(totals_df)[-2:] == [("peru", 0.0), ("peru", 0.1)]


def test_retracted_maximum_falls_back_to_amount_from_earlier_run(spark, feed):
    initial_records = [
        ("ana", sale("peru", 1.0)),
        ("bo", sale("peru", 9.0)),
        ("cy", sale("peru", 9.0)),
    ]
    for records in (
        initial_records,
        [("cy", None)],
        [("bo", sale("chile", 3.0)), ("ana", None)],
    ):
        feed.send(*records)
        run = feed.run(persons.track_country_maxima)
    maxima_df = run.read_topic(spark, persons.COUNTRY_MAXIMA, "double").filter(
        "record_key = 'peru'"
    )
    assert [value for _, value in collect_in_log_order(maxima_df)] == [
        1.0,
        9.0,
        9.0,
        9.0,
        1.0,
        None,
    ]


def test_idle_merchant_state_expires_and_late_clicks_go_to_side_output(spark, feed):
    feed.deliver(
        to_arrow(
            [
                (0, START_TIME, "idle", ORDER),
                (1, START_TIME, "idle", ORDER),
                (2, START_TIME, "idle", f" {ORDER}"),
            ]
        )
    )
    assert (
        retention.read_state_entries(
            spark, feed.run(retention.track_recent_activity)
        ).count()
        == 3
    )
    feed.deliver(
        to_arrow(
            [
                (3, START_TIME + timedelta(days=2), "busy", MENU),
                (4, START_TIME, "idle", MENU),
            ]
        )
    )
    run = feed.run(retention.track_recent_activity)
    expired_df = run.read_side(spark, retention.EXPIRED, retention.ENTRY_SCHEMA).drop(
        "start_ts", "end_ts"
    )
    assert_rows_equal(expired_df, [("window", "idle", 2), ("session", "idle", 2)])
    active_state_df = retention.read_state_entries(spark, run)
    assert_rows_equal(active_state_df.select("merchant_id"), [("busy",)] * 3)
    assert len(active_state_df.inputFiles()) == 3
    assert collect_in_log_order(
        run.read_side(spark, retention.TOO_LATE, topic_schema())
    ) == [("idle", MENU)]


def test_each_row_is_traced_exactly_once(spark, feed):
    feed.deliver(
        to_arrow(
            [
                (1, START_TIME, "k", "v"),
                (1, START_TIME, "k", "v"),
                (2, START_TIME, None, None),
            ]
        )
    )
    run = feed.run(topics.peek_records)
    assert read_trace_lines(spark, run, topics.TRACE) == ["key=k, value=v"] * 2 + [
        "key=null, value=null"
    ]


def test_window_stats_quarantine_or_fail_on_bad_record(spark, feed):
    feed.send(("k", "{"))
    with pytest.raises(StreamingQueryException, match="bad record at offset 0"):
        feed.run(stations.keep_window_stats, stop_on_bad_record=True)
    run = feed.run(stations.keep_window_stats)
    assert collect_in_log_order(
        run.read_side(spark, QUARANTINE, QUARANTINE_SCHEMA)
    ) == [("k", "{")]


def test_session_partitions_outside_batch_range_are_pruned(spark, feed):
    feed.deliver(
        to_arrow(
            [(day, START_TIME + timedelta(days=day), "m", ORDER) for day in (0, 5)]
        )
    )
    table = feed.run(merchants.keep_sessions).table(spark, merchants.SESSIONS)
    # Corrupt the first day's partition so that any attempt to read it fails.
    min(Path(table.path).glob("*/part=*/*.parquet")).write_bytes(b"unreadable")
    feed.deliver(to_arrow([(6, START_TIME + timedelta(days=5, minutes=1), "m", MENU)]))
    feed.run(merchants.keep_sessions)
    assert_rows_equal(
        table.read(partitions=[int(START_TIME.timestamp()) // 86_400 + 5]).select(
            "click_count"
        ),
        [(2,)],
    )


def test_rejects_mismatched_output_and_checkpoint(feed, tmp_path):
    feed.send(("k", "v"))
    feed.run(topics.copy_topic)
    feed.send(("k", "w"))
    for path_option in ("checkpoint", "output"):
        with pytest.raises(
            StreamingQueryException, match="does not belong to the checkpoint"
        ):
            feed.run(
                topics.copy_topic,
                **{path_option: str(tmp_path / f"other-{path_option}")},
            )


def test_sales_after_grace_period_go_to_side_output(spark, feed):
    grace_period_end = START_TIME + timedelta(minutes=70)
    event_times = [
        grace_period_end - timedelta(microseconds=1),
        START_TIME,
        grace_period_end,
        START_TIME,
    ]
    feed.deliver(
        to_arrow(
            [
                (offset, ts, "k", sale("peru", 1.0))
                for offset, ts in enumerate(event_times)
            ]
        )
    )
    late_df = feed.run(sales.total_hourly_sales).read_side(
        spark, sales.TOO_LATE, topic_schema()
    )
    assert collect_in_log_order(late_df, "log_offset", "record_value") == [
        (3, sale("peru", 1.0))
    ]


def test_late_click_merges_two_stored_sessions(spark, feed):
    feed.deliver(
        to_arrow(
            [
                (0, START_TIME, "m", ORDER),
                (1, START_TIME + timedelta(hours=1), "m", MENU),
            ]
        )
    )
    assert (
        feed.run(merchants.keep_sessions)
        .table(spark, merchants.SESSIONS)
        .read()
        .count()
        == 2
    )
    feed.deliver(to_arrow([(2, START_TIME + timedelta(minutes=30), "m", ORDER)]))
    sessions_df = (
        feed.run(merchants.keep_sessions).table(spark, merchants.SESSIONS).read()
    )
    start = START_TIME.replace(tzinfo=None)
    sessions_df = sessions_df.select(
        "merchant_id", "session_start", "session_end", "click_count", "order_count"
    )
    assert_rows_equal(sessions_df, [("m", start, start + timedelta(hours=1), 3, 2)])


def test_snapshot_is_not_reloaded_on_restart(spark, feed):
    snapshot_df = spark.createDataFrame(
        [("ana", "peru", 5.0)], "person_key string, country string, amount double"
    )
    feed.run(persons.keep_country_table, snapshot_df)
    feed.send(("ana", sale("chile", 2.0)))
    run = feed.run(
        persons.keep_country_table,
        snapshot_df.withColumn("amount", raise_error("read again")),
    )
    countries_df = (
        run.table(spark, persons.COUNTRY_TABLE)
        .read()
        .select("country", "person_count", finalize_amount())
    )
    assert_rows_equal(countries_df, [("peru", 0, 0.0), ("chile", 1, 2.0)])


def test_for_each_record_accepts_any_callable(feed, tmp_path):
    output_dir = tmp_path / "seen"
    output_dir.mkdir()
    feed.send(("a", "1"), ("b", "2"))
    feed.run(
        topics.for_each_record,
        lambda record: (output_dir / record.record_key).write_text(record.record_value),
    )
    assert {path.name: path.read_text() for path in output_dir.iterdir()} == {
        "a": "1",
        "b": "2",
    }


def test_progress_metrics_report_decreasing_backlog(spark, feed):
    feed.declare(ordered=False, files_per_batch=1)
    feed.send(("m", ORDER), ("m", "{"), ("m", MENU))
    feed.send(("m", ORDER), ("m", ORDER))
    progress_df = feed.run(merchants.route_clicks, record_progress=True).read_side(
        spark, PROGRESS, PROGRESS_SCHEMA
    )
    orders_written = col("written")[merchants.ORDER_EVENTS]
    counts_df = progress_df.select(
        "batch_id",
        "records_read",
        orders_written,
        "records_quarantined",
        "backlog_records",
    )
    assert_rows_equal(counts_df, [(0, 3, 1, 1, 2), (1, 2, 2, 0, 0)])


def test_chained_queries_process_new_input_and_resume_after_stop(spark, feed):
    queries = merchants.run_chain(
        spark, replace(feed.config, interval="100 milliseconds")
    )
    _, orders_config, _ = merchants.build_chain_configs(feed.config)
    try:
        feed.send(("m", ORDER), ("m", MENU))
        for query in queries:
            query.processAllAvailable()
        assert collect_in_log_order(
            orders_config.read_topic(spark, merchants.ORDER_COUNTS, "bigint")
        ) == [("m", 1)]
        feed.send(("m", ORDER))
        time.sleep(0.5)
    finally:
        for query in queries:
            query.stop()
    feed.run(merchants.run_chain)
    assert collect_in_log_order(
        orders_config.read_topic(spark, merchants.ORDER_COUNTS, "bigint")
    ) == [("m", 1), ("m", 2)]


def test_map_job_quarantines_bad_records_unmodified(spark, feed):
    feed.send(("a", "+7"), ("b", " 8"), ("c", None))
    run = feed.run(numbers.map_numbers, lambda key, number: (upper(key), number + 1))
    assert collect_in_log_order(run.read_topic(spark, numbers.NUMBERS)) == [("A", "8")]
    quarantined_df = run.read_side(spark, QUARANTINE, QUARANTINE_SCHEMA)
    assert collect_in_log_order(
        quarantined_df, "record_key", "record_value", "problem"
    ) == [
        ("b", " 8", "not a 32-bit integer"),
        ("c", None, "value is missing"),
    ]


def test_redelivered_bad_record_is_quarantined_once(spark, feed):
    for offset in (6, 7):
        feed.deliver(
            to_arrow(
                [
                    (5, START_TIME, "k", "x"),
                    (5, START_TIME, "k", "x"),
                    (offset, START_TIME, "k", "y"),
                ]
            )
        )
        run = feed.run(numbers.sum_numbers)
    assert collect_in_log_order(
        run.read_side(spark, QUARANTINE, QUARANTINE_SCHEMA), "log_offset"
    ) == [(5,), (6,), (7,)]


def test_heavily_duplicated_record_is_counted_once(spark, feed):
    feed.declare(ordered=False)
    feed.deliver(to_arrow([(0, START_TIME, "k", "v")] * 30_000))
    assert collect_in_log_order(
        feed.run(lists.count_keys).read_topic(spark, lists.KEY_COUNTS, "bigint")
    ) == [("k", 1)]


def test_write_error_fails_batch_and_is_retried_on_restart(spark, feed):
    def start_job(spark, config, side_value):
        def process_batch(records_df, batch):
            batch.set_aside("side", records_df.withColumn("record_value", side_value))
            batch.publish("counts", update_counts(batch, records_df))

        return start_per_record(spark, config, TEXT, process_batch)

    feed.send(("k", "v"))
    with pytest.raises(StreamingQueryException, match="disk full"):
        feed.run(start_job, raise_error("disk full").cast("string"))
    feed.send(("k", "v"))
    run = feed.run(start_job, lit("written"))
    assert (
        collect_in_log_order(run.read_side(spark, "side", topic_schema()))
        == [("k", "written")] * 2
    )
    assert collect_in_log_order(run.read_topic(spark, "counts", "bigint")) == [
        ("k", 1),
        ("k", 2),
    ]


@pytest.mark.parametrize("ordered", [True, False])
def test_clearing_cache_does_not_change_output(spark, feed, ordered):
    def process_batch(records_df, batch):
        batch.spark.catalog.clearCache()
        batch.publish("numbers", records_df)

    feed.declare(ordered=ordered)
    for offsets in ([1, 1, 2], [2, 3]):
        feed.deliver(
            to_arrow([(offset, START_TIME, "k", str(offset)) for offset in offsets])
        )
        run = feed.run(start_per_record, INTEGER, process_batch)
    assert collect_in_log_order(run.read_topic(spark, "numbers", "int")) == [
        ("k", 1),
        ("k", 2),
        ("k", 3),
    ]


def test_graceful_shutdown_completes_running_batch(spark, feed):
    batch_started = threading.Event()

    def process_batch_with_delay(records_df, batch):
        batch_started.set()
        time.sleep(1)
        batch.publish("copy", records_df)

    feed.send(("k", "v"))
    query = start_per_record(
        spark, replace(feed.config, interval="1 hour"), TEXT, process_batch_with_delay
    )
    assert batch_started.wait(60)
    stop_after_batch(query)
    assert not query.isActive and query.exception() is None
    assert collect_in_log_order(feed.config.read_topic(spark, "copy")) == [("k", "v")]


def test_aggregation_progress_metrics_report_records_written(spark, feed):
    feed.send(("k", "v"), ("k", "v"), ("k", "w"))
    progress_df = feed.run(topics.drop_resends, record_progress=True).read_side(
        spark, PROGRESS, PROGRESS_SCHEMA
    )
    assert_rows_equal(
        progress_df.select(
            col("written")[topics.OUTPUT], "records_read", "backlog_records"
        ),
        [(2, None, None)],
    )
