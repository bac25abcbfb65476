"""Tests for the CLI. All records, including malformed ones, are synthetic."""

import inspect
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from keytide.cli import main
from keytide.cli.streaming_commands import _JOB_PARAMETERS, STREAMING_JOBS
from keytide.jobs import loading, merchants, persons, stations, topics
from keytide.jobs.repair import RepairableSums
from keytide.plans.persons_sql import PERSON_TABLE_LATEST
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.feeding import ORDER, collect_in_log_order, sale
from tests.made_up_data import START_TIME, to_arrow

HOURLY_ORDERS = to_arrow(
    [(hour, START_TIME + timedelta(hours=hour), "m", ORDER) for hour in range(3)]
)


@pytest.fixture
def run_batch(feed):
    """Run a batch command on an input (the feed's topic by default) and return its output directory."""

    def run(command: str, *args: str, source=feed.input) -> str:
        output_dir = f"{feed.config.output}/{command}"
        main([command, *args, "--input", str(source), "--output", output_dir])
        return output_dir

    return run


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in STREAMING_JOBS)


def test_job_options_exist_in_job_signatures():
    for name, parameters in _JOB_PARAMETERS.items():
        assert {param.name for param in parameters} <= set(
            inspect.signature(STREAMING_JOBS[name]).parameters
        )


def test_text_lines_are_loaded_and_summed(spark, tmp_path, capsys):
    input_file = tmp_path / "numbers.txt"
    topics_path = str(tmp_path / "topics")
    output_dir = tmp_path / "sums"
    path_args = [
        "--input",
        loading.get_loaded_topic(topics_path, "numbers").path,
        "--output",
        str(output_dir),
    ]
    for content in ("a:1\nb:5\n", "a:1\nb:5\na:2\n"):
        input_file.write_text(content)
        main(
            [
                "load-lines",
                "--input",
                str(input_file),
                "--output",
                topics_path,
                "--topic",
                "numbers",
            ]
        )
        main(["sum-numbers", *path_args, "--checkpoint", str(tmp_path / "checkpoint")])
    sums_df = spark.read.parquet(str(output_dir / "topics/sums/batch-*"))
    assert collect_in_log_order(sums_df) == [("a", 1), ("b", 5), ("a", 3)]
    main(["tail-topic", "--input", str(output_dir / "topics/sums"), "--records", "2"])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|a|1|" not in stdout and stdout.index("|b|5|") < stdout.index("|a|3|")


def test_job_failure_propagates_to_cli(feed):
    feed.send(("k", "not a number"))
    with pytest.raises(StreamingQueryException, match="bad record"):
        main(["filter-numbers", *feed.locations(), "--stop-on-bad-record"])


def test_options_are_passed_to_job(spark, feed):
    feed.deliver(HOURLY_ORDERS)
    main(["keep-sessions", *feed.locations(), "--gap", "1h"])
    assert_rows_equal(
        feed.config.table(spark, merchants.SESSIONS).read().select("click_count"),
        [(3,)],
    )


@pytest.mark.parametrize(
    ("option", "counts"), [("--since", [1, 2]), ("--backfill-until", [2, 3])]
)
def test_job_starts_from_timestamp_with_or_without_backfill(
    spark, feed, option, counts
):
    feed.deliver(HOURLY_ORDERS)
    rename_args = ["--rename-topic", f"{merchants.ORDER_COUNTS}=orders"]
    main(["count-orders", *feed.locations(), *rename_args, option, "2025-03-03T01:00"])
    assert collect_in_log_order(feed.config.read_topic(spark, "orders", "bigint")) == [
        ("m", count) for count in counts
    ]


def test_count_topics_are_compacted_and_joined_using_value_type(spark, feed, run_batch):
    feed.deliver(HOURLY_ORDERS)
    counts_topic = feed.run(merchants.count_orders).output_topic(
        merchants.ORDER_COUNTS, "bigint"
    )
    path = run_batch(
        "compact-topic", "--value-type", "bigint", source=counts_topic.path
    )
    compacted_topic = topics.get_compacted_topic(spark, path, "bigint")
    assert collect_in_log_order(compacted_topic.read(spark)) == [("m", 3)]
    join_config = feed.config.stage("joiner", compacted_topic)
    path_args = [
        "--input",
        compacted_topic.path,
        "--output",
        join_config.output,
        "--checkpoint",
        join_config.checkpoint,
    ]
    main(
        [
            "join-tables",
            *path_args,
            "--value-type",
            "bigint",
            "--right",
            str(feed.input),
        ]
    )
    assert_rows_equal(
        topics.read_joined_rows(spark, join_config, feed.config.source),
        [("m", 3, ORDER)],
    )


def test_router_rewind_replays_records_only_once(spark, feed):
    feed.deliver(HOURLY_ORDERS)
    for rewind_args in (
        [],
        ["--rewind-to", "2025-03-03T02:00"],
        ["--rewind-to", "2025-03-03T02:00"],
    ):
        main(["route-clicks", *feed.locations(), *rewind_args])
    assert collect_in_log_order(
        feed.config.read_topic(spark, merchants.ORDER_EVENTS), "log_offset"
    ) == [(0,), (1,), (2,), (2,)]


@pytest.mark.parametrize(
    "wrong",
    [
        "--gap soon",
        "--rename-topic x",
        "--input-broker b --since 2025-03-03",
        "--files-per-batch 1",
        "--records-per-batch 1 --unordered-input",
        "--records-per-batch 1 --input-broker b",
    ],
)
def test_invalid_options_are_rejected_before_job_starts(feed, wrong):
    with pytest.raises(SystemExit):
        main(["keep-sessions", *feed.locations(), *wrong.split()])


def test_changelog_is_validated_compacted_replayed_and_merged(
    spark, feed, run_batch, capsys
):
    feed.send(
        ("a", sale("peru", 1.0)), ("b", "{"), ("a", sale("peru", 2.0)), ("b", None)
    )
    bad_records_df = spark.read.parquet(
        run_batch("check-topic", "--format", "sale"), recursiveFileLookup=True
    )
    assert collect_in_log_order(bad_records_df, "record_value", "problem") == [
        ("{", "not a JSON object")
    ]
    assert "valid_values|2" in capsys.readouterr().out.replace(" ", "")
    compacted_df = topics.get_compacted_topic(spark, run_batch("compact-topic")).read(
        spark
    )
    assert collect_in_log_order(compacted_df) == [("a", sale("peru", 2.0))]
    totals_df = spark.read.parquet(
        run_batch("replay-sales", "--since", "2025-03-03"), recursiveFileLookup=True
    )
    assert_rows_equal(totals_df, [("a", 0, 2, 3.0)])
    assert_rows_equal(
        persons.read_persons(spark, run_batch("merge-persons")), [("a", "peru", 2.0, 2)]
    )


def test_published_table_can_be_sharded(spark, small_dir, run_batch):
    snapshot_path = f"{small_dir}/person_snapshot.parquet"
    published_path = run_batch(
        "publish-sales", "--key", "person_key", source=snapshot_path
    )
    shards_path = run_batch(
        "shard-topic", "--shards", "2", source=f"{published_path}/topic"
    )
    row_counts = [
        topics.shard_topic(shards_path, shard).read(spark).count() for shard in range(2)
    ]
    assert (
        min(row_counts) > 0
        and sum(row_counts) == spark.read.parquet(snapshot_path).count()
    )


def test_padded_numbers_are_repaired(spark, feed, run_batch):
    feed.send(("k", "1"), ("k", " 2"), ("k", "x"))
    assert_rows_equal(
        RepairableSums(spark, run_batch("repair-sums")).report(), [("k", 1, 1, 1, 3)]
    )


def test_clicks_are_estimated_from_stored_sketch(feed, run_batch, capsys):
    feed.deliver(HOURLY_ORDERS)
    with pytest.raises(FileNotFoundError, match="no table"):
        main(["estimate-clicks", "--input", feed.config.output, "m"])
    main(["estimate-clicks", "--input", run_batch("sketch-clicks"), "m", "stranger"])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|m|3|3|" in stdout and "|stranger|0|3|" in stdout


def test_trained_model_scores_stream(spark, feed, small_dir, run_batch):
    readings_path = f"{small_dir}/temperature_readings.parquet"
    model_path = run_batch(
        "train-station-models", "--until", "2025-03-24", source=readings_path
    )
    main(
        [
            "raise-learned-alarms",
            *feed.locations(),
            "--input",
            readings_path,
            "--model-path",
            model_path,
            "--deviation",
            "1",
        ]
    )
    scores_df = feed.config.read_side(spark, stations.SCORES, stations.SCORE_SCHEMA)
    assert (
        0
        < feed.config.read_topic(spark, stations.ALARMS).count()
        == scores_df.filter("is_alarm").count()
    )


def test_named_query_is_written_as_parquet(spark, small_dir, run_batch):
    result_df = spark.read.parquet(
        run_batch("query", "person_table_latest", source=small_dir)
    )
    assert_matches_sql(result_df, small_dir, PERSON_TABLE_LATEST)
