"""CLI subcommands for streaming jobs."""

import signal
import threading
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from keytide.cli.arguments import (
    add_command,
    add_value_type,
    assignment,
    duration,
    moment,
)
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
from keytide.records import topic_schema
from keytide.sources.broker import Broker, BrokerTopic
from keytide.sources.folder_topic import FolderTopic
from keytide.streaming.config import JobConfig
from keytide.streaming.runner import stop_after_batch

STREAMING_JOBS = {
    "copy-topic": topics.copy_topic,
    "peek-records": topics.peek_records,
    "print-records": topics.for_each_record,
    "drop-resends": topics.drop_resends,
    "join-tables": topics.join_tables,
    "count-words": words.count_words,
    "count-words-keeping-trailing": words.count_words_keeping_trailing,
    "keep-word-table": words.keep_word_table,
    "track-frequent-words": words.track_frequent_words,
    "filter-numbers": numbers.filter_numbers,
    "double-numbers": numbers.double_numbers,
    "triple-numbers": numbers.triple_numbers,
    "sum-numbers": numbers.sum_numbers,
    "split-lists": lists.split_lists,
    "count-keys": lists.count_keys,
    "route-sales": sales.route_sales,
    "total-sales": sales.total_sales,
    "count-sales": sales.count_sales,
    "republish-sales-table": sales.republish_sales_table,
    "total-hourly-sales": sales.total_hourly_sales,
    "total-by-country": persons.total_by_country,
    "count-heads-by-country": persons.count_heads_by_country,
    "track-country-maxima": persons.track_country_maxima,
    "keep-country-table": persons.keep_country_table,
    "keep-person-table": persons.keep_person_table,
    "route-clicks": merchants.route_clicks,
    "count-orders": merchants.count_orders,
    "count-menu-accesses": merchants.count_menu_accesses,
    "run-merchant-chain": merchants.run_chain,
    "keep-click-tables": merchants.keep_click_tables,
    "summarize-merchants": merchants.summarize_merchants,
    "count-clicks-per-window": merchants.count_clicks_per_window,
    "enrich-orders": merchants.enrich_orders,
    "keep-sessions": merchants.keep_sessions,
    "track-recent-activity": retention.track_recent_activity,
    "raise-alarms": stations.raise_alarms,
    "raise-learned-alarms": stations.raise_learned_alarms,
    "keep-window-stats": stations.keep_window_stats,
    "smooth-temperatures": stations.smooth_temperatures,
}


@dataclass(frozen=True)
class _JobParameter:
    """A keyword parameter of a job function, exposed as a CLI option of the same name."""

    name: str
    parse: Callable[[str], object]
    help: str
    required: bool = False


# Untyped jobs don't decode values, so they accept any value type. Rewindable jobs are stateless.
_UNTYPED_JOBS = {
    "copy-topic",
    "peek-records",
    "print-records",
    "drop-resends",
    "join-tables",
    "count-keys",
}
_REWINDABLE_JOBS = {
    "copy-topic",
    "route-sales",
    "route-clicks",
    "filter-numbers",
    "raise-alarms",
}

_JOB_PARAMETERS = {
    "join-tables": [
        _JobParameter(
            "right", str, "the second topic, found as --input is", required=True
        )
    ],
    "track-frequent-words": [_JobParameter("capacity", int, "the most words to keep")],
    "filter-numbers": [_JobParameter("unwanted", int, "the number to drop")],
    "total-hourly-sales": [
        _JobParameter(
            "grace", duration, "how long after its end an hour still takes sales"
        )
    ],
    "keep-country-table": [
        _JobParameter("snapshot", str, "the Parquet table of persons to start from")
    ],
    "count-clicks-per-window": [
        _JobParameter("size", duration, "the length of a window")
    ],
    "keep-sessions": [
        _JobParameter("gap", duration, "the longest pause within a session")
    ],
    "track-recent-activity": [
        _JobParameter(
            "retention", duration, "how far behind the latest click another may be"
        ),
        _JobParameter("gap", duration, "the longest pause within a session"),
    ],
    "raise-alarms": [
        _JobParameter("threshold", float, "the highest temperature that is no alarm")
    ],
    "raise-learned-alarms": [
        _JobParameter(
            "model_path", str, "the output of train-station-models", required=True
        ),
        _JobParameter(
            "deviation",
            float,
            "the largest distance from the expectation that is no alarm",
        ),
    ],
    "keep-window-stats": [
        _JobParameter("size", duration, "the length of a window"),
        _JobParameter("hop", duration, "the time from one window's start to the next"),
    ],
    "smooth-temperatures": [
        _JobParameter("weight", float, "the share of a new reading in the level")
    ],
}


def register(subparsers) -> None:
    """Register one subcommand per streaming job."""
    for name, job in STREAMING_JOBS.items():
        parser = add_command(subparsers, name, _run_job, described_by=job)
        _add_common_options(parser, name)
        for param in _JOB_PARAMETERS.get(name, ()):
            flag = "--" + param.name.replace("_", "-")
            parser.add_argument(
                flag, type=param.parse, help=param.help, required=param.required
            )


def _add_common_options(parser: ArgumentParser, job_name: str) -> None:
    add = parser.add_argument
    key_value_kwargs = {"type": assignment, "action": "append", "default": []}
    add(
        "--output",
        required=True,
        help="the job's own folder for topics, tables and side outputs",
    )
    add(
        "--checkpoint",
        required=True,
        help="the folder from which a later start resumes",
    )
    add(
        "--interval", help='keep running, with a batch this often, such as "10 seconds"'
    )
    add(
        "--rename-topic",
        **key_value_kwargs,
        metavar="OLD=NEW",
        help="publish an output topic under another name",
    )
    add(
        "--stop-on-bad-record", action="store_true", help="fail instead of quarantining"
    )
    add(
        "--record-progress",
        action="store_true",
        help="write each batch's counts to side/progress",
    )
    add(
        "--exactly-once-input",
        action="store_true",
        help="the input folder never repeats a row",
    )
    add(
        "--unordered-input",
        action="store_true",
        help="input files come in any order of offsets",
    )
    add(
        "--files-per-batch",
        type=int,
        help="take at most this many files at a time; needs --unordered-input",
    )
    add(
        "--records-per-batch",
        type=int,
        help="work off an ordered input folder about this many records at a time",
    )
    add(
        "--linked-input",
        action="store_true",
        help="one of these jobs writes the broker topic; drop its repeats",
    )
    add(
        "--output-broker",
        metavar="SERVERS",
        help="publish topics to this broker instead of to folders",
    )
    add(
        "--broker-option",
        **key_value_kwargs,
        metavar="NAME=VALUE",
        help="an option for Spark's broker connector",
    )
    add_start = parser.add_mutually_exclusive_group().add_argument
    add_start(
        "--input-broker", metavar="SERVERS", help="--input names a topic on this broker"
    )
    add_start(
        "--since",
        type=moment,
        help="start at the first record stamped at or after this moment",
    )
    parser.set_defaults(backfill_until=None, rewind_to=None, value_type="string")
    if job_name in _UNTYPED_JOBS:
        add_value_type(parser)
    if job_name == "join-tables":
        add_value_type(parser, "--right-value-type")
    if job_name in _REWINDABLE_JOBS:
        add_start(
            "--rewind-to",
            type=moment,
            help="publish again from the first record stamped at or after this",
        )
    if job_name == "count-orders":
        add_start(
            "--backfill-until",
            type=moment,
            help="count the history before this moment in one batch run",
        )


def _run_job(spark: SparkSession, options: Namespace) -> None:
    job_options = {
        param.name: getattr(options, param.name)
        for param in _JOB_PARAMETERS.get(options.command, ())
    }
    job_kwargs = {
        name: value for name, value in job_options.items() if value is not None
    }
    if "snapshot" in job_kwargs:
        job_kwargs["snapshot"] = spark.read.parquet(job_kwargs["snapshot"])
    if "right" in job_kwargs:
        job_kwargs["right"] = _build_source(
            options, options.right, options.right_value_type
        )
    queries = STREAMING_JOBS[options.command](
        spark, _build_job_config(spark, options), **job_kwargs
    )
    _await_queries(queries if isinstance(queries, list) else [queries])


def _build_source(
    options: Namespace, topic: str, value_type: str
) -> FolderTopic | BrokerTopic:
    if options.records_per_batch and (options.input_broker or options.unordered_input):
        raise SystemExit("--records-per-batch bounds only an ordered input folder")
    if options.input_broker:
        broker = Broker(options.input_broker, dict(options.broker_option))
        return BrokerTopic(broker, topic, value_type, redelivers=options.linked_input)
    if options.files_per_batch and not options.unordered_input:
        raise SystemExit(
            "--files-per-batch takes files in any order of offsets, so it needs --unordered-input"
        )
    return FolderTopic(
        topic,
        topic_schema(value_type),
        ordered=not options.unordered_input,
        redelivers=not options.exactly_once_input,
        files_per_batch=options.files_per_batch,
        records_per_batch=options.records_per_batch,
    )


def _build_job_config(spark: SparkSession, options: Namespace) -> JobConfig:
    config = JobConfig(
        _build_source(options, options.input, options.value_type),
        options.output,
        options.checkpoint,
        interval=options.interval,
        stop_on_bad_record=options.stop_on_bad_record,
        broker=(
            Broker(options.output_broker, dict(options.broker_option))
            if options.output_broker
            else None
        ),
        record_progress=options.record_progress,
        topic_names=dict(options.rename_topic),
    )
    if options.since:
        config = config.starting_at(spark, options.since)
    elif options.backfill_until:
        config = merchants.backfill_order_counts(spark, config, options.backfill_until)
    elif options.rewind_to:
        config = config.rewound_to(spark, options.rewind_to)
    if config is None:
        start = options.since or options.backfill_until or options.rewind_to
        raise SystemExit(f"no record is stamped at or after {start}")
    return config


def _await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate, one fails, or SIGINT or SIGTERM is received.

    In-flight batches are then allowed to finish. A second signal exits immediately, also without data loss.
    """
    stop_requested = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_requested.set())
        for signum in signals
    }
    try:
        while any(query.isActive for query in queries) and not any(
            query.exception() for query in queries
        ):
            if stop_requested.wait(0.2):
                break
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
    failures = [failure for query in queries if (failure := query.exception())]
    for query in queries:
        stop_after_batch(query)
    if failures:
        raise failures[0]
