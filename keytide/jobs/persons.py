"""Jobs for the changelog of a table that holds one sale per person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from keytide.formats.json_object import JsonFormat
from keytide.formats.payloads import SALE
from keytide.jobs.sales import SALE_ROW_SCHEMA
from keytide.models.head_count import HEAD_COUNT, head_count_and_mean
from keytide.operators import tables
from keytide.operators.folds import Fold
from keytide.operators.live_maximum import compute_active_maximum
from keytide.operators.regroup import build_retraction_log, apply_step_sign
from keytide.operators.running import (
    BALANCE_COLUMNS,
    Measure,
    balance_measures,
    finalize_balance,
    aggregate_by_key,
)
from keytide.operators.skew import lookup_join, plan_hot_key_splits
from keytide.operators.stateless import ValueFunction, map_values, trace
from keytide.records import drop_null_keys, to_records
from keytide.reports.persons import (
    amount_of,
    build_country_intervals,
    country_of,
    build_country_retraction_log,
    snapshot_to_records,
)
from keytide.sources.stored_table import StoredTable, TableSpec
from keytide.streaming.batch import INITIAL_VERSION, KEY_ROWS, Batch
from keytide.streaming.config import JobConfig
from keytide.streaming.runner import start_per_record, start_per_row
from keytide.streaming.stateful import (
    accumulate,
    merge_into_table,
    update_fold_state,
    update_running_totals,
    merge_and_get_changes,
)

COUNTRY_TOTALS = "country-totals"
COUNTRY_MAXIMA = "country-maxima"
GROUP_STATES = "group-states"
CHANGE_TRACE = "change-trace"
TOTAL_TRACE = "total-trace"

PERSONS = TableSpec("persons", keys="record_key string", values=SALE_ROW_SCHEMA)
RUNNING_TOTALS = TableSpec("totals", keys="record_key string", values=BALANCE_COLUMNS)
COUNTRY_TABLE = TableSpec(
    "countries", keys="country string", values=f"person_count bigint, {BALANCE_COLUMNS}"
)
PERSONS_BY_COUNTRY = TableSpec(
    "residents",
    keys="country string, record_key string",
    values="amount double",
    bucket_by="country",
)
TOP_PERSON_BY_COUNTRY = TableSpec(
    "leaders", keys="country string", values="record_key string, amount double"
)
# Soft-deleted rows retain their offsets so that an older sale cannot restore a deleted person.
SOFT_DELETE_PERSONS = TableSpec(
    "marked-persons",
    keys="person_key string",
    values="log_offset bigint, is_deleted boolean, country string, amount double",
)
MERGE_QUARANTINE = TableSpec(
    "quarantine",
    keys="log_offset bigint",
    values="record_ts timestamp, record_key string, record_value string, problem string",
)


def total_by_country(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Publish a country's total to ``country-totals`` whenever a person's amount is added or retracted."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        updates = drop_null_keys(records)
        batch.set_aside(CHANGE_TRACE, trace(map_values(updates, SALE.encode)))
        retraction_log = batch.keep(
            build_country_retraction_log(
                merge_and_get_changes(batch, PERSONS, updates)
            ).drop("table_key")
        )
        measures = balance_measures(col("record_value"), apply_step_sign(lit(1)))
        totals = update_running_totals(batch, RUNNING_TOTALS, retraction_log, measures)
        output_records = batch.keep(
            to_records(totals, "step", value=finalize_balance())
        )
        batch.publish(COUNTRY_TOTALS, output_records)
        batch.set_aside(TOTAL_TRACE, trace(output_records))

    return start_per_record(spark, config, SALE, process_batch)


def aggregate_by_group(
    spark: SparkSession,
    config: JobConfig,
    group_fn: ValueFunction,
    value_fn: ValueFunction,
    fold: Fold,
    output_format: JsonFormat,
) -> StreamingQuery:
    """Publish a group's updated state to ``group-states`` whenever a person's value is added or retracted.

    ``group_fn`` returns a sale's grouping key as a string, and ``value_fn`` returns the value to aggregate.
    ``fold`` is built by ``build_retracting_fold`` from the caller's initial state, adder and subtractor.
    ``output_format`` specifies which state columns to publish.
    """
    state_table = TableSpec("states", keys="record_key string", values=fold.columns)

    def process_batch(records: DataFrame, batch: Batch) -> None:
        retraction_log = batch.keep(
            build_retraction_log(
                merge_and_get_changes(batch, PERSONS, records), group_fn, value_fn
            ).drop("table_key")
        )
        group_states = update_fold_state(
            batch, state_table, retraction_log, ["step", "record_value"], fold
        )
        payload = struct(*(field.name for field in output_format.fields))
        batch.publish(
            GROUP_STATES,
            to_records(group_states, "step", value=output_format.encode(payload)),
        )

    return start_per_record(spark, config, SALE, process_batch)


def count_heads_by_country(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Publish a country's person count, peak count and mean amount whenever a person is added or retracted."""
    return aggregate_by_group(
        spark, config, country_of, amount_of, head_count_and_mean(), HEAD_COUNT
    )


def track_country_maxima(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Publish the current maximum amount of each country affected by a record to ``country-maxima``.

    For persons not updated in a batch, only the maximum amount per country is needed. It comes from the
    country's stored top person; all persons in the country are read only if the batch updates that person.
    Within a batch, records are applied in offset order. Offsets must be unique.
    """

    def process_batch(records: DataFrame, batch: Batch) -> None:
        metadata = records.drop("record_key", "record_value")
        records = drop_null_keys(records).drop("epoch")
        key_stats = F.min("log_offset").alias("to_offset"), count("*").alias(KEY_ROWS)
        latest_records = tables.latest(records, "record_key", *key_stats)
        previous_rows, key_sizes = batch.open(PERSONS, latest_records)
        merge_into_table(batch, PERSONS, latest_records)
        batch.upsert(
            PERSONS_BY_COUNTRY,
            _extract_person_amounts(latest_records),
            deleted=_extract_person_amounts(previous_rows),
        )
        new_versions = tables.lifetimes(
            records,
            plan_hot_key_splits(records, ["record_key"], ["log_offset"], key_sizes),
        )
        closed_versions = previous_rows.join(
            latest_records.select("record_key", "to_offset"), "record_key"
        )
        intervals = batch.keep(
            build_country_intervals(
                new_versions.unionByName(closed_versions, allowMissingColumns=True)
            )
        )

        top_persons = batch.stored(
            TOP_PERSON_BY_COUNTRY,
            touched_by=intervals.selectExpr("record_key AS country"),
        )
        countries_to_rescan = top_persons.join(
            latest_records, "record_key", "left_semi"
        ).select("country")
        candidates = top_persons.unionByName(
            batch.stored(PERSONS_BY_COUNTRY, touched_by=countries_to_rescan)
        )
        top_unchanged = batch.keep(
            _get_top_person_per_country(
                candidates.join(latest_records, "record_key", "left_anti")
            )
        )
        batch.upsert(
            TOP_PERSON_BY_COUNTRY,
            _get_top_person_per_country(
                top_unchanged.unionByName(_extract_person_amounts(latest_records))
            ),
            deleted=top_persons,
        )

        maxima = compute_active_maximum(intervals).join(metadata, "log_offset")
        baseline_amounts = top_unchanged.selectExpr("country AS record_key", "amount")
        maxima_with_baseline = lookup_join(
            batch.keep(maxima, now=False), baseline_amounts, "record_key", "left"
        )
        batch.publish(
            COUNTRY_MAXIMA,
            to_records(maxima_with_baseline, value=greatest("max_value", "amount")),
        )

    return start_per_record(spark, config, SALE, process_batch)


def _extract_person_amounts(records: DataFrame) -> DataFrame:
    return records.select("record_key", "record_value.*").filter(
        "country IS NOT NULL AND amount IS NOT NULL"
    )


def _get_top_person_per_country(persons: DataFrame) -> DataFrame:
    top_person = F.max(struct("amount", "record_key")).alias("leader")
    return persons.groupBy("country").agg(top_person).select("country", "leader.*")


def keep_country_table(
    spark: SparkSession, config: JobConfig, snapshot: DataFrame | None = None
) -> StreamingQuery:
    """Maintain each country's person count and total in the ``countries`` table, starting from ``snapshot``.

    The snapshot is stored on the first run and not read again. Only each batch's net change is applied:
    every updated person's stored row is retracted and their latest row is added.
    """
    if snapshot is not None:
        persons = config.table(spark, PERSONS)
        persons.replace(INITIAL_VERSION, snapshot_to_records(snapshot))
        initial_totals = aggregate_by_key(
            _to_signed_amounts(persons.read(), +1), ["country"], _country_measures()
        )
        config.table(spark, COUNTRY_TABLE).replace(INITIAL_VERSION, initial_totals)

    def process_batch(records: DataFrame, batch: Batch) -> None:
        latest_records = batch.keep(tables.latest(records))
        # Sign 0 ensures a country gets a row even if it appears only in records superseded within the batch.
        deltas = _to_signed_amounts(latest_records, +1).unionByName(
            _to_signed_amounts(drop_null_keys(records), 0)
        )
        deltas = deltas.unionByName(
            _to_signed_amounts(batch.stored(PERSONS, touched_by=latest_records), -1)
        )
        merge_into_table(batch, PERSONS, latest_records)
        accumulate(batch, COUNTRY_TABLE, deltas, _country_measures())

    return start_per_record(spark, config, SALE, process_batch)


def _to_signed_amounts(records: DataFrame, sign: int) -> DataFrame:
    return _extract_person_amounts(records).withColumn("sign", lit(sign))


def _country_measures() -> dict[str, Measure]:
    return {
        "person_count": Measure(F.sum, col("sign")),
        **balance_measures(col("amount"), col("sign")),
    }


def keep_person_table(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Maintain the ``marked-persons`` table, tolerating out-of-order and duplicate batches."""

    def process_batch(records: DataFrame, batch: Batch) -> None:
        incoming = batch.keep(_to_soft_delete_rows(records.drop("epoch")))
        batch.upsert(
            SOFT_DELETE_PERSONS,
            _filter_newer_rows(
                incoming, batch.stored(SOFT_DELETE_PERSONS, touched_by=incoming)
            ),
        )

    return start_per_row(spark, config, SALE, process_batch)


def write_initial_snapshot(snapshot: DataFrame, path: str) -> None:
    """Write ``snapshot`` as the initial version of the person table under ``path``, unless one exists."""
    rows = snapshot.withColumns({"log_offset": lit(None), "is_deleted": lit(False)})
    StoredTable(snapshot.sparkSession, path, SOFT_DELETE_PERSONS).replace(
        INITIAL_VERSION, rows
    )


def merge_changelog(records: DataFrame, path: str) -> None:
    """Atomically merge raw sales and tombstones into the person table under ``path``.

    Only records newer than a person's stored row are applied, so a log can be replayed or merged incrementally.
    Malformed records are written to the ``quarantine`` table.
    """
    quarantine = StoredTable(records.sparkSession, path, MERGE_QUARANTINE)
    quarantine.upsert(quarantine.next_version(), SALE.malformed(records).distinct())
    persons = StoredTable(records.sparkSession, path, SOFT_DELETE_PERSONS)
    persons.upsert(
        persons.next_version(),
        _filter_newer_rows(_to_soft_delete_rows(SALE.decode(records)), persons.read()),
    )


def read_persons(spark: SparkSession, path: str) -> DataFrame:
    """Read the person table under ``path``, excluding soft-deleted rows."""
    active_persons = (
        StoredTable(spark, path, SOFT_DELETE_PERSONS).read().filter(~col("is_deleted"))
    )
    return active_persons.select("person_key", "country", "amount", "log_offset")


def _to_soft_delete_rows(updates: DataFrame) -> DataFrame:
    return tables.latest(updates).select(
        col("record_key").alias("person_key"),
        "log_offset",
        col("record_value").isNull().alias("is_deleted"),
        "record_value.*",
    )


def _filter_newer_rows(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    stored_offsets = stored.select(
        "person_key", col("log_offset").alias("stored_offset")
    )
    is_newer = col("stored_offset").isNull() | (
        col("log_offset") > col("stored_offset")
    )
    return incoming.join(stored_offsets, "person_key", "left").filter(is_newer)
