"""Deduplication and quarantining of input records before they reach a job's step."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, lit, when

from keytide.formats.base import ValueFormat, get_rejected_records, get_valid_records
from keytide.functions.clock import DAY
from keytide.records import epoch_column, to_records
from keytide.sources.stored_table import TableSpec, period_index_sql
from keytide.streaming.batch import Batch

REDELIVERED = "redelivered"

# A duplicate has the same timestamp as its original, so lookups read only the day partitions present in the batch.
_DELIVERED_TABLE = TableSpec(
    "delivered",
    keys="record_ts timestamp, log_offset bigint, pieces array<int>",
    values="first_batch bigint",
    period=period_index_sql("record_ts", DAY),
)


class OutOfOrderError(ValueError):
    """Raised when a topic declared as ordered and exactly-once delivers an out-of-order offset."""


def parse_for_intake(stream_df: DataFrame, value_format: ValueFormat) -> DataFrame:
    """Parse the stream, retaining raw text only for records to quarantine, to keep caches and shuffles small."""
    raw_text = when(col("problem").isNotNull(), col("record_value").cast("string"))
    return value_format.parse(stream_df).withColumn("record_value", raw_text)


def ingest_batch(parsed_df: DataFrame, batch: Batch) -> DataFrame:
    """Quarantine invalid records and return the valid, typed ones. The source is read only once."""
    parsed_df = batch.keep(parsed_df, now=False)
    if parsed_df.agg(count("problem")).first()[0]:
        batch.quarantine(get_rejected_records(parsed_df))
    return get_valid_records(parsed_df)


def ingest_deduplicated(
    parsed_df: DataFrame, batch: Batch, value_format: ValueFormat
) -> DataFrame:
    """Like ``ingest_batch``, but also deduplicate redelivered records.

    Rows already seen in an earlier batch go to the ``redelivered`` side output. Records from an unordered
    topic get an ``epoch`` greater than all previous ones, so that they and the updates they produce sort
    in the order in which they are applied.
    """
    source = batch.config.source
    high_water_mark = batch.notes.get("highest_offset")
    epoch = epoch_column(parsed_df)
    parsed_df = batch.keep(
        parsed_df.distinct() if source.redelivers else parsed_df, now=False
    )
    agg_exprs = (
        F.min("log_offset"),
        F.max("log_offset"),
        F.min(epoch),
        F.max(epoch),
        count("problem"),
    )
    min_offset, max_offset, min_epoch, max_epoch, invalid_count = parsed_df.agg(
        *agg_exprs
    ).first()
    if min_offset is None:
        return get_valid_records(parsed_df)
    batch.notes["highest_offset"] = (
        max_offset if high_water_mark is None else max(max_offset, high_water_mark)
    )
    if high_water_mark is not None and min_offset <= high_water_mark:
        if source.redelivers:
            flagged_df = _flag_duplicates(parsed_df, batch, high_water_mark)
            encoded_value = coalesce("record_value", value_format.encode(col("value")))
            batch.set_aside(
                REDELIVERED,
                to_records(flagged_df.filter("is_repeat"), value=encoded_value),
            )
            parsed_df = flagged_df.filter("NOT is_repeat")
        elif source.ordered:
            raise OutOfOrderError(
                f"offset {min_offset} arrived after offset {high_water_mark}"
            )
    if invalid_count:
        batch.quarantine(get_rejected_records(parsed_df))
    if not source.ordered:
        if source.redelivers:
            batch.upsert(
                _DELIVERED_TABLE,
                _with_sub_offset_key(parsed_df).withColumn(
                    "first_batch", lit(batch.number)
                ),
            )
        epoch_shift = batch.notes.get("next_epoch", 0) - min_epoch
        batch.notes["next_epoch"] = max_epoch + epoch_shift + 1
        parsed_df = parsed_df.withColumn("epoch", epoch + epoch_shift)
    return get_valid_records(parsed_df)


def _flag_duplicates(
    parsed_df: DataFrame, batch: Batch, high_water_mark: int
) -> DataFrame:
    """Add ``is_repeat``, using the offset high-water mark for ordered topics and a state table lookup otherwise."""
    is_old_offset = col("log_offset") <= high_water_mark
    if batch.config.source.ordered:
        return parsed_df.withColumn("is_repeat", is_old_offset)
    keyed_df = _with_sub_offset_key(parsed_df)
    joined_df = keyed_df.join(
        batch.stored(_DELIVERED_TABLE, touched_by=keyed_df.filter(is_old_offset)),
        _DELIVERED_TABLE.key_names(),
        "left",
    )
    return batch.keep(joined_df.withColumn("is_repeat", col("first_batch").isNotNull()))


def _with_sub_offset_key(df: DataFrame) -> DataFrame:
    """Add ``pieces``, a non-null version of ``sub_offset`` that can be used as a join key."""
    empty_array = array().cast("array<int>")
    return df.withColumn(
        "pieces",
        (
            coalesce("sub_offset", empty_array)
            if "sub_offset" in df.columns
            else empty_array
        ),
    )
