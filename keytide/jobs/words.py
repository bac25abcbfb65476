"""Word count jobs for topics of text lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, explode, lit
from pyspark.sql.streaming import StreamingQuery

from keytide.formats.payloads import TEXT
from keytide.functions.text import all_words, nonempty_words, trimmed_words
from keytide.operators.running import row_count
from keytide.operators.sketches import find_frequent_items
from keytide.operators.stateless import ValueFunction, flat_map_values, map_records
from keytide.sources.stored_table import TableSpec
from keytide.streaming.batch import Batch
from keytide.streaming.config import JobConfig
from keytide.streaming.runner import start_per_record
from keytide.streaming.stateful import accumulate, update_counts

WORD_COUNTS = "word-counts"
WORD_TABLE = TableSpec("word-counts", keys="word string", values="word_count bigint")
WORD_SUMMARY = TableSpec(
    "word-summary",
    keys="word string",
    values="count_estimate bigint, total_words bigint",
)


def count_words(
    spark: SparkSession, config: JobConfig, split: ValueFunction = trimmed_words
) -> StreamingQuery:
    """Publish a running count to ``word-counts`` for every word occurrence, keyed by word."""

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        keyed_by_word = map_records(
            flat_map_values(lines, split), lambda _, word: (word, word)
        )
        batch.publish(WORD_COUNTS, update_counts(batch, keyed_by_word))

    return start_per_record(spark, config, TEXT, process_batch)


def count_words_keeping_trailing(
    spark: SparkSession, config: JobConfig
) -> StreamingQuery:
    """Run ``count_words``, also counting each line's trailing empty tokens as words."""
    return count_words(spark, config, all_words)


def keep_word_table(spark: SparkSession, config: JobConfig) -> StreamingQuery:
    """Maintain current word counts in the ``word-counts`` table, for consumers that do not need every update."""

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        words = lines.select(explode(trimmed_words(col("record_value"))).alias("word"))
        accumulate(batch, WORD_TABLE, words, {"word_count": row_count()})

    return start_per_record(spark, config, TEXT, process_batch)


def track_frequent_words(
    spark: SparkSession, config: JobConfig, capacity: int = 4000
) -> StreamingQuery:
    """Maintain a frequent-items sketch of at most ``capacity`` words in the ``word-summary`` table.

    Estimates never overcount, and undercount by at most ``total_words / capacity``.
    """

    def process_batch(lines: DataFrame, batch: Batch) -> None:
        words = nonempty_words(col("record_value"))
        batch_word_count = lines.agg(F.sum(array_size(words))).first()[0] or 0
        batch.notes["total_words"] = (
            batch.notes.get("total_words", 0) + batch_word_count
        )
        weighted = lines.select(
            explode(words).alias("word"), lit(1).alias("count_estimate")
        )
        weighted = weighted.unionByName(batch.stored(WORD_SUMMARY).drop("total_words"))
        summary = find_frequent_items(weighted, "word", "count_estimate", capacity)
        batch.replace(
            WORD_SUMMARY,
            summary.withColumn("total_words", lit(batch.notes["total_words"])),
        )

    return start_per_record(spark, config, TEXT, process_batch)
