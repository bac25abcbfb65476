"""Word count reports for stored text."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, count, desc, explode

from keytide.functions.clock import utc_date
from keytide.functions.text import nonempty_words
from keytide.operators.aggregates import count_by, top_n_per_group
from keytide.operators.stateless import ValueFunction


def compute_word_histogram(
    lines: DataFrame, text_column: str, tokenize: ValueFunction
) -> DataFrame:
    """Return each ``word`` in ``text_column`` with its ``word_count``. Supports batch and streaming input."""
    return count_by(
        lines.select(explode(tokenize(col(text_column))).alias("word")),
        "word",
        "word_count",
    )


def find_daily_top_words(records: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` most frequent non-empty words per UTC day, breaking ties by word in ascending order."""
    occurrences = records.select(
        utc_date(col("record_ts")).alias("event_date"),
        explode(nonempty_words(col("record_value"))).alias("word"),
    )
    counts = occurrences.groupBy("event_date", "word").agg(
        count("*").alias("word_count")
    )
    top_words = top_n_per_group(
        counts, "event_date", [desc("word_count"), asc("word")], top_n, "word_rank"
    )
    return top_words.select("event_date", "word_rank", "word", "word_count")
