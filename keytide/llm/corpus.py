"""DataFrame helpers shared by the corpus operators."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the row whose text sorts last.

    The ids are checked for duplicates first, which avoids shuffling the text when they are already unique.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if not docs_with_id.groupBy("doc_id").count().filter("count > 1").count():
        return docs_with_id
    max_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return (
        docs_with_id.groupBy("doc_id")
        .agg(max_row.alias("standing"))
        .select("standing.*")
    )


def bounded_sample(df: DataFrame, limit: int, *hash_columns: str) -> DataFrame:
    """Sample up to ``limit`` rows for model fitting: those with the lowest hash of ``hash_columns``, in hash order.

    A prefilter keeps about twice ``limit`` rows, so the cost of the sort does not grow with the input.
    """
    row_hash = shiftrightunsigned(xxhash64(*hash_columns), 1)
    fraction = (2 * limit + 100) / max(1, df.count())
    return (
        df.filter(row_hash <= fraction * 2.0**63)
        .orderBy(row_hash, *hash_columns)
        .limit(limit)
    )


def nested_literal(value: list, data_type: str) -> Column:
    """Build a literal column from nested lists and dicts, sending the value to the JVM in a single call."""
    return from_json(lit(json.dumps(value)), data_type)
