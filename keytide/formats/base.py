"""The value format base class, shared helpers and non-JSON formats."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, nvl2, struct, when

from keytide.functions.integers import parse_int32
from keytide.records import order_columns, to_records

MISSING_VALUE = "value is missing"


class ValueFormat(ABC):
    """Parses raw values and classifies each as valid, tombstone or malformed."""

    @abstractmethod
    def parse(self, records: DataFrame) -> DataFrame:
        """Return all ``records`` with a typed ``value`` column and any validation error in ``problem``.

        Both columns are null for tombstones. Supports batch and streaming DataFrames.
        """

    def encode(self, value: Column) -> Column:
        """Serialize a typed value to text. Nulls are preserved as tombstones."""
        return value.cast("string")

    def is_tombstone(self, text: Column) -> Column:
        """Return whether a raw value is a tombstone (delete marker)."""
        return text.isNull()

    def decode(self, records: DataFrame) -> DataFrame:
        """Deserialize record values, mapping tombstones to null and dropping malformed records."""
        return get_valid_records(self.parse(records))

    def malformed(self, records: DataFrame) -> DataFrame:
        """Return the raw records that ``decode`` drops, with the validation error in ``problem``."""
        return get_rejected_records(self.parse(records))


class TextFormat(ValueFormat):
    """Accepts any text unchanged, so no value is malformed."""

    def parse(self, records: DataFrame) -> DataFrame:
        return records.withColumns(
            {"value": col("record_value"), "problem": lit(None).cast("string")}
        )


@dataclass(frozen=True)
class IntegerFormat(ValueFormat):
    """A signed 32-bit integer as decimal text. Null values are malformed unless ``allow_tombstones`` is set."""

    allow_tombstones: bool = True

    def parse(self, records: DataFrame) -> DataFrame:
        text = col("record_value")
        error = when(text.isNull(), None if self.allow_tombstones else MISSING_VALUE)
        parsed_df = with_columns_evaluated_once(records, {"value": parse_int32(text)})
        return parsed_df.withColumn(
            "problem", error.when(col("value").isNull(), "not a 32-bit integer")
        )


@dataclass(frozen=True)
class PassthroughFormat(ValueFormat):
    """Validates values with ``inner`` but preserves the raw text of the valid ones."""

    inner: ValueFormat

    def parse(self, records: DataFrame) -> DataFrame:
        return self.inner.parse(records).withColumn(
            "value", nvl2("value", "record_value", lit(None))
        )

    def is_tombstone(self, text: Column) -> Column:
        return self.inner.is_tombstone(text)


def get_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the error-free rows of a ``ValueFormat.parse`` result as typed records."""
    return to_records(parsed_df.filter("problem IS NULL"), value=col("value"))


def get_rejected_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw records that ``get_valid_records`` drops, with the validation error in ``problem``."""
    return to_records(parsed_df.filter("problem IS NOT NULL"), "problem")


def flatten_values(records: DataFrame) -> DataFrame:
    """Flatten struct values into one column per field. Tombstones have no fields and are dropped."""
    non_null_df = records.filter("record_value IS NOT NULL")
    return non_null_df.select(
        *order_columns(records), "record_ts", "record_key", "record_value.*"
    )


def with_columns_evaluated_once(
    records: DataFrame, *steps: dict[str, Column]
) -> DataFrame:
    """Add the last step's columns to ``records``, evaluating them once per row. Steps can reference earlier steps.

    Catalyst inlines a column's expression into every filter on it, which would parse each value repeatedly.
    Wrapping the columns in a generator prevents this, while filters on raw columns are still pushed down to the scan.
    """
    df = records
    for step in steps[:-1]:
        df = df.withColumns(step)
    output_struct = struct(*(column.alias(name) for name, column in steps[-1].items()))
    return df.select(*records.columns, inline(array(output_struct)))
