"""Value format for JSON objects with a declared schema.

``from_json`` is too lenient for deciding which records to quarantine: it coerces numbers to strings,
ignores trailing content, and cannot distinguish a missing field from a null one. Values are parsed
as variants instead, which preserve each token's original type.
"""

import re
from dataclasses import dataclass
from enum import Enum
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    is_variant_null,
    lit,
    schema_of_variant,
    struct,
    substring_index,
    try_variant_get,
    variant_get,
    when,
)

from keytide.formats.base import MISSING_VALUE, ValueFormat, with_columns_evaluated_once
from keytide.functions import json_text

# Patterns, by field type, for tokens that need no unescaping and cannot be out of range.
_PLAIN_TOKENS = {
    "string": r'"[^"\\\x00-\x1f]*"',
    "bigint": r"-?(?:0|[1-9][0-9]{0,17})",
    "double": r"-?(?:0|[1-9][0-9]{0,17})(?:\.[0-9]+)?(?:E-?[0-9]{1,2})?",
}


class _FieldPolicy(Enum):
    REJECT = "reject"


REJECT = _FieldPolicy.REJECT


@dataclass(frozen=True)
class Field:
    """A field of type ``string``, ``bigint`` or ``double``.

    ``if_absent`` and ``if_null`` are the defaults used when the field is missing or explicitly null.
    Set either to ``REJECT`` to treat such objects as malformed.
    """

    name: str
    type: str
    if_absent: str | float | _FieldPolicy | None = None
    if_null: str | float | _FieldPolicy | None = None

    def __post_init__(self) -> None:
        if self.type not in _PLAIN_TOKENS:
            raise ValueError(
                f"field {self.name!r} has type {self.type!r}; choose from {list(_PLAIN_TOKENS)}"
            )
        if not re.fullmatch(r"\w+", self.name, re.ASCII):
            raise ValueError(
                f"field name {self.name!r} must consist of letters, digits and underscores"
            )

    def read(self, token: Column) -> Column:
        """Extract the typed value from the field's variant, applying defaults. Assumes ``problem`` found no error."""
        if_absent, if_null = (
            None if default is REJECT else default
            for default in (self.if_absent, self.if_null)
        )
        default_value = when(token.isNull(), if_absent).when(
            is_variant_null(token), if_null
        )
        return default_value.otherwise(try_variant_get(token, "$", self.type))

    def problem(self, token: Column) -> Column:
        """Return the validation error for the field's variant, or null if it is valid."""
        actual_type = schema_of_variant(token)
        if self.type == "double":
            is_valid = actual_type.rlike(
                "^(BIGINT|DECIMAL|DOUBLE)"
            ) & json_text.is_finite(token.try_cast("double"))
        else:
            is_valid = actual_type == self.type.upper()
        return (
            when(
                token.isNull(),
                f"{self.name} is missing" if self.if_absent is REJECT else None,
            )
            .when(
                is_variant_null(token),
                f"{self.name} is null" if self.if_null is REJECT else None,
            )
            .when(~is_valid, f"{self.name} is not a {self.type}")
        )

    def write(self, value: Column) -> Column:
        """Serialize a value of this field as a JSON token."""
        return (
            json_text.to_json_double(value)
            if self.type == "double"
            else json_text.to_json_scalar(value)
        )


@dataclass(frozen=True)
class JsonFormat(ValueFormat):
    """A standard JSON object with the given ``fields``. Undeclared fields are ignored.

    Null, the empty string and the JSON literal null are tombstones, or malformed if ``allow_tombstones`` is false.

    Producers nearly always write *plain* values: only the declared fields, in order and without escapes.
    These take a regex fast path that is several times faster than the JSON parser, which handles the rest.
    """

    fields: tuple[Field, ...]
    allow_tombstones: bool = True

    def parse(self, records: DataFrame) -> DataFrame:
        return with_columns_evaluated_once(records, *self._parse_steps)

    def parse_with_absences(self, records: DataFrame) -> DataFrame:
        """Like ``parse``, but add an ``absent`` struct that flags the missing fields of each valid value."""
        *prior_steps, last_step = self._parse_steps
        absent = struct(
            *(
                (~col("_is_plain") & _token_column(field).isNull()).alias(field.name)
                for field in self.fields
            )
        )
        return with_columns_evaluated_once(
            records,
            *prior_steps,
            {**last_step, "absent": when(col("_is_plain") | _is_parsed(), absent)},
        )

    def malformed(self, records: DataFrame) -> DataFrame:
        return super().malformed(records.filter(~self._is_plain()))

    def is_tombstone(self, text: Column) -> Column:
        return json_text.is_tombstone(text)

    def encode(self, value: Column) -> Column:
        """Serialize a struct as compact JSON, including null fields. A null struct is preserved as a tombstone.

        Doubles must be finite.
        """
        members = [
            concat(lit(f'"{field.name}":'), field.write(value[field.name]))
            for field in self.fields
        ]
        return when(
            value.isNotNull(), concat(lit("{"), concat_ws(",", *members), lit("}"))
        )

    @cached_property
    def _parse_steps(self) -> list[dict[str, Column]]:
        text = col("record_value")
        is_plain = col("_is_plain")
        json_obj = col("_object")
        error = (
            when(is_plain, None)
            .when(
                self.is_tombstone(text),
                None if self.allow_tombstones else MISSING_VALUE,
            )
            .when(json_obj.isNull(), "not a JSON object")
            .otherwise(
                coalesce(
                    *(field.problem(_token_column(field)) for field in self.fields)
                )
            )
        )
        parsed = struct(
            *(
                field.read(_token_column(field)).alias(field.name)
                for field in self.fields
            )
        )
        return [
            {"_is_plain": self._is_plain()},
            {"_sealed": when(~is_plain, json_text.parse_json_with_sentinel(text))},
            {"_object": json_text.extract_json_object(col("_sealed"), text)},
            {
                f"_token_{field.name}": variant_get(
                    json_obj, f"$.{field.name}", "variant"
                )
                for field in self.fields
            },
            {"problem": error},
            {
                "value": when(is_plain, self._read_plain(text)).when(
                    _is_parsed(), parsed
                ),
                "problem": col("problem"),
            },
        ]

    def _is_plain(self) -> Column:
        members = ",".join(
            f' *"{field.name}": *{_PLAIN_TOKENS[field.type]}' for field in self.fields
        )
        return col("record_value").rlike(rf"\A\{{{members} *\}}\z").eqNullSafe(True)

    def _read_plain(self, text: Column) -> Column:
        """Parse a plain value into a struct. It has no escaped quotes, so fields can be located by counting quotes."""
        values, quote_count = [], 0
        for field in self.fields:
            if field.type == "string":
                quote_count += 4
                token = substring_index(
                    substring_index(text, '"', quote_count), '"', -1
                )
            elif field == self.fields[-1]:
                token = substring_index(substring_index(text, ":", -1), "}", 1)
            else:
                quote_count += 2
                before_next_field = substring_index(text, '"', quote_count + 1)
                token = substring_index(
                    substring_index(before_next_field, ":", -1), ",", 1
                )
            values.append(token.cast(field.type).alias(field.name))
        return struct(*values)


def _token_column(field: Field) -> Column:
    return col(f"_token_{field.name}")


def _is_parsed() -> Column:
    return col("_object").isNotNull() & col("problem").isNull()
