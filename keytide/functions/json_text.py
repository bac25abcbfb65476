"""Strict JSON parsing and canonical JSON serialization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    concat,
    concat_ws,
    floor,
    format_string,
    length,
    lit,
    regexp_replace,
    substring,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    variant_get,
    when,
    xxhash64,
)

from keytide.functions.text import WHITESPACE, strip_white_space

_BRACED_PATTERN = rf"(?s)\A[{WHITESPACE}]*\{{.*\}}[{WHITESPACE}]*\z"

# Decimals of up to 15 digits map to distinct doubles, so strings up to this length cannot be shortened.
_SHORTEST_REPR_THRESHOLD = 16


def is_tombstone(value: Column) -> Column:
    """Return whether a raw value is a tombstone: null, an empty string or the JSON literal null."""
    return (
        value.isNull()
        | (value == "")
        | (value.contains("null") & (strip_white_space(value) == "null"))
    )


def parse_json_with_sentinel(text: Column) -> Column:
    """Parse ``[text, hash(text)]`` as a JSON array. Returns null if parsing fails or ``text`` is not in braces.

    Spark's parsers stop after the first value and ignore trailing content. The hash acts as a sentinel: it is
    the array's second element only if there is no trailing content, which ``extract_json_object`` checks.
    """
    wrapped_json = concat(
        lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]")
    )
    return when(text.rlike(_BRACED_PATTERN), try_parse_json(wrapped_json))


def extract_json_object(parsed_array: Column, text: Column) -> Column:
    """Return the parsed variant if ``text`` is exactly one standard JSON object, otherwise null."""
    sentinel_matches = try_variant_get(parsed_array, "$[1]", "bigint") == xxhash64(text)
    return when(sentinel_matches, variant_get(parsed_array, "$[0]", "variant"))


def to_json_scalar(value: Column) -> Column:
    """Serialize a string, integer or null as a JSON token."""
    json_array = to_json(array(value))
    return substring(json_array, 2, length(json_array) - 2)


def to_json_double(number: Column) -> Column:
    """Serialize a finite double or null as a JSON token, using the fewest digits that round-trip.

    Before version 19, Java formats some doubles with extra digits (2e23 as 1.9999999999999998E23). Long strings
    in scientific notation are therefore rounded up or down to the lowest precision (15 to 17 digits) that round-trips.
    """
    text = coalesce(number.cast("string"), lit("null"))
    sci_15, sci_16, sci_17 = (
        format_string(f"%.{digits - 1}E", number) for digits in (15, 16, 17)
    )
    mantissa = substring_index(sci_17, "E", 1).cast("decimal(18,16)")
    exponent = substring_index(sci_17, "E", -1)
    candidates = (
        sci_15,
        sci_16,
        *(concat_ws("E", fn(mantissa, 15), exponent) for fn in (floor, ceil)),
        sci_17,
    )
    shortest = coalesce(
        *(
            when(candidate.cast("double") == number, candidate)
            for candidate in candidates
        )
    )
    normalized = regexp_replace(shortest, r"(\.[0-9]+?)0*E\+?(-?)0*", "$1E$2")
    return when(
        (length(text) > _SHORTEST_REPR_THRESHOLD) & text.contains("E"), normalized
    ).otherwise(text)


def is_finite(number: Column) -> Column:
    """Return whether a double is representable in JSON (not NaN or infinite), or null for null input."""
    return F.abs(number) < float("inf")
