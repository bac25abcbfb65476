"""32-bit integer parsing and arithmetic, matching the producers and consumers of numeric topics."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftleft, shiftright, try_subtract, when


def parse_int32(text: Column) -> Column:
    """Parse an optional sign followed by ASCII digits as a 32-bit integer.

    Returns null for anything else, including out-of-range or whitespace-padded numbers.
    """
    return when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("int"))


def wrap_int32(number: Column) -> Column:
    """Return the low 32 bits of a bigint as a signed integer."""
    return shiftright(shiftleft(number.cast("bigint"), 32), 32).cast("int")


def multiply_int32(number: Column, factor: int) -> Column:
    """Multiply ``number`` by ``factor``, wrapping around on 32-bit overflow."""
    return wrap_int32(number.cast("bigint") * factor)


def floor_to_multiple(number: Column, step: int) -> Column:
    """Round ``number`` toward negative infinity to a multiple of ``step``."""
    return try_subtract(number, pmod(number, lit(step)))
