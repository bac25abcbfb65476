"""Binary wire formats for keys and values, as expected by consumers of typed topics.

Strings are UTF-8, ``int`` and ``bigint`` are 4 and 8 bytes of big-endian two's complement, and
``double`` is 8 bytes of big-endian IEEE 754. Nulls are preserved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    java_method,
    length,
    lit,
    lpad,
    make_valid_utf8,
    raise_error,
    right,
    unhex,
    when,
)

from keytide.functions.integers import wrap_int32

_BYTE_WIDTHS = {"int": 4, "bigint": 8, "double": 8}


def _get_byte_width(wire_type: str) -> int:
    if wire_type not in _BYTE_WIDTHS:
        raise ValueError(
            f"{wire_type!r} has no wire form; use string, {', '.join(_BYTE_WIDTHS)}"
        )
    return _BYTE_WIDTHS[wire_type]


def _call_java_double(method: str, argument: Column) -> Column:
    return java_method(lit("java.lang.Double"), lit(method), argument)


def to_bytes(value: Column, wire_type: str) -> Column:
    """Serialize ``value`` in the binary format of ``wire_type``."""
    typed_value = value.cast(wire_type)
    if wire_type == "string":
        return typed_value.cast("binary")
    hex_length = 2 * _get_byte_width(wire_type)
    bits = (
        _call_java_double("doubleToLongBits", typed_value)
        if wire_type == "double"
        else typed_value
    )
    padded_hex = lpad(F.hex(bits.cast("bigint")), 16, "0")
    return when(value.isNotNull(), unhex(right(padded_hex, lit(hex_length))))


def from_bytes(data: Column, wire_type: str) -> Column:
    """Deserialize ``data`` as ``wire_type``; the inverse of ``to_bytes``.

    An unexpected byte length raises an error, since it means the topic's declared type is wrong.
    """
    if wire_type == "string":
        return make_valid_utf8(data.cast("string"))
    width = _get_byte_width(wire_type)
    value = conv(F.hex(data), 16, -10).cast("bigint")
    if wire_type == "int":
        value = wrap_int32(value)
    elif wire_type == "double":
        value = _call_java_double("longBitsToDouble", value).cast("double")
    length_error = raise_error(f"a value of type {wire_type} takes {width} bytes")
    return when(length(data) == width, value).when(data.isNotNull(), length_error)
