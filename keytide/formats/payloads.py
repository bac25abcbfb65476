"""Payload formats for the topics consumed by this library's jobs."""

from dataclasses import replace

from keytide.formats.base import IntegerFormat, TextFormat
from keytide.formats.json_object import REJECT, Field, JsonFormat

TEXT = TextFormat()

INTEGER = IntegerFormat()
REQUIRED_INTEGER = IntegerFormat(allow_tombstones=False)

CLICK = JsonFormat((Field("place", "string", if_absent=""),))

_COUNTRY = Field("country", "string", if_absent="")
SALE = JsonFormat((_COUNTRY, Field("amount", "double", if_absent=0.0)))
PRICED_SALE = JsonFormat(
    (_COUNTRY, Field("amount", "double", if_absent=0.0, if_null=REJECT))
)

# Temperatures are in degrees Celsius and timestamps are in epoch milliseconds.
_STATION = Field("station", "string", if_absent=REJECT, if_null=REJECT)
READING = JsonFormat(
    (
        _STATION,
        Field("temperature", "double", if_absent=0.0, if_null=0.0),
        Field("timestamp", "bigint", if_absent=0, if_null=0),
    )
)
REQUIRED_READING = replace(READING, allow_tombstones=False)
# Leave missing numeric fields null so that statistics don't count defaults as real measurements.
NULLABLE_READING = JsonFormat(
    (_STATION, Field("temperature", "double"), Field("timestamp", "bigint"))
)
