"""Generate a small dataset covering the edge cases that the topic contracts allow.

All data is synthetic, including the deliberately corrupted values. Offsets are negative,
clustered and close to both 64-bit limits; rows are shuffled across several files; topics are skewed
so that one key, one timestamp and one duplicated row each account for a large share of the records.
"""

import json
import math
import random
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet

START_TIME = datetime(2025, 3, 3, tzinfo=UTC)
TOPIC_SCHEMA = pa.schema(
    {
        "log_offset": pa.int64(),
        "record_ts": pa.timestamp("us", "UTC"),
        "record_key": pa.string(),
        "record_value": pa.string(),
    }
)
_TABLE_SCHEMAS = {
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    "person_snapshot": pa.schema(
        {"person_key": pa.string(), "country": pa.string(), "amount": pa.float64()}
    ),
    "producer_lines": pa.schema(
        {"line_id": pa.int64(), "topic_name": pa.string(), "line_text": pa.string()}
    ),
}

_KEYS = [
    "",
    "null",
    '"brazil"',
    " brazil",
    "BRAZIL",
    "mexico",
    "argentina",
    "é",
    "é",
    "😀",
    "￿",
    "k" * 300,
]
_COUNTRIES = ["brazil"] * 6 + [
    "mexico",
    "peru",
    "",
    "Brazil",
    'a"b\\c\n',
    "[x]",
    "zuvália",
    None,
]
_AMOUNTS = [0, 0.1, 0.2, -0.3, 7, 7, 500, 499.99, -12.5, 1234567890.12, 2.0**70, None]
_WORDS = ["the"] * 8 + [
    "The",
    "",
    "",
    "a,",
    "ÉTÉ",
    "été",
    "tab\there",
    "two\nlines",
    " ",
    "ЖУК",
    "😀",
    "￿",
]
_NON_OBJECT_PAYLOADS = [
    None,
    "",
    "null",
    " null\n",
    " ",
    "NULL",
    "{",
    "[]",
    "7",
    '"x"',
    "{} {}",
    "{}]",
    "{},1",
    "{'a':1}",
]
_INVALID_INTEGERS = [
    None,
    "",
    "-",
    " 12",
    "13\n",
    "\t-4 ",
    "3.5",
    "1e2",
    "١٢",
    "2147483648",
    " 2147483648",
    "1 2",
    "\v5",
]
_VALID_INTEGERS = [
    "123",
    "+123",
    "00123",
    "-123",
    "-0",
    "+007",
    "2147483647",
    "-2147483648",
    "0" * 40 + "5",
]


def _generate_json(
    rng: random.Random, fields: dict, invalid_overrides: list[dict]
) -> str | None:
    random_value = rng.random()
    if random_value < 0.15:
        return rng.choice(_NON_OBJECT_PAYLOADS + [None, "null"] * 4)
    if random_value < 0.2:
        fields = {**fields, **rng.choice(invalid_overrides)}
    elif random_value < 0.27:
        fields.pop(rng.choice(list(fields)))
    elif random_value < 0.33:
        fields = {"extra": dict.fromkeys(fields, 1), **dict(reversed(fields.items()))}
    return json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )


def _generate_click(rng: random.Random, _: datetime) -> str | None:
    place = rng.choice(
        ["MENU"] * 6 + ["ORDER"] * 4 + ["CART", "menu", "ORDER ", "", None]
    )
    return _generate_json(
        rng, {"place": place}, [{"place": 1}, {"place": ["MENU"]}, {"place": True}]
    )


def _generate_sale(rng: random.Random, _: datetime) -> str | None:
    amount = (
        rng.choice(_AMOUNTS) if rng.random() < 0.6 else rng.randrange(-500, 90000) / 100
    )
    invalid_overrides = [
        {"amount": "5"},
        {"amount": math.nan},
        {"amount": False},
        {"country": 3},
        {"country": {}},
    ]
    return _generate_json(
        rng, {"country": rng.choice(_COUNTRIES), "amount": amount}, invalid_overrides
    )


def _generate_reading(rng: random.Random, moment: datetime) -> str | None:
    measured_ms = rng.choice([int(moment.timestamp()) * 1000] * 6 + [0, 0, -7_200_001])
    temperature = (
        22 + 6 * math.sin(measured_ms / 86_400_000 * math.tau) + rng.gauss(0, 1)
    )
    fields = {
        "station": rng.choice(["north"] * 6 + ["south"] * 3 + ["", "North"]),
        "temperature": rng.choice(
            [round(temperature, 1)] * 20 + [25, 25.0, 60.5, None]
        ),
        "timestamp": measured_ms,
    }
    invalid_overrides = [
        {"station": None},
        {"temperature": math.nan},
        *({"timestamp": ts} for ts in (1.5, 2**63, None)),
    ]
    return _generate_json(rng, fields, invalid_overrides)


def _generate_line(rng: random.Random, _: datetime) -> str | None:
    if rng.random() < 0.1:
        return rng.choice([None, "", " ", "   "])
    return " ".join(
        rng.choice([*_WORDS, f"w{rng.randrange(300)}"])
        for _ in range(rng.randrange(1, 12))
    )


def _generate_number(rng: random.Random, _: datetime) -> str | None:
    return rng.choice(
        rng.choice(
            [_INVALID_INTEGERS, _VALID_INTEGERS, [str(rng.randrange(-999, 999))]]
        )
    )


def _generate_tags(rng: random.Random, _: datetime) -> str | None:
    if rng.random() < 0.3:
        return rng.choice([None, "", ",", " ,", 'Tag,"a,b", tag ,tag,'])
    return ",".join(f"t{rng.randrange(3000)}" for _ in range(rng.randrange(1, 4)))


def _generate_topic_rows(
    rng: random.Random,
    size: int,
    generate_value: Callable,
    key_count: int,
    redelivers: bool,
) -> list[tuple]:
    base_offsets = [-(2**63), -size, 2**53, 2**63 - 4 * size]
    offsets = sorted(
        base + delta
        for base in base_offsets
        for delta in rng.sample(range(4 * size), size // 4)
    )
    keys = [None, *_KEYS, *(f"key-{i}" for i in range(key_count))]
    rows: list[tuple] = []
    for index, offset in enumerate(offsets):
        on_time_ts = START_TIME + timedelta(
            minutes=10 * round(index * 28 * 144 / size / 25) * 25
            + 10 * rng.randrange(9)
        )
        late_timestamps = [
            on_time_ts - timedelta(days=2, microseconds=1),
            START_TIME,
            datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        ]
        moment = on_time_ts if rng.random() < 0.75 else rng.choice(late_timestamps)
        record = (
            moment,
            "brazil" if rng.random() < 0.35 else rng.choice(keys),
            generate_value(rng, moment),
        )
        is_resend = rows and rng.random() < 0.05
        rows.append((offset, *(rng.choice(rows)[1:] if is_resend else record)))
    if redelivers and rows:
        rows += rng.sample(rows, size // 10) + [rows[size // 2]] * (size // 3)
    return rows


def to_arrow(rows: list[tuple], schema: pa.Schema = TOPIC_SCHEMA) -> pa.Table:
    """Convert row tuples to an Arrow table."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_data_folder(output_dir: Path, size: int, seed: int = 7) -> str:
    """Write all test topics and tables as Parquet, with row counts scaled by ``size``."""
    rng = random.Random(seed)
    person_keys = [*_KEYS, "brazil", *(f"key-{i}" for i in range(20, 90))][:size]
    topic_names = ["sales"] * 4 + ["Sales", "", "../up", "a/b=c", "é" * 200, "_hidden"]
    lines = [
        "",
        " ",
        "no colon",
        ":",
        "k:",
        ":v",
        "null:null",
        " k : v ",
        '"a:b":{"c":1}',
        "😀:é",
    ]
    tables = {
        "merchant_events": _generate_topic_rows(
            rng, 2 * size, _generate_click, 4, redelivers=False
        ),
        "order_feed": _generate_topic_rows(
            rng, size, _generate_click, 4, redelivers=False
        ),
        "country_sales": _generate_topic_rows(
            rng, size, _generate_sale, 2, redelivers=False
        ),
        "person_sales": _generate_topic_rows(
            rng, size, _generate_sale, 60, redelivers=False
        ),
        "temperature_readings": _generate_topic_rows(
            rng, 2 * size, _generate_reading, 2, redelivers=True
        ),
        "text_lines": _generate_topic_rows(
            rng, size, _generate_line, 2, redelivers=True
        ),
        "number_records": _generate_topic_rows(
            rng, size, _generate_number, 60, redelivers=True
        ),
        "list_records": _generate_topic_rows(
            rng, size, _generate_tags, 400, redelivers=True
        ),
        "documents": [
            (doc_id, _generate_line(rng, START_TIME)) for doc_id in range(size)
        ],
        "person_snapshot": [
            (key, rng.choice([*_COUNTRIES, "chile"]), rng.choice(_AMOUNTS))
            for key in person_keys
        ],
        "producer_lines": [
            (7 * i - 50, rng.choice(topic_names), rng.choice(lines))
            for i in range(size)
        ],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        (output_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(2):
            table = to_arrow(rows[part::2], _TABLE_SCHEMAS.get(name, TOPIC_SCHEMA))
            parquet.write_table(
                table, output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
    return str(output_dir)
