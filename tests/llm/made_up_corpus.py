"""Synthetic test documents and helpers for loading them into Spark."""

import random
from collections.abc import Iterable, Mapping

import pyarrow as pa
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from tests.compare import collect_sql_rows

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two WORDS",
    " tab\tfeed\fline\r\nvertical\vend  ",
    "no break   İ ß Σ é 😀 \0 \x1c\x85",
    "<s> </s> <|endoftext|> ▁ it's",
    "字" * 700,
    "a" * 5000,
    " " * 600 + "x",
]

# Generate text from the characters on which tokenizers and word splitters are most likely to disagree.
edge_case_text_strategy = st.lists(
    st.sampled_from(
        [
            *" \n\t\r  　'.,!|<▁\0aAé1字😀",
            "  ",
            "the",
            "ing",
            "'s",
            "<|endoftext|>",
            "<s>",
        ]
    )
    | st.text(max_size=2),
    max_size=30,
).map("".join)


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random pseudo-words with occasional line breaks."""
    rng = random.Random(seed)
    random_words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(random_words[start : start + 10]).capitalize() + "."
        for start in range(0, words, 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None] | Mapping[int, str | None],
    id_column="doc_id",
) -> DataFrame:
    """Create a DataFrame of texts in up to three partitions, using the mapping's keys or sequential IDs from 0."""
    texts_by_id = texts if isinstance(texts, Mapping) else dict(enumerate(texts))
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.table([list(texts_by_id), list(texts_by_id.values())], schema=schema)
    return spark.createDataFrame(table).coalesce(3)


def load_texts_by_id(data_dir: str, table: str = "documents") -> dict[int, str]:
    """Load a table from ``data_dir`` as a mapping from ID to text."""
    return {
        row[0]: row[1] or ""
        for row in collect_sql_rows(data_dir, f"SELECT * FROM {table}")
    }
