"""Test shard assignment against a reference implementation that splits one bucket at a time."""

import random

import pytest

from keytide.llm import queries
from keytide.llm.sharding import (
    assign_shards,
    hash_prefix,
    plan_directory,
    write_shards,
)
from tests.compare import assert_rows_equal, collect_rows
from tests.llm import brute_force
from tests.llm.made_up_corpus import documents, load_texts_by_id

RNG = random.Random(3)
TEXTS = {
    doc_id: RNG.choice([None, "copy" * 5, "é" * RNG.randrange(40), "x" * 150])
    for doc_id in range(-100, 200)
}
SIZES = {doc_id: len((text or "").encode()) for doc_id, text in TEXTS.items()}


def collect_shard_prefixes(shards_df) -> dict[int, str]:
    rows = collect_rows(shards_df.select("doc_id", hash_prefix(shards_df.shard_id)))
    assert len(rows) == len(dict(rows))
    return dict(rows)


@pytest.mark.parametrize(
    "limit", [100, 2000, sum(SIZES.values()) - 1, sum(SIZES.values())]
)
def test_only_oversized_buckets_split(spark, limit):
    assert collect_shard_prefixes(
        assign_shards(documents(spark, TEXTS), limit)
    ) == brute_force.assign_hash_prefixes(SIZES, limit)


def test_oversized_documents_require_multiple_directory_pages(spark):
    assert len(plan_directory(documents(spark, TEXTS), 100).pages) > 1


def test_adding_documents_only_splits_existing_shards(spark, tmp_path):
    before = collect_shard_prefixes(
        assign_shards(documents(spark, TEXTS).filter("doc_id < 100"), 2000)
    )
    after = collect_shard_prefixes(
        write_shards(documents(spark, TEXTS), str(tmp_path / "shards"), 2000)
    )
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert len(list(tmp_path.glob("shards/shard_id=*/*.parquet"))) == len(
        set(after.values())
    )


def test_sample_data_fits_in_one_shard(spark, small_dir):
    expected = [
        (doc_id, len(text.encode()), 1, "")
        for doc_id, text in load_texts_by_id(small_dir).items()
    ]
    assert_rows_equal(queries.document_shards(spark, small_dir), expected)
