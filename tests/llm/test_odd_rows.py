"""Test every operator and stage with null and duplicate IDs, column name collisions, and empty input."""

from functools import partial

import pytest
from pyspark.sql.functions import col, create_map, lit, when

import corpus_pipeline
from keytide.llm import queries
from keytide.llm.corpus import deduplicate_by_doc_id
from keytide.llm.decontamination import find_benchmark_matches
from keytide.llm.licenses import scan_licenses
from keytide.llm.line_dedup import dedup_lines
from keytide.llm.packing import pack_documents
from keytide.llm.personal_data import find_personal_data
from keytide.llm.quality import score_quality
from keytide.llm.sharding import assign_shards
from keytide.llm.simhash import find_near_duplicate_groups
from keytide.llm.token_counts import count_tokens
from keytide.llm.token_files import read_tokens, write_tokens
from keytide.session import materialize, new_shared_path
from tests.compare import assert_rows_equal
from tests.llm.made_up_corpus import load_texts_by_id

COLLIDING_COLUMN_NAMES = (
    "address base_failed batch candidates cell component_id count family fingerprint gram ids item_id keeper kept "
    "label length line line_hash n_tokens offset paragraph piece place places quality row sequence_id shard slot "
    "spans standing start statistics words a.b"
).split()
ALL_IDS = [1, 1, 2, 2, None, 3, 4]
DISTINCT_IDS = [1, 2, 3, 4]


def through_files(docs, _):
    path = new_shared_path(docs.sparkSession, "tokens")
    write_tokens(docs, queries.byte_vocabulary(), path)
    return read_tokens(docs.sparkSession, path)


OPERATORS = {
    "decontamination": (
        lambda docs, load_table: find_benchmark_matches(docs, load_table("benchmark")),
        [1, 1, None],
    ),
    "near_copies": (lambda docs, _: find_near_duplicate_groups(docs), DISTINCT_IDS),
    "quality": (
        lambda docs, load_table: score_quality(docs, load_table("labels")),
        ALL_IDS,
    ),
    "token_counts": (
        lambda docs, _: count_tokens(
            docs, queries.get_tokenizer_path("piece_bpe_32k.model")
        ),
        ALL_IDS,
    ),
    "packing": (
        lambda docs, _: pack_documents(docs, queries.byte_vocabulary(), 10**5),
        DISTINCT_IDS,
    ),
    "token_files": (through_files, DISTINCT_IDS),
    "sharding": (
        lambda docs, _: assign_shards(docs.withColumn("shard_id", lit("own")), 10),
        DISTINCT_IDS,
    ),
    "personal_data": (lambda docs, _: find_personal_data(docs), ALL_IDS),
    "licenses": (lambda docs, _: scan_licenses(docs), DISTINCT_IDS),
    "lines": (lambda docs, _: dedup_lines(docs, batches=2), DISTINCT_IDS),
}
RETAINED_IDS_BY_STAGE = {
    "quality_rules": [1, 1, None],
    "line_dedup": DISTINCT_IDS,
    "simhash_near_dedup": [1, 2, 3],
    "benchmark_decontamination": [2, 2, 3, 4],
    "best_fit_packing": DISTINCT_IDS,
}


@pytest.fixture(scope="module")
def odd_docs(spark, small_dir):
    benchmark_text = max(
        load_texts_by_id(small_dir, "benchmark").values(),
        key=lambda item: len(item.split()),
    )
    rows = zip(
        ALL_IDS,
        [benchmark_text, benchmark_text, "greater", None, benchmark_text, None, ""],
        strict=True,
    )
    docs = spark.createDataFrame(list(rows), "doc_id bigint, text string")
    extra_columns = {
        name: when(col("doc_id") == 1, create_map(lit(name), lit(1)))
        for name in COLLIDING_COLUMN_NAMES
    }
    return materialize(
        docs.withColumns(
            {"n_chars": lit(None).cast("bigint"), **extra_columns}
        ).coalesce(1),
        "odd",
    )


def test_deduplication_keeps_max_text_per_doc_id(odd_docs):
    deduplicated_df = deduplicate_by_doc_id(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_rows_equal(
        deduplicated_df.where("doc_id > 1").select("doc_id", "text"),
        [(2, "greater"), (3, None), (4, "")],
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_edge_case_rows_and_empty_input(
    spark, small_dir, odd_docs, name
):
    operator, expected_ids = OPERATORS[name]
    load_table = partial(queries.table, spark, small_dir)
    result_df = operator(odd_docs, load_table)
    empty_df = operator(odd_docs.limit(0), load_table)
    assert_rows_equal(
        result_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
    )
    assert (
        len(result_df.collect()) == len(expected_ids)
        and empty_df.collect() == []
        and empty_df.dtypes == result_df.dtypes
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, small_dir, odd_docs, name, stage
):
    result_df = materialize(stage(spark, odd_docs, small_dir), name)
    assert_rows_equal(
        result_df.select("doc_id"),
        [(doc_id,) for doc_id in RETAINED_IDS_BY_STAGE[name]],
    )
    assert stage(spark, odd_docs.limit(0), small_dir).collect() == []
    if name != "best_fit_packing":
        assert result_df.dtypes == odd_docs.dtypes
        assert all(
            row[column] == ({column: 1} if row.doc_id == 1 else None)
            for row in result_df.collect()
            for column in COLLIDING_COLUMN_NAMES
        )


@pytest.mark.parametrize("name", ["sharding", "licenses"])
def test_native_operators_avoid_python_execution_and_cross_joins(
    odd_docs, capsys, name
):
    OPERATORS[name][0](odd_docs, None).explain()
    plan = capsys.readouterr().out
    assert not [
        keyword
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "Cartesian", "NestedLoop")
        if keyword in plan
    ]
