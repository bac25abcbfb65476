"""Queries that run each operator on the tables in a data directory, replacing large outputs with digests.

The directory contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Tokenizer files are read from
the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from keytide.llm import packing, sharding
from keytide.llm.decontamination import find_benchmark_matches
from keytide.llm.licenses import scan_licenses
from keytide.llm.line_dedup import dedup_lines
from keytide.llm.personal_data import find_personal_data
from keytide.llm.quality import score_quality
from keytide.llm.simhash import find_near_duplicate_groups
from keytide.llm.span_labelers import PII_KINDS
from keytide.llm.token_counts import count_tokens
from keytide.llm.token_files import read_tokens, write_tokens
from keytide.llm.token_ids import Vocabulary
from keytide.session import new_shared_path

SEQUENCE_TOKENS = 1024


def table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a file in the tokenizer directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_vocabulary() -> Vocabulary:
    """Return the byte-level BPE vocabulary used to encode training data."""
    return Vocabulary(get_tokenizer_path("byte_bpe_50k.json"), end_id=2)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document paired with the benchmark items it contains, with their edit distance."""
    return find_benchmark_matches(
        table(spark, data_dir), table(spark, data_dir, "benchmark")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(table(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    return score_quality(table(spark, data_dir), table(spark, data_dir, "labels"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size in bytes and in SentencePiece tokens."""
    return count_tokens(
        table(spark, data_dir), get_tokenizer_path("piece_bpe_32k.model")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece with its token id checksum and its position in a training sequence."""
    docs = table(spark, data_dir)
    pieces_df = packing.split_into_pieces(docs, byte_vocabulary(), SEQUENCE_TOKENS)
    checksums_df = pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(
        checksums_df, SEQUENCE_TOKENS, packing.compute_group_count(docs)
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and read back each document's position, length and checksum."""
    path = new_shared_path(spark, "token-files")
    write_tokens(table(spark, data_dir), byte_vocabulary(), path)
    return read_tokens(spark, path).withColumn("ids_crc32", crc32("ids")).drop("ids")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write shards and read back each document's size and shard assignment."""
    shards_df = sharding.write_shards(
        table(spark, data_dir), new_shared_path(spark, "shards")
    )
    prefix = sharding.hash_prefix(col("shard_id")).alias("hash_prefix")
    return shards_df.select(
        "doc_id", sharding.text_bytes().alias("n_bytes"), "shard_id", prefix
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those matched by the strict base patterns."""
    spans_df = find_personal_data(table(spark, data_dir)).withColumn(
        "base", F.filter("spans", lambda span: span.is_base)
    )
    counts = [
        _count_spans(col("base"), kind.name).alias(f"n_{kind.name}")
        for kind in PII_KINDS
        if kind.base
    ]
    digest = sha2(_format_spans(col("base")), 256).alias("base_sha256")
    return spans_df.select(
        "doc_id", *counts, digest, _format_spans(col("spans")).alias("spans")
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family, or ``unknown``."""
    return scan_licenses(table(spark, data_dir))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, number of boilerplate lines dropped, and a digest of the remaining text."""
    return (
        dedup_lines(table(spark, data_dir))
        .withColumn("kept_sha256", sha2("text", 256))
        .drop("text")
    )


def _count_spans(spans: Column, kind: str) -> Column:
    return size(F.filter(spans, lambda span: span.kind == kind)).cast("bigint")


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )
