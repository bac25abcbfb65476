"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing ``documents``, ``labels``
and ``benchmark``. Every stage but the last preserves the columns of ``docs``, including any extra ones. Empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from keytide.llm.decontamination import drop_contaminated
from keytide.llm.line_dedup import drop_repeated_lines
from keytide.llm.packing import pack_documents
from keytide.llm.quality import drop_low_quality
from keytide.llm.queries import SEQUENCE_TOKENS, byte_vocabulary, table
from keytide.llm.simhash import SimHashConfig, drop_near_copies
from keytide.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the row-level quality rules, including those with null or empty text."""
    return drop_low_quality(docs, table(spark, sf_dir, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many documents and recompute ``n_chars`` if present. Returns one row per ID."""
    deduplicated_df = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the lowest ID per cluster. Texts with no words form one cluster."""
    return drop_near_copies(docs, SimHashConfig(shingle_words=3, max_distance=2))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, their checksum and its position in a sequence.

    Empty text is encoded as a single end-of-document token.
    """
    chunks_df = pack_documents(docs, byte_vocabulary(), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )
    return chunks_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
