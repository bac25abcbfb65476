"""Command-line interface for the corpus operators: ``python -m keytide.llm --help``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keytide.llm.decontamination import MatchConfig, drop_contaminated
from keytide.llm.licenses import scan_licenses
from keytide.llm.line_dedup import BoilerplateRule, drop_repeated_lines
from keytide.llm.packing import assemble_sequences, pack_documents
from keytide.llm.personal_data import mask_personal_data
from keytide.llm.quality import drop_low_quality
from keytide.llm.sharding import SHARD_BYTES, write_shards
from keytide.llm.simhash import SimHashConfig, drop_near_copies
from keytide.llm.token_counts import count_tokens
from keytide.llm.token_files import write_tokens
from keytide.llm.token_ids import Vocabulary
from keytide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"keytide {args.command}")
    docs = spark.read.parquet(args.input)
    if args.command == "shard":
        write_shards(docs, args.output, args.max_bytes)
    elif args.command == "write-tokens":
        write_tokens(docs, Vocabulary(args.tokenizer, args.end_id), args.output)
    else:
        _run_command(spark, docs, args).write.parquet(args.output)


def _run_command(spark: SparkSession, docs: DataFrame, args: Namespace) -> DataFrame:
    match args.command:
        case "drop-low-quality":
            return drop_low_quality(docs, spark.read.parquet(args.labels))
        case "drop-repeated-lines":
            return drop_repeated_lines(
                docs, BoilerplateRule(args.min_chars, args.min_docs)
            )
        case "drop-near-copies":
            return drop_near_copies(
                docs, SimHashConfig(args.shingle_words, args.max_distance)
            )
        case "drop-contaminated":
            return drop_contaminated(
                docs,
                spark.read.parquet(args.benchmark),
                MatchConfig(args.error_percent),
            )
        case "mask-personal-data":
            return mask_personal_data(docs)
        case "scan-licenses":
            return scan_licenses(docs)
        case "count-tokens":
            return count_tokens(docs, args.model)
        case _:
            vocabulary = Vocabulary(args.tokenizer, args.end_id)
            return assemble_sequences(pack_documents(docs, vocabulary, args.capacity))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="keytide.llm",
        description="Prepare a text corpus for language-model training.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add(name: str, summary: str, **options: str | int) -> None:
        """Register a subcommand. Each ``options`` value is help text for a required path (str) or a flag's default (int)."""
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        for option, help_or_default in {
            "input": "Parquet with doc_id and text",
            "output": "a new folder",
            **options,
        }.items():
            flag = "--" + option.replace("_", "-")
            if isinstance(help_or_default, str):
                subparser.add_argument(flag, required=True, help=help_or_default)
            else:
                subparser.add_argument(
                    flag,
                    type=int,
                    default=help_or_default,
                    help=f"{help_or_default} by default",
                )

    vocabulary_options = {
        "tokenizer": "a tokenizer's JSON file",
        "end_id": Vocabulary.end_id,
    }
    simhash_options = {
        "shingle_words": SimHashConfig.shingle_words,
        "max_distance": SimHashConfig.max_distance,
    }
    decontamination_options = {
        "benchmark": "Parquet with item_id and text",
        "error_percent": MatchConfig.error_percent,
    }
    add(
        "drop-low-quality",
        "Remove junk.",
        labels="Parquet with doc_id and quality, 1 or 0",
    )
    add(
        "drop-repeated-lines",
        "Remove boilerplate lines.",
        min_chars=BoilerplateRule.min_chars,
        min_docs=BoilerplateRule.min_docs,
    )
    add(
        "drop-near-copies",
        "Keep one document of each group of near copies.",
        **simhash_options,
    )
    add(
        "drop-contaminated",
        "Remove documents that hold a benchmark item.",
        **decontamination_options,
    )
    add("mask-personal-data", "Replace personal data by the name of its kind.")
    add("scan-licenses", "Name each document's licence family.")
    add(
        "count-tokens",
        "Count each document's tokens.",
        model="a SentencePiece BPE model",
    )
    add(
        "pack",
        "Pack the documents' token ids into training sequences.",
        **vocabulary_options,
        capacity=1024,
    )
    add(
        "write-tokens",
        "Store the documents' token ids compactly.",
        **vocabulary_options,
    )
    add(
        "shard", "Write the documents as shards of bounded size.", max_bytes=SHARD_BYTES
    )
    return parser


if __name__ == "__main__":
    main()
