"""Command-line interface. See ``python -m keytide --help``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from keytide.cli import batch_commands, streaming_commands
from keytide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="keytide", description="Keyed streams and changelog tables on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    streaming_commands.register(subparsers)
    batch_commands.register(subparsers)
    options = parser.parse_args(argv)
    options.run(
        SparkSession.getActiveSession() or build_session(f"keytide {options.command}"),
        options,
    )
