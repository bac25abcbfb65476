"""Argument parsing helpers shared by the subcommands."""

import re
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import UTC, datetime, timedelta

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def add_command(
    subparsers, name: str, handler: Callable, described_by: Callable | None = None
) -> ArgumentParser:
    """Add a subcommand with a required ``--input`` option.

    The help text is the first docstring line of ``described_by``, which defaults to ``handler``.
    """
    summary = (described_by or handler).__doc__.splitlines()[0].replace("``", "'")
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.add_argument("--input", required=True, help="what to read")
    parser.set_defaults(run=handler)
    return parser


def add_value_type(
    parser: ArgumentParser, flag: str = "--value-type"
) -> ArgumentParser:
    """Add the option that declares the type of a topic's values."""
    types = ("string", "int", "bigint", "double")
    parser.add_argument(
        flag, choices=types, default="string", help="the type of the topic's values"
    )
    return parser


def moment(text: str) -> datetime:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def duration(text: str) -> timedelta:
    """Parse a duration such as 90s, 30m, 6h or 7d."""
    if not (match := re.fullmatch(r"([0-9]+)([smhd])", text)):
        raise ArgumentTypeError(
            f"{text!r} is no duration; write it like 90s, 30m, 6h or 7d"
        )
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def assignment(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a ``(name, value)`` tuple."""
    name, _, value = text.partition("=")
    if not name or not value:
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value
