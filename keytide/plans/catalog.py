"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from keytide.plans import (
    lists,
    merchants,
    numbers,
    persons,
    sales,
    stations,
    topics,
    words,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the query modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: func
        for module in (
            lists,
            merchants,
            numbers,
            persons,
            sales,
            stations,
            topics,
            words,
        )
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }
