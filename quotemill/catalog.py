"""Registry of named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from quotemill.analytics import queries as analytics
from quotemill.incremental import queries as incremental
from quotemill.models import queries as models
from quotemill.plans import queries as plans

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (plans, analytics, incremental, models)
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
