"""Registry of built-in queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tenura.analytics import queries as analytics
from tenura.history import queries as history
from tenura.ingest import queries as ingest
from tenura.learning import queries as learning
from tenura.plans import catalog_queries, column_queries, measure_queries
from tenura.plans import queries as core
from tenura.project import queries as project
from tenura.quality import queries as quality
from tenura.streaming import queries as streaming

# A query takes a SparkSession and the directory containing the input tables.
Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    *(core, catalog_queries, column_queries, measure_queries),
    *(quality, ingest, history, analytics, streaming, learning, project),
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
