"""Registry of built-in queries. Each takes a SparkSession and a directory of Parquet tables."""

import inspect
from collections.abc import Callable
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

import odowatch.analytics.queries
import odowatch.jobs.queries
import odowatch.models.queries
import odowatch.plans.queries
import odowatch.plans.steps
import odowatch.streaming.queries

Query = Callable[[SparkSession, str], DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = _discover_queries(
    odowatch.plans.queries,
    odowatch.jobs.queries,
    odowatch.analytics.queries,
    odowatch.streaming.queries,
    odowatch.models.queries,
    odowatch.plans.steps,
)


def date_parameters(query_name: str) -> list[str]:
    """Return the names of a query's date parameters, in signature order."""
    parameters = inspect.signature(QUERIES[query_name]).parameters.values()
    return [parameter.name for parameter in parameters if parameter.annotation is date]
