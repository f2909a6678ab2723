"""Registry of queries by name, used by the CLI and the tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwise.queries import (
    customers,
    discounts,
    ingest,
    offers,
    products,
    recommendations,
    requests,
    risk,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    customers,
    products,
    recommendations,
    risk,
    requests,
    discounts,
    offers,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
