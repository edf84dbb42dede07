"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartwake.queries import (
    agents,
    audience,
    estimates,
    geo,
    gold,
    messages,
    products,
    silver,
    streams,
    upkeep,
)

type Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in these modules is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in (
        messages,
        agents,
        products,
        geo,
        silver,
        gold,
        audience,
        estimates,
        streams,
        upkeep,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
