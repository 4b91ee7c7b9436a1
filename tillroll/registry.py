"""Query registry. A query is a function that takes a SparkSession and a data directory."""

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

_MODULES = (
    "tillroll.plans.shop_analysis",
    "tillroll.plans.store_analysis",
    "tillroll.plans.publishing",
    "tillroll.shop.queries",
    "tillroll.store.queries",
    "tillroll.customers.queries",
    "tillroll.incremental.queries",
    "tillroll.streaming.queries",
    "tillroll.models.queries",
)


def all_queries(modules: Iterable[str] = _MODULES) -> dict[str, Query]:
    """Return the public functions of the query modules by name, in definition order."""
    return {
        name: member
        for module in modules
        for name, member in vars(import_module(module)).items()
        if inspect.isfunction(member)
        and member.__module__ == module
        and not name.startswith("_")
    }
