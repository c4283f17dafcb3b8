"""Query registry for the CLI, built from the public functions of each query module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from steplens.plans import archive, feed, learned, live, reports, staff, steps, tables

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (reports, steps, feed, archive, tables, live, learned, staff)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
