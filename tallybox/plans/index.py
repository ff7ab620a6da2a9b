"""Index of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallybox.plans import equations, mapping, positions, scripts, streams, values

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in (equations, mapping, positions, values, scripts, streams)
    for name, member in vars(module).items()
    if inspect.isfunction(member) and member.__module__ == module.__name__
}
