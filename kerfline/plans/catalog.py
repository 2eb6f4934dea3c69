"""Registry of all plans, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerfline.plans import (
    calls,
    cuts,
    documents,
    loads,
    logs,
    machines,
    messages,
    streams,
)

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (logs, loads, calls, messages, documents, cuts, machines, streams)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
