"""Registry of the predefined queries available to the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickcast.queries import (
    classifiers,
    features,
    feed,
    jobs,
    live,
    samples,
    scores,
    store,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Map names to the public query functions that return a DataFrame, in definition order."""
    return {
        name: function
        for module in (feed, features, store, samples, scores, classifiers, jobs, live)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
