"""Named queries. Each takes ``(spark, folder)``, reads the folder's tables and returns a DataFrame.

Queries run the library's operators and jobs with default settings. Intermediate output is written
to a new folder under ``spark.checkpoint.dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roundcast.plans import (
    analytics,
    evaluation,
    extraction,
    preparation,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: member
        for module in (
            extraction,
            preparation,
            training,
            evaluation,
            analytics,
            streams,
        )
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
