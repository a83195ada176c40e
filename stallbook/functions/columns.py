"""Helpers for writing functions that build column expressions."""

from collections.abc import Callable
from functools import cache, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.utils import get_active_spark_context

ColumnOrName = Column | str


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per SparkContext, since each expression node costs a JVM call.

    Calls with `Column` arguments or keyword arguments bypass the cache.
    """
    cached_build = cache(lambda _context, *names: build(*names))

    @wraps(build)
    def wrapper(*args, **kwargs):
        if kwargs or any(isinstance(arg, Column) for arg in args):
            return build(*args, **kwargs)
        return cached_build(get_active_spark_context(), *args)

    return wrapper


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a `Column`, passing an existing `Column` through unchanged."""
    return F.col(column) if isinstance(column, str) else column
