"""Let bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often ``body`` references it.

    Spark inlines an expression at every reference, so a parsing expression would otherwise run repeatedly.
    """
    return get(transform(array(value), lambda bound: body(bound)), 0)
