"""Helpers for evaluating an expensive expression only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, get, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return get(transform(array(value), func), 0)


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a generator so Spark does not inline it into downstream filters."""
    return explode(array(value))
