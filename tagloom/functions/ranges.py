"""Splitting rows by ranges of one column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit


def build_range_predicates(value: Column, cuts: Sequence[Column | int]) -> list[Column]:
    """Conditions for up to the first cut, from there up to the next, and so on past the last.

    Every non-null value meets exactly one. They are plain comparisons, which reach a Parquet scan.
    """
    always = lit(True)
    lower_bounds = [always, *(value > cut for cut in cuts)]
    upper_bounds = [*(value <= cut for cut in cuts), always]
    return [lower & upper for lower, upper in zip(lower_bounds, upper_bounds)]
