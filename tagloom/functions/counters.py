"""Parse and aggregate engagement counters, which the video API returns as strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, try_sum, when, zeroifnull

COUNTERS = ("viewCount", "likeCount", "dislikeCount", "favoriteCount", "commentCount")


def parse_counter(text: Column) -> Column:
    """Parse a counter as a bigint. Return null unless it is all ASCII digits and in range."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def exact_sum(sql_expr: str) -> Column:
    """Sum a bigint SQL expression as a decimal to avoid overflow; 0 if all values are null.

    The high and low 32 bits are summed separately, so only the final result needs slow decimal
    arithmetic.
    """
    high = f"sum(shiftright({sql_expr}, 32))"
    low = f"sum(({sql_expr}) & {2**32 - 1})"
    return expr(f"zeroifnull(CAST({high} AS decimal(20)) * {2**32} + {low})").cast(
        "decimal(38)"
    )


def sum_counter(name: str) -> Column:
    """Sum a counter per group. Return 0 if all values are null (hidden), and null on overflow."""
    return try_sum(zeroifnull(name)).alias(name)
