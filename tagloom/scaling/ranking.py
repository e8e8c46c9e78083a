"""Helpers for selecting the top N rows per group and deduplicating by key.

Spark plans a filter on ``row_number`` as a window group limit on both sides of the shuffle. Each
task shuffles only its local top rows, so groups can be arbitrarily large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return each group's first ``n`` rows by ``order_by``, numbered from 1 in ``rank_col``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(f"{rank_col} <= {n}")


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each group's first row by ``order_by``."""
    return top_per_group(df, keys, order_by, 1, "place_in_group").drop("place_in_group")


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Assumes that rows with the same key are duplicates."""
    return first_per_group(df, keys, keys)
