"""Exact medians for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, shiftright

DIGIT_BITS = 18


def compute_exact_medians(
    df: DataFrame,
    key_col: str,
    value_col: str,
    largest: int,
    digit_bits: int = DIGIT_BITS,
) -> DataFrame:
    """Return the exact ``median`` per ``key_col`` of integers from 0 to ``largest``.

    Nulls are ignored, and even-sized groups use the mean of the two middle values. These are found
    by radix selection, most significant digit first, with one histogram per digit. No task sorts
    or holds more than ``2 ** digit_bits`` counts per group, whereas ``percentile`` would hold all
    of the group's distinct values.
    """
    values = df.select(key_col, col(value_col).alias("value")).dropna(subset="value")
    max_shift = max(largest.bit_length() - 1, 0) // digit_bits * digit_bits

    def build_histogram(shift: int) -> DataFrame:
        """Count values by leading ``digits``, with a count of lower values sharing their prefix."""
        counts = values.groupBy(
            key_col, shiftright("value", shift).alias("digits")
        ).count()
        prefix_window = Window.partitionBy(key_col, "prefix")
        return counts.withColumn(
            "prefix", shiftright("digits", digit_bits)
        ).withColumns(
            {
                "n_lower": F.sum("count").over(prefix_window.orderBy("digits"))
                - col("count"),
                "n_all": F.sum("count").over(prefix_window),
            }
        )

    def select_buckets(candidates: DataFrame) -> DataFrame:
        """Return the bucket containing each target ``rank``, and the rank within that bucket."""
        matching = candidates.where("rank > n_lower AND rank <= n_lower + count")
        return matching.selectExpr(
            key_col, "digits AS prefix", "rank - n_lower AS rank"
        )

    middle_ranks = expr("explode(array((n_all + 1) DIV 2, n_all DIV 2 + 1))")
    targets = select_buckets(
        build_histogram(max_shift).withColumn("rank", middle_ranks)
    )
    for shift in range(max_shift - digit_bits, -1, -digit_bits):
        targets = select_buckets(
            build_histogram(shift).join(targets, [key_col, "prefix"])
        )
    return targets.groupBy(key_col).agg(avg("prefix").alias("median"))
