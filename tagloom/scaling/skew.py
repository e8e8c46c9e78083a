"""Skew-resistant joins and window operations.

A key is *hot* if it has more rows than an evenly sized shuffle partition. There are fewer hot keys
than shuffle partitions regardless of data volume, so the list of hot keys can always be broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from tagloom.functions.evaluation import evaluate_once
from tagloom.scaling.actions import shuffle_partitions
from tagloom.scaling.scratch import StagedTable, cached, stage

# Session config keys and their defaults.
BROADCAST_BYTES = ("spark.tagloom.broadcastBytes", 64 * 1024 * 1024)
MIN_HOT_ROWS = ("spark.tagloom.minHotRows", 20_000)

# Hash partitioning can assign several splits to one task. Many small splits even out the load.
_SPLITS_PER_TASK = 16
_SLICE_BITS = 11
# A hash table is several times the size of its rows, and one plan may hold several hash tables.
_HEAP_TO_BROADCAST_RATIO = 48


def is_broadcastable(table: StagedTable) -> bool:
    """Return whether the table's measured size fits both the broadcast threshold and heap limit."""
    spark = table.frame.sparkSession
    heap_bytes = spark._jvm.java.lang.Runtime.getRuntime().maxMemory()
    return table.n_bytes <= min(
        _get_int_setting(spark, BROADCAST_BYTES), heap_bytes // _HEAP_TO_BROADCAST_RATIO
    )


def broadcast_if_small(table: StagedTable) -> DataFrame:
    """Return the table's DataFrame, with a broadcast hint if its measured size is small enough."""
    return broadcast(table.frame) if is_broadcastable(table) else table.frame


def skew_join(
    rows: DataFrame,
    lookup: DataFrame | StagedTable,
    on: Sequence[str],
    how: str = "inner",
    uses: str | DataFrame | None = None,
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a lookup table with few rows per key.

    A lookup table measured to be small is broadcast. Otherwise both sides are shuffled: rows with
    a hot key are salted across several tasks, and the matching lookup rows are replicated for each
    salt. ``how`` is inner, left, left_semi or left_anti.

    By default, ``rows`` is staged and counted to detect hot keys. To avoid that, pass ``uses``:
    either the name of a lookup column holding the row count per key, or a cheap-to-compute
    DataFrame with the join keys of ``rows``.
    """
    lookup = lookup if isinstance(lookup, StagedTable) else stage(lookup)
    on = list(on)
    if is_broadcastable(lookup):
        return rows.join(broadcast(lookup.frame), on, how)

    if uses is None:
        rows = uses = stage(rows).frame
    if isinstance(uses, str):
        hot_keys_df = hot_keys(lookup.frame.select(*on, col(uses).alias("count")))
    else:
        hot_keys_df = hot_keys(uses.groupBy(*on).count())
    lookup_df = (
        lookup.frame
        if hot_keys_df is None
        else _replicate_per_salt(lookup.frame, hot_keys_df, on)
    )
    if lookup.hash_join:
        lookup_df = lookup_df.hint("shuffle_hash")
    if hot_keys_df is None:
        return rows.join(lookup_df, on, how)
    return (
        _salt_rows(rows, hot_keys_df, on)
        .join(lookup_df, [*on, "salt"], how)
        .drop("salt")
    )


def join_pair_endpoints(
    pairs_df: DataFrame, lookup: StagedTable, key: str, how: str = "inner"
) -> DataFrame:
    """Join a lookup table to endpoints ``a`` and ``b``, adding column ``x`` as ``x_a`` and ``x_b``."""
    pairs_df = pairs_df if is_broadcastable(lookup) else stage(pairs_df).frame
    joined_df = pairs_df
    for endpoint in ("a", "b"):
        new_names = {
            name: endpoint if name == key else f"{name}_{endpoint}"
            for name in lookup.frame.columns
        }
        joined_df = skew_join(
            joined_df, lookup.renamed(**new_names), [endpoint], how, uses=pairs_df
        )
    return joined_df


@contextmanager
def repeated_lookup(
    rows: StagedTable, on: Sequence[str], how: str = "inner"
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins the same rows to successive lookup tables.

    The rows are salted, partitioned and cached once, so each join only shuffles the lookup table.
    """
    on = list(on)
    hot_keys_df = hot_keys(rows.frame.groupBy(*on).count())
    join_keys = on if hot_keys_df is None else [*on, "salt"]
    salted_df = (
        rows.frame if hot_keys_df is None else _salt_rows(rows.frame, hot_keys_df, on)
    )
    with cached(salted_df.repartition(rows.n_tasks, *join_keys)) as cached_df:

        def join_lookup(lookup_df: DataFrame) -> DataFrame:
            lookup_df = (
                lookup_df
                if hot_keys_df is None
                else _replicate_per_salt(lookup_df, hot_keys_df, on)
            )
            return cached_df.join(lookup_df.hint("shuffle_hash"), join_keys, how).drop(
                "salt"
            )

        yield join_lookup


def hot_keys(counts: DataFrame) -> DataFrame | None:
    """Return the hot keys given a ``count`` per key, or None if there are none.

    ``n_shares`` is the number of splits to distribute a key's rows across.
    """
    spark = counts.sparkSession
    staged_counts = stage(counts, total=F.sum("count"), largest=F.max("count"))
    threshold = max(
        _get_int_setting(spark, MIN_HOT_ROWS),
        (staged_counts.measures["total"] or 0) // shuffle_partitions(spark),
    )
    if (staged_counts.measures["largest"] or 0) <= threshold:
        return None
    hot_keys_df = staged_counts.frame.where(col("count") > threshold)
    n_splits = ceil(col("count") / threshold * _SPLITS_PER_TASK)
    return hot_keys_df.withColumn("n_shares", n_splits).drop("count")


def slice_hot_groups(
    rows: DataFrame, keys: Sequence[str], order_col: Column
) -> tuple[DataFrame, bool]:
    """Split hot groups into contiguous ranges (slices) of the bigint ``order_col``.

    Returns the rows and whether any group was split. Adds ``slice_start`` (inclusive) and
    ``slice_end`` (exclusive). The outer bounds of a group are null, so both are null for groups
    that are not split. A window partitioned by the keys and ``slice_start`` never gets many more
    rows than an evenly sized shuffle partition.
    """
    keys = list(keys)
    staged = stage(rows)
    rows = staged.frame
    may_be_skewed = staged.n_rows > _get_int_setting(rows.sparkSession, MIN_HOT_ROWS)
    hot_keys_df = hot_keys(rows.groupBy(*keys).count()) if may_be_skewed else None
    if hot_keys_df is None:
        null_bound = lit(None).cast("bigint")
        return (
            rows.withColumns({"slice_start": null_bound, "slice_end": null_bound}),
            False,
        )
    return (
        _with_slice_bounds(
            rows,
            _compute_slice_boundaries(rows, hot_keys_df, keys, order_col),
            keys,
            order_col,
        ),
        True,
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_col: Column,
    name: str,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group, ordered by the bigint ``order_col`` and then ``ties``.

    This is a skew-resistant ``row_number``: each slice of a hot group is numbered separately, then
    offset by the row count of the preceding slices.
    """
    sliced_df, was_split = slice_hot_groups(rows, keys, order_col)
    slice_keys = [*keys, "slice_start"]
    slice_row_number = row_number().over(
        Window.partitionBy(*slice_keys).orderBy(order_col, *ties)
    )
    if not was_split:
        return sliced_df.select(
            *rows.columns, slice_row_number.cast("bigint").alias(name)
        )

    cumulative_count = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("slice_start")
    )
    offsets_df = (
        sliced_df.where("slice_start IS NOT NULL OR slice_end IS NOT NULL")
        .groupBy(*slice_keys)
        .count()
        .select(*slice_keys, (cumulative_count - col("count")).alias("offset"))
    )
    return sliced_df.join(broadcast(offsets_df), slice_keys, "left").select(
        *rows.columns, (zeroifnull("offset") + slice_row_number).alias(name)
    )


def _compute_slice_boundaries(
    rows: DataFrame, hot_keys_df: DataFrame, keys: list[str], order_col: Column
) -> DataFrame:
    """Compute ``cuts``, the ascending boundaries that split each hot key into roughly equal slices."""
    max_slices = 2**_SLICE_BITS
    fractions = ", ".join(f"{n / max_slices}D" for n in range(1, max_slices))
    quantiles = percentile_approx(order_col, expr(f"array({fractions})"))
    stride = ceil(max_slices / col("n_shares"))
    boundaries = array_distinct(
        F.filter("quantiles", lambda _, index: (index + 1) % stride == 0)
    )
    grouped = rows.join(broadcast(hot_keys_df), keys).groupBy(*keys, "n_shares")
    cuts = grouped.agg(quantiles.alias("quantiles")).select(
        *keys, boundaries.alias("cuts")
    )
    # Stage the result because approximate quantiles may change when recomputed.
    return stage(cuts).frame


def _with_slice_bounds(
    rows: DataFrame, cuts: DataFrame, keys: list[str], order_col: Column
) -> DataFrame:
    """Add each row's lower and upper slice bounds, found by binary search over ``cuts``."""
    indexed_df = rows.join(broadcast(cuts), keys, "left").withColumn("n_passed", lit(0))
    slice_index = col("n_passed")
    for step in (2**bit for bit in reversed(range(_SLICE_BITS))):
        next_index = when(
            get("cuts", slice_index + step - 1) <= order_col, slice_index + step
        )
        indexed_df = indexed_df.withColumn(
            "n_passed", next_index.otherwise(slice_index)
        )
    bounds = {
        "slice_start": get("cuts", slice_index - 1),
        "slice_end": get("cuts", slice_index),
    }
    return (
        indexed_df.withColumn("n_passed", evaluate_once(slice_index))
        .withColumns(bounds)
        .drop("cuts", "n_passed")
    )


def _salt_rows(rows: DataFrame, hot_keys_df: DataFrame, on: list[str]) -> DataFrame:
    # Use a row hash rather than a random number so that retried tasks assign the same salts.
    salt = pmod(xxhash64(*rows.columns), col("n_shares"))
    return (
        _with_salt_count(rows, hot_keys_df, on)
        .withColumn("salt", salt)
        .drop("n_shares")
    )


def _replicate_per_salt(
    lookup_df: DataFrame, hot_keys_df: DataFrame, on: list[str]
) -> DataFrame:
    salts = explode(sequence(lit(0), col("n_shares") - 1))
    return (
        _with_salt_count(lookup_df, hot_keys_df, on)
        .withColumn("salt", salts)
        .drop("n_shares")
    )


def _with_salt_count(
    rows: DataFrame, hot_keys_df: DataFrame, on: list[str]
) -> DataFrame:
    # Use a null-safe join: null keys match nothing in the main join, but would still skew one task.
    hot_keys_df = hot_keys_df.withColumnsRenamed({key: f"hot_{key}" for key in on})
    join_condition = [col(key).eqNullSafe(col(f"hot_{key}")) for key in on]
    return rows.join(broadcast(hot_keys_df), join_condition, "left").select(
        *rows.columns, coalesce("n_shares", lit(1)).alias("n_shares")
    )


def _get_int_setting(spark: SparkSession, setting: tuple[str, int]) -> int:
    name, default = setting
    return int(spark.conf.get(name, str(default)))
