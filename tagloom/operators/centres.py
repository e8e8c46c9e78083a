"""Distributed cluster centroids for a vocabulary of any size.

*Points* are sparse vectors in long format: one row per ``id`` and ``term`` with its ``weight``,
where ``is_first`` flags one row per point. Centroids are stored with one row per term, so distances
are computed with a join and means with an aggregation. Only each centroid's cluster size and
squared norm are collected to the driver.

Several sets of centroids can be processed in one pass. ``fit`` identifies the set and ``slot`` is a
centroid's index within it; both are zero-based.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    get,
    lit,
    posexplode,
    struct,
    when,
)

from tagloom.scaling.actions import collect_bounded
from tagloom.scaling.scratch import StagedTable, cached, stage
from tagloom.scaling.skew import is_broadcastable, skew_join, repeated_lookup

MAX_CENTROIDS = 1_000
# Squared distances within this tolerance are treated as tied; ties resolve to the lowest slot.
TIE_TOLERANCE = 1e-12

SlotValues = list[list[float | None]]

_ENTRY_COLUMNS = ("term", "weight", "is_first")
_MAX_OBSERVED_FITS = 4


@dataclass(frozen=True)
class Centroids:
    """Centroids for one or more fits.

    ``table`` has ``fit, term`` and one coordinate column per slot: ``c0, c1, ...``.
    ``squared_lengths`` holds squared norms indexed by fit and slot, with None for empty slots.
    ``codes`` holds the category code of each slot.
    """

    table: StagedTable
    squared_lengths: SlotValues
    codes: Sequence[int]

    @property
    def slots(self) -> range:
        """The slot indices, which are the same for every fit."""
        return range(len(self.codes))

    def present(self, fit: int = 0) -> set[int]:
        """Return the category codes that have a centroid in the given fit."""
        code_norms = zip(self.codes, self.squared_lengths[fit])
        return {code for code, squared_norm in code_norms if squared_norm is not None}

    def code_of(self, slot_col: str) -> Column:
        """Map a column of slot indices to category codes."""
        return get(lit(list(self.codes)), col(slot_col))

    def rows(self, fit: int = 0) -> DataFrame:
        """Return one fit in its storage format, ``category_code, term, weight``.

        Zero weights are omitted, except for all-zero centroids, which would otherwise be lost.
        """
        zero_slots = [
            slot for slot in self.slots if self.squared_lengths[fit][slot] == 0
        ]
        coordinates = posexplode(array(*(f"c{slot}" for slot in self.slots)))
        entries = self.table.frame.where(col("fit") == fit).select(
            "term", coordinates.alias("slot", "weight")
        )
        code = self.code_of("slot").alias("category_code")
        sparse_entries = entries.where(
            (col("weight") != 0) | col("slot").isin(zero_slots)
        )
        return sparse_entries.select(code, "term", "weight")


def centroids_from_rows(centroid_rows: DataFrame) -> Centroids:
    """Build centroids from ``category_code, term, weight`` rows. Missing terms have weight 0."""
    norms_df = centroid_rows.groupBy("category_code").agg(expr("sum(weight * weight)"))
    # With no centroids, fall back to one empty slot that no point can be assigned to.
    codes, squared_norms = zip(
        *sorted(collect_bounded(norms_df, MAX_CENTROIDS, "centres")) or [(0, None)]
    )
    coordinates = (
        expr(f"sum(if(category_code = {code}, weight, 0)) AS c{slot}")
        for slot, code in enumerate(codes)
    )
    table = centroid_rows.groupBy(lit(0).alias("fit"), "term").agg(*coordinates)
    return Centroids(stage(table), [list(squared_norms)], codes)


def means(
    assigned_points: DataFrame, codes: Sequence[int], n_fits: int = 1
) -> Centroids:
    """Compute the mean of the points in each ``fit`` and ``slot``, weighted by ``copies``."""
    slots = range(len(codes))
    term_sums = assigned_points.groupBy("fit", "term").agg(
        *(expr(f"sum(if(slot = {s}, copies * weight, 0)) AS c{s}") for s in slots),
        *(expr(f"sum(if(slot = {s} AND is_first, copies, 0)) AS n{s}") for s in slots),
    )
    return centroids_from_sums(term_sums, codes, n_fits)


def centroids_from_sums(
    term_sums: DataFrame, codes: Sequence[int], n_fits: int
) -> Centroids:
    """Compute centroids from sums per ``fit, term``.

    ``c0, c1, ...`` are the coordinate sums and ``n0, n1, ...`` are partial cluster sizes.
    """
    slots = range(len(codes))
    staged_sums, fit_metrics = stage_with_fit_metrics(
        term_sums,
        n_fits,
        sizes=_slot_array_sql("nullif(sum(if({{own}}, n{slot}, 0)), 0)", slots),
        squares=_slot_array_sql("sum(if({{own}}, c{slot} * c{slot}, 0))", slots),
    )
    cluster_sizes: SlotValues = [[None] * len(codes) for _ in range(n_fits)]
    squared_norms: SlotValues = [[None] * len(codes) for _ in range(n_fits)]
    for row in fit_metrics:
        cluster_sizes[row.fit] = row.sizes
        squared_norms[row.fit] = [
            n and sum_sq / n**2 for n, sum_sq in zip(row.sizes, row.squares)
        ]
    means_df = staged_sums.frame.withColumn(
        "sizes", _lookup_by_fit(cluster_sizes)
    ).selectExpr(
        "fit", "term", *(f"zeroifnull(c{s} / sizes[{s}]) AS c{s}" for s in slots)
    )
    return Centroids(
        replace(staged_sums.select(*means_df.columns), frame=means_df),
        squared_norms,
        codes,
    )


def stage_with_fit_metrics(
    df: DataFrame, n_fits: int, **metrics: str
) -> tuple[StagedTable, list[Row]]:
    """Stage ``df`` and compute the metrics for each non-empty ``fit``.

    Each metric is a SQL aggregate in which ``{own}`` is a placeholder for the predicate that
    selects the fit's rows. With few fits, the metrics are observed during the write; with many, a
    separate aggregation afterwards is faster.
    """

    def build_metrics_struct(fit_expr: str, predicate: str) -> Column:
        metric_cols = (
            expr(sql.format(own=predicate)).alias(name) for name, sql in metrics.items()
        )
        return when(
            expr(f"bool_or({predicate})"),
            struct(expr(fit_expr).alias("fit"), *metric_cols),
        )

    if n_fits <= _MAX_OBSERVED_FITS:
        staged = stage(
            df,
            **{
                f"fit{n}": build_metrics_struct(str(n), f"fit = {n}")
                for n in range(n_fits)
            },
        )
        return staged, [row for row in staged.measures.values() if row]
    staged = stage(df)
    fit_metrics = staged.frame.groupBy("fit").agg(build_metrics_struct("fit", "true"))
    return staged, [row for _, row in collect_bounded(fit_metrics, n_fits, "fits")]


def vectors_to_points(vectors: DataFrame) -> DataFrame:
    """Convert vectors to points of a single fit, each with ``copies`` set to 1."""
    return vectors.selectExpr("id", *_ENTRY_COLUMNS, "0 AS fit", "1 AS copies")


def persist_points(points: DataFrame) -> AbstractContextManager[DataFrame]:
    """Cache points for multiple passes, preserving their partitioning.

    TF-IDF vectors are already partitioned by id, so with broadcast centroids they need no shuffle.
    """
    return cached(points)


def measure(points: DataFrame, centres: Centroids) -> DataFrame:
    """Return one row per point with its squared ``distances`` to the centroids of its ``fit``.

    Also adds the ``nearest`` slot and its ``distance``, which are null if there are no centroids.
    """
    joined = skew_join(points, centres.table, ["fit", "term"], "left", uses=points)
    return _assign_points(joined, points, centres)


@contextmanager
def measuring(points: DataFrame) -> Iterator[Callable[[Centroids], DataFrame]]:
    """Yield a function that applies ``measure`` to the same points for successive centroid sets.

    If the centroids are too large to broadcast, hot-key detection and repartitioning of the points
    by term run only once.
    """
    with ExitStack() as stack:

        @cache
        def get_term_joiner() -> Callable[[DataFrame], DataFrame]:
            return stack.enter_context(
                repeated_lookup(stage(points), ["fit", "term"], "left")
            )

        def compute_distances(centres: Centroids) -> DataFrame:
            if is_broadcastable(centres.table):
                return measure(points, centres)
            return _assign_points(
                get_term_joiner()(centres.table.frame), points, centres
            )

        yield compute_distances


def assign_vectors(vectors: DataFrame, centres: Centroids) -> DataFrame:
    """Return ``id, category_code, distance`` for each vector's nearest centroid (nulls if none)."""
    distances = measure(vectors_to_points(vectors), centres)
    return distances.select(
        "id", centres.code_of("nearest").alias("category_code"), "distance"
    )


def assign_stems(df: DataFrame, centres: Centroids) -> DataFrame:
    """Add the ``category_code`` and ``distance`` of the centroid nearest to each row's ``stem``."""
    entries = df.withColumns(
        {"fit": lit(0), "term": col("stem"), "weight": stem_weight()}
    )
    partial_distances = build_slot_array(
        "weight * (weight - 2 * zeroifnull(c{slot}))", centres.slots
    )
    joined = skew_join(entries, centres.table, ["fit", "term"], "left")
    assigned = _with_nearest_centroid(
        joined.withColumn("partial", partial_distances), centres
    ).select(*df.columns, centres.code_of("nearest").alias("category_code"), "distance")
    return assigned.where(lit(bool(centres.present())))


def stem_weight() -> Column:
    """Return the TF-IDF weight in a single-stem vector: 1, or 0 if too short to be a term."""
    return expr("if(length(stem) > 1, 1D, 0D)")


def build_slot_array(template: str, slots: range) -> Column:
    """Build an array with one value per slot from a SQL template with a ``{slot}`` placeholder."""
    return expr(_slot_array_sql(template, slots))


def _slot_array_sql(template: str, slots: range) -> str:
    return f"array({', '.join(template.format(slot=slot) for slot in slots)})"


def _assign_points(
    joined: DataFrame, points: DataFrame, centres: Centroids
) -> DataFrame:
    group_cols = [name for name in points.columns if name not in _ENTRY_COLUMNS]
    partial_distances = build_slot_array(
        "sum(weight * (weight - 2 * zeroifnull(c{slot})))", centres.slots
    )
    return _with_nearest_centroid(
        joined.groupBy(*group_cols).agg(partial_distances.alias("partial")), centres
    )


def _with_nearest_centroid(df: DataFrame, centres: Centroids) -> DataFrame:
    """Add ``|c|^2`` to ``partial`` (``|x|^2 - 2 * dot(x, c)`` per slot) and pick the nearest."""
    when_clauses = "".join(
        f" WHEN distances[{s}] <= least + {TIE_TOLERANCE} THEN {s}"
        for s in centres.slots
    )
    return (
        df.withColumn("lengths", _lookup_by_fit(centres.squared_lengths))
        .withColumn(
            "distances",
            build_slot_array("abs(partial[{slot}] + lengths[{slot}])", centres.slots),
        )
        .selectExpr(
            "* EXCEPT (partial, lengths)",
            "array_min(distances) AS least",
            f"CASE {when_clauses} END AS nearest",
            "distances[nearest] AS distance",
        )
        .drop("least")
    )


def _lookup_by_fit(values: SlotValues) -> Column:
    return from_json(lit(json.dumps(values)), "array<array<double>>")[col("fit")]
