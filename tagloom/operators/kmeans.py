"""K-means on sparse points with an unbounded vocabulary.

MLlib keeps dense centroids in one process, so it needs a bounded number of dimensions. It is used
to generate initializations in a fixed-size hashed feature space. Lloyd's algorithm then runs each
one to convergence on the original terms, and the fit with the lowest cost on those terms is chosen.
Vectors, which far outnumber their terms, are packed into blocks that are never reshuffled. When
there are about as many points as terms, plain joins are used instead.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml import Model
from pyspark.ml.clustering import BisectingKMeans, KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    from_json,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
)

from tagloom.operators import centres as centre_ops
from tagloom.operators.centres import Centroids
from tagloom.operators.point_blocks import (
    SLOTS_SCHEMA,
    BlockDistances,
    PointBlocks,
    in_blocks,
)
from tagloom.scaling.actions import run_concurrently
from tagloom.scaling.scratch import StagedTable, cached, stage
from tagloom.sources.schemas import build_struct

HASHED_DIMENSIONS = 2**14
# A fit has converged when at most this fraction of its points is closer to another centroid.
CONVERGENCE_TOLERANCE = 0.005

_POINTS_PER_PARTITION = 100_000
_MIN_PARTITIONS = 8
_ITERATIONS_PER_SPLIT = 8
_EPSILON = 1e-9

_BLOCK_PROGRESS_SCHEMA = (
    f"{SLOTS_SCHEMA}, moved array<int>, n_moving long, cost double, used array<int>,"
    " farthest struct<level: long, id: string, part: int, place: int>"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KMeansOptions:
    """K-means parameters. The same points and options give the same clusters under any partitioning."""

    k: int = 4
    seed: int = 0
    n_starts: int = 3
    max_iterations: int = 1000

    def __post_init__(self) -> None:
        if min(self.k, self.n_starts, self.max_iterations) < 1:
            raise ValueError("k, n_starts and max_iterations must be at least 1")


@dataclass(frozen=True)
class KMeansFits:
    """Results of several fits. ``members`` has ``id, fit, slot`` and the ``distance`` to the centroid."""

    members: DataFrame
    centres: Centroids
    costs: Sequence[float]

    def best(self) -> tuple[DataFrame, DataFrame]:
        """Return the lowest-cost fit's ``id, category_code, distance`` and its centroids in storage format."""
        fit = argmin_cost(self.costs)
        members = self.members.where(col("fit") == fit)
        return members.selectExpr(
            "id", "slot AS category_code", "distance"
        ), self.centres.rows(fit)


def argmin_cost(costs: Sequence[float]) -> int:
    """Return the index of the lowest cost. Ties within floating-point tolerance go to the first."""
    return next(
        index for index, cost in enumerate(costs) if cost <= min(costs) * (1 + _EPSILON)
    )


def cluster_vectors(vectors: DataFrame, options: KMeansOptions) -> KMeansFits:
    """Cluster sparse vectors, weighting each one equally."""
    points = stage(
        vectors.select("id", "term", "weight", "is_first"),
        n_points=count_if("is_first"),
    )
    # Sparse vectors are nearly equidistant, so a centroid initialized on one of them tends to
    # stay there. Bisecting k-means initializes from cluster means instead.
    bisecting = BisectingKMeans(maxIter=_ITERATIONS_PER_SPLIT)
    slots, _ = mllib_fits(
        points.frame, points.measures["n_points"], _hash_features, bisecting, options
    )
    with in_blocks(points, options.k * options.n_starts) as blocks:
        fits = _run_lloyd_on_blocks(blocks, blocks.slots_of(slots), options)
    points.remove()
    return fits


def run_lloyd(
    points: DataFrame,
    initial_members: DataFrame,
    k_per_fit: Sequence[int],
    max_iterations: int,
) -> KMeansFits:
    """Run Lloyd's algorithm on several fits at once.

    ``initial_members`` holds the points once per ``fit``, each with its initial ``slot``, and
    ``k_per_fit`` is the number of clusters in each fit. An empty cluster is reseeded with the point
    farthest from its centroid, so all k clusters are used if there are k distinct points. Each
    iteration removes the staged tables of the previous one.
    """
    slots = initial_members.where("is_first").select("id", "fit", "slot")
    points_per_fit = points.withColumn("fit", explode(lit(list(range(len(k_per_fit))))))
    members = initial_members
    reseeded = {}
    stale_tables = ()
    with centre_ops.measuring(points_per_fit) as compute_distances:
        for _ in range(max_iterations):
            centres = centre_ops.means(members, range(max(k_per_fit)), len(k_per_fit))
            point_distances = compute_distances(centres).join(
                slots.hint("shuffle_hash"), ["id", "fit"]
            )
            evaluated, progress = _evaluate_assignments(point_distances, len(k_per_fit))
            for table in stale_tables:
                table.remove()
            stale_tables = centres.table, evaluated

            converged, reseeded = _find_converged_and_reseeded(
                progress, reseeded, k_per_fit
            )
            if len(converged) == len(progress):
                break
            slots = evaluated.frame.select(
                "id", "fit", _next_slot(converged, reseeded).alias("slot")
            )
            members = points.join(slots.hint("shuffle_hash"), "id")
        else:
            log.warning("k-means has not settled after %d iterations", max_iterations)
    costs = {row.fit: row.cost for row in progress}
    return KMeansFits(
        evaluated.frame, centres, [costs.get(fit, 0.0) for fit in range(len(k_per_fit))]
    )


def refine_centroids(
    vectors: DataFrame, stored_centres: DataFrame, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Update stored centroids to the means of their points for a fixed number of iterations.

    A centroid with no points is left unchanged. Returns ``id, first_code, category_code, distance``
    and the final centroids in storage format.
    """

    def assign_nearest(block: BlockDistances) -> dict:
        return {"part": [block.part], "fit": [block.fit], "slots": [block.nearest()]}

    def get_final_assignments(block: BlockDistances) -> dict:
        final_slots = block.nearest()
        distance = block.distances_to(final_slots)
        return {
            "id": block.ids,
            "first": block.slots,
            "last": final_slots,
            "distance": distance,
        }

    centres = centre_ops.centroids_from_rows(stored_centres)
    points = stage(vectors.select("id", "term", "weight"))
    with in_blocks(points, len(centres.codes)) as blocks:
        slots = initial_slots = stage(
            blocks.measure(centres, assign_nearest, SLOTS_SCHEMA)
        ).frame
        for _ in range(iterations):
            updated = blocks.means(slots, centres.codes)
            if not updated.present():
                break
            previous, centres = centres, _retain_empty_centroids(updated, centres)
            previous.table.remove()
            slots = blocks.measure(centres, assign_nearest, SLOTS_SCHEMA)
        schema = "id string, first int, last int, distance double"
        members = stage(
            blocks.measure(centres, get_final_assignments, schema, initial_slots)
        ).frame
    points.remove()
    assignments = members.select(
        "id", centres.code_of("first"), centres.code_of("last"), "distance"
    )
    return (
        assignments.toDF("id", "first_code", "category_code", "distance"),
        centres.rows(),
    )


def mllib_fits(
    points: DataFrame,
    n_points: int,
    vectorize: Callable[[DataFrame], DataFrame],
    estimator: KMeans | BisectingKMeans,
    options: KMeansOptions,
) -> tuple[DataFrame, list[float]]:
    """Fit one MLlib model per initialization and return ``id, fit, slot`` and the training costs.

    ``vectorize`` must convert the points to ``id, vector`` of a fixed dimension without changing
    their partitioning. The costs are measured in that feature space.
    """
    if n_points == 0 or options.k == 1:
        zero_slots = posexplode(lit([0] * options.n_starts)).alias("fit", "slot")
        return (
            points.select("id").distinct().select("id", zero_slots),
            [0.0] * options.n_starts,
        )
    # MLlib samples by position, so partitioning and row order must depend only on the data.
    n_partitions = max(_MIN_PARTITIONS, math.ceil(n_points / _POINTS_PER_PARTITION))
    vectors = vectorize(points.repartition(n_partitions, "id")).sortWithinPartitions(
        "id"
    )
    estimator.setParams(featuresCol="vector", predictionCol="slot", k=options.k)

    def fit_model(start: int) -> Model:
        # Given a projection, MLlib caches the vectors as objects instead of deserializing them each pass.
        seed = options.seed * options.n_starts + start
        return estimator.fit(vectors.select("vector"), {estimator.seed: seed})

    with cached(vectors):
        fit_tasks = [partial(fit_model, start) for start in range(options.n_starts)]
        models = run_concurrently(vectors.sparkSession, fit_tasks)
        predictions = vectors
        for fit, model in enumerate(models):
            predictions = model.transform(predictions).withColumnRenamed(
                "slot", f"slot{fit}"
            )
        slots = posexplode(array(*predictions.columns[-len(models) :])).alias(
            "fit", "slot"
        )
        costs = [model.summary.trainingCost for model in models]
        return stage(predictions.select("id", slots)).frame, costs


def _hash_features(points: DataFrame) -> DataFrame:
    index = pmod(F.hash("term"), lit(HASHED_DIMENSIONS)).alias("index")
    # Integer thousandths are precise enough for initialization, and much faster to serialize and parse.
    entries = points.groupBy("id", index).agg(
        expr("int(rint(1000 * sum(weight))) AS value")
    )
    sorted_entries = sort_array(collect_list(struct("index", "value")))
    entries_by_id = entries.groupBy("id").agg(sorted_entries.alias("cells"))
    sparse_expr = (
        f"struct(0 AS type, {HASHED_DIMENSIONS} AS size,"
        " cells.index AS indices, cells.value AS values)"
    )
    # A JSON round trip is the only way to build a sparse vector from arrays without leaving the JVM.
    parsed = from_json(
        expr(f"to_json(struct({sparse_expr} AS vector))"),
        build_struct(vector=VectorUDT()),
    )
    return entries_by_id.select("id", parsed["vector"].alias("vector"))


def _run_lloyd_on_blocks(
    blocks: PointBlocks, initial_slots: DataFrame, options: KMeansOptions
) -> KMeansFits:
    """Block-based version of ``run_lloyd``. Converged fits are skipped in later iterations."""
    k_per_fit = [options.k] * options.n_starts
    codes = range(options.k)
    evaluated = stage(initial_slots)
    converged = []
    reseeded = {}
    slots = evaluated.frame
    for _ in range(options.max_iterations):
        centres = blocks.means(slots, codes, len(k_per_fit))
        block_progress = blocks.measure(
            centres, _compute_block_progress, _BLOCK_PROGRESS_SCHEMA, slots
        )
        if converged:
            block_progress = block_progress.unionByName(
                evaluated.frame.where(col("fit").isin(converged))
            )
        stale_tables = centres.table, evaluated
        evaluated, progress = centre_ops.stage_with_fit_metrics(
            block_progress,
            len(k_per_fit),
            is_settled="sum(if({own}, n_moving, 0))"
            f" <= {CONVERGENCE_TOLERANCE}D * sum(if({{own}}, size(slots), 0))",
            cost="sum(if({own}, cost, 0))",
            slots="array_distinct(flatten(collect_set(if({own}, used, NULL))))",
            farthest="max(if({own}, farthest, NULL))",
        )
        for table in stale_tables:
            table.remove()

        converged, reseeded = _find_converged_and_reseeded(
            progress, reseeded, k_per_fit
        )
        if len(converged) == len(progress):
            break
        unconverged = evaluated.frame.where(~col("fit").isin(converged))
        slots = unconverged.select(
            "part", "fit", _next_block_slots(reseeded).alias("slots")
        )
    else:
        log.warning(
            "k-means has not settled after %d iterations", options.max_iterations
        )

    slots = evaluated.frame.select("part", "fit", "slots")
    centres = blocks.means(slots, codes, len(k_per_fit))
    schema = "id string, fit int, slot int, distance double"
    members = stage(blocks.measure(centres, _get_block_assignments, schema, slots))
    evaluated.remove()
    costs = {row.fit: row.cost for row in progress}
    return KMeansFits(
        members.frame, centres, [costs.get(fit, 0.0) for fit in range(len(k_per_fit))]
    )


def _compute_block_progress(block: BlockDistances) -> dict:
    """Return one ``_BLOCK_PROGRESS_SCHEMA`` row. ``moved`` has each point's slot after reassignment."""
    nearest = block.nearest()
    distances = block.distances_to(block.slots)
    should_reassign = distances - block.distances_to(nearest) > _EPSILON
    quantized = np.floor(distances / _EPSILON)
    farthest_idx = int(np.flatnonzero(quantized == quantized.max())[-1])
    farthest = (
        int(quantized[farthest_idx]),
        block.ids[farthest_idx].as_py(),
        block.part,
        farthest_idx,
    )
    row = {
        "part": block.part,
        "fit": block.fit,
        "slots": block.slots,
        "moved": np.where(should_reassign, nearest, block.slots),
        "n_moving": np.count_nonzero(should_reassign),
        "cost": distances.sum(),
        "used": np.unique(block.slots),
        "farthest": farthest if distances[farthest_idx] > _EPSILON else None,
    }
    return {name: [value] for name, value in row.items()}


def _get_block_assignments(block: BlockDistances) -> dict:
    fits = np.full_like(block.slots, block.fit)
    distances = block.distances_to(block.slots)
    return {"id": block.ids, "fit": fits, "slot": block.slots, "distance": distances}


def _next_block_slots(reseeded: dict[int, tuple[Row, int]]) -> Column:
    slots = col("moved")
    for fit, (point, empty_slot) in reseeded.items():
        reseeded_slots = expr(
            f"transform(moved, (s, at) -> if(at = {point.place}, {empty_slot}, s))"
        )
        slots = when(
            expr(f"fit = {fit} AND part = {point.part}"), reseeded_slots
        ).otherwise(slots)
    return slots


def _find_converged_and_reseeded(
    progress: list[Row], previously_reseeded: dict, k_per_fit: Sequence[int]
) -> tuple[list[int], dict]:
    """Return the converged fits, and a ``(point, slot)`` to reseed each stable fit with an empty cluster."""
    # Duplicates of a reseeded point follow it one iteration later, so wait even if within tolerance.
    stable_fits = [
        row for row in progress if row.is_settled and row.fit not in previously_reseeded
    ]
    reseeded = {
        row.fit: (row.farthest, min(set(range(k_per_fit[row.fit])) - set(row.slots)))
        for row in stable_fits
        if len(row.slots) < k_per_fit[row.fit] and row.farthest is not None
    }
    return [row.fit for row in stable_fits if row.fit not in reseeded], reseeded


def _evaluate_assignments(
    point_distances: DataFrame, n_fits: int
) -> tuple[StagedTable, list[Row]]:
    """Stage each point's ``distance`` to its centroid, and the ``better`` slot if another is closer.

    Also returns each fit's convergence flag, cost, non-empty slots and farthest point.
    """
    evaluated = point_distances.selectExpr(
        "id",
        "fit",
        "slot",
        "copies",
        f"if(distances[slot] - distance > {_EPSILON}, nearest, NULL) AS better",
        "distances[slot] AS distance",
    )
    distance_key = (
        f"if(distance > {_EPSILON}, struct(floor(distance / {_EPSILON}), id), NULL)"
    )
    n_reassigned = "sum(if({own} AND better IS NOT NULL, copies, 0))"
    return centre_ops.stage_with_fit_metrics(
        evaluated,
        n_fits,
        is_settled=f"{n_reassigned} <= {CONVERGENCE_TOLERANCE}D * sum(if({{own}}, copies, 0))",
        cost="sum(if({own}, copies * distance, 0))",
        slots="collect_set(if({own}, slot, NULL))",
        farthest=f"max(if({{own}}, {distance_key}, NULL)).id",
    )


def _next_slot(converged: list[int], reseeded: dict[int, tuple[str, int]]) -> Column:
    slot = coalesce(when(~col("fit").isin(converged), col("better")), "slot")
    for fit, (point_id, empty_slot) in reseeded.items():
        slot = when(
            (col("fit") == fit) & (col("id") == point_id), empty_slot
        ).otherwise(slot)
    return slot


def _retain_empty_centroids(moved: Centroids, previous: Centroids) -> Centroids:
    empty_codes = previous.present() - moved.present()
    if not empty_codes:
        return moved
    return centre_ops.centroids_from_rows(
        moved.rows().unionByName(
            previous.rows().where(col("category_code").isin(empty_codes))
        )
    )
