"""Sparse points packed into blocks that stay cached on executors while centroids are shuffled.

Points are hash-partitioned by id into *blocks*, and terms into the same number of *shards*;
``part`` is the partition id of both. To compute means, each block sends each shard its partial sums
for that shard's terms. To compute distances, each shard sends each block the centroid coordinates
of only the terms in that block. An iteration therefore shuffles each term once per block, never
shuffles points, and needs no broadcast, regardless of vocabulary size.

Cluster assignments (*slots*) have one row per block and ``fit``, with the ``slots`` array in the
same order as the block's ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    pmod,
    row_number,
    shiftleft,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.operators.centres import TIE_TOLERANCE, Centroids, centroids_from_sums
from tagloom.scaling.scratch import StagedTable, cached, stage
from tagloom.scaling.skew import skew_join

SLOTS_SCHEMA = "part int, fit int, slots array<int>"

_BLOCKS_SCHEMA = (
    "part int, ids array<string>, lengths binary, columns binary, weights binary,"
    " places array<binary>"
)
_FEWEST_ENTRIES = 100_000
_MAX_ENTRIES = 4_000_000
_MAX_COORDINATES = 48_000_000
_POSITION_BITS = 32


@dataclass(frozen=True)
class BlockDistances:
    """Squared distances from one block's points to one fit's centroids.

    ``distances`` is indexed by slot, then point, and is inf for slots without a centroid.
    """

    part: int
    fit: int
    ids: pa.Array
    slots: np.ndarray
    distances: np.ndarray

    def nearest(self) -> np.ndarray:
        """Return each point's nearest slot, breaking ties by lowest slot."""
        return (
            (self.distances <= self.distances.min(axis=0) + TIE_TOLERANCE)
            .argmax(axis=0)
            .astype(np.int32)
        )

    def distances_to(self, slots: np.ndarray) -> np.ndarray:
        """Return each point's squared distance to its slot in ``slots``."""
        return self.distances[slots, np.arange(len(slots))]


@dataclass(frozen=True)
class PointBlocks:
    """Point ``blocks`` and term ``shards``. A shard holds terms and each block's term indices."""

    blocks: DataFrame
    shards: DataFrame
    n_parts: int

    def slots_of(self, assignments: DataFrame) -> DataFrame:
        """Build per-block slot arrays from one ``id, fit, slot`` row per point and fit."""
        ordered_slots = sort_array(collect_list(struct("id", "slot")))["slot"]
        return assignments.groupBy(_hash_partition_id("id", self.n_parts), "fit").agg(
            ordered_slots.alias("slots")
        )

    def means(
        self, slots: DataFrame, codes: Sequence[int], n_fits: int = 1
    ) -> Centroids:
        """Compute the mean of the points in each fit and slot."""
        k = len(codes)

        def emit_partial_sums(block: dict, block_slots: pa.Table) -> Iterator[dict]:
            lengths, columns, weights = _unpack_entries(block)
            shard_ends = np.cumsum(
                [len(_unpack_array(indices, np.int32)) for indices in block["places"]]
            )
            for fit, slot_list in zip(
                block_slots["fit"].to_pylist(), block_slots["slots"]
            ):
                point_slots = slot_list.values.to_numpy()
                sums = np.bincount(
                    columns * k + np.repeat(point_slots, lengths),
                    weights,
                    shard_ends[-1] * k,
                )
                sizes = np.bincount(point_slots, minlength=k)
                for shard_id, shard_sums in enumerate(
                    np.split(sums, shard_ends[:-1] * k)
                ):
                    if len(shard_sums):
                        yield _build_message(shard_id, fit, block, shard_sums) | {
                            "sizes": [sizes]
                        }
                        sizes = np.zeros_like(sizes)

        def merge_partial_sums(shard: dict, messages: pa.Table) -> Iterator[dict]:
            terms = shard["terms"].values
            routes = _unpack_routes(shard)
            for fit in set(messages["fit"].to_pylist()):
                fit_messages = _filter_by_fit(messages, fit).sort_by("sender")
                sums = np.zeros((len(terms), k))
                sizes = np.zeros((len(terms), k), np.int64)
                for sender, payload in zip(
                    fit_messages["sender"].to_pylist(), fit_messages["piece"]
                ):
                    sums[routes[sender]] += _unpack_array(payload).reshape(-1, k)
                sizes[0] = np.sum(fit_messages["sizes"].to_pylist(), axis=0)
                values = np.full(len(terms), fit), terms, *sums.T, *sizes.T
                yield dict(zip(column_types, values))

        column_types = {"fit": "int", "term": "string"}
        column_types |= {f"c{s}": "double" for s in range(k)} | {
            f"n{s}": "long" for s in range(k)
        }
        message_schema = (
            "part int, fit int, sender int, piece binary, sizes array<long>"
        )
        partial_sums = self._beside(
            self.blocks.drop("ids"), slots, emit_partial_sums, message_schema
        )
        term_sums = self._beside(
            self.shards,
            partial_sums,
            merge_partial_sums,
            ", ".join(map(" ".join, column_types.items())),
        )
        return centroids_from_sums(term_sums, codes, n_fits)

    def measure(
        self,
        centres: Centroids,
        build_output: Callable[[BlockDistances], dict],
        schema: str,
        slots: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``build_output`` to each block's distances, for each fit that has a centroid."""
        coordinate_cols = [f"c{slot}" for slot in centres.slots]
        squared_norms = {
            fit: [math.inf if norm is None else norm for norm in norms]
            for fit, norms in enumerate(centres.squared_lengths)
            if centres.present(fit)
        }

        def emit_coordinates(shard: dict, shard_centroids: pa.Table) -> Iterator[dict]:
            terms = shard["terms"].values
            routes = _unpack_routes(shard)
            for fit in squared_norms:
                fit_centroids = _filter_by_fit(shard_centroids, fit)
                aligned = fit_centroids.select(coordinate_cols).take(
                    pc.index_in(terms, fit_centroids["term"].combine_chunks())
                )
                coordinates = np.array(
                    [column.fill_null(0).to_numpy() for column in aligned.columns]
                )
                for block_id, indices in routes.items():
                    yield _build_message(block_id, fit, shard, coordinates[:, indices])

        def compute_distances(block: dict, messages: pa.Table) -> Iterator[dict]:
            lengths, columns, weights = _unpack_entries(block)
            offsets = np.cumsum(lengths) - lengths
            point_sq_norms = np.add.reduceat(weights * weights, offsets)
            for fit, centroid_sq_norms in squared_norms.items():
                fit_messages = _filter_by_fit(messages, fit).sort_by("sender")
                chunks = [
                    _unpack_array(p).reshape(len(coordinate_cols), -1)
                    for p in fit_messages["piece"].drop_null()
                ]
                dot_products = [
                    np.add.reduceat(c[columns] * weights, offsets)
                    for c in np.hstack(chunks)
                ]
                distances = np.abs(
                    point_sq_norms
                    - 2 * np.array(dot_products)
                    + np.c_[centroid_sq_norms]
                )
                assigned_slots = pc.list_flatten(fit_messages["slots"]).to_numpy()
                part = block["part"].as_py()
                ids = block["ids"].values
                yield build_output(
                    BlockDistances(part, fit, ids, assigned_slots, distances)
                )

        centroid_rows = centres.table.frame.select(
            _hash_partition_id("term", self.n_parts), "fit", "term", *coordinate_cols
        )
        block_inputs = self._beside(
            self.shards,
            centroid_rows,
            emit_coordinates,
            "part int, fit int, sender int, piece binary",
        )
        block_inputs = block_inputs.withColumn("slots", lit(None).cast("array<int>"))
        if slots is not None:
            block_inputs = block_inputs.unionByName(slots, allowMissingColumns=True)
        return self._beside(
            self.blocks.drop("places"), block_inputs, compute_distances, schema
        )

    def _beside(
        self,
        cached_df: DataFrame,
        rows: DataFrame,
        kernel: Callable[[dict, pa.Table], Iterator[dict]],
        schema: str,
    ) -> DataFrame:
        """Cogroup ``rows`` with the cached row of their ``part`` and apply ``kernel`` to both."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def apply_kernel(cached_group: pa.Table, shuffled_group: pa.Table) -> pa.Table:
            if not len(cached_group):
                return arrow_schema.empty_table()
            results = kernel(
                {name: cached_group[name][0] for name in cached_group.column_names},
                shuffled_group,
            )
            return pa.Table.from_batches(
                [pa.record_batch(r, arrow_schema) for r in results], arrow_schema
            )

        repartitioned = rows.repartitionById(self.n_parts, "part")
        return (
            cached_df.groupBy("part")
            .cogroup(repartitioned.groupBy("part"))
            .applyInArrow(apply_kernel, schema)
        )


@contextmanager
def in_blocks(points: StagedTable, n_centres: int) -> Iterator[PointBlocks]:
    """Pack and cache ``id, term, weight`` rows in blocks sized for ``n_centres`` centroids."""
    n_cores = points.frame.sparkSession.sparkContext.defaultParallelism
    max_entries = min(_MAX_ENTRIES, _MAX_COORDINATES // n_centres)
    n_waves = math.ceil(points.n_rows / max_entries / n_cores)
    n_parts = (
        min(
            n_waves * n_cores,
            math.ceil(points.n_rows / min(max_entries, _FEWEST_ENTRIES)),
        )
        or 1
    )

    term_index = row_number().over(Window.partitionBy("part").orderBy("term")) - 1
    terms = stage(
        points.frame.groupBy("term")
        .count()
        .select("*", _hash_partition_id("term", n_parts))
        .withColumn(
            "key", shiftleft(col("part").cast("long"), _POSITION_BITS) + term_index
        )
    )
    entries = skew_join(
        points.frame, terms.select("term", "key", "count"), ["term"], uses="count"
    )
    packed = (
        entries.select(_hash_partition_id("id", n_parts), "id", "key", "weight")
        .repartitionById(n_parts, "part")
        .mapInArrow(
            lambda batches: _pack_partition(list(batches), n_parts), _BLOCKS_SCHEMA
        )
    )
    with cached(packed.repartitionById(n_parts, "part")) as blocks:
        routes = (
            blocks.selectExpr("part AS block", "posexplode(places) AS (shard, held)")
            .where("length(held) > 0")
            .groupBy(col("shard").alias("part"))
            .agg(collect_list(struct("block", "held")).alias("routes"))
        )
        shard_terms = terms.frame.groupBy("part").agg(
            expr("sort_array(collect_list(term)) AS terms")
        )
        joined = shard_terms.join(routes.hint("merge"), "part")
        with cached(joined.repartitionById(n_parts, "part")) as shards:
            yield PointBlocks(blocks, shards, n_parts)
    terms.remove()


def _pack_partition(
    batches: list[pa.RecordBatch], n_parts: int
) -> Iterator[pa.RecordBatch]:
    """Pack one partition's entries into a single ``_BLOCKS_SCHEMA`` row.

    The sparse matrix columns are ordered by shard, then by term index within the shard.
    """
    if not batches:
        return
    entries = pa.Table.from_batches(batches)
    ids = entries["id"].unique().sort(null_placement="at_start")
    keys = entries["key"].unique().sort()
    rows = pc.index_in(entries["id"], ids).to_numpy()
    columns = pc.index_in(entries["key"], keys).to_numpy()
    order = np.argsort(rows.astype(np.int64) * len(keys) + columns)
    shard_ids, term_indices = np.divmod(keys.to_numpy(), 2**_POSITION_BITS)
    indices_by_shard = np.split(
        term_indices.astype(np.int32), np.searchsorted(shard_ids, range(1, n_parts))
    )
    yield pa.record_batch(
        {
            "part": batches[0]["part"][:1],
            "ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "lengths": [np.bincount(rows).astype(np.int32).tobytes()],
            "columns": [columns[order].tobytes()],
            "weights": [entries["weight"].to_numpy()[order].tobytes()],
            "places": [[indices.tobytes() for indices in indices_by_shard]],
        }
    )


def _unpack_entries(block: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each point's entry count, and each entry's column index and weight."""
    columns = _unpack_array(block["columns"], np.int32).astype(np.intp)
    return (
        _unpack_array(block["lengths"], np.int32),
        columns,
        _unpack_array(block["weights"]),
    )


def _unpack_routes(shard: dict) -> dict[int, np.ndarray]:
    return {
        route["block"].as_py(): _unpack_array(route["held"], np.int32)
        for route in shard["routes"]
    }


def _build_message(part: int, fit: int, sender: dict, values: np.ndarray) -> dict:
    return {
        "part": [part],
        "fit": [fit],
        "sender": [sender["part"]],
        "piece": [values.tobytes()],
    }


def _unpack_array(value: pa.BinaryScalar, dtype: type = np.float64) -> np.ndarray:
    return np.frombuffer(value.as_buffer(), dtype)


def _filter_by_fit(rows: pa.Table, fit: int) -> pa.Table:
    return rows.filter(pc.equal(rows["fit"], fit))


def _hash_partition_id(name: str, n_parts: int) -> Column:
    return pmod(F.hash(name), lit(n_parts)).alias("part")
