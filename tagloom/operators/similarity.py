"""Exact top-n nearest neighbour search by cosine similarity.

1. Identical vectors are deduplicated, and matched with each other first.
2. Prefix filtering: terms are sorted by ascending document frequency. Two vectors can reach the
   threshold only if the norm of each, from their first shared term on, is at least the threshold
   (Bayardo, Ma and Srikant, "Scaling up all pairs similarity search", WWW 2007). Only such terms
   are indexed, which excludes most frequent terms.
3. A term's posting list stores each vector's *suffix*, its entries from that term on. The dot
   product of two suffixes equals the true cosine on the posting list of their first shared term,
   and is lower on any other.
4. Dot products are computed within each task, which emits only the top neighbours per vector, so
   candidate pairs are never shuffled or stored. Oversized posting lists are split into tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from tagloom.scaling.actions import estimate_task_count
from tagloom.scaling.ranking import top_per_group
from tagloom.scaling.scratch import StagedTable, release_shuffles, stage
from tagloom.scaling.skew import skew_join

BLOCK_SIZE = 32_768

_EPSILON = 1e-9
# Round cosines so that floating-point summation order does not affect tie-breaking.
_DECIMALS = 12
# Posting lists up to this size use one dense matrix product. Longer lists are pruned by norm.
_MOST_PAIRED = 64
# In longer lists, a term is multiplied densely if it occurs in more than 1 in this many suffixes.
_DENSE_THRESHOLD = 24
_PRODUCTS_PER_BATCH = 2**18
_BUCKET_BYTES = 16 * 1024 * 1024
_BUCKETS_PER_TASK = 4
_BYTES_PER_ENTRY = 16


def find_nearest_neighbours(
    vectors: DataFrame, n: int = 5, threshold: float = 0.5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Find up to ``n`` neighbours per vector with a cosine similarity of at least ``threshold``.

    Returns ``id, similar_id, similarity, place``. ``vectors`` must be L2-normalised TF-IDF vectors.
    A tile holds two blocks of about ``block_size`` suffixes. The block size affects how work is
    distributed across tasks, but not the similarities.
    """
    packed = stage(_pack_vectors(vectors)).frame
    release_shuffles(vectors.sparkSession)
    # Among videos with identical vectors, n + 1 are enough to supply any video's neighbours.
    representatives = stage(top_per_group(packed, ["shape"], ["id"], n + 1))
    distinct_vectors = _index_vectors(
        representatives.frame.where("place = 1"), threshold
    )
    vector_ids = distinct_vectors.select("shape", "number")
    id_lookup = representatives.frame.join(vector_ids.frame, "shape")
    id_lookup = stage(id_lookup.selectExpr("number AS other", "id AS similar_id"))
    representatives.remove()

    self_pairs = vector_ids.frame.selectExpr(
        "number", "number AS other", "1D AS similarity"
    )
    similar_pairs = stage(
        _find_top_neighbours(distinct_vectors, n, threshold, block_size).unionByName(
            self_pairs
        )
    ).frame
    release_shuffles(vectors.sparkSession)
    candidates = skew_join(similar_pairs, id_lookup, ["other"], uses=similar_pairs)
    top_candidates = top_per_group(
        candidates, ["number"], [desc("similarity"), "similar_id"], n + 1
    )
    candidate_lists = top_candidates.groupBy("number").agg(
        sort_array(collect_list(struct("place", "similar_id", "similarity"))).alias(
            "best"
        )
    )
    neighbours = F.slice(
        F.filter("best", lambda candidate: candidate["similar_id"] != col("id")), 1, n
    )
    ids = packed.select("id", "shape")
    return (
        skew_join(
            ids, candidate_lists.join(vector_ids.frame, "number"), ["shape"], uses=ids
        )
        .select("id", posexplode(neighbours).alias("position", "other"))
        .selectExpr(
            "id", "other.similar_id", "other.similarity", "position + 1 AS place"
        )
    )


def _pack_vectors(vectors: DataFrame) -> DataFrame:
    """Pack each vector into one row: a 128-bit hash (``shape``) and ``term, weight`` arrays.

    The arrays are sorted rarest term first and omit terms that occur in only one vector. Terms are
    hashed to 64 bits, which is enough because they only need to be unique within a pair of vectors.
    """
    entry = struct("df", xxhash64("term").alias("term"), "tf", "weight")
    grouped = vectors.groupBy("id").agg(
        sort_array(collect_list(entry)).alias("entries")
    )
    hash_parts = (
        F.hex(xxhash64(lit(salt), "entries.term", "entries.tf")) for salt in (1, 2)
    )
    packed = grouped.select(
        "id",
        unhex(concat(*hash_parts)).alias("shape"),
        F.filter("entries", lambda entry: entry["df"] > 1).alias("shared"),
    )
    return packed.select("id", "shape", "shared.term", "shared.weight")


def _index_vectors(distinct_vectors: DataFrame, threshold: float) -> StagedTable:
    """Stage the vectors with a surrogate key, ``number``, that increases with their id.

    ``n_tails`` counts the suffixes whose norm reaches the threshold.
    """
    suffix_count_expr = f"""aggregate(reverse(weight), (0D AS sum, 0 AS n), (tail, w) -> (
                      tail.sum + w * w AS sum,
                      tail.n + int(sqrt(tail.sum + w * w) >= {threshold - _EPSILON}D) AS n)).n"""
    indexed = distinct_vectors.orderBy("id").selectExpr(
        "* EXCEPT (id, place)",
        "monotonically_increasing_id() AS number",
        f"{suffix_count_expr} AS n_tails",
    )
    return stage(
        indexed, n_entries=expr("sum(n_tails * (size(term) - (n_tails - 1) / 2))")
    )


def _find_top_neighbours(
    distinct_vectors: StagedTable, n: int, threshold: float, block_size: int
) -> DataFrame:
    """Return ``number, other, similarity`` for the top ``n`` neighbours of each distinct vector."""
    postings = distinct_vectors.frame.selectExpr(
        "*", "posexplode(slice(term, 1, n_tails)) AS (at, key)"
    )
    skewed_keys = stage(
        postings.groupBy("key").count().where(col("count") > 2 * block_size)
    )
    suffixes = postings.selectExpr(
        "key",
        "number",
        *(
            f"slice({name}, at + 1, size({name})) AS {name}"
            for name in ("term", "weight")
        ),
    )
    # Each pair of blocks in an oversized posting list forms a tile, so any two suffixes share one.
    tiles_expr = """transform(array_remove(sequence(0, n_blocks - 1), block),
                         other -> least(block, other) * n_blocks + greatest(block, other))"""
    n_buckets = (
        int(distinct_vectors.measures["n_entries"] or 0)
        * _BYTES_PER_ENTRY
        // _BUCKET_BYTES
    )
    n_tasks = max(
        estimate_task_count(suffixes.sparkSession, n_buckets * _BUCKET_BYTES),
        n_buckets // _BUCKETS_PER_TASK,
    )
    bucketed = (
        skew_join(suffixes, skewed_keys, ["key"], "left", uses="count")
        .withColumn("n_blocks", ceil(col("count") / block_size))
        .withColumn("block", pmod(xxhash64("number"), col("n_blocks")))
        .selectExpr(
            *suffixes.columns, f"explode(coalesce({tiles_expr}, array(0L))) AS tile"
        )
        .withColumn(
            "bucket", pmod(F.hash("key", "tile"), lit(n_tasks * _BUCKETS_PER_TASK))
        )
        .repartitionById(n_tasks, "bucket")
    )
    bucket_matches = bucketed.groupBy("bucket").applyInArrow(
        lambda bucket: _search_bucket(bucket, n, threshold),
        "number long, other long, similarity double",
    )
    cosines = (
        bucket_matches.repartition(n_tasks, "number")
        .groupBy("number", "other")
        .agg(F.max("similarity").alias("similarity"))
    )
    return top_per_group(cosines, ["number"], [desc("similarity"), "other"], n).drop(
        "place"
    )


def _search_bucket(bucket: pa.Table, n: int, threshold: float) -> pa.Table:
    """Return each vector's top ``n`` neighbours across all tiles in a bucket."""
    bucket = bucket.sort_by([(name, "ascending") for name in ("key", "tile", "number")])
    keys, tiles, vector_ids = (
        bucket[name].to_numpy() for name in ("key", "tile", "number")
    )
    terms, weights = (bucket[name].combine_chunks() for name in ("term", "weight"))
    offsets = terms.offsets.to_numpy()
    rows = terms.value_parent_indices().to_numpy()
    terms = terms.flatten().to_numpy()
    weights = weights.flatten().to_numpy()
    tile_starts = (
        np.flatnonzero((keys[1:] != keys[:-1]) | (tiles[1:] != tiles[:-1])) + 1
    ).tolist()

    matches = [(vector_ids[:0], vector_ids[:0], weights[:0])]
    for start, end in zip([0, *tile_starts], [*tile_starts, len(bucket)]):
        if end - start < 2:
            continue
        tile_vector_ids = vector_ids[start:end]
        entries = slice(offsets[start], offsets[end])
        suffixes = rows[entries] - start, terms[entries], weights[entries]
        for queries, candidates, products in _iter_dot_products(
            *suffixes, threshold - _EPSILON
        ):
            is_match = products >= max(threshold - _EPSILON, np.finfo(float).tiny)
            n_matches = np.count_nonzero(is_match)
            needs_pruning = n_matches > n * len(queries)
            if needs_pruning:
                is_match &= products >= np.partition(products, -n)[:, [-n]] - _EPSILON
            if n_matches:
                query_idx, candidate_idx = np.divmod(
                    np.flatnonzero(is_match), len(candidates)
                )
                pairs = (
                    tile_vector_ids[queries[query_idx]],
                    tile_vector_ids[candidates[candidate_idx]],
                    products[query_idx, candidate_idx],
                )
                matches.append(
                    _select_top_n(*pairs, n, threshold) if needs_pruning else pairs
                )
    top_matches = _select_top_n(*map(np.concatenate, zip(*matches)), n, threshold)
    return pa.table(list(top_matches), ["number", "other", "similarity"])


def _iter_dot_products(
    rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, min_product: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query rows, candidate rows and their matrix of dot products.

    The suffixes are given in coordinate (COO) format, sorted by row. Candidates whose norm is too
    small to reach ``min_product`` may be skipped. A suffix's product with itself is set to 0.
    """
    n_suffixes = rows[-1] + 1
    if n_suffixes <= _MOST_PAIRED:
        unique_terms = np.unique(terms)
        dense = np.zeros((n_suffixes, len(unique_terms)))
        dense[rows, unique_terms.searchsorted(terms)] = weights
        products = dense @ dense.T
        all_rows = np.arange(n_suffixes)
        products[all_rows, all_rows] = 0
        yield all_rows, all_rows, products
        return

    _, columns, term_counts = np.unique(terms, return_inverse=True, return_counts=True)
    is_shared = term_counts > 1
    is_dense = term_counts > max(n_suffixes / _DENSE_THRESHOLD, 1)
    norms = np.sqrt(np.bincount(rows, weights * weights * is_shared[columns]))
    norm_order = np.argsort(-norms, kind="stable")
    norms = norms[norm_order]
    rows = np.argsort(norm_order)[rows]

    dense_idx = np.flatnonzero(is_dense[columns])
    dense = np.zeros((n_suffixes, np.count_nonzero(is_dense)))
    dense[rows[dense_idx], np.cumsum(is_dense)[columns[dense_idx]] - 1] = weights[
        dense_idx
    ]

    sparse_idx = np.flatnonzero((is_shared & ~is_dense)[columns])
    sparse_idx = sparse_idx[np.argsort(rows[sparse_idx], kind="stable")]
    rows = rows[sparse_idx]
    term_offsets = columns[sparse_idx] * n_suffixes
    weights = weights[sparse_idx]
    posting_order = np.argsort(term_offsets + rows)
    postings = (term_offsets + rows)[posting_order]

    start = 0
    while start < n_suffixes and (
        n_candidates := np.count_nonzero(norms * norms[start] >= min_product)
    ):
        end = min(n_suffixes, start + _PRODUCTS_PER_BATCH // n_candidates + 1)
        products = dense[start:end] @ dense[:n_candidates].T
        batch_idx = np.arange(*rows.searchsorted([start, end]))
        posting_starts = postings.searchsorted(term_offsets[batch_idx])
        counts = (
            postings.searchsorted(term_offsets[batch_idx] + n_candidates)
            - posting_starts
        )
        query_idx = np.repeat(batch_idx, counts)
        pair_offsets = counts.cumsum() - counts
        candidate_idx = posting_order[
            np.repeat(posting_starts - pair_offsets, counts) + np.arange(len(query_idx))
        ]
        flat_idx = (rows[query_idx] - start) * n_candidates + rows[candidate_idx]
        np.add.at(
            products.ravel(), flat_idx, weights[query_idx] * weights[candidate_idx]
        )
        diagonal = np.arange(start, min(end, n_candidates))
        products[diagonal - start, diagonal] = 0
        yield norm_order[start:end], norm_order[:n_candidates], products
        start = end


def _select_top_n(
    vector_ids: np.ndarray,
    neighbour_ids: np.ndarray,
    products: np.ndarray,
    n: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each vector's top ``n`` distinct neighbours at or above the threshold.

    Ties are broken by the lowest neighbour id.
    """
    cosines = np.minimum(products.round(_DECIMALS), 1)
    order = np.lexsort([-cosines, neighbour_ids, vector_ids])
    is_first = (
        np.diff(vector_ids[order], prepend=-1)
        | np.diff(neighbour_ids[order], prepend=-1)
    ) != 0
    selected = order[is_first & (cosines[order] >= threshold)]
    selected = selected[np.lexsort([-cosines[selected], vector_ids[selected]])]
    selected = selected[
        np.arange(len(selected))
        - vector_ids[selected].searchsorted(vector_ids[selected])
        < n
    ]
    return vector_ids[selected], neighbour_ids[selected], cosines[selected]
