"""Near-duplicate detection with an exact self-join on the Jaccard similarity of word shingles.

1. Filter out documents with too many corpus-unique shingles to match any other document.
2. Deduplicate identical shingle sets, keeping the smallest id as the representative.
3. Apply prefix filtering: with shingles sorted rarest first, similar sets share a prefix shingle.
   The sets in that shingle's posting list form a *cell*; lists with the same first member share a
   cell. The smaller of two similar sets has that shingle in an even shorter prefix, which makes it
   an *anchor* of the cell.
4. Run a T-occurrence search in each cell to find the sets that reach the required overlap. A cell
   too large for one task is searched in chunks, then across chunks for the remaining pairs.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tagloom.llm.batches import map_texts
from tagloom.llm.divide_skip import find_similar_pairs
from tagloom.llm.hashing import hash_ngrams, tokenize_whitespace
from tagloom.llm.ragged import RaggedArray
from tagloom.llm.recurrence import find_duplicate_key_records
from tagloom.llm.rows import skew_safe_join, estimate_word_count, sanitize_text
from tagloom.operators.graphs import find_connected_components
from tagloom.scaling.ranking import first_per_group
from tagloom.scaling.scratch import StagedTable, release_shuffles, stage
from tagloom.scaling.skew import skew_join, join_pair_endpoints

# Shingles that occur in at most this many sets are treated as equally rare and ordered by hash.
_RARE_SHINGLE_THRESHOLD = 8


@dataclass(frozen=True)
class JoinSettings:
    """Shingle size, similarity threshold, and per-task limits on shingles and sets."""

    shingle_words: int = 5
    min_percent: int = 80
    cell_shingles: int = 500_000
    cell_sets: int = 1_000

    def __post_init__(self) -> None:
        if not 1 <= self.min_percent <= 100:
            raise ValueError("min_percent must be from 1 to 100")
        if min(self.shingle_words, self.cell_shingles, self.cell_sets) < 1:
            raise ValueError("shingles and cells must have a positive size")


def near_duplicate_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component of the similarity graph.

    Text is ASCII-lowercased and split on ASCII whitespace. A text shorter than one shingle yields
    a single shingle; a null or blank text yields none and matches nothing. Rows that share an id
    are treated as one document. A row with a null id has a null component. Other columns are
    ignored, and empty input returns no rows.
    """
    sets = _stage_shingle_sets(docs, settings)
    spanning_edges = _find_similarity_edges(
        _filter_linkable_sets(sets), settings, merge=True
    ).select("a", "b")
    rows = sets.frame.select("doc_id", "n_shingles")
    return _add_component_ids(
        rows, _find_exact_duplicate_edges(sets).unionByName(spanning_edges)
    )


def find_groups_with_link_counts(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Like ``near_duplicate_groups``, plus ``n_links``: the number of other similar rows.

    Exact duplicates are counted without enumerating their pairs, but every similar pair of distinct
    sets must be found, which costs more than finding components alone. Duplicate rows count as
    similar to each other; a row with a null id matches nothing.
    """
    sets = _stage_shingle_sets(docs, settings)
    set_key = when(col("doc_id").isNotNull(), xxhash64("fingerprint")).alias("set_key")
    set_aggs = F.min("doc_id").alias("first"), count("*").alias("n")
    set_stats = stage(_filter_linkable_sets(sets).groupBy(set_key).agg(*set_aggs))
    # One id may have several texts, so the search identifies each set by its key instead.
    edges = _find_similarity_edges(
        _filter_linkable_sets(sets).withColumn("doc_id", set_key), settings, merge=False
    )
    pairs = stage(
        join_pair_endpoints(edges.select("a", "b").distinct(), set_stats, "set_key")
    ).frame

    near_counts = pairs.selectExpr("stack(2, a, n_b, b, n_a) AS (set_key, n)")
    exact_counts = set_stats.frame.where("n > 1").selectExpr("set_key", "n - 1")
    link_counts = (
        near_counts.union(exact_counts)
        .groupBy("set_key")
        .agg(F.sum("n").alias("n_links"))
    )
    rows = sets.frame.select("doc_id", "n_shingles", set_key)
    grouped = _add_component_ids(
        rows,
        _find_exact_duplicate_edges(sets).union(pairs.select("first_a", "first_b")),
    )
    return skew_join(grouped, link_counts, ["set_key"], "left", uses=rows).selectExpr(
        "doc_id", "n_shingles", "component_id", "zeroifnull(n_links) AS n_links"
    )


def links(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Return ``a, b, jaccard`` for every similar pair of distinct shingle sets.

    Each set is represented by its smallest id. Other documents with the same set are linked to
    that id with similarity 1. Edge cases are handled as in ``near_duplicate_groups``, which is
    far cheaper on large clusters of near-duplicates.
    """
    sets = _stage_shingle_sets(docs, settings)
    exact_edges = _find_exact_duplicate_edges(sets).withColumn("jaccard", lit(1.0))
    return exact_edges.unionByName(
        _find_similarity_edges(_filter_linkable_sets(sets), settings, merge=False)
    ).distinct()


def deduplicate_by_group(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the rows with each group's smallest id, unchanged and deduplicated by id and text."""
    duplicate_ids = stage(
        near_duplicate_groups(docs, settings)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id", expr("doc_id = component_id AS stays"))
        .count()
        .where("NOT stays OR count > 1")
        .drop("count"),
        n_repeated=count_if("stays"),
    )
    rows = skew_safe_join(docs, {"doc_id": col("doc_id")}, duplicate_ids, "left")
    result = rows.where("stays IS NULL").select("row")
    if duplicate_ids.measures["n_repeated"]:
        repeated_rows = rows.where("stays").withColumn("text_key", xxhash64("row.text"))
        deduplicated = first_per_group(
            repeated_rows, ["doc_id", "text_key"], [to_json("row")]
        )
        result = result.unionByName(deduplicated.select("row"))
    return result.select("row.*")


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the distinct shingle hashes of each text in ascending order."""
    word_hashes = tokenize_whitespace(pc.ascii_lower(texts)).hashes
    return hash_ngrams(word_hashes, shingle_words, keep_short=True).distinct()[0]


def _stage_shingle_sets(docs: DataFrame, settings: JoinSettings) -> StagedTable:
    """Stage ``doc_id, n_shingles, fingerprint, shingles`` for each row.

    ``shingles`` is empty for documents that cannot match. At an 80% threshold, at most 20% of a
    matching set's shingles can be unique to it. Sampling a third of the hash range nearly always
    finds more than that in a document with no near-duplicates. Any that the filter misses simply
    proceed to the search.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    max_sampled_hash = min(
        int(2**64 * 1.7 * (1 - settings.min_percent / 100)), 2**64 - 1
    )

    def build_postings(chunk: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(chunk["text"], settings.shingle_words)
        sampled = sets.where(sets.values <= max_sampled_hash)
        doc_ids = np.repeat(chunk["doc_id"].to_numpy(), sampled.lengths)
        return {"shingle": sampled.values.view(np.int64), "doc_id": doc_ids}

    def build_set_columns(chunk: pa.RecordBatch) -> dict:
        sets = build_shingle_sets(chunk["text"], settings.shingle_words)
        n_sampled = sets.where(sets.values <= max_sampled_hash).lengths
        n_unique = n_sampled - chunk["n_shared"].fill_null(0).to_numpy()
        is_candidate = (
            100 * (sets.lengths - n_unique) >= settings.min_percent * sets.lengths
        )
        candidates = sets.holding(sets.values.view(np.int64)).where(
            np.repeat(is_candidate, sets.lengths)
        )
        return {
            "n_shingles": sets.lengths,
            "fingerprint": [
                hashlib.sha256(sets[row]).digest()[:16] for row in range(len(sets))
            ],
            "shingles": candidates.to_arrow(),
        }

    n_expected = estimate_word_count(docs) * max_sampled_hash >> 64
    texts_with_id = texts.where("doc_id IS NOT NULL")
    shared_postings = find_duplicate_key_records(
        texts_with_id, build_postings, "shingle long, doc_id long", n_expected
    )
    shared_counts = stage(
        shared_postings.groupBy("doc_id").agg(count("*").alias("n_shared"))
    )
    release_shuffles(docs.sparkSession)
    schema = "doc_id long, n_shingles long, fingerprint binary, shingles array<long>"
    return stage(
        map_texts(
            skew_join(texts, shared_counts, ["doc_id"], "left", uses=texts),
            build_set_columns,
            schema,
        )
    )


def _filter_linkable_sets(sets: StagedTable) -> DataFrame:
    return sets.frame.where("doc_id IS NOT NULL AND n_shingles > 0")


def _find_exact_duplicate_edges(sets: StagedTable) -> DataFrame:
    """Return edges ``a, b`` from each shingle set's smallest id to every other id with that set."""
    rows = _filter_linkable_sets(sets).selectExpr("fingerprint", "doc_id AS b")
    representatives = rows.groupBy("fingerprint").agg(
        F.min("b").alias("a"), count("*").alias("n")
    )
    duplicates = skew_join(
        rows, representatives.where("n > 1"), ["fingerprint"], uses="n"
    )
    return duplicates.where("a != b").select("a", "b")


def _add_component_ids(rows: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component_id``, the smallest id reachable from ``doc_id`` via the edges ``a, b``."""
    members = stage(find_connected_components(edges)).frame
    component_stats = members.groupBy("component").agg(
        F.min("node").alias("first"), count("*").alias("n")
    )
    component_ids = skew_join(
        members, component_stats, ["component"], uses="n"
    ).selectExpr("node AS doc_id", "first")
    return skew_join(rows, component_ids, ["doc_id"], "left", uses=rows).selectExpr(
        *rows.columns, "coalesce(first, doc_id) AS component_id"
    )


def _find_similarity_edges(
    sets: DataFrame, settings: JoinSettings, merge: bool
) -> DataFrame:
    """Return edges ``a, b, jaccard`` between similar, distinct sets.

    With ``merge``, return only enough edges to produce the same connected components.
    """
    candidates = first_per_group(
        sets.where("size(shingles) > 0"), ["fingerprint"], ["doc_id"]
    )
    distinct_sets = stage(
        candidates.drop("fingerprint").withColumn(
            "set_id", monotonically_increasing_id()
        )
    )
    members = _assign_cells(distinct_sets, settings)

    # In a split cell, assign each set to two chunks so a large cluster connects across its chunks.
    n_buckets = when(col("n_chunks") > 1, 2 * col("n_chunks")).otherwise(1)
    chunk_ids = array_distinct(
        array(_hash_bucket(n_buckets, 1), _hash_bucket(n_buckets, 2))
    )
    chunked = members.frame.withColumns(
        {
            "tile": explode(chunk_ids),
            "group": col("doc_id"),
            "is_query": col("is_anchor"),
        }
    )
    edges = _search_tiles(chunked, distinct_sets, settings, merge)
    if (members.measures["most_chunks"] or 0) > 1:
        release_shuffles(edges.sparkSession)
        components = stage(find_connected_components(edges)) if merge else None
        cross_chunk_tiles = _build_cross_chunk_tiles(
            members.where("n_chunks > 1"), components, settings
        )
        within_chunk_edges = components.frame.toDF("a", "b") if components else edges
        edges = _search_tiles(cross_chunk_tiles, distinct_sets, settings, merge)
        edges = edges.unionByName(within_chunk_edges, allowMissingColumns=True)
    distinct_sets.remove()
    return edges


def _assign_cells(sets: StagedTable, settings: JoinSettings) -> StagedTable:
    """Assign sets to cells by their prefix shingles.

    Return ``cell, set_id, doc_id, load, is_anchor`` and the cell's ``n_chunks``.
    """
    spark = sets.frame.sparkSession
    release_shuffles(spark)
    postings = sets.frame.select("set_id", explode("shingles").alias("shingle"))
    frequent = (
        postings.groupBy("shingle")
        .agg(count("*").alias("n"))
        .where(col("n") > _RARE_SHINGLE_THRESHOLD)
    )
    rarest_first = sort_array(collect_list(struct("n", "shingle")))["shingle"]
    frequent_by_set = skew_join(postings, frequent, ["shingle"], uses="n").groupBy(
        "set_id"
    )
    tail = coalesce("tail", array())
    ordered = concat(array_except("shingles", tail), tail)
    slack_sql = f"n_shingles * {100 - settings.min_percent}"
    prefix_length = expr(f"int({slack_sql} DIV 100 + 1)")
    is_anchor = expr(
        f"place <= {slack_sql} DIV {100 + settings.min_percent} AS is_anchor"
    )
    load = greatest("n_shingles", lit(settings.cell_shingles // settings.cell_sets))
    prefixes = stage(
        sets.frame.join(
            frequent_by_set.agg(rarest_first.alias("tail")), "set_id", "left"
        )
        .select(
            "*",
            posexplode(F.slice(ordered, 1, prefix_length)).alias("place", "shingle"),
        )
        .select("set_id", "doc_id", load.alias("load"), "shingle", is_anchor)
    )
    release_shuffles(spark)

    any_anchor = bool_or("is_anchor").alias("is_anchor")
    shingle_cells = (
        prefixes.frame.groupBy("shingle")
        .agg(F.min("set_id").alias("cell"), count("*").alias("n"), any_anchor)
        .where("n > 1 AND is_anchor")
    )
    assignments = skew_join(
        prefixes.frame, shingle_cells.drop("is_anchor"), ["shingle"], uses="n"
    )
    members = stage(
        assignments.groupBy("cell", "set_id", "doc_id", "load").agg(any_anchor)
    ).frame
    prefixes.remove()
    chunk_counts = members.groupBy("cell").agg(_n_chunks(settings).alias("n_chunks"))
    return stage(
        skew_join(members, chunk_counts, ["cell"], uses=members),
        most_chunks=F.max("n_chunks"),
    )


def _build_cross_chunk_tiles(
    members: StagedTable, components: StagedTable | None, settings: JoinSettings
) -> DataFrame:
    """Build tiles that pair each cell's query sets with all sets in that cell.

    Every missing edge has an endpoint that is an anchor and an endpoint outside the cell's largest
    group. Either kind can therefore serve as the queries, so the one with the smaller load is used.
    """
    rows = members.frame.withColumn("group", col("doc_id"))
    if components:
        rows = skew_join(
            rows, components.renamed(node="doc_id"), ["doc_id"], "left", uses=rows
        )
        rows = rows.withColumn("group", coalesce("component", "doc_id")).drop(
            "component"
        )

    group_loads = rows.groupBy("cell", "group").agg(
        F.sum("load").alias("load"), expr("sum(if(is_anchor, load, 0)) AS anchor_load")
    )
    outside_load = F.sum("load") - F.max("load")
    anchor_load = F.sum("anchor_load")
    cell_stats = group_loads.groupBy("cell").agg(
        when(outside_load < anchor_load, max_by("group", "load")).alias("largest"),
        ceil(least(outside_load, anchor_load) / settings.cell_shingles).alias(
            "n_query_chunks"
        ),
    )
    rows = skew_join(
        rows, cell_stats.where("n_query_chunks > 0"), ["cell"], uses=members.frame
    )

    n_chunks = col("n_chunks")
    n_query_chunks = col("n_query_chunks")
    row_start = _hash_bucket(n_query_chunks, 1) * n_chunks
    tile_row = sequence(row_start, row_start + n_chunks - 1)
    tile_column = sequence(
        _hash_bucket(n_chunks, 2), n_query_chunks * n_chunks - 1, n_chunks
    )
    is_query = "coalesce(group != largest, is_anchor)"
    queries = rows.where(is_query).withColumn("tile", explode(tile_row))
    targets = rows.withColumn("tile", explode(tile_column))
    return queries.withColumn("is_query", lit(True)).unionByName(
        targets.withColumn("is_query", lit(False))
    )


def _search_tiles(
    assignments: DataFrame, sets: StagedTable, settings: JoinSettings, merge: bool
) -> DataFrame:
    def search_tile(tile: pa.Table) -> pa.Table:
        shingles = RaggedArray.from_arrow(tile["shingles"])
        doc_ids = tile["doc_id"].to_numpy()
        is_query = tile["is_query"].to_numpy()
        groups = tile["group"].to_numpy()
        pairs = find_similar_pairs(
            shingles, is_query, groups, settings.min_percent, merge
        )
        query_idx, match_idx, overlap = np.fromiter(pairs, (np.int64, 3)).T
        union_size = shingles.lengths[query_idx] + shingles.lengths[match_idx] - overlap
        a, b = np.sort([doc_ids[query_idx], doc_ids[match_idx]], axis=0)
        return pa.table({"a": a, "b": b, "jaccard": overlap / union_size})

    rows = assignments.select("cell", "tile", "set_id", "group", "is_query")
    tiles = rows.join(sets.frame.drop("n_shingles"), "set_id").groupBy("cell", "tile")
    return stage(
        tiles.applyInArrow(search_tile, "a long, b long, jaccard double")
    ).frame


def _n_chunks(settings: JoinSettings) -> Column:
    return ceil(F.sum("load") / settings.cell_shingles)


def _hash_bucket(n_buckets: Column, seed: int) -> Column:
    return pmod(xxhash64("cell", "set_id", lit(seed)), n_buckets)
