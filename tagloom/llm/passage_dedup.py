"""Find and remove passages that are exact or near duplicates of text in an earlier document.

Every passage of every text is min-hashed under several hash functions, and the results are stored
as compact windows. Each window is joined to the earliest window with the same signature, so a
passage shared by a million documents produces a linear rather than quadratic number of collisions.
Where the intervals of enough collisions overlap in both documents, the two texts are fetched and
aligned.

The earliest document with a signature may contain only part of the passage. Windows left unmatched
are therefore checked by exact passage comparison, which guarantees that no run of ``min_words``
words from an earlier document is left intact.

Remaining near-duplicate candidates are then checked against all other documents with the signature.
The shingles around their windows are counted, identical regions of shared shingles are
deduplicated, and each unresolved region is joined to earlier ones on its rarest shingles (probes).
The join starts with the first few postings of each probe and widens while the region stays
unresolved. These pairs are never materialized as rows. Instead, source texts with the same shingles
are partitioned into blocks. An unresolved text is sent to each block that contains one of its
shingles, and is aligned only with the sources that survive pruning by a similarity bound.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    element_at,
    exists,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tagloom.functions.evaluation import let
from tagloom.llm.batches import (
    arrow_schema,
    rows_to_columns,
    limit_arrow_batch_size,
    map_texts,
    iter_text_chunks,
)
from tagloom.llm.compact_windows import build_compact_windows, find_verified_matches
from tagloom.llm.dot_plots import Segments, prune_candidates
from tagloom.llm.hashing import TokenizedTexts, mix64, hash_ngrams, tokenize_whitespace
from tagloom.llm.ragged import RaggedArray
from tagloom.llm.recurrence import find_duplicate_key_records
from tagloom.llm.rows import (
    skew_safe_join,
    estimate_word_count,
    extract_substrings,
    sanitize_text,
)
from tagloom.llm.stretches import select_probes, find_candidate_regions
from tagloom.scaling.actions import estimate_task_count
from tagloom.scaling.ranking import deduplicate_by_key
from tagloom.scaling.scratch import StagedTable, release_shuffles, stage
from tagloom.scaling.skew import skew_join, with_row_number

PASSAGES_SCHEMA = (
    "doc_id long, text_key long, start int, end int, first_word int, n_words int,"
    " source_id long, source_start int, source_end int, similarity double"
)

_REGIONS_SCHEMA = "doc_id long, stretch long, at array<int>, shingle array<long>"
_UNRESOLVED_REGIONS_SCHEMA = (
    "doc_id long, at array<int>, shingle array<long>, n array<long>, asked array<long>,"
    " family_size long, family long"
)
_UNRESOLVED_TEXTS_SCHEMA = (
    "doc_id long, text_key long, text string,"
    " visits array<struct<block:long,first_place:long,last_place:long,n_holders:long>>,"
    " stretches array<struct<at:array<int>,shingle:array<long>,n:array<long>>>,"
    " cut array<struct<first_word:int,n_words:int>>, n_tried long,"
    " at array<int>, shingle array<long>, most_holders long"
)
_POSTINGS_GROWTH_FACTOR = 8
_BLOCK_KILOBYTES = 8 * 1024
_TILE_BYTES = 16 * 1024 * 1024
_TILE_PAIRS = 150_000
# Families can hash to the same block. Over-provisioning blocks makes that rare for large families.
_SPARE_BLOCKS = 8
_PRUNING_THRESHOLD = 3
_BYTES_PER_WORD = 6
_KEPT_WORDS = 2_000_000


class _ShingledText(NamedTuple):
    """A text's shingles and the start and end offsets of its words, in code points."""

    shingles: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def span(self, first: int, end: int) -> tuple[int, int]:
        return int(self.starts[first]), int(self.ends[end - 1])


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds for detecting duplicate passages.

    At a similarity of 0.8, at least three of eight hashes collide with probability 0.999.
    """

    min_words: int = 50
    shingle_words: int = 5
    min_similarity: float = 0.8
    n_hashes: int = 8
    min_collisions: int = 3

    @property
    def width(self) -> int:
        """The number of shingles in a minimum-length passage."""
        return self.min_words - self.shingle_words + 1


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return a ``PASSAGES_SCHEMA`` row for each passage duplicated from a document with a lower id.

    Offsets are zero-based, end-exclusive and in code points. ``text_key`` distinguishes texts that
    share an id. Matching ignores ASCII case and whitespace differences. Duplicates within one id
    are not reported. Null texts, short texts and null ids are never duplicates or sources.
    """
    texts = docs.where("doc_id IS NOT NULL").select(
        col("doc_id").cast("long"), sanitize_text()
    )
    windows = _find_shared_windows(texts, estimate_word_count(docs), settings)
    release_shuffles(docs.sparkSession)
    candidates = stage(_candidates(windows.frame, settings))
    release_shuffles(docs.sparkSession)
    found = _verify_candidates(candidates, texts, settings)
    missed_candidates = stage(
        _find_missed_exact_candidates(windows.frame, found, texts, settings)
    )
    if missed_candidates.n_rows:
        found = found.unionByName(
            _verify_candidates(missed_candidates, texts, settings)
        )
    release_shuffles(docs.sparkSession)
    ambiguous_ranges = _find_ambiguous_ranges(windows.frame, found, settings)
    ambiguous_texts = stage(skew_join(texts, ambiguous_ranges, ["doc_id"], uses=texts))
    windows.remove()
    release_shuffles(docs.sparkSession)
    if ambiguous_texts.n_rows:
        found = _add_matches_from_postings(found, ambiguous_texts, settings)
    ambiguous_texts.remove()
    return found


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return all rows with duplicate passages removed from ``text``, keeping first occurrences.

    Adds or overwrites ``n_passages``, ``removed_chars``, the ``passages`` array and
    ``shares_passage``, which is also true for source documents. Texts without duplicate passages,
    including nulls, are unchanged. Empty input returns no rows.
    """
    found = find_repeated_passages(docs, settings)
    removals = found.select("doc_id", struct(*found.columns[1:]).alias("cut"))
    removals_and_sources = removals.union(found.select("source_id", lit(None)))
    removals_by_doc = stage(
        removals_and_sources.groupBy("doc_id").agg(
            sort_array(collect_set("cut")).alias("cuts")
        )
    )

    def get_passages_for_text(text_key: Column) -> Column:
        matching = F.filter(
            coalesce("cuts", F.array()), lambda span: span["text_key"] == text_key
        )
        return transform(matching, lambda span: span.dropFields("text_key"))

    text = col("row.text")
    passages = col("passages")
    rows = (
        skew_safe_join(docs, {"doc_id": col("doc_id")}, removals_by_doc, "left")
        .withColumn(
            "passages", let(xxhash64(make_valid_utf8(text)), get_passages_for_text)
        )
        .withColumn(
            "rest",
            when(size(passages) > 0, _remove_spans(text, passages)).otherwise(text),
        )
    )
    row = (
        col("row")
        .withField("text", col("rest"))
        .withField("shares_passage", col("cuts").isNotNull())
        .withField("n_passages", size(passages))
        .withField("removed_chars", zeroifnull(length(text) - length("rest")))
        .withField("passages", passages)
    )
    return rows.select(row.alias("row")).select("row.*")


def _find_shared_windows(
    texts: DataFrame, n_words: int, settings: PassageSettings
) -> StagedTable:
    """Return the compact windows whose signature occurs more than once."""

    def compute_windows(chunk: pa.RecordBatch) -> dict:
        _, shingles = _shingled(chunk["text"], settings)
        windows = build_compact_windows(shingles, settings.width, settings.n_hashes)
        row_order = np.argsort(windows["row"], kind="stable")
        row, function, signature, pivot, first, last = (
            v[row_order] for v in windows.values()
        )
        return {
            "signature": signature,
            "doc_id": chunk["doc_id"].to_numpy()[row],
            "function": function,
            "pivot": pivot,
            "to_first": pivot - first,
            "to_last": pivot - last,
        }

    schema = "signature long, doc_id long, function byte, pivot int, to_first short, to_last short"
    n_expected = 2 * n_words * settings.n_hashes // settings.width
    return stage(find_duplicate_key_records(texts, compute_windows, schema, n_expected))


def _candidates(windows: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return ``doc_id, source_id`` pairs with enough overlapping collisions, and their pivots."""
    collision = expr("""struct(pivot, source.pivot AS source_pivot,
                  pivot - to_first AS first, pivot - to_last AS last,
                  source.pivot - source.to_first AS source_first,
                  source.pivot - source.to_last AS source_last)""")
    pairs = (
        _join_first_occurrence(windows, "signature", ["pivot", "to_first", "to_last"])
        .groupBy("doc_id", col("source.doc_id").alias("source_id"))
        .agg(collect_list(collision).alias("collisions"))
    )

    def has_enough_overlaps(anchor: Column) -> Column:
        # A hash function's windows are disjoint, so those covering one start use different hashes.
        overlapping = F.filter(
            "collisions",
            lambda other: anchor["first"].between(other["first"], other["last"])
            & (anchor["source_first"] <= other["source_last"])
            & (other["source_first"] <= anchor["source_last"]),
        )
        return size(overlapping) >= settings.min_collisions

    return pairs.where(exists("collisions", has_enough_overlaps)).selectExpr(
        "doc_id",
        "source_id",
        "collisions.pivot AS seeds",
        "collisions.source_pivot AS source_seeds",
    )


def _find_missed_exact_candidates(
    windows: DataFrame, found: DataFrame, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return exact-duplicate candidates whose pivot under the first hash is not yet covered."""
    is_covered = expr(
        "exists(cut, c -> pivot >= c.first_word AND pivot < c.first_word + c.n_words)"
    )
    first_hash_windows = windows.where("function = 0")
    flagged = skew_join(
        first_hash_windows,
        _collect_removed_word_ranges(found),
        ["doc_id"],
        "left",
        uses=first_hash_windows,
    )
    flagged = flagged.withColumn("is_open", ~is_covered.eqNullSafe(True)).drop("cut")
    signature_stats = flagged.groupBy("signature").agg(
        expr("max(if(is_open, doc_id, NULL)) > min(doc_id) AS in_doubt"),
        count("*").alias("n"),
    )
    starts = expr(
        "transform(sequence(pivot - to_first, pivot - to_last), at -> (at, is_open))"
    )
    ambiguous_starts = (
        skew_join(flagged, signature_stats.where("in_doubt"), ["signature"], uses="n")
        .groupBy("doc_id")
        .agg(flatten(collect_set(starts)).alias("starts"))
        .selectExpr("doc_id", "starts.at", "starts.is_open")
    )
    hashed = map_texts(
        skew_join(texts, ambiguous_starts, ["doc_id"], uses=texts),
        lambda chunk: {"passage": _compute_passage_hashes(chunk, settings)},
        "doc_id long, at array<int>, is_open array<boolean>, passage array<long>",
    )
    passages = stage(hashed).frame.select(
        "doc_id", inline(arrays_zip("at", "is_open", "passage"))
    )
    passages = passages.where("passage IS NOT NULL")
    return (
        _join_first_occurrence(passages, "passage", ["at"])
        .where("is_open")
        .groupBy("doc_id", col("source.doc_id").alias("source_id"))
        .agg(
            collect_set(struct("at", col("source.at").alias("source_at"))).alias(
                "equal"
            )
        )
        .selectExpr(
            "doc_id",
            "source_id",
            "equal.at AS seeds",
            "equal.source_at AS source_seeds",
        )
    )


def _collect_removed_word_ranges(found: DataFrame) -> DataFrame:
    """Collect the word ranges of each document's duplicate passages into the ``cut`` array."""
    ranges = collect_list(struct("first_word", "n_words"))
    return found.groupBy("doc_id").agg(ranges.alias("cut"))


def _find_ambiguous_ranges(
    windows: DataFrame, found: DataFrame, settings: PassageSettings
) -> StagedTable:
    """Return each document's start ranges where enough windows collide with unresolved windows.

    If only two windows share a signature they have already been compared, so a range must overlap
    a window whose signature occurs more than twice.
    """
    is_covered = expr(
        f"""exists(cut, c -> pivot - to_first >= c.first_word
                         AND pivot - to_last + {settings.min_words} <= c.first_word + c.n_words)"""
    )
    with_removed_ranges = skew_join(
        windows, _collect_removed_word_ranges(found), ["doc_id"], "left", uses=windows
    )
    last_unresolved_id = F.max(when(~is_covered.eqNullSafe(True), col("doc_id")))
    signature_stats = with_removed_ranges.groupBy("signature").agg(
        last_unresolved_id.alias("last_open"),
        F.min("doc_id").alias("earliest"),
        count("*").alias("n"),
    )
    signature_stats = signature_stats.where("earliest < last_open").drop("earliest")
    window = expr(
        "(pivot - to_first AS first, pivot - to_last AS last, n > 2 AS is_crowded)"
    )
    windows_by_doc = (
        skew_join(windows, signature_stats, ["signature"], uses="n")
        .where("doc_id <= last_open")
        .groupBy("doc_id")
        .agg(collect_list(window).alias("held"))
        .where(size("held") >= settings.min_collisions)
        .selectExpr(
            "doc_id",
            "sort_array(held.first) AS first",
            "sort_array(held.last) AS last",
            "filter(held, w -> w.is_crowded) AS crowded",
        )
    )
    # With both endpoint arrays sorted, k windows overlap from first[i + k - 1] to last[i].
    overlaps = expr(
        f"""filter(zip_with(slice(first, {settings.min_collisions}, size(first)), last,
                            (first, last) -> (first, last)),
                   r -> r.first <= r.last
                    AND exists(crowded, w -> w.first <= r.last AND r.first <= w.last))"""
    )

    def merge_nearby_ranges(ranges: Column) -> Column:
        def starts_new_group(i: Column) -> Column:
            gap = get(ranges, i)["first"] - get(ranges, i - 1)["last"]
            return coalesce(gap > 2 * settings.width, lit(True))

        group_starts = F.filter(ranges, lambda _, i: starts_new_group(i))
        group_ends = F.filter(ranges, lambda _, i: starts_new_group(i + 1))
        return zip_with(
            group_starts,
            group_ends,
            lambda first, last: first.withField("last", last["last"]),
        )

    return stage(
        windows_by_doc.select(
            "doc_id", let(overlaps, merge_nearby_ranges).alias("regions")
        )
    ).where("size(regions) > 0")


def _find_shared_regions(
    ambiguous_texts: StagedTable, settings: PassageSettings
) -> StagedTable:
    """Return a ``_REGIONS_SCHEMA`` row for each run of shared shingles around the ambiguous ranges.

    Identical regions have the same ``stretch`` hash.
    """
    width = settings.width

    def extract_shingles(chunk: pa.RecordBatch) -> dict:
        _, shingles = _shingled(chunk["text"], settings)
        ranges = chunk["regions"].flatten()
        rows = np.arange(len(chunk))
        rows = np.repeat(rows, chunk["regions"].value_lengths().to_numpy())
        coverage_deltas = np.zeros(len(shingles.values) + 1, np.int32)
        for endpoint, margin, delta in (
            ("first", -(width // 2), 1),
            ("last", width + width // 2, -1),
        ):
            positions = np.clip(
                ranges.field(endpoint).to_numpy() + margin, 0, shingles.lengths[rows]
            )
            np.add.at(coverage_deltas, shingles.offsets[rows] + positions, delta)
        in_range = np.flatnonzero(np.cumsum(coverage_deltas))
        return {
            "shingle": shingles.values[in_range].view(np.int64),
            "doc_id": chunk["doc_id"].to_numpy()[shingles.owners[in_range]],
            "text_key": shingles.sums().view(np.int64)[shingles.owners[in_range]],
            "at": shingles.positions[in_range],
        }

    def extract_regions(chunk: pa.RecordBatch) -> Iterator[tuple]:
        positions, shingles = (
            RaggedArray.from_arrow(chunk[name]) for name in ("at", "shingle")
        )
        for row, doc_id in enumerate(chunk["doc_id"].to_pylist()):
            sorted_positions, order = np.unique(positions[row], return_index=True)
            for region in find_candidate_regions(
                sorted_positions, width, settings.min_similarity
            ):
                at = sorted_positions[region]
                shingle = shingles[row][order[region]]
                positional_hashes = mix64((shingle + (at - at[0])).view(np.uint64))
                yield doc_id, int(positional_hashes.view(np.int64).sum()), at, shingle

    schema = "shingle long, doc_id long, text_key long, at int"
    n_expected = ambiguous_texts.column_bytes["text"] // _BYTES_PER_WORD
    shared_shingles = (
        find_duplicate_key_records(
            ambiguous_texts.frame, extract_shingles, schema, n_expected
        )
        .groupBy("doc_id", "text_key")
        .agg(collect_list(struct("at", "shingle")).alias("shared"))
        .where(size("shared") >= int(width * settings.min_similarity))
        .select("doc_id", "shared.at", "shared.shingle")
    )
    return stage(_map_batches(shared_shingles, extract_regions, _REGIONS_SCHEMA))


def _add_matches_from_postings(
    found: DataFrame, ambiguous_texts: StagedTable, settings: PassageSettings
) -> DataFrame:
    """Return ``found`` plus the passages that unresolved regions share with any earlier region."""
    regions = _find_shared_regions(ambiguous_texts, settings)
    if not regions.n_rows:
        return found
    release_shuffles(found.sparkSession)
    postings = _build_postings(regions.frame)
    release_shuffles(found.sparkSession)
    removed_ranges = stage(_collect_removed_word_ranges(found))
    unresolved_regions = _find_unresolved_regions(
        regions.frame, postings.frame, removed_ranges, settings
    )
    if not unresolved_regions.n_rows:
        for table in (regions, postings):
            table.remove()
        return found
    release_shuffles(found.sparkSession)
    texts = _deduplicate_texts(
        ambiguous_texts.frame.drop("regions"), regions.select("doc_id").distinct()
    )
    sources = _assign_source_blocks(postings.frame, unresolved_regions.frame, texts)
    unresolved_texts = _add_block_lookups(
        unresolved_regions.frame, sources.frame, texts.frame
    )
    for table in (regions, postings, unresolved_regions, texts):
        table.remove()

    max_postings = _POSTINGS_GROWTH_FACTOR
    pending = skew_join(
        unresolved_texts.frame,
        removed_ranges,
        ["doc_id"],
        "left",
        uses=unresolved_texts.frame,
    )
    pending = pending.withColumn("n_tried", lit(0))
    while True:
        release_shuffles(found.sparkSession)
        with_probes = map_texts(
            pending,
            lambda chunk: _select_unresolved_probes(chunk, settings),
            _UNRESOLVED_TEXTS_SCHEMA,
        )
        previous = unresolved_texts
        unresolved_texts = stage(with_probes, most_holders=F.max("most_holders"))
        previous.remove()
        if not unresolved_texts.measures["most_holders"]:
            break
        queries = unresolved_texts.where("most_holders > 0")
        new_passages = stage(
            _drop_nested_passages(
                _match_in_tiles(queries, sources, max_postings, settings)
            )
        )
        found = found.unionByName(new_passages.frame)
        if queries.measures["most_holders"] <= max_postings:
            break
        removed_ranges = stage(_collect_removed_word_ranges(found))
        searched = queries.frame.withColumn(
            "n_cut", zeroifnull(array_size("cut"))
        ).drop("cut")
        # A text with no new matches keeps the same probes, so it can skip postings already checked.
        pending = (
            skew_join(searched, removed_ranges, ["doc_id"], "left", uses=searched)
            .withColumn(
                "n_tried", expr(f"if(array_size(cut) > n_cut, 0, {max_postings})")
            )
            .where("most_holders > n_tried")
        )
        max_postings *= _POSTINGS_GROWTH_FACTOR
    for table in (sources, unresolved_texts):
        table.remove()
    return found


def _build_postings(regions: DataFrame) -> StagedTable:
    """Build an inverted index of each shingle's first position in each document.

    Identical regions are deduplicated to their earliest occurrence.
    """
    return stage(
        regions.groupBy("stretch")
        .agg(
            F.min(struct("doc_id", "at", "shingle")).alias("first"),
            count("*").alias("n"),
        )
        .select("first.*", "n")
        .select(
            col("doc_id").alias("source_id"), inline(arrays_zip("at", "shingle")), "n"
        )
        .groupBy("shingle", "source_id")
        .agg(F.min("at").alias("source_at"), F.sum("n").alias("n_uses"))
    )


def _find_unresolved_regions(
    regions: DataFrame,
    postings: DataFrame,
    removed_ranges: StagedTable,
    settings: PassageSettings,
) -> StagedTable:
    """Return an ``_UNRESOLVED_REGIONS_SCHEMA`` row for each region that has probes.

    ``asked`` contains every shingle the region may use as a probe, however much of it is removed
    later. ``family`` is the region's shingle with the most postings.
    """

    def filter_unresolved(chunk: pa.RecordBatch) -> Iterator[tuple]:
        arrays = [
            RaggedArray.from_arrow(chunk[name]) for name in ("at", "shingle", "n")
        ]
        for row, doc_id in enumerate(chunk["doc_id"].to_pylist()):
            at, shingle, n_postings = (values[row] for values in arrays)
            is_uncovered = _is_uncovered(at, chunk["cut"][row].as_py(), settings)
            if not is_uncovered.any():
                continue
            is_probe = select_probes(
                at, n_postings, is_uncovered, settings.width, settings.min_similarity
            )
            if is_probe.any():
                family = n_postings.max(), shingle[n_postings.argmax()]
                yield doc_id, at, shingle, n_postings, np.unique(
                    shingle[is_probe | is_uncovered]
                ), *family

    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("n"),
        F.min("source_id").alias("earliest"),
        F.sum("n_uses").alias("uses"),
    )
    region_shingles = regions.select(
        "doc_id", "stretch", inline(arrays_zip("at", "shingle"))
    )
    repeated_shingles = (
        skew_join(
            region_shingles, shingle_stats.where("uses > 1"), ["shingle"], uses="uses"
        )
        .where("earliest < doc_id")
        .groupBy("doc_id", "stretch")
        .agg(sort_array(collect_set(struct("at", "shingle", "n"))).alias("held"))
        .select("doc_id", "held.at", "held.shingle", "held.n")
    )
    with_removed_ranges = skew_join(
        repeated_shingles, removed_ranges, ["doc_id"], "left", uses=regions
    )
    return stage(
        _map_batches(with_removed_ranges, filter_unresolved, _UNRESOLVED_REGIONS_SCHEMA)
    )


def _assign_source_blocks(
    postings: DataFrame, opened: DataFrame, texts: StagedTable
) -> StagedTable:
    """Assign a ``block`` to each text that contains shingles queried by later texts.

    The ``shingle``, ``at`` and ``place`` arrays hold those shingles, their positions and the text's
    rank in each posting list. A text is co-located with the largest family that queries it, so an
    unresolved text finds most of its sources in a few blocks. A family larger than
    ``_BLOCK_KILOBYTES`` is split across several blocks in id order.
    """
    queried_shingles = (
        opened.withColumn("shingle", explode("asked"))
        .groupBy("shingle")
        .agg(
            F.max("doc_id").alias("last_id"),
            expr("max((family_size, family)) AS family"),
        )
    )
    earlier_postings = skew_join(
        postings, queried_shingles, ["shingle"], uses=postings
    ).where("source_id < last_id")
    postings_by_doc = stage(
        with_row_number(
            earlier_postings.drop("last_id", "n_uses"),
            ["shingle"],
            col("source_id"),
            "place",
        )
        .groupBy(col("source_id").alias("doc_id"))
        .agg(
            sort_array(collect_list(struct("shingle", "source_at", "place"))).alias(
                "held"
            ),
            F.max("family")["family"].alias("family"),
        )
        .selectExpr(
            "doc_id", "family", "held.source_at AS at", "held.shingle", "held.place"
        )
    )
    kilobyte_index = expr(
        "explode(sequence(0, octet_length(text) DIV 1024)) AS kilobyte"
    )
    kilobytes = texts.frame.select("doc_id", "text_key", kilobyte_index).join(
        postings_by_doc.frame.select("doc_id", "family"), "doc_id"
    )
    ranked = with_row_number(
        kilobytes, ["family"], col("doc_id"), "rank", ["text_key", "kilobyte"]
    )
    n_blocks = max(
        texts.n_tasks, _SPARE_BLOCKS * texts.n_bytes // (1024 * _BLOCK_KILOBYTES)
    )
    block_expr = f"(pmod(family, {n_blocks}) + rank DIV {_BLOCK_KILOBYTES}) % {n_blocks} AS block"
    blocks = ranked.where("kilobyte = 0").selectExpr("doc_id", "text_key", block_expr)
    block_postings = blocks.join(postings_by_doc.frame.drop("family"), "doc_id")
    sources = stage(block_postings.join(texts.frame, ["doc_id", "text_key"]))
    postings_by_doc.remove()
    return sources


def _add_block_lookups(
    opened: DataFrame, sources: DataFrame, texts: DataFrame
) -> StagedTable:
    """Join texts to their unresolved regions (``stretches``) and blocks to search (``visits``)."""
    rank_bounds = F.min("first_place").alias("first_place"), F.max("last_place").alias(
        "last_place"
    )
    shingle_blocks = (
        sources.select("doc_id", "block", inline(arrays_zip("shingle", "place")))
        .withColumns({"first_place": col("place"), "last_place": col("place")})
        .groupBy("shingle", "block")
        .agg(
            F.min("doc_id").alias("source_id"),
            *rank_bounds,
            count("*").alias("n_holders"),
        )
    )
    queried_shingles = opened.select("doc_id", explode("asked").alias("shingle"))
    lookups = (
        skew_join(queried_shingles, shingle_blocks, ["shingle"], uses=queried_shingles)
        .where("source_id < doc_id")
        .groupBy("doc_id", "block")
        .agg(*rank_bounds, F.max("n_holders").alias("n_holders"))
        .groupBy("doc_id")
        .agg(
            expr("collect_list((block, first_place, last_place, n_holders)) AS visits")
        )
    )
    doc_regions = collect_list(struct("at", "shingle", "n")).alias("stretches")
    return stage(
        opened.groupBy("doc_id")
        .agg(doc_regions)
        .join(lookups, "doc_id")
        .join(texts, "doc_id")
    )


def _select_unresolved_probes(chunk: pa.RecordBatch, settings: PassageSettings) -> dict:
    """Return each text's probes across all its regions, and their maximum posting count."""
    regions = chunk["stretches"].flatten()
    at, shingle, n_postings = (
        RaggedArray.from_arrow(regions.field(name)) for name in ("at", "shingle", "n")
    )
    region_indices = RaggedArray.of_lengths(
        np.arange(len(regions)), chunk["stretches"].value_lengths().to_numpy()
    )
    is_probe = at.holding(np.zeros(len(at.values), bool))
    for row, removed_ranges in enumerate(chunk["cut"].to_pylist()):
        for region in region_indices[row]:
            is_uncovered = _is_uncovered(at[region], removed_ranges, settings)
            is_probe[region][:] = select_probes(
                at[region],
                n_postings[region],
                is_uncovered,
                settings.width,
                settings.min_similarity,
            )
    at, shingle, n_postings = (
        RaggedArray(array.values, array.offsets[region_indices.offsets]).where(
            is_probe.values
        )
        for array in (at, shingle, n_postings)
    )
    max_posting_counts = [n_postings[row].max(initial=0) for row in range(len(chunk))]
    return {
        "at": at.to_arrow(),
        "shingle": shingle.to_arrow(),
        "most_holders": max_posting_counts,
    }


def _is_uncovered(
    at: np.ndarray, removed_ranges: list[dict] | None, settings: PassageSettings
) -> np.ndarray:
    """Return a mask of the shingles that do not overlap any removed word range."""
    mask = np.ones(len(at), bool)
    for first, n_words in map(dict.values, removed_ranges or ()):
        mask &= (at + settings.shingle_words <= first) | (at >= first + n_words)
    return mask


def _match_in_tiles(
    queries: StagedTable,
    sources: StagedTable,
    max_postings: int,
    settings: PassageSettings,
) -> DataFrame:
    """Find new passages by matching queries against the first ``max_postings`` sources per probe.

    A *tile* is one block of sources plus a hash bucket of the query texts that search it. Each tile
    is limited to roughly ``_TILE_BYTES`` of query text and ``_TILE_PAIRS`` candidate pairs.
    """
    lookups = queries.frame.select("*", inline("visits"))
    lookups = lookups.where(f"first_place <= {max_postings} AND last_place > n_tried")
    tiles_by_bytes = F.sum(octet_length("text")) / _TILE_BYTES
    tiles_by_pairs = (
        F.sum(least("n_holders", "most_holders", lit(max_postings))) / _TILE_PAIRS
    )
    n_tiles = ceil(greatest(tiles_by_bytes, tiles_by_pairs))
    tile_counts = stage(
        lookups.groupBy("block").agg(count("*").alias("n"), n_tiles.alias("n_tiles"))
    )
    columns = "block", "doc_id", "text_key", "text", "at", "shingle"
    lookups = skew_join(
        lookups.select(*columns, "cut"), tile_counts, ["block"], uses="n"
    )
    eligible_sources = sources.frame.where(f"array_min(place) <= {max_postings}")
    all_tiles = explode(sequence(lit(0), col("n_tiles") - 1))
    query_tile = pmod(xxhash64("doc_id", "text_key"), col("n_tiles")).alias("tile")
    tile_rows = (
        skew_join(eligible_sources, tile_counts, ["block"], uses=eligible_sources)
        .select(*columns, "place", all_tiles.alias("tile"))
        .unionByName(
            lookups.select(*columns, "cut", query_tile), allowMissingColumns=True
        )
    )
    output_schema = arrow_schema(PASSAGES_SCHEMA)

    def align_tile(tile: pa.Table) -> pa.Table:
        queries_and_sources = tile.filter(tile["place"].is_null()), tile.filter(
            tile["place"].is_valid()
        )
        passages = _find_new_passages(*queries_and_sources, max_postings, settings)
        return pa.Table.from_pydict(
            rows_to_columns(passages, PASSAGES_SCHEMA), output_schema
        )

    partitioned = tile_rows.repartition(
        max(queries.n_tasks, sources.n_tasks), "block", "tile"
    )
    return partitioned.groupBy("block", "tile").applyInArrow(
        align_tile, PASSAGES_SCHEMA
    )


def _find_new_passages(
    queries: pa.Table, sources: pa.Table, max_postings: int, settings: PassageSettings
) -> Iterator[tuple]:
    """Yield a tile's ``PASSAGES_SCHEMA`` rows, each with its earliest source.

    Passages contained in an already known passage are skipped.
    """
    positions, shingles = (
        RaggedArray.from_arrow(queries[name]) for name in ("at", "shingle")
    )
    source_at, source_shingles, ranks = (
        RaggedArray.from_arrow(sources[n]) for n in ("at", "shingle", "place")
    )
    is_queried = pc.is_in(source_shingles.values, pa.array(shingles.values)).to_numpy(
        zero_copy_only=False
    )
    is_eligible = is_queried & (ranks.values <= max_postings)
    source_rows = np.flatnonzero(source_shingles.where(is_eligible).lengths)
    if not len(source_rows):
        return
    source_at = source_at.where(is_eligible).take(source_rows)
    source_shingles = source_shingles.where(is_eligible).take(source_rows)
    source_ids = sources["doc_id"].to_numpy()[source_rows]
    source_texts = list(
        _iter_shingled_texts(sources["text"].take(source_rows), settings)
    )
    source_segments = Segments.of(
        _stack_sequences([source.shingles for source in source_texts]), source_at
    )
    shingle_order = np.argsort(source_shingles.values)
    sorted_shingles = source_shingles.values[shingle_order]
    posting_sources = source_shingles.owners[shingle_order]

    extra_words = settings.shingle_words - 1
    columns = (queries[name].to_pylist() for name in ("doc_id", "text_key", "cut"))
    rows = zip(*columns, _iter_shingled_texts(queries["text"], settings))
    for row, (doc_id, text_key, removed_ranges, text) in enumerate(rows):
        at = positions[row]
        shingle = shingles[row]
        distinct_shingles = np.unique(shingles[row])
        known_ranges = [
            (first, first + n_words - extra_words)
            for first, n_words in map(dict.values, removed_ranges or ())
        ]
        starts = sorted_shingles.searchsorted(distinct_shingles)
        ends = sorted_shingles.searchsorted(distinct_shingles, "right")
        has_probe = np.zeros(len(source_rows), bool)
        has_probe[
            RaggedArray.of_spans(posting_sources, starts, ends - starts).values
        ] = True
        candidates = np.flatnonzero(has_probe & (source_ids < doc_id))
        if len(candidates) > _PRUNING_THRESHOLD:
            query_segments = Segments.of(
                _stack_sequences([text.shingles]), _stack_sequences([at])
            )
            candidates = prune_candidates(
                query_segments,
                source_segments,
                candidates,
                known_ranges,
                settings.width,
                settings.min_similarity,
            )
        new_passages: dict[tuple, tuple] = {}
        for source in candidates.tolist():
            indices = source_shingles[source].searchsorted(shingle, "right") - 1
            seeds = np.array([at, source_at[source][indices]])[
                :, source_shingles[source][indices] == shingle
            ]
            ids = doc_id, text_key, int(source_ids[source])
            sorted_seeds = seeds.T[np.lexsort(seeds[::-1])]
            for passage in _align_texts(
                ids, text, source_texts[source], sorted_seeds, settings
            ):
                first, n_words = word_range = passage[4:6]
                if all(
                    first < start or end + extra_words < first + n_words
                    for start, end in known_ranges
                ):
                    new_passages[word_range] = min(
                        passage, new_passages.get(word_range, passage)
                    )
        yield from new_passages.values()


def _iter_shingled_texts(
    texts: pa.ChunkedArray, settings: PassageSettings
) -> Iterator[_ShingledText]:
    for chunk in iter_text_chunks(pa.table({"text": texts}).to_batches()):
        words, shingles = _shingled(chunk["text"], settings)
        starts, ends = words.char_spans()
        yield from (
            _ShingledText(shingles[row], starts[row], ends[row])
            for row in range(len(chunk))
        )


def _stack_sequences(sequences: list[np.ndarray]) -> RaggedArray:
    return RaggedArray.of_lengths(np.concatenate(sequences), list(map(len, sequences)))


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another passage, and keep the earliest source for the rest."""
    outermost = expr(
        "filter(new, p -> NOT exists(new, q -> q != p AND q.start <= p.start AND p.end <= q.end))"
    )
    return (
        passages.groupBy("doc_id", "text_key", "start", "end")
        .agg(F.min(struct(*passages.columns)).alias("passage"))
        .groupBy("doc_id", "text_key")
        .agg(collect_list("passage").alias("new"))
        .select(inline(outermost))
    )


def _map_batches(
    rows: DataFrame, batch_fn: Callable[[pa.RecordBatch], Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to each Arrow batch and return the rows it yields as a DataFrame."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(
                rows_to_columns(batch_fn(batch), schema), output_schema
            )

    return limit_arrow_batch_size(rows).mapInArrow(process_batches, schema)


def _join_first_occurrence(rows: DataFrame, key: str, place: list[str]) -> DataFrame:
    """Return rows whose key occurs in an earlier document, with its first occurrence as ``source``."""
    earliest = rows.groupBy(key).agg(
        F.min(struct("doc_id", *place)).alias("source"),
        F.max("doc_id").alias("last_id"),
        count("*").alias("n"),
    )
    earliest = earliest.where("source.doc_id < last_id").drop("last_id")
    return skew_join(rows, earliest, [key], uses="n").where("source.doc_id < doc_id")


def _compute_passage_hashes(
    chunk: pa.RecordBatch, settings: PassageSettings
) -> pa.ListArray:
    """Hash the minimum-length passage at each start in ``at``; null if it runs past the text."""
    _, shingles = _shingled(chunk["text"], settings)
    starts = RaggedArray.from_arrow(chunk["at"])
    in_bounds = starts.values + settings.width <= shingles.lengths[starts.owners]
    flat_starts = (shingles.offsets[starts.owners] + starts.values)[in_bounds]
    hashes = np.zeros(len(in_bounds), np.uint64)
    for offset in (
        *range(0, settings.width - 1, settings.shingle_words),
        settings.width - 1,
    ):
        hashes[in_bounds] = mix64(
            hashes[in_bounds] + shingles.values[flat_starts + offset]
        )
    return starts.holding(pa.array(hashes.view(np.int64), mask=~in_bounds)).to_arrow()


def _deduplicate_texts(texts: DataFrame, ids: DataFrame | StagedTable) -> StagedTable:
    keyed = skew_join(texts, ids, ["doc_id"], uses=texts).withColumn(
        "text_key", xxhash64("text")
    )
    return stage(deduplicate_by_key(keyed, ["doc_id", "text_key"]))


def _verify_candidates(
    staged_candidates: StagedTable, texts: DataFrame, settings: PassageSettings
) -> DataFrame:
    candidates = staged_candidates.frame
    ids = candidates.select(
        explode(F.array("doc_id", "source_id")).alias("doc_id")
    ).distinct()
    candidate_texts = _deduplicate_texts(texts, ids)
    sources = candidate_texts.renamed(
        doc_id="source_id", text="source_text", text_key="source_key"
    )
    with_source = skew_join(candidates, sources, ["source_id"], uses=candidates)
    pairs = limit_arrow_batch_size(with_source.join(candidate_texts.frame, "doc_id"))
    output_schema = arrow_schema(PASSAGES_SCHEMA)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts_by_key in _iter_pairs_with_shingled_texts(batches, settings):
            passages = _align_pairs(chunk, texts_by_key, settings)
            yield pa.RecordBatch.from_pydict(
                rows_to_columns(passages, PASSAGES_SCHEMA), output_schema
            )

    found = stage(pairs.mapInArrow(align_batches, PASSAGES_SCHEMA)).frame
    candidate_texts.remove()
    return found


def _iter_pairs_with_shingled_texts(
    batches: Iterator[pa.RecordBatch], settings: PassageSettings
) -> Iterator[tuple[pa.RecordBatch, dict[int, _ShingledText]]]:
    """Yield each chunk of pairs with a mapping from text key to shingled text.

    A text appears in many pairs, so recently shingled texts are cached.
    """
    cache: dict[int, _ShingledText] = {}
    n_cached_words = 0
    for chunk in iter_text_chunks(batches, ("text", "source_text")):
        if n_cached_words > _KEPT_WORDS:
            cache, n_cached_words = {}, 0
        for key_col, text_col in (("text_key", "text"), ("source_key", "source_text")):
            keys = chunk[key_col].to_pylist()
            if uncached := {
                key: row for row, key in enumerate(keys) if key not in cache
            }:
                words, shingles = _shingled(
                    chunk[text_col].take(list(uncached.values())), settings
                )
                starts, ends = words.char_spans()
                for row, key in enumerate(uncached):
                    cache[key] = _ShingledText(shingles[row], starts[row], ends[row])
                n_cached_words += len(starts.values)
        yield chunk, cache


def _align_pairs(
    pairs: pa.RecordBatch,
    texts_by_key: dict[int, _ShingledText],
    settings: PassageSettings,
) -> Iterator[tuple]:
    seeds, source_seeds = (
        RaggedArray.from_arrow(pairs[name]) for name in ("seeds", "source_seeds")
    )
    order = np.lexsort([source_seeds.values, seeds.values, seeds.owners])
    seed_pairs = seeds.holding(
        np.stack([seeds.values, source_seeds.values], axis=1)[order]
    )
    id_columns = "doc_id", "text_key", "source_id", "source_key"
    ids = zip(*(pairs[name].to_pylist() for name in id_columns))
    for row, (doc_id, text_key, source_id, source_key) in enumerate(ids):
        text = texts_by_key[text_key]
        source = texts_by_key[source_key]
        yield from _align_texts(
            (doc_id, text_key, source_id), text, source, seed_pairs[row], settings
        )


def _align_texts(
    ids: tuple,
    text: _ShingledText,
    source: _ShingledText,
    seeds: np.ndarray,
    settings: PassageSettings,
) -> Iterator[tuple]:
    """Align two texts around their sorted seeds and yield a ``PASSAGES_SCHEMA`` row per match."""
    doc_id, text_key, source_id = ids
    extra_words = settings.shingle_words - 1
    for match in find_verified_matches(
        text.shingles, source.shingles, seeds, settings.width, settings.min_similarity
    ):
        span = text.span(match.start, match.end + extra_words)
        source_span = source.span(match.source_start, match.source_end + extra_words)
        n_words = match.end + extra_words - match.start
        doc_fields = doc_id, text_key, *span, match.start, n_words
        yield *doc_fields, source_id, *source_span, match.similarity


def _shingled(
    texts: pa.Array, settings: PassageSettings
) -> tuple[TokenizedTexts, RaggedArray]:
    words = tokenize_whitespace(pc.ascii_lower(texts))
    return words, hash_ngrams(words.hashes, settings.shingle_words)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the spans from the text. Spans must be sorted by start and may overlap."""

    def append_max_end(acc: Column, span: Column) -> Column:
        return array_append(acc, greatest(element_at(acc, -1), span["end"]))

    def make_gap(start: Column, end: Column) -> Column:
        return struct(
            start.alias("start"), greatest(end - start, lit(0)).alias("length")
        )

    gap_starts = aggregate(spans, F.array(lit(0)).cast("array<int>"), append_max_end)
    gaps = zip_with(gap_starts, array_append(spans["start"], length(text)), make_gap)
    return array_join(extract_substrings(text, gaps), "")
