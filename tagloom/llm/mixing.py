"""Upsample and downsample documents so that each source reaches its target share of words.

Targets are computed by capped water-filling: a source that would exceed ``max_epochs`` is clamped
to that cap, and its excess is redistributed to the others in proportion to their weights until no
source exceeds its cap. Every document is included once per whole epoch of its source. For the
remaining fractional epoch, documents are sampled in a seeded random order until the target is met.

Only DataFrame functions are used, and no text is shuffled as long as the per-source table is small
enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    regexp_count,
    row_number,
    sqrt,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tagloom.llm.rows import WORD_PATTERN, skew_safe_join, null_safe_key
from tagloom.scaling.scratch import StagedTable, stage
from tagloom.scaling.skew import skew_join


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan with per-document word counts and per-source targets and sampling rates."""

    sizes: StagedTable
    sources: StagedTable
    seed: int

    def allocation(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, copies, source`` for each row."""
        rows = skew_join(self.sizes.frame, self.sources, ["source_key"], uses="n_docs")
        sampled_words = (_copy_count() * col("size")).alias("taken")
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            _copy_count().alias("copies"),
            "source",
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled documents with all columns, each repeated by its planned copy count."""
        rates = self.sources.select("source_key", "whole_epochs", "last_draw")
        rows = skew_safe_join(
            docs, {"source_key": null_safe_key("source")}, rates, "inner"
        )
        hashed_rows = rows.withColumn(
            "draw", _sampling_hash(self.seed, "row.doc_id", "row.text")
        )
        exploded_copies = explode(array_repeat(lit(0), _copy_count().cast("int")))
        return hashed_rows.select("row", exploded_copies).select("row.*")


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Return a column that looks up each source's weight by name, falling back to ``default``."""
    map_args = [
        lit(item)
        for name, w in weights.items()
        if name is not None
        for item in (name, w)
    ]
    mapped_weight = (
        try_element_at(create_map(*map_args), col("source")) if map_args else lit(None)
    )
    null_source_weight = when(col("source").isNull(), weights.get(None))
    return coalesce(mapped_weight, null_source_weight, lit(default))


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Assign weights round-robin to sources in code point order, with the null source last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit(list(cycle))[source_idx % len(cycle)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: float = 3.0,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``doc_id, text, source`` rows totalling ``budget`` times their word count.

    ``weight`` is evaluated once per source and may reference ``source`` and ``source_size``.
    Sources with a null or non-positive weight are excluded. If the budget exceeds the combined
    caps, every remaining source is sampled to its cap. Documents are never split, so a source
    misses its target by at most half a document.

    A null source is treated as a regular source, and a null text has zero words. Duplicate rows are
    counted separately and get the same copy count. The result is deterministic for a given seed,
    regardless of partitioning. Other columns are ignored, and empty input produces an empty mix.
    """
    sizes = stage(
        docs.select(
            "doc_id",
            null_safe_key("source").alias("source_key"),
            zeroifnull(regexp_count("text", lit(WORD_PATTERN)))
            .cast("long")
            .alias("size"),
            _sampling_hash(seed, "doc_id", "text").alias("draw"),
        ),
        n_words=F.sum("size"),
    )
    sources = (
        sizes.frame.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), count("*").alias("n_docs"))
        .withColumn("source", col("source_key.value"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    )
    allocated = water_fill(
        sources, budget * (sizes.measures["n_words"] or 0), max_epochs
    )
    whole_epochs = zeroifnull(floor(try_divide("target", "source_size")))
    targets = stage(allocated.withColumn("whole_epochs", whole_epochs))
    source_plans = stage(
        targets.frame.join(
            _compute_sampling_thresholds(sizes, targets), "source_key", "left"
        )
    )
    targets.remove()
    return MixPlan(sizes, source_plans, seed)


def water_fill(sources: DataFrame, n_words: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target`` word count to rows of ``source, source_size, weight``.

    As the water level (words per unit of weight) rises, sources reach their caps in ascending order
    of cap / weight. Running sums in that order give the level after each round of clamping and
    redistribution. The level rises while a source exceeds its cap, so the maximum is the first
    feasible level. The unpartitioned windows process only one small row per source, not documents.
    """
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    asc_window = Window.orderBy(try_divide(cap, "weight"), "source")
    capped_words = zeroifnull(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = Window.orderBy(try_divide(cap, "weight").desc(), desc("source"))
    uncapped_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    levels = sources.withColumn(
        "level", try_divide(float(n_words) - capped_words, uncapped_weight)
    )
    level = zeroifnull(F.max("level").over(Window.partitionBy()))
    return levels.withColumn("target", least(cap, level * col("weight"))).drop("level")


def _compute_sampling_thresholds(sizes: StagedTable, targets: StagedTable) -> DataFrame:
    """Return each source's highest sampling hash that gets an extra copy for the fractional epoch.

    The hashes of a source with n documents are split into sqrt(n) range buckets. Per-bucket sums
    identify the bucket where the target is reached. Only that bucket is sorted, so no task has to
    sort an entire source.
    """
    source_targets = targets.select(
        "source_key", "n_docs", "source_size", "target", "whole_epochs"
    )
    rows = skew_join(sizes.frame, source_targets, ["source_key"], uses="n_docs").select(
        "source_key",
        "draw",
        "size",
        floor(col("draw") / 2.0**64 * sqrt("n_docs")).alias("range"),
        expr("target - whole_epochs * source_size AS missing"),
    )
    bucket_totals = rows.groupBy("source_key", "missing", "range").agg(
        F.sum("size").alias("size"), F.max("draw").alias("draw")
    )
    hash_window = Window.partitionBy("source_key").orderBy("draw")
    preceding_words = F.sum("size").over(hash_window) - col("size")
    boundary_buckets = bucket_totals.select(
        "source_key",
        "range",
        (col("missing") - preceding_words).alias("rest"),
        col("size").alias("range_size"),
        lag("draw").over(hash_window).alias("draw_before"),
    ).where("rest > 0 AND rest <= range_size")

    join_keys = ["source_key", "range"]
    candidates = skew_join(rows, boundary_buckets, join_keys, uses=rows)
    hash_totals = candidates.groupBy("source_key", "rest", "draw_before", "draw").agg(
        F.sum("size").alias("size")
    )
    is_closer_to_target = preceding_words + col("size") / 2 <= col("rest")
    threshold = when(is_closer_to_target, col("draw")).otherwise(col("draw_before"))
    thresholds = hash_totals.withColumn("taken", threshold)
    return thresholds.groupBy("source_key").agg(F.max("taken").alias("last_draw"))


def _sampling_hash(seed: int, id_col: str, text_col: str) -> Column:
    return xxhash64(lit(seed), id_col, text_col)


def _copy_count() -> Column:
    return col("whole_epochs") + when(col("draw") <= col("last_draw"), 1).otherwise(0)
