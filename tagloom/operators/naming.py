"""Cluster statistics and labelling.

An *assignment* has one row per video and stem: ``id, stem, word, category_code``. It may come from
stored centroids or from a fit. ``group_by_video`` aggregates it to one row per video.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_position,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    posexplode,
    sort_array,
    struct,
)

from tagloom.scaling.ranking import top_per_group
from tagloom.scaling.scratch import stage

N_CANDIDATES = 4

_LABELS_SCHEMA = (
    "array<struct<category_code: int, turn: int, category: string, score: bigint>>"
)


def group_by_video(assignment: DataFrame) -> DataFrame:
    """Return ``id, rows``, collecting each video's ``stem, word, category_code`` into an array."""
    rows = collect_list(struct("stem", "word", "category_code"))
    return assignment.groupBy("id").agg(rows.alias("rows"))


def compute_cluster_sizes(assignment: DataFrame) -> DataFrame:
    """Count videos, stems and rows per cluster. ``n_only`` counts videos in no other cluster."""
    video_stems = _split_by_cluster(group_by_video(assignment)).select(
        "category_code",
        (array_size("own") == array_size("rows")).alias("is_only"),
        posexplode("own.stem").alias("position", "stem"),
    )
    is_new_video = col("position") == 0
    return video_stems.groupBy("category_code").agg(
        count_if(is_new_video).alias("n_videos"),
        count_distinct("stem").alias("n_stems"),
        count("*").alias("n_rows"),
        count_if(is_new_video & col("is_only")).alias("n_only"),
    )


def score_words(grouped_assignment: DataFrame) -> DataFrame:
    """Return ``category_code, word, score``, summing in-cluster rows over videos with the word."""
    word_weights = _split_by_cluster(grouped_assignment).selectExpr(
        "category_code", "size(own) AS n_rows", "explode(rows.word) AS word"
    )
    return word_weights.groupBy("category_code", "word").agg(
        F.sum("n_rows").alias("score")
    )


def get_top_words(grouped_assignment: DataFrame, n: int = N_CANDIDATES) -> DataFrame:
    """Return each cluster's ``n`` highest-scoring words, breaking ties alphabetically."""
    top_words = top_per_group(
        score_words(grouped_assignment), ["category_code"], [desc("score"), "word"], n
    )
    return top_words.select("category_code", "place", "word", "score")


def labels(assignment: DataFrame, n: int = N_CANDIDATES) -> DataFrame:
    """Return ``category_code, turn, category, score`` with a unique label for each cluster.

    Labels come from each cluster's top ``n`` words. Clusters with more rows take priority.
    """
    return label_grouped_assignment(stage(group_by_video(assignment)).frame, n)


def label_grouped_assignment(
    grouped_assignment: DataFrame, n: int = N_CANDIDATES
) -> DataFrame:
    """Compute ``labels`` for an assignment already grouped by video. The input is read twice."""
    stem_counts = (
        grouped_assignment.select(inline("rows"))
        .groupBy("category_code", "stem")
        .count()
    )
    priorities = stem_counts.groupBy("category_code").agg(
        struct(-F.sum("count"), F.min("stem")).alias("precedence")
    )
    candidates = (
        get_top_words(grouped_assignment, n)
        .groupBy("category_code")
        .agg(collect_candidates())
    )
    return assign_unique_labels(priorities.join(candidates, "category_code"))


def collect_candidates() -> Column:
    """Aggregate a cluster's few ``place, word, score`` rows into a sorted ``candidates`` array."""
    return sort_array(collect_list(struct("place", "word", "score"))).alias(
        "candidates"
    )


def assign_unique_labels(clusters: DataFrame) -> DataFrame:
    """Greedily assign each cluster the first unused word in its ``candidates``, or null if none.

    Clusters are processed by ascending ``precedence``, then code. Each label depends on the earlier
    ones, so this step is a sequential fold. Its input is only one small row per cluster.
    """

    def append_label(assigned: Column, cluster: Column) -> Column:
        available = F.filter(
            cluster["candidates"],
            lambda candidate: array_position(assigned["category"], candidate["word"])
            == 0,
        )
        selected = get(available, 0)
        label = struct(
            cluster["category_code"],
            array_size(assigned) + 1,
            selected["word"],
            selected["score"],
        )
        return concat(assigned, array(label).cast(_LABELS_SCHEMA))

    queue = sort_array(
        collect_list(struct("precedence", "category_code", "candidates"))
    )
    assigned_labels = aggregate("queue", array().cast(_LABELS_SCHEMA), append_label)
    return clusters.agg(queue.alias("queue")).select(inline(assigned_labels))


def _split_by_cluster(grouped_assignment: DataFrame) -> DataFrame:
    """Explode to one row per video and cluster. ``own`` is the cluster's subset of ``rows``."""
    exploded = grouped_assignment.withColumn(
        "category_code", explode(array_distinct("rows.category_code"))
    )
    return exploded.withColumn(
        "own", expr("filter(rows, row -> row.category_code = category_code)")
    )
