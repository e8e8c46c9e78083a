"""Operators for search result pages, their hits, and the matching video details."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    desc,
    exists,
    first,
    posexplode,
    row_number,
    when,
)

from tagloom.functions.words import DEFAULT_KEYWORD, contains_ignoring_case
from tagloom.operators import pairs
from tagloom.operators.videos import flatten_entries
from tagloom.scaling.ranking import first_per_group, deduplicate_by_key
from tagloom.scaling.scratch import stage
from tagloom.scaling.skew import hot_keys, skew_join

DEFAULT_MAX_RESULTS = 500


def deduplicate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate search pages by ``page_id``."""
    return deduplicate_by_key(pages, ["page_id"])


def explode_hits(pages: DataFrame) -> DataFrame:
    """Explode ``payload.items`` into rows of ``hit_no`` (1-based), ``video_id`` and ``title``.

    Null and duplicate elements are retained. All other page columns are passed through.
    """
    passthrough_cols = [name for name in pages.columns if name != "payload"]
    exploded = pages.select(
        *passthrough_cols, posexplode("payload.items").alias("position", "hit")
    )
    return exploded.selectExpr(
        *passthrough_cols,
        "position + 1 AS hit_no",
        "hit.id.videoId AS video_id",
        "hit.snippet.title",
    )


def find_matching_videos(
    videos: DataFrame,
    keyword: str = DEFAULT_KEYWORD,
    max_results: int = DEFAULT_MAX_RESULTS,
) -> DataFrame:
    """Return up to ``max_results`` videos whose title or any tag contains the keyword.

    Matches are ordered by id, and ``place`` holds their rank.
    """
    has_matching_tag = exists("tags", lambda tag: contains_ignoring_case(tag, keyword))
    matches = videos.where(
        contains_ignoring_case(col("title"), keyword) | has_matching_tag
    )
    top_matches = matches.select("id", "title").orderBy("id").limit(max_results)
    # The unpartitioned window is safe because its input is capped at max_results rows.
    return top_matches.withColumn("place", row_number().over(Window.orderBy("id")))


def join_hits_to_videos(pages: DataFrame, videos: DataFrame) -> DataFrame:
    """Left join hits to their video's title, duration and views; ``found`` flags a match."""
    hits = explode_hits(deduplicate_pages(pages)).select(
        "page_id", "hit_no", "run_id", "video_id"
    )
    details = videos.selectExpr(
        "id AS video_id", "true AS found", "title", "duration", "viewCount"
    )
    joined = skew_join(hits, details, ["video_id"], "left").fillna({"found": False})
    return joined.select(*hits.columns, "found", "title", "duration", "viewCount")


def join_hits_to_responses(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach the latest response for the same page and video to each hit of deduplicated pages.

    The output is partitioned by page and sorted by hit. Payloads are shuffled once, unless a page
    has too many responses for one task, in which case they are first deduplicated in parallel to
    one per hit.
    """
    join_keys = ["page_id", "video_id"]
    latest_first = [desc("fetched_at"), desc("response_id")]
    hits = explode_hits(pages.select("page_id", "payload")).select(*join_keys, "hit_no")
    valid_responses = responses.where(
        "payload IS NOT NULL AND requested_id IS NOT NULL"
    ).selectExpr(
        "page_id", "requested_id AS video_id", "fetched_at", "response_id", "payload"
    )
    if hot_keys(responses.groupBy("page_id").count()) is not None:
        valid_responses = first_per_group(
            valid_responses, join_keys, latest_first
        ).join(hits, join_keys, "left_semi")

    # Union and window, as a join would shuffle on both keys. Hits sort after their responses.
    by_page = hits.unionByName(valid_responses, allowMissingColumns=True).repartition(
        "page_id"
    )
    request_window = Window.partitionBy(*join_keys).orderBy(*latest_first)
    latest_cols = (
        first(name).over(request_window).alias(name)
        for name in ("response_id", "payload")
    )
    enriched_hits = by_page.select("page_id", "hit_no", "video_id", *latest_cols).where(
        "hit_no IS NOT NULL"
    )
    return enriched_hits.sortWithinPartitions("page_id", "hit_no")


def find_missing_videos(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Return videos that appear in search results but in no response, with the likely reason."""
    listed_videos = (
        explode_hits(pages)
        .dropna(subset="video_id")
        .groupBy("video_id")
        .agg(
            count_distinct("page_id").alias("n_pages"),
            F.min("fetched_at").alias("first_seen"),
        )
    )
    fetched_ids = (
        flatten_entries(responses).select(col("id").alias("video_id")).distinct()
    )
    request_stats = responses.groupBy(col("requested_id").alias("video_id")).agg(
        count_distinct("response_id").alias("n_requests"),
        bool_or(col("payload").isNotNull()).alias("answered"),
    )
    reason = (
        when(col("answered").isNull(), "never_requested")
        .when(col("answered"), "not_returned")
        .otherwise("failed")
    )
    missing = listed_videos.join(fetched_ids, "video_id", "left_anti").join(
        request_stats, "video_id", "left"
    )
    return (
        missing.withColumn("reason", reason).fillna({"n_requests": 0}).drop("answered")
    )


def compute_keyword_overlap(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Compute overlap counts and Jaccard similarity for keyword pairs that share a video."""
    run_videos = explode_hits(pages).select("run_id", "video_id").dropna().distinct()
    video_keywords = skew_join(run_videos, runs.select("run_id", "keyword"), ["run_id"])
    video_keywords = stage(
        video_keywords.selectExpr("video_id AS group", "keyword AS member").distinct()
    )
    keyword_counts = stage(video_keywords.frame.groupBy("member").count())
    overlaps = pairs.with_jaccard(
        pairs.count_cooccurrences(video_keywords), keyword_counts
    )
    return overlaps.selectExpr(
        "a AS keyword_a", "b AS keyword_b", "n_a", "n_b", "n_shared", "jaccard"
    )
