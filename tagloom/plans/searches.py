"""Plans for search results, their rankings, and videos that have yet to be fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.words import DEFAULT_KEYWORD
from tagloom.operators import page_chains, search
from tagloom.plans import inputs
from tagloom.sources.tables import load


def keyword_search(
    spark: SparkSession,
    data_dir: str,
    keyword: str = DEFAULT_KEYWORD,
    max_results: int = search.DEFAULT_MAX_RESULTS,
) -> DataFrame:
    """Return the first ``max_results`` videos by id whose title or tags contain the keyword."""
    return search.find_matching_videos(
        inputs.videos(spark, data_dir), keyword, max_results
    )


def search_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the video id of every hit on every search page, for the fetcher to request."""
    pages_df = search.deduplicate_pages(load(spark, data_dir, "search_pages"))
    return search.explode_hits(pages_df).select("page_id", "hit_no", "video_id")


def search_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join search hits to their video details."""
    pages_df = load(spark, data_dir, "search_pages")
    return search.join_hits_to_videos(pages_df, inputs.videos(spark, data_dir))


def refetch_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List videos found by a search but never received, so an interrupted fetch can resume."""
    return search.find_missing_videos(
        load(spark, data_dir, "search_pages"), load(spark, data_dir, "video_responses")
    )


def keyword_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that return the same videos and therefore cause duplicate requests."""
    return search.compute_keyword_overlap(*_load_runs_and_pages(spark, data_dir))


def follow_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each search's pages by following page tokens, and report why pagination stopped."""
    return page_chains.follow_page_tokens(
        *_load_runs_and_pages(spark, data_dir)
    ).selectExpr(
        "run_id",
        "page_no",
        "page_id",
        "zeroifnull(array_size(video_ids)) AS n_hits",
        "stop_reason",
    )


def search_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return videos that entered, dropped out or changed rank since a keyword's previous search."""
    return page_chains.compute_rank_changes(*_load_runs_and_pages(spark, data_dir))


def _load_runs_and_pages(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "search_runs"), load(spark, data_dir, "search_pages")
