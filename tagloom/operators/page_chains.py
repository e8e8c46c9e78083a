"""Reconstruct search pagination order and compare rankings between consecutive searches.

Each page holds the token of the next, so a search is a linked list. Pages may be missing, and
tokens may be dangling or form a cycle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    least,
    lit,
    map_contains_key,
    map_from_entries,
    map_keys,
    nullif,
    posexplode,
    posexplode_outer,
    shiftleft,
    struct,
    try_element_at,
    unix_micros,
    when,
)

from tagloom.scaling.ranking import first_per_group
from tagloom.scaling.scratch import stage
from tagloom.scaling.skew import skew_join, with_row_number

# Searches with up to this many pages are collected into a single row and traversed there.
SHORT_SEARCH_THRESHOLD = 100

# Sentinel for the first page's null token. It is safe because no page can link to an empty token.
_FIRST_PAGE_TOKEN = ""
_NO_LIMIT = 2**62


def follow_page_tokens(
    runs: DataFrame, pages: DataFrame, short_search: int = SHORT_SEARCH_THRESHOLD
) -> DataFrame:
    """Return each logged search's reached pages with ``page_no, video_ids, stop_reason``.

    ``stop_reason`` is set only on the last page: complete, limit, loop or broken.
    """
    links = stage(_get_latest_links(pages)).frame
    long_runs = stage(
        links.groupBy("run_id").count().where(col("count") > short_search)
    )
    positions = _traverse_sequentially(
        skew_join(links, long_runs, ["run_id"], "left_anti", uses="count")
    )
    if long_runs.n_rows:
        long_links = skew_join(links, long_runs, ["run_id"], "left_semi", uses="count")
        positions = positions.unionByName(_traverse_by_pointer_doubling(long_links))

    limits = runs.select("run_id", _last_page_allowed().alias("last_page_no"))
    reached = skew_join(positions, limits, ["run_id"]).where("page_no <= last_page_no")
    stop_reason = (
        when(col("next_token").isNull(), "complete")
        .when(col("page_no") == col("last_page_no"), "limit")
        .when(col("next_page_no") <= col("page_no"), "loop")
        .when(col("next_page_no").isNull(), "broken")
    )
    return reached.join(links, ["run_id", "token"]).select(
        "run_id",
        col("page_no").cast("int"),
        "page_id",
        "video_ids",
        stop_reason.alias("stop_reason"),
    )


def compute_rank_changes(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Classify each video's rank change since the same keyword's previous non-empty search."""
    rankings = stage(_rank_videos(follow_page_tokens(runs, pages))).frame
    ranked_runs = runs.join(rankings.where("place = 1"), "run_id", "left_semi")
    numbered_runs = with_row_number(
        ranked_runs.select("run_id", "keyword", "started_at"),
        ["keyword"],
        unix_micros("started_at"),
        "turn",
        ties=["run_id"],
    )
    previous_runs = numbered_runs.selectExpr(
        "keyword", "turn + 1 AS turn", "run_id AS previous_run_id"
    )
    run_pairs = stage(
        numbered_runs.join(previous_runs, ["keyword", "turn"]).drop(
            "turn", "started_at"
        )
    )

    previous_rankings = rankings.withColumnsRenamed(
        {"run_id": "previous_run_id", "place": "previous_place"}
    )
    join_keys = ["run_id", "video_id", "keyword", "previous_run_id"]
    joined = skew_join(rankings, run_pairs, ["run_id"]).join(
        skew_join(previous_rankings, run_pairs, ["previous_run_id"]), join_keys, "full"
    )
    movement = (
        when(col("previous_place").isNull(), "entered")
        .when(col("place").isNull(), "left")
        .when(col("place") < col("previous_place"), "up")
        .when(col("place") > col("previous_place"), "down")
        .otherwise("same")
    )
    return joined.select(
        *join_keys, "place", "previous_place", movement.alias("movement")
    )


def _get_latest_links(pages: DataFrame) -> DataFrame:
    """Return the latest page with a payload for each search and token."""
    valid_pages = pages.where(
        "payload IS NOT NULL AND page_token IS DISTINCT FROM ''"
    ).select(
        "run_id",
        "page_id",
        "fetched_at",
        coalesce("page_token", lit(_FIRST_PAGE_TOKEN)).alias("token"),
        nullif("payload.nextPageToken", lit("")).alias("next_token"),
        col("payload.items.id.videoId").alias("video_ids"),
    )
    latest_first = [desc("fetched_at"), desc("page_id")]
    return first_per_group(valid_pages, ["run_id", "token"], latest_first).drop(
        "fetched_at"
    )


def _last_page_allowed() -> Column:
    """Return the first page number at which the total results requested reach ``max_results``."""
    max_results = col("max_results")
    page_size = least("max_results", "max_per_request")
    pages_needed = when(page_size >= max_results, 1).when(
        page_size > 0, ceil(max_results / page_size)
    )
    return pages_needed.otherwise(_NO_LIMIT)


def _traverse_sequentially(links: DataFrame) -> DataFrame:
    """Compute ``token, page_no, next_page_no`` for short searches, one link at a time."""

    def extend_path(path: Column, _: Column) -> Column:
        token = try_element_at("links", element_at(path, -1))
        is_new_page = array_contains(map_keys("links"), token) & ~array_contains(
            path, token
        )
        return when(is_new_page, array_append(path, token)).otherwise(path)

    link_map = map_from_entries(collect_list(struct("token", "next_token")))
    searches = links.groupBy("run_id").agg(link_map.alias("links"))
    initial_path = F.filter(map_keys("links"), lambda token: token == _FIRST_PAGE_TOKEN)
    paths = searches.where(map_contains_key("links", _FIRST_PAGE_TOKEN)).withColumn(
        "path", aggregate(map_keys("links"), initial_path, extend_path)
    )
    return paths.select(
        "*", posexplode_outer("path").alias("position", "token")
    ).selectExpr(
        "run_id",
        "token",
        "position + 1L AS page_no",
        "nullif(array_position(path, links[token]), 0) AS next_page_no",
    )


def _traverse_by_pointer_doubling(links: DataFrame) -> DataFrame:
    """Compute ``token, page_no, next_page_no`` for searches of any length by pointer doubling.

    Every page points ``stride`` pages ahead. Each iteration propagates page numbers along these
    pointers and doubles the stride, so a chain of n pages takes O(log n) iterations.
    """
    page_key = ["run_id", "token"]
    first_page_no = when(col("token") == _FIRST_PAGE_TOKEN, 1).cast("bigint")
    state = links.select(
        *page_key, col("next_token").alias("ahead"), first_page_no.alias("page_no")
    )
    stride, n_numbered = 1, -1
    while True:
        propagated = state.dropna().select(
            "run_id",
            col("ahead").alias("token"),
            (col("page_no") + stride).alias("offer"),
        )
        candidates = propagated.groupBy(*page_key).agg(F.min("offer").alias("offer"))
        next_hops = state.selectExpr("run_id", "token AS ahead", "ahead AS further")
        joined = skew_join(
            state.join(candidates, page_key, "left"),
            next_hops,
            ["run_id", "ahead"],
            "left",
        )
        staged = stage(
            joined.selectExpr(
                *page_key, "further AS ahead", "coalesce(page_no, offer) AS page_no"
            ),
            n_numbered=count("page_no"),
        )
        state, stride = staged.frame, stride * 2
        if staged.measures["n_numbered"] == n_numbered:
            break
        n_numbered = staged.measures["n_numbered"]

    reached = state.select(*page_key, "page_no").dropna()
    successors = reached.toDF("run_id", "next_token", "next_page_no")
    linked = reached.join(links, page_key).join(
        successors, ["run_id", "next_token"], "left"
    )
    return linked.select(*page_key, "page_no", "next_page_no")


def _rank_videos(chains: DataFrame) -> DataFrame:
    """Rank each search's distinct videos by first occurrence, as ``run_id, video_id, place``."""
    hits = chains.select(
        "run_id", "page_no", posexplode("video_ids").alias("hit", "video_id")
    )
    sort_key = shiftleft(col("page_no").cast("bigint"), 32) + col("hit")
    first_hits = (
        hits.dropna().groupBy("run_id", "video_id").agg(F.min(sort_key).alias("first"))
    )
    ranked = with_row_number(first_hits, ["run_id"], col("first"), "place")
    return ranked.select("run_id", "video_id", col("place").cast("int"))
