"""Plans that backfill the streaming jobs from the landed tables.

Each plan replays its input in several micro-batches, stopping and restarting the query between
them, and returns the job's final output table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tagloom.functions.counters import COUNTERS
from tagloom.jobs import retention
from tagloom.jobs.catalogue import Catalogue
from tagloom.jobs.cleaning import ChunkedDataset
from tagloom.plans import inputs
from tagloom.scaling.scratch import new_scratch_path
from tagloom.sources.tables import load, load_word_rules
from tagloom.streaming import (
    answered_hits,
    drifting_categories,
    fetch_health,
    memberships,
    top_tags,
    videos,
)
from tagloom.streaming.backfill import replay


def stream_clean_files(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Clean detail files as they land, appending each file's rows exactly once."""
    output_dir = _backfill(spark, data_dir, out, videos.start_cleaning, "video_files")
    return ChunkedDataset(spark, output_dir).read("rows")


def stream_latest_videos(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track each video's most recently fetched state, even if responses arrive out of order."""
    output_dir = _backfill(spark, data_dir, out, videos.start_latest, "video_responses")
    return videos.read_latest(spark, output_dir)


def stream_tag_metrics(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain the video count, average duration and engagement totals for each tag.

    A higher-ranked record for a video replaces the previous record's contribution.
    """
    output_dir = _backfill(
        spark, data_dir, out, videos.start_tag_totals, "video_responses"
    )
    active_tags_df = Catalogue(spark, output_dir).tag_totals().where("n_videos > 0")
    return active_tags_df.selectExpr(
        "tag", "n_videos", "avg_duration AS duration", *COUNTERS
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Count failed, empty and late responses by hour and keyword.

    Responses that arrive more than two days late are dropped.
    """
    output_dir = _backfill(spark, data_dir, out, fetch_health.start, "video_responses")
    return fetch_health.read(spark, output_dir)


def stream_hits_with_details(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Join search hits to their responses within one hour, keeping unmatched hits."""
    output_dir = _backfill(
        spark, data_dir, out, answered_hits.start, "search_pages", "video_responses"
    )
    return answered_hits.read(spark, output_dir)


def stream_daily_top_tags(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Compute the top ten tags per day across the fetched videos."""
    return top_tags.read(
        spark, _backfill(spark, data_dir, out, top_tags.start, "video_responses")
    )


def stream_assign_categories(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign video records to the preset categories as they arrive."""
    start = partial(
        memberships.start,
        rules=load_word_rules(spark, data_dir),
        centres=inputs.preset_centres(spark, data_dir),
    )
    return memberships.read(
        spark, _backfill(spark, data_dir, out, start, "video_responses")
    )


def stream_refit_categories(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the preset centroids incrementally from incoming tags.

    Returns each centroid's label, top words and shift for every micro-batch.
    """
    drift_config = drifting_categories.DriftConfig(
        load(spark, data_dir, "preset_centres"), load_word_rules(spark, data_dir)
    )
    start = partial(drifting_categories.start, drift=drift_config)
    output_dir = _backfill(spark, data_dir, out, start, "video_responses")
    return drifting_categories.read(spark, output_dir)


def _backfill(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    start: Callable[..., StreamingQuery],
    *tables: str,
) -> str:
    output_dir = out or new_scratch_path(spark, "stream")
    replay(start, output_dir, *(load(spark, data_dir, table) for table in tables))
    retention.retire(spark, output_dir)
    return output_dir
