"""Plans for flattening, deduplicating, writing and updating video records."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline

from tagloom.functions.durations import duration_parts
from tagloom.jobs import daily_lake, lake, retention
from tagloom.jobs.catalogue import Catalogue
from tagloom.operators import categories, history, videos
from tagloom.plans import inputs
from tagloom.scaling.scratch import new_scratch_path, stage
from tagloom.sources.tables import load


def flatten_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each response item to one row, preserving raw values and duplicates."""
    responses_df = load(spark, data_dir, "video_responses").select(
        "response_id", "payload"
    )
    return videos.flatten(responses_df).where("NOT is_null").drop("is_null")


def dedupe_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate to one typed row per video, keeping the record with the highest view count."""
    return inputs.videos(spark, data_dir).select(*videos.VIDEO_COLUMNS)


def parse_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each response item's ISO 8601 duration into its components and total seconds."""
    entries_df = videos.flatten_entries(load(spark, data_dir, "video_responses"))
    durations_df = entries_df.selectExpr(
        "response_id", "item_no", "id", "duration AS duration_text"
    )
    return durations_df.distinct().select(
        "*", inline(array(duration_parts(col("duration_text"))))
    )


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video and distinct tag, with the video's duration and counters."""
    return videos.explode_tags(inputs.videos(spark, data_dir)).select(
        "id", "tag", *videos.MEASURES
    )


def explode_tag_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video, tag and topic, for tools that need a denormalized table."""
    exploded_df = videos.explode_tags_and_topics(inputs.videos(spark, data_dir))
    return exploded_df.select("id", "tag", "topic")


def scan_parquet_columns(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    columns: Sequence[str] = ("id", "duration", "viewCount"),
) -> DataFrame:
    """Write the videos as Parquet and read back only the requested columns."""
    out = out or new_scratch_path(spark, "lake")
    lake.overwrite_videos(load(spark, data_dir, "video_responses"), out)
    return lake.read_videos(spark, out, columns)


def refresh_lake(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = inputs.SECOND_LOAD_START,
) -> DataFrame:
    """Write the videos from the first load, then fully overwrite them with the second load."""
    out = out or new_scratch_path(spark, "lake")
    for responses_df in inputs.split_by_cutoff(
        spark, data_dir, "video_responses", cutoff
    ):
        lake.overwrite_videos(responses_df, out)
    output_columns = ["id", "response_id", "title", "tags", "duration", "viewCount"]
    return lake.read_videos(spark, out, output_columns)


def backfill_daily_lake(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = inputs.SECOND_LOAD_START,
) -> DataFrame:
    """Write the first load partitioned by day, then rebuild only the days the second affects."""
    out = out or new_scratch_path(spark, "daily")
    initial_df, incremental_df = inputs.split_by_cutoff(
        spark, data_dir, "video_responses", cutoff
    )
    daily_lake.load(initial_df, out)
    daily_lake.backfill(initial_df, incremental_df, out)
    return daily_lake.read(spark, out)


def upsert_videos(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = inputs.SECOND_LOAD_START,
) -> DataFrame:
    """Write the first load, then upsert the second load twice to simulate a retried delivery.

    ``outcome`` indicates whether each video was inserted, updated or left unchanged.
    """
    initial_df, incremental_df = inputs.split_by_cutoff(
        spark, data_dir, "video_responses", cutoff
    )
    catalogue = Catalogue(spark, out or new_scratch_path(spark, "catalogue"))
    for responses_df in (initial_df, incremental_df, incremental_df):
        catalogue.merge(responses_df)
    return catalogue.videos()


def update_tag_metrics(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = inputs.SECOND_LOAD_START,
) -> DataFrame:
    """Incrementally update the first load's tag totals with the second load, delivered twice."""
    initial_df, incremental_df = inputs.split_by_cutoff(
        spark, data_dir, "video_responses", cutoff
    )
    catalogue = Catalogue(
        spark, out or new_scratch_path(spark, "catalogue"), with_tag_totals=True
    )
    catalogue.merge(initial_df)
    initial_counts_df = catalogue.tag_totals().selectExpr("tag", "n_videos AS n_before")
    for responses_df in (incremental_df, incremental_df):
        catalogue.merge(responses_df)
    comparison_df = (
        catalogue.tag_totals()
        .join(initial_counts_df, "tag", "left")
        .fillna({"n_before": 0})
    )
    return comparison_df.selectExpr(
        "tag", "n_before", "n_videos", "total_duration AS duration", "viewCount"
    )


def delete_removed_videos(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write videos and categories, delete videos removed upstream, and return the rest."""
    responses_df = load(spark, data_dir, "video_responses")
    catalogue = Catalogue(spark, out or new_scratch_path(spark, "catalogue"))
    catalogue.merge(responses_df)
    catalogue.add_categories(inputs.load_editor_categories(spark, data_dir))
    removal_status_df = stage(history.detect_removed_videos(responses_df)).frame
    catalogue.delete(removal_status_df.where("is_removed"))
    retention.retire(spark, catalogue.tables.folder)

    remaining_df = categories.with_category_count(
        catalogue.videos(), catalogue.tables.read("video_categories")
    )
    return remaining_df.join(removal_status_df, "id", "left").selectExpr(
        "id",
        "response_id",
        "viewCount",
        "n_categories",
        "is_removed IS NOT NULL AS was_gone",
    )
