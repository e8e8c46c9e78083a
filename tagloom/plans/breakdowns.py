"""Video and tag metrics by category, keyword, topic, channel and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators import breakdowns, categories, history, sketches
from tagloom.plans import inputs
from tagloom.scaling.scratch import new_scratch_path
from tagloom.sources import datasets
from tagloom.sources.tables import load


def attach_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video and editor-assigned category, or one row if it is uncategorised."""
    joined = categories.join_categories(*_load_videos_and_categories(spark, data_dir))
    return joined.select("id", "category", "n_categories", "title", "viewCount")


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate video count, duration and engagement per category."""
    return categories.compute_category_totals(
        *_load_videos_and_categories(spark, data_dir)
    )


def distinctive_category_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most distinctive tags for each category."""
    return categories.find_distinctive_tags(
        *_load_videos_and_categories(spark, data_dir)
    )


def keyword_tag_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tag metrics for every search keyword."""
    responses = load(spark, data_dir, "video_responses")
    return breakdowns.aggregate_tags_by_keyword(
        inputs.videos(spark, data_dir), responses
    )


def topic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the video count, duration, views and top tag for each API-assigned topic."""
    return breakdowns.build_topic_profiles(inputs.videos(spark, data_dir))


def channel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the video count, duration, views and tag usage for each channel."""
    return breakdowns.build_channel_profiles(inputs.videos(spark, data_dir))


def top_videos_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's three most viewed videos and their share of the tag's views."""
    return breakdowns.get_most_viewed_videos(inputs.videos(spark, data_dir))


def tag_engagement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's median views and its like, comment and approval rates."""
    return breakdowns.compute_engagement_rates(inputs.videos(spark, data_dir))


def monthly_tag_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tag usage by publication month."""
    return breakdowns.aggregate_tags_by_month(inputs.videos(spark, data_dir))


def tag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each tag was added to and removed from each video, across its fetches."""
    return history.build_tag_intervals(load(spark, data_dir, "video_responses"))


def tag_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view growth rate of each tag's videos between fetches."""
    responses = load(spark, data_dir, "video_responses")
    return history.compute_view_growth(responses, inputs.videos(spark, data_dir))


def approx_videos_per_tag(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a sketch per tag and day, then estimate weekly and overall video counts from them."""
    path = f"{out or new_scratch_path(spark, 'sketches')}/daily_sketches"
    responses = load(spark, data_dir, "video_responses")
    daily_sketches = datasets.replace_table(
        sketches.build_daily_video_sketches(responses), path
    )
    return sketches.estimate_videos_per_period(daily_sketches)


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tag's median and upper percentiles of duration, which are robust to outliers."""
    return sketches.estimate_duration_quantiles(inputs.videos(spark, data_dir))


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tags in the raw feed without counting every distinct tag."""
    return sketches.estimate_frequent_tags(load(spark, data_dir, "video_responses"))


def _load_videos_and_categories(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.videos(spark, data_dir), inputs.load_editor_categories(
        spark, data_dir
    )
