"""Video and tag aggregations by keyword, topic, channel, month and spelling variant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    substring,
    try_divide,
    when,
)

from tagloom.functions.tags import distinct_tags
from tagloom.functions.words import WordRules
from tagloom.operators.metrics import video_aggregates
from tagloom.operators.quantiles import compute_exact_medians
from tagloom.operators.videos import flatten_entries, explode_tags
from tagloom.scaling.ranking import top_per_group
from tagloom.scaling.scratch import stage
from tagloom.scaling.skew import skew_join

MONTH_PATTERN = r"\A[0-9]{4}-(?:0[1-9]|1[0-2])"


def build_group_profiles(
    group_videos: DataFrame, group_key: str, *extra_aggs: Column
) -> DataFrame:
    """Compute totals, ``extra_aggs``, ``n_tags`` and the most frequent tag per group of videos.

    ``group_videos`` has one row per group and video. ``top_tag_videos`` is the number of videos in
    the group that have ``top_tag``.
    """
    rollup = _rollup_by_tag(group_videos, group_key, *extra_aggs)
    is_group_total = col("tag").isNull()
    metric_cols = [name for name in rollup.columns if name not in (group_key, "tag")]
    profiles = rollup.groupBy(group_key).agg(
        *(F.max(when(is_group_total, col(name))).alias(name) for name in metric_cols),
        count("tag").alias("n_tags"),
        F.min(when(~is_group_total, _top_tag_sort_key())).alias("top"),
    )
    top_tag_cols = {"top_tag": col("top.tag"), "top_tag_videos": col("top.n_videos")}
    return profiles.withColumns(top_tag_cols).drop("top")


def build_topic_profiles(videos: DataFrame) -> DataFrame:
    """Compute the video count, duration, views and top tag of each platform-assigned topic."""
    topic = explode(array_distinct("topics")).alias("topic")
    topic_videos = videos.select(topic, "tags", "duration", "viewCount").dropna(
        subset="topic"
    )
    return build_group_profiles(topic_videos, "topic").drop(
        "n_timed", "n_tags", "exact_duration"
    )


def build_channel_profiles(videos: DataFrame) -> DataFrame:
    """Compute the video count, duration, views, top tag and most viewed video of each channel."""
    channel_videos = videos.select(
        col("channelId").alias("channel_id"), "id", "tags", "duration", "viewCount"
    ).dropna(subset="channel_id")
    views_sort_key = struct(coalesce(-col("viewCount"), lit(1)), "id")
    top_video = F.min(when(col("tag").isNull(), views_sort_key))["id"].alias(
        "top_video"
    )
    return build_group_profiles(channel_videos, "channel_id", top_video).select(
        "channel_id",
        "n_videos",
        "n_tags",
        "total_duration",
        "avg_duration",
        "viewCount",
        "top_tag",
        "top_video",
    )


def aggregate_tags_by_keyword(videos: DataFrame, responses: DataFrame) -> DataFrame:
    """Aggregate tags by keyword, counting a video under each search that returned a copy of it."""
    search_hits = flatten_entries(responses).select("keyword", "id").distinct()
    details = stage(videos.select("id", "tags", "duration", "viewCount"))
    keyword_videos = skew_join(
        search_hits.repartition(details.n_tasks, "keyword", "id"), details, ["id"]
    )
    return _with_group_share(
        _rollup_by_tag(keyword_videos, "keyword"), "keyword"
    ).select(
        "keyword",
        "tag",
        "n_videos",
        "share",
        "total_duration",
        "avg_duration",
        "viewCount",
    )


def aggregate_tags_by_month(videos: DataFrame) -> DataFrame:
    """Count videos per tag and publish month, with month-over-month change and running total."""
    dated_videos = videos.where(col("publishedAt").rlike(MONTH_PATTERN))
    monthly_videos = dated_videos.select(
        substring("publishedAt", 1, 7).alias("publish_month"), "tags"
    )
    shares = _with_group_share(
        _rollup_by_tag(monthly_videos, "publish_month"), "publish_month"
    )
    month_index = expr(
        "int(left(publish_month, 4)) * 12 + int(right(publish_month, 2))"
    )
    # Each tag has at most one row per month, so window partitions stay small.
    tag_window = Window.partitionBy("tag").orderBy("publish_month")
    is_consecutive = lag(month_index).over(tag_window) == month_index - 1
    prev_month_count = when(is_consecutive, lag("n_videos").over(tag_window)).otherwise(
        0
    )
    return shares.select(
        "tag",
        "publish_month",
        "n_videos",
        "share",
        (col("n_videos") - prev_month_count).alias("delta"),
        F.sum("n_videos").over(tag_window).alias("running_videos"),
    )


def get_most_viewed_videos(videos: DataFrame, n: int = 3) -> DataFrame:
    """Return each tag's ``n`` most viewed videos and their share of the tag's views."""
    with_views = videos.select("id", "title", "tags", "viewCount").dropna(
        subset="viewCount"
    )
    video_tags = explode_tags(stage(with_views).frame)
    tag_views = video_tags.groupBy("tag").agg(
        F.sum(col("viewCount").cast("double")).alias("views")
    )
    top_videos = top_per_group(video_tags, ["tag"], [desc("viewCount"), "id"], n)
    view_share = try_divide("viewCount", "views").alias("view_share")
    return top_videos.join(tag_views, "tag").select(
        "tag", "place", "id", "title", "viewCount", view_share
    )


def compute_engagement_rates(videos: DataFrame) -> DataFrame:
    """Compute median views and the like, comment and approval rates of each tag.

    Each rate uses only videos where both its counters are non-null: a hidden counter is not zero.
    """
    counter_cols = ("viewCount", "likeCount", "dislikeCount", "commentCount")
    staged = stage(videos.select("tags", *counter_cols), most_views=F.max("viewCount"))
    video_tags = explode_tags(staged.frame)
    views, likes, dislikes, comments = (
        col(name).cast("double") for name in counter_cols
    )
    rates = video_tags.groupBy("tag").agg(
        count("*").alias("n_videos"),
        _ratio_of_sums(likes, views).alias("like_rate"),
        _ratio_of_sums(comments, views).alias("comment_rate"),
        _ratio_of_sums(likes, likes + dislikes).alias("approval"),
    )
    medians = compute_exact_medians(
        video_tags, "tag", "viewCount", staged.measures["most_views"] or 0
    )
    return rates.join(medians, "tag", "left").selectExpr(
        "tag",
        "n_videos",
        "median AS median_views",
        "like_rate",
        "comment_rate",
        "approval",
    )


def group_tag_variants(videos: DataFrame, rules: WordRules) -> DataFrame:
    """Group tags by ``signature``, their set of stems, and count the videos in each group."""
    signature = array_join(sort_array(array_distinct(rules.stems(col("tag")))), " ")
    tag_signatures = stage(
        explode_tags(videos).select("id", "tag", signature.alias("signature"))
    ).frame
    tag_signatures = tag_signatures.where("signature != ''")
    variants = (
        tag_signatures.groupBy("signature", "tag")
        .agg(count("*").alias("n_videos"))
        .groupBy("signature")
        .agg(count("*").alias("n_tags"), F.min(_top_tag_sort_key()).alias("main"))
    )
    video_counts = tag_signatures.groupBy("signature").agg(
        count_distinct("id").alias("n_videos")
    )
    return variants.join(video_counts, "signature").selectExpr(
        "signature",
        "n_tags",
        "n_videos",
        "main.tag AS main_tag",
        "main.n_videos AS main_tag_videos",
    )


def _rollup_by_tag(
    group_videos: DataFrame, group_key: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate by group and tag in one pass. Rows with a null tag hold the group totals."""
    tags_with_null = array_append(distinct_tags(col("tags")), lit(None).cast("string"))
    video_tags = group_videos.withColumn("tag", explode(tags_with_null))
    return video_tags.groupBy(group_key, "tag").agg(
        *video_aggregates(group_videos.columns), *extra_aggs
    )


def _with_group_share(rollup: DataFrame, group_key: str) -> DataFrame:
    rollup = stage(rollup).frame
    group_totals = rollup.where("tag IS NULL").select(
        group_key, col("n_videos").alias("n_in_group")
    )
    joined = skew_join(rollup.where("tag IS NOT NULL"), group_totals, [group_key])
    return joined.withColumn("share", col("n_videos") / col("n_in_group"))


def _top_tag_sort_key() -> Column:
    return struct(-col("n_videos"), "tag", "n_videos")


def _ratio_of_sums(numerator: Column, denominator: Column) -> Column:
    both_present = numerator.isNotNull() & denominator.isNotNull()
    return try_divide(
        F.sum(when(both_present, numerator)), F.sum(when(both_present, denominator))
    )
