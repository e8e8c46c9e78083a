"""Video joins and aggregations by category. A video can have zero or more categories."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, struct

from tagloom.functions.counters import COUNTERS
from tagloom.operators.breakdowns import build_group_profiles
from tagloom.operators.videos import MEASURES, explode_tags
from tagloom.scaling.ranking import top_per_group
from tagloom.scaling.scratch import stage
from tagloom.scaling.skew import skew_join


def get_editor_categories(labels: DataFrame) -> DataFrame:
    """Return the distinct non-null ``id, category`` pairs from the editors' labels."""
    return labels.select(col("video_id").alias("id"), "category").dropna().distinct()


def with_category_count(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``n_categories``, which is 0 for uncategorized videos."""
    counts = categories.groupBy("id").agg(
        count("category").cast("int").alias("n_categories")
    )
    return videos.join(counts, "id", "left").fillna({"n_categories": 0})


def join_categories(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Return one row per video and ``category``, which is null for uncategorized videos."""
    return with_category_count(videos, categories).join(categories, "id", "left")


def compute_category_totals(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute video count, duration and engagement per category, counting each video once."""
    category_videos = videos.join(categories, "id").select(
        "category", "tags", *MEASURES
    )
    return build_group_profiles(category_videos, "category").select(
        "category", "n_videos", "n_tags", "total_duration", "avg_duration", *COUNTERS
    )


def find_distinctive_tags(
    videos: DataFrame, categories: DataFrame, n: int = 10, min_videos: int = 5
) -> DataFrame:
    """Return the ``n`` tags with the highest lift in each category.

    Lift is the share of the category's videos that have the tag, divided by the share of all
    categorized videos that have it.
    """
    categories = stage(categories).frame
    categorized = stage(videos.select("id", "tags").join(categories, "id", "left_semi"))
    category_videos = categorized.frame.join(categories, "id")
    tag_counts = (
        explode_tags(categorized.frame).groupBy("tag").agg(count("*").alias("n_tagged"))
    )
    category_sizes = category_videos.groupBy("category").agg(
        count("*").alias("n_members")
    )
    category_tag_counts = (
        explode_tags(category_videos)
        .groupBy("category", "tag")
        .agg(count("*").alias("n_videos"))
        .where(col("n_videos") >= min_videos)
        .join(tag_counts.where(col("n_tagged") >= min_videos), "tag")
    )
    # Within a category, lift is proportional to this single ratio, so equal lifts tie exactly.
    in_category_share = col("n_videos") / col("n_tagged")
    top_tags = top_per_group(
        category_tag_counts,
        ["category"],
        [in_category_share.desc(), desc("n_videos"), "tag"],
        n,
    )
    lift = in_category_share * categorized.n_rows / col("n_members")
    return top_tags.join(category_sizes, "category").select(
        "category", "place", "tag", "n_videos", lift.alias("lift")
    )


def crosstab_categories(assignments: DataFrame, categories: DataFrame) -> DataFrame:
    """Cross-tabulate each video's single ``category_code`` with its editor-assigned categories."""
    video_codes = assignments.select("id", "category_code").dropna()
    joined = stage(video_codes.join(categories, "id")).frame
    pair_counts = joined.groupBy("category_code", "category").agg(
        count("*").alias("n_videos")
    )
    crosstab = stage(pair_counts).frame
    top_category = F.min(struct(-col("n_videos"), "category"))["category"]
    cluster_stats = (
        joined.groupBy("category_code")
        .agg(count_distinct("id").alias("n_in_cluster"))
        .join(
            crosstab.groupBy("category_code").agg(top_category.alias("best")),
            "category_code",
        )
    )
    category_sizes = crosstab.groupBy("category").agg(
        F.sum("n_videos").alias("n_in_category")
    )
    return skew_join(
        crosstab.join(category_sizes, "category"), cluster_stats, ["category_code"]
    ).select(
        "category_code",
        "category",
        "n_videos",
        (col("n_videos") / col("n_in_cluster")).alias("cluster_share"),
        (col("n_videos") / col("n_in_category")).alias("category_share"),
        (col("category") == col("best")).alias("is_best"),
    )
