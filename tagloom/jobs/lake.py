"""The preprocess stage: builds the data lake that all metrics read from.

A lake is a directory of Parquet tables:

``videos``            one row per video
``video_categories``  distinct ``id, category_code, category`` rows
``centres``           the fitted centroids, in the same schema as ``preset_centres``
``labels``            the label for each category code
``quarantine``        the rejected files, if the lake was built from files
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_list, sort_array, struct

from tagloom.functions.words import WordRules
from tagloom.operators import clustering, videos
from tagloom.operators.kmeans import KMeansOptions
from tagloom.scaling.scratch import scratch_scope, stage
from tagloom.sources import datasets, landed_files


def build_from_files(
    files: DataFrame, lake: str, rules: WordRules, options: KMeansOptions
) -> None:
    """Rebuild the lake's videos and categories from landed video detail files.

    Intermediate tables are deleted once the lake is written. The input is not modified.
    """
    with scratch_scope(files.sparkSession):
        lineage_columns = (
            "file_id",
            "file_path",
            "status",
            "opens_file",
            "response_no",
            "item_no",
        )
        entries = videos.parse_file_entries(files).select(
            *lineage_columns, "id", *videos.VIDEO_DETAILS
        )
        entries = stage(entries).frame
        deduplicated = videos.dedupe_file_entries(entries)
        rejected = landed_files.get_rejected_files(entries.where("opens_file"))
        datasets.replace_tables(
            {
                f"{lake}/videos": deduplicated.select(
                    "id", "file_id", *videos.VIDEO_DETAILS
                ),
                f"{lake}/quarantine": rejected.hint("rebalance"),
            }
        )
        categorize(files.sparkSession, lake, rules, options)


def build_from_responses(
    responses: DataFrame, lake: str, rules: WordRules, options: KMeansOptions
) -> None:
    """Rebuild the lake's videos and categories from API responses."""
    overwrite_videos(responses, lake)
    categorize(responses.sparkSession, lake, rules, options)


def overwrite_videos(
    responses: DataFrame, lake: str, columns: Sequence[str] = videos.VIDEO_COLUMNS
) -> None:
    """Overwrite only the ``videos`` table with the deduplicated videos from the responses."""
    datasets.replace_table(
        videos.dedupe_responses(responses).select(*columns), f"{lake}/videos"
    )


def overwrite_memberships(categories: DataFrame, lake: str) -> None:
    """Overwrite ``video_categories`` with externally supplied, distinct ``id, category`` pairs."""
    datasets.replace_table(categories, f"{lake}/video_categories")


def categorize(
    spark: SparkSession, lake: str, rules: WordRules, options: KMeansOptions
) -> None:
    """Cluster the lake's videos into categories and write the result to the lake."""
    with scratch_scope(spark):
        video_tags = read_videos(spark, lake, ["id", "tags"])
        write_categories(clustering.categorize_stems(video_tags, rules, options), lake)


def write_categories(result: clustering.ClusteringResult, lake: str) -> None:
    """Write the memberships, centroids and labels of a clustering result."""
    datasets.replace_tables(
        {
            f"{lake}/video_categories": result.of_videos,
            f"{lake}/centres": result.centres,
            f"{lake}/labels": result.labels,
        }
    )


def read_videos(
    spark: SparkSession, lake: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the ``videos`` table, optionally selecting only the given columns."""
    return datasets.read_table(spark, f"{lake}/videos", columns)


def read_memberships(spark: SparkSession, lake: str) -> DataFrame:
    """Read the ``video_categories`` table."""
    return datasets.read_table(spark, f"{lake}/video_categories")


def read_categorized(spark: SparkSession, lake: str) -> DataFrame:
    """Read all videos with their ascending ``category_codes`` and matching ``categories`` names."""
    sorted_categories = sort_array(
        collect_list(struct("category_code", "category"))
    ).alias("listed")
    categories_by_video = (
        read_memberships(spark, lake).groupBy("id").agg(sorted_categories)
    )
    return (
        read_videos(spark, lake)
        .join(categories_by_video, "id", "left")
        .selectExpr(
            "id",
            *videos.VIDEO_DETAILS,
            "coalesce(listed.category_code, array()) AS category_codes",
            "coalesce(listed.category, array()) AS categories",
        )
    )
