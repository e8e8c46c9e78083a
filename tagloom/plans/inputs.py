"""Input loaders shared by the plans."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tagloom.operators import categories, centres, tokens
from tagloom.operators.videos import dedupe_responses
from tagloom.sources.tables import load, load_word_rules

# Default cutoff between the first and second load, for plans that run two loads.
SECOND_LOAD_START = datetime(2024, 3, 15, tzinfo=UTC)


def videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the video responses, deduplicated to one typed row per video."""
    return dedupe_responses(load(spark, data_dir, "video_responses"))


def load_editor_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct editor-assigned ``id, category`` pairs."""
    return categories.get_editor_categories(load(spark, data_dir, "video_labels"))


def load_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the videos' TF-IDF vectors, with one row per video and term."""
    return tokens.compute_tfidf(
        videos(spark, data_dir), load_word_rules(spark, data_dir)
    )


def preset_centres(spark: SparkSession, data_dir: str) -> centres.Centroids:
    """Load the manually defined centroids."""
    return centres.centroids_from_rows(load(spark, data_dir, "preset_centres"))


def split_by_cutoff(
    spark: SparkSession, data_dir: str, table_name: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split a table into rows that landed before the cutoff and rows that landed at or after it."""
    df = load(spark, data_dir, table_name)
    is_before_cutoff = col("landed_at") < lit(cutoff)
    return df.where(is_before_cutoff), df.where(~is_before_cutoff)
