"""Plans for finding related tags and similar videos, and for making predictions from tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.jobs import models
from tagloom.operators import embeddings, similarity
from tagloom.operators.kmeans import KMeansOptions
from tagloom.operators.tag_network import TagNetwork
from tagloom.plans import inputs
from tagloom.scaling.scratch import new_scratch_path
from tagloom.sources.tables import load_word_rules


def tag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tag pairs that co-occur in at least two videos, with their Jaccard index and lift."""
    return TagNetwork(inputs.videos(spark, data_dir)).cooccurrence()


def related_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most closely related tags for each tag."""
    return TagNetwork(inputs.videos(spark, data_dir)).related()


def tag_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group strongly linked tags into connected components, with no preset number of groups."""
    return TagNetwork(inputs.videos(spark, data_dir)).families()


def tag_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's centrality in the tag co-occurrence graph."""
    return TagNetwork(inputs.videos(spark, data_dir)).centrality()


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to four tags."""
    return TagNetwork(inputs.videos(spark, data_dir)).frequent_sets()


def semantic_tag_groups(
    spark: SparkSession,
    data_dir: str,
    options: KMeansOptions = embeddings.DEFAULT_GROUP_OPTIONS,
) -> DataFrame:
    """Cluster tag embeddings into labelled groups. Tags in a group need not share a stem."""
    rules = load_word_rules(spark, data_dir)
    return embeddings.cluster_tag_embeddings(
        inputs.videos(spark, data_dir), rules, options
    )


def similar_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five nearest neighbours per video with a tag cosine similarity of at least 0.5."""
    return similarity.find_nearest_neighbours(
        inputs.load_tfidf_vectors(spark, data_dir)
    )


def predict_video_category(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train a classifier on tags and editor-assigned categories, and predict each video's category.

    Saves the model, its test accuracy and the accuracy of a majority-class baseline.
    """
    return models.train_category_classifier(
        inputs.videos(spark, data_dir),
        inputs.load_editor_categories(spark, data_dir),
        load_word_rules(spark, data_dir),
        out or new_scratch_path(spark, "classifier"),
    )


def suggest_tags(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Suggest five additional tags for each video.

    Saves the hit rate on held-out tags alongside that of a most-popular-tags baseline.
    """
    videos_df = inputs.videos(spark, data_dir)
    return models.suggest_and_evaluate_tags(
        videos_df, out or new_scratch_path(spark, "suggestions")
    )
