"""Plans that derive categories by clustering, using either fitted or preset centroids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.words import DEFAULT_KEYWORD
from tagloom.jobs import lake
from tagloom.operators import categories, centres, clustering, kmeans, naming
from tagloom.operators.kmeans import KMeansOptions
from tagloom.plans import inputs
from tagloom.plans.words import video_stems
from tagloom.scaling.scratch import new_scratch_path
from tagloom.sources import datasets
from tagloom.sources.landed_files import load_files
from tagloom.sources.tables import load, load_word_rules


def build_lake(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    options: KMeansOptions = KMeansOptions(),
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Build the lake from landed detail files and return its videos with their categories."""
    out = out or new_scratch_path(spark, "lake")
    files_df = load_files(spark, data_dir, "video_files")
    lake.build_from_files(
        files_df, out, load_word_rules(spark, data_dir, keyword), options
    )
    return lake.read_categorized(spark, out)


def categorize_videos(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    options: KMeansOptions = KMeansOptions(),
    keyword: str = DEFAULT_KEYWORD,
) -> DataFrame:
    """Cluster stems into labelled categories, write them, and return each stem's category."""
    rules = load_word_rules(spark, data_dir, keyword)
    fit_result = clustering.categorize_stems(
        inputs.videos(spark, data_dir), rules, options
    )
    lake.write_categories(fit_result, out or new_scratch_path(spark, "categories"))
    return fit_result.members


def kmeans_clusters(
    spark: SparkSession, data_dir: str, options: KMeansOptions = KMeansOptions()
) -> DataFrame:
    """Fit k-means on the stems and return the centroids in the ``preset_centres`` format."""
    _, centroids = clustering.fit_stems(
        video_stems(spark, data_dir), [options.k], options
    ).best()
    return centroids


def elbow_costs(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = range(1, 11),
    options: KMeansOptions = KMeansOptions(),
) -> DataFrame:
    """Compute the clustering cost for each k. Choose the k where the curve flattens."""
    return clustering.compute_elbow_costs(video_stems(spark, data_dir), ks, options)


def cluster_whole_videos(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    options: KMeansOptions = KMeansOptions(),
) -> DataFrame:
    """Cluster full tag lists into labelled categories, exactly one per video, and write them."""
    rules = load_word_rules(spark, data_dir)
    fit_result = clustering.categorize_whole(
        inputs.videos(spark, data_dir), rules, options
    )
    lake.write_categories(fit_result, out or new_scratch_path(spark, "categories"))
    return fit_result.members


def cluster_tags(
    spark: SparkSession, data_dir: str, options: KMeansOptions = KMeansOptions()
) -> DataFrame:
    """Cluster the distinct tags by text similarity."""
    rules = load_word_rules(spark, data_dir)
    return clustering.cluster_tags(inputs.videos(spark, data_dir), rules, options)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each video's stems to the nearest preset centroid, without fitting a model."""
    centroids = inputs.preset_centres(spark, data_dir)
    return centres.assign_stems(video_stems(spark, data_dir), centroids)


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos and stems assigned to each preset centroid."""
    return naming.compute_cluster_sizes(assign_clusters(spark, data_dir))


def cluster_word_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how strongly each word is associated with each preset cluster."""
    return naming.score_words(naming.group_by_video(assign_clusters(spark, data_dir)))


def cluster_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four most representative words for each preset cluster."""
    return naming.get_top_words(naming.group_by_video(assign_clusters(spark, data_dir)))


def cluster_labels(
    spark: SparkSession, data_dir: str, assignment: DataFrame | None = None
) -> DataFrame:
    """Generate a unique label for each cluster in ``assignment`` (default: the preset clusters)."""
    if assignment is None:
        assignment = assign_clusters(spark, data_dir)
    return naming.labels(assignment)


def nearest_category_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's nearest preset centroid, or null if its tags produce no terms."""
    assignments_df = _assign_preset_centroids(spark, data_dir)
    return (
        inputs.videos(spark, data_dir).select("id").join(assignments_df, "id", "left")
    )


def refine_centres(
    spark: SparkSession, data_dir: str, out: str | None = None, iterations: int = 10
) -> DataFrame:
    """Refine and write the preset centroids, and return each video's old and new cluster code."""
    presets_df = load(spark, data_dir, "preset_centres")
    assignments_df, refined_df = kmeans.refine_centroids(
        inputs.load_tfidf_vectors(spark, data_dir), presets_df, iterations
    )
    datasets.replace_table(
        refined_df, f"{out or new_scratch_path(spark, 'refined')}/centres"
    )
    return assignments_df


def cluster_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute silhouette scores (cohesion and separation) for the preset video clusters."""
    centroids = inputs.preset_centres(spark, data_dir)
    return clustering.compute_silhouettes(
        inputs.load_tfidf_vectors(spark, data_dir), centroids
    )


def cluster_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate the preset clusters against the editor-assigned categories."""
    assignments_df = _assign_preset_centroids(spark, data_dir)
    return categories.crosstab_categories(
        assignments_df, inputs.load_editor_categories(spark, data_dir)
    )


def _assign_preset_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    centroids = inputs.preset_centres(spark, data_dir)
    return centres.assign_vectors(inputs.load_tfidf_vectors(spark, data_dir), centroids)
