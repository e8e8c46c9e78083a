"""Embed and cluster tags by co-occurrence, regardless of their text.

Each stem is initialized with a vector of hashed signs. Video vectors are then set to the normalized
sum of their stems, stem vectors to that of their videos, and so on, which moves co-occurring stems
closer together (Chen et al., "Fast and accurate network embeddings via very sparse random
projection", CIKM 2019). A tag's embedding is the normalized sum of its videos. No pairs are
generated and no vocabulary is collected, and the vectors have a fixed size, so MLlib can cluster
them.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    when,
)

from tagloom.functions.tags import MISSING_TAG, distinct_tags
from tagloom.functions.words import WordRules
from tagloom.operators import kmeans, naming, tokens
from tagloom.operators.kmeans import KMeansOptions
from tagloom.operators.videos import explode_tags
from tagloom.scaling.ranking import top_per_group
from tagloom.scaling.scratch import stage
from tagloom.scaling.skew import skew_join

DIMENSIONS = 24
DEFAULT_GROUP_OPTIONS = KMeansOptions(k=12, max_iterations=20)

_VECTOR_COLUMNS = [f"x{axis}" for axis in range(DIMENSIONS)]


def embed_tags(
    videos: DataFrame, rules: WordRules, smoothing_passes: int = 1
) -> DataFrame:
    """Return ``tag, n_videos, vector`` per non-missing tag. The vector is null if its videos have no words."""
    valid_tags = array_remove(distinct_tags(col("tags")), MISSING_TAG).alias("tags")
    tagged = stage(videos.select("id", valid_tags)).frame.where(array_size("tags") > 0)
    stems = stage(tokens.stems(tagged, rules).drop("word")).frame

    signs = (
        f"bit_get(xxhash64(stem), {bit}) - 0.5D AS {axis}"
        for bit, axis in enumerate(_VECTOR_COLUMNS)
    )
    video_vectors = _sum_and_normalize(stems.selectExpr("id", *signs), "id")
    for _ in range(smoothing_passes):
        stem_vectors = _sum_and_normalize(stems.join(video_vectors, "id"), "stem")
        video_vectors = _sum_and_normalize(
            skew_join(stems, stem_vectors, ["stem"], uses="n_rows"), "id"
        )
    tag_vectors = _sum_and_normalize(
        explode_tags(tagged.join(video_vectors, "id", "left")), "tag"
    )
    vector = when(isnotnull(_VECTOR_COLUMNS[0]), array(*_VECTOR_COLUMNS))
    return tag_vectors.select(
        "tag", col("n_rows").alias("n_videos"), vector.alias("vector")
    )


def cluster_tag_embeddings(
    videos: DataFrame, rules: WordRules, options: KMeansOptions = DEFAULT_GROUP_OPTIONS
) -> DataFrame:
    """Cluster the tag embeddings and return ``tag, n_videos, group_code, group_name``.

    Each group is labelled with a unique word that is frequent in it and rare elsewhere. The code
    and name are null for a tag without an embedding.
    """
    vectors = embed_tags(videos, rules).withColumnRenamed("tag", "id")
    tags = stage(vectors, n_placed=count("vector"))
    fits, costs = kmeans.mllib_fits(
        tags.frame.dropna(subset="vector"),
        tags.measures["n_placed"],
        lambda df: df.select("id", array_to_vector(col("vector")).alias("vector")),
        KMeans(maxIter=options.max_iterations),
        options,
    )
    slots = fits.where(col("fit") == kmeans.argmin_cost(costs)).drop("fit")
    clustered = tags.frame.join(slots, "id", "left").selectExpr(
        "id AS tag", "n_videos", "slot AS category_code"
    )
    labelled = skew_join(
        clustered,
        _label_groups(clustered.dropna(), rules, options.k),
        ["category_code"],
        "left",
    )
    fallback_label = concat(lit("group "), col("category_code").cast("string"))
    return labelled.select(
        "tag",
        "n_videos",
        col("category_code").alias("group_code"),
        coalesce("category", fallback_label).alias("group_name"),
    )


def _sum_and_normalize(df: DataFrame, key: str) -> DataFrame:
    """Return ``n_rows`` and the L2-normalized sum of the vectors for each key."""
    sums = df.groupBy(key).agg(
        count("*").alias("n_rows"),
        *(expr(f"sum({axis}) AS {axis}") for axis in _VECTOR_COLUMNS),
    )
    norm = expr(
        f"nullif(sqrt({' + '.join(f'{axis} * {axis}' for axis in _VECTOR_COLUMNS)}), 0)"
    )
    normalized = (f"{axis} / length AS {axis}" for axis in _VECTOR_COLUMNS)
    return sums.withColumn("length", norm).selectExpr(key, "n_rows", *normalized)


def _label_groups(clustered: DataFrame, rules: WordRules, n_groups: int) -> DataFrame:
    words = clustered.withColumn(
        "word", explode(array_distinct(rules.words(col("tag"))))
    )
    word_counts = words.groupBy("category_code", "word").agg(
        F.sum("n_videos").alias("n_uses")
    )
    # A word has at most one row per group, so each window partition is small.
    share = expr("n_uses / sum(n_uses) OVER (PARTITION BY word)")
    scored = word_counts.withColumn("score", ceil(col("n_uses") * share))
    top_words = top_per_group(
        scored, ["category_code"], [desc("score"), "word"], n_groups
    )
    precedence = (-F.max("score")).alias("precedence")
    return naming.assign_unique_labels(
        top_words.groupBy("category_code").agg(precedence, naming.collect_candidates())
    )
