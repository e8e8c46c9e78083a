"""Naive Bayes classifier that predicts a video's editor-assigned category from its stems.

The model is stored as two tables, so vocabulary size and the number of categories are unbounded.
Log probabilities are stored as fixed-point integers (millionths). Their sums are therefore exact,
and videos with identical tags get identical predictions regardless of Spark's summation order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    log,
    when,
    zeroifnull,
)

from tagloom.scaling.ranking import first_per_group
from tagloom.scaling.scratch import stage
from tagloom.scaling.skew import skew_join

SMOOTHING = 0.2
HOLDOUT_MODULUS = 5


@dataclass(frozen=True)
class NaiveBayesModel:
    """A trained Naive Bayes model.

    ``categories`` has ``category, n_videos, prior, unseen`` and ``evidence`` has ``stem, category,
    gain``. Each in-vocabulary stem adds ``unseen`` to a category's score, plus its ``gain`` for
    that category, if any.
    """

    categories: DataFrame
    evidence: DataFrame

    def commonest_category(self) -> str | None:
        """Return the majority class, which is the fallback for videos with no known stems."""
        top_row = self.categories.orderBy(desc("n_videos"), "category").first()
        return top_row and top_row.category


def is_held_out() -> Column:
    """Return whether a video is in the deterministic 20% holdout set."""
    return col("response_id") % HOLDOUT_MODULUS == 0


def with_split(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Add a ``split`` column with the value ``unlabelled``, ``test`` or ``train``."""
    labelled_ids = categories.select("id", lit(True).alias("is_labelled")).distinct()
    split = when(isnull("is_labelled"), "unlabelled").when(is_held_out(), "test")
    joined = videos.join(labelled_ids, "id", "left")
    return joined.select(*videos.columns, split.otherwise("train").alias("split"))


def train(
    stems: DataFrame, examples: DataFrame, smoothing: float = SMOOTHING
) -> NaiveBayesModel:
    """Train a model on ``id, category`` examples and their videos' ``id, stem`` rows."""
    stem_counts = stage(
        stems.join(examples, "id").groupBy("stem", "category").count()
    ).frame
    vocab_size = max(stem_counts.select("stem").distinct().count(), 1)
    category_sizes = examples.groupBy("category").agg(count("*").alias("n_videos"))
    stem_totals = stem_counts.groupBy("category").agg(F.sum("count").alias("n_uses"))
    categories = category_sizes.join(stem_totals, "category", "left").select(
        "category",
        "n_videos",
        _fixed_point_log(col("n_videos")).alias("prior"),
        _fixed_point_log(
            smoothing / (zeroifnull("n_uses") + smoothing * vocab_size)
        ).alias("unseen"),
    )
    gain = _fixed_point_log(1 + col("count") / smoothing).alias("gain")
    return NaiveBayesModel(categories, stem_counts.select("stem", "category", gain))


def predict(videos: DataFrame, stems: DataFrame, model: NaiveBayesModel) -> DataFrame:
    """Add the most likely ``category``, or the majority class for videos with no known stems."""
    known_stems = skew_join(stems, model.evidence, ["stem"], uses=stems)
    known_stems = stage(known_stems.select("id", "stem", "category", "gain")).frame
    stem_counts = stage(
        known_stems.groupBy("id").agg(count_distinct("stem").alias("count"))
    ).frame

    # Among categories with no evidence for a video's stems, the best depends only on stem count.
    distinct_counts = stem_counts.agg(collect_set("count")).scalar()
    base_score = col("prior") + col("count") * col("unseen")
    categories_by_count = model.categories.withColumn("count", explode(distinct_counts))
    fallbacks = first_per_group(
        categories_by_count, ["count"], [base_score.desc(), "category"]
    )
    fallback_candidates = skew_join(
        stem_counts, fallbacks, ["count"], uses=stem_counts
    ).selectExpr("id", "category", "0L AS gain")

    gains = (
        known_stems.drop("stem")
        .unionByName(fallback_candidates)
        .groupBy("id", "category")
        .sum("gain")
    )
    candidates = skew_join(gains, model.categories, ["category"]).join(
        stem_counts, "id"
    )
    score = base_score + col("sum(gain)")
    predictions = first_per_group(
        candidates, ["id"], [score.desc(), "category"]
    ).select("id", "category")
    category = coalesce("category", lit(model.commonest_category()))
    return videos.join(predictions, "id", "left").withColumn("category", category)


def evaluate_accuracy(
    predictions: DataFrame, categories: DataFrame, model: NaiveBayesModel
) -> DataFrame:
    """Return one row with the accuracy of the model and of the majority-class baseline.

    A prediction is correct if it matches any of the video's labels.
    """
    joined = predictions.join(categories.withColumnRenamed("category", "label"), "id")
    hits_per_video = joined.groupBy("id").agg(
        count_if(col("label") == col("category")).alias("model"),
        count_if(col("label") == lit(model.commonest_category())).alias("baseline"),
    )
    return hits_per_video.selectExpr(
        "count(*) AS n_test_videos",
        "avg(model) AS accuracy",
        "avg(baseline) AS baseline_accuracy",
    )


def _fixed_point_log(value: Column) -> Column:
    return (log(value) * 1_000_000).cast("bigint")
