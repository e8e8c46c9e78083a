"""Jobs that train models on tags and save the models and their holdout scores for later use."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from tagloom.functions.words import WordRules
from tagloom.operators import classifier, suggestions, tokens
from tagloom.operators.tag_network import TagNetwork
from tagloom.scaling.scratch import scratch_scope, stage
from tagloom.sources import datasets

log = logging.getLogger(__name__)


def train_category_classifier(
    videos: DataFrame, categories: DataFrame, rules: WordRules, output_dir: str
) -> DataFrame:
    """Train on editor-assigned categories and return ``id, split, category`` for every video.

    Writes ``model``, ``predictions`` and test ``accuracy`` (with its baseline) to ``output_dir``.
    """
    spark = videos.sparkSession
    with scratch_scope(spark):
        categories = stage(categories).frame
        videos = classifier.with_split(videos, categories)
        videos = stage(videos.select("id", "split", "tags")).frame
        stems = stage(tokens.stems(videos, rules).drop("word")).frame
        train_labels = categories.join(
            videos.where("split = 'train'"), "id", "left_semi"
        )
        save_classifier(classifier.train(stems, train_labels), f"{output_dir}/model")

        model = load_classifier(spark, f"{output_dir}/model")
        predictions = datasets.replace_table(
            classifier.predict(videos.drop("tags"), stems, model),
            f"{output_dir}/predictions",
        )
        accuracy = classifier.evaluate_accuracy(
            predictions.where("split = 'test'"), categories, model
        )
        _write_and_log_scores(accuracy, f"{output_dir}/accuracy")
    return predictions


def predict_categories(
    videos: DataFrame, rules: WordRules, classifier_dir: str
) -> DataFrame:
    """Add ``category`` to new videos using the model saved by ``train_category_classifier``."""
    model = load_classifier(videos.sparkSession, f"{classifier_dir}/model")
    return classifier.predict(videos, stage(tokens.stems(videos, rules)).frame, model)


def save_classifier(model: classifier.NaiveBayesModel, path: str) -> None:
    """Save a model as two tables, ``categories`` and ``evidence``."""
    datasets.replace_tables(
        {f"{path}/categories": model.categories, f"{path}/evidence": model.evidence}
    )


def load_classifier(spark: SparkSession, path: str) -> classifier.NaiveBayesModel:
    """Load a model saved by ``save_classifier``."""
    return classifier.NaiveBayesModel(
        datasets.read_table(spark, f"{path}/categories"),
        datasets.read_table(spark, f"{path}/evidence"),
    )


def suggest_and_evaluate_tags(videos: DataFrame, output_dir: str) -> DataFrame:
    """Hold out one tag from some videos and return ``id, place, tag`` suggestions for all videos.

    Writes ``suggestions`` and ``recovery`` (holdout recall with its baseline) to ``output_dir``.
    """
    with scratch_scope(videos.sparkSession):
        masked_videos = stage(suggestions.hold_out_one_tag(videos)).frame
        network = TagNetwork(masked_videos)
        suggested = datasets.replace_table(
            suggestions.suggest_from_rules(network), f"{output_dir}/suggestions"
        )
        baseline = suggestions.suggest_most_frequent(network)
        _write_and_log_scores(
            suggestions.evaluate_recall(masked_videos, suggested, baseline),
            f"{output_dir}/recovery",
        )
    ranked_tags = suggested.select(
        "id", posexplode("suggested").alias("position", "tag")
    )
    return ranked_tags.selectExpr("id", "position + 1 AS place", "tag")


def _write_and_log_scores(scores: DataFrame, path: str) -> None:
    log.info("%s: %s", path, datasets.replace_table(scores, path).first().asDict())
