"""Build a training set from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a session, the previous stage's output and the input table directory. All stages
except the last return document rows with their columns unchanged. See each operator's docstring
for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.llm import decontamination, jaccard_join, mixing, quality_classifier
from tagloom.llm.queries import SOURCE_WEIGHTS, write_and_read_token_files, load
from tagloom.scaling.scratch import stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on the labelled documents and drop the documents it rejects."""
    model = quality_classifier.fit(docs, load(spark, sf_dir, "labels"))
    return quality_classifier.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return jaccard_join.deduplicate_by_group(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = decontamination.find_leaks(docs, load(spark, sf_dir, "benchmark"))
    return decontamination.drop_leaks(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each at most three times."""
    return mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS)).apply(docs)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, out: str | None = None
) -> DataFrame:
    """Write the token files and return each document's location in them."""
    return write_and_read_token_files(docs, out)


STAGES = [
    ("quality_classifier", keep_good),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as input to the next stage.

    Token files are written to the new directory ``out``, or to the shared directory by default.
    """
    docs = load(spark, sf_dir, "documents")
    previous = None
    for _, stage_fn in STAGES:
        options = {"out": out} if stage_fn is write_token_files else {}
        staged = stage(stage_fn(spark, docs, sf_dir, **options))
        if previous:
            previous.remove()
        docs, previous = staged.frame, staged
    return docs
