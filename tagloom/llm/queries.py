"""Queries that run each operator with production settings on a folder of ``NAME.parquet`` tables."""

from __future__ import annotations

import logging
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from tagloom.filesystem import list_child_names, get_size_bytes
from tagloom.llm import (
    decontamination,
    jaccard_join,
    language_id,
    mixing,
    passage_dedup,
    quality_classifier,
    quality_rules,
    reply_trees,
    site_templates,
    token_files,
)
from tagloom.scaling.scratch import new_scratch_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string, answer string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1

_ROW_GROUP_BYTES = 128 * 1024 * 1024

log = logging.getLogger(__name__)


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
    # A single small file is read by one task, so repartition it to use all cores.
    is_single_file = next(list_child_names(spark, path), None) == f"{name}.parquet"
    if is_single_file and get_size_bytes(spark, path) <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a quality classifier. A third is ``held_out`` for evaluation."""
    docs = load(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    model = quality_classifier.fit(docs, load(spark, folder, "labels").where(~held_out))
    scored_df = quality_classifier.score(docs, model)
    return scored_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shingle count and near-duplicate group."""
    return jaccard_join.near_duplicate_groups(load(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains benchmark items, with supporting evidence."""
    docs = load(spark, folder, "documents")
    leaks = decontamination.find_leaks(docs, load(spark, folder, "benchmark"))
    return decontamination.report(docs, leaks)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear conversations and compute digests by parsing the formatted output."""
    return reply_trees.compute_digests(
        reply_trees.format_best_paths(reply_trees.turns_to_reply_chains(turns))
    ).drop("rank")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words allocated to each document in a corpus-sized data mix."""
    docs = load(spark, folder, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(SOURCE_WEIGHTS)).allocation()


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics, failure bitmask, and base and standard policy outcomes."""
    results_df = quality_rules.write_rule_results(load(spark, folder, "documents"))
    base_failed = ~quality_rules.BASE_POLICY.keeps(col("failures"))
    return quality_rules.apply_policy(results_df, quality_rules.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        "kept",
        "failures",
        "policy",
    )


def token_index(
    spark: SparkSession, folder: str, output_path: str | None = None
) -> DataFrame:
    """Write all documents to token files and return an index of their contents."""
    return write_and_read_token_files(load(spark, folder, "documents"), output_path)


def write_and_read_token_files(
    docs: DataFrame, output_path: str | None = None, tokenizer_file: str | None = None
) -> DataFrame:
    """Write token files and read back each document's location, length and checksum.

    ``output_path`` defaults to a new path in the shared scratch directory. ``tokenizer_file``
    defaults to ``TOKENIZER_FILE`` in the directory set by the ``TOKENIZER_DIR`` environment
    variable.
    """
    tokenizer_path = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    output_path = output_path or new_scratch_path(docs.sparkSession, "tokens")
    token_files.write(
        docs, output_path, tokenizer_path.read_text(encoding="utf-8"), EOS_TOKEN_ID
    )
    log.info("token files written to %s", output_path)
    return token_files.read(docs.sparkSession, output_path, with_ids=False)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return site_templates.extract_main_text(load(spark, folder, "pages"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A fifth is ``held_out`` for evaluation."""
    docs = load(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    predictions = language_id.identify_languages(
        docs, language_id.fit(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages that occur in an earlier document and report the removed spans."""
    return passage_dedup.remove_repeated_passages(
        load(spark, folder, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``of`` folds. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
