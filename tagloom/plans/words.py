"""Plans for processing tag text: tokenization, normalization, stemming and TF-IDF."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tagloom.functions.words import WordRules, normalize
from tagloom.operators import breakdowns, tokens
from tagloom.plans import inputs
from tagloom.scaling.scratch import new_scratch_path
from tagloom.sources import datasets
from tagloom.sources.tables import load_word_rules


def tag_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each video's tags on spaces into raw, unnormalized tokens."""
    return tokens.tokenize_tags(inputs.videos(spark, data_dir))


def normalized_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each distinct raw token to its normalized form, to show what normalization removes."""
    token_counts_df = (
        tag_tokens(spark, data_dir).groupBy("piece").agg(count("*").alias("n_uses"))
    )
    return token_counts_df.select(
        "piece", normalize(col("piece")).alias("word"), "n_uses"
    )


def filtered_tokens(
    spark: SparkSession, data_dir: str, rules: WordRules | None = None
) -> DataFrame:
    """Count each video's normalized words, by default excluding stop words and the default keyword."""
    rules = rules or load_word_rules(spark, data_dir)
    return tokens.count_words(inputs.videos(spark, data_dir), rules)


def stem_vocabulary(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the lookup table that maps every tag word to its stem."""
    path = f"{out or new_scratch_path(spark, 'words')}/vocabulary"
    rules = load_word_rules(spark, data_dir)
    return datasets.replace_table(
        tokens.build_vocabulary(inputs.videos(spark, data_dir), rules), path
    )


def video_stems(
    spark: SparkSession, data_dir: str, rules: WordRules | None = None
) -> DataFrame:
    """Return each video's distinct stems, each with a representative word, for clustering."""
    return tokens.stems(
        inputs.videos(spark, data_dir), rules or load_word_rules(spark, data_dir)
    )


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TF-IDF weight of each stem unigram and bigram in each video's tags."""
    return inputs.load_tfidf_vectors(spark, data_dir).drop("is_first")


def tag_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tags that differ only in spelling, inflection or word order."""
    rules = load_word_rules(spark, data_dir)
    return breakdowns.group_tag_variants(inputs.videos(spark, data_dir), rules)
