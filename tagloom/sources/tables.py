"""Loaders for the input tables, each a Parquet file or directory named ``NAME.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom.functions.words import DEFAULT_KEYWORD, WordRules
from tagloom.scaling.actions import collect_bounded
from tagloom.sources.schemas import TABLE_SCHEMAS

MAX_STOP_WORDS = 100_000


def load(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{input_dir}/{name}.parquet")


def load_word_rules(
    spark: SparkSession, input_dir: str, keyword: str = DEFAULT_KEYWORD
) -> WordRules:
    """Load rules that exclude the keyword and the words in the ``stop_words`` table."""
    # Normalized words contain only the letters a to z, so no other entry can ever match.
    stop_words_df = (
        load(spark, input_dir, "stop_words").where("word RLIKE '^[a-z]+$'").distinct()
    )
    rows = collect_bounded(stop_words_df, MAX_STOP_WORDS, "stop words")
    return WordRules(frozenset(row.word for row in rows), keyword)
