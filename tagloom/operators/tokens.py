"""Tokenization, stemming and TF-IDF vectorization of video tags.

A video's words, stems and terms are all computed within its row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    explode,
    expr,
    flatten,
    inline,
    log,
    posexplode,
    posexplode_outer,
    sort_array,
    sqrt,
    transform,
)

from tagloom.functions.stemming import porter_stem
from tagloom.functions.tags import distinct_tags
from tagloom.functions.words import WordRules, split_tag
from tagloom.scaling.scratch import StagedTable, stage
from tagloom.scaling.skew import skew_join


def tokenize_tags(videos: DataFrame) -> DataFrame:
    """Split the sorted distinct tags on spaces into raw tokens: ``id, tag_no, piece_no, piece``."""
    tags = posexplode(sort_array(distinct_tags(col("tags")))).alias("tag_at", "tag")
    tokens = posexplode(split_tag(col("tag"))).alias("piece_at", "piece")
    tokenized = videos.select("id", tags).select("id", "tag_at", tokens)
    return tokenized.selectExpr(
        "id", "tag_at + 1 AS tag_no", "piece_at + 1 AS piece_no", "piece"
    )


def count_words(videos: DataFrame, rules: WordRules) -> DataFrame:
    """Count word occurrences across each video's distinct tags, as ``id, word, n_uses``."""
    word_lists = videos.select(
        "id", sort_array(rules.words(_concat_tags())).alias("terms")
    )
    return _count_terms(word_lists).selectExpr("id", "term AS word", "tf AS n_uses")


def build_vocabulary(videos: DataFrame, rules: WordRules) -> DataFrame:
    """Return ``word, stem, n_videos`` for each distinct word, stemming each word only once."""
    words = videos.select(
        explode(array_distinct(rules.words(_concat_tags()))).alias("word")
    )
    counts = words.groupBy("word").agg(count("*").alias("n_videos"))
    return counts.select("word", porter_stem(col("word")).alias("stem"), "n_videos")


def stems(
    videos: DataFrame, rules: WordRules, passthrough_cols: Sequence[str] = ("id",)
) -> DataFrame:
    """Return ``id, stem, word``: each video's distinct stems and their alphabetically first word."""
    return videos.select(
        *passthrough_cols, inline(rules.distinct_stems(_concat_tags()))
    )


def with_terms(documents: DataFrame, rules: WordRules) -> DataFrame:
    """Add ``terms``, a sorted array of the terms of each distinct tag, including duplicates.

    Bigrams never span two tags.
    """
    terms_per_tag = transform(distinct_tags(col("tags")), lambda tag: rules.terms(tag))
    return documents.withColumn("terms", sort_array(flatten(terms_per_tag)))


def compute_document_frequencies(term_lists: DataFrame) -> DataFrame:
    """Count the documents that contain each term, as ``term, df``."""
    terms = term_lists.select(explode(array_distinct("terms")).alias("term"))
    return terms.groupBy("term").agg(count("*").alias("df"))


def compute_tfidf(documents: DataFrame, rules: WordRules) -> DataFrame:
    """Compute L2-normalised TF-IDF vectors from ``id, tags`` rows, without vocabulary pruning.

    Documents with no terms produce no vector.
    """
    term_lists = stage(with_terms(documents, rules).select("id", "terms"))
    return build_unit_vectors(
        term_lists,
        stage(compute_document_frequencies(term_lists.frame)),
        term_lists.n_rows,
    )


def build_unit_vectors(
    term_lists: StagedTable, doc_frequencies: StagedTable, n_documents: int
) -> DataFrame:
    """Return ``id, term, tf, df, weight, is_first``, with one row per document and term.

    The weight is tf times the smoothed inverse document frequency, L2-normalised per document.
    ``is_first`` flags each document's first term.
    """
    term_counts = skew_join(
        _count_terms(term_lists.spread("id")), doc_frequencies, ["term"], uses="df"
    )
    tfidf = col("tf") * (log((1 + n_documents) / (1 + col("df"))) + 1)
    norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("id")))
    return term_counts.select(
        "id", "term", "tf", "df", (tfidf / norm).alias("weight"), "is_first"
    )


def _count_terms(term_lists: DataFrame) -> DataFrame:
    """Compute term frequencies by run-length encoding each sorted ``terms`` array."""
    run_ends = "filter(transform(terms, (t, at) -> at), at -> NOT terms[at] <=> get(terms, at + 1))"
    runs = term_lists.withColumn("ends", expr(run_ends))
    runs = runs.select("*", posexplode_outer("ends").alias("n", "at"))
    return runs.where("at IS NOT NULL").selectExpr(
        "id",
        "terms[at] AS term",
        "at - coalesce(get(ends, n - 1), -1L) AS tf",
        "n = 0 AS is_first",
    )


def _concat_tags() -> Column:
    return array_join(distinct_tags(col("tags")), " ")
