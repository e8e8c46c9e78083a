"""Extract the main text of web pages by removing site template boilerplate.

Each page is parsed once, and every text block is tagged with the hash of its enclosing element
subtree. Spark counts the hashes per host and removes subtrees that repeat across many of its pages.
Descendants of a repeated subtree also repeat, so only a block's innermost element needs checking.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    size,
    when,
    xxhash64,
)

from tagloom.llm.batches import map_texts
from tagloom.llm.html_blocks import extract_blocks
from tagloom.llm.rows import sanitize_text
from tagloom.scaling.scratch import stage
from tagloom.scaling.skew import skew_join

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"
_PARSED_SCHEMA = (
    "page_id long, url string, host string,"
    " blocks array<struct<text:string,subtree:long,in_article:boolean>>"
)


@dataclass(frozen=True)
class TemplateThresholds:
    """Minimum count and fraction of a host's distinct pages that a template subtree must occur on.

    If ``enough_pages`` is set, ``min_share`` is ignored for subtrees on at least that many pages.
    """

    min_pages: int
    min_share: float
    enough_pages: int | None = None


# Each section or language of a large host may have a template of its own.
OUTSIDE_ARTICLE_THRESHOLDS = TemplateThresholds(
    min_pages=3, min_share=0.5, enough_pages=50
)
# Articles may quote the same passage, so in-article content must be on nearly every page to count.
IN_ARTICLE_THRESHOLDS = TemplateThresholds(min_pages=8, min_share=0.9)


def extract_main_text(
    pages: DataFrame,
    outside_article: TemplateThresholds = OUTSIDE_ARTICLE_THRESHOLDS,
    in_article: TemplateThresholds = IN_ARTICLE_THRESHOLDS,
) -> DataFrame:
    """Return ``page_id, url, text, n_chars, n_template_blocks`` per ``page_id, url, html`` row.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by a blank line. Null html gives an empty text. Duplicate pages are preserved but counted once,
    so they never cause their article to be classified as a template. Pages without a host have no
    template. Pages are never truncated. Extra columns are ignored, and empty input gives no rows.
    """
    host = nullif(lower(regexp_extract("url", _HOST_PATTERN, 1)), lit("")).alias("host")
    parsed_df = stage(
        map_texts(
            pages.select(
                col("page_id").cast("long"), "url", host, sanitize_text("html")
            ),
            lambda chunk: {
                "blocks": [extract_blocks(html) for html in chunk["html"].to_pylist()]
            },
            _PARSED_SCHEMA,
            columns=("html",),
        )
    ).frame
    parsed_df = parsed_df.withColumn("layout", xxhash64("host", "blocks.subtree"))
    joined_df = skew_join(
        parsed_df,
        _find_template_subtrees(parsed_df, outside_article, in_article),
        ["layout"],
        "left",
        uses=parsed_df,
    )
    template_hashes = coalesce("template", array())
    content_blocks = F.filter(
        "blocks", lambda block: ~array_contains(template_hashes, block["subtree"])
    )
    return joined_df.withColumn("own", content_blocks["text"]).select(
        "page_id",
        "url",
        array_join("own", "\n\n").alias("text"),
        length("text").cast("long").alias("n_chars"),
        (size("blocks") - size("own")).alias("n_template_blocks"),
    )


def _find_template_subtrees(
    parsed_df: DataFrame,
    outside_article: TemplateThresholds,
    in_article: TemplateThresholds,
) -> DataFrame:
    """Return the ``template`` subtree hashes for each ``layout``, a key shared by duplicate pages.

    Each list is bounded by the number of hashes on one page, however many templates the host has.
    """
    layouts = (
        parsed_df.where("host IS NOT NULL AND size(blocks.subtree) > 0")
        .selectExpr("host", "layout", "blocks.subtree", "blocks.in_article")
        .distinct()
    )
    page_subtrees = inline(array_distinct(arrays_zip("subtree", "in_article")))
    occurrences = layouts.select("host", "layout", page_subtrees)
    by_subtree = occurrences.groupBy("host", "subtree", "in_article")
    min_pages = min(outside_article.min_pages, in_article.min_pages)
    candidates = by_subtree.agg(count("*").alias("n_uses")).where(
        col("n_uses") >= min_pages
    )
    page_counts = layouts.groupBy("host").agg(count("*").alias("n_pages"))

    def meets_thresholds(thresholds: TemplateThresholds) -> Column:
        required_pages = least(
            col("n_pages") * thresholds.min_share, lit(thresholds.enough_pages)
        )
        return col("n_uses") >= greatest(required_pages, lit(thresholds.min_pages))

    is_template = when(col("in_article"), meets_thresholds(in_article)).otherwise(
        meets_thresholds(outside_article)
    )
    templates = (
        skew_join(candidates, page_counts, ["host"])
        .where(is_template)
        .select("host", "subtree", "n_uses")
    )
    matched_df = skew_join(occurrences, templates, ["host", "subtree"], uses="n_uses")
    return matched_df.groupBy("layout").agg(collect_list("subtree").alias("template"))
