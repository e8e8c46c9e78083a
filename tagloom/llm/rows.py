"""Column helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    floor,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
)

from tagloom.functions.evaluation import let
from tagloom.scaling.scratch import StagedTable
from tagloom.scaling.skew import skew_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTES_PER_WORD = 6
_PAGE_CHARS = 2048


def sanitize_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, with nulls replaced by empty strings."""
    return coalesce(make_valid_utf8(name), lit("")).alias(name)


def estimate_word_count(docs: DataFrame) -> int:
    """Estimate the total word count from the text size in bytes, for sizing partitions."""
    return (docs.agg(F.sum(octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD


def extract_substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each span of 0-based ``start`` and ``length``, in code points.

    Spark scans a string from the start to find an offset, so the text is first split into
    fixed-size pages.
    """

    def extract_span(span: Column, pages: Column) -> Column:
        first_page = floor(span["start"] / _PAGE_CHARS)
        offset = span["start"] % _PAGE_CHARS
        n_pages = ceil((offset + span["length"]) / _PAGE_CHARS)
        enclosing_text = array_join(
            F.slice(pages, first_page.cast("int") + 1, n_pages.cast("int")), ""
        )
        return enclosing_text.substr(offset + 1, span["length"])

    text_pages = regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_CHARS}}}+"), 0)
    return let(
        text_pages,
        lambda pages: transform(spans, lambda span: extract_span(span, pages)),
    )


def null_safe_key(name: str) -> Column:
    """Wrap a column in a struct so that nulls match each other when it is used as a join key."""
    return struct(col(name).alias("value"))


def skew_safe_join(
    df: DataFrame, keys: Mapping[str, Column], table: StagedTable, how: str
) -> DataFrame:
    """Join ``df`` to a lookup table on computed join keys, handling key skew.

    The columns of ``df`` are returned nested in the ``row`` struct to avoid name collisions.
    """
    key_columns = (key.alias(name) for name, key in keys.items())
    keyed_df = df.select(*key_columns, struct("*").alias("row"))
    return skew_join(keyed_df, table, list(keys), how, uses=keyed_df.select(*keys))
