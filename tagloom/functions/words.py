"""Tokenize tag text into words, stems and terms."""

from __future__ import annotations

import re
import string
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    concat,
    concat_ws,
    get,
    lower,
    octet_length,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
)

from tagloom.functions.evaluation import let
from tagloom.functions.stemming import porter_stem

# Default search keyword used to find the videos.
DEFAULT_KEYWORD = "python"

# List every letter: Java matches a union of ranges several times slower when many threads run.
NON_LETTER_PATTERN = f"[^{string.ascii_letters} ]"


def split_tag(text: Column) -> Column:
    """Split on single spaces, keeping empty tokens. Other whitespace is not a delimiter."""
    return split(text, " ")


def normalize(text: Column) -> Column:
    """Keep only ASCII letters and spaces, then lowercase: ``Café 2`` becomes ``caf ``."""
    return lower(regexp_replace(text, NON_LETTER_PATTERN, ""))


def contains_ignoring_case(text: Column, substring: str) -> Column:
    """Check whether the text contains the literal ``substring``, ignoring ASCII case only."""
    return text.rlike("(?i)" + "".join(f"\\x{{{ord(char):x}}}" for char in substring))


@dataclass(frozen=True)
class WordRules:
    """Rules for filtering out words that carry no information about a video's topic.

    Stop words are matched as given against normalized words. The search keyword is also excluded
    because it appears on nearly every video.
    """

    stop_words: Collection[str] = ()
    keyword: str = DEFAULT_KEYWORD

    def words(self, text: Column) -> Column:
        """Tokenize the text and drop excluded words, preserving order and duplicates."""
        keyword_words = re.sub(NON_LETTER_PATTERN, "", self.keyword).lower().split()
        excluded_words = sorted({"", *keyword_words, *self.stop_words})
        return F.filter(
            split_tag(normalize(text)), lambda word: ~word.isin(excluded_words)
        )

    def stems(self, text: Column) -> Column:
        """Return the stem of each token from ``words``."""
        return transform(self.words(text), porter_stem)

    def distinct_stems(self, text: Column) -> Column:
        """Return a sorted struct per distinct ``stem``, with its alphabetically first ``word``."""

        def pair_with_stem(word: Column) -> Column:
            return struct(porter_stem(word).alias("stem"), word.alias("word"))

        def dedupe_by_stem(pairs: Column) -> Column:
            return F.filter(
                pairs,
                lambda pair, i: ~pair["stem"].eqNullSafe(get(pairs, i - 1)["stem"]),
            )

        return let(
            sort_array(transform(array_distinct(self.words(text)), pair_with_stem)),
            dedupe_by_stem,
        )

    def terms(self, tag: Column) -> Column:
        """Return the stems of two or more letters, followed by their space-separated bigrams."""
        long_stems = F.filter(self.stems(tag), lambda stem: octet_length(stem) > 1)
        return let(long_stems, _append_bigrams)


def _append_bigrams(stems: Column) -> Column:
    next_stems = F.slice(stems, 2, array_size(stems))
    bigrams = transform(next_stems, lambda stem, i: concat_ws(" ", stems[i], stem))
    return concat(stems, bigrams)
