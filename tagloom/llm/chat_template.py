"""Column expressions for formatting and parsing a reversible chat template.

    <s>[SYSTEM]text[/SYSTEM][INST]text[/INST][ANSWER]text</s>[ROLE]tool[TEXT]text[/ROLE]

Message text cannot open or close a turn: the first character of each control string is escaped as
a character entity, as is any ``&`` that could be mistaken for the start of such an entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    element_at,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    transform,
    when,
)

from tagloom.llm.rows import extract_substrings

BOS_TOKEN = "<s>"
# Opening and closing delimiters for each known role.
ROLE_DELIMITERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# For any other role, the role name is written between the first two delimiters.
FALLBACK_ROLE_DELIMITERS = ("[ROLE]", "[TEXT]", "[/ROLE]")

CONTROL_STRINGS = (
    BOS_TOKEN,
    *(delim for pair in ROLE_DELIMITERS.values() for delim in pair),
    *FALLBACK_ROLE_DELIMITERS,
)
_ESCAPE_ENTITIES = {"&": "&amp;", "<": "&lt;", "[": "&lsqb;"}


def escape(text: Column) -> Column:
    """Escape control strings and ambiguous ampersands, leaving all other text unchanged."""
    for char, entity in _ESCAPE_ENTITIES.items():
        reserved = (*_ESCAPE_ENTITIES.values(), *CONTROL_STRINGS)
        suffix_pattern = _build_alternation(
            string[1:] for string in reserved if string[0] == char
        )
        text = regexp_replace(text, f"{re.escape(char)}(?={suffix_pattern})", entity)
    return text


def unescape(text: Column) -> Column:
    """Restore text that was escaped by ``escape``."""
    for char, entity in reversed(_ESCAPE_ENTITIES.items()):
        text = replace(text, lit(entity), lit(char))
    return text


def turn_prefix(role: Column) -> Column:
    """Return the prefix that opens a turn for the given role."""
    fallback_prefix = concat(
        lit(FALLBACK_ROLE_DELIMITERS[0]), escape(role), lit(FALLBACK_ROLE_DELIMITERS[1])
    )
    return coalesce(
        *(when(role == name, delims[0]) for name, delims in ROLE_DELIMITERS.items()),
        fallback_prefix,
    )


def turn_suffix(role: Column) -> Column:
    """Return the suffix that closes a turn for the given role."""
    known_suffixes = (
        when(role == name, delims[1]) for name, delims in ROLE_DELIMITERS.items()
    )
    return coalesce(*known_suffixes, lit(FALLBACK_ROLE_DELIMITERS[2]))


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into an array of its original ``role, text`` turns."""

    def parse_turn(turn: Column) -> Column:
        parts = split(turn, _build_alternation(CONTROL_STRINGS))
        known_roles = (
            when(turn.startswith(delims[0]), name)
            for name, delims in ROLE_DELIMITERS.items()
        )
        role = coalesce(*known_roles, unescape(parts[1]))
        return struct(role.alias("role"), unescape(element_at(parts, -2)).alias("text"))

    prefix_pattern = _build_alternation(
        [
            *(delims[0] for delims in ROLE_DELIMITERS.values()),
            FALLBACK_ROLE_DELIMITERS[0],
        ]
    )
    segments = split(formatted, f"(?={prefix_pattern})")
    return transform(F.filter(segments, lambda _, index: index > 0), parse_turn)


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """Extract, unescape and concatenate in order the spans given by 0-based ``start`` and ``length``."""
    return array_join(transform(extract_substrings(formatted, spans), unescape), "")


def _build_alternation(strings: Iterable[str]) -> str:
    return "|".join(map(re.escape, strings))
