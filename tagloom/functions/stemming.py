"""The Porter stemmer as a column expression.

Implements M. F. Porter, "An algorithm for suffix stripping", Program 14(3), 1980, without later
amendments. The rules compile to six nested ``regexp_replace`` calls, a small expression that works
in projections, lambdas and streaming queries. Stemming within each row avoids a shuffle by word,
which common words would skew.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql.functions import lower, octet_length, regexp_replace, reverse, when

# Suffixes and their replacements, in the order listed in the paper.
STEP_2_SUFFIXES = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
STEP_3_SUFFIXES = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
STEP_4_SUFFIXES = dict.fromkeys(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split(),
    "",
)
# Suffixes that match only when preceded by certain letters.
SUFFIX_PRECONDITIONS = {"ion": "[st]"}

# The rules run on the reversed word, so a suffix becomes a prefix and its condition a lookahead.
# This allows steps that only remove letters to be chained in a single pattern.
# A y that acts as a consonant is temporarily encoded as Y.
_CONSONANT_Y = ("y(?:(?<![^aeiou]y)|(y))", "$1Y")
_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"

# The paper's conditions on the stem preceding a suffix.
_HAS_VOWEL = f"{_CONSONANT}*+{_VOWEL}"
_MEASURE_OVER_0 = f"{_VOWEL}*+{_CONSONANT}++{_VOWEL}"
_MEASURE_OVER_1 = _MEASURE_OVER_0 * 2
_SINGLE_CVC_SYLLABLE = f"[^aeiouywxY]{_VOWEL}{_CONSONANT}++$"


def _reversed_alternation(*suffixes: str) -> str:
    return "|".join(suffix[::-1] for suffix in suffixes)


def _chain_optional_patterns(*patterns: str) -> str:
    """Concatenate patterns as optional possessive groups, each matching where the last ended."""
    return "".join(f"(?:{pattern})?+" for pattern in patterns)


def _build_suffix_patterns(rules: dict[str, str], condition: str) -> dict[str, str]:
    """Build a step's regex patterns, keyed by replacement string.

    Each rule preserves the common prefix of its suffix and replacement. Only the longest matching
    suffix is considered, and it is replaced only if the preceding stem satisfies the condition.
    """
    patterns: dict[str, list[str]] = {}
    for suffix, replacement in rules.items():
        prefix = commonprefix([suffix, replacement])
        lookaheads = "".join(
            f"(?!{_reversed_alternation(longer.removesuffix(suffix))})"
            for longer in rules
            if longer != suffix and longer.endswith(suffix)
        )
        if suffix in SUFFIX_PRECONDITIONS:
            lookaheads += f"(?={SUFFIX_PRECONDITIONS[suffix]})"
        patterns.setdefault(replacement.removeprefix(prefix), []).append(
            f"{_reversed_alternation(suffix.removeprefix(prefix))}(?={_reversed_alternation(prefix)}{lookaheads}{condition})"
        )
    return {
        new_suffix: _group_by_first_letter(alternatives)
        for new_suffix, alternatives in patterns.items()
    }


def _group_by_first_letter(alternatives: list[str]) -> str:
    """Group mutually exclusive alternatives by first letter so that most fail on one comparison."""
    groups = groupby(sorted(alternatives), key=itemgetter(0))
    return "|".join(
        f"{first}(?:{'|'.join(a[1:] for a in group)})" for first, group in groups
    )


_STEP_1A = f"{_reversed_alternation('es')}(?=ss|i)|s(?!s)"
_ED_OR_ING = f"(?:{_reversed_alternation('ed')}(?!e)|{_reversed_alternation('ing')})(?={_HAS_VOWEL})"
_DOUBLED_CONSONANT = r"([^aeiouylsz])(?=\1)|Y(?=y)"
_STEP_1B = f"d(?=ee{_MEASURE_OVER_0})|{_ED_OR_ING}{_chain_optional_patterns(_DOUBLED_CONSONANT)}"
_STEP_1B_ADDING_E = (
    f"{_ED_OR_ING}(?={_reversed_alternation('at', 'bl', 'iz')}|{_SINGLE_CVC_SYLLABLE})"
)
_STEP_1C = f"[yY](?={_HAS_VOWEL})"
_STEP_2 = _build_suffix_patterns(STEP_2_SUFFIXES, _MEASURE_OVER_0)
_STEP_3 = _build_suffix_patterns(STEP_3_SUFFIXES, _MEASURE_OVER_0)[""]
_STEP_4 = _build_suffix_patterns(STEP_4_SUFFIXES, _MEASURE_OVER_1)[""]
_STEP_5A = f"e(?={_MEASURE_OVER_0})(?!{_SINGLE_CVC_SYLLABLE})"
_STEP_5B = f"l(?=l)(?={_MEASURE_OVER_1})"

# Within a step, rules that add letters run first. Their output ends in e, which no other rule in
# that step matches, so a step never rewrites a word twice.
_REWRITES = [
    (_chain_optional_patterns(_STEP_1A) + _STEP_1B_ADDING_E, "e"),
    (_chain_optional_patterns(_STEP_1A, _STEP_1B), ""),
    (_STEP_1C, "i"),
    (_STEP_2["le"], "le"),
    (_STEP_2["e"], "e"),
    (_chain_optional_patterns(_STEP_2[""], _STEP_3, _STEP_4, _STEP_5A, _STEP_5B), ""),
]


def porter_stem(word: Column) -> Column:
    """Stem a lowercase ASCII word. Words of one or two letters are returned unchanged."""
    encoded = when(word.contains("y"), regexp_replace(word, *_CONSONANT_Y)).otherwise(
        word
    )
    stem = reverse(encoded)
    for pattern, replacement in _REWRITES:
        stem = regexp_replace(
            stem, f"^(?:{pattern})", _reversed_alternation(replacement)
        )
    return when(octet_length(word) > 2, lower(reverse(stem))).otherwise(word)
