import re
from collections import Counter
from functools import reduce
from operator import and_, or_

import pytest

from tagloom.llm import quality_rules
from tagloom.llm.quality_rules import POLICIES, RULES, build_rule_mask
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    to_sorted_tuples,
    table,
    with_conflicting_columns,
    split_words,
)


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def failing():
    """Map each rule name to a text constructed to fail only that rule."""
    generator = TextGenerator()
    lines = [generator.text(12) for _ in range(8)]
    return {
        "too_short": generator.text(49),
        "repeated_phrases": " ".join([generator.text(20)] * 3),
        "symbols": generator.text(60) + " #*$%&|<>",
        "few_letters": generator.text(60).replace(" ", "1234 "),
        "shouting": generator.text(60).upper(),
        "word_length": generator.text(60).replace(" ", "lengthened "),
        "repeated_lines": "\nsee more\n".join(lines),
        "bullets": "\n".join(f" - {line}" for line in lines),
        "ellipses": "…\r\n".join(lines),
        "too_long": generator.text(100_001),
    }


@pytest.fixture(scope="module")
def rows(failing):
    text_with_two_warnings = failing["bullets"].replace("\n", "...\n")
    texts = [
        *failing.values(),
        TextGenerator().text(50),
        text_with_two_warnings,
        "a a a a b\n\n \na\na\na ",
        *EDGE_CASE_TEXTS,
    ]
    return [*enumerate(texts), (None, "a b c a b c"), (3, texts[3])]


@pytest.fixture(scope="module")
def ledger(spark, rows):
    return quality_rules.write_rule_results(
        with_conflicting_columns(table(spark, rows))
    )


def test_metrics_match_reference_implementation(ledger, rows):
    result = ledger.select("doc_id", *quality_rules.MEASUREMENTS[:5]).collect()
    assert to_sorted_tuples(result) == to_sorted_tuples(
        (doc_id, *compute_reference_metrics(text)) for doc_id, text in rows
    )


def test_each_rule_sets_its_own_bit(ledger, failing):
    failure_masks = dict(ledger.select("doc_id", "failures").collect())
    assert [failure_masks[n] for n in range(11)] == [
        *(build_rule_mask([name]) for name in failing),
        0,
    ]


def test_later_policy_versions_keep_fewer_documents(ledger):
    passing_dfs = [
        quality_rules.apply_policy(ledger, p).where("kept").select("doc_id")
        for p in POLICIES
    ]
    assert [{row.doc_id for row in df.collect()} for df in passing_dfs] == [
        set(range(2, 12)),
        set(range(5, 11)),
        {10},
    ]


def test_ablations_match_reevaluating_without_each_rule(ledger):
    def passes_policy(policy, failure_mask):
        return (
            not failure_mask & policy.fatal
            and (failure_mask & policy.warnings).bit_count() <= policy.tolerated
        )

    docs, expected = ledger.collect(), []
    for policy in POLICIES:
        for rule in RULES:
            rule_mask = build_rule_mask([rule.name])
            other_failures = [
                doc.failures & ~rule_mask for doc in docs if doc.failures & rule_mask
            ]
            dropped_docs = [
                doc for doc in docs if not passes_policy(policy, doc.failures)
            ]
            recovered_word_counts = [
                doc.n_words
                for doc in dropped_docs
                if passes_policy(policy, doc.failures & ~rule_mask)
            ]
            counts = (
                len(other_failures),
                len(docs) - len(dropped_docs),
                len(recovered_word_counts),
                sum(recovered_word_counts),
            )
            expected.append(
                (
                    policy.version,
                    rule.name,
                    *counts,
                    reduce(and_, other_failures),
                    reduce(or_, other_failures),
                )
            )
    assert to_sorted_tuples(
        quality_rules.compute_ablations(ledger).collect()
    ) == to_sorted_tuples(expected)
