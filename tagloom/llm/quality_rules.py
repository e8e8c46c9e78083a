"""Heuristic quality rules, with results stored as a failure bitmask per document.

Texts are scanned once. The results table stores each document's metrics and one bit per failed
rule. A policy decides which failures drop a document, so applying another policy version or running
a rule ablation only takes bitwise operations on that table. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    btrim,
    coalesce,
    col,
    create_map,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from tagloom.functions.evaluation import evaluate_once
from tagloom.llm.rows import WORD_PATTERN
from tagloom.scaling.scratch import new_scratch_path

MEASUREMENTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_bullet_lines",
    "n_ellipsis_lines",
)


@dataclass(frozen=True)
class Rule:
    """A named SQL predicate over the metrics that is true when a document fails the rule."""

    name: str
    fails_if: str


# A rule's index is its bit position, so append new rules at the end. Most thresholds come from
# Rae et al., "Scaling language models" (2021), appendix A.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "100 * n_symbols > 10 * n_words"),
    Rule("few_letters", "100 * n_letters < 60 * word_chars"),
    Rule("shouting", "100 * n_capitals > 50 * n_letters"),
    Rule("word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("bullets", "100 * n_bullet_lines > 90 * n_lines"),
    Rule("ellipses", "100 * n_ellipsis_lines > 30 * n_lines"),
    Rule("too_long", "n_words > 100000"),
)


def build_rule_mask(names: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: 1 << index for index, rule in enumerate(rules)}
    return sum(bit_by_name[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Keeps a document that fails no ``fatal`` rule and at most ``tolerated`` ``warnings``."""

    version: str
    fatal: int
    warnings: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Return a boolean column that is true where the failure bitmask passes this policy."""
        n_warnings = bit_count(failures.bitwiseAND(self.warnings))
        return (failures.bitwiseAND(self.fatal) == 0) & (n_warnings <= self.tolerated)


BASE_POLICY = Policy("1-base", fatal=build_rule_mask(["too_short", "repeated_phrases"]))
STANDARD_POLICY = Policy(
    "2-standard",
    fatal=BASE_POLICY.fatal | build_rule_mask(["symbols", "few_letters", "shouting"]),
    warnings=build_rule_mask(
        ["word_length", "repeated_lines", "bullets", "ellipses", "too_long"]
    ),
    tolerated=1,
)
STRICT_POLICY = Policy(
    "3-strict", fatal=STANDARD_POLICY.fatal | STANDARD_POLICY.warnings
)
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def write_rule_results(
    docs: DataFrame, path: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Write ``doc_id``, the metrics and ``failures`` for every row to Parquet and return them.

    Words are delimited by ASCII whitespace, and only lines containing a word are counted. All
    metrics are 0 for a null text. A value exactly at a threshold passes. Duplicate rows and null
    ids are preserved, extra columns are ignored, and empty input gives an empty result.
    ``path`` must not exist yet; it defaults to a new path in the shared scratch directory.
    """
    if len(rules) > 63:
        raise ValueError("a ledger holds at most 63 rules")
    bits = (
        shiftleft(expr(r.fails_if).cast("long"), index) for index, r in enumerate(rules)
    )
    failures = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, lit(0).cast("long"))
    results_df = measure(docs).withColumn("failures", failures)
    path = path or new_scratch_path(docs.sparkSession, "ledger")
    results_df.write.parquet(path)
    return docs.sparkSession.read.schema(results_df.schema).parquet(path)


def apply_policy(results_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy`` version that produced it to the rule results."""
    is_kept = policy.keeps(col("failures"))
    return results_df.withColumns({"kept": is_kept, "policy": lit(policy.version)})


def compute_ablations(
    results_df: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Compute the impact of each rule under each policy. Empty input gives no rows.

    ``n_failed`` documents fail the rule and ``n_kept`` pass the policy. Disabling the rule would
    keep ``n_regained`` more documents, totalling ``words_regained`` words. ``always_with`` is the
    bitmask of other rules that fail whenever this one does; ``ever_with``, those that sometimes do.
    """
    mask_counts = results_df.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    bits = create_map(
        *(lit(x) for i, rule in enumerate(rules) for x in (rule.name, 1 << i))
    )
    failures = col("failures")
    other_failures = failures.bitwiseAND(bitwise_not("bit"))
    policy_outcomes = (
        struct(
            lit(policy.version).alias("policy"),
            policy.keeps(failures).alias("kept"),
            (policy.keeps(other_failures) & ~policy.keeps(failures)).alias("regained"),
        )
        for policy in policies
    )
    per_rule_df = mask_counts.select("*", explode(bits).alias("rule", "bit"))
    rule_failed = failures != other_failures

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        per_rule_df.select("*", inline(array(*policy_outcomes)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("n_docs", rule_failed).alias("n_failed"),
            sum_if("n_docs", col("kept")).alias("n_kept"),
            sum_if("n_docs", col("regained")).alias("n_regained"),
            sum_if("n_words", col("regained")).alias("words_regained"),
            bit_and(when(rule_failed, other_failures)).alias("always_with"),
            bit_or(when(rule_failed, other_failures)).alias("ever_with"),
        )
    )


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the metrics of each full text, computed per row without a shuffle."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized_df = docs.select(
        "doc_id", coalesce("text", lit("")).alias("text")
    ).withColumns(
        {
            "words": evaluate_once(regexp_extract_all(text, lit(WORD_PATTERN), 0)),
            "lines": evaluate_once(
                F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
            ),
        }
    )
    trigrams_df = tokenized_df.withColumn(
        "windows", evaluate_once(_sorted_trigrams(words))
    )
    repeats_df = trigrams_df.withColumn(
        "repeats", evaluate_once(_repeated_trigram_starts(col("windows")))
    )

    def count_matching_chars(pattern: str) -> Column:
        return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))

    def count_matching_lines(pattern: str, start_pos: int) -> Column:
        affixes = transform(
            lines, lambda line: substring(btrim(line, lit(" \t\r")), start_pos, 3)
        )
        return size(F.filter(affixes, lambda affix: affix.rlike(pattern)))

    metrics = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": count_matching_chars("[#*$%&|<>]+"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_covered_words(col("repeats")),
        "n_lines": size(lines),
        "n_others": count_matching_chars(r"[^\p{L}\x20\x09-\x0D\p{M}]+"),
        "n_capitals": count_matching_chars(r"\p{Lu}+"),
        "n_bullet_lines": count_matching_lines("^[-*•‣◦] ", 1),
        "n_ellipsis_lines": count_matching_lines(r"(\.\.\.|…)$", -3),
    }
    metrics_df = repeats_df.select(
        "doc_id", *(evaluate_once(v.cast("long")).alias(n) for n, v in metrics.items())
    )
    n_letters = col("word_chars") - col("n_others")
    return metrics_df.withColumn("n_letters", n_letters).select("doc_id", *MEASUREMENTS)


def _sorted_trigrams(words: Column) -> Column:
    """Return each word trigram's hash and start index, sorted so that duplicates are adjacent."""

    def build_trigram(start: Column) -> Column:
        key = xxhash64(words[start], words[start + 1], words[start + 2])
        return struct(key.alias("key"), start.alias("start"))

    return sort_array(transform(_indices(size(words) - 2), build_trigram))


def _repeated_trigram_starts(trigrams: Column) -> Column:
    """Return the ascending start indices of duplicated trigrams, given trigrams sorted by hash."""

    def is_duplicate(trigram: Column, index: Column) -> Column:
        previous = get(trigrams, index - 1)
        following = get(trigrams, index + 1)
        return (trigram["key"] == previous["key"]) | (
            trigram["key"] == following["key"]
        )

    return sort_array(F.filter(trigrams, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the trigrams at the given ascending start indices."""
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(3))
    )
    return aggregate(increments, lit(0), lambda acc, n_words: acc + n_words)


def _indices(count: Column) -> Column:
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())
