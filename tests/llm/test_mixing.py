from collections import Counter

import pytest

from tagloom.llm import mixing
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    table,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def cap_and_redistribute_budget(sizes, weights, budget):
    capped = {source: 0 for source in sizes if weights[source] <= 0}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        shares = {
            source: remaining_budget * weights[source] / sum(map(weights.get, uncapped))
            for source in uncapped
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if shares[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def corpus():
    generator = TextGenerator()
    doc_counts = {"B": 3, "a": 900, "b": 40, "c": 75, "é": 200, "": 10, None: 25}
    sources = [source for source, n in doc_counts.items() for _ in range(n)]
    rows = [
        (n, generator.text(generator.random.randrange(40)), source)
        for n, source in enumerate(sources)
    ]
    return [
        *rows,
        rows[50],
        *((None, text, "b") for text in EDGE_CASE_TEXTS),
        (-1, None, "wordless"),
    ]


@pytest.mark.parametrize(
    ("named", "budget"),
    [(None, 1), (None, 4), ({"a": 1, "b": 9, None: 0.5, "c": -1}, 0.7)],
)
def test_allocation_approximates_water_filling_target_per_source(
    spark, corpus, named, budget
):
    sizes = Counter()
    for _, text, source in corpus:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        s: named.get(s, 0) if named else (5, 2, 1)[n % 3]
        for n, s in enumerate(sorted_sources)
    }
    weighting = (
        mixing.weights_by_source(named) if named else mixing.cyclic_weights((5, 2, 1))
    )

    rows = (
        mixing.plan_mix(table(spark, corpus, SCHEMA), weighting, budget)
        .allocation()
        .collect()
    )
    assert len(rows) == len(corpus)
    for source, target in cap_and_redistribute_budget(sizes, weights, budget).items():
        source_rows = [row for row in rows if row.source == source]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[source],
            pytest.approx(target),
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, min(row.copies for row in source_rows) + 1
        )


def test_mix_depends_on_seed_but_not_partitioning(spark, large_spark, corpus):
    weighting = mixing.cyclic_weights((5, 2, 1))
    docs_df = with_conflicting_columns(
        table(large_spark, corpus[::-1], SCHEMA)
    ).repartition(5)
    mixed_df = mixing.plan_mix(docs_df, weighting).apply(docs_df)
    assert mixed_df.columns == docs_df.columns
    actual_copies = Counter(row.doc_id for row in mixed_df.collect())
    for seed in (0, 1):
        allocation = (
            mixing.plan_mix(table(spark, corpus, SCHEMA), weighting, seed=seed)
            .allocation()
            .collect()
        )
        planned_copies = Counter(
            row.doc_id for row in allocation for _ in range(row.copies)
        )
        assert (planned_copies == actual_copies) == (seed == 0)
