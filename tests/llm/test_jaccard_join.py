from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tagloom.llm import jaccard_join
from tagloom.llm.divide_skip import find_similar_pairs
from tagloom.llm.jaccard_join import JoinSettings
from tagloom.llm.ragged import RaggedArray
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    lower_ascii,
    to_sorted_tuples,
    table,
    with_conflicting_columns,
    split_words,
)

TINY_CELL_SETTINGS = JoinSettings(cell_shingles=400, cell_sets=3)


def shingles(text):
    words = split_words(lower_ascii(text))
    return frozenset(
        tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
    )


def is_similar(a, b, min_percent=80):
    return bool(a) and 100 * len(a & b) >= min_percent * len(a | b)


def find_connected_components(ids, links):
    components = {node: node for node in ids}
    for a, b in links:
        low, high = sorted((components[a], components[b]))
        components = {
            node: low if label == high else label for node, label in components.items()
        }
    return components


def expected_groups(rows):
    shingled_docs = [
        (doc_id, shingles(text)) for doc_id, text in rows if doc_id is not None
    ]
    links = [
        (a, b) for (a, x), (b, y) in combinations(shingled_docs, 2) if is_similar(x, y)
    ]
    components = find_connected_components(
        [doc_id for doc_id, _ in shingled_docs], links
    )
    return to_sorted_tuples(
        (doc_id, len(shingles(text)), components.get(doc_id)) for doc_id, text in rows
    )


@pytest.fixture(scope="module")
def corpus():
    generator = TextGenerator()
    base_text = generator.text(120)
    prefix = generator.text(30)
    long_text = generator.text(30_000)
    boundary_text = generator.text(14)
    edit_chain = [generator.text(100)]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    texts = [
        *(generator.edited(base_text, n % 6) for n in range(60)),
        *(f"{prefix} {generator.text(n % 9)}" for n in range(30)),
        *(generator.text(60) for _ in range(20)),
        *edit_chain,
        *(
            long_text,
            generator.edited(long_text, 300),
            base_text.upper().replace(" ", "\n"),
            "É a",
            "é a",
            "é A",
        ),
        *(" ".join(boundary_text.split()[:n]) for n in (14, 12, 10)),
        *EDGE_CASE_TEXTS * 2,
    ]
    generator.random.shuffle(texts)
    rows = [(n - 5, text) for n, text in enumerate(texts)]
    return [
        *rows,
        rows[3],
        rows[3],
        (None, base_text),
        (900, edit_chain[0]),
        (900, long_text),
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=14),
    st.integers(30, 100),
)
def test_similar_pairs_match_brute_force(sets, min_percent):
    ragged_sets = RaggedArray.of_lengths(
        np.array([x for s in sets for x in s]), [len(s) for s in sets]
    )
    all_sets_mask = np.ones(len(sets), bool)
    set_ids = np.arange(len(sets))
    expected_links = [
        pair
        for pair in combinations(set_ids, 2)
        if is_similar(*(sets[n] for n in pair), min_percent)
    ]

    result = find_similar_pairs(
        ragged_sets, all_sets_mask, set_ids, min_percent, merge=False
    )
    assert sorted((min(a, b), max(a, b), n) for a, b, n in result) == [
        (a, b, len(sets[a] & sets[b])) for a, b in expected_links
    ]
    spanning_forest = [
        pair[:2]
        for pair in find_similar_pairs(
            ragged_sets, all_sets_mask, set_ids, min_percent, merge=True
        )
    ]
    assert find_connected_components(
        set_ids, spanning_forest
    ) == find_connected_components(set_ids, expected_links)
    assert len(spanning_forest) < len(sets)


def test_groups_match_brute_force_when_cells_are_split(large_spark, corpus):
    result_df = jaccard_join.near_duplicate_groups(
        table(large_spark, corpus), TINY_CELL_SETTINGS
    )
    assert to_sorted_tuples(result_df.collect()) == expected_groups(corpus)


def test_finds_all_links_between_distinct_shingle_sets(spark, corpus):
    distinct_docs = list({shingles(text): text for _, text in corpus}.items())
    result_df = jaccard_join.links(
        table(spark, enumerate(text for _, text in distinct_docs)), TINY_CELL_SETTINGS
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (a, b, len(x & y) / len(x | y))
        for (a, (x, _)), (b, (y, _)) in combinations(enumerate(distinct_docs), 2)
        if is_similar(x, y)
    ]


def test_link_counts_match_brute_force(spark, corpus):
    shingle_sets = [
        shingles(text) if doc_id is not None else frozenset() for doc_id, text in corpus
    ]
    expected_counts = [
        sum(is_similar(a, b) for b in shingle_sets) - bool(a) for a in shingle_sets
    ]
    result_df = jaccard_join.find_groups_with_link_counts(
        with_conflicting_columns(table(spark, corpus))
    )
    rows = result_df.collect()
    assert to_sorted_tuples(row[:3] for row in rows) == expected_groups(corpus)
    assert to_sorted_tuples(
        (row.doc_id, row.n_links) for row in rows
    ) == to_sorted_tuples(
        (doc_id, count) for (doc_id, _), count in zip(corpus, expected_counts)
    )


def test_link_counts_are_empty_for_empty_input(spark):
    assert jaccard_join.find_groups_with_link_counts(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "wrong", [{"min_percent": 0.8}, {"min_percent": 101}, {"cell_sets": 0}]
)
def test_rejects_invalid_join_settings(wrong):
    with pytest.raises(ValueError):
        JoinSettings(**wrong)


def test_deduplicate_keeps_one_document_per_group_and_preserves_columns(spark, corpus):
    rows = [*corpus, (1000, "told twice"), (1000, "told twice")]
    docs_df = with_conflicting_columns(table(spark, rows))
    deduplicated_df = jaccard_join.deduplicate_by_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id").collect()
    ) == to_sorted_tuples({(group_id,) for _, _, group_id in expected_groups(rows)})
