from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import batches, passage_dedup, queries
from tagloom.llm.compact_windows import build_compact_windows
from tagloom.llm.hashing import mix64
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


def get_word_ngrams(text, n_words):
    words = split_words(lower_ascii(text))
    return {tuple(words[i : i + n_words]) for i in range(len(words) - n_words + 1)}


def find_ids_with_duplicate_passages(rows, n_words):
    seen_hashes, duplicate_ids = set(), set()
    for doc_id, text in sorted(rows):
        ngram_hashes = set(map(hash, get_word_ngrams(text, n_words)))
        duplicate_ids |= {doc_id} if ngram_hashes & seen_hashes else set()
        seen_hashes |= ngram_hashes
    return duplicate_ids


@given(st.lists(st.lists(st.integers(1, 6), max_size=30), min_size=1, max_size=4))
def test_each_passage_has_one_window_per_hash_and_equal_sets_share_signatures(texts):
    token_hashes = mix64(
        np.array([token for text in texts for token in text], np.uint64)
    )
    windows = build_compact_windows(
        RaggedArray.of_lengths(token_hashes, list(map(len, texts))), width=4, n_hashes=3
    )
    signatures = defaultdict(list)
    for row, _, signature, _, first, last in zip(*windows.values()):
        for start in range(first, last + 1):
            signatures[row, start].append(signature)
    signatures_by_token_set = {}
    for row, text in enumerate(texts):
        for start in range(len(text) - 3):
            passage_signatures = signatures.pop((row, start))
            assert len(passage_signatures) == 3
            assert (
                signatures_by_token_set.setdefault(
                    frozenset(text[start : start + 4]), passage_signatures
                )
                == passage_signatures
            )
    assert not signatures


def test_removes_only_later_occurrences(either_spark):
    generator = TextGenerator()
    passage, too_short, essay, long_text = (
        generator.text(n) for n in (50, 49, 200, 30_000)
    )
    words = essay.split()
    edited_essay = " ".join(
        [*words[:60], "changed", *words[61:120], *words[121:]]
    ).upper()
    expected_by_row = {
        (0, f"{passage} and {too_short} or {essay}"): None,
        (1, f"né🙂 {edited_essay}\nend"): "né🙂 \nend",
        (2, f"too {too_short} short"): None,
        (3, f"{essay} then {passage}"): " then ",
        (4, long_text): None,
        (5, f"{long_text} more"): " more",
        (6, " ".join([generator.text(60)] * 2)): None,
        (7, "again " * 5000): None,
        (8, "again " * 70): " ",
        (None, passage): None,
        (3, "the same id with another text"): None,
        **{(20 + n, text): None for n, text in enumerate(EDGE_CASE_TEXTS * 2)},
        **{(100 + n, f"{n}a {passage} {n}b"): f"{n}a  {n}b" for n in range(60)},
    }
    input_rows = [*expected_by_row, next(iter(expected_by_row))]
    result = passage_dedup.remove_repeated_passages(
        with_conflicting_columns(table(either_spark, input_rows))
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text) for row in result
    ) == to_sorted_tuples(
        (doc_id, expected_by_row[doc_id, text] or text) for doc_id, text in input_rows
    )
    (near_duplicate,) = next(row.passages for row in result if row.doc_id == 1)
    assert (
        input_rows[0][1][near_duplicate.source_start : near_duplicate.source_end]
        == essay
    )
    assert (
        near_duplicate.source_id,
        near_duplicate.n_words,
        near_duplicate.similarity,
    ) == (0, 199, 186 / 205)
    assert {row.doc_id for row in result if row.shares_passage} == {
        0,
        1,
        3,
        4,
        5,
        7,
        8,
        *range(100, 160),
    }
    assert Counter(row.salt for row in result) == {"extra": len(input_rows)}


def test_detects_duplicate_when_all_fragments_appear_in_earlier_documents(spark):
    words = TextGenerator().text(56).split()
    fragment_rows = [
        (n, f"{TextGenerator(n + 1).text(50)} {' '.join(words[n : n + 5])}")
        for n in range(52)
    ]
    fragment_rows += [
        (60 + n, f"{' '.join(words[n : n + 49])} {TextGenerator(n + 60).text(50)}")
        for n in range(8)
    ]
    rows = [*fragment_rows, (100, " ".join(words)), (101, " ".join(words))]
    text_by_id = dict(
        passage_dedup.remove_repeated_passages(table(spark, rows))
        .select("doc_id", "text")
        .collect()
    )
    assert text_by_id[101] == ""


def test_near_duplicates_match_brute_force_with_earlier_fragments_and_variants(
    either_spark,
):
    def replace_words(words, *positions):
        return [
            f"new{positions[0]}" if i in positions else word
            for i, word in enumerate(words)
        ]

    texts = []
    for seed in range(12):
        words = TextGenerator(seed).text(80).split()
        texts += [words[:42], words[38:]]
        texts += [
            replace_words(words, n, n + 1, n + 20, n + 21, n + 40, n + 41)
            for n in range(14, 26)
        ]
        texts += [words, replace_words(words, 40)]
    rows = list(enumerate(map(" ".join, texts)))
    shingle_sets = [get_word_ngrams(text, 5) for _, text in rows]
    near_duplicate_ids = {
        doc_id
        for doc_id, current in enumerate(shingle_sets)
        if any(
            len(current & earlier) >= 0.8 * len(current | earlier)
            for earlier in shingle_sets[:doc_id]
        )
    }
    result = passage_dedup.remove_repeated_passages(table(either_spark, rows)).collect()
    assert len(near_duplicate_ids) == 12
    assert {row.doc_id for row in result if not row.text} == near_duplicate_ids
    for row in result:
        if row.doc_id in near_duplicate_ids:
            assert (row.doc_id - 1, 71 / 81) in [
                (p.source_id, p.similarity) for p in row.passages
            ]


def test_searches_all_loose_variants_without_materializing_every_pair(
    spark, monkeypatch
):
    words = TextGenerator().text(80).split()
    variants = [
        [
            f"own{n}" if i in (15, 16, 39, 40, 63, 64) else word
            for i, word in enumerate(words)
        ]
        for n in range(58)
    ]
    texts = [*variants, words, [*words[:28], "changed", *words[29:]]]
    pair_counts = []
    original_stage = passage_dedup.stage

    def stage_and_count_pairs(frame, **metrics):
        staged = original_stage(frame, **metrics)
        if {"doc_id", "source_id"} <= set(frame.columns):
            pair_counts.append(staged.n_rows)
        return staged

    monkeypatch.setattr(passage_dedup, "stage", stage_and_count_pairs)
    monkeypatch.setattr(passage_dedup, "_BLOCK_KILOBYTES", 16)
    monkeypatch.setattr(passage_dedup, "_TILE_PAIRS", 100)
    rows = list(enumerate(map(" ".join, texts)))
    result_df = passage_dedup.find_repeated_passages(table(spark, rows))
    assert result_df.select(
        "doc_id", "source_id", "n_words", "similarity"
    ).collect() == [(59, 58, 80, 71 / 81)]
    assert max(pair_counts) <= 2 * len(rows)


def test_removes_long_duplicates_from_sample_data_without_changing_clean_documents(
    spark, medium_dir
):
    docs = (
        queries.load(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    result = queries.texts_without_repeats(spark, medium_dir).collect()
    changed_ids = {row.doc_id for row in result if row.n_passages}
    assert (
        find_ids_with_duplicate_passages(docs, 50)
        <= changed_ids
        <= find_ids_with_duplicate_passages(docs, 25)
    )
    assert not find_ids_with_duplicate_passages(
        [(row.doc_id, row.text) for row in result], 50
    )


@pytest.mark.parametrize("kept_words, n_shingled", [(10_000, 6), (0, 30)])
def test_text_in_multiple_pairs_is_shingled_once_when_cached(
    monkeypatch, kept_words, n_shingled
):
    passage = TextGenerator().text(60)
    texts = [f"{'é🙂' * (n + 1)} {passage}" for n in range(6)]
    id_pairs = [
        (doc_id, source_id) for doc_id in range(6) for source_id in range(doc_id)
    ]
    pairs_batch = pa.RecordBatch.from_pylist(
        [
            {"doc_id": a, "text_key": a, "text": texts[a], "seeds": [9]}
            | {
                "source_id": b,
                "source_key": b,
                "source_text": texts[b],
                "source_seeds": [9],
            }
            for a, b in id_pairs
        ]
    )
    shingled_texts = []
    original_shingled = passage_dedup._shingled
    monkeypatch.setattr(
        passage_dedup,
        "_shingled",
        lambda t, s: shingled_texts.extend(t) or original_shingled(t, s),
    )
    monkeypatch.setattr(passage_dedup, "_KEPT_WORDS", kept_words)
    monkeypatch.setattr(batches, "CHUNK_BYTES", 1)
    settings = passage_dedup.PassageSettings()
    result = [
        row
        for chunk, prepared_texts in passage_dedup._iter_pairs_with_shingled_texts(
            [pairs_batch], settings
        )
        for row in passage_dedup._align_pairs(chunk, prepared_texts, settings)
    ]
    spans = [(text.index(passage), len(text)) for text in texts]
    assert result == [(a, a, *spans[a], 1, 60, b, *spans[b], 1.0) for a, b in id_pairs]
    assert len(shingled_texts) == n_shingled
