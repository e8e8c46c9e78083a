import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tagloom.llm import decontamination, latent_space, queries
from tagloom.llm.decontamination import LeakSettings, lcs_length
from tagloom.llm.hashing import tokenize_alphanumeric, slots
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    to_sorted_tuples,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string, answer string"


@given(
    st.lists(st.integers(0, 4), max_size=80), st.lists(st.integers(0, 4), max_size=40)
)
def test_lcs_length_matches_dynamic_programming_reference(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        prev_row, row = row, [0]
        for j, y in enumerate(b):
            row.append(prev_row[j] + 1 if x == y else max(row[-1], prev_row[j + 1]))
    assert lcs_length(a, b) == row[-1]


def test_singular_values_match_full_svd(spark):
    generator = TextGenerator()
    texts = [" ".join(dict.fromkeys(generator.text(50).split())) for _ in range(300)]
    space = latent_space.fit(
        table(spark, enumerate(texts)), 40, n_columns=64, power_iterations=2
    )
    terms = slots(tokenize_alphanumeric(pa.array(texts)).hashes, latent_space.TERM_BITS)
    matrix = np.zeros((len(texts), 64))
    np.add.at(
        matrix, (terms.owners, terms.values % 64), space.term_weights[terms.values]
    )
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    assert space.singular_values[:10] == pytest.approx(
        np.linalg.svdvals(matrix)[:10], rel=0.01
    )


def test_flags_all_substring_matches_in_sample_data(spark, medium_dir):
    docs, items = (
        queries.load(spark, medium_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    verbatim_ids = {
        doc.doc_id for doc in docs if any(item.text in doc.text for item in items)
    }
    result = queries.benchmark_leaks(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert len(result) == len(docs)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(verbatim_ids)
    )


def test_detects_copies_and_paraphrases_without_false_positives(spark):
    generator = TextGenerator()
    items = [
        (n, generator.text(length), None)
        for n, length in enumerate([8, 300, *range(14, 72)])
    ]

    def pad_with_random_text(text):
        return f"{generator.text(generator.random.randrange(200))} {text} {generator.text(50)}"

    copies = [
        (n, pad_with_random_text(text.title().replace(" ", ",\n")))
        for n, text, _ in items
    ]
    paraphrases = [
        (100 + n, pad_with_random_text(generator.edited(t, len(t.split()) // 5)))
        for n, t, _ in items
    ]
    clean_rows = [(200 + n, generator.text(300)) for n in range(300)]
    long_rows = [(1007, f"{generator.text(40_000)} {items[7][1]}")]
    leaks_df = decontamination.find_leaks(
        table(spark, copies + paraphrases + clean_rows + long_rows),
        table(spark, items, ITEMS_SCHEMA),
        LeakSettings(bytes_per_scan=20_000),
    )
    detected_pairs = {(row.doc_id, row.item_id) for row in leaks_df.collect()}
    copy_pairs = {(doc_id, doc_id % 100) for doc_id, _ in copies + long_rows}
    paraphrase_pairs = {(doc_id, doc_id % 100) for doc_id, _ in paraphrases}
    assert copy_pairs <= detected_pairs <= copy_pairs | paraphrase_pairs
    assert len(detected_pairs & paraphrase_pairs) >= 0.95 * len(paraphrase_pairs)


def test_flags_excerpts_of_long_item_but_not_short_phrases(spark):
    generator = TextGenerator()
    words = generator.text(400).split()

    def make_text_with_excerpt(start, n_words):
        prefix = generator.text(generator.random.randrange(100))
        return (
            f"{prefix} {' '.join(words[start : start + n_words])} {generator.text(80)}"
        )

    excerpts = [
        (start, make_text_with_excerpt(start, 50)) for start in range(0, 351, 7)
    ]
    phrases = [
        (1000 + start, make_text_with_excerpt(start, 15)) for start in range(0, 386, 5)
    ]
    clean_rows = [(2000 + n, generator.text(300)) for n in range(200)]
    docs_df = table(
        spark, [*excerpts, *phrases, *clean_rows, (999, make_text_with_excerpt(0, 400))]
    )
    leaks_df = decontamination.find_leaks(
        docs_df, table(spark, [(1, " ".join(words), None)], ITEMS_SCHEMA)
    )
    lcs_shares = dict(leaks_df.select("doc_id", "lcs_share").collect())
    assert lcs_shares.pop(999) == 1
    assert sorted(lcs_shares) == [doc_id for doc_id, _ in excerpts]
    assert max(lcs_shares.values()) <= 50 / 400


def test_flags_loose_paraphrase_only_when_answer_is_present(either_spark):
    generator = TextGenerator()
    question = generator.text(30)
    paraphrase = " ".join(
        "so" if i % 3 == 0 else word for i, word in enumerate(question.split())
    )
    contaminated_rows = [
        (0, f"{paraphrase} it is Forty-Two"),
        (None, question),
        (2, question),
        (2, question),
    ]
    clean_rows = [
        (1, f"{paraphrase} it is seven"),
        (2, "the same id with another text"),
        (None, "no id"),
    ]
    clean_rows += [(10 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    clean_rows += [(100 + n, f"so {generator.text(100)}") for n in range(200)]
    items = [(5, question, "forty two")] * 2 + [
        (None, None, None),
        (6, "it is", None),
        (7, "", ""),
    ]
    docs_df = with_conflicting_columns(
        table(either_spark, contaminated_rows + clean_rows)
    )
    leaks_df = decontamination.find_leaks(
        docs_df, table(either_spark, items, ITEMS_SCHEMA)
    )

    decontaminated_df = decontamination.drop_leaks(docs_df, leaks_df)
    assert decontaminated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        decontaminated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(clean_rows)
    flagged_df = (
        decontamination.report(docs_df, leaks_df)
        .where("contaminated")
        .select("doc_id", "n_items")
    )
    assert to_sorted_tuples(flagged_df.collect()) == to_sorted_tuples(
        (doc_id, 1) for doc_id, _ in contaminated_rows
    )


@pytest.mark.parametrize(
    ("n_replaced", "answer"), [(13, "Forty-Two"), (13, None), (7, "unsaid")]
)
def test_detects_item_with_rarest_words_replaced(spark, n_replaced, answer):
    generator = TextGenerator()
    items = [(n, generator.text(26), answer) for n in range(100)]

    # The paraphrases are synthetic. In generated text, the longest words are the rarest.
    def paraphrase(text):
        words = text.split()
        for i in sorted(range(23), key=lambda i: -len(words[i]))[:n_replaced]:
            words[i] = generator.word()
        return f"{generator.text(generator.random.randrange(50))} {' '.join(words)} it is forty two"

    contaminated_rows = [(n, paraphrase(text)) for n, text, _ in items]
    clean_rows = [(200 + n, generator.text(300)) for n in range(200)]
    leaks_df = decontamination.find_leaks(
        table(spark, contaminated_rows + clean_rows), table(spark, items, ITEMS_SCHEMA)
    )
    detected_pairs = {(row.doc_id, row.item_id) for row in leaks_df.collect()}
    assert detected_pairs <= {(n, n) for n in range(100)}
    assert len(detected_pairs) >= (95 if answer == "unsaid" else 100)


def test_detects_leaks_in_two_passage_corpus(spark):
    generator = TextGenerator()
    items = [(n, generator.text(20), None) for n in range(4)]
    docs_df = table(
        spark,
        [(0, " and ".join(text for _, text, _ in items[:3])), (1, generator.text(50))],
    )
    leaks_df = decontamination.find_leaks(
        docs_df, table(spark, items, ITEMS_SCHEMA).drop("answer")
    )
    assert to_sorted_tuples(leaks_df.select("doc_id", "item_id").collect()) == [
        (0, 0),
        (0, 1),
        (0, 2),
    ]


def test_unrelated_passages_in_same_language_have_low_cosine_similarity(
    spark, medium_dir
):
    docs_df = queries.load(spark, medium_dir, "documents")
    passages_df = docs_df.where("lang = 'de' AND n_chars > 1500").selectExpr(
        "substr(text, 1000, 200)"
    )
    token_hashes = tokenize_alphanumeric(
        passages_df.distinct().toArrow()[0].combine_chunks()
    ).hashes
    vectors = latent_space.fit(docs_df).block_vectors(token_hashes).sums()
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = (vectors @ vectors.T)[np.triu_indices(len(vectors), 1)]
    assert np.mean(cosines >= LeakSettings.min_cosine) < 0.01
