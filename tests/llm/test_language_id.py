from pyspark.sql.functions import avg, expr

from tagloom.llm import language_id, queries
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages labeled with real codes. The first three differ in only two syllables each.
SYLLABLES = {
    "da": "en er de sk og af ej",
    "nb": "en er de sk og av ei",
    "sv": "en er de sk ch äv öj",
    "es": "os as ción que ll ñ",
    "xx": "ка ро ли ст ня",
}


def test_held_out_accuracy_meets_threshold(spark, medium_dir):
    docs_df = queries.load(spark, medium_dir, "documents")
    held_out_df = (
        queries.languages(spark, medium_dir).where("held_out").join(docs_df, "doc_id")
    )
    assert held_out_df.agg(avg(expr("int(lang = lang_pred)"))).first()[0] >= 0.98


def test_distinguishes_similar_languages_within_family(spark):
    generators = {
        lang: TextGenerator(n, syllables)
        for n, (lang, syllables) in enumerate(SYLLABLES.items())
    }
    rows = [
        (n, generators[lang].text(40), lang) for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    edge_case_rows = [(None, text, None) for text in EDGE_CASE_TEXTS]
    model = language_id.fit(
        with_conflicting_columns(
            table(spark, rows[:100] + rows[:3] + edge_case_rows, SCHEMA)
        )
    )
    assert model.families == [("da", "nb", "sv"), ("es",), ("xx",)]
    assert len(model.machines) == 3 + 3

    docs_df = with_conflicting_columns(
        table(spark, rows[100:] + edge_case_rows, SCHEMA)
    )
    predictions = language_id.identify_languages(docs_df, model).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1
        for row in predictions
        if row.lang
    )
    undetermined = {
        (row.text, row.score) for row in predictions if row.lang_pred == "und"
    }
    assert undetermined == {(None, 0), ("", 0), (" \t\n", 0), ("12 34 !!", 0)}


def test_predicts_constant_label_when_trained_on_one_or_no_languages(spark):
    docs_df = table(spark, [(0, "ab cd", "en"), (1, "ef", None)], SCHEMA)
    for train_df, expected in ((docs_df, "en"), (docs_df.limit(0), "und")):
        predictions = language_id.identify_languages(
            docs_df, language_id.fit(train_df)
        ).collect()
        assert [row.lang_pred for row in predictions] == [expected] * 2
