"""Test that words are counted within each video's row, avoiding a per-task hash table of all words."""

from tagloom.functions.words import WordRules
from tagloom.operators import tokens
from tests.building import frame, collect_sorted_tuples
from tests.plans import recorded_plans


def test_counts_words_without_aggregation(spark):
    rows = [
        ("a", ["web app", "the Web", "web app", "c++ web"]),
        ("b", ["python 3"]),
        ("c", None),
    ]
    videos_df = frame(spark, rows, "id string, tags array<string>")
    with recorded_plans(spark) as plans:
        word_counts = collect_sorted_tuples(
            tokens.count_words(videos_df, WordRules({"the"}))
        )
    assert word_counts == [
        ("a", "app", 1),
        ("a", "c", 1),
        ("a", "web", 3),
        ("c", "unknownmarker", 1),
    ]
    assert not any("Aggregate" in plan for plan in plans)
