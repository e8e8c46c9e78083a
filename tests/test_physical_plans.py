"""Tests for physical plan properties that only matter at scale."""

import re

import pytest

from tagloom.functions.words import WordRules
from tagloom.operators import clustering, metrics, search, videos
from tagloom.operators.kmeans import KMeansOptions
from tagloom.plans import inputs, words
from tests.building import (
    at,
    make_search_page,
    make_response,
    table,
    collect_sorted_tuples,
    make_video,
)
from tests.plans import recorded_plans


@pytest.fixture
def explained(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_tag_counts_prune_to_three_payload_fields_and_shuffle_twice(
    spark, odd_dir, explained
):
    totals_df = metrics.tag_totals(inputs.videos(spark, odd_dir))
    plan = explained(metrics.METRICS["videos_per_tag"].rows(totals_df))
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):(?:array<)?string", read_schema) == [
        "id",
        "tags",
        "viewCount",
    ]
    assert count_shuffles(plan) == 2 and "partial_count" in plan


def test_videos_are_partially_deduplicated_before_shuffle(spark, odd_dir, explained):
    plan = explained(inputs.videos(spark, odd_dir))
    assert re.search(r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", plan)


def test_stemming_adds_no_shuffle(spark, odd_dir, explained):
    assert count_shuffles(explained(words.video_stems(spark, odd_dir))) == 1


def test_load_cutoff_filter_is_pushed_down_to_scan(spark, odd_dir, explained):
    first_load_df, _ = inputs.split_by_cutoff(
        spark, odd_dir, "video_responses", inputs.SECOND_LOAD_START
    )
    assert re.search(
        r"PushedFilters: .*LessThan\(landed_at",
        explained(videos.dedupe_responses(first_load_df)),
    )


def test_payloads_are_shuffled_once_unless_pages_are_skewed(
    spark, large_spark, explained
):
    pages = [make_search_page(1, ["a", None, "b", "a"]), make_search_page(2, ["a"])]
    responses = [
        make_response(n, make_video("a"), fetched_at=at(n % 7)) for n in range(40)
    ]
    responses += [make_response(50, make_video("unlisted")), make_response(51, None)]
    expected = [(1, 1, "a", 34), (1, 2, None, None), (1, 3, "b", None), (1, 4, "a", 34)]
    plans = []
    for session in (spark, large_spark):
        joined_df = search.join_hits_to_responses(
            table(session, "search_pages", pages),
            table(session, "video_responses", responses),
        )
        assert collect_sorted_tuples(joined_df.drop("payload")) == [
            *expected,
            (2, 1, "a", None),
        ]
        plans.append(explained(joined_df))
    default_plan, skewed_plan = plans
    assert count_shuffles(default_plan) == 1
    assert re.search(r"row_number\(\), 1, Partial\s+\(\d+\) Exchange", skewed_plan)


def test_fit_groups_stems_by_video_once(spark, odd_dir):
    video_tags_df = spark.createDataFrame(
        inputs.videos(spark, odd_dir).select("id", "tags").toArrow()
    )
    with recorded_plans(spark) as plans:
        fitted = clustering.categorize_stems(
            video_tags_df, WordRules(set()), KMeansOptions()
        )
    assert sum("partial_collect_list(struct(stem" in plan for plan in plans) == 1
    with recorded_plans(spark) as plans:
        memberships = collect_sorted_tuples(fitted.of_videos)
    assert not any("hashpartitioning" in plan for plan in plans)
    assert memberships == collect_sorted_tuples(
        fitted.members.select(*fitted.of_videos.columns).distinct()
    )


def test_silhouettes_materialize_only_centroids_and_distances(spark, odd_dir):
    vectors = inputs.load_tfidf_vectors(spark, odd_dir)
    preset_centroids = inputs.preset_centres(spark, odd_dir)
    with recorded_plans(spark) as plans:
        clustering.compute_silhouettes(vectors, preset_centroids)
    assert sum("InsertIntoHadoopFsRelationCommand" in plan for plan in plans) == 2
    assert all(
        "InMemoryTableScan" in plan and "SortMergeJoin" not in plan for plan in plans
    )
