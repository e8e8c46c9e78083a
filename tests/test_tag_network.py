"""Test that tag co-occurrence matches brute force and that large shuffles use integer keys."""

import random
import re
from collections import Counter
from itertools import combinations, groupby

import pytest

from tagloom.functions.tags import MISSING_TAG
from tagloom.operators import pairs
from tagloom.operators.tag_network import TagNetwork
from tests.building import frame, collect_sorted_tuples
from tests.plans import recorded_plans

VIDEOS_SCHEMA = "id string, tags array<string>"


@pytest.fixture(params=["spark", "large_spark"])
def session(request, monkeypatch):
    """Return each Spark session, lowering the common-tag limit to exercise both pair aggregation paths."""
    monkeypatch.setattr(pairs, "COMMON_MEMBERS", 10)
    return request.getfixturevalue(request.param)


def make_edge_case_videos():
    """Build synthetic videos with hot, rare, missing and duplicate tags, plus null and duplicate IDs."""
    rng = random.Random(0)
    tags = [
        "",
        " ",
        "Z",
        "é",
        "\uff21",
        "\U0001f600",
        None,
        *(f"t{n}" for n in range(30)),
    ]
    videos = [
        (f"v{n}", ["hot", f"only{n}", *rng.choices(tags, k=n % 7)]) for n in range(150)
    ]
    videos += [("untagged", None), ("empty", []), ("lone", ["hot"])]
    for duplicate_id in (None, "twice"):
        videos += [
            (duplicate_id, ["x", "y"]),
            (duplicate_id, ["x", "y"]),
            (duplicate_id, ["y", "z"]),
        ]
    return videos


def compute_expected_edges(videos):
    """Compute ``(a, b, n_shared, jaccard, lift)`` by brute force for pairs sharing at least two videos."""
    tag_sets = [
        {MISSING_TAG if t is None else t for t in tags or [None]} for _, tags in videos
    ]
    tag_counts = Counter(tag for tags in tag_sets for tag in tags)
    pair_counts = Counter(
        pair for tags in tag_sets for pair in combinations(sorted(tags), 2)
    )
    return [
        (
            a,
            b,
            n,
            n / (tag_counts[a] + tag_counts[b] - n),
            n / tag_counts[a] * len(tag_sets) / tag_counts[b],
        )
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]


def test_cooccurrence_matches_brute_force_on_edge_cases(session):
    actual_df = TagNetwork(
        frame(session, make_edge_case_videos(), VIDEOS_SCHEMA)
    ).cooccurrence()
    assert sorted(collect_sorted_tuples(actual_df)) == sorted(
        compute_expected_edges(make_edge_case_videos())
    )


def test_long_tag_lists_are_not_truncated(spark):
    tags = [f"t{n}" for n in range(600)]
    videos = [*make_edge_case_videos(), ("long", tags[:300]), ("longer", tags[20:])]
    actual_df = TagNetwork(frame(spark, videos, VIDEOS_SCHEMA)).cooccurrence()
    assert sorted(collect_sorted_tuples(actual_df)) == sorted(
        compute_expected_edges(videos)
    )


@pytest.mark.parametrize("videos", [[], [("v0", ["a", "b"]), ("v1", ["c"])]])
def test_returns_no_edges_without_shared_tags(spark, videos):
    network = TagNetwork(frame(spark, videos, VIDEOS_SCHEMA))
    assert (
        collect_sorted_tuples(network.cooccurrence())
        == collect_sorted_tuples(network.related())
        == []
    )


def test_pairs_shuffle_on_integer_keys_without_sort_merge_join(session):
    with recorded_plans(session) as plans:
        TagNetwork(
            frame(session, make_edge_case_videos(), VIDEOS_SCHEMA)
        ).cooccurrence().collect()
    plan = "".join(plans)
    assert set(re.findall(r"hashpartitioning\(a#\d+(L?), b#\d+(L?)", plan)) == {
        ("L", "L")
    }
    assert (
        re.search(r"b#\d+L, \d+\), REPARTITION_BY_NUM", plan)
        and "SortMergeJoin" not in plan
    )


def test_related_tags_break_ties_by_name_on_edge_cases(session):
    edges = compute_expected_edges(make_edge_case_videos())
    neighbors = sorted(
        (tag, -jaccard, -n, neighbor)
        for a, b, n, jaccard, _ in edges
        for tag, neighbor in ((a, b), (b, a))
    )
    expected = [
        (tag, rank, neighbor, -n, -jaccard)
        for _, rows in groupby(neighbors, key=lambda row: row[0])
        for rank, (tag, jaccard, n, neighbor) in enumerate(list(rows)[:5], 1)
    ]
    assert (
        sorted(
            collect_sorted_tuples(
                TagNetwork(
                    frame(session, make_edge_case_videos(), VIDEOS_SCHEMA)
                ).related()
            )
        )
        == expected
    )


def test_related_tag_ranking_partitions_by_integer_key(spark, capsys):
    TagNetwork(frame(spark, make_edge_case_videos(), VIDEOS_SCHEMA)).related().explain()
    assert re.findall(r"hashpartitioning\(node#\d+(L?)", capsys.readouterr().out) == [
        "L"
    ]
