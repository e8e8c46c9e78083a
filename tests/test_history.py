"""Tests that tag intervals are built from their endpoints, without holding them all in task memory."""

from tagloom.operators import history
from tests.building import at, make_response, table, make_video
from tests.plans import recorded_plans


def test_tag_intervals_are_built_without_aggregation(spark):
    tag_snapshots = [["a", "b"], ["a", "c", "c"], ["b", "a"], None, ["b"], ["b"]]
    rows = [
        make_response(n, make_video("v", tags), fetched_at=at(n))
        for n, tags in enumerate(tag_snapshots)
    ]
    with recorded_plans(spark) as plans:
        intervals = history.build_tag_intervals(
            table(spark, "video_responses", rows * 2)
        ).toArrow()
    assert sorted(tuple(interval.values()) for interval in intervals.to_pylist()) == [
        ("v", "a", at(0), at(3), 3),
        ("v", "b", at(0), at(1), 1),
        ("v", "b", at(2), at(3), 1),
        ("v", "b", at(4), None, 2),
        ("v", "c", at(1), at(2), 1),
        ("v", "unknown-marker", at(3), at(4), 1),
    ]
    assert not any("Aggregate" in plan for plan in plans)
