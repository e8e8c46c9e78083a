"""Tests that block-based k-means matches the join-based clusters without shuffling points."""

import numpy as np
import pytest

from tagloom.operators import kmeans, point_blocks
from tagloom.operators.kmeans import KMeansOptions
from tests.building import frame, collect_sorted_tuples
from tests.plans import recorded_plans

POINTS_SCHEMA = "id string, term string, weight double, is_first boolean, copies int"


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(point_blocks, "_FEWEST_ENTRIES", 40)


def make_points_df(spark, matrix):
    rows = [
        (f"{row:02}", str(term), weights[term], position == 0, 1)
        for row, weights in enumerate(matrix)
        for position, term in enumerate(np.flatnonzero(weights))
    ]
    return frame(spark, rows, POINTS_SCHEMA)


def make_three_cluster_matrix():
    return np.kron(np.eye(3), np.ones((10, 4))) * np.random.default_rng(0).uniform(
        1, 2, (30, 12)
    )


def test_fits_converge_and_reseed_without_shuffling_points(large_spark, monkeypatch):
    matrix = make_three_cluster_matrix()
    initial_assignments = [
        (f"{n:02}", fit, n // size)
        for n in range(30)
        for fit, size in enumerate([10, 20])
    ]
    assignments_df = frame(
        large_spark, initial_assignments, "id string, fit int, slot int"
    )
    monkeypatch.setattr(kmeans, "mllib_fits", lambda *_: (assignments_df, []))
    with recorded_plans(large_spark) as plans:
        fits = kmeans.cluster_vectors(
            make_points_df(large_spark, matrix), KMeansOptions(3, n_starts=2)
        )

    clusters = matrix.reshape(3, 10, -1)
    squared_distances = (
        ((clusters - clusters.mean(axis=1, keepdims=True)) ** 2).sum(axis=2).ravel()
    )
    assert fits.costs == pytest.approx([squared_distances.sum()] * 2)
    for _, members in fits.members.toPandas().sort_values("id").groupby("fit"):
        assert sorted(members.slot.values.reshape(3, 10).tolist()) == [
            [n] * 10 for n in range(3)
        ]
        assert members.distance.values == pytest.approx(squared_distances)
    assert not any("hashpartitioning(id" in plan for plan in plans)


def test_refine_keeps_empty_cluster_centroid_without_shuffling_points(large_spark):
    matrix = make_three_cluster_matrix()
    preset_centroids = [(2, "0", 1.0), (5, "4", 1.0), (7, "unused", 9.0)]
    centroids_df = frame(
        large_spark, preset_centroids, "category_code int, term string, weight double"
    )
    with recorded_plans(large_spark) as plans:
        members_df, refined_centroids_df = kmeans.refine_centroids(
            make_points_df(large_spark, matrix), centroids_df, 2
        )

    expected_codes = np.repeat([2, 5, 2], 10)
    means = np.array(
        [matrix[expected_codes == code].mean(axis=0) for code in expected_codes]
    )
    actual = members_df.toPandas().sort_values("id")
    assert list(actual.first_code) == list(actual.category_code) == list(expected_codes)
    assert actual.distance.values == pytest.approx(((matrix - means) ** 2).sum(axis=1))
    assert (
        collect_sorted_tuples(refined_centroids_df.where("category_code = 7"))
        == preset_centroids[2:]
    )
    assert not any("hashpartitioning(id" in plan for plan in plans)
