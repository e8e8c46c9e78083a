"""Tests that nearest-neighbour search is exact and keeps staged tables bounded by the output size."""

import numpy as np
import pytest

from tagloom.operators import similarity
from tests.building import frame


@pytest.mark.parametrize("block_size", [40, similarity.BLOCK_SIZE])
def test_nearest_neighbours_are_exact_with_bounded_staged_tables(
    spark, monkeypatch, block_size
):
    rng = np.random.default_rng(0)
    counts = rng.integers(1, 4, (400, 40)) * (
        rng.random((400, 40)) < 3 / np.arange(4, 44)
    )
    points = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    doc_freq = (counts > 0).sum(axis=0)
    rows = [
        (str(v), str(t), counts[v, t], doc_freq[t], points[v, t])
        for v, t in np.argwhere(counts)
    ]
    vectors_df = frame(
        spark, rows, "id string, term string, tf long, df long, weight double"
    )
    staged_tables = []
    original_stage = similarity.stage

    def stage_spy(*args, **kwargs):
        staged_tables.append(original_stage(*args, **kwargs))
        return staged_tables[-1]

    monkeypatch.setattr(similarity, "stage", stage_spy)
    actual = similarity.find_nearest_neighbours(
        vectors_df, block_size=block_size
    ).toPandas()

    cosines = (points @ points.T - np.eye(len(points))).round(12)
    top_cosines = np.sort(cosines)[:, ::-1][:, :5]
    ids = actual.id.astype(int)
    similar_ids = actual.similar_id.astype(int)
    assert len(actual) == (top_cosines >= 0.5).sum() > len(points)
    assert actual.similarity.values == pytest.approx(cosines[ids, similar_ids])
    assert actual.similarity.values == pytest.approx(top_cosines[ids, actual.place - 1])
    assert max(table.n_rows for table in staged_tables) <= 6 * len(points)
