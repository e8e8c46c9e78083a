"""Dense, brute-force reference implementations for verifying the distributed vector operations."""

from collections import Counter, defaultdict

import numpy as np

from tagloom.plans import sql
from tests.comparing import connect_duckdb


def run_reference_sql(data_dir, name):
    """Run a reference SQL file on DuckDB and return a pandas DataFrame."""
    return connect_duckdb(data_dir).sql(sql.statement(name)).df()


def build_tfidf_matrix(data_dir):
    """Build a dense TF-IDF matrix with one row per video and one column per term."""
    weights = run_reference_sql(data_dir, "tfidf_weights")
    return weights.pivot(index="id", columns="term", values="weight").fillna(0)


def squared_distances(left, right):
    left = np.asarray(left, float)
    right = np.asarray(right, float)
    return (left**2).sum(1)[:, None] - 2 * left @ right.T + (right**2).sum(1)


def nearest(points, centres):
    """Return each point's nearest centroid code and squared distance.

    Ties within 1e-12 resolve to the first centroid.
    """
    distances = squared_distances(points, centres)
    nearest_idx = (distances <= distances.min(1, keepdims=True) + 1e-12).argmax(1)
    return (
        centres.index.values[nearest_idx],
        distances[np.arange(len(nearest_idx)), nearest_idx],
    )


def assert_kmeans_converged(points, labels, k):
    """Assert that k-means converged and return each point's squared distance to its centroid."""
    labels = np.asarray(labels)
    assert set(labels) == set(range(k))
    distances = squared_distances(points, points.groupby(labels).mean())
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances <= distances.min(1) + 1e-6).mean() >= 0.99
    vectors = [row.tobytes() for row in np.asarray(points, float).round(9)]
    assert len(set(zip(vectors, labels))) == len(set(vectors))
    return assigned_distances


def get_category_names(assignments):
    """Map each category code to its name, given ``id, stem, word, category_code`` rows."""
    scores = defaultdict(Counter)
    pairs = assignments.merge(assignments, on="id")
    for code, word in zip(pairs.category_code_x, pairs.word_y):
        scores[code][word] += 1
    priority_order = sorted(
        (-len(group), group.stem.min(), code)
        for code, group in assignments.groupby("category_code")
    )
    names = {}
    for _, _, code in priority_order:
        candidates = sorted(scores[code], key=lambda word: (-scores[code][word], word))[
            :4
        ]
        names[code] = next(
            (word for word in candidates if word not in names.values()), None
        )
    return names
