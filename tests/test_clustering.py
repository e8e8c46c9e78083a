"""Fitted clusters obey k-means, and the measures of clusters agree with brute force."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tagloom.functions.words import WordRules
from tagloom.operators import centres, clustering, kmeans, naming, tokens
from tagloom.operators.kmeans import KMeansOptions
from tagloom.plans import clusters, inputs, streams
from tagloom.scaling import scratch, skew
from tagloom.sources.tables import load_word_rules
from tests import brute_force
from tests.brute_force import (
    assert_kmeans_converged,
    get_category_names,
    squared_distances,
    run_reference_sql,
    build_tfidf_matrix,
)
from tests.building import (
    frame,
    make_responses_from_tags,
    collect_sorted_tuples,
    write_tables,
)

ASSIGNMENT_SCHEMA = "id string, stem string, word string, category_code int"
VIDEOS_SCHEMA = "id string, tags array<string>"
POINTS_SCHEMA = "id string, term string, weight double, is_first boolean, copies int"


def one_hot_encode(stems):
    return pd.get_dummies(stems, dtype=float).loc[
        :, lambda axes: axes.columns.str.len() > 1
    ]


def build_preset_and_video_matrices(data_dir):
    stored = pd.read_parquet(f"{data_dir}/preset_centres.parquet")
    presets = stored.pivot(
        index="category_code", columns="term", values="weight"
    ).fillna(0)
    return presets.align(build_tfidf_matrix(data_dir), axis=1, fill_value=0.0)


@pytest.fixture(scope="module")
def fits(spark, large_spark, small_dir, odd_dir, tmp_path_factory):
    """The slow plans, run side by side. Gives a plan's rows, its input and its output folder."""
    folders = {"supplied": small_dir, "odd": odd_dir}
    cases = [
        (spark, streams.stream_refit_categories, "odd"),
        (spark, clusters.cluster_whole_videos, "supplied"),
        (spark, clusters.cluster_whole_videos, "odd"),
        (large_spark, clusters.cluster_tags, "odd"),
        (spark, clusters.refine_centres, "odd"),
        (spark, clusters.categorize_videos, "supplied"),
        (large_spark, clusters.categorize_videos, "odd"),
        (large_spark, clusters.cluster_silhouette, "odd"),
        (spark, clusters.elbow_costs, "supplied"),
        (spark, clusters.elbow_costs, "odd"),
        (spark, clusters.kmeans_clusters, "odd"),
    ]
    root = tmp_path_factory.mktemp("fits")

    def compute(session, plan, tables):
        out = str(root / tables / plan.__name__)
        stored_in = {"out": out} if "out" in inspect.signature(plan).parameters else {}
        return (
            plan(session, folders[tables], **stored_in).toPandas(),
            folders[tables],
            out,
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        running = {case[1:]: pool.submit(compute, *case) for case in cases}
        yield lambda plan, tables="odd": running[plan, tables].result()


@pytest.mark.parametrize("tables", ["supplied", "odd"])
def test_stem_categories(spark, fits, tables):
    rows, data_dir, out = fits(clusters.categorize_videos, tables)
    expected = run_reference_sql(data_dir, "video_stems")
    assert sorted(rows[expected.columns].values.tolist()) == sorted(
        expected.values.tolist()
    )
    assert_kmeans_converged(one_hot_encode(rows.stem), rows.category_code, k=4)
    names = get_category_names(rows)
    assert set(zip(rows.category_code, rows.category)) == set(names.items())

    stored = {
        name: pd.read_parquet(f"{out}/{name}")
        for name in ("video_categories", "labels")
    }
    pairs = rows[["id", "category_code", "category"]].drop_duplicates()
    assert sorted(stored["video_categories"].values.tolist()) == sorted(
        pairs.values.tolist()
    )
    assert dict(zip(stored["labels"].category_code, stored["labels"].category)) == names
    fitted = centres.centroids_from_rows(spark.read.parquet(f"{out}/centres"))
    reassigned = centres.assign_stems(spark.createDataFrame(rows[["stem"]]), fitted)
    assert set(collect_sorted_tuples(reassigned.drop("distance"))) == set(
        zip(rows.stem, rows.category_code)
    )


@pytest.mark.parametrize(
    "tags, n_codes", [(["r c"], 1), (["web r"], 2), (["web data ml r c"], 4)]
)
def test_as_many_codes_as_different_vectors(spark, tags, n_codes):
    videos = frame(spark, [("v", tags)], VIDEOS_SCHEMA)
    members = clustering.categorize_stems(
        videos, WordRules(), KMeansOptions()
    ).members.collect()
    assert len({row.category_code for row in members}) == n_codes
    assert len({row.category_code for row in members if len(row.stem) == 1}) == 1


def test_fitted_centres_are_the_means_of_their_stems(fits):
    fitted, data_dir, _ = fits(clusters.kmeans_clusters)
    stems = run_reference_sql(data_dir, "video_stems").stem
    codes = stems.map(fitted.set_index("term").category_code).fillna(0).astype(int)
    assert_kmeans_converged(one_hot_encode(stems), codes, k=4)
    shares = fitted.term.map(stems.value_counts()) / fitted.category_code.map(
        codes.value_counts()
    )
    assert fitted.weight.values == pytest.approx(shares.values)


@pytest.mark.parametrize("tables", ["supplied", "odd"])
def test_elbow_costs_fall_within_their_bounds(fits, tables):
    rows, data_dir, _ = fits(clusters.elbow_costs, tables)
    ks, sizes, costs = zip(*rows.itertuples(index=False))
    stems = run_reference_sql(data_dir, "video_stems").stem
    counts = stems[stems.str.len() > 1].value_counts().values
    assert ks == tuple(range(1, 11)) and set(sizes) == {len(stems)}
    assert costs[0] == pytest.approx(counts.sum() - (counts**2).sum() / len(stems))
    assert list(costs) == sorted(costs, reverse=True)
    assert all(cost >= counts[k:].sum() for k, cost in zip(ks, costs))


@pytest.mark.parametrize("tables", ["supplied", "odd"])
def test_whole_video_categories(fits, tables):
    rows, data_dir, _ = fits(clusters.cluster_whole_videos, tables)
    found = rows.set_index("id")
    points = build_tfidf_matrix(data_dir)
    assert sorted(found.index) == sorted(points.index)
    own = assert_kmeans_converged(points.loc[found.index], found.category_code, k=4)
    assert found.distance.values == pytest.approx(own, abs=1e-9)
    assert own.sum() <= 0.97 * squared_distances(points, [points.mean()]).sum()
    stems = run_reference_sql(data_dir, "video_stems").join(found, on="id", how="inner")
    assert set(zip(found.category_code, found.category)) == set(
        get_category_names(stems).items()
    )


def test_the_same_seed_gives_the_same_clusters_in_any_layout(spark, fits, small_dir):
    reshuffled = inputs.videos(spark, small_dir).repartition(3)
    rules = load_word_rules(spark, small_dir)
    again = clustering.categorize_whole(reshuffled, rules, KMeansOptions()).members
    first, _, _ = fits(clusters.cluster_whole_videos, "supplied")
    assert set(again.select("id", "category_code").collect()) == set(
        zip(first.id, first.category_code)
    )


@pytest.mark.parametrize(
    "tag_lists", [[["web"]], [["web"], ["Web", "webs"], ["data"], None]]
)
def test_fewer_different_vectors_than_clusters(spark, tag_lists):
    videos = frame(spark, [(str(tags), tags) for tags in tag_lists], VIDEOS_SCHEMA)
    vectors = tokens.compute_tfidf(videos, WordRules())
    members = kmeans.cluster_vectors(
        vectors, KMeansOptions(n_starts=1)
    ).members.collect()
    assert len({row.slot for row in members}) == max(len(tag_lists) - 1, 1)
    assert [row.distance for row in members] == pytest.approx([0] * len(tag_lists))


def test_an_empty_cluster_restarts_and_equal_points_follow(spark):
    rows = [
        (f"{term}{copy}", term, 1.0, True, 1) for term in "abc" for copy in range(2)
    ]
    points = frame(spark, rows, POINTS_SCHEMA)
    fits = kmeans.run_lloyd(
        points, points.selectExpr("*", "0 AS fit", "0 AS slot"), [3], 20
    )
    members = fits.members.collect()
    assert {row.slot for row in members} == {0, 1, 2}
    assert len({(row.id[0], row.slot) for row in members}) == 3
    assert fits.costs == [0]


def test_refined_centres_agree_with_brute_force(fits):
    rows, odd_dir, out = fits(clusters.refine_centres)
    current, points = build_preset_and_video_matrices(odd_dir)
    first_codes, _ = brute_force.nearest(points, current)
    for _ in range(10):
        current.update(points.groupby(brute_force.nearest(points, current)[0]).mean())
    codes, distances = brute_force.nearest(points, current)

    found = rows.set_index("id").loc[points.index]
    assert (list(found.first_code), list(found.category_code)) == (
        list(first_codes),
        list(codes),
    )
    assert found.distance.values == pytest.approx(distances, abs=1e-9)
    stored = (
        pd.read_parquet(f"{out}/centres").set_index(["category_code", "term"]).weight
    )
    assert dict(stored) == pytest.approx(
        dict(current.stack().loc[lambda weights: weights != 0])
    )
    assert stored[11, "nowhere"] == 9


def test_drifting_centres_keep_their_codes_and_distinct_names(fits):
    history, odd_dir, _ = fits(streams.stream_refit_categories)
    words = set(run_reference_sql(odd_dir, "tag_words").word)
    assert sorted(set(history.batch_no)) == [1, 2, 3]
    for _, batch in history.groupby("batch_no"):
        assert sorted(batch.category_code) == [-2, 3, 7, 11]
        assert (
            batch.category.dropna().is_unique and set(batch.category.dropna()) <= words
        )
        assert ((batch["shift"] > 1e-9) == (batch.n_videos > 0)).all()


def test_silhouettes_agree_with_all_pairs(fits):
    rows, odd_dir, _ = fits(clusters.cluster_silhouette)
    presets, points = build_preset_and_video_matrices(odd_dir)
    codes, _ = brute_force.nearest(points, presets)
    between = squared_distances(points, points)
    found = list(rows.itertuples(index=False))
    assert {row.category_code for row in found} == set(codes)
    for row in found:
        own = codes == row.category_code
        inside = between[own][:, own].sum(1) / max(own.sum() - 1, 1)
        others = set(codes) - {row.category_code}
        outside = np.min(
            [between[own][:, codes == other].mean(1) for other in others], axis=0
        )
        is_alone = own.sum() == 1
        silhouette = (
            0 if is_alone else ((outside - inside) / np.maximum(inside, outside)).mean()
        )
        cost = squared_distances(points[own], [points[own].mean()]).sum()
        assert row[1:] == pytest.approx((own.sum(), silhouette, cost))


@pytest.mark.parametrize("tag_lists", [[["web"], ["data"]], [["web"], ["web server"]]])
def test_silhouette_is_zero_alone_or_without_another_cluster(spark, out, tag_lists):
    presets = [
        {"category_code": 0, "term": "web", "weight": 1.0},
        {"category_code": 1, "term": "data", "weight": 1.0},
    ]
    write_tables(
        out, video_responses=make_responses_from_tags(tag_lists), preset_centres=presets
    )
    assert {
        row.silhouette for row in clusters.cluster_silhouette(spark, out).collect()
    } == {0}


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_silhouettes_of_odd_vectors(request, session):
    spark = request.getfixturevalue(session)
    stored = [(3, "x", 1.0), (5, "y", 1.0), (8, "unused", 9.0)]
    presets = centres.centroids_from_rows(
        frame(spark, stored, "category_code int, term string, weight double")
    )
    rows = [
        ("plain", "x", 1.0, True, 1),
        ("null term", "x", 1.0, True, 1),
        ("null term", None, 2.0, False, 1),
        ("twice", "y", 1.0, True, 1),
        ("twice", "y", 1.0, True, 1),
        ("null weight", "x", None, True, 1),
        (None, "y", 7.0, True, 1),
    ]
    found = clustering.compute_silhouettes(frame(spark, rows, POINTS_SCHEMA), presets)
    assert collect_sorted_tuples(found) == [
        (3, 2, pytest.approx(-0.59375), 6.0),
        (5, 1, 0.0, 1.0),
    ]
    assert (
        collect_sorted_tuples(
            clustering.compute_silhouettes(frame(spark, [], POINTS_SCHEMA), presets)
        )
        == []
    )


def test_without_centres_nothing_is_assigned(spark, out):
    write_tables(out, video_responses=make_responses_from_tags([["web"]]))
    assert collect_sorted_tuples(clusters.nearest_category_per_video(spark, out)) == [
        ("v0", None, None)
    ]
    assert clusters.assign_clusters(spark, out).isEmpty()
    assert clusters.refine_centres(spark, out).isEmpty()


def test_a_cluster_whose_candidates_are_taken_stays_nameless(spark):
    shared = [("v", word, word, code) for code, word in enumerate("edcba")]
    labels = naming.labels(
        frame(spark, [*shared, ("w", "z", "z", 9)], ASSIGNMENT_SCHEMA)
    )
    assert labels.collect() == [
        (4, 1, "a", 1),
        (3, 2, "b", 1),
        (2, 3, "c", 1),
        (1, 4, "d", 1),
        (0, 5, None, None),
        (9, 6, "z", 1),
    ]


def test_every_start_is_settled_with_few_tables_and_one_count_of_hot_terms(
    large_spark, odd_dir, monkeypatch
):
    vectors = scratch.stage(inputs.load_tfidf_vectors(large_spark, odd_dir)).frame
    counted, hot_keys = [], skew.hot_keys
    monkeypatch.setattr(
        skew, "hot_keys", lambda counts: counted.append(1) or hot_keys(counts)
    )
    with scratch.scratch_scope(large_spark):
        fits = kmeans.cluster_vectors(vectors, KMeansOptions())
        members = fits.members.toPandas()
        points = build_tfidf_matrix(odd_dir)
        # The points twice, the starts, and the last iteration's centres and members.
        assert (
            len(list(Path(fits.centres.table.folder.path).parent.glob("table-*"))) <= 6
        )
        best = fits.best()[0].toPandas().distance.sum()
    slots = members.pivot(index="id", columns="fit", values="slot").loc[points.index]
    costs = [assert_kmeans_converged(points, slots[fit], 4).sum() for fit in range(3)]
    assert fits.costs == pytest.approx(costs) and best == pytest.approx(min(costs))
    assert len(counted) == 1


def test_labels_can_be_given_to_a_fitted_assignment(spark, empty_dir):
    rows = [
        ("a", "snake", "snakes", 7),
        ("b", "snake", "snakes", 7),
        ("c", "web", "web", 9),
    ]
    labels = clusters.cluster_labels(
        spark, empty_dir, assignment=frame(spark, rows, ASSIGNMENT_SCHEMA)
    )
    assert collect_sorted_tuples(labels.select("category_code", "category")) == [
        (7, "snakes"),
        (9, "web"),
    ]
