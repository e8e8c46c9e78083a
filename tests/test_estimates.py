"""Tests that sketches stay within error bounds and models beat their baselines on held-out data."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from tagloom.functions.words import WordRules
from tagloom.jobs import models
from tagloom.operators import (
    classifier,
    embeddings,
    similarity,
    sketches,
    suggestions,
    tokens,
)
from tagloom.operators.kmeans import KMeansOptions
from tagloom.operators.tag_network import TagNetwork
from tagloom.plans import breakdowns, discovery, inputs
from tests.brute_force import run_reference_sql, build_tfidf_matrix
from tests.building import (
    at,
    frame,
    make_response,
    collect_sorted_tuples,
    make_video,
    write_tables,
)

VIDEOS_SCHEMA = "id string, tags array<string>"


@pytest.fixture(scope="module")
def feed_dir(tmp_path_factory):
    """Write a feed whose tag cardinality exceeds sketch capacity, with heavy hitters and edge cases."""
    rng = random.Random(0)

    def random_video():
        common_tags = [f"t{int(rng.paretovariate(0.7))}" for _ in range(3)]
        tags = rng.choice(
            [[*common_tags, f"rare{rng.random()}", f"rare{rng.random()}"]] * 9 + [None]
        )
        return make_video(
            f"v{rng.randrange(12_000)}", tags, f"PT{int(rng.paretovariate(0.5)) - 1}S"
        )

    rows = [
        make_response(n, random_video(), fetched_at=at(rng.uniform(0, 20)))
        for n in range(20_000)
    ]
    edge_case_rows = [make_response(-1, make_video("", ["", None], "junk"), None)] * 2
    return write_tables(
        tmp_path_factory.mktemp("feed"), video_responses=rows + edge_case_rows
    )


def get_tag_occurrences(data_dir):
    return (
        run_reference_sql(data_dir, "copies")
        .rename(columns={"distinct_tags": "tag"})
        .explode("tag")
    )


def test_distinct_videos_per_week_and_overall(spark, feed_dir):
    occurrences = get_tag_occurrences(feed_dir)
    fetched_utc = occurrences.fetched_at.dt.tz_convert("UTC")
    week_starts = (
        fetched_utc - pd.to_timedelta(fetched_utc.dt.weekday, "D")
    ).dt.strftime("%Y-%m-%d")
    periods = pd.concat(
        [occurrences.assign(period="all"), occurrences.assign(period=week_starts)]
    )
    exact = periods.groupby(["tag", "period"]).id.nunique()
    estimates = breakdowns.approx_videos_per_tag(spark, feed_dir).toPandas()
    estimates = estimates.set_index(["tag", "period"])
    assert (
        sorted(estimates.index) == sorted(exact.index) and estimates.n_videos.min() >= 1
    )
    error = (estimates.n_videos.reindex(exact.index) - exact).abs()
    assert (error <= np.maximum(0.05 * exact, 1)).all()


def test_duration_quantiles(spark, feed_dir):
    with_duration = run_reference_sql(feed_dir, "video_tags").dropna(subset="duration")
    durations_by_tag = with_duration.groupby("tag").duration.apply(sorted).to_dict()
    estimates = breakdowns.approx_duration_quantiles(spark, feed_dir).collect()
    assert len(estimates) == len(durations_by_tag)
    for row in estimates:
        values = durations_by_tag[row.tag]
        n = len(durations_by_tag[row.tag])
        assert (row.n_videos, row.shortest, row.longest) == (n, values[0], values[-1])
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = math.ceil((q + 0.01) * n)
            assert estimate in values[min_rank - 1 : max_rank]


def test_frequent_tags(spark, feed_dir):
    exact = get_tag_occurrences(feed_dir).tag.value_counts()
    feed = spark.read.parquet(f"{feed_dir}/video_responses.parquet")
    for responses in (feed, feed.repartition(70)):
        estimates = pd.Series(
            dict(sketches.estimate_frequent_tags(responses).collect())
        )
        assert set(exact[exact >= 0.001 * exact.sum()].index) <= set(estimates.index)
        assert exact[estimates.index].min() >= 0.0005 * exact.sum()
        assert (estimates - exact[estimates.index]).abs().max() <= 0.00025 * exact.sum()


def validate_and_score_neighbours(neighbours, data_dir):
    """Validate the neighbours and return the ratio of their total similarity to the exact top 5's."""
    points = build_tfidf_matrix(data_dir)
    cosines = points @ points.T
    actual = neighbours.toPandas().sort_values(["id", "place"])
    expected = [cosines.at[pair] for pair in zip(actual.id, actual.similar_id)]
    assert (
        actual.similarity.values == pytest.approx(expected)
        and actual.similarity.min() >= 0.5
    )
    assert (actual.id != actual.similar_id).all() and not actual.duplicated(
        ["id", "similar_id"]
    ).any()
    assert (
        actual.place == actual.groupby("id").cumcount() + 1
    ).all() and actual.place.max() == 5
    assert (actual.groupby("id").similarity.diff().dropna() <= 0).all()
    top_k = np.sort(cosines.values - np.eye(len(points)))[:, -5:]
    return actual.similarity.sum() / top_k[top_k >= 0.5].sum()


def test_similar_videos_are_exact_on_edge_case_tables(large_spark, odd_dir):
    assert validate_and_score_neighbours(
        discovery.similar_videos(large_spark, odd_dir), odd_dir
    ) == pytest.approx(1)


def test_similar_videos_are_exact_with_small_block_size_and_pairing_limit(
    spark, medium_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "_MOST_PAIRED", 10)
    neighbours = similarity.find_nearest_neighbours(
        inputs.load_tfidf_vectors(spark, medium_dir), block_size=2
    )
    assert validate_and_score_neighbours(neighbours, medium_dir) == pytest.approx(1)


@pytest.mark.parametrize("n_videos", [5_000, 20_000])
def test_similar_videos_are_exact_when_all_terms_are_frequent(spark, n_videos):
    words = [f"q{a}{b}x" for a in "bcdfghjklmnpqrt" for b in "bcdfghjklm"]
    word_indices = (
        np.random.default_rng(0).random((n_videos, len(words))).argsort()[:, :6]
    )
    videos = frame(
        spark,
        [(str(n), [words[w] for w in row]) for n, row in enumerate(word_indices)],
        VIDEOS_SCHEMA,
    )
    actual = similarity.find_nearest_neighbours(
        tokens.compute_tfidf(videos, WordRules())
    ).toPandas()

    points = np.eye(len(words))[word_indices].sum(axis=1)
    points *= np.log((1 + n_videos) / (1 + points.sum(axis=0))) + 1
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    top_k = np.vstack(
        [np.sort(chunk @ points.T)[:, -6:-1].copy() for chunk in np.split(points, 50)]
    )
    assert len(actual) == (top_k >= 0.5).sum()
    assert actual.similarity.sum() == pytest.approx(top_k[top_k >= 0.5].sum())


def test_classifier_can_predict_category_with_no_matching_stems(spark):
    examples = [(f"v{n}", "common") for n in range(100)] + [("rare", "rare")]
    stems = frame(
        spark, [("v0", "a"), ("rare", "b"), ("new", "b")], "id string, stem string"
    )
    model = classifier.train(
        stems, frame(spark, examples, "id string, category string")
    )
    predicted = classifier.predict(frame(spark, [("new",)], "id string"), stems, model)
    assert collect_sorted_tuples(predicted) == [("new", "common")]


def test_low_confidence_rule_ranks_above_popular_tags(spark):
    tag_lists = [["broad"]] * 100 + [["broad", "niche"]] * 2 + [["popular"]] * 50
    videos = frame(
        spark, [(f"v{n}", tags) for n, tags in enumerate(tag_lists)], VIDEOS_SCHEMA
    )
    suggested = dict(suggestions.suggest_from_rules(TagNetwork(videos)).collect())
    assert suggested["v0"] == ["niche", "popular"]


def test_classifier_beats_majority_class_baseline(spark, medium_dir, out):
    predictions = (
        discovery.predict_video_category(spark, medium_dir, out)
        .toPandas()
        .set_index("id")
    )
    videos = run_reference_sql(medium_dir, "videos").set_index("id")
    labels = run_reference_sql(medium_dir, "video_categories")
    split = np.where(videos.response_id % 5 == 0, "test", "train")
    split = pd.Series(split, videos.index).where(
        videos.index.isin(labels.id), "unlabelled"
    )
    assert dict(predictions.split) == dict(split)
    assert (
        predictions.groupby(videos.distinct_tags.map(frozenset))
        .category.nunique()
        .max()
        == 1
    )

    train_labels, test_labels = (
        labels[labels.id.map(split) == name] for name in ("train", "test")
    )
    assert set(predictions.category) <= set(train_labels.category)
    n_test_videos = test_labels.id.nunique()
    accuracy = (
        test_labels.category == test_labels.id.map(predictions.category)
    ).sum() / n_test_videos
    baseline = (
        test_labels.category == train_labels.category.mode()[0]
    ).sum() / n_test_videos
    assert accuracy >= baseline + 0.2
    reported = pd.read_parquet(f"{out}/accuracy").values[0]
    assert reported == pytest.approx([n_test_videos, accuracy, baseline])


def test_saved_classifier_does_not_leak_test_labels(spark, out):
    rows = [
        ("a", ["snakes"], 1),
        ("b", ["css"], 2),
        ("c", ["html"], 3),
        ("held", ["lizard"], 5),
    ]
    labels = [
        ("a", "pets"),
        ("b", "web"),
        ("c", "web"),
        ("held", "secret"),
        ("unknown", "other"),
    ]
    models.train_category_classifier(
        frame(spark, rows, f"{VIDEOS_SCHEMA}, response_id long"),
        frame(spark, labels, "id string, category string"),
        WordRules(),
        out,
    )
    new_videos = frame(
        spark, [("x", ["Snake"]), ("y", ["lizard"]), ("z", ["2024"])], VIDEOS_SCHEMA
    )
    predicted = models.predict_categories(new_videos, WordRules(), out).select(
        "id", "category"
    )
    assert collect_sorted_tuples(predicted) == [
        ("x", "pets"),
        ("y", "web"),
        ("z", "web"),
    ]


def validate_and_score_suggestions(spark, data_dir, out):
    """Validate the suggestions and return held-out tag recall for them and the popularity baseline."""
    actual = (
        discovery.suggest_tags(spark, data_dir, out).toPandas().sort_values("place")
    )
    suggested = actual.groupby("id").tag.apply(list)
    assert (actual.place == actual.groupby("id").cumcount() + 1).all()
    videos = run_reference_sql(data_dir, "videos").set_index("id")
    observed = videos.distinct_tags.map(sorted)
    test_set = observed[(videos.response_id % 5 == 0) & (observed.map(len) >= 3)]
    held_out = {
        video_id: tags.pop(len(tags) // 2) for video_id, tags in test_set.items()
    }
    counts = observed.explode().value_counts().drop("unknown-marker")
    popular = sorted(counts.index, key=lambda tag: (-counts[tag], tag))
    baseline = observed.map(
        lambda tags: [t for t in popular[: len(tags) + 5] if t not in tags][:5]
    )
    for video_id, tags in observed.items():
        new_tags = {
            tag for tag in suggested[video_id] if tag in counts and tag not in tags
        }
        assert len(new_tags) == len(suggested[video_id]) == len(baseline[video_id])
    recalls = [
        np.mean([tag in tags_by_video[video_id] for video_id, tag in held_out.items()])
        for tags_by_video in (suggested, baseline)
    ]
    assert pd.read_parquet(f"{out}/recovery").values[0] == pytest.approx(
        [len(held_out), *recalls]
    )
    return recalls


def test_suggestions_beat_popularity_baseline(spark, medium_dir, out):
    recall, baseline_recall = validate_and_score_suggestions(spark, medium_dir, out)
    assert recall >= 1.5 * baseline_recall


def test_suggestions_on_edge_case_tables(large_spark, odd_dir, out):
    validate_and_score_suggestions(large_spark, odd_dir, out)


def test_tags_with_similar_cooccurrences_share_a_group(large_spark):
    tag_lists = [
        *[["serpent", "terrarium", "feeding"], ["snake", "terrarium", "feeding", "🐍"]]
        * 5,
        *[["js", "browser", "css", None], ["javascript", "browser", "css"]] * 5,
        ["2024"],
        None,
    ]
    videos = frame(
        large_spark,
        [(f"v{n}", tags) for n, tags in enumerate(tag_lists)],
        VIDEOS_SCHEMA,
    )
    actual = embeddings.cluster_tag_embeddings(
        videos, WordRules(), KMeansOptions(k=2)
    ).collect()
    assert {row.tag: row.group_name for row in actual} == {
        **dict.fromkeys(["serpent", "snake", "🐍", "terrarium", "feeding"], "feeding"),
        **dict.fromkeys(["js", "javascript", "browser", "css"], "browser"),
        "2024": None,
    }


def test_unsupervised_tag_groups_align_with_editor_labels(spark, medium_dir):
    groups = discovery.semantic_tag_groups(spark, medium_dir).toPandas().dropna()
    assert groups.group_name.nunique() == groups.group_code.nunique() == 12
    tag_totals = run_reference_sql(medium_dir, "category_tag_totals").merge(
        groups.drop(columns="n_videos")
    )
    crosstab = tag_totals.pivot_table(
        "n_videos", "group_name", "category", "sum", fill_value=0
    )
    assert crosstab.max(axis=1).sum() >= 2 * crosstab.sum().max()
