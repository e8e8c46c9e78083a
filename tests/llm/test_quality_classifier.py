import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from tagloom.llm import quality_classifier, queries
from tagloom.llm.ragged import RaggedArray
from tagloom.llm.svm import (
    SampleLimits,
    SparseVectors,
    sample_per_stratum,
    fit_linear_svm,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    to_sorted_tuples,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 3))
    labels = np.sign(features @ [1, -2, 0.5] + 0.3 + rng.normal(size=200))
    vectors = SparseVectors(
        RaggedArray.of_lengths(np.tile([0, 1, 2], 200), [3] * 200), features.ravel()
    )
    weights = fit_linear_svm(vectors, labels, n_features=3, cost=0.1)

    def loss(w):
        return (
            w @ w / 2
            + 0.1 * np.maximum(0, 1 - labels * (features @ w[:3] + w[3])).sum()
        )

    assert loss(weights) <= 1.005 * min(
        map(loss, weights + rng.normal(0, 0.05, (3000, 4)))
    )


def test_stratified_sample_respects_limits_regardless_of_partitioning(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id",
        "repeat('x', if(id % 2 = 0, 1, 100)) AS text",
        "id % 2 AS stratum",
    )
    limits = SampleLimits(rows=300, text_bytes=10_000)
    sample = sample_per_stratum(docs_df, limits).collect()
    assert 270 <= sum(row.stratum == 0 for row in sample) <= 300
    assert 85 <= sum(row.stratum == 1 for row in sample) <= 100
    assert to_sorted_tuples(
        sample_per_stratum(docs_df.repartition(7), limits).collect()
    ) == to_sorted_tuples(sample)


def test_held_out_recall_meets_threshold_for_each_class(spark, medium_dir):
    scores_df = queries.quality_scores(spark, medium_dir)
    held_out_df = scores_df.where("held_out").join(
        queries.load(spark, medium_dir, "labels"), "doc_id"
    )
    recalls = (
        held_out_df.groupBy("quality")
        .agg(avg(expr("int(predicted = quality)")))
        .collect()
    )
    assert len(recalls) == 2 and min(recall for _, recall in recalls) >= 0.9


def test_edge_case_rows_are_scored_on_full_text_only(either_spark):
    generator = TextGenerator()
    texts = [
        generator.text(80) if n % 3 else generator.text(80).replace(" ", "$$$ ")
        for n in range(90)
    ]
    text_with_noisy_suffix = (
        generator.text(2000) + " " + generator.text(60_000).replace(" ", "$$$ ")
    )
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (None, texts[1]),
        (1, texts[1]),
        (500, text_with_noisy_suffix),
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (1, 1),
        (2, 0),
        (None, 1),
        (70, None),
        (71, 5),
    ]
    docs_df = with_conflicting_columns(table(either_spark, rows))
    model = quality_classifier.fit(docs_df, table(either_spark, labels, LABELS_SCHEMA))

    scored_rows = quality_classifier.score(docs_df, model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_rows
    )
    assert len({(row.text or "", row.score) for row in scored_rows}) == len(
        {t or "" for _, t in rows}
    )
    predictions = {row.doc_id: row.predicted for row in scored_rows}
    assert [predictions[n] for n in range(60, 90)] == [
        int(n % 3 > 0) for n in range(60, 90)
    ]
    assert predictions[500] == 0
    filtered_df = quality_classifier.filter_by_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns and filtered_df.count() == sum(
        row.predicted for row in scored_rows
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 1), ([(0, 0)], 0), ([(0, 1)], 1)]
)
def test_predicts_constant_class_with_insufficient_labels(spark, labels, predicted):
    docs_df = table(spark, [(0, "a b c"), (1, "d"), (2, None)])
    model = quality_classifier.fit(docs_df, table(spark, labels, LABELS_SCHEMA))
    assert {
        row.predicted for row in quality_classifier.score(docs_df, model).collect()
    } == {predicted}
