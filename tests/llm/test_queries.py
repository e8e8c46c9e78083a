"""Tests for the built-in queries: parity with reference SQL, empty inputs, and pipeline integration."""

from collections import Counter

import duckdb
import pytest

import corpus_pipeline
from tagloom.llm import queries, sql
from tagloom.scaling.scratch import stage
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    table,
    with_conflicting_columns,
)
from tests.plans import recorded_plans


def write_tables(spark, folder, **rows):
    for name, schema in queries.TABLE_SCHEMAS.items():
        table(spark, rows.get(name, []), schema).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def conversation_digests(spark, folder):
    return queries.conversation_digests(queries.load(spark, folder, "conversations"))


@pytest.fixture(scope="module")
def no_rows(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("no_rows"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.near_duplicate_groups, sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.rule_verdicts, sql.RULE_VERDICTS_SQL),
    ],
    ids=["near_duplicate_groups", "rule_verdicts"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_dir}/documents.parquet").create_view("documents")
    assert_same_rows(query(spark, medium_dir).toArrow(), connection, statement)


@pytest.mark.parametrize(
    "query", [conversation_digests, queries.source_mix, queries.rule_verdicts]
)
def test_native_query_plan_has_no_python_udfs_or_cross_joins(spark, small_dir, query):
    with recorded_plans(spark) as plans:
        query(spark, small_dir).collect()
    for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop"):
        assert not any(node in plan for plan in plans)


@pytest.mark.parametrize(
    "query",
    [
        conversation_digests,
        queries.rule_verdicts,
        queries.page_texts,
        queries.languages,
        queries.benchmark_leaks,
        queries.texts_without_repeats,
        corpus_pipeline.run,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_each_pipeline_stage_consumes_previous_stage_output(spark, tmp_path):
    generator = TextGenerator()
    clean_texts = [generator.text(120) for _ in range(60)]
    benchmark_text = generator.text(30)
    low_quality_texts = [generator.text(80).replace(" ", "### ") for _ in range(20)]
    texts = [
        *clean_texts,
        *low_quality_texts,
        clean_texts[0],
        generator.edited(clean_texts[1], 1),
        f"{generator.text(90)} {benchmark_text}",
        *EDGE_CASE_TEXTS,
    ]
    folder = write_tables(
        spark,
        tmp_path,
        documents=[
            (n, text, None, ["a", "b", None][n % 3], None)
            for n, text in enumerate(texts)
        ],
        labels=[(n, int(n < 60), None) for n in range(0, 80, 2)],
        benchmark=[(0, benchmark_text, None)],
    )
    docs_df, id_counts_by_stage = (
        with_conflicting_columns(queries.load(spark, folder, "documents")),
        [],
    )
    for name, stage_fn in corpus_pipeline.STAGES:
        input_df, docs_df = docs_df, stage(stage_fn(spark, docs_df, folder)).frame
        assert name == "token_files" or docs_df.columns == input_df.columns
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.collect() if row.doc_id < 83)
        )

    clean_ids = list(range(60))
    assert id_counts_by_stage[:3] == [
        Counter([*clean_ids, 80, 81, 82]),
        Counter([*clean_ids, 82]),
        Counter(clean_ids),
    ]
    assert set(id_counts_by_stage[3]) < set(clean_ids) and set(
        id_counts_by_stage[3].values()
    ) == {1, 2}
    assert id_counts_by_stage[4] == id_counts_by_stage[3]
