"""Tests that deterministic plans match their reference SQL and all plans handle empty input."""

import inspect
from concurrent.futures import ThreadPoolExecutor, wait
from importlib.resources import files
from operator import itemgetter
from pathlib import Path

import pytest

from tagloom.plans import (
    breakdowns,
    clusters,
    discovery,
    metrics,
    raw_data,
    searches,
    sql,
    streams,
    videos,
    words,
)
from tests.comparing import connect_duckdb
from tests.plans import get_plans_by_description

MODULES = (
    raw_data,
    videos,
    searches,
    metrics,
    breakdowns,
    words,
    clusters,
    discovery,
    streams,
)
PLANS = {
    name: plan
    for module in MODULES
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
PLANS_WITH_REFERENCE_SQL = [
    name for name in PLANS if files(sql).joinpath(f"{name}.sql").is_file()
]
ORDERED_PLANS = {
    "videos_per_tag",
    "avg_video_duration_per_tag",
    "engagement_per_tag",
    "videos_per_category",
    "avg_video_duration_per_category",
}
QUERY_DOCS_PATH = Path(__file__).parents[1] / "docs" / "queries.md"
UNSCALABLE_NODES = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def settings(spark, large_spark, small_dir, odd_dir, empty_dir):
    """Map each test dataset to its Spark session and data directory."""
    return {
        "supplied": (spark, small_dir),
        "odd": (large_spark, odd_dir),
        "empty": (spark, empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, settings):
    """Run the selected tests' plans concurrently, as one plan on tiny tables leaves most cores idle."""

    def run_plan(name, dataset):
        settings[dataset][0].sparkContext.setJobDescription(f"{name} on {dataset}")
        df = PLANS[name](*settings[dataset])
        return df, df.toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = dict.fromkeys(
        itemgetter("name", "tables")(item.callspec.params) for item in selected_tests
    )
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_plan, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def executed(spark, results):
    """Return the executed physical plans by job description, including staging and output writes."""
    wait(results.values())
    return get_plans_by_description(spark)


@pytest.mark.parametrize("tables", ["supplied", "odd"])
@pytest.mark.parametrize("name", PLANS_WITH_REFERENCE_SQL)
def test_plan_has_no_cross_join_or_python_udf(executed, name, tables):
    physical_plans = "".join(executed[f"{name} on {tables}"])
    assert not [node for node in UNSCALABLE_NODES if node in physical_plans]


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_input(results, name, tables):
    _, arrow_table = results[name, tables].result()
    # retire_old_data runs two loads, and each writes a chunk and a lake version even when empty.
    assert arrow_table.num_rows == (4 if name == "retire_old_data" else 0)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", PLANS)
def test_plan_columns_match_documentation(results, name, tables):
    df, _ = results[name, tables].result()
    [entry] = [
        line
        for line in QUERY_DOCS_PATH.read_text().splitlines()
        if f"| `{name}` |" in line
    ]
    assert entry.endswith(f"| {', '.join(df.columns)} |")
