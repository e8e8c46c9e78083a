"""Tests for the thirteen metrics, using six videos and hand-computed expected results."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tagloom.errors import InputNotReadyError, NotATableError, UnknownMetricError
from tagloom.jobs import lake, raw, reporting
from tagloom.operators import metrics
from tagloom.plans import metrics as metric_plans
from tagloom.sources import datasets
from tagloom.sources.reports import read_report
from tests.building import (
    frame,
    make_search_page,
    make_response,
    make_responses_from_tags,
    table,
    collect_sorted_tuples,
    make_video,
    write_tables,
)

RESPONSES = [
    make_response(
        1,
        make_video(
            "v1", ["python", "Tutorial", "learn"], "PT1H2M3S", [100, 10, 1, 0, 5]
        ),
    ),
    make_response(
        2, make_video("v2", ["python", "discarded"], "PT10M", [200, 20, None, 0, 7])
    ),
    make_response(3, make_video("v3", None, "PT45S", [50, 5, 0, 0, None])),
    make_response(
        4, make_video("v4", ["c++", "café"], "P1DT2H", [7, None, None, 0, 0])
    ),
    make_response(5, make_video("v5", ["python"], "P0D", [3_000_000_000, 1, 0, 0, 1])),
    make_response(6, make_video("v6", ["ml", "Tutorial"], "PT20M", [40, 4, 0, 0, 2])),
    make_response(
        7, make_video("v2", ["python", "ml", "python"], "PT10M", [250, 25, None, 0, 8])
    ),
    make_response(8),
]
CATEGORIES = [
    ("v1", "A"),
    ("v2", "A"),
    ("v2", "B"),
    ("v3", "B"),
    ("v6", "B"),
    ("v4", None),
]
EXPECTED_METRICS = {
    "videos_per_tag": [
        ("Tutorial", 2),
        ("c++", 1),
        ("café", 1),
        ("learn", 1),
        ("ml", 2),
        ("python", 3),
        ("unknown-marker", 1),
    ],
    "tag_with_most_videos": [("python", 3)],
    "tag_with_least_videos": [("c++", 1)],
    "avg_video_duration_per_tag": [
        ("c++", 93600),
        ("café", 93600),
        ("learn", 3723),
        ("Tutorial", 2461.5),
        ("python", 1441),
        ("ml", 900),
        ("unknown-marker", 45),
    ],
    "most_video_time_tag": [("c++", 93600)],
    "least_video_time_tag": [("unknown-marker", 45)],
    "engagement_per_tag": [
        ("Tutorial", 140, 14, 1, 0, 7),
        ("c++", 7, 0, 0, 0, 0),
        ("café", 7, 0, 0, 0, 0),
        ("learn", 100, 10, 1, 0, 5),
        ("ml", 290, 29, 0, 0, 10),
        ("python", 3_000_000_350, 36, 1, 0, 14),
        ("unknown-marker", 50, 5, 0, 0, 0),
    ],
    "videos_per_category": [
        ("A", "Tutorial", 1),
        ("A", "learn", 1),
        ("A", "ml", 1),
        ("A", "python", 2),
        ("B", "Tutorial", 1),
        ("B", "ml", 2),
        ("B", "python", 1),
        ("B", "unknown-marker", 1),
    ],
    "category_with_most_videos": [("A", "python", 2), ("B", "ml", 2)],
    "category_with_least_videos": [("A", "Tutorial", 1), ("B", "Tutorial", 1)],
    "avg_video_duration_per_category": [
        ("A", "Tutorial", 3723),
        ("A", "learn", 3723),
        ("A", "python", 2161.5),
        ("B", "Tutorial", 1200),
        ("B", "ml", 900),
        ("A", "ml", 600),
        ("B", "python", 600),
        ("B", "unknown-marker", 45),
    ],
    "most_video_time_category": [("A", "python", 4323), ("B", "ml", 1800)],
    "least_video_time_category": [("A", "ml", 600), ("B", "unknown-marker", 45)],
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    lake_dir = str(tmp_path_factory.mktemp("lake"))
    lake.overwrite_videos(table(spark, "video_responses", RESPONSES * 2), lake_dir)
    lake.overwrite_memberships(
        frame(spark, CATEGORIES, "id string, category string"), lake_dir
    )
    return lake_dir


@pytest.fixture(scope="module")
def report(spark, stored, tmp_path_factory):
    return reporting.publish(
        spark, stored, str(tmp_path_factory.mktemp("reports")), list(EXPECTED_METRICS)
    )


@pytest.mark.parametrize("name", EXPECTED_METRICS)
def test_metric_files_contain_expected_rows_in_order(report, name):
    files = sorted(Path(report, name).glob("part-*"))
    rows = [
        tuple(row.values())
        for part_file in files
        for row in pq.read_table(part_file).to_pylist()
    ]
    assert rows == EXPECTED_METRICS[name]


def test_report_name_defaults_to_last_metric(report):
    assert report.endswith("/least_video_time_category")


def test_republishing_overwrites_report(spark, stored, out):
    reporting.publish(
        spark, stored, out, ["videos_per_tag", "most_video_time_tag"], "weekly"
    )
    tables = read_report(
        spark, reporting.publish(spark, stored, out, ["videos_per_tag"], "weekly")
    )
    assert list(tables) == ["videos_per_tag"]
    assert (
        collect_sorted_tuples(tables["videos_per_tag"])
        == EXPECTED_METRICS["videos_per_tag"]
    )
    assert [path.name for path in Path(out, "weekly").glob("*/")] == ["videos_per_tag"]


def test_table_from_previous_run_is_excluded_from_report_but_not_deleted(
    spark, stored, report, out, caplog
):
    shutil.copytree(report, f"{out}/weekly")
    report_dir = reporting.publish(spark, stored, out, ["videos_per_tag"], "weekly")
    assert list(read_report(spark, report_dir)) == ["videos_per_tag"]
    assert (
        Path(report_dir, "engagement_per_tag").exists()
        and "engagement_per_tag" in caplog.text
    )


def test_overflowing_total_is_null_but_ranked_correctly(spark):
    rows = [(["huge", "larger"], 9 * 10**18)] * 2 + [
        (["larger", "short"], 1),
        (["untimed"], None),
    ]
    totals_df = metrics.tag_totals(
        frame(spark, rows, "tags array<string>, duration long")
    )
    assert collect_sorted_tuples(
        metrics.METRICS["most_video_time_tag"].rows(totals_df)
    ) == [("larger", None)]
    assert collect_sorted_tuples(
        metrics.METRICS["least_video_time_tag"].rows(totals_df)
    ) == [("short", 1)]


def test_category_report_uses_provided_categories(spark, tmp_path):
    data_dir = write_tables(tmp_path, video_responses=RESPONSES)
    categories_df = frame(spark, CATEGORIES, "id string, category string")
    report_df = metric_plans.category_report(spark, data_dir, categories=categories_df)
    counts_df = report_df.where("metric = 'videos_per_category'").select(
        "category", "tag", "n_videos"
    )
    assert collect_sorted_tuples(counts_df) == sorted(
        EXPECTED_METRICS["videos_per_category"], key=repr
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_special_strings_round_trip_through_report(spark, out, file_format):
    tags = [
        "",
        " a ",
        "NULL",
        "007",
        'say "hi", ok',
        "two\nlines",
        "cr\r\nlf",
        "\\",
        '""',
        "😀",
    ]
    lake.overwrite_videos(
        table(spark, "video_responses", make_responses_from_tags([tags])), out
    )
    name = "avg_video_duration_per_tag"
    report_dir = reporting.publish(
        spark, out, f"{out}/reports", [name], file_format=file_format
    )
    assert reporting.read_metric(spark, report_dir, name).collect() == [
        (t, None) for t in sorted(tags)
    ]


def test_invalid_names_are_rejected_before_writing(spark, stored, out):
    with pytest.raises(UnknownMetricError):
        reporting.publish(spark, stored, out, ["videos_per_channel", "videos_per_tag"])
    with pytest.raises(UnknownMetricError):
        reporting.publish(spark, stored, out, [])
    with pytest.raises(ValueError, match="name of a report"):
        reporting.publish(spark, stored, out, ["videos_per_tag"], "../elsewhere")
    assert not Path(out).exists()


def test_raw_or_missing_input_is_rejected(spark, out):
    with pytest.raises(InputNotReadyError):
        reporting.publish(spark, out, f"{out}/reports", ["videos_per_tag"])
    pages = table(spark, "search_pages", [make_search_page(1, ["v1"])])
    raw.land(pages, table(spark, "video_responses", RESPONSES), out)
    with pytest.raises(NotATableError):
        reporting.publish(spark, out, f"{out}/reports", ["videos_per_tag"])
    with pytest.raises(NotATableError):
        datasets.read_table(spark, f"{out}/video_details")
