"""Test that streaming jobs produce the same tables regardless of arrival order or restarts."""

import json
from collections import Counter
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from tagloom.functions.counters import COUNTERS
from tagloom.functions.words import WordRules
from tagloom.jobs.catalogue import Catalogue
from tagloom.jobs.cleaning import ChunkedDataset
from tagloom.plans import inputs, sql, streams
from tagloom.sources import datasets
from tagloom.sources.tables import load, load_word_rules
from tagloom.streaming import (
    answered_hits,
    drifting_categories,
    fetch_health,
    memberships,
    top_tags,
    videos,
)
from tagloom.streaming.backfill import replay
from tagloom.streaming.runtime import read_parquet_stream
from tests.building import (
    at,
    frame,
    make_search_page,
    make_response,
    table,
    collect_sorted_tuples,
    make_video,
)
from tests.comparing import connect_duckdb


def feed_and_process_batches(start_query, folder, *batches):
    """Append one batch to each input stream and run the query until all input is processed."""
    input_streams = []
    for index, batch_df in enumerate(batches):
        datasets.append_table(batch_df, f"{folder}/inbox{index}")
        input_streams.append(
            read_parquet_stream(
                batch_df.sparkSession, f"{folder}/inbox{index}", batch_df.schema
            )
        )
    start_query(*input_streams, folder).awaitTermination()


def read_tag_totals(spark, folder):
    active_tags_df = Catalogue(spark, folder).tag_totals().where("n_videos > 0")
    return active_tags_df.selectExpr(
        "tag", "n_videos", "avg_duration AS duration", *COUNTERS
    )


@pytest.fixture(scope="module")
def jobs(spark, odd_dir):
    """Map each streaming job with exact results to its start function, reader and inputs."""
    start_assignment = partial(
        memberships.start,
        rules=load_word_rules(spark, odd_dir),
        centres=inputs.preset_centres(spark, odd_dir),
    )
    files_df, pages_df, responses_df = (
        load(spark, odd_dir, name)
        for name in ("video_files", "search_pages", "video_responses")
    )
    return {
        "stream_clean_files": (videos.start_cleaning, read_cleaned, [files_df]),
        "stream_latest_videos": (
            videos.start_latest,
            videos.read_latest,
            [responses_df],
        ),
        "stream_tag_metrics": (
            videos.start_tag_totals,
            read_tag_totals,
            [responses_df],
        ),
        "stream_daily_top_tags": (top_tags.start, top_tags.read, [responses_df]),
        "stream_assign_categories": (
            start_assignment,
            memberships.read,
            [responses_df],
        ),
        "stream_fetch_health": (fetch_health.start, fetch_health.read, [responses_df]),
        "stream_hits_with_details": (
            answered_hits.start,
            answered_hits.read,
            [pages_df, responses_df],
        ),
    }


def read_cleaned(spark, folder):
    return ChunkedDataset(spark, folder).read("rows")


def test_backfill_removes_staged_input_files(spark, odd_dir, out):
    replay(videos.start_cleaning, out, load(spark, odd_dir, "video_files"), n_waves=2)
    assert ChunkedDataset(spark, out).n_chunks == 2
    assert not list(Path(out, "inbox").rglob("*.parquet"))


def test_cleans_new_files_in_nested_landing_directory(spark, tmp_path, out):
    landing_dir = tmp_path / "landing"
    file_contents = {
        "a/1.json": json.dumps([{"items": [make_video("a", ["web"])]}]),
        "b/c/2.json": "<html>",
    }
    landing_dir.mkdir()
    (landing_dir / "empty.json").touch()
    (landing_dir / "_hidden.json").write_text("[]")
    for name, content in file_contents.items():
        (landing_dir / name).parent.mkdir(parents=True)
        (landing_dir / name).write_text(content)
        videos.start_cleaning_folder(spark, str(landing_dir), out).awaitTermination()
    dataset = ChunkedDataset(spark, out)
    assert collect_sorted_tuples(dataset.read("rows").select("id", "tag")) == [
        ("a", "web")
    ]
    reasons = collect_sorted_tuples(dataset.read("quarantine").select("reason"))
    assert reasons == [("blank",), ("hidden",), ("malformed",)]


def test_quarantines_late_responses_and_deduplicates_across_batches(spark, out):
    rows = [
        make_response(1, make_video("a"), landed_at=at(hours=48)),
        make_response(2, make_video("a"), landed_at=at(hours=48, microseconds=1)),
        make_response(3, payload=None, landed_at=at(hours=1)),
    ]
    for batch in (rows, rows[:2]):
        feed_and_process_batches(
            fetch_health.start, out, table(spark, "video_responses", batch)
        )
    assert collect_sorted_tuples(fetch_health.read(spark, out).drop("hour_start")) == [
        ("python", 2, 1, 0, 1)
    ]
    assert collect_sorted_tuples(
        fetch_health.read(spark, out, "too_late").select("response_id")
    ) == [(2,)]


def test_joins_hits_to_responses_in_either_arrival_order(spark, out):
    def process_batch(pages, responses):
        batches = table(spark, "search_pages", pages), table(
            spark, "video_responses", responses
        )
        feed_and_process_batches(answered_hits.start, out, *batches)
        return collect_sorted_tuples(
            answered_hits.read(spark, out).select("video_id", "response_id")
        )

    early_response = make_response(7, make_video("b"), page_id=2)
    late_response = make_response(8, make_video("a"), fetched_at=at(hours=1))
    assert process_batch([make_search_page(1, ["a", "c"])], [early_response]) == [
        ("a", None),
        ("c", None),
    ]
    assert process_batch([make_search_page(2, ["b"])], [late_response]) == [
        ("a", 8),
        ("b", 7),
        ("c", None),
    ]
    assert process_batch([make_search_page(1, ["a", "c"])], []) == [
        ("a", 8),
        ("b", 7),
        ("c", None),
    ]


def test_centroids_and_category_names_track_tag_drift(spark, out):
    def make_batch(day, *tag_lists):
        return [
            make_response(
                100 * day + n, make_video(f"{day}-{n}", tags), fetched_at=at(day)
            )
            for n, tags in enumerate(tag_lists * 10)
        ]

    before_drift = make_batch(0, ["flash", "Flash", "web"], ["snakes"], None)
    after_drift = make_batch(9, ["react", "React", "web"], ["snakes"])
    centroids_df = frame(
        spark,
        [(5, "web", 0.5), (8, "snake", 0.9)],
        "category_code int, term string, weight double",
    )
    config = drifting_categories.DriftConfig(
        centroids_df, WordRules(), half_life=timedelta(days=2), inertia=1
    )
    for batch in (before_drift, after_drift + before_drift):
        batch_df = table(spark, "video_responses", batch)
        feed_and_process_batches(
            partial(drifting_categories.start, drift=config), out, batch_df
        )

    history_df = drifting_categories.read(spark, out)
    assert collect_sorted_tuples(
        history_df.select("batch_no", "category_code", "category", "n_videos")
    ) == [
        (1, 5, "flash", 10),
        (1, 8, "snakes", 10),
        (2, 5, "react", 10),
        (2, 8, "snakes", 10),
    ]
    snake_term = (
        drifting_categories.read(spark, out, "centres").where("term = 'snake'").first()
    )
    assert snake_term.weight == pytest.approx(((0.9 + 10) / 11 + 10) / 11)
    assert drifting_categories.read(spark, out, "videos").dropna().count() == 40


def test_counts_only_latest_tags_per_video(spark, out):
    centroids_df = frame(
        spark,
        [(5, "web", 1.0), (8, "snake", 1.0)],
        "category_code int, term string, weight double",
    )
    config = drifting_categories.DriftConfig(
        centroids_df, WordRules(), timedelta(days=2), inertia=1e6
    )
    fetches_by_day = {
        1: {"steady": ["web"], "retagged": ["web", "flash"], "stripped": ["snake"]},
        3: {"steady": ["web"], "retagged": ["snake"], "stripped": None},
        2: {"steady": ["snake"], "stripped": ["web"]},
    }
    for day, tags_by_video in fetches_by_day.items():
        rows = [
            make_response(
                day,
                *(make_video(*item) for item in tags_by_video.items()),
                fetched_at=at(day),
            )
        ]
        feed_and_process_batches(
            partial(drifting_categories.start, drift=config),
            out,
            table(spark, "video_responses", rows),
        )

    stored_videos = drifting_categories.read(spark, out, "videos").collect()
    assert {v.id: v.category_code for v in stored_videos} == {
        "steady": 5,
        "retagged": 8,
        "stripped": None,
    }
    expected_frequencies = Counter(
        term for v in stored_videos if v.terms for term in ["", *v.terms]
    )
    assert (
        dict(drifting_categories.read(spark, out, "frequencies").collect())
        == expected_frequencies
    )
    flash_term = (
        drifting_categories.read(spark, out, "centres").where("term = 'flash'").first()
    )
    assert 0 < flash_term.weight < 1e-6 and flash_term.mass == pytest.approx(
        (1e6 + 2) / 2
    )
