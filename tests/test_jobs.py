"""Tests for the pipeline stages: outputs, overwrite behaviour and recovery after a failure."""

import json
from pathlib import Path

import pandas as pd
import pytest

from tagloom import cli
from tagloom.errors import InputNotReadyError
from tagloom.functions.words import WordRules
from tagloom.jobs import daily_lake, lake, raw, reporting
from tagloom.jobs.catalogue import Catalogue
from tagloom.jobs.workflow import Workflow
from tagloom.operators import history, metrics
from tagloom.operators.kmeans import KMeansOptions
from tagloom.plans import clusters, searches, sql
from tagloom.plans.metrics import run_all_stages
from tagloom.scaling import scratch
from tagloom.sources.reports import read_report
from tagloom.sources.tables import load
from tests.building import (
    at,
    file,
    frame,
    make_search_page,
    make_response,
    table,
    collect_sorted_tuples,
    make_video,
    write_tables,
)
from tests.comparing import connect_duckdb


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_landing_is_idempotent_and_preserves_payloads_and_hit_order(
    spark, odd_dir, out
):
    pages = load(spark, odd_dir, "search_pages")
    responses = load(spark, odd_dir, "video_responses")
    for _ in range(2):
        raw.land(pages, responses, out)
    assert collect_sorted_tuples(raw.read_pages(spark, out)) == collect_sorted_tuples(
        pages.dropna(subset="payload").distinct()
    )
    landed_df = raw.read_details(spark, out).select("response_id", "payload").dropna()
    assert (
        landed_df.count() > 20
        and landed_df.subtract(responses.select(*landed_df.columns)).isEmpty()
    )
    for part_file in Path(out, "video_details").glob("part-*"):
        records = [json.loads(line) for line in part_file.read_bytes().splitlines()]
        hits = [(record["page_id"], record["hit_no"]) for record in records]
        assert hits == sorted(set(hits))


def test_archive_appends_full_responses_and_records_rejected_files(spark, out):
    item = make_video(
        "a",
        ["x\ny", None],
        "PT1S",
        [1, 2, 3, 4, 5],
        ["t"],
        title='"😀"',
        description="d",
    )
    raw.archive_files(
        table(spark, "video_files", [file(1, [{"items": [item]}, None])]), out
    )
    initial_mtimes = {
        p: t
        for p, t in get_file_mtimes(f"{out}/responses").items()
        if "part-" in p.name
    }
    raw.archive_files(table(spark, "video_files", [file(2, [{}]), file(3, "[")]), out)

    assert initial_mtimes.items() <= get_file_mtimes(out).items()
    payload = table(spark, "video_responses", [make_response(0, item)]).first().payload
    assert collect_sorted_tuples(raw.read_archive(spark, out)) == [
        (1, 1, payload),
        (1, 2, None),
        (2, 1, (None,)),
    ]
    assert collect_sorted_tuples(spark.read.parquet(f"{out}/rejected")) == [
        (3, "batch/3.json", "malformed")
    ]


def test_build_lake_from_files(spark, odd_dir, tmp_path, out):
    files = [
        file(
            1,
            [
                {
                    "items": [
                        make_video("a", ["web"], None, [9]),
                        make_video("b", ["old"], None, [5]),
                    ]
                }
            ],
        ),
        file(
            2,
            [
                {"items": [make_video("b", [tag], None, [5])]}
                for tag in ("web data", "late")
            ],
        ),
        file(
            3,
            [
                {
                    "items": [
                        make_video("a", ["unviewed"]),
                        make_video("c", ["Python3"]),
                        make_video(None),
                    ]
                }
            ],
        ),
        file(4, {"items": [make_video("d")]}),
    ]
    clusters.build_lake(spark, odd_dir, out)
    scratch_before = get_file_mtimes(scratch.get_scratch_root(spark))
    lake_df = clusters.build_lake(
        spark, write_tables(tmp_path / "in", video_files=files), out
    )

    rows = {row.id: row for row in lake_df.collect()}
    assert sorted(rows) == ["a", "b", "c"]
    assert [rows[i].tags for i in "abc"] == [["web"], ["web data"], ["Python3"]]
    assert [rows[i].categories for i in "abc"] == [["web"], ["web", "data"], []]
    assert rows["b"].category_codes == sorted(set(rows["b"].category_codes))
    assert collect_sorted_tuples(spark.read.parquet(f"{out}/quarantine")) == [
        (4, "batch/4.json", "wrong_shape")
    ]
    assert get_file_mtimes(scratch.get_scratch_root(spark)) == scratch_before


def test_empty_overwrite_clears_only_target_table(spark, out):
    lake.overwrite_videos(
        table(spark, "video_responses", [make_response(1, make_video("a"))]), out
    )
    lake.overwrite_memberships(
        frame(spark, [("a", "news")], "id string, category string"), out
    )
    lake.overwrite_videos(table(spark, "video_responses", []), out)
    assert collect_sorted_tuples(lake.read_videos(spark, out, ["id", "tags"])) == []
    assert collect_sorted_tuples(lake.read_memberships(spark, out)) == [("a", "news")]


def test_tag_totals_reflect_upserts_and_deletes(spark, out):
    max_long = 2**63 - 1
    first_batch = [
        make_response(
            1,
            make_video("a", ["x", "y"], "PT1S", [1]),
            make_video("b", ["x"], None, [max_long]),
        )
    ]
    second_batch = [
        make_response(
            2, make_video("a", ["x"], None, [2]), make_video("c", ["z"], "PT3S")
        )
    ]
    removed_df = table(
        spark, "video_responses", [make_response(3, requested_id="b", fetched_at=at(1))]
    )
    Catalogue(spark, out).merge(table(spark, "video_responses", first_batch))
    catalogue = Catalogue(spark, out, with_tag_totals=True)
    catalogue.merge(table(spark, "video_responses", second_batch))
    labels = [("a", "news"), ("b", "news"), ("unknown", "news")]
    catalogue.add_categories(frame(spark, labels, "id string, category string"))
    for _ in range(2):
        catalogue.delete(history.detect_removed_videos(removed_df))

    recomputed_df = metrics.tag_totals(catalogue.videos())
    assert collect_sorted_tuples(
        catalogue.tag_totals().where("n_videos > 0")
    ) == collect_sorted_tuples(recomputed_df)
    assert collect_sorted_tuples(recomputed_df.select("tag", "viewCount")) == [
        ("x", 2),
        ("z", 0),
    ]
    assert collect_sorted_tuples(catalogue.tables.read("video_categories")) == [
        ("a", "news")
    ]
    [deleted] = catalogue.tables.read("deleted_videos").collect()
    assert (deleted.id, deleted.reported_gone_at.timestamp()) == (
        "b",
        at(1).timestamp(),
    )


def test_workflow_skips_completed_stages_only_when_resuming(spark, out, monkeypatch):
    executed_stages = []
    for module, name in [
        (raw, "land"),
        (lake, "build_from_responses"),
        (lake, "build_from_files"),
        (reporting, "publish_many"),
    ]:
        monkeypatch.setattr(
            module,
            name,
            lambda *args, name=name, **kwargs: executed_stages.append(name),
        )
    monkeypatch.setattr(raw, "read_details", lambda *args: None)
    workflow = Workflow(spark, out)

    def run_and_record_stages(fresh=False):
        executed_stages.clear()
        workflow.run(None, None, WordRules(), KMeansOptions(), fresh)
        return executed_stages

    all_stages = ["land", "build_from_responses", "publish_many"]
    workflow.preprocess_files(None, WordRules(), KMeansOptions())
    assert run_and_record_stages() == all_stages
    assert run_and_record_stages() == all_stages
    workflow.preprocess(WordRules(), KMeansOptions())
    assert run_and_record_stages() == ["publish_many"]
    workflow.land(None, None)
    assert run_and_record_stages(fresh=True) == all_stages


def test_stage_raises_when_input_is_missing(spark, out):
    with pytest.raises(InputNotReadyError):
        Workflow(spark, out).preprocess(WordRules(), KMeansOptions())


def test_cli_runs_individual_stages(spark, tmp_path, out, capsys):
    data_dir = write_tables(
        tmp_path / "in",
        search_pages=[make_search_page(1, ["a"])],
        video_responses=[make_response(1, make_video("a", ["rust", "python"]))],
    )
    with pytest.raises(SystemExit):
        cli.main(["metrics", "--out", out, "videos_per_tag"])
    assert "preprocess stage has not finished" in capsys.readouterr().err

    cli.main(["raw", "--data", data_dir, "--out", out])
    cli.main(
        [
            "preprocess",
            "--data",
            data_dir,
            "--out",
            out,
            "--keyword",
            "rust",
            "--k",
            "2",
        ]
    )
    cli.main(["classify", "--out", out, "--format", "csv"])
    tables = read_report(spark, capsys.readouterr().out.split()[-1])
    assert collect_sorted_tuples(tables["videos_per_category"]) == [
        ("python", "python", 1),
        ("python", "rust", 1),
    ]


def test_backfill_overwrites_only_affected_partitions(spark, out):
    def make_responses_df(*rows):
        rows = [
            make_response(n, *items, fetched_at=at(day, hours=23))
            for n, day, *items in rows
        ]
        return table(spark, "video_responses", rows)

    existing_df = make_responses_df(
        (1, 0, make_video("a")),
        (2, 1, make_video("a")),
        (3, 1, make_video("b")),
        (4, 2),
    )
    late_df = make_responses_df(
        (5, 0), (6, 1, make_video("a")), (7, 2, make_video("c"))
    )
    daily_lake.load(existing_df, out)
    first_day_files = set(Path(out, "fetch_date=2024-03-01").iterdir())
    for _ in range(2):
        assert daily_lake.backfill(existing_df, late_df, out) == [
            at(1).date(),
            at(2).date(),
        ]
    assert set(Path(out, "fetch_date=2024-03-01").iterdir()) == first_day_files

    for path in first_day_files:
        path.write_text("corrupted for the test, so that reading it would fail")
    later_days_df = daily_lake.read(spark, out, first=at(1).date())
    assert collect_sorted_tuples(
        later_days_df.select("id", "response_id", "partition_state")
    ) == [
        ("a", 6, "rebuilt"),
        ("b", 3, "rebuilt"),
        ("c", 7, "added"),
    ]


def test_keyword_search_applies_keyword_and_limit(spark, tmp_path):
    items = [
        make_video(f"v{n:03}", ["Python"], title="RUST" * (n % 250 == 0))
        for n in range(510)
    ]
    data_dir = write_tables(
        tmp_path, video_responses=[make_response(1, *reversed(items))]
    )

    def search_video_ids(*args):
        return sorted(
            row.id for row in searches.keyword_search(spark, data_dir, *args).collect()
        )

    assert search_video_ids() == [f"v{n:03}" for n in range(500)]
    assert search_video_ids("rust") == ["v000", "v250", "v500"]
    assert search_video_ids("rust", 2) == ["v000", "v250"]
