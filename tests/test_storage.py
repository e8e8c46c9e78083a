"""Tests for datasets, keyed tables and the shared scratch directory."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error

from tagloom.errors import (
    SharedDirNotConfiguredError,
    NotATableError,
    ParameterTooLargeError,
)
from tagloom.jobs import retention
from tagloom.scaling import scratch
from tagloom.scaling.actions import collect_bounded
from tagloom.sources import datasets
from tagloom.sources.keyed_tables import KeySpec, KeyedTables, build_deletes
from tests.building import at, frame, collect_sorted_tuples

TABLE_LAYOUTS = {
    "stock": KeySpec(["item"]),
    "notes": KeySpec(),
    "sales": KeySpec(["sale"], by_day="at"),
}


def make_stock_df(spark, *rows):
    return frame(spark, rows, "item string, n long")


def test_read_table_merges_schemas_across_chunks(spark, out):
    datasets.append_table(frame(spark, [(1, "a")], "id int, name string"), out)
    datasets.append_table(
        frame(spark, [(["t"], 2)] * 2, "topics array<string>, id int"), out
    )
    datasets.append_table(frame(spark, [], "id int, views long"), out)
    merged_df = datasets.read_table(
        spark, out, ["id", "name", "topics", "views"], merge_columns=True
    )
    assert collect_sorted_tuples(merged_df) == [
        (1, "a", None, None),
        (2, None, ["t"], None),
        (2, None, ["t"], None),
    ]


def test_replace_table_rejects_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(NotATableError):
            datasets.replace_table(make_stock_df(spark), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_detects_unrelated_file_among_many_part_files(spark, tmp_path):
    for i in range(3000):
        (tmp_path / f"part-{i}").touch()
    for name in ("a.txt", "notes.txt", "z.txt"):
        (tmp_path / name).touch()
        with pytest.raises(NotATableError, match=name):
            datasets.require_replaceable(spark, str(tmp_path))
        (tmp_path / name).unlink()


def test_compaction_preserves_upserts_and_deletes(spark, out):
    tables = KeyedTables(spark, out, TABLE_LAYOUTS, max_versions=2)
    tables.commit({"stock": make_stock_df(spark, ("a", 1), ("b", 1), ("c", 1))})
    initial_snapshot_df = tables.read("stock")
    tables.commit(
        {"stock": build_deletes(make_stock_df(spark, ("b", 0)).select("item"))}
    )
    tables.commit({"stock": make_stock_df(spark, ("a", 2))})
    tables.commit(
        {"stock": tables.incremented("stock", make_stock_df(spark, ("a", 5), ("d", 5)))}
    )

    assert collect_sorted_tuples(
        KeyedTables(spark, out, TABLE_LAYOUTS).read("stock")
    ) == [("a", 7), ("c", 1), ("d", 5)]
    assert collect_sorted_tuples(initial_snapshot_df) == [("a", 1), ("b", 1), ("c", 1)]
    superseded_dirs = tables.superseded_folders()
    assert {Path(path).parent.name for path in superseded_dirs} >= {"version=1"}
    assert not [
        f
        for f in tables.read("stock").inputFiles()
        for path in superseded_dirs
        if path in f
    ]


def make_sales_df(spark, *rows):
    return frame(
        spark,
        [(n, at(day), v) for n, day, v in rows],
        "sale long, at timestamp, v long",
    )


def get_partition_dirs(files):
    return {"/".join(Path(file).parts[-3:-1]) for file in files}


def test_small_batch_reads_and_rewrites_only_affected_partitions(spark, out):
    tables = KeyedTables(spark, out, TABLE_LAYOUTS, max_versions=2)
    tables.commit(
        {"sales": make_sales_df(spark, *((n, n % 10, 0) for n in range(100)))}
    )
    for value in (1, 2):
        batch = scratch.stage(make_sales_df(spark, (13, 3, value)))
        existing_df = tables.read("sales", matching=batch)
        assert collect_sorted_tuples(existing_df.select("sale", "v")) == [
            (13, value - 1)
        ]
        scanned_partitions = get_partition_dirs(
            file for file in existing_df.inputFiles() if out in file
        )
        assert scanned_partitions == {
            f"version={n + 1}/part=19786" for n in range(value)
        }
        tables.commit({"sales": batch.frame})

    assert get_partition_dirs(Path(out).glob("sales/version=3/*/*.parquet")) == {
        "version=3/part=19786"
    }
    assert tables.superseded_folders() == [
        f"{out}/sales/version={n}/part=19786" for n in (1, 2)
    ]
    assert tables.read("sales").agg(count("*"), F.sum("v")).first() == (100, 2)


def test_retention_deletes_only_superseded_partitions_from_current_run(
    spark, out, tmp_path
):
    def erase_sales_and_apply_retention(root_dir):
        tables = KeyedTables(spark, root_dir, TABLE_LAYOUTS)
        tables.commit(
            {"sales": build_deletes(tables.read("sales").where("sale < 3"))}, erase=True
        )
        before, after = retention.retire(spark, root_dir)["sales"]
        assert tables.read("sales").count() == 17
        return (
            before > after,
            tables.everything_stored("sales").where("sale < 3").count(),
        )

    KeyedTables(spark, out, TABLE_LAYOUTS).commit(
        {"sales": make_sales_df(spark, *((n, n % 10, 0) for n in range(20)))}
    )
    # Copy the directory to simulate data written by a previous run.
    assert erase_sales_and_apply_retention(
        str(shutil.copytree(out, tmp_path / "earlier"))
    ) == (False, 3)
    unrelated_file = Path(out, "sales/version=1/part=19783/_notes.txt")
    unrelated_file.write_text("keep me")
    assert erase_sales_and_apply_retention(out) == (True, 1)
    assert unrelated_file.exists()


def test_failed_commit_leaves_all_tables_unchanged(spark, out):
    tables = KeyedTables(spark, out, TABLE_LAYOUTS)
    tables.commit(
        {
            "stock": make_stock_df(spark, ("a", 1)),
            "notes": make_stock_df(spark, ("old", 0)),
        },
        batch_id=0,
    )
    failing_df = (
        make_stock_df(spark, ("new", 0))
        .repartition(1)
        .where(raise_error("stop").isNull())
    )
    with pytest.raises(Exception, match="stop"):
        tables.commit(
            {"stock": make_stock_df(spark, ("a", 2), ("b", 2)), "notes": failing_df},
            batch_id=1,
        )

    reopened = KeyedTables(spark, out, TABLE_LAYOUTS)
    assert reopened.has_batch(0) and not reopened.has_batch(1)
    assert collect_sorted_tuples(reopened.read("stock")) == [("a", 1)]
    retry_batch = {
        "stock": make_stock_df(spark, ("a", 3)),
        "notes": make_stock_df(spark, ("new", 0)),
    }
    reopened.commit(retry_batch, batch_id=1)
    assert collect_sorted_tuples(reopened.read("stock")) == [("a", 3)]
    assert collect_sorted_tuples(reopened.read("notes")) == [("new", 0)]


def test_scratch_scope_cleans_up_only_its_own_staged_tables(spark):
    def get_staged_path(staged):
        return Path(staged.frame.inputFiles()[0].removeprefix("file://"))

    outer_staged = scratch.stage(
        make_stock_df(spark, ("abc", 1), (None, 4)), total=F.sum("n")
    )
    with scratch.scratch_scope(spark):
        inner_path = get_staged_path(scratch.stage(make_stock_df(spark, ("b", 1))))
        assert inner_path.exists()
    assert not inner_path.exists() and get_staged_path(outer_staged).exists()
    assert get_staged_path(outer_staged).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert (outer_staged.n_rows, outer_staged.measures) == (2, {"total": 5})


def test_stage_recomputes_statistics_when_observation_is_missing(spark, monkeypatch):
    df = frame(
        spark, [("abc", ["x", None]), (None, None)], "item string, tags array<string>"
    )
    observed = scratch.stage(df, first=F.min("item"))
    monkeypatch.setattr(scratch, "_awaited", lambda observation: {})
    recomputed = scratch.stage(df, first=F.min("item"))
    assert (recomputed.n_rows, recomputed.measures) == (2, {"first": "abc"})
    assert recomputed.column_bytes == observed.column_bytes
    assert 0 < recomputed.select("item").n_bytes < recomputed.n_bytes


def test_scratch_root_requires_shared_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SharedDirNotConfiguredError):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "words")) == 3
    with pytest.raises(ParameterTooLargeError):
        collect_bounded(spark.range(4), 3, "words")
