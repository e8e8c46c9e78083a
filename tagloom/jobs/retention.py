"""Storage cleanup for superseded table versions, consumed intermediates and consumed raw files.

A directory is deleted only if the current Spark application created it and it contains nothing
but Spark's files. Directories left by earlier runs are listed by each table's
``superseded_folders()``, so that the owner can apply their own retention policy.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tagloom import filesystem
from tagloom.filesystem import ManagedDirectory
from tagloom.jobs.cleaning import ROW_COLUMNS
from tagloom.operators import videos
from tagloom.scaling.scratch import scratch_scope, stage
from tagloom.sources import datasets, landed_files
from tagloom.sources.keyed_tables import KeySpec, KeyedTables, build_deletes

RAW_DATASETS = ("search", "video")
TABLE_LAYOUTS = {
    "search": KeySpec(["file_id"], by_day="landed_at"),
    "video": KeySpec(["file_id"], by_day="landed_at"),
    "cleaned": KeySpec(),
    "lake": KeySpec(),
    "items": KeySpec(["item_id", "dataset"]),
}

log = logging.getLogger(__name__)


def retire(spark: SparkSession, base_dir: str) -> dict[str, tuple[int, int]]:
    """Delete the data under ``base_dir`` that this run's jobs no longer need.

    Returns each dataset's size in bytes before and after cleanup. DataFrames that were read
    from superseded versions become invalid.
    """
    sizes_before = _get_child_sizes(spark, base_dir)
    for managed_dir in ManagedDirectory.claimed_below(spark, base_dir):
        if managed_dir.is_spent:
            datasets.remove_owned_dataset(managed_dir)
    return _compare_sizes(sizes_before, _get_child_sizes(spark, base_dir))


class IncrementalIngestor:
    """Loads raw files into a lake incrementally and purges them once their videos are loaded.

    The ``items`` table has one row for each file, cleaned chunk and lake version ever stored.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.tables = KeyedTables(spark, base_dir, TABLE_LAYOUTS)

    def store(self, search_files: DataFrame, video_files: DataFrame) -> None:
        """Write newly landed files to the raw tables and register them in ``items``."""
        raw_files = dict(zip(RAW_DATASETS, (search_files, video_files)))
        items = (
            _build_item_records(name, files.selectExpr("file_id", "1L"))
            for name, files in raw_files.items()
        )
        self.tables.commit({**raw_files, "items": reduce(DataFrame.unionByName, items)})

    def load(self, load_id: int, file_filter: Column) -> None:
        """Clean the video files matching ``file_filter`` and merge them into a new lake version.

        The cleaned chunk, the lake version and the record of consumed items are committed together.
        Load IDs must increase, and a load that has already been committed is skipped.
        """
        if self.tables.has_batch(load_id):
            return
        with scratch_scope(self.spark):
            lake_columns = (
                "id",
                "file_id",
                "response_no",
                "item_no",
                *videos.VIDEO_DETAILS,
            )
            entries = videos.parse_file_entries(
                self.tables.read("video").where(file_filter)
            )
            entries = stage(
                entries.select(*lake_columns, "search_file_id", "status", "opens_file")
            ).frame
            video_records = entries.dropna(subset="id").select(*lake_columns)
            cleaned_chunk = stage(
                videos.explode_tags_and_topics(video_records).select(*ROW_COLUMNS)
            )
            if self.tables.exists("lake"):
                video_records = video_records.unionByName(
                    self.tables.read("lake").drop("load")
                )
            outputs = {
                "cleaned": cleaned_chunk,
                "lake": stage(videos.dedupe_file_entries(video_records)),
            }

            items = self._consumed(
                entries.where(col("opens_file") & landed_files.is_accepted())
            )
            for name, table in outputs.items():
                id_and_count = self.spark.range(1).selectExpr(
                    f"{load_id}L", f"{table.n_rows}L"
                )
                items = items.unionByName(_build_item_records(name, id_and_count))
            is_current_version = (col("dataset") == "lake") & (
                col("item_id") == load_id
            )
            changes = {
                name: t.frame.withColumn("load", lit(load_id))
                for name, t in outputs.items()
            }
            changes["items"] = items.withColumn(
                "consumed_by", when(~is_current_version, load_id)
            )
            self.tables.commit(changes, batch_id=load_id)

    def retire(self) -> dict[str, tuple[int, int]]:
        """Purge data consumed by completed loads. Returns each dataset's bytes before and after."""
        sizes_before = _get_child_sizes(self.spark, self.tables.folder)
        with scratch_scope(self.spark):
            is_expired = "consumed_by IS NOT NULL AND retired_after IS NULL"
            expired_items = stage(self.tables.read("items").where(is_expired))
            if expired_items.n_rows:
                changes = {
                    "items": expired_items.frame.withColumn(
                        "retired_after", col("consumed_by")
                    ),
                    "cleaned": self.tables.read("cleaned").where("false"),
                }
                for name in RAW_DATASETS:
                    file_ids = expired_items.frame.where(
                        col("dataset") == name
                    ).selectExpr("item_id AS file_id")
                    files = self.tables.read(name).select("file_id", "landed_at")
                    changes[name] = build_deletes(
                        stage(files.join(file_ids, "file_id", "left_semi")).frame
                    )
                self.tables.commit(changes, erase=True)
        cleanup_sizes = retire(self.spark, self.tables.folder)
        sizes = _compare_sizes(
            sizes_before, {name: after for name, (_, after) in cleanup_sizes.items()}
        )
        log.info("bytes before and after retiring: %s", sizes)
        return sizes

    def ledger(self) -> DataFrame:
        """Return ``dataset, item_id, n_rows, retired_after`` and ``n_left`` (rows still stored)."""
        stored_dfs = (
            self.tables.everything_stored(name).select(
                lit(name).alias("dataset"),
                col("file_id" if name in RAW_DATASETS else "load")
                .cast("long")
                .alias("item_id"),
                "version",
            )
            for name in filter(self.tables.exists, (*RAW_DATASETS, "cleaned", "lake"))
        )
        stored_rows = reduce(DataFrame.unionByName, stored_dfs)
        version_counts = stored_rows.groupBy("dataset", "item_id", "version").count()
        remaining_counts = version_counts.groupBy("dataset", "item_id").agg(
            F.max("count").alias("n_left")
        )
        items = self.tables.read("items").drop("consumed_by")
        return items.join(remaining_counts, ["dataset", "item_id"], "left").fillna(
            {"n_left": 0}
        )

    def _consumed(self, accepted_files: DataFrame) -> DataFrame:
        """Return the unconsumed items superseded by these video files and a new lake version."""
        referenced_keys = accepted_files.selectExpr(
            "stack(2, 'video', file_id, 'search', search_file_id) AS (dataset, item_id)"
        )
        pending_items = self.tables.read("items").where("consumed_by IS NULL")
        file_items = pending_items.join(
            referenced_keys.distinct(), ["dataset", "item_id"], "left_semi"
        )
        return file_items.unionByName(pending_items.where("dataset = 'lake'"))


def _build_item_records(dataset: str, ids_and_counts: DataFrame) -> DataFrame:
    return ids_and_counts.toDF("item_id", "n_rows").selectExpr(
        f"'{dataset}' AS dataset",
        "*",
        "int(NULL) AS consumed_by",
        "int(NULL) AS retired_after",
    )


def _get_child_sizes(spark: SparkSession, base_dir: str) -> dict[str, int]:
    names = (
        name
        for name in filesystem.list_child_names(spark, base_dir)
        if name[0] not in "._"
    )
    return {
        name: filesystem.get_size_bytes(spark, f"{base_dir}/{name}") for name in names
    }


def _compare_sizes(
    before: dict[str, int], after: dict[str, int]
) -> dict[str, tuple[int, int]]:
    return {name: (size, after.get(name, 0)) for name, size in sorted(before.items())}
