"""Streaming jobs that clean video records and maintain latest snapshots and per-tag totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tagloom.jobs.catalogue import Catalogue
from tagloom.jobs.cleaning import ChunkedDataset
from tagloom.operators.videos import flatten_entries, cast_video_fields
from tagloom.scaling.scratch import StagedTable
from tagloom.sources.keyed_tables import KeySpec, KeyedTables
from tagloom.sources.landed_files import list_skipped_files, watch_folder
from tagloom.streaming.runtime import (
    AVAILABLE_NOW,
    Trigger,
    start_foreach_batch,
    start_upserts,
)

_LATEST_VIDEOS_LAYOUTS = {"latest_videos": KeySpec(["id"])}


def start_cleaning(
    files: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each batch of detail files as one chunk to the ``ChunkedDataset`` in ``folder``."""
    dataset = ChunkedDataset(files.sparkSession, folder)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not dataset.has_batch(batch_id):
            dataset.append(batch, batch_id)

    return start_foreach_batch(files, folder, append_batch, trigger)


def start_cleaning_folder(
    spark: SparkSession, landing_dir: str, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Clean files arriving under ``landing_dir``. Each batch quarantines empty and hidden files."""
    dataset = ChunkedDataset(spark, folder)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if not dataset.has_batch(batch_id):
            skipped_files = list_skipped_files(spark, landing_dir)
            if dataset.n_chunks:
                skipped_files = skipped_files.join(
                    dataset.read("quarantine"), "file_id", "left_anti"
                )
            dataset.append(batch.unionByName(skipped_files), batch_id)

    return start_foreach_batch(
        watch_folder(spark, landing_dir), folder, append_batch, trigger
    )


def start_tag_totals(
    responses: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Merge each batch into the ``Catalogue`` in ``folder``, maintaining its per-tag totals."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        catalogue = Catalogue(batch.sparkSession, folder, with_tag_totals=True)
        if not catalogue.tables.has_batch(batch_id):
            catalogue.merge(batch, batch_id)

    return start_foreach_batch(responses, folder, merge_batch, trigger)


def start_latest(
    responses: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the latest snapshot per video. Older, late-arriving rows only affect ``first_seen``."""
    recency = struct("fetched_at", "response_id", -col("item_no"))
    snapshot = struct(
        "response_id", "fetched_at", "title", "tags", "viewCount", "item_no"
    )

    def compute_changes(
        batch: StagedTable, tables: KeyedTables
    ) -> dict[str, DataFrame]:
        candidates = batch.frame
        if tables.exists("latest_videos"):
            stored = tables.read(
                "latest_videos", matching=batch.select("id").distinct()
            )
            candidates = candidates.unionByName(stored)
        latest = candidates.groupBy("id").agg(
            max_by(snapshot, recency).alias("copy"),
            F.min("first_seen").alias("first_seen"),
        )
        return {"latest_videos": latest.select("id", "copy.*", "first_seen")}

    snapshots = cast_video_fields(flatten_entries(responses)).select(
        "id", snapshot.alias("copy")
    )
    snapshots = snapshots.selectExpr("id", "copy.*", "copy.fetched_at AS first_seen")
    return start_upserts(
        snapshots, folder, _LATEST_VIDEOS_LAYOUTS, compute_changes, trigger
    )


def read_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by ``start_latest``."""
    return (
        KeyedTables(spark, folder, _LATEST_VIDEOS_LAYOUTS)
        .read("latest_videos")
        .drop("item_no")
    )
