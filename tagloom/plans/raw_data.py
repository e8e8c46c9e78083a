"""Plans for reading, validating and ingesting the fetcher's raw output."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, isnotnull, lit, when, zeroifnull

from tagloom import filesystem
from tagloom.jobs import cleaning, raw, retention
from tagloom.jobs.workflow import Workflow
from tagloom.operators import open_fields, quality, search, videos
from tagloom.plans import inputs
from tagloom.scaling.scratch import new_scratch_path, scratch_scope
from tagloom.sources import datasets, landed_files
from tagloom.sources.landed_files import load_files
from tagloom.sources.tables import load

LOAD_CUTOFFS = (datetime(2024, 3, 10, tzinfo=UTC), datetime(2024, 3, 20, tzinfo=UTC))


def scan_search_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed search file's hits with their positions. Invalid pages produce no rows."""
    pages_df = landed_files.parse_search_files(
        load_files(spark, data_dir, "search_files")
    )
    pages_df = pages_df.selectExpr(
        "file_id", "payload", "payload.nextPageToken AS next_page_token"
    )
    return search.explode_hits(pages_df).select(
        "file_id", "hit_no", "video_id", "title", "next_page_token"
    )


def scan_video_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each video in the landed detail files to one row, preserving the raw values."""
    parsed_df = landed_files.parse_video_files(
        load_files(spark, data_dir, "video_files")
    )
    flattened_df = videos.flatten(
        landed_files.explode_responses(parsed_df.select("file_id", "responses"))
    )
    return flattened_df.where("NOT is_null").drop("is_null")


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed file's size and whether it is readable, a duplicate, or paired."""
    return quality.audit_files(
        load(spark, data_dir, "search_files"), load(spark, data_dir, "video_files")
    )


def profile_video_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and invalid values by day for each field that the metrics require."""
    return quality.profile_fields(load(spark, data_dir, "video_responses"))


def land_raw_data(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Run the raw stage and return each landed search hit with its matching response."""
    workflow = Workflow(spark, out or new_scratch_path(spark, "landing"))
    workflow.land(
        load(spark, data_dir, "search_pages"), load(spark, data_dir, "video_responses")
    )
    n_items = when(isnotnull("response_id"), zeroifnull(array_size("payload.items")))
    return (
        raw.read_details(spark, workflow.raw)
        .withColumn("n_items", n_items)
        .drop("payload")
    )


def compact_raw_files(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    cutoff: datetime = inputs.SECOND_LOAD_START,
) -> DataFrame:
    """Archive the detail files as JSON Lines in two loads and summarize each archived record."""
    archive_path = out or new_scratch_path(spark, "archive")
    for files_df in inputs.split_by_cutoff(spark, data_dir, "video_files", cutoff):
        raw.archive_files(files_df, archive_path)
    return raw.read_archive(spark, archive_path).selectExpr(
        "file_id",
        "response_no",
        "coalesce(payload.items.id, array()) AS ids",
        "coalesce(payload.items.snippet.title, array()) AS titles",
        "coalesce(flatten(array_compact(payload.items.snippet.tags)), array()) AS tags",
    )


def clean_videos(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the detail files as (video, tag, topic) rows and quarantine invalid files."""
    out = out or new_scratch_path(spark, "cleaned")
    cleaning.clean_files(load_files(spark, data_dir, "video_files"), out)
    return datasets.read_table(spark, f"{out}/rows", cleaning.ROW_COLUMNS)


def flatten_all_fields(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Write the landed videos with a column per discovered field; return the values unpivoted."""
    out = out or new_scratch_path(spark, "fields")
    with scratch_scope(spark):
        values_df = open_fields.extract_field_values(
            load_files(spark, data_dir, "video_files")
        )
        datasets.replace_table(open_fields.pivot_fields(values_df), out)
    return open_fields.unpivot_fields(
        open_fields.select_fields(datasets.read_table(spark, out), fields)
    )


def retire_old_data(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    load_ends: Sequence[datetime] = LOAD_CUTOFFS,
) -> DataFrame:
    """Ingest raw files incrementally, purge each load's processed inputs, and list what remains.

    Each dataset's size in bytes before and after each purge is recorded in ``_space.json``.
    """
    out = out or new_scratch_path(spark, "intake")
    ingestor = retention.IncrementalIngestor(spark, out)
    storage_usage = {}
    if not ingestor.tables.exists("items"):
        ingestor.store(
            load(spark, data_dir, "search_files"), load(spark, data_dir, "video_files")
        )
    cutoff_filters = [lit(False), *(col("landed_at") < lit(end) for end in load_ends)]
    for load_no, (previous_filter, current_filter) in enumerate(
        pairwise(cutoff_filters), start=1
    ):
        ingestor.load(load_no, current_filter & ~previous_filter)
        storage_usage[f"load {load_no}"] = ingestor.retire()
    filesystem.write_marker(spark, f"{out}/_space.json", storage_usage)
    return ingestor.ledger()
