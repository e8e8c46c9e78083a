"""The raw stage: lands API responses as JSON Lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tagloom import filesystem
from tagloom.operators import search
from tagloom.scaling.actions import run_concurrently
from tagloom.scaling.scratch import scratch_scope, stage
from tagloom.sources import datasets, landed_files
from tagloom.sources.schemas import (
    ARCHIVED_RESPONSE_SCHEMA,
    RAW_SEARCH_PAGE_SCHEMA,
    RAW_VIDEO_DETAILS_SCHEMA,
)


def land(pages: DataFrame, responses: DataFrame, raw: str) -> None:
    """Write the search pages that have a payload, then each page's video details in hit order.

    Details are looked up from the pages as written. Previously landed data is overwritten.
    """
    valid_pages = search.deduplicate_pages(pages.where("payload IS NOT NULL"))
    datasets.replace_records(valid_pages, f"{raw}/search_pages")
    with scratch_scope(pages.sparkSession):
        details = search.join_hits_to_responses(
            read_pages(pages.sparkSession, raw), responses
        )
        datasets.replace_records(details, f"{raw}/video_details")


def is_landing_dir(spark: SparkSession, folder: str) -> bool:
    """Return whether the directory contains landed raw data."""
    return filesystem.exists(spark, f"{folder}/search_pages")


def read_pages(spark: SparkSession, raw: str) -> DataFrame:
    """Read the landed search pages."""
    return datasets.read_records(spark, f"{raw}/search_pages", RAW_SEARCH_PAGE_SCHEMA)


def read_details(spark: SparkSession, raw: str) -> DataFrame:
    """Read one row per landed hit, with ``response_id`` and ``payload`` if it has a response."""
    return datasets.read_records(
        spark, f"{raw}/video_details", RAW_VIDEO_DETAILS_SCHEMA
    )


def archive_files(files: DataFrame, archive: str) -> None:
    """Compact small detail files into large archive files, one response per line.

    Rejected files are recorded in the archive's ``rejected`` table. Both writes are append-only.
    """
    spark = files.sparkSession
    with scratch_scope(spark):
        parsed = landed_files.parse_video_files(files)
        parsed = stage(
            parsed.select("file_id", "file_path", "status", "responses")
        ).frame
        responses = landed_files.explode_responses(parsed).select(
            *ARCHIVED_RESPONSE_SCHEMA.names
        )
        rejected = landed_files.get_rejected_files(parsed)
        run_concurrently(
            spark,
            [
                lambda: datasets.append_records(
                    responses.hint("rebalance"), f"{archive}/responses"
                ),
                lambda: datasets.append_table(
                    rejected.hint("rebalance"), f"{archive}/rejected"
                ),
            ],
        )


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """Read ``file_id, response_no, payload`` for every archived response."""
    return datasets.read_records(
        spark, f"{archive}/responses", ARCHIVED_RESPONSE_SCHEMA
    )
