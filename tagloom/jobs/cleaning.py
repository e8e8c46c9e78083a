"""Clean landed detail files into a flat table of video, tag and topic rows.

A cleaned dataset is a directory of three tables: ``rows``, ``quarantine`` (rejected files) and
``finished`` (all processed files). It is written either in full or incrementally in chunks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, percentile_approx, when

from tagloom import filesystem
from tagloom.errors import InputNotReadyError
from tagloom.functions.ranges import build_range_predicates
from tagloom.functions.times import utc_date
from tagloom.operators import videos
from tagloom.scaling.scratch import StagedTable, scratch_scope, stage
from tagloom.scaling.skew import broadcast_if_small
from tagloom.sources import datasets, landed_files

ROW_COLUMNS = ("file_id", "id", "tag", "topic", *videos.MEASURES)
FILES_PER_CHUNK = 1_000_000


def build_cleaned_tables(files: DataFrame) -> dict[str, DataFrame]:
    """Build the three output tables, parsing each file body only once."""
    columns = (
        "file_id",
        "file_path",
        "landed_at",
        "status",
        "id",
        "tags",
        "topics",
        *videos.MEASURES,
    )
    entries = stage(
        videos.parse_file_entries(files).select(*columns, "opens_file")
    ).frame

    rows = videos.explode_tags_and_topics(entries.dropna(subset="id"))
    file_records = entries.where("opens_file")
    status = when(landed_files.is_accepted(), "cleaned").otherwise("rejected")
    return {
        "rows": rows.select(
            *ROW_COLUMNS, utc_date(col("landed_at")).alias("landed_date")
        ),
        "quarantine": landed_files.get_rejected_files(file_records).hint("rebalance"),
        "finished": file_records.select("file_id", status.alias("status")).hint(
            "rebalance"
        ),
    }


def clean_files(files: DataFrame, directory: str) -> None:
    """Clean all files, overwriting any existing dataset."""
    _write_cleaned_tables(files, lambda table: f"{directory}/{table}")


class ChunkedDataset:
    """A cleaned dataset that is appended in numbered chunks and can resume after any interruption.

    A chunk is committed once the marker file records it. Until then it is invisible to ``read``,
    and the next attempt overwrites any partial output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._marker = f"{folder}/_chunks.json"

    @property
    def n_chunks(self) -> int:
        """The number of committed chunks, which is also the index of the next chunk."""
        return self._progress()["n_chunks"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, as can happen after a restart."""
        return batch_id <= self._progress()["batch_id"]

    def chunk_path(self, table: str, chunk: int) -> str:
        """Return the partition path for a chunk of a table."""
        return f"{self.folder}/{table}/chunk={chunk}"

    def append(self, files: DataFrame, batch_id: int | None = None) -> None:
        """Clean the files and commit them as the next chunk."""
        progress = self._progress()
        _write_cleaned_tables(
            files, partial(self.chunk_path, chunk=progress["n_chunks"])
        )
        progress["n_chunks"] += 1
        if batch_id is not None:
            progress["batch_id"] = batch_id
        filesystem.write_marker(self.spark, self._marker, progress)

    def append_unfinished(
        self, files: DataFrame, files_per_chunk: int = FILES_PER_CHUNK
    ) -> int:
        """Append the files that have not been processed yet and return their count.

        Files are chunked by id range, so an interruption loses at most one chunk of work.
        """
        with scratch_scope(self.spark):
            ids = files.select("file_id")
            if self.n_chunks:
                ids = ids.join(self.read("finished"), "file_id", "left_anti")
            # Filter by id first so the bodies of already processed files are never parsed.
            pending = stage(ids)
            if pending.n_rows or not self.n_chunks:
                for in_chunk in _build_id_range_predicates(pending, files_per_chunk):
                    chunk_file_ids = broadcast_if_small(pending).where(in_chunk)
                    self.append(
                        files.where(in_chunk).join(
                            chunk_file_ids, "file_id", "left_semi"
                        )
                    )
        return pending.n_rows

    def read(self, table: str) -> DataFrame:
        """Read the committed chunks of ``rows``, ``quarantine`` or ``finished``."""
        n_chunks = self.n_chunks
        if not n_chunks:
            raise InputNotReadyError(f"no complete chunk in {self.folder}")
        # An uncommitted chunk may contain a corrupt file, so take the schema from the first chunk.
        schema = self.spark.read.parquet(self.chunk_path(table, 0)).schema.add(
            "chunk", "integer"
        )
        chunks = self.spark.read.schema(schema).parquet(f"{self.folder}/{table}")
        return chunks.where(col("chunk") < n_chunks).drop("chunk")

    def file_summary(self) -> DataFrame:
        """Return ``file_id, status, n_rows, n_videos`` for every processed file."""
        counts = (
            self.read("rows")
            .groupBy("file_id")
            .agg(count("*").alias("n_rows"), count_distinct("id").alias("n_videos"))
        )
        return self.read("finished").join(counts, "file_id", "left").fillna(0)

    def _progress(self) -> dict[str, int]:
        return filesystem.read_marker(self.spark, self._marker) or {
            "n_chunks": 0,
            "batch_id": -1,
        }


def _build_id_range_predicates(ids: StagedTable, chunk_size: int) -> list[Column]:
    n_ranges = math.ceil(ids.n_rows / chunk_size)
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    boundaries = (
        ids.frame.agg(percentile_approx("file_id", quantiles)).first()[0]
        if quantiles
        else []
    )
    return build_range_predicates(col("file_id"), boundaries)


def _write_cleaned_tables(
    files: DataFrame, get_table_path: Callable[[str], str]
) -> None:
    with scratch_scope(files.sparkSession):
        tables = build_cleaned_tables(files)
        datasets.replace_tables(
            {get_table_path(name): table for name, table in tables.items()}
        )
