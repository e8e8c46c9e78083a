"""Helpers for reading file streams and applying each micro-batch to tables exactly once.

Jobs use neither the streaming state store nor watermarks. All state is persisted in their tables,
so they tolerate out-of-order rows and arbitrary batch boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tagloom.scaling.scratch import StagedTable, scratch_scope, stage
from tagloom.sources.keyed_tables import KeySpec, KeyedTables

# Arguments for ``DataStreamWriter.trigger``. The default processes all available data, then stops.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

MAX_BYTES_PER_BATCH = 64 * 1024**3


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files recursively from a directory, oldest first."""
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    return reader.parquet(input_dir, recursiveFileLookup=True)


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each batch's new or updated rows and id."""
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    return writer.start(checkpointLocation=f"{folder}/_checkpoint")


def start_upserts(
    stream: DataFrame,
    folder: str,
    layouts: Mapping[str, KeySpec],
    compute_changes: Callable[[StagedTable, KeyedTables], Mapping[str, DataFrame]],
    trigger: Trigger,
) -> StreamingQuery:
    """Upsert each batch's changes into keyed tables, committing the batch id for idempotency."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        tables = KeyedTables(stream.sparkSession, folder, layouts)
        if tables.has_batch(batch_id):
            return
        with scratch_scope(stream.sparkSession):
            staged = stage(batch, read_with=stream.sparkSession)
            if staged.n_rows or batch_id == 0:
                tables.commit(compute_changes(staged, tables), batch_id)

    return start_foreach_batch(stream, folder, upsert_batch, trigger)
