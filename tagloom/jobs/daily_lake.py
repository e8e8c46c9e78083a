"""A data lake partitioned by UTC fetch date, with a snapshot of the videos fetched each day."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from tagloom import filesystem
from tagloom.errors import InputNotReadyError
from tagloom.functions.times import utc_date
from tagloom.operators import videos
from tagloom.scaling.actions import collect_bounded

MAX_DAYS = 100_000

_SCHEMA_FILE = "_schema.json"


def load(responses: DataFrame, lake_path: str) -> None:
    """Write a partition for each fetch date that has video records, with state ``untouched``."""
    _overwrite_day_partitions(responses, lit("untouched"), lake_path)


def backfill(existing: DataFrame, incoming: DataFrame, lake_path: str) -> list[date]:
    """Rebuild the partitions affected by ``incoming`` from both inputs and return their dates.

    A partition is marked ``rebuilt`` if ``existing`` also has video records for that date, and
    ``added`` otherwise. Other partitions are not rewritten, and their responses are skipped in the
    scan. The operation is idempotent.
    """
    dates = _collect_fetch_dates(incoming)
    if dates:
        start, end = (
            lit(f"{day} 00:00:00Z").cast("timestamp") for day in (dates[0], dates[-1])
        )
        # The range predicate can be pushed down to Parquet statistics; the date list cannot.
        in_range = col("fetched_at").between(start, end + expr("INTERVAL 24 HOURS"))
        existing = existing.where(in_range & _fetch_date().isin(dates))
        state = when(col("fetch_date").isin(_collect_fetch_dates(existing)), "rebuilt")
        _overwrite_day_partitions(
            existing.unionByName(incoming), state.otherwise("added"), lake_path
        )
    return dates


def read(
    spark: SparkSession,
    lake_path: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Read videos fetched from ``first`` to ``last`` inclusive, pruning all other partitions."""
    schema = filesystem.read_marker(spark, f"{lake_path}/{_SCHEMA_FILE}")
    if not schema:
        raise InputNotReadyError(f"no daily lake at {lake_path}")
    df = spark.read.schema(StructType.fromJson(schema)).parquet(lake_path)
    df = df.where(col("fetch_date") >= first) if first else df
    df = df.where(col("fetch_date") <= last) if last else df
    return df.select("fetch_date", *videos.VIDEO_COLUMNS, "partition_state")


def _overwrite_day_partitions(
    responses: DataFrame, state: Column, lake_path: str
) -> None:
    daily_videos = videos.dedupe_responses(
        responses.withColumn("fetch_date", _fetch_date()), within=["fetch_date"]
    )
    df = daily_videos.select(
        *videos.VIDEO_COLUMNS, state.alias("partition_state"), "fetch_date"
    )
    writer = df.hint("rebalance", "fetch_date").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(lake_path, mode="overwrite", partitionBy="fetch_date")
    filesystem.write_marker(
        df.sparkSession, f"{lake_path}/{_SCHEMA_FILE}", df.schema.jsonValue()
    )


def _collect_fetch_dates(responses: DataFrame) -> list[date]:
    dates = videos.flatten_entries(responses).select(_fetch_date()).distinct()
    return sorted(day for (day,) in collect_bounded(dates, MAX_DAYS, "days"))


def _fetch_date() -> Column:
    return utc_date(col("fetched_at"))
