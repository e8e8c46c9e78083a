"""Count failed, empty and late detail responses per hour and keyword."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from tagloom.functions.times import MICROS_PER_HOUR, micros_between, utc_hour_start
from tagloom.scaling.scratch import StagedTable, stage
from tagloom.sources.keyed_tables import KeySpec, KeyedTables
from tagloom.streaming.runtime import AVAILABLE_NOW, Trigger, start_upserts

TABLE_LAYOUTS = {
    "seen": KeySpec(["response_id"], by_day="landed_at"),
    "hourly_counts": KeySpec(["hour_start", "keyword"], by_day="hour_start"),
    "too_late": KeySpec(["response_id"], by_day="landed_at"),
}
LATE_HOURS = 1
TOO_LATE_HOURS = 48


def start(
    responses: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Count each response once, in any arrival order, routing overly late ones to ``too_late``.

    Lateness is each response's own ingestion lag, so it is independent of batch boundaries.
    Duplicates share the same ``landed_at``, so a batch is deduplicated only against the ids stored
    for its landing dates.
    """
    outcomes = responses.selectExpr(
        "response_id",
        "keyword",
        "requested_id",
        "fetched_at",
        "landed_at",
        "payload IS NULL AS failed",
        "payload IS NOT NULL AND zeroifnull(array_size(payload.items.id)) = 0 AS empty",
    )
    return start_upserts(outcomes, folder, TABLE_LAYOUTS, _compute_changes, trigger)


def read(spark: SparkSession, folder: str, table: str = "hourly_counts") -> DataFrame:
    """Read the stored ``hourly_counts``, or the ``too_late`` responses excluded from them."""
    return KeyedTables(spark, folder, TABLE_LAYOUTS).read(table)


def _compute_changes(batch: StagedTable, tables: KeyedTables) -> dict[str, DataFrame]:
    new_responses = tables.unseen("seen", stage(batch.frame.distinct()))
    lag = micros_between("fetched_at", "landed_at")
    is_too_late = lag > TOO_LATE_HOURS * MICROS_PER_HOUR
    counts = (
        new_responses.where(~is_too_late)
        .groupBy(utc_hour_start(col("fetched_at")).alias("hour_start"), "keyword")
        .agg(
            count("*").alias("n_responses"),
            count_if("failed").alias("n_failed"),
            count_if("empty").alias("n_empty"),
            count_if(lag > LATE_HOURS * MICROS_PER_HOUR).alias("n_late"),
        )
    )
    return {
        "seen": new_responses.select("response_id", "landed_at"),
        "hourly_counts": tables.incremented("hourly_counts", counts),
        "too_late": new_responses.where(is_too_late),
    }
