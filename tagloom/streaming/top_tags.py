"""Maintain daily top-N tag rankings over a stream of fetched videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc
from pyspark.sql.streaming import StreamingQuery

from tagloom.functions.times import utc_date
from tagloom.operators.videos import flatten_entries, explode_tags
from tagloom.scaling.ranking import top_per_group
from tagloom.scaling.scratch import StagedTable, stage
from tagloom.sources.keyed_tables import KeySpec, KeyedTables
from tagloom.streaming.runtime import AVAILABLE_NOW, Trigger, start_upserts

TABLE_LAYOUTS = {
    "sightings": KeySpec(["fetch_date", "tag", "id"], by_day="fetch_date"),
    "counts": KeySpec(["fetch_date", "tag"], by_day="fetch_date"),
    "rankings": KeySpec(["fetch_date", "place"], by_day="fetch_date"),
}


def start(
    responses: DataFrame, folder: str, n: int = 10, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain the top ``n`` tags by distinct video count for each UTC day.

    Late rows update the ranking for their fetch date. Counts never decrease, so only the previous
    top tags and those whose counts just changed need to be re-ranked.
    """
    fetch_date = utc_date(col("fetched_at")).alias("fetch_date")
    video_tags = explode_tags(flatten_entries(responses)).select(
        fetch_date, "tag", "id"
    )

    def compute_changes(
        batch: StagedTable, tables: KeyedTables
    ) -> dict[str, DataFrame]:
        new_video_tags = tables.unseen("sightings", stage(batch.frame.distinct()))
        deltas = new_video_tags.groupBy("fetch_date", "tag").agg(
            count("*").alias("n_videos")
        )
        updated_counts = stage(tables.incremented("counts", deltas))
        candidates = updated_counts.frame
        if tables.exists("rankings"):
            candidates = (
                candidates.unionByName(
                    tables.read("rankings", matching=updated_counts).drop("place")
                )
                .groupBy("fetch_date", "tag")
                .agg(F.max("n_videos").alias("n_videos"))
            )
        top_tags = top_per_group(
            candidates, ["fetch_date"], [desc("n_videos"), "tag"], n
        )
        return {
            "sightings": new_video_tags,
            "counts": updated_counts.frame,
            "rankings": top_tags.select("fetch_date", "place", "tag", "n_videos"),
        }

    return start_upserts(video_tags, folder, TABLE_LAYOUTS, compute_changes, trigger)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored daily rankings."""
    return KeyedTables(spark, folder, TABLE_LAYOUTS).read("rankings")
