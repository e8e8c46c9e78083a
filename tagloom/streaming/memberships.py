"""Assign incoming videos to categories using stored centroids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tagloom.functions.words import WordRules
from tagloom.operators import tokens
from tagloom.operators.centres import Centroids, assign_stems
from tagloom.operators.videos import flatten_entries
from tagloom.scaling.scratch import StagedTable, stage
from tagloom.sources.keyed_tables import KeySpec, KeyedTables
from tagloom.streaming.runtime import AVAILABLE_NOW, Trigger, start_upserts

TABLE_LAYOUTS = {
    "video_stems": KeySpec(["id", "stem"]),
    "memberships": KeySpec(["id", "category_code"]),
}


def start(
    responses: DataFrame,
    folder: str,
    rules: WordRules,
    centres: Centroids,
    trigger: Trigger = AVAILABLE_NOW,
) -> StreamingQuery:
    """Maintain first-seen and last-seen times and a distinct stem count per video and category."""

    def compute_changes(
        batch: StagedTable, tables: KeyedTables
    ) -> dict[str, DataFrame]:
        distinct_tag_lists = batch.frame.groupBy("id", "tags").agg(
            *_first_last_seen_aggs()
        )
        repartitioned = distinct_tag_lists.repartition(batch.n_tasks, "id", "tags")
        stems = tokens.stems(repartitioned, rules, ["id", "first_seen", "last_seen"])
        stems = assign_stems(
            stems.groupBy("id", "stem").agg(*_first_last_seen_aggs()), centres
        ).drop("distance")
        return _merged(stems, batch, tables)

    snapshots = flatten_entries(responses).selectExpr(
        "id", "tags", "fetched_at AS first_seen", "fetched_at AS last_seen"
    )
    return start_upserts(snapshots, folder, TABLE_LAYOUTS, compute_changes, trigger)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored category memberships."""
    return KeyedTables(spark, folder, TABLE_LAYOUTS).read("memberships")


def _merged(
    stems: DataFrame, batch: StagedTable, tables: KeyedTables
) -> dict[str, DataFrame]:
    """Merge a batch's assigned stems with the stored ones. Only new stems increment ``n_stems``."""
    if tables.exists("memberships"):
        stored_stems = tables.read("video_stems", matching=batch).withColumn(
            "n_stems", lit(0)
        )
        stems = stage(
            stems.join(stored_stems, ["id", "stem"], "left").fillna({"n_stems": 1})
        ).frame
        partial_aggs = stems.drop("stem").unionByName(
            tables.read("memberships", matching=batch)
        )
    else:
        stems = partial_aggs = stage(stems.withColumn("n_stems", lit(1))).frame
    n_stems = F.sum("n_stems").alias("n_stems")
    return {
        "video_stems": stems.where("n_stems = 1").select("id", "stem"),
        "memberships": partial_aggs.groupBy("id", "category_code").agg(
            *_first_last_seen_aggs(), n_stems
        ),
    }


def _first_last_seen_aggs() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
