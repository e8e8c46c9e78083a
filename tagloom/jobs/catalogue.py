"""A video catalogue that is updated incrementally, without reprocessing raw data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tagloom.operators import merging
from tagloom.operators.videos import VIDEO_COLUMNS, dedupe_responses
from tagloom.scaling.scratch import StagedTable, scratch_scope, stage
from tagloom.sources.keyed_tables import KeySpec, KeyedTables, build_deletes

TABLE_LAYOUTS = {
    "videos": KeySpec(["id"]),
    "tag_sums": KeySpec(["tag"]),
    "video_categories": KeySpec(["id", "category"]),
    "deleted_videos": KeySpec(["id"]),
}


class Catalogue:
    """Stores videos, their categories and, if ``with_tag_totals`` is set, running totals per tag.

    Every change is idempotent and is committed atomically across all tables.
    """

    def __init__(
        self, spark: SparkSession, directory: str, with_tag_totals: bool = False
    ):
        self.spark = spark
        self.tables = KeyedTables(spark, directory, TABLE_LAYOUTS)
        self._with_tag_totals = with_tag_totals or self.tables.exists("tag_sums")
        if (
            with_tag_totals
            and self.tables.exists("videos")
            and not self.tables.exists("tag_sums")
        ):
            self.tables.commit(self._tag_sums(added=self.videos()))

    def videos(self) -> DataFrame:
        """Return the stored videos, each with its ``outcome`` relative to the initial load.

        Videos from the initial load are ``kept`` or ``updated``. All others are ``inserted``.
        """
        return self.tables.read("videos")

    def tag_totals(self) -> DataFrame:
        """Return totals for every tag ever seen. Tags with no remaining videos have a 0 count."""
        return merging.totals_from_sums(self.tables.read("tag_sums"))

    def merge(self, responses: DataFrame, batch_id: int | None = None) -> None:
        """Upsert videos, replacing a stored record only if the incoming one takes precedence."""
        incoming = dedupe_responses(responses).select(*VIDEO_COLUMNS)
        with scratch_scope(self.spark):
            if self.tables.exists("videos"):
                changes = self._merged(stage(incoming))
            else:
                initial_load = stage(incoming).frame.withColumn("outcome", lit("kept"))
                changes = {"videos": initial_load, **self._tag_sums(added=initial_load)}
            if changes:
                self.tables.commit(changes, batch_id)

    def add_categories(self, categories: DataFrame) -> None:
        """Store the given distinct ``id, category`` pairs, skipping videos not in the catalogue."""
        self.tables.commit(
            {"video_categories": categories.join(self.videos(), "id", "left_semi")}
        )

    def delete(self, removed: DataFrame) -> None:
        """Delete videos and their categories, and log ``id, reported_gone_at`` for each.

        The affected parts are rewritten, so cleaning up the old parts physically erases the data.
        """
        with scratch_scope(self.spark):
            delete_requests = stage(removed.select("id", "reported_gone_at"))
            deleted_videos = stage(
                self.tables.read("videos", matching=delete_requests)
            ).frame
            changes = {
                "videos": build_deletes(deleted_videos.select("id")),
                "deleted_videos": delete_requests.frame.join(
                    deleted_videos, "id", "left_semi"
                ),
                **self._tag_sums(taken_back=deleted_videos),
            }
            if self.tables.exists("video_categories"):
                video_categories = self.tables.read(
                    "video_categories", matching=delete_requests
                )
                changes["video_categories"] = build_deletes(video_categories)
            self.tables.commit(changes, erase=True)

    def _merged(self, incoming: StagedTable) -> dict[str, DataFrame]:
        existing = self.tables.read("videos", matching=incoming)
        upserts = stage(merging.select_upserts(incoming.frame, existing))
        if upserts.n_rows == 0:
            return {}
        replaced = upserts.frame.dropna(subset="replaced").select("replaced.*")
        in_initial_load = col("replaced.outcome") != "inserted"
        outcome = when(in_initial_load, "updated").otherwise("inserted")
        return {
            "videos": upserts.frame.select(*VIDEO_COLUMNS, outcome.alias("outcome")),
            **self._tag_sums(upserts.frame, replaced),
        }

    def _tag_sums(
        self, added: DataFrame | None = None, taken_back: DataFrame | None = None
    ) -> dict[str, DataFrame]:
        if not self._with_tag_totals:
            return {}
        deltas = merging.compute_tag_deltas(added, taken_back)
        return {"tag_sums": self.tables.incremented("tag_sums", deltas)}
