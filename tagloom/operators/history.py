"""Derive tag history, view growth and removals from repeated fetches of the same video."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    lag,
    lead,
    posexplode_outer,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tagloom.functions.counters import exact_sum
from tagloom.functions.tags import distinct_tags
from tagloom.functions.times import MICROS_PER_DAY, micros_between
from tagloom.operators.videos import flatten_entries, explode_tags, cast_video_fields
from tagloom.scaling.actions import shuffle_partitions
from tagloom.scaling.ranking import first_per_group
from tagloom.scaling.scratch import stage
from tagloom.scaling.skew import slice_hot_groups


def build_tag_intervals(responses: DataFrame) -> DataFrame:
    """Return a validity interval for each run of consecutive fetches in which a video had a tag.

    ``valid_to`` is the time of the first fetch without the tag, or null if the tag is still present.
    """
    snapshots = first_per_group(
        flatten_entries(responses),
        ["id", "fetched_at"],
        [desc("response_id"), "item_no"],
    ).select("id", unix_micros("fetched_at").alias("at"), "tags")
    slices, was_sliced = slice_hot_groups(snapshots, ["id"], col("at"))
    keys = ["id", "slice_start"] if was_sliced else ["id"]
    # Each fetch explodes into many rows, so sizing partitions by shuffle bytes would make tasks too large.
    intervals = _build_slice_intervals(
        slices.repartition(shuffle_partitions(snapshots.sparkSession), *keys)
    )
    if was_sliced:
        intervals = _merge_across_slices(stage(intervals).frame)
    return intervals.select(
        "id",
        "tag",
        timestamp_micros("since").alias("valid_from"),
        timestamp_micros("until").alias("valid_to"),
        "n_observations",
    )


def compute_view_growth(responses: DataFrame, videos: DataFrame) -> DataFrame:
    """Return, per tag, the views its videos gained between their first and last fetch."""
    snapshots = cast_video_fields(flatten_entries(responses)).dropna(subset="viewCount")
    sort_key = struct("fetched_at", "response_id", "item_no", "viewCount")
    first_last = snapshots.groupBy("id").agg(
        F.min(sort_key).alias("first"), F.max(sort_key).alias("last")
    )
    deltas = first_last.select(
        "id",
        (col("last.viewCount") - col("first.viewCount")).alias("gain"),
        (micros_between("first.fetched_at", "last.fetched_at") / MICROS_PER_DAY).alias(
            "days"
        ),
    ).where("days > 0")
    # Gains can be negative, so a partial bigint sum could overflow even when the total fits.
    total_gain = exact_sum("gain")
    return (
        explode_tags(videos.select("id", "tags").join(deltas, "id"))
        .groupBy("tag")
        .agg(
            count("*").alias("n_videos"),
            count_if(col("gain") < 0).alias("n_falling"),
            total_gain.try_cast("bigint").alias("view_gain"),
            (total_gain.cast("double") / F.sum("days")).alias("gain_per_day"),
        )
    )


def detect_removed_videos(responses: DataFrame) -> DataFrame:
    """Return ``id, reported_gone_at, is_removed`` for each video that ever had an empty response.

    A video counts as removed unless it was fetched successfully at or after its last empty response.
    """
    last_empty = (
        responses.where(array_size("payload.items.id") == 0)
        .groupBy(col("requested_id").alias("id"))
        .agg(F.max("fetched_at").alias("reported_gone_at"))
    )
    last_seen = (
        flatten_entries(responses)
        .groupBy("id")
        .agg(F.max("fetched_at").alias("delivered_at"))
    )
    return last_empty.join(last_seen, "id", "left").selectExpr(
        "id",
        "reported_gone_at",
        "coalesce(reported_gone_at > delivered_at, true) AS is_removed",
    )


def _build_slice_intervals(slices: DataFrame) -> DataFrame:
    """Build the tag intervals within each slice, using only the fetches that open or close one."""
    fetch_window = Window.partitionBy("id", "slice_start").orderBy("at")
    tag_window = Window.partitionBy("id", "slice_start", "tag").orderBy("at")

    def tags_not_in(adjacent_tags: Column) -> Column:
        return array_except("tags", coalesce(adjacent_tags.over(fetch_window), array()))

    def value_at_close(name: str) -> Column:
        return when(col("closes"), col(name)).otherwise(lead(name).over(tag_window))

    window_columns = {
        "step": row_number().over(fetch_window),
        "next_at": coalesce(lead("at").over(fetch_window), "slice_end"),
        "opened": tags_not_in(lag("tags")),
        "closed": tags_not_in(lead("tags")),
    }
    fetches = slices.withColumn("tags", distinct_tags(col("tags"))).withColumns(
        window_columns
    )
    fetches = fetches.withColumn("only_opened", array_except("opened", "closed"))
    changed_tags = concat(
        "only_opened",
        array_intersect("opened", "closed"),
        array_except("closed", "opened"),
    )
    boundaries = fetches.select(
        "*", posexplode_outer(changed_tags).alias("position", "tag")
    ).selectExpr(
        "*",
        "position < size(opened) AS opens",
        "position >= size(only_opened) AS closes",
    )
    intervals = boundaries.where("tag IS NOT NULL").select(
        "id",
        "tag",
        "slice_start",
        "slice_end",
        "opens",
        col("at").alias("since"),
        value_at_close("next_at").alias("until"),
        (value_at_close("step") - col("step") + 1)
        .cast("bigint")
        .alias("n_observations"),
    )
    return intervals.where("opens").drop("opens")


def _merge_across_slices(intervals: DataFrame) -> DataFrame:
    """Merge intervals across slice boundaries. At most two per slice and tag touch a boundary."""
    at_boundary = expr("coalesce(since = slice_start OR until = slice_end, false)")
    tag_window = Window.partitionBy("id", "tag").orderBy("since")
    is_new_interval = ~lag("until").over(tag_window).eqNullSafe(col("since"))
    fragments = intervals.where(at_boundary).withColumn(
        "spell", count_if(is_new_interval).over(tag_window)
    )
    return (
        intervals.where(~at_boundary)
        .drop("slice_start", "slice_end")
        .unionByName(_merge_intervals(fragments))
    )


def _merge_intervals(fragments: DataFrame) -> DataFrame:
    is_closed = count("until") == count("*")
    merged = fragments.groupBy("id", "tag", "spell").agg(
        F.min("since").alias("since"),
        when(is_closed, F.max("until")).alias("until"),
        F.sum("n_observations").alias("n_observations"),
    )
    return merged.drop("spell")
