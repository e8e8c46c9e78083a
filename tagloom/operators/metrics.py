"""Definitions of the thirteen named metrics.

Each is a view of one of two aggregates: totals per tag, or totals per category and tag. Both are
partially aggregated before the shuffle, so a tag on every video causes no skew, and Spark prunes
the totals that a metric does not select.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc_nulls_last,
    try_sum,
    when,
)

from tagloom.errors import UnknownMetricError
from tagloom.functions.counters import COUNTERS, sum_counter, exact_sum
from tagloom.operators.videos import explode_tags
from tagloom.scaling.ranking import first_per_group


def video_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the video count and each measure present in ``columns``."""
    aggregates = [count("*").alias("n_videos")]
    if "duration" in columns:
        aggregates += [
            try_sum("duration").alias("total_duration"),
            when(count("duration") > 0, exact_sum("duration")).alias("exact_duration"),
            avg("duration").alias("avg_duration"),
            count("duration").alias("n_timed"),
        ]
    return aggregates + [sum_counter(name) for name in COUNTERS if name in columns]


def tag_totals(videos: DataFrame, group_columns: Sequence[str] = ()) -> DataFrame:
    """Compute ``video_aggregates`` grouped by tag and any additional ``group_columns``."""
    return (
        explode_tags(videos)
        .groupBy(*group_columns, "tag")
        .agg(*video_aggregates(videos.columns))
    )


def category_tag_totals(videos: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute ``video_aggregates`` per category and tag.

    All of a video's tags count in each of its categories. ``categories`` holds distinct
    ``id, category`` pairs, either assigned by editors or produced by clustering.
    """
    valid_categories = categories.select("id", "category").where("category IS NOT NULL")
    return tag_totals(videos.join(valid_categories, "id"), ["category"])


@dataclass(frozen=True)
class Metric:
    """A metric definition: the totals to select, their output names and the sort order."""

    tag_column: str
    values: Mapping[str, str]
    per_category: bool = False
    ranked_by: str | None = None
    highest_first: bool = True
    winner_only: bool = False

    @property
    def keys(self) -> list[str]:
        """The key columns that identify a row."""
        return ["category", self.tag_column] if self.per_category else [self.tag_column]

    @property
    def video_columns(self) -> list[str]:
        """The columns of the stored videos that the metric needs."""
        measures = [name for name in self.values if name != "n_videos"]
        return ["id", "tags", *measures] if self.per_category else ["tags", *measures]

    def rows(self, totals: DataFrame) -> DataFrame:
        """Select the metric's rows from ``totals``, unsorted."""
        df = totals.withColumnRenamed("tag", self.tag_column)
        if self.winner_only:
            sort_order = self._ranking(_ranking_column(self.values[self.ranked_by]))
            if self.per_category:
                df = first_per_group(df, ["category"], sort_order)
            else:
                df = df.orderBy(*sort_order).limit(1)
        return df.select(
            *self.keys, *(col(total).alias(name) for name, total in self.values.items())
        )

    def order(self) -> list[Column | str]:
        """Return the sort order of the published rows."""
        is_ranked = self.ranked_by and not self.winner_only
        return self._ranking(self.ranked_by) if is_ranked else list(self.keys)

    def _ranking(self, column: str) -> list[Column | str]:
        direction = desc_nulls_last if self.highest_first else asc_nulls_last
        return [direction(column), *self.keys]


def _ranking_column(total_column: str) -> str:
    """Return the sort column for a total, so a duration that overflows still ranks correctly."""
    return "exact_duration" if total_column == "total_duration" else total_column


_VIDEO_COUNT = Metric("tags", {"n_videos": "n_videos"})
_MOST_VIDEOS = replace(_VIDEO_COUNT, ranked_by="n_videos", winner_only=True)
_LEAST_VIDEOS = replace(_MOST_VIDEOS, highest_first=False)
_AVG_TIME = Metric("tag", {"duration": "avg_duration"}, ranked_by="duration")
_MOST_TIME = Metric(
    "tag", {"duration": "total_duration"}, ranked_by="duration", winner_only=True
)
_LEAST_TIME = replace(_MOST_TIME, highest_first=False)

TAG_METRICS = {
    "videos_per_tag": _VIDEO_COUNT,
    "tag_with_most_videos": _MOST_VIDEOS,
    "tag_with_least_videos": _LEAST_VIDEOS,
    "avg_video_duration_per_tag": _AVG_TIME,
    "most_video_time_tag": _MOST_TIME,
    "least_video_time_tag": _LEAST_TIME,
    "engagement_per_tag": Metric("tags", {name: name for name in COUNTERS}),
}
CATEGORY_METRICS = {
    "videos_per_category": replace(_VIDEO_COUNT, per_category=True),
    "category_with_most_videos": replace(_MOST_VIDEOS, per_category=True),
    "category_with_least_videos": replace(_LEAST_VIDEOS, per_category=True),
    "avg_video_duration_per_category": replace(_AVG_TIME, per_category=True),
    "most_video_time_category": replace(_MOST_TIME, per_category=True),
    "least_video_time_category": replace(_LEAST_TIME, per_category=True),
}
METRICS = {**TAG_METRICS, **CATEGORY_METRICS}


def resolve_metrics(names: Sequence[str]) -> dict[str, Metric]:
    """Look up metrics by name. Raise ``UnknownMetricError`` if a name is unknown or none is given."""
    unknown = [name for name in names if name not in METRICS]
    if unknown or not names:
        raise UnknownMetricError(
            f"unknown metrics {unknown}; choose from {', '.join(METRICS)}"
        )
    return {name: METRICS[name] for name in names}
