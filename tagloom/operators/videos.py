"""Flatten nested responses into deduplicated videos and their tags.

An *entry* is one video record in one response. A video is fetched again whenever a search returns
it, so it can have many entries, which are deduplicated to one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    explode_outer,
    expr,
    posexplode,
    posexplode_outer,
)

from tagloom.functions.counters import COUNTERS, parse_counter
from tagloom.functions.durations import duration_seconds
from tagloom.functions.tags import MISSING_TAG, distinct_tags
from tagloom.scaling.ranking import first_per_group
from tagloom.sources.landed_files import explode_responses, parse_video_files
from tagloom.sources.schemas import VIDEO_SCHEMA, get_leaf_paths

VIDEO_FIELDS = get_leaf_paths(VIDEO_SCHEMA)
MEASURES = ("duration", *COUNTERS)
VIDEO_DETAILS = ("title", "tags", "topics", *MEASURES)
VIDEO_COLUMNS = ("id", "response_id", *VIDEO_DETAILS)


def flatten(responses: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``payload.items`` into rows of ``item_no`` (1-based) and the raw item fields.

    All other response columns are passed through. ``is_null`` distinguishes a null element from one
    with no fields. With ``keep_empty``, a response with no elements yields one row of nulls.
    """
    passthrough_cols = [name for name in responses.columns if name != "payload"]
    # Use one array per field, rather than an array of structs, so Spark can prune unused fields.
    field_arrays = responses.selectExpr(
        *passthrough_cols,
        *(f"payload.items.{path} AS all_{name}" for name, path in VIDEO_FIELDS.items()),
        "transform(payload.items, item -> item IS NULL) AS all_is_null",
    )
    explode = posexplode_outer if keep_empty else posexplode
    return field_arrays.select(
        "*", explode("all_id").alias("position", "element")
    ).selectExpr(
        *passthrough_cols,
        "position + 1 AS item_no",
        *(
            f"get(all_{name}, position) AS {name}"
            for name in (*VIDEO_FIELDS, "is_null")
        ),
    )


def flatten_entries(responses: DataFrame) -> DataFrame:
    """Flatten the responses and drop elements with a null id."""
    return flatten(responses).where("id IS NOT NULL").drop("is_null")


def cast_video_fields(entries: DataFrame) -> DataFrame:
    """Parse the duration (as seconds) and counters, and rename ``topicCategories`` to ``topics``."""
    counters = {name: parse_counter(col(name)) for name in COUNTERS}
    typed_entries = entries.withColumns(
        {"duration": duration_seconds(col("duration")), **counters}
    )
    return typed_entries.withColumnRenamed("topicCategories", "topics")


def parse_file_entries(files: DataFrame) -> DataFrame:
    """Parse landed video detail files into typed entries, with each file's ``status``.

    Every file yields at least one row, even if rejected or empty. ``opens_file`` flags its first.
    """
    responses = explode_responses(parse_video_files(files), keep_empty=True)
    is_first_row = expr("coalesce(response_no, 1) = 1 AND coalesce(item_no, 1) = 1")
    return cast_video_fields(flatten(responses, keep_empty=True)).withColumn(
        "opens_file", is_first_row
    )


def dedupe_file_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate the output of ``parse_file_entries`` to one row per video.

    Prefers the most views, then the highest ``file_id``, then the earliest position in the file.
    """
    order = [desc_nulls_last("viewCount"), desc("file_id"), "response_no", "item_no"]
    return first_per_group(entries.dropna(subset="id"), ["id"], order)


def dedupe_responses(responses: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Flatten and deduplicate responses to one typed row per video.

    Prefers the most views, then the highest ``response_id``, then the lowest ``item_no``. Columns
    in ``within`` are added to the deduplication key.
    """
    order = [
        parse_counter(col("viewCount")).desc_nulls_last(),
        desc("response_id"),
        "item_no",
    ]
    entries = flatten_entries(responses.select(*within, "response_id", "payload"))
    return cast_video_fields(first_per_group(entries, [*within, "id"], order)).drop(
        "item_no"
    )


def explode_tags(videos: DataFrame) -> DataFrame:
    """Return one row per video and distinct ``tag``. Untagged videos get ``MISSING_TAG``."""
    return videos.withColumn("tag", F.explode(distinct_tags(col("tags")))).drop("tags")


def explode_tags_and_topics(videos: DataFrame) -> DataFrame:
    """Return one row per video, ``tag`` and ``topic``, retaining duplicates."""
    return (
        videos.withColumn("tag", explode_outer("tags"))
        .withColumn("topic", explode_outer("topics"))
        .fillna({"tag": MISSING_TAG})
        .drop("tags", "topics")
    )
