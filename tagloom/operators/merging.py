"""Compute the video upserts and incremental tag total updates for a new batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull, lit

from tagloom.functions.counters import COUNTERS, exact_sum
from tagloom.operators.videos import MEASURES, explode_tags


def select_upserts(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming videos that are new or supersede the stored row, which is added as ``replaced``.

    The comparison is strict, so replaying a batch is idempotent.
    """
    supersedes_stored = expr(
        "(coalesce(viewCount, -1), response_id)"
        " > (coalesce(replaced.viewCount, -1), replaced.response_id)"
    )
    joined = incoming.join(
        stored.selectExpr("id", "struct(*) AS replaced"), "id", "left"
    )
    return joined.where(isnull("replaced") | supersedes_stored)


def compute_tag_deltas(
    added: DataFrame | None, retracted: DataFrame | None
) -> DataFrame:
    """Return the change in each tag's running sums from the added and retracted videos."""
    signed_dfs = [
        videos.select(lit(sign).alias("sign"), "tags", *MEASURES)
        for sign, videos in ((1, added), (-1, retracted))
        if videos is not None
    ]
    signed_tags = explode_tags(reduce(DataFrame.unionByName, signed_dfs))
    return signed_tags.groupBy("tag").agg(
        expr("sum(sign) AS n_videos"),
        expr("sum(if(duration IS NULL, 0, sign)) AS n_timed"),
        *(exact_sum(f"sign * {name}").alias(name) for name in MEASURES),
    )


def totals_from_sums(sums: DataFrame) -> DataFrame:
    """Convert running sums to the tag totals used by the metrics. A total that overflows is null."""
    return sums.selectExpr(
        "tag",
        "n_videos",
        "if(n_timed > 0, try_cast(duration AS bigint), NULL) AS total_duration",
        "if(n_timed > 0, duration, NULL) AS exact_duration",
        "try_divide(double(duration), n_timed) AS avg_duration",
        "n_timed",
        *(f"try_cast({name} AS bigint) AS {name}" for name in COUNTERS),
    )
