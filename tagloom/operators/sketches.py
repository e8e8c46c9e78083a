"""Approximate aggregations using bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    spark_partition_id,
    weekday,
    xxhash64,
)

from tagloom.functions.times import utc_date
from tagloom.operators.videos import flatten_entries, explode_tags

# 2 ** 13 registers give a standard error of 1.2% and use at most 8 KB per tag and day.
HLL_PRECISION = 13
QUANTILE_ACCURACY = 1_000
MERGE_TASKS = 64


def build_daily_video_sketches(responses: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of video ids per tag and day, as ``tag, fetch_date, sketch``."""
    video_tags = explode_tags(flatten_entries(responses))
    # Hash the id first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("id"), HLL_PRECISION)
    fetch_date = utc_date(col("fetched_at")).alias("fetch_date")
    return video_tags.groupBy("tag", fetch_date).agg(sketch.alias("sketch"))


def estimate_videos_per_period(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct videos per tag, overall (``all``) and per week (keyed by its Monday)."""
    week_start = date_sub("fetch_date", weekday("fetch_date")).cast("string")
    periods = daily_sketches.withColumn(
        "period", explode(array(lit("all"), week_start))
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return periods.groupBy("tag", "period").agg(estimate.alias("n_videos"))


def estimate_duration_quantiles(videos: DataFrame) -> DataFrame:
    """Compute each tag's exact min and max duration, and quantiles within 0.1% rank error."""
    tag_durations = explode_tags(
        videos.select("tags", "duration").dropna(subset="duration")
    )
    summaries = tag_durations.groupBy("tag").agg(
        count("*").alias("n_videos"),
        F.min("duration").alias("shortest"),
        F.max("duration").alias("longest"),
        percentile_approx("duration", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
            "quantiles"
        ),
    )
    quantiles = {
        name: get("quantiles", i) for i, name in enumerate(("p50", "p90", "p99"))
    }
    return summaries.withColumns(quantiles).drop("quantiles")


def estimate_frequent_tags(responses: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Estimate counts for tags with at least ``min_share`` of all tag occurrences in the raw feed.

    Tags below half that share are never reported, and the estimation error is less than a quarter
    of it. Each task builds one frequent-items sketch, and the sketches are merged in two stages.
    """
    # The sketch's error is at most 2.7 / capacity of the total count.
    capacity = math.ceil(12 / min_share)
    max_candidates = math.ceil(2 / min_share)
    partial_sketches = (
        explode_tags(flatten_entries(responses))
        .groupBy((spark_partition_id() % MERGE_TASKS).alias("merge_task"))
        .agg(
            expr(f"approx_top_k_accumulate(tag, {capacity}) AS sketch"),
            expr("count(*) AS n"),
        )
    )
    # Group by a constant so that empty input yields no rows rather than an empty sketch.
    merged = partial_sketches.groupBy(lit("feed")).agg(
        expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        F.sum("n").alias("n_uses"),
    )
    estimates = merged.selectExpr(
        "n_uses",
        f"inline(approx_top_k_estimate(sketch, {max_candidates})) AS (tag, n_entries)",
    )
    return estimates.where(col("n_entries") >= 0.75 * min_share * col("n_uses")).drop(
        "n_uses"
    )
