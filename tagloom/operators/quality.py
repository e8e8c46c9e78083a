"""Data quality checks on the raw data landed by the fetcher."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    exists,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    sha2,
    when,
    zeroifnull,
)

from tagloom.functions.counters import COUNTERS, parse_counter
from tagloom.functions.durations import duration_seconds
from tagloom.functions.times import utc_date
from tagloom.operators.videos import flatten
from tagloom.scaling.scratch import stage
from tagloom.scaling.skew import skew_join
from tagloom.sources.landed_files import (
    is_accepted,
    parse_search_files,
    parse_video_files,
)


def audit_files(search_files: DataFrame, video_files: DataFrame) -> DataFrame:
    """Report each file's status, size, the file it duplicates, and whether its counterpart exists.

    File bodies are read once and compared by digest, so they are never shuffled.
    """
    n_hits = zeroifnull(array_size("payload.items"))
    search_summary = _summarize_files(
        parse_search_files(search_files), "search", n_hits, "file_id"
    )
    video_summary = _summarize_files(
        parse_video_files(video_files),
        "video",
        array_size("responses"),
        "search_file_id",
    )
    files = stage(search_summary.unionByName(video_summary)).frame

    duplicate_groups = (
        files.dropna(subset="digest")
        .groupBy("dataset", "digest")
        .agg(F.min("file_id").alias("original"), count("*").alias("n_files"))
        .where("n_files > 1")
    )
    pairing_status = files.groupBy("search_file_id").agg(
        (F.min("dataset") != F.max("dataset")).alias("paired"),
        count("*").alias("n_coupled"),
    )
    files = skew_join(files, duplicate_groups, ["dataset", "digest"], "left")
    files = skew_join(
        files, pairing_status, ["search_file_id"], "left", uses="n_coupled"
    )
    return files.selectExpr(
        "dataset",
        "file_id",
        "status",
        "n_bytes",
        "n_records",
        "nullif(original, file_id) AS repeat_of",
        "coalesce(paired, false) AS paired",
    )


def profile_fields(responses: DataFrame) -> DataFrame:
    """Count entries with missing and invalid values per UTC day and field."""
    invalid_conditions = {
        **{name: col(name) == "" for name in ("id", "title")},
        **{
            name: _is_empty_or_contains_null(name)
            for name in ("tags", "topicCategories")
        },
        "duration": duration_seconds(col("duration")).isNull(),
        **{name: parse_counter(col(name)).isNull() for name in COUNTERS},
    }
    # Reduce each field to a boolean flag (null if missing) before deduplicating.
    flags = (
        flatten(responses)
        .where("NOT is_null")
        .select(
            "response_id",
            "item_no",
            utc_date(col("fetched_at")).alias("fetch_date"),
            *(
                when(isnotnull(name), is_invalid).alias(name)
                for name, is_invalid in invalid_conditions.items()
            ),
        )
        .distinct()
    )
    field_stats_sql = ", ".join(
        f"struct('{name}' AS field_name, count_if({name} IS NULL) AS n_missing,"
        f" count_if({name}) AS n_invalid)"
        for name in invalid_conditions
    )
    daily_stats = flags.groupBy("fetch_date").agg(
        count("*").alias("n_entries"), expr(f"array({field_stats_sql})").alias("fields")
    )
    return daily_stats.select("*", inline("fields")).select(
        "fetch_date", "field_name", "n_entries", "n_missing", "n_invalid"
    )


def _summarize_files(
    parsed: DataFrame, dataset: str, n_records: Column, search_file_col: str
) -> DataFrame:
    return parsed.select(
        lit(dataset).alias("dataset"),
        "file_id",
        "status",
        zeroifnull(octet_length("body")).cast("bigint").alias("n_bytes"),
        when(is_accepted(), n_records).alias("n_records"),
        when(is_accepted(), sha2("body", 256)).alias("digest"),
        col(search_file_col).alias("search_file_id"),
    )


def _is_empty_or_contains_null(col_name: str) -> Column:
    return (array_size(col_name) == 0) | exists(col_name, isnull)
