"""Plans for the thirteen named metrics, the combined reports and the end-to-end workflow."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    isnotnull,
    lit,
    sort_array,
    struct,
    when,
)

from tagloom.functions.counters import COUNTERS
from tagloom.jobs import lake, reporting
from tagloom.jobs.workflow import Workflow
from tagloom.operators import metrics
from tagloom.operators.kmeans import KMeansOptions
from tagloom.operators.metrics import CATEGORY_METRICS, METRICS, TAG_METRICS
from tagloom.plans import inputs
from tagloom.scaling.scratch import new_scratch_path
from tagloom.sources.reports import read_report
from tagloom.sources.tables import load, load_word_rules


def videos_per_tag(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the video count for each tag."""
    return _publish_single_metric(spark, data_dir, out, "videos_per_tag")


def tag_with_most_videos(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the tag with the most videos. As in all rankings, ties are broken by tag order."""
    return _publish_single_metric(spark, data_dir, out, "tag_with_most_videos")


def tag_with_least_videos(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the tag with the fewest videos."""
    return _publish_single_metric(spark, data_dir, out, "tag_with_least_videos")


def avg_video_duration_per_tag(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish each tag's average video duration in seconds, longest first."""
    return _publish_single_metric(spark, data_dir, out, "avg_video_duration_per_tag")


def most_video_time_tag(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the tag with the highest total video duration."""
    return _publish_single_metric(spark, data_dir, out, "most_video_time_tag")


def least_video_time_tag(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish the tag with the lowest total video duration. Null totals rank last."""
    return _publish_single_metric(spark, data_dir, out, "least_video_time_tag")


def engagement_per_tag(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Publish each tag's total views, likes, dislikes, favourites and comments."""
    return _publish_single_metric(spark, data_dir, out, "engagement_per_tag")


def total_video_time_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tag's total video duration and its count of videos with a known duration."""
    totals_df = metrics.tag_totals(
        inputs.videos(spark, data_dir).select("tags", "duration")
    )
    return totals_df.selectExpr("tag", "total_duration AS duration", "n_timed")


def videos_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count videos by editor-assigned category and tag."""
    return _compute_editor_category_metric(spark, data_dir, "videos_per_category")


def category_with_most_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most used tag within each category."""
    return _compute_editor_category_metric(spark, data_dir, "category_with_most_videos")


def category_with_least_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least used tag within each category."""
    return _compute_editor_category_metric(
        spark, data_dir, "category_with_least_videos"
    )


def avg_video_duration_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average video duration by category and tag, longest first."""
    return _compute_editor_category_metric(
        spark, data_dir, "avg_video_duration_per_category"
    )


def most_video_time_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag with the highest total video duration within each category."""
    return _compute_editor_category_metric(spark, data_dir, "most_video_time_category")


def least_video_time_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tag with the lowest total video duration within each category."""
    return _compute_editor_category_metric(spark, data_dir, "least_video_time_category")


def export_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    metric_names: Sequence[str] = tuple(TAG_METRICS),
    report_name: str | None = None,
) -> DataFrame:
    """Publish tag metrics as one report and return the union of its tables."""
    report_path = _publish(spark, data_dir, out, metric_names, report_name)
    return _union_tables(read_report(spark, report_path))


def category_report(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    categories: DataFrame | None = None,
) -> DataFrame:
    """Publish the six category metrics as one report and return the union of its tables.

    ``categories`` holds distinct ``id, category`` pairs, such as fitted categories. It defaults to
    the editor-assigned categories.
    """
    metric_names = list(CATEGORY_METRICS)
    report_path = _publish(
        spark, data_dir, out, metric_names, reporting.CATEGORY_REPORT, categories
    )
    return _union_tables(read_report(spark, report_path))


def run_all_stages(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    options: KMeansOptions = KMeansOptions(),
) -> DataFrame:
    """Land the data, build the lake, publish every metric, and summarize the reports by tag.

    ``picked_by`` lists the single-row metrics that selected the tag. ``categories`` lists the
    fitted categories it occurs in, and ``category_videos`` holds its video count in each.
    """
    workflow = Workflow(spark, out or new_scratch_path(spark, "workflow"))
    workflow.run(
        load(spark, data_dir, "search_pages"),
        load(spark, data_dir, "video_responses"),
        load_word_rules(spark, data_dir),
        options,
    )
    tables = {}
    for report_name in reporting.ALL_REPORTS:
        tables.update(read_report(spark, f"{workflow.reports}/{report_name}"))
    summary_metrics = (*TAG_METRICS, "videos_per_category")
    return _summarize_by_tag(
        _union_tables({name: tables[name] for name in summary_metrics})
    )


def _publish(
    spark: SparkSession,
    data_dir: str,
    out: str | None,
    metric_names: Sequence[str],
    report_name: str | None = None,
    categories: DataFrame | None = None,
) -> str:
    """Stage the inputs that the metrics require, publish the report, and return its path."""
    requested_metrics = metrics.resolve_metrics(metric_names).values()
    out = out or new_scratch_path(spark, "metrics")
    staging_path = f"{out}/report_input"
    responses_df = load(spark, data_dir, "video_responses")
    lake.overwrite_videos(
        responses_df, staging_path, reporting.video_columns(requested_metrics)
    )
    if any(metric.per_category for metric in requested_metrics):
        if categories is None:
            categories = inputs.load_editor_categories(spark, data_dir)
        lake.overwrite_memberships(categories, staging_path)
    return reporting.publish(
        spark, staging_path, f"{out}/reports", metric_names, report_name
    )


def _publish_single_metric(
    spark: SparkSession, data_dir: str, out: str | None, name: str
) -> DataFrame:
    return reporting.read_metric(spark, _publish(spark, data_dir, out, [name]), name)


def _compute_editor_category_metric(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    metric = METRICS[name]
    videos_df = inputs.videos(spark, data_dir).select(*metric.video_columns)
    totals_df = metrics.category_tag_totals(
        videos_df, inputs.load_editor_categories(spark, data_dir)
    )
    return metric.rows(totals_df).orderBy(*metric.order())


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    metric_dfs = [
        df.withColumnRenamed("tags", "tag").select(lit(name).alias("metric"), "*")
        for name, df in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )


def _summarize_by_tag(metrics_df: DataFrame) -> DataFrame:
    single_row_metrics = [
        name for name, metric in TAG_METRICS.items() if metric.winner_only
    ]
    selecting_metric = when(col("metric").isin(single_row_metrics), col("metric"))
    metric_by_column = {
        "n_videos": "videos_per_tag",
        "duration": "avg_video_duration_per_tag",
        **dict.fromkeys(COUNTERS, "engagement_per_tag"),
    }
    category_struct = when(isnotnull("category"), struct("category", "n_videos"))
    summary_df = metrics_df.groupBy("tag").agg(
        *(
            expr(f"max({c}) FILTER (WHERE metric = '{m}') AS {c}")
            for c, m in metric_by_column.items()
        ),
        sort_array(collect_list(selecting_metric)).alias("picked_by"),
        sort_array(collect_list(category_struct)).alias("listed"),
    )
    return summary_df.selectExpr(
        "* EXCEPT (listed)",
        "listed.category AS categories",
        "listed.n_videos AS category_videos",
    )
