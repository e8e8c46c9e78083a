"""The metrics stage: computes named metrics from the lake and publishes them as reports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tagloom.errors import NotATableError
from tagloom.jobs import lake as lake_jobs
from tagloom.jobs import raw
from tagloom.operators import metrics
from tagloom.operators.metrics import CATEGORY_METRICS, TAG_METRICS, Metric
from tagloom.scaling.actions import run_concurrently
from tagloom.scaling.scratch import scratch_scope, stage
from tagloom.sources.reports import read_report, write_report

CATEGORY_REPORT = "classify_videos_metrics"
# One report for each tag metric, and one for all category metrics.
ALL_REPORTS = {
    **{name: [name] for name in TAG_METRICS},
    CATEGORY_REPORT: list(CATEGORY_METRICS),
}

_REPORT_NAME = re.compile(r"\w[\w .-]*")


def publish(
    spark: SparkSession,
    lake: str,
    reports: str,
    metric_names: Sequence[str],
    report_name: str | None = None,
    file_format: str = "parquet",
) -> str:
    """Publish one report, named after its last metric by default, and return its path."""
    report_name = report_name or list(metrics.resolve_metrics(metric_names[-1:]))[0]
    publish_many(spark, lake, reports, {report_name: metric_names}, file_format)
    return f"{reports}/{report_name}"


def publish_many(
    spark: SparkSession,
    lake: str,
    reports: str,
    contents: Mapping[str, Sequence[str]] = ALL_REPORTS,
    file_format: str = "parquet",
) -> None:
    """Publish or overwrite the reports in ``contents``, a mapping of report name to metric names.

    Names are validated before anything is written. Metrics at the same grain share one lake scan.
    """
    requested_metrics = metrics.resolve_metrics(
        [name for names in contents.values() for name in names]
    )
    for report in contents:
        if not _REPORT_NAME.fullmatch(report):
            raise ValueError(f"{report!r} cannot be the name of a report's folder")
    if raw.is_landing_dir(spark, lake):
        raise NotATableError(f"{lake} holds raw data; build a lake from it first")

    with scratch_scope(spark):
        tables = _build_metric_tables(spark, lake, requested_metrics)
        write_tasks = [
            partial(
                write_report,
                {n: tables[n] for n in names},
                f"{reports}/{report}",
                file_format,
            )
            for report, names in contents.items()
        ]
        run_concurrently(spark, write_tasks)


def read_metric(spark: SparkSession, report: str, name: str) -> DataFrame:
    """Read one metric table from a report, sorted in its published order."""
    return read_report(spark, report)[name].orderBy(*metrics.METRICS[name].order())


def video_columns(wanted: Iterable[Metric]) -> list[str]:
    """Return the distinct ``videos`` columns required by the given metrics."""
    return list(
        dict.fromkeys(column for metric in wanted for column in metric.video_columns)
    )


def _build_metric_tables(
    spark: SparkSession, lake: str, wanted: Mapping[str, Metric]
) -> dict[str, DataFrame]:
    tables = {}
    for per_category in {metric.per_category for metric in wanted.values()}:
        metric_group = {
            name: m for name, m in wanted.items() if m.per_category == per_category
        }
        videos = lake_jobs.read_videos(
            spark, lake, video_columns(metric_group.values())
        )
        if per_category:
            totals = metrics.category_tag_totals(
                videos, lake_jobs.read_memberships(spark, lake)
            )
        else:
            totals = metrics.tag_totals(videos)
        if len(metric_group) > 1:
            totals = stage(totals).frame
        tables.update(
            {
                name: m.rows(totals).orderBy(*m.order())
                for name, m in metric_group.items()
            }
        )
    return tables
