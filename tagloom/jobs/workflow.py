"""Orchestrates the three pipeline stages in order: raw, preprocess and metrics.

Each stage reads only the stored output of the previous stage. A marker file records the completed
stages. Starting a stage invalidates that stage and all downstream stages, so partially written or
stale output is never used.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tagloom import filesystem
from tagloom.errors import InputNotReadyError
from tagloom.functions.words import WordRules
from tagloom.jobs import lake, raw, reporting
from tagloom.operators.kmeans import KMeansOptions

STAGES = ("raw", "preprocess", "metrics")

log = logging.getLogger(__name__)


class Workflow:
    """Runs the stages, writing to the ``raw``, ``lake`` and ``reports`` subdirectories."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.raw = f"{base_dir}/raw"
        self.lake = f"{base_dir}/lake"
        self.reports = f"{base_dir}/reports"
        self._marker = f"{base_dir}/_progress.json"

    def finished(self) -> list[str]:
        """Return the stages whose output is complete and up to date."""
        return (filesystem.read_marker(self.spark, self._marker) or {}).get(
            "finished", []
        )

    def run(
        self,
        pages: DataFrame,
        responses: DataFrame,
        rules: WordRules,
        options: KMeansOptions,
        fresh: bool = False,
    ) -> None:
        """Run all stages, or resume an interrupted run at its first unfinished stage unless ``fresh``."""
        finished = self.finished()
        if fresh or "raw" not in finished or STAGES[-1] in finished:
            self.land(pages, responses)
        if "preprocess" not in self.finished():
            self.preprocess(rules, options)
        self.publish()

    def land(self, pages: DataFrame, responses: DataFrame) -> None:
        """Run the raw stage."""
        with self._running("raw"):
            raw.land(pages, responses, self.raw)

    def preprocess(self, rules: WordRules, options: KMeansOptions) -> None:
        """Build the lake from the landed responses."""
        with self._running("preprocess"):
            responses = raw.read_details(self.spark, self.raw)
            lake.build_from_responses(responses, self.lake, rules, options)

    def preprocess_files(
        self, files: DataFrame, rules: WordRules, options: KMeansOptions
    ) -> None:
        """Build the lake from externally landed detail files, skipping the raw stage."""
        with self._running("preprocess", needs_previous=False):
            lake.build_from_files(files, self.lake, rules, options)

    def publish(self, file_format: str = "parquet") -> None:
        """Publish the seven tag reports and the category report."""
        with self._running("metrics"):
            reporting.publish_many(
                self.spark, self.lake, self.reports, file_format=file_format
            )

    def report(
        self,
        metric_names: Sequence[str],
        report_name: str | None = None,
        file_format: str = "parquet",
    ) -> str:
        """Publish one report of the given metrics from the completed lake and return its path."""
        self._require("preprocess")
        return reporting.publish(
            self.spark, self.lake, self.reports, metric_names, report_name, file_format
        )

    def _require(self, stage: str) -> None:
        if stage not in self.finished():
            raise InputNotReadyError(f"the {stage} stage has not finished")

    @contextmanager
    def _running(self, stage: str, needs_previous: bool = True) -> Iterator[None]:
        upstream_stages = STAGES[: STAGES.index(stage)]
        if upstream_stages and needs_previous:
            self._require(upstream_stages[-1])
        finished = self.finished()
        valid_stages = [name for name in finished if name in upstream_stages]
        if valid_stages != finished:
            filesystem.write_marker(
                self.spark, self._marker, {"finished": valid_stages}
            )
        log.info("starting the %s stage", stage)
        yield
        filesystem.write_marker(
            self.spark, self._marker, {"finished": [*valid_stages, stage]}
        )
