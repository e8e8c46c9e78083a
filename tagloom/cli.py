"""Command-line interface for the pipeline stages: ``python -m tagloom STAGE ...``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tagloom.errors import TagloomError
from tagloom.functions.words import DEFAULT_KEYWORD
from tagloom.jobs import reporting
from tagloom.jobs.workflow import Workflow
from tagloom.operators.kmeans import KMeansOptions
from tagloom.operators.metrics import CATEGORY_METRICS, METRICS
from tagloom.session import build_session
from tagloom.sources import landed_files
from tagloom.sources.reports import FORMAT_OPTIONS
from tagloom.sources.tables import load, load_word_rules


def main(argv: Sequence[str] | None = None) -> None:
    """Run one stage or all stages, and print the output path."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        print(args.run(Workflow(spark, args.out), args))
    except TagloomError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run_raw(workflow: Workflow, args: argparse.Namespace) -> str:
    workflow.land(*_load_api_responses(workflow.spark, args))
    return workflow.raw


def _run_preprocess(workflow: Workflow, args: argparse.Namespace) -> str:
    if args.files:
        files = landed_files.read_folder(workflow.spark, args.files)
        workflow.preprocess_files(files, *_load_fit_settings(workflow.spark, args))
    else:
        workflow.preprocess(*_load_fit_settings(workflow.spark, args))
    return workflow.lake


def _run_metrics(workflow: Workflow, args: argparse.Namespace) -> str:
    if args.metrics:
        return workflow.report(args.metrics, args.name, args.format)
    workflow.publish(args.format)
    return workflow.reports


def _run_classify(workflow: Workflow, args: argparse.Namespace) -> str:
    return workflow.report(
        list(CATEGORY_METRICS), reporting.CATEGORY_REPORT, args.format
    )


def _run_all(workflow: Workflow, args: argparse.Namespace) -> str:
    spark = workflow.spark
    workflow.run(
        *_load_api_responses(spark, args),
        *_load_fit_settings(spark, args),
        fresh=args.fresh,
    )
    return workflow.reports


def _load_api_responses(spark: SparkSession, args: argparse.Namespace) -> tuple:
    return load(spark, args.data, "search_pages"), load(
        spark, args.data, "video_responses"
    )


def _load_fit_settings(spark: SparkSession, args: argparse.Namespace) -> tuple:
    return load_word_rules(spark, args.data, args.keyword), KMeansOptions(
        args.k, args.seed
    )


def _build_parser() -> argparse.ArgumentParser:
    out_args, data_args, fit_args, report_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    out_args.add_argument(
        "--out", required=True, help="folder for raw/, lake/ and reports/"
    )
    data_args.add_argument("--data", required=True, help="folder of the input tables")
    fit_args.add_argument(
        "--keyword", default=DEFAULT_KEYWORD, help="word to leave out of clustering"
    )
    fit_args.add_argument(
        "--k", type=int, default=KMeansOptions.k, help="number of categories"
    )
    fit_args.add_argument("--seed", type=int, default=KMeansOptions.seed)
    report_args.add_argument("--format", choices=FORMAT_OPTIONS, default="parquet")

    parser = argparse.ArgumentParser(
        prog="tagloom", description="Video tag analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="STAGE")

    def add_stage(
        name: str, handler, help_text: str, *parents: argparse.ArgumentParser
    ):
        subparser = subparsers.add_parser(
            name, help=help_text, parents=[out_args, *parents]
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_stage(
        "raw", _run_raw, "land search pages and their video details as JSON", data_args
    )
    preprocess_parser = add_stage(
        "preprocess", _run_preprocess, "build the categorized lake", data_args, fit_args
    )
    preprocess_parser.add_argument(
        "--files", help="folder of detail files, in place of the raw stage"
    )
    metrics_parser = add_stage(
        "metrics", _run_metrics, "publish the named metrics, or all", report_args
    )
    metrics_parser.add_argument(
        "metrics", nargs="*", metavar="METRIC", help=", ".join(METRICS)
    )
    metrics_parser.add_argument(
        "--name", help="the report's name; by default that of its last metric"
    )
    add_stage(
        "classify",
        _run_classify,
        "publish the six category metrics as one report",
        report_args,
    )
    all_parser = add_stage(
        "all", _run_all, "run all stages, going on after a stop", data_args, fit_args
    )
    all_parser.add_argument(
        "--fresh", action="store_true", help="start over even after a stop"
    )
    return parser
