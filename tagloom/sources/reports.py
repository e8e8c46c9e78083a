"""Read and write reports: a directory with one sorted table per metric, plus a manifest.

The manifest defines which tables belong to the report. It is cleared while tables are being
written, so readers never see a mix of two report versions or a stale table from an earlier one.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagloom import filesystem
from tagloom.errors import InputNotReadyError
from tagloom.filesystem import ManagedDirectory
from tagloom.scaling.actions import run_concurrently
from tagloom.sources.datasets import remove_owned_dataset, require_replaceable

# CSV is for spreadsheets. An empty field is null, and a quoted empty field is an empty string.
FORMAT_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}
# By default, the CSV reader would also parse empty strings as null.
_READ_OPTIONS = {"nullValue": "\uffff\uffff"}
_MANIFEST_FILE = "_report.json"

log = logging.getLogger(__name__)


def write_report(
    tables: Mapping[str, DataFrame], path: str, file_format: str = "parquet"
) -> None:
    """Publish the tables as a report, replacing any existing one and preserving row order.

    Stale tables from the previous report are deleted if this run wrote them. Those from other runs
    stay on disk but are excluded from the report, and are listed in a warning and under
    ``leftovers`` in the manifest.
    """
    spark = next(iter(tables.values())).sparkSession
    options = FORMAT_OPTIONS[file_format]
    for name in tables:
        require_replaceable(spark, f"{path}/{name}")
    current_dirs = [ManagedDirectory.claim(spark, f"{path}/{name}") for name in tables]

    def write_table(name: str) -> None:
        tables[name].write.save(f"{path}/{name}", file_format, "overwrite", **options)

    manifest_path = f"{path}/{_MANIFEST_FILE}"
    if filesystem.exists(spark, manifest_path):
        filesystem.write_marker(spark, manifest_path, {})
    run_concurrently(spark, [partial(write_table, name) for name in tables])
    for owned_dir in ManagedDirectory.claimed_below(spark, path):
        if owned_dir not in current_dirs:
            remove_owned_dataset(owned_dir)
    existing_names = (
        name for name in filesystem.list_child_names(spark, path) if name[0] not in "._"
    )
    leftovers = sorted(set(existing_names) - set(tables))
    if leftovers:
        log.warning(
            "%s also holds %s, which this report does not need",
            path,
            ", ".join(leftovers),
        )
    schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
    manifest = {"format": file_format, "tables": schemas, "leftovers": leftovers}
    filesystem.write_marker(spark, manifest_path, manifest)


def read_report(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read a published report's tables, keyed by name."""
    manifest = filesystem.read_marker(spark, f"{path}/{_MANIFEST_FILE}")
    if not manifest:
        raise InputNotReadyError(f"no finished report at {path}")
    file_format = manifest["format"]
    reader = spark.read.format(file_format).options(
        **FORMAT_OPTIONS[file_format], **_READ_OPTIONS
    )
    return {
        name: reader.schema(StructType.fromJson(schema)).load(f"{path}/{name}")
        for name, schema in manifest["tables"].items()
    }
