"""Dataset readers and writers: Parquet for tables, JSON Lines for raw records."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tagloom.errors import InputNotReadyError, NotATableError
from tagloom.filesystem import ManagedDirectory, list_child_names, exists
from tagloom.scaling.actions import run_concurrently

# Spark's default timestamp format would drop the microseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

_SPARK_FILE_PATTERN = re.compile(
    r"\.?(part-|_SUCCESS|_temporary|__magic|spark-staging)"
)


def replace_table(
    table: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Overwrite a Parquet dataset and return a DataFrame that reads it back."""
    require_replaceable(
        table.sparkSession, path, [partition_by] if partition_by else []
    )
    output_df = table.hint("rebalance", partition_by) if partition_by else table
    output_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    return table.sparkSession.read.schema(table.schema).parquet(path)


def replace_tables(tables_by_path: Mapping[str, DataFrame]) -> None:
    """Overwrite several Parquet datasets concurrently."""
    spark = next(iter(tables_by_path.values())).sparkSession
    run_concurrently(
        spark,
        [partial(replace_table, table, path) for path, table in tables_by_path.items()],
    )


def append_table(chunk: DataFrame, path: str) -> None:
    """Append a chunk to a Parquet dataset as new files."""
    chunk.write.mode("append").parquet(path)


def read_table(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    merge_columns: bool = False,
) -> DataFrame:
    """Read a Parquet dataset, optionally selecting columns. Raw data raises ``NotATableError``.

    ``merge_columns`` enables schema merging across chunks: columns are matched by name and are
    null for chunks that lack them.
    """
    first_entry = next(
        (name for name in list_child_names(spark, path) if name[0] not in "._"), None
    )
    if first_entry is None:
        raise InputNotReadyError(f"no table at {path}")
    if not first_entry.endswith(".parquet") and "=" not in first_entry:
        raise NotATableError(
            f"{path} is not a processed Parquet table: it holds {first_entry}"
        )
    df = spark.read.parquet(path, mergeSchema=merge_columns)
    return df.select(*columns) if columns else df


def replace_records(records_df: DataFrame, path: str) -> None:
    """Overwrite a JSON Lines dataset."""
    require_replaceable(records_df.sparkSession, path)
    records_df.write.mode("overwrite").options(**JSON_OPTIONS).json(path)


def append_records(records_df: DataFrame, path: str) -> None:
    """Append records to a JSON Lines dataset as new files."""
    records_df.write.mode("append").options(**JSON_OPTIONS).json(path)


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines dataset written by this library, failing on malformed records."""
    if not exists(spark, path):
        raise InputNotReadyError(f"no records at {path}")
    return spark.read.schema(schema).options(mode="FAILFAST", **JSON_OPTIONS).json(path)


def require_replaceable(
    spark: SparkSession, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Raise ``NotATableError`` if the directory contains anything other than a Spark dataset."""
    for name in _iter_non_spark_names(spark, path, partition_cols):
        raise NotATableError(
            f"will not replace {path}: {name} is not part of a dataset"
        )


def remove_owned_dataset(directory: ManagedDirectory) -> None:
    """Delete a dataset written by this run, unless non-Spark files have been added to it since."""
    if not any(_iter_non_spark_names(directory.spark, directory.path, ["part"])):
        directory.remove()


def _iter_non_spark_names(
    spark: SparkSession, path: str, partition_cols: Sequence[str]
) -> Iterator[str]:
    """Yield the names of non-Spark entries in a directory and its partition subdirectories."""
    for name in list_child_names(spark, path):
        if "=" in name and name.partition("=")[0] in partition_cols:
            yield from _iter_non_spark_names(spark, f"{path}/{name}", ())
        elif not _SPARK_FILE_PATTERN.match(name):
            yield name
