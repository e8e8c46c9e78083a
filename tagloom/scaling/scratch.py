"""Intermediate tables staged in a scratch directory shared by all executors.

Staging a table truncates its lineage, so losing an executor only costs its running tasks. It also
gives the optimizer accurate size statistics, whereas the size estimate after ``checkpoint()``
grows without bound across iterative joins.
"""

from __future__ import annotations

import atexit
import functools
import gc
import shutil
import tempfile
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from dataclasses import dataclass, replace
from typing import Any

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tagloom.errors import SharedDirNotConfiguredError
from tagloom.filesystem import ManagedDirectory
from tagloom.scaling.actions import estimate_task_count

_OBSERVATION_WAIT_SECONDS = 30
# Py4J only notifies the JVM of plans released by Python once per second.
_PY4J_RELEASE_SECONDS = 1.3

_active_scope: ContextVar[ManagedDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


@dataclass(frozen=True)
class StagedTable:
    """A materialized table and the metrics collected while writing it."""

    frame: DataFrame
    n_rows: int
    column_bytes: Mapping[str, int]
    measures: dict[str, Any]
    folder: ManagedDirectory
    # Whether shuffle joins against this table use a shuffled hash join instead of sort-merge.
    hash_join: bool = False

    @property
    def n_bytes(self) -> int:
        """Estimated in-memory size of the table, in bytes."""
        return sum(self.column_bytes.values())

    @property
    def n_tasks(self) -> int:
        """Number of tasks to use for work that scales with this table's size."""
        return estimate_task_count(self.frame.sparkSession, self.n_bytes)

    def spread(self, *keys: str) -> DataFrame:
        """Repartition for compute-heavy work, where Spark's size-based default gives too few tasks."""
        return self.frame.repartition(self.n_tasks, *keys)

    def where(self, condition: str) -> StagedTable:
        """Filter the rows. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.where(condition))

    def distinct(self) -> StagedTable:
        """Deduplicate the rows. The measured size remains an upper bound."""
        return replace(self, frame=self.frame.distinct())

    def select(self, *columns: str) -> StagedTable:
        """Select the given columns and their size estimates."""
        sizes = {name: self.column_bytes[name] for name in columns}
        return replace(self, frame=self.frame.select(*columns), column_bytes=sizes)

    def renamed(self, **new_names: str) -> StagedTable:
        """Return the table with the given columns renamed."""
        sizes = {
            new_names.get(name, name): size for name, size in self.column_bytes.items()
        }
        return replace(
            self, frame=self.frame.withColumnsRenamed(new_names), column_bytes=sizes
        )

    def remove(self) -> None:
        """Delete the table's files. The table must not be read afterwards."""
        self.folder.remove()


def stage(
    frame: DataFrame, read_with: SparkSession | None = None, **measures: Column
) -> StagedTable:
    """Materialize a DataFrame in the shared scratch directory.

    The row count, estimated in-memory size and given aggregates are collected during the write.
    ``read_with`` reads the table back in another session, e.g. outside a streaming query's session.
    """
    spark = read_with or frame.sparkSession
    scope = _active_scope.get()
    table_dir = ManagedDirectory(
        spark, scope.path if scope else get_scratch_root(spark), "table"
    )
    size_exprs = (
        f"zeroifnull(sum({_estimate_size_sql(f'`{f.name}`', f.dataType)}))"
        for f in frame.schema
    )
    aggregates = [
        F.expr("count(*) AS n_rows"),
        F.expr(f"array({', '.join(size_exprs)}) AS column_bytes"),
        *(measure.alias(name) for name, measure in measures.items()),
    ]
    observation = Observation()
    frame.observe(observation, *aggregates).write.parquet(
        table_dir.path, compression="zstd"
    )
    staged_df = spark.read.schema(frame.schema).parquet(table_dir.path)
    metrics = _awaited(observation) or staged_df.agg(*aggregates).first().asDict()
    column_bytes = dict(zip(frame.columns, metrics.pop("column_bytes")))
    return StagedTable(
        staged_df, metrics.pop("n_rows"), column_bytes, metrics, table_dir
    )


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables staged in the block on success. The block must store its results first."""
    scope_dir = ManagedDirectory(spark, get_scratch_root(spark), "scratch")
    token = _active_scope.set(scope_dir)
    try:
        yield
    finally:
        _active_scope.reset(token)
    scope_dir.remove()


def release_shuffles(spark: SparkSession) -> None:
    """Trigger garbage collection to free finished shuffles' files, which Spark keeps until then."""
    jvm_gc = spark._jvm.System.gc

    def run_jvm_gc() -> None:
        with suppress(Py4JError):
            jvm_gc()

    gc.collect()
    timer = threading.Timer(_PY4J_RELEASE_SECONDS, run_jvm_gc)
    timer.daemon = True
    timer.start()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused scratch path, for use when the caller specified no output path."""
    return ManagedDirectory(spark, get_scratch_root(spark), label).path


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root under ``spark.checkpoint.dir``, which is optional only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/tagloom-{sc.applicationId}"
    if sc.master.partition("[")[0] != "local":
        raise SharedDirNotConfiguredError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_root()


def _awaited(observation: Observation) -> dict[str, Any]:
    """Wait for the observed metrics, returning an empty dict on timeout.

    Metrics are delivered through Spark's listener bus, which may drop events.
    """
    metrics: dict[str, Any] = {}
    thread = threading.Thread(
        target=lambda: metrics.update(observation.get), daemon=True
    )
    thread.start()
    thread.join(_OBSERVATION_WAIT_SECONDS)
    return dict(metrics)


@functools.cache
def _get_local_scratch_root() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tagloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"


def _estimate_size_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16 + zeroifnull(octet_length({expr}))"
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimate_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size = _estimate_size_sql("element", data_type.elementType)
        if "element" not in element_size:
            return (
                f"16 + zeroifnull(array_size({expr})) * CAST({element_size} AS BIGINT)"
            )
        return f"16 + zeroifnull(aggregate({expr}, 0L, (total, element) -> total + {element_size}))"
    return "8"
