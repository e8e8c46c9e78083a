"""Parquet tables that support upserts and deletes by key.

A table is partitioned by day if it has a date column, otherwise by a hash of its first key. A batch
reads only the affected partitions and writes only the changed rows, to new directories
``version=N/part=P``. A single commit marker then makes the batch visible in all tables atomically.
A job that fails before committing leaves the tables unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, unix_date, xxhash64, zeroifnull
from pyspark.sql.types import DateType, StructType

from tagloom import filesystem
from tagloom.errors import InputNotReadyError
from tagloom.filesystem import ManagedDirectory
from tagloom.functions.times import utc_date
from tagloom.scaling.actions import (
    collect_bounded,
    run_concurrently,
    shuffle_partitions,
)
from tagloom.scaling.ranking import first_per_group
from tagloom.scaling.scratch import StagedTable, stage
from tagloom.scaling.skew import broadcast_if_small, skew_join
from tagloom.sources.datasets import replace_table

MAX_VERSIONS = 16
MAX_PARTITIONS = 1_000_000

# Maps each partition to its versions: the base version first, then the subsequent deltas.
PartitionMap = Mapping[str, list[int]]


@dataclass(frozen=True)
class KeySpec:
    """A table's key columns and the optional date or timestamp column for daily partitioning.

    The ``by_day`` value must not change for a given key. A table without key columns is fully
    overwritten by each change.
    """

    keys: Sequence[str] = ()
    by_day: str | None = None

    @property
    def part_column(self) -> str | None:
        """The column that determines a row's partition."""
        return self.by_day or next(iter(self.keys), None)


def build_deletes(keys_df: DataFrame) -> DataFrame:
    """Build tombstone records that delete the rows with the given keys."""
    return keys_df.withColumn("deleted", lit(True))


class KeyedTables:
    """A directory of tables that are committed together. Supports only one writer at a time.

    A partition is compacted after ``max_versions`` batches have written to it, which keeps reads
    cheap. The number of hash buckets is fixed at creation time, based on the cluster size.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        key_specs: Mapping[str, KeySpec],
        max_versions: int = MAX_VERSIONS,
    ):
        self.spark = spark
        self.folder = base_dir
        self._layouts = key_specs
        self._max_versions = max_versions
        self._marker = f"{base_dir}/_current.json"
        self._current = filesystem.read_marker(spark, self._marker) or {
            "version": 0,
            "batch_id": None,
            "n_buckets": min(
                shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism
            ),
            "tables": {},
        }

    @property
    def n_commits(self) -> int:
        """Number of committed batches."""
        return self._current["version"]

    def exists(self, name: str) -> bool:
        """Return whether any batch has been committed to the table."""
        return name in self._current["tables"]

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, as can happen after a restart."""
        last_batch_id = self._current["batch_id"]
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self, name: str, matching: StagedTable | None = None) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the DataFrame.

        If ``matching`` is given, the table is semi-joined to it on the key columns they share. It
        must include the table's ``part_column``, which is used for partition pruning.
        """
        partitions = self._parts(name)
        if matching is None:
            return self._merged(name, partitions).drop("deleted")

        keys = self._layouts[name].keys
        requested_partitions = self._parts_of(name, matching.frame)
        partitions_to_scan = {
            part: versions
            for part, versions in partitions.items()
            if part in requested_partitions
        }
        df = self._scan(name, partitions_to_scan)
        join_keys = [key for key in keys if key in matching.frame.columns]
        if len(join_keys) == len(keys):
            df = df.join(
                broadcast_if_small(matching.select(*join_keys)), join_keys, "left_semi"
            )
        else:
            df = skew_join(
                df,
                matching.select(*join_keys).distinct(),
                join_keys,
                "left_semi",
                uses=df,
            )
        if any(len(versions) > 1 for versions in partitions_to_scan.values()):
            df = first_per_group(df, keys, [desc("version")])
        return df.where("deleted IS NULL").drop("deleted", "version")

    def unseen(self, name: str, incoming: StagedTable) -> DataFrame:
        """Return rows whose keys are not in the table. Input must be distinct, with non-null keys."""
        if not self.exists(name):
            return incoming.frame
        keys = list(self._layouts[name].keys)
        return stage(
            incoming.frame.join(self.read(name, incoming), keys, "left_anti")
        ).frame

    def incremented(self, name: str, increments_df: DataFrame) -> DataFrame:
        """Build upserts that add the increments (one row per key) to a table of running totals."""
        if not self.exists(name):
            return increments_df
        keys = self._layouts[name].keys
        staged = stage(increments_df)
        sums = (
            F.sum(column).alias(column)
            for column in increments_df.columns
            if column not in keys
        )
        return (
            staged.frame.unionByName(self.read(name, staged)).groupBy(*keys).agg(*sums)
        )

    def commit(
        self,
        changes: Mapping[str, DataFrame],
        batch_id: int | None = None,
        erase: bool = False,
    ) -> None:
        """Atomically apply changes, at most one row per key, to all the named tables.

        With ``erase``, the affected partitions are compacted, so that no active file still
        contains a deleted row.
        """
        write_tasks = [
            partial(self._write, name, df, erase) for name, df in changes.items()
        ]
        table_metadata = dict(zip(changes, run_concurrently(self.spark, write_tasks)))
        new_state = self._current | {
            "version": self.n_commits + 1,
            "batch_id": self._current["batch_id"] if batch_id is None else batch_id,
            "tables": self._current["tables"] | table_metadata,
        }
        filesystem.write_marker(self.spark, self._marker, new_state)
        self._current = new_state
        for name in changes:
            active_paths = self._folders_in_use(name)
            for owned_dir in ManagedDirectory.claimed_below(
                self.spark, f"{self.folder}/{name}"
            ):
                owned_dir.is_spent = owned_dir.path not in active_paths

    def superseded_folders(self) -> list[str]:
        """List partition directories the current snapshot does not reference, from any run."""
        return sorted(
            path
            for name in self._current["tables"]
            for path in set(self._paths(name, self._on_disk(name)))
            - self._folders_in_use(name)
        )

    def everything_stored(self, name: str) -> DataFrame:
        """Read all of a table's rows still in storage, including superseded ones, with versions."""
        return (
            self._scan(name, self._on_disk(name))
            .where("deleted IS NULL")
            .drop("deleted")
        )

    def _write(self, name: str, df: DataFrame, erase: bool) -> dict[str, Any]:
        version = self.n_commits + 1
        if "deleted" not in df.columns:
            df = df.withColumn("deleted", lit(None).cast("boolean"))
        schema, partitions = df.schema.jsonValue(), {}
        if self.exists(name) and self._layouts[name].keys:
            schema, partitions = self._current["tables"][name]["schema"], dict(
                self._parts(name)
            )

        to_compact = {
            part
            for part, versions in partitions.items()
            if len(versions) >= self._max_versions
        }
        to_compact |= (
            self._parts_of(name, df) & partitions.keys()
            if erase and partitions
            else set()
        )
        if to_compact:
            should_compact = self._part(name, df).isin(*map(int, to_compact))
            compacted_df = self._merged(
                name,
                {part: partitions.pop(part) for part in to_compact},
                df.where(should_compact),
            )
            df = compacted_df.unionByName(
                df.where(~should_compact), allowMissingColumns=True
            )

        path = f"{self.folder}/{name}/version={version}"
        owned_dir = ManagedDirectory.claim(self.spark, path)
        replace_table(
            df.withColumn("part", self._part(name, df)), path, partition_by="part"
        )
        for part in _extract_suffixes(
            filesystem.list_child_names(self.spark, path), "part="
        ):
            partitions[part] = [*partitions.get(part, []), version]
            if owned_dir:
                owned_dir.claim_child(f"part={part}")
        return {"schema": schema, "parts": partitions}

    def _merged(
        self, name: str, partitions: PartitionMap, pending_df: DataFrame | None = None
    ) -> DataFrame:
        """Merge base versions and deltas into the partitions' current rows.

        Only the deltas are sorted. Changed keys are removed from the base with an anti join.
        """
        base_df = self._scan(
            name, {part: versions[:1] for part, versions in partitions.items()}
        )
        if pending_df is not None or any(
            len(versions) > 1 for versions in partitions.values()
        ):
            changes_df = self._scan(
                name, {part: versions[1:] for part, versions in partitions.items()}
            )
            if pending_df is not None:
                pending_df = pending_df.withColumn("version", lit(self.n_commits + 1))
                changes_df = changes_df.unionByName(
                    pending_df, allowMissingColumns=True
                )
            keys = self._layouts[name].keys
            changed_keys_df = changes_df.select(
                *(col(key).alias(f"changed_{key}") for key in keys)
            )
            join_condition = [
                col(key).eqNullSafe(col(f"changed_{key}")) for key in keys
            ]
            latest_df = first_per_group(changes_df, keys, [desc("version")])
            base_df = base_df.join(
                changed_keys_df, join_condition, "left_anti"
            ).unionByName(latest_df)
        return base_df.where("deleted IS NULL").drop("version")

    def _scan(self, name: str, partitions: PartitionMap) -> DataFrame:
        schema = StructType.fromJson(self._current["tables"][name]["schema"]).add(
            "version", "long"
        )
        paths = self._paths(name, partitions)
        if not paths:
            null_cols = (
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            )
            return self.spark.range(0).select(*null_cols)
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.folder}/{name}"
        )
        return reader.parquet(*paths).drop("part")

    def _part(self, name: str, df: DataFrame) -> Column:
        key_spec = self._layouts[name]
        if key_spec.by_day:
            is_date = isinstance(df.schema[key_spec.by_day].dataType, DateType)
            day = col(key_spec.by_day) if is_date else utc_date(col(key_spec.by_day))
            return zeroifnull(unix_date(day))
        if key_spec.keys:
            key = col(key_spec.part_column).cast("string")
            return pmod(xxhash64(key), lit(self._current["n_buckets"]))
        return lit(0)

    def _parts_of(self, name: str, df: DataFrame) -> set[str]:
        partitions_df = df.select(self._part(name, df).cast("string")).distinct()
        return {
            part for (part,) in collect_bounded(partitions_df, MAX_PARTITIONS, "parts")
        }

    def _parts(self, name: str) -> PartitionMap:
        if not self.exists(name):
            raise InputNotReadyError(f"no table {name} in {self.folder}")
        return self._current["tables"][name]["parts"]

    def _on_disk(self, name: str) -> PartitionMap:
        table_dir = f"{self.folder}/{name}"
        partitions = {}
        for version in _extract_suffixes(
            filesystem.list_child_names(self.spark, table_dir), "version="
        ):
            child_names = filesystem.list_child_names(
                self.spark, f"{table_dir}/version={version}"
            )
            for part in _extract_suffixes(child_names, "part="):
                partitions.setdefault(part, []).append(int(version))
        return partitions

    def _paths(self, name: str, partitions: PartitionMap) -> list[str]:
        return [
            f"{self.folder}/{name}/version={version}/part={part}"
            for part, versions in partitions.items()
            for version in versions
        ]

    def _folders_in_use(self, name: str) -> set[str]:
        paths = self._paths(name, self._parts(name))
        return {*paths, *(path.rpartition("/")[0] for path in paths)}


def _extract_suffixes(names: Iterable[str], prefix: str) -> list[str]:
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]
