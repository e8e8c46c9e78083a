"""Helpers for running NumPy code on a DataFrame in bounded batches and aggregating the results."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tagloom.scaling.actions import shuffle_partitions

CHUNK_BYTES = 512 * 1024
ARROW_BATCH_SIZE_CONF = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")

_SUM_SLICE_SIZE = 2**15
_SUM_FAN_IN = 256


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def rows_to_columns(rows: Iterable[tuple], schema: str) -> dict[str, list]:
    """Transpose rows into named columns. The DDL schema may use ``", "`` only between top-level fields."""
    rows = list(rows)
    names = (field.split()[0] for field in schema.split(", "))
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model along with its code. Each worker deserializes it only once."""

    class CloudpickleWrapper:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at a few megabytes, unless already set, and return ``rows``.

    Each batch is copied several times off-heap, and by default can hold 64 MB of text.
    """
    conf_key, max_bytes = ARROW_BATCH_SIZE_CONF
    if rows.sparkSession.conf.get(conf_key, None) is None:
        rows.sparkSession.conf.set(conf_key, max_bytes)
    return rows


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], columns: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``CHUNK_BYTES`` in ``columns``."""
    for batch in batches:
        row_sizes = sum(
            pc.binary_length(batch[name]).fill_null(0).to_numpy() for name in columns
        )
        chunk_ids = (np.cumsum(row_sizes, dtype=np.int64) - row_sizes) // CHUNK_BYTES
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def map_texts(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    schema: str,
    columns: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply ``kernel`` to chunks of rows. Any ``schema`` columns it omits are passed through."""
    output_schema = arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, columns):
            values = dict(zip(chunk.schema.names, chunk.columns)) | kernel(chunk)
            yield pa.RecordBatch.from_pydict(values, output_schema)

    return limit_arrow_batch_size(rows).mapInArrow(map_partition, schema)


def tree_sum(
    rows: DataFrame,
    accumulate_fn: Callable[[Iterator[pa.RecordBatch], np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum the fixed-shape arrays that ``accumulate_fn`` fills in place from each partition's rows.

    The partial sums are merged slice by slice on the executors, in two levels on a large cluster.
    Only the final sum is collected to the driver.
    """
    n_shards = -(-shuffle_partitions(rows.sparkSession) // _SUM_FAN_IN)
    schema = "shard long, start long, piece binary"

    def to_record_batch(shard: int, start: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"shard": [shard], "start": [start], "piece": [values.tobytes()]}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(shape)
        accumulate_fn(batches, partial_sum)
        for start in range(0, partial_sum.size, _SUM_SLICE_SIZE):
            values = partial_sum.ravel()[start : start + _SUM_SLICE_SIZE]
            if values.any():
                yield to_record_batch(
                    TaskContext.get().partitionId() % n_shards, start, values
                )

    def merge_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, encoded in zip(batch["start"].to_pylist(), batch["piece"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(encoded.as_buffer())
        yield from (to_record_batch(0, start, values) for start, values in sums.items())

    slices = limit_arrow_batch_size(rows).mapInArrow(sum_partition, schema)
    if n_shards > 1:
        slices = slices.repartition("shard", "start").mapInArrow(merge_slices, schema)
    total = np.zeros(shape)
    for row in slices.repartition("start").mapInArrow(merge_slices, schema).collect():
        total.ravel()[row.start : row.start + _SUM_SLICE_SIZE] = np.frombuffer(
            row.piece
        )
    return total
