"""Find records with duplicate keys among billions of hashed records.

Most keys in a corpus are unique, so records are shuffled as packed arrays and only duplicates are
expanded into rows. When a task sees a key several times, it sends one record to the key's bucket
and salts the rest across all buckets, flagging them all as duplicates. This avoids skew from hot
keys.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tagloom.llm.batches import arrow_schema, limit_arrow_batch_size, iter_text_chunks
from tagloom.llm.hashing import mix64
from tagloom.scaling.actions import shuffle_partitions

ColumnArrays = dict[str, np.ndarray]

RECORDS_PER_BUCKET = 500_000
# Above this many buckets, each packed row would hold too few records, so shuffle in two stages.
MAX_FAN_OUT = 8192

_RECORDS_PER_FLUSH = 1_000_000
_ALONE, _STANDS_FOR_OTHERS, _FOLLOWS = range(3)


def find_duplicate_key_records(
    docs: DataFrame,
    kernel: Callable[[pa.RecordBatch], ColumnArrays],
    schema: str,
    n_expected: int,
) -> DataFrame:
    """Extract numeric records from ``doc_id, text`` with ``kernel``; keep those with duplicate keys.

    ``schema`` must start with the key, a bigint hash, and include ``doc_id``. ``n_expected`` is
    the estimated total record count, used to choose the number of buckets.
    """
    record_schema = arrow_schema(schema)
    dtypes = {field.name: np.dtype(str(field.type)) for field in record_schema} | {
        "role": np.uint8
    }
    key = record_schema.names[0]
    n_buckets = max(
        shuffle_partitions(docs.sparkSession), n_expected // RECORDS_PER_BUCKET
    )
    n_first_stage_buckets = (
        n_buckets if n_buckets <= MAX_FAN_OUT else math.isqrt(n_buckets)
    )

    def assign_buckets(records: ColumnArrays) -> np.ndarray:
        salt = mix64(records["doc_id"].view(np.uint64)).view(np.int64)
        return (records[key] + salt * (records["role"] == _FOLLOWS)) % n_buckets

    def extract_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_batches(map(kernel, iter_text_chunks(batches))):
            records["role"] = _classify_key_occurrences(records[key])
            yield _pack_records(
                records, assign_buckets(records) % n_first_stage_buckets, dtypes
            )

    def rebucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _coalesce_batches(
            _unpack_records(chunk, dtypes) for chunk in iter_text_chunks(batches, [key])
        ):
            yield _pack_records(records, assign_buckets(records), dtypes)

    def select_duplicates(packed: pa.Table) -> pa.Table:
        records = _unpack_records(packed, dtypes)
        is_duplicate = (records.pop("role") != _ALONE) | (
            _classify_key_occurrences(records[key]) != _ALONE
        )
        return pa.table(
            {name: values[is_duplicate] for name, values in records.items()}
        )

    packed_schema = ", ".join(["bucket long", *(f"{name} binary" for name in dtypes)])
    # A record's role depends on the rest of its batch. Sort so that task retries are deterministic.
    packed_df = (
        limit_arrow_batch_size(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(extract_and_pack, packed_schema)
    )
    if n_first_stage_buckets < n_buckets:
        first_stage_df = packed_df.repartition(
            n_first_stage_buckets, "bucket"
        ).sortWithinPartitions("bucket")
        packed_df = first_stage_df.mapInArrow(rebucket, packed_schema)
    return packed_df.groupBy("bucket").applyInArrow(select_duplicates, schema)


def _classify_key_occurrences(keys: np.ndarray) -> np.ndarray:
    """Label each key as unique, the first occurrence of a duplicate, or a later occurrence."""
    order = np.argsort(keys)
    sorted_keys = keys[order]
    starts = np.flatnonzero(np.diff(sorted_keys, prepend=sorted_keys[:1] + 1))
    has_duplicates = np.diff(starts, append=len(keys)) > 1
    roles = np.full(len(keys), _FOLLOWS, np.uint8)
    roles[np.minimum.reduceat(order, starts)] = np.where(
        has_duplicates, _STANDS_FOR_OTHERS, _ALONE
    )
    return roles


def _coalesce_batches(parts: Iterable[ColumnArrays]) -> Iterator[ColumnArrays]:
    """Concatenate consecutive parts into batches of about ``_RECORDS_PER_FLUSH`` records."""

    def concat_pending() -> ColumnArrays:
        return {
            name: np.concatenate([part[name] for part in pending])
            for name in pending[0]
        }

    pending: list[ColumnArrays] = []
    for part in parts:
        pending.append(part)
        if sum(len(part["doc_id"]) for part in pending) >= _RECORDS_PER_FLUSH:
            yield concat_pending()
            pending = []
    if pending:
        yield concat_pending()


def _pack_records(
    records: ColumnArrays, buckets: np.ndarray, dtypes: dict
) -> pa.RecordBatch:
    """Pack records into one row per bucket, serializing each column as a single binary value."""
    order = np.argsort(buckets, kind="stable")
    bucket_ids, starts = np.unique(buckets[order], return_index=True)
    columns = {"bucket": bucket_ids}
    for name, dtype in dtypes.items():
        values = records[name].astype(dtype)[order]
        offsets = (np.append(starts, len(order)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(bucket_ids), buffers)
    return pa.record_batch(columns)


def _unpack_records(packed: pa.Table | pa.RecordBatch, dtypes: dict) -> ColumnArrays:
    return {
        name: np.frombuffer(b"".join(packed[name].to_pylist()), dtype)
        for name, dtype in dtypes.items()
    }
