"""Read and write a corpus as entropy-coded token ids, sorted by ``doc_id``.

``PATH/frequencies``      ``id, frequency``: a single table computed over all documents
``PATH/blocks/shard=N``   ``BLOCKS_SCHEMA``: one row per block of whole documents, holding about
                          ``IDS_PER_BLOCK`` token ids

Both are Parquet, so Spark's committer can write them to any store and retried tasks leave no
partial output. A block's ``start`` is its global token offset. Each block, and each checkpoint
within it, needs only the frequency table to decode, so any number of tasks can read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, substring

from tagloom.llm.batches import (
    arrow_schema,
    rows_to_columns,
    limit_arrow_batch_size,
    map_texts,
    share,
    tree_sum,
    iter_text_chunks,
)
from tagloom.llm.ragged import RaggedArray
from tagloom.llm.rans import (
    PRECISION_BITS,
    Checkpoint,
    RansCoder,
    normalize_frequencies,
    ids_crc32,
)
from tagloom.llm.rows import sanitize_text
from tagloom.llm.tokenizing import TextEncoder
from tagloom.scaling.scratch import release_shuffles, stage

IDS_PER_BLOCK = 2**19
_DOCUMENTS_SCHEMA = (
    "shard int, start long, doc_ids array<long>, doc_lengths array<long>"
)
_CHECKPOINT_SCHEMA = "struct<n_ids:int,first_word:int,crc32:long,states:binary>"
_ENCODED_SCHEMA = f"payload binary, checkpoints array<{_CHECKPOINT_SCHEMA}>"
BLOCKS_SCHEMA = f"{_DOCUMENTS_SCHEMA}, {_ENCODED_SCHEMA}"


def write(
    docs: DataFrame,
    path: str,
    tokenizer_json: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write the files to a new ``path``.

    Each row is one document; duplicates are kept. Null text is treated as empty, null ``doc_id``
    values sort first, and ties are ordered by text. Other columns are ignored. An empty input
    writes no blocks.
    """
    spark = docs.sparkSession
    n_symbols = (
        max(*TextEncoder(tokenizer_json).tokenizer.get_vocab().values(), end_id) + 1
    )
    id_dtype = np.min_scalar_type(n_symbols)
    raw_blocks = stage(
        _build_token_blocks(docs, tokenizer_json, end_id, id_dtype, block_ids)
    )
    release_shuffles(spark)

    def count_tokens(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> None:
        for ids in (block for batch in batches for block in batch["ids"]):
            counts += np.bincount(
                np.frombuffer(ids.as_buffer(), id_dtype), minlength=n_symbols
            )

    frequencies = normalize_frequencies(
        tree_sum(raw_blocks.frame.select("ids"), count_tokens, (n_symbols,))
    )
    coder = share(spark, RansCoder(frequencies))

    def encode_blocks(chunk: pa.RecordBatch) -> dict:
        blocks = (np.frombuffer(ids.as_buffer(), id_dtype) for ids in chunk["ids"])
        return rows_to_columns(map(coder.value.encode, blocks), _ENCODED_SCHEMA)

    # One row per shard, so the row count is bounded by the number of shuffle partitions.
    shard_sizes = raw_blocks.frame.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - col("n_ids")
    with_offsets = raw_blocks.frame.join(
        broadcast(shard_sizes.select("shard", shard_offset.alias("before"))), "shard"
    )
    with_offsets = with_offsets.withColumn("start", col("start") + col("before"))
    blocks = map_texts(with_offsets, encode_blocks, BLOCKS_SCHEMA, columns=("ids",))
    blocks.sortWithinPartitions("shard", "start").write.parquet(
        f"{path}/blocks", partitionBy="shard", compression="uncompressed"
    )
    # Write the frequency table last as a commit marker: incomplete output cannot be read.
    used_ids = np.flatnonzero(frequencies)
    frequency_table = pa.table({"id": used_ids, "frequency": frequencies[used_ids]})
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )
    raw_blocks.remove()


def read(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Read ``doc_id, start, n_tokens, ids_crc32`` per document, plus ``ids`` if ``with_ids``.

    All values come from the files, and the checksum is computed from the decoded ids. Corrupt data
    fails the job.
    """
    coder = share(spark, _load_coder(spark, path))
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    schema += ", ids array<int>" if with_ids else ""
    pa_schema = arrow_schema(schema)

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches, ("payload",)):
            for block in chunk.to_pylist():
                checkpoints = (Checkpoint(**fields) for fields in block["checkpoints"])
                ids = np.concatenate(
                    [
                        coder.value.decode(block["payload"], checkpoint)
                        for checkpoint in checkpoints
                    ]
                )
                doc_tokens = RaggedArray.of_lengths(
                    ids.view(np.int32), block["doc_lengths"]
                )
                columns = {
                    "doc_id": block["doc_ids"],
                    "start": block["start"] + doc_tokens.offsets[:-1],
                    "n_tokens": doc_tokens.lengths,
                    "ids_crc32": [
                        ids_crc32(doc_tokens[i]) for i in range(len(doc_tokens))
                    ],
                    "ids": doc_tokens.to_arrow(),
                }
                yield pa.RecordBatch.from_pydict(columns, pa_schema)

    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    return limit_arrow_batch_size(blocks).mapInArrow(decode_blocks, schema)


def read_range(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read the token ids at offsets ``[start, end)`` as rows of ``start, ids``.

    Only checkpoints that overlap the range are decoded, so training can resume from any offset.
    Out-of-range offsets return no ids.
    """
    coder = share(spark, _load_coder(spark, path))
    schema = "start long, ids array<int>"

    def decode_range(chunk: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        for block in chunk.to_pylist():
            offset = block["start"]
            for checkpoint in (Checkpoint(**fields) for fields in block["checkpoints"]):
                local_start = max(start - offset, 0)
                local_end = min(end - offset, checkpoint.n_ids)
                if local_start < local_end:
                    ids = coder.value.decode(block["payload"], checkpoint)
                    yield offset + local_start, ids[local_start:local_end].astype(
                        np.int32
                    )
                offset += checkpoint.n_ids

    block_end = expr(
        "aggregate(checkpoints.n_ids, start, (total, n_ids) -> total + n_ids)"
    )
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(f"{path}/blocks")
    overlapping_blocks = blocks.where((col("start") < end) & (block_end > start))
    return map_texts(
        overlapping_blocks.select("start", "payload", "checkpoints"),
        lambda chunk: rows_to_columns(decode_range(chunk), schema),
        schema,
        columns=("payload",),
    )


def _load_coder(spark: SparkSession, path: str) -> RansCoder:
    table = spark.read.parquet(f"{path}/frequencies").limit(2**PRECISION_BITS).toArrow()
    frequencies = np.bincount(table["id"].to_numpy(), table["frequency"].to_numpy())
    return RansCoder(frequencies.astype(np.int64))


def _build_token_blocks(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    id_dtype: np.dtype,
    block_ids: int,
) -> DataFrame:
    """Build blocks of raw ``ids``, range-partitioned by ``doc_id``. ``start`` is shard-relative."""
    encoder = share(docs.sparkSession, TextEncoder(tokenizer_json))
    schema = f"{_DOCUMENTS_SCHEMA}, n_ids long, ids binary"
    pa_schema = arrow_schema(schema)

    def build_block(
        start: int, doc_ids: list, doc_tokens: list[np.ndarray]
    ) -> pa.RecordBatch:
        end_token = np.array([end_id], np.uint32)
        ids = np.concatenate(
            [part for tokens in doc_tokens for part in (tokens, end_token)]
        ).astype(id_dtype)
        lengths = [len(tokens) + 1 for tokens in doc_tokens]
        row = (
            TaskContext.get().partitionId(),
            start,
            doc_ids,
            lengths,
            len(ids),
            ids.tobytes(),
        )
        return pa.RecordBatch.from_pydict(rows_to_columns([row], schema), pa_schema)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        start, n_ids, doc_ids, doc_tokens = 0, 0, [], []
        for chunk in iter_text_chunks(batches):
            encoded = encoder.value.encode(chunk["text"])
            for i, doc_id in enumerate(chunk["doc_id"].to_pylist()):
                if doc_tokens and n_ids + len(encoded[i]) >= block_ids:
                    yield build_block(start, doc_ids, doc_tokens)
                    start = start + n_ids
                    n_ids = 0
                    doc_ids = []
                    doc_tokens = []
                doc_ids.append(doc_id)
                doc_tokens.append(encoded[i])
                n_ids += len(doc_tokens[-1]) + 1
        if doc_tokens:
            yield build_block(start, doc_ids, doc_tokens)

    sanitized = limit_arrow_batch_size(docs).select(
        col("doc_id").cast("long"), sanitize_text()
    )
    # Adding a text prefix to the range key preserves the sort order and splits a skewed doc_id.
    partitioned = sanitized.repartitionByRange("doc_id", substring("text", 1, 64))
    return partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        tokenize_partition, schema
    )
