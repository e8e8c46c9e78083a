"""Detect documents that contain a benchmark item, either verbatim or paraphrased.

Sliding windows over each text are compared with the items by cosine similarity in a latent
semantic space. Each candidate is then verified with the word-level longest common subsequence
(LCS). A high LCS ratio counts as a leak, and so does a lower one if the item's answer is nearby.
A paraphrase can have any cosine similarity, so every window near an item's answer is also a
candidate. Long items are additionally split into passages so that excerpts are detected too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    floor,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from tagloom.llm import latent_space
from tagloom.llm.batches import rows_to_columns, map_texts, share
from tagloom.llm.hashing import hash_ngrams, tokenize_alphanumeric, slots
from tagloom.llm.latent_space import BLOCK_WORDS, LatentSpace
from tagloom.llm.ragged import RaggedArray, concat_ranges, concat_rowwise
from tagloom.llm.rows import skew_safe_join, sanitize_text
from tagloom.scaling.scratch import stage

LEAKS_SCHEMA = "doc_id long, text_key long, item_id long, cosine double, lcs_share double, answered boolean"

_FALLBACK_ANSWER_WORDS = 3
_ANSWER_SEARCH_WINDOW = 64
_COSINE_BATCH_SIZE = 2**18
_PREFIX_HASH_BITS = 20


@dataclass(frozen=True)
class LeakSettings:
    """Candidate and leak thresholds, and the benchmark size limit for each scan.

    ``excerpt_words`` consecutive words of an item count as a leak regardless of the item's length.
    """

    min_cosine: float = 0.42
    min_lcs_share: float = 0.7
    min_lcs_share_with_answer: float = 0.5
    min_item_words: int = 5
    excerpt_words: int = 50
    bytes_per_scan: int = 16 * 1024 * 1024


class BenchmarkIndex:
    """Search index over one size-bounded chunk of the benchmark."""

    def __init__(self, items: pa.Table, space: LatentSpace, settings: LeakSettings):
        self._space, self._settings = space, settings
        self._ids = items["item_id"].to_pylist()
        self._words = tokenize_alphanumeric(items["text"].combine_chunks()).hashes
        explicit_answers = tokenize_alphanumeric(
            items["answer"].combine_chunks()
        ).hashes
        self._answers = _get_answer_words(explicit_answers, self._words)

        item_indices, starts, lengths = _probes(self._words.lengths, settings)
        self._probes = np.stack([item_indices, starts, lengths], axis=1)
        probe_words = RaggedArray.of_spans(
            self._words.values, self._words.offsets[item_indices] + starts, lengths
        )
        vectors = space.block_vectors(probe_words).sums()
        vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
        # Compare each probe with windows of 2 ** level blocks: about its length, usually shorter.
        levels = np.log2(np.maximum(1.2 * lengths / BLOCK_WORDS, 2)).astype(int)
        # Cosine similarity scales with the square root of the shorter-to-longer length ratio.
        widths = BLOCK_WORDS << levels
        ratios = np.minimum(lengths, widths) / np.maximum(lengths, widths)
        thresholds = (settings.min_cosine * np.sqrt(ratios)).astype(np.float32)
        is_searchable = lengths >= max(settings.min_item_words, 1)
        level_masks = (
            is_searchable & (levels == level)
            for level in range(1, levels.max(initial=0) + 1)
        )
        self._levels = [
            (np.flatnonzero(mask), vectors[mask].T.copy(), thresholds[mask])
            for mask in level_masks
        ]

        # Index the probes by answer prefix length in words, then by prefix hash.
        self._openings: dict[int, dict[int, list[tuple]]] = {}
        self._may_open = np.zeros(2**_PREFIX_HASH_BITS, bool)
        prefix_lengths = np.minimum(
            self._answers.lengths[item_indices], _FALLBACK_ANSWER_WORDS
        )
        for n_words in np.unique(prefix_lengths[is_searchable]).tolist():
            probes = np.flatnonzero(is_searchable & (prefix_lengths == n_words))
            ngrams = hash_ngrams(self._answers.take(item_indices[probes]), n_words)
            prefixes = ngrams.where(ngrams.positions == 0)
            self._may_open[slots(prefixes, _PREFIX_HASH_BITS).values] = True
            probes_by_prefix = self._openings[n_words] = {}
            for prefix, probe in zip(prefixes.values.tolist(), probes.tolist()):
                probes_by_prefix.setdefault(prefix, []).append(
                    (probe, int(levels[probe]))
                )

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield ``row, item_id, cosine, lcs_share, answered``: the best match per text and item."""
        words = tokenize_alphanumeric(texts).hashes
        best_matches = {}
        for row, probe, start, end, cosine in self._candidates(words):
            item, probe_start, length = self._probes[probe].tolist()
            item_words = self._words[item]
            start = max(start - length, 0)
            end = end + length
            probe_words = item_words[probe_start : probe_start + length]
            n_common = lcs_length(probe_words.tolist(), words[row][start:end].tolist())
            if n_common / length >= self._settings.min_lcs_share_with_answer:
                answer = self._answers[item].tobytes()
                answered = (
                    answer in words[row][start : end + _ANSWER_SEARCH_WINDOW].tobytes()
                )
                if answered or n_common / length >= self._settings.min_lcs_share:
                    match = n_common / len(item_words), answered, cosine
                    best_matches[row, item] = max(
                        best_matches.get((row, item), ()), match
                    )
        for (row, item), (lcs_share, answered, cosine) in best_matches.items():
            yield row, self._ids[item], cosine, lcs_share, answered

    def _candidates(self, words: RaggedArray) -> Iterator[tuple]:
        """Yield ``row, probe, start, end, cosine`` for each candidate window.

        A window is a candidate if it is similar to a probe or located near the probe's answer.
        """
        blocks = self._space.block_vectors(words)
        answer_windows = self._answered_windows(words)
        rows, positions = blocks.owners, blocks.positions
        n_remaining = blocks.lengths[rows] - positions
        windows = blocks.values
        for level, (probes, vectors, thresholds) in enumerate(self._levels, start=1):
            windows = _double_window_sums(windows, n_remaining, 2 ** (level - 1))
            if not len(probes):
                continue
            starts = np.flatnonzero(positions % max(2**level // 4, 1) == 0)
            norms = np.sqrt(np.vecdot(windows, windows)) + np.float32(1e-12)
            for batch in np.array_split(
                starts, len(starts) * len(probes) // _COSINE_BATCH_SIZE + 1
            ):
                cosines = windows.take(batch, axis=0) @ vectors
                cosines /= norms[batch, None]
                for hit in np.flatnonzero(cosines >= thresholds).tolist():
                    window = batch[hit // len(probes)]
                    probe = int(probes[hit % len(probes)])
                    start = int(positions[window]) * BLOCK_WORDS
                    end = start + (BLOCK_WORDS << level)
                    yield int(rows[window]), probe, start, end, round(
                        float(cosines.flat[hit]), 3
                    )
            for row, probe, start in answer_windows.get(level, ()):
                window = blocks.offsets[row] + start // BLOCK_WORDS
                cosine = (
                    windows[window]
                    @ vectors[:, probes.searchsorted(probe)]
                    / norms[window]
                )
                yield row, probe, start, start + (BLOCK_WORDS << level), round(
                    float(cosine), 3
                )

    def _answered_windows(self, words: RaggedArray) -> dict[int, set[tuple]]:
        """Return ``row, probe, start`` for the windows near each probe's answer, keyed by level.

        The windows are skipped only if their combined span is below the LCS threshold.
        """
        windows_by_level: dict[int, set[tuple]] = {}
        for row, position, probe, level in self._answer_openings(words):
            item, probe_start, length = self._probes[probe].tolist()
            text, answer = words[row], self._answers[item]
            if text[position : position + len(answer)].tobytes() != answer.tobytes():
                continue
            width = BLOCK_WORDS << level
            stride = BLOCK_WORDS * max(2**level // 4, 1)
            min_start = max(
                position + len(answer) - _ANSWER_SEARCH_WINDOW - length - width, 0
            )
            starts = range(
                min_start + -min_start % stride,
                min(position + length + 1, len(text)),
                stride,
            )
            context = text[max(starts[0] - length, 0) : starts[-1] + width + length]
            probe_words = self._words[item][probe_start : probe_start + length]
            n_common = lcs_length(probe_words.tolist(), context.tolist())
            if n_common / length >= self._settings.min_lcs_share_with_answer:
                windows_by_level.setdefault(level, set()).update(
                    (row, probe, start) for start in starts
                )
        return windows_by_level

    def _answer_openings(self, words: RaggedArray) -> Iterator[tuple]:
        """Yield ``row, position, probe, level`` for each occurrence of a probe's answer prefix."""
        for n_words, probes_by_prefix in self._openings.items():
            ngrams = hash_ngrams(words, n_words)
            hits = np.flatnonzero(
                self._may_open[slots(ngrams, _PREFIX_HASH_BITS).values]
            )
            rows = np.searchsorted(ngrams.offsets, hits, "right") - 1
            columns = rows, hits - ngrams.offsets[rows], ngrams.values[hits]
            for row, position, prefix in zip(*(column.tolist() for column in columns)):
                yield from (
                    (row, position, *probe)
                    for probe in probes_by_prefix.get(prefix, ())
                )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: LeakSettings = LeakSettings(),
    space: LatentSpace | None = None,
) -> DataFrame:
    """Return one ``LEAKS_SCHEMA`` row for each document and benchmark item it contains.

    ``docs`` needs ``doc_id, text`` and ``benchmark`` needs ``item_id, text``. Matching ignores case
    and punctuation. An item's answer comes from its ``answer`` column, falling back to the text
    after ``Answer:`` and then to its last three words. Null texts and items shorter than
    ``min_item_words`` never match. Null and duplicate ids are passed through; ``text_key``
    distinguishes their texts. Other columns are ignored, and the result is empty if either input
    is empty. If ``space`` is omitted, one is fitted on the documents. ``lcs_share`` is relative to
    the full item, even when only an excerpt matched.
    """
    space = space or latent_space.fit(docs)
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_key"), sanitize_text()
    )

    def scan_for_items(items: pa.Table) -> DataFrame:
        index = share(docs.sparkSession, BenchmarkIndex(items, space, settings))

        def search_batch(batch: pa.RecordBatch) -> dict:
            keys = list(zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist()))
            leaks = index.value.leaks(batch["text"])
            return rows_to_columns(
                ((*keys[row], *evidence) for row, *evidence in leaks), LEAKS_SCHEMA
            )

        leaks_df = stage(map_texts(texts, search_batch, LEAKS_SCHEMA)).frame
        index.destroy()
        return leaks_df

    return reduce(
        DataFrame.unionByName,
        map(scan_for_items, _iter_benchmark_chunks(benchmark, settings)),
    )


def report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return ``doc_id, contaminated, n_items``, the max ``lcs_share`` and ``evidence`` per row."""
    evidence = collect_set(struct("item_id", "cosine", "lcs_share", "answered"))
    evidence_df = leaks.groupBy(_row_key("text_key")).agg(
        sort_array(evidence).alias("evidence")
    )
    joined_df = skew_safe_join(
        docs, {"row_key": _row_key(xxhash64("text"))}, stage(evidence_df), "left"
    )
    return joined_df.withColumn("evidence", coalesce("evidence", array())).selectExpr(
        "row.doc_id",
        "size(evidence) > 0 AS contaminated",
        "size(evidence) AS n_items",
        "zeroifnull(array_max(evidence.lcs_share)) AS lcs_share",
        "evidence",
    )


def drop_leaks(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents that contain a benchmark item and return the remaining rows unchanged."""
    contaminated_keys = stage(leaks.select(_row_key("text_key")).distinct())
    clean_df = skew_safe_join(
        docs, {"row_key": _row_key(xxhash64("text"))}, contaminated_keys, "left_anti"
    )
    return clean_df.select("row.*")


def lcs_length(a: list, b: list) -> int:
    """Return the longest common subsequence length, using bit-parallel dynamic programming."""
    position_masks: dict = {}
    for position, word in enumerate(a):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    row = full_mask = (1 << len(a)) - 1
    for match_mask in filter(None, map(position_masks.get, b)):
        matched = row & match_mask
        row = (row + matched | row - matched) & full_mask
    return len(a) - row.bit_count()


def _get_answer_words(explicit_answers: RaggedArray, words: RaggedArray) -> RaggedArray:
    """Return the words of each item's explicit answer, falling back to the item's last words."""
    n_fallback = np.where(
        explicit_answers.lengths, 0, np.minimum(words.lengths, _FALLBACK_ANSWER_WORDS)
    )
    fallback_answers = RaggedArray.of_spans(
        words.values, words.offsets[1:] - n_fallback, n_fallback
    )
    return concat_rowwise([explicit_answers, fallback_answers])


def _probes(lengths: np.ndarray, settings: LeakSettings) -> tuple[np.ndarray, ...]:
    """Return the item index, start word and length of each probe.

    A probe is either a full item or a passage of a long item. An item is long if an excerpt alone
    would not reach ``min_lcs_share``. Passages overlap by half, so any excerpt covers at least
    three quarters of one passage.
    """
    width = settings.excerpt_words
    stride = max(settings.excerpt_words // 2, 1)
    is_long = lengths * settings.min_lcs_share > width
    n_passages = np.where(is_long, -(-(lengths - width) // stride) + 1, 0)
    items = np.arange(len(lengths))
    passage_items = np.repeat(items, n_passages)
    starts = np.minimum(
        concat_ranges(0, n_passages) * stride, lengths[passage_items] - width
    )
    item_probes = items, np.zeros_like(items), lengths
    passage_probes = passage_items, starts, np.full(len(passage_items), width)
    return tuple(map(np.concatenate, zip(item_probes, passage_probes)))


def _double_window_sums(
    windows: np.ndarray, n_remaining: np.ndarray, width: int
) -> np.ndarray:
    """Extend each sliding-window sum to ``2 * width`` blocks, truncated at the end of its text."""
    doubled = np.empty_like(windows)
    np.add(windows[:-width], windows[width:], out=doubled[:-width])
    truncated = np.flatnonzero(n_remaining <= width)
    doubled[truncated] = windows[truncated]
    return doubled


def _iter_benchmark_chunks(
    benchmark: DataFrame, settings: LeakSettings
) -> Iterator[pa.Table]:
    """Yield the deduplicated benchmark items in chunks small enough to broadcast."""
    explicit_answer = col("answer") if "answer" in benchmark.columns else lit(None)
    extracted_answer = regexp_extract("text", r"(?is)\banswer\s*:(.*)", 1)
    answer = coalesce(explicit_answer.cast("string"), extracted_answer).alias("answer")
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text(), answer
    ).distinct()
    # A probe vector uses about as much memory as 256 bytes of text; a word is about six bytes.
    n_probes = 1 + floor(octet_length("text") / (3 * settings.excerpt_words))
    n_bytes = items.agg(F.sum(octet_length("text") + 256 * n_probes)).first()[0] or 0
    n_chunks = n_bytes // settings.bytes_per_scan + 1
    for chunk_id in range(n_chunks):
        yield items.where(
            pmod(xxhash64("item_id", "text"), lit(n_chunks)) == chunk_id
        ).toArrow()


def _row_key(text_key: Column | str) -> Column:
    return xxhash64(col("doc_id").cast("long"), text_key).alias("row_key")
