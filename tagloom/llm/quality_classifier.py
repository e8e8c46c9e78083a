"""Text quality classifier: a support vector machine on Naive Bayes features (NBSVM).

Each n-gram in a text is weighted by its log-count ratio between high- and low-quality texts, and a
linear hinge-loss model is fitted on those vectors (Wang and Manning, "Baselines and bigrams", ACL
2012). Features are n-grams of words and of word shapes. Shapes let the model detect all-caps text,
symbol runs and repeated words even when the words are out of vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, avg, col, xxhash64

from tagloom.llm.batches import (
    limit_arrow_batch_size,
    map_texts,
    share,
    tree_sum,
    iter_text_chunks,
)
from tagloom.llm.hashing import (
    TokenizedTexts,
    mix64,
    hash_ngrams,
    slots,
    tokenize_whitespace,
)
from tagloom.llm.ragged import RaggedArray, concat_rowwise
from tagloom.llm.rows import sanitize_text
from tagloom.llm.svm import (
    SampleLimits,
    SparseVectors,
    sample_per_stratum,
    margins_to_confidence,
    fit_linear_svm,
)
from tagloom.scaling.scratch import stage
from tagloom.scaling.skew import is_broadcastable, skew_join

FEATURE_BITS = 20
WORD_NGRAM_ORDERS = (1, 2)
SHAPE_NGRAM_ORDERS = (1, 2, 3, 4)

# Byte classes for word shapes: digits, uppercase letters and other letters each map to one class.
_BYTE_CLASS = np.arange(256, dtype=np.uint64)
_BYTE_CLASS[ord("0") : ord("9") + 1] = ord("0")
_BYTE_CLASS[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASS[ord("a") : ord("z") + 1] = _BYTE_CLASS[0x80:] = ord("a")


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights per hashed n-gram. Takes 8 MB regardless of corpus size."""

    ratios: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each full text from 0 to 1, where 0.5 or above means high quality."""
        return margins_to_confidence(
            _build_scaled_vectors(extract_binary_features(texts), self.ratios).margins(
                self.weights
            )
        )


def fit(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 4.0,
    sample_limits: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train on the ``doc_id, text`` rows labelled 0 or 1 in ``labels`` (``doc_id, quality``).

    Log-count ratios are computed over all labelled rows; the SVM is fitted on a sample capped by
    ``sample_limits``. Multiple labels for an id are resolved by majority vote. Ties, null ids and
    other label values are dropped. Null text is treated as empty. With no training examples every
    score is 0.5, and with only one class every text is assigned that class.
    """
    votes = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id")
    vote_shares = votes.agg(avg("quality").alias("share")).where("share != 0.5")
    texts = docs.select("doc_id", sanitize_text())
    majority_labels = stage(
        vote_shares.selectExpr("doc_id", "int(share > 0.5) AS label")
    )
    examples = skew_join(texts, majority_labels, ["doc_id"], uses=texts)
    # The examples are read three times, so stage a non-broadcast join to avoid repeating its shuffle.
    examples = examples if is_broadcastable(majority_labels) else stage(examples).frame

    ratios = log_count_ratios(tree_sum(examples, _count_by_class, (2, 2**FEATURE_BITS)))

    def train_svm(sample: pa.Table) -> pa.Table:
        order = np.lexsort([sample["label"].to_numpy(), sample["text_key"].to_numpy()])
        features = RaggedArray.from_arrow(sample["features"].take(order))
        signed_labels = 2 * sample["label"].to_numpy()[order] - 1
        weights = fit_linear_svm(
            _build_scaled_vectors(features, ratios), signed_labels, len(ratios), cost
        )
        return pa.table({"weights": [weights.tobytes()]})

    sample = sample_per_stratum(
        examples.withColumn("stratum", col("label").isNotNull()), sample_limits
    )
    vectors = map_texts(
        sample.select("label", xxhash64("text").alias("text_key"), "text"),
        lambda chunk: {"features": extract_binary_features(chunk["text"]).to_arrow()},
        "label int, text_key long, features array<int>",
    )
    fitted = vectors.groupBy().applyInArrow(train_svm, "weights binary").collect()
    if not fitted:
        return QualityModel(ratios, np.zeros(len(ratios) + 1, np.float32))
    return QualityModel(ratios, np.frombuffer(fitted[0].weights, np.float32))


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` and ``predicted`` (0 or 1) columns, overwriting any with the same names.

    Both depend only on the full text, so duplicate rows get the same result. Null text is scored as
    empty, a score of exactly 0.5 predicts 1, and empty input returns no rows.
    """
    scored = limit_arrow_batch_size(docs).withColumn("score", _score(docs, model))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose text scores at least ``min_score``, without modifying them."""
    return limit_arrow_batch_size(docs).where(_score(docs, model) >= min_score)


def extract_binary_features(texts: pa.Array) -> RaggedArray:
    """Return the distinct hashed word and word-shape n-grams of each text."""
    words = tokenize_whitespace(texts)
    shapes = _compute_word_shapes(words)
    ngrams = [hash_ngrams(words.hashes, n) for n in WORD_NGRAM_ORDERS]
    ngrams += [hash_ngrams(shapes, n) for n in SHAPE_NGRAM_ORDERS]
    return concat_rowwise(
        [slots(hashes, FEATURE_BITS) for hashes in ngrams]
    ).distinct()[0]


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log frequency ratio of class 1 to class 0 from per-class counts.

    Smoothing splits two pseudo-counts per feature in proportion to class size, so unseen features
    have a log ratio of zero.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    negative_freq, positive_freq = counts / totals + 2 / totals.sum()
    return np.log(positive_freq / negative_freq).astype(np.float32)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    shared_model = share(docs.sparkSession, model)

    @arrow_udf("double")
    def quality(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [[], *(shared_model.value.scores(c["text"]) for c in chunks)]
            )
        )

    return quality(sanitize_text())


def _compute_word_shapes(words: TokenizedTexts) -> RaggedArray:
    """Hash each word's first, middle and last byte class and whether it repeats the previous word."""
    data, hashes = words.utf8.values, words.hashes
    repeats_previous = (hashes.values == np.roll(hashes.values, 1)) & (
        hashes.positions > 0
    )
    shapes = repeats_previous.astype(np.uint64)
    for byte_offsets in (
        words.starts,
        (words.starts + words.ends) // 2,
        words.ends - 1,
    ):
        shapes = shapes << 8 | _BYTE_CLASS[data[byte_offsets]]
    return hashes.holding(mix64(shapes))


def _count_by_class(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> None:
    for chunk in iter_text_chunks(batches):
        features = extract_binary_features(chunk["text"])
        labels = np.repeat(chunk["label"].to_numpy(), features.lengths)
        np.add.at(counts.ravel(), labels * counts.shape[1] + features.values, 1.0)


def _build_scaled_vectors(features: RaggedArray, ratios: np.ndarray) -> SparseVectors:
    return SparseVectors.of_unit_length(features, ratios.take(features.values))
