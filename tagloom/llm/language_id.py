"""Two-stage language identification.

One-vs-rest classifiers first predict the language family. One-vs-one classifiers then vote on the
language within that family, so closely related languages are distinguished by a model trained on
only that pair. All classifiers are linear SVMs over byte n-gram and word features.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    col,
    explode,
    lit,
    sequence,
    when,
    xxhash64,
)

from tagloom.errors import ParameterTooLargeError
from tagloom.llm.batches import (
    limit_arrow_batch_size,
    map_texts,
    share,
    iter_text_chunks,
)
from tagloom.llm.hashing import tokenize_alphanumeric, slots
from tagloom.llm.ragged import RaggedArray, concat_rowwise
from tagloom.llm.rows import sanitize_text
from tagloom.llm.svm import (
    SampleLimits,
    SparseVectors,
    sample_per_stratum,
    margins_to_confidence,
    fit_linear_svm,
)
from tagloom.scaling.actions import collect_bounded

UNDETERMINED = "und"
FEATURE_BITS = 16
BYTE_ORDERS = (2, 4)
MAX_CLASSIFIERS = 512

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo-aryan": ("bn", "hi", "mr", "ne", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "tr", "uz"),
}

# The languages in a binary classifier's positive class and negative class, respectively.
BinaryTask = tuple[tuple[str, ...], tuple[str, ...]]


@dataclass(frozen=True)
class LanguageModel:
    """Trained languages grouped by family, with 256 KB of weights per binary classifier."""

    families: list[tuple[str, ...]]
    machines: dict[BinaryTask, np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the predicted language and score for each full text.

        The score is the family confidence multiplied by the within-family confidence.
        """
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return languages, scores
        vectors = vectorize_texts(texts)
        tasks = _build_family_tasks(self.families)
        margins = np.stack([vectors.margins(self.machines[task]) for task in tasks])
        for family_idx, family in enumerate(self.families):
            rows = np.flatnonzero(margins.argmax(axis=0) == family_idx)
            language_idx, confidence = self._vote(family, vectors.take(rows))
            languages[rows] = np.array(family, object)[language_idx]
            scores[rows] = margins_to_confidence(margins[family_idx, rows]) * confidence
        return languages, scores

    def _vote(
        self, family: tuple[str, ...], vectors: SparseVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select a language by one-vs-one voting, breaking ties by mean confidence.

        Return its index in ``family`` and its lowest pairwise confidence.
        """
        pair_scores = np.ones((len(vectors.features), len(family), len(family)))
        for a, b in combinations(range(len(family)), 2):
            confidence = margins_to_confidence(
                vectors.margins(self.machines[(family[a],), (family[b],)])
            )
            pair_scores[:, a, b], pair_scores[:, b, a] = confidence, 1 - confidence
        best_idx = ((pair_scores > 0.5).sum(axis=2) + pair_scores.mean(axis=2)).argmax(
            axis=1
        )
        return best_idx, pair_scores[np.arange(len(best_idx)), best_idx].min(axis=1)


def fit(
    docs: DataFrame,
    families: Mapping[str, tuple[str, ...]] = FAMILIES,
    cost: float = 1.0,
    sample_limits: SampleLimits = SampleLimits(rows=8_000, text_bytes=8 * 1024 * 1024),
) -> LanguageModel:
    """Train on the ``doc_id, text, lang`` rows that have a label and contain a letter.

    ``sample_limits`` is split evenly across languages so that a majority language cannot dominate
    the sample. Each classifier is fitted independently on an executor. Raises an error if more than
    ``MAX_CLASSIFIERS`` classifiers are required.
    """
    examples = docs.where(col("lang").isNotNull() & _has_letter())
    examples = examples.select("doc_id", sanitize_text(), col("lang").alias("stratum"))
    language_rows = collect_bounded(
        examples.select("stratum").distinct(), MAX_CLASSIFIERS, "languages"
    )
    family_groups = _group_by_family(
        sorted(row.stratum for row in language_rows), families
    )
    pairwise_tasks = [
        ((a,), (b,)) for family in family_groups for a, b in combinations(family, 2)
    ]
    tasks = _build_family_tasks(family_groups) + pairwise_tasks
    if len(tasks) > MAX_CLASSIFIERS:
        raise ParameterTooLargeError(
            f"more than {MAX_CLASSIFIERS} families and pairs of related languages"
        )
    if not tasks:
        return LanguageModel([], {})

    def fit_classifier(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("text_key", "ascending"), ("stratum", "ascending")])
        task_id = sample["contest"][0].as_py()
        labels = np.where(
            np.isin(sample["stratum"].to_pylist(), tasks[task_id][0]), 1, -1
        )
        features, values = (
            RaggedArray.from_arrow(sample[name]) for name in ("features", "values")
        )
        weights = fit_linear_svm(
            SparseVectors(features, values.values), labels, 2**FEATURE_BITS, cost
        )
        return pa.table({"contest": [task_id], "weights": [weights.tobytes()]})

    language_limits = SampleLimits(
        sample_limits.rows // len(language_rows),
        sample_limits.text_bytes // len(language_rows),
    )
    vectors = map_texts(
        sample_per_stratum(examples, language_limits).withColumn(
            "text_key", xxhash64("text")
        ),
        _build_vector_columns,
        "stratum string, text_key long, features array<int>, values array<float>",
    )
    task_languages = array(
        *(lit([*positive, *negative]) for positive, negative in tasks)
    )
    task_ids = sequence(lit(0), lit(len(tasks) - 1))
    matching_task_ids = F.filter(
        task_ids,
        lambda task_id: array_contains(task_languages[task_id], col("stratum")),
    )
    training_rows = vectors.withColumn("contest", explode(matching_task_ids))
    classifiers = dict.fromkeys(tasks, np.zeros(2**FEATURE_BITS + 1, np.float32))
    fitted = training_rows.groupBy("contest").applyInArrow(
        fit_classifier, "contest long, weights binary"
    )
    for row in fitted.collect():
        classifiers[tasks[row.contest]] = np.frombuffer(row.weights, np.float32)
    return LanguageModel(family_groups, classifiers)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), replacing any existing columns with those names.

    Both depend only on the full text, so duplicate rows get the same result. A text that is null or
    has no letters gets ``und`` with score 0, as does every text if the model is empty. Ties are
    broken alphabetically by language code. Empty input returns no rows.
    """
    broadcast_model = share(docs.sparkSession, model)

    @arrow_udf("lang string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = iter_text_chunks([pa.record_batch({"text": texts})])
        languages, scores = zip(
            ([], []), *(broadcast_model.value.predict(c["text"]) for c in chunks)
        )
        columns = [
            pa.array(np.concatenate(languages), pa.string()),
            np.concatenate(scores),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])

    prediction = col("lang_pred")
    scored_docs = limit_arrow_batch_size(docs).withColumn(
        "lang_pred", predict_language(sanitize_text())
    )
    return scored_docs.withColumns(
        {
            "lang_pred": when(_has_letter(), prediction["lang"]).otherwise(
                UNDETERMINED
            ),
            "score": when(_has_letter(), prediction["score"]).otherwise(0.0),
        }
    )


def vectorize_texts(texts: pa.Array) -> SparseVectors:
    """Return L2-normalised vectors of square-root counts of lowercase words and byte n-grams."""
    words = tokenize_alphanumeric(texts)
    ngrams = [_hash_byte_ngrams(words.utf8, n) for n in BYTE_ORDERS]
    features, counts = concat_rowwise(
        [slots(words.hashes, FEATURE_BITS), *ngrams]
    ).distinct()
    return SparseVectors.of_unit_length(features, np.sqrt(counts, dtype=np.float32))


def _hash_byte_ngrams(utf8: RaggedArray, n: int) -> RaggedArray:
    """Hash the byte n-gram (``n`` <= 4) at each offset to a feature index.

    N-grams are truncated at the end of each text.
    """
    padded = np.concatenate([utf8.values, np.zeros(4, np.uint8)])
    ngrams = np.ndarray(len(utf8.values), "<u4", padded, strides=(1,)) & np.uint32(
        256**n - 1
    )
    for n_remaining in range(1, n):
        ngrams[
            utf8.offsets[1:][utf8.lengths >= n_remaining] - n_remaining
        ] &= np.uint32(256**n_remaining - 1)
    ngrams *= np.uint32(0x9E3779B1)
    return utf8.holding((ngrams >> (32 - FEATURE_BITS)).view(np.int32))


def _build_vector_columns(chunk: pa.RecordBatch) -> dict:
    vectors = vectorize_texts(chunk["text"])
    values = vectors.features.holding(vectors.values)
    return {"features": vectors.features.to_arrow(), "values": values.to_arrow()}


def _group_by_family(
    languages: list[str], families: Mapping[str, tuple[str, ...]]
) -> list[tuple]:
    """Group language tags by family. Regional variants such as ``pt-BR`` use their base code."""
    family_by_code = {
        code: family for family, codes in families.items() for code in codes
    }
    grouped: dict[str, list[str]] = {}
    for language in languages:
        code = re.split("[-_]", language)[0].lower()
        family = family_by_code.get(language) or family_by_code.get(code, code)
        grouped.setdefault(family, []).append(language)
    return [tuple(members) for members in grouped.values()]


def _build_family_tasks(families: list[tuple[str, ...]]) -> list[BinaryTask]:
    return [
        (family, tuple(code for other in families if other != family for code in other))
        for family in families
    ]


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
