from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from tagloom.llm import recurrence
from tagloom.llm.batches import tree_sum
from tagloom.llm.hashing import hash_ngrams, tokenize_alphanumeric, tokenize_whitespace
from tests.llm.corpora import table, split_words


@given(
    st.lists(st.none() | st.text("ab \n\x00é世", max_size=60), min_size=1, max_size=6)
)
def test_ngram_hashes_are_consistent_and_collision_free(texts):
    hashes = hash_ngrams(
        tokenize_whitespace(pa.array(["skipped", *texts])[1:]).hashes,
        3,
        keep_short=True,
    )
    pairs = set()
    for row, text in enumerate(texts):
        words = split_words(text)
        ngrams = [
            tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
        ]
        pairs |= set(zip(ngrams, hashes[row].tolist(), strict=True))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_tokenize_alphanumeric_ignores_case_and_punctuation():
    hashes = tokenize_alphanumeric(
        pa.array(["«Été», it’s 2—well。done", "été it s 2 WELL done"])
    ).hashes
    assert hashes[0].tolist() == hashes[1].tolist()


def test_tree_sum_with_two_level_aggregation(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "600")

    def accumulate(batches, acc):
        for batch in batches:
            np.add.at(acc, batch["id"].to_numpy() % len(acc), 1)

    assert set(
        tree_sum(session.range(0, 210_000, numPartitions=5), accumulate, (70_000,))
    ) == {3}


@pytest.mark.parametrize("fan_out", [8192, 4], ids=["one hop", "two hops"])
def test_hot_key_records_are_preserved_and_spread_across_partitions(
    spark, monkeypatch, fan_out
):
    monkeypatch.setattr(recurrence, "MAX_FAN_OUT", fan_out)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    keys = [7 if n % 3 == 0 else n * n % 9001 for n in range(6000)]

    def extract_keys(batch):
        return {
            "key": batch["text"].cast("int64").to_numpy(),
            "doc_id": batch["doc_id"].to_numpy(),
        }

    docs = table(session, [(n, str(key)) for n, key in enumerate(keys)])
    duplicates = recurrence.find_duplicate_key_records(
        docs, extract_keys, "key long, doc_id long", len(keys)
    )
    rows = duplicates.withColumn("task", spark_partition_id()).collect()
    counts = Counter(keys)
    assert sorted(row.doc_id for row in rows) == [
        n for n, k in enumerate(keys) if counts[k] > 1
    ]
    assert (
        max(Counter(row.task for row in rows if row.key == 7).values()) < counts[7] / 2
    )
