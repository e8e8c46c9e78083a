import os
import struct
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tagloom.llm import token_files, tokenizing
from tagloom.llm.rans import (
    MAX_LANES,
    SEGMENT_STEPS,
    RansCoder,
    CorruptBlockError,
    normalize_frequencies,
)
from tagloom.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    table,
    with_conflicting_columns,
)


def read_tokenizer_json(name="word_bpe_49k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoder(request):
    return TextEncoder(read_tokenizer_json(request.param))


def encode_reference_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("n_ids", "n_symbols"), [(1, 1), (999, 1), (257, 3), (600_001, 70_000)]
)
def test_checkpoints_decode_independently_and_size_is_near_entropy(n_ids, n_symbols):
    ids = np.random.default_rng(0).zipf(1.2, n_ids) % n_symbols
    counts = np.bincount(ids)
    coder = RansCoder(normalize_frequencies(counts))
    payload, checkpoints = coder.encode(ids)
    reversed_segments = [
        coder.decode(payload, checkpoint) for checkpoint in reversed(checkpoints)
    ]
    assert np.array_equal(np.concatenate(reversed_segments[::-1]), ids)
    assert 8 * len(payload) <= 1.01 * -np.log2(counts[ids] / n_ids).sum()


def test_decode_raises_on_corrupt_payload():
    ids = np.arange(5000) % 97
    coder = RansCoder(normalize_frequencies(np.bincount(ids)))
    payload, (checkpoint,) = coder.encode(ids)
    # Corrupt the payload deliberately: once by truncating it and once by flipping bits.
    for corrupted in (
        payload[:-8],
        payload[:40] + bytes([payload[40] ^ 0x55]) + payload[41:],
    ):
        with pytest.raises(CorruptBlockError):
            coder.decode(corrupted, checkpoint)


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [
        " ",
        "\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "'s",
        "\u0301",
        "ΟΣ",
        "İ",
        "a.",
        "Z,",
        "<|endoftext|>",
    ]
)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=5), max_size=12).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(encoder, texts):
    actual = encoder.encode(pa.array(texts)).to_arrow().to_pylist()
    assert actual == [encode_reference_ids(encoder.tokenizer, text) for text in texts]


def test_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BITS", 6)
    monkeypatch.setattr(tokenizing, "_CACHED_IDS", 300)
    encoder = TextEncoder(read_tokenizer_json())
    generator = TextGenerator()
    for text in (generator.text(n_words) for n_words in (50, 50, 50, 400, 50, 50)):
        assert encoder.encode(pa.array([text]))[0].tolist() == encode_reference_ids(
            encoder.tokenizer, text
        )


def test_round_trip_returns_all_documents_in_order(spark, out):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    generator = TextGenerator()
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    texts = [
        *(generator.text(n) for n in range(150)),
        *EDGE_CASE_TEXTS,
        generator.text(30_000),
    ]
    rows = [(n * 7919 % 163 - 20, text) for n, text in enumerate(texts)]
    rows += [rows[5], (rows[5][0], "another text"), (None, "no id")]
    docs = with_conflicting_columns(table(session, rows))
    token_files.write(docs, out, read_tokenizer_json(), end_id=1, block_ids=1000)

    expected, start = [], 0
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], row[1] or "")
    ):
        ids = [*encode_reference_ids(tokenizer, text), 1]
        expected.append(
            (
                doc_id,
                start,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
                ids,
            )
        )
        start += len(ids)
    assert (
        list(map(tuple, token_files.read(spark, out).orderBy("start").collect()))
        == expected
    )
    assert len(list(Path(out, "blocks").glob("shard=*"))) > 1


def test_read_range_decodes_only_overlapping_segments(spark, out):
    generator = TextGenerator()
    tokenizer = Tokenizer.from_str(read_tokenizer_json())
    texts = [
        generator.text(20),
        f"{generator.text(1000)} " * 300,
        None,
        generator.text(20),
    ]
    token_files.write(
        table(spark, enumerate(texts)), out, read_tokenizer_json(), end_id=1
    )
    ids = [
        token_id
        for text in texts
        for token_id in (*encode_reference_ids(tokenizer, text), 1)
    ]

    boundary = ids.index(1) + 1 + MAX_LANES * SEGMENT_STEPS
    for start, end, n_segments in [
        (3, 9, 1),
        (boundary - 5, boundary + 5, 2),
        (len(ids), 2**40, 0),
    ]:
        segments = sorted(token_files.read_range(spark, out, start, end).collect())
        assert [token_id for segment in segments for token_id in segment.ids] == ids[
            start:end
        ]
        assert [segment.start for segment in segments] == [start, boundary][:n_segments]
    segments = sorted(token_files.read_range(spark, out, -1, 2**40).collect())
    assert [token_id for segment in segments for token_id in segment.ids] == ids
