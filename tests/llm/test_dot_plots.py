import numpy as np
import pytest

from tagloom.llm import dot_plots
from tagloom.llm.compact_windows import find_verified_matches
from tagloom.llm.hashing import mix64
from tagloom.llm.ragged import RaggedArray


def make_segments(texts, seeds):
    shingles = mix64(np.concatenate(texts).astype(np.uint64))
    return dot_plots.Segments.of(
        RaggedArray.of_lengths(shingles, list(map(len, texts))),
        RaggedArray.of_lengths(np.concatenate(seeds), list(map(len, seeds))),
    )


def get_retained_candidates(
    text, seeds, sources, source_seeds, removed_spans, width=46, min_similarity=0.8
):
    text_segments = make_segments([text], [seeds])
    source_segments = make_segments(sources, source_seeds)
    candidates = np.arange(len(sources))
    return set(
        dot_plots.prune_candidates(
            text_segments,
            source_segments,
            candidates,
            removed_spans,
            width,
            min_similarity,
        )
    )


@pytest.mark.parametrize(
    "n_values, longest_run", [(1000, 1), (1000, 4), (6, 14), (3, 2)]
)
def test_pruning_retains_every_source_with_new_match(
    monkeypatch, n_values, longest_run
):
    monkeypatch.setattr(dot_plots, "_BOXES_AT_ONCE", 300)
    rng = np.random.default_rng(0)

    def sample_tokens(n):
        return rng.integers(0, n_values, n).repeat(rng.integers(1, longest_run + 1, n))[
            :n
        ]

    def apply_random_edits(text):
        for pos in rng.integers(0, len(text), rng.integers(12)):
            text = np.r_[
                text[:pos],
                sample_tokens(rng.integers(8)),
                text[pos + rng.integers(8) :],
            ]
        return text

    n_matching = 0
    for _ in range(150):
        width = int(rng.integers(4, 16))
        min_similarity = rng.choice([0.5, 0.8, 1.0])
        text, seeds = sample_tokens(60), np.unique(rng.integers(0, 60, 8))
        sources = [apply_random_edits(text) for _ in range(12)]
        source_seeds = [
            np.flatnonzero(rng.random(len(source)) < 0.3) for source in sources
        ]
        removed_spans = [
            (start, start + rng.integers(40)) for start in rng.integers(0, 50, 3)
        ]
        matching_sources = set()
        for n, source in enumerate(sources):
            seed_pairs = np.array(
                [(pos, source_pos) for pos in seeds for source_pos in source_seeds[n]]
            )
            for match in find_verified_matches(
                text, source, seed_pairs, width, min_similarity
            ):
                if not any(
                    start <= match.start and match.end <= end
                    for start, end in removed_spans
                ):
                    matching_sources.add(n)
        assert matching_sources <= get_retained_candidates(
            text, seeds, sources, source_seeds, removed_spans, width, min_similarity
        )
        n_matching += len(matching_sources)
    assert n_matching > 100


def test_prunes_dissimilar_sources_and_sources_of_removed_spans():
    text = np.arange(100)
    dissimilar, similar = (
        np.where(text % period // 5 == 2, text + 100, text) for period in (20, 100)
    )
    sources = [dissimilar, similar, text[:60], text + 100, text[:0]]
    assert get_retained_candidates(text, [0], sources, [[0]] * 5, []) == {1, 2}
    assert get_retained_candidates(text, [0], sources, [[0]] * 5, [(0, 60)]) == {1}
    assert (
        get_retained_candidates(text[:0], [0], sources, [[0]] * 5, [(0, 60)]) == set()
    )


def test_retains_periodic_texts_without_enumerating_boxes():
    text = np.arange(200_000) % 2
    assert get_retained_candidates(text, [0], [text, text + 2], [[0], [0]], []) == {0}
