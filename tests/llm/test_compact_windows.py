import numpy as np

from tagloom.llm.compact_windows import find_verified_matches


def test_single_seed_extends_match_across_an_edit():
    source = np.arange(48)
    for edit_pos in range(1, 43):
        for n_inserted in (4, 5):
            text = np.concatenate(
                [source[:edit_pos], 100 + np.arange(n_inserted), source[edit_pos + 5 :]]
            )
            for seed in [(0, 0), (len(text) - 1, 47)]:
                matches = find_verified_matches(text, source, np.array([seed]), 46, 0.8)
                assert list(matches) == [(0, len(text), 0, 48, 43 / (48 + n_inserted))]


def test_extending_across_edits_does_not_match_below_similarity_threshold():
    source = np.arange(60)
    text = np.where(source % 20 // 5 == 2, source + 100, source)
    assert not list(find_verified_matches(text, source, np.array([(20, 20)]), 46, 0.8))
