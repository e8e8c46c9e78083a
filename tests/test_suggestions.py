"""Test that suggestions rank by rule confidence without shuffling a row per video and rule."""

import random
import re
from collections import Counter
from itertools import permutations

from tagloom.operators import suggestions
from tagloom.operators.tag_network import TagNetwork
from tagloom.scaling.actions import shuffle_partitions, estimate_task_count
from tests.building import frame
from tests.plans import recorded_plans


def test_suggestions_match_brute_force_for_short_and_long_tag_lists(large_spark):
    rng = random.Random(0)
    all_tags = [f"t{n}" for n in range(150)]
    tags_by_video = {
        f"v{n}": rng.sample(all_tags, rng.choice([1, 3, 4, 12, 140])) for n in range(40)
    }
    tags_by_video |= {"all": all_tags, "lone": ["unshared"]}
    videos_df = frame(
        large_spark, tags_by_video.items(), "id string, tags array<string>"
    )
    with recorded_plans(large_spark) as plans:
        actual = dict(suggestions.suggest_from_rules(TagNetwork(videos_df)).collect())

    tag_counts = Counter(tag for tags in tags_by_video.values() for tag in tags)
    pair_counts = Counter(
        pair for tags in tags_by_video.values() for pair in permutations(tags, 2)
    )

    def get_sort_key(tags, candidate):
        confidences = [
            pair_counts[a, candidate]
            / (tag_counts[a] + suggestions.CONFIDENCE_SMOOTHING)
            for a in tags
            if pair_counts[a, candidate] > 1
        ]
        return (
            (0, -max(confidences), candidate)
            if confidences
            else (1, -tag_counts[candidate], candidate)
        )

    assert actual == {
        video_id: [
            tag
            for *_, tag in sorted(
                get_sort_key(tags, candidate) for candidate in tag_counts.keys() - tags
            )[:5]
        ]
        for video_id, tags in tags_by_video.items()
    }
    assert not any(re.search(r"hashpartitioning\(id#\d+, tag#", plan) for plan in plans)


def test_task_count_scales_linearly_with_table_size(spark):
    assert (
        estimate_task_count(spark, 2**36)
        == 64 * estimate_task_count(spark, 2**30)
        > shuffle_partitions(spark)
    )
