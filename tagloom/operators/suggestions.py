"""Tag suggestions for each video, based on association rules between tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_size,
    array_union,
    call_function,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    lit,
    log2,
    sort_array,
    struct,
    transform,
    when,
)

from tagloom.functions.tags import MISSING_TAG, distinct_tags
from tagloom.operators.classifier import is_held_out
from tagloom.operators.tag_network import TagNetwork
from tagloom.scaling.ranking import top_per_group
from tagloom.scaling.scratch import stage
from tagloom.scaling.skew import skew_join

N_SUGGESTIONS = 5
# The confidence of the rule a -> b is the fraction of videos tagged a that are also tagged b.
# This is added to the denominator so that a low-support rule (2 out of 2) does not score 100%.
CONFIDENCE_SMOOTHING = 3


def hold_out_one_tag(videos: DataFrame) -> DataFrame:
    """Hide the middle tag, in sorted order, of each held-out video with at least three tags.

    Returns ``id, tags, hidden_tag``.
    """
    with_sorted_tags = videos.withColumn("tags", sort_array(distinct_tags(col("tags"))))
    hidden_tag = when(
        is_held_out() & (array_size("tags") >= 3), expr("tags[size(tags) DIV 2]")
    )
    return with_sorted_tags.withColumn("hidden_tag", hidden_tag).select(
        "id", array_except("tags", array("hidden_tag")).alias("tags"), "hidden_tag"
    )


def suggest_from_rules(network: TagNetwork, n: int = N_SUGGESTIONS) -> DataFrame:
    """Return ``id, suggested``: new tags for each video, ranked by their highest rule confidence.

    There is no minimum confidence. For each existing tag, only the first ``n`` rules that yield new
    tags can reach a video's top ``n``, so later rules are pruned. If the rules yield too few
    suggestions, the list is padded with the most frequent tags.
    """
    tag_lists = network.lists.frame.withColumnRenamed("group", "id")
    mask = aggregate(
        "members",
        lit(0).cast("long"),
        lambda acc, tag: acc.bitwiseOR(_tag_bitmask(tag)),
    )
    video_tags = tag_lists.withColumns(
        {"reach": _next_power_of_two(array_size("members") + n - 1), "mask": mask}
    ).select("id", "reach", "mask", explode("members").alias("member"))

    # The mask is a Bloom filter of the video's tags: a tag whose bit is unset is definitely new.
    new_tag_positions = "filter(transform(bits, (bit, at) -> if(bit & mask = 0, at + 1, 0)), at -> at > 0)"
    pruned_rules = f"slice(rules, 1, coalesce(get({new_tag_positions}, {n - 1}), size(rules))) AS rules"
    matched_rules = skew_join(
        video_tags,
        _build_rule_lists(network, video_tags, n),
        ["member", "reach"],
        uses="count",
    )
    rules_per_video = (
        matched_rules.selectExpr("id", pruned_rules)
        .unionByName(tag_lists, allowMissingColumns=True)
        .repartition(network.lists.n_tasks, "id")
        .groupBy("id")
        .agg(
            *(flatten(collect_list(name)).alias(name) for name in ("rules", "members"))
        )
    )
    ranked_tags = array_except(sort_array("rules")["tag"], "members")
    padded_tags = array_union(
        F.slice(ranked_tags, 1, n), _most_frequent_missing_tags(network, n)
    )
    return rules_per_video.select("id", F.slice(padded_tags, 1, n).alias("suggested"))


def suggest_most_frequent(network: TagNetwork, n: int = N_SUGGESTIONS) -> DataFrame:
    """Return the baseline ``id, suggested``: the most frequent tags that each video lacks."""
    return network.lists.frame.select(
        "group", _most_frequent_missing_tags(network, n)
    ).toDF("id", "suggested")


def evaluate_recall(
    held_out: DataFrame, suggestions: DataFrame, baseline: DataFrame
) -> DataFrame:
    """Return one row with the recall of hidden tags for the suggestions and for the baseline."""
    test_set = held_out.select("id", "hidden_tag").dropna()
    joined = test_set.join(suggestions, "id").join(
        baseline.toDF("id", "commonest"), "id"
    )
    return joined.selectExpr(
        "count(*) AS n_test_videos",
        "avg(int(array_contains(suggested, hidden_tag))) AS recovery_rate",
        "avg(int(array_contains(commonest, hidden_tag))) AS baseline_rate",
    )


def _build_rule_lists(network: TagNetwork, video_tags: DataFrame, n: int) -> DataFrame:
    """Return the ``count``, top ``rules`` and their ``bits`` per ``member`` and ``reach`` in use.

    Confidence is stored negated, so that rules sort by descending confidence and then by tag.
    """
    links = stage(network.links()).frame
    directed_links = links.selectExpr(
        "n_shared", "stack(2, a, b, b, a) AS (member, tag)"
    )
    valid_links = directed_links.where(col("tag") != MISSING_TAG)
    max_rules = network.longest_list + n
    ranked = (
        top_per_group(valid_links, ["member"], [desc("n_shared"), "tag"], max_rules)
        .groupBy("member")
        .agg(expr("sort_array(collect_list((place, n_shared, tag))) AS partners"))
    )

    def to_rule(neighbour: Column) -> Column:
        confidence = neighbour["n_shared"] / (col("n_videos") + CONFIDENCE_SMOOTHING)
        return struct((-confidence).alias("order"), neighbour["tag"].alias("tag"))

    top_neighbours = expr("slice(partners, 1, shiftleft(1, int(reach)))")
    return (
        ranked.join(network.sizes.renamed(count="n_videos").frame, "member")
        .join(video_tags.groupBy("member", "reach").count(), "member")
        .select(
            "member",
            "reach",
            "count",
            transform(top_neighbours, to_rule).alias("rules"),
        )
        .withColumn("bits", transform("rules", lambda rule: _tag_bitmask(rule["tag"])))
    )


def _most_frequent_missing_tags(network: TagNetwork, n: int) -> Column:
    """Return the ``n`` most frequent tags that are not in a row's ``members``."""
    tag_counts = network.sizes.frame.where(col("member") != MISSING_TAG)
    # The limit leaves n new tags even for the longest tag list, so the result is about row-sized.
    top_tags = tag_counts.orderBy(desc("count"), "member").limit(
        network.longest_list + n
    )
    sorted_tags = top_tags.selectExpr(
        "sort_array(collect_list((-count, member))).member"
    ).scalar()
    new_tags = array_except(
        F.slice(sorted_tags, 1, array_size("members") + n), "members"
    )
    return F.slice(new_tags, 1, n)


def _tag_bitmask(tag: Column) -> Column:
    """Return a 64-bit mask with a single bit set, selected by the tag's hash."""
    return call_function("shiftleft", lit(1).cast("long"), F.hash(tag))


def _next_power_of_two(n_rules: Column) -> Column:
    """Round ``n_rules`` up to a power of two and return the exponent, for use as a join key."""
    return ceil(log2(n_rules))
