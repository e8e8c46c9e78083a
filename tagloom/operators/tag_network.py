"""Tag co-occurrence graph: pairs, connected components, centrality and frequent itemsets."""

from __future__ import annotations

import math
from dataclasses import replace
from fractions import Fraction
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_size,
    col,
    collect_list,
    count,
    desc,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from tagloom.functions.tags import distinct_tags
from tagloom.operators import graphs, pairs
from tagloom.scaling.ranking import top_per_group
from tagloom.scaling.scratch import StagedTable, stage
from tagloom.scaling.skew import skew_join, join_pair_endpoints


class TagNetwork:
    """Tag co-occurrence graph, with an edge (link) between tags that share at least two videos."""

    def __init__(self, videos: DataFrame):
        members = distinct_tags(col("tags")).alias("members")
        tag_lists = videos.select(col("id").alias("group"), members)
        self.lists = stage(tag_lists, longest=F.max(array_size("members")))
        self.n_videos = self.lists.n_rows
        self.longest_list = self.lists.measures["longest"] or 0

    @cached_property
    def sizes(self) -> StagedTable:
        """The number of videos (``count``) per tag (``member``)."""
        occurrences = self.lists.frame.selectExpr("explode(members) AS member")
        return stage(occurrences.groupBy("member").count())

    @cached_property
    def numbers(self) -> StagedTable:
        """The integer id (``member``) and ``count`` of each ``tag`` with at least two videos.

        Pairs far outnumber tags, so they are shuffled as integer ids. The ids preserve tag order.
        """
        eligible_tags = self.sizes.frame.where("count >= 2").toDF("tag", "count")
        tag_ids = stage(
            eligible_tags.orderBy("tag").withColumn(
                "member", monotonically_increasing_id()
            )
        )
        return replace(tag_ids, hash_join=True)

    def links(self, numbered: bool = False) -> DataFrame:
        """Return edges as ``a, b, n_shared`` with ``a < b``, using tag ids if ``numbered``."""
        tag_lists, sizes = (
            (self._numbered_lists(), self.numbers) if numbered else (self.lists, None)
        )
        return pairs.find_repeated_pairs(tag_lists, self.longest_list, sizes=sizes)

    def measured_links(self, numbered: bool = False) -> DataFrame:
        """Return edges with each tag's video count (``n_a``, ``n_b``) and their ``jaccard``."""
        links = pairs.with_jaccard(self.links(numbered=True), self.numbers)
        endpoint_cols = ("a", "b") if numbered else ("tag_a AS a", "tag_b AS b")
        return links.selectExpr(*endpoint_cols, "n_shared", "n_a", "n_b", "jaccard")

    def cooccurrence(self) -> DataFrame:
        """Return every edge with its Jaccard index and lift."""
        lift = col("n_shared") / col("n_a") * self.n_videos / col("n_b")
        return (
            self.measured_links()
            .withColumn("lift", lift)
            .selectExpr(
                "a AS tag_a", "b AS tag_b", "n_shared AS n_videos", "jaccard", "lift"
            )
        )

    def related(self, n: int = 5) -> DataFrame:
        """Return each tag's top ``n`` neighbours by Jaccard index.

        Tag names are joined back only after the top ``n`` are selected.
        """
        neighbours = graphs.symmetrize_edges(self.measured_links(numbered=True))
        sort_order = [desc("jaccard"), desc("n_shared"), "neighbour"]
        top_neighbours = top_per_group(neighbours, ["node"], sort_order, n).selectExpr(
            "node AS a", "neighbour AS b", "place", "n_shared", "jaccard"
        )
        return join_pair_endpoints(
            top_neighbours, self.numbers.select("member", "tag"), "member"
        ).selectExpr(
            "tag_a AS tag",
            "place",
            "tag_b AS related_tag",
            "n_shared AS n_videos",
            "jaccard",
        )

    def families(self, min_jaccard: float = 0.2) -> DataFrame:
        """Assign each tag to a family, labelled with the family's most frequent tag.

        A family is a connected component over edges with a Jaccard index >= ``min_jaccard``.
        """
        strong_links = self.measured_links().where(col("jaccard") >= min_jaccard)
        tags = self.sizes.frame.toDF("node", "n_videos")
        tags = stage(
            tags.join(
                graphs.find_connected_components(strong_links), "node", "left"
            ).selectExpr(
                "node AS tag", "n_videos", "coalesce(component, node) AS component"
            )
        ).frame
        most_frequent_tag = F.min(struct(-col("n_videos"), "tag"))["tag"]
        families = tags.groupBy("component").agg(
            most_frequent_tag.alias("family"), count("*").alias("family_size")
        )
        labelled_tags = skew_join(tags, families, ["component"], uses="family_size")
        return labelled_tags.select("tag", "family", "family_size")

    def centrality(self, iterations: int = 20, damping: float = 0.85) -> DataFrame:
        """Compute the PageRank of linked tags, weighting edges by their shared video count."""
        weighted_links = self.links().withColumnRenamed("n_shared", "weight")
        return graphs.page_rank(weighted_links, iterations, damping).withColumnRenamed(
            "node", "tag"
        )

    def frequent_sets(
        self,
        max_size: int = 4,
        min_videos: int = 5,
        min_support: Fraction = Fraction(1, 1000),
    ) -> DataFrame:
        """Mine frequent itemsets of 2 to ``max_size`` tags, with exact counts.

        Itemsets are extended one tag at a time, and only with tags that are frequent under the same
        ``prefix``. This bounds the lists that are exploded: at most 1 / ``min_support`` tags can be
        frequent for each tag on the average video. MLlib's FP-growth has no itemset size limit, and
        would enumerate every subset of a long tag list shared by a few videos.
        """
        min_count = max(min_videos, math.ceil(min_support * self.n_videos))
        occurrences = self.lists.frame.selectExpr(
            "group",
            "1L AS copies",
            "CAST(array() AS array<string>) AS prefix",
            "explode(members) AS tag",
        )
        frequent_itemsets = _stage_frequent_itemsets(occurrences, min_count)
        levels = []
        for _ in range(max_size - 1):
            occurrences = pairs.explode_pairs_tiled(
                stage(_group_extensions_by_prefix(occurrences, frequent_itemsets))
            ).selectExpr(
                "group", "copies", "array_append(prefix, a) AS prefix", "b AS tag"
            )
            frequent_itemsets = _stage_frequent_itemsets(occurrences, min_count)
            levels.append(frequent_itemsets.frame)
        return reduce(DataFrame.unionByName, levels).select(
            array_append("prefix", col("tag")).alias("tags"),
            (array_size("prefix") + 1).alias("n_tags"),
            "n_videos",
            (col("n_videos") / self.n_videos).alias("support"),
        )

    def _numbered_lists(self) -> StagedTable:
        """Encode the tag lists as integer ids, keeping the size statistics that set task counts."""
        # Treat each row as its own list, even if ids repeat. The rows are read from files, so the
        # generated ids are stable across task retries.
        indexed_lists = self.lists.frame.withColumn(
            "group", monotonically_increasing_id()
        )
        occurrences = indexed_lists.where("size(members) > 1").selectExpr(
            "group", "explode(members) AS tag"
        )
        encoded_lists = (
            skew_join(occurrences, self.numbers, ["tag"], uses="count")
            .repartition(self.lists.n_tasks, "group")
            .groupBy("group")
            .agg(collect_list("member").alias("members"))
        )
        # Long lists require several passes, so stage the result to avoid recomputing it.
        has_long_lists = self.longest_list > pairs.BLOCK_SIZE
        return replace(
            self.lists,
            frame=stage(encoded_lists).frame if has_long_lists else encoded_lists,
        )


def _stage_frequent_itemsets(occurrences: DataFrame, min_count: int) -> StagedTable:
    counts = occurrences.groupBy("prefix", "tag").agg(F.sum("copies").alias("n_videos"))
    return stage(counts.where(col("n_videos") >= min_count))


def _group_extensions_by_prefix(
    occurrences: DataFrame, frequent_itemsets: StagedTable
) -> DataFrame:
    """Collect, per video and prefix, the tags that extend the prefix to a frequent itemset.

    Identical lists are merged and their ``copies`` summed.
    """
    return (
        skew_join(
            occurrences,
            frequent_itemsets,
            ["prefix", "tag"],
            "left_semi",
            uses="n_videos",
        )
        .groupBy("group", "prefix", "copies")
        .agg(sort_array(collect_list("tag")).alias("members"))
        .where(array_size("members") > 1)
        .groupBy("prefix", "members")
        .agg(F.min("group").alias("group"), F.sum("copies").alias("copies"))
    )
