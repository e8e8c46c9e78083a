"""Pairwise co-occurrence counts, such as tags sharing videos or keywords sharing search results.

Pairs are generated in blocks of bounded size, identical blocks are deduplicated first, and frequent
pairs are always pre-aggregated before the shuffle. A group too large for one block is split into
tiles that are distributed across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode_outer,
    sort_array,
    xxhash64,
)

from tagloom.scaling.actions import shuffle_partitions
from tagloom.scaling.scratch import StagedTable, stage
from tagloom.scaling.skew import skew_join, join_pair_endpoints

BLOCK_SIZE = 256
# All pairs of this many members fit in a single task's aggregation hash table.
COMMON_MEMBERS = 1_000


def count_cooccurrences(
    memberships: StagedTable, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``a, b, n_shared`` with ``a < b``, given distinct ``group, member`` rows.

    Every generated pair is included in the result.
    """
    members = collect_list("member").alias("members")
    large_groups = stage(
        memberships.frame.groupBy("group").count().where(col("count") > block_size)
    )
    if large_groups.n_rows == 0:
        member_lists = memberships.frame.groupBy("group").agg(members)
        return _sum_pair_counts(_pairs_within_blocks(member_lists, memberships.n_tasks))

    n_blocks = coalesce(ceil(col("count") / block_size), lit(1))
    block_id = pmod(xxhash64("member"), n_blocks)
    blocks = stage(
        skew_join(memberships.frame, large_groups, ["group"], "left", uses="count")
        .groupBy("group", n_blocks.alias("n_blocks"), block_id.alias("block"))
        .agg(members)
    )
    intra_block_pairs = _pairs_within_blocks(blocks.frame, blocks.n_tasks)
    return _sum_pair_counts(
        intra_block_pairs.unionByName(_pairs_across_blocks(blocks.frame))
    )


def find_repeated_pairs(
    member_lists: StagedTable,
    longest: int,
    block_size: int = BLOCK_SIZE,
    sizes: StagedTable | None = None,
) -> DataFrame:
    """Return ``a, b, n_shared`` with ``a < b`` for members that co-occur in at least two lists.

    ``member_lists`` has a ``group`` and its distinct ``members``, at most ``longest`` of them. Long
    lists are counted exactly, but no pairs are generated for members that are in only one long
    list. Such a pair must also occur in a short list to reach a count of two, so it is generated
    there and then looked up in the long list.

    For integer members, pass each ``member`` with its ``count`` of lists as ``sizes``. Aggregation
    parallelism then scales with the input size instead of the shuffle size.
    """
    is_long = array_size("members") > block_size
    short_pairs = _pairs_within_blocks(
        member_lists.frame.where(~is_long), member_lists.n_tasks
    )
    counts = (
        _sum_pair_counts(short_pairs)
        if sizes is None
        else _sum_pair_counts_repartitioned(short_pairs, sizes, member_lists.n_tasks)
    )
    if longest > block_size:
        long_memberships = member_lists.frame.where(is_long).select(
            "group", explode("members").alias("member")
        )
        member_stats = long_memberships.groupBy("member").agg(
            count("*").alias("n_lists"), F.min("group").alias("home")
        )
        long_memberships = stage(
            skew_join(long_memberships, member_stats, ["member"], uses="n_lists")
        )
        long_counts = count_cooccurrences(
            long_memberships.where("n_lists > 1").select("group", "member"), block_size
        )
        counts = _sum_pair_counts(
            _add_single_long_list_counts(counts, long_memberships).unionByName(
                long_counts
            )
        )
    return counts.where("n_shared >= 2")


def with_jaccard(pairs: DataFrame, sizes: StagedTable) -> DataFrame:
    """Add ``n_a``, ``n_b`` and ``jaccard``, given each ``member`` with its ``count`` of groups."""
    pairs_with_sizes = join_pair_endpoints(pairs, sizes.renamed(count="n"), "member")
    return pairs_with_sizes.withColumn(
        "jaccard", expr("n_shared / (n_a + n_b - n_shared)")
    )


def explode_pairs(blocks: DataFrame) -> DataFrame:
    """Explode each row's sorted array of distinct ``members`` into pairs with ``a < b``."""
    exploded = blocks.select("*", posexplode_outer("members").alias("position", "b"))
    left_member = explode(F.slice("members", 1, col("position")))
    return exploded.withColumn("a", left_member).drop("members", "position")


def explode_pairs_tiled(
    member_lists: StagedTable, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Like ``explode_pairs``, but split long lists into tiles distributed across tasks."""
    passthrough_cols = [
        name for name in member_lists.frame.columns if name != "members"
    ]
    block_starts = f"sequence(1, greatest(size(members), 1), {block_size})"
    tiles = (
        member_lists.frame.selectExpr("*", f"explode({block_starts}) AS second")
        .selectExpr("*", f"explode(sequence(1, second, {block_size})) AS first")
        .selectExpr(
            *passthrough_cols,
            "first = second AS is_diagonal",
            f"slice(members, first, {block_size}) AS firsts",
            f"slice(members, second, {block_size}) AS seconds",
        )
        .repartition(
            shuffle_partitions(member_lists.frame.sparkSession),
            *passthrough_cols,
            "firsts",
            "seconds",
        )
    )
    exploded = tiles.select("*", posexplode_outer("seconds").alias("position", "b"))
    left_member = "explode(if(is_diagonal, slice(firsts, 1, position), firsts)) AS a"
    return exploded.selectExpr(*passthrough_cols, left_member, "b")


def _add_single_long_list_counts(
    counts: DataFrame, long_memberships: StagedTable
) -> DataFrame:
    """Add 1 to pairs where one member is in exactly one long list that also contains the other."""
    single_list_members = long_memberships.where("n_lists = 1").select("member", "home")
    probes = join_pair_endpoints(
        counts, single_list_members, "member", "left"
    ).selectExpr(
        "a",
        "b",
        "n_shared",
        "coalesce(home_a, home_b) AS group",
        "if(home_a IS NULL, a, b) AS member",
    )
    joined = skew_join(probes, long_memberships, ["group", "member"], "left")
    return joined.selectExpr(
        "a", "b", "n_shared + if(n_lists IS NULL, 0, 1) AS n_shared"
    )


def _pairs_within_blocks(blocks: DataFrame, n_tasks: int) -> DataFrame:
    distinct_blocks = _merged(
        blocks.select(sort_array("members").alias("members")), n_tasks
    )
    return explode_pairs(distinct_blocks)


def _pairs_across_blocks(blocks: DataFrame) -> DataFrame:
    blocks = blocks.withColumn("members", sort_array("members"))
    row_blocks = blocks.where("block > 0").selectExpr(
        "group",
        "block AS row",
        "explode(sequence(0, block - 1)) AS column",
        "members AS these",
    )
    column_blocks = blocks.where("block < n_blocks - 1").selectExpr(
        "group",
        "explode(sequence(block + 1, n_blocks - 1)) AS row",
        "block AS column",
        "members",
    )
    tiles = row_blocks.join(column_blocks, ["group", "row", "column"]).select(
        "these", "members"
    )
    return (
        _merged(tiles, shuffle_partitions(blocks.sparkSession))
        .selectExpr("explode(these) AS this", "members", "n_shared")
        .selectExpr("this", "explode(members) AS that", "n_shared")
        .selectExpr("least(this, that) AS a", "greatest(this, that) AS b", "n_shared")
    )


def _merged(blocks: DataFrame, n_tasks: int) -> DataFrame:
    """Deduplicate rows, counting them in ``n_shared``, and repartition to balance later work."""
    distinct_blocks = blocks.groupBy(*blocks.columns).agg(count("*").alias("n_shared"))
    return distinct_blocks.repartition(n_tasks, xxhash64(*blocks.columns))


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(F.sum("n_shared").alias("n_shared"))


def _sum_pair_counts_repartitioned(
    pairs: DataFrame, sizes: StagedTable, n_tasks: int
) -> DataFrame:
    """Like ``_sum_pair_counts``, but with an explicit partition count for integer members.

    Integers compress so well that Spark would otherwise put too many rows in one task. Pairs of
    the most common members are few and frequent, so they are pre-aggregated before the shuffle.
    These members include every hot key, so the remaining pairs can be repartitioned directly.
    """
    n_common = max(COMMON_MEMBERS, shuffle_partitions(pairs.sparkSession))
    common_members = (
        sizes.frame.orderBy(desc("count"), "member").select("member").take(n_common)
    )
    # Use SQL because isin() makes a JVM call per value. NULL is safe: no members means no pairs.
    in_list = ", ".join(f"{row.member:d}L" for row in common_members) or "NULL"
    is_common = expr(f"a IN ({in_list}) AND b IN ({in_list})")
    # Aggregating after a repartition builds two hash tables, so use twice as many partitions.
    remaining_pairs = pairs.where(~is_common).repartition(2 * n_tasks, "a", "b")
    return _sum_pair_counts(remaining_pairs).unionByName(
        _sum_pair_counts(pairs.where(is_common))
    )
