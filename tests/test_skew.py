"""Tests that skew-aware operators match their naive equivalents and balance load across tasks."""

import random
import statistics
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from tagloom.operators import graphs, page_chains, pairs
from tagloom.operators.quantiles import compute_exact_medians
from tagloom.scaling import skew
from tagloom.scaling.scratch import stage
from tagloom.sources.tables import load
from tests.building import frame, make_search_page, run, table, collect_sorted_tuples


@pytest.fixture(scope="module")
def facts(large_spark):
    """Return a skewed fact table: a third of the rows share a hot key and a third have a null key."""
    keys = [("hot", None, f"key{n % 100}")[n % 3] for n in range(3000)]
    return frame(large_spark, zip(keys, range(3000)), "key string, n long")


@pytest.fixture(scope="module")
def names(large_spark):
    rows = [
        ("hot", "first"),
        ("hot", "second"),
        ("key2", "two"),
        ("unused", "x"),
        (None, "null"),
    ]
    return frame(large_spark, rows, "key string, name string")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(facts, names, how):
    assert collect_sorted_tuples(
        skew.skew_join(facts, names, ["key"], how)
    ) == collect_sorted_tuples(facts.join(names, "key", how))


def test_salted_join_spreads_hot_and_null_keys_across_partitions(
    large_spark, facts, names
):
    large_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        joined_df = skew.skew_join(
            facts, names.where("name = 'first'"), ["key"], "left"
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(spark_partition_id()).collect()
        )
    finally:
        large_spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes.values()) < 3000 / 4


def test_hot_group_is_sliced_and_row_numbers_stay_sequential(facts):
    non_null_df = facts.dropna()
    sliced_df, was_sliced = skew.slice_hot_groups(non_null_df, ["key"], col("n"))
    assert was_sliced
    assert (
        sliced_df.groupBy("key", "slice_start").count().agg(F.max("count")).first()[0]
        < 2000 / 8
    )

    counts_by_key = Counter()
    numbered_rows = skew.with_row_number(
        non_null_df, ["key"], expr("n DIV 10"), "number", ties=["n"]
    ).collect()
    for row in sorted(numbered_rows, key=lambda row: row.n):
        counts_by_key[row.key] += 1
        assert row.number == counts_by_key[row.key]
    assert counts_by_key.total() == 2000


def test_medians_are_exact_across_radix_digits(spark):
    rng = random.Random(0)
    groups = {
        f"g{size}": [rng.randrange(2 ** rng.randrange(13)) for _ in range(size)]
        for size in range(1, 40)
    }
    groups["apart"] = [0, 4095]
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    values_df = frame(spark, rows, "key string, n long")
    medians_df = compute_exact_medians(
        values_df, "key", "n", largest=4095, digit_bits=5
    )
    assert dict(medians_df.collect()) == {
        key: statistics.median(v) for key, v in groups.items()
    }


def test_pair_counts_are_exact_for_long_lists(large_spark):
    rng = random.Random(0)
    members = [f"m{n:02}" for n in range(60)]
    member_lists = [rng.sample(members, size) for size in [*[1, 3, 5] * 40, 20, 25, 30]]
    member_lists += [members[:8], members[7::-1]]
    pair_counts = Counter(
        pair for group in member_lists for pair in combinations(sorted(group), 2)
    )
    lists_df = frame(
        large_spark, enumerate(member_lists), "group int, members array<string>"
    )
    pairs_df = pairs.find_repeated_pairs(stage(lists_df), longest=30, block_size=5)
    assert collect_sorted_tuples(pairs_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= 2
    )


def test_connected_components_of_chain_and_star_graphs(spark):
    chain_edges = [(f"c{n}", f"c{n + 1}") for n in range(100)]
    star_edges = [("s", f"s{n}") for n in range(100)]
    rows = graphs.find_connected_components(
        frame(spark, chain_edges + star_edges, "a string, b string")
    ).collect()
    assert Counter(row.node[0] + row.component[0] for row in rows) == {
        "cc": 101,
        "ss": 101,
    }
    assert len({row.component for row in rows}) == 2


def test_pointer_doubling_matches_sequential_traversal(spark, odd_dir):
    cyclic_pages = [
        make_search_page(
            1000 + n,
            run_id=99,
            token=f"t{n}" if n else None,
            next_token=f"t{n % 40 + 1}",
        )
        for n in range(41)
    ]
    long_run = run(99, max_per_request=1)
    runs = load(spark, odd_dir, "search_runs").union(
        table(spark, "search_runs", [long_run])
    )
    pages = load(spark, odd_dir, "search_pages").union(
        table(spark, "search_pages", cyclic_pages)
    )
    sequential_rows = collect_sorted_tuples(page_chains.follow_page_tokens(runs, pages))
    assert (99, 41, 1040, [], "loop") in sequential_rows
    assert {row[-1] for row in sequential_rows} == {
        None,
        "complete",
        "limit",
        "loop",
        "broken",
    }
    assert (
        collect_sorted_tuples(
            page_chains.follow_page_tokens(runs, pages, short_search=1)
        )
        == sequential_rows
    )


def test_long_list_is_exploded_across_multiple_tasks(spark):
    staged_lists = stage(
        frame(
            spark, [(1, list(range(100))), (2, [3, 4])], "group int, members array<int>"
        )
    )
    rows = (
        pairs.explode_pairs_tiled(staged_lists, block_size=16)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(row[:3] for row in rows) == [
        *((1, *p) for p in combinations(range(100), 2)),
        (2, 3, 4),
    ]
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 2
