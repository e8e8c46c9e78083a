"""Convert threads with alternative replies into training conversations.

Messages form trees by ``parent_id``. Self-joins enumerate every root-to-leaf path, the paths of a
conversation are ranked by message score, and each selected path is formatted as one conversation
with a loss mask. Only DataFrame functions are used, and message texts are joined last.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    length,
    lit,
    nanvl,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tagloom.llm.chat_template import (
    BOS_TOKEN,
    turn_suffix,
    escape,
    turn_prefix,
    extract_span_text,
    parse_turns,
)
from tagloom.llm.rows import null_safe_key
from tagloom.scaling.ranking import first_per_group, top_per_group
from tagloom.scaling.scratch import StagedTable, release_shuffles, stage
from tagloom.scaling.skew import broadcast_if_small, skew_join, with_row_number

_MAX_TURN = 2**63 - 1


def turns_to_reply_chains(turns: DataFrame) -> DataFrame:
    """Convert ``conv_id, turn, role, text`` rows to messages that each reply to the previous one.

    Duplicate rows are preserved. Ties on turn are broken by role, then text; null turns sort last.
    """
    normalized_df = turns.select("conv_id", "turn", *_coalesce_role_and_text())
    sort_key = coalesce(col("turn").cast("long"), lit(_MAX_TURN))
    return with_row_number(
        normalized_df, ["conv_id"], sort_key, "message_id", ties=["role", "text"]
    ).selectExpr(
        "conv_id",
        "message_id",
        "nullif(message_id - 1, 0) AS parent_id",
        "role",
        "text",
        "double(NULL) AS score",
    )


def format_best_paths(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Format the top ``n_branches`` paths of each conversation.

    ``messages`` has ``conv_id, message_id, parent_id, role, text, score``. The result has
    ``conv_id, leaf_id, rank, score, formatted`` and ``loss_spans``: the ``start`` and ``length``,
    in code points, of each assistant text. Paths are ranked by mean non-null score, then by length
    (longest first), then by leaf id.

    A message whose parent is null or missing is a root. Messages with a null id, and those in or
    descending from a cycle, are dropped. Duplicate ids are resolved by highest score, with ties
    broken by the other columns. A null role or text is treated as empty, and a null ``conv_id``
    forms its own conversation. Extra columns are ignored, and empty input gives no rows. Trees can
    be any size, but each selected path becomes a single string and must fit in one row.
    """
    valid_df = messages.where("message_id IS NOT NULL").select(
        "conv_id",
        col("message_id").alias("node"),
        "parent_id",
        nanvl(col("score").cast("double"), lit(None)).alias("score"),
        *_coalesce_role_and_text(),
    )
    dedup_order = [desc("score"), "parent_id", "role", "text"]
    deduped_df = first_per_group(valid_df, ["conv_id", "node"], dedup_order)
    nodes = stage(
        deduped_df.withColumn("tree", null_safe_key("conv_id")).drop("conv_id")
    )
    release_shuffles(messages.sparkSession)
    path_nodes = _paths(nodes)

    # Decimal sums do not depend on row order, so branches with equal scores tie exactly.
    mean_score = avg(col("score").try_cast("decimal(28,9)"))
    branches = (
        skew_join(
            path_nodes,
            nodes.select("tree", "node", "score"),
            ["tree", "node"],
            uses=path_nodes,
        )
        .groupBy("tree", "leaf_id")
        .agg(mean_score.alias("score"), count("*").alias("n"))
    )
    rank_order = [desc("score"), desc("n"), "leaf_id"]
    top_branches = top_per_group(branches, ["tree"], rank_order, n_branches, "rank")
    selected_nodes = skew_join(path_nodes, top_branches, ["tree", "leaf_id"], uses="n")
    texts = nodes.frame.select("tree", "node", "role", "text")
    # A message is on at most n_branches of these paths, so this join has no hot key.
    return _format_paths(
        texts.join(broadcast_if_small(stage(selected_nodes)), ["tree", "node"])
    )


def compute_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for auditing, using only the formatted conversations.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed.
    ``loss_chars`` and ``loss_sha256`` cover the unescaped text selected by the loss mask.
    """
    parsed_df = formatted_df.select(
        "conv_id",
        "rank",
        parse_turns(col("formatted")).alias("turns"),
        extract_span_text(col("formatted"), col("loss_spans")).alias("learned"),
        length("formatted").cast("long").alias("formatted_chars"),
    )
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return parsed_df.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
        "rank",
    )


def _paths(nodes: StagedTable) -> DataFrame:
    """Return ``tree, leaf_id, node, height`` for each message on each leaf-to-root path.

    Uses pointer jumping: ``jumps`` maps a message to its ancestor ``stride`` levels up. Each
    iteration joins both the known path nodes and the jumps to it, doubling the path length and the
    stride, so a tree of depth d takes log d iterations.
    """
    node_ids = nodes.select("tree", "node")
    join_keys = ["tree", "node"]
    parent_links = nodes.frame.selectExpr("tree", "node AS origin", "parent_id AS node")
    edges = stage(
        skew_join(parent_links, node_ids, join_keys, "left_semi", uses=parent_links)
    )
    leaves = node_ids.frame.join(
        edges.frame.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    path_dfs = [
        stage(leaves.selectExpr("tree", "node AS origin", "node", "0L AS height")).frame
    ]

    jumps, n_jumps, stride = edges, edges.n_rows, 1
    while n_jumps:
        # Union jumps with path nodes so that one join advances both. A null height marks a jump.
        combined_df = reduce(
            DataFrame.unionByName, path_dfs, jumps.frame.withColumn("height", lit(None))
        )
        ancestors = jumps.select("tree", "origin", "node").renamed(
            node="ancestor", origin="node"
        )
        advanced_df = skew_join(
            combined_df, ancestors, join_keys, uses=combined_df
        ).selectExpr(
            "tree", "origin", "ancestor AS node", f"height + {stride} AS height"
        )
        staged = stage(advanced_df, n_jumps=count_if(col("height").isNull()))
        path_dfs.append(staged.frame.where("height IS NOT NULL"))
        jumps = staged.where("height IS NULL")
        stride = 2 * stride
        if staged.measures["n_jumps"] == n_jumps:
            break
        n_jumps = staged.measures["n_jumps"]

    path_nodes = reduce(DataFrame.unionByName, path_dfs)
    if n_jumps:
        # In an acyclic tree the jump count drops every iteration, so any left lead into a cycle.
        cyclic_origins = jumps.select("tree", "origin")
        path_nodes = skew_join(
            path_nodes, cyclic_origins, ["tree", "origin"], "left_anti", uses=path_nodes
        )
    return path_nodes.withColumnRenamed("origin", "leaf_id")


def _format_paths(turns: DataFrame) -> DataFrame:
    role = col("role")
    escaped_df = turns.withColumns(
        {"opening": turn_prefix(role), "body": escape(col("text"))}
    )
    rendered_df = escaped_df.withColumn(
        "piece", concat("opening", "body", turn_suffix(role))
    ).select(
        "tree",
        "leaf_id",
        "rank",
        "score",
        "height",
        "piece",
        length("opening").alias("skipped"),
        when(role == "assistant", length("body")).alias("length"),
    )
    path_window = Window.partitionBy("tree", "leaf_id").orderBy(desc("height"))
    turn_start = (
        len(BOS_TOKEN) + F.sum(length("piece")).over(path_window) - length("piece")
    )
    span = struct((turn_start + col("skipped")).cast("int").alias("start"), "length")
    ordered_turns = sort_array(collect_list(struct("height", "piece")), asc=False)[
        "piece"
    ]
    return (
        rendered_df.withColumn("span", when(col("length").isNotNull(), span))
        .groupBy("tree", "leaf_id", "rank", "score")
        .agg(
            concat(lit(BOS_TOKEN), array_join(ordered_turns, "")).alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
        .withColumns({"tree": col("tree.value"), "score": col("score").cast("double")})
        .withColumnRenamed("tree", "conv_id")
    )


def _coalesce_role_and_text() -> list[Column]:
    return [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
