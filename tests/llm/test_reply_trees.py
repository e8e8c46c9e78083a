"""Tests for reply trees and chat formatting. All chat turns are synthetic."""

import hashlib
import random

from pyspark.sql.functions import col

from tagloom.llm import chat_template, queries, reply_trees
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    to_sorted_tuples,
    table,
    with_conflicting_columns,
)

MESSAGES_SCHEMA = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def collect_texts_by_rank(formatted_df):
    turn_texts = chat_template.parse_turns(col("formatted"))["text"]
    return {
        (conv_id, rank): texts
        for conv_id, rank, texts in formatted_df.select(
            "conv_id", "rank", turn_texts
        ).collect()
    }


def test_finds_and_ranks_all_paths_in_random_trees(either_spark):
    rng, rows, expected = random.Random(0), [], {}
    for conv_id, max_parent_offset in enumerate([1, 2, 3, 8, 40]):
        parents = [
            None,
            *(rng.randrange(max(n - max_parent_offset, 0), n) for n in range(1, 20)),
        ]
        scores, paths = [float(rng.randrange(3)) for _ in parents], []
        for node, parent in enumerate(parents):
            paths.append([node] if parent is None else [*paths[parent], node])
            rows.append((conv_id, node, parent, "user", str(node), scores[node]))
        leaf_paths = [path for path in paths if path[-1] not in parents]
        leaf_paths.sort(
            key=lambda p: (-sum(scores[n] for n in p) / len(p), -len(p), p[-1])
        )
        expected |= {
            (conv_id, rank): list(map(str, path))
            for rank, path in enumerate(leaf_paths, start=1)
        }
    messages_df = table(either_spark, rows, MESSAGES_SCHEMA)
    assert (
        collect_texts_by_rank(reply_trees.format_best_paths(messages_df, n_branches=20))
        == expected
    )


def test_handles_cycles_orphans_and_duplicate_ids(spark):
    rows = [
        (1, 1, None, "user", "question", None),
        (1, 2, 1, "assistant", "poor", 0.1),
        (1, 3, 1, "assistant", "draft", 0.0),
        (1, 3, 1, "assistant", "good", 0.9),
        (1, 4, 1, "assistant", "unscored", float("nan")),
        (1, None, 3, "user", "no id", 9.0),
        (1, 5, 6, "user", "cycle", 9.0),
        (1, 6, 5, "user", "cycle", 9.0),
        (1, 7, 6, "user", "below a cycle", 9.0),
        (2, 1, 1, "user", "its own parent", None),
        (None, 8, 99, None, "orphan", None),
    ]
    formatted_df = reply_trees.format_best_paths(
        with_conflicting_columns(table(spark, rows, MESSAGES_SCHEMA))
    )
    assert to_sorted_tuples(
        formatted_df.select("conv_id", "formatted", "loss_spans").collect()
    ) == [
        (1, "<s>[INST]question[/INST][ANSWER]good</s>", [(32, 4)]),
        (None, "<s>[ROLE][TEXT]orphan[/ROLE]", []),
    ]


def test_adversarial_texts_round_trip_through_chat_template(spark):
    rng = random.Random(0)
    fragments = [
        *chat_template.CONTROL_STRINGS,
        "&",
        "amp;",
        "&lt;",
        "&lsqb;",
        "[",
        "<",
        "INST]",
        "\n",
        "🙂",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(150)
    ] + EDGE_CASE_TEXTS
    roles = ["user", "assistant", "assistant", "system", "tool", "[TEXT]</s>", None]
    rows = [
        (n % 4, rng.choice([n, n, 5, None]), rng.choice(roles), t)
        for n, t in enumerate(texts)
    ]
    rows += rows[:9]

    def compute_expected_digest(conv_id):
        turns = [
            (turn is None, turn or 0, role or "", t or "")
            for c, turn, role, t in rows
            if c == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        return conv_id, len(turns), hashes[0], len(loss_text), hashes[1]

    turns_df = with_conflicting_columns(
        table(spark, rows, queries.TABLE_SCHEMAS["conversations"])
    )
    result_df = queries.conversation_digests(turns_df).drop("formatted_chars")
    assert to_sorted_tuples(result_df.collect()) == [
        compute_expected_digest(conv_id) for conv_id in range(4)
    ]


def test_handles_skewed_conversation_sizes(spark):
    turns_df = spark.range(30_000).selectExpr(
        "if(id < 25000, 0, id) AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "repeat(concat(id, 'é🙂'), 30) AS text",
    )
    result = queries.conversation_digests(turns_df).where("conv_id = 0").first()
    loss_text = "".join(f"{turn}é🙂" * 30 for turn in range(1, 25_000, 2))
    assert result.n_turns == 25_000
    assert result.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()
