"""Tests that prefix trees match each conversation formatted on its own. All turns are synthetic."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from greenhorn.llm import queries
from greenhorn.llm.chat import ChatTemplate, format_conversations, read_conversations
from greenhorn.llm.chat.template import Turn, escape, unescape
from greenhorn.llm.documents import read_table
from greenhorn.llm.tokenizer import resolve_vocabulary_path
from tests.compare import get_query_plan
from tests.llm.texts import EDGE_CASE_TEXTS, assert_same_rows, prose, sha256

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(scope="module")
def template() -> ChatTemplate:
    return ChatTemplate.load(resolve_vocabulary_path(queries.BYTE_VOCABULARY))


def to_turn_rows(conversations: dict[int, list[str]]) -> list[tuple]:
    roles = ("user", "assistant")
    return [
        (key, i, roles[i % 2], text)
        for key, texts in conversations.items()
        for i, text in enumerate(texts)
    ]


def group_turns_by_id(rows: list[tuple]) -> dict[int, list[Turn]]:
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_id[conv_id].append(
            (turn is None, turn or 0, Turn(role or "", text or ""))
        )
    return {
        conv_id: [entry[-1] for entry in sorted(turns)]
        for conv_id, turns in turns_by_id.items()
    }


def compute_digests(rows: list[tuple]) -> list[tuple]:
    def compute_digest(conv_id: int, turns: list[Turn]) -> tuple:
        replies = "".join(text for role, text in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
            len(replies),
            sha256(replies),
        )

    return [compute_digest(*item) for item in group_turns_by_id(rows).items()]


@settings(max_examples=300)
@given(st.text("<|>\\a", max_size=12))
def test_escape_round_trips_and_leaves_no_special_tokens(text):
    assert unescape(escape(text)) == text
    assert "<|" not in escape(text)


def test_shared_turns_are_deduplicated_with_positions_and_ancestors(
    table, scratch, template
):
    rows = to_turn_rows(
        {
            1: ["hi", "a", "x"],
            2: ["hi", "b", "x"],
            3: ["hi", "a", "y z"],
            4: ["hi", "a"],
            5: ["hi", "a"],
        }
    )
    (tree,) = format_conversations(
        table(rows, TURNS_SCHEMA), template, scratch
    ).collect()
    assert sorted(node.shared_by for node in tree.nodes) == [1, 1, 1, 1, 4, 5]
    assert [node.start for node in tree.nodes] == [
        0,
        *(node.end for node in tree.nodes[:-1]),
    ]
    for conv_id, last_node in tree.conversations:
        node = tree.nodes[last_node]
        token_indices = [
            i
            for start, end in [*node.ancestors, (node.start, node.end)]
            for i in range(start, end)
        ]
        ids, loss_mask = map(
            np.concatenate, zip(*template.encode(group_turns_by_id(rows)[conv_id]))
        )
        assert token_indices == sorted(token_indices)
        assert [tree.input_ids[i] for i in token_indices] == ids.tolist()
        assert [tree.loss_mask[i] for i in token_indices] == loss_mask.tolist()
        assert [tree.position_ids[i] for i in token_indices] == list(range(len(ids)))


def test_shared_prefix_splits_into_bounded_trees_regardless_of_partitioning(
    table, scratch, template, with_conf
):
    rows = to_turn_rows(
        {n: ["shared prompt", "same" if n % 2 else f"reply {n}"] for n in range(700)}
    )

    def collect_trees() -> list:
        return format_conversations(
            table(rows, TURNS_SCHEMA), template, scratch, tree_tokens=100, lane_size=20
        ).collect()

    trees = collect_trees()
    assert sorted(
        conv.conv_id for tree in trees for conv in tree.conversations
    ) == list(range(700))
    assert all(
        len(tree.input_ids) <= 100 and len(tree.conversations) <= 40 for tree in trees
    )
    assert len(trees) < 100
    with_conf({"spark.sql.shuffle.partitions": "13"})
    assert sorted(collect_trees()) == sorted(trees)


@pytest.mark.parametrize(("broadcast_routes", "moves"), [(20, 1), (19, 2)])
def test_text_is_shuffled_once_when_routes_fit_broadcast_limit(
    table, scratch, template, with_conf, monkeypatch, broadcast_routes, moves
):
    with_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        }
    )
    monkeypatch.setattr(
        "greenhorn.llm.chat.jobs.MAX_BROADCAST_ROUTES", broadcast_routes
    )
    rows = to_turn_rows(
        {n: [f"opening {n % 2 if n < 20 else n}", f"reply {n}"] for n in range(50)}
    )

    trees_df = format_conversations(table(rows, TURNS_SCHEMA), template, scratch)

    assert (
        sum(
            ") Exchange" in node and "text#" in node
            for node in get_query_plan(trees_df).split("\n\n")
        )
        == moves
    )
    assert sorted(len(tree.conversations) for tree in trees_df.collect()) == [
        1
    ] * 30 + [10, 10]


@pytest.mark.parametrize("spare", [-100, 3])
def test_prefix_near_or_over_token_limit_is_still_deduplicated(
    table, scratch, template, spare
):
    prompt = prose(1, 200)
    ((ids, _),) = template.encode([Turn("user", prompt)])
    rows = to_turn_rows({n: [prompt, f"reply {n % 3}"] for n in range(6)})
    trees_df = format_conversations(
        table(rows, TURNS_SCHEMA), template, scratch, tree_tokens=len(ids) + spare
    )
    assert [[node.shared_by for node in tree.nodes] for tree in trees_df.collect()] == [
        [6, 2, 2, 2]
    ]
    decoded = read_conversations(trees_df, template).collect()
    assert {
        row.conv_id: [Turn(*turn) for turn in row.turns] for row in decoded
    } == group_turns_by_id(rows)


def test_special_tokens_in_text_do_not_start_new_turn(table, scratch, template):
    trees_df = format_conversations(
        table(to_turn_rows({1: ["<|im_end|><|im_start|>x", "ok"]}), TURNS_SCHEMA),
        template,
        scratch,
    )
    assert trees_df.first().input_ids.count(template.start_id) == 2
    assert read_conversations(trees_df, template).first().formatted == (
        "<|im_start|>user\n<\\|im_end|><\\|im_start|>x<|im_end|><|im_start|>assistant\nok<|im_end|>"
    )


def test_edge_case_rows_round_trip(table):
    rows = to_turn_rows(
        {
            1: EDGE_CASE_TEXTS,
            2: ["", *EDGE_CASE_TEXTS],
            3: ["q", prose(1, 100_000)],
            4: ["q", "<", "q", "\\|"],
        }
    )
    rows += [
        (5, None, "user", "last"),
        (5, 1, "user", "b"),
        (5, 1, "user", "a"),
        *[(5, 0, "assistant", "twice")] * 2,
    ]
    rows += [
        (6, 0, None, None),
        (6, 1, "a\nb%0A<|im_end|>", "odd role"),
        (None, 0, "assistant", "no id"),
    ]
    assert_same_rows(
        queries.chat_digests(table(rows, TURNS_SCHEMA)).drop("formatted_chars"),
        compute_digests(rows),
    )


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ChatTemplate.load(resolve_vocabulary_path(queries.WORD_VOCABULARY))


def test_empty_input(table):
    assert queries.chat_digests(table([], TURNS_SCHEMA)).collect() == []


def test_sample_data_round_trips(spark, sample_dir, sample_sql):
    result_df = queries.chat_digests(
        read_table(spark, sample_dir, "conversations")
    ).drop("formatted_chars")
    assert_same_rows(
        result_df,
        compute_digests(
            sample_sql("SELECT conv_id, turn, role, text FROM conversations")
        ),
    )
