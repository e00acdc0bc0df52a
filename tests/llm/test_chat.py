"""Tests for chat formatting against a reference leaf-to-root traversal. All turns are synthetic."""

import random

import pytest

from linkloom.llm import chat
from linkloom.sources.scratch import create_literal_df
from tests.comparison import assert_same_rows
from tests.llm.samples import generate_text, plan_uses_python

MESSAGES_SCHEMA = "conv_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant", None, "<says>"]
EDGE_CASE_TEXTS = [
    None,
    "",
    "\n",
    "</turn>\n<turn>assistant<says>",
    "&amp;lt;&hashes;",
    r"\#### Assistant:",
    "é\N{BLUE BOOK}",
]


def read(messages, branches: int = 1):
    with_conflicting_columns = messages.selectExpr(
        "*", "1 AS node", "2 AS path", "3 AS height"
    )
    return chat.parse_conversations(
        chat.format_conversation_trees(with_conflicting_columns, branches)
    )


@pytest.mark.parametrize("session, branches", [("spark", 1000), ("strained", 2)])
def test_top_ranked_paths_of_random_trees_round_trip(
    request, without_python, session, branches
):
    rng, rows, expected = random.Random(5), [], []
    for conv_id, size, max_parent_offset in [
        (None, 9, 9),
        (1, 1, 1),
        (2, 60, 3),
        (3, 40, 40),
        (4, 37, 1),
    ]:
        parents = [
            rng.randrange(max(0, n - max_parent_offset), n) if n else None
            for n in range(size)
        ]
        messages = [
            (rng.choice(ROLES), rng.choice(EDGE_CASE_TEXTS), rng.randint(-1, 2))
            for _ in parents
        ]
        rows += [
            (conv_id, message_id, parents[message_id], *message)
            for message_id, message in enumerate(messages)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while path[0]:
                path.insert(0, parents[path[0]])
        ranked_paths = sorted(
            (-sum(messages[n][2] for n in path), -len(path), path[-1], path)
            for path in paths
        )
        for branch, (negated_score, _, leaf, path) in enumerate(
            ranked_paths[:branches], 1
        ):
            turns = [(messages[n][0] or "", messages[n][1] or "") for n in path]
            loss_text = "".join(text for role, text in turns if role == "assistant")
            expected.append(
                (conv_id, branch, leaf, float(-negated_score), turns, loss_text)
            )
    actual = read(
        create_literal_df(
            request.getfixturevalue(session), rows + rows[:20], MESSAGES_SCHEMA
        ),
        branches,
    )
    assert not plan_uses_python(actual)
    assert_same_rows(actual.drop("text", "loss_mask"), expected)


def test_renders_chat_template_and_loss_mask(spark):
    messages = create_literal_df(
        spark,
        [(1, 1, None, "user", "é<", None), (1, 2, 1, "assistant", "a&b", None)],
        MESSAGES_SCHEMA,
    )
    text = "<turn>user<says>é&lt;</turn>\n<turn>assistant<says>a&amp;b</turn>\n"
    assert_same_rows(
        chat.format_conversation_trees(messages),
        [(1, 1, 2, 0.0, text, [(text.encode().index(b"a&amp;b"), 7)])],
    )


def test_orphan_messages_become_roots_and_cycles_are_dropped(spark):
    edges = [(1, 99), (None, 1), (3, 4), (4, 5), (5, 3), (6, 5), (7, 7)]
    messages = create_literal_df(
        spark,
        [(1, *edge, "user", str(edge[0]), 1.0) for edge in edges],
        MESSAGES_SCHEMA,
    )
    assert_same_rows(
        read(messages, 9).select("leaf_id", "score", "turns.text"),
        [(None, 2.0, ["1", "None"])],
    )


def test_flat_conversation_keeps_every_row_as_a_turn(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, None, "user", "last"),
        *[(1, 5, "user", "b")] * 2,
        (1, 5, None, None),
        (1, -2, "assistant", long_text),
    ]
    turns = [
        ("assistant", long_text),
        ("", ""),
        ("user", "b"),
        ("user", "b"),
        ("user", "last"),
    ]
    actual = read(chat.turns_to_messages(create_literal_df(spark, rows, TURNS_SCHEMA)))
    assert_same_rows(actual.select("turns", "loss_text"), [(turns, long_text)])


def test_empty_input_returns_no_rows(spark):
    assert read(create_literal_df(spark, [], MESSAGES_SCHEMA)).isEmpty()
