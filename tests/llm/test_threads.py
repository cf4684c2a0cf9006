from functools import partial

import pytest

from tests.llm.samples import random_text, table
from tests.support import assert_same_rows
from touchledger.llm.quotes import parse_message
from touchledger.llm.threads import thread_conversations

# All chat turns in this file are synthetic test data.
MESSAGE_SCHEMA = "conv_id long, turn long, role string, text string"


@pytest.fixture(params=[{}, {"task_bytes": 0}], ids=["within tasks", "across tasks"])
def thread(request):
    return partial(thread_conversations, **request.param)


@pytest.mark.parametrize(
    ("text", "body", "levels"),
    [
        (
            "On Monday, Kim wrote:\n\n> Lou wrote:\n> > Tea?\n> Yes.\nMe too.",
            "Me too.",
            [0, 1, 2],
        ),
        (">>> deep\r\nfirst\r\n > shallow\r\nsecond", "first\nsecond", [0, 0, 1, 3]),
        ("```\n>>> 1 + 1\n```", "```\n>>> 1 + 1\n```", [0]),
        ("As Kim wrote:\na > b", "As Kim wrote:\na > b", [0, 0, 0]),
        (">", "", []),
    ],
)
def test_parse_message_extracts_body_and_quote_levels(text, body, levels):
    parsed_body, passages = parse_message(text)
    assert (parsed_body, [level for level, _, _ in passages]) == (body, levels)


def test_threading_matches_hand_computed_example(spark, thread):
    rows = [
        (1, 0, "user", "Shall we meet on Friday? I can book a room."),
        (1, 1, "user", "Who brings the slides?"),
        (1, 2, "assistant", "> i can BOOK\n> a room\nPlease do."),
        (1, 3, "assistant", "I will."),
        (1, 4, "user", "> > Who brings the slides?\n> I will.\nThanks."),
        (1, 5, "user", "> Nobody wrote this.\nAnything else?"),
        (2, 0, "user", "> Please do.\nWrong thread."),
    ]
    result = thread(table(spark, rows, MESSAGE_SCHEMA)).collect()
    assert_same_rows(
        [
            (r.conv_id, r.position, r.turn, r.reply_to, r.linked_by, r.text)
            for r in result
        ],
        [
            (1, 0, 0, None, None, rows[0][3]),
            (1, 1, 1, 0, "turn", rows[1][3]),
            (1, 2, 3, 1, "nested quote", "I will."),
            (1, 3, 4, 2, "quote", "Thanks."),
            (1, 4, 5, 3, "turn", "Anything else?"),
            (1, 5, 2, 0, "quote", "Please do."),
            (2, 0, 0, None, None, "Wrong thread."),
        ],
    )
    assert "<|assistant|>\nPlease do.<|end|>\n" in [row.formatted for row in result]


def test_recovers_random_reply_trees_with_skewed_conversation(
    spark, rng, thread, small_keys_are_hot
):
    rows, expected = [], []
    for conv_id, size in enumerate([120, 1, 2, 3, 8, 9, 17]):
        bodies = [
            f"Message {turn} says {random_text(rng, 6)}.\nKind regards"
            for turn in range(size)
        ]
        parents = [
            None,
            *(rng.choice([0, t - 1, rng.randrange(t)]) for t in range(1, size)),
        ]
        texts = bodies[:1]
        for parent, text in zip(parents[1:], bodies[1:]):
            texts.append(
                "".join(f"> {line}\n" for line in texts[parent].split("\n")) + text
            )
        preorder, stack = [], [0]
        while stack:
            preorder.append(stack.pop())
            stack += [
                turn for turn in reversed(range(size)) if parents[turn] == preorder[-1]
            ]
        positions = {turn: position for position, turn in enumerate(preorder)}
        rows += [(conv_id, turn, "user", text) for turn, text in enumerate(texts)]
        expected += [
            (conv_id, positions[t], t, positions.get(parents[t]), bodies[t])
            for t in range(size)
        ]
    result_df = thread(table(spark, rows, MESSAGE_SCHEMA))
    assert_same_rows(
        result_df.select("conv_id", "position", "turn", "reply_to", "text"), expected
    )


def test_results_are_independent_of_task_size(spark, rng):
    sentences = [f"{random_text(rng, rng.randint(1, 2))}." for _ in range(12)]

    def random_quoted_text() -> str:
        lines = rng.choices(sentences, k=rng.randint(0, 6))
        return "\n".join("> " * rng.randint(0, 3) + line for line in lines)

    sizes = {None: 40, **{conv_id: rng.randint(1, 40) for conv_id in range(60)}}
    rows = [
        (
            conv_id,
            rng.choice([None, *range(size)]),
            rng.choice([None, "user"]),
            random_quoted_text(),
        )
        for conv_id, size in sizes.items()
        for _ in range(size)
    ]
    messages_df = table(spark, rows + rows[::7], MESSAGE_SCHEMA)
    expected = thread_conversations(messages_df).collect()
    assert {row.linked_by for row in expected} == {
        None,
        "turn",
        "quote",
        "nested quote",
    }
    assert_same_rows(thread_conversations(messages_df, task_bytes=3_000), expected)


def test_handles_nulls_duplicates_and_long_messages(spark, rng, thread):
    long_text = "\n".join(random_text(rng, 5) for _ in range(5000))
    rows = [
        (1, None, "user", "last"),
        (1, 7, None, None),
        (1, 7, None, None),
        (1, 3, "user", long_text),
    ]
    rows += [(None, 0, "user", "one"), (None, 0, "user", "other")]
    result = thread(table(spark, rows, MESSAGE_SCHEMA)).collect()
    first_conversation = sorted(
        (row.position, row.text) for row in result if row.conv_id == 1
    )
    assert first_conversation == [(0, long_text), (1, ""), (2, "last")]
    assert sorted(row.position for row in result if row.conv_id is None) == [0, 1]
    assert "<|unknown|>\n<|end|>\n" in [row.formatted for row in result]


def test_empty_table(spark):
    assert thread_conversations(table(spark, [], MESSAGE_SCHEMA)).collect() == []
