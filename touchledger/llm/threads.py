"""Order chat messages by thread, inferring reply relationships from quoted text.

Quoted passages are joined to their source messages by hash to build a reply tree for each
conversation, which is then traversed depth first. The strategy depends on conversation size. Small
conversations are shuffled once and resolved within a single task (``reply_tree``). Large ones,
which may be arbitrarily skewed, use distributed joins and list ranking over an Euler tour.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchledger.llm.batches import map_texts
from touchledger.llm.quotes import PARSED_MESSAGE_SCHEMA, parse_message
from touchledger.llm.reply_tree import resolve_reply_tree
from touchledger.llm.rows import text_or_empty
from touchledger.operators.groups import GroupedRows, after, before, overall
from touchledger.operators.skew import broadcast_or_salt
from touchledger.workspace import checkpoint, releasing_shuffles, stored

CHAT_TEMPLATE = "<|%s|>\n%s<|end|>\n"

_MESSAGE_KEY = ["conversation", "arrival"]
# Estimated memory overhead per message (excluding its text) and per passage.
_MESSAGE_BYTES, _PASSAGE_BYTES = 100, 40


def thread_conversations(
    messages: DataFrame,
    template: str = CHAT_TEMPLATE,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    task_bytes: int = 1 << 22,
) -> DataFrame:
    """Return one row per message, with a ``position`` that orders replies after their parents.

    A quoted passage is attributed to the latest earlier message in the conversation that wrote it.
    Each quote level resolves to the message that contributed the most text, with ties going to the
    later message. A message's parent is the source of its outermost quote level (``linked_by`` is
    "quote"). It falls back to the message quoted one level deeper by a later message ("nested
    quote"), and then to the previous turn ("turn"). ``reply_to`` is the parent's position. Replies
    to the same parent stay in turn order.

    The output also has the conversation, turn and role columns, ``text`` with quotes and their
    attribution lines removed, and ``formatted``, which is ``template`` rendered with role and text.
    Concatenating ``formatted`` by position gives a conversation's transcript.

    Rows are deduplicated. Null text is treated as empty and a null role is formatted as "unknown".
    Null turns sort last, and ties are broken by a hash of role and text. Rows with a null
    conversation id are grouped into one conversation. Extra columns are ignored, and empty input
    returns no rows. Conversations larger than ``task_bytes`` are never collected into a single
    task; this threshold does not affect the result.
    """
    with releasing_shuffles(messages.sparkSession):
        parsed = stored(
            _parse_message_rows(
                messages, conversation_col, turn_col, role_col, text_col
            )
        )
        sizes = parsed.groupBy("conversation").agg(F.sum("bytes").alias("bytes"))
        large_keys = stored(
            sizes.where(F.col("bytes") > task_bytes).select("conversation")
        )
    if large_keys.isEmpty():
        threaded = _resolve_threads_local(parsed)
    else:
        join_large = partial(
            broadcast_or_salt, parsed, large_keys, "conversation", "arrival"
        )
        small = _resolve_threads_local(join_large("left_anti"))
        threaded = small.union(
            _resolve_threads_distributed(stored(join_large("left_semi"))).select(
                small.columns
            )
        )
    return threaded.select(
        F.col("conversation.id").alias(conversation_col),
        "position",
        F.col("arrival.turn").alias(turn_col),
        F.col("role").alias(role_col),
        "reply_to",
        "linked_by",
        F.col("body").alias("text"),
        F.format_string(template, F.coalesce("role", F.lit("unknown")), "body").alias(
            "formatted"
        ),
    )


def _parse_message_rows(
    messages: DataFrame,
    conversation_col: str,
    turn_col: str,
    role_col: str,
    text_col: str,
) -> DataFrame:
    """Parse each message into ``body`` and ``passages``, and estimate their size in ``bytes``.

    ``arrival`` is the sort and deduplication key within a conversation. Parsing runs before any
    shuffle because nested quotes can make up most of the text.
    """
    selected = messages.select(
        conversation_col, turn_col, role_col, text_or_empty(text_col)
    )
    overhead = f"{_MESSAGE_BYTES} + {_PASSAGE_BYTES}L * size(parsed.passages)"
    return (
        selected.toDF("id", "turn", "role", "text")
        .withColumn(
            "parsed",
            map_texts(partial(map, parse_message), PARSED_MESSAGE_SCHEMA, "text"),
        )
        .selectExpr(
            "struct(id) AS conversation",
            "struct(turn IS NULL, turn, xxhash64(role IS NULL, role, text)) AS arrival",
            "role",
            "parsed.*",
            "exists(parsed.passages, passage -> passage.level > 0) AS quotes",
            f"octet_length(concat_ws('', role, parsed.body)) + {overhead} AS bytes",
        )
    )


def _resolve_threads_local(parsed: DataFrame) -> DataFrame:
    """Resolve message parents and positions for conversations small enough to fit in one task."""
    sorted_messages_sql = (
        "sort_array(collect_list(struct(arrival, role, body, passages)))"
    )
    return (
        parsed.repartition("conversation")
        .dropDuplicates(_MESSAGE_KEY)
        .groupBy("conversation")
        .agg(F.expr(sorted_messages_sql).alias("message"))
        .withColumn("place", resolve_reply_tree("message.passages"))
        .select("conversation", F.inline(F.arrays_zip("message", "place")))
        .select(
            "conversation", "message.arrival", "message.role", "message.body", "place.*"
        )
    )


def _resolve_threads_distributed(parsed: DataFrame) -> DataFrame:
    """Resolve message parents and positions across tasks, for conversations of any size."""
    numbered = checkpoint(_number_messages(parsed))
    join_keys = ["conversation", "message"]
    tree = checkpoint(
        numbered.join(_find_quoted_parents(parsed, numbered), join_keys, "left")
        .withColumn("parent", F.expr("coalesce(parent, nullif(message - 1, -1))"))
        .withColumn(
            "linked_by", F.expr("coalesce(linked_by, if(message > 0, 'turn', NULL))")
        )
    )
    positions = checkpoint(_depth_first_positions(tree))
    threaded = tree.join(positions, join_keys).join(
        positions.toDF("conversation", "parent", "reply_to"),
        ["conversation", "parent"],
        "left",
    )
    bodies = parsed.select(*_MESSAGE_KEY, "role", "body").dropDuplicates(_MESSAGE_KEY)
    return bodies.join(threaded, _MESSAGE_KEY)


def _number_messages(parsed: DataFrame) -> DataFrame:
    """Assign each ``message`` an index and add its conversation's ``size`` and ``quotes`` flag."""
    distinct = checkpoint(parsed.select(*_MESSAGE_KEY, "quotes").distinct())
    conversations = GroupedRows.ordered(distinct, ["conversation"], ["arrival"])
    return conversations.add(
        message=before.count(), size=overall.count(), quotes=overall.max("quotes")
    ).rows


def _find_quoted_parents(parsed: DataFrame, numbered: DataFrame) -> DataFrame:
    """Return each message's ``parent`` where it can be inferred from quotes."""
    passages = (
        parsed.select(*_MESSAGE_KEY, "passages")
        .dropDuplicates(_MESSAGE_KEY)
        .join(numbered.where("quotes"), _MESSAGE_KEY)
        .select("conversation", "message", F.inline("passages"))
    )
    # As-of join on the passage hash. Within a message, quoted passages sort before original ones.
    by_passage = GroupedRows.ordered(
        passages.withColumn("outward", -F.col("level")),
        ["conversation", "passage"],
        ["message", "outward"],
    )
    parents_by_level = (
        by_passage.add(source=before.max("if(level = 0, message, NULL)"))
        .rows.where("level > 0 AND source IS NOT NULL")
        .groupBy("conversation", "message", "level", "source")
        .agg(F.sum("size").alias("size"))
        .groupBy("conversation", "message", "level")
        .agg(F.expr("max_by(source, struct(size, source)) AS parent"))
    )
    level_window = Window.partitionBy("conversation", "message").orderBy("level")
    return (
        parents_by_level.withColumn("quoter", F.lag("parent").over(level_window))
        .selectExpr(
            "conversation", "coalesce(quoter, message) AS message", "parent", "quoter"
        )
        .where("parent < message")
        .groupBy("conversation", "message")
        .agg(
            F.expr("max_by(parent, struct(quoter IS NULL, parent)) AS parent"),
            F.expr("if(bool_or(quoter IS NULL), 'quote', 'nested quote') AS linked_by"),
        )
    )


def _depth_first_positions(tree: DataFrame) -> DataFrame:
    """Compute the ``position`` of each ``message`` in a preorder traversal of its conversation.

    The Euler tour has an entry step 2m and an exit step 2m + 1 for message m. Each step points to
    its successor, and pointer doubling counts the remaining entries. Every step has one
    predecessor, so the joins have no hot key. A conversation is excluded from later iterations
    once its pointers span the whole tour.
    """
    # Group each message's entry step with the exit steps of its replies, in that order.
    steps = tree.selectExpr(
        "conversation",
        "size",
        "stack(2, message, 2 * message, parent, 2 * message + 1) AS (under, step)",
    ).where("under IS NOT NULL")
    tour = checkpoint(
        GroupedRows.ordered(steps, ["conversation", "under"], ["step"])
        .add(next_exit=after.min("step"))
        .rows.selectExpr(
            "conversation",
            "size",
            "step",
            "coalesce(next_exit - 1, 2 * under + 1) AS target",
            "1 - step % 2 AS entries",
        )
    )
    max_tour_length = 2 * (tree.select(F.max("size")).first()[0] or 0) - 1
    finished, stride = [], 1
    while stride < max_tour_length:
        finished.append(tour.where(f"2 * size - 1 <= {stride}"))
        tour = tour.where(f"2 * size - 1 > {stride}")
        successors = tour.drop("size").toDF("conversation", "target", "beyond", "more")
        tour = checkpoint(
            tour.join(successors, ["conversation", "target"], "left").selectExpr(
                "conversation",
                "size",
                "step",
                "beyond AS target",
                "entries + nvl(more, 0) entries",
            )
        )
        stride *= 2
    return (
        reduce(DataFrame.union, finished, tour)
        .where("step % 2 = 0")
        .selectExpr(
            "conversation", "step DIV 2 AS message", "size - entries AS position"
        )
    )
