"""Build reply trees from quoted text for conversations that fit in a single task."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

# Ways to link a message to its parent, ordered from weakest to strongest evidence.
_LINK_TYPES = ("turn", "nested quote", "quote")
_TURN, _NESTED_QUOTE, _QUOTE = range(len(_LINK_TYPES))
_THREAD_POSITIONS_TYPE = pa.list_(
    pa.struct(
        [("position", pa.int64()), ("reply_to", pa.int64()), ("linked_by", pa.string())]
    )
)

_Passages = list[tuple[int, int, int]]


def resolve_reply_tree(passages: Column | str) -> Column:
    """Compute each message's ``position``, ``reply_to`` and ``linked_by`` from ``passages``."""

    def resolve_batch(conversations: pa.Array) -> pa.Array:
        return pa.array(
            [
                _resolve_conversation(_iter_messages(conversation.values))
                for conversation in conversations
            ],
            _THREAD_POSITIONS_TYPE,
        )

    return F.arrow_udf(resolve_batch, from_arrow_type(_THREAD_POSITIONS_TYPE))(passages)


def _iter_messages(conversation: pa.ListArray) -> Iterator[_Passages]:
    passages = zip(
        *(field.to_numpy().tolist() for field in conversation.flatten().flatten())
    )
    return (
        list(islice(passages, n))
        for n in conversation.value_lengths().to_numpy().tolist()
    )


def _resolve_conversation(
    messages: Iterable[_Passages],
) -> list[tuple[int, int | None, str | None]]:
    link_types, parents = zip(*_find_parent_links(messages))
    positions = _depth_first_positions(parents)
    replies = zip(positions[1:], parents[1:], link_types[1:])
    return [
        (0, None, None),
        *(
            (position, positions[parent], _LINK_TYPES[link_type])
            for position, parent, link_type in replies
        ),
    ]


def _find_parent_links(messages: Iterable[_Passages]) -> list[tuple[int, int]]:
    """Return the strongest (link type, parent) for each message, using a hash join on passages."""
    latest_source: dict[int, int] = {}
    links: list[tuple[int, int]] = []
    for message_index, passages in enumerate(messages):
        links.append((_TURN, message_index - 1))
        quoted_sizes: defaultdict[int, Counter[int]] = defaultdict(Counter)
        for level, passage, size in passages:
            if level and passage in latest_source:
                quoted_sizes[level][latest_source[passage]] += size
        latest_source |= {
            passage: message_index for level, passage, _ in passages if not level
        }

        reply, link_type = message_index, _QUOTE
        for level in sorted(quoted_sizes):
            _, source = max(
                (size, candidate) for candidate, size in quoted_sizes[level].items()
            )
            if source < reply:
                links[reply] = max(links[reply], (link_type, source))
            reply, link_type = source, _NESTED_QUOTE
    return links


def _depth_first_positions(parents: Sequence[int]) -> list[int]:
    """Return each message's preorder traversal position. Parents must precede their replies."""
    replies = range(1, len(parents))
    subtree_sizes = [1] * len(parents)
    for reply in reversed(replies):
        subtree_sizes[parents[reply]] += subtree_sizes[reply]
    positions, next_child_position = [0], [1]
    for reply in replies:
        positions.append(next_child_position[parents[reply]])
        next_child_position.append(positions[reply] + 1)
        next_child_position[parents[reply]] += subtree_sizes[reply]
    return positions
