"""Format conversations as prefix trees so that shared leading turns are trained on only once.

Each tree is one training row, with its turns in depth-first order and these columns:

- ``token_ids``: the tokens. The template's two markers use the two ids after the vocabulary.
- ``position_ids``: each token's position in its own conversation.
- ``loss_mask``: whether a token belongs to an assistant's text.
- ``turns``: each turn's ``start`` and ``end`` token offsets, its loss ``weight`` (the number of
  conversations that share it), and ``ancestors``, the intervals of all earlier turns of those
  conversations. A token attends to these intervals and causally to its own turn.
- ``conversations``: each ``conv_id`` with the index of its ``last_turn``.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from courtcast.llm import chat_template
from courtcast.llm.batches import find_run_bounds, shuffle_partitions, rebatch_by_group
from courtcast.llm.joins import broadcast_if_small
from courtcast.llm.tokenizer import CachedTokenizer, SharedTokenizer
from courtcast.sources.scratch import WorkingTables

_MIN_TURNS_PER_TASK = 512
_INTERVAL_FIELDS = [("start", pa.int32()), ("end", pa.int32())]
_TURN_FIELDS = [
    *_INTERVAL_FIELDS,
    ("weight", pa.int32()),
    ("ancestors", pa.list_(pa.struct(_INTERVAL_FIELDS))),
]
_MEMBER_FIELDS = [("conv_id", pa.int64()), ("last_turn", pa.int32())]
_TREE_SCHEMA = pa.schema(
    [
        ("token_ids", pa.list_(pa.int32())),
        ("position_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        ("turns", pa.list_(pa.struct(_TURN_FIELDS))),
        ("conversations", pa.list_(pa.struct(_MEMBER_FIELDS))),
    ]
)
_CONVERSATION_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("formatted", pa.string()),
        ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
        ("loss_text", pa.string()),
    ]
)
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class _Message:
    """A formatted turn. Turns share a tree node if their role, text and preceding turns match."""

    role: str
    text: str
    ids: np.ndarray = field(compare=False)
    loss_mask: np.ndarray = field(compare=False)


class _PrefixTree:
    """A prefix tree of turns. Add conversations in sorted order to get a depth-first layout."""

    def __init__(self):
        self.n_tokens = 0
        self.conversations: list[tuple[int | None, int]] = []
        self._messages: list[_Message] = []
        self._turns: list[dict] = []
        self._path: list[int] = []

    def n_shared(self, messages: list[_Message]) -> int:
        """Return the number of leading turns that are already in the tree."""
        for depth, (turn_index, message) in enumerate(zip(self._path, messages)):
            if self._messages[turn_index] != message:
                return depth
        return min(len(self._path), len(messages))

    def add(self, conv_id: int | None, messages: list[_Message]) -> None:
        """Add a conversation, appending only the turns after the shared prefix."""
        del self._path[self.n_shared(messages) :]
        for message in messages[len(self._path) :]:
            ancestors = (
                _attention_intervals(self._turns[self._path[-1]]) if self._path else []
            )
            start, self.n_tokens = self.n_tokens, self.n_tokens + len(message.ids)
            self._path.append(len(self._turns))
            self._messages.append(message)
            self._turns.append(
                {
                    "start": start,
                    "end": self.n_tokens,
                    "weight": 0,
                    "ancestors": ancestors,
                }
            )
        for turn_index in self._path:
            self._turns[turn_index]["weight"] += 1
        self.conversations.append((conv_id, self._path[-1]))

    def as_row(self) -> dict:
        """Return the tree as a row matching ``_TREE_SCHEMA``."""
        positions = []
        for turn, message in zip(self._turns, self._messages):
            offset = sum(
                interval["end"] - interval["start"] for interval in turn["ancestors"]
            )
            positions.append(
                np.arange(offset, offset + len(message.ids), dtype=np.int32)
            )
        return {
            "token_ids": np.concatenate([message.ids for message in self._messages]),
            "position_ids": np.concatenate(positions),
            "loss_mask": np.concatenate(
                [message.loss_mask for message in self._messages]
            ),
            "turns": self._turns,
            "conversations": self.conversations,
        }


def format_prefix_trees(
    turns: DataFrame,
    tokenizer_path: str,
    *,
    max_tokens: int = 16384,
    max_conversations: int = 4096,
) -> DataFrame:
    """Merge rows of ``conv_id``, ``turn``, ``role`` and ``text`` into tokenized prefix trees.

    Conversations are range-partitioned and sorted by their turn hashes, so those with the same
    prefix are adjacent and a very common prefix is still distributed across all tasks. A tree ends
    at ``max_tokens``, at ``max_conversations`` or at a partition boundary, and the next tree
    repeats the prefix. Conversations are never split: one that exceeds ``max_tokens`` gets its own
    tree and must fit in a task's memory.

    A null role or text is treated as empty. Rows are ordered by ``turn`` (nulls last), then by role
    and text, and duplicate rows become duplicate turns. A row with a null ``conv_id`` is its own
    conversation. Empty input produces no trees.
    """

    def clean_string(name: str) -> Column:
        return F.make_valid_utf8(
            F.coalesce(F.col(name).cast("string"), F.lit(""))
        ).alias(name)

    is_unnumbered = F.col("turn").isNull().alias("is_unnumbered")
    messages_df = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(
            is_unnumbered, "turn", clean_string("role"), clean_string("text")
        ).alias("message"),
    )
    build_trees = partial(
        _build_trees,
        tokenizer=SharedTokenizer(turns.sparkSession, tokenizer_path),
        max_tokens=max_tokens,
        max_conversations=max_conversations,
    )
    return _sort_by_path(messages_df).mapInArrow(
        build_trees, from_arrow_schema(_TREE_SCHEMA)
    )


def read_prefix_trees(trees_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each conversation from the tokens that its last token attends to.

    Requires a lossless tokenizer. Returns ``conv_id``, the ``formatted`` text, the ``turns``
    (``role``, ``text``) parsed from it and ``loss_text``, the unescaped text under the loss mask.
    """
    tokenizer = SharedTokenizer(trees_df.sparkSession, tokenizer_path)
    read_trees = partial(_read_trees, tokenizer=tokenizer)
    return trees_df.drop("position_ids").mapInArrow(
        read_trees, from_arrow_schema(_CONVERSATION_SCHEMA)
    )


def _sort_by_path(messages_df: DataFrame) -> DataFrame:
    """Sort turns by ``place``, a per-conversation sort key computed from ids and hashes only."""
    message = F.col("message")
    content_hash = F.xxhash64(message["role"], message["text"])
    turn_key = F.struct(
        message["is_unnumbered"], message["turn"], content_hash.alias("content")
    )
    path = F.sort_array(F.collect_list(turn_key))["content"].alias("path")
    with WorkingTables(messages_df.sparkSession) as scratch:
        paths_df = scratch.store(
            messages_df.where("conv_id IS NOT NULL").groupBy("conv_id").agg(path)
        )
        n_tasks = min(
            1 + messages_df.count() // _MIN_TURNS_PER_TASK,
            shuffle_partitions(messages_df),
        )
        ranked_df = paths_df.repartitionByRange(n_tasks, "path", "conv_id")
        ranked_df = ranked_df.sortWithinPartitions("path", "conv_id").select(
            "conv_id",
            F.spark_partition_id().alias("task"),
            F.monotonically_increasing_id().alias("place"),
        )
        sort_keys_df = scratch.keep(scratch.store(ranked_df))

    null_id_df = messages_df.where("conv_id IS NULL").withColumn(
        "task", F.hash(message)
    )
    keyed_df = messages_df.join(broadcast_if_small(sort_keys_df), "conv_id")
    keyed_df = keyed_df.unionByName(
        null_id_df, allowMissingColumns=True
    ).repartitionById(n_tasks, "task")
    sort_key = F.coalesce("place", -1 - F.monotonically_increasing_id()).alias("place")
    return keyed_df.sortWithinPartitions("place", "message").select(
        "conv_id", "message", sort_key
    )


def _attention_intervals(turn: dict) -> list[dict]:
    """Return the token intervals of a turn and its ancestors, merging adjacent intervals."""
    ancestors = turn["ancestors"]
    start = turn["start"]
    if ancestors and ancestors[-1]["end"] == start:
        ancestors, start = ancestors[:-1], ancestors[-1]["start"]
    return [*ancestors, {"start": start, "end": turn["end"]}]


def _build_trees(
    batches: Iterator[pa.RecordBatch],
    tokenizer: SharedTokenizer,
    max_tokens: int,
    max_conversations: int,
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        tree = _PrefixTree()
        for conv_id, messages in _tokenize_conversations(batches, tokenizer):
            n_shared = tree.n_shared(messages)
            n_tokens = tree.n_tokens + sum(
                len(message.ids) for message in messages[n_shared:]
            )
            within_limits = (
                n_tokens <= max_tokens and len(tree.conversations) < max_conversations
            )
            if tree.conversations and not (n_shared and within_limits):
                yield tree.as_row()
                tree = _PrefixTree()
            tree.add(conv_id, messages)
        if tree.conversations:
            yield tree.as_row()

    trees = iter_rows()
    while batch_rows := list(islice(trees, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _TREE_SCHEMA)


def _tokenize_conversations(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer
) -> Iterator[tuple[int | None, list[_Message]]]:
    for batch, bounds in rebatch_by_group(batches, ["place"]):
        for start in range(0, len(bounds) - 1, _ROWS_PER_BATCH):
            offsets = bounds[start : start + _ROWS_PER_BATCH + 1]
            messages = _format_messages(
                batch["message"][offsets[0] : offsets[-1]], tokenizer.local()
            )
            for conv_id, n_turns in zip(
                batch["conv_id"].take(offsets[:-1]).to_pylist(), np.diff(offsets)
            ):
                yield conv_id, list(islice(messages, n_turns))


def _format_messages(
    messages: pa.StructArray, tokenizer: CachedTokenizer
) -> Iterator[_Message]:
    def encode_texts(texts: list[str]) -> list[np.ndarray]:
        ids, offsets = tokenizer.encode(pa.array(texts, pa.string()))
        return np.split(ids, offsets[1:-1])

    start_id = tokenizer.n_ids
    suffix_ids = [start_id + 1, *encode_texts(["\n"])[0].tolist()]
    roles = messages.field("role").to_pylist()
    texts = messages.field("text").to_pylist()
    headers = encode_texts([chat_template.format_role_line(role) for role in roles])
    bodies = encode_texts([chat_template.escape_text(text) for text in texts])
    for role, text, header_ids, body_ids in zip(roles, texts, headers, bodies):
        ids = np.concatenate([[start_id], header_ids, body_ids, suffix_ids]).astype(
            np.int32
        )
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[1 + len(header_ids) : -len(suffix_ids)] = role == "assistant"
        yield _Message(role, text, ids, loss_mask)


def _read_trees(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[dict]:
        for batch in batches:
            local_tokenizer = tokenizer.local()
            decode = partial(
                _decode, library=local_tokenizer.library, start_id=local_tokenizer.n_ids
            )
            layouts = zip(
                batch["turns"].to_pylist(), batch["conversations"].to_pylist()
            )
            for row_index, (turns, conversations) in enumerate(layouts):
                ids = batch["token_ids"][row_index].values.to_numpy()
                loss_mask = batch["loss_mask"][row_index].values.to_numpy(
                    zero_copy_only=False
                )
                for conversation in conversations:
                    intervals = _attention_intervals(turns[conversation["last_turn"]])
                    indices = np.concatenate(
                        [np.arange(span["start"], span["end"]) for span in intervals]
                    )
                    yield {
                        "conv_id": conversation["conv_id"],
                        **decode(ids[indices], loss_mask[indices]),
                    }

    conversations = iter_rows()
    while batch_rows := list(islice(conversations, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, _CONVERSATION_SCHEMA)


def _decode(
    ids: np.ndarray, loss_mask: np.ndarray, library: Tokenizer, start_id: int
) -> dict:
    markers = {start_id: chat_template.TURN_START, start_id + 1: chat_template.TURN_END}
    parts, loss_parts = [], []
    for start, end in pairwise(
        find_run_bounds(np.where(ids >= start_id, ids, loss_mask))
    ):
        run_ids = ids[start:end].tolist()
        parts.append(
            markers.get(run_ids[0])
            or library.decode(run_ids, skip_special_tokens=False)
        )
        if loss_mask[start]:
            loss_parts.append(chat_template.unescape(parts[-1]))
    formatted = "".join(parts)
    turns = chat_template.parse_turns(formatted)
    return {"formatted": formatted, "turns": turns, "loss_text": "".join(loss_parts)}
