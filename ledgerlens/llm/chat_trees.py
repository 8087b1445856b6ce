"""Chat formatting with shared beginnings encoded once.

Many conversations start with the same turns. They are merged into prefix
trees: each turn is one node, written once, depth first. A token's position id
counts along its own conversation, and each node names the stretches of its
ancestors, which are all that its tokens attend to besides the node itself.

Template: ``<|turn|>role<|text|>text<|end|>``. The marks are single tokens. In
roles and texts every ``<|`` is written ``<||``, so no mark can occur in them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.common import tokenizer_file
from ledgerlens.llm.token_counts import rank_encoding

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL).findall
LEARNED_ROLE = "assistant"  # the loss covers the texts of this role

TREE = (
    "input_ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
    "nodes array<struct<start: int, end: int, attends: array<struct<start: int, end: int>>>>, "
    "conversations array<struct<conv_id: bigint, node: int>>"
)


def escape(text: str) -> str:
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


@lru_cache(maxsize=2)
def chat_encoding(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file with the three marks after its last id."""
    return rank_encoding(path, (TURN, TEXT, END))


class ChatTree:
    """One prefix tree, filled with conversations in depth-first order."""

    def __init__(self, encoding: tiktoken.Encoding):
        self._encoding = encoding
        self._marks = [encoding.encode_single_token(mark) for mark in (TURN, TEXT, END)]
        self._path: list[tuple[tuple[str, str], int]] = []  # turns from the root to the last node, with node numbers
        self.input_ids: list[int] = []
        self.position_ids: list[int] = []
        self.loss_mask: list[bool] = []
        self.nodes: list[dict] = []
        self.conversations: list[dict] = []

    def _append(self, role: str, text: str) -> None:
        """Write a turn after the last node of the path."""
        turn, middle, end = self._marks
        head = [turn, *self._encoding.encode_ordinary(escape(role)), middle]
        body = self._encoding.encode_ordinary(escape(text))
        attends: list[dict] = []
        position = 0
        if self._path:
            parent = self.nodes[self._path[-1][1]]
            attends = [*map(dict, parent["attends"])]
            if attends and attends[-1]["end"] == parent["start"]:
                attends[-1]["end"] = parent["end"]
            else:
                attends.append({"start": parent["start"], "end": parent["end"]})
            position = sum(span["end"] - span["start"] for span in attends)
        start = len(self.input_ids)
        self.input_ids += [*head, *body, end]
        self.position_ids += range(position, position + len(self.input_ids) - start)
        self.loss_mask += [False] * len(head) + [role == LEARNED_ROLE] * len(body) + [False]
        self._path.append(((role, text), len(self.nodes)))
        self.nodes.append({"start": start, "end": len(self.input_ids), "attends": attends})

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        """Add a conversation; turns that it shares with the last one are there."""
        shared = 0
        while shared < min(len(turns), len(self._path)) and self._path[shared][0] == turns[shared]:
            shared += 1
        del self._path[shared:]
        for role, text in turns[shared:]:
            self._append(role, text)
        self.conversations.append({"conv_id": conv_id, "node": self._path[-1][1]})

    def row(self) -> dict:
        return {name: getattr(self, name) for name in ("input_ids", "position_ids", "loss_mask", "nodes", "conversations")}


def build_chat_trees(conversations: DataFrame, vocabulary: str, max_tokens: int = 65_536, max_conversations: int = 1024) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``; a row per
    turn) into prefix trees, one row each.

    Conversations are sorted by their sequence of turn hashes, which puts equal
    beginnings side by side, and dealt by range, so that a beginning that many
    share is spread over tasks. A tree is closed when it has ``max_tokens`` or
    ``max_conversations``; the next one writes the shared turns again.

    A null role or text counts as empty. Repeated rows and turns are all kept,
    in the order of turn, role and text. Other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = ChatTree(chat_encoding(vocabulary))
        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id"), batch.column("turns")):
                tree.add(conv_id.as_py(), [(turn["role"], turn["text"]) for turn in turns.as_py()])
                if len(tree.input_ids) >= max_tokens or len(tree.conversations) >= max_conversations:
                    yield pa.RecordBatch.from_pylist([tree.row()], schema)
                    tree = ChatTree(chat_encoding(vocabulary))
        if tree.conversations:
            yield pa.RecordBatch.from_pylist([tree.row()], schema)

    span = [("start", pa.int32()), ("end", pa.int32())]
    schema = pa.schema({
        "input_ids": pa.list_(pa.int32()),
        "position_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
        "nodes": pa.list_(pa.struct([*span, ("attends", pa.list_(pa.struct(span)))])),
        "conversations": pa.list_(pa.struct({"conv_id": pa.int64(), "node": pa.int32()})),
    })
    filled = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    turns = F.sort_array(F.collect_list(F.struct("turn", filled("role"), filled("text")))).alias("turns")
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns)
    path = F.transform("turns", lambda turn: F.xxhash64(turn["role"], turn["text"]))
    ordered = whole.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(build, TREE)


def read_chat_trees(trees: DataFrame, vocabulary: str) -> DataFrame:
    """Read every conversation back from its tree, through the stretches that
    its last turn attends to: ``conv_id``, ``n_turns``, ``turns_sha256`` (role and
    text, each with a line end), ``loss_chars`` and ``loss_sha256`` (the text
    under the loss mask) and ``formatted_chars``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = chat_encoding(vocabulary)
        decode = lambda ids: encoding.decode_bytes(ids).decode()
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            for tree in batch.to_pylist():
                rows = []
                for conversation in tree["conversations"]:
                    node = tree["nodes"][conversation["node"]]
                    spans = [slice(span["start"], span["end"]) for span in [*node["attends"], node]]
                    ids = [i for span in spans for i in tree["input_ids"][span]]
                    learned = [m for span in spans for m in tree["loss_mask"][span]]
                    formatted, turns = decode(ids), []
                    for role, text in TURNS(formatted):
                        turns.append(f"{unescape(role)}\n{unescape(text)}\n")
                    # Texts are unescaped one by one: a run of learned tokens is one text.
                    loss, run = [], []
                    for i, masked in zip([*ids, 0], [*learned, False]):
                        if masked:
                            run.append(i)
                        elif run:
                            loss.append(unescape(decode(run)))
                            run = []
                    lost = "".join(loss)
                    rows.append((conversation["conv_id"], len(turns), digest("".join(turns)), len(lost), digest(lost), len(formatted)))
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return trees.mapInArrow(read, schema)


def chat_digests(conversations: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Format all conversations into trees and read each back."""
    vocabulary = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")
    return read_chat_trees(build_chat_trees(conversations, vocabulary), vocabulary)
