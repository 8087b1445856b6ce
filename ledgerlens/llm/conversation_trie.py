"""A prefix trie of conversations: which share their first turns, and how many.

Conversations are sorted by their sequences of turns, so that those with an equal
beginning lie side by side. A prefix of ``d`` turns is then an interval: it reaches
as far as neighbours have at least ``d`` turns in common. A sparse table answers
the smallest such length within any stretch at once, so every prefix finds its two
ends by binary search, on its own and without a stack. Whatever is known of an
interval's members is a difference of running totals at its ends.

The sorted order is cut into blocks, each a task of its own. Intervals that touch
the edge of a block come in pieces, whose figures are added up.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import work_dir

TURN_KEY = 16  # bytes for each turn in a path
BLOCK = 50_000  # different conversations in a block
CHUNK = 1_000  # range of ids that are joined at a time

PIECES = (
    "node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, n_children bigint, "
    "n_leaves bigint, saved_bytes bigint, parent_conv_id bigint, open boolean, parent_open boolean"
)


def turn_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Per conversation ``path``, the joined hashes of its turns, and ``sizes``,
    the UTF-8 bytes of their texts."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", F.md5(F.concat(F.md5(role), text)).alias("key"), F.octet_length(text).alias("size"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("one"))
    if conversations is not None:
        rows = rows.union(conversations.select(F.col("conv_id").cast("long"), F.lit(None).cast(rows.schema["one"].dataType)))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
    return whole.select("conv_id", F.unhex(F.array_join("all.key", "")).alias("path"), F.col("all.size").alias("sizes"))


class RangeMinimum:
    """The smallest value in any stretch of an array, from a sparse table."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << (len(self.levels) - 1) <= len(values):
            last, step = self.levels[-1], 1 << (len(self.levels) - 1)
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def reach(self, at: np.ndarray, least: np.ndarray, forwards: bool) -> np.ndarray:
        """How far from ``at`` all values are ``least`` or more, searched by
        halving steps: the first place after them, or the last one before."""
        at = at.copy()
        for k in range(len(self.levels) - 1, -1, -1):
            level, step = self.levels[k], 1 << k
            start = at if forwards else at - step + 1
            inside = (start >= (0 if forwards else 1)) & (start < len(level))
            moves = inside & (level[np.where(inside, start, 0)] >= least)
            at += np.where(moves, step if forwards else -step, 0)
        return at

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The smallest value from ``start`` up to ``end``, which is greater."""
        k = np.frexp(end - start)[1] - 1
        found = np.empty(len(start), self.levels[0].dtype)
        for level in np.unique(k):
            here = k == level
            values = self.levels[level]
            found[here] = np.minimum(values[start[here]], values[end[here] - (1 << level)])
        return found


def shared_turns(a: bytes, b: bytes) -> int:
    """Turns at the beginning of both paths."""
    low, high = 0, min(len(a), len(b)) // TURN_KEY
    while low < high:
        middle = (low + high + 1) // 2
        if a[: middle * TURN_KEY] == b[: middle * TURN_KEY]:
            low = middle
        else:
            high = middle - 1
    return low


def prefix_keys(path: bytes, first: int) -> Iterator[bytes]:
    """A hash of each prefix of at least ``first`` turns."""
    held = hashlib.md5(path[: first * TURN_KEY])
    yield held.digest()
    for at in range(first * TURN_KEY, len(path), TURN_KEY):
        held.update(path[at : at + TURN_KEY])
        yield held.digest()


def running(values: np.ndarray) -> np.ndarray:
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])


def block_prefixes(block: pa.Table) -> pa.Table:
    """All prefixes in a block of different paths. A row without copies is the
    last path of the block before."""
    block = block.take(pc.sort_indices(block.column("path").combine_chunks())).combine_chunks()
    paths, before = block.column("path").to_pylist(), None
    if not block.column("copies")[0].as_py():
        before, paths, block = paths[0], paths[1:], block.slice(1)
    n = len(paths)
    lengths = np.array([len(path) // TURN_KEY for path in paths])
    common = np.array([-1, *map(shared_turns, paths, paths[1:])])
    copies, ids = (block.column(name).to_numpy() for name in ("copies", "conv_id"))

    # Bytes of the first turns of every path, one list after the other.
    places = running(lengths + 1)
    steps = np.zeros(places[-1], np.int64)
    steps[np.arange(places[-1]) != np.repeat(places[:-1], lengths + 1)] = pc.list_flatten(block.column("sizes")).to_numpy()
    totals = np.cumsum(steps)
    totals -= np.repeat(totals[places[:-1]], lengths + 1)
    whole = totals[places[1:] - 1]

    # A prefix belongs to the first path that has it.
    n_own = lengths - common
    owner = np.repeat(np.arange(n), n_own)
    first = running(n_own)
    depth = np.arange(first[-1]) - first[owner] + common[owner] + 1
    keys = [key for path, shared in zip(paths, common.tolist()) for key in prefix_keys(path, shared + 1)] if n else []
    known = shared_turns(before, paths[0]) if before is not None else -1
    continued = (owner == 0) & (depth <= known)

    lcp = RangeMinimum(common)
    end = lcp.reach(owner + 1, depth, forwards=True)
    above = np.maximum(depth - 1, 0)
    parent_owner = lcp.reach(owner, above, forwards=False)
    parent = first[parent_owner] + above - common[parent_owner] - 1
    below_root = depth > 0

    n_convs = running(copies)[end] - running(copies)[owner]
    smallest = RangeMinimum(ids).of(owner, end)
    n_children = np.bincount(parent[below_root & ~continued], minlength=len(owner))
    # A path isn't a leaf if the next one goes on from it.
    goes_on = np.concatenate([[before is not None and known * TURN_KEY == len(before)], common[1:] == lengths[:-1]])
    passed = running(goes_on)
    n_leaves = end - owner - (passed[end] - passed[owner + 1]) - (continued & goes_on[0])
    # Bytes of all members below the prefix, less those of its different nodes.
    base = totals[places[owner] + above]
    new = running(whole - totals[places[:-1] + np.maximum(common, 0)])
    own = whole[owner] - np.where(continued, totals[max(known, 0)], base)
    members = running(copies * whole)
    saved = members[end] - members[owner] - n_convs * base - (new[end] - new[owner + 1] + own)

    is_open = continued | (end == n)
    parents = pa.array(keys, pa.binary()).take(pa.array(parent, mask=~below_root))
    columns = {
        "node": pa.array(keys, pa.binary()), "parent": parents, "depth": depth, "conv_id": smallest, "n_convs": n_convs, "n_children": n_children,
        "n_leaves": n_leaves, "saved_bytes": saved, "parent_conv_id": pa.array(smallest[parent], mask=~below_root | is_open[parent]),
        "open": is_open, "parent_open": below_root & is_open[parent],
    }
    return pa.table({name: values if isinstance(values, pa.Array) else pa.array(values) for name, values in columns.items()})


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge conversations (``conv_id``, ``turn``, ``role``, ``text``; a row per
    turn) that begin with the same turns into a trie.

    Returns its nodes and its members. A node has its key ``node``, that of its
    ``parent`` (null for the root, the empty beginning), its ``depth``, the
    smallest ``conv_id`` that begins with it and ``parent_conv_id`` for the parent,
    ``n_convs`` such conversations, ``n_children``, ``n_leaves`` (nodes without
    children in its subtree, itself included) and ``saved_bytes``: what its subtree
    saves if every node's last text is stored once. Members are ``conv_id`` and the
    ``node`` where the conversation ends.

    ``conversations`` may name ids, of which some have no turns; these end at the
    root. A null role or text counts as empty, a null turn comes first, and rows
    with the same turn are all kept, in the order of their hashes. Without any
    conversation there is no node. Other columns are ignored. One conversation's
    turns must fit in memory at some 40 bytes each, but not their texts.
    """
    spark = turns.sparkSession
    folder = work_dir(spark, "conversation-trie", uuid.uuid4().hex)
    turn_paths(turns, conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.parquet(f"{folder}/paths")

    different = paths.groupBy("path", "sizes").agg(F.count("*").alias("copies"), F.min("conv_id").alias("conv_id"))
    blocks = max(1, ceil(paths.count() / BLOCK))
    ordered = different.repartitionByRange(blocks, "path").withColumn("block", F.spark_partition_id())
    ordered.write.parquet(f"{folder}/blocks")
    ordered = spark.read.parquet(f"{folder}/blocks")
    # One row per block: its last path also goes to the next block.
    last = ordered.groupBy("block").agg(F.max("path").alias("path")).select("path", F.lead("block").over(Window.orderBy("block")).alias("block"))
    edges = last.where("block is not null").select("path", F.array().cast("array<int>").alias("sizes"), F.lit(0).alias("copies"), F.lit(0).alias("conv_id"), "block")
    ordered.union(edges).groupBy("block").applyInArrow(block_prefixes, PIECES).write.parquet(f"{folder}/pieces")

    pieces = spark.read.parquet(f"{folder}/pieces")
    total = [F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_bytes")]
    merged = pieces.where("open").groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *total)
    columns = [*merged.columns, "parent_conv_id"]
    inner = pieces.where("not open and not parent_open").select(columns)
    outer = pieces.where("not open and parent_open").select(merged.columns).union(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = inner.union(outer.join(parents, "parent", "left").select(columns))
    return nodes, paths.select("conv_id", F.unhex(F.md5("path")).alias("node"))


def member_digests(members: DataFrame) -> DataFrame:
    """Per node ``ends_sha256``, the SHA-256 of the ids of all conversations that
    end there, ascending and joined by commas. However many these are, they are
    joined in chunks, and the chunks are hashed one after the other."""
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda one: one.cast("string")), ",")
    chunks = members.groupBy("node", F.floor(F.col("conv_id") / CHUNK).alias("chunk")).agg(ids.alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, held = None, None
        for batch in batches:
            done = []
            for key, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    held.update(b",")
                else:
                    done += [(node, held.hexdigest())] if held else []
                    node, held = key, hashlib.sha256()
                held.update(text.encode())
            yield rows(done)
        if held:
            yield rows([(node, held.hexdigest())])

    def rows(done: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.binary()), pa.array([x[1] for x in done], pa.string())], ["node", "ends_sha256"])

    return chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids").mapInArrow(digest, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie with the digest of the conversations that end there."""
    nodes, members = build_trie(turns, conversations)
    found = nodes.join(member_digests(members), "node", "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
