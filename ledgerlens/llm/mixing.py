"""Mixing sources to target weights, in blocks of a fixed number of words.

The texts of a source, one after another, are cut into blocks. Every output
shard draws its number of blocks per source from a multinomial distribution;
the blocks themselves follow from a pseudorandom permutation of each source's
block numbers, so any slot of the mix can be worked out alone and a rerun gives
the same mix. Slots and blocks then meet in a join by block number.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerlens.llm.common import read_documents
from ledgerlens.llm.quality_rules import words_of
from ledgerlens.session import work_dir

SLOTS_IN_TASK = 250_000


@dataclass(frozen=True)
class MixSettings:
    """``max_repeats``: how often a source may be used at most. ``runs``: groups
    that a source's documents are dealt to, to number their words in parallel."""

    block_words: int = 128
    shard_blocks: int = 65_536
    max_repeats: int = 3
    seed: int = 0
    runs: int = 1024


def share_out(sizes: list[int], weights: list[float], max_repeats: int) -> list[float]:
    """Split the total of ``sizes`` by weight, none above ``max_repeats`` times
    its size; what is cut off goes to the others by weight again."""
    targets = [0.0] * len(sizes)
    open_sources, rest = {i for i, size in enumerate(sizes) if size}, float(sum(sizes))
    while open_sources:
        scale = rest / sum(weights[i] for i in open_sources)
        full = {i for i in open_sources if scale * weights[i] > max_repeats * sizes[i]}
        for i in full or open_sources:
            targets[i] = float(max_repeats * sizes[i]) if full else scale * weights[i]
        rest -= sum(targets[i] for i in full)
        open_sources = open_sources - full if full else set()
    return targets


def draw_shards(slots: np.ndarray, shard_blocks: int, seed: int) -> list[np.ndarray]:
    """Blocks per source for each shard: multinomial draws weighted by what is
    still to be placed, so that all shards together hold exactly ``slots``."""
    rng, left, shards = np.random.default_rng(seed), slots.astype(np.int64), []
    while left.sum():
        shard, room = np.zeros_like(left), min(shard_blocks, int(left.sum()))
        while room:
            drawn = np.minimum(rng.multinomial(room, left / left.sum()), left)
            shard, left, room = shard + drawn, left - drawn, room - int(drawn.sum())
        shards.append(shard)
    return shards


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of ``0 .. size - 1`` for each key, at ``index``:
    a Feistel network on the next even number of bits, repeated until the
    result is below ``size``."""
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    value, todo = index.astype(np.uint64), np.ones(len(index), bool)
    while todo.any():
        left, right = value[todo] >> half[todo], value[todo] & mask[todo]
        for step in range(4):
            mixed = (right + key[todo].astype(np.uint64) * np.uint64(4) + np.uint64(step + 1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask[todo])
        value[todo] = (left << half[todo]) | right
        todo = value >= size.astype(np.uint64)
    return value.astype(np.int64)


@F.arrow_udf(LongType())
def _permuted(index: pa.Array, size: pa.Array, key: pa.Array) -> pa.Array:
    return pa.array(permute(*(np.asarray(column) for column in (index, size, key))))


def source_targets(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Target of each source of a table (id, source, size): ``source_no``,
    ``source``, ``source_size``, ``target``, ``blocks`` it has and ``slots`` it
    gets. Sources in the order of their code points, null last, weigh 1, 2, 3
    and so on again. One row per source passes through the driver."""
    rows = sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()
    rows = sorted(rows, key=lambda row: (row.source is None, row.source or ""))
    totals = [row["size"] for row in rows]
    targets = share_out(totals, [1 + i % 3 for i in range(len(rows))], settings.max_repeats)
    table = []
    for no, (row, total, target) in enumerate(zip(rows, totals, targets)):
        blocks = -(-total // settings.block_words)
        table.append((no, row.source, total, target, blocks, round(target / total * blocks) if total else 0))
    schema = "source_no int, source string, source_size long, target double, blocks long, slots long"
    return sizes.sparkSession.createDataFrame(table, schema)


def pack_blocks(sizes: DataFrame, settings: MixSettings) -> DataFrame:
    """Words of each document in each block of its source: ``source_no``,
    ``block``, ``doc_id``, ``from_word`` and ``to_word`` within the document."""
    sizes = sizes.where("size > 0").withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(settings.runs)))
    before = lambda window: F.coalesce(F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = sizes.groupBy("source_no", "run").agg(F.sum("size").alias("size"))
    runs = runs.select("source_no", "run", before(Window.partitionBy("source_no").orderBy("run")).alias("run_start"))
    start = F.col("run_start") + before(Window.partitionBy("source_no", "run").orderBy("doc_id", "size"))
    placed = sizes.join(runs, ["source_no", "run"]).withColumn("start", start)
    words = settings.block_words
    blocks = F.sequence(F.floor(F.col("start") / words), F.floor((F.col("start") + F.col("size") - 1) / words))
    return placed.withColumn("block", F.explode(blocks)).select(
        "source_no",
        "block",
        "doc_id",
        F.greatest(F.lit(0), F.col("block") * words - F.col("start")).alias("from_word"),
        F.least("size", (F.col("block") + 1) * words - F.col("start")).alias("to_word"),
    )


def fill_slots(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """The blocks of the mix: ``shard``, ``place`` (blocks of a shard are read in
    its order), ``source_no`` and ``block``."""
    spark, rows = sources.sparkSession, sources.orderBy("source_no").collect()
    given, draws = np.zeros(len(rows), np.int64), []
    for shard, counts in enumerate(draw_shards(np.array([row.slots for row in rows], np.int64), settings.shard_blocks, settings.seed)):
        draws += [(shard, row.source_no, row.blocks, int(first), int(first + n)) for row, first, n in zip(rows, given, counts) if n]
        given += counts
    # Few rows make many slots, so their number decides on the tasks, not the rows' size.
    tasks = min(max(len(draws), 1), int(given.sum()) // SLOTS_IN_TASK + 1)
    drawn = spark.createDataFrame(draws, "shard int, source_no int, blocks long, first long, end long").repartition(tasks, "shard", "source_no")
    slots = drawn.select("shard", "source_no", "blocks", F.explode(F.sequence("first", F.col("end") - 1)).alias("slot"))
    key = F.lit(settings.seed * 1_000_003) + F.col("source_no")
    return slots.select(
        "shard",
        F.xxhash64(F.lit(settings.seed), "source_no", "slot").alias("place"),
        "source_no",
        _permuted(F.col("slot") % F.col("blocks"), "blocks", key.cast("long")).alias("block"),
    )


def mix_documents(docs: DataFrame, settings: MixSettings = MixSettings(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"):
    """Mix all texts; returns two tables.

    The mix: ``shard``, ``place``, ``source_no``, ``block``, ``doc_id``,
    ``from_word``, ``to_word``, one row per stretch of a document in a block.
    The documents: ``doc_id``, ``size`` in words, ``source_no``, ``source_size``,
    ``target``. A null text has no words and is never taken; null is a source
    like any other; documents of equal ids are placed one after another. Other
    columns are ignored.
    """
    sizes = docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), F.size(words_of(F.coalesce(F.col(text_col), F.lit("")))).cast("long").alias("size")
    )
    folder = work_dir(docs.sparkSession, "source-mix", uuid.uuid4().hex)
    sizes.write.parquet(f"{folder}/sizes")  # words are counted once
    sizes = docs.sparkSession.read.parquet(f"{folder}/sizes")
    sources = source_targets(sizes, settings)
    known = sizes.join(sources, sizes["source"].eqNullSafe(sources["source"])).select("doc_id", "size", "source_no", "source_size", "target")
    # Slots grow with the words, but come from a few rows, so Spark takes them for small
    # and would broadcast them all through the driver.
    mix = fill_slots(sources, settings).hint("merge").join(pack_blocks(known.select("doc_id", "source_no", "size"), settings), ["source_no", "block"])
    return mix, known


def words_taken(docs: DataFrame, settings: MixSettings = MixSettings(), **columns: str) -> DataFrame:
    """Per document: ``size``, ``source_size``, ``target`` of its source and
    ``taken``, the words that the mix takes from it, repeats counted. Rows of
    one id each have what is taken from all of them; null ids have 0."""
    mix, known = mix_documents(docs, settings, **columns)
    taken = mix.groupBy("doc_id").agg(F.sum(F.col("to_word") - F.col("from_word")).alias("taken"))
    return known.drop("source_no").join(taken, "doc_id", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))


def repeat_documents(docs: DataFrame, settings: MixSettings = MixSettings(), id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` as whole documents in the proportions of the mix: each row as
    often as the mix takes its words, rounded up or down by a hash of its id.
    Rows without an id are left out."""
    taken = words_taken(docs, settings, id_col=id_col, text_col=text_col, source_col=source_col)
    chance = F.pmod(F.xxhash64(F.lit(settings.seed), "doc_id"), F.lit(1 << 20)) / (1 << 20)
    copies = taken.where("taken > 0").select(F.col("doc_id").alias("_id"), F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("_copies"))
    copies = copies.where("_copies > 0").dropDuplicates(["_id"])
    repeated = docs.join(copies, docs[id_col] == copies["_id"]).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select(*docs.columns)


def run_source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each."""
    return words_taken(read_documents(spark, base_dir))
