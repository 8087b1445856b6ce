"""Join of documents whose sets of word shingles have a high Jaccard similarity.

Within a group of candidates the join is a T-occurrence search: a document of
``n`` shingles is similar only to documents on at least ``T`` of its inverted
lists. The long lists are set aside, the short ones merged with a heap, and what
occurs there often enough is looked up in the long ones by binary search
(DivideSkip).

Groups are found without comparing documents. Two similar sets differ in few
shingles, so if their hashes are dealt into more segments than that, at least one
segment is equal. How many are, at least, follows from the sets' sizes, and a
document that shares fewer with all others is left out. Of the rest, those with
an equal segment are put into one group, over any number of such segments. Only
segments that many documents share, such as those within a common passage, make
groups of their own, so that they don't tie unrelated documents together.
"""

from __future__ import annotations

import heapq
import uuid
from bisect import bisect_left
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import ROWS_AT_ONCE, WHITE_SPACE, WordCache, read_documents, utf8_texts
from ledgerlens.llm.components import connected_components
from ledgerlens.session import work_dir

GROUP_SHINGLES = 4_000_000  # shingles that one task searches at a time
COMMON_SEGMENT = 50  # different sets from which a shared segment ties no documents together
MANY_ENTRIES = 2_000  # on short lists, from which numpy merges them instead of a heap
MIX = np.uint64(0x9E3779B97F4A7C15)


def scrambled(values: np.ndarray) -> np.ndarray:
    """Hashes of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: list[bytes], size: int, cache: WordCache) -> Iterator[np.ndarray]:
    """Sorted hashes of the different ``size``-word shingles of each text; a text
    with fewer words is one shingle, one without words has none."""
    for words in cache.encode_texts(text.lower().translate(WHITE_SPACE) for text in texts):
        hashes = np.frombuffer(words, np.uint64)
        n = max(len(hashes) - size + 1, min(len(hashes), 1))
        mixed = np.full(n, min(size, len(hashes)), np.uint64)
        for i in range(min(size, len(hashes))):
            mixed = (mixed ^ (mixed >> np.uint64(29))) * MIX + hashes[i : i + n]
        mixed = np.sort(scrambled(mixed))
        yield mixed[np.diff(mixed, prepend=~mixed[:1]) != 0]


def word_hashes() -> WordCache:
    """Hashes of words. Few are kept, as a new one costs little."""
    return WordCache(lambda words: [word and xxhash.xxh64_intdigest(word).to_bytes(8, "little") for word in words], 1 << 19)


def set_hash(shingles: np.ndarray) -> int:
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63)


class SizeClasses:
    """Classes of set sizes, with the segments that sets of a class are cut into.

    With a similarity of ``percent`` or more, two sets of ``x <= y`` shingles have
    ``x >= y * percent / 100`` and differ in at most ``x * (100 - percent) /
    percent`` shingles. A set takes part in each class that a smaller partner can
    be in, so that similar sets always meet in the class of the smaller one.
    """

    def __init__(self, percent: int, largest: int = 1 << 40):
        if not 75 <= percent <= 100:
            raise ValueError("percent must be from 75 to 100: below, equal segments are mostly empty")
        self.percent, self.last = percent, [1]
        while self.last[-1] < largest:
            self.last.append(self.last[-1] * 5 // 4 + 1)
        self.different = [last * (100 - percent) // percent for last in self.last]
        self.segments = [different + different // 8 + 1 for different in self.different]

    def of(self, size: int) -> range:
        smallest_partner = -(-size * self.percent // 100)
        return range(bisect_left(self.last, smallest_partner), bisect_left(self.last, size) + 1)


def segment_keys(shingles: np.ndarray, classes: SizeClasses) -> tuple[np.ndarray, list[int]]:
    """A hash of the content of each segment that has any, with the size class in
    its last 8 bits; and for each class how many of them a similar set has, too,
    times 256, plus the class.

    A similar set differs in a limited number of segments and shares the others.
    Equal but empty segments prove nothing: a set with so many that a partner might
    share no others is dealt out again in another way, as that partner is unless it
    has enough already. Then one shared segment is all that is certain."""
    keys, needed = [], []
    for number in classes.of(len(shingles)):
        different = min(len(shingles), classes.last[number]) * (100 - classes.percent) // classes.percent
        n, deal, proof = classes.segments[number], 0, False
        while not proof:
            values = scrambled(shingles ^ np.uint64(deal))
            segment = ((values >> np.uint64(32)) * np.uint64(n)) >> np.uint64(32)
            order = np.argsort(values)  # in the order of segments, too
            starts = np.flatnonzero(np.diff(segment[order], prepend=np.uint64(n)))
            content = np.add.reduceat(scrambled(values[order]), starts)
            content = scrambled(content ^ scrambled(segment[order][starts] + np.uint64((number * 64 + deal) << 40)))
            keys.append(content & ~np.uint64(255) | np.uint64(number))
            proof, deal = len(starts) > different, deal + 1
        needed.append((len(starts) - different if deal == 1 else 1) * 256 + number)
    return np.concatenate(keys).view(np.int64), needed


def describe_sets(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Id, number of shingles, hash of the whole set and what :func:`segment_keys`
    returns for each document. Of equal sets in a task, only the first has its keys.
    These take about as much memory as the texts, so batches are returned in parts."""
    cache, classes, seen = word_hashes(), SizeClasses(percent), set()
    for batch in (whole.slice(start, ROWS_AT_ONCE) for whole in batches for start in range(0, len(whole), ROWS_AT_ONCE)):
        counts, sets, keys, needed = [], [], [], []
        for shingles in shingle_sets(utf8_texts(batch.column(1)), size, cache):
            counts.append(len(shingles))
            sets.append(set_hash(shingles))
            new = len(shingles) and sets[-1] not in seen
            found = segment_keys(shingles, classes) if new else (np.zeros(0, np.int64), [])
            keys.append(found[0])
            needed.append(found[1])
            seen.add(sets[-1])
        ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *keys])))
        columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(sets, pa.int64()), lists, pa.array(needed, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "set", "segments", "needed"])


def shared_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows in the order of segments and sets, those of segments with several
    sets: ``first`` is the smallest of these, or null if they are at least
    ``COMMON_SEGMENT``. No more sets than that are held at a time."""
    held, common = np.zeros((2, 0), np.int64), None  # the last segment, unless it is known to be common
    for batch in batches:
        rows = np.concatenate([held, [column.to_numpy() for column in batch.columns]], axis=1)
        rows = rows[:, np.any(np.diff(rows, axis=1, prepend=~rows[:, :1]) != 0, axis=0)]
        starts = np.flatnonzero(np.diff(rows[0], prepend=~rows[0, :1]))
        sizes = np.diff(np.append(starts, rows.shape[1]))
        is_common = (sizes >= COMMON_SEGMENT) | (rows[0, starts] == common if common is not None else False)
        open_run = np.arange(len(starts)) == len(starts) - 1
        if len(starts):
            held = np.zeros((2, 0), np.int64) if is_common[-1] else rows[:, starts[-1] :]
            common = rows[0, -1] if is_common[-1] else None
        kept = np.repeat(is_common | ((sizes > 1) & ~open_run), sizes)
        yield shared_rows(rows[:, kept], np.repeat(rows[1, starts], sizes)[kept], np.repeat(is_common, sizes)[kept])
    if held.shape[1] > 1:
        yield shared_rows(held, np.full(held.shape[1], held[1, 0]), np.zeros(held.shape[1], bool))


def shared_rows(rows: np.ndarray, first: np.ndarray, is_common: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1]), pa.array(first, mask=is_common)], ["segment", "set", "first"])


class InvertedLists:
    """For each shingle, the sorted numbers of the sets that hold it."""

    def __init__(self, sets: list[np.ndarray], numbers: Sequence[int]):
        values = np.concatenate([sets[i] for i in numbers])
        owners = np.repeat(numbers, [len(sets[i]) for i in numbers])
        order = np.argsort(values, kind="stable")
        self.size, self._owners, self._sizes = len(numbers), owners[order], np.array([len(one) for one in sets])
        self._shingles, self._starts = np.unique(values[order], return_index=True)
        self._ends = np.append(self._starts[1:], len(values))

    def _search_many(self, lists: list[np.ndarray], n_long: int, required: int, size: int, percent: int) -> list[int]:
        """The same search for long lists, all candidates at a time. It counts to
        the end, so only similar sets are left."""
        split = len(lists) - n_long
        found, counts = np.unique(np.concatenate(lists[:split]), return_counts=True)
        for i, probed in enumerate(lists[split:]):
            left = counts + n_long - i >= required
            found, counts = found[left], counts[left]
            counts = counts + (probed[np.minimum(np.searchsorted(probed, found), len(probed) - 1)] == found)
        return found[100 * counts >= percent * (size + self._sizes[found] - counts)].tolist()

    def search(self, shingles: np.ndarray, required: int, percent: int) -> list[int]:
        """Sets that hold at least ``required`` of ``shingles``; some that aren't
        similar at ``percent`` per cent may be left out."""
        at = np.minimum(np.searchsorted(self._shingles, shingles), len(self._shingles) - 1)
        at = at[self._shingles[at] == shingles]
        if len(at) < required:
            return []
        at = at[np.argsort(self._ends[at] - self._starts[at], kind="stable")]
        n_long = required - 1 - required // 50  # what is left must occur on several short lists
        lists = [self._owners[a:b] for a, b in zip(self._starts[at].tolist(), self._ends[at].tolist())]
        if sum(map(len, lists[: len(lists) - n_long])) > MANY_ENTRIES:
            return self._search_many(lists, n_long, required, len(shingles), percent)
        lists = [owners.tolist() for owners in lists]
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        found = []
        for number, hits in groupby(heapq.merge(*short)):
            count = sum(1 for _ in hits)
            if count < required - n_long:
                continue
            for i, probed in enumerate(long):
                if count >= required or count + n_long - i < required:
                    break
                place = bisect_left(probed, number)
                count += place < len(probed) and probed[place] == number
            if count >= required:
                found.append(number)
        return found


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection is at least ``percent`` per cent of the union."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def link_sets(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set the first one that it is linked with, over any number of links.

    A search only has to find sets that are in no component yet. The lists are
    made anew when half of their sets have found theirs, so a large group of
    copies costs a few searches, not one for each pair.
    """
    component, n_open = [-1] * len(sets), len(sets)
    lists = InvertedLists(sets, range(len(sets)))
    for first in range(len(sets)):
        if component[first] >= 0:
            continue
        component[first], queue, n_open = first, deque([first]), n_open - 1
        while queue and n_open:
            at = queue.popleft()
            if 2 * n_open <= lists.size:
                lists = InvertedLists(sets, [i for i, known in enumerate(component) if known < 0])
            for other in lists.search(sets[at], -(-len(sets[at]) * percent // 100), percent):
                if component[other] < 0 and similar(sets[at], sets[other], percent):
                    component[other], n_open = first, n_open - 1
                    queue.append(other)
    return component


def search_group(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Links (``a``, ``b``) between the sets of one group of documents."""
    sets = shingle_sets(utf8_texts(table.column("text").combine_chunks()), size, word_hashes())
    # A repeated id also brings texts that belong to other sets.
    own = [(key, found) for key, found in zip(table.column("set").to_pylist(), sets) if set_hash(found) == key]
    links = [(own[i][0], own[first][0]) for i, first in enumerate(link_sets([found for _, found in own], percent)) if i != first]
    return pa.table([pa.array([link[side] for link in links], pa.int64()) for side in (0, 1)], ["a", "b"])


def likely_segments(described: DataFrame, shared: DataFrame) -> DataFrame:
    """``segment``, ``set`` and ``common`` of the shared segments of those sets that
    share enough of them with others to have a similar one. The rest, such as
    different texts around one passage, would tie unrelated documents together."""
    number = lambda packed: F.col(packed).bitwiseAND(255).alias("class")
    needed = described.select("set", F.explode("needed").alias("needed")).distinct()
    needed = needed.select("set", number("needed"), F.shiftright("needed", 8).alias("least"))
    shared = shared.select("segment", "set", F.col("first").isNull().alias("common"), number("segment"))
    enough = shared.groupBy("set", "class").count().join(needed, ["set", "class"]).where("count >= least")
    return shared.join(enough.select("set", "class"), ["set", "class"]).select("segment", "set", "common")


def join_similar(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` per cent. Returns per row the id, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to.

    Words are runs without ASCII white space, A-Z in lower case. A null text or
    one without words has no shingles and is linked with nothing. Equal sets are
    searched once. Groups above ``GROUP_SHINGLES`` are dealt into blocks, and
    every two blocks are searched together. Ids must be integers; repeated ids
    get a row each. Other columns are ignored.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "ngram-join", uuid.uuid4().hex)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id bigint, n_shingles bigint, set bigint, segments array<bigint>, needed array<bigint>"
    docs.mapInArrow(partial(describe_sets, size=size, percent=percent), schema).write.parquet(f"{folder}/sets")
    described = spark.read.parquet(f"{folder}/sets")

    segments = described.select(F.explode("segments").alias("segment"), "set").repartition("segment").sortWithinPartitions("segment", "set")
    segments.mapInArrow(shared_segments, "segment bigint, set bigint, first bigint").write.parquet(f"{folder}/shared")
    likely_segments(described, spark.read.parquet(f"{folder}/shared")).write.parquet(f"{folder}/likely")
    likely = spark.read.parquet(f"{folder}/likely")

    # Groups: the sets that share a segment, directly or through others. Common
    # segments are grouped by the smallest hash of their sets, which is mostly the
    # same for those with nearly the same sets, such as segments of many near copies.
    rare = likely.where("not common").groupBy("segment").agg(F.collect_set("set").alias("sets"))
    tied = connected_components(rare.select(F.explode("sets").alias("a"), F.array_min("sets").alias("b")))
    tied = tied.union(tied.select("component", "component")).distinct()
    common = likely.where("common").select("set", "segment").distinct()
    numbers = common.groupBy("segment").agg(F.min(F.xxhash64("set")).alias("number"))
    common = common.join(numbers, "segment").select("set", "number").distinct()
    groups = tied.withColumn("common", F.lit(False)).union(common.withColumn("common", F.lit(True))).toDF("set", "number", "common")
    groups = groups.select("set", F.struct("common", "number").alias("group"))

    # One document for each set, with the group's blocks.
    found = described.join(groups, "set").groupBy("set", "group").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"))
    totals = found.groupBy("group").agg(F.ceil(2 * F.sum("n_shingles") / GROUP_SHINGLES).alias("blocks"))
    totals = totals.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    block = F.pmod(F.xxhash64("set"), "blocks")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least(block, other).alias("low"), F.greatest(block, other).alias("high")))
    placed = found.join(totals, "group").select("id", "set", "group", F.explode(pairs).alias("pair"))
    texts = docs.join(placed, "id").select("group", "pair", "set", "text")

    def search(table: pa.Table) -> pa.Table:
        return search_group(table, size, percent)

    links = texts.groupBy("group", "pair").applyInArrow(search, "a bigint, b bigint")

    blank = described.where("n_shingles = 0").select(F.col("id").alias(id_col), "n_shingles", F.col("id").alias("component_id"))
    linked = described.where("n_shingles > 0").select("id", "n_shingles", "set")
    linked = linked.join(connected_components(links).withColumnRenamed("node", "set"), "set", "left")
    linked = linked.withColumn("component", F.coalesce("component", "set"))
    smallest = linked.groupBy("component").agg(F.min("id").alias("smallest"))
    return linked.join(smallest, "component").select(F.col("id").alias(id_col), "n_shingles", F.col("smallest").alias("component_id")).union(blank)


def run_ngram_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents that share nine tenths of their three-word shingles."""
    return join_similar(read_documents(spark, base_dir), size=3, percent=90)
