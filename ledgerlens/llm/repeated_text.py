"""Removal of long passages that occur more than once, by prefix-free parsing.

A rolling hash picks triggers, strings of ``TRIGGER`` bytes. Texts are cut there
into phrases, which reach from one trigger to the end of the next, so that equal
passages are cut alike wherever they stand. The dictionary of phrases and the
sequences of phrases, the parse, then stand for the texts: where a string of the
wanted length starts, its place in the order of all suffixes follows from the rest
of its phrase and from the phrases after it. Strings that are equal are neighbours
in that order, and nothing but equality is asked for. Ranks are therefore hashes,
and Spark groups by them where one machine would sort suffix arrays.

Most of a corpus is settled by the parse alone. A string with a trigger that no
other text has is unique, and one whose phrases, whole, follow each other
elsewhere too is repeated. Only strings at the ends of repeated passages are
looked at one by one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_documents, utf8_texts
from ledgerlens.llm.ngram_join import scrambled
from ledgerlens.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, fits_broadcast
from ledgerlens.session import work_dir

TRIGGER = 32  # bytes that decide whether a phrase ends
SPACING = 64  # mean distance of triggers
GRAM = TRIGGER + 1  # one more byte keeps triggers from following each other
BASE = 0x9E3779B97F4A7C15
BYTE_CODES = scrambled(np.arange(1, 257, dtype=np.uint64))


class RollingHash:
    """Hashes of any stretch of a sequence, modulo 2**64, from running sums."""

    _powers = _inverses = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        kind = type(self)
        if len(kind._powers) <= len(values):
            n = 2 * len(values) + 1
            kind._powers, kind._inverses = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, x, np.uint64)])) for x in (BASE, pow(BASE, -1, 1 << 64)))
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * kind._powers[: len(values)], dtype=np.uint64)])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        lengths = (end - start).astype(np.uint64)
        return scrambled((self._sums[end] - self._sums[start]) * self._inverses[start] + lengths)


def lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column of one array a row."""
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), kind))


def parse_texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Where the triggers of each text start, and hashes of triggers and phrases.
    The first phrase starts with the text, and the last ends with it. Texts below
    ``length`` bytes can't repeat anything and are left out."""
    for batch in batches:
        rows: list[tuple] = []
        for key, text in zip(batch.column("key").to_pylist(), utf8_texts(batch.column("text"))):
            if len(text) < length:
                continue
            rolling, places = RollingHash(BYTE_CODES[np.frombuffer(text, np.uint8)]), np.arange(len(text) - TRIGGER + 1)
            hashes = rolling.of(places, places + TRIGGER)
            chosen = hashes < np.uint64((1 << 64) // SPACING)
            starts = np.flatnonzero(chosen[:-1] & ~chosen[1:])
            phrases = rolling.of(np.append(0, starts), np.append(starts + GRAM, len(text)))
            rows.append((key, len(text), starts, hashes[starts].view(np.int64), phrases.view(np.int64)))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), lists(columns[2], pa.int32()), lists(columns[3], pa.int64()), lists(columns[4], pa.int64())],
            ["key", "size", "starts", "triggers", "phrases"],
        )


def open_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring strings with the same triggers inside, unless one of
    these is known to be unique (``once``). ``inner`` stands for these triggers, 0
    if there are none, and ``outer`` for the phrases that cover the whole run."""
    for batch in batches:
        rows: list[tuple] = []
        columns = [batch.column(name) for name in ("key", "size", "starts", "triggers", "phrases", "once")]
        for key, size, starts, triggers, phrases, once in zip(columns[0].to_pylist(), columns[1].to_pylist(), *columns[2:]):
            starts, triggers, phrases, once = (np.asarray(x.values if x.is_valid else (), np.int64) for x in (starts, triggers, phrases, once))
            ends, stop = starts + GRAM, size - length + 1
            cuts = np.concatenate([[0], starts + 1, ends - length])
            first = np.unique(cuts[(cuts >= 0) & (cuts < stop)])
            low, high = np.searchsorted(starts, first), np.searchsorted(ends, first + length, "right")
            unique = np.cumsum(np.append(0, np.isin(starts, once)))
            high = np.maximum(high, low)
            still = np.flatnonzero(unique[high] == unique[low])
            if not len(still):
                continue
            n = np.diff(np.append(first, stop))[still]
            low, high = low[still], high[still]
            inner = np.where(high > low, RollingHash(scrambled(triggers.view(np.uint64))).of(low, high), np.uint64(0))
            outer = RollingHash(scrambled(phrases.view(np.uint64))).of(low, high + 1)
            rows.append((key, first[still], n, inner.view(np.int64), outer.view(np.int64)))
        found = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(found[0], pa.int64()), *(lists(found[i], kind) for i, kind in ((1, pa.int32()), (2, pa.int32()), (3, pa.int64()), (4, pa.int64())))],
            ["key", "first", "n", "inner", "outer"],
        )


def single_strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """A hash of every string in the runs of each text, and its place, or -1 if the
    run isn't the only one of its kind."""
    for batch in batches:
        for key, text, runs in zip(batch.column("key").to_pylist(), utf8_texts(batch.column("text")), batch.column("runs").to_pylist()):
            rolling = RollingHash(BYTE_CODES[np.frombuffer(text, np.uint8)])
            at = np.concatenate([np.arange(run["first"], run["first"] + run["n"]) for run in runs])
            alone = np.repeat([run["alone"] for run in runs], [run["n"] for run in runs])
            hashes = rolling.of(at, at + length).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(at), key)), pa.array(np.where(alone, at, -1), pa.int32())], ["string", "key", "first"])


def repeated_spans(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The stretches of each text that its repeated strings cover: all in its runs
    but those found to be unique."""
    for batch in batches:
        spans = []
        for first, n, unique in zip(*(batch.column(name) for name in ("first", "n", "unique"))):
            first, n = (np.asarray(x.values, np.int64) for x in (first, n))
            repeated = np.zeros(first[-1] + n[-1] + 1, np.int32)
            np.add.at(repeated, first, 1)
            np.add.at(repeated, first + n, -1)
            if unique.is_valid:
                at, count = (np.asarray(unique.values.field(name), np.int64) for name in ("first", "n"))
                np.add.at(repeated, at, -1)
                np.add.at(repeated, at + count, 1)
            edges = np.flatnonzero(np.diff(np.cumsum(repeated), prepend=0))
            starts, ends = edges[::2], edges[1::2] + length - 1
            apart = starts[1:] > ends[:-1]
            spans.append(list(zip(starts[np.append(True, apart)].tolist(), ends[np.append(apart, True)].tolist())) if len(starts) else [])
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        named = [[{"start": start, "end": end} for start, end in one] for one in spans]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(named, kind)], ["key", "spans"])


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for text, spans in zip(utf8_texts(batch.column("text")), batch.column("spans").to_pylist()):
            ends = [0, *(span["end"] for span in spans or ())]
            starts = [*(span["start"] for span in spans or ()), len(text)]
            kept.append(b"".join(text[end:start] for end, start in zip(ends, starts)))
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(kept, pa.binary()), batch.column("spans")], ["id", "kept", "spans"])


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte in a string of ``length`` bytes that also starts anywhere
    else, in the same text or another. Strings are judged before anything goes, so
    no occurrence stays, and they don't cross texts.

    Returns per row the id, ``kept`` (the remaining bytes, joined; a cut may fall
    within a character) and ``spans``, the removed stretches as ``start`` and ``end``
    in bytes of the UTF-8 text. A null text counts as empty. Ids must be integers;
    repeated rows repeat each other's text. Other columns are ignored. Strings are
    told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "repeated-text", uuid.uuid4().hex)
    texts = docs.select(F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))

    schema = "key bigint, size int, starts array<int>, triggers array<bigint>, phrases array<bigint>"
    texts.mapInArrow(lambda batches: parse_texts(batches, length), schema).write.parquet(f"{folder}/parse")
    parse = spark.read.parquet(f"{folder}/parse")

    # What occurs once is its own witness: no join is needed to find it again.
    each = parse.select("key", F.inline(F.arrays_zip("starts", "triggers")))
    once = each.groupBy("triggers").agg(F.count("*").alias("copies"), F.min("key").alias("key"), F.min("starts").alias("start"))
    once = once.where("copies = 1").groupBy("key").agg(F.collect_list("start").alias("once"))
    schema = "key bigint, first array<int>, n array<int>, inner array<bigint>, outer array<bigint>"
    parse.join(once, "key", "left").mapInArrow(lambda batches: open_runs(batches, length), schema).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")

    each = runs.select("key", F.inline(F.arrays_zip("first", "n", "inner", "outer")))
    witness = [F.first(name).alias(name) for name in ("key", "first", "n")]
    covers = each.groupBy("inner", "outer").agg((F.count("*") == 1).alias("alone"), *witness)
    covers.write.parquet(f"{folder}/covers")
    covers = spark.read.parquet(f"{folder}/covers")
    shared = covers.groupBy("inner").count().where("count > 1 or inner = 0").select("inner")
    settled = covers.where("alone").join(shared, "inner", "left_anti").select("key", "first", "n")
    unsettled = covers.join(shared, "inner", "left_semi").groupBy("key").agg(F.collect_list(F.struct("first", "n", "alone")).alias("runs"))
    unsettled.write.parquet(f"{folder}/unsettled")
    unsettled = spark.read.parquet(f"{folder}/unsettled")

    few = fits_broadcast(unsettled, DEFAULT_BROADCAST_MAX_ROWS)
    looked_at = texts.join(F.broadcast(unsettled.select("key")), "key", "left_semi") if few else texts
    strings = looked_at.join(unsettled, "key").mapInArrow(lambda batches: single_strings(batches, length), "string bigint, key bigint, first int")
    single = strings.groupBy("string").agg(F.count("*").alias("copies"), F.min("key").alias("key"), F.min("first").alias("first"))
    single = single.where("copies = 1 and first >= 0")
    unique = settled.union(single.select("key", "first", F.lit(1))).groupBy("key").agg(F.collect_list(F.struct("first", "n")).alias("unique"))

    places = runs.groupBy("key").agg(F.first("first").alias("first"), F.first("n").alias("n"))
    schema = "key bigint, spans array<struct<start: int, end: int>>"
    spans = places.join(unique, "key", "left").mapInArrow(lambda batches: repeated_spans(batches, length), schema).where(F.size("spans") > 0)
    spans.write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")

    # Texts without repeats stay where they are, if the others' keys can be sent to them.
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key"))
    schema = "id bigint, kept binary, spans array<struct<start: int, end: int>>"
    if fits_broadcast(spans, DEFAULT_BROADCAST_MAX_ROWS):
        keys = F.broadcast(spans.select("key"))
        whole = rows.join(keys, "key", "left_anti").select("id", F.coalesce("text", F.lit("")).cast("binary").alias("kept"), F.lit(None).alias("spans"))
        found = rows.join(keys, "key", "left_semi").join(spans, "key").select("id", "text", "spans").mapInArrow(cut_spans, schema).union(whole)
    else:
        found = rows.join(spans, "key", "left").select("id", "text", "spans").mapInArrow(cut_spans, schema)
    return found.withColumnRenamed("id", id_col)


def run_repeat_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What stays of all documents without strings of 400 bytes that repeat."""
    found = remove_repeats(read_documents(spark, base_dir))
    removed = F.aggregate(F.coalesce("spans", F.array()), F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    n_removed = F.coalesce(removed, F.lit(0).cast("long"))
    return found.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.when(F.col("spans").isNull(), 0).otherwise(F.size("spans")).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
