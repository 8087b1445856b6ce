"""Language-model scores by deleted interpolation.

The probability of a word is a mixture of how often it follows the word before
it, how often it occurs at all, and an equal share for every word. How far the
first can be trusted depends on how often its context was seen: contexts are put
into buckets by frequency, and each bucket has weights of its own, learnt by
expectation-maximisation on documents held out of the counts.

The n-grams of a corpus fit neither one machine nor a broadcast. Documents are
put into batches; a batch sends each different n-gram it has (as a 64-bit hash)
once to the task that counts it and gets the count of the whole corpus back, so
that a frequent n-gram costs no more than a rare one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_documents, utf8_texts
from ledgerlens.session import work_dir

END = b"\n"  # the token after each text, also the context of its first word
SCORED, COUNTED, HELD_OUT = range(3)  # documents that are only scored; that give counts; that give weights
BATCH_BYTES = 16 << 20  # text in a batch
CLASSES = 65  # context frequencies by number of binary digits
STEPS = 4  # steps per factor of two when the weights are learnt

REQUEST = "kind int, part int, batch bigint, role int, size bigint, grams binary, counts binary"
ANSWER = "kind int, part int, batch bigint, role int, counts binary, without_held_out binary, types bigint, tokens bigint, counted_types bigint, counted_tokens bigint"
TOTALS = ["types", "tokens", "counted_types", "counted_tokens"]


def packed(values: np.ndarray) -> bytes:
    return pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, kind: str, length: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, length * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def encode_batch(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of all texts in a row (numbers of words, the most frequent first),
    the number of tokens of each text, and the hash of each word."""
    numbers: dict[bytes, int] = {END: 0}
    lengths, parts = [], []
    for text in texts:
        words = text.lower().split()
        words.append(END)
        parts.append(np.array([numbers.setdefault(word, len(numbers)) for word in words], "<u4"))
        lengths.append(len(words))
    tokens = np.concatenate(parts)
    order = np.argsort(-np.bincount(tokens, minlength=len(numbers)), kind="stable")
    rank = np.empty(len(order), "<u4")
    rank[order] = np.arange(len(order), dtype="<u4")
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbers), np.uint64, len(numbers))
    return rank[tokens], np.array(lengths, "<u4"), hashes[order]


def batch_documents(docs: DataFrame) -> DataFrame:
    """Documents (id, text, role) in batches of one role each."""

    def batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[int, tuple[list, list]] = {}
        size: dict[int, int] = {}

        def finish(role: int) -> pa.RecordBatch:
            ids, texts = held.pop(role)
            tokens, lengths, words = encode_batch(texts)
            row = [number, role, ids, lengths.tobytes(), len(tokens), packed(tokens), words.tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, schema)], schema=schema)

        for rows in batches:
            schema = pa.schema([("batch", pa.int64()), ("role", pa.int32()), ("ids", pa.list_(rows.schema[0].type)), ("lengths", pa.binary()), ("n_tokens", pa.int64()), ("tokens", pa.binary()), ("words", pa.binary())])
            for doc_id, text, role in zip(rows.column(0).to_pylist(), utf8_texts(rows.column(1)), rows.column(2).to_pylist()):
                ids, texts = held.setdefault(role, ([], []))
                ids.append(doc_id)
                texts.append(text)
                size[role] = size.get(role, 0) + len(text)
                if size[role] >= BATCH_BYTES:
                    yield finish(role)
                    number, size[role] = number + 1, 0
        for role in sorted(held):
            yield finish(role)
            number += 1

    kind = docs.schema[0].dataType.simpleString()
    return docs.mapInArrow(batch, f"batch bigint, role int, ids array<{kind}>, lengths binary, n_tokens bigint, tokens binary, words binary")


class Batch:
    """A batch of documents with its different words and pairs of words."""

    def __init__(self, row: dict):
        self.ids = row["ids"]
        self.lengths = np.frombuffer(row["lengths"], "<u4")
        self.tokens = unpacked(row["tokens"], "<u4", row["n_tokens"])
        self.words = np.frombuffer(row["words"], np.uint64)
        self.starts = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        self.before = np.roll(self.tokens, 1).astype(np.uint64)  # each text follows the end of another
        codes, self.pair_of_token, self.pair_counts = np.unique(
            self.before * np.uint64(len(self.words)) + self.tokens, return_inverse=True, return_counts=True
        )
        left, right = np.divmod(codes, np.uint64(len(self.words)))
        mixed = (self.words[left] ^ (self.words[left] >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) + self.words[right]
        self.pairs = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)

    def grams(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Kind (words, pairs), hashes and counts of the n-grams."""
        yield 0, self.words, np.bincount(self.tokens, minlength=len(self.words))
        yield 1, self.pairs, self.pair_counts


def split_by_hash(hashes: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Indices of the hashes of each part that has any, sorted by hash."""
    order = np.argsort(hashes)
    part = ((hashes[order] >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    bounds = np.searchsorted(part, np.arange(parts + 1))
    for i in range(parts):
        if bounds[i] < bounds[i + 1]:
            yield i, order[bounds[i] : bounds[i + 1]]


def request_counts(rows: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Ask for the corpus counts of each batch's n-grams, part by part."""
    for batch in rows:
        for row in batch.to_pylist():
            for kind, hashes, counts in Batch(row).grams():
                found = []
                for part, at in split_by_hash(hashes, parts):
                    gaps = np.diff(hashes[at], prepend=np.uint64(0))
                    found.append((kind, part, row["batch"], row["role"], len(at), packed(gaps), packed(counts[at].astype("<u4"))))
                types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()]
                names = ["kind", "part", "batch", "role", "size", "grams", "counts"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for t, c in zip(types, zip(*found))], names)


def answer_counts(table: pa.Table) -> pa.Table:
    """Count the n-grams of one part over all batches and answer each of them."""
    rows = table.to_pylist()
    counts, hashes = [], []
    for row in rows:
        raw = pa.decompress(row["counts"], row["size"] * 4, "zstd", asbytes=True)
        counts.append(np.frombuffer(raw, "<u4"))
        hashes.append(np.cumsum(unpacked(row["grams"], np.uint64, row["size"]), dtype=np.uint64))
    lengths = [len(x) for x in hashes]
    different, place = np.unique(np.concatenate(hashes), return_inverse=True)
    role = np.repeat([row["role"] for row in rows], lengths)
    summed = lambda wanted: np.bincount(place[wanted], np.concatenate(counts)[wanted], len(different))
    counted = summed(role == COUNTED)
    total = counted + summed(role == HELD_OUT)
    found, at = [], 0
    for i, (row, length) in enumerate(zip(rows, lengths)):
        own, at = place[at : at + length], at + length
        held_out = packed(counted[own].astype("<i8")) if row["role"] == HELD_OUT else None
        sums = [np.count_nonzero(total), total.sum(), np.count_nonzero(counted), counted.sum()] if i == 0 else [0] * 4
        found.append((row["kind"], row["part"], row["batch"], row["role"], packed(total[own].astype("<i8")), held_out, *map(int, sums)))
    types = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 4]
    names = ["kind", "part", "batch", "role", "counts", "without_held_out", *TOTALS]
    return pa.Table.from_arrays([pa.array(c, t) for t, c in zip(types, zip(*found))], names)


def corpus_counts(batch: Batch, answers: pa.Table, parts: int, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a batch, the corpus counts of the word, of its context
    and of the pair."""
    by = {(row["kind"], row["part"]): row[column] for row in answers.select(["kind", "part", column]).to_pylist()}
    found = []
    for kind, hashes, _ in batch.grams():
        counts = np.empty(len(hashes), np.int64)
        for part, at in split_by_hash(hashes, parts):
            counts[at] = unpacked(by[kind, part], "<i8", len(at))
        found.append(counts)
    words, pairs = found
    return words[batch.tokens], words[batch.before], pairs[batch.pair_of_token]


def context_class(context: np.ndarray) -> np.ndarray:
    """Number of binary digits of a context's frequency."""
    return np.frexp(context.astype(np.float64))[1]


def count_evidence(batch: pa.Table, answers: pa.Table, parts: int, tokens: int) -> pa.Table:
    """Held-out tokens by context class and by the frequencies of the word after
    its context and alone, each to a quarter of a factor of two (-1: none)."""
    word, context, pair = corpus_counts(Batch(batch.to_pylist()[0]), answers, parts, "without_held_out")
    with np.errstate(divide="ignore", invalid="ignore"):
        rare = lambda share: np.where(share > 0, np.round(-STEPS * np.log2(share)), -1).astype(np.int64)
        keys = np.stack([context_class(context), rare(np.where(context > 0, pair / context, 0)), rare(word / max(1, tokens))])
    different, counts = np.unique(keys, axis=1, return_counts=True)
    return pa.table([*map(pa.array, different), pa.array(counts)], ["class", "after", "alone", "n"])


def learn_weights(evidence: np.ndarray, types: int, rounds: int = 100) -> np.ndarray:
    """Weights of the three estimates for each context class, by expectation-
    maximisation. ``evidence`` has the rows of ``count_evidence``. One token
    shared by all three estimates keeps every weight above zero."""
    kind, after, alone, n = evidence.reshape(-1, 4).astype(np.int64).T
    share = lambda step: np.where(step < 0, 0.0, 2.0 ** (-step / STEPS))
    estimates = np.stack([share(after), share(alone), np.full(len(n), 1 / (types + 1))])
    weights = np.full((3, CLASSES), 1 / 3)
    for _ in range(rounds):
        parts = weights[:, kind] * estimates
        parts *= n / parts.sum(axis=0)
        given = np.stack([np.bincount(kind, part, CLASSES) for part in parts]) + 1 / 3
        weights = given / given.sum(axis=0)
    return weights


def score_batch(batch: pa.Table, answers: pa.Table, parts: int, tokens: int, types: int, weights: np.ndarray) -> pa.Table:
    """Scores of a batch's documents."""
    own = Batch(batch.to_pylist()[0])
    word, context, pair = corpus_counts(own, answers, parts, "counts")
    weight = weights[:, context_class(context)]
    model = weight[0] * pair / np.maximum(context, 1) + weight[1] * word / max(1, tokens) + weight[2] / (types + 1)
    base = np.log10((word + 0.1) / (tokens + 0.1 * (types + 1)))
    summed = lambda values: pa.array(np.add.reduceat(values, own.starts))
    columns = [own.lengths.astype(np.int64), summed((word > 0).astype(np.int64)), np.full(len(own.ids), tokens), summed(base), summed(np.log10(model))]
    return pa.table([batch.column("ids").combine_chunks().flatten(), *map(pa.array, columns)], ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])


def score_documents(docs: DataFrame, role: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text with a model learnt from the same table.

    ``role`` says for each row whether it is only ``SCORED`` or belongs to the
    training documents: ``COUNTED``, or ``HELD_OUT`` to learn the weights, after
    which its counts are added too. Returns per row the id, ``n_tokens``,
    ``n_known`` (tokens that the training documents hold), ``train_tokens``,
    ``base_score`` (of words alone, with 0.1 added to each count) and ``score``,
    both as log10 of the text's probability.

    A null text counts as empty and has the end token alone. Repeated ids are
    scored row by row; other columns are ignored. Without training documents
    every word has the same probability.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "language-model", uuid.uuid4().hex)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    batch_documents(docs.select(id_col, text_col, role.cast("int"))).write.parquet(f"{folder}/batches")
    batches = spark.read.parquet(f"{folder}/batches")
    requests = batches.mapInArrow(partial(request_counts, parts=parts), REQUEST)
    requests.groupBy("kind", "part").applyInArrow(answer_counts, ANSWER).write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    types, tokens, counted_types, counted_tokens = answers.where("kind = 0").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in TOTALS)).first()

    def joined(function, schema: str, only: Column = F.lit(True)) -> DataFrame:
        """Apply ``function`` to each batch and the answers that it got."""
        sides = batches.where(only).groupBy("batch"), answers.where(only).groupBy("batch")
        return sides[0].cogroup(sides[1]).applyInArrow(function, schema)

    def evidence_of(batch: pa.Table, answered: pa.Table) -> pa.Table:
        return count_evidence(batch, answered, parts, counted_tokens)

    evidence = joined(evidence_of, "class bigint, after bigint, alone bigint, n bigint", F.col("role") == HELD_OUT)
    evidence = evidence.groupBy("class", "after", "alone").agg(F.sum("n")).collect()
    weights = learn_weights(np.array(evidence), counted_types)

    def scores_of(batch: pa.Table, answered: pa.Table) -> pa.Table:
        return score_batch(batch, answered, parts, tokens, types, weights)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return joined(scores_of, schema).withColumnRenamed("id", id_col)


def run_language_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents; a tenth of them, by id hash, gives no counts."""
    tenth = F.crc32(F.col("doc_id").cast("string")) % 10
    role = F.when(tenth == 0, SCORED).when(tenth == 1, HELD_OUT).otherwise(COUNTED)
    scores = score_documents(read_documents(spark, base_dir), role)
    return scores.withColumn("held_out", tenth == 0)
