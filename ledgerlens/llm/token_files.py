"""Token ids in binary files, packed at a fixed number of bits.

A vocabulary of 49,408 entries needs 16 bits an id, one of 32,000 needs 15.
Each file holds a run of documents in ascending id order:

* a header: ``MAGIC``, then little-endian int64 values: bits per id, ids per
  block, documents, ids;
* the document ids (int64), then where each document starts, counted in ids
  from the file's start, and the file's total (int64);
* the offset of each block of packed ids from the start of the first (int64);
* the blocks, each starting on a full byte, highest bit first.

A reader unpacks any range of ids with numpy from the blocks that hold it.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.common import WHITE_SPACE, WordCache, read_documents, tokenizer_file, utf8_texts
from ledgerlens.session import work_dir

MAGIC = b"IDBITS01"
BLOCK_IDS = 8192
FILE_IDS = 1 << 25  # a file is closed after the document that reaches it
FILES_IN_TASK = 10_000  # numbers set aside for the files of each task


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, highest bit first, padded to full bytes."""
    if bits == 16:
        return ids.astype(">u2").tobytes()
    octets = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(octets, axis=1)[:, 32 - bits :]).tobytes()


def unpack_bits(packed: bytes, n_ids: int, bits: int) -> np.ndarray:
    """The first ``n_ids`` ids of a packed block."""
    if bits == 16:
        return np.frombuffer(packed, ">u2", n_ids).astype("<u4")
    wide = np.zeros((n_ids, 32), np.uint8)
    wide[:, 32 - bits :] = np.unpackbits(np.frombuffer(packed, np.uint8), count=n_ids * bits).reshape(n_ids, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype("<u4")


def file_bytes(doc_ids: list[int], documents: list[np.ndarray], bits: int) -> Iterator[bytes]:
    """A whole file in the format above, piece by piece."""
    starts = np.cumsum([0, *map(len, documents)], dtype="<i8")
    ids = np.concatenate([np.zeros(0, "<u4"), *documents])
    blocks = [pack_bits(ids[at : at + BLOCK_IDS], bits) for at in range(0, len(ids), BLOCK_IDS)]
    yield MAGIC + np.array([bits, BLOCK_IDS, len(doc_ids), len(ids)], "<i8").tobytes()
    yield np.array(doc_ids, "<i8").tobytes() + starts.tobytes()
    yield np.cumsum([0, *map(len, blocks)], dtype="<i8")[:-1].tobytes()
    yield from blocks


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder given as a URI or a plain path."""
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


class TokenFile:
    """Random access to one file of packed ids."""

    def __init__(self, path: str):
        system, name = open_folder(path)
        self._file = system.open_input_file(name)
        if self._file.read(8) != MAGIC:
            raise ValueError(f"{path} is not a file of packed token ids")
        self._bits, self._block, n_docs, self.n_ids = np.frombuffer(self._file.read(32), "<i8").tolist()
        self.doc_ids = np.frombuffer(self._file.read(8 * n_docs), "<i8")
        self.starts = np.frombuffer(self._file.read(8 * (n_docs + 1)), "<i8")
        self._offsets = np.frombuffer(self._file.read(8 * -(-self.n_ids // self._block)), "<i8")
        self._data = self._file.tell()

    def read(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` up to ``end``."""
        if start >= end:
            return np.zeros(0, "<u4")
        first, last = start // self._block, (end - 1) // self._block
        stop = min((last + 1) * self._block, self.n_ids)
        size = self._offsets[last] - self._offsets[first] + -(-(stop - last * self._block) * self._bits // 8)
        self._file.seek(int(self._data + self._offsets[first]))
        packed = self._file.read(int(size))
        parts = [
            unpack_bits(packed[self._offsets[b] - self._offsets[first] :], min(self._block, stop - b * self._block), self._bits)
            for b in range(first, last + 1)
        ]
        return np.concatenate(parts)[start - first * self._block : end - first * self._block]

    def documents(self, group: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray]]:
        """Id, start and token ids of each document, read in runs of about ``group`` ids."""
        at = 0
        while at < len(self.doc_ids):
            to = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + group, "right")) - 1)
            ids = self.read(int(self.starts[at]), int(self.starts[to]))
            for i in range(at, to):
                yield int(self.doc_ids[i]), int(self.starts[i]), ids[self.starts[i] - self.starts[at] :][: self.starts[i + 1] - self.starts[i]]
            at = to


class WordTokenizer:
    """Ids of whole texts from a tokenizer that joins no text across white space,
    so that each distinct word is encoded once."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self._tokenizer.get_vocab_size()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(self.vocabulary, bool)
        self._ends_word[[i for token, i in self._tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        letter, *marks, with_stop, with_comma = (ids.tobytes() for ids in self._ids(["a", ".", ",", "a.", "a,"]))
        apart = [letter + mark for mark in marks] == [with_stop, with_comma]
        self._stops = dict(zip(".,", marks)) if apart else {}  # ids of marks that never join the letter before them
        self.cache = WordCache(self._encode)

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for encoding in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(encoding.ids, "<u4")

    def _encode(self, words: list[bytes]) -> Iterator[bytes]:
        for at in range(0, len(words), 10_000):
            batch = [word.decode() for word in words[at : at + 10_000]]
            stops = {word: word[:-1] for word in batch if word[-1:] in self._stops and word[:-1].isalpha()}
            found = {start: ids for start in stops.values() if (ids := self.cache.get(start.encode()))}
            found |= self._encode_together(list({word for word in [*batch, *stops.values()] if word.isalpha()}.difference(found)))
            found |= {word: found[start] + self._stops[word[-1]] for word, start in stops.items() if start in found}
            rest = [word for word in batch if word not in found]
            found.update(zip(rest, (ids.tobytes() for ids in self._ids(rest))))
            yield from map(found.__getitem__, batch)

    def _encode_together(self, words: list[str]) -> dict[str, bytes]:
        """Encode words as one text, which is faster, and cut its ids after each
        id that ends a word. Every word has such an id; nothing is returned when
        one has several, as the cuts are unknown then."""
        (ids,) = self._ids([" ".join(words)])
        ends = (4 * np.flatnonzero(self._ends_word[ids]) + 4).tolist()
        if len(ends) != len(words):
            return {}
        joined = ids.tobytes()
        return {word: joined[start:end] for word, start, end in zip(words, [0, *ends], ends)}

    def encode(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        """Token ids of each UTF-8 text."""
        for ids in self.cache.encode_texts(text.translate(WHITE_SPACE) for text in texts):
            yield np.frombuffer(ids, "<u4")


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once per Python process."""
    return WordTokenizer(path)


def write_token_files(
    docs: DataFrame, out_dir: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode all texts, append ``end_id`` to each and write them below ``out_dir``.

    The documents are dealt by id range, so file names follow the ids' order.
    A file is closed when it has ``FILE_IDS`` ids, which bounds what a task holds.
    A task writes each file under a name of its own and then renames it: a task
    that runs again replaces the file by an equal one. Returns the stored index
    of the files: ``part``, ``path``, ``n_docs``, ``n_ids`` and ``start``, the
    number of ids in all files before.

    Null texts count as empty and hold the end id alone; rows of equal ids are
    all kept, in the order of their texts. Other columns are ignored. An
    empty table gives no files and an empty index.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, doc_ids, documents = word_tokenizer(tokenizer_path), [], []
        end = np.array([end_id], "<u4")
        bits = max(tokenizer.vocabulary - 1, end_id).bit_length()
        part, held = TaskContext.get().partitionId() * FILES_IN_TASK, 0
        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(utf8_texts(batch.column(1)))):
                doc_ids.append(doc_id)
                documents.append(np.append(ids, end).astype("<u2" if bits <= 16 else "<u4"))
                held += len(documents[-1])
                if held >= FILE_IDS:
                    yield finish(part, doc_ids, documents, bits)
                    part, held, doc_ids, documents = part + 1, 0, [], []
        if doc_ids:
            yield finish(part, doc_ids, documents, bits)

    def finish(part: int, doc_ids: list, documents: list[np.ndarray], bits: int) -> pa.RecordBatch:
        system, folder = open_folder(out_dir)
        system.create_dir(folder, recursive=True)
        name, own = f"part-{part:010d}.ids", f"{folder}/.part-{part:010d}-{uuid.uuid4().hex}"
        with system.open_output_stream(own) as file:
            for piece in file_bytes(doc_ids, documents, bits):
                file.write(piece)
        system.move(own, f"{folder}/{name}")
        row = [part, f"{out_dir}/{name}", len(doc_ids), sum(map(len, documents))]
        return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["part", "path", "n_docs", "n_ids"])

    ordered = docs.select(id_col, text_col).repartitionByRange(id_col).sortWithinPartitions(id_col, text_col)
    files = ordered.mapInArrow(write, "part bigint, path string, n_docs bigint, n_ids bigint")
    files.write.mode("overwrite").parquet(f"{out_dir}/index.parquet")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return docs.sparkSession.read.parquet(f"{out_dir}/index.parquet").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(index: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Read the files of an index back: per document its id, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                rows = [(doc, before + start, len(ids), zlib.crc32(ids.tobytes())) for doc, start, ids in TokenFile(path).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)], names)

    names = [id_col, "start", "n_tokens", "ids_crc32"]
    # A row is a whole file. Without a number, Spark would take the few rows for one task's work.
    tasks = index.select("path", "start").repartition(max(1, index.count()), "path")
    return tasks.mapInArrow(read, ", ".join(f"`{name}` bigint" for name in names))


def run_token_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every document's ids with end id 1, and check-sum what the files hold."""
    out_dir = out_dir or work_dir(spark, "token-files", uuid.uuid4().hex)
    index = write_token_files(read_documents(spark, base_dir), out_dir, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return read_token_files(index)
