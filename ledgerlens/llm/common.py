"""Helpers shared by the text operators: tables, UTF-8 batches, word caches."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession


CUT = b"\xff"  # between the words of a text; no byte of UTF-8
WHITE_SPACE = bytes.maketrans(b" \t\n\v\f\r", CUT * 6)
ROWS_AT_ONCE = 1000  # texts of a batch that are copied out of it together


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def utf8_texts(column: pa.Array) -> list[bytes]:
    """Each text of an Arrow string column as UTF-8; null counts as empty."""
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def text_groups(texts: Iterable[bytes], max_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """Consecutive texts of about ``max_bytes`` together (a longer one alone),
    so that what is derived from a group stays small."""
    group, held = [], 0
    for text in texts:
        if group and held + len(text) > max_bytes:
            yield group
            group, held = [], 0
        group.append(text)
        held += len(text)
    if group:
        yield group


def int_lists(parts: list[bytes]) -> pa.Array:
    """An Arrow ``list<int32>`` column from one run of little-endian int32 per row."""
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), "<i4")))


class WordCache(dict):
    """Word -> encoding, filled on demand and kept between a worker's batches.

    Natural text repeats most of its words, so each is encoded once. When the
    cached words exceed ``max_chars`` characters, only those in use are kept.
    Shorter words are encoded first, so ``encode`` may look up the start of a word.
    """

    def __init__(self, encode: Callable[[list], Iterable], max_chars: int = 3 << 20):
        super().__init__()
        self._encode, self._max_chars, self._chars = encode, max_chars, 0

    def learn(self, words: Iterable) -> None:
        """Make sure that every one of ``words`` can be looked up."""
        words = set(words)
        missing = sorted(words.difference(self), key=len)
        if not missing:
            return
        if self._chars > self._max_chars:
            kept = {word: self[word] for word in words.difference(missing)}
            self.clear()
            self.update(kept)
            self._chars = sum(map(len, kept))
        self._chars += sum(map(len, missing))
        self.update(zip(missing, self._encode(missing), strict=True))

    def encode_texts(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The joined encodings of the words of each text, which has ``CUT``
        between them. Python only sees the different words of a group of texts;
        an empty word must have an empty encoding."""
        for group in text_groups(texts, 8 << 20):
            words = pc.split_pattern(pa.array(group, pa.large_binary()), CUT)
            coded = words.flatten().dictionary_encode()
            different = coded.dictionary.to_pylist()
            self.learn(different)
            encoded = pa.array(map(self.__getitem__, different), pa.large_binary()).take(coded.indices)
            _, places, joined = encoded.buffers()
            ends = np.frombuffer(places, np.int64)[words.offsets.to_numpy()]
            for start, end in pairwise(ends.tolist()):
                yield joined[start:end].to_pybytes()
        pa.default_memory_pool().release_unused()  # a worker waits for its next task with what it holds
