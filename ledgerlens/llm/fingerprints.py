"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over seven bytes cuts a text wherever its low bits are all set,
so the cuts depend on the text around them only and an edit moves none but its
neighbours. Each piece gives one character of a signature. Fingerprints are
compared by edit distance where their piece sizes match.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from ledgerlens.llm.common import utf8_texts

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
WINDOW = 7  # bytes that decide about a cut; also the shortest run two alike signatures share
LONGEST = 64  # characters of a signature
SLICE = 1 << 20  # bytes hashed at a time


def cut_levels(text: bytes) -> np.ndarray:
    """For each byte, how many low bits of the hash of the window that ends
    there are set: the byte ends a piece at every level up to that number."""
    levels = np.empty(len(text), np.uint8)
    padded = bytes(WINDOW - 1) + text
    for at in range(0, len(text), SLICE):
        window = np.frombuffer(padded[at : at + SLICE + WINDOW - 1], np.uint8).astype(np.uint32)
        rolled = np.zeros(len(window) - WINDOW + 1, np.uint32)
        for i in range(WINDOW):
            rolled *= np.uint32(0x01000193)
            rolled += window[i : i + len(rolled)]
        rolled ^= rolled >> np.uint32(15)
        rolled *= np.uint32(0x2C1B3C6D)
        rolled ^= rolled >> np.uint32(13)
        lowest_clear = ~rolled & (rolled + np.uint32(1))
        levels[at : at + len(rolled)] = np.where(lowest_clear == 0, 32, np.log2(np.maximum(lowest_clear, 1)))
    return levels


def signature(text: bytes, ends: np.ndarray) -> str:
    """One character for each piece that ends at ``ends``, and for the rest."""
    bounds = [0, *(ends + 1).tolist()]
    if bounds[-1] < len(text):
        bounds.append(len(text))
    return "".join([ALPHABET[zlib.crc32(text[a:b]) >> 26] for a, b in zip(bounds, bounds[1:])])


def fingerprint_text(text: bytes) -> str:
    """``level:signature:signature`` of a UTF-8 text.

    The level is the lowest one that cuts the text into at most ``LONGEST``
    pieces; the second signature is that of the next level, whose pieces are
    about twice as long. An empty text gives ``0::``.
    """
    levels = cut_levels(text)
    reached = np.cumsum(np.bincount(levels, minlength=34)[::-1])[::-1]
    level = int(np.argmax(reached < LONGEST))
    cuts = np.flatnonzero(levels >= level)
    return f"{level}:{signature(text, cuts)}:{signature(text, cuts[levels[cuts] > level])}"


def common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, a row of bits at a time."""
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << i
    full = row = (1 << len(a)) - 1
    for char in b:
        hit = row & places.get(char, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def signature_likeness(a: str, b: str) -> float:
    """1 minus the insertions and deletions between two signatures over their
    joint length; 0 where they share no run of ``WINDOW`` characters."""
    if a == b:
        return 1.0
    runs = {a[i : i + WINDOW] for i in range(len(a) - WINDOW + 1)}
    if not any(b[i : i + WINDOW] in runs for i in range(len(b) - WINDOW + 1)):
        return 0.0
    return 2 * common_length(a, b) / (len(a) + len(b))


def fingerprint_likeness(a: str, b: str) -> float:
    """Likeness of two fingerprints from 0 to 1, over the levels both have."""
    level_a, *signatures_a = a.split(":")
    level_b, *signatures_b = b.split(":")
    of_a = {int(level_a) + i: s for i, s in enumerate(signatures_a)}
    of_b = {int(level_b) + i: s for i, s in enumerate(signatures_b)}
    return max((signature_likeness(of_a[level], of_b[level]) for level in of_a.keys() & of_b.keys()), default=0.0)


@F.arrow_udf(StringType())
def _fingerprints(texts: pa.Array) -> pa.Array:
    return pa.array([fingerprint_text(text) for text in utf8_texts(texts)], pa.string())


@F.arrow_udf(DoubleType())
def _likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    pairs = zip(a.to_pylist(), b.to_pylist())
    return pa.array([None if x is None or y is None else fingerprint_likeness(x, y) for x, y in pairs], pa.float64())


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of each text; null counts as empty. Equal texts have equal
    fingerprints, whatever the session, the batch or the machine."""
    return _fingerprints(text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """Likeness of two columns of fingerprints, 0 to 1; null if either is null."""
    return _likeness(a, b)
