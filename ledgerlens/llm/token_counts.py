"""Token counts of a document's sections, from one encoding of the whole text.

Encoding every section by itself gives other tokens than the document has, and
sums that disagree with its length. Here each document is encoded once; the
character spans of its tokens are joined to the spans of its sections, and a
token that crosses a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_documents, tokenizer_file

# Split pattern that belongs to the byte-level vocabulary files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RULES = ("largest", "first", "last")


def rank_encoding(path: str, marks: tuple[str, ...] = ()) -> tiktoken.Encoding:
    """The encoding in a rank file; ``marks`` are given the next free ids."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {mark: max(ranks.values()) + 1 + i for i, mark in enumerate(marks)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoding in a rank file, and the byte length of each token."""
    encoding = rank_encoding(path)
    return encoding, np.array([len(encoding.decode_single_token_bytes(i)) for i in range(encoding.n_vocab)])


def token_spans(text: str, path: str) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of each token of ``text``. A character whose
    bytes are split over several tokens belongs to the span of each."""
    encoding, sizes = _vocabulary(path)
    ids = encoding.encode_to_numpy(text, disallowed_special=())
    ends = np.cumsum(sizes[ids])
    starts = ends - sizes[ids]
    if text.isascii():
        return starts, ends - 1
    raw = np.frombuffer(text.encode(), np.uint8)
    char_of_byte = np.cumsum((raw & 0xC0) != 0x80) - 1
    return char_of_byte[starts], char_of_byte[ends - 1]


def allocate(starts: np.ndarray, lasts: np.ndarray, bounds: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Section of each token, and which tokens touch more than one section.

    ``bounds`` holds where each section starts, then where the last one ends.
    ``first`` and ``last`` give a crossing token to the section of its first or
    last character, ``largest`` to the one that holds most of its characters
    (the earlier one in a tie).
    """
    low = np.searchsorted(bounds, starts, "right") - 1
    high = np.searchsorted(bounds, lasts, "right") - 1
    crossing = low != high
    if rule != "largest":
        return (low if rule == "first" else high), crossing
    section = low.copy()
    for i in np.flatnonzero(crossing):
        touched = np.arange(low[i], high[i] + 1)
        shares = np.minimum(bounds[touched + 1], lasts[i] + 1) - np.maximum(bounds[touched], starts[i])
        section[i] = touched[np.argmax(shares)]
    return section, crossing


def count_section_tokens(
    docs: DataFrame, path: str, id_col: str = "doc_id", sections_col: str = "sections", rule: str = "largest"
) -> DataFrame:
    """Tokens of each section of each document.

    ``sections_col`` is an array of texts (fields, paragraphs, lines) that make
    up the document when joined. Returns one row per section: the id, ``section``
    (from 0), ``start_char`` and ``end_char`` in the document, ``n_tokens``,
    ``n_crossing`` (tokens given to the section that also touch another) and
    ``doc_tokens``. The sections of a document sum to ``doc_tokens``.

    A null entry is an empty section; a null or empty array is one empty
    section. Repeated ids are counted row by row. Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            repeats, columns = [], []
            for sections in batch.column(1):
                parts = [part or "" for part in sections.as_py() or [""]]
                bounds = np.cumsum([0, *map(len, parts)])
                starts, lasts = token_spans("".join(parts), path)
                section, crossing = allocate(starts, lasts, bounds, rule)
                n = len(parts)
                repeats.append(n)
                columns.append((
                    np.arange(n), bounds[:-1], bounds[1:], np.bincount(section, minlength=n),
                    np.bincount(section[crossing], minlength=n), np.full(n, len(starts)),
                ))
            if columns:
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(repeats)), repeats)))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*columns))], names
                )

    names = [id_col, "section", "start_char", "end_char", "n_tokens", "n_crossing", "doc_tokens"]
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, " + ", ".join(f"{name} bigint" for name in names[1:])
    return docs.select(id_col, sections_col).mapInArrow(count, schema)


def run_line_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    lines = F.split("text", r"(?<=\n)", -1)
    docs = read_documents(spark, base_dir).select("doc_id", lines.alias("sections"))
    return count_section_tokens(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
