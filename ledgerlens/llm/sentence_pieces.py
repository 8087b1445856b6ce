"""SentencePiece BPE encoding and decoding in linear time.

The encoder never merges symbols one by one. A valid BPE encoding has two
properties: every prefix of a text has exactly one last token, and a sequence
of tokens is the encoding of its text as soon as each neighbouring pair is the
encoding of the pair's text. So a table of each prefix's last token is filled
from left to right: an automaton yields the tokens that end at a position, and
the one compatible with the last token of the prefix before it is stored. The
ids are then read off backwards.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import CUT, WordCache, int_lists, read_documents, tokenizer_file, utf8_texts

SPACE = "▁"  # how pieces write a space
PUNCTUATION = ".,;:!?"
NEVER = float("-inf")  # score of two symbols that don't merge


class PieceEncoder:
    """Encoder and decoder for a BPE model with byte fallback whose normalizer
    only marks spaces and adds one in front."""

    def __init__(self, model_path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        normal = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = {self.pieces[i]: i for i in normal}
        self.scores = {self.pieces[i]: model.get_score(i) for i in normal}
        self.byte_ids = {int(self.pieces[i][3:5], 16): i for i in ids if model.is_byte(i)}

        self.texts = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for i in ids:
            if model.is_control(i):
                self.texts[i] = b""
            elif model.is_unknown(i):
                self.texts[i] = " ⁇ ".encode()
        for byte, i in self.byte_ids.items():
            self.texts[i] = bytes([byte])
        self._arrow_texts = pa.array(self.texts, pa.large_binary())

        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            if self._merged(piece) == [piece]:
                self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.compatible: dict[int, bool] = {}  # by left id << 32 | right id

        # Tokens never span two characters that no piece has side by side, such
        # as, mostly, a space after other text, a line end, or a full stop after
        # a letter. The texts between such points repeat often.
        self._one_chunk = any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        self._line_end = b"" if any("\n" in piece for piece in self.ids) else b"\n"
        self._before_stop = {a + b for piece in self.ids for a, b in pairwise(piece) if b in PUNCTUATION}
        self.cache = WordCache(self._encode_chunks)

    def _merged(self, text: str) -> list[str]:
        """``text`` after all merges, best score first, leftmost in a tie."""
        parts, score = list(text), self.scores.get
        merges = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while merges and (best := max(merges)) > NEVER:
            at = merges.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del merges[at]
            if at:
                merges[at - 1] = score(parts[at - 1] + parts[at], NEVER)
            if at < len(merges):
                merges[at] = score(parts[at] + parts[at + 1], NEVER)
        return parts

    def _test_pair(self, pair: int) -> bool:
        """Whether two tokens stay as they are when their texts meet."""
        if len(self.compatible) > 1_000_000:
            self.compatible.clear()
        left, right = self.pieces[pair >> 32], self.pieces[pair & 0xFFFFFFFF]
        self.compatible[pair] = fits = self._merged(left + right) == [left, right]
        return fits

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text without splits, as little-endian int32."""
        # Last token of each prefix. A character that ends no token stands alone
        # (-1), and any token may follow it.
        last = [-1] * (len(chunk) + 1)
        known, filled = self.compatible.get, 0
        for at, (length, token) in self.automaton.iter(chunk):
            if at < filled:
                continue
            before = last[at + 1 - length]
            if before >= 0:
                pair = before << 32 | token
                fits = known(pair)
                if not (self._test_pair(pair) if fits is None else fits):
                    continue
            filled = at + 1
            last[filled] = token
        ids: list[int] = []
        end = len(chunk)
        while end:
            token = last[end]
            if token < 0:
                ids.extend(self.byte_ids[b] for b in reversed(chunk[end - 1].encode()))
                end -= 1
            else:
                ids.append(token)
                end -= len(self.pieces[token])
        return array("i", reversed(ids)).tobytes()

    def _encode_chunks(self, chunks: list[bytes]) -> Iterator[bytes]:
        """Ids of each chunk. Many are a word seen before and a full stop."""
        encode, known = cache(self._encode_chunk), self.cache.get
        for chunk in chunks:
            text = chunk.decode().replace(" ", SPACE)
            if text[-1:] in PUNCTUATION and text[-2:] not in self._before_stop:
                yield (known(chunk[:-1]) or encode(text[:-1])) + encode(text[-1:])
            else:
                yield encode(text)

    def _cut(self, text: bytes) -> bytes:
        """A text as the model sees it, cut where no token can span."""
        text = text.replace(SPACE.encode(), b" ")
        if self._one_chunk or not text:
            return text and b" " + text
        text = (b" " + text).replace(b" ", CUT + b" ").replace(b" " + CUT, b" ")
        return text.replace(self._line_end, CUT + self._line_end + CUT) if self._line_end else text

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """Ids of each whole UTF-8 text, as little-endian int32."""
        return self.cache.encode_texts(map(self._cut, texts))

    def decode(self, ids: Sequence[int] | pa.Array) -> str:
        """Text of a sequence of ids, without the space added in front."""
        ids = np.asarray(ids, np.int32)
        joined = self._arrow_texts.take(pa.array(ids)).buffers()[2]  # the values lie one after the other
        text = joined.to_pybytes().decode("utf-8", "replace")
        first = next((i for i in ids if self.texts[i]), None)
        return text[1:] if first is not None and self.pieces[first].startswith(SPACE) else text


@lru_cache(maxsize=2)
def piece_encoder(model_path: str) -> PieceEncoder:
    """The encoder of a model file, loaded once per Python process."""
    return PieceEncoder(model_path)


def encode_pieces(text: Column | str, model_path: str) -> Column:
    """Ids of each text (``array<int>``), as the sentencepiece library gives
    them without begin or end ids. A null or empty text has no ids."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(model_path)
        return int_lists(list(encoder.encode(utf8_texts(texts))))

    return encode(text)


def decode_pieces(ids: Column | str, model_path: str) -> Column:
    """Text of each sequence of ids. Null or empty: an empty text."""

    @F.arrow_udf("string")
    def decode(sequences: pa.Array) -> pa.Array:
        encoder = piece_encoder(model_path)
        return pa.array([encoder.decode(ids.values if ids.is_valid else []) for ids in sequences], pa.string())

    return decode(ids)


def piece_digests(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text, and give digests of both results.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256``. Other columns are ignored.
    """
    encoded = docs.select(F.col(id_col), encode_pieces(text_col, model_path).alias("ids"))
    both = encoded.select(id_col, "ids", decode_pieces("ids", model_path).alias("decoded"))
    return both.select(
        id_col,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def run_piece_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of the encoding and decoding of every document."""
    return piece_digests(read_documents(spark, base_dir), tokenizer_file("piece_bpe_32k.model"))
