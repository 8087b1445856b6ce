"""Token counts, piece encoding and token files against their libraries."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.common import tokenizer_file
from ledgerlens.llm.sentence_pieces import PieceEncoder, piece_digests
from ledgerlens.llm.token_counts import allocate, count_section_tokens, rank_encoding
from ledgerlens.llm.token_files import TokenFile, WordTokenizer, pack_bits, read_token_files, unpack_bits, write_token_files

PIECES = tokenizer_file("piece_bpe_32k.model")
RANKS = tokenizer_file("byte_bpe_50k.tiktoken")
WORDS = tokenizer_file("word_bpe_49k.json")


def test_pieces_equal_the_library_on_random_texts():
    ours, library, draw = PieceEncoder(PIECES), sentencepiece.SentencePieceProcessor(model_file=PIECES), random.Random(5)
    alphabet = "  \n\t▁abcdeéß漢\x00🎉thein.,'|01  "
    for i in range(3000):
        text = "".join(draw.choice(ours.pieces[300:] if i % 2 else alphabet) for _ in range(draw.randint(0, 12)))
        ids = np.frombuffer(next(ours.encode([text.encode()])), "<i4").tolist()
        assert ids == library.encode(text), text
        assert ours.decode(ids) == library.decode(ids), text


def test_piece_digests(make_docs, odd_texts):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    found = {row.doc_id: row for row in piece_digests(make_docs(odd_texts), PIECES).collect()}
    for i, text in enumerate(odd_texts):
        ids = library.encode(text or "")
        assert found[i].n_tokens == len(ids)
        assert found[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert found[i].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
    assert piece_digests(make_docs([]), PIECES).count() == 0


@pytest.mark.parametrize(("rule", "sections"), [("first", [0, 0, 1]), ("last", [0, 2, 2]), ("largest", [0, 1, 1])])
def test_crossing_tokens_follow_the_rule(rule, sections):
    # Sections 0-2, 3-6, 7-9; tokens 0-1, 2-7 and 5-7.
    found, crossing = allocate(np.array([0, 2, 5]), np.array([1, 7, 7]), np.array([0, 3, 7, 10]), rule)
    assert found.tolist() == sections and crossing.tolist() == [False, True, True]


def test_section_counts_equal_a_plain_count(make_docs):
    draw, encoding = random.Random(12), rank_encoding(RANKS)
    split = [["".join(draw.choices("abc the  12é漢🎉\n", k=draw.randint(0, 9))) for _ in range(draw.randint(1, 8))] for _ in range(60)]
    docs = make_docs(["\x01".join(sections) for sections in split]).withColumn("sections", F.split("text", "\x01", -1))
    found = {(row.doc_id, row.section): (row.n_tokens, row.n_crossing) for row in count_section_tokens(docs, RANKS).collect()}
    for i, sections in enumerate(split):
        section_of = [number for number, section in enumerate(sections) for _ in section]
        char_of_byte = [at for at, char in enumerate("".join(sections)) for _ in char.encode()]
        tokens, crossing, at = [0] * len(sections), [0] * len(sections), 0
        for token in encoding.encode_ordinary("".join(sections)):
            size = len(encoding.decode_single_token_bytes(token))
            shares = Counter(section_of[char] for char in set(char_of_byte[at : at + size]))
            winner = min(shares, key=lambda number: (-shares[number], number))
            tokens[winner] += 1
            crossing[winner] += len(shares) > 1
            at += size
        assert [found[i, number] for number in range(len(sections))] == [*zip(tokens, crossing)]


def test_section_counts_add_up(make_docs, odd_texts):
    docs = make_docs(odd_texts).withColumn("sections", F.split("text", r"(?<=\n)", -1))
    rows = count_section_tokens(docs, RANKS).collect()
    encoding = rank_encoding(RANKS)
    for i, text in enumerate(odd_texts):
        own = sorted((row for row in rows if row.doc_id == i), key=lambda row: row.section)
        assert sum(row.n_tokens for row in own) == own[0].doc_tokens == len(encoding.encode_ordinary(text or ""))
        assert own[0].start_char == 0 and own[-1].end_char == len(text or "")


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 32])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype("<u4")
    assert (unpack_bits(pack_bits(ids, bits), len(ids), bits) == ids).all()


def test_token_files_hold_all_ids(make_docs, odd_texts, scratch):
    tokenizer = Tokenizer.from_file(WORDS)
    index = write_token_files(make_docs(odd_texts), scratch, WORDS, end_id=1)
    found, start = {row.doc_id: row for row in read_token_files(index).collect()}, 0
    stored = []
    for path in [row.path for row in index.orderBy("part").collect()]:
        file = TokenFile(path)
        stored.append(file.read(0, file.n_ids))
        assert file.read(3, 5).tolist() == stored[-1][3:5].tolist()
    for i, text in enumerate(odd_texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        assert np.concatenate(stored)[start : start + len(ids)].tolist() == ids.tolist()
        start += len(ids)


def test_no_documents_give_no_files(make_docs, scratch):
    assert read_token_files(write_token_files(make_docs([]), scratch, WORDS, end_id=1)).count() == 0


def test_word_with_a_stop_uses_the_cached_word(monkeypatch):
    tokenizer, asked = WordTokenizer(tokenizer_file("word_bpe_49k.json")), []
    (word,) = tokenizer.encode([b"harbour"])
    together = tokenizer._encode_together
    monkeypatch.setattr(tokenizer, "_encode_together", lambda words: asked.extend(words) or together(words))
    (stopped,) = tokenizer.encode([b"harbour."])
    assert stopped[:-1].tolist() == word.tolist() and asked == []
