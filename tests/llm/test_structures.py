"""Whitening, the conversation trie and repeated text against brute force, on rows
made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import conversation_trie, repeated_text
from ledgerlens.llm.common import ROWS_AT_ONCE, WordCache
from ledgerlens.llm.conversation_trie import build_trie, trie_report
from ledgerlens.llm.language_id import build_model
from ledgerlens.llm.ngram_join import COMMON_SEGMENT, describe_sets, likely_segments, shared_segments
from ledgerlens.llm.repeated_text import remove_repeats
from ledgerlens.llm.whitening import grid_steps, whiten


def test_whitening_equals_the_eigenvectors(spark):
    rng = np.random.default_rng(3)
    mixed = rng.normal(size=(300, 6)) @ np.diag([9, 5, 2, 1, 0.5, 0]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    vectors = [*mixed.tolist(), *[mixed[0].tolist()] * 200, None, [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6, [1.0], []]
    made = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, n string").repartition(3)
    rows = whiten(made.select("vec_id", grid_steps("embedding").alias("x"), "n"), n_components=4).collect()

    x = np.floor(np.array([v for v in vectors[:500]]) * 64).astype(int) + 1_000_000
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    centred = (n * different - sums) / n
    values, components = np.linalg.eigh(centred.T @ centred / n)
    expected = ((n * x - sums) / n) @ components[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.zeros((500, 4))
    for row in rows:
        found[row.vec_id, row.component - 1] = row.whitened
        assert row.n == n and row.deviation == ((n * x[row.vec_id] - sums) ** 2).sum() and row.identity_error < 1e-9
        assert row.explained == pytest.approx(values[::-1][row.component - 1] / values.sum(), rel=1e-9)
    assert len(rows) == 2000
    assert np.allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-8)


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[3, 3]] * 4])
def test_whitening_without_variance_is_empty(spark, vectors):
    made = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, x array<bigint>")
    assert whiten(made).collect() == []


def brute_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    children = Counter(prefix[:-1] for prefix in members if prefix)
    leaves, saved = Counter(), Counter()
    for prefix, inside in members.items():
        for depth in range(len(prefix) + 1):
            saved[prefix[:depth]] += (len(inside) - 1) * len(prefix[-1][1].encode()) if prefix else 0
            leaves[prefix[:depth]] += not children[prefix]
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {
        (min(inside), len(prefix), min(members[prefix[:-1]]) if prefix else None, len(inside), children[prefix], leaves[prefix], saved[prefix], digest(ends[prefix]))
        for prefix, inside in members.items()
    }


@pytest.mark.parametrize("block", [2, 50_000])
def test_trie_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    monkeypatch.setattr(conversation_trie, "CHUNK", 3)
    draw = random.Random(block)
    conversations = {i: tuple((draw.choice(["user", "", "é"]), draw.choice(["a", "bé", ""])) for _ in range(draw.choice([0, 1, 2, 5]))) for i in range(-3, 60)}
    rows = [(conv, at or None, role or None, text or None, 7) for conv, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(conv,) for conv in conversations] * 2, "conv_id long")
    found = trie_report(turns, ids).collect()
    expected = brute_trie(conversations)
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected


def test_trie_of_nothing(spark):
    nodes, members = build_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == members.count() == 0


@pytest.mark.parametrize("few", [0, 1000])
def test_repeated_strings_go_and_nothing_else(spark, make_docs, odd_texts, monkeypatch, few):
    monkeypatch.setattr(repeated_text, "DEFAULT_BROADCAST_MAX_ROWS", few)
    draw, length = random.Random(few), 64
    parts = ["".join(draw.choice("ab ") for _ in range(draw.choice([3, 20, 50, 90]))) for _ in range(12)]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(60)]
    texts += ["".join(draw.choices("abcdefgh é", k=3000)) for _ in range(4)] + ["x" * 63, "ab" * 300, *odd_texts[:8]]
    found = {row.doc_id: row for row in remove_repeats(make_docs(texts), length).collect()}
    raw = [(text or "").encode() for text in texts]
    strings = Counter(text[i : i + length] for text in raw for i in range(len(text) - length + 1))
    assert len(found) == len(texts)
    for i, text in enumerate(raw):
        covered = np.zeros(len(text), bool)
        for at in range(len(text) - length + 1):
            if strings[text[at : at + length]] > 1:
                covered[at : at + length] = True
        edges = np.flatnonzero(np.diff(covered.astype(int), prepend=0, append=0)).reshape(-1, 2).tolist()
        assert [[span.start, span.end] for span in found[i].spans or ()] == edges
        assert bytes(found[i].kept) == bytes(np.frombuffer(text, np.uint8)[~covered])


def test_repeats_in_no_texts(spark, make_docs):
    assert remove_repeats(make_docs([])).count() == 0


def test_shared_segments_over_batches():
    import pyarrow as pa

    draw = random.Random(1)
    members = {segment: sorted({draw.randint(0, 400) for _ in range(draw.choice([1, 2, 3, 80, 300]))}) for segment in range(60)}
    rows = [(segment, member) for segment, inside in members.items() for member in inside for _ in range(draw.choice([1, 2]))]
    batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[i : i + 37])], ["segment", "set"]) for i in range(0, len(rows), 37)]
    found = defaultdict(set)
    for batch in shared_segments(iter(batches)):
        for row in batch.to_pylist():
            found[row["segment"]].add((row["set"], row["first"]))
    for segment, inside in members.items():
        held = {member for member, _ in found[segment]}
        assert held == (set(inside) if len(inside) > 1 else set())
        if 1 < len(inside) < COMMON_SEGMENT:
            assert found[segment] == {(member, inside[0]) for member in inside}


def test_shared_passages_tie_no_documents_together(spark):
    import pyarrow as pa

    draw = random.Random(8)
    passages = [[f"p{i}x{k}" for k in range(500)] for i in range(61)]
    texts = [" ".join([*passages[i], *(f"w{draw.random()}" for _ in range(110)), *passages[i + 1]]) for i in range(60)]
    texts.append(texts[7] + " and more")
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), pa.array(texts)], ["id", "text"])
    described = spark.createDataFrame(pa.Table.from_batches(describe_sets(iter([batch]), 3, 80)))
    segments = described.select(F.explode("segments").alias("segment"), "set").repartition("segment").sortWithinPartitions("segment", "set")
    shared = segments.mapInArrow(shared_segments, "segment bigint, set bigint, first bigint")
    assert shared.select("set").distinct().count() > 50
    likely = likely_segments(described, shared).select("set").distinct().join(described, "set")
    assert sorted(row.id for row in likely.collect()) == [7, 60]


def test_many_languages_stay_small():
    draw = random.Random(2)
    letters = [chr(0x4E00 + i) for i in range(250)]
    model = build_model({f"l{i:03d}": "".join(draw.choices(letters, k=3000)) for i in range(100)})
    assert sum(part.nbytes for part in (model.table, model.keys, model.targets, model.symbols)) < 500e6
    assert len(model.languages) == 100


def test_table_holds_only_states_that_branch():
    draw = random.Random(3)
    model = build_model({lang: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=20_000)) for lang in ("x", "y")})
    assert model.table.size < len(model.rows) * model.width / 2


def test_full_word_cache_keeps_words_in_use():
    encoded = []
    cache = WordCache(lambda words: encoded.extend(words) or words, max_chars=10)
    cache.learn([b"often", b"once", b"twice"])
    cache.learn([b"often", b"new"])
    assert sorted(encoded) == [b"new", b"often", b"once", b"twice"]
    assert set(cache) == {b"often", b"new"}


def test_sets_of_a_large_batch_are_returned_in_parts():
    import pyarrow as pa

    n = 2 * ROWS_AT_ONCE + 10
    batch = pa.RecordBatch.from_arrays([pa.array(range(n)), pa.array([f"text number {i}" for i in range(n)])], ["id", "text"])
    parts = list(describe_sets(iter([batch]), 3, 80))
    assert max(map(len, parts)) <= ROWS_AT_ONCE
    assert [i for part in parts for i in part.column("id").to_pylist()] == list(range(n))
