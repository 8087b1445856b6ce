"""Language, quality, similarity, mixing, chat and fingerprints on small tables."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from ledgerlens.llm.chat_trees import build_chat_trees, chat_digests, escape, unescape
from ledgerlens.llm.common import tokenizer_file
from ledgerlens.llm.components import connected_components
from ledgerlens.llm.fingerprints import common_length, fingerprint_likeness, fingerprint_text
from ledgerlens.llm.language_id import build_model, label_languages
from ledgerlens.llm.language_model import COUNTED, HELD_OUT, SCORED, score_documents
from ledgerlens.llm.mixing import MixSettings, draw_shards, mix_documents, pack_blocks, permute, share_out, words_taken
from ledgerlens.llm.ngram_join import join_similar, link_sets
from ledgerlens.llm.quality_rules import QualityLimits, judge_documents, keep_good_documents


def words(draw, letters, n):
    return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(2, 7))) for _ in range(n))


def test_languages_on_held_out_texts(make_docs):
    draw, letters = random.Random(1), {"aa": "abcdefgh", "bb": "fghijklm"}
    labels = [("aa", "bb")[i % 2] for i in range(60)]
    texts = [words(draw, letters[label], 40) for label in labels] + [None, "", "123 !"]
    docs = make_docs(texts, dict(enumerate(labels)))
    found = {row.doc_id: row.language for row in label_languages(docs, F.col("doc_id") < 30).collect()}
    assert all(found[i].lang == labels[i] and 0 < found[i].score <= 1 for i in range(30, 60))
    assert all(found[i].asDict() == {"lang": "und", "score": 0.0} for i in range(60, 63))
    unlabelled = label_languages(make_docs(["text"]), F.lit(True)).first()
    assert unlabelled.language.lang == "und"


def test_languages_with_thousands_of_letters():
    """Made-up languages that differ only in letters seldom seen."""
    draw = random.Random(7)
    common = [chr(0x4E00 + i) for i in range(300)]
    rare = {"aa": [chr(0x6000 + i) for i in range(900)], "bb": [chr(0x7000 + i) for i in range(900)]}
    samples = {lang: "".join(common * 3 + letters) for lang, letters in rare.items()}
    model = build_model(samples)
    texts = ["".join(rare[lang][at : at + 6]) for lang in ("aa", "bb") for at in draw.sample(range(890), 20)]
    assert [lang for lang, _ in model.predict(texts)] == ["aa"] * 20 + ["bb"] * 20

    def pieces(text, sample):
        n, start = 1, 0
        for end in range(1, len(text) + 1):
            if text[start:end] not in sample:
                n, start = n + 1, end - 1 if text[end - 1] in sample else end
        return n

    texts += ["".join(draw.choices(common[:9] + rare["aa"][:9] + ["\u8fff"], k=50)) for _ in range(20)]
    found, _ = model.phrases(texts)
    assert found.tolist() == [[pieces(text, samples[lang]) for lang in ("aa", "bb")] for text in texts]


def test_repeated_lines_of_a_host_are_removed(make_docs):
    draw = random.Random(2)
    own = [words(draw, "abcdefgh", 15) for _ in range(40)]
    texts = [f"{text}\nAccept all 12 cookies" for text in own] + ["Accept all 99  COOKIES\nyes"] + ["a copy of one text, seen on the host many times over"] * 40
    texts += [None, "", "same five words come again same five words come again"]
    limits = QualityLimits(line_documents=10, line_share=0.1, min_words=4)
    docs = make_docs(texts, sources=dict.fromkeys(range(len(texts)), "host"))
    verdicts = {row.doc_id: row for row in judge_documents(docs, limits).collect()}
    assert len(verdicts) == len(texts)
    assert all(verdicts[i].kept and verdicts[i].removed_lines == [1] for i in range(40))
    assert not verdicts[40].kept and not verdicts[40].base_failed
    assert all(verdicts[i].kept for i in range(41, 81))
    assert [verdicts[i].base_failed for i in (81, 82, 83)] == [True] * 3
    assert verdicts[83].n_repeat_words == 10
    kept = {row.doc_id: row.text for row in keep_good_documents(docs, limits).collect()}
    assert kept == {**{i: own[i] for i in range(40)}, **{i: texts[i] for i in range(41, 81)}}


def test_text_statistics_equal_a_plain_count(make_docs, odd_texts):
    draw = random.Random(11)
    texts = odd_texts + ["".join(draw.choices("aab#é|\u00a0\x85 \t\v\n\n", k=draw.randint(0, 120))) for _ in range(80)]
    texts += [" ".join(draw.choices("ab", k=draw.randint(4, 40))) for _ in range(40)]
    found = {row.doc_id: row for row in judge_documents(make_docs(texts)).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(own[at : at + 5]) for at in range(len(own) - 4)]
        times = Counter(windows)
        repeated = {at + k for at, window in enumerate(windows) if times[window] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if line.strip(" \t\r\f\v")]
        expected = (len(own), sum(map(len, own)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(repeated))
        row = found[i]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected
        assert row.base_failed == (len(own) < 10 or 100 * len(repeated) > 20 * len(own))


def test_copies_and_large_hosts_hide_no_repeated_line(make_docs):
    draw = random.Random(5)
    texts = [words(draw, "abcdefgh", 15) + "\nAccept all cookies" * (i < 12) for i in range(60)]
    copies = ["a copy of one text, seen on the host many times over"] * 200
    docs = make_docs(texts + copies, sources=dict.fromkeys(range(260), "host"))

    def shortened(**limits):
        verdicts = judge_documents(docs, QualityLimits(line_documents=10, min_words=4, **limits))
        return sorted(row.doc_id for row in verdicts.where("removed_lines is not null").collect())

    assert shortened(line_share=0.1) == list(range(12))
    assert shortened(line_share=0.5) == []
    assert shortened(line_share=0.5, line_documents_always=11) == list(range(12))


def test_different_rows_of_figures_are_different_lines(make_docs):
    draw = random.Random(6)
    texts = [f"{words(draw, 'abcdefgh', 15)}\n{i}\n{i}, {i + 5}, 7\nkg {i} {i * i}\npage {i} of 30\n0, 0" for i in range(10, 30)]
    docs = make_docs(texts, sources=dict.fromkeys(range(20), "host"))
    verdicts = judge_documents(docs, QualityLimits(line_documents=10, min_words=4)).collect()
    assert [sorted(row.removed_lines) for row in verdicts] == [[4, 5]] * 20


def test_similar_documents_form_components(make_docs, odd_texts):
    draw, texts = random.Random(3), list(odd_texts)
    for _ in range(12):
        text = words(draw, "abcdefgh", draw.choice([12, 60, 200])).split()
        for _ in range(4):
            texts.append(" ".join(text))
            text[draw.randrange(len(text))] = "changed"
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        sets.append({tuple(found[i : i + 3]) for i in range(max(1, len(found) - 2))} if found else set())
    expected = list(range(len(texts)))
    for _ in expected:
        for i, j in combinations(range(len(texts)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                expected[i] = expected[j] = min(expected[i], expected[j])
    rows = join_similar(make_docs(texts), size=3, percent=90).collect()
    assert {row.doc_id: (row.n_shingles, row.component_id) for row in rows} == {i: (len(sets[i]), expected[i]) for i in range(len(texts))}


def test_searching_sets_finds_every_link():
    rng = np.random.default_rng(4)
    sets = [np.unique(rng.choice(60, rng.integers(1, 50), replace=False).astype(np.uint64)) for _ in range(150)]
    found = link_sets(sets, 80)
    for i, j in combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[i], sets[j]))
        if 100 * common >= 80 * (len(sets[i]) + len(sets[j]) - common):
            assert found[i] == found[j]


def test_components_of_a_long_path(spark):
    path = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(row.node, row.component) for row in connected_components(path).collect()} == {(i, 1) for i in range(2, 41)}


def test_scores_by_word_counts_and_mixture(make_docs, odd_texts):
    texts = [*odd_texts[:7], *["the cat sat on the mat"] * 20, "the cat sat on the mat", "mat the on sat cat the"]
    role = F.when(F.col("doc_id") >= len(texts) - 2, SCORED).when(F.col("doc_id") % 5 == 0, HELD_OUT).otherwise(COUNTED)
    found = {row.doc_id: row for row in score_documents(make_docs(texts), role).collect()}
    tokens = [[*(text or "").lower().split(), None] for text in texts]
    counts = Counter(token for text in tokens[:-2] for token in text)
    total, types = sum(counts.values()), len(counts)
    for i, text in enumerate(tokens):
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(text), sum(t in counts for t in text), total)
        assert found[i].base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (types + 1))) for t in text))
    assert found[len(texts) - 2].score > found[len(texts) - 1].score + 1


def test_targets_shards_and_permutations():
    assert share_out([100, 100, 0, 10], [1, 2, 3, 3], 3) == pytest.approx([60, 120, 0, 30])
    slots = np.array([1000, 10, 0, 500])
    shards = draw_shards(slots, 64, seed=1)
    assert (sum(shards) == slots).all() and all(shard.sum() == 64 for shard in shards[:-1])
    for n in (1, 2, 3, 64, 100):
        assert sorted(permute(np.arange(n), np.full(n, n), np.full(n, 5)).tolist()) == list(range(n))


def test_mix_comes_near_its_targets(make_docs):
    draw = random.Random(6)
    texts = [None, ""] + [words(draw, "ab", draw.randint(1, 300)) for _ in range(120)]
    sources = {i: (None, "b", "a", "c")[i % 4] if i % 30 else "small" for i in range(len(texts))}
    settings = MixSettings(block_words=16)
    rows = words_taken(make_docs(texts, sources=sources), settings).collect()
    again = words_taken(make_docs(texts, sources=sources), settings).collect()
    assert sorted(rows) == sorted(again) and len(rows) == len(texts)
    assert all(row.size == len((texts[row.doc_id] or "").split()) and row.taken <= 3 * row.size for row in rows)
    for source in set(sources.values()):
        own = [row for row in rows if sources[row.doc_id] == source]
        assert sum(row.taken for row in own) == pytest.approx(own[0].target, abs=32)


def test_slots_of_a_mix_are_not_broadcast(make_docs):
    mix, _ = mix_documents(make_docs(["a b c d"] * 20), MixSettings(block_words=2))
    plan = mix._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin.*\[source_no#\d+, block#\d+L?\]", plan)
    assert not re.search(r"BroadcastHashJoin \[source_no#\d+, block#", plan)


def test_blocks_hold_every_word_once(make_docs):
    draw, settings = random.Random(9), MixSettings(block_words=16, runs=4)
    texts = [None, ""] + [words(draw, "ab", draw.randint(1, 90)) for _ in range(60)]
    docs = make_docs(texts, sources={i: "ab"[i % 2] for i in range(len(texts))})
    mix, known = mix_documents(docs, settings)
    stretches = pack_blocks(known.select("doc_id", "source_no", "size"), settings).collect()
    for i, text in enumerate(texts):
        own = sorted((row.from_word, row.to_word) for row in stretches if row.doc_id == i)
        assert [at for start, end in own for at in range(start, end)] == list(range(len((text or "").split())))
    in_block = Counter()
    for row in stretches:
        in_block[row.source_no, row.block] += row.to_word - row.from_word
    last = {source: max(block for other, block in in_block if other == source) for source in (0, 1)}
    assert all(n == 16 for (source, block), n in in_block.items() if block != last[source])
    taken = Counter()
    for row in mix.collect():
        taken[row.doc_id] += row.to_word - row.from_word
    assert {row.doc_id: row.taken for row in words_taken(docs, settings).collect()} == {i: taken[i] for i in range(len(texts))}


def test_chats_share_their_first_turns(spark):
    # Made-up turns; some hold the template's own marks.
    first = [("system", "be kind <|end|> <||"), ("user", None)]
    chats = {1: [*first, ("assistant", "<")], 2: [*first, ("assistant", "<|turn|>")], 3: first, 4: first, 5: [("user", "é"), ("assistant", ""), ("assistant", "ok")]}
    rows = [(chat, i, *turn, "extra") for chat, turns in chats.items() for i, turn in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, nodes string")
    found = {row.conv_id: row for row in chat_digests(table).collect()}
    for chat, turns in chats.items():
        whole = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text for role, text in turns if role == "assistant")
        formatted = "".join(f"<|turn|>{role}<|text|>{(text or '').replace('<|', '<||')}<|end|>" for role, text in turns)
        assert found[chat].asDict() == {
            "conv_id": chat, "n_turns": len(turns), "turns_sha256": hashlib.sha256(whole.encode()).hexdigest(), "loss_chars": len(learned),
            "loss_sha256": hashlib.sha256(learned.encode()).hexdigest(), "formatted_chars": len(formatted),
        }
    tree = build_chat_trees(table.repartition(1), tokenizer_file("byte_bpe_50k.tiktoken")).collect()
    assert sum(len(row.nodes) for row in tree) <= 2 + 2 + 3 + 2 * (len(tree) - 1)
    assert all(unescape(escape(text)) == text for text in ("<|", "<||", "<<|||", "<|end|>", ""))


def test_fingerprints_follow_edits():
    draw = random.Random(7)
    text, other = words(draw, "abcdefgh", 600).encode(), words(draw, "abcdefgh", 600).encode()
    own = fingerprint_text(text)
    assert fingerprint_likeness(own, fingerprint_text(bytes(text))) == 1
    assert fingerprint_likeness(own, fingerprint_text(text[:1500] + b"inserted " + text[1500:])) > 0.8
    assert fingerprint_likeness(own, fingerprint_text(other)) == 0
    assert fingerprint_text(b"") == "0::" and len(fingerprint_text(b"a" * 3_000_000)) < 10
    assert common_length("abcbdab", "bdcaba") == 4
