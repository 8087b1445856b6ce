"""Language identification by cross-parsing entropy.

A suffix automaton of labelled text per language yields the longest piece of a
new text, from any point on, that occurs in that language's sample. Cutting the
text into such pieces one after another takes few of them in its own language
and many in any other; the language that needs the fewest per character wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import ROWS_AT_ONCE, read_documents, text_groups, utf8_texts

UNDETERMINED = "und"
BLOCK = 512  # characters parsed on their own, so that long texts are parsed side by side
DENSE = 250  # most frequent letters, whose transitions are in a full table; those of others are looked up
TABLE_CELLS = 1 << 25  # of that table, in all languages together; many languages have fewer letters in it
SPACE, OTHER, PAD = 0, 1, 2  # symbols: between words, letters that no sample has, after the end


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.array([chr(point).isalpha() for point in range(0x110000)])


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le"), "<u4")


class SuffixAutomaton:
    """Transitions of the smallest automaton that reads every substring of a
    sequence of symbols; state 0 is where reading starts."""

    def __init__(self, symbols: list[int]):
        self.next: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for symbol in symbols:
            state = len(self.next)
            self.next.append({})
            link.append(0)
            length.append(length[last] + 1)
            at = last
            while at >= 0 and symbol not in self.next[at]:
                self.next[at][symbol] = state
                at = link[at]
            if at >= 0:
                target = self.next[at][symbol]
                if length[at] + 1 != length[target]:
                    copy = len(self.next)
                    self.next.append(dict(self.next[target]))
                    link.append(link[target])
                    length.append(length[at] + 1)
                    link[target] = copy
                    while at >= 0 and self.next[at].get(symbol) == target:
                        self.next[at][symbol] = copy
                        at = link[at]
                    target = copy
                link[state] = target
            last = state


@dataclass(frozen=True)
class LanguageModel:
    """Suffix automata of all languages. Most states go on by a single symbol,
    which is stored with its next state. The others have a row in a full table of
    the first ``width`` symbols. Scripts with thousands of letters would make it
    huge, so their transitions by the other symbols are a sorted list."""

    languages: tuple[str, ...]
    symbols: np.ndarray  # code point -> symbol
    only: np.ndarray  # state -> its single symbol, or -1
    following: np.ndarray  # state -> next state by that symbol
    rows: np.ndarray  # state -> where its row starts in the table; an empty one for a single symbol
    table: np.ndarray  # row start + symbol -> next state, -1 where no text goes on so
    width: int
    keys: np.ndarray  # state * n_symbols + symbol of the other transitions, ascending, and a last one that no text has
    targets: np.ndarray  # their next states
    roots: np.ndarray  # start state of each language
    n_symbols: int

    def _steps(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Where each state goes by the symbol of its column, or -1."""
        listed = symbols >= self.width
        column = np.where(listed, OTHER, symbols) if listed.any() else symbols
        steps = self.table.take(self.rows.take(states) + column)
        if column is not symbols:
            keys = states[:, listed].astype(np.int64) * self.n_symbols + symbols[listed]
            at = np.searchsorted(self.keys, keys)
            steps[:, listed] = np.where(self.keys[at] == keys, self.targets[at], -1)
        return np.where(self.only.take(states) == symbols, self.following.take(states), steps)

    def _blocks(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Texts as rows of ``BLOCK`` symbols, with each row's text, and each
        text's number of symbols. Runs of other characters are one space."""
        rows, owners, lengths = [], [], []
        for i, text in enumerate(texts):
            symbols = self.symbols[code_points(text)]
            spaces = symbols == SPACE
            keep = ~spaces
            keep[1:] |= spaces[1:] & ~spaces[:-1]
            symbols = symbols[keep]
            n = -(-len(symbols) // BLOCK)
            row = np.full(n * BLOCK, PAD, np.int32)
            row[: len(symbols)] = symbols
            rows.append(row)
            owners.append(np.full(n, i))
            lengths.append(len(symbols) if (symbols != SPACE).any() else 0)
        return np.concatenate(rows).reshape(-1, BLOCK), np.concatenate(owners), np.array(lengths)

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces that each text (row) needs in each language (column), and the
        number of symbols of each text, 0 for one without a letter."""
        blocks, owners, lengths = self._blocks(texts)
        starts = self._steps(np.repeat(self.roots[:, None], self.n_symbols, axis=1), np.arange(self.n_symbols, dtype=np.int32))
        starts = np.where(starts < 0, self.roots[:, None], starts)
        state = np.repeat(self.roots[:, None], len(blocks), axis=1)
        pieces = np.zeros(state.shape, np.int32)
        for column in np.ascontiguousarray(blocks.T):
            step = self._steps(state, column)
            ended = step < 0
            pieces += ended & (column != PAD)
            state = np.where(ended, starts[:, column], step)
        totals = [np.bincount(owners, weights=row + 1, minlength=len(texts)) for row in pieces]
        return np.stack(totals, axis=1), lengths

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Language and score of each text. The score is how much fewer pieces
        the best language needs than the second best, from 0 to 1 (with one
        language, 1). Equal counts go to the first language by name."""
        pieces, lengths = self.phrases(texts)
        found = []
        for row, length in zip(pieces, lengths):
            if not length:
                found.append((UNDETERMINED, 0.0))
                continue
            best = int(np.argmin(row))
            others = np.delete(row, best)
            found.append((self.languages[best], float(1 - row[best] / others.min()) if len(others) else 1.0))
        return found


def build_model(samples: dict[str, str]) -> LanguageModel:
    """Learn from one text per language."""
    points, counts = np.unique(np.concatenate([code_points(t) for t in samples.values()]), return_counts=True)
    letters = _letters()
    known = [p for _, p in sorted(zip(-counts, points)) if letters[p]]
    symbols = np.where(letters, OTHER, SPACE).astype(np.int32)
    symbols[known] = np.arange(len(known)) + PAD + 1
    n_symbols = len(known) + PAD + 1
    edges, roots, states = [], [], 0
    for language in sorted(samples):
        automaton = SuffixAutomaton(symbols[code_points(samples[language])].tolist()).next
        sizes = [len(steps) for steps in automaton]
        steps = [np.fromiter((x for steps in automaton for x in part(steps)), np.int64, sum(sizes)) for part in (dict.keys, dict.values)]
        edges.append((np.repeat(np.arange(len(automaton)), sizes) + states, steps[0], steps[1] + states))
        roots.append(states)
        states += len(automaton)
    sources, labels, targets = map(np.concatenate, zip(*edges))
    single = np.bincount(sources, minlength=states) == 1
    only, following = np.full(states, -1, np.int32), np.zeros(states, np.intp)
    chained = single[sources]
    only[sources[chained]], following[sources[chained]] = labels[chained], targets[chained]
    sources, labels, targets = sources[~chained], labels[~chained], targets[~chained]
    n_rows = states - int(single.sum()) + 1
    width = max(PAD + 1, min(n_symbols, DENSE + PAD + 1, TABLE_CELLS // n_rows))
    rows = np.where(single, 0, np.cumsum(~single) * width).astype(np.intp)
    table = np.full(n_rows * width, -1, np.int32)
    dense = labels < width
    table[rows[sources[dense]] + labels[dense]] = targets[dense]
    keys, listed = sources[~dense] * n_symbols + labels[~dense], targets[~dense].astype(np.int32)
    order = np.argsort(keys)
    keys, listed = np.append(keys[order], np.iinfo(np.int64).max), np.append(listed[order], np.int32(-1))
    return LanguageModel(tuple(sorted(samples)), symbols, only, following, rows, table, width, keys, listed, np.array(roots, np.intp), n_symbols)


def learn_languages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", documents: int = 24, long_text: int = 20_000
) -> LanguageModel | None:
    """Learn every language that labels a text with a letter.

    The sample is bounded: the whole texts of up to ``documents`` rows of a
    language, drawn by a hash of the id. Texts above ``long_text`` characters are
    drawn only where a language has too few others. Rows with a null label or text
    are left out; None if no row is left.
    """
    text_hash = F.xxhash64(text_col)
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    drawn = F.row_number().over(Window.partitionBy("lang").orderBy("long", "draw", "text_hash"))
    keys = labelled.select(F.col(lang_col).alias("lang"), (F.length(text_col) > long_text).alias("long"), F.xxhash64(id_col).alias("draw"), text_hash.alias("text_hash"))
    chosen = keys.withColumn("drawn", drawn).where(F.col("drawn") <= documents).collect()
    if not chosen:
        return None
    rows = labelled.select(text_hash.alias("text_hash"), F.col(text_col).alias("sample")).where(F.col("text_hash").isin([row.text_hash for row in chosen]))
    texts = {row.text_hash: row.sample for row in rows.dropDuplicates(["text_hash"]).collect()}
    samples: dict[str, list[str]] = {}
    for row in sorted(chosen, key=lambda row: (row.lang, row.drawn)):
        samples.setdefault(row.lang, []).append(texts[row.text_hash])
    return build_model({lang: "\n".join(texts) for lang, texts in samples.items()})


def identify_language(text: Column | str, model: LanguageModel | None, spark: SparkSession) -> Column:
    """``struct<lang, score>`` of each whole text. A null text, one without a
    letter, or any text if there is no model: ``und`` with score 0."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        parts = (texts.slice(start, ROWS_AT_ONCE) for start in range(0, len(texts), ROWS_AT_ONCE))
        found = [each for part in parts for each in _predict_all(utf8_texts(part), shared.value)]
        pa.default_memory_pool().release_unused()  # a worker waits for its next task with what it holds
        return pa.array(found, pa.struct({"lang": pa.string(), "score": pa.float64()}))

    # Not repeated where a plan uses the result twice, such as in a filter.
    return predict.asNondeterministic()(text)


def _predict_all(texts: list[bytes], model: LanguageModel | None) -> Iterator[dict]:
    for group in text_groups(texts, 2 << 20):
        decoded = [text.decode() for text in group]
        for lang, score in model.predict(decoded) if model else [(UNDETERMINED, 0.0)] * len(decoded):
            yield {"lang": lang, "score": score}


def label_languages(
    docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", into: str = "language"
) -> DataFrame:
    """All columns of ``docs`` with a column ``into`` (lang, score), learnt from
    the rows for which ``training`` holds. A column of that name is replaced."""
    model = learn_languages(docs.where(training), id_col, text_col, lang_col)
    return docs.withColumn(into, identify_language(text_col, model, docs.sparkSession))


def run_language_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of them by id hash."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labelled = label_languages(read_documents(spark, base_dir), ~held_out)
    return labelled.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), F.col("language.score").alias("score"))
