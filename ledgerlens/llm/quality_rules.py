"""Quality rules over whole documents, and lines that a host repeats.

A menu, a cookie notice or a licence line says nothing about a document, but no
rule within the document can tell. Here normalised lines are hashed and the
different documents that hold each are counted per host; lines above the limit
are removed, and documents of which too little is left are rejected. All steps
are built-in DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.common import read_documents

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5  # words compared when looking for repeats within a document


@dataclass(frozen=True)
class QualityLimits:
    """When a line is boilerplate and when a document is rejected.

    A line is removed if more than ``line_documents`` different documents of a
    host hold it and more than ``line_share`` of the host's different documents
    do, and always if more than ``line_documents_always`` do, however large the
    host is. Documents with equal texts count once everywhere, so copies of a
    document neither turn its lines into boilerplate nor hide that of others.
    """

    line_documents: int = 20
    line_share: float = 0.01
    line_documents_always: int = 1000
    min_words: int = 10
    max_repeat_percent: int = 20
    min_share_left: float = 0.3


def words_of(text: Column) -> Column:
    """Runs of characters that are no ASCII white space."""
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside any window of ``WINDOW`` words that
    occurs twice or more in ``words``."""
    at = lambda array, i: F.get(array, i)
    window = lambda i: F.xxhash64(*(at(F.col("words"), i + k) for k in range(WINDOW)))
    starts = F.sequence(F.lit(0), F.size("words") - WINDOW)
    docs = docs.withColumn("windows", F.when(F.size("words") > WINDOW, F.transform(starts, window)))
    ordered = F.sort_array(F.transform("windows", lambda hash, i: F.struct(hash.alias("hash"), i.alias("at"))))
    docs = docs.withColumn("ordered", F.when(F.size(F.array_distinct("windows")) < F.size("windows"), ordered))

    ordered = F.col("ordered")
    same = lambda i, j: at(ordered, i)["hash"] == at(ordered, j)["hash"]
    repeats = F.filter(
        F.sequence(F.lit(0), F.size(ordered) - 1), lambda i: F.coalesce(same(i, i + 1), F.lit(False)) | ((i > 0) & same(i, F.greatest(i - 1, F.lit(0))))
    )
    places = F.sort_array(F.transform(repeats, lambda i: at(ordered, i)["at"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda sum, place: F.struct((sum["words"] + place + WINDOW - F.greatest(sum["end"], place)).alias("words"), (place + WINDOW).alias("end")),
    )
    repeated = F.when(ordered.isNotNull(), covered["words"]).otherwise(0)
    return docs.withColumn("n_repeat_words", repeated.cast("long")).drop("windows", "ordered")


def text_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: the id, ``text_hash``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``. A null text counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col), text.alias("text")).withColumn("words", words_of(F.col("text")))
    symbols = F.length("text") - F.length(F.translate("text", SYMBOLS, ""))
    lines = F.filter(F.split("text", "\n", -1), lambda line: F.length(F.translate(line, " \t\r\f\v", "")) > 0)
    docs = docs.select(
        id_col,
        "words",
        F.xxhash64("text").alias("text_hash"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.translate("text", " \t\n\r\f\v", "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    docs = docs.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines")
    return _repeated_words(docs).drop("words")


def normal_line(line: Column) -> Column:
    """Lower case, with runs of spaces as one space. Digits count as spaces if
    the line has more letters than digits: "page 3 of 10" is the same line on
    every page, but two rows of figures are two lines."""
    lower = F.lower(line)
    n_digits = F.length(line) - F.length(F.translate(line, "0123456789", ""))
    n_letters = F.length(F.regexp_replace(line, r"[^\p{L}\p{M}]+", ""))
    # Letters and digits are only counted in lines that have a digit.
    as_it_is = ~line.rlike("[0-9]") | (n_letters <= n_digits)
    return F.trim(F.when(as_it_is, F.regexp_replace(lower, r"\s+", " ")).otherwise(F.regexp_replace(lower, r"[\s\d]+", " ")))


def document_lines(docs: DataFrame, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """One row per line that has a word: id, text hash, host, the line's
    position and number of words, and the hash of its ``normal_line``. A null
    host is the host ``''``."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    line = lambda line: F.struct(F.xxhash64(normal_line(line)).alias("line"), F.size(words_of(line)).alias("n_words"))
    return docs.select(
        F.col(id_col),
        F.xxhash64(text).alias("text_hash"),
        F.coalesce(F.col(host_col), F.lit("")).alias("host"),
        F.posexplode(F.transform(F.split(text, "\n", -1), line)).alias("position", "found"),
    ).select(id_col, "text_hash", "host", "position", "found.line", "found.n_words").where("n_words > 0")


def frequent_lines(docs: DataFrame, limits: QualityLimits, id_col: str, text_col: str, host_col: str) -> DataFrame:
    """Per row with such lines: id, text hash, the positions of lines above
    the limits (``removed_lines``) and the number of words in them."""
    lines = document_lines(docs, id_col, text_col, host_col)
    holders = lines.groupBy("host", "line").agg(F.countDistinct("text_hash").alias("documents")).where(F.col("documents") > limits.line_documents)
    texts = docs.select(F.coalesce(F.col(host_col), F.lit("")).alias("host"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"))
    hosts = texts.groupBy("host").agg(F.countDistinct("text_hash").alias("host_documents"))
    frequent = F.col("documents") > F.least(limits.line_share * F.col("host_documents"), F.lit(limits.line_documents_always))
    above = holders.join(hosts, "host").where(frequent).select("host", "line")
    held = lines.join(above, ["host", "line"]).select(id_col, "text_hash", "position", "n_words").distinct()
    return held.groupBy(id_col, "text_hash").agg(F.collect_list("position").alias("removed_lines"), F.sum("n_words").alias("removed_words"))


def judge_documents(
    docs: DataFrame, limits: QualityLimits = QualityLimits(), id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """Statistics and verdict of every row.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated windows. ``kept``: not failed,
    and without its frequent lines at least ``min_words`` words and
    ``min_share_left`` of all are left. Also returns ``removed_lines``, the
    positions of those lines (null if none), and ``text_hash``. Equal rows get
    equal verdicts; other columns are ignored.
    """
    removed = frequent_lines(docs, limits, id_col, text_col, host_col)
    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    failed = (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeat_percent * F.col("n_words"))
    return (
        text_statistics(docs, id_col, text_col)
        .join(removed, [id_col, "text_hash"], "left")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= limits.min_words) & (left >= limits.min_share_left * F.col("n_words")))
    )


def keep_good_documents(
    docs: DataFrame, limits: QualityLimits = QualityLimits(), id_col: str = "doc_id", text_col: str = "text", host_col: str = "source"
) -> DataFrame:
    """The kept rows of ``docs`` with all their columns, without the frequent
    lines in their texts. Rows without an id are judged too, but keep such lines."""
    verdicts = judge_documents(docs, limits, id_col, text_col, host_col)
    verdicts = verdicts.select(F.col(id_col).alias("_id"), F.col("text_hash").alias("_hash"), F.col("removed_lines").alias("_removed"), "kept")
    # Filtered after the grouping: pushed into the statistics, the filter would
    # work them out again for every word.
    verdicts = verdicts.dropDuplicates(["_id", "_hash"]).where("kept").drop("kept")
    same = docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_hash"))
    others = F.filter(F.split(text_col, "\n", -1), lambda line, i: ~F.array_contains("_removed", i))
    shorter = F.when(F.col("_removed").isNull(), F.col(text_col)).otherwise(F.array_join(others, "\n"))
    return docs.join(verdicts, same).withColumn(text_col, shorter).select(*docs.columns)


def run_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality statistics and verdict of every document."""
    return judge_documents(read_documents(spark, base_dir)).drop("text_hash", "removed_lines", "removed_words")
