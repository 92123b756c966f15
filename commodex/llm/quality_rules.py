"""Quality rules whose thresholds follow each language and source.

A fixed cutoff that suits English news drops German forum posts. So the shares below are
measured for every document, each language and source gets a quantile sketch of them, and a
document fails where it lies far outside the middle half of its own kind. Sketches merge:
a source with few documents is judged by its language, and a language with few by the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex.llm.texts import map_texts, read_table, saved

MIN_WORDS = 20
MAX_REPEATED = 30  # per cent of the words
WINDOW = 8  # words

# Share of a document, and how far beyond the fence it may lie in any case.
SHARES = {
    "word_length": ("word_chars / n_words", 0.5),
    "symbols": ("n_symbols / word_chars", 0.02),
    "capitals": ("n_capitals / word_chars", 0.1),
    "equal_lines": ("n_dup_lines / n_lines", 0.2),
    "repeated_words": ("n_repeat_words / n_words", 0.15),
}
REACH = 4.0  # a fence lies so many times the width of the middle half outside it
FEWEST = 200  # documents that a language and source needs for thresholds of its own

BLANKS = b" \t\n\v\f\r"
NOT_IN_WORDS = BLANKS + bytes(range(0x80, 0xC0))  # blanks, and all but the first byte of a character
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))

COUNTS = ("n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
          "n_capitals bigint, n_lines bigint")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that the text holds twice or more."""
    count = len(words) - window + 1
    if count < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    rolled = np.zeros(count, np.uint64)
    for i in range(window):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
    order = np.argsort(rolled, kind="stable")
    same = rolled[order[1:]] == rolled[order[:-1]]
    if not same.any():
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = np.zeros(count, bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    starts = np.flatnonzero(repeated)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def measure(text: bytes) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` of one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, NOT_IN_WORDS)), len(text) - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), len(text) - len(text.translate(None, CAPITALS)),
            len(lines))


def share(name: str) -> Column:
    return F.expr(SHARES[name][0])


def thresholds(measured: DataFrame, fewest: int = FEWEST) -> DataFrame:
    """lang, source and, per share, the lowest and highest value that a document may have.

    ``measured`` has lang, source and the counts of the documents that count.
    """
    own = measured.groupBy("lang", "source").agg(
        F.count("*").alias("docs"), *[F.kll_sketch_agg_double(share(s)).alias(s) for s in SHARES])
    own = saved(own, "quantile_sketches")  # one row per language and source; read by all three levels
    merged = [F.sum("docs").alias("docs"), *[F.kll_merge_agg_double(s).alias(s) for s in SHARES]]
    corpus = own.agg(*merged).first()
    levels = own.alias("own").join(own.groupBy("lang").agg(*merged).alias("lang"), F.expr("own.lang <=> lang.lang"))

    def fences(name: str) -> list[Column]:
        sketch = (F.when(F.col("own.docs") >= fewest, F.col(f"own.{name}"))
                  .when(F.col("lang.docs") >= fewest, F.col(f"lang.{name}")).otherwise(F.lit(corpus[name])))
        quarters = F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.75)))
        room = (quarters[1] - quarters[0]) * REACH + SHARES[name][1]
        return [(quarters[0] - room).alias(f"low_{name}"), (quarters[1] + room).alias(f"high_{name}")]

    return levels.select("own.lang", "own.source", *[c for s in SHARES for c in fences(s)])


def judge_quality(docs: DataFrame, fewest: int = FEWEST) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang, source, the counts, base_failed and kept.

    ``base_failed`` marks texts of fewer than 20 words and those with over 30 per cent of
    their words in repeated windows; they have no say in the thresholds. ``kept`` is true
    for the others that lie within the thresholds of their language and source. A null text
    counts as empty and fails; a null language or source is a kind of its own. Other columns
    are ignored.
    """
    counted = saved(map_texts(docs.select("doc_id", "lang", "source", "text"),
                              lambda: lambda texts: list(zip(*map(measure, texts))) or [[]] * 7,
                              COUNTS, keep=["doc_id", "lang", "source"]), "text_counts")
    judged = counted.withColumn("base_failed", F.expr(
        f"n_words < {MIN_WORDS} or 100 * n_repeat_words > {MAX_REPEATED} * n_words"))
    limits = thresholds(judged.where("not base_failed"), fewest)
    inside = F.lit(True)
    for name in SHARES:
        inside = inside & share(name).between(F.col(f"low_{name}"), F.col(f"high_{name}"))
    kept = F.when(F.col("base_failed"), False).otherwise(F.coalesce(inside, F.lit(False)))
    return (judged.alias("d").join(limits.alias("t"), F.expr("d.lang <=> t.lang and d.source <=> t.source"), "left")
            .select("d.*", kept.alias("kept")))


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of the folder."""
    return judge_quality(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
