"""Benchmark passages in training documents, found with a generalised suffix automaton.

The automaton holds every run of words of the normalised benchmark items. Document
words stream through it; after each word its state and length give the longest run that
ends there and also stands in an item. Wherever that run covers a whole window (ten
consecutive item words, or a complete shorter item), the window's words are marked.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex.llm.texts import map_texts, own_columns, read_table, words_of

WINDOW_WORDS = 10
# Item words of one automaton (about 100 MB in a worker); more items make more automata.
AUTOMATON_WORDS = 200_000
# Documents with a larger share of benchmark words are dropped, not cut.
MAX_COVERAGE = 0.5
WORD_SPAN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
NEVER = 1 << 60


class SuffixAutomaton:
    """All word runs of some items, with the items in which each window occurs."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.window, self.ids = window, {}
        self.next, self.link, self.length = [{}], [-1], [0]
        encoded = [(item, [self.ids.setdefault(w, len(self.ids)) for w in words]) for item, words in items if words]
        for _, word_ids in encoded:
            last = 0
            for w in word_ids:
                last = self._extend(last, w)
        self.owners = [[] for _ in self.next]
        shorter = {}
        for item, word_ids in encoded:
            state = 0
            for w in word_ids:
                state = up = self.next[state][w]
                while up > 0 and (not self.owners[up] or self.owners[up][-1] != item):
                    self.owners[up].append(item)
                    up = self.link[up]
            if len(word_ids) < window:
                shorter.setdefault(state, (len(word_ids), []))[1].append(item)
        # What ends in a state: (words, items) of complete short items and of the last full window.
        self.endings, self.least = [()] * len(self.next), [NEVER] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            found = self.endings[self.link[state]]
            if state in shorter:
                found = found + (shorter[state],)
            if self.length[state] >= window > self.length[self.link[state]]:
                found = found + ((window, self.owners[state]),)
            self.endings[state] = found
            self.least[state] = min((words for words, _ in found), default=NEVER)
        self.shortest = min([window, *(words for words, _ in shorter.values())])

    def _extend(self, last: int, w: int) -> int:
        """Adds word ``w`` after the run of state ``last``; the new run's state."""
        if w in self.next[last]:
            found = self.next[last][w]
            return found if self.length[found] == self.length[last] + 1 else self._split(last, w, found)
        state = self._new({}, 0, self.length[last] + 1)
        while last >= 0 and w not in self.next[last]:
            self.next[last][w] = state
            last = self.link[last]
        if last >= 0:
            found = self.next[last][w]
            self.link[state] = (found if self.length[found] == self.length[last] + 1
                                else self._split(last, w, found))
        return state

    def _split(self, last: int, w: int, found: int) -> int:
        """Gives the runs of ``found`` that come by way of ``last`` a state of their own."""
        copy = self._new(dict(self.next[found]), self.link[found], self.length[last] + 1)
        self.link[found] = copy
        while last >= 0 and self.next[last].get(w) == found:
            self.next[last][w] = copy
            last = self.link[last]
        return copy

    def _new(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def hits(self, words: list[bytes]) -> tuple[list[int], list[str]]:
        """Positions of the words inside an occurring window, and the items of those windows."""
        ids = np.fromiter((i if i is not None else -1 for i in map(self.ids.get, words)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], ids >= 0, [False]]).view(np.int8)))
        marked, items = set(), set()
        # A window needs as many consecutive words that stand in some item.
        for start, end in edges.reshape(-1, 2)[np.diff(edges)[::2] >= self.shortest]:
            state = matched = 0
            for position, w in enumerate(ids[start:end].tolist(), int(start)):
                while state and w not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if w in self.next[state]:
                    state = self.next[state][w]
                    matched += 1
                if matched >= self.least[state]:
                    for length, owners in self.endings[state]:
                        if length <= matched:
                            marked.update(range(position - length + 1, position + 1))
                            items.update(owners)
        return sorted(marked), sorted(items)


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with n_words, hit_words (positions inside a window) and hit_items.

    ``items`` has item_id and text. Words are runs of letters, digits and non-ASCII
    characters, A-Z in lower case. Null texts have no words, and items without words
    match nothing; rows of one item_id count as one item. Columns of the added names are
    replaced. Any number of items works: they are dealt out to automata of bounded size,
    which pass over the documents one after the other.
    """
    texts = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                         F.coalesce("text", F.lit("")).alias("text"))
    words = texts.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = 1 + words // AUTOMATON_WORDS
    found = docs.drop("n_words", "hit_words", "hit_items")
    parts = []
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = docs.sparkSession.sparkContext.broadcast({"items": [(r[0], r[1].encode()) for r in rows]})

        def build(shared=shared):
            kept = shared.value  # stays with the worker between its tasks
            if "automaton" not in kept:
                kept["automaton"] = SuffixAutomaton([(i, words_of(t)) for i, t in kept["items"]], window)

            def mark(documents):
                split = [words_of(t) for t in documents]
                hits = [kept["automaton"].hits(words) for words in split]
                return [[len(words) for words in split], [h[0] for h in hits], [h[1] for h in hits]]
            return mark

        parts.append((f"__words_{block}", f"__items_{block}"))
        found = map_texts(found, build, f"n_words bigint, {parts[-1][0]} array<int>, {parts[-1][1]} array<string>")
    joined = [F.array_sort(F.array_distinct(F.concat(*names))) for names in zip(*parts)]
    return (found.withColumn("hit_words", joined[0]).withColumn("hit_items", joined[1])
            .drop(*(name for pair in parts for name in pair)))


def cut_words(text: bytes, positions: list[int]) -> str:
    """The text without the words at ``positions`` and what stands between two of them."""
    spans = [m.span() for m in WORD_SPAN.finditer(text)]
    kept, start = [], 0
    for i, position in enumerate(positions):
        if i == 0 or positions[i - 1] != position - 1:
            kept.append(text[start:spans[position][0]])
        start = spans[position][1]
    return b"".join([*kept, text[start:]]).decode("utf-8", "replace")


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                  max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """``docs`` without benchmark passages, in the same columns.

    Passages of at least ``window`` words (or complete shorter items) are cut from the
    texts; documents that consist of them by more than ``max_coverage`` are dropped. All
    other documents stay as they are. ``n_chars``, if there is one, follows the text.
    """
    renamed, own = own_columns(docs)
    marked = benchmark_hits(renamed, items, window)
    kept = marked.where(F.size("hit_words") <= max_coverage * F.col("n_words"))

    @F.udf("string")
    def cut(text, positions):
        return text and cut_words(text.encode(), positions)  # null for texts without hits

    touched = F.size("hit_words") > 0
    changed = cut(F.when(touched, F.col("text")), F.when(touched, F.col("hit_words")))
    cleaned = kept.withColumn("text", F.when(touched, changed).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned = cleaned.withColumn("own_n_chars", F.when(touched, length).otherwise(F.col("own_n_chars")))
    return cleaned.select(*own)


def run_benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the folder, how much of it stands in the benchmark and in which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    marked = benchmark_hits(docs, read_table(spark, folder, "benchmark"))
    hit = F.size("hit_words").cast("bigint")
    return marked.select("doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("bigint").alias("n_items"),
                         F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
                         (hit > 0).alias("contaminated"))
