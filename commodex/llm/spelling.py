"""Groups spelling variants: words one edit apart, found through grams of variable length.

Frequent grams say little and have long lists of words, so a gram grows from two characters
until it is rare or five long. One edit changes only the grams that cover it. A word's bound
is the largest number of its grams that any one edit can change; all others also stand in a
word one edit apart, with the same characters before or after them. Sorted from rare to
frequent, the first ``bound + 1`` grams of both words therefore share one, and only words
that meet in the lists of these grams are compared.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex.llm.texts import read_table, saved

SHORTEST, LONGEST = 2, 5  # characters of a gram
MIN_LENGTH = 7  # of a word; leaves more grams than one edit can change
MIN_COUNT = 2
DOMINANCE = 10  # a form is so many times as frequent as its variant
FREQUENT_GRAMS, FREQUENT = 200_000, 16  # at most so many grams grow, each in more than so many words

# One byte per character of Latin-1; A-Z in lower case, all but letters as blanks.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))


def noisy_words(doc_id: str, text: str, noise: int | None) -> list[bytes]:
    """The words of a text in Latin-1.

    With ``noise``, a word loses a character throughout the text where the crc32 of
    ``doc_id:word`` is a multiple of it; the crc32 also says which one.
    """
    words = text.encode("latin-1", "replace").translate(LETTERS).split()
    if noise is None:
        return words
    start, changed = crc32(f"{doc_id}:".encode()), {}
    for word in set(words):
        drawn = crc32(word if word.isascii() else word.decode("latin-1").encode(), start)
        if drawn % noise == 0:
            place = drawn % len(word)
            changed[word] = word[:place] + word[place + 1:]
    return [changed.get(w, w) for w in words] if changed else words


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                noise: int | None = None) -> DataFrame:
    """word and n, its occurrences, of runs of Latin letters in ``text``; A-Z in lower case.

    Words are counted within each task before they are shuffled. A null text has no words,
    a null doc_id counts as empty.
    """
    if min_length < SHORTEST + LONGEST:
        raise ValueError(f"words of fewer than {SHORTEST + LONGEST} characters have too few grams to be compared")

    def count(batches):
        held = Counter()

        def flush():
            found = [(w.decode("latin-1"), n) for w, n in held.items() if len(w) >= min_length]
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in found], pa.string()),
                                               pa.array([n for _, n in found], pa.int64())], names=["word", "n"])
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.update(noisy_words(doc_id, text, noise))
                if len(held) > 300_000:
                    yield flush()
        yield flush()

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text").where("text is not null")
    return (texts.mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= min_count))


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The grams that need to grow, with the number of words that hold them: 200,000 at most."""
    def count(batches):
        for batch in batches:
            held = Counter()
            for word in batch.column(0).to_pylist():
                held.update({word[i:i + size] for size in range(SHORTEST, LONGEST + 1) for i in range(len(word) - size + 1)})
            yield pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())],
                                             names=["gram", "n"])

    counted = (words.select("word").mapInArrow(count, "gram string, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
               .where(F.col("n") > FREQUENT))
    return dict(counted.orderBy(F.desc("n"), "gram").limit(FREQUENT_GRAMS).toPandas().itertuples(index=False))


def grams_of(word: str, frequent: dict[str, int]) -> list[tuple[int, str]]:
    """(place, gram) for every place of the word at which two characters are left."""
    found = []
    for place in range(len(word) - SHORTEST + 1):
        end = place + SHORTEST
        while end < len(word) and end - place < LONGEST and word[place:end] in frequent:
            end += 1
        found.append((place, word[place:end]))
    return found


def most_affected(grams: list[tuple[int, str]], length: int) -> int:
    """The largest number of grams that a single edit can change: those over one character."""
    over = [0] * length
    for place, gram in grams:
        for i in range(place, place + len(gram)):
            over[i] += 1
    return max(over)


def list_keys(word: str, frequent: dict[str, int]) -> list[str]:
    """The gram lists in which the word meets every word one edit apart.

    Where an edit comes after a gram, all before the gram is unchanged as well, and the other
    way round. So a gram has a list for everything that can stand before it, and for everything
    that can follow it.
    """
    grams = grams_of(word, frequent)
    bound = most_affected(grams, len(word))
    rarest = sorted(grams, key=lambda g: (frequent.get(g[1], 0), g[1], g[0]))[:bound + 1]
    return [key for place, gram in rarest for key in ("<" + word[:place + len(gram)], ">" + word[place:])]


def near_words(words: DataFrame) -> DataFrame:
    """word and near for all pairs of different words, in both orders, that are one edit apart.

    An edit inserts, deletes or replaces one character. Words need at least seven characters.
    """
    frequent = frequent_grams(words)

    def keys(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list_keys(w, frequent) for w in batch.column(0).to_pylist()],
                                           pa.list_(pa.string()))], names=["word", "keys"])

    listed = saved(words.select("word").mapInArrow(keys, "word string, keys array<string>")
                   .select("word", F.explode("keys").alias("key")).withColumn("key", F.xxhash64("key")), "gram_lists")
    pairs = (listed.alias("a").join(listed.alias("b"), "key")
             .where("a.word < b.word and abs(length(a.word) - length(b.word)) <= 1")
             .where(F.levenshtein("a.word", "b.word", 1) == 1)
             .select(F.col("a.word").alias("word"), F.col("b.word").alias("near")).distinct())
    pairs = saved(pairs, "near_words")
    return pairs.union(pairs.select("near", "word"))


def follow(forms: DataFrame) -> DataFrame:
    """word and root for rows of word and form: the last form that is reached from the word.

    Each round doubles the distance looked ahead. A form is several times as frequent as its
    word, so chains are short and never run in circles.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                              F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(words: DataFrame, dominance: int = DOMINANCE) -> DataFrame:
    """One row per row of ``words`` (word, n): word, form, root, n, n_near and form_n.

    ``n_near`` counts the words one edit apart. ``form`` is the most frequent of them (ties:
    the first in code-point order) if it is at least ``dominance`` times as frequent as the
    word, else null. ``root`` is the last form in the chain of forms, or the word itself.
    """
    if dominance < 2:
        raise ValueError("dominance must be at least 2, or forms could run in circles")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    is_form = -F.col("best.order") >= F.col("n") * dominance
    formed = saved(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.order")).alias("form_n")), "forms")
    roots = follow(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                                                     "n_near", "form_n")


def run_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Variants among the words of all documents, one in 31 of them misspelt on purpose."""
    return spelling_variants(saved(count_words(read_table(spark, folder, "documents"), noise=31), "words"))
