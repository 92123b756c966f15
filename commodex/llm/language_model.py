"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a token is that of its class after the tokens before it, times its share
of the class after the same tokens. Classes are the commonest word endings, which tell
languages and word forms apart. Both softmaxes have hashed features: the last word, the last
two words, and words two to four back (skips). Within a class every word starts from its
smoothed count over all training documents; how the history changes that is learned for each
of the class's bins. The commonest words of a class have different bins, all others are hashed
to one. Every task makes gradient steps on its own documents and the steps are averaged.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex.llm.texts import fold, map_texts, read_table, saved

END = b"\n"  # the token after the last word; no word holds white space
CLASSES = 32  # and as many bins in each
# Both grow with the root of the number of distinct words, so that the model fits a worker.
BUCKETS_PER_ROOT = 16  # rows of weights, rounded down to a power of two
WORDS_PER_ROOT = 100  # frequent words, whose counts every worker holds; counts of all others are joined
ROUNDS = 8  # each learns from another eighth of the training documents, together from all
STEP_TOKENS, RATE = 4_096, 0.3
BIN_START = 30  # past gradients a row for bins starts with (for classes: 1), as it sees only the tokens of one class
HELD_WORDS = 500_000  # distinct words a task counts before it passes them on


def tokens_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space with A-Z in lower case, then the end token."""
    words = text.lower().split()
    words.append(END)
    return words


def count_tokens(docs: DataFrame) -> DataFrame:
    """word and n: how often each token occurs in all documents."""
    def count(batches):
        seen = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(tokens_of(text))
                if len(seen) > HELD_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])
                    seen = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    texts = docs.select(F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def bucket_bits(distinct: int) -> int:
    """log2 of the rows of weights for a vocabulary of that many words."""
    return max(10, int(math.log2(BUCKETS_PER_ROOT * math.sqrt(max(1, distinct)))))


class Reader:
    """Turns texts into arrays of tokens, classes, bins and hashed history features."""

    def __init__(self, endings: dict[bytes, int], counts: dict[bytes, int], bits: int):
        self.endings, self.bits, self.places = endings, bits, {w: i for i, w in enumerate(counts)}
        # One entry per frequent word, and a last one that stands for all others.
        self.counts = np.array([*counts.values(), 0], np.int64)
        self.forms = np.array([*map(zlib.crc32, counts), 0], np.uint64)
        self.classes = np.array([*map(self.class_of, counts), CLASSES])
        order = np.argsort(self.classes, kind="stable")
        self.bins = np.empty_like(order)
        self.bins[order] = (np.arange(len(order)) - np.searchsorted(self.classes[order], self.classes[order])) % CLASSES

    def class_of(self, word: bytes) -> int:
        return 0 if word == END else self.endings.get(word[-2:], 1)

    def read(self, texts: list[bytes]):
        """Distinct words, and per token the place of its word.

        Then the count of each distinct word (0 if it is not frequent), and per token its
        class, the rows of weights for the class, its document, its bin, and the rows for the bin.
        """
        split = [tokens_of(t) for t in texts]
        sizes = np.array([len(t) for t in split])
        encoded = pa.array([w for t in split for w in t], pa.binary()).dictionary_encode()
        words, places = encoded.dictionary.to_numpy(zero_copy_only=False).tolist(), encoded.indices.to_numpy()
        found = np.fromiter(map(self.places.get, words, repeat(-1)), np.int64, len(words))
        forms, classes, bins = self.forms[found], self.classes[found], self.bins[found]
        others = np.flatnonzero(found < 0)
        rare = [words[i] for i in others.tolist()]
        forms[others] = [zlib.crc32(w[-3:]) for w in rare]  # a rare word speaks through its ending
        classes[others] = [self.class_of(w) for w in rare]
        bins[others] = [zlib.crc32(w) % CLASSES for w in rare]
        forms, own = forms[places], classes[places]
        at = np.arange(len(places)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        back = [np.where(at >= lag, np.roll(forms, lag), np.uint64(0)) for lag in range(1, 5)]
        mixed = np.stack([back[0], back[0] * np.uint64(31) + back[1] * np.uint64(1_000_003), *back[1:]])
        mixed = (mixed + np.arange(len(mixed), dtype=np.uint64)[:, None]) * np.uint64(0x9E3779B97F4A7C15)
        shift = np.uint64(64 - self.bits)
        inner = mixed + (own.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
        return (words, places, self.counts[found], own, (mixed >> shift).astype(np.int64).T,
                np.repeat(np.arange(len(texts)), sizes), bins[places], (inner >> shift).astype(np.int64).T + (1 << self.bits))


class Softmax:
    """Weights, a row per bucket, and scratch arrays that spare every small step new memory."""

    def __init__(self, weights: np.ndarray, log_mass: np.ndarray):
        self.weights, self.log_mass = weights, log_mass
        self.sums, self.row = np.empty((2, STEP_TOKENS, CLASSES), np.float32)

    def probabilities(self, features: np.ndarray, classes: np.ndarray | None = None) -> np.ndarray:
        """Of all classes, or of the bins of the given classes; valid until the next call."""
        z, row = self.sums[:len(features)], self.row[:len(features)]
        self.weights.take(features[:, 0], axis=0, out=z, mode="clip")
        for column in features.T[1:]:
            z += self.weights.take(column, axis=0, out=row, mode="clip")
        if classes is not None:
            z += self.log_mass.take(classes, axis=0, out=row, mode="clip")
        z -= z.max(axis=1, keepdims=True)
        np.exp(z, out=z)
        z /= z.sum(axis=1, keepdims=True)
        return z


class Learner(Softmax):
    """Gradient steps, each row of weights at a rate that falls with its past gradients."""

    def __init__(self, weights: np.ndarray, log_mass: np.ndarray):
        super().__init__(weights, log_mass)
        self.squares, self.seen = np.ones(len(weights), np.float32), np.zeros(len(weights), bool)
        self.squares[len(weights) // 2:] = BIN_START
        self.place = np.zeros(len(weights), np.int64)  # of a row among those that a step changes
        self.pairs = np.arange(CLASSES // 2)  # complex numbers add two weights at a time
        self.places = np.empty((STEP_TOKENS, len(self.pairs)), np.int64)

    def step(self, outcomes: np.ndarray, features: np.ndarray, classes: np.ndarray | None = None) -> None:
        slope, places = self.probabilities(features, classes), self.places[:len(features)]
        slope[np.arange(len(outcomes)), outcomes] -= 1
        self.seen[features] = True
        rows = np.flatnonzero(self.seen)
        self.seen[rows], self.place[rows] = False, np.arange(len(rows)) * len(self.pairs)
        total = np.zeros((len(rows), CLASSES), np.float32)
        for column in features.T:
            np.add(self.place[column][:, None], self.pairs, out=places)
            np.add.at(total.view(np.complex64).ravel(), places.ravel(), slope.view(np.complex64).ravel())
        self.squares[rows] += np.einsum("ij,ij->i", total, total) / CLASSES
        total *= (RATE / np.sqrt(self.squares[rows] + np.float32(1e-6)))[:, None]
        self.weights[rows] -= total


def train_classes(docs: DataFrame, endings: dict[bytes, int], counts: dict[bytes, int], bits: int,
                  mass: np.ndarray | None = None) -> np.ndarray:
    """Weights of both softmaxes: a row per bucket for the classes, then one per bucket for the bins.

    ``mass`` holds the smoothed counts of each class's bins (default: all equal).
    """
    context, weights = docs.sparkSession.sparkContext, np.zeros((2 << bits, CLASSES), np.float32)
    log_mass = np.log(np.ones((CLASSES, CLASSES)) if mass is None else mass).astype(np.float32)
    reading = context.broadcast((Reader(endings, counts, bits), log_mass))
    # A round reads few documents of each partition; fewer tasks send fewer tables of weights.
    tasks = max(2 * context.defaultParallelism, docs.rdd.getNumPartitions() // ROUNDS)
    for number in range(ROUNDS):
        now = context.broadcast(weights)

        def learn(batches):
            reader, log_mass = reading.value
            learner, tokens = Learner(now.value.copy(), log_mass), 0
            for batch in batches:
                for first in range(0, batch.num_rows, 256):
                    _, _, _, classes, features, _, bins, inner = reader.read(batch.column(0).slice(first, 256).to_pylist())
                    for start in range(0, len(classes), STEP_TOKENS):
                        part = slice(start, start + STEP_TOKENS)
                        learner.step(classes[part], features[part])
                        learner.step(bins[part], inner[part], classes[part])
                    tokens += len(classes)
            if tokens:
                step = (learner.weights - now.value) * np.float32(tokens)
                yield pa.RecordBatch.from_arrays([pa.array([step.tobytes()], pa.binary()), pa.array([tokens])], ["step", "tokens"])

        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number).coalesce(tasks)
        steps = part.select(F.coalesce("text", F.lit("")).cast("binary")).mapInArrow(learn, "step binary, tokens bigint").rdd
        total, tokens = steps.map(lambda r: (np.frombuffer(r[0], np.float32).reshape(-1, CLASSES), r[1])).treeAggregate(
            (np.float32(0), 0), lambda a, b: (a[0] + b[0], a[1] + b[1]), lambda a, b: (a[0] + b[0], a[1] + b[1]))
        weights = weights + total / np.float32(max(1, tokens))
    return weights


def bin_masses(vocabulary: DataFrame, reader: Reader) -> np.ndarray:
    """The smoothed counts of all words in each bin of each class, and half a count for unknown words."""
    ending = F.expr("substring(word, greatest(length(word) - 1, 1), 2)")
    listed = vocabulary.sparkSession.createDataFrame(
        [(bytearray(e), c) for e, c in reader.endings.items()], "ending binary, class int")
    hashed = (vocabulary.withColumn("ending", ending).join(F.broadcast(listed), "ending", "left")
              .groupBy(F.when(F.col("word") == F.lit(END), 0).otherwise(F.coalesce("class", F.lit(1))).alias("class"),
                       (F.crc32("word") % CLASSES).cast("int").alias("bin"))
              .agg(F.sum(F.col("n") + 0.5).alias("mass")))
    mass = np.full((CLASSES, CLASSES), 0.5)
    for own, place, found in hashed.collect():
        mass[own, place] += found
    # Frequent words have bins of their own choice.
    own, smoothed = reader.classes[:-1], reader.counts[:-1] + 0.5
    np.subtract.at(mass, (own, (reader.forms[:-1] % np.uint64(CLASSES)).astype(np.int64)), smoothed)
    np.add.at(mass, (own, reader.bins[:-1]), smoothed)
    return mass


def score_documents(docs: DataFrame, learnable: Column) -> DataFrame:
    """Scores every whole text by a model of the documents for which ``learnable`` holds.

    Returns per document doc_id, n_tokens, n_known (tokens that occur in training),
    train_tokens, base_score (log10 probability by smoothed counts alone) and score (by the
    model). Null and empty texts are one end token. Repeated rows are scored separately.
    """
    training = docs.where(learnable)
    vocabulary = saved(count_tokens(training), "vocabulary")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = vocabulary.orderBy(F.desc("n"), "word").limit(int(WORDS_PER_ROOT * math.sqrt(distinct)))
    counts = {bytes(r[0]): r[1] for r in frequent.collect()}
    ending = F.expr("substring(word, greatest(length(word) - 1, 1), 2)")
    common = vocabulary.where(F.col("word") != F.lit(END)).groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"))
    endings = {bytes(r[0]): i + 2 for i, r in enumerate(common.orderBy(F.desc("n"), "ending").limit(CLASSES - 2).collect())}
    bits = bucket_bits(distinct)
    reader = Reader(endings, counts, bits)
    mass = bin_masses(vocabulary, reader)
    weights = train_classes(training, endings, counts, bits, mass)
    model = docs.sparkSession.sparkContext.broadcast((reader, weights, mass))

    def build():
        reader, weights, mass = model.value
        log_mass, softmax = np.log10(mass), Softmax(weights, np.log(mass).astype(np.float32))

        def score(texts):
            columns = [[], [], [], [], []]
            for first in range(0, len(texts), 64):
                part = texts[first:first + 64]
                words, places, known, classes, features, doc, bins, inner = reader.read(part)
                chance = -log_mass[classes, bins]
                for start in range(0, len(classes), STEP_TOKENS):
                    now = slice(start, start + STEP_TOKENS)
                    each, own = np.arange(len(classes[now])), classes[now]
                    for found in (softmax.probabilities(features[now])[each, own],
                                  softmax.probabilities(inner[now], own)[each, bins[now]]):
                        chance[now] += np.log10(found.astype(float) + 1e-30)
                held = known[places] > 0
                columns[0].append(np.bincount(doc, minlength=len(part)))
                columns[1].append(np.bincount(doc, held, len(part)).astype(int))
                columns[2].append(np.bincount(doc, np.where(held, np.log10(known + 0.5)[places], 0), len(part)))
                columns[3].append(np.bincount(doc, chance, len(part)))
                ends = np.concatenate([[0], np.cumsum(np.bincount(doc[~held], minlength=len(part)))])
                columns[4].append(pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(words, pa.binary()).take(pa.array(places[~held]))))
            return [*map(np.concatenate, columns[:4]), pa.concat_arrays(columns[4])]
        return score

    added = "n_tokens bigint, n_frequent bigint, frequent_logs double, class_logs double, rare array<binary>"
    scored = saved(map_texts(docs.select("doc_id", "text"), build, added, keep=["doc_id"])
                   .withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = scored.select("row", F.explode("rare").alias("word")).join(vocabulary, "word", "left")
    logs = rare.groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_logs"))
    all_logs = F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(logs, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("bigint").alias("train_tokens"),
        (all_logs - F.col("n_tokens") * float(np.log10(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (all_logs + F.col("class_logs")).alias("score"))


def run_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document of the folder; a fifth of the ids is never learned from."""
    held_out = fold("doc_id", 5) == 1
    scores = score_documents(read_table(spark, folder, "documents"), ~held_out)
    return scores.withColumn("held_out", held_out)
