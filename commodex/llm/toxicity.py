"""Toxic documents, learned from confirmed toxic ones and unlabelled text.

The classifier is linear over the words of a text and their beginnings, each counted by its
occurrences among the running words, so that a long text scores like a short one in which
they are as dense. It minimises the non-negative positive-unlabelled risk: the loss on confirmed toxic documents, weighted
with the share of toxic documents (the class prior), plus the loss of calling unlabelled
documents clean, less what the toxic ones among them add to it. That difference can't be
negative in truth, so where it falls below zero the training step turns back.
"""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex.llm.labelled import labelled_rows, sample_ids
from commodex.llm.texts import fold, map_texts, read_table, saved, words_of

# Documents that training looks at, however large the corpus is.
TOXIC_SAMPLE, UNLABELLED_SAMPLE = 4_000, 12_000
HASH_BITS = 20
FEATURES = 1_024  # those that set toxic documents most apart from unlabelled ones
LEAST_SURPRISE = 10.0  # log-likelihood ratio that keeps chance out among a million hashed features
BEGINNINGS = (3, 4, 5, 7)  # letters; insults take many endings
CUTOFF = 0.3
STRETCH = 500  # running words in which occurrences are counted
REMEMBERED_WORDS = 600_000


@dataclass
class ToxicityModel:
    weights: dict[int, float]  # by hashed feature
    bias: float


def features_of(word: bytes) -> list[int]:
    """Hashes of the word and of its beginnings."""
    letters = word.decode("utf-8", "replace")
    parts = [word] + [b"%d " % n + letters[:n].encode() for n in BEGINNINGS if len(letters) >= n]
    return [zlib.crc32(part) >> (32 - HASH_BITS) for part in parts]


def document_features(text: bytes) -> tuple[int, list[int], list[int]]:
    """The number of running words, their features, and how many of the words have each."""
    words, found = Counter(words_of(text)), Counter()
    for word, n in words.items():
        for f in features_of(word):
            found[f] += n
    found = sorted(found.items())
    return words.total(), [f for f, _ in found], [n for _, n in found]


def strength(words_with_feature, running_words):
    """A feature's value: how many words have it, up to four, per stretch in texts longer than one."""
    return np.minimum(words_with_feature / np.maximum(1, running_words / STRETCH), 4) / 4


def fit(toxic: np.ndarray, unlabelled: np.ndarray, chosen: list[int], prior: float, steps: int = 1_500,
        rate: float = 0.05, decay: float = 1e-5) -> ToxicityModel:
    """Fits the classifier to the values of the chosen features, a row for each document."""
    if not len(toxic) or not len(unlabelled) or not chosen or prior <= 0:
        return ToxicityModel({}, -10.0)
    x_toxic, x_unlabelled = (np.append(x, np.ones((len(x), 1)), axis=1).astype(np.float32) for x in (toxic, unlabelled))
    w = np.zeros(len(chosen) + 1, np.float32)
    w[-1] = np.log(prior / (1 - prior)) if prior < 1 else 5.0
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z_toxic, z_unlabelled = x_toxic @ w, x_unlabelled @ w
        p_toxic, p_unlabelled = 1 / (1 + np.exp(-z_toxic)), 1 / (1 + np.exp(-z_unlabelled))
        clean_risk = np.logaddexp(0, z_unlabelled).mean() - prior * np.logaddexp(0, z_toxic).mean()
        clean_slope = x_unlabelled.T @ p_unlabelled / len(x_unlabelled) - prior * (x_toxic.T @ p_toxic) / len(x_toxic)
        if clean_risk >= 0:
            slope = clean_slope - prior * (x_toxic.T @ (1 - p_toxic)) / len(x_toxic)
        else:
            slope = -clean_slope
        slope = slope + decay * np.append(w[:-1], 0)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    # The cutoff goes into the widest gap between scores near the rank that the prior names.
    reached = np.sort(x_unlabelled @ w)[::-1]
    near = reached[int(0.7 * prior * len(reached)):int(1.1 * prior * len(reached)) + 2]
    gap = int(np.argmax(near[:-1] - near[1:])) if len(near) > 1 else 0
    level = near[gap:gap + 2].mean()
    level = max(level, w[-1] + 0.5)  # a text without any chosen feature is never toxic
    bias = float(w[-1] - level + np.log(CUTOFF / (1 - CUTOFF)))
    return ToxicityModel({int(f): float(v) for f, v in zip(chosen, w) if v}, bias)


def train_toxicity(docs: DataFrame, labels: DataFrame, learnable: Column) -> ToxicityModel:
    """Learns from a bounded sample of the documents for which ``learnable`` holds.

    Labels say only which documents are confirmed toxic, and how common those are; all
    other documents, labelled or not, count as unlabelled text.
    """
    known = labelled_rows(labels, "toxic", learnable)
    prior = known.agg(F.avg("label")).first()[0] or 0.0
    toxic = sample_ids(known.where("label = 1").select("doc_id"), TOXIC_SAMPLE)
    others = sample_ids(docs.where(learnable & F.col("doc_id").isNotNull()).select("doc_id").distinct(), UNLABELLED_SAMPLE)
    asked = toxic.withColumn("part", F.lit(1)).union(others.withColumn("part", F.lit(0)))
    texts = docs.select("doc_id", "text").join(F.broadcast(asked), "doc_id")  # at most 16,000 ids
    sample = saved(map_texts(texts, lambda: lambda batch: list(zip(*map(document_features, batch))),
                             "running_words int, features array<int>, words array<int>", keep=["part"]), "toxicity_sample")
    sizes = dict(sample.groupBy("part").count().collect())
    if len(sizes) < 2:
        return ToxicityModel({}, -10.0)
    expected = (F.count_if(F.col("part") == 0) + 0.5) * (sizes[1] / sizes[0])
    counted = (sample.select("part", F.explode("features").alias("feature")).groupBy("feature")
               .agg(F.count_if(F.col("part") == 1).cast("double").alias("n"), expected.alias("expected")).where("n > expected")
               .withColumn("surprise", F.expr("n * ln(n / expected) - n + expected")))
    best = counted.where(F.col("surprise") >= LEAST_SURPRISE).orderBy(F.desc("surprise"), "feature").limit(FEATURES)
    chosen = sorted(r.feature for r in best.collect())
    place = {f: i for i, f in enumerate(chosen)}

    def choose(batches):
        for batch in batches:
            values = []
            for size, features, words in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                row = np.zeros(len(place), np.float32)
                for f, n in zip(features, words):
                    if f in place:
                        row[place[f]] = strength(n, size)
                values.append(row.tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.binary())], ["part", "features"])

    rows = sample.mapInArrow(choose, "part int, features binary").toArrow()
    parts = rows.column("part").to_numpy()
    x = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(len(parts), -1)
    return fit(x[parts == 1], x[parts == 0], chosen, prior)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is toxic.

    Null and empty texts have no toxic words and score lowest. An existing ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"weights": model.weights, "bias": model.bias})

    def build():
        weights, bias = shared.value["weights"], shared.value["bias"]
        toxic_features = shared.value.setdefault("words", {})  # stays with the worker between its tasks

        def score(texts):
            if len(toxic_features) > REMEMBERED_WORDS:
                toxic_features.clear()
            scores = []
            for text in texts:
                words, found = Counter(words_of(text)), Counter()
                for word in set(words).difference(toxic_features):
                    toxic_features[word] = tuple(f for f in features_of(word) if f in weights)
                for features, n in zip(map(toxic_features.__getitem__, words), words.values()):
                    for f in features:
                        found[f] += n
                z = bias + sum(weights[f] * strength(n, words.total()) for f, n in sorted(found.items()))
                scores.append(float(1 / (1 + np.exp(-np.clip(z, -30, 30)))))
            return [scores]
        return score

    return map_texts(docs, build, "score double", keep=keep)


def run_toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the folder; a quarter of the ids is never learned from."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 4) == 2
    model = train_toxicity(docs, read_table(spark, folder, "labels"), ~held_out)
    return score_toxicity(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
