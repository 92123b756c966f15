"""Quality of documents, by gradient-boosted trees over statistics of their texts.

Training bins each statistic and grows trees of fixed depth from histograms of gradients.
The trees are complete, so they flatten into arrays, and scoring walks all documents of a
batch down a tree at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex.llm.labelled import labelled_rows, sample_ids
from commodex.llm.texts import fold, map_texts, read_table

LABELLED_SAMPLE = 20_000  # documents that training looks at, however large the corpus is
CUTOFF = 0.3
TREES, DEPTH, BINS = 120, 4, 64
RATE, PENALTY, LEAST_WEIGHT = 0.15, 1.0, 1.0

# Bytes counted together; the share of each group in a text is one statistic.
BYTE_GROUPS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\r\n", b".,;:", b"!",
               b"?", b"'\"`", b"()[]{}<>", b"|", b"#$%&*", b"@/\\=_~^+-", bytes(range(128, 256))]
GROUP_OF = np.full(256, len(BYTE_GROUPS))
for _place, _group in enumerate(BYTE_GROUPS):
    GROUP_OF[list(_group)] = _place
MEMBERS = np.equal.outer(GROUP_OF, np.arange(len(BYTE_GROUPS) + 1)).astype(float)


def statistics(text: bytes) -> list[float]:
    """Numbers that describe a text: size, kinds of characters, and how much of it repeats."""
    size = max(1, len(text))
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ MEMBERS / size
    words, lines = text.split(), text.split(b"\n")
    count, distinct = max(1, len(words)), set(words)
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [*shares.tolist(), np.log1p(len(text)), np.log1p(len(words)), len(text) / count,
            len(distinct) / count, (count - len(distinct)) / np.sqrt(count), repeats / count,
            len(set(lines)) / len(lines), np.log1p(len(lines)), max(map(len, words), default=0) / size]


@dataclass
class TreeEnsemble:
    """Complete trees in breadth-first order: node n has the children 2n + 1 and 2n + 2."""

    features: np.ndarray  # tree x inner node
    cuts: np.ndarray  # tree x inner node; a value above the cut goes right
    leaves: np.ndarray  # tree x leaf
    start: float

    def probability(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        inner = self.features.shape[1]
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(x), np.int64)
            while node.size and node[0] < inner:  # all rows are at the same depth
                node = 2 * node + 1 + (x[rows, features[node]] > cuts[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> TreeEnsemble:
    """Boosts trees on the logistic loss; each level of a tree comes from one histogram per statistic."""
    inner, rate = 2 ** depth - 1, float(np.clip(y.mean() if len(y) else 0.5, 1e-3, 1 - 1e-3))
    model = TreeEnsemble(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf),
                         np.zeros((trees, inner + 1)), float(np.log(rate / (1 - rate))))
    if not len(y) or y.min() == y.max():
        return model
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)], axis=1)
    width, z = x.shape[1] * BINS, np.full(len(y), model.start)
    places = binned + np.arange(x.shape[1]) * BINS
    for t in range(trees):
        p = 1 / (1 + np.exp(-z))
        slope, weight, node = p - y, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, nodes = 2 ** level - 1, 2 ** level
            flat = ((node - first)[:, None] * width + places).ravel()
            g, h = (np.bincount(flat, np.repeat(v, x.shape[1]), nodes * width).reshape(nodes, -1, BINS)
                    for v in (slope, weight))
            g_left, h_left = g.cumsum(axis=2), h.cumsum(axis=2)
            g_all, h_all = g_left[:, :, -1:], h_left[:, :, -1:]
            gain = (g_left ** 2 / (h_left + PENALTY) + (g_all - g_left) ** 2 / (h_all - h_left + PENALTY)
                    - g_all ** 2 / (h_all + PENALTY))
            gain[(h_left < LEAST_WEIGHT) | (h_all - h_left < LEAST_WEIGHT)] = 0
            best = gain.reshape(nodes, -1).argmax(axis=1)
            for n, place in enumerate(best):
                feature, cut = divmod(int(place), BINS)
                if gain[n, feature, cut] > 1e-9 and cut < len(edges[feature]):
                    model.features[t, first + n], model.cuts[t, first + n] = feature, edges[feature][cut]
            node = 2 * node + 1 + (x[np.arange(len(y)), model.features[t, node]] > model.cuts[t, node])
        leaf = node - inner
        totals = [np.bincount(leaf, v, inner + 1) for v in (slope, weight)]
        model.leaves[t] = -RATE * totals[0] / (totals[1] + PENALTY)
        z += model.leaves[t][leaf]
    return model


def train_quality(docs: DataFrame, labels: DataFrame, learnable: Column) -> TreeEnsemble:
    """Learns from a bounded sample of the labelled documents for which ``learnable`` holds."""
    asked = sample_ids(labelled_rows(labels, "quality", learnable), LABELLED_SAMPLE)
    texts = docs.select("doc_id", "text").join(F.broadcast(asked), "doc_id")  # at most 20,000 ids
    rows = map_texts(texts, lambda: lambda batch: [[statistics(t) for t in batch]],
                     "statistics array<double>", keep=["doc_id", "label"]).toPandas().sort_values("doc_id")
    x = np.array(rows["statistics"].tolist()).reshape(len(rows), len(statistics(b"")))
    return fit(x, rows["label"].to_numpy(float))


def score_quality(docs: DataFrame, model: TreeEnsemble, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``score``, the probability that the whole text is of good quality.

    Null texts count as empty, and an empty text has statistics like any other. An
    existing ``score`` is replaced.
    """
    def build():
        return lambda texts: [model.probability(np.array([statistics(t) for t in texts])).tolist()]

    return map_texts(docs, build, "score double", keep=keep)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the folder; a fifth of the ids is never learned from."""
    docs, held_out = read_table(spark, folder, "documents"), fold("doc_id", 5) == 0
    model = train_quality(docs, read_table(spark, folder, "labels"), ~held_out)
    return score_quality(docs, model, keep=["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted"))
