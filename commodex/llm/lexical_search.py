"""Ranked search for texts by their terms, exact, through ball trees of sparse vectors.

A document is a vector with one whole number per term, a query one with the terms' weights,
and the score is their inner product. Documents are put into blocks, and each block into a
tree whose nodes have a centre and a radius. No document of a node can score more than
``query . centre + |query| * radius``, so nodes are visited from the highest bound down, and
the search of a block ends where no bound reaches the score of the last place.
"""

from __future__ import annotations

import math
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from commodex.llm.texts import map_texts, read_table, saved, words_of

MOST = 20  # documents a query
LEAF = 128  # documents
BLOCK_POSTINGS = 2_000_000  # terms of the documents in one tree
CENTRE_VALUES = 16_000_000  # numbers in the centres of one tree
PASS_BYTES = 20_000_000  # query text that tasks get at once


def document_terms(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, n_terms (all terms, with repeats) and the terms of the vocabulary with their counts."""
    def build():
        def count(texts):
            sizes, terms, counts = [], [], []
            for text in texts:
                words = words_of(text)
                known = [i for i in map(vocabulary.get, words) if i is not None]
                own, often = np.unique(np.array(known, np.int32), return_counts=True)
                sizes.append(len(words))
                terms.append(own)
                counts.append(often.astype(np.int32))
            return sizes, terms, counts
        return count

    return map_texts(docs.select("doc_id", "text"), build, "n_terms bigint, terms array<int>, counts array<int>",
                     keep=["doc_id"])


def rows_of(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the entries of the given rows stand, and where each row begins among them."""
    sizes = starts[rows + 1] - starts[rows]
    begins = np.cumsum(sizes) - sizes
    return np.repeat(starts[rows] - begins, sizes) + np.arange(sizes.sum()), begins


class BallTree:
    """Sparse vectors in a tree; every vector has at least one entry.

    ``starts``, ``terms`` and ``values`` hold the entries row by row. Node i has the rows
    ``order[low[i]:high[i]]`` and the children ``below[i]`` and ``below[i] + 1``, or 0 for a leaf.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        rows = len(starts) - 1
        leaf = max(LEAF, math.ceil(4 * rows * width / CENTRE_VALUES))
        squares = np.add.reduceat(values.astype(float) ** 2, starts[:-1])
        order, centres, self.radii = np.arange(rows), [], []
        self.low, self.high, self.below = [0], [rows], []
        for node in range(2 * rows):
            if node == len(self.low):
                break
            low, high = self.low[node], self.high[node]
            own = order[low:high]
            entries, begins = rows_of(starts, own)
            own_terms, own_values = terms[entries], values[entries].astype(float)
            centre = np.bincount(own_terms, own_values, width) / len(own)
            apart = squares[own] - 2 * np.add.reduceat(own_values * centre[own_terms], begins) + centre @ centre
            # Rounding of the squares can hide a distance of up to this size.
            slack = 1e-12 * (squares[own].max() + centre @ centre) * (len(entries) ** 0.5 + 8)
            centres.append(centre)
            self.radii.append(math.sqrt(max(0.0, apart.max()) + slack))
            if len(own) <= leaf:
                self.below.append(0)
                continue
            self.below.append(len(self.low))
            farthest = own[apart.argmax()]
            direction = -centre
            direction[terms[starts[farthest]:starts[farthest + 1]]] += values[starts[farthest]:starts[farthest + 1]]
            along = np.add.reduceat(own_values * direction[own_terms], begins)
            half = len(own) // 2
            order[low:high] = own[np.argpartition(along, half)]
            self.low += [low, low + half]
            self.high += [low + half, high]
        entries, begins = rows_of(starts, order)
        self.order, self.starts = order, np.append(begins, len(entries))
        self.terms, self.values = terms[entries], values[entries]
        self.centres, self.radii = np.array(centres), np.array(self.radii)

    def search(self, terms: np.ndarray, weights: np.ndarray, query: np.ndarray, ids: np.ndarray, most: int,
               floor: int) -> tuple[np.ndarray, np.ndarray]:
        """ids and scores of the best rows with at least ``floor``; equal scores by smaller id.

        ``query`` holds the weights at their terms and zeros elsewhere.
        """
        reach = math.sqrt(float((weights.astype(float) ** 2).sum()))
        bounds = (self.centres[:, terms] @ weights + reach * self.radii) * (1 + 1e-9) + 1
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        waiting = [(-bounds[0], 0)]
        while waiting and -waiting[0][0] >= floor:
            node = heappop(waiting)[1]
            if child := self.below[node]:
                for below in (child, child + 1):
                    if bounds[below] >= floor:
                        heappush(waiting, (-bounds[below], below))
                continue
            low, high = self.low[node], self.high[node]
            begin, end = self.starts[low], self.starts[high]
            own = np.add.reduceat(query[self.terms[begin:end]] * self.values[begin:end], self.starts[low:high] - begin)
            good = np.flatnonzero(own >= floor)
            if len(good):
                found = np.append(found, ids[self.order[low + good]])
                scores = np.append(scores, own[good])
                best = np.lexsort((found, -scores))[:most]
                found, scores = found[best], scores[best]
                if len(scores) == most:
                    floor = max(floor, int(scores[-1]))
        return found, scores


def best_in_blocks(held: DataFrame, queries: list, weights: np.ndarray, docs: int, length: int, most: int,
                   floors: dict[int, int]) -> DataFrame:
    """query, doc_id and score of the best documents of every block of ``held``."""
    def blocks(batches):
        ready, postings = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, 1_000):
                part = batch.slice(start, 1_000)
                ready.append(part)
                postings += len(part.column(2).flatten())
                if postings >= BLOCK_POSTINGS:
                    yield pa.Table.from_batches(ready)
                    ready, postings = [], 0
        if ready:
            yield pa.Table.from_batches(ready)

    def search(batches):
        dense = np.zeros(len(weights), np.int64)
        for block in blocks(batches):
            ids, sizes = block.column(0).to_numpy(), block.column(1).to_numpy()
            terms, counts = (block.column(i).combine_chunks() for i in (2, 3))
            per_doc = terms.value_lengths().to_numpy()
            terms, counts = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
            lengths = np.repeat(75 + 25 * sizes * docs // length, per_doc)
            values = 1_000_000_000 * counts // (1_000 * counts + 12 * lengths)
            tree = BallTree(np.append(0, np.cumsum(per_doc)), terms, values, len(weights))
            made = []
            for place, (own, often) in enumerate(queries):
                if len(own):
                    dense[own] = weights[own] * often
                    found, scores = tree.search(own, dense[own], dense, ids, most, floors.get(place, 1))
                    made.append((np.full(len(found), place, np.int32), found, scores))
                    dense[own] = 0
            if made:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*made)],
                                                 names=["query", "doc_id", "score"])

    found = held.select("doc_id", "n_terms", "terms", "counts").mapInArrow(search, "query int, doc_id bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def search_pass(docs: DataFrame, items: DataFrame, most: int) -> DataFrame:
    """The search for items whose texts together are small enough for every task."""
    spark, rows = docs.sparkSession, items.select("item_id", "text").collect()
    texts = [words_of((row.text or "").encode()) for row in rows]
    vocabulary = {term: i for i, term in enumerate(sorted({w for words in texts for w in words}))}
    queries = [np.unique(np.array([vocabulary[w] for w in words], np.int32), return_counts=True) for words in texts]
    named = spark.createDataFrame([(i, row.item_id) for i, row in enumerate(rows)],
                                  f"query int, item_id {items.schema['item_id'].dataType.simpleString()}")

    terms = saved(document_terms(docs, vocabulary), "document_terms")
    total = terms.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary))
    for term, count in terms.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * total[0] + 2) / (2 * n + 1))) for n in holding], np.int64)

    held = terms.where(F.size("terms") > 0)
    find = (queries, weights, total[0], max(1, total[1]), most)
    # What a part of the documents gives for the last place is a lower limit for all of them.
    part = best_in_blocks(held.where(F.expr("pmod(xxhash64(doc_id), 32) = 0")), *find, {})
    floors = {row.query: row.score for row in part.where(F.col("rank") == most).collect()}
    return (best_in_blocks(held, *find, floors).join(F.broadcast(named), "query")
            .select("item_id", "rank", "doc_id", "score"))


def ranked_search(docs: DataFrame, items: DataFrame, most: int = MOST) -> DataFrame:
    """item_id, rank, doc_id and score of the ``most`` best documents for each item's text.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z in lower case. A term
    weighs more the fewer documents hold it, counts less with every repeat in a document, and
    less in long documents. Only scores above 0 are returned; equal scores go to the smaller
    doc_id. Null and empty texts have no terms. Documents without doc_id take no part. A
    repeated row of ``items`` counts once; of a repeated row of ``docs`` each has its own place.
    Further columns are ignored.
    """
    docs = docs.where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("bigint"))
    items = items.select("item_id", "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // PASS_BYTES + 1
    found = None
    for number in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number) if passes > 1 else items
        part = search_pass(docs, own, most)
        found = part if found is None else found.union(part)
    return found


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the folder that fit each benchmark item best."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
