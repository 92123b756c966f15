"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Each distinct text becomes a set of five-word shingles weighted by their number of
occurrences. Every shingle starts a Poisson process whose rate is its weight; each
arrival falls into a random register, and the earliest arrival wins it. Two texts
agree in a register with a probability equal to their probability Jaccard
similarity. Registers are cut into bands, texts that agree in a whole band become
candidates, and candidates are verified on their exact shingle sets. A text that repeats
shingles has a second signature with all weights 1, which finds copies that differ in how
often something repeats.

Candidates are first compared with one text of their bucket. Where that leaves several
classes in a bucket, its texts are compared in full; those of a large bucket are first split
by the shingles that set them apart from the majority.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex.llm.texts import map_texts, read_table, saved, words_of

THRESHOLD = 0.8
SHINGLE_WORDS = 5
# 20 bands of 4 registers miss a pair of similarity 0.8 once in 38,000 times.
BANDS, BAND_REGISTERS = 20, 4
FULL_GROUP = 512  # texts; groups up to this size are compared text by text

U64 = np.uint64
STEP = U64(0x9E3779B97F4A7C15)  # 2**64 divided by the golden ratio


def scramble(x: np.ndarray) -> np.ndarray:
    """A fixed bijection of 64-bit integers whose output bits look independent."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def shingles_of(text: bytes, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes and their occurrences; a shorter text is one shingle."""
    words = words_of(text)
    if not words:
        return np.zeros(0, U64), np.zeros(0)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    count = max(1, len(words) - size + 1)
    rolled = np.zeros(count, U64)
    for i in range(min(size, len(words))):
        rolled = rolled * STEP + hashes[i:i + count]
    values, weights = np.unique(scramble(rolled), return_counts=True)
    return values, weights.astype(float)


def signature(values: np.ndarray, weights: np.ndarray, registers: int) -> np.ndarray:
    """The shingle that arrives first in each register.

    Arrivals are drawn in order of time per shingle. A shingle drops out once its last
    arrival is later than the latest register minimum, since none of its further
    arrivals can win.
    """
    earliest, winner = np.full(registers, np.inf), np.zeros(registers, U64)
    clock, drawn = np.zeros(len(values)), 0
    while len(values):
        draws = min(1 + 7 * registers // len(values), 4 * registers)
        random = scramble(values[:, None] + STEP * np.arange(drawn + 1, drawn + draws + 1, dtype=U64))
        uniform = (random >> U64(11)).astype(float) * 2.0 ** -53 + 2.0 ** -54
        times = clock[:, None] - np.cumsum(np.log(uniform), axis=1) / weights[:, None]
        register = (scramble(random) % U64(registers)).astype(np.int64).ravel()
        early = np.flatnonzero(times.ravel() < earliest[register])
        early = early[np.argsort(-times.ravel()[early], kind="stable")]  # the earliest is written last
        earliest[register[early]] = times.ravel()[early]
        winner[register[early]] = values[early // draws]
        drawn, clock = drawn + draws, times[:, -1]
        active = clock < earliest.max()
        values, weights, clock = values[active], weights[active], clock[active]
    return winner


def band_keys(text: bytes, bands: int = BANDS, rows: int = BAND_REGISTERS) -> list[int]:
    """One key per band of the text's signatures; none for a text without words.

    Where no shingle repeats, both signatures are the same and one is enough.
    """
    values, weights = shingles_of(text)
    if not len(values):
        return []
    found = {}
    for own in [np.ones(len(values)), weights] if weights.max() > 1 else [weights]:
        keys = np.zeros(bands, U64)
        for column in signature(values, own, bands * rows).reshape(bands, rows).T:
            keys = scramble(keys * STEP + column)
        found.update(dict.fromkeys((keys + np.arange(bands, dtype=U64)).view(np.int64).tolist()))
    return list(found)


def text_key(text: str = "text"):
    """128 bits that stand for a whole text; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def candidate_pairs(sketches: DataFrame) -> DataFrame:
    """Pairs (key, pivot) of distinct texts that agree in a band.

    In each band's bucket one text is the pivot and all others pair with it, so a bucket
    of n texts gives n - 1 pairs. The pivot is drawn anew for each band: texts of one
    group meet many different pivots, which ties the group together although not every
    two of its texts are similar enough.
    """
    banded = sketches.select("key", F.explode("bands").alias("band"))
    draw = F.struct(F.xxhash64("key", "band").alias("draw"), F.col("key").alias("pivot"))
    pivots = (banded.groupBy("band").agg(F.min(draw).alias("first"), F.count("*").alias("texts"))
              .where("texts > 1").select("band", "first.pivot"))
    return banded.join(pivots, "band").where("key != pivot").select("key", "pivot").distinct()


def shingle_sets(docs: DataFrame, sketches: DataFrame, asked: DataFrame) -> DataFrame:
    """key and shingles of the distinct keys in ``asked``."""
    owners = sketches.join(asked, "key").select("key", "doc_id")
    texts = (docs.select("doc_id", text_key().alias("key"), "text").alias("d")
             .join(owners.alias("o"), F.expr("d.key = o.key and d.doc_id <=> o.doc_id")).select("d.key", "d.text"))
    return map_texts(texts, lambda: lambda texts: [[shingles_of(t)[0].view(np.int64) for t in texts]],
                     "shingles array<bigint>", keep=["key"]).dropDuplicates(["key"])


def verified_links(pairs: DataFrame, shingled: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose shingle sets have at least the threshold's Jaccard similarity."""
    both = (pairs.join(shingled, "key").withColumnRenamed("shingles", "own")
            .join(shingled.select(F.col("key").alias("pivot"), "shingles"), "pivot")
            .withColumn("common", F.size(F.array_intersect("own", "shingles"))))
    return both.where(F.expr(f"common >= {threshold} * (size(own) + size(shingles) - common) - 1e-9")).select(
        F.col("key").alias("a"), F.col("pivot").alias("b"))


def connected(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links: the smallest node it is connected to.

    Alternates two rewirings until nothing changes: each node hands its larger neighbours
    to its smallest neighbour, then hands over its smaller ones too. Every round is written
    to the session's checkpoint folder; nothing is gathered in one place.
    """
    def smallest(edges: DataFrame) -> DataFrame:
        return edges.join(edges.groupBy("a").agg(F.min("b").alias("low")), "a")

    edges, before = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(),
                          "links"), None
    while True:
        larger = smallest(edges.union(edges.select("b", "a"))).where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        lowest = smallest(larger.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
        rewired = lowest.select("a", "low").union(lowest.select("b", "low")).toDF("a", "b")
        edges = saved(rewired.where("a != b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.toDF("node", "root")
        before = state


def joined_roots(roots: DataFrame, found: DataFrame) -> DataFrame:
    """``roots`` after the links ``found`` between its classes, or texts of none, were added."""
    found = saved(found, "verified")
    return roots if found.isEmpty() else connected(roots.toDF("a", "b").union(found))


def mixed_groups(groups: DataFrame, roots: DataFrame, least: int = 2) -> DataFrame:
    """The rows of groups of at least ``least`` texts in several classes, with root and texts (their number)."""
    tagged = groups.join(roots.toDF("key", "root"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    sizes = (tagged.groupBy("group").agg(F.count("*").alias("texts"), F.min("root").alias("low"), F.max("root").alias("high"))
             .where((F.col("low") != F.col("high")) & (F.col("texts") >= least)))
    return tagged.join(sizes.select("group", "texts"), "group")


def links_within(members: DataFrame, threshold: float) -> DataFrame:
    """All links between classes within groups that are small enough to compare every two texts.

    ``members`` has group, key, root, size (of the text's shingle set) and differences: the
    shingles that tell the text from any one set, the same for the whole group.
    """
    share = (1 - threshold) / (1 + threshold)

    def linked_pairs(held: list[np.ndarray], roots: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
        counts = np.array([len(d) for d in held])
        _, places = np.unique(np.concatenate(held), return_inverse=True)
        ends, owner = np.cumsum(counts), np.repeat(np.arange(len(held)), counts)
        found = []
        for i in range(len(held) - 1):
            mine = np.zeros(len(places), bool)
            mine[places[ends[i] - counts[i]:ends[i]]] = True
            common = np.bincount(owner[mine[places]], minlength=len(held))
            linked = counts + counts[i] - 2 * common <= share * (sizes + sizes[i]) + 1e-9
            found += [(i, j) for j in np.flatnonzero(linked[i + 1:]) + i + 1 if roots[i] != roots[j]]
        return found

    def compare(batches):
        waiting = None  # the last group of a batch may go on in the next
        for batch in itertools.chain(batches, [None]):
            rows = waiting if batch is None else batch if waiting is None else pd.concat([waiting, batch])
            if rows is None or not len(rows):
                continue
            group, held = rows["group"].to_numpy(), rows["differences"].tolist()
            keys, roots, sizes = (rows[c].to_numpy() for c in ("key", "root", "size"))
            ends = [*np.flatnonzero(group[1:] != group[:-1]) + 1, *([len(rows)] if batch is None else [])]
            pairs = [(keys[low + i], keys[low + j]) for low, high in zip([0, *ends], ends)
                     for i, j in linked_pairs(held[low:high], roots[low:high], sizes[low:high])]
            waiting = rows.iloc[ends[-1]:] if ends else rows
            yield pd.DataFrame(pairs, columns=["a", "b"], dtype=object)

    return (members.select("group", "key", "root", "size", "differences").repartition("group")
            .sortWithinPartitions("group").mapInPandas(compare, "a binary, b binary"))


def split_groups(members: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Links, smaller groups and their texts' differences that together miss no link of the groups.

    The centre of a group is the set of shingles that most of its texts have. A text differs
    from it in few shingles, those it has beyond the centre and those it lacks. Two texts are
    linked if their sets differ in at most a share of their summed sizes. So linked texts
    either differ from the centre so little that both are linked to the text nearest to it, or
    have some of their differences in common. Those who share one of their rarest form a group
    of at most half the size, in which only their differences are compared.
    """
    share = (1 - threshold) / (1 + threshold)
    held = members.select("group", "key", "texts", F.explode("differences").alias("shingle"))
    counted = saved(held.groupBy("group", "shingle").agg(F.count("*").alias("often"), F.first("texts").alias("texts"))
                    .where("often > 1").select("group", "shingle", "often", F.expr("2 * often > texts").alias("common")), "counted")
    centres = counted.where("common").groupBy("group").agg(F.collect_list("shingle").alias("centre"))
    shared = (held.join(counted.where("not common"), ["group", "shingle"]).groupBy("group", "key")
              .agg(F.expr("transform(array_sort(collect_list(struct(often, shingle))), s -> s.shingle)").alias("rare")))
    joined = (members.join(centres, "group", "left").join(shared, ["group", "key"], "left")
              .withColumn("centre", F.expr("coalesce(centre, cast(array() as array<bigint>))"))
              .withColumn("rare", F.expr("coalesce(rare, cast(array() as array<bigint>))"))
              .withColumn("lacking", F.expr("array_sort(array_except(centre, differences))"))
              .withColumn("own", F.expr("array_except(differences, centre)")))
    # Differences that no other text has come first of all: they are the rarest.
    differing = saved(joined.select("group", "key", "root", "size", F.concat("rare", "lacking").alias("shared"),
                                    F.concat("own", "lacking").alias("differences"))
                      .withColumn("excess", F.size("differences") - F.col("size") * share), "differing")
    nearest = differing.groupBy("group").agg(F.min(F.struct("excess", "key", "root", "size", "differences")).alias("nearest"))
    both = differing.join(nearest, "group")
    apart = F.expr("size(array_except(differences, nearest.differences)) + size(array_except(nearest.differences, differences))")
    links = both.where("root != nearest.root").where(apart <= (F.col("size") + F.col("nearest.size")) * share + 1e-9)
    # Linked texts that are not both linked to the nearest have so many differences in common.
    least = F.greatest(F.lit(1), F.ceil((F.col("excess") + F.col("nearest.excess")) / 2 - 1e-6)).cast("int")
    rarest = F.slice("shared", F.lit(1), F.greatest(F.lit(0), F.size("shared") - least + 1))
    parts = both.select(F.col("group").alias("parent"), "key", F.explode(rarest).alias("shingle")).select(
        F.xxhash64("parent", "shingle").alias("group"), "parent", "key")
    return (links.select(F.col("key").alias("a"), F.col("nearest.key").alias("b")), parts,
            differing.select(F.col("group").alias("parent"), "key", "size", "differences"))


def all_links(docs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """(node, root) of the texts that are linked, over every link between texts that agree in a band."""
    pairs = saved(candidate_pairs(sketches), "candidates")
    shingled = saved(shingle_sets(docs, sketches, pairs.select("key").union(pairs.select("pivot")).distinct()), "shingles")
    roots = connected(verified_links(pairs, shingled, threshold))

    # In a bucket of two, the pivot was compared with all others.
    buckets = sketches.select("key", F.explode("bands").alias("group"))
    buckets = saved(mixed_groups(buckets, roots, 3), "buckets")
    sets = shingled.select("key", F.size("shingles").alias("size"), F.col("shingles").alias("differences"))
    roots = joined_roots(roots, links_within(buckets.where(F.col("texts") <= FULL_GROUP).join(sets, "key"), threshold))

    # Large buckets of different bands often hold the same texts; those that overlap make one group.
    large = buckets.where(F.col("texts") > FULL_GROUP).select("group", "key")
    tied = connected(large.join(large.groupBy("group").agg(F.min("key").alias("first")), "group").select(
        F.col("key").alias("a"), F.col("first").alias("b")))
    tied = tied.union(tied.select("root", "root").distinct())
    parts = tied.select(F.xxhash64("root").alias("group"), F.lit(0).alias("parent"), F.col("node").alias("key"))
    held = sets.withColumn("parent", F.lit(0))
    while True:
        members = saved(mixed_groups(parts, roots).join(held, ["parent", "key"]).drop("parent"), "groups")
        if members.isEmpty():
            return roots
        found = links_within(members.where(F.col("texts") <= FULL_GROUP), threshold)
        near, parts, held = split_groups(members.where(F.col("texts") > FULL_GROUP), threshold)
        roots = joined_roots(roots, found.union(near))


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: doc_id, key (of its text), class_id and root.

    ``class_id`` is the smallest doc_id among the documents that are linked, directly or
    through others, by equal texts or a shingle similarity of at least ``threshold``. A
    document without copies is its own class. Null texts count as empty, and empty texts
    are copies of each other. A text of fewer than five words is one shingle. Repeated
    rows fall into one class; other columns are ignored. ``root`` tells classes apart whose
    class_id is the same: null, or an id that stands on different texts.
    """
    sketched = saved(map_texts(docs.select("doc_id", "text", text_key().alias("key")),
                               lambda: lambda texts: [[band_keys(t) for t in texts]],
                               "bands array<bigint>", keep=["doc_id", "key"]), "sketches")
    sketches = sketched.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    roots = all_links(docs, sketches, threshold)
    texts = (sketched.groupBy("key").agg(F.min("doc_id").alias("first_id"))
             .join(roots.withColumnRenamed("node", "key"), "key", "left")
             .withColumn("root", F.coalesce("root", "key")))
    classes = texts.join(texts.groupBy("root").agg(F.min("first_id").alias("class_id")), "root")
    return sketched.select("doc_id", "key").join(classes.select("key", "class_id", "root"), "key") \
        .select("doc_id", "key", "class_id", "root")


def deduplicate(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one document of each near-duplicate class: the one with the smallest id.

    Of several rows with that id in one class, one stays.
    """
    kept = (near_duplicate_classes(docs, threshold).where("doc_id <=> class_id")
            .groupBy("root").agg(F.min("key").alias("key"), F.min("class_id").alias("class_id")))
    keyed = docs.withColumn("__key", text_key())
    return (keyed.join(kept, (keyed["__key"] == kept["key"]) & keyed["doc_id"].eqNullSafe(kept["class_id"]))
            .dropDuplicates(["__key", "doc_id"]).select(*[keyed[c] for c in docs.columns]))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the folder with the class of its near copies."""
    return near_duplicate_classes(read_table(spark, folder, "documents")).select("doc_id", "class_id")
