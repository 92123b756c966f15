"""Byte-level BPE encoding and decoding with a segment tree of merge ranks.

A tokenizer file in the JSON form of the ``tokenizers`` library gives the vocabulary,
the merges and the special tokens. Texts are split at special tokens, then into words
by the byte-level pattern. A word starts as single bytes; the leaves of a segment tree
hold the merge ranks of adjacent pairs, and its root names the leftmost pair of lowest
rank. Each merge updates three leaves, until no pair is left that can merge. Trees of
equal size lie side by side in one array, so that numpy merges in many words at once; a
long word, which has no such company, gets a tree in a plain list.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex.llm.texts import map_texts, read_table

BLANK, SPACE, LETTER, NUMBER, OTHER = range(5)  # kinds of characters; the first is " " alone
REMEMBERED = 400_000  # words whose ids a Python worker remembers
NO_MERGE = 1 << 60
TREE_LEAVES = 1 << 17  # of the words that are merged at once
LONG_WORD = 64  # bytes; longer words are merged one by one


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a vocabulary: itself if it prints, else one from 256 on."""
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(hidden)}


def character_kinds() -> np.ndarray:
    """The kind of each code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    everything = "".join(map(chr, range(0x110000)))
    for kind, pattern in ((SPACE, r"\s+"), (LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+")):
        for run in regex.finditer(pattern, everything):
            kinds[run.start():run.end()] = kind
    kinds[ord(" ")] = BLANK
    return kinds


def word_starts(codes: np.ndarray, ends: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Marks the characters that begin a word, in texts that follow each other and end at ``ends``.

    Words are those of byte-level BPE vocabularies, the matches of
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    kind, size = kinds[codes], len(codes)
    seen = kind > SPACE
    first = np.zeros(size + 3, bool)  # of a text; the end counts as one
    first[ends], first[size:] = True, True
    starts = first.copy()
    # A run of one kind is a word, with a blank before it. White space gives its last character to what follows.
    starts[1:size] |= np.where(seen[1:], (kind[1:] != kind[:-1]) & (kind[:-1] != BLANK),
                               seen[:-1] | np.append(seen[2:] & ~first[2:size], False)[:max(size - 1, 0)])
    marks = np.flatnonzero((codes == ord("'")) & starts[:size])
    after = np.append(codes, [0, 0, 0])
    one, two = after[marks + 1], after[marks + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~first[marks + 1]
    long = np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & ~first[marks + 1] & ~first[marks + 2]
    for found, length in ((marks[short], 1), (marks[long], 2)):
        starts[found + 1], starts[found + 1 + length] = False, True
    return starts[:size]


class Vocabulary:
    """Ids, merges and special tokens of one tokenizer file."""

    def __init__(self, content: str):
        spec = json.loads(content)
        split = spec.get("pre_tokenizer") or {}
        if spec["model"]["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space"):
            raise ValueError("only byte-level BPE without a prefix space is supported")
        letters = byte_letters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.pieces = [b""] * (max([*ids.values(), *self.special.values()]) + 1)
        for token, i in ids.items():
            if token not in self.special:
                self.pieces[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.pieces[i] = token.encode()
        self.byte_ids = np.array([ids[c] for c, _ in sorted(letters.items(), key=lambda item: item[1])])
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merged = np.array([ids[left + right] for left, right in merges], np.int64)
        pairs = self.pair_keys(*np.array([(ids[left], ids[right]) for left, right in merges], np.int64).reshape(-1, 2).T)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = np.append(pairs[self.ranks], NO_MERGE)  # ends with a key that no pair has
        self.ranks = np.append(self.ranks << 32, NO_MERGE)  # shifted, to make room for a position

    def pair_keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left + 1) * (len(self.pieces) + 1) + right + 1

    def leaves(self, left: np.ndarray, right: np.ndarray, position: np.ndarray) -> np.ndarray:
        """A pair's rank, then its position: the least leaf is the leftmost pair of lowest rank."""
        keys = self.pair_keys(left, right)
        place = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[place] == keys, self.ranks[place], NO_MERGE) + position

    def encode_words(self, encoded: list[bytes]) -> list[bytes]:
        """The packed 32-bit ids of each word."""
        packed = [b""] * len(encoded)
        by_width = {}
        for place, word in enumerate(encoded):
            if len(word) > LONG_WORD:
                packed[place] = np.array(self.merge_long(word), np.int32).tobytes()
                continue
            by_width.setdefault(1 << (len(word) - 1).bit_length(), []).append(place)
        for width, places in by_width.items():
            step = max(1, TREE_LEAVES // width)
            for start in range(0, len(places), step):
                part = places[start:start + step]
                symbols = self.merge([encoded[p] for p in part], width)
                ends = [0, *(4 * np.cumsum((symbols >= 0).sum(axis=1))).tolist()]
                ids = symbols[symbols >= 0].astype(np.int32).tobytes()
                for place, first, end in zip(part, ends, ends[1:]):
                    packed[place] = ids[first:end]
        return packed

    def merge(self, words: list[bytes], width: int) -> np.ndarray:
        """A row of ids for each word of at most ``width`` bytes, -1 where there is none.

        Symbols stand at positions from 1 on; the pair that begins at a position has the leaf
        ``width - 1 + position``, and node n has the children 2n and 2n + 1.
        """
        position = np.arange(width + 2)
        symbols = np.full((len(words), width + 2), -1)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols[(position > 0) & (position <= sizes[:, None])] = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        before, after = (np.tile(position + step, (len(words), 1)) for step in (-1, 1))
        tree = np.full((len(words), 2 * width), NO_MERGE)
        tree[:, width:] = self.leaves(symbols[:, 1:-1], symbols[:, 2:], position[1:-1])
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        rows = np.arange(len(words))
        while len(rows := rows[tree[rows, 1] < NO_MERGE]):
            root = tree[rows, 1]
            at, merged = root & 0xFFFFFFFF, self.merged[root >> 32]
            gone, previous = after[rows, at], before[rows, at]
            following = after[rows, gone]
            after[rows, at], before[rows, following] = following, at
            symbols[rows, at], symbols[rows, gone] = merged, -1
            # The first symbol has none before it; its third leaf is the one that goes anyway.
            nodes = width - 1 + np.stack([gone, at, np.where(previous > 0, previous, gone)])
            tree[rows, nodes[0]] = NO_MERGE
            tree[rows, nodes[1]] = self.leaves(merged, symbols[rows, following], at)
            tree[rows, nodes[2]] = self.leaves(symbols[rows, previous], merged, previous)
            while nodes[0, 0] > 1:  # all leaves are equally deep
                nodes >>= 1
                tree[rows, nodes] = np.minimum(tree[rows, 2 * nodes], tree[rows, 2 * nodes + 1])
        return symbols


    def merge_long(self, word: bytes) -> list[int]:
        """The ids of one word."""
        symbols, count = [-1, *self.byte_ids[np.frombuffer(word, np.uint8)].tolist(), -1], len(word)
        width = 1 << count.bit_length()
        ends = np.array(symbols)
        level = self.leaves(ends[:-1], ends[1:], np.arange(count + 1)).tolist() + [NO_MERGE] * (width - count - 1)
        levels = [level]
        while len(level) > 1:
            level = list(map(min, level[::2], level[1::2]))
            levels.append(level)
        tree = [NO_MERGE, *chain.from_iterable(reversed(levels))]
        before, after, known = list(range(-1, count + 1)), list(range(1, count + 3)), {}

        def put(position: int, value: int) -> None:
            node = width + position
            tree[node] = value
            while node > 1:
                value = min(value, tree[node ^ 1])
                node >>= 1
                if tree[node] == value:
                    break
                tree[node] = value

        def rank(left: int, right: int) -> int:
            if (left, right) not in known:
                known[left, right] = int(self.leaves(np.int64(left), np.int64(right), 0))
            return known[left, right]

        while (root := tree[1]) < NO_MERGE:
            at, symbol = root & 0xFFFFFFFF, int(self.merged[root >> 32])
            gone, previous = after[at], before[at]
            following = after[at] = after[gone]
            before[following], symbols[at], symbols[gone] = at, symbol, -1
            put(gone, NO_MERGE)
            put(at, rank(symbol, symbols[following]) + at)
            put(previous, rank(symbols[previous], symbol) + previous)
        return [s for s in symbols if s >= 0]


class Encoder:
    """Encodes texts to packed 32-bit ids, given what encodes a list of words in UTF-8."""

    def __init__(self, encode_words: Callable[[list[bytes]], list[bytes]], special: dict[str, int],
                 remembered: int = REMEMBERED):
        self.encode_words, self.words, self.remembered = encode_words, {}, remembered
        self.special = {name.encode(): np.int32(i).tobytes() for name, i in special.items()}
        names = "|".join(regex.escape(name) for name in sorted(special, key=len, reverse=True))
        self.split = regex.compile(f"({names})").split if special else lambda text: [text]
        self.kinds = character_kinds()

    def cut(self, texts: list[str]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """The words of all texts in a row, and the number of words before each text and after the last."""
        parts = [self.split(text) for text in texts]  # special tokens are at odd places
        joined, ends = "".join(texts), np.cumsum([0, *map(len, chain.from_iterable(parts))])
        firsts = ends[np.cumsum([0, *map(len, parts)])]
        begins = word_starts(np.frombuffer(joined.encode("utf-32-le"), np.uint32), ends, self.kinds)
        if len(ends) > len(firsts):
            places = np.concatenate([np.arange(len(runs)) % 2 for runs in parts])
            for token in np.flatnonzero(places):
                begins[ends[token] + 1:ends[token + 1]] = False
        begins, content = np.flatnonzero(begins), joined.encode()
        before = np.searchsorted(begins, firsts)
        if len(content) > len(joined):  # from characters to bytes
            begins = np.append(np.flatnonzero(np.frombuffer(content, np.uint8) & 0xC0 != 0x80), len(content))[begins]
        buffers = [None, pa.py_buffer(np.append(begins, len(content))), pa.py_buffer(content)]
        return pa.Array.from_buffers(pa.large_binary(), len(begins), buffers).dictionary_encode(), before

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text. Words not seen before are encoded together."""
        if len(self.words) > self.remembered:
            self.words.clear()
        self.words.update(self.special)
        words, before = self.cut(texts)
        distinct = words.dictionary.to_pylist()
        known = list(map(self.words.get, distinct))
        unseen = [word for word, ids in zip(distinct, known) if ids is None]
        new = self.encode_words(unseen)
        self.words.update(zip(unseen, new))
        new = iter(new)
        packed = pa.array([next(new) if ids is None else ids for ids in known], pa.large_binary()).take(words.indices)
        # Its buffers are the places of all words' ids, and the ids in a row.
        places, ids = np.frombuffer(packed.buffers()[1], np.int64), memoryview(packed.buffers()[2] or b"")
        ends = places[before].tolist()
        return [bytes(ids[first:end]) for first, end in zip(ends, ends[1:])]


def encode_texts(docs: DataFrame, tokenizer: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text; null and empty texts have none.

    ``tokenizer`` is the content of a tokenizer file. Strings of special tokens in a text
    become their ids. An existing column ``ids`` is replaced.
    """
    # One file of a few MB. A worker keeps the broadcast value between its tasks, and with it the encoder.
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})

    def build():
        if "encoder" not in shared.value:
            vocabulary = Vocabulary(shared.value["tokenizer"])
            shared.value["encoder"] = Encoder(vocabulary.encode_words, vocabulary.special)
        encoder = shared.value["encoder"]

        def encode(texts):
            packed = encoder.encode([t.decode("utf-8", "replace") for t in texts])
            ends = np.cumsum([0] + [len(p) // 4 for p in packed]).astype(np.int32)
            return [pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(packed), np.int32))]
        return encode

    return map_texts(docs, build, "ids array<int>", text, keep)


def decode_ids(tokens: DataFrame, tokenizer: str, added: str = "decoded") -> DataFrame:
    """``tokens`` with the text that its column ``ids`` stands for; null ids give an empty text.

    Special tokens are kept as their strings; bytes that are no UTF-8 become U+FFFD.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(tokenizer)
    kept = [c for c in tokens.columns if c != added]
    schema = tokens.select(*kept).schema.add(added, "string")

    def run(batches):
        pieces = pa.array(Vocabulary(shared.value).pieces, pa.large_binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids = part.column(kept.index("ids"))
                joined = pieces.take(ids.flatten())  # its buffers are the places of all pieces, and their bytes in a row
                places, content = np.frombuffer(joined.buffers()[1], np.int64), memoryview(joined.buffers()[2] or b"")
                ends = [0, *places[np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy())].tolist()]
                texts = [str(content[first:end], "utf-8", "replace") for first, end in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays(part.columns + [pa.array(texts, pa.string())], names=schema.names)

    return tokens.select(*kept).mapInArrow(run, schema)


def read_tokenizer(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The content of a tokenizer file in ``folder`` (default: the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def encoding_digests(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the decoded text."""
    decoded = decode_ids(encode_texts(docs, tokenizer, keep=["doc_id"]), tokenizer)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
                          .alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def run_encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document of the folder."""
    return encoding_digests(read_table(spark, folder, "documents"), read_tokenizer())
