"""Token ids in wavelet matrices: one compressed file per shard of documents.

A file keeps one bit-plane per bit of the ids, highest first. Each plane lists its bit for
all tokens in the order that the plane before leaves: zeros first, then ones. Ranks in the
planes give any token, the number of times an id occurs before a position, and the place of
its n-th occurrence, without expanding the ids.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from commodex.llm.bpe import Encoder, byte_letters, read_tokenizer
from commodex.llm.shared_files import open_file, write_file
from commodex.llm.texts import read_table, saved
from commodex.session import work_dir

END_ID = 0
MAGIC = b"WVLT1\0\0\0"
FILE_TOKENS = 8_000_000  # about; a file ends with the document that reaches it
TEXT_BYTES = 8_000_000  # about, of texts that are encoded together
REMEMBERED = 1_000_000  # words whose ids a Python worker remembers
BLOCK = 1 << 17  # ids that are moved at once, few enough for a processor's cache
RANK_BYTES = 64  # a rank is stored for every 64 bytes of a plane


def moves(ones: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
    """Places in a plane, block by block, and where the order behind it has them: zeros first, then ones."""
    ends = [0, len(ones) - np.count_nonzero(ones)]
    for start in range(0, len(ones), BLOCK):
        part = ones[start:start + BLOCK]
        for kind, wanted in enumerate((~part, part)):
            places = np.flatnonzero(wanted) + start
            yield places, slice(ends[kind], ends[kind] + len(places))
            ends[kind] += len(places)


class WaveletMatrix:
    """A sequence of ids in succinct bit-planes."""

    def __init__(self, size: int, planes: list[np.ndarray]):
        self.size, self.planes = size, planes  # packed bits, highest plane first
        self.ranks = [np.concatenate([[0], np.cumsum(np.add.reduceat(
            np.bitwise_count(p).astype(np.int64), np.arange(0, len(p), RANK_BYTES)))]) if len(p) else np.zeros(1, np.int64)
            for p in planes]
        self.zeros = [size - int(r[-1]) for r in self.ranks]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        bits = max(1, int(ids.max(initial=0)).bit_length())
        planes, order = [], ids.astype(np.min_scalar_type((1 << bits) - 1))
        for bit in reversed(range(bits)):
            ones = order & order.dtype.type(1 << bit) != 0
            planes.append(np.packbits(ones))
            moved = np.empty_like(order)
            for places, target in moves(ones):
                moved[target] = order.take(places)
            order = moved
        return cls(len(ids), planes)

    def _ones_before(self, plane: int, at: int) -> int:
        block, bits = at // (8 * RANK_BYTES), self.planes[plane]
        start, end = block * RANK_BYTES, at // 8
        count = int(self.ranks[plane][block]) + int(np.bitwise_count(bits[start:end]).sum())
        return count + (int(bits[end]) >> (8 - at % 8)).bit_count() if at % 8 else count

    def __getitem__(self, at: int) -> int:
        """The id at a position."""
        value = 0
        for plane, bits in enumerate(self.planes):
            one = int(bits[at // 8]) >> (7 - at % 8) & 1
            ones = self._ones_before(plane, at)
            at = self.zeros[plane] + ones if one else at - ones
            value = 2 * value + one
        return value

    def _narrow(self, value: int, end: int) -> tuple[int, int]:
        """Where the first ``end`` positions' occurrences of an id lie below the last plane."""
        start = 0
        if value >> len(self.planes):
            return 0, 0
        for plane in range(len(self.planes)):
            low, high = self._ones_before(plane, start), self._ones_before(plane, end)
            one = value >> (len(self.planes) - 1 - plane) & 1
            start, end = (self.zeros[plane] + low, self.zeros[plane] + high) if one else (start - low, end - high)
        return start, end

    def count(self, value: int, end: int | None = None) -> int:
        """How often an id occurs before a position (default: at all)."""
        start, stop = self._narrow(value, self.size if end is None else end)
        return stop - start

    def find(self, value: int, n: int) -> int:
        """The position of an id's n-th occurrence, from 0; -1 if there are fewer."""
        start, stop = self._narrow(value, self.size)
        if n >= stop - start:
            return -1
        at = start + n
        for plane in reversed(range(len(self.planes))):
            one = value >> (len(self.planes) - 1 - plane) & 1
            wanted = at - self.zeros[plane] if one else at
            low, high = 0, self.size - 1
            while low < high:  # the first position with that many earlier bits of this kind, and one more
                middle = (low + high) // 2
                ones = self._ones_before(plane, middle + 1)
                low, high = (low, middle) if (ones if one else middle + 1 - ones) > wanted else (middle + 1, high)
            at = low
        return at

    def ids(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(self.size, np.min_scalar_type((1 << len(self.planes)) - 1))
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.size).view(bool)
            before = np.empty_like(values)
            values[zeros:] |= values.dtype.type(1 << bit)
            for places, source in moves(ones):
                before[places] = values[source]
            values = before
        return values.astype(np.uint32)

    def to_bytes(self) -> bytes:
        packed = [zstandard.compress(p.tobytes(), 1) for p in self.planes]
        return b"".join([MAGIC, struct.pack("<QI", self.size, len(packed)),
                         struct.pack(f"<{len(packed)}Q", *map(len, packed)), *packed])

    @classmethod
    def read(cls, stream) -> WaveletMatrix:
        if stream.read(8) != MAGIC:
            raise ValueError("not a token file")
        size, count = struct.unpack("<QI", stream.read(12))
        lengths = struct.unpack(f"<{count}Q", stream.read(8 * count))
        return cls(size, [np.frombuffer(zstandard.decompress(stream.read(n)), np.uint8) for n in lengths])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encodes whole texts, each with an end id, into files in ascending doc_id order.

    Returns one row per document: doc_id, shard, file, first (position in the file) and
    n_tokens. Shards follow the order of ids, files in a shard the order of ``file_no``.
    Null texts are empty and hold the end id alone; a null doc_id comes first; rows with
    equal doc_ids follow in the order of their texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer})  # one file of a few MB

    def write(batches):
        kept = shared.value  # stays with the worker between its tasks
        if "encoder" not in kept:
            library = Tokenizer.from_str(kept["tokenizer"])
            special = {t.content: i for i, t in library.get_added_tokens_decoder().items()}
            if library.normalizer:
                raise ValueError("only tokenizers that take texts as they are are supported")
            model, letters = library.model, {b: c for c, b in byte_letters().items()}

            def encode_words(words):
                written, ends = b"".join(words).decode("latin-1").translate(letters), [0, *accumulate(map(len, words))]
                ids, places = [], [0]
                for start, end in zip(ends, ends[1:]):
                    ids += [t.id for t in model.tokenize(written[start:end])]
                    places.append(4 * len(ids))
                packed = np.array(ids, np.int32).tobytes()
                return [packed[start:end] for start, end in zip(places, places[1:])]

            kept["encoder"] = Encoder(encode_words, special, REMEMBERED)
        shard, end, file_no = TaskContext.get().partitionId(), np.int32(end_id).tobytes(), 0
        doc_ids, packed, tokens = [], [], 0

        def flush():
            sizes = np.array([len(p) // 4 for p in packed], np.int64)
            content = WaveletMatrix.of(np.frombuffer(b"".join(packed), np.int32)).to_bytes()
            path = write_file(folder, f"tokens-{shard:06d}-{file_no:04d}", content)
            count = len(packed)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, pa.int64()), pa.array([shard] * count, pa.int32()), pa.array([file_no] * count, pa.int32()),
                 pa.array([path] * count), pa.array(np.cumsum(sizes) - sizes), pa.array(sizes)],
                names=["doc_id", "shard", "file_no", "file", "first", "n_tokens"])

        for batch in batches:
            step = 1 + batch.num_rows * TEXT_BYTES // (batch.nbytes + 1)
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                encoded = kept["encoder"].encode([text or "" for text in part.column(1).to_pylist()])
                for doc_id, ids in zip(part.column(0).to_pylist(), encoded):
                    doc_ids.append(doc_id)
                    packed.append(ids + end)
                    tokens += len(packed[-1]) // 4
                    if tokens >= FILE_TOKENS:
                        yield flush()
                        doc_ids, packed, tokens, file_no = [], [], 0, file_no + 1
        if packed:
            yield flush()

    ordered = (docs.select(F.col("doc_id").cast("bigint"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    schema = "doc_id bigint, shard int, file_no int, file string, first bigint, n_tokens bigint"
    return saved(ordered.mapInArrow(write, schema), "token_documents")


def read_token_files(written: DataFrame) -> DataFrame:
    """One row per document read back from its file: doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it. Files are read once each.
    """
    files = (written.groupBy("shard", "file_no", "file")
             .agg(F.sum("n_tokens").alias("tokens"), F.sort_array(F.collect_list(F.struct("first", "n_tokens", "doc_id"))).alias("docs")))
    # One row per file; their running sum is small beside the tokens.
    sizes = written.groupBy("shard", "file_no").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("shard", "file_no").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "file_no", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))

    def read(batches):
        for batch in batches:
            for path, before, docs in zip(*(batch.column(i).to_pylist() for i in range(3))):
                with open_file(path) as stream:
                    ids = WaveletMatrix.read(stream).ids().astype("<u4").tobytes()
                crc = [zlib.crc32(memoryview(ids)[4 * d["first"]:4 * (d["first"] + d["n_tokens"])]) for d in docs]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([d["doc_id"] for d in docs], pa.int64()), pa.array([before + d["first"] for d in docs], pa.int64()),
                     pa.array([d["n_tokens"] for d in docs], pa.int64()), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # Rows that name files are small, and would else be put together in one task.
    tasks = 4 * written.sparkSession.sparkContext.defaultParallelism
    return (files.join(starts, ["shard", "file_no"]).select("file", "before", "docs").repartition(tasks, "file")
            .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the folder's documents as token files and reads them back."""
    target = work_dir(spark, "token_files")
    return read_token_files(write_token_files(read_table(spark, folder, "documents"), read_tokenizer(), target))
