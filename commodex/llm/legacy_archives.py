"""Converts ARC web archives, the format before WARC, to WARC.

An ARC file opens with a ``filedesc:`` record that names the version and the fields of all
header lines: URL, address, date, type and length in version 1, and also result code,
checksum, location, offset and file name in version 2. The declared length delimits each
record. WARC asks for more than ARC has: identifiers, ISO dates, record types and digests
are made from the record's place and content.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from commodex.llm.shared_files import open_file, write_file
from commodex.llm.texts import saved

# Shorter payloads are stored again instead of being referred to.
LEAST_REVISIT_BYTES = 1_000
FILE_BYTES = 64_000_000  # of compressed records; a file ends with the record that reaches it
VERSION_1 = ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"]
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def unpacked(stream) -> io.BufferedIOBase:
    """The stream, decompressed if it starts like gzip (one member or many)."""
    packed = stream.read(2) == b"\x1f\x8b"
    stream.seek(0)
    return gzip.GzipFile(fileobj=stream) if packed else io.BufferedReader(stream)


def arc_records(stream) -> Iterator[dict]:
    """The records of an ARC file after its ``filedesc:`` record, with their bodies and offsets."""
    names, offset = VERSION_1, 0
    while line := stream.readline():
        start, offset = offset, offset + len(line)
        if not line.strip():
            continue
        # A URL may hold blanks, so fields are counted from the end of the line.
        values = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)
        if line.startswith(b"filedesc:"):
            values = line.decode().split()
            body = stream.read(int(values[-1]))
            names = body.decode("utf-8", "replace").splitlines()[1].split()
            offset += len(body)
            continue
        if len(values) != len(names) or not values[-1].isdigit():
            raise ValueError(f"no ARC header line at byte {start}: {line[:80]!r}")
        body = stream.read(int(values[-1]))
        if len(body) < int(values[-1]):
            raise ValueError(f"the ARC record at byte {start} is cut short")
        offset += len(body)
        yield dict(zip(names, values)) | {"offset": start, "body": body}


ARC_SCHEMA = ("path string, record_id string, url string, ip string, date string, mime string, http_headers string, "
              "payload binary, payload_bytes bigint, payload_digest string")
ARC_COLUMNS = [part.split()[0] for part in ARC_SCHEMA.split(", ")]


def read_records(path: str) -> Iterator[tuple]:
    """The records of the ARC file at ``path``, as rows of ``ARC_SCHEMA``."""
    with open_file(path) as stream:
        for r in arc_records(unpacked(stream)):
            headers, blank, payload = r["body"].partition(b"\r\n\r\n")
            if not (blank and headers.startswith(b"HTTP/")):
                headers, payload = b"", r["body"]
            yield (path, f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{r['offset']}')}", r["URL"], r["IP-address"],
                   r["Archive-date"], r["Content-type"], headers.decode("utf-8", "replace"), payload, len(payload),
                   hashlib.sha1(payload).hexdigest())


def read_arc(paths: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of the ARC files in column ``path``.

    ``http_headers`` and ``payload`` part the body of an HTTP response; another body is all
    payload. Without ``payloads`` that column is null, for passes that only need digests.
    """
    types, payload = [pa.string()] * 7 + [pa.binary(), pa.int64(), pa.string()], ARC_COLUMNS.index("payload")

    def read(batches):
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            rows, held = [], 0
            for row in read_records(path):
                rows.append(row if payloads else (*row[:payload], None, *row[payload + 1:]))
                held += len(row[payload]) if payloads else 500
                if held > 4_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ARC_COLUMNS)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ARC_COLUMNS)

    return paths.select("path").mapInArrow(read, ARC_SCHEMA)


def warc_record(record: dict) -> bytes:
    """One WARC record: a response with its payload, or a revisit that refers to one."""
    digits = re.sub(r"\D", "", record["date"] or "")[:14].ljust(14, "0")
    date = f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"
    revisit, http = record["refers_to"] is not None, bool(record["http_headers"])
    block = record["http_headers"].encode() + b"\r\n\r\n" if http else b""
    block += b"" if revisit else record["payload"]

    def digest(raw):
        return "sha1:" + base64.b32encode(raw).decode()

    headers = {
        "WARC-Type": "revisit" if revisit else "response" if http else "resource",
        "WARC-Record-ID": f"<{record['record_id']}>", "WARC-Date": date, "WARC-Target-URI": record["url"],
        "WARC-IP-Address": record["ip"], "WARC-Payload-Digest": digest(bytes.fromhex(record["payload_digest"])),
        "WARC-Block-Digest": digest(hashlib.sha1(block).digest())}
    if revisit:
        headers |= {"WARC-Refers-To": f"<{record['refers_to']}>", "WARC-Profile": REVISIT_PROFILE}
    headers |= {"Content-Type": "application/http; msgtype=response" if http else record["mime"],
                "Content-Length": str(len(block))}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def convert(paths: DataFrame, folder: str, preference: Column) -> DataFrame:
    """Writes the ARC files in column ``path`` as WARC files to ``folder``; their paths.

    Of records with equal payloads of at least 1,000 bytes, the one with the largest
    ``preference`` (over the columns of ``read_arc``; null comes last, ties go to the larger
    record id) is stored, and the others become revisits of it.
    """
    light = saved(read_arc(paths, payloads=False).withColumn("preference", preference)
                  .select("path", "record_id", "payload_digest", "payload_bytes", "preference"), "arc_records")
    stored = (light.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("payload_digest")
              .agg(F.max(F.struct("preference", "record_id")).alias("best"), F.count("*").alias("records"))
              .where("records > 1").select("payload_digest", F.col("best.record_id").alias("refers_to")))
    # Payloads stay where they are: each file's writer gets the list of its revisits.
    revisits = (light.join(stored, "payload_digest").where("record_id != refers_to").groupBy("path")
                .agg(F.collect_list(F.struct("record_id", "refers_to")).alias("revisits")))
    files = paths.select("path").join(revisits, "path", "left").repartition(paths.rdd.getNumPartitions())

    def write(batches):
        members, held = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            refers_to = {r["record_id"]: r["refers_to"] for r in file["revisits"] or []}
            for row in read_records(file["path"]):
                record = dict(zip(ARC_COLUMNS, row))
                members.append(gzip.compress(warc_record(record | {"refers_to": refers_to.get(record["record_id"])}), 1))
                held += len(members[-1])
                if held >= FILE_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array([write_file(folder, "records.warc.gz", b"".join(members))])], ["path"])
                    members, held = [], 0
        if members:
            yield pa.RecordBatch.from_arrays([pa.array([write_file(folder, "records.warc.gz", b"".join(members))])], ["path"])

    return saved(files.mapInArrow(write, "path string"), "warc_files")


def read_warc(paths: DataFrame) -> DataFrame:
    """One row per record of the WARC files in column ``path``, with the digest in hexadecimal.

    ``payload_bytes`` is null for revisits, which hold no payload.
    """
    schema = ("record_id string, record_type string, refers_to string, url string, http_headers string, "
              "payload_bytes bigint, payload_digest string")
    names = [part.split()[0] for part in schema.split(", ")]

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with open_file(path) as packed:
                    stream = unpacked(packed)
                    while line := stream.readline():
                        if not line.startswith(b"WARC/"):
                            continue
                        headers = {}
                        while (line := stream.readline()).strip():
                            name, _, value = line.decode().partition(":")
                            headers[name] = value.strip()
                        block = stream.read(int(headers["Content-Length"]))
                        http, payload = "", block
                        if headers["Content-Type"].startswith("application/http"):
                            first, _, payload = block.partition(b"\r\n\r\n")
                            http = first.decode("utf-8", "replace")
                        revisit = headers["WARC-Type"] == "revisit"
                        rows.append((headers["WARC-Record-ID"].strip("<>"), headers["WARC-Type"],
                                     headers["WARC-Refers-To"].strip("<>") if revisit else None, headers["WARC-Target-URI"],
                                     http, None if revisit else len(payload),
                                     base64.b32decode(headers["WARC-Payload-Digest"].partition(":")[2]).hex()))
                types = [pa.string()] * 5 + [pa.int64(), pa.string()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 7, types)], names)

    return paths.select("path").mapInArrow(read, schema)


def with_originals(records: DataFrame) -> DataFrame:
    """The rows of ``read_warc``; revisits get the payload size and HTTP headers of what they refer to."""
    originals = records.where("record_type != 'revisit'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("original_bytes"),
        F.col("http_headers").alias("original_headers"))
    return (records.join(originals, "refers_to", "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes"))
