"""Web archives in ZIP packages: written by tasks, read back record by record with range reads.

A package is a ZIP file of stored members: ``archive/data.warc.gz`` with one gzip member for each
record, ``indexes/index.cdxj`` with a line for each record, and ``datapackage.json``. A reader
needs the directory at the end of the file and the index; it then reads only the byte ranges of
the records it wants and unpacks nothing else.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.plans.common import materialize
from plinth.session import new_output_dir

WARC, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
PACKAGE_BYTES = 128 << 20
PACKAGE_RECORDS = 100_000
RANGE_BYTES = 4 << 20
#: Archive bytes and packages that one task reads.
TASK_BYTES, TASK_PACKAGES = 16 << 20, 16
#: Shorter payloads are stored each time: a reference would save little.
MIN_REVISIT_BYTES = 1000


class _Sink:
    """The write-only file that the ZIP writer needs; it counts what goes through."""

    def __init__(self, stream) -> None:
        self.stream, self.size, self.digest = stream, 0, hashlib.sha256()

    def write(self, data: bytes) -> int:
        self.stream.write(data)
        self.digest.update(data)
        self.size += len(data)
        return len(data)

    def flush(self) -> None:
        pass


def _record(row: dict, date: str) -> bytes:
    """One response or revisit record. A revisit keeps the HTTP header, with the payload's length."""
    payload, first = row["payload"] or b"", row["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    body = http.encode() + (b"" if first else payload)
    head = {
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<{row['record']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(row["uri"] or "about:blank", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if first:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<{first}>"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + body + b"\r\n\r\n"


def write_package(stream, rows: Iterator[dict], date: str) -> tuple[int, int]:
    """Write rows to one package until it is full; returns its bytes and records."""
    sink, index = _Sink(stream), []
    with zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED) as package:
        with package.open(WARC, "w", force_zip64=True) as member:
            out = _Sink(member)
            for row in rows:
                start = out.size
                out.write(gzip.compress(_record(row, date), 6, mtime=0))
                index.append(json.dumps({"id": row["record"], "offset": start, "length": out.size - start}))
                if out.size >= PACKAGE_BYTES or len(index) >= PACKAGE_RECORDS:
                    break
        package.writestr(INDEX, "\n".join(index))
        resource = {"path": WARC, "bytes": out.size, "hash": f"sha256:{out.digest.hexdigest()}"}
        package.writestr("datapackage.json", json.dumps({"profile": "data-package", "resources": [resource]}))
    return sink.size, len(index)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write every row to a package in ``folder`` and return ``path``, ``bytes``, ``records``.

    Expects ``record`` (a unique URN), ``uri``, ``payload`` (binary), ``digest`` (SHA-1 in hex) and
    ``refers_to`` (the URN of an earlier record with this payload, or null). Each attempt of a task
    writes files of its own; the returned table lists those of the attempts that count. No rows
    give no packages.
    """
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        rows = (r for b in batches for i in range(0, b.num_rows, 64) for r in b.slice(i, 64).to_pylist())
        for first in rows:
            name = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{name}") as stream:
                # Unlike a generator, chain() leaves the rows open for the next package when it is dropped.
                size, n = write_package(stream, chain([first], rows), date)
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size], "records": [n]})

    columns = records.select("record", "uri", "payload", "digest", "refers_to")
    listed, _ = materialize(columns.mapInArrow(run, "path string, bytes bigint, records bigint"), "archive-list")
    return listed


def read_directory(file, size: int) -> dict[str, tuple[int, int]]:
    """Start and length of each stored member, from the central directory of a ZIP file.

    The directory is found through the end record, and through the ZIP64 end record where the
    plain one is too small for the numbers.
    """

    def at(start: int, n: int) -> bytes:
        file.seek(start)
        return file.read(n)

    tail_start = max(0, size - 65_557)
    tail = at(tail_start, size - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    length, start = struct.unpack_from("<II", tail, end + 12)
    locator = tail_start + end - 20
    if locator >= 0 and (found := at(locator, 20))[:4] == b"PK\x06\x07":
        (record,) = struct.unpack_from("<Q", found, 8)
        length, start = struct.unpack_from("<QQ", at(record, 56), 40)
    directory, members, i = at(start, length), {}, 0
    while directory[i : i + 4] == b"PK\x01\x02":
        method, packed, plain, n, extra, comment = struct.unpack_from("<H8xIIHHH", directory, i + 10)
        (offset,) = struct.unpack_from("<I", directory, i + 42)
        name = directory[i + 46 : i + 46 + n].decode("utf-8")
        more, j = directory[i + 46 + n : i + 46 + n + extra], 0
        while j + 4 <= len(more):
            kind, width = struct.unpack_from("<HH", more, j)
            if kind == 1:  # the 64-bit values of those fields that are full, in this order
                wide = list(struct.unpack_from(f"<{width // 8}Q", more, j + 4))
                plain = wide.pop(0) if plain == 0xFFFFFFFF else plain
                packed = wide.pop(0) if packed == 0xFFFFFFFF else packed
                offset = wide.pop(0) if offset == 0xFFFFFFFF else offset
            j += 4 + width
        if method == 0:
            local = at(offset, 30)
            members[name] = offset + 30 + sum(struct.unpack_from("<HH", local, 26)), plain
        i += 46 + n + extra + comment
    return members


def _ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges of neighbouring records, from the index of each package."""
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                members = read_directory(file, file.size())
                file.seek(members[INDEX][0])
                lines = file.read(members[INDEX][1]).decode().splitlines()
            base, found = members[WARC][0], []
            for entry in map(json.loads, lines):
                if found and found[-1][1] < RANGE_BYTES:
                    found[-1][1] += entry["length"]
                else:
                    found.append([base + entry["offset"], entry["length"]])
            if found:
                starts, lengths = zip(*found)
                yield pa.RecordBatch.from_pydict({"path": [path] * len(found), "start": starts, "length": lengths})


def _parse(record: bytes) -> dict:
    """The fields of one record; a stored payload must have the digest that its header names."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    body = rest[: int(fields["Content-Length"])]
    http, _, payload = body.partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    stored = fields["WARC-Type"] == "response"
    if stored and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {fields['WARC-Record-ID']}")
    length = next(line for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    return {
        "record": fields["WARC-Record-ID"][1:-1],
        "uri": fields["WARC-Target-URI"],
        "payload_bytes": int(length.removeprefix("Content-Length: ")),
        "payload_digest": digest,
        "record_type": fields["WARC-Type"],
        "refers_to": fields.get("WARC-Refers-To", "<>")[1:-1] or None,
        "payload": payload if stored else None,
    }


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read all records of the packages in ``path``: a row each, with payload unless not wanted.

    Package directories and indexes are read first; the records then come in byte ranges of a few
    megabytes, spread over the tasks by their bytes. A revisit has no payload of its own. ``uri`` is the
    address as archived: characters that an address may not hold come back percent-encoded.
    """
    # Adaptive execution would merge these tiny tables into one task, which then reads everything.
    packages = archives.select("path").repartition(archives.count() // TASK_PACKAGES + 1, "path")
    ranges, _ = materialize(packages.mapInArrow(_ranges, "path string, start bigint, length bigint"), "archive-ranges")
    size = ranges.agg(F.sum("length")).first()[0] or 0
    fields = "record string, uri string, payload_bytes bigint, payload_digest string, record_type string, refers_to string"
    fields += ", payload binary" if with_payload else ""
    names = [f.split()[0] for f in fields.split(", ")]
    types = {"payload_bytes": pa.int64(), "payload": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, length in zip(*(batch.column(c).to_pylist() for c in ("path", "start", "length"))):
                store, name = FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    file.seek(start)
                    data, rows = file.read(length), []
                while data:
                    unpack = zlib.decompressobj(wbits=31)
                    rows.append(_parse(unpack.decompress(data)))
                    data = unpack.unused_data
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[c] for r in rows], types.get(c, pa.string())) for c in names], names=names
                )

    return ranges.repartition(size // TASK_BYTES + 1, "path", "start").mapInArrow(run, fields)


def mark_revisits(records: DataFrame, key: str = "page_id", row: str = "row") -> DataFrame:
    """Add ``digest``, ``record`` and ``refers_to``: which earlier record holds the same payload.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` the row with the largest key is stored and
    the others refer to it. Rows equal in the key too are told apart by ``row``, which must be
    unique. A null key is the smallest.
    """
    urn = F.concat(F.lit("urn:record:"), F.coalesce(F.col(key).cast("string"), F.lit("")), F.lit(":"), F.col(row))
    records = records.withColumns({"digest": F.sha1("payload"), "record": urn})
    large = records.filter(F.length("payload") >= MIN_REVISIT_BYTES)
    groups = large.groupBy(F.col("digest").alias("_digest")).agg(
        F.max(F.struct(F.col(key), F.col(row), F.col("record"))).alias("_stored"), F.count("*").alias("_n")
    )
    repeated, _ = materialize(groups.filter("_n > 1").select("_digest", F.col("_stored.record").alias("_stored")), "repeated-payloads")
    joined = records.join(repeated, F.col("digest") == F.col("_digest"), "left")
    first = F.when(F.col("_stored") != F.col("record"), F.col("_stored"))
    return joined.withColumn("refers_to", first).drop("_digest", "_stored")


def page_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages without storing a repeated page twice, and read the archives back."""
    pages = spark.read.parquet(f"{data_dir.rstrip('/')}/pages.parquet")
    place = F.concat_ws("-", F.md5(F.col("_metadata.file_path")), F.col("_metadata.row_index"))
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    records = mark_revisits(pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload"), place.alias("row")))
    archives = write_archives(records, new_output_dir(spark, "page-archives"))
    page = lambda urn: F.expr(f"try_cast(split_part({urn}, ':', 3) AS bigint)")
    return read_archives(archives, with_payload=False).select(
        page("record").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page("refers_to").alias("refers_to"),
        "uri",
    )
