"""WARC archives as a Spark data source.

``spark.read.format("warc").load(folder)`` gives a row for each record.  Each
record is a gzip member of its own; its extra field "sl" holds the member's
packed and unpacked lengths, so the reader passes over a record without
unpacking it.  The reader unpacks a record's headers first, and its payload only
if the record passes the predicates given to it and payloads are wanted.

Writing goes through any file system that pyarrow knows by its address.  Tasks
write files of their own, and each write's list of files is written last, so files of
failed attempts are never read.  A folder holds the files of all its lists, save
those that a later overwrite names as replaced.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage,
)

from versionmart.operators.skew import lookup_join

SCHEMA = (
    "record_id string, record_type string, target_uri string, warc_date string, payload_digest string, "
    "refers_to string, payload_length long, payload binary"
)
#: Records whose payload is shorter are written whole even if it is known.
LEAST_REVISIT = 100
#: Files are read together up to this size.
READ_BYTES = 16 << 20
#: Names of the lists of files start with this.
FILES = "_files"
_HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
    "warc_date": "warc-date", "payload_digest": "warc-payload-digest", "refers_to": "warc-refers-to",
}
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEAD = struct.Struct("<4sLBBH2sHLL")
_BATCH_BYTES = 8 << 20


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def _lists(system: fs.FileSystem, root: str) -> list[str]:
    found = system.get_file_info(fs.FileSelector(root))
    return sorted(f.base_name for f in found if f.base_name.startswith(FILES) and f.base_name.endswith(".json"))


def _member(record: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, -15)
    body = packer.compress(record) + packer.flush() + struct.pack("<LL", zlib.crc32(record), len(record) & 0xFFFFFFFF)
    return _HEAD.pack(b"\x1f\x8b\x08\x04", 0, 0, 255, 12, b"sl", 8, len(body) + _HEAD.size, len(record)) + body


def _value(text: object) -> str:
    """A header value on one line."""
    return " ".join(str(text).split())


def format_record(row: dict) -> bytes:
    """A response, revisit or other record; a revisit keeps the HTTP headers, whose
    Content-Length is that of the payload it refers to."""
    kind, payload = row["record_type"], row["payload"] or b""
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <{_value(row['record_id'] or f'urn:uuid:{uuid.uuid4()}')}>",
        f"WARC-Date: {_value(row['warc_date'])}",
    ]
    if row["target_uri"]:
        head.append(f"WARC-Target-URI: {_value(row['target_uri'])}")
    if row["payload_digest"]:
        head.append(f"WARC-Payload-Digest: sha256:{row['payload_digest']}")
    if kind == "revisit":
        head += [f"WARC-Refers-To: <{_value(row['refers_to'])}>", f"WARC-Profile: {_SAME_PAYLOAD}"]
    block = payload
    if kind in ("response", "revisit"):
        head.append("Content-Type: application/http; msgtype=response")
        answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_length']}\r\n\r\n"
        block = answer.encode() + (payload if kind == "response" else b"")
    head.append(f"Content-Length: {len(block)}")
    return "\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(block: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _members(file: pa.NativeFile) -> Iterator[tuple[int, object]]:
    """Each member as a file position and a function that unpacks up to n bytes
    (all for 0); members without lengths are unpacked to find their end."""
    size, at = file.size(), 0
    while at < size:
        file.seek(at)
        head = file.read(_HEAD.size)
        known = len(head) == _HEAD.size and head[:4] == b"\x1f\x8b\x08\x04" and head[12:14] == b"sl"
        if known:
            packed = _HEAD.unpack(head)[7]
            rest = None

            def unpack(n: int, at: int = at, packed: int = packed) -> bytes:
                nonlocal rest
                if rest is None:
                    file.seek(at)
                    rest = file.read(packed)
                return zlib.decompressobj(31).decompress(rest, n)

            yield at, unpack
            at += packed
        else:
            file.seek(at)
            opened, parts = zlib.decompressobj(31), []
            while not opened.eof and (data := file.read(1 << 20)):
                parts.append(opened.decompress(data))
            if not opened.eof:
                raise ValueError(f"the archive ends inside the record at byte {at}")
            whole = b"".join(parts)
            yield at, lambda n, whole=whole: whole[:n] if n else whole
            at = file.tell() - len(opened.unused_data)


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class WarcReader(DataSourceReader):
    def __init__(self, path: str, payload: bool, wanted: dict[str, set[str]]):
        self.path, self.payload, self.wanted = path.rstrip("/"), payload, wanted

    def partitions(self) -> Sequence[InputPartition]:
        system, root = _open(self.path)
        lists = {}
        for name in _lists(system, root):
            with system.open_input_stream(f"{root}/{name}") as listed:
                found = json.loads(listed.read())
            lists[name] = found if isinstance(found, dict) else {"files": found, "replaces": []}
        if not lists:
            raise FileNotFoundError(f"{self.path} has no list of archive files")
        replaced = {name for x in lists.values() for name in x["replaces"]}
        files = [f for name, x in lists.items() if name not in replaced for f in x["files"]]
        groups: list[list[str]] = []
        room = 0
        for name, size in sorted(files):
            if not groups or size > room:
                groups.append([])
                room = READ_BYTES
            groups[-1].append(name)
            room -= size
        return [_Files(g) for g in groups]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, root = _open(self.path)
        rows, size = [], 0
        for name in partition.paths if partition else []:
            with system.open_input_file(f"{root}/{name}") as file:
                for _, unpack in _members(file):
                    row = self._row(unpack)
                    if row:
                        rows.append(row)
                        size += len(row["payload"] or b"") + 500
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, ARROW)
                        rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, ARROW)

    def _row(self, unpack) -> dict | None:
        start = unpack(4096)
        while (end := start.find(b"\r\n\r\n")) < 0:
            longer = unpack(4 * len(start))
            if len(longer) == len(start):
                raise ValueError("a record has no end of headers")
            start = longer
        fields = _fields(start[:end])
        row = {column: fields.get(name) for column, name in _HEADERS.items()}
        for column in ("record_id", "refers_to"):
            row[column] = row[column] and row[column].strip("<>")
        row["payload_digest"] = row["payload_digest"] and row["payload_digest"].removeprefix("sha256:")
        if any(row[column] not in values for column, values in self.wanted.items()):
            return None
        block, length = end + 4, int(fields["content-length"])
        http = fields.get("content-type", "").startswith("application/http")
        whole = None
        if http:
            while (inner := start.find(b"\r\n\r\n", block)) < 0:
                start = whole = unpack(0)
            row["payload_length"] = int(_fields(start[block:inner]).get("content-length", block + length - inner - 4))
        else:
            inner = block - 4
            row["payload_length"] = length
        row["payload"] = None
        if self.payload and row["record_type"] != "revisit":
            row["payload"] = (whole or unpack(0))[inner + 4 : block + length]
        return row


class _Written(WriterCommitMessage):
    def __init__(self, name: str, size: int):
        self.name, self.size = name, size


class WarcWriter(DataSourceArrowWriter):
    def __init__(self, path: str, overwrite: bool = False):
        self.path, self.overwrite = path.rstrip("/"), overwrite

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{root}/{name}", compression=None) as file:
            about = b"software: versionmart\r\nformat: WARC File Format 1.1\r\n"
            file.write(_member(format_record({
                "record_type": "warcinfo", "record_id": None, "warc_date": "1970-01-01T00:00:00Z", "target_uri": None,
                "payload_digest": None, "refers_to": None, "payload_length": len(about), "payload": about,
            })))
            for batch in iterator:
                for k in range(batch.num_rows):
                    file.write(_member(format_record(batch.slice(k, 1).to_pylist()[0])))
            size = file.tell()
        return _Written(name, size)

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, root = _open(self.path)
        system.create_dir(root, recursive=True)
        listed = {
            "files": [[m.name, m.size] for m in messages if m],
            "replaces": _lists(system, root) if self.overwrite else [],
        }
        with system.open_output_stream(f"{root}/{FILES}-{uuid.uuid4().hex}.json", compression=None) as file:
            file.write(json.dumps(listed).encode())

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, root = _open(self.path)
        for m in messages:
            if m:
                system.delete_file(f"{root}/{m.name}")


class WarcSource(DataSource):
    """Options: path; payload (default true; false leaves payloads packed); and for
    each header column the values to read, as a JSON list.

    Predicates come as options because Spark's own pushdown for Python sources
    keeps one query's filters for the next query on the same DataFrame."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> WarcReader:
        wanted = {c: set(json.loads(self.options[c])) for c in _HEADERS if c in self.options}
        return WarcReader(self.options["path"], self.options.get("payload", "true").lower() == "true", wanted)

    def writer(self, schema, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"], overwrite)


_ARROW_TYPES = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
ARROW = pa.schema([(c.split()[0], _ARROW_TYPES[c.split()[1]]) for c in SCHEMA.split(", ")])


def register_warc(spark: SparkSession) -> None:
    spark.dataSource.register(WarcSource)


def read_records(spark: SparkSession, folder: str, payload: bool = True, **headers: Sequence[str]) -> DataFrame:
    """The records of an archive folder whose header columns have one of the given
    values, as in ``record_type=["response"]``.  Only their payloads are unpacked."""
    register_warc(spark)
    picked = {column: json.dumps(list(values)) for column, values in headers.items()}
    return spark.read.format("warc").options(payload=str(payload).lower(), **picked).load(folder)


def write_pages(pages: DataFrame, folder: str, warc_date: str = "1970-01-01T00:00:00Z") -> None:
    """Archives page_id, url and html in ``folder``, a record for each row, beside the
    records that it has.

    Of this call's pages with the same payload of at least 100 bytes, the one with the
    smallest page_id is a response and the others are revisits of it; rows repeated
    with that page_id are responses too.  A NULL html is an empty payload.  A page
    without id is written under a random record id, and revisits another page if
    one with an id has its payload.
    """
    register_warc(pages.sparkSession)
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("payload_digest", F.sha2("payload", 256))
    first = (
        rows.where(F.octet_length("payload") >= LEAST_REVISIT).groupBy("payload_digest")
        .agg(F.min("page_id").alias("_first"), F.count("*").alias("_rows")).where("_rows > 1").checkpoint()
    )
    again = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    name = lambda c: F.when(F.col(c).isNotNull(), F.concat(F.lit("urn:page:"), F.col(c).cast("string")))
    records = lookup_join(rows, first, ["payload_digest"], count="_rows").select(
        name("page_id").alias("record_id"), F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.col("url").alias("target_uri"), F.lit(warc_date).alias("warc_date"), "payload_digest",
        F.when(again, name("_first")).alias("refers_to"),
        F.octet_length("payload").cast("long").alias("payload_length"), F.when(~again, F.col("payload")).alias("payload"),
    )
    records.write.format("warc").mode("append").save(folder)
