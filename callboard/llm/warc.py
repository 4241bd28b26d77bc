"""WARC archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so one
record can be read without the rest of its file. Of equal payloads, the page with the smallest id is
stored and the others are ``revisit`` records that refer to it.

The index lists every capture by its URL key, with the host reversed
(``com,example)/path``), so that the pages of a site stand together. It is sorted over all
files and kept in compressed blocks. A small directory holds the first key of each block.
Looking up a URL is a binary search in the directory, a range read of one block (or a few, if
the key has many captures), and a range read of each record.

Files are written by the tasks to a folder that all of them share. A task that is run again writes new files, and only the
files of the run that counted are in the index. NULL html is an empty payload; a NULL URL has an empty key."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callboard.llm.store import cut

BLOCK_LINES = 1000
FILE_BYTES = 1 << 30
RECORD_NAME = "urn:page:"
HTTP_TYPE = "application/http; msgtype=response"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURE = "url_key string, page_id bigint, file string, offset bigint, length bigint"


def url_key(url: str | None) -> str:
    """A sortable key of a URL: reversed host, path and query in lower case."""
    try:
        parts = urlsplit((url or "").strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return re.sub(r"\s", "", url or "").lower()
    if not host:
        return re.sub(r"\s", "", url or "").lower()
    name = ",".join(reversed(host.removeprefix("www.").split("."))) + (f":{port}" if port not in (None, 80, 443) else "")
    return re.sub(r"\s", "", f"{name}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")).lower()


def _place(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_NAME}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"\s", "", url or "") or f"{RECORD_NAME}{page_id}",
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": HTTP_TYPE,
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{RECORD_NAME}{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    block = http + payload * (refers_to is None)
    fields["Content-Length"] = str(len(block))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parsed(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """The WARC fields, HTTP fields and payload of a record."""
    def fields(head: bytes) -> dict[str, str]:
        return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if line)

    head, rest = raw.split(b"\r\n\r\n", 1)
    warc = fields(head)
    http, payload = rest[:int(warc["Content-Length"])].split(b"\r\n\r\n", 1)
    return warc, fields(http), payload


class _Members:
    """Gzip members written one after another into files of bounded size."""

    def __init__(self, folder: str, kind: str):
        self.fs, self.path = _place(folder)
        self.fs.create_dir(self.path)
        self.kind, self.out, self.name, self.at = kind, None, "", 0

    def add(self, content: bytes) -> tuple[str, int, int]:
        """The file, offset and length of a new member."""
        if self.out is None or self.at >= FILE_BYTES:
            self.close()
            self.name, self.at = f"{uuid.uuid4().hex}.{self.kind}.gz", 0
            self.out = self.fs.open_output_stream(f"{self.path}/{self.name}", compression=None)
        member = gzip.compress(content, 6, mtime=0)
        self.out.write(member)
        self.at += len(member)
        return self.name, self.at - len(member), len(member)

    def close(self) -> None:
        if self.out is not None:
            self.out.close()


def _ranges(folder: str) -> Callable[[str, int, int], bytes]:
    """A reader of single gzip members that keeps the last file open."""
    fs, path = _place(folder)
    last: dict[str, pa.NativeFile] = {}

    def read(name: str, offset: int, length: int) -> bytes:
        if name not in last:
            for old in last.values():
                old.close()
            last.clear()
            last[name] = fs.open_input_file(f"{path}/{name}")
        return gzip.decompress(last[name].read_at(length, offset))
    return read


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write ``pages`` (``page_id, url, html``) as WARC files with their index."""
    digest = F.sha1(F.coalesce("html", F.lit("")).cast("binary"))
    pages = pages.select("page_id", "url", "html", digest.alias("digest"))
    first = pages.groupBy("digest").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    records = pages.join(first.drop("n"), "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))

    names = [c.split()[0] for c in CAPTURE.split(", ")]
    types = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64()]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Members(folder, "warc")
        for batch in batches:
            rows = []
            for page, url, html, refers in zip(*(batch[c] for c in ("page_id", "url", "html", "refers_to"))):
                page, url = page.as_py(), url.as_py()
                content = record(page, url, (html.as_py() or "").encode(), refers.as_py(), date)
                rows.append((url_key(url), page, *files.add(content)))
            yield _batch(rows, names, types)
        files.close()

    captures = cut(records.mapInArrow(write, CAPTURE))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = _Members(folder, "index")
        for batch in batches:
            lines, blocks = batch.to_pylist(), []
            for i in range(0, len(lines), BLOCK_LINES):
                part = lines[i:i + BLOCK_LINES]
                text = "".join(f"{x.pop('url_key')} {json.dumps(x)}\n" for x in (dict(x) for x in part))
                blocks.append((part[0]["url_key"], *files.add(text.encode())))
            yield _batch(blocks, ["first_key", "file", "offset", "length"], [pa.string(), pa.string(), pa.int64(), pa.int64()])
        files.close()

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    ordered.mapInArrow(index, "first_key string, file string, offset bigint, length bigint").write.parquet(f"{folder}/directory")


def _lines(block: bytes) -> list[tuple[str, dict]]:
    return [(key, json.loads(rest)) for key, rest in (x.split(" ", 1) for x in block.decode().splitlines())]


def find(spark: SparkSession, folder: str, url: str) -> list[tuple[dict[str, str], dict[str, str], bytes]]:
    """The records of a URL, through the index."""
    key, read = url_key(url), _ranges(folder)
    blocks = spark.read.parquet(f"{folder}/directory").orderBy("first_key", "file", "offset").collect()
    keys = [b.first_key for b in blocks]
    out = []
    for b in blocks[max(0, bisect_left(keys, key) - 1):bisect_right(keys, key)]:
        lines = _lines(read(b.file, b.offset, b.length))
        held = [k for k, _ in lines]
        out += [x for _, x in lines[bisect_left(held, key):bisect_right(held, key)]]
    return [parsed(read(x["file"], x["offset"], x["length"])) for x in out]


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive holds of every capture in the index: ``page_id, payload_bytes,
    payload_digest, record_type, refers_to``. The digest of a stored payload is computed from it."""
    def captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _ranges(folder)
        for batch in batches:
            for b in batch.to_pylist():
                rows = [(x["file"], x["offset"], x["length"]) for _, x in _lines(read(b["file"], b["offset"], b["length"]))]
                yield _batch(rows, ["file", "offset", "length"], [pa.string(), pa.int64(), pa.int64()])

    def number(name: str) -> int | None:
        digits = name.strip("<>").removeprefix(RECORD_NAME)
        return int(digits) if digits else None

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _ranges(folder)
        for batch in batches:
            rows = []
            for b in batch.to_pylist():
                warc, http, payload = parsed(read(b["file"], b["offset"], b["length"]))
                stored = warc["WARC-Type"] == "response"
                rows.append((
                    number(warc["WARC-Record-ID"]), len(payload) if stored else int(http["Content-Length"]),
                    payload_digest(payload) if stored else warc["WARC-Payload-Digest"].removeprefix("sha1:"),
                    warc["WARC-Type"], None if stored else number(warc["WARC-Refers-To"])))
            yield _batch(rows, ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"],
                         [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()])

    blocks = spark.read.parquet(f"{folder}/directory").select("file", "offset", "length")
    places = blocks.mapInArrow(captures, "file string, offset bigint, length bigint")
    return places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset").mapInArrow(
        digests, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint")
