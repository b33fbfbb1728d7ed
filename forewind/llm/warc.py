"""Web archives with a two-level capture index.

Pages are written as WARC records, each its own gzip member, by the tasks that
read them. The index sorts captures by reversed host and path into compressed
blocks. Each index file ends with a directory of its blocks, and a small table
says where each file begins. A lookup searches that table, then the file's
directory, then one block, each by halving, and reads one range of an archive.

Files get a new name in every task attempt, and only names returned by finished
tasks are used, so lost executors leave nothing half-written in the index.
"""

from __future__ import annotations

import base64
import bisect
import gzip
import hashlib
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forewind.llm.store import stored
from forewind.workspace import partitions_for

ARCHIVE_BYTES = 1 << 30
BLOCK_CAPTURES = 512
GZIP_LEVEL = 3
# Records are fetched by tasks that read about so many bytes of the archives each.
FETCH_BYTES = 64 << 20

CAPTURE_FIELDS = [("key", pa.string()), ("page_id", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
CAPTURE_SCHEMA = "key string, page_id long, archive string, offset long, length long"
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"


class IndexFile(NamedTuple):
    """An index file, by its first capture, and where its directory of blocks lies."""

    first_key: str
    first_page: int
    index: str
    offset: int
    length: int


class Archives(NamedTuple):
    """Where a corpus was written: the folder, its index files in the order of
    their captures, and the bytes of all archives. Index files hold whole shuffle
    partitions, so their list stays at some thousand rows."""

    folder: str
    files: list[IndexFile]
    size: int


def _open(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system and path of a folder in any store."""
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder if ":" in folder else f"file://{folder}"))


def url_key(url: str | None) -> str:
    """Reversed host, then path and query: ``com,example)/a?b=1``. Other than
    ASCII characters are escaped, so that keys sort alike everywhere."""
    rest = (url or "").partition("://")[2]
    host, slash, path = re.match(r"([^/?#]*)(/?)([^#]*)", rest, re.S).groups()
    return quote(",".join(reversed(host.lower().split("."))) + ")" + slash + path, safe=":/?#[]@!$&()*+,;=~")


def _record(page_id: int, url: str | None, payload: bytes, response: int | None) -> bytes:
    """One WARC record; a revisit of page ``response`` has no payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if response is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if response is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if response is not None:
        lines.append(f"WARC-Refers-To: <urn:page:{response}>")
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def read_record(member: bytes) -> tuple[int, int, str, str, int | None, bytes | None]:
    """A row of RECORD_SCHEMA from one gzip member. The payload of a response is
    checked against its digest."""
    record = gzip.decompress(member)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    page = int(fields["WARC-Record-ID"][len("<urn:page:"):-1])
    if fields["WARC-Type"] == "revisit":
        length = int(re.search(rb"Content-Length: (\d+)", http)[1])
        return page, length, digest, "revisit", int(fields["WARC-Refers-To"][len("<urn:page:"):-1]), None
    if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"page {page}: payload and digest differ")
    return page, len(payload), digest, "response", None, payload


def _batch(rows: list[tuple], schema: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, schema, strict=True)], [n for n, _ in schema])


def _archive_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, response in zip(*(batch[c] for c in ("page_id", "url", "html", "response")), strict=True):
                if out is None or offset >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = fs.open_output_stream(f"{path}/{name}", compression=None)
                page, url = page_id.as_py(), url.as_py()
                member = gzip.compress(_record(page, url, (html.as_py() or "").encode(), response.as_py()), GZIP_LEVEL)
                out.write(member)
                rows.append((url_key(url), page, name, offset, len(member)))
                offset += len(member)
            yield _batch(rows, CAPTURE_FIELDS)
        if out is not None:
            out.close()
    return write


def _packed(rows: list[tuple]) -> bytes:
    return gzip.compress("\n".join("\t".join(map(str, row)) for row in rows).encode(), GZIP_LEVEL)


def _unpacked(f: pa.NativeFile, offset: int, length: int) -> list[tuple[str, int, str, int, int]]:
    """The rows of a block of captures or of a file's directory."""
    lines = gzip.decompress(f.read_at(length, offset)).decode().split("\n")
    return [(key, int(page), name, int(at), int(n)) for key, page, name, at, n in (line.split("\t") for line in lines)]


def _index_writer(folder: str):
    fields = [("first_key", pa.string()), ("first_page", pa.int64()), ("index", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open(folder)
        name, offset, out = f"{uuid.uuid4().hex}.cdx.gz", 0, None
        waiting: list[tuple] = []
        blocks: list[tuple] = []

        def close_block() -> None:
            nonlocal offset, out, waiting
            block, waiting = waiting[:BLOCK_CAPTURES], waiting[BLOCK_CAPTURES:]
            member = _packed(block)
            out = out or fs.open_output_stream(f"{path}/{name}", compression=None)
            out.write(member)
            blocks.append((*block[0][:2], name, offset, len(member)))
            offset += len(member)

        for batch in batches:
            waiting += zip(*(batch[c].to_pylist() for c, _ in CAPTURE_FIELDS), strict=True)
            while len(waiting) > BLOCK_CAPTURES:
                close_block()
        if waiting:
            close_block()
        if out is not None:
            directory = _packed(blocks)
            out.write(directory)
            out.close()
            yield _batch([(*blocks[0][:3], offset, len(directory))], fields)
    return write


def write_archives(pages: DataFrame, folder: str) -> Archives:
    """Write ``pages`` (page_id, url, html) as archives with an index to a new
    ``folder`` that all executors reach.

    Of pages with equal payloads, the one with the largest page_id is stored
    whole and the others refer to it. Null html is an empty payload; rows without
    a page_id have no record.
    """
    fs, path = _open(folder)
    fs.create_dir(path, recursive=True)
    payload = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id is not null").select(
        F.col("page_id").cast("long").alias("page_id"), "url", "html", F.sha1(payload.cast("binary")).alias("digest"))
    prints = pages.select("page_id", "digest")
    last = prints.groupBy("digest").agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1")
    # Written first, so that Spark knows how few they are when it joins them to the pages.
    revisits = stored(prints.join(last, "digest").where("page_id < response")
                      .select("page_id", "digest", "response").distinct(), "revisits")
    captures = stored(pages.join(revisits, ["page_id", "digest"], "left").mapInArrow(_archive_writer(folder), CAPTURE_SCHEMA), "captures")
    files = stored(captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(
        _index_writer(folder), "first_key string, first_page long, index string, offset long, length long"), "files")
    size = captures.agg(F.coalesce(F.sum("length"), F.lit(0)).alias("size")).first()["size"]
    return Archives(folder, sorted(IndexFile(*row) for row in files.collect()), size)


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(map(url_key, batch["url"].to_pylist()), pa.string()), batch["page_id"]], ["key", "page_id"])


def _from(rows: list[tuple], low: tuple) -> int:
    """The last of the sorted ``rows`` (key, page, ...) that begins before ``low``, else the first:
    captures from ``low`` on start there."""
    return max(0, bisect.bisect_left(rows, low) - 1)


def _search(archives: Archives) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Captures of sorted (key, page_id); without a page_id, all captures of the key."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open(archives.folder)
        # Sorted wishes mostly need the file and block that the one before needed.
        opened, blocks, f = None, [], None
        read, captures = None, []
        last = None
        for batch in batches:
            found: list[tuple] = []
            for key, page in zip(batch["key"].to_pylist(), batch["page_id"].to_pylist(), strict=True):
                if (key, page) == last:
                    continue
                last = key, page
                low, high = (key, -1 << 63) if page is None else last, (key, 1 << 63) if page is None else last
                for file in archives.files[_from(archives.files, low):]:
                    if file[:2] > high:
                        break
                    if file.index != opened:
                        if f is not None:
                            f.close()
                        opened, f = file.index, fs.open_input_file(f"{path}/{file.index}")
                        blocks = _unpacked(f, file.offset, file.length)
                    for block in blocks[_from(blocks, low):]:
                        if block[:2] > high:
                            break
                        if block[2:4] != read:
                            read, captures = block[2:4], _unpacked(f, *block[3:])
                        for capture in captures[bisect.bisect_left(captures, low):]:
                            if capture[:2] > high:
                                break
                            found.append(capture)
                        if len(found) >= 10_000:
                            yield _batch(found, CAPTURE_FIELDS)
                            found = []
            yield _batch(found, CAPTURE_FIELDS)
        if f is not None:
            f.close()
    return search


def _records_in(folder: str, payloads: bool):
    fields = [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
              ("refers_to", pa.int64()), ("payload", pa.binary())]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = _open(folder)
        f, name = None, None
        for batch in batches:
            rows = []
            for c in batch.to_pylist():
                if c["archive"] != name:
                    if f is not None:
                        f.close()
                    name, f = c["archive"], fs.open_input_file(f"{path}/{c['archive']}")
                row = read_record(f.read_at(c["length"], c["offset"]))
                rows.append(row if payloads else (*row[:5], None))
            yield _batch(rows, fields)
        if f is not None:
            f.close()
    return read


def look_up(archives: Archives, wanted: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of ``wanted`` (url and page_id), as RECORD_SCHEMA. A row
    without a page_id asks for all captures of its URL; repeated rows count once,
    and those never captured give nothing.

    Wishes are sorted like the index, so each task searches a stretch of it.
    Records are then read by stretches of the archives, in their order.
    """
    keys = wanted.select("url", F.col("page_id").cast("long").alias("page_id")).mapInArrow(_keys, "key string, page_id long")
    captures = (keys.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
                .mapInArrow(_search(archives), CAPTURE_SCHEMA))
    # A set number of tasks: Spark would size them by the captures, not by the records behind them.
    tasks = partitions_for(archives.size, FETCH_BYTES, wanted.sparkSession.sparkContext.defaultParallelism)
    stretch = (F.col("offset") / F.lit(4 << 20)).cast("long")
    return (captures.repartition(tasks, "archive", stretch).sortWithinPartitions("archive", "offset")
            .mapInArrow(_records_in(archives.folder, payloads), RECORD_SCHEMA))


def look_up_urls(archives: Archives, urls: Iterable[str]) -> DataFrame:
    """The records of all captures of the given URLs."""
    spark = SparkSession.active()
    return look_up(archives, spark.createDataFrame([(u, None) for u in urls], "url string, page_id long"))


def archive_round_trip(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` to archives in ``folder``, look each page up again and
    return what the records say: page_id, payload_bytes, payload_digest,
    record_type and refers_to."""
    archives = write_archives(pages, folder)
    return look_up(archives, pages.where("page_id is not null"), payloads=False).drop("payload")
