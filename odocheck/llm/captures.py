"""Web archives (WARC) of pages, and a two-level index to read single captures back.

Archives hold one compressed record per page; a payload that another page has
too is stored once and revisited by the others.  The index has a line per
capture, sorted by the page's address with its host reversed.  Lines stand in
compressed blocks, and each index file ends with a sparse directory: the first
line of each block.  A lookup searches the list of files, then one directory,
then one block by halving, and reads only those ranges and the record itself.

Files are written by tasks through the store's own interface.  Each attempt has
files of its own, and the tables that name the files name only those of attempts
that succeeded, so a lost executor leaves at most files that nothing refers to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odocheck.llm.tables import read_table, saved
from odocheck.session import scratch_path

#: Size at which a task begins its next archive.
ARCHIVE_BYTES = 1_000_000_000
#: Lines of an index block.
BLOCK_LINES = 1000
#: Bytes read at once where records follow each other.
READ_BYTES = 8_000_000
COMPRESSION = 6

PLACES = "key string, page_id long, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"


def address_key(url: str | None) -> str:
    """An address to sort by: host reversed and in lower case, without scheme and fragment; empty for none."""
    if not url:
        return ""
    rest = url.split("#", 1)[0].split("://", 1)[-1]
    ends = [i for i in (rest.find("/"), rest.find("?")) if i >= 0]
    host, path = (rest[:min(ends)], rest[min(ends):]) if ends else (rest, "/")
    name, _, port = host.rpartition("@")[2].lower().partition(":")
    return ",".join(reversed(name.split("."))) + (f":{port}" if port else "") + ")" + path


def _record(page_id: int, url: str | None, payload: bytes, sha1: str, first: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response with an equal one."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http + (payload if first is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if first is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
    head += [f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(sha1)).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _number(name: str | None) -> int | None:
    digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits.lstrip("-").isdigit() else None


def _parsed(record: bytes) -> tuple:
    """The fields of ``RECORDS``; size and digest of a response are those of the payload read, of a revisit as noted."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    size = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
    digest = fields["WARC-Payload-Digest"][5:] if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), fields["WARC-Type"], None if revisit else payload, size, digest,
            _number(fields.get("WARC-Refers-To")))


def _batch(rows: list[tuple], names: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in names.split(", ")]
    return pa.record_batch([pa.array([r[k] for r in rows], kinds[kind]) for k, (_, kind) in enumerate(fields)], [n for n, _ in fields])


class _Output:
    """A new file of one task's attempt."""

    def __init__(self, folder: str, ending: str) -> None:
        store, path = FileSystem.from_uri(folder)
        store.create_dir(path, recursive=True)
        self.name, self.size = f"{uuid.uuid4().hex}{ending}", 0
        self.stream = store.open_output_stream(f"{path}/{self.name}", compression=None)

    def add(self, data: bytes) -> tuple[str, int, int]:
        self.stream.write(data)
        self.size += len(data)
        return self.name, self.size - len(data), len(data)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page and return where each one is: ``key``, ``page_id``, ``file``, ``offset``, ``length``.

    ``pages`` needs ``page_id`` (an integer, unique), ``url`` and ``html``; other
    columns are ignored.  The payload is the html in UTF-8, empty for NULL.  Of equal
    payloads of at least ``least_bytes``, the largest page's is stored.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    repeated = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("sha1")
                .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("sha1", "first"))
    rows = (rows.join(saved(repeated, "repeated-payloads"), "sha1", "left")
            .select("page_id", "url", "payload", "sha1", F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("first")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            places = []
            for page_id, url, payload, sha1, first in zip(*[c.to_pylist() for c in batch.columns]):
                if out is None or out.size >= ARCHIVE_BYTES:
                    if out:
                        out.stream.close()
                    out = _Output(folder, ".warc.gz")
                record = gzip.compress(_record(page_id, url, payload, sha1, first, date), COMPRESSION, mtime=0)
                places.append((address_key(url), page_id, *out.add(record)))
            yield _batch(places, PLACES)
        if out:
            out.stream.close()

    return saved(rows.mapInArrow(write, PLACES), "archive-places")


def write_index(places: DataFrame, folder: str) -> DataFrame:
    """Write the sorted index and return its files: ``first``, ``last``, ``file``, and where the directory stands."""
    kinds = "first string, last string, file string, offset long, length long"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, lines, directory, last = None, [], [], ""

        def flush() -> None:
            _, offset, length = out.add(zlib.compress("\n".join(map(json.dumps, lines)).encode()))
            directory.append((lines[0][0], offset, length))
            lines.clear()

        for batch in batches:
            for line in zip(*[c.to_pylist() for c in batch.columns]):
                out = out or _Output(folder, ".index")
                lines.append(line)
                last = line[0]
                if len(lines) >= BLOCK_LINES:
                    flush()
        if out:
            if lines:
                flush()
            _, offset, length = out.add(zlib.compress(json.dumps(directory).encode()))
            out.stream.close()
            yield _batch([(directory[0][0], last, out.name, offset, length)], kinds)

    ordered = places.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    return saved(ordered.mapInArrow(write, kinds), "index-files")


def _reader(folder: str) -> Callable[[str, int, int], bytes]:
    """Range reads of a folder's files; the file read last stays open."""
    store, path = FileSystem.from_uri(folder)
    current: dict = {}

    def read(name: str, offset: int, length: int) -> bytes:
        if name not in current:
            for stream in current.values():
                stream.close()
            current.clear()
            current[name] = store.open_input_file(f"{path}/{name}")
        return current[name].read_at(length, offset)

    return read


def look_up(urls: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """Where the captures of each address are; ``urls`` needs ``url``, and addresses without a capture give no rows."""
    listed = sorted(tuple(r) for r in files.collect())  # a row for each index file, not for each capture
    lasts = [f[1] for f in listed]

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _batch([(address_key(u),) for u in batch["url"].to_pylist()], "key string")

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, known = _reader(folder), {}
        for batch in batches:
            blocks = []
            for key in batch["key"].to_pylist():
                for first, _, name, offset, length in listed[bisect_left(lasts, key):]:
                    if first > key:
                        break
                    if name not in known:
                        known = {name: json.loads(zlib.decompress(read(name, offset, length)))}
                    directory = known[name]
                    begin = max(bisect_left(directory, key, key=lambda b: b[0]) - 1, 0)
                    end = bisect_right(directory, key, key=lambda b: b[0])
                    blocks += [(key, name, at, size) for _, at, size in directory[begin:end]]
            yield _batch(blocks, "key string, file string, offset long, length long")

    def find_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read, block, lines = _reader(folder), None, []
        for batch in batches:
            found = []
            for key, *place in zip(*[c.to_pylist() for c in batch.columns]):
                if place != block:
                    block, lines = place, [json.loads(x) for x in zlib.decompress(read(*place)).decode().split("\n")]
                found += lines[bisect_left(lines, key, key=lambda x: x[0]):bisect_right(lines, key, key=lambda x: x[0])]
            yield _batch(found, PLACES)

    wanted = urls.select("url").distinct().mapInArrow(keys, "key string").distinct()
    blocks = wanted.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(find_blocks, "key string, file string, offset long, length long")
    return blocks.repartitionByRange("file", "offset", "key").sortWithinPartitions("file", "offset", "key").mapInArrow(find_lines, PLACES)


def read_captures(places: DataFrame, folder: str) -> DataFrame:
    """The records at some places, read in the order of the archives: see ``RECORDS``."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _reader(folder)
        for batch in batches:
            rows = list(zip(*[batch[c].to_pylist() for c in ("file", "offset", "length")]))
            start = 0
            while start < len(rows):
                name, begin, length = rows[start]
                stop, end = start + 1, begin + length
                while stop < len(rows) and rows[stop][:2] == (name, end) and end - begin < READ_BYTES:
                    end += rows[stop][2]
                    stop += 1
                data = read(name, begin, end - begin)
                yield _batch([_parsed(gzip.decompress(data[o - begin:o - begin + n])) for _, o, n in rows[start:stop]], RECORDS)
                start = stop

    ordered = places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(fetch, RECORDS)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, index the archives, and read every capture back by its address.

    Returns per page ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-1 in
    base 32), ``record_type`` and, for a revisit, ``refers_to``.
    """
    pages, folder = read_table(spark, tables_dir, "pages"), scratch_path(spark, "captures")
    files = write_index(write_archives(pages, f"{folder}/archives"), f"{folder}/index")
    places = look_up(pages, files, f"{folder}/index")
    return (read_captures(places, f"{folder}/archives")
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))
