"""Web archives: writing pages as WARC records, and an ordered index of the captures they hold.

Writing stores each distinct payload once; later pages with the same payload become revisit
records. Indexing reads every archive file back, sorts its captures into a run by URL key and time,
and merges the runs of each key range with a loser tree, so the partitions of the result follow
each other in one global order.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.staging import stage
from fleetlens.llm.text import utf8

#: Date stamped on captures whose time isn't known.
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
#: A new archive file is begun after this many bytes.
FILE_BYTES = 1 << 30
_CHUNK = 1 << 20
_ID = "urn:page:"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = (
    "url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, file string, offset long, length long"
)
_NAMES = [part.split()[0] for part in CAPTURE.split(", ")]
_KINDS = pa.schema([(n, pa.int64() if n in ("page_id", "refers_to", "payload_bytes", "offset", "length") else pa.string()) for n in _NAMES])


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file named by a URI, also one with a single slash."""
    return fs.FileSystem.from_uri(uri.removeprefix("file:") if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def url_key(url: str) -> str:
    """Sort key that puts captures of a site together: host parts from the top down, then the rest."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def _identifier(page_id: int | None) -> str:
    return f"<{_ID}{'' if page_id is None else page_id}>"


def _page_id(identifier: str | None) -> int | None:
    number = (identifier or "").strip("<>").removeprefix(_ID)
    return int(number) if number else None


def record(page_id: int | None, url: str, date: str, payload: bytes, refers_to: int | None = None) -> bytes:
    """One WARC record: a response, or a revisit that leaves the payload out."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if refers_to is not None else head + payload
    fields = {
        "WARC-Type": "revisit" if refers_to is not None else "response",
        "WARC-Record-ID": _identifier(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="".join(map(chr, range(33, 127)))),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": _identifier(refers_to), "WARC-Profile": _PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_records(stream: Any) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, length, header fields and block of every record of a gzipped archive, one at a time."""
    offset, data = 0, stream.read(_CHUNK)
    while data:
        unzip, parts, used = zlib.decompressobj(31), [], 0
        while True:
            parts.append(unzip.decompress(data))
            used += len(data) - len(unzip.unused_data)
            if unzip.eof:
                break
            data = stream.read(_CHUNK)
            if not data:
                raise ValueError(f"archive ends inside the record at byte {offset}")
        head, _, rest = b"".join(parts).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield offset, used, fields, rest[: int(fields["Content-Length"])]
        offset += used
        data = unzip.unused_data or stream.read(_CHUNK)


def captures(file: str, stream: Any) -> Iterator[tuple]:
    """One row of the ``CAPTURE`` columns for every record; a stored payload must match its digest."""
    for offset, length, fields, block in read_records(stream):
        head, _, payload = block.partition(b"\r\n\r\n")
        size = int(head.rpartition(b"Content-Length: ")[2])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        if fields["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
            raise ValueError(f"damaged record at byte {offset} of {file}")
        url = fields["WARC-Target-URI"]
        own, first = _page_id(fields["WARC-Record-ID"]), _page_id(fields.get("WARC-Refers-To"))
        yield url_key(url), fields["WARC-Date"], own, url, fields["WARC-Type"], first, size, digest, file, offset, length


class LoserTree:
    """Merges sorted runs: each inner node keeps the loser of its match, so the next item costs one
    match per level."""

    def __init__(self, runs: Iterable[Iterable[tuple]]) -> None:
        self.runs = [iter(r) for r in runs]
        self.heads = [next(r, None) for r in self.runs]
        size = len(self.runs)
        self.losers = [0] * size
        winners = [0] * size + list(range(size))
        for node in range(size - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self.losers[node] = (a, b) if self._first(a, b) else (b, a)
        self.winner = winners[1] if size > 1 else 0

    def _first(self, a: int, b: int) -> bool:
        """Whether run ``a`` has the smaller next item; finished runs come last."""
        x, y = self.heads[a], self.heads[b]
        return y is None or x is not None and (x, a) <= (y, b)

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (item := self.heads[self.winner]) is not None:
            yield item
            winner = self.winner
            self.heads[winner] = next(self.runs[winner], None)
            node = (winner + len(self.runs)) // 2
            while node:
                if self._first(self.losers[node], winner):
                    winner, self.losers[node] = self.losers[node], winner
                node //= 2
            self.winner = winner


class _Archive(NamedTuple):
    uri: str
    stream: Any


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = UNKNOWN_DATE) -> DataFrame:
    """Write every page (``page_id, url, html``) as a record of gzipped WARC files below ``folder``.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the smallest
    page_id is stored as response and the others as revisits of it. Null html is an empty payload,
    a null url an empty one. Returns the written files (``file``); files that a failed task left
    behind aren't among them. ``folder`` must be open to all executors through pyarrow.
    """
    payloads = pages.select(F.col("page_id").cast("long").alias("page_id"), F.coalesce("url", F.lit("")).alias("url"), utf8("html").alias("payload"))
    payloads = payloads.withColumn("digest", F.sha1("payload"))
    sized = payloads.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest")
    first = sized.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisits = sized.join(first, "digest").where("page_id > refers_to").distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        archive = None
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if archive is None:
                    name = f"captures-{uuid.uuid4().hex}.warc.gz"
                    archive = _Archive(f"{folder}/{name}", store.open_output_stream(f"{root}/{name}", compression=None))
                packer = zlib.compressobj(4, zlib.DEFLATED, 31)
                archive.stream.write(packer.compress(record(page_id, url, date, payload, refers_to)) + packer.flush())
                if archive.stream.tell() >= FILE_BYTES:
                    archive.stream.close()
                    yield pa.RecordBatch.from_pydict({"file": [archive.uri]})
                    archive = None
        if archive:
            archive.stream.close()
            yield pa.RecordBatch.from_pydict({"file": [archive.uri]})

    typed = payloads.join(revisits.hint("shuffle_hash"), ["page_id", "digest"], "left")
    return stage(typed.select("page_id", "url", "payload", "refers_to").mapInArrow(run, "file string"), "archives")


def capture_history(files: DataFrame) -> DataFrame:
    """Index archive files (column ``file``): all captures in order of URL key, time and page.

    Every file is read and checked by one task and becomes a sorted run. Runs are dealt out by key
    range and merged there. No files give no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column(0).to_pylist():
                store, path = _store(file)
                with store.open_input_stream(path, compression=None) as stream:
                    run = sorted(captures(file, stream), key=_order)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*run), _KINDS.types)], schema=_KINDS)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                runs.setdefault(row[8], []).append((_order(row), row))
        # A shuffle may hand over a run's blocks out of order; sorting is linear where it didn't.
        merged, part = LoserTree(sorted(run, key=lambda item: item[0]) for _, run in sorted(runs.items())), []
        runs = {}
        for _, row in merged:
            part.append(row)
            if len(part) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), _KINDS.types)], schema=_KINDS)
                part = []
        if part:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*part), _KINDS.types)], schema=_KINDS)

    runs = stage(files.repartition(max(1, files.count()), "file").mapInArrow(read, CAPTURE), "runs")
    return runs.repartitionByRange("url_key", "captured_at", "page_id", "file", "offset").mapInArrow(merge, CAPTURE)


def _order(row: tuple) -> tuple:
    """URL key, time, page (a missing one first), file and place in it."""
    return row[0].encode(), row[1], row[2] is not None, row[2] or 0, row[8], row[9]
