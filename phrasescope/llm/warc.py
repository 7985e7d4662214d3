"""Web pages in seekable, Zstandard-compressed WARC bundles.

Each task writes bundles of its own. A bundle is a row of independent Zstandard
frames with some records each, and ends with a seek table in a skippable frame,
as in the public seekable format: any Zstandard reader can read the whole file,
and a single record is reached by decompressing one frame. The index maps a
page to its bundle, frame and place in the frame.

Pages with equal payloads are stored once; the others are revisit records that
refer to the first.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasescope.session import fresh_dir, stored

#: Shorter payloads are stored each time.
MIN_SHARED_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 30
#: Numbers of the seekable format: a skippable frame's, and the seek table's at the very end.
SKIPPABLE, SEEK_TABLE = 0x184D2A5E, 0x8F92EAB1
INDEX = "page_id long, bundle string, frame_start long, frame_bytes long, record_start long, record_bytes long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, html string"


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit record that has the HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    address = "".join(c if c > " " and c != "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {address}", f"WARC-Payload-Digest: sha256:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of RECORDS that a stored record holds; a revisit has no html.

    Digest and length of a response are computed from its payload; a record whose header says otherwise is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"

    def number(name: str) -> int:
        return int(fields[name].removeprefix("<urn:page:").removesuffix(">"))

    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    size = int(http.decode().rpartition("Content-Length: ")[2])
    if not revisit:
        stated, (digest, size) = (digest, size), (hashlib.sha256(payload).hexdigest(), len(payload))
        if stated != (digest, size):
            raise ValueError(f"damaged payload of page {number('WARC-Record-ID')}: {size} bytes with digest {digest}, "
                             f"but the header states {stated[1]} bytes with digest {stated[0]}")
    return {"page_id": number("WARC-Record-ID"), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To") if revisit else None,
            "payload_digest": digest, "payload_bytes": size,
            "html": None if revisit else payload.decode()}


class Bundle:
    """Writes records into frames and the seek table at the end."""

    def __init__(self, folder: str):
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.name = f"{uuid.uuid4().hex}.warc.zst"  # a task that runs again leaves the files of a lost one alone
        self.out = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.at, self.frames, self.open, self.size = 0, [], [], 0

    def add(self, page_id: int, data: bytes) -> list[tuple]:
        self.open.append((page_id, self.size, data))
        self.size += len(data)
        return self.flush() if self.size >= FRAME_BYTES else []

    def flush(self) -> list[tuple]:
        """Write the open frame; returns its rows of the index."""
        if not self.open:
            return []
        frame = zstandard.ZstdCompressor(level=3).compress(b"".join(data for _, _, data in self.open))
        self.out.write(frame)
        rows = [(page, self.name, self.at, len(frame), start, len(data)) for page, start, data in self.open]
        self.frames.append((len(frame), self.size))
        self.at, self.open, self.size = self.at + len(frame), [], 0
        return rows

    def close(self) -> list[tuple]:
        rows = self.flush()
        table = b"".join(struct.pack("<II", *f) for f in self.frames) + struct.pack("<IBI", len(self.frames), 0, SEEK_TABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()
        return rows


def _batch(rows: list, schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], names=[n for n, _ in fields])


def _write(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundle = None
        for batch in batches:
            rows = []
            for page in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "first"))):
                page_id, url, html, digest, first = (x.as_py() for x in page)
                bundle = bundle or Bundle(folder)
                rows += bundle.add(page_id, record(page_id, url, html.encode(), digest, first, date))
                if bundle.at >= BUNDLE_BYTES:
                    rows += bundle.close()
                    bundle = None
            yield _batch(rows, INDEX)
        if bundle:
            yield _batch(bundle.close(), INDEX)

    return write


def write_bundles(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each page below ``folder`` and return the index.

    ``folder`` is a path or URI that all executors reach. Of pages with equal payloads of at least MIN_SHARED_BYTES, the
    smallest page_id is the response; rows that repeat it are responses too. A null html is an empty payload, a null url
    an empty address. Further columns are ignored."""
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), html.alias("html"),
                        F.sha2(html, 256).alias("digest"))
    large = rows.where(F.octet_length("html") >= MIN_SHARED_BYTES).select("page_id", "digest")
    firsts = large.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last")).where("first < last")
    revisits = stored(large.join(firsts, "digest").where("page_id > first").select("page_id", "digest", "first").distinct(),
                      "revisits")
    return stored(rows.join(revisits, ["page_id", "digest"], "left").mapInArrow(_write(folder, date), INDEX), "warc-index")


def _read(folder: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = pyarrow.fs.FileSystem.from_uri(folder)
        at, frame = None, b""
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                if at != (r["bundle"], r["frame_start"]):
                    at = r["bundle"], r["frame_start"]
                    with files.open_input_file(f"{path}/{r['bundle']}") as source:
                        source.seek(r["frame_start"])
                        frame = zstandard.ZstdDecompressor().decompress(source.read(r["frame_bytes"]))
                found = parse_record(frame[r["record_start"]:r["record_start"] + r["record_bytes"]])
                rows.append(tuple(found[f.split()[0]] for f in RECORDS.split(", ")))
            yield _batch(rows, RECORDS)

    return read


def read_bundles(index: DataFrame, folder: str) -> DataFrame:
    """The records of an index, or of any part of it. Rows of one frame that follow each other cost one seek."""
    return index.mapInArrow(_read(folder), RECORDS)


def archive_pages(spark, folder: str) -> DataFrame:
    """Archive every stored page and report what the archives hold."""
    archive = fresh_dir(spark, "warc")
    index = write_bundles(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    return read_bundles(index, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
