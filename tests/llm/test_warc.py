from __future__ import annotations

import hashlib
import io
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from phrasescope.llm import warc

HTML = [None, "", "short", "short", "é" * 60, "é" * 60, "x\r\n\r\ny" * 40, "WARC/1.1\r\n" * 30, "é" * 60, "z" * 3_000_000, "q" * 99, "q" * 99]


def test_pages_read_back_from_the_bundles(spark, scratch):
    rows = [(100 - i, f"http://x.org/{i} \n", h) for i, h in enumerate(HTML)] + [(500, None, "é" * 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("clash"))
    folder = f"{scratch}/bundles"
    index = warc.write_bundles(pages.repartition(3), folder)
    found = {r.page_id: r for r in warc.read_bundles(index, folder).collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        r, payload = found[page_id], (html or "").encode()
        first = min(i for i, _, h in rows if (h or "") == (html or ""))
        again = len(payload) >= 100 and first != page_id
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", first) if again else ("response", None))
        assert r.html == (None if again else html or "")
    raw = b"".join(zstandard.ZstdDecompressor().stream_reader(io.BytesIO(p.read_bytes()), read_across_frames=True).read()
                   for p in Path(folder).glob("*.warc.zst"))
    assert raw.count(b"WARC-Record-ID") == len(rows)


def test_damaged_payload_is_an_error():
    payload = b"<p>some page</p>"
    data = warc.record(7, "http://x.org/", payload, hashlib.sha256(payload).hexdigest(), None, "1970-01-01T00:00:00Z")
    assert warc.parse_record(data)["payload_bytes"] == len(payload)
    with pytest.raises(ValueError, match="page 7"):
        warc.parse_record(data.replace(b"some", b"same"))  # damaged on purpose for the test


def test_no_pages(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_bundles(warc.write_bundles(none, f"{scratch}/none"), f"{scratch}/none").count() == 0
