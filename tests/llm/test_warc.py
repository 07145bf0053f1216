"""Archives: every page comes back as written, and equal payloads are stored once."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from playlake.llm import queries, warc
from tests.conftest import data_dir

# Made-up payloads, some of which look like archive records.
FAKE = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\nWARC-Warcinfo-ID: <urn:uuid:0>\r\n"
PAYLOADS = [None, "", "short", "short", FAKE, FAKE * 20, FAKE * 20, "é" * 500, "é" * 500, "y" * 999, "y" * 999, "\r\n\r\n", "end\r\n\r\n" * 300, *["copy " * 300] * 40]


def test_round_trip(spark, scratch):
    rows = [(i, f"http://example.org/{i}\r\nx: y", p, "z") for i, p in enumerate(PAYLOADS)]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, payload string, spread string"), f"{scratch}/a")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/a").collect()}
    assert len(found) == len(rows)
    last = {p: i for i, p in enumerate(PAYLOADS) if p is not None and len(p.encode()) >= 1000}
    for i, url, payload, _ in rows:
        r, data = found[i], (payload or "").encode()
        assert r.url == url.replace("\r", "%0D").replace("\n", "%0A")
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        original = last.get(payload, i)
        assert (r.record_type, r.refers_to) == (("response", None) if original == i else ("revisit", original))
        assert r.payload == ((payload or "") if original == i else None)


def test_empty_and_null_ids(spark, scratch):
    df = spark.createDataFrame([(None, None, "q" * 2000), (None, None, "q" * 2000)], "page_id long, url string, payload string")
    warc.write_archives(df.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0
    warc.write_archives(df, f"{scratch}/nulls")
    assert [(r.page_id, r.record_type) for r in warc.read_archives(spark, f"{scratch}/nulls").collect()] == [(None, "response")] * 2


def test_pages_table(spark):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{data_dir('odd')}/pages.parquet").collect()}
    groups = defaultdict(list)
    for i, data in pages.items():
        groups[data].append(i)
    for r in (rows := queries.archived_pages(spark, data_dir("odd")).collect()):
        data = pages[r.page_id]
        best = max(groups[data]) if len(data) >= 1000 else r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
        assert (r.record_type, r.refers_to) == (("response", None) if best == r.page_id else ("revisit", best))
    assert len(rows) == len(pages)
