"""Exact round trips through written archives."""

import base64
import hashlib

from convoy.llm import web_archive as wa

ODD = ["<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n", "", None, "same", "same", "\n", "x" * 300_000, "\r\n\r\n", "\u0000 \U0001f600"]


def test_round_trip(spark, tmp_path):
    rows = [(i, f"http://a/{i}", t, 0) for i, t in enumerate(ODD)] + [(3, "http://a/3", "same", 1), (None, None, "same", 2), (None, "a\r\nb: c", "lone", 3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload_digest int")
    got = wa.archive_pages(pages, str(tmp_path / "warc")).collect()
    first = {}
    for i, _, t, _ in rows:
        if i is not None:
            first.setdefault(t or "", i)
    want = []
    for i, url, t, _ in rows:
        data = (t or "").encode()
        again = first.get(t or "", i) != i
        want.append((i, (url or "").replace("\r", "").replace("\n", ""), len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                     "revisit" if again else "response", first.get(t or "") if again else None, None if again else t or ""))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_small_payloads_and_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")], "page_id long, url string, html string")
    got = {r.page_id: r.refers_to for r in wa.archive_pages(pages, str(tmp_path / "few"), least_bytes=3).collect()}
    assert got == {1: None, 2: None, 3: None, 4: 3}
    assert wa.archive_pages(pages.limit(0), str(tmp_path / "none")).count() == 0
