"""Archives written, normalised and read back; all pages are made up for the test."""

import gzip
import hashlib
from base64 import b32encode
from pathlib import Path

import pytest

from blockwise.llm import warc

PAGES = [
    (1, "http://a.example/", "<p>same</p>"), (2, None, "<p>same</p>"), (7, "http://b.example/\r\nX: y", "<p>same</p>"),
    (3, "u", ""), (4, "u", None), (5, "u", "WARC/1.1\r\n\r\n\r\n\r\nÉ\n"), (6, "u", "long " * 700_000), (None, "u", "no id"),
]


def test_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "_CHUNK", 64)
    frame = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    raw, normal = f"file://{tmp_path}/raw", f"file://{tmp_path}/normal"
    warc.write_archives(frame, raw)
    assert sum(r.records for r in warc.normalise_archives(spark, raw, normal).collect()) == len(PAGES)
    got = {r.page_id: r for r in warc.read_archives(spark, normal).collect()}
    holder = {1: 7, 2: 7, 3: 4}
    for page_id, _, html in PAGES:
        data, r = (html or "").encode(), got[page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(data), b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", holder[page_id]) if page_id in holder else ("response", None))
        assert bytes(r.payload) == (b"" if page_id in holder else data)
    # the new files hold what the old ones held, and each member stands alone
    old = sorted(gzip.decompress(p.read_bytes()) for p in Path(tmp_path, "raw").glob("*.gz"))
    assert old == sorted(gzip.decompress(p.read_bytes()) for p in Path(tmp_path, "normal").glob("*.warc.gz"))
    for index in Path(tmp_path, "normal").glob("*.index"):
        data = index.with_suffix("").read_bytes()
        spans = [tuple(map(int, line.split())) for line in index.read_text().splitlines()]
        assert sum(n for _, n in spans) == len(data)
        assert all(gzip.decompress(data[a : a + n]).startswith(b"WARC/1.1\r\n") for a, n in spans)


def test_empty_table(spark):
    assert warc.archive_round_trip(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_cut_off_archive_is_an_error():
    import io

    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc")))
