"""Archived pages come back whole through the capture index."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pytest
from corpus_rows import ODD_TEXTS, prose

from slotwise.llm import web_archive
from slotwise.llm.web_archive import read_captures, write_archive

SCHEMA = "page_id long, url string, html string, key string"


@pytest.fixture(scope="module")
def rows():
    pages = [(i, f"https://Www.Site{i % 3}.example.org/{i % 5}?q=a b#top", t, "x") for i, t in enumerate(ODD_TEXTS)]
    pages += [(500 + i, "http://hot.example.org/", prose(i % 4, 50), "x") for i in range(60)]
    return [*pages, (7000, None, "no address", None), (7001, "not an address", "", None)]


@pytest.fixture(scope="module")
def archive(spark, rows, tmp_path_factory):
    folder = f"{tmp_path_factory.mktemp('web')}/archive"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(web_archive, "LINES_PER_BLOCK", 7)
        write_archive(spark.createDataFrame(rows, SCHEMA), folder)
    return folder


def test_round_trip(spark, rows, archive):
    pages = spark.createDataFrame(rows, SCHEMA)
    got = {r.record: r for r in read_captures(pages.union(pages), archive, id_col="page_id").collect()}
    assert len(got) == len(rows)
    holders = {}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        holder = holders.setdefault(payload, page_id)
        row = got[page_id]
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if holder == page_id else ("revisit", holder))
        assert row.payload == (payload if holder == page_id else None)


def test_all_captures_of_an_address(spark, archive):
    wanted = spark.createDataFrame([("http://HOT.example.org/#part",), ("http://missing.example.org/",)], "url string")
    assert {r.record for r in read_captures(wanted, archive).collect()} == set(range(500, 560))


def test_address_does_not_find_longer_ones(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archive, "BYTES_PER_TASK", 100)
    urls = ["http://a.org/x", "http://a.org/x y", "http://a.org/xy", "http://a.org/x%20y"]
    write_archive(spark.createDataFrame([(i, u, f"page {i}", "x") for i, u in enumerate(urls)], SCHEMA), f"{tmp_path}/a")
    found = lambda u: sorted(r.record for r in read_captures(spark.createDataFrame([(u,)], "url string"), f"{tmp_path}/a").collect())
    assert [found(u) for u in urls] == [[0], [1, 3], [2], [1, 3]]


def test_archives_are_plain_warc(archive):
    from pathlib import Path

    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(archive).glob("pages-*.warc.gz"))
    assert data.count(b"WARC/1.1\r\n") == len(ODD_TEXTS) + 62


def test_rows_without_id_and_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([(None, "http://a.example/", "same", "x")] * 2 + [(3, "http://a.example/", "same", "x")], SCHEMA)
    write_archive(pages, f"{tmp_path}/few")
    got = read_captures(pages, f"{tmp_path}/few", id_col="page_id").collect()
    assert sorted((str(r.record), r.record_type) for r in got) == [("3", "response"), ("None", "response"), ("None", "response")]
    write_archive(pages.limit(0), f"{tmp_path}/none")
    assert read_captures(pages, f"{tmp_path}/none").count() == 0
