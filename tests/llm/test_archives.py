"""Archives hold every page once, whatever the partitioning, and read back."""

from __future__ import annotations

import base64
import gzip
import hashlib
from pathlib import Path

import pytest

from spendscope.llm import archives

PAGES = "page_id long, url string, html string, digest string, shard string, size string"


def _pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "x", "x", "x") for i, url, html in rows], PAGES)


def _rows():
    own = [(i, f"http://made.up/{i % 7}/ä b\r\nX: {i}", f"<p>page {i}</p>" * (i % 50)) for i in range(300)]
    copies = [(1000 + i, None, "<p>copy\r\n\r\nof one page</p>") for i in range(900)]
    return own + copies + [(5000, "http://made.up/", None), (5001, "u", ""), (5002, "u", "é" * 1_000_000)]


def _expected(rows, least_bytes=0):
    first = {}
    for page_id, _, html in rows:
        first[html or ""] = min(page_id, first.get(html or "", page_id))
    out = {}
    for page_id, _, html in rows:
        raw = (html or "").encode()
        again = first[html or ""] != page_id and len(raw) >= least_bytes
        out[page_id] = (
            len(raw),
            base64.b32encode(hashlib.sha1(raw).digest()).decode(),
            "revisit" if again else "response",
            first[html or ""] if again else None,
        )
    return out


def _files(folder):
    return {path.name: path.read_bytes() for path in Path(folder).glob("*.warc.gz")}


@pytest.mark.parametrize("least_bytes", [0, 100])
def test_pages_read_back(spark, tmp_path, least_bytes):
    rows, folder = _rows(), f"file://{tmp_path}/archive"
    listed = archives.write_archives(_pages(spark, rows), folder, least_bytes, file_bytes=5000, least_shards=5)
    assert {r.name: r.bytes for r in listed.collect()} == {n: len(b) for n, b in _files(tmp_path / "archive").items()}
    found = archives.read_archives(spark, folder, with_payload=True).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found} == _expected(rows, least_bytes)
    assert len(found) == len(rows) == sum(r.records for r in listed.collect())
    texts = {page_id: html or "" for page_id, _, html in rows}
    assert all(r.payload.decode() == texts[r.page_id] for r in found if r.record_type == "response")
    # Copies beyond a thousandth of the pages are spread over the shards.
    assert not (tmp_path / "archive" / "_temporary").exists()


def test_files_do_not_depend_on_partitions(spark, tmp_path):
    pages = _pages(spark, _rows())
    for name, dealt in (("a", pages.repartition(7)), ("b", pages.orderBy("html").coalesce(2))):
        archives.write_archives(dealt, str(tmp_path / name), file_bytes=3000, least_shards=4)
    assert _files(tmp_path / "a") == _files(tmp_path / "b")
    assert len(_files(tmp_path / "a")) > 4


def test_small_groups_and_repeated_rows(spark, tmp_path):
    # Made up: ids that repeat or are missing.
    rows = [(i, "u", f"text {i // 2}") for i in range(4000)] + [(7, "u", "text 3"), (None, "u", "text 3"), (None, None, None)]
    folder = str(tmp_path / "archive")
    archives.write_archives(_pages(spark, rows), folder, least_shards=3)
    found = archives.read_archives(spark, folder)
    assert found.count() == len(rows)
    assert found.filter("record_type = 'response'").count() == 2001
    assert sorted(r.refers_to for r in found.filter("page_id is null and refers_to is not null").collect()) == [6]
    ids = [
        line for raw in _files(folder).values() for line in gzip.decompress(raw).split(b"\r\n") if line.startswith(b"WARC-Record-ID")
    ]
    assert len(set(ids)) == len(ids) == len(rows)


def test_damage_is_noticed(spark, tmp_path):
    folder = tmp_path / "archive"
    archives.write_archives(_pages(spark, [(1, "u", "some text")]), str(folder), least_shards=1)
    (path,) = folder.glob("*.warc.gz")
    path.write_bytes(gzip.compress(gzip.decompress(path.read_bytes()).replace(b"some text", b"same text")))
    with pytest.raises(Exception, match="does not have its payload"):
        archives.read_archives(spark, str(folder)).collect()


def test_no_pages(spark, tmp_path):
    assert archives.write_archives(_pages(spark, []), str(tmp_path / "archive")).count() == 0
    assert archives.read_archives(spark, str(tmp_path / "archive")).count() == 0
