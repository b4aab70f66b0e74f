"""Web archives: what is written comes back, also through other readers, and damage is noticed."""

from __future__ import annotations

import gzip
import hashlib
import io
import os

import pytest

from postpulse.llm import warc

LONG = "<p>équal páge</p>" * 100
PAGES = [
    (1, "http://a/1", LONG), (7, "http://a/7", LONG), (7, "http://a/7", LONG), (None, None, LONG), (3, "http://a/3", LONG + "."),
    (4, "http://b/4\r\nX: y", "short"), (5, "http://b/5", "short"), (6, None, None), (8, "", ""), (9, "http://b/9", "\r\n\r\n" * 300_000),
]


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(*row, "x", "x") for row in PAGES]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string, payload string")


@pytest.fixture(scope="module")
def archived(spark, pages, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("archives") / "a")
    warc.use_archives(spark)
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    return folder


def test_pages_come_back_with_later_copies_as_their_originals(spark, archived):
    found = spark.read.format("warc").load(archived).collect()
    got = sorted((r.record_id, r.record_type, r.refers_to or "", r.payload_bytes, r.payload_digest, r.intact) for r in found)
    expected = []
    for page_id, _, html in PAGES:
        body = (html or "").encode()
        revisit = html == LONG and page_id != 7
        expected.append((
            f"urn:x-page:{'' if page_id is None else page_id}", "revisit" if revisit else "response",
            "urn:x-page:7" if revisit else "", len(body), hashlib.sha1(body).hexdigest(), True,
        ))
    assert got == sorted(expected)
    texts = {r.record_id: r.payload for r in found if r.record_type == "response"}
    assert texts["urn:x-page:9"].decode() == PAGES[-1][2] and texts["urn:x-page:7"].decode() == LONG
    assert all(r.payload is None for r in found if r.record_type == "revisit")
    assert {r.target_uri for r in found if r.record_id == "urn:x-page:4"} == {"http://b/4%0D%0AX: y"}


def test_a_second_write_adds_archives_and_empty_ones_add_nothing(spark, pages, scratch):
    for part in (pages.limit(0), pages, pages):
        warc.page_records(part).write.format("warc").mode("append").save(f"{scratch}/a")
    assert spark.read.format("warc").load(f"{scratch}/a").count() == 2 * len(PAGES)
    os.mkdir(f"{scratch}/none")
    assert spark.read.format("warc").load(f"{scratch}/none").count() == 0


def members(folder: str) -> bytes:
    names = sorted(n for n in os.listdir(folder) if n.endswith(".gz"))
    return b"".join(open(os.path.join(folder, n), "rb").read() for n in names)


def test_archives_are_plain_gzip(archived):
    text = gzip.decompress(members(archived))
    assert text.startswith(b"WARC/1.1\r\nWARC-Type: re") and text.count(b"WARC-Record-ID: <urn:x-page:") == len(PAGES)


def made(payload: bytes, **changes: str) -> bytes:
    """A hand-written record as another tool may store it, invented for the test."""
    fields = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:x:1>", "WARC-Date": "2026-01-02T03:04:05Z",
              "WARC-Block-Digest": "sha1:" + hashlib.sha1(payload).hexdigest(), "Content-Length": str(len(payload)), **changes}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(head.encode() + b"\r\n" + payload + b"\r\n\r\n")


def test_records_of_other_tools_and_changed_content():
    good, changed = made(b"abc"), made(b"abc", **{"WARC-Block-Digest": "sha1:" + "0" * 40})
    found = list(warc.records(io.BytesIO(good + changed + good)))
    assert [r["intact"] for r in found] == [True, False, True]
    assert [r["payload"] for r in found] == [b"abc"] * 3 and found[0]["record_type"] == "resource"


@pytest.mark.parametrize("archive", [
    made(b"abc")[:-9], made(b"abc", **{"Content-Length": "2"}), made(b"abc", **{"Content-Length": "30"}), gzip.compress(b"other\r\n\r\n"),
])
def test_broken_framing_is_an_error(archive):
    with pytest.raises(ValueError):
        list(warc.records(io.BytesIO(made(b"first") + archive)))
