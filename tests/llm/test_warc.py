import base64
import gzip
import hashlib
import json
import random
import zipfile

import pytest
from made_up import prose

from shelfrank.llm import warc
from shelfrank.sinks.workspace import run_folder

PAGES = "page_id long, url string, html string"


def expected(pages, least=0):
    out = {}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        same = [p for p, _, h in pages if (h or "") == (html or "")]
        owner = max(same) if len(payload) >= least else page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind = ("response", None) if owner == page_id else ("revisit", owner)
        out[page_id] = len(payload), digest, *kind
    return out


@pytest.mark.parametrize("least", [0, 8])
def test_pages_come_back_from_the_archives(spark, least):
    rng = random.Random(6)
    texts = [prose(rng, rng.randrange(40), 5) for _ in range(60)] + [None, "", "é\r\n\r\nWARC/1.1\r\n", "x" * 9_000_000]
    urls = [None, "", "http://a.example/ä?q=%41 b\r\nX: y", "https://b.example/"]  # made up, some malformed
    pages = [(i, rng.choice(urls), rng.choice(texts)) for i in range(300)] + [(2**53 + 1, None, "x" * 9_000_000)]
    table = spark.createDataFrame(pages, PAGES).repartition(3)
    archives = warc.write_archives(table, run_folder(spark, "test"), least)
    rows = warc.read_archives(archives).collect()
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows}
    assert len(rows) == len(pages) and found == expected(pages, least)
    assert {r.page_id: r.url for r in rows} == {p: u for p, u, _ in pages}
    html = {p: (h or "").encode() for p, _, h in pages}
    assert all(bytes(r.payload) == html[r.page_id] for r in rows if r.record_type == "response")


def test_no_pages_and_pages_without_id(spark):
    for rows in ([], [(None, "u", "x")]):
        archives = warc.write_archives(spark.createDataFrame(rows, PAGES), run_folder(spark, "test"))
        assert warc.read_archives(archives).count() == 0


@pytest.mark.parametrize("wide", [False, True])
def test_members_are_found_through_the_directory(tmp_path, monkeypatch, wide):
    if wide:  # small limits make zipfile write the ZIP64 forms
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("first", b"a" * 500)
        archive.writestr("packed", b"b" * 500, zipfile.ZIP_DEFLATED)
        archive.writestr("last", b"c" * 300)
        archive.comment = b"a comment"
    with path.open("rb") as file:
        members = warc.stored_members(file, path.stat().st_size)
        assert members.keys() == {"first", "last"}
        for name, content in (("first", b"a" * 500), ("last", b"c" * 300)):
            at, size = members[name]
            file.seek(at)
            assert file.read(size) == content


def test_records_have_the_fields_that_the_format_requires(spark):
    table = spark.createDataFrame([(1, "http://a.example/", "x"), (2, "http://[", "x")], PAGES)  # made up, one malformed
    path = warc.write_archives(table.coalesce(1), run_folder(spark, "test")).first().path
    with zipfile.ZipFile(path.removeprefix("file:")) as archive:
        text = gzip.decompress(archive.read(warc.RECORDS)).decode()
        index = archive.read(warc.INDEX).decode().splitlines()
    for record in text.split("WARC/1.1\r\n")[1:]:
        fields = dict(line.split(": ", 1) for line in record.split("\r\n\r\n")[0].split("\r\n"))
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= fields.keys()
        assert ("WARC-Profile" in fields) == (fields["WARC-Type"] == "revisit")
    assert len(index) == 2 and index == sorted(index) and any(line.startswith("example,a)/ 20") for line in index)


@pytest.mark.parametrize("index_name", ["indexes/index.cdx", "indexes/index.cdx.gz"])
def test_archives_of_other_writers_are_read(spark, tmp_path, index_name):
    # a made-up crawl: two files of records, one of which starts with a description of the crawl
    def record(kind, block, *fields):
        head = ["WARC/1.0", f"WARC-Type: {kind}", "WARC-Record-ID: <urn:uuid:1>", "WARC-Date: 2026-01-01T00:00:00Z", *fields]
        return gzip.compress("\r\n".join([*head, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n")

    page = record("response", b"HTTP/1.1 200 OK\r\ncontent-type: text/html\r\n\r\nhello", "WARC-Target-URI: http://b.example/")
    again = record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", "WARC-Payload-Digest: sha1:ABC", "warc-target-uri: http://b.example/2")
    about, lines = record("warcinfo", b"software: none"), ["!meta made up"]
    with zipfile.ZipFile(tmp_path / "crawl.wacz", "w") as archive:
        archive.writestr("archive/a.warc.gz", about + page + about + page)
        archive.writestr("archive/b.warc.gz", again)
        for name, at, size in [("b", 0, len(again)), ("a", 2 * len(about) + len(page), len(page)), ("a", len(about), len(page))]:
            lines.append("example,b)/ 20260101000000 " + json.dumps({"offset": at, "length": str(size), "filename": f"{name}.warc.gz"}))
        index = "\n".join(lines).encode()
        archive.writestr(index_name, gzip.compress(index) if index_name.endswith("gz") else index)
        archive.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
    found = warc.read_archives(spark.createDataFrame([(str(tmp_path / "crawl.wacz"),)], "path string")).collect()
    digest = base64.b32encode(hashlib.sha1(b"hello").digest()).decode()
    response = (None, "http://b.example/", "response", None, 5, digest, "<urn:uuid:1>", b"hello")
    revisit = (None, "http://b.example/2", "revisit", None, None, "ABC", "<urn:uuid:1>", None)
    assert sorted(map(tuple, found), key=str) == sorted([response, response, revisit], key=str)
