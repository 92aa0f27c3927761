"""Web archives: WARC records packaged in ZIP files, written and read by range.

An archive holds two stored members: the records, each compressed on its own, and a CDX index
of their places.  A reader finds both through the ZIP's central directory (ZIP64 where the
archive needs it) and then reads ranges of records straight from the archive, in parallel
and without unpacking it.  Archives of other writers are read alike, with several files of
records or indexes if they have them.  A payload that several pages share is written once, as the
response of one page; the others are revisits that refer to it.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.llm.tables import corpus_table
from shelfrank.sinks.workspace import run_folder

RECORDS, INDEX = "archive/data.warc.gz", "indexes/index.cdx"

# What a revisit record repeats: the payload with the same digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Records are read in ranges of about so many bytes.
RANGE_BYTES = 4 << 20

# Ranges per reading task, on average.
TASK_RANGES = 8


def _record(page_id: int, url: str | None, payload: bytes, owner: int | None, date: str) -> tuple[bytes, dict[str, str]]:
    """A compressed record and what the index says of it."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if owner is None else b"")
    address = None if url is None else quote(url, safe=":/?#[]@!$&()*+,;=~")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if owner is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        *([] if address is None else [f"WARC-Target-URI: {address}"]),
        f"WARC-Payload-Digest: {digest}",
        *([] if owner is None else [f"WARC-Refers-To: <urn:page:{owner}>", f"WARC-Profile: {SAME_PAYLOAD}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    record = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    squeeze = zlib.compressobj(1, wbits=31)
    mime = "text/html" if owner is None else "warc/revisit"
    return squeeze.compress(record) + squeeze.flush(), {"url": address or "", "digest": digest, "mime": mime, "status": "200"}


def _sort_key(address: str) -> str:
    """Where the index lists an address: the host's parts from the last to the first, then the path."""
    try:
        parts = urlsplit(address)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:  # not an address
        return quote(address.lower())
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}".lower()


def _index(places: list[dict[str, str]], date: str) -> str:
    time = re.sub(r"\D", "", date)
    return "".join(sorted(f"{_sort_key(p['url'])} {time} {json.dumps(p)}\n" for p in places))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id``, ``url``, ``html``); returns the archives' paths.

    Of pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest
    id is the response.  A null html is an empty payload.  Each task writes an archive of its
    own name, and only archives of finished tasks are listed, so a repeated task does no
    harm.  Rows without an id are left out; a row given twice is written twice.  All records
    are dated with the time of this call.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id is not null").select("page_id", "url", payload.alias("html"))
    pages = pages.withColumn("_digest", F.when(F.octet_length("html") >= least_bytes, F.sha1("html")))
    owners = (
        pages.where("_digest is not null")
        .groupBy(F.col("_digest").alias("_same"))
        .agg(F.max("page_id").alias("_owner"), F.count(F.lit(1)).alias("_copies"))
        .where("_copies > 1")
        .drop("_copies")
    )

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        store, place = fs.FileSystem.from_uri(folder)
        store.create_dir(place, recursive=True)
        name, places, at = f"{uuid.uuid4().hex}.wacz", [], 0
        with store.open_output_stream(f"{place}/{name}") as out, zipfile.ZipFile(out, "w") as archive:
            with archive.open(RECORDS, "w", force_zip64=True) as records:
                for batch in batches:
                    for page_id, url, html, owner in zip(
                        batch["page_id"], batch["url"], batch["html"], batch["_owner"], strict=True
                    ):
                        owner = None if pd.isna(owner) or int(owner) == page_id else int(owner)
                        record, entry = _record(page_id, url, html.encode("utf-8"), owner, date)
                        records.write(record)
                        place_of = {"offset": str(at), "length": str(len(record)), "filename": RECORDS.rsplit("/", 1)[1]}
                        places.append(entry | place_of)
                        at += len(record)
            archive.writestr(INDEX, _index(places, date))
        yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    owned = pages.join(owners, F.col("_digest") == F.col("_same"), "left")
    # the owner travels as text: a nullable long would become a float in pandas
    return owned.select("page_id", "url", "html", F.col("_owner").cast("string")).mapInPandas(
        write, "path string"
    ).checkpoint()


def _end_of_directory(file, size: int) -> tuple[int, int]:
    """Place and size of a ZIP's central directory."""
    file.seek(max(0, size - 65_557))
    tail = file.read(65_557)
    at = tail.rindex(b"PK\x05\x06")
    length, place = struct.unpack_from("<II", tail, at + 12)
    if 0xFFFFFFFF in (length, place) or tail[at + 10 : at + 12] == b"\xff\xff":
        (end64,) = struct.unpack_from("<Q", tail, tail.rindex(b"PK\x06\x07", 0, at) + 8)
        file.seek(end64)
        length, place = struct.unpack_from("<QQ", file.read(56), 40)
    return place, length


def stored_members(file, size: int) -> dict[str, tuple[int, int]]:
    """Place and size of the data of each member that a ZIP file stores uncompressed."""
    place, length = _end_of_directory(file, size)
    file.seek(place)
    directory, at, found = file.read(length), 0, {}
    while at < len(directory):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full = struct.unpack_from("<II", directory, at + 20)
        name_size, extra_size, comment_size = struct.unpack_from("<HHH", directory, at + 28)
        header = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:  # the ZIP64 field holds those numbers that don't fit above, in this order
            kind, field_size = struct.unpack_from("<HH", extra)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{field_size // 8}Q", extra, 4))
                full, packed, header = (next(wide) if x == 0xFFFFFFFF else x for x in (full, packed, header))
            extra = extra[4 + field_size :]
        if method == zipfile.ZIP_STORED:
            file.seek(header + 26)
            local_name, local_extra = struct.unpack("<HH", file.read(4))
            found[name] = header + 30 + local_name + local_extra, packed
        at += 46 + name_size + extra_size + comment_size
    return found


def _places(file, members: dict[str, tuple[int, int]]) -> dict[str, list[tuple[int, int]]]:
    """Offsets and lengths of the records in each member, by the archive's indexes, in the order of the file."""
    found: dict[str, set[tuple[int, int]]] = {}
    for name, (at, size) in members.items():
        if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", name):
            file.seek(at)
            index = file.read(size)
            for line in (gzip.decompress(index) if name.endswith(".gz") else index).splitlines():
                if b"{" in line:  # other lines are headers
                    entry = json.loads(line[line.index(b"{") :])
                    found.setdefault(f"archive/{entry['filename']}", set()).add((int(entry["offset"]), int(entry["length"])))
    return {name: sorted(places) for name, places in found.items() if name in members}


def _records(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Fields, with names in lower case, and block of each record."""
    while data:
        member = zlib.decompressobj(wbits=31)
        record = member.decompress(data) + member.flush()
        data = member.unused_data
        head, _, rest = record.partition(b"\r\n\r\n")
        lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
        fields = {name.lower(): value.strip() for name, _, value in lines}
        yield fields, rest[: int(fields["content-length"])]


def _page(record_id: str | None) -> str | None:
    """The page id in a record's id, as text; null for records of other writers."""
    match = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return match and match[1]


def _row(fields: dict[str, str], block: bytes) -> tuple:
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, url = fields["warc-type"], fields.get("warc-target-uri")
    stated = re.search(rb"(?i)\ncontent-length: *(\d+)", http)
    digest = fields.get("warc-payload-digest")
    if kind == "response":
        size = len(payload)
        digest = digest or "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size = int(stated[1]) if stated else None
    return (
        _page(fields.get("warc-record-id")),
        None if url is None else unquote(url),
        kind,
        _page(fields.get("warc-refers-to")),
        None if size is None else str(size),
        digest and digest.removeprefix("sha1:"),
        fields.get("warc-record-id"),
        payload if kind == "response" else None,
    )


def read_archives(archives: DataFrame) -> DataFrame:
    """The responses and revisits in the archives at ``path``.

    Columns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``record_id``, and ``payload`` (null for revisits).
    Records that :func:`write_archives` hasn't written have neither ``page_id`` nor ``refers_to``, and
    their revisits have no ``payload_bytes`` if they don't state it.  Payloads are as they were sent.
    """

    def locate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for path in batch["path"]:
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    members = stored_members(file, file.size())
                    files = _places(file, members)
                ranges: dict[tuple[str, int], list[tuple[int, int]]] = {}
                for name, places in files.items():
                    for offset, length in places:
                        ranges.setdefault((name, offset // RANGE_BYTES), []).append((offset, length))
                rows = [(path, members[name][0] + r[0][0], r[-1][0] + r[-1][1] - r[0][0]) for (name, _), r in ranges.items()]
                yield pd.DataFrame(rows, columns=["path", "at", "size"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for batch in batches:
            for path, at, size in zip(batch["path"], batch["at"], batch["size"], strict=True):
                store, place = fs.FileSystem.from_uri(path)
                with store.open_input_file(place) as file:
                    file.seek(at)
                    data = file.read(size)
                rows = [_row(*record) for record in _records(data) if record[0]["warc-type"] in ("response", "revisit")]
                yield pd.DataFrame(rows, columns=columns)

    # numbers travel as text: a nullable long would become a float in pandas
    numbers = ["page_id", "refers_to", "payload_bytes"]
    columns = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "record_id", "payload"]
    # the few bytes that name a range stand for megabytes, so the number of tasks is set here
    ranges = archives.mapInPandas(locate, "path string, at long, size long")
    ranges = ranges.repartition(1 + ranges.count() // TASK_RANGES, "path", "at")
    records = ranges.mapInPandas(read, ", ".join(f"{c} {'binary' if c == 'payload' else 'string'}" for c in columns))
    return records.withColumns({c: F.col(c).cast("long") for c in numbers})


def page_archive_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in the session's shared folder, then list the records that the archives hold."""
    written = write_archives(corpus_table(spark, data_dir, "pages"), f"{run_folder(spark, 'archives')}")
    return read_archives(written).drop("payload", "record_id")
