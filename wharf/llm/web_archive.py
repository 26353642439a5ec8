"""Web pages as WARC records in ZIP packages, written and read by Spark tasks.

A package has two stored members: ``archive/data.warc.gz``, where every record is
compressed on its own, and ``indexes/index.cdx``, with a line per record that
gives its page, place and length. A reader fetches just the records it wants.
Of pages with equal content only one is kept in full; the others refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wharf.llm.storage import locate, new_file
from wharf.llm.zip_reader import ZipArchive
from wharf.session import new_work_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PACKAGE_BYTES = 32_000_000
BLOCK_BYTES = 4_000_000
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Record:
    """A page as its record tells it; ``payload`` is None for a revisit."""

    page_id: int | None
    url: str | None
    kind: str
    digest: str
    payload_bytes: int
    payload: bytes | None
    refers_to: int | None


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_number(name: str) -> int | None:
    number = name.removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def to_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str = UNKNOWN_DATE) -> bytes:
    """One compressed WARC record: a response, or a revisit without content if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    head = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": page_name(page_id), "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head |= {"WARC-Refers-To": page_name(refers_to), "WARC-Profile": SAME_PAYLOAD}
    head |= {"WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http; msgtype=response",
             "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return zlib.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 1, 31)


def fields(head: bytes) -> dict[str, str]:
    """Header lines by lower-case name; the first line is left out."""
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def from_record(data: bytes) -> Record:
    """Parse one compressed record; content that doesn't match its digest is an error."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[:int(warc["content-length"])].partition(b"\r\n\r\n")
    told, revisit = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"] == "revisit"
    if not revisit and digest(payload) != told:
        raise ValueError(f"the content of {warc['warc-record-id']} doesn't match its digest")
    return Record(page_number(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"], told,
                  int(fields(http)["content-length"]) if revisit else len(payload), None if revisit else payload,
                  page_number(warc["warc-refers-to"]) if revisit else None)


def write_package(uri: str, records: list[tuple[int | None, bytes]]) -> None:
    """Write records, each with its page's id, as one package."""
    at, lines = 0, []
    for page_id, data in records:
        lines.append(f"{'-' if page_id is None else page_id} {at} {len(data)}\n")
        at += len(data)
    store, path = locate(uri)
    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVE, "w", force_zip64=True) as member:
            for _, data in records:
                member.write(data)
        package.writestr(INDEX, "".join(lines))


def read_index(package: ZipArchive) -> list[tuple[int | None, int, int]]:
    """Page, place and length of each record, in the order they are stored."""
    rows = [line.split() for line in package.read(INDEX).decode().splitlines()]
    return [(None if page == "-" else int(page), int(at), int(size)) for page, at, size in rows]


def read_page(package: ZipArchive, page_id: int) -> Record | None:
    """The record of one page, found by the index and read alone."""
    place = next(((at, size) for page, at, size in read_index(package) if page == page_id), None)
    return from_record(package.read(ARCHIVE, *place)) if place else None


def raw_records(package: ZipArchive) -> Iterator[tuple[int | None, bytes]]:
    """Each record as stored, with its page's id; neighbours are fetched together, a bounded number of bytes at a time."""
    block, start = b"", 0
    for page_id, at, size in read_index(package):
        if at + size > start + len(block):
            start, block = at, package.read(ARCHIVE, at, max(size, BLOCK_BYTES))
        yield page_id, block[at - start:at - start + size]


def read_package(uri: str) -> Iterator[Record]:
    """All records of a package, in the order they are stored."""
    with ZipArchive(uri) as package:
        for _, data in raw_records(package):
            yield from_record(data)


def refer(uri: str, target: str, refers_to: dict[int, int]) -> None:
    """Copy a package to ``target``; records whose number is in ``refers_to`` become revisits of the page given there."""
    with ZipArchive(uri) as package:
        records = list(raw_records(package))
    for number, page_id in refers_to.items():
        full = from_record(records[number][1])
        records[number] = full.page_id, to_record(full.page_id, full.url, full.payload, page_id)
    write_package(target, records)


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write every row of ``pages`` in full; returns a row per record: its package, number in it, page, digest and size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, told, size = [], [], 0

        def flush() -> pa.RecordBatch:
            path = new_file(folder, ".wacz")
            write_package(path, held)
            page_ids, digests, lengths = zip(*told)
            return pa.RecordBatch.from_pydict({
                "path": [path] * len(held), "number": pa.array(range(len(held)), pa.int32()), "page_id": pa.array(page_ids, pa.int64()),
                "digest": digests, "payload_bytes": pa.array(lengths, pa.int64())})

        for batch in batches:
            for page_id, url, html in zip(*(c.to_pylist() for c in batch.columns)):
                payload = (html or "").encode()
                held.append((page_id, to_record(page_id, url, payload, None)))
                told.append((page_id, digest(payload), len(payload)))
                size += len(held[-1][1])
                if size >= PACKAGE_BYTES:
                    yield flush()
                    held, told, size = [], [], 0
        if held:
            yield flush()

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "path string, number int, page_id long, digest string, payload_bytes long")


def repeats(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``path``, ``number`` and ``refers_to`` of records whose content a page with a larger id has too.

    An id may occur with several contents, which the digest tells apart. Content
    of under ``least_bytes`` bytes isn't compared.
    """
    known = records.where(F.col("payload_bytes") >= least_bytes)
    shared = known.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    return known.join(shared, "digest").where("page_id < refers_to").select("path", "number", "refers_to")


def write_archive(spark: SparkSession, pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``); returns the packages' ``path``.

    Pages are read once and never shuffled: all go to packages in ``{folder}/full``,
    repeats are found among the records' digests, and only packages that hold some
    are copied, to ``{folder}/packages``, with a revisit in place of each repeat.

    Null html is empty content. Rows with equal id and content are all responses,
    as are rows without an id. Only the packages listed count: a task that was
    repeated may leave others.
    """

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                path = row["path"]
                if row["repeats"]:
                    path = new_file(f"{folder}/packages", ".wacz")
                    refer(row["path"], path, {r["number"]: r["refers_to"] for r in row["repeats"]})
                yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([row["records"]], pa.int64())})

    write_pages(pages, f"{folder}/full").write.parquet(f"{folder}/records")
    records = spark.read.parquet(f"{folder}/records")
    # a package's records are bounded by its size, and so are its repeats
    repeated = repeats(records, least_bytes).groupBy("path").agg(F.collect_list(F.struct("number", "refers_to")).alias("repeats"))
    packages = records.groupBy("path").agg(F.count("*").alias("records"))
    packages.join(repeated, "path", "left").repartition(max(1, packages.count())) \
        .mapInArrow(shorten, "path string, records long").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_archive(packages: DataFrame) -> DataFrame:
    """A row per record in the packages: page, size and digest of its content, record type and the page it refers to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = [(r.page_id, r.payload_bytes, r.digest, r.kind, r.refers_to) for r in read_package(path)]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    return packages.select("path").repartition(max(1, packages.count())).mapInArrow(
        run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Write all pages to packages in the session's shared folder and report on them from those packages."""
    return read_archive(write_archive(spark, pages, new_work_dir(spark, "web-archive")))
