import gzip
import zipfile

import pytest

from wharf.llm import web_archive
from wharf.llm.zip_reader import ZipArchive

HTML = [None, "", "<p>one</p>", "<p>one</p>", "é" * 5000, "<p>\r\n\r\nHTTP/1.1 200 OK</p>", "<p>one</p>", "x" * 300_000, "é" * 5000]


def test_every_page_comes_back(spark):
    rows = [(i, f"http://a.net/{i}\r\nX: y" if i else None, h) for i, h in enumerate(HTML)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' path", "'y' digest", "1 refers_to")
    got = {r.page_id: r for r in web_archive.archive_pages(spark, pages.repartition(3)).collect()}
    assert len(got) == len(rows)
    for i, _, html in rows:
        body = (html or "").encode()
        last = max(k for k, _, h in rows if (h or "") == (html or ""))
        want = (len(body), web_archive.digest(body), "response" if i == last else "revisit", None if i == last else last)
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) == want


def test_short_content_is_not_compared_and_odd_rows(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "a"), (2, "u", "a"), (3, "u", "bbbb"), (4, "u", "bbbb"), (None, "u", "bbbb"), (4, "u", "bbbb")],
                                  "page_id long, url string, html string")
    got = web_archive.read_archive(web_archive.write_archive(spark, pages, scratch, least_bytes=4)).collect()
    assert sorted(((r.page_id or 0), r.record_type) for r in got) == [(0, "response"), (1, "response"), (2, "response"),
                                                                     (3, "revisit"), (4, "response"), (4, "response")]
    assert web_archive.archive_pages(spark, pages.limit(0)).count() == 0


def test_pages_stored_again_with_other_content(spark):
    rows = [(1, "old"), (1, "new"), (1, "both"), (2, "new"), (3, "both"), (3, "last")]
    pages = spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string")
    got = web_archive.archive_pages(spark, pages).collect()
    refers = {(1, "new"): 2, (1, "both"): 3}
    assert sorted((r.page_id, r.payload_digest, r.record_type, r.refers_to or 0) for r in got) == sorted(
        (i, web_archive.digest(h.encode()), "revisit" if (i, h) in refers else "response", refers.get((i, h), 0)) for i, h in rows)


@pytest.fixture(params=[None, 20])
def package(request, scratch, monkeypatch):
    """A package, once as usual and once with every size and place in ZIP64 fields."""
    if request.param:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", request.param)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = f"{scratch}/some/pages.wacz"
    web_archive.write_package(path, [(i, web_archive.to_record(i, "http://a", f"page {i}".encode() * i, None)) for i in range(50)])
    return path


def test_single_pages_are_found_by_the_index(package, monkeypatch):
    with ZipArchive(package) as archive:
        assert list(archive.members) == [web_archive.ARCHIVE, web_archive.INDEX]
        assert web_archive.read_page(archive, 33).payload == b"page 33" * 33 and web_archive.read_page(archive, 99) is None
    monkeypatch.setattr(web_archive, "BLOCK_BYTES", 700)
    assert [r.page_id for r in web_archive.read_package(package)] == list(range(50))


def test_other_tools_can_read_a_package(package):
    with zipfile.ZipFile(package) as archive:
        text = gzip.decompress(archive.read(web_archive.ARCHIVE))
    assert text.count(b"WARC/1.1\r\nWARC-Type: response") == 50


def test_comments_compressed_members_and_damage(scratch):
    path = f"{scratch}/a.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.comment = b"PK\x05\x06 is how a directory ends" * 3
        archive.writestr("ü.txt", "stored text")
        archive.writestr("b.txt", "text" * 99, zipfile.ZIP_DEFLATED)
    with ZipArchive(path) as archive:
        assert archive.read("ü.txt", 7) == b"text" and archive.read("ü.txt", 2, 3) == b"ore" and archive.read("ü.txt", 50) == b""
        with pytest.raises(ValueError, match="compressed"):
            archive.read("b.txt")
    with open(path, "wb") as f:
        f.write(b"no archive")
    with pytest.raises(ValueError, match="not a ZIP"):
        ZipArchive(path)
    record = web_archive.to_record(1, None, b"abc", None)
    changed = gzip.compress(gzip.decompress(record).replace(b"abc", b"abd"))
    with pytest.raises(ValueError, match="digest"):
        web_archive.from_record(changed)
