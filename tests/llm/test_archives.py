"""Web archives: exact round trip, revisits, and ZIP directories that others wrote."""

from __future__ import annotations

import glob
import hashlib
import io
import zipfile

import pytest

from cellcensus.llm import archives

PAGES = "page_id long, url string, html string"


def test_round_trip_with_revisits(spark, workdir):
    long, longer = "é" * 50, "x" * 5000
    pages = [(5, "http://a/", long), (3, "http://b/ c\r\nX: y", long), (4, None, long), (1, "u", "é" * 49), (2, "u", "é" * 49), (6, "u", None), (7, "", longer), (8, "u", longer), (9, "u", "")]
    archives.write_archives(spark.createDataFrame(pages, PAGES).repartition(2), f"{workdir}/out", archive_bytes=600)
    got = {int(r.page_id): r for r in archives.read_archives(spark, f"{workdir}/out").collect()}
    assert len(got) == len(pages)
    refers = {5: "3", 4: "3", 8: "7"}
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", refers[page_id]) if page_id in refers else ("response", None))
        assert row.payload == (None if page_id in refers else payload)
    for file in glob.glob(f"{workdir}/out/part-*"):
        assert zipfile.ZipFile(file).testzip() is None


def test_empty_table_gives_no_records(spark, workdir):
    archives.write_archives(spark.createDataFrame([], PAGES), f"{workdir}/out")
    assert archives.read_archives(spark, f"{workdir}/out").count() == 0


def reader(data):
    return lambda at, n: data[at : at + n]


def test_members_are_found_by_range_with_and_without_zip64():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        with file.open("a.txt", "w", force_zip64=True) as member:
            member.write(b"first")
        file.writestr("b/ü.txt", b"second")
        file.writestr("c.txt", b"c" * 99, zipfile.ZIP_DEFLATED)
        file.comment = b"PK\5\6 in a comment"
    data = out.getvalue()
    members = archives.directory(reader(data), len(data))
    assert list(members) == ["a.txt", "b/ü.txt", "c.txt"]
    for name, content in (("a.txt", b"first"), ("b/ü.txt", b"second")):
        start, size = archives.member_range(reader(data), members[name])
        assert data[start : start + size] == content
    with pytest.raises(ValueError, match="compressed"):
        archives.member_range(reader(data), members["c.txt"])
    with pytest.raises(ValueError, match="not a ZIP"):
        archives.directory(reader(b"x" * 50), 50)


def test_zip64_directory_of_many_members():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as file:
        for i in range(66_000):
            file.writestr(zipfile.ZipInfo(f"{i}"), b"")
        file.writestr("last", b"found")
    data = out.getvalue()
    members = archives.directory(reader(data), len(data))
    start, size = archives.member_range(reader(data), members["last"])
    assert len(members) == 66_001 and data[start : start + size] == b"found"
