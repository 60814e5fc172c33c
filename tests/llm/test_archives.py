import base64
import gzip
import hashlib

import pytest

from dispensary.llm import archives

PAGES = [(5, "http://a/5", "<p>same</p>"), (3, "http://a/3", "<p>same</p>"), (3, "http://a/3", "<p>same</p>"),
         (None, None, "<p>same</p>"), (7, "bad\r\nurl", None), (8, "u", ""), (9, "u", "é\r\n\r\nWARC/1.1\r\n\r\n" * 9000),
         (10, "u", "x" * archives.CHUNK_BYTES), (11, "u", "only")]


@pytest.fixture()
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)


@pytest.mark.parametrize("least", [0, 100])
def test_pages_come_back(spark, pages, scratch, least):
    archives.write_archives(pages, f"{scratch}/w", least_revisit_bytes=least)
    found = archives.read_pages(spark, f"{scratch}/w").collect()
    assert len(found) == len(PAGES)
    texts = {i: (t or "").encode() for i, _, t in PAGES}
    for r in found:
        text = texts[r.page_id]
        assert r.payload_bytes == len(text)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(text).digest()).decode()
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == text
    revisits = {(r.page_id, r.refers_to) for r in found if r.record_type == "revisit"}
    assert revisits == (set() if least else {(5, 3), (None, 3), (8, 7)})
    assert {r.refers_to for r in found if r.record_type == "response"} == {None}


def test_missing_and_repeated_segments(spark, pages, scratch):
    archives.write_archives(pages.where("page_id = 9"), f"{scratch}/w")
    records = archives.read_records(spark, f"{scratch}/w")
    assert records.count() > 2
    assert [r.complete for r in archives.reassemble(records.union(records)).collect()] == [True]
    short = records.where("coalesce(fields['WARC-Segment-Number'], '') <> '2'")
    assert [r.complete for r in archives.reassemble(short).collect()] == [False]
    unended = records.where("fields['WARC-Segment-Total-Length'] is null")
    assert [r.complete for r in archives.reassemble(unended).collect()] == [False]


def test_records_follow_the_format(spark, pages, scratch):
    archives.write_archives(pages.where("page_id = 11"), f"{scratch}/w", date="2024-01-02T03:04:05Z")
    [content] = [r.content for r in spark.read.format("binaryFile").load(f"{scratch}/w").collect()]
    info, record, *end = archives.members_of(bytes(content))
    assert info.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n") and end == [b""]
    assert gzip.decompress(content) == info + record
    head, _, rest = record.partition(b"\r\n\r\n")
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and b"WARC-Date: 2024-01-02T03:04:05Z" in head
    assert rest.endswith(b"\r\n\r\n4\r\nonly\r\n0\r\n\r\n\r\n\r\n")


def test_no_pages(spark, pages, scratch):
    archives.write_archives(pages.where("false"), f"{scratch}/w")
    assert archives.read_pages(spark, f"{scratch}/w").collect() == []


def test_every_record_is_a_member(spark, pages, scratch):
    archives.write_archives(pages, f"{scratch}/w")
    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{scratch}/w").collect()]
    for members in map(list, map(archives.members_of, files)):
        assert all(len(list(archives.records_of(m))) == 1 for m in members[:-1]) and members[-1:] == [b""] * bool(members)
    plain = b"".join(map(gzip.decompress, files))
    assert len(list(archives.records_of(plain))) == archives.read_records(spark, f"{scratch}/w").count() + len([f for f in files if f])
