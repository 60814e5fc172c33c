"""Web archives (WARC): writing pages, and reassembling records that were stored in segments.

A page is stored as an HTTP response in chunked transfer framing. Of pages with
equal content, the one with the smallest id is stored and the others only refer
to it. A response longer than a segment continues in further records, which name
the first one as their origin. Readers group those by origin, order them by
segment number, verify the total length and decode the framing.

Every record is a gzip member of its own, so that readers can start at any of
them, and a ``warcinfo`` record begins each file. Spark chooses the files' names.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispensary.llm.common import new_folder, read_table

SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 14
STEP_BYTES = 1 << 14
RECORDS_PER_FILE = 512  # a file is read as one value; this keeps it at 32 MB
END = "\r\n"
HTTP_HEAD = END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "Transfer-Encoding: chunked", "", ""])
ORIGIN, NUMBER, TOTAL = "WARC-Segment-Origin-ID", "WARC-Segment-Number", "WARC-Segment-Total-Length"


def base32_sha1(content: Column) -> Column:
    """SHA-1 in upper-case base 32: eight groups of 20 bits, four digits each."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(content), 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def pieces(content: Column, size: int, make) -> Column:
    """An array of ``make(number from 0, bytes)`` over consecutive pieces of a binary column; one if it is empty."""
    last = F.greatest((F.octet_length(content) - 1), F.lit(0))
    starts = F.sequence(F.lit(0), F.floor(last / size).cast("int"))
    return F.transform(starts, lambda i: make(i, F.substring(content, i * size + 1, F.lit(size))))


def chunked(content: Column) -> Column:
    """Chunked transfer framing of a binary column. Strings here carry bytes as they are."""
    frames = pieces(content, CHUNK_BYTES, lambda _, part: F.concat(
        F.lower(F.hex(F.octet_length(part))), F.lit(END), part.cast("string"), F.lit(END)))
    return F.when(F.octet_length(content) == 0, F.lit("0" + END * 2)) \
        .otherwise(F.concat(F.array_join(frames, ""), F.lit("0" + END * 2)))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", text_col: str = "html",
                   least_revisit_bytes: int = 0, date: str | None = None) -> None:
    """Write every row of ``pages`` as a record; missing texts are empty pages.

    Pages shorter than ``least_revisit_bytes`` are stored each. Repeated rows of
    the page that is stored are stored as well, and rows without an id refer to
    an equal page that has one.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce(F.encode(F.col(text_col), "UTF-8"), F.lit(b""))
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.regexp_replace(url_col, "[\r\n]", " ").alias("url"),
                        content.alias("content"), base32_sha1(content).alias("digest"))
    stored = rows.where(F.octet_length("content") >= least_revisit_bytes).groupBy("digest") \
        .agg(F.min("id").alias("first"), F.min_by("url", "id").alias("first_url"), F.count("*").alias("copies")) \
        .where("copies > 1 and first is not null").drop("copies")
    rows = rows.join(stored, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    rows = rows.withColumn("revisit", revisit).withColumn("serial", F.monotonically_increasing_id())
    block = F.concat(F.lit(HTTP_HEAD), F.when(F.col("revisit"), F.lit("")).otherwise(chunked(F.col("content"))))
    rows = rows.select("id", "url", "digest", "first", "first_url", "revisit", "serial",
                       F.octet_length("content").alias("bytes"), block.cast("binary").alias("block"))
    segments = rows.select("*", F.octet_length("block").alias("total"), F.explode(
        pieces(F.col("block"), SEGMENT_BYTES, lambda i, part: F.struct(i.alias("number"), part.alias("part")))).alias("segment"))
    number, part = F.col("segment.number") + 1, F.col("segment.part")
    several = F.col("total") > SEGMENT_BYTES
    first = number == 1

    def field(name, value, when=None):
        line = F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END))
        return F.coalesce(line if when is None else F.when(when, line), F.lit(""))

    record_id = F.concat(F.lit("<urn:dispensary:page:"), F.col("serial"), F.lit(":"), number, F.lit(">"))
    origin_id = F.concat(F.lit("<urn:dispensary:page:"), F.col("serial"), F.lit(":1>"))
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    head = F.concat(
        F.lit("WARC/1.1" + END), field("WARC-Type", kind), field("WARC-Record-ID", record_id),
        field("WARC-Date", F.lit(date)), field("WARC-Target-URI", F.col("url")),
        field("Content-Type", F.lit("application/http; msgtype=response"), first),
        field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest")), first),
        field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
              first & F.col("revisit")),
        field("WARC-Refers-To-Target-URI", F.col("first_url"), first & F.col("revisit")),
        field("Page-ID", F.col("id"), first), field("Refers-To-Page-ID", F.col("first"), first & F.col("revisit")),
        field("Payload-Length", F.col("bytes"), first),
        field(NUMBER, number, several), field(ORIGIN, origin_id, several & ~first),
        field(TOTAL, F.col("total"), several & (number * SEGMENT_BYTES >= F.col("total"))),
        field("Content-Length", F.octet_length(part)), F.lit(END))
    info = "software: dispensary" + END + "format: WARC File Format 1.1" + END
    info_head = END.join(["WARC/1.1", "WARC-Type: warcinfo", f"WARC-Date: {date}", "Content-Type: application/warc-fields",
                          f"Content-Length: {len(info)}", "WARC-Record-ID: "])

    def files(batches):
        def done():
            first = member(f"{info_head}<{uuid.uuid4().urn}>{END * 2}{info}".encode())
            return pa.RecordBatch.from_arrays([pa.array([b"".join([first, *held])], pa.binary())], ["file"])

        held = []
        for batch in batches:
            for record in batch.column(0):
                held.append(member(record.as_py()))
                if len(held) == RECORDS_PER_FILE:
                    yield done()
                    held = []
        if held:
            yield done()

    # The text writer takes bytes as they are. It ends every file with a separator: an empty member, which adds nothing.
    segments.select(F.concat(head, part.cast("string")).cast("binary").alias("record")).mapInArrow(files, "file binary") \
        .select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).option("encoding", "ISO-8859-1") \
        .option("lineSep", gzip.compress(b"", mtime=0).decode("latin-1")).text(folder)


def member(record: bytes) -> bytes:
    """A record with its closing blank lines, compressed by itself."""
    return gzip.compress(record + END.encode() * 2, 6, mtime=0)


def members_of(archive: bytes) -> Iterator[bytes]:
    """What each gzip member of a file holds, or all of a file that is not compressed."""
    if archive[:2] != b"\x1f\x8b":
        yield archive
        return
    at = memoryview(archive)
    while at:
        member = zlib.decompressobj(31)
        parts = []
        while at and not member.eof:  # a little at a time, as what is left over is copied
            parts.append(member.decompress(at[:STEP_BYTES]))
            at = at[min(len(at), STEP_BYTES) - len(member.unused_data):]
        yield b"".join(parts)


def records_of(archive: bytes) -> Iterator[tuple[list[tuple[str, str]], bytes]]:
    """The header fields and the block of each record in a file."""
    for data in members_of(archive):
        at = 0
        while at < len(data):
            end = data.index(b"\r\n\r\n", at)
            lines = data[at:end].decode("utf-8", "replace").split(END)[1:]
            fields = {name: value.strip() for name, _, value in (line.partition(":") for line in lines)}
            start = end + 4
            at = start + int(fields["Content-Length"])
            yield list(fields.items()), data[start:at]
            at += 4


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """(fields, block) of every record in the archives of ``folder``, but for those that describe a file."""
    kind = pa.map_(pa.string(), pa.string())

    def run(batches):
        for batch in batches:
            for archive in batch.column(0):
                held, size = [], 0
                for fields, block in records_of(archive.as_py()):
                    if ("WARC-Type", "warcinfo") in fields:
                        continue
                    held.append((fields, block))
                    size += len(block)
                    if size > 8 << 20:
                        yield arrow(held)
                        held, size = [], 0
                if held:
                    yield arrow(held)

    def arrow(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind),
                                           pa.array([r[1] for r in rows], pa.binary())], ["fields", "block"])

    return spark.read.format("binaryFile").load(folder).select("content") \
        .mapInArrow(run, "fields map<string,string>, block binary")


def reassemble(records: DataFrame) -> DataFrame:
    """(fields, block, complete) of whole records, with the first segment's fields.

    A record whose segments are not all there, or whose length is not the stated
    one, has ``complete`` false. Segments that occur twice count once.
    """
    number = F.col("fields")[NUMBER].cast("int")
    single = records.where(number.isNull()).select("fields", "block", F.lit(True).alias("complete"))
    origin = F.coalesce(F.col("fields")[ORIGIN], F.col("fields")["WARC-Record-ID"])
    parts = records.where(number.isNotNull()).groupBy(origin.alias("origin")).agg(
        F.min_by("fields", number).alias("fields"), F.max(F.col("fields")[TOTAL].cast("long")).alias("total"),
        F.array_sort(F.collect_set(F.struct(number.alias("number"), "block"))).alias("parts"))
    block = F.array_join(F.transform("parts", lambda p: p["block"].cast("string")), "").cast("binary")
    in_order = F.transform("parts", lambda p: p["number"]) == F.sequence(F.lit(1), F.size("parts"))
    joined = parts.select("fields", block.alias("block"), "total", in_order.alias("in_order")).select(
        "fields", "block", (F.col("in_order") & F.coalesce(F.octet_length("block") == F.col("total"), F.lit(False)))
        .alias("complete"))
    return single.union(joined)


def payload_of(block: bytes) -> bytes:
    """The body of an HTTP message, without its transfer framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    at, parts = 0, []
    while at < len(body):
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            break
        parts.append(body[end + 2:end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest) of every archived page.

    ``payload`` is null for a page that refers to another, and for one whose
    record is incomplete; size and digest are then those stated in the record.
    """

    def decode(batches):
        for batch in batches:
            blocks = [payload_of(b.as_py()) if b.is_valid else None for b in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(blocks, pa.binary())], ["fields", "payload"])

    own = F.col("complete") & (F.col("fields")["WARC-Type"] == "response")
    found = reassemble(read_records(spark, folder)).select("fields", F.when(own, F.col("block")).alias("block")) \
        .mapInArrow(decode, "fields map<string,string>, payload binary")
    fields = F.col("fields")
    return found.select(
        fields["Page-ID"].cast("long").alias("page_id"), fields["WARC-Target-URI"].alias("url"),
        fields["WARC-Type"].alias("record_type"), fields["Refers-To-Page-ID"].cast("long").alias("refers_to"), "payload",
        F.coalesce(F.octet_length("payload"), fields["Payload-Length"].cast("int")).cast("long").alias("payload_bytes"),
        F.coalesce(base32_sha1(F.col("payload")), F.substring(fields["WARC-Payload-Digest"], 6, 32)).alias("payload_digest"))


def page_archive_index(spark: SparkSession, location: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each page's record holds."""
    folder = new_folder(spark, "page_archives")
    write_archives(read_table(spark, location, "pages"), folder)
    return read_pages(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
