"""WARC archives of web pages: writing with segments and revisits, and reading back."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import rows_as_bytes

#: Ends every record, so that Spark's text writer can part records by it.
RECORD_END = "\r\n\r\n"
CHUNK = 16_384
RECORDS = "id string, type string, refers_to string, uri string, digest string, origin string, segment int, total long, block binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes) -> bytes:
    """HTTP chunked transfer framing."""
    parts = [payload[a : a + CHUNK] for a in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _digests(html: Column) -> Column:
    def of_rows(pages: pa.Array) -> pa.Array:
        return pa.array([payload_digest(x) for x in rows_as_bytes(pages)], pa.string())

    of_rows.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_rows, "string")(html)


def _records(html: Column, page: Column, segment: int) -> Column:
    """WARC records of each page; `page` is a struct (id, uri, digest, refers_to)."""

    def of_rows(pages: pa.Array, about: pa.Array) -> pa.Array:
        out = []
        for payload, row in zip(rows_as_bytes(pages), about.to_pylist()):
            out.append(list(_records_of(payload, row, segment)))
        return pa.array(out, pa.list_(pa.binary()))

    of_rows.__annotations__ = {"pages": pa.Array, "about": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_rows, "array<binary>")(html, page)


def _records_of(payload: bytes, row: dict, segment: int) -> Iterator[bytes]:
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["uri"] or "")
    revisit = row["refers_to"] is not None
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = http if revisit else http + chunked(payload)
    shared = f"WARC-Target-URI: {uri}\r\nWARC-Payload-Digest: sha1:{row['digest']}\r\n"
    for number, at in enumerate(range(0, len(block), segment), 1):
        part = block[at : at + segment]
        last = at + segment >= len(block)
        if number == 1:
            fields = f"WARC-Type: {'revisit' if revisit else 'response'}\r\nWARC-Record-ID: <urn:page:{row['id']}>\r\n{shared}"
            if revisit:
                fields += f"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:{row['refers_to']}>\r\n"
        else:
            fields = f"WARC-Type: continuation\r\nWARC-Record-ID: <urn:page:{row['id']}:{number}>\r\nWARC-Segment-Origin-ID: <urn:page:{row['id']}>\r\n{shared}"
        if not last or number > 1:
            fields += f"WARC-Segment-Number: {number}\r\n"
        if last and number > 1:
            fields += f"WARC-Segment-Total-Length: {len(block)}\r\n"
        yield f"WARC/1.1\r\n{fields}Content-Length: {len(part)}\r\n\r\n".encode() + part


def write_archives(
    pages: DataFrame, folder: str, segment: int = 32_768, per_file: int = 2_000, least: int = 0, page_id: str = "page_id", url: str = "url", html: str = "html"
) -> None:
    """Write a record per row of `pages` into gzip-compressed WARC files in the new folder `folder`.

    The payload is the UTF-8 html; null is empty. Of the rows with one payload of at least
    `least` bytes, the one with the smallest page id is a response and the others revisit it.
    Rows that repeat this id, and rows of payloads that no id names, are responses too. A block
    over `segment` bytes goes on in continuation records. With at most `per_file` records to a
    file, no file holds more than `segment * per_file` bytes before compression.
    """
    rows = pages.select(F.col(page_id).cast("long").alias("page"), F.col(url).alias("uri"), F.col(html).alias("html"))
    rows = rows.withColumn("digest", _digests(F.col("html"))).withColumn("row", F.monotonically_increasing_id())
    sized = rows.select("digest", "page", F.coalesce(F.octet_length("html"), F.lit(0)).alias("size")).where(F.col("size") >= least)
    firsts = sized.groupBy("digest").agg(F.min("page").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    refers_to = F.when(F.col("page").isNull() | (F.col("page") != F.col("first")), F.col("first"))
    about = F.struct(F.concat_ws(":", F.coalesce(F.col("page").cast("string"), F.lit("")), "row").alias("id"), "uri", "digest", refers_to.alias("refers_to"))
    records = rows.join(firsts, "digest", "left").select(F.explode(_records(F.col("html"), about, segment)).alias("record"))
    writer = records.select(F.col("record").cast("string").alias("value")).write.option("lineSep", RECORD_END)
    writer.option("compression", "gzip").option("maxRecordsPerFile", per_file).text(folder)


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records of whole files (column content)."""
    schema = pa.schema([(n, t) for n, t in zip(
        ["id", "type", "refers_to", "uri", "digest", "origin", "segment", "total", "block"],
        [pa.string()] * 6 + [pa.int32(), pa.int64(), pa.binary()])])
    for batch in batches:
        for i in range(batch.num_rows):
            rows: list[dict] = []
            for row in records_of_file(batch.column(0)[i].as_py()):
                rows.append(row)
                if len(rows) == 500:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema)


def records_of_file(content: bytes) -> Iterator[dict]:
    """Records of one WARC file, plain or gzip-compressed as a whole or record by record, unpacked step by step."""
    stream = _unpacked(content)
    data = b""
    while True:
        while (end := data.find(b"\r\n\r\n")) < 0:
            more = next(stream, None)
            if more is None:
                if data.strip():
                    raise ValueError("a WARC record breaks off in its header")
                return
            data += more
        head = data[:end].decode(errors="replace").strip().split("\r\n")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head[1:])}
        size = int(fields["content-length"])
        parts, have = [data[end + 4 :]], len(data) - end - 4
        while have < size and (more := next(stream, None)) is not None:
            parts.append(more)
            have += len(more)
        if have < size:
            raise ValueError("a WARC record breaks off in its block")
        data = b"".join(parts)
        yield {
            "id": fields["warc-record-id"].strip("<>"), "type": fields["warc-type"], "block": data[:size],
            "refers_to": fields.get("warc-refers-to", "").strip("<>") or None, "uri": fields.get("warc-target-uri"),
            "digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "origin": fields.get("warc-segment-origin-id", "").strip("<>") or None,
            "segment": int(fields["warc-segment-number"]) if "warc-segment-number" in fields else None,
            "total": int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
        }
        data = data[size:].lstrip(b"\r\n")


def _unpacked(content: bytes) -> Iterator[bytes]:
    if content[:2] != b"\x1f\x8b":
        yield content
        return
    while content:
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            piece = member.decompress(content, 1 << 20)
            content = member.unconsumed_tail
            if not piece and not content and not member.eof:
                raise ValueError("a compressed WARC file breaks off")
            yield piece
        content = member.unused_data


def _payloads(blocks: Column, total: Column, digest: Column) -> Column:
    """The payload of each record from its blocks in order, checked against its total length and digest."""

    def of_rows(blocks: pa.Array, totals: pa.Array, digests: pa.Array) -> pa.Array:
        out = []
        for i in range(len(blocks)):
            block, total, digest = b"".join(blocks[i].as_py()), totals[i].as_py(), digests[i].as_py()
            if total is not None and total != len(block):
                raise ValueError(f"a record of {total} bytes has segments of {len(block)} bytes")
            head, _, body = block.partition(b"\r\n\r\n")
            payload = dechunked(body) if re.search(rb"(?i)^transfer-encoding:\s*chunked", head, re.MULTILINE) else body
            if digest is not None and payload_digest(payload) != digest:
                raise ValueError("a payload differs from its digest")
            out.append(payload)
        return pa.array(out, pa.binary())

    of_rows.__annotations__ = {"blocks": pa.Array, "totals": pa.Array, "digests": pa.Array, "return": pa.Array}
    return F.arrow_udf(of_rows, "binary")(blocks, total, digest)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """(id, type, refers_to, uri, digest, payload) for each response and revisit in the WARC files of `folder`.

    Continuation records are grouped by the record they continue and put in the order of their
    segment numbers; the total length that the last one gives is checked. Chunked transfer
    framing is decoded. A revisit has no payload of its own: null. Damaged files raise an error.
    """
    schema = RECORDS
    records = spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_parsed, schema)
    whole = records.where("segment IS NULL").withColumn("blocks", F.array("block"))
    own = ["id", "type", "refers_to", "uri", "digest"]
    parts = records.where("segment IS NOT NULL").groupBy(F.coalesce("origin", "id").alias("id")).agg(
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in own[1:]],
        F.max("total").alias("total"),
        F.transform(F.array_sort(F.collect_list(F.struct("segment", "block"))), lambda s: s.block).alias("blocks"),
    )
    every = whole.select(*own, F.lit(None).cast("long").alias("total"), "blocks").union(parts.select(*own, "total", "blocks"))
    replies = every.where("type = 'response'").withColumn("payload", _payloads(F.col("blocks"), F.col("total"), F.col("digest")))
    revisits = every.where("type = 'revisit'").withColumn("payload", F.lit(None).cast("binary"))
    return replies.union(revisits).select(*own, "payload")


def page_of(identifier: Column) -> Column:
    """The page id in a record id; null if the page had none."""
    return F.nullif(F.regexp_extract(identifier, "^urn:page:(-?[0-9]*)", 1), F.lit("")).cast("long")
