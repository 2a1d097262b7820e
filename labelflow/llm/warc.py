"""WARC archives of web pages, with a two-level capture index.

Every record is a gzip member of its own, so it can be read by its byte range. Archives are written by
Spark's text sink, which writes the bytes of a string as they are. The last byte of a member, the highest
of its size, is zero for members of under 16 MB, so a zero byte serves as line separator. The index holds captures sorted by reversed host and path in compressed blocks; a sparse
directory with the first key of each block leads to them.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelflow.session import read_table, run_dir

END = "\r\n\r\n"
MEMBER_BYTES = 8 << 20
CAPTURES = ("array<struct<page_id:long,payload_bytes:long,payload_digest:string,record_type:string,refers_to:long,"
            "url:string,file:string,offset:long,length:long>>")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels reversed, then path and query (``com,example)/a?b``)."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return ")" + "".join((url or "").split())
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def compress_record(record: bytes) -> bytes:
    """``record`` as one gzip member, or as several in a row if it is over 8 MB."""
    return b"".join(zlib.compress(record[at:at + MEMBER_BYTES], 6, 31) for at in range(0, len(record), MEMBER_BYTES))


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, file_bytes: int = 16 << 20) -> None:
    """Write one record for each row of ``pages(page_id, url, html)`` to new files under ``path``.

    Among equal payloads of at least ``least_bytes``, the one with the largest ``page_id`` is stored
    and the others refer to it. Null pages count as empty. Rows that share the largest id are all stored.
    """
    base32 = F.udf(lambda sha1: base64.b32encode(bytes(sha1)).decode(), "string", useArrow=True)
    body = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "").alias("url"),
                        body.alias("html"), F.octet_length(body).alias("size"), F.sha1(body.cast("binary")).alias("sha1"))
    kept = (rows.where(F.col("size") >= least_bytes).groupBy("sha1")
            .agg(F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = rows.join(kept, "sha1", "left").withColumn("digest", base32(F.unhex("sha1")))
    revisit = F.col("kept").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("kept"))
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    head = F.concat(
        F.lit("WARC/1.0\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), number, F.lit(">\r\nWARC-Date: "),
        F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.lit("\r\nWARC-Target-URI: "), F.col("url"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"), F.lit("\r\nX-Payload-Length: "), F.col("size"),
        F.when(revisit, F.concat(F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
                                       "\r\nWARC-Refers-To: <urn:page:"), F.col("kept"), F.lit(">"))).otherwise(""),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.when(revisit, F.lit(0)).otherwise(F.col("size")), F.lit(END))
    average = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    member = F.udf(lambda record: compress_record(record.encode())[:-1], "binary", useArrow=True)
    record = F.concat(head, F.when(revisit, "").otherwise(F.col("html")), F.lit(END))
    (rows.select(member(record).cast("string").alias("value"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", int(file_bytes // (average + 500)) + 1).text(path))


def members(data: bytes) -> Iterator[tuple[bytes, int, int]]:
    """Content, offset and length of each gzip member in ``data``."""
    view, start = memoryview(data), 0
    while start < len(view):
        reader, at, content = zlib.decompressobj(31), start, []
        while not reader.eof:
            if at >= len(view):
                raise ValueError(f"the gzip member at {start} is cut off")
            content.append(reader.decompress(view[at:at + (1 << 14)]))  # Small steps: what is left over is copied.
            at += 1 << 14
        stop = min(at, len(view)) - len(reader.unused_data)
        yield b"".join(content), start, stop - start
        start = stop


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, int, int]]:
    """Headers, payload, offset and length of each record in the bytes of an archive."""
    found = members(data)
    for record, start, length in found:
        body = record.index(END.encode()) + 4
        headers = dict(line.split(": ", 1) for line in record[:body - 4].decode("utf-8", "replace").split("\r\n")[1:])
        stop, parts, size = body + int(headers["Content-Length"]), [record], len(record)
        while size < stop + 4:
            more, _, added = next(found)
            parts.append(more)
            size, length = size + len(more), length + added
        yield headers, b"".join(parts)[body:stop], start, length


def _capture(headers: dict[str, str], payload: bytes, file: str, offset: int, length: int) -> tuple:
    """Row of the index; size and digest come from the stored payload where there is one."""
    def page(name):
        return int(headers[name][10:-1]) if headers.get(name, "<urn:page:>") != "<urn:page:>" else None

    stored = headers["WARC-Type"] == "response"
    return (page("WARC-Record-ID"), len(payload) if stored else int(headers["X-Payload-Length"]),
            payload_digest(payload) if stored else headers["WARC-Payload-Digest"][5:], headers["WARC-Type"],
            page("WARC-Refers-To"), headers["WARC-Target-URI"], file, offset, length)


def build_index(spark: SparkSession, archives: str, path: str, block_lines: int = 3000) -> None:
    """Read all archives under ``archives`` and write their capture index to the new folder ``path``."""

    def captures(data, file: str):
        return [(url_key(h.get("WARC-Target-URI")), json.dumps(_capture(h, p, file, o, n)))
                for h, p, o, n in parse_records(bytes(data))]

    def compress(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), block_lines):
                part = rows.iloc[at:at + block_lines]
                lines = "\n".join(f"{k} {v}" for k, v in zip(part["key"], part["line"]))
                yield pd.DataFrame({"first_key": [part["key"].iloc[0]], "last_key": [part["key"].iloc[-1]],
                                    "block": [zlib.compress(lines.encode())]})

    read = F.udf(captures, "array<struct<key:string,line:string>>")
    files = spark.read.format("binaryFile").load(archives)
    lines = files.select(F.explode(read("content", "path")).alias("c")).select("c.key", "c.line")
    (lines.repartitionByRange("key", "line").sortWithinPartitions("key", "line")
     .mapInPandas(compress, "first_key string, last_key string, block binary")
     .withColumn("number", F.monotonically_increasing_id()).write.parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures of an index."""
    lines = F.udf(lambda b: [tuple(json.loads(x.split(" ", 1)[1])) for x in zlib.decompress(b).decode().split("\n")], CAPTURES)
    return spark.read.parquet(path).select(F.explode(lines("block")).alias("c")).select("c.*")


def look_up(spark: SparkSession, path: str, urls: list[str]) -> DataFrame:
    """Captures of ``urls`` with their stored ``record``, read by byte range.

    The directory (one row per block) is searched on the driver; only the blocks found are read.
    """
    directory = sorted(tuple(r) for r in spark.read.parquet(path).select("first_key", "last_key", "number").collect())
    keys, chosen = {url_key(u) for u in urls}, set()
    for key in keys:
        stop = bisect_right(directory, key, key=lambda r: r[0])
        begin = bisect_left(directory, key, hi=stop, key=lambda r: r[1])
        chosen |= {number for _, _, number in directory[begin:stop]}

    def record(file: str, offset: int, length: int) -> bytes:
        import gzip

        from pyarrow import fs

        store, place = fs.FileSystem.from_uri(file)
        with store.open_input_file(place) as source:
            return gzip.decompress(source.read_at(length, offset))

    blocks = spark.read.parquet(path).where(F.col("number").isin(sorted(chosen)))
    lines = F.udf(lambda b: _find(b, keys), CAPTURES)
    found = blocks.select(F.explode(lines("block")).alias("c")).select("c.*")
    return found.withColumn("record", F.udf(record, "binary")("file", "offset", "length"))


def _find(block: bytes, keys: set[str]) -> list[tuple]:
    lines = [x.split(" ", 1) for x in zlib.decompress(block).decode().split("\n")]
    found = []
    for key in sorted(keys):
        at = bisect_left(lines, key, key=lambda x: x[0])
        while at < len(lines) and lines[at][0] == key:
            found.append(tuple(json.loads(lines[at][1])))
            at += 1
    return found


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page to WARC archives and return what their index says of each."""
    folder = run_dir(spark, "warc")
    write_archives(read_table(spark, tables_dir, "pages"), f"{folder}/archives")
    build_index(spark, f"{folder}/archives", f"{folder}/index")
    return read_index(spark, f"{folder}/index").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
