"""Conversion of legacy ARC web archives (versions 1 and 2) to WARC.

An ARC record is one header line, whose last field declares the content's
length, and the content. Its version, given once at the head of each file,
fixes the fields of the line. WARC record ids, dates, types and digests are
made from what the ARC record holds.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.common import sized_join, stored

ARC_FIELDS = {"1": ("url", "ip", "date", "mime", "length"),
              "2": ("url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length")}
"""Fields of a header line by version. Only the URL may hold spaces."""

ARC_SCHEMA = ("url string, ip string, date string, mime string, http_header binary, payload binary, "
              "payload_bytes bigint, payload_digest string")
WARC_SCHEMA = ("record_id string, record_type string, url string, date string, refers_to_id string, http_header binary, "
               "payload binary, payload_bytes bigint, payload_digest string")
FILE_BYTES = 32 << 20
"""Payload for each archive written; a file is read in one piece."""
SLICE_BYTES = 8 << 20
END = "\r\n\r\n"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its blank line, and payload; other protocols have no header."""
    at = content.find(b"\r\n\r\n") if content.startswith(b"HTTP/") else -1
    return (content[:at + 4], content[at + 4:]) if at >= 0 else (b"", content)


def arc_records(data: bytes) -> Iterator[tuple]:
    """Records of one ARC file as rows of ``ARC_SCHEMA``; the file's own description is not one of them."""
    at, fields = 0, ARC_FIELDS["1"]
    while at < len(data):
        line_end = data.find(b"\n", at)
        line = data[at:line_end if line_end >= 0 else len(data)].decode("utf-8", "replace").strip("\r")
        if not line:  # the line break behind a record
            at += 1 if line_end == at else len(data)
            continue
        if line.startswith("filedesc:"):
            length = int(line.rsplit(" ", 1)[1])
            fields = ARC_FIELDS[data[line_end + 1:line_end + 1 + length].split(b" ", 1)[0].decode()]
        else:
            values = dict(zip(fields, line.rsplit(" ", len(fields) - 1), strict=True))
            length = int(values["length"])
            content = data[line_end + 1:line_end + 1 + length]
            if len(content) < length:
                raise ValueError(f"archive ends within the record of {values['url']}")
            header, payload = _split_http(content)
            yield (values["url"], values["ip"], values["date"], values["mime"], header, payload, len(payload),
                   _digest(payload))
        at = line_end + 1 + length


def warc_records(data: bytes) -> Iterator[tuple]:
    """Records of one WARC file, of any type, as rows of ``WARC_SCHEMA``; a payload that belies its digest is an error.

    Size and digest of the payload are worked out where the record does not give them.
    """
    at = 0
    while at < len(data):
        head_end = data.index(b"\r\n\r\n", at)
        lines = data[at:head_end].decode("utf-8", "replace").split("\r\n")
        head = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        length = int(head["content-length"])
        header, payload = _split_http(data[head_end + 4:head_end + 4 + length])
        kind, given = head["warc-type"], head.get("warc-payload-digest", "")
        digest = given.removeprefix("sha1:") if given.startswith("sha1:") else _digest(payload)
        if kind in ("response", "resource") and "warc-truncated" not in head and _digest(payload) != digest:
            raise ValueError(f"payload of {head['warc-record-id']} does not match its digest")
        yield (head["warc-record-id"], kind, head.get("warc-target-uri"), head["warc-date"],
               head.get("warc-refers-to"), header, payload, int(head.get("warc-payload-length", len(payload))), digest)
        at = head_end + 4 + length + 4


def _parsing(parse: Callable[[bytes], Iterator[tuple]], schema: pa.Schema, payloads: bool):
    at, size = schema.get_field_index("payload"), schema.get_field_index("payload_bytes")

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for i in range(batch.num_rows):
                data = batch.column("content")[i].as_py()
                for row in parse(gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data):
                    rows.append(row if payloads else (*row[:at], None, *row[at + 1:]))
                    held += row[size] + 500
                    if held > SLICE_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
        if rows:
            yield batch_of(rows)
    return parsed


def _read(spark: SparkSession, path: str, parse, schema: str, payloads: bool) -> DataFrame:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string
    files = spark.read.format("binaryFile").load(path).select("content")
    arrow = to_arrow_schema(_parse_datatype_string(schema))
    return files.mapInArrow(_parsing(parse, arrow, payloads), schema)


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all ARC files in a folder, plain or gzipped; without ``payloads`` that column is null."""
    return _read(spark, path, arc_records, ARC_SCHEMA, payloads)


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Records of all WARC files in a folder, plain or gzipped; without ``payloads`` that column is null."""
    return _read(spark, path, warc_records, WARC_SCHEMA, payloads)


def with_referred(records: DataFrame, name: str) -> DataFrame:
    """Add ``refers_to``: the column ``name`` of the record that each revisit refers to, else null."""
    asked = records.where(F.col("refers_to_id").isNotNull()).select(F.col("refers_to_id").alias("record_id")).distinct()
    first = stored(records.select("record_id", F.col(name).alias("refers_to")).join(asked, "record_id", "left_semi")
                   .select(F.col("record_id").alias("refers_to_id"), "refers_to"), "referred-records")
    return sized_join(records, first, "refers_to_id", "left")


def _record_id(order: Column) -> Column:
    key = F.md5(F.concat_ws(" ", "url", "date", "payload_digest", order.cast("string")))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(key, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">"))


def convert(spark: SparkSession, arc_path: str, warc_path: str, order: Column, least_bytes: int = 0) -> None:
    """Write the records of ``arc_path`` as gzipped WARC files in ``warc_path``.

    Of records with equal payloads of at least ``least_bytes`` bytes, the one with the
    smallest ``order`` (an expression over the ARC columns but the payload)
    keeps its payload as a response; the others refer to it as revisits. Equal
    orders are all responses, and so are records without an order. An empty
    archive gives an empty archive.
    """
    listed = stored(read_arc(spark, arc_path, payloads=False).select(
        "payload_digest", "payload_bytes", order.alias("order"), _record_id(order).alias("id")), "arc-records")
    files = max(1, -(-(listed.agg(F.sum("payload_bytes")).first()[0] or 0) // FILE_BYTES))
    firsts = stored(listed.where((F.col("payload_bytes") >= least_bytes) & F.col("order").isNotNull())
                    .groupBy("payload_digest").agg(F.min(F.struct("order", "id")).alias("first"), F.count("*").alias("n"))
                    .where(F.col("n") > 1).drop("n"), "first-responses")
    rows = read_arc(spark, arc_path).withColumn("order", order).withColumn("id", _record_id(order))
    rows = sized_join(rows, firsts, "payload_digest", "left")
    revisit = F.coalesce(F.col("order") > F.col("first.order"), F.lit(False))
    kind = F.when(revisit, "revisit").when(F.octet_length("http_header") > 0, "response").otherwise("resource")
    block = F.concat("http_header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")))
    line = lambda name, value: F.concat(F.lit(f"\r\n{name}: "), value.cast("string"))
    head = F.concat(
        F.lit("WARC/1.1"), line("WARC-Type", kind), line("WARC-Record-ID", F.col("id")),
        line("WARC-Date", F.regexp_replace("date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")), line("WARC-Payload-Length", F.col("payload_bytes")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.col("first.id")), line("WARC-Profile", F.lit(
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))).otherwise(""),
        line("Content-Type", F.when(F.octet_length("http_header") > 0, "application/http; msgtype=response").otherwise(F.col("mime"))),
        line("Content-Length", F.octet_length(block)), F.lit(END))
    # Spark's text writer ends each value with the separator, as WARC ends a record
    (rows.select(F.concat(F.encode(head, "UTF-8"), block).cast("string").alias("value"))
     .repartition(files).write.option("lineSep", END).option("compression", "gzip").text(warc_path))
