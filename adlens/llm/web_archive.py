"""Writing pages as WARC records and reading the archives back.

A payload larger than ``segment_bytes`` becomes several records: the first and its numbered
continuations, as the WARC standard describes.  They are rows of a chunk table with a
record identifier and a segment number, so neither side builds a whole large record.
Reading streams each record's segments in order through one running SHA-1.

Spark's text format writes and reads the files.  The line that begins each record is the
separator for reading, which lets Spark split large archives.  A payload that holds that
line is cut inside it, so it is never taken for the start of a record.
"""

from __future__ import annotations

import base64
import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.llm.tables import sent_if_small, written

VERSION = "WARC/1.1"
BREAK = "\r\n\r\n"
SEGMENT_BYTES = 64 * 1024


def base32_sha1(payload):
    """SHA-1 of a binary column as upper-case base32, the usual form in archives."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _segments(payload_text, most: int):
    """The payload's bytes in parts of at most ``most`` bytes, none of which holds a record's first line."""
    safe = F.transform(F.split(payload_text, f"(?<={BREAK}WARC/)(?=1\\.1)", -1), lambda p: F.encode(p, "utf-8"))
    part = lambda p: F.transform(F.sequence(F.lit(1), F.greatest(F.octet_length(p), F.lit(1)), F.lit(most)), lambda at: F.substring(p, at, F.lit(most)))
    return F.when(
        (F.octet_length(payload_text) <= most) & ~F.contains(payload_text, F.lit(f"{BREAK}{VERSION}")), F.array(F.encode(payload_text, "utf-8"))
    ).otherwise(F.flatten(F.transform(safe, part)))


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", revisit_from: int = 0, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write one record for each row of ``pages`` to archive files in the folder ``path``.

    Of rows with equal payloads of at least ``revisit_from`` bytes, those with the smallest id hold
    the payload and the others only refer to it.  A null payload is empty, a null url blank.
    """
    text = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), "[\\r\\n]", "%0A").alias("url"), text.alias("html"))
    rows = rows.withColumn("digest", base32_sha1(F.encode("html", "utf-8"))).withColumn("size", F.octet_length("html"))
    groups = rows.where(F.col("size") >= revisit_from).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    groups = sent_if_small(written(groups))  # else the join would shuffle every payload
    rows = rows.join(groups, "digest", "left").withColumn("again", F.coalesce(F.col("id") > F.col("first"), F.lit(False)))

    rows = rows.withColumn("record", F.uuid()).withColumn("parts", F.when(F.col("again"), F.array(F.encode(F.lit(""), "utf-8"))).otherwise(_segments(F.col("html"), segment_bytes)))
    rows = rows.select("*", F.size("parts").alias("last"), F.posexplode("parts").alias("at", "part")).withColumn("number", F.col("at") + 1)
    first = F.col("number") == 1
    http = F.when(first, F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size").cast("string"), F.lit(BREAK))).otherwise("")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    kind = F.when(~first, "continuation").when(F.col("again"), "revisit").otherwise("response")
    head = F.concat(
        F.lit(f"{VERSION}\r\n"), line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.when(first, F.col("record")).otherwise(F.uuid()), F.lit(">"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), F.coalesce(line("Page-ID", F.col("id")), F.lit("")),
        F.when(F.col("again"), F.concat(F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"), line("Refers-To-Page-ID", F.col("first")))).otherwise(""),
        F.when(F.col("last") > 1, line("WARC-Segment-Number", F.col("number"))).otherwise(""),
        F.when(~first, line("WARC-Segment-Origin-ID", F.concat(F.lit("<urn:uuid:"), F.col("record"), F.lit(">")))).otherwise(""),
        F.when(~first & (F.col("number") == F.col("last")), line("WARC-Segment-Total-Length", F.col("size"))).otherwise(""),
        line("Content-Type", F.lit("application/http;msgtype=response")), line("Content-Length", F.octet_length(http) + F.octet_length("part")), F.lit("\r\n"), http,
    )
    record = F.concat(F.encode(head, "utf-8"), F.col("part"), F.encode(F.lit("\r\n\r"), "utf-8")).cast("string")
    rows.select(record.alias("value")).write.option("lineSep", "\n").text(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of archives that ``write_archives`` made: one row for each record or continuation."""
    raw = spark.read.option("lineSep", f"{BREAK}{VERSION}\r\n").text(path)
    head = F.substring_index("value", BREAK, 1)
    field = lambda name: F.regexp_extract("head", f"(?m)^{name}: ([^\\r\\n]*)", 1)
    rows = raw.withColumn("head", head).withColumn("kind", field("WARC-Type")).withColumn("body", F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, field("Content-Length").cast("int")))
    http = F.when(F.col("kind") != "continuation", F.substring_index(F.col("body").cast("string"), BREAK, 1)).otherwise("")
    rows = rows.withColumn("http", http)
    number = lambda name: F.expr(f"try_cast({name} as bigint)")
    rows = rows.select(
        "kind", F.when(F.col("kind") == "continuation", field("WARC-Segment-Origin-ID")).otherwise(field("WARC-Record-ID")).alias("record"),
        F.coalesce(F.nullif(field("WARC-Segment-Number"), F.lit("")).cast("int"), F.lit(1)).alias("number"),
        (field("WARC-Segment-Number") != "").alias("segmented"), field("Page-ID").alias("page"), field("Refers-To-Page-ID").alias("refers"), field("WARC-Target-URI").alias("url"),
        F.replace(field("WARC-Payload-Digest"), F.lit("sha1:"), F.lit("")).alias("digest"), F.regexp_extract("http", "Content-Length: ([0-9]+)", 1).alias("size"),
        F.when(F.col("kind") == "continuation", F.col("body")).otherwise(F.expr("substring(body, octet_length(http) + 5)")).alias("part"),
    )
    return rows.withColumns({"page": number("page"), "refers": number("refers"), "size": number("size")})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each archived page: ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` (``response`` or ``revisit``), ``refers_to`` and ``intact``.

    Size and digest of a response are taken from the bytes read; ``intact`` says whether they equal
    those in its header.  Those of a revisit are in its header.  Ids are whole numbers.
    """
    schema = "page_id bigint, url string, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint, intact boolean"

    def run(batches):
        now, digest, size = None, None, 0

        def ended():
            if now["kind"] == "revisit":
                return (now["page"], now["url"], now["size"], now["digest"], "revisit", now["refers"], True)
            found = base64.b32encode(digest.digest()).decode()
            return (now["page"], now["url"], size, found, "response", None, (size, found) == (now["size"], now["digest"]))

        for batch in batches:
            out = []
            parts = batch.column("part")
            for i, row in enumerate(batch.drop_columns(["part"]).to_pylist()):
                if now is None or row["record"] != now["record"]:
                    if now:
                        out.append(ended())
                    now, digest, size = row, hashlib.sha1(), 0
                part = parts[i].as_buffer()
                digest.update(part)
                size += part.size
            yield _rows(out)
        if now:
            yield _rows([ended()])

    def _rows(rows):
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.bool_()]
        columns = zip(*rows) if rows else [[]] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [x.split()[0] for x in schema.split(", ")])

    segments = read_segments(spark, path)
    again, size, digest = F.col("kind") == "revisit", F.octet_length("part").cast("bigint"), base32_sha1(F.col("part"))
    whole = segments.where(~F.col("segmented")).select(  # nothing of it lies elsewhere, so it needs no shuffle
        F.col("page").alias("page_id"), "url", F.when(again, F.col("size")).otherwise(size).alias("payload_bytes"), F.when(again, F.col("digest")).otherwise(digest).alias("payload_digest"),
        F.col("kind").alias("record_type"), F.when(again, F.col("refers")).alias("refers_to"), (again | ((size == F.col("size")) & (digest == F.col("digest")))).alias("intact"),
    )
    parts = segments.where("segmented").drop("segmented").repartition("record").sortWithinPartitions("record", "number")
    return whole.union(parts.mapInArrow(run, schema))
