"""Write pages as WARC archives and read archives back as a table of chunks.

A payload longer than one chunk becomes a WARC record followed by continuation
records, so no step holds more than a chunk of it. Reading gives one row per
chunk, by record and chunk number; a digest is carried from chunk to chunk.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_CHARS = 16_384
#: With the chunk size, this bounds an archive file, which one task reads.
RECORDS_PER_FILE = 2_000
#: A payload of fewer bytes is always stored, even if another record has the same.
SHORTEST_REVISIT = 1_000
CRLF = "\r\n"
HTTP_HEAD = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"
CHUNKS = ("record_id string, chunk int, chunks int, page_id string, url string, record_type string, "
          "refers_to string, payload_bytes bigint, payload_digest string, data binary")
RECORDS = ("record_id string, page_id string, url string, record_type string, refers_to string, "
           "payload_bytes bigint, payload_digest string, intact boolean")


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing if the value is null; line breaks cannot end it early."""
    clean = F.regexp_replace(value.cast("string"), r"[\r\n]", "")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit(CRLF)), F.lit(""))


def write_warc(pages: DataFrame, path: str, *, page_id: str = "page_id", url: str = "url",
               payload: str = "html") -> None:
    """Write each row of ``pages`` as a record of gzipped WARC files in ``path``.

    Of records with equal payloads of at least 1000 bytes, that with the largest
    page id is stored; the others revisit it. A null payload is written as an
    empty one, a null URL or id without its header; repeated rows each get a record.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"),
                        F.coalesce(F.col(payload), F.lit("")).alias("payload"))
    rows = rows.withColumns({"bytes": F.octet_length("payload").cast("long"),
                             "digest": F.sha1("payload")})
    copies = (rows.where(F.col("bytes") >= SHORTEST_REVISIT).groupBy("digest", "bytes")
              .agg(F.max("page_id").alias("stored"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    revisit = F.coalesce(F.col("stored") != F.col("page_id"), F.col("stored").isNotNull())
    rows = (rows.join(copies, ["digest", "bytes"], "left").withColumn("revisit", revisit)
            .withColumn("id", F.expr("uuid()"))
            .withColumn("parts", F.when(F.col("revisit") | (F.col("bytes") == 0), F.array(F.lit("")))
                        .otherwise(F.regexp_extract_all("payload", F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), F.lit(0))))
            .drop("payload").withColumn("chunks", F.size("parts"))
            .select("*", F.posexplode("parts").alias("at", "part")).drop("parts")
            .withColumn("chunk", F.col("at") + 1))
    first, long = F.col("chunk") == 1, F.col("chunks") > 1
    body = F.concat(F.when(first, HTTP_HEAD).otherwise(""), "part")
    kind = F.when(~first, "continuation").when(F.col("revisit"), "revisit").otherwise("response")
    urn = F.concat(F.lit("<urn:uuid:"), "id", F.lit(">"))
    head = F.concat(
        F.lit(f"WARC/1.0{CRLF}"), _header("WARC-Type", kind),
        _header("WARC-Record-ID", F.when(first, urn).otherwise(
            F.concat(F.lit("<urn:uuid:"), "id", F.lit("#"), "chunk", F.lit(">")))),
        _header("WARC-Date", F.date_format(
            F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _header("WARC-Segment-Number", F.when(long, F.col("chunk"))),
        _header("WARC-Segment-Origin-ID", F.when(~first, urn)),
        _header("Segment-Count", F.when(long, F.col("chunks"))),
        _header("Page-ID", F.col("page_id")), _header("Payload-Length", F.col("bytes")),
        _header("Refers-To-Page", F.when(F.col("revisit"), F.col("stored"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", F.octet_length("body")), F.lit(CRLF))
    # the blank lines that end a record are the writer's line separator
    (rows.withColumn("body", body).select(F.concat(head, "body").alias("record")).write
     .option("lineSep", CRLF * 2).option("maxRecordsPerFile", RECORDS_PER_FILE)
     .option("compression", "gzip").text(path))


def _records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of one archive."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
    while line := stream.readline():
        if not line.strip():
            continue
        headers = {}
        while (line := stream.readline().rstrip(b"\r\n")):
            name, _, value = line.decode().partition(": ")
            headers[name] = value
        yield headers, stream.read(int(headers["Content-Length"]))


def _chunk_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in CHUNKS.split(", ")]
    schema = pa.schema([("record_id", pa.string()), ("chunk", pa.int32()), ("chunks", pa.int32()),
                        *((n, pa.string()) for n in names[3:7]), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("data", pa.binary())])
    rows, size = [], 0
    for batch in batches:
        for content in batch.column(0):
            for h, block in _records(content.as_py()):
                chunk = int(h.get("WARC-Segment-Number", 1))
                data = block.partition(b"\r\n\r\n")[2] if chunk == 1 else block
                rows.append(dict(zip(names, (
                    h.get("WARC-Segment-Origin-ID", h["WARC-Record-ID"]), chunk,
                    int(h.get("Segment-Count", 1)), h.get("Page-ID"), h.get("WARC-Target-URI"),
                    h["WARC-Type"], h.get("Refers-To-Page"), int(h["Payload-Length"]),
                    h["WARC-Payload-Digest"].removeprefix("sha1:"), data))))
                size += len(data)
                if size > 4_000_000:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The archives in ``path`` as one row for each chunk of a record."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(_chunk_rows, CHUNKS)


def _digest_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and digest of each record from its chunks, which follow each other in order."""
    names = [f.split()[0] for f in RECORDS.split(", ")]
    digest, length = hashlib.sha1(), 0
    for batch in batches:
        out = []
        for i, row in enumerate(batch.drop_columns(["data"]).to_pylist()):
            if row["chunk"] == 1:
                digest, length, first = hashlib.sha1(), 0, row
            data = batch.column("data")[i].as_py()
            digest.update(data)
            length += len(data)
            if row["chunk"] == row["chunks"]:
                stored = first["record_type"] != "revisit"
                found = (length, digest.hexdigest()) if stored else (
                    first["payload_bytes"], first["payload_digest"])
                first["intact"] = found == (first["payload_bytes"], first["payload_digest"])
                first["payload_bytes"], first["payload_digest"] = found
                out.append({n: first[n] for n in names})
        yield pa.RecordBatch.from_pylist(out, pa.schema([
            *((n, pa.string()) for n in names[:5]), ("payload_bytes", pa.int64()),
            ("payload_digest", pa.string()), ("intact", pa.bool_())]))


def digest_records(chunks: DataFrame) -> DataFrame:
    """One row per record with the length and SHA-1 of its payload, computed from the chunks.

    ``intact`` tells whether they agree with the record's headers. Revisits hold
    no payload and keep what their headers say of the full one.
    """
    whole = chunks.where("chunks = 1")
    parted = chunks.where("chunks > 1").repartition("record_id").sortWithinPartitions("record_id", "chunk")
    return whole.mapInArrow(_digest_rows, RECORDS).union(parted.mapInArrow(_digest_rows, RECORDS))
