"""WARC archives of web pages: writing with revisit records, and reassembly of segments.

Each page is one record, compressed as a gzip member of its own, whose block is an HTTP
response in chunked transfer framing. A block longer than a segment continues in
``continuation`` records that name the first one as their origin.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesflow.llm.files import open_folder
from seriesflow.llm.staging import Stage

CHUNK = 4096
HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"


def write_archives(pages: DataFrame, folder: str, segment_bytes: int = 16384, min_revisit_bytes: int = 100) -> DataFrame:
    """Write (page_id, url, html) as ``.warc.gz`` files and return their paths and record counts.

    The payload is the html in UTF-8; null counts as empty. Of the pages with equal payloads
    of at least ``min_revisit_bytes``, the one with the smallest page_id is a ``response`` and
    the others are ``revisit`` records that refer to it by its record id. All other pages are
    responses. Where that page_id comes several times with this payload, each of its rows is a
    response, and revisits name the page only, as no single record stands for it.
    Each task writes one file; an empty table gives none.
    """
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    first = (
        pages.where(F.length("payload") >= min_revisit_bytes).groupBy("digest", "page_id").agg(F.count("*").alias("n"))
        .groupBy("digest").agg(F.min("page_id").alias("first"), F.min_by("n", "page_id").alias("rows"), F.sum("n").alias("n"))
        .where("n > 1").select("digest", "first", (F.col("rows") == 1).alias("single"))
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    open_folder(folder, create=True)
    written = pages.join(first, "digest", "left").mapInArrow(
        lambda b: _write(b, folder, segment_bytes, date), "path string, records long"
    )
    return Stage(pages.sparkSession, "warc").save(written, "manifest")


def read_archives(manifest: DataFrame) -> DataFrame:
    """Read every record back: page_id, record_type, refers_to, payload, payload_bytes,
    payload_digest and complete.

    Segments are grouped by their origin, put in order and checked against the total length;
    a record that lacks one has ``complete`` false and no payload. A revisit record holds no
    payload; its length and digest come from its headers.
    """
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = manifest.select("path").repartition(tasks, "path")
    record = "origin string, type string, refers_to long, digest string, segment int, total long, block binary"
    single = paths.mapInArrow(lambda b: _read(b, segmented=False), record)
    parts = paths.mapInArrow(lambda b: _read(b, segmented=True), record)
    joined = parts.groupBy("origin").agg(
        F.max("type").alias("type"), F.max("refers_to").alias("refers_to"), F.max("digest").alias("digest"),
        F.max("segment").alias("segment"), F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("segment", "block"))).alias("parts"),
    ).withColumn("block", F.aggregate("parts", F.lit(b""), lambda all_, part: F.concat(all_, part["block"])))
    whole = F.size("parts") == F.col("segment")
    joined = joined.withColumn("block", F.when(whole & (F.length("block") == F.col("total")), F.col("block")))
    return single.unionByName(joined.drop("parts")).mapInArrow(
        _payloads,
        "page_id long, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string, complete boolean",
    ).withColumn("payload_digest", F.coalesce(F.sha2("payload", 256), "payload_digest"))


def _record(kind: str, record_id: str, block: bytes, date: str, **more: object) -> bytes:
    fields = {"WARC-Type": kind, "WARC-Record-ID": f"<{record_id}>", "WARC-Date": date} | {
        k.replace("_", "-"): v for k, v in more.items() if v is not None
    } | {"Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    gz = zlib.compressobj(6, wbits=31)
    return gz.compress(head.encode() + block + b"\r\n\r\n") + gz.flush()


def _chunked(payload: bytes) -> bytes:
    parts = [payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], folder: str, segment_bytes: int, date: str) -> Iterator[pa.RecordBatch]:
    store, root = open_folder(folder)
    attempt = uuid.uuid4().hex  # a repeated task writes another file; only the accepted one is listed
    path, out, records = f"{root}/pages-{attempt}.warc.gz", None, 0
    for batch in batches:
        for row in batch.to_pylist():
            out = out or store.open_output_stream(path, compression=None)
            page, url = row["page_id"], re.sub(r"\s+", "%20", row["url"] or "") or None
            origin = f"urn:page:{row['first']}:{row['digest']}" if row["single"] else f"urn:page:{row['first']}"
            # The id of a response that others refer to follows from its page, since they may be written elsewhere.
            record_id = origin if row["single"] and page == row["first"] else f"urn:page:{page}:{attempt[:12]}{records}"
            about = {"WARC_Target_URI": url, "WARC_Payload_Digest": f"sha256:{row['digest']}",
                     "Content_Type": "application/http;msgtype=response"}
            if row["first"] is not None and row["first"] != page:
                block = f"{HEADERS}Content-Length: {len(row['payload'])}\r\n\r\n".encode()
                out.write(_record("revisit", record_id, block, date, WARC_Refers_To=f"<{origin}>", **about,
                                  WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
            else:
                block = f"{HEADERS}Transfer-Encoding: chunked\r\n\r\n".encode() + _chunked(row["payload"])
                parts = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
                out.write(_record("response", record_id, parts[0], date, **about, WARC_Segment_Number=1 if len(parts) > 1 else None))
                for n, part in enumerate(parts[1:], 2):
                    out.write(_record("continuation", f"{record_id}:{n}", part, date, WARC_Segment_Origin_ID=f"<{record_id}>",
                                      WARC_Segment_Number=n, WARC_Segment_Total_Length=len(block) if n == len(parts) else None))
            records += 1
    if out:
        out.close()
        yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([records], pa.int64())})


def members(stream, size: int = 1 << 20) -> Iterator[bytes]:
    """Each gzip member of a stream, decompressed; one member is held at a time."""
    data = stream.read(size)
    while data:
        gz, parts = zlib.decompressobj(wbits=31), []
        while not gz.eof:
            if not data and not (data := stream.read(size)):
                raise ValueError("the archive ends within a record")
            parts.append(gz.decompress(data))
            data = gz.unused_data
        yield b"".join(parts)
        data = data or stream.read(size)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _read(batches: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, _ = open_folder(path)
            with store.open_input_stream(path, compression=None) as stream:
                rows, held = [], 0
                for record in members(stream):
                    head, _, rest = record.partition(b"\r\n\r\n")
                    fields = _fields(head)
                    if ("warc-segment-number" in fields) != segmented:
                        continue
                    refers = re.search(r"urn:page:(-?\d+)", fields.get("warc-refers-to", ""))
                    rows.append((
                        fields.get("warc-segment-origin-id", fields["warc-record-id"]).strip("<>"),
                        None if fields["warc-type"] == "continuation" else fields["warc-type"],
                        int(refers[1]) if refers else None, fields.get("warc-payload-digest", "").rpartition(":")[2] or None,
                        int(fields.get("warc-segment-number", 1)),
                        int(fields["warc-segment-total-length"]) if "warc-segment-total-length" in fields else None,
                        rest[: int(fields["content-length"])],
                    ))
                    held += len(rest)
                    if held > 4 << 20:
                        yield _rows(rows)
                        rows, held = [], 0
                if rows:
                    yield _rows(rows)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    types = {"origin": pa.string(), "type": pa.string(), "refers_to": pa.int64(), "digest": pa.string(),
             "segment": pa.int32(), "total": pa.int64(), "block": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types.values())], list(types))


def dechunk(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 4 + size


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads, sizes = [], []
        for kind, block in zip(batch.column("type").to_pylist(), batch.column("block").to_pylist()):
            head, _, body = (block or b"").partition(b"\r\n\r\n")
            fields = _fields(head)
            if block is None or kind == "revisit":
                payload = None
            else:
                payload = dechunk(body) if fields.get("transfer-encoding") == "chunked" else body
            payloads.append(payload)
            sizes.append(int(fields["content-length"]) if payload is None and "content-length" in fields else payload and len(payload) or 0)
        pages = [p.split(":")[2] for p in batch.column("origin").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([None if p == "None" else int(p) for p in pages], pa.int64()), batch.column("type"), batch.column("refers_to"),
             pa.array(payloads, pa.binary()), pa.array(sizes, pa.int64()), batch.column("digest"), batch.column("block").is_valid()],
            ["page_id", "record_type", "refers_to", "payload", "payload_bytes", "payload_digest", "complete"],
        )
