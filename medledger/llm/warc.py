"""Web archives (WARC) of pages, written and read by Spark as tables of chunks.

A payload becomes rows of a record identifier, a segment number and a chunk of text;
segments are the standard's way to continue a record.  No task ever has to hold an
oversized record's serialised form, and when archives are read back, chunks stream past in
order while a running digest is carried along.

Of records with equal payloads, one is a ``response`` and the others are ``revisit``
records that name it, without the payload but with its length and digest.

A reader finds records by the line ``WARC/1.1`` after an empty line, so a payload that
contains ``WARC/1.1`` is cut into segments within it.

Results for unusual rows: a NULL payload is empty; a NULL url is left out of the header;
every row gets a record, repeated rows too, and rows that repeat both the id and the
payload of a response are responses themselves; a row without an id revisits the smallest
id, if there is one; an empty table gives an empty archive; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of payload in one segment.
CHUNK_CHARS = 1 << 20
#: Bytes from which equal payloads are stored once.
REVISIT_BYTES = 100
#: Shares into which the pages of one payload are dealt, so that no task gets all of them.
SPREAD = 64

_VERSION = "WARC/1.1"
#: The standard's name for revisits that found an equal payload.
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BREAK = "\r\n"
_END = _BREAK * 2


def records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> DataFrame:
    """One row per page with its payload's length and digest, ``record_type`` and ``refers_to``."""
    payload = F.coalesce(F.col(payload_col), F.lit(""))
    rows = pages.select(
        F.col(id_col).alias("page_id"),
        F.col(url_col).alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha2(payload, 256).alias("payload_digest"),
    )
    shared = (
        rows.where(F.col("payload_bytes") >= REVISIT_BYTES)
        .groupBy("payload_digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
        .where("copies > 1 AND first IS NOT NULL")
        .select("payload_digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("share"))
    )
    share = F.pmod(F.xxhash64("page_id", "url"), F.lit(SPREAD)).cast("int")
    repeats = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    return rows.withColumn("share", share).join(shared, ["payload_digest", "share"], "left").select(
        *rows.columns,
        F.when(repeats, "revisit").otherwise("response").alias("record_type"),
        F.when(repeats, F.col("first")).alias("refers_to"),
    )


def write_archives(found: DataFrame, folder: str) -> None:
    """Write the rows of ``records`` as compressed archives, one a task, into a new folder."""
    payload = F.when(F.col("record_type") == "response", F.col("payload")).otherwise("")
    parts = F.when(payload.contains(_VERSION), F.split(payload, "(?<=WARC)(?=/1\\.1)")).otherwise(F.array(payload))
    chunks = F.flatten(
        F.transform(
            parts,
            lambda part: F.transform(
                F.sequence(F.lit(0), F.greatest(F.ceil(F.length(part) / CHUNK_CHARS) - 1, F.lit(0)).cast("int")),
                lambda k: F.substring(part, k * CHUNK_CHARS + 1, F.lit(CHUNK_CHARS)),
            ),
        )
    )
    segments = found.withColumn("record", F.expr("uuid()")).select(
        "record", "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to",
        F.size(chunks).alias("segments"), F.posexplode(chunks).alias("segment", "chunk"),
    )
    first, revisit = F.col("segment") == 0, F.col("record_type") == "revisit"
    parted = F.col("segments") > 1
    now = F.to_utc_timestamp(F.current_timestamp(), F.current_timezone())
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_BREAK))
    header = F.concat_ws(
        "",
        F.lit(_VERSION + _BREAK),
        field("WARC-Type", F.when(first, F.col("record_type")).otherwise("continuation")),
        field("WARC-Record-ID", F.concat(F.lit("<urn:uuid:"), F.when(first, F.col("record")).otherwise(F.expr("uuid()")), F.lit(">"))),
        field("WARC-Segment-Origin-ID", F.when(~first, F.concat(F.lit("<urn:uuid:"), F.col("record"), F.lit(">")))),
        field("WARC-Segment-Number", F.when(parted, F.col("segment") + 1)),
        field("WARC-Segment-Total-Length", F.when(parted & (F.col("segment") == F.col("segments") - 1), F.col("payload_bytes"))),
        field("WARC-Profile", F.when(revisit, F.lit(_SAME_PAYLOAD))),
        field("WARC-Date", F.date_format(now, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        field("WARC-Target-URI", F.regexp_replace("url", "[\\x00-\\x20\\x7F]", "%20")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("payload_digest"))),
        field("X-Payload-Length", F.col("payload_bytes")),
        field("X-Page-ID", F.col("page_id")),
        field("X-Refers-To-Page-ID", F.col("refers_to")),
        field("Content-Length", F.octet_length("chunk")),
        F.lit(_BREAK),
    )
    lines = segments.select(F.concat(header, F.col("chunk")).alias("value"))
    lines.write.option("lineSep", _END).option("compression", "gzip").text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Chunks of all records: ``record, segment``, header fields, ``chunk`` and whether it is the ``whole`` payload."""
    texts = spark.read.option("lineSep", f"{_END}{_VERSION}{_BREAK}").text(folder)
    parts = texts.withColumn("cut", F.locate(_END, "value")).select(
        F.substring("value", F.lit(1), F.col("cut") + 1).alias("header"),
        F.substring("value", F.col("cut") + 4, F.length("value")).alias("rest"),
    )
    field = lambda name: F.regexp_extract("header", f"(?:^|\\n){name}: ([^\\r]*)\\r", 1)
    optional = lambda name: F.nullif(field(name), F.lit(""))
    # The last record of a file still has the end mark that parts the others.
    rest, size = F.col("rest"), field("Content-Length").cast("long")
    return parts.select(
        F.coalesce(optional("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record"),
        F.coalesce(optional("WARC-Segment-Number").cast("int"), F.lit(1)).alias("segment"),
        optional("WARC-Segment-Number").isNull().alias("whole"),
        field("WARC-Type").alias("record_type"),
        optional("X-Page-ID").alias("page_id"),
        optional("X-Refers-To-Page-ID").alias("refers_to"),
        field("X-Payload-Length").cast("long").alias("payload_bytes"),
        F.substring(field("WARC-Payload-Digest"), 8, 64).alias("payload_digest"),
        F.when(F.octet_length(rest) > size, F.substring(rest, F.lit(1), F.length(rest) - len(_END))).otherwise(rest).alias("chunk"),
    )


_RESULT = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def _digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per record from its chunks in order; fails if a payload isn't what its header says."""
    current, digest, size = None, hashlib.sha256(), 0

    def close() -> dict:
        stated = current["payload_bytes"], current["payload_digest"]
        found = (current["size"], current["digest"]) if current["whole"] else (size, digest.hexdigest())
        if current["record_type"] == "response" and found != stated:
            raise ValueError(f"the payload of {current['record']} is damaged")
        return {name: current[name] for name in _RESULT}

    shape = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.string()) for n in _RESULT])
    for batch in batches:
        done = []
        chunks = batch.column("chunk").cast(pa.binary())
        rows = batch.drop_columns(["chunk"]).to_pylist()
        for row, chunk in zip(rows, chunks, strict=True):
            if row["segment"] == 1:
                if current:
                    done.append(close())
                current, digest, size = row, hashlib.sha256(), 0
            if not row["whole"]:
                data = chunk.as_buffer()
                digest.update(data)
                size += len(data)
        yield pa.RecordBatch.from_pylist(done, shape)
    if current:
        yield pa.RecordBatch.from_pylist([close()], shape)


def payload_digests(chunks: DataFrame) -> DataFrame:
    """Per record of ``read_archives``: its page, payload length and digest, type and reference.

    A payload in one piece is digested where it is read; only pieces of larger ones move, to
    meet in order.
    """
    kinds = ", ".join(f"{n} {'bigint' if n == 'payload_bytes' else 'string'}" for n in _RESULT)
    digested = chunks.withColumns({
        "digest": F.when(F.col("whole"), F.sha2("chunk", 256)),
        "size": F.when(F.col("whole"), F.octet_length("chunk")),
        "chunk": F.when(~F.col("whole"), F.col("chunk")),
    })
    return digested.repartition("record").sortWithinPartitions("record", "segment").mapInArrow(_digested, kinds)
