"""Web archives (WARC 1.1) with one Zstandard frame per record and a shared dictionary.

The dictionary is built from a sample of the records and stands in a skippable frame at the start of
each archive, as the published convention for ``.warc.zst`` files has it; every record can then be
read on its own. Records with equal payloads are stored once, as a response, and the others as
revisits that name it.

Archives are written by Spark's text sink, one row per file, so any file system that Spark writes to
will do and only complete task runs leave files. The sink ends each file with a line separator, for
which an empty skippable frame is used; readers pass over it. Null payloads are stored as empty
ones. Repeated rows give repeated records. Columns other than the three named ones are ignored.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Payloads from this many bytes on are stored once.
REVISIT_BYTES = 1000
#: The dictionary is built from so many payloads at most, with the smallest hashes, none longer than this.
SAMPLE_ROWS, SAMPLE_BYTES = 400, 1 << 16
DICTIONARY_BYTES = 1 << 16
#: An archive is closed when it holds this many compressed bytes.
ARCHIVE_BYTES = 16 << 20
_DICTIONARY_MAGIC = 0x184D2A5D
_EMPTY_FRAME = "P*M\x18\x00\x00\x00\x00"  # skippable, of length 0


def build_dictionary(pages: DataFrame) -> bytes:
    """A Zstandard dictionary from a bounded sample of (page_id, payload); empty if there is too little to learn from."""
    hashed = pages.where(F.length("payload").between(64, SAMPLE_BYTES)).select("payload", F.xxhash64("payload", "page_id").alias("hash"))
    # Every task sends its smallest hashes; only the payloads that belong to the sample follow.
    hashes = [r["hash"] for r in hashed.select("hash").orderBy("hash").limit(SAMPLE_ROWS).collect()]
    sample = hashed.where(F.col("hash") <= max(hashes)).orderBy("hash").limit(SAMPLE_ROWS).collect() if hashes else []
    payloads = sorted(bytes(r["payload"]) for r in sample)
    records = [_record("response", 0, "", p, "0" * 40, None) for p in payloads]
    if len(records) < 8:
        return b""
    try:
        return zstandard.train_dictionary(min(DICTIONARY_BYTES, sum(map(len, records)) // 8), records).as_bytes()
    except zstandard.ZstdError:
        return b""


def _record(kind: str, page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None, length: int | None = None) -> bytes:
    """One record. A revisit keeps the response's header with the full length, but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload) if length is None else length}\r\n\r\n".encode()
    head = [
        "WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>", "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html") -> None:
    """Write one record per row into the archives of a new ``folder``.

    Of the rows with equal payloads of at least ``REVISIT_BYTES`` that with the largest id is the response.
    """
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
        F.encode(F.coalesce(F.col(payload_col), F.lit("")), "UTF-8").alias("payload"),
    )
    dictionary = build_dictionary(rows)
    keyed = rows.withColumn("digest", F.sha1("payload")).withColumn("length", F.length("payload"))
    responses = (
        keyed.where(F.col("length") >= REVISIT_BYTES).groupBy("digest", "length")
        .agg(F.max("page_id").alias("response"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    # Only payloads that occur more than once are in this table; the payload of a revisit is dropped at once.
    revisit = F.col("page_id") < F.col("response")
    linked = keyed.join(responses, ["digest", "length"], "left").select(
        "page_id", "url", "digest", "length", F.when(revisit, F.col("response")).alias("refers_to"),
        F.when(revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )

    def archives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        head = struct.pack("<II", _DICTIONARY_MAGIC, len(dictionary)) + dictionary if dictionary else b""
        squeeze = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        frames, size = [head], 0
        for batch in batches:
            for r in batch.itertuples(index=False):
                source = None if pd.isna(r.refers_to) else int(r.refers_to)
                kind = "response" if source is None else "revisit"
                frames.append(squeeze.compress(_record(kind, r.page_id, r.url, r.payload, r.digest, source, r.length)))
                size += len(frames[-1])
                if size >= ARCHIVE_BYTES:
                    yield pd.DataFrame({"archive": [b"".join(frames)]})
                    frames, size = [head], 0
        if size:
            yield pd.DataFrame({"archive": [b"".join(frames)]})

    (
        linked.mapInPandas(archives, "archive binary").select(F.col("archive").cast("string"))
        .write.option("maxRecordsPerFile", 1).option("lineSep", _EMPTY_FRAME).text(folder)
    )


def parse_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the HTTP block of every record of an archive."""
    view, at, known = memoryview(data), 0, None
    unpack = zstandard.ZstdDecompressor()
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == _DICTIONARY_MAGIC:
                known = zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size]))
                unpack = zstandard.ZstdDecompressor(dict_data=known)
            at += 8 + size
            continue
        frame = unpack.decompressobj()
        record = b""
        while not frame.eof:
            part = view[at : at + (1 << 16)]
            if not part:
                raise ValueError("the archive ends within a record")
            record += frame.decompress(part)
            at += len(part)
        at -= len(frame.unused_data)
        head, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield fields, block[: int(fields["Content-Length"])]


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: page_id, url, record_type, refers_to, payload_digest, payload_bytes (of the full payload) and payload."""

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        page = lambda urn: int(urn.rsplit(":", 1)[1].rstrip(">"))
        for batch in batches:
            for content in batch["content"]:
                out = []
                for fields, block in parse_archive(content):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    length = next(int(x[16:]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
                    source = fields.get("WARC-Refers-To")
                    out.append((
                        page(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], fields["WARC-Type"], source and page(source),
                        fields["WARC-Payload-Digest"].removeprefix("sha1:"), length, payload,
                    ))
                    if len(out) == 500:
                        yield _frame(out)
                        out = []
                yield _frame(out)

    schema = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(records, schema)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = ["page_id", "url", "record_type", "refers_to", "payload_digest", "payload_bytes", "payload"]
    return pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})
