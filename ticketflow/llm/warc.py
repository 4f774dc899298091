"""Web archives (WARC 1.1) of separately compressed records that share a Zstandard dictionary.

Each file starts with a skippable frame that holds the dictionary, as archive readers expect it, and
then has one Zstandard frame per record. A small skippable frame behind each record tells its
compressed length, so that records can be found from the end without decompressing any.

Of pages with the same payload of at least ``min_revisit_bytes`` bytes, the one with the smallest
page_id is stored in full, the others as revisits of it. A null html is an empty payload. Rows that
repeat both the page_id and the payload are all stored alike. A page without page_id is stored in
full unless another page with its payload has one. A null url leaves out the target header. An
empty table gives no archive.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketflow.llm.blobs import read_blobs, write_blobs
from ticketflow.llm.sampling import hashed_sample

DICTIONARY_MAGIC, TRAILER_MAGIC = 0x184D2A5D, 0x184D2A50
TRAILER = struct.Struct("<III")
END = b"\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id: int | None, url: str | None, html: bytes, digest: str, first: int | None, date: str) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(html) + END
    revisit = first is not None
    block = http if revisit else http + html
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        headers.append("WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in url))
    headers += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response"]
    if revisit:
        headers += [f"WARC-Refers-To: <urn:page:{first}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    return "\r\n".join([*headers, f"Content-Length: {len(block)}"]).encode() + END + block + END


def _trailed(frame: bytes) -> bytes:
    """A frame with the skippable frame that tells its length and ends with a line break."""
    return frame + TRAILER.pack(TRAILER_MAGIC, 5, len(frame)) + b"\n"


def _compressed(dictionary: bytes, date: str, level: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer, started = zstandard.ZstdCompressor(level=level, dict_data=trained), False
        for batch in batches:
            rows = [] if started or not len(batch) else [_trailed(struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary)]
            started = started or len(batch) > 0
            rows += [_trailed(writer.compress(_record(*row.values(), date))) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], names=["data"])

    return run


def train_dictionary(pages: DataFrame, sample_rows: int = 400, row_bytes: int = 1 << 16, size: int = 1 << 16) -> bytes:
    """A dictionary from at most ``sample_rows`` records, of each the first ``row_bytes`` bytes at most.

    Records are chosen by a hash of their address and id. It only helps compression: any dictionary
    gives back the same records. Too few or too uniform records give an empty one.
    """
    some = hashed_sample(pages, F.xxhash64("url", "page_id"), sample_rows, pages.count())
    some = some.select("page_id", "url", F.expr(f"substring(html, 1, {row_bytes})").alias("html"), "digest").collect()
    records = [_record(r["page_id"], r["url"], bytes(r["html"]), r["digest"], None, "2000-01-01T00:00:00Z") for r in some]
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 100, date: str = "2000-01-01T00:00:00Z", level: int = 3) -> None:
    """Write ``pages`` (``page_id, url, html``) as dictionary-compressed archives; ``date`` is the records' date."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("html"))
    pages = pages.withColumn("digest", F.sha2("html", 256))
    dictionary = train_dictionary(pages)
    shared = pages.where(F.octet_length("html") >= min_revisit_bytes).groupBy("digest").agg(F.count("*").alias("n"), F.min("page_id").alias("first")).where("n > 1")
    pages = pages.join(shared.select("digest", "first"), "digest", "left")
    pages = pages.withColumn("first", F.when(F.coalesce(F.col("page_id") != F.col("first"), F.col("first").isNotNull()), F.col("first")))
    rows = pages.select("page_id", "url", "html", "digest", "first").mapInArrow(_compressed(dictionary, date, level), "data binary")
    write_blobs(rows, path, "\n")


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive, last one first."""
    kind, size = struct.unpack_from("<II", content)
    if kind != DICTIONARY_MAGIC:
        raise ValueError("the archive has no leading dictionary")
    dictionary = content[8 : 8 + size]
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if size else None)
    end, first = len(content), 8 + size + TRAILER.size + 1
    while end > first:
        end -= TRAILER.size + 1
        length = TRAILER.unpack_from(content, end)[2]
        head, _, rest = reader.decompress(content[end - length : end]).partition(END)
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        yield headers, rest[: int(headers["Content-Length"])]
        end -= length


def _page_of(urn: str | None) -> int | None:
    return int(urn[10:-1]) if urn and urn[10:-1] else None


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for headers, block in read_records(content.as_buffer().to_pybytes()):
                http, _, payload = block.partition(END)
                size, digest = int(http.rpartition(b": ")[2]), headers["WARC-Payload-Digest"].removeprefix("sha256:")
                if headers["WARC-Type"] == "response":
                    size, stored = len(payload), digest
                    digest = hashlib.sha256(payload).hexdigest()
                    if digest != stored:
                        raise ValueError(f"record {headers['WARC-Record-ID']} does not match its digest")
                rows.append((_page_of(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"], _page_of(headers.get("WARC-Refers-To"))))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived record; stored payloads are checked against their digests."""
    return read_blobs(spark, path).mapInArrow(_summaries, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")
