"""Read and write WARC archives compressed with a Zstandard dictionary.

The layout follows the IIPC's "Zstandard Compression for WARC Files": a skippable frame with the dictionary comes
first, followed by one frame per record, so a reader can seek to any record's offset. Archives are written through
Spark's file writer, which supports any file system Spark can access and commits atomically when tasks are retried.
"""

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from math import ceil
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tripgrid.llm.tables import settle
from tripgrid.llm.texts import BATCH_BYTES, iter_bounded_slices
from tripgrid.operators.spreading import broadcast_if_small, skew_join, measure_bytes

ARCHIVE_SUFFIX = ".warc.zst"

# Magic numbers of skippable frames, and of the skippable frame that holds the dictionary.
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D

# Limits for dictionary training: the number of sampled records, and the leading payload bytes taken from each.
_SAMPLE_RECORDS, _SAMPLE_BYTES = 1024, 16_384

_URI_SAFE_CHARACTERS = "!#$%&'()*+,/:;=?@[]"
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "archive": pa.string(),
        "offset": pa.int64(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 16 * 2**20,
    dictionary_bytes: int = 112_640,
    level: int = 3,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to archives of about `archive_bytes` in a new `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a
    response and the others as revisit records that refer to it. Rows sharing that id are also responses, and a null
    id sorts lowest. A null html becomes an empty payload, a null url becomes `about:blank`, and characters that are
    invalid in a URI are percent-encoded. Records are never split, so a large page can push an archive past
    `archive_bytes`.
    """
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _build_captures(pages, min_revisit_bytes)
    dictionary = _train_dictionary(
        captures, pages.count(), date, dictionary_bytes, level
    )
    compressed_dictionary = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary
    )
    dictionary_frame = (
        struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(compressed_dictionary))
        + compressed_dictionary
    )

    def build_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
        )
        archive = bytearray(dictionary_frame)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_bounded_slices(batch["payload"])
        ):
            for capture in chunk.to_pylist():
                archive += compressor.compress(_serialize_record(capture, date))
                if len(archive) >= archive_bytes:
                    yield pa.record_batch({"archive": pa.array([archive], pa.binary())})
                    archive = bytearray(dictionary_frame)
        if len(archive) > len(dictionary_frame):
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    # The text writer passes bytes through unchanged. The line separator is an empty skippable frame, which readers ignore.
    files = captures.mapInArrow(build_archives, "archive binary").select(
        F.col("archive").cast("string")
    )
    line_separator = struct.pack("<II", _SKIPPABLE_FRAME_MAGICS[0], 0).decode("ascii")
    files.write.option("maxRecordsPerFile", 1).text(
        folder, compression="none", lineSep=line_separator
    )
    _rename_part_files(pages.sparkSession, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archives in `folder` into one row per record, including its `archive` path and frame `offset`.

    `payload_bytes` and `payload_digest` (hex SHA-1) describe the full payload. For a revisit record, `payload` is null
    and `refers_to` is the `page_id` of the original response. A corrupt archive raises an error. Each task holds one
    archive in memory at a time.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, record in _iter_frames(memoryview(content.as_buffer())):
                    rows.append(
                        _parse_record(record) | {"archive": path, "offset": offset}
                    )
                    n_bytes += len(record)
                    if n_bytes >= 4 * BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{ARCHIVE_SUFFIX}")
        .load(folder)
    )
    return files.select("path", "content").mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _build_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its `payload` and, for revisits, the id and url of the `original`."""
    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank")).alias("url")
    payload = (
        F.coalesce(F.col("html").cast("string"), F.lit(""))
        .cast("binary")
        .alias("payload")
    )
    hashed_pages = pages.select(F.col("page_id").cast("long"), url, payload).withColumn(
        "content", F.sha2("payload", 256)
    )
    by_content = hashed_pages.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    originals = by_content.agg(
        F.max(F.struct("page_id", "url")).alias("original"),
        F.count("*").alias("n_pages"),
    )
    originals = settle(originals.where("n_pages > 1").drop("n_pages"))
    is_revisit = ~F.col("original.page_id").eqNullSafe(F.col("page_id"))
    joined = skew_join(
        hashed_pages,
        broadcast_if_small(originals, measure_bytes(originals)),
        "content",
        "left",
    )
    return joined.select(
        "page_id",
        "url",
        "payload",
        F.when(is_revisit, F.col("original")).alias("original"),
    )


def _train_dictionary(
    captures: DataFrame, n_pages: int, date: str, size: int, level: int
) -> bytes:
    is_sampled = (
        F.pmod(F.xxhash64("page_id", "url"), F.lit(n_pages // _SAMPLE_RECORDS + 1)) == 0
    )
    truncated = captures.where(is_sampled).withColumn(
        "payload", F.substring("payload", 1, _SAMPLE_BYTES)
    )
    sample = [row.asDict(recursive=True) for row in truncated.take(_SAMPLE_RECORDS)]
    placeholder = {
        "page_id": None,
        "url": "about:blank",
        "payload": b"",
        "original": None,
    }
    records = [_serialize_record(capture, date) for capture in sample or [placeholder]]
    # Training fails with too few samples, so repeat the records to get at least 32.
    return zstandard.train_dictionary(
        size, records * ceil(32 / len(records)), k=512, d=8, level=level
    ).as_bytes()


def _record_id(page: dict, digest: str) -> str:
    name = f"{page['url']} {page['page_id']} {digest}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def _serialize_record(capture: dict, date: str) -> bytes:
    payload = capture["payload"]
    original = capture["original"]
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = block.encode() + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"], _URI_SAFE_CHARACTERS),
        "WARC-Payload-Digest": digest,
        "Page-ID": capture["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_SAFE_CHARACTERS),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _rename_part_files(spark: SparkSession, folder: str) -> None:
    """Replace the `.txt` suffix of non-empty part files with `ARCHIVE_SUFFIX`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in fs.listStatus(hadoop_path(folder)):
        name = status.getPath().getName()
        if name.endswith(".txt") and status.getLen():
            if not fs.rename(
                status.getPath(),
                hadoop_path(folder, name.removesuffix(".txt") + ARCHIVE_SUFFIX),
            ):
                raise OSError(f"could not rename {name} in {folder}")


def _iter_frames(archive: memoryview) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and decompressed content of each non-skippable frame."""
    decompressor = zstandard.ZstdDecompressor()
    position = 0
    while position < len(archive):
        offset, (magic, size) = position, struct.unpack_from("<II", archive, position)
        if magic in _SKIPPABLE_FRAME_MAGICS:
            position += 8 + size
            if magic == _DICTIONARY_FRAME_MAGIC:
                frame_data = bytes(archive[offset + 8 : position])
                dictionary = (
                    zstandard.decompress(frame_data)
                    if frame_data.startswith(zstandard.FRAME_HEADER)
                    else frame_data
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(dictionary)
                )
            continue
        frame, chunks = decompressor.decompressobj(), []
        while not frame.eof:
            if position >= len(archive):
                raise ValueError(
                    f"the archive ends within the record at offset {offset}"
                )
            chunks.append(frame.decompress(archive[position : position + 8192]))
            position = min(position + 8192, len(archive))
        position -= len(frame.unused_data)
        yield offset, b"".join(chunks)


def _split_message(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a message into its headers, keyed by lowercase name, and its body. The start line is skipped."""
    header, _, body = message.partition(b"\r\n\r\n")
    lines = (
        line.partition(":")
        for line in header.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in lines}, body


def _parse_record(record: bytes) -> dict:
    fields, body = _split_message(record)
    block = body[: int(fields["content-length"])]
    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, payload = _split_message(block) if is_http else ({}, block)
    algorithm, _, expected_digest = fields.get("warc-payload-digest", "").partition(":")
    expected_digest = (
        base64.b32decode(expected_digest).hex() if algorithm == "sha1" else None
    )
    if fields["warc-type"] == "revisit":
        payload = None
        length = http_headers.get("content-length")
        digest = expected_digest
    else:
        length = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if expected_digest not in (None, digest):
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not have its stated digest"
            )
    int_fields = {
        "page_id": fields.get("page-id"),
        "refers_to": fields.get("refers-to-page-id"),
        "payload_bytes": length,
    }
    return {
        name: None if value is None else int(value)
        for name, value in int_fields.items()
    } | {
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "payload_digest": digest,
        "payload": payload,
    }
