"""Read and write WARC files in which each record is a Zstandard frame compressed with a shared dictionary."""

from __future__ import annotations

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.filesystem import Folder
from tallyhouse.llm.arrays import byte_lengths, chunk_by_size
from tallyhouse.llm.documents import build_corpus_lookup
from tallyhouse.llm.warc_records import (
    FrameReader,
    MalformedArchive,
    build_record,
    build_dictionary_frame,
    format_digest,
    build_skippable_frame_header,
    parse_digest,
    parse_record,
    verify_digest,
)

_SUFFIX = ".warc.zst"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_HTTP_HEAD_END = re.compile(rb"\r?\n\r?\n|\Z")
_HTTP_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)
_URI_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_CHUNK_BYTES = 2 << 20
_DICTIONARY_BYTES = 32 << 10

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_record_bytes: int = 256 << 20,
    stream_from_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the ``.warc.zst`` files under ``path`` into one row per record, distributing the files across tasks.

    The columns are ``file`` and ``offset`` (of the record's frame), ``record_type``, ``url``, ``headers`` (keyed by
    lowercase name), ``http_head``, ``payload`` (as stored), ``payload_bytes`` and ``payload_digest`` (SHA-1 in hex).
    A revisit record has no payload; the last two columns describe the original payload, where its headers provide them.

    Checksums, version, mandatory headers, lengths and digests are validated. A malformed record fails the job unless
    ``strict`` is false, in which case it yields a row with only ``file``, ``offset`` and ``error``, and reading continues
    if the next frame can be located. Records over ``max_record_bytes`` are treated as malformed. Empty files and
    directories yield no rows.

    Files of at least ``stream_from_bytes`` are never fully loaded into memory. They are streamed through Arrow's
    filesystems, which must be able to access the path from the executors.
    """
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    is_large = F.col("length") >= stream_from_bytes
    archives = (
        files.where(~is_large)
        .select("path", "content")
        .union(files.where(is_large).select("path", F.lit(None)))
    )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, Any]]:
        for batch in batches:
            for file, content in zip(batch["path"].to_pylist(), batch["content"]):
                with (
                    pa.BufferReader(content.as_buffer())
                    if content.is_valid
                    else _open(file)
                ) as stream:
                    for row in _iter_archive_rows(
                        FrameReader(stream, max_record_bytes)
                    ):
                        if strict and "error" in row:
                            raise MalformedArchive(
                                f"{file}, offset {row['offset']}: {row['error']}"
                            )
                        yield {"file": file, **row}

    return archives.mapInArrow(
        lambda batches: _batch_rows(read_records(batches)),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def write_warc(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to a new directory, one WARC file per input partition.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is written as a response
    record and the others as revisit records referring to it. IDs are stored in the ``Page-ID`` and ``Refers-To-Page-ID``
    fields. Each file has a compression dictionary trained on its first records, unless there are too few.

    Null HTML becomes an empty payload and a null URL becomes ``about:blank``; characters not allowed in a URI are
    percent-encoded. A null ID is omitted and sorts lowest. Duplicate rows produce identical records. Other columns
    are ignored.
    """
    date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
    )
    originals = (
        hashed.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    joined = build_corpus_lookup(originals, ["digest"], weight="copies").attach(hashed)
    chunks = joined.select(
        "page_id", "url", "payload", F.nullif("original", "page_id").alias("original")
    ).mapInArrow(lambda batches: _iter_compressed_chunks(batches, date), "chunk binary")
    # Spark's text writer passes bytes through unchanged, and commits each task's file exactly once on any filesystem.
    chunks.select(F.col("chunk").cast("string")).write.option(
        "maxRecordsPerFile", 0
    ).text(output_dir, "none", "\n")
    output_folder = Folder(pages.sparkSession, output_dir)
    for name in output_folder.matches("part-*.txt"):
        output_folder.rename(name, name.removesuffix(".txt") + _SUFFIX)


def _open(uri: str) -> BinaryIO:
    filesystem, path = fs.FileSystem.from_uri(quote(uri, "/:@"))
    return io.BufferedReader(
        filesystem.open_input_stream(path, compression=None), _CHUNK_BYTES
    )


def _iter_archive_rows(reader: FrameReader) -> Iterator[dict[str, Any]]:
    try:
        for frame in reader:
            try:
                yield {
                    "offset": reader.offset,
                    **_record_to_row(*parse_record(reader.decode(frame))),
                }
            except MalformedArchive as error:
                yield {"offset": reader.offset, "error": str(error)}
    except MalformedArchive as error:
        yield {
            "offset": reader.offset,
            "error": f"{error}; the rest of the file was not read",
        }


def _record_to_row(fields: dict[str, str], block: bytes) -> dict[str, Any]:
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    header_end = _HTTP_HEAD_END.search(block).end() if is_http else 0
    header = block[:header_end]
    payload = block[header_end:]
    row = {
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "headers": fields,
        "http_head": header,
    }
    if fields["warc-type"] == "revisit":
        length_match = _HTTP_LENGTH.search(header)
        digest = parse_digest(fields.get("warc-payload-digest", ""))
        sha1 = digest[1].hex() if digest and digest[0] == "sha1" else None
        return {
            **row,
            "payload_bytes": length_match and int(length_match[1]),
            "payload_digest": sha1,
        }
    # The payload digest covers the full entity body, which truncated, segmented or chunked records don't store verbatim.
    if (
        not fields.keys() & {"warc-truncated", "warc-segment-number"}
        and b"transfer-encoding:" not in header.lower()
    ):
        verify_digest(fields, "warc-payload-digest", payload)
    return {
        **row,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
    }


def _batch_rows(rows: Iterable[dict[str, Any]]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("payload", b"")) + 1024
        if buffered_bytes >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _iter_compressed_chunks(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[pa.RecordBatch]:
    """Yield one task's archive as compressed chunks.

    Each chunk ends with a skippable frame header so that readers ignore the newline appended by the text writer.
    """
    record_groups = (
        [_build_page_record(date, **page) for page in batch[chunk].to_pylist()]
        for batch in batches
        for chunk in chunk_by_size(byte_lengths(batch["payload"]), _CHUNK_BYTES)
    )
    if not (first_group := next(record_groups, None)):
        return
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, first_group, k=256, d=8
        )
        dict_frame = build_dictionary_frame(dictionary.as_bytes())
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    encoder = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    for records in chain([first_group], record_groups):
        yield pa.record_batch(
            {
                "chunk": [
                    b"".join(
                        [
                            dict_frame,
                            *map(encoder.compress, records),
                            build_skippable_frame_header(1),
                        ]
                    )
                ]
            }
        )
        dict_frame = b""


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: int | None,
) -> bytes:
    digest = format_digest(hashlib.sha1(payload).digest())

    def build_record_id(page_key: object) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}#{page_key}').urn}>"

    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": build_record_id(url if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
        "Page-ID": page_id,
    }
    if original is None:
        return build_record(fields, _HTTP_HEAD % len(payload) + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": build_record_id(original),
        "Refers-To-Page-ID": original,
    }
    return build_record(fields, _HTTP_HEAD % len(payload))
