"""Test WARC round trips, format compliance and corruption reporting.

All pages and archive corruptions are synthetic.
"""

from __future__ import annotations

import hashlib
import io
import random
import struct

import pytest
import zstandard

from tallyhouse.llm.queries import archived_pages
from tallyhouse.llm.tables import PAGES
from tallyhouse.llm.warc import read_warc, write_warc
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_df, generate_text

WARC_RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2024-05-06T07:08:09Z\r\n"
    b"warc-target-uri: http://example.com/\r\nNote: folded\r\n over two lines\r\n"
    b"WARC-Block-Digest: sha1:aaf4c61ddcc5e8a2dabede0f3b482cd9aea9434d\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def compress_record(record: bytes) -> bytes:
    return zstandard.ZstdCompressor(write_checksum=True).compress(record)


def test_revisit_records_and_edge_case_rows(spark, at_both_sizes):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "line\r\n\r\nWARC/1.1\0" * 200_000
    rows = [
        (1, "http://example.com/a", large_html, "revisit", 3),
        (
            3,
            "http://example.com/ä b\r\nWARC-Type: forged",
            large_html,
            "response",
            None,
        ),
        (3, None, large_html, "response", None),
        (None, "", large_html, "revisit", 3),
        (4, "u", small_html, "response", None),
        (5, "u", small_html, "response", None),
        (6, "u", None, "response", None),
        (7, "u", "", "response", None),
        (8, "u", huge_html, "response", None),
        (None, "u", "y" * 1000, "response", None),
        (None, "u", "y" * 1000, "response", None),
    ]
    result_df = archived_pages(spark, {"pages": make_df(spark, PAGES, rows)})
    payloads = [(html or "").encode() for _, _, html, *_ in rows]
    assert_same_rows(
        result_df,
        [
            (row[0], len(data), hashlib.sha1(data).hexdigest(), *row[3:])
            for row, data in zip(rows, payloads)
        ],
    )


def test_empty_input(spark):
    assert archived_pages(spark, {"pages": make_df(spark, PAGES, [])}).count() == 0


@pytest.mark.parametrize("stream_from_bytes", [0, 1 << 30])
def test_writes_one_frame_per_record_with_shared_dictionary(
    spark, tmp_path, stream_from_bytes
):
    rng = random.Random(9)
    archive_dir = tmp_path / "my archives"
    rows = [
        (index, f"http://example.com/{index}", f"<p>{generate_text(rng, 1500)}</p>")
        for index in range(250)
    ]
    write_warc(make_df(spark, PAGES, rows).coalesce(1), str(archive_dir))
    records = read_warc(
        spark, str(archive_dir), stream_from_bytes=stream_from_bytes
    ).collect()
    assert_same_rows(
        [
            (int(row.headers["page-id"]), row.url, row.payload.decode())
            for row in records
        ],
        rows,
    )

    (data,) = (file.read_bytes() for file in archive_dir.glob("part-*.warc.zst"))
    magic, size = struct.unpack_from("<II", data)
    decoder = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(data[8 : 8 + size]))
    )
    frames = [
        decoder.decompress(data[offset:])
        for offset in sorted(row.offset for row in records)
    ]
    assert magic == 0x184D2A5D and all(
        content.startswith(b"WARC/1.1\r\n") for content in frames
    )
    assert decoder.stream_reader(
        io.BytesIO(data), read_across_frames=True
    ).read() == b"".join(frames)
    with pytest.raises(zstandard.ZstdError):
        zstandard.decompress(data[records[0].offset :])


def test_reports_corruption_and_continues_after_recoverable_errors(spark, tmp_path):
    valid_frame = compress_record(WARC_RECORD)
    recoverable_cases = {
        "content-length does not": compress_record(
            WARC_RECORD.replace(b"Length: 5", b"Length: 6")
        ),
        "does not match the frame": compress_record(WARC_RECORD + WARC_RECORD),
        "warc-block-digest": compress_record(WARC_RECORD.replace(b"hello", b"jello")),
        "version": compress_record(WARC_RECORD[1:]),
        "warc-date is missing": compress_record(
            WARC_RECORD.replace(b"WARC-Date", b"Date")
        ),
        "no UTC time": compress_record(WARC_RECORD.replace(b"09Z", b"09")),
        "bad header line": compress_record(WARC_RECORD.replace(b"Note:", b"Note")),
        "undecodable": valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]),
        "max_record_bytes": compress_record(bytes(5000)),
    }
    fatal_cases = {
        "ends inside": valid_frame[:-9],
        "no Zstandard frame": b"rubbish" + valid_frame,
    }
    for name, corrupt_frame in recoverable_cases.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(
            valid_frame + corrupt_frame + valid_frame
        )
    for name, corrupt_frame in fatal_cases.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(valid_frame + corrupt_frame)

    rows = read_warc(
        spark, str(tmp_path), strict=False, max_record_bytes=4000
    ).collect()
    errors = [row for row in rows if row.error]
    assert len(errors) == len(recoverable_cases) + len(fatal_cases) and {
        row.offset for row in errors
    } == {len(valid_frame)}
    assert all(
        row.file.rsplit("/", 1)[1].replace("%20", " ").removesuffix(".warc.zst")
        in row.error
        for row in errors
    )
    valid_records = [
        (bytes(row.payload), row.headers["note"]) for row in rows if not row.error
    ]
    assert valid_records == [(b"hello", "folded over two lines")] * (
        2 * len(recoverable_cases) + len(fatal_cases)
    )
    with pytest.raises(Exception, match="MalformedArchive"):
        read_warc(spark, str(tmp_path)).collect()
