"""Build and parse WARC 1.1 records and the Zstandard frames that contain them in a ``.warc.zst`` file."""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers from RFC 8878 and the WARC Zstandard specification.
_DATA_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_FRAME_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_RLE_BLOCK_TYPE = 1

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_MANDATORY_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!#$%&'*+.^_`|~0-9A-Za-z-]+):(.*)")
_DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)


class MalformedArchive(ValueError):
    """Raised when an archive or one of its records does not conform to the format."""


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the compressed dictionary at the start of an archive."""
    content = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", _DICTIONARY_FRAME_MAGIC, len(content)) + content


def build_skippable_frame_header(size: int) -> bytes:
    """Build a frame header that makes readers skip the next ``size`` bytes."""
    return struct.pack("<II", _SKIPPABLE_FRAME_MAGICS[0], size)


def build_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest and omitting fields that are ``None``."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "".join(
        f"\r\n{name}: {value}" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [f"{_VERSIONS[-1]}{header}".encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def format_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC field value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def parse_digest(value: str) -> tuple[str, bytes] | None:
    """Parse a hex or base32 digest field into ``(algorithm, digest)``; return ``None`` for an unknown algorithm."""
    algorithm, _, digest = value.lower().partition(":")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    digest = digest.rstrip("=")
    try:
        if len(digest) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(digest)
        return algorithm, base64.b32decode(
            digest + "=" * (-len(digest) % 8), casefold=True
        )
    except ValueError:
        raise MalformedArchive(f"unreadable digest {value!r}") from None


def verify_digest(fields: Mapping[str, str], name: str, content: bytes) -> None:
    """Raise ``MalformedArchive`` if the digest field ``name`` is present and does not match ``content``."""
    expected = parse_digest(fields.get(name, ""))
    if expected and hashlib.new(expected[0], content).digest() != expected[1]:
        raise MalformedArchive(f"{name} does not match")


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse exactly one record into its fields (keyed by lowercase name) and block. Repeated fields are comma-joined."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    if version not in _VERSIONS:
        raise MalformedArchive("no WARC version line")
    fields: dict[str, str] = {}
    for line in lines:
        if not (field_match := _FIELD_PATTERN.fullmatch(line)):
            raise MalformedArchive(f"bad header line {line[:80]!r}")
        name = field_match[1].lower()
        value = field_match[2].strip(" \t")
        fields[name] = f"{fields[name]}, {value}" if name in fields else value

    for name in (
        *_MANDATORY_FIELDS,
        *_MANDATORY_FIELDS_BY_TYPE.get(fields.get("warc-type"), ()),
    ):
        if name not in fields:
            raise MalformedArchive(f"{name} is missing")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise MalformedArchive("warc-date is no UTC time")
    block = body[: -len(_BLANK_LINE)]
    if not body.endswith(_BLANK_LINE) or (
        fields["content-length"].lstrip("0") or "0"
    ) != str(len(block)):
        raise MalformedArchive("content-length does not match the frame")
    verify_digest(fields, "warc-block-digest", block)
    return fields, block


class FrameReader:
    """Streams an archive with one frame in memory at a time. ``offset`` is the byte offset of the current frame."""

    def __init__(self, stream: BinaryIO, max_record_bytes: int):
        self._stream = stream
        self._limit = max_record_bytes
        self._decoder = zstandard.ZstdDecompressor()
        self.offset = self._consumed = 0

    def __iter__(self) -> Iterator[bytes]:
        """Yield compressed frames. Boundaries come from block headers, so reading can continue past a corrupt frame."""
        while magic_bytes := self._stream.read(1):
            self.offset, self._consumed = self._consumed, self._consumed + 1
            magic_bytes += self._take(3)
            magic = int.from_bytes(magic_bytes, "little")
            if magic == _DATA_FRAME_MAGIC:
                yield self._rest_of_frame(magic_bytes)
            elif magic in _SKIPPABLE_FRAME_MAGICS:
                content = self._take(int.from_bytes(self._take(4), "little"))
                if magic == _DICTIONARY_FRAME_MAGIC:
                    self._load_dictionary(content)
            else:
                raise MalformedArchive("no Zstandard frame")

    def decode(self, frame: bytes) -> bytes:
        """Decompress a frame, verifying its checksum if present."""
        try:
            self._check_size(zstandard.frame_content_size(frame))
            return self._decoder.decompress(frame, max_output_size=self._limit)
        except zstandard.ZstdError as error:
            raise MalformedArchive(f"undecodable frame: {error}") from None

    def _load_dictionary(self, content: bytes) -> None:
        if self.offset:
            raise MalformedArchive("a dictionary after the first frame")
        if int.from_bytes(content[:4], "little") == _DATA_FRAME_MAGIC:
            content = self.decode(content)
        try:
            self._decoder = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(content)
            )
        except zstandard.ZstdError as error:
            raise MalformedArchive(f"unusable dictionary: {error}") from None

    def _rest_of_frame(self, magic_bytes: bytes) -> bytes:
        frame = bytearray(magic_bytes + self._take(1))
        has_checksum = bool(frame[-1] & 0b100)
        is_last_block = False
        frame += self._take(zstandard.frame_header_size(bytes(frame)) - len(frame))
        while not is_last_block:
            frame += self._take(3)
            header = int.from_bytes(frame[-3:], "little")
            is_last_block = header & 1
            block_type = header >> 1 & 0b11
            block_size = header >> 3
            frame += self._take(1 if block_type == _RLE_BLOCK_TYPE else block_size)
            self._check_size(len(frame))
        return bytes(frame + self._take(4 * has_checksum))

    def _take(self, size: int) -> bytes:
        self._check_size(size)
        content = self._stream.read(size)
        if len(content) < size:
            raise MalformedArchive("the file ends inside a frame")
        self._consumed += size
        return content

    def _check_size(self, size: int) -> None:
        if size > self._limit:
            raise MalformedArchive(
                f"a frame of more than max_record_bytes={self._limit}"
            )
