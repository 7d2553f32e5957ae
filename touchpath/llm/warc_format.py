"""WARC 1.1 records and Zstandard framing, following the IIPC's "Zstandard Compression for WARC Files".

An archive consists of a skippable frame containing the dictionary, followed by one frame per record.
Any record can therefore be read given only its offset and the dictionary.
"""

from __future__ import annotations

import struct
from base64 import b32encode
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha1

import zstandard

# The dictionary frame's magic number, and the first of the 16 magic numbers reserved for skippable frames.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50

EMPTY_FRAME = struct.pack("<II", SKIPPABLE_MAGIC, 0)

_VERSION = "WARC/1.1"
_BLANK_LINE = b"\r\n\r\n"

# Approximate minimum number of samples that dictionary training requires.
_MIN_SAMPLES = 16


@dataclass(frozen=True)
class Record:
    """A WARC record with its header ``fields`` and content ``block``."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header."""
        return self.block.partition(_BLANK_LINE)[2]

    def serialised(self) -> bytes:
        """Serialise the record to WARC bytes, setting its ``Content-Length`` header."""
        fields = self.fields | {"Content-Length": len(self.block)}
        header = "\r\n".join(
            [_VERSION, *(f"{name}: {value}" for name, value in fields.items())]
        )
        return _BLANK_LINE.join([header.encode(), self.block, b""])

    @classmethod
    def parse(cls, data: bytes) -> Record:
        """Parse ``data``, raising ``ValueError`` unless it is exactly one complete WARC record."""
        header, _, body = data.partition(_BLANK_LINE)
        version, *lines = header.decode().split("\r\n")
        fields = {
            name: value.strip()
            for name, _, value in (line.partition(":") for line in lines)
        }
        length = int(fields.pop("Content-Length", -1))
        if (
            not version.startswith("WARC/")
            or length < 0
            or body[length:] != _BLANK_LINE
        ):
            raise ValueError(f"Not a whole WARC record: {data[:60]!r}")
        return cls(fields, body[:length])


def payload_digest(payload: bytes) -> str:
    """Return the payload's SHA-1 digest in uppercase Base32."""
    return b32encode(sha1(payload).digest()).decode()


def train_dictionary(records: Sequence[bytes], max_bytes: int, level: int) -> bytes:
    """Train a Zstandard dictionary of at most ``max_bytes`` on one or more serialised records."""
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    return zstandard.train_dictionary(
        max_bytes, samples, k=512, d=8, split_point=1.0, level=level
    ).as_bytes()


def dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable dictionary frame that starts an archive."""
    return struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary


def record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor that writes the content size, checksum and dictionary id required by the spec."""
    return zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )


def read_archive(archive: memoryview) -> Iterator[tuple[int, int, Record]]:
    """Yield ``(offset, length, record)`` for each record frame. Raises on a corrupt or truncated archive."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        magic, size = struct.unpack_from("<II", archive, offset)
        if magic & ~0xF != SKIPPABLE_MAGIC:
            end = _end_of_frame(archive, offset)
            yield offset, end - offset, Record.parse(
                decompressor.decompress(archive[offset:end])
            )
        else:
            end = offset + 8 + size
        if magic == DICTIONARY_MAGIC:
            dictionary = bytes(archive[offset + 8 : end])
            if dictionary.startswith(zstandard.FRAME_HEADER):
                dictionary = zstandard.decompress(dictionary)
            decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
        offset = end


def _end_of_frame(archive: memoryview, offset: int) -> int:
    """Return the offset just past a frame's header, blocks and checksum (RFC 8878). An RLE block stores one byte."""
    header = archive[offset : offset + 18]
    offset = offset + zstandard.frame_header_size(header)
    is_last = False
    while not is_last:
        low, high = struct.unpack_from("<HB", archive, offset)
        is_last = low & 1
        is_rle = low >> 1 & 3 == 1
        block_size = (high << 16 | low) >> 3
        offset += 3 + (1 if is_rle else block_size)
    return offset + 4 * zstandard.get_frame_parameters(header).has_checksum
