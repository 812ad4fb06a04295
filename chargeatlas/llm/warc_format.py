"""Encode and decode ``.warc.zst`` files: a dictionary frame followed by one Zstandard frame per WARC 1.1 record."""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

# Magic number and header layout of the skippable frame that holds the dictionary.
DICTIONARY_FRAME_MAGIC = 0x184D2A5D
_FRAME_HEADER_FORMAT = "<II"
_DICTIONARY_BYTES = range(1024, 112_640)
_SAMPLE_BYTES_PER_DICTIONARY_BYTE = 30
_MIN_SAMPLES = 16
_END_OF_RECORD = b"\r\n\r\n"


def encode_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, omitting headers whose value is None."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + _END_OF_RECORD
    )


def begin_archive(
    records: Sequence[bytes], level: int
) -> tuple[bytes, zstandard.ZstdCompressor]:
    """Train a dictionary on sample records, and return the dictionary frame and a compressor that uses it."""
    target_size = sum(map(len, records)) // _SAMPLE_BYTES_PER_DICTIONARY_BYTE
    size = min(max(target_size, _DICTIONARY_BYTES.start), _DICTIONARY_BYTES.stop)
    # Training fails with too few samples, so repeat the records of a very small archive.
    samples = list(records) * -(-_MIN_SAMPLES // len(records))
    dictionary = zstandard.train_dictionary(
        size, samples, k=256, d=8, split_point=1.0, level=level
    )
    compressed = zstandard.ZstdCompressor(level, write_checksum=True).compress(
        dictionary.as_bytes()
    )
    frame = (
        struct.pack(_FRAME_HEADER_FORMAT, DICTIONARY_FRAME_MAGIC, len(compressed))
        + compressed
    )
    return frame, zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )


def decode_archive(
    file: BinaryIO, offset: int | None = None
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's headers (names lower-cased) and content block, starting at ``offset`` if given."""
    magic, size = struct.unpack(
        _FRAME_HEADER_FORMAT, file.read(struct.calcsize(_FRAME_HEADER_FORMAT))
    )
    dictionary, first_record_offset = None, 0
    if magic == DICTIONARY_FRAME_MAGIC:
        dict_bytes = file.read(size)
        first_record_offset = file.tell()
        is_compressed = dict_bytes.startswith(zstandard.FRAME_HEADER)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(dict_bytes) if is_compressed else dict_bytes
        )
    file.seek(first_record_offset if offset is None else offset)
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        file, read_across_frames=True, closefd=False
    )
    stream = io.BufferedReader(reader)
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError("expected a WARC record")
        headers = decode_headers(stream)
        block = stream.read(int(headers["content-length"]))
        if stream.read(len(_END_OF_RECORD)) != _END_OF_RECORD:
            raise ValueError(f"record {headers['warc-record-id']} is cut short")
        yield headers, block


def decode_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse ``name: value`` header lines up to the first blank line."""
    headers = {}
    while line := stream.readline().strip():
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip()
    return headers
