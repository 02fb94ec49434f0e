"""WARC 1.1 records (ISO 28500), and the Zstandard framing of ``.warc.zst`` files.

Each file begins with a skippable frame containing a compression dictionary. Every subsequent record
is a separate frame, so a reader that has the dictionary can start at any record's offset.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO

import zstandard

# Magic numbers of the skippable dictionary frame and of a regular Zstandard frame.
DICTIONARY_FRAME_MAGIC = struct.pack("<I", 0x184D2A5D)
ZSTD_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)

BLANK_LINE = b"\r\n\r\n"


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting header fields whose value is None."""
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return (
        "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build the skippable frame that stores the dictionary at the start of a file."""
    return DICTIONARY_FRAME_MAGIC + struct.pack("<I", len(dictionary)) + dictionary


def make_record_compressor(dictionary: bytes, level: int) -> zstandard.ZstdCompressor:
    """Create a compressor whose frames include the content size, checksum and dictionary id, as the format requires."""
    zstd_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        level,
        zstd_dict,
        write_checksum=True,
        write_content_size=True,
        write_dict_id=True,
    )


def read_records(
    file: BinaryIO, offset: int | None = None
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields and content block of each record, starting at ``offset``.

    Field names are lowercased. Corrupt records raise an error.
    """
    decompressor = zstandard.ZstdDecompressor(_read_dictionary(file))
    if offset is not None:
        file.seek(offset)
    stream = io.BufferedReader(
        decompressor.stream_reader(file, read_across_frames=True, closefd=False)
    )
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {version[:40]!r}")
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.partition(b":")
            fields[name.decode().lower()] = value.strip().decode()
        block = stream.read(int(fields.get("content-length", 0)))
        if stream.read(len(BLANK_LINE)) != BLANK_LINE:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block


def _read_dictionary(file: BinaryIO) -> zstandard.ZstdCompressionDict | None:
    """Read the dictionary and position the file at its first record. Other writers may compress or omit it."""
    file.seek(0)
    if file.read(4) != DICTIONARY_FRAME_MAGIC:
        file.seek(0)
        return None
    dictionary = file.read(struct.unpack("<I", file.read(4))[0])
    if dictionary.startswith(ZSTD_FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdCompressionDict(dictionary)
