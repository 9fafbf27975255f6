"""Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file. A seekable reader locates the seek table from the
footer and decompresses only the frames it needs.
"""

from __future__ import annotations

import struct
from itertools import accumulate

import pyarrow as pa
import xxhash
import zstandard

# Format constants and struct layouts. All integers are little-endian.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER_FORMAT = "<II"  # magic number, seek table size
_ENTRY_FORMAT = "<III"  # compressed size, decompressed size, checksum
_FOOTER_FORMAT = "<IBI"  # number of frames, descriptor, magic number


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


class BundleBuilder:
    """Buffers records into frames of about ``frame_bytes``, never splitting a record."""

    def __init__(self, frame_bytes: int, level: int) -> None:
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._open_frame = bytearray()
        self._entries: list[bytes] = []
        self._data = bytearray()

    @property
    def size(self) -> int:
        """Number of compressed bytes written so far."""
        return len(self._data)

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset within the frame."""
        if len(self._open_frame) + len(record) > self._frame_bytes:
            self._close_frame()
        location = len(self._entries), len(self._open_frame)
        self._open_frame += record
        return location

    def _close_frame(self) -> None:
        if content := self._open_frame:
            frame = self._compressor.compress(content)
            self._entries.append(
                struct.pack(_ENTRY_FORMAT, len(frame), len(content), _checksum(content))
            )
            self._data += frame
            self._open_frame = bytearray()

    def finish(self) -> bytearray:
        """Flush the last frame, append the seek table and return the file contents."""
        self._close_frame()
        footer = struct.pack(
            _FOOTER_FORMAT, len(self._entries), _HAS_CHECKSUMS, _SEEKABLE_MAGIC
        )
        seek_table = b"".join([*self._entries, footer])
        self._data += (
            struct.pack(_HEADER_FORMAT, _SKIPPABLE_MAGIC, len(seek_table)) + seek_table
        )
        return self._data


class BundleReader:
    """Reads individual frames from an open bundle using its seek table."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        footer_size = struct.calcsize(_FOOTER_FORMAT)
        footer_offset = max(file.size() - footer_size, 0)
        footer = file.read_at(footer_size, footer_offset).ljust(footer_size, b"\0")
        num_frames, descriptor, magic = struct.unpack(_FOOTER_FORMAT, footer)
        if (descriptor, magic) != (_HAS_CHECKSUMS, _SEEKABLE_MAGIC):
            raise ValueError("The bundle does not end in a seek table with checksums")
        table_size = num_frames * struct.calcsize(_ENTRY_FORMAT)
        seek_table = file.read_at(table_size, footer_offset - table_size)
        self._entries = list(struct.iter_unpack(_ENTRY_FORMAT, seek_table))
        self._starts = [0, *accumulate(entry[0] for entry in self._entries)]

    def frame(self, index: int) -> bytes:
        """Return a decompressed frame after verifying its size and checksum."""
        compressed_size, size, checksum = self._entries[index]
        compressed = self._file.read_at(compressed_size, self._starts[index])
        content = zstandard.decompress(compressed, max_output_size=size)
        if (len(content), _checksum(content)) != (size, checksum):
            raise ValueError(f"Frame {index} of the bundle is damaged")
        return content
