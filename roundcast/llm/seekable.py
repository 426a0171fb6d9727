"""Read and write the Zstandard seekable format: independent frames followed by a seek table.

The table is stored in a skippable frame, so any Zstandard tool can still decompress the whole file.
"""

import struct
from itertools import accumulate
from typing import BinaryIO

import zstandard

# Magic numbers and struct layouts from the format specification.
_SKIPPABLE_MAGIC = 0x184D2A5E
_SEEKABLE_MAGIC = 0x8F92EAB1
_HEADER = struct.Struct("<II")
_ENTRY = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_HAS_CHECKSUMS = 0x80


class SeekableWriter:
    """Packs whole records into frames of about ``frame_bytes`` before compression."""

    def __init__(self, sink: BinaryIO, frame_bytes: int, level: int) -> None:
        self._sink, self._frame_bytes = sink, frame_bytes
        self._compressor = zstandard.ZstdCompressor(level, write_checksum=True)
        self._pending = bytearray()
        self._entries: list[bytes] = []

    def add(self, record: bytes) -> tuple[int, int]:
        """Append a record and return its frame index and uncompressed offset within that frame."""
        location = len(self._entries), len(self._pending)
        self._pending += record
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()
        return location

    def finish(self) -> None:
        """Flush the last frame and write the seek table."""
        if self._pending:
            self._end_frame()
        seek_table = b"".join(self._entries) + _FOOTER.pack(
            len(self._entries), 0, _SEEKABLE_MAGIC
        )
        self._sink.write(_HEADER.pack(_SKIPPABLE_MAGIC, len(seek_table)) + seek_table)

    def _end_frame(self) -> None:
        frame = self._compressor.compress(self._pending)
        self._sink.write(frame)
        self._entries.append(_ENTRY.pack(len(frame), len(self._pending)))
        self._pending.clear()


class SeekableReader:
    """Provides random access to individual frames."""

    def __init__(self, source: BinaryIO) -> None:
        self._source = source
        self._decompressor = zstandard.ZstdDecompressor()
        footer_offset = source.seek(0, 2) - _FOOTER.size
        footer = self._read(max(0, footer_offset), _FOOTER.size).ljust(_FOOTER.size)
        self.n_frames, flags, magic = _FOOTER.unpack(footer)
        entry_size = _ENTRY.size + (4 if flags & _HAS_CHECKSUMS else 0)
        table_offset = footer_offset - self.n_frames * entry_size
        if magic != _SEEKABLE_MAGIC or table_offset < _HEADER.size:
            raise ValueError("the file does not end in a Zstandard seek table")
        seek_table = self._read(table_offset, footer_offset - table_offset)
        sizes = (
            _ENTRY.unpack_from(seek_table, pos)[0]
            for pos in range(0, len(seek_table), entry_size)
        )
        self._offsets = list(accumulate(sizes, initial=0))
        if self._offsets[-1] != table_offset - _HEADER.size:
            raise ValueError("the seek table does not match the frames before it")

    def frame(self, index: int) -> bytes:
        """Decompress the frame at ``index`` and verify its checksum."""
        start, end = self._offsets[index : index + 2]
        return self._decompressor.decompress(self._read(start, end - start))

    def _read(self, offset: int, size: int) -> bytes:
        self._source.seek(offset)
        return self._source.read(size)
