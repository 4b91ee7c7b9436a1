"""Reader and writer for the Zstandard seekable format, with one frame per document.

::

    frame, frame, ...   compressed independently, so any zstd tool can decompress the whole file
    label frame         skippable; holds writer-defined metadata about the frames
    seek table          skippable; each frame's compressed size, decompressed size and checksum

A reader locates the seek table from the end of the file, and reads only the requested frames.
"""

import struct
from typing import BinaryIO

import numpy as np
import xxhash
import zstandard

from tillroll.llm.arrays import lengths_to_offsets

# Magic numbers and struct layouts defined by the format specification.
_SKIPPABLE_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_HEADER, _HEADER_BYTES = "<II", 8
_ENTRY, _ENTRY_BYTES = "<III", 12
_FOOTER, _FOOTER_BYTES = "<IBI", 9


class CorruptFileError(ValueError):
    """Raised when a file's seek table or one of its frames is corrupt."""


class FrameWriter:
    """Appends frames to a stream. The file is complete once :meth:`finish` has been called."""

    def __init__(self, stream: BinaryIO, level: int = 1):
        self._stream = stream
        self._compressor = zstandard.ZstdCompressor(level=level)
        self._entries = bytearray()

    def add(self, contents: bytes) -> None:
        """Compress and write the next frame."""
        self._write(self._compressor.compress(contents), contents)

    def finish(self, label: bytes) -> None:
        """Write the label with its own checksum, followed by the seek table."""
        self._write(
            _build_skippable_frame(
                _SKIPPABLE_MAGIC, label + xxhash.xxh64_digest(label)
            ),
            b"",
        )
        count = len(self._entries) // _ENTRY_BYTES
        footer = struct.pack(_FOOTER, count, _HAS_CHECKSUMS, _FOOTER_MAGIC)
        self._stream.write(
            _build_skippable_frame(_SEEK_TABLE_MAGIC, self._entries + footer)
        )

    def _write(self, frame: bytes, contents: bytes) -> None:
        self._stream.write(frame)
        self._entries += struct.pack(
            _ENTRY, len(frame), len(contents), _checksum(contents)
        )


class FrameReader:
    """Random access to the frames of a stream. ``sizes`` holds their decompressed sizes."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = stream.seek(0, 2) - _FOOTER_BYTES
        count, flags, magic = struct.unpack(
            _FOOTER, self._bytes(table_end, _FOOTER_BYTES)
        )
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC) or not count:
            raise CorruptFileError("The file does not end in a seek table")
        table = self._bytes(table_end - count * _ENTRY_BYTES, count * _ENTRY_BYTES)
        compressed_sizes, sizes, self._checksums = (
            np.frombuffer(table, "<u4").reshape(-1, 3).astype(int).T
        )
        self._offsets = lengths_to_offsets(compressed_sizes)
        self.sizes = sizes[:-1]
        label_payload = self._stored(count - 1)[_HEADER_BYTES:]
        self.label = label_payload[:-8]
        if xxhash.xxh64_digest(self.label) != label_payload[-8:]:
            raise CorruptFileError("The label fails its checksum")

    def read(self, frame: int) -> bytes:
        """Return one frame's decompressed contents, after verifying their size and checksum."""
        try:
            contents = self._decompressor.decompress(self._stored(frame))
        except zstandard.ZstdError as error:
            raise CorruptFileError(f"Frame {frame} cannot be unpacked") from error
        if (len(contents), _checksum(contents)) != (
            self.sizes[frame],
            self._checksums[frame],
        ):
            raise CorruptFileError(f"Frame {frame} fails its checksum")
        return contents

    def _stored(self, frame: int) -> bytes:
        start, end = self._offsets[frame : frame + 2].tolist()
        return self._bytes(start, end - start)

    def _bytes(self, offset: int, size: int) -> bytes:
        if offset < 0:
            raise CorruptFileError("The file is shorter than its seek table")
        self._stream.seek(offset)
        return self._stream.read(size)


def _build_skippable_frame(magic: int, contents: bytes) -> bytes:
    return struct.pack(_HEADER, magic, len(contents)) + contents


def _checksum(contents: bytes) -> int:
    return xxhash.xxh64_intdigest(contents) & 0xFFFFFFFF
