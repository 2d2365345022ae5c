"""The Zstandard seekable format: independent frames followed by a seek table in a skippable frame.

Any Zstandard tool can decompress the whole file. The seek table gives random access to frames.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from staffgauge.llm.batches import sizes_to_offsets

# Constants defined by the format specification.
SKIPPABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

_HEADER, _HEADER_BYTES = "<II", 8
_FOOTER, _FOOTER_BYTES = "<IBI", 9
_ENTRY_BYTES = 12


class CorruptFileError(OSError):
    """Raised when a file's seek table or one of its frames is corrupt."""


def checksum(content: bytes) -> int:
    """Return the low 32 bits of the XXH64 hash of a frame's uncompressed content."""
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def build_seek_table(entries: np.ndarray) -> bytes:
    """Serialize the seek table from one (compressed size, content size, checksum) row per frame."""
    body = entries.astype("<u4").tobytes()
    footer = struct.pack(_FOOTER, len(entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
    return (
        struct.pack(_HEADER, SKIPPABLE_MAGIC, len(body) + len(footer)) + body + footer
    )


class FrameReader:
    """Reads and validates only the requested frames of an open file."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file, self._name = file, name
        end = file.size() - _FOOTER_BYTES
        self._require(end >= _HEADER_BYTES, "is too short")
        num_frames, flags, magic = struct.unpack(
            _FOOTER, file.read_at(_FOOTER_BYTES, end)
        )
        start = end - num_frames * _ENTRY_BYTES
        has_table = (flags, magic) == (
            HAS_CHECKSUMS,
            SEEKABLE_MAGIC,
        ) and start >= _HEADER_BYTES
        self._require(has_table, "has no seek table")
        entries = np.frombuffer(file.read_at(end - start, start), "<u4").reshape(
            num_frames, 3
        )
        self._offsets = sizes_to_offsets(entries[:, 0])
        self.sizes = entries[:, 1].astype(np.int64)
        self._checksums = entries[:, 2]
        self._require(
            self._offsets[-1] + _HEADER_BYTES == start, "doesn't match its seek table"
        )

    def read(self, indices: np.ndarray) -> Iterator[bytes]:
        """Yield the decompressed frames at ``indices``, which must be in ascending order.

        Consecutive frames are fetched in a single read.
        """
        decompressor = zstandard.ZstdDecompressor()
        for run in filter(
            len, np.split(indices, np.flatnonzero(np.diff(indices) > 1) + 1)
        ):
            offsets = self._offsets[run[0] : run[-1] + 2].tolist()
            data = memoryview(self._file.read_at(offsets[-1] - offsets[0], offsets[0]))
            for index, start, end in zip(run.tolist(), offsets, offsets[1:]):
                try:
                    content = decompressor.decompress(
                        data[start - offsets[0] : end - offsets[0]]
                    )
                except zstandard.ZstdError as error:
                    raise CorruptFileError(
                        f"{self._name} has a damaged frame {index}"
                    ) from error
                expected = (self.sizes[index], self._checksums[index])
                is_valid = (len(content), checksum(content)) == expected
                self._require(is_valid, f"has a damaged frame {index}")
                yield content

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise CorruptFileError(f"{self._name} {message}")
