"""Read and write shards of token ids in the Zstandard seekable format.

    one frame per document    token ids, as little-endian unsigned integers
    a skippable frame         the token id width (one byte), followed by the document ids
    the seek table            compressed size, decompressed size and checksum of each preceding frame

Any zstd tool can decompress an entire shard. The seek table allows random access to individual documents.
"""

from __future__ import annotations

import struct

import numpy as np
import pyarrow as pa
import zstandard
from xxhash import xxh64_intdigest

# Magic numbers and layouts of the seekable format. The document id frame is our own extension.
_DOCUMENTS_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_CHECKSUM_FLAG = 0x80
_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype([("stored", "<u4"), ("plain", "<u4"), ("checksum", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("missing", "?")])


class CorruptShardError(ValueError):
    """Raised when a shard is malformed or does not match its seek table."""


def _checksum(content: bytes) -> int:
    return xxh64_intdigest(content) & 0xFFFFFFFF


class ShardWriter:
    def __init__(self, stream: pa.NativeFile, id_width: int):
        self._stream, self._id_width = stream, id_width
        self._compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self._entries: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, bool]] = []
        self.stored_bytes = 0

    def add(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        content = token_ids.astype(f"<u{self._id_width}").tobytes()
        frame_size = self._stream.write(self._compress(content))
        self._entries.append((frame_size, len(content), _checksum(content)))
        self.documents.append((doc_id or 0, doc_id is None))
        self.stored_bytes += frame_size

    def finish(self) -> None:
        metadata = (
            bytes([self._id_width])
            + np.array(self.documents, _DOCUMENT_DTYPE).tobytes()
        )
        metadata += struct.pack("<I", _checksum(metadata))
        frame_size = self._stream.write(
            _HEADER.pack(_DOCUMENTS_MAGIC, len(metadata)) + metadata
        )
        entries = np.array(
            [*self._entries, (frame_size, 0, _checksum(b""))], _SEEK_ENTRY_DTYPE
        )
        seek_table = entries.tobytes() + _FOOTER.pack(
            len(entries), _CHECKSUM_FLAG, _FOOTER_MAGIC
        )
        self._stream.write(
            _HEADER.pack(_SEEK_TABLE_MAGIC, len(seek_table)) + seek_table
        )


class ShardReader:
    """Loads a shard's seek table and document ids on open, then reads frames on demand."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompress = zstandard.ZstdDecompressor().decompress
        table_end = file.size() - _FOOTER.size
        if table_end < 0:
            raise CorruptShardError("the shard is cut off")
        n_frames, flags, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
        if (
            magic != _FOOTER_MAGIC
            or flags != _CHECKSUM_FLAG
            or not 0 < n_frames * _SEEK_ENTRY_DTYPE.itemsize <= table_end
        ):
            raise CorruptShardError("the shard does not end with a seek table")
        table_size = n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            file.read_at(table_size, table_end - table_size), _SEEK_ENTRY_DTYPE
        )
        self._offsets = np.cumsum([0, *self._entries["stored"].tolist()])
        if self._offsets[-1] + _HEADER.size + table_size != table_end:
            raise CorruptShardError(
                "the seek table does not add up to the size of the shard"
            )
        metadata = self._stored(n_frames - 1)[_HEADER.size :]
        if struct.pack("<I", _checksum(metadata[:-4])) != metadata[-4:]:
            raise CorruptShardError("the list of documents fails its checksum")
        self._id_width = metadata[0]
        metadata = np.frombuffer(metadata[1:-4], _DOCUMENT_DTYPE)
        self.doc_ids = pa.array(
            metadata["doc_id"].copy(), mask=metadata["missing"].copy()
        )
        self.token_counts = (
            self._entries["plain"][:-1].astype(np.int64) // self._id_width
        )

    def _stored(self, frame_index: int) -> bytes:
        return self._file.read_at(
            int(self._entries["stored"][frame_index]), int(self._offsets[frame_index])
        )

    def ids(self, frame_index: int) -> np.ndarray:
        try:
            content = self._decompress(self._stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"frame {frame_index} cannot be decompressed"
            ) from error
        if (len(content), _checksum(content)) != self._entries[frame_index].item()[1:]:
            raise CorruptShardError(f"frame {frame_index} fails its checksum")
        return np.frombuffer(content, f"<u{self._id_width}")
