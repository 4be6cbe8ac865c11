"""Locate the members of a ZIP file by reading only its central directory, per the ZIP specification (APPNOTE)."""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from struct import calcsize, unpack_from
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Struct formats for the fixed-size part of each ZIP record. Fields the reader does not need are skipped as padding.
_EOCD_FORMAT = "<4s6xHLLH"
_ZIP64_LOCATOR_FORMAT = "<4s4xQ4x"
_ZIP64_EOCD_FORMAT = "<4s28xQQQ"
_DIRECTORY_ENTRY_FORMAT = "<4s4xHH4xLLLHHH8xL"
_LOCAL_HEADER_FORMAT = "<4s22xHH"
_ZIP64_FIELD = 1
_OVERFLOWED = 0xFFFFFFFF
_MAX_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_CHUNK_BYTES = 1 << 20


class ZipMember(NamedTuple):
    """A central directory entry."""

    name: str
    method: int
    crc32: int
    size: int
    stored_size: int
    header_position: int


def read_central_directory(file: pa.NativeFile) -> list[ZipMember]:
    """List the members of a seekable ZIP file. Raises ``ValueError`` if it is invalid, truncated or encrypted."""
    num_entries, size, offset = _locate_directory(file)
    directory = io.BytesIO(file.read_at(size, offset))
    members = []
    for _ in range(num_entries):
        entry = directory.read(calcsize(_DIRECTORY_ENTRY_FORMAT))
        flags, method, crc32, compressed_size, size, *lengths, header_offset = _unpack(
            _DIRECTORY_ENTRY_FORMAT, entry, 1, 2
        )
        raw_name, extra, _ = map(directory.read, lengths)
        if flags & _ENCRYPTED:
            raise ValueError("Encrypted ZIP members cannot be read")
        filename = raw_name.decode("utf-8" if flags & _UTF8_NAME else "cp437")
        members.append(
            ZipMember(
                filename,
                method,
                crc32,
                *_resolve_zip64_values([size, compressed_size, header_offset], extra),
            )
        )
    return members


def get_data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return the byte offset of a member's data.

    Reads the local header, whose name and extra field lengths may differ from those in the central directory.
    """
    lengths = _unpack(
        _LOCAL_HEADER_FORMAT,
        file.read_at(calcsize(_LOCAL_HEADER_FORMAT), member.header_position),
        3,
        4,
    )
    return member.header_position + calcsize(_LOCAL_HEADER_FORMAT) + sum(lengths)


def open_member(file: pa.NativeFile, member: ZipMember) -> io.BufferedReader:
    """Open a stored or deflated member as a stream that reads in chunks and verifies the CRC at EOF."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    return io.BufferedReader(_ChunkStream(_chunks(file, member)))


def _locate_directory(file: pa.NativeFile) -> tuple[int, ...]:
    """Return the central directory's entry count, size and offset, using the ZIP64 EOCD record if present."""
    tail_size = min(
        file.size(),
        calcsize(_ZIP64_LOCATOR_FORMAT) + calcsize(_EOCD_FORMAT) + _MAX_COMMENT,
    )
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd_offset = max(len(tail) - calcsize(_EOCD_FORMAT) + 4, 0)
    # The signature may also appear in the archive comment, so check that the record and its comment end exactly at EOF.
    while (eocd_offset := tail.rfind(b"PK\5\6", 0, eocd_offset)) >= 0:
        _, *directory_info, comment_size = unpack_from(_EOCD_FORMAT, tail, eocd_offset)
        if eocd_offset + calcsize(_EOCD_FORMAT) + comment_size == len(tail):
            locator = tail[
                max(eocd_offset - calcsize(_ZIP64_LOCATOR_FORMAT), 0) : eocd_offset
            ]
            if not locator.startswith(b"PK\6\7"):
                return tuple(directory_info)
            (zip64_eocd_offset,) = _unpack(_ZIP64_LOCATOR_FORMAT, locator, 6, 7)
            return _unpack(
                _ZIP64_EOCD_FORMAT,
                file.read_at(calcsize(_ZIP64_EOCD_FORMAT), zip64_eocd_offset),
                6,
                6,
            )
    raise ValueError(
        "No ZIP directory found; the file is cut short or of another format"
    )


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each value that overflowed 32 bits with the next 64-bit value from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, size = unpack_from("<HH", extra)
        if header_id == _ZIP64_FIELD:
            zip64_values = iter(unpack_from(f"<{values.count(_OVERFLOWED)}Q", extra, 4))
            return [
                next(zip64_values) if value == _OVERFLOWED else value
                for value in values
            ]
        extra = extra[4 + size :]
    return values


def _unpack(struct_format: str, data: bytes, *signature: int) -> tuple[int, ...]:
    if len(data) != calcsize(struct_format) or not data.startswith(
        b"PK" + bytes(signature)
    ):
        raise ValueError(
            f"Damaged ZIP file: expected a record with the signature PK{signature}"
        )
    return unpack_from(struct_format, data)[1:]


def _chunks(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    data_offset = get_data_offset(file, member)
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc32 = 0
    for bytes_read in range(0, member.stored_size, _CHUNK_BYTES):
        chunk = file.read_at(
            min(_CHUNK_BYTES, member.stored_size - bytes_read), data_offset + bytes_read
        )
        chunk = decompressor.decompress(chunk) if member.method == DEFLATED else chunk
        crc32 = zlib.crc32(chunk, crc32)
        if chunk:
            yield chunk
    if crc32 != member.crc32:
        raise ValueError(f"{member.name} does not match its checksum")


class _ChunkStream(io.RawIOBase):
    def __init__(self, chunks: Iterator[bytes]) -> None:
        self._chunks, self._current = chunks, io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        if bytes_read := self._current.readinto(buffer):
            return bytes_read
        self._current = io.BytesIO(next(self._chunks, b""))
        return self._current.readinto(buffer)
