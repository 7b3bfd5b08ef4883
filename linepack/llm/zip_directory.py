"""Locate the members of a ZIP or ZIP64 file with a few range reads, without extracting them."""

import struct
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa

STORED, DEFLATED = 0, 8

# ZIP record formats as (signature, layout) pairs. Each layout unpacks only the fields we need.
_EOCD = b"PK\x05\x06", struct.Struct("<10xHIIH")
_ZIP64_EOCD_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", struct.Struct("<32xQQQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_ZIP64_EXTRA = 1
_SEE_ZIP64 = 0xFFFFFFFF
_LONGEST_COMMENT = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1, 1 << 11
_READ_BYTES = 1 << 18


class CorruptArchiveError(ValueError):
    """Raised when a package or one of its records cannot be read."""


@dataclass(frozen=True)
class ZipMember:
    """An entry of the central directory. ``size`` is what it takes up in the file."""

    name: str
    method: int
    size: int
    header_offset: int


def read_directory(file: pa.NativeFile) -> list[ZipMember]:
    """The members that the central directory lists."""
    n_entries, size, offset = _locate_directory(file)
    directory = file.read_at(size, offset)
    pos = 0
    members = []
    for _ in range(n_entries):
        fields = _unpack(_DIRECTORY_ENTRY, directory, pos)
        (
            flags,
            method,
            compressed_size,
            file_size,
            name_size,
            extra_size,
            comment_size,
            header_offset,
        ) = fields
        pos += _DIRECTORY_ENTRY[1].size + name_size
        name = directory[pos - name_size : pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise CorruptArchiveError(f"{name} is encrypted")
        _, compressed_size, header_offset = _resolve_zip64_values(
            [file_size, compressed_size, header_offset],
            directory[pos : pos + extra_size],
        )
        members.append(ZipMember(name, method, compressed_size, header_offset))
        pos += extra_size + comment_size
    return members


def data_offset(file: pa.NativeFile, member: ZipMember) -> int:
    """Return a member's data offset. Its local header may be longer than its directory entry."""
    size = _LOCAL_HEADER[1].size
    name_size, extra_size = _unpack(
        _LOCAL_HEADER, file.read_at(size, member.header_offset)
    )
    return member.header_offset + size + name_size + extra_size


def member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Stream the lines of a stored or deflated member, also decompressing ``.gz`` files."""
    if member.method not in (STORED, DEFLATED):
        raise CorruptArchiveError(
            f"{member.name} uses compression method {member.method}"
        )
    start = data_offset(file, member)
    blocks = (
        file.read_at(min(_READ_BYTES, member.size - offset), start + offset)
        for offset in range(0, member.size, _READ_BYTES)
    )
    if member.method == DEFLATED:
        blocks = _inflate_blocks(blocks, -zlib.MAX_WBITS)
    if member.name.endswith(".gz"):
        blocks = _inflate_blocks(blocks, zlib.MAX_WBITS | 16)
    partial_line = b""
    for block in blocks:
        *lines, partial_line = (partial_line + block).split(b"\n")
        yield from lines
    yield partial_line


def _locate_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """The number of entries, size and offset of the central directory."""
    (signature, eocd), (locator_signature, locator) = _EOCD, _ZIP64_EOCD_LOCATOR
    tail_size = min(file.size(), locator.size + eocd.size + _LONGEST_COMMENT)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in a comment. The real EOCD record's comment ends at EOF.
    pos = tail_size - eocd.size + len(signature)
    while pos > 0 and (pos := tail.rfind(signature, 0, pos)) >= 0:
        n_entries, size, offset, comment_size = eocd.unpack_from(tail, pos)
        if pos + eocd.size + comment_size != tail_size:
            continue
        if pos < locator.size or not tail.startswith(
            locator_signature, pos - locator.size
        ):
            return n_entries, size, offset
        (zip64_eocd_offset,) = locator.unpack_from(tail, pos - locator.size)
        return _unpack(
            _ZIP64_EOCD, file.read_at(_ZIP64_EOCD[1].size, zip64_eocd_offset)
        )
    raise CorruptArchiveError("no end of a central directory was found")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow placeholders with the values from the ZIP64 extra field."""
    while len(extra) >= 4:
        tag, size = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + size :]
    return values


def _unpack(
    record_format: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record_format
    if not data.startswith(signature, offset) or len(data) < offset + layout.size:
        raise CorruptArchiveError(f"a record {signature} is missing or cut off")
    return layout.unpack_from(data, offset)


def _inflate_blocks(blocks: Iterable[bytes], window_bits: int) -> Iterator[bytes]:
    decompressor = zlib.decompressobj(window_bits)
    for block in blocks:
        while block:
            yield decompressor.decompress(block)
            block = decompressor.unused_data
            if decompressor.eof:
                decompressor = zlib.decompressobj(window_bits)
