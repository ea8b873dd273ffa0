"""Encode and parse WARC (ISO 28500) records: a header plus a content block, usually one gzip member per record.

Gzip members are written with the `sl` (skip lengths) extra field, which stores their compressed and uncompressed
lengths. After parsing a header, a reader can seek to the next record without decompressing the block. Gzip files
without this field must be decompressed to find the next record; uncompressed files support seeking directly.
"""

import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO

VERSION_LINE = b"WARC/1.1\r\n"
RECORD_END = b"\r\n\r\n"
MAX_HEADER_LINE = 1 << 24

# Gzip header up to the skip lengths: deflate, no mtime, unknown OS, and a 12-byte extra field holding `sl`.
_GZIP_MEMBER_PREFIX = b"\x1f\x8b\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_PAIR, _PAIR_BYTES = "<II", 8
_READ_BYTES = 1 << 13


def encode_record(
    headers: Mapping[str, str], block: bytes, compression_level: int | None
) -> bytes:
    """Encode a record as a gzip member, or uncompressed if `compression_level` is None. Escapes header line breaks."""
    fields = (
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    header_lines = "".join(
        field.replace("\r", "%0D").replace("\n", "%0A") + "\r\n" for field in fields
    )
    record = b"".join([VERSION_LINE, header_lines.encode(), b"\r\n", block, RECORD_END])
    if compression_level is None:
        return record
    compressed = zlib.compress(record, compression_level, wbits=-15)
    lengths = struct.pack(
        _PAIR, len(_GZIP_MEMBER_PREFIX) + len(compressed) + 2 * _PAIR_BYTES, len(record)
    )
    return b"".join(
        [
            _GZIP_MEMBER_PREFIX,
            lengths,
            compressed,
            struct.pack(_PAIR, zlib.crc32(record), len(record)),
        ]
    )


def read_records(
    file: io.BufferedReader,
    header_filter: Callable[[dict[str, str]], bool],
    include_blocks: bool,
) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """Yield `(headers, block)` for each record that matches `header_filter`.

    Header names are lowercased, and the block is None unless `include_blocks` is set.
    Raises ValueError if the file is truncated or not valid WARC.
    """
    file_size = file.seek(0, io.SEEK_END)
    file.seek(0)
    while (start := file.tell()) < file_size:
        prefix = file.read(len(_GZIP_MEMBER_PREFIX) + _PAIR_BYTES)
        file.seek(start)
        stream = (
            io.BufferedReader(_GzipMemberReader(file), 512)
            if prefix.startswith(_GZIP_MEMBER_PREFIX[:2])
            else file
        )
        member_length, uncompressed_length = _parse_skip_lengths(prefix)
        while headers := _read_headers(stream):
            block_length = int(headers["content-length"])
            is_match = header_filter(headers)
            if is_match and include_blocks:
                yield headers, _read_exactly(stream, block_length)
                continue
            if is_match:
                yield headers, None
            if stream is file:
                file.seek(_check_in_bounds(file.tell() + block_length, file_size))
            elif stream.tell() + block_length + len(RECORD_END) == uncompressed_length:
                file.seek(_check_in_bounds(start + member_length, file_size))
                break
            else:
                for offset in range(0, block_length, _READ_BYTES):
                    _read_exactly(stream, min(_READ_BYTES, block_length - offset))


class _GzipMemberReader(io.RawIOBase):
    """Lazily decompresses the gzip member at the current file offset. A full read leaves the file just past it."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(wbits=31)
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        decompressed = b""
        while not decompressed and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_READ_BYTES)
            decompressed = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not decompressed:
                raise ValueError("The file ends inside a gzip member.")
        buffer[: len(decompressed)] = decompressed
        self._position += len(decompressed)
        return len(decompressed)


def _parse_skip_lengths(prefix: bytes) -> tuple[int | None, int | None]:
    """Return a gzip member's compressed and uncompressed lengths, if present. Ignores bytes 4-9 (mtime, XFL, OS)."""
    has_skip_lengths = (
        prefix[:4] == _GZIP_MEMBER_PREFIX[:4]
        and prefix[10:-_PAIR_BYTES] == _GZIP_MEMBER_PREFIX[10:]
    )
    return (
        struct.unpack(_PAIR, prefix[-_PAIR_BYTES:])
        if has_skip_lengths
        else (None, None)
    )


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse the next record's headers, or return an empty dict at EOF. Repeated headers are joined with commas."""
    while (line := stream.readline(MAX_HEADER_LINE)).isspace():
        pass
    if not line:
        return {}
    if not line.startswith(b"WARC/"):
        raise ValueError(f"Expected a record, but found {line[:40]!r}.")
    headers, name = {}, None
    while (line := stream.readline(MAX_HEADER_LINE)) not in (b"\r\n", b"\n"):
        if not line.endswith(b"\n"):
            raise ValueError("A record's header doesn't end.")
        text = line.decode(errors="replace")
        if name and text[0] in " \t":
            headers[name] += " " + text.strip(" \t\r\n")
        else:
            name, _, value = text.partition(":")
            name, value = name.lower(), value.strip(" \t\r\n")
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("A record has no valid Content-Length.")
    return headers


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    block = stream.read(length)
    _check_in_bounds(length, len(block))
    return block


def _check_in_bounds(position: int, size: int) -> int:
    if position > size:
        raise ValueError("The file ends inside a record.")
    return position
