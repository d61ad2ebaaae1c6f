"""Reader for the legacy ARC archive format, versions 1 and 2.

A file starts with a ``filedesc://`` record whose block begins with the version. Each record consists of a header line,
the number of bytes declared in that line, and a line feed. Lines and records have no maximum length.
"""

from __future__ import annotations

import gzip
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from io import SEEK_CUR, SEEK_SET, BufferedReader, BytesIO, RawIOBase
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b"
# Larger blocks are not buffered in memory; they are reread in chunks on demand.
READ_BYTES = 4 << 20

# Old crawlers left spaces in URLs and content types, so the fields are anchored on the date.
_COMMON_FIELDS_PATTERN = r"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<content_type>.+?)"
_V2_FIELDS_PATTERN = r"(?P<status>\d{1,3}|-) (?P<checksum>\S+) (?P<location>\S+) (?P<offset>\d+|-) (?P<filename>\S+)"
HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS_PATTERN} (?P<length>\d{{1,18}})\r?\n", re.ASCII),
    2: re.compile(
        rf"{_COMMON_FIELDS_PATTERN} {_V2_FIELDS_PATTERN} (?P<length>\d{{1,18}})\r?\n",
        re.ASCII,
    ),
}


@dataclass(frozen=True)
class ArcRecord:
    """An ARC record, with its ``offset`` in the uncompressed file and its parsed header ``fields``."""

    offset: int
    version: int
    fields: dict[str, str]
    date: datetime
    pieces: Callable[[], Iterator[bytes]]

    @property
    def block(self) -> bytes:
        """The full content block, loaded into memory."""
        return b"".join(self.pieces())


@dataclass(frozen=True)
class CorruptRecord:
    """A section of a file that could not be parsed as a record."""

    offset: int
    reason: str


def open_decompressed(stream: BufferedReader) -> BinaryIO:
    """Return a decompressing stream if the file is gzipped (with one or more members), otherwise ``stream`` itself."""
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(GZIP_MAGIC)
        else stream
    )


def read_chunks(stream: BinaryIO, n_bytes: int) -> Iterator[bytes]:
    """Yield up to ``n_bytes`` from ``stream`` in chunks of at most ``READ_BYTES``."""
    while chunk := stream.read(min(n_bytes, READ_BYTES)):
        n_bytes -= len(chunk)
        yield chunk


def read_arc(stream: BufferedReader) -> Iterator[ArcRecord | CorruptRecord]:
    """Yield the records of a seekable ARC file, resuming at the next valid header line after a corrupt record."""
    source = _PushbackReader(stream)
    try:
        yield from _iter_records(source)
    except (EOFError, zlib.error, gzip.BadGzipFile):
        yield CorruptRecord(source.offset, "broken_gzip")


def _iter_records(source: _PushbackReader) -> Iterator[ArcRecord | CorruptRecord]:
    version, is_resyncing = 1, False
    while line := source.readline():
        offset = source.offset - len(line)
        if not line.strip():
            continue
        if line.startswith(b"filedesc:"):
            version = 2 if source.peek_line().startswith(b"2 ") else 1
        try:
            record = _parse_record(source, offset, version, line)
        except ValueError as error:
            if not is_resyncing:
                yield CorruptRecord(offset, str(error))
            is_resyncing = True
        else:
            is_resyncing = False
            yield record


def _parse_record(
    source: _PushbackReader, offset: int, version: int, header_line: bytes
) -> ArcRecord:
    header = HEADER_PATTERNS[version].fullmatch(_decode(header_line))
    if not header:
        raise ValueError("bad_header")
    try:
        date = datetime.fromisoformat(f"{header['date'][:8]}T{header['date'][8:]:0<6}Z")
    except ValueError:
        raise ValueError("bad_date") from None
    start = source.offset
    length = int(header["length"])
    last_chunk = b""
    for chunk in read_chunks(source, length):
        last_chunk = chunk
    n_read = source.offset - start
    next_line = source.peek_line()
    is_buffered = len(last_chunk) == n_read
    if (
        n_read < length
        or next_line.strip()
        and not HEADER_PATTERNS[version].fullmatch(_decode(next_line))
    ):
        if is_buffered:
            source.unread(last_chunk)
        else:
            source.go_back_to(start)
        raise ValueError("wrong_length")
    iter_chunks = (
        partial(iter, [last_chunk])
        if is_buffered
        else partial(source.read_again, start, length)
    )
    return ArcRecord(offset, version, header.groupdict(), date, iter_chunks)


def _decode(line: bytes) -> str:
    try:
        return line.decode("utf-8")
    except UnicodeDecodeError:
        return line.decode("latin-1")


class _FileCursor(RawIOBase):
    """An independent read position over a shared file object."""

    def __init__(self, file: BinaryIO) -> None:
        self._file, self._place = file, 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = SEEK_SET) -> int:
        self._place = offset + {SEEK_SET: 0, SEEK_CUR: self._place}[whence]
        return self._place

    def readinto(self, buffer: memoryview) -> int:
        self._file.seek(self._place)
        n_read = self._file.readinto(buffer)
        self._place += n_read
        return n_read


class _PushbackReader:
    """A decompressed stream that tracks its offset and can push back bytes read because of a wrong record length."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self._returned = BytesIO()
        self.offset = 0
        self._stream = self._open()
        self._followers: list[BinaryIO] = []

    def _open(self) -> BinaryIO:
        return open_decompressed(BufferedReader(_FileCursor(self._file)))

    def read_again(self, start: int, n_bytes: int) -> Iterator[bytes]:
        """Reread an earlier byte range in chunks.

        Uses a secondary stream that has not passed ``start``, because seeking backwards in gzip restarts decompression.
        """
        reader = next(
            (stream for stream in self._followers if stream.tell() <= start), None
        )
        if reader:
            self._followers.remove(reader)
        reader = reader or self._open()
        reader.seek(start)
        yield from read_chunks(reader, n_bytes)
        self._followers.append(reader)

    def go_back_to(self, offset: int) -> None:
        self._returned, self.offset = BytesIO(), self._stream.seek(offset)

    def readline(self) -> bytes:
        line = self._returned.readline()
        if not line.endswith(b"\n"):
            line += self._stream.readline()
        self.offset += len(line)
        return line

    def peek_line(self) -> bytes:
        line = self.readline()
        self.unread(line)
        return line

    def read(self, n_bytes: int) -> bytes:
        data = self._returned.read(n_bytes)
        data += self._stream.read(n_bytes - len(data))
        self.offset += len(data)
        return data

    def unread(self, data: bytes) -> None:
        position = self._returned.tell()
        if position >= len(data) and self._returned.read(1):
            self._returned.seek(position - len(data))
        else:
            self._returned = BytesIO(data + self._returned.read())
        self.offset -= len(data)
