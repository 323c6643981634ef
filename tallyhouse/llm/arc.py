"""Parser for legacy ARC files: a version block, then a header line and body for each capture."""

import gzip
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import BinaryIO

from tallyhouse.llm.archive_files import read_up_to

# Old crawlers left spaces in URLs and content types, and wrote timestamps with 12 to 17 digits.
_SHARED_FIELDS_PATTERN = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>[0-9]{12,17}) (?P<content_type>.*?)"
)
_VERSION_2_FIELDS_PATTERN = r"(?:[0-9]+|-) (?:\S+) (?:.+?) (?:[0-9]+|-) (?:\S+)"
_LENGTH_PATTERN = r"(?P<length>[0-9]{1,18})\r?\n"

# Version 2 adds the result code, checksum, location, offset and file name before the length.
HEADER_PATTERNS = {
    1: re.compile(f"{_SHARED_FIELDS_PATTERN} {_LENGTH_PATTERN}"),
    2: re.compile(
        f"{_SHARED_FIELDS_PATTERN} {_VERSION_2_FIELDS_PATTERN} {_LENGTH_PATTERN}"
    ),
}

_MAX_HEADER_BYTES = 1 << 20


@dataclass(frozen=True)
class ArcRecord:
    """A capture or version block. ``offset`` locates its header in the uncompressed stream."""

    offset: int
    version: int
    url: str
    ip: str
    date: datetime
    content_type: str
    block: bytes


@dataclass(frozen=True)
class CorruptSpan:
    """A byte range of an archive that could not be parsed as a record."""

    offset: int
    problem: str


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord | CorruptSpan]:
    """Yield records from an ARC stream, which may concatenate archives of either version.

    Records are delimited only by their declared length, so payloads may contain arbitrary bytes.
    After a malformed header, parsing resumes at the next valid one. A truncated or corrupt file
    ends with a :class:`CorruptSpan`.
    """
    version, offset, resyncing = 1, 0, False
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            start, offset = offset, offset + len(line)
            if not line.strip():
                continue
            is_version_block = line.startswith(b"filedesc:")
            header = _parse_header(line, (2, 1) if is_version_block else (version,))
            if header is None:
                if not resyncing:
                    yield CorruptSpan(start, f"not a header line of version {version}")
                resyncing = True
                continue
            length, resyncing = int(header.pop("length")), False
            block = read_up_to(stream, length)
            offset += len(block)
            if len(block) < length:
                yield CorruptSpan(
                    start, f"{length} bytes are declared but {len(block)} are left"
                )
                return
            if is_version_block:
                version = 2 if block.lstrip().startswith(b"2") else 1
            yield ArcRecord(start, version, block=block, **header)
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield CorruptSpan(offset, f"broken compression: {error}")


def _parse_header(line: bytes, versions: tuple[int, ...]) -> dict | None:
    text = _decode_line(line)
    for version in versions:
        if match := HEADER_PATTERNS[version].fullmatch(text):
            digits = match["date"].ljust(14, "0")
            try:
                date = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14]}")
            except ValueError:
                return None
            return match.groupdict() | {"date": date}
    return None


def _decode_line(line: bytes) -> str:
    """Decode a line as UTF-8, percent-encoding any invalid bytes."""
    text = line.decode(errors="surrogateescape")
    return re.sub(
        "[\udc80-\udcff]", lambda match: f"%{ord(match[0]) - 0xDC00:02X}", text
    )
