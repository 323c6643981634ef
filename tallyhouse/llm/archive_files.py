"""Streaming archive I/O on a shared file system, for use inside Spark tasks."""

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import BinaryIO
from uuid import uuid4

from pyarrow.fs import FileSystem, LocalFileSystem

_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_LEVEL = 3
_READ_CHUNK_BYTES = 1 << 20


@contextmanager
def open_archive(path: str, content: bytes | None = None) -> Iterator[BinaryIO]:
    """Open a file, decompressing it if gzipped. Use ``content`` if Spark has already read it."""
    if content is None:
        fs, fs_path = _resolve_filesystem(path)
        source = fs.open_input_file(fs_path)
    else:
        source = io.BytesIO(content)
    with io.BufferedReader(source, _READ_CHUNK_BYTES) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so an untrusted length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def write_archive(path: str, records: Iterable[bytes]) -> None:
    """Write each record as a separate gzip member, so readers can seek to any record.

    Output goes to a temporary file first, so a failed task leaves no partial file at ``path``.
    """
    fs, fs_path = _resolve_filesystem(path)
    parent_dir = fs_path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/_draft-{uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=_READ_CHUNK_BYTES) as stream:
        for record in records:
            stream.write(gzip.compress(record, _GZIP_LEVEL, mtime=0))
    fs.move(temp_path, fs_path)


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a Hadoop URI, which is unescaped and may use s3a/s3n."""
    scheme, host, fs_path = re.fullmatch(
        r"(?:(\w+):)?(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return LocalFileSystem(), fs_path
    fs, root = FileSystem.from_uri(
        f"{re.sub('^s3[an]$', 's3', scheme)}://{host or ''}/"
    )
    return fs, root.rstrip("/") + fs_path
