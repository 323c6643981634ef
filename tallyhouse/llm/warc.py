"""Read and write WARC 1.1 records: named header fields, then a block of the declared length."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from tallyhouse.llm.archive_files import read_up_to

HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_END_OF_HEADERS = re.compile(rb"\n\r?\n")


def labelled_digest(content: bytes) -> str:
    """Return the digest of ``content`` in WARC header format: ``sha1:<base32 value>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def hex_digest(digest: str | None) -> str | None:
    """Return the value of a labelled digest as lowercase hex."""
    value = digest and digest.partition(":")[2]
    is_base32 = value and re.fullmatch("[A-Z2-7]{32}", value)
    return base64.b32decode(value).hex() if is_base32 else value and value.lower()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a response into its HTTP headers (if any, including the blank line) and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    end = match.end() if (match := _END_OF_HEADERS.search(block)) else len(block)
    return block[:end], block[end:]


def format_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting ``None`` fields and adding the block digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, b"\r\n\r\n"])


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's fields, keyed by lowercase name, and block. Raise on a corrupt record."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record but found {line[:40]!r}")
        fields, name = {}, ""
        while (line := stream.readline()).strip():
            text = line.decode(errors="replace").rstrip("\r\n")
            if text[0] in " \t" and name:
                fields[name] += " " + text.strip(" \t")
            else:
                raw_name, _, value = text.partition(":")
                name = raw_name.lower()
                fields[name] = value.strip(" \t")
        length = int(fields["content-length"])
        expected_digest = fields.get("warc-block-digest", "")
        block = read_up_to(stream, length)
        digest_mismatch = expected_digest.startswith("sha1:") and hex_digest(
            expected_digest
        ) != sha1_hex(block)
        if len(block) < length or digest_mismatch:
            raise ValueError(
                f"The block of {fields.get('warc-record-id')} is cut or altered"
            )
        yield fields, block


def sha1_hex(content: bytes) -> str:
    """Return the SHA-1 digest of ``content`` as lowercase hex."""
    return hashlib.sha1(content).hexdigest()
