"""Parse and serialize WARC records: a version line, named fields and a block of declared length."""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

VERSION = "WARC/1.1"
CRLF = "\r\n"
BLANK_LINE = re.compile(rb"\r?\n\r?\n")

# Maps each lowercase field name to its values.
Fields = dict[str, list[str]]


class MalformedArchiveError(ValueError):
    """Raised when a file is truncated or is not a sequence of WARC records."""


def sha1_base32(content: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def format_fields(fields: Mapping[str, object]) -> str:
    """Format fields as ``name: value`` lines, skipping None values."""
    return "".join(
        f"{name}: {value}{CRLF}" for name, value in fields.items() if value is not None
    )


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = f"{VERSION}{CRLF}{format_fields(fields)}Content-Length: {len(block)}{CRLF}{CRLF}"
    return b"".join((header.encode(), block, 2 * CRLF.encode()))


def parse_fields(lines: Iterator[bytes]) -> Fields:
    """Parse fields up to the first blank line. An indented line continues the previous value."""
    fields: Fields = {}
    values: list[str] = []
    for line in lines:
        text = line.decode(errors="replace")
        if not text.strip("\r\n"):
            break
        if text[0] in " \t" and values:
            values[-1] = f"{values[-1]} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            values = fields.setdefault(name.strip().lower(), [])
            values.append(value.strip())
    return fields


def parse_records(stream: BinaryIO) -> Iterator[tuple[Fields, bytes]]:
    """Yield each record's fields and block. Blocks are delimited by Content-Length alone."""
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise MalformedArchiveError(f"expected a record, found {line[:40]!r}")
        fields = parse_fields(stream)
        length = fields.get("content-length", [""])[0]
        if not length.isdecimal():
            raise MalformedArchiveError("a record has no valid Content-Length")
        block = stream.read(int(length))
        if len(block) < int(length):
            raise MalformedArchiveError("the last record is cut off")
        yield fields, block


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into its head (start line and headers) and raw body."""
    head, *body = BLANK_LINE.split(block, maxsplit=1)
    return head.decode("latin-1"), b"".join(body)
