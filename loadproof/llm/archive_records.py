"""Read ARC records (versions 1 and 2), and read and write WARC 1.1 records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

from loadproof.errors import LoadproofError

# An ARC header line starts with URL, IP address, date and content type. Version 2 adds result code, checksum,
# location, offset and file name. The length is always last. Old crawlers left spaces in URLs and content types.
_LEADING_FIELDS = (
    r"(?P<url>.+?) (?P<address>\S+) (?P<date>\d{12}(?:\d\d)?) (?P<content_type>.*?)"
)
_ARC_HEADER_PATTERNS = {
    1: re.compile(_LEADING_FIELDS + r" \d+", re.ASCII),
    2: re.compile(_LEADING_FIELDS + r" (?:\d+|-) \S+ .+? (?:\d+|-) \S+ \d+", re.ASCII),
}

_MAX_LINE_BYTES = 1 << 20
_READ_CHUNK_BYTES = 1 << 24
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


class ArchiveError(LoadproofError):
    """An archive is malformed, cut short, or does not match its digests."""


class ArcRecord(NamedTuple):
    """An ARC record starting at byte ``offset`` of the uncompressed file. ``date`` is in ISO 8601 format."""

    offset: int
    url: str
    address: str
    date: str
    content_type: str
    content: bytes

    @property
    def describes_file(self) -> bool:
        return self.url.startswith("filedesc:")

    @property
    def is_http(self) -> bool:
        return self.content.startswith(b"HTTP/")


def read_arc(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield ARC records, starting with the version block. Records are delimited only by their declared length."""
    offset, version = 0, None
    while line := stream.readline(_MAX_LINE_BYTES):
        content = b""
        if header := line.rstrip(b"\r\n").decode(errors="backslashreplace"):
            content = _read_exactly(stream, header.rpartition(" ")[2])
            if header.startswith("filedesc:"):
                version = int(content[:1]) if content[:2] in (b"1 ", b"2 ") else None
            if version is None:
                raise ArchiveError(
                    f"no version block of a known version at or before byte {offset}"
                )
            if not (match := _ARC_HEADER_PATTERNS[version].fullmatch(header)):
                raise ArchiveError(f"no version {version} header line at byte {offset}")
            url, address, date, content_type = match.groups()
            yield ArcRecord(
                offset, url, address, _to_iso_date(date), content_type, content
            )
        offset += len(line) + len(content)


def read_warc(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each WARC record's header fields (with lowercase names) and block, verifying SHA-1 block digests."""
    while line := stream.readline(_MAX_LINE_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ArchiveError(f"a WARC record cannot begin with {line[:20]!r}")
        fields = {}
        while line := stream.readline(_MAX_LINE_BYTES).strip():
            name, _, value = line.decode(errors="backslashreplace").partition(":")
            fields[name.lower()] = value.strip()
        block = _read_exactly(stream, fields.get("content-length", ""))
        expected_digest = fields.get("warc-block-digest", "")
        if re.fullmatch(
            "sha1:[A-Z2-7]{32}", expected_digest
        ) and expected_digest != digest(block):
            raise ArchiveError(
                f"the block of {fields.get('warc-record-id')} does not match its digest"
            )
        yield fields, block


def encode_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Encode a WARC record as a separate gzip member so that readers can seek to it. Empty fields are omitted."""
    all_fields = {
        **fields,
        "WARC-Block-Digest": digest(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in all_fields.items() if value
    )
    return zlib.compress(
        b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"]),
        3,
        wbits=31,
    )


def split_http(message: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its header section, including the terminating blank line, and its payload."""
    separator = _BLANK_LINE.search(message)
    header_end = separator.end() if separator else len(message)
    return message[:header_end], message[header_end:]


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format used by web archives."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_exactly(stream: BinaryIO, declared_length: str) -> bytes:
    if not re.fullmatch("[0-9]{1,18}", declared_length):
        raise ArchiveError(f"{declared_length[:20]!r} is not a length")
    # Read in chunks so that a corrupt length cannot trigger an allocation far larger than the file.
    chunks, remaining = [], int(declared_length)
    while remaining:
        chunks.append(stream.read(min(remaining, _READ_CHUNK_BYTES)))
        if not chunks[-1]:
            raise ArchiveError(
                f"the file ends {remaining} bytes short of a record's declared length"
            )
        remaining -= len(chunks[-1])
    return b"".join(chunks)


def _to_iso_date(timestamp: str) -> str:
    try:
        return (
            datetime.fromisoformat(f"{timestamp[:8]}T{timestamp[8:]}").isoformat() + "Z"
        )
    except ValueError:
        raise ArchiveError(f"{timestamp} is not a date") from None
