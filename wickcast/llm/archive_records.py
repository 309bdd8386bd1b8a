"""Record parsing for ARC (versions 1 and 2), and parsing and serialization for WARC 1.1."""

import base64
import hashlib
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

# ARC record header patterns by format version. Old crawlers left spaces in URLs and content
# types, so fields are located relative to the date and the end of the line.
_ARC_PREFIX_PATTERN = (
    r"(?>(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8,17}) )(?P<content_type>.*)"
)
_ARC_LENGTH_PATTERN = r" (?P<length>\d{1,18})"
_ARC_HEADER_PATTERNS = {
    b"1": re.compile(_ARC_PREFIX_PATTERN + _ARC_LENGTH_PATTERN, re.ASCII),
    b"2": re.compile(
        _ARC_PREFIX_PATTERN + r" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+" + _ARC_LENGTH_PATTERN,
        re.ASCII,
    ),
}
_MAX_LINE_BYTES = 2**20
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """The archive is malformed, so the start of the next record is unknown."""


class ArcRecord(NamedTuple):
    """A parsed ARC record. ``date`` uses the WARC ISO 8601 format."""

    url: str
    ip: str
    date: str
    content_type: str
    block: bytes


def iter_arc_records(
    stream: BinaryIO, faults: list[str] | None = None
) -> Iterator[ArcRecord]:
    """Yield all ARC records, starting with the version block that determines the header format.

    If ``faults`` is provided, append one message per corrupt section after the version block and
    resume at the next header. Any other corruption raises an error.
    """
    header_pattern, is_resyncing = None, False
    for line in _iter_nonblank_lines(stream):
        try:
            if line.startswith("filedesc:"):
                # The length is the last header field in every ARC version.
                block = _read_exactly(
                    stream,
                    int(_parse_arc_header(line, _ARC_HEADER_PATTERNS[b"1"])["length"]),
                )
                header_pattern = _ARC_HEADER_PATTERNS.get(
                    block.lstrip().partition(b" ")[0]
                )
                header = _parse_arc_header(line, header_pattern)
            else:
                header = _parse_arc_header(line, header_pattern)
                block = _read_exactly(stream, int(header["length"]))
            date = _to_iso_date(header["date"])
        except CorruptArchiveError as error:
            if faults is None or header_pattern is None:
                raise
            if not is_resyncing:
                faults.append(str(error))
            is_resyncing = True
        else:
            is_resyncing = False
            yield ArcRecord(
                header["url"], header["ip"], date, header["content_type"], block
            )


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and its content block."""
    for line in _iter_nonblank_lines(stream):
        fields = {}
        while field := stream.readline(_MAX_LINE_BYTES).strip():
            name, _, value = field.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        if (
            not line.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise CorruptArchiveError(f"not a WARC record: {line[:80]!r}")
        yield fields, _read_exactly(stream, int(fields["content-length"]))


def serialize_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a WARC record, omitting empty fields and adding the block digest and length."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": str(len(block)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value)
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header.encode(), block)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Return the HTTP header (with its blank line) and payload. Non-HTTP blocks are all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    header_end = (
        match.end() if (match := _HTTP_HEADER_END.search(block)) else len(block)
    )
    return block[:header_end], block[header_end:]


def sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _parse_arc_header(line: str, pattern: re.Pattern | None) -> re.Match:
    if not pattern or not (header := pattern.fullmatch(line)):
        raise CorruptArchiveError(f"not a header of a known ARC version: {line[:80]!r}")
    return header


def _iter_nonblank_lines(stream: BinaryIO) -> Iterator[str]:
    while line := stream.readline(_MAX_LINE_BYTES):
        if line := line.strip():
            yield line.decode(errors="replace")


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read ``length`` bytes in chunks, so a corrupt length cannot allocate beyond the file size."""
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _MAX_LINE_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining:
        raise CorruptArchiveError(
            f"a record ends {remaining} bytes short of its declared {length}"
        )
    return b"".join(chunks)


def _to_iso_date(digits: str) -> str:
    """Convert an ARC date (UTC ``YYYYMMDDhhmmss``) to ISO. Some omit the time or add milliseconds."""
    try:
        timestamp = datetime.fromisoformat(f"{digits[:8]}T{digits[8:14].ljust(6, '0')}")
    except ValueError as error:
        raise CorruptArchiveError(f"not a date: {digits}") from error
    return f"{timestamp.isoformat()}Z"
