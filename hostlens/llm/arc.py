"""Parser for ARC files (versions 1 and 2), the web archive format that preceded WARC.

A file starts with a ``filedesc://`` record that declares its version. Each record has one header
line of space-separated fields, the last of which is the length of the content that follows.
"""

import re
from collections.abc import Iterator
from datetime import datetime
from typing import NamedTuple

from hostlens.llm.archive_files import DECOMPRESSION_ERRORS, open_archive, read_up_to

DESCRIPTION_SCHEME = "filedesc:"

# Old crawlers left spaces in URLs and content types, so the match is anchored on the IP address and timestamp.
_LEADING_FIELDS_PATTERN = re.compile(
    r"(?P<url>.*?) (?P<address>[^ ]+) (?P<time>[0-9]{8,14}) (?P<content_type>.*)"
)
_V2_FIELDS_PATTERN = r"(?P<result_code>[0-9-]+) (?P<checksum>[^ ]+) (?P<location>[^ ]+) (?P<offset>[0-9-]+) (?P<filename>[^ ]+)"
_LENGTH_PATTERN = r"(?P<length>[0-9]{1,18})"
_TRAILING_FIELDS_PATTERNS = {
    1: re.compile(_LENGTH_PATTERN),
    2: re.compile(f"{_V2_FIELDS_PATTERN} {_LENGTH_PATTERN}"),
}


class ArcRecord(NamedTuple):
    """An ARC record with its ``offset`` in the uncompressed file, header ``fields`` and ISO 8601 ``date``.

    For an unparseable byte range, only ``offset`` and ``problem`` are set.
    """

    offset: int
    fields: dict[str, str] | None = None
    date: str | None = None
    content: bytes = b""
    problem: str | None = None


def read_arc(content: bytes) -> Iterator[ArcRecord]:
    """Yield the records of a plain or gzipped ARC file, or of several concatenated files.

    After an invalid header line, parsing resumes at the next valid header. A truncated final record
    is returned with its partial content. Without a ``filedesc://`` record, version 1 is assumed.
    """
    stream = open_archive(content)
    version = 1
    offset = 0
    resyncing = False
    try:
        while line := stream.readline():
            body = b""
            if header := _parse_header(line, version):
                fields, date = header
                body, resyncing = read_up_to(stream, int(fields["length"])), False
                yield ArcRecord(
                    offset,
                    fields,
                    date,
                    body,
                    "truncated" if len(body) < int(fields["length"]) else None,
                )
                if fields["url"].startswith(DESCRIPTION_SCHEME):
                    version = 2 if body.startswith(b"2") else 1
            elif line.strip() and not resyncing:
                resyncing = True
                yield ArcRecord(offset, problem="no header")
            offset += len(line) + len(body)
    except DECOMPRESSION_ERRORS:
        yield ArcRecord(offset, problem="damaged compression")


def _parse_header(line: bytes, version: int) -> tuple[dict[str, str], str] | None:
    text = line.rstrip(b"\r\n").decode(errors="surrogateescape")
    # The filedesc header is read before the version is known, so try both formats.
    versions = (2, 1) if text.startswith(DESCRIPTION_SCHEME) else (version,)
    fields = next(
        filter(None, (_split_fields(text, candidate) for candidate in versions)), None
    )
    if fields is None:
        return None
    digits = fields["time"].ljust(14, "0")
    try:
        timestamp = datetime(
            int(digits[:4]), *(int(digits[i : i + 2]) for i in range(4, 14, 2))
        )
    except ValueError:
        return None
    return fields, f"{timestamp.isoformat()}Z"


def _split_fields(text: str, version: int) -> dict[str, str] | None:
    """Parse header fields, splitting off the trailing ones first so a long invalid line is rejected in linear time."""
    trailing_pattern = _TRAILING_FIELDS_PATTERNS[version]
    leading_text = text.rsplit(" ", trailing_pattern.groups)[0]
    leading_match = _LEADING_FIELDS_PATTERN.fullmatch(leading_text)
    trailing_match = trailing_pattern.fullmatch(text, len(leading_text) + 1)
    return (
        leading_match.groupdict() | trailing_match.groupdict()
        if leading_match and trailing_match
        else None
    )
