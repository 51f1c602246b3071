"""Split the text of one CSV file into records (RFC 4180).

Fields are separated by commas and may be enclosed in double quotes; inside
quotes a doubled quote stands for one quote, and commas and line breaks are
literal. LF or CRLF ends a record, a leading byte order mark is ignored and
blank lines are skipped. Empty fields, quoted or not, are ``None``.

A file breaks the quoting rules when a quote appears inside an unquoted field,
text follows a closing quote, or a quote is never closed. Such a file is
reported as broken rather than guessed at.

This is the per-file helper that :mod:`chunkwise.sources.landed` runs inside
Spark tasks; it is plain Python with one compiled pattern.
"""

from __future__ import annotations

import re

_FIELD = re.compile(
    r'"([^"]*(?:""[^"]*)*)"'  # a quoted field; "" inside is one quote
    r'|([^",\r\n]*(?:\r(?!\n)[^",\r\n]*)*)'  # an unquoted field; a lone CR is literal
)

Record = list  # list[str | None]


def split_records(text: str) -> tuple[list[Record], bool]:
    """All records of ``text`` and whether the quoting rules are broken.

    On a break, the records before it are returned with ``True``.
    """
    if text.startswith("\ufeff"):
        text = text[1:]
    records: list[Record] = []
    pos, end = 0, len(text)
    while pos < end:
        if text[pos] == "\n":
            pos += 1
            continue
        if text.startswith("\r\n", pos):
            pos += 2
            continue
        fields: Record = []
        while True:
            m = _FIELD.match(text, pos)
            quoted = m.group(1)
            value = quoted.replace('""', '"') if quoted is not None else m.group(2)
            fields.append(value or None)
            pos = m.end()
            if pos >= end:
                break
            ch = text[pos]
            if ch == ",":
                pos += 1
                continue
            if ch == "\n":
                pos += 1
                break
            if text.startswith("\r\n", pos):
                pos += 2
                break
            return records, True
        records.append(fields)
    return records, False


def header_of(text: str) -> list[str | None] | None:
    """The first record of ``text`` (its header), or ``None`` if it has none or is broken."""
    records, broken = split_records(first_record_text(text))
    if broken or not records:
        return None
    return records[0]


def first_record_text(text: str) -> str:
    """A prefix of ``text`` that holds its whole first record.

    Stops at the first line break outside quotes, counting quotes as it goes,
    so a header with quoted line breaks is kept whole.
    """
    in_quotes = False
    for i, ch in enumerate(text):
        if ch == '"':
            in_quotes = not in_quotes
        elif ch == "\n" and not in_quotes:
            if text[:i].strip("\r\ufeff"):
                return text[: i + 1]
    return text


def _ship() -> None:
    try:
        from chunkwise.workspace import ship_with_tasks
    except ImportError:
        return
    ship_with_tasks(__name__)


_ship()
