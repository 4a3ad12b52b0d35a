"""A plain Python reading of exported CSV lines, used to check the Spark readers."""

from __future__ import annotations

import re
from datetime import datetime, timezone

_TIME = re.compile(r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?$")


def split_fields(line: str) -> list[str | None]:
    """Split at commas outside double quotes; a backslash-quote in quotes is one quote."""
    fields: list[str | None] = []
    buf: list[str] = []
    quoted = False
    i = 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == "\\" and i + 1 < len(line) and line[i + 1] == '"':
                buf.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                buf.append(ch)
        elif ch == '"' and not buf:
            quoted = True
        elif ch == ",":
            fields.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
        i += 1
    fields.append("".join(buf))
    return [f if f != "" else None for f in fields]


def parse_time(text: str | None) -> datetime | None:
    """``YYYY-MM-DD HH:MM:SS`` with an optional fraction, as UTC; anything else is None."""
    if text is None:
        return None
    m = _TIME.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        micros = int((frac or "").ljust(6, "0")[:6])
        return datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=timezone.utc)
    except ValueError:
        return None


def unfit(line: str) -> str | None:
    """Why a line of data does not fit the event schema, or None."""
    fields = split_fields(line.rstrip("\r\n"))
    if len(fields) != 5:
        return "field count"
    return "eventTime" if fields[3] is not None and parse_time(fields[3]) is None else None


def read_lines(rows) -> list[tuple]:
    """Events from ``(file_name, line_no, line)`` rows: header and blank lines skipped."""
    out = []
    for _, line_no, line in rows:
        if line_no == 1 or not line.strip():
            continue
        f = (split_fields(line.rstrip("\r\n")) + [None] * 5)[:5]
        out.append((f[0], f[1], f[2], parse_time(f[3]), f[4]))
    return out
