"""Sequential reference CSV parser that follows the library's rules for malformed quoting."""

import re
from collections.abc import Iterable, Iterator

# Possessive quantifiers keep matching linear-time and non-recursive, regardless of field length.
QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
CELL_PATTERN = re.compile(f'((?:"{QUOTED_CONTENT_PATTERN}")?+[^,]*+),')
UNCLOSED_QUOTE_PATTERN = re.compile(
    f'(?:(?:"{QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{QUOTED_CONTENT_PATTERN}'
)


def parse_records(lines: Iterable[str]) -> Iterator[list[str]]:
    """Yield the fields of each record, skipping blank lines. Input lines must include their trailing LF.

    A record ends at an unquoted LF or CRLF. Quoting can only begin at the start of a field, and a bare CR is literal.
    """
    lines = iter(lines)
    for line in lines:
        if '"' not in line:
            if (record := _strip_line_ending(line)).strip(" \t"):
                yield record.split(",")
            continue
        record_lines, in_quotes = [line], UNCLOSED_QUOTE_PATTERN.fullmatch(line)
        while in_quotes and (line := next(lines, None)):
            record_lines.append(line)
            in_quotes = UNCLOSED_QUOTE_PATTERN.fullmatch(f'"{line}')
        yield [
            _unquote(field)
            for field in CELL_PATTERN.findall(
                _strip_line_ending("".join(record_lines)) + ","
            )
        ]


def _strip_line_ending(record: str) -> str:
    return record[:-2] if record.endswith("\r\n") else record.removesuffix("\n")


def _unquote(field: str) -> str:
    return (
        field[1:-1].replace('""', '"')
        if len(field) > 1 and field[0] == field[-1] == '"'
        else field
    )
