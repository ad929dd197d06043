"""Pure-Python reference implementation of the parsing and cleaning rules."""

import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from orderlake.functions.text import NULL_TOKENS
from orderlake.schema import ORDER_COLUMNS

OPEN, BROKEN = "open", "broken"
PADDING = ",; \t\n\x0b\f\r"
BOM = "\ufeff"
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def repair_line(line):
    return line.removeprefix(BOM).rstrip(PADDING)


def split(text, delimiter):
    """Split text into fields. Return ``OPEN`` for an unclosed quote or ``BROKEN`` if malformed."""
    fields, state = [""], "start"
    for char in text:
        if state == "quoted" and char == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and char == '"'):
            fields[-1] += char
            state = "quoted"
        elif char == delimiter:
            fields.append("")
            state = "start"
        elif state == "closed":
            return BROKEN
        elif state == "start" and char == '"':
            state = "quoted"
        else:
            fields[-1] += char
            state = "plain"
    return OPEN if state == "quoted" else fields


def extract_records(lines, multiline=False):
    """Return the six order columns of each well-formed record in a file."""
    line_iter = iter(lines)
    raw_header = next((line for line in line_iter if repair_line(line)), "")
    header = repair_line(raw_header)
    unquoted_text = re.sub('"[^"]*"', "", header)
    delimiter = next((d for d in ",\t; :|" if d in unquoted_text), None)
    if delimiter is None or split(header, delimiter) in (OPEN, BROKEN):
        return []
    column_names = [name.strip().lower() for name in split(header, delimiter)]
    max_fields = (
        len(column_names) + raw_header.count(delimiter) - header.count(delimiter)
    )
    rows = []
    for record in line_iter:
        while multiline and split(repair_line(record), delimiter) == OPEN:
            if (next_line := next(line_iter, None)) is None:
                break
            record += "\n" + next_line
        fields = split(repair_line(record), delimiter)
        if (
            repair_line(record)
            and fields not in (OPEN, BROKEN)
            and len(fields) <= max_fields
        ):
            values = dict(reversed(list(zip(column_names, fields))))
            order_values = (values.get(name) for name in ORDER_COLUMNS)
            rows.append(
                tuple(None if value in NULL_TOKENS else value for value in order_values)
            )
    return rows


def clean_id(raw):
    if raw is None or raw in NULL_TOKENS:
        return None
    normalized = "".join(raw.split())
    return None if normalized in NULL_TOKENS else normalized


def parse_number(raw, limit):
    text = (raw or "").replace(",", ".").strip().replace(" ", "")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    if Decimal(text).copy_abs() >= limit:
        return None
    value = Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP, Context(prec=99))
    return value if abs(value) < limit else None


def parse_date(raw):
    text = (raw or "").strip()
    seconds = r"(?::(?P<s>\d\d)(?:\.(?P<f>\d{1,6}))?)?"
    time = rf"(?:[ T](?P<h>\d\d):(?P<i>\d\d){seconds}(?P<z>Z|[+-]\d\d:\d\d)?)?"
    y = r"(?P<y>\d{4})"
    m = r"(?P<m>\d\d?)"
    d = r"(?P<d>\d\d?)"
    month_name = r"(?P<m>[A-Za-z]{3})"
    patterns = [
        f"{y}-{m}-{d}{time}",
        rf"(?=\d{{8}}){y}{m}{d}",
        f"{y}/{m}/{d}",
        f"{m}/{d}/{y}",
    ]
    for pattern in [
        *patterns,
        f"{d}/{m}/{y}",
        f"{month_name} {d}, {y}",
        f"{d} {month_name} {y}",
    ]:
        if not (match := re.fullmatch(pattern, text, re.ASCII)):
            continue
        parts = {key: value for key, value in match.groupdict().items() if value}
        try:
            month = (
                int(parts["m"])
                if parts["m"].isdigit()
                else MONTHS.index(parts["m"].lower()) + 1
            )
            time_parts = [int(parts.get(key, 0)) for key in "his"]
            micros = int(parts.get("f", "").ljust(6, "0"))
            local_time = datetime(
                int(parts["y"]), month, int(parts["d"]), *time_parts, micros
            )
            zone = parts.get("z", "Z").replace("Z", "+00:00")
            offset = datetime.strptime(zone[1:], "%H:%M")
        except ValueError:
            continue
        if 1678 <= local_time.year <= 2261:
            offset_delta = timedelta(hours=offset.hour, minutes=offset.minute)
            return (
                local_time - offset_delta
                if zone[0] == "+"
                else local_time + offset_delta
            )
    return None
