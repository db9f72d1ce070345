"""Column expressions for the export CSV dialect.

The exports are read one physical line at a time.  A line splits into fields
at commas that lie outside quotes, where every ``"`` toggles the quoted state
(there is no escape character, an unclosed quote runs to the end of the line,
and empty fields count).  Quotes stay in the fields when splitting; the
ranking and parsing steps delete them afterwards.

Everything here is a ``Column`` built from Spark's own functions, so it runs
inside whole-stage code generation with no Python in the hot path.  The split
is a single Java regular expression with possessive quantifiers, which never
backtracks and so stays linear even on fields of hundreds of kilobytes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field of the dialect: runs of plain characters, or a quoted segment that
# may lack its closing quote.  Possessive, so a failed match never backtracks.
FIELD = r'(?:[^,"]++|"[^"]*+"?+)*+'

# A comma followed by one field; applied to "," + line it yields every field.
FIELD_AFTER_COMMA = r",(" + FIELD + r")"

# The characters stripped from both ends of keys and numbers: U+0000 to U+0020,
# the same set as Java's String.trim().  U+00A0 is not among them.
BLANKS = "".join(chr(c) for c in range(0x21))

# A whole value of four digits, hyphen, two digits, hyphen, two digits.
DATE_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A whole value that is an optional sign and ASCII digits.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# Lines starting with this prefix are header lines of an export.
HEADER_PREFIX = "video_id,"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields_raw(line: Column | str) -> Column:
    """Split a line into an array of fields, keeping the quote characters.

    ``join_fields`` is its exact inverse.
    """
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(FIELD_AFTER_COMMA), 1)


def leading_fields_raw(line: Column | str, n: int) -> Column:
    """The first ``n`` fields of a line (fewer if the line is shorter).

    Only the start of the line is scanned, so long trailing fields such as
    descriptions are never copied.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    prefix = F.regexp_extract(_col(line), r"\A(?:" + FIELD + r",){0," + str(n - 1) + r"}+" + FIELD, 0)
    return split_fields_raw(prefix)


def unquote(field: Column | str) -> Column:
    """Delete every double quote from a field."""
    return F.replace(_col(field), F.lit('"'), F.lit(""))


def split_fields(line: Column | str) -> Column:
    """Split a line into fields and delete every quote from each field."""
    return F.transform(split_fields_raw(line), unquote)


def join_fields(fields: Column | str) -> Column:
    """Join fields with commas and no quoting: the inverse of ``split_fields_raw``."""
    return F.array_join(_col(fields), ",")


def trim_field(value: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends, as Java's ``String.trim`` does."""
    return F.btrim(_col(value), F.lit(BLANKS))


def clean_field(field: Column | str) -> Column:
    """Delete quotes, then strip blanks: how keys and numbers are read."""
    return trim_field(unquote(field))


def pick_field(fields: Column | str, index: int, default: str | None = None) -> Column:
    """Field ``index`` (0-based) of a field array, or ``default`` when too short."""
    picked = F.get(_col(fields), index)
    return picked if default is None else F.coalesce(picked, F.lit(default))


def parse_long(text: Column | str) -> Column:
    """Read a signed 64-bit integer; malformed, missing or out of range gives 0.

    Only an optional sign followed by ASCII digits is accepted, so decimals,
    exponents, separators and trailing control characters all give 0.
    """
    c = _col(text)
    return F.coalesce(F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint")), F.lit(0).cast("bigint"))


def is_date_shaped(text: Column | str) -> Column:
    """True when the whole value is ``dddd-dd-dd``; no calendar check."""
    return F.coalesce(_col(text).rlike(DATE_SHAPE), F.lit(False))


def truncate_field(line: Column | str, index: int = 5, width: int = 10) -> Column:
    """Cut field ``index`` of a line to its first ``width`` characters.

    Nothing is trimmed first, so a leading quote or space counts toward the
    width.  Lines with too few fields, or whose field is shorter than the
    width, come back unchanged; otherwise only the cut characters are removed.
    The line is never split into an array: the fields before the target are
    matched once as a prefix, and the remainder is copied through.
    """
    c = _col(line)
    head = F.regexp_extract(c, r"\A(?:" + FIELD + r",){" + str(index) + r"}+", 0)
    after_head = F.substr(c, F.length(head) + 1)
    target = F.regexp_extract(after_head, r"\A" + FIELD, 0)
    rest = F.substr(after_head, F.length(target) + 1)
    cut = F.concat(head, F.substr(target, F.lit(1), F.lit(width)), rest)
    has_field = head != F.lit("") if index > 0 else F.lit(True)
    return F.when(has_field & (F.length(target) >= width), cut).otherwise(c)


def keep_header(line: Column | str, rewritten: Column, header_prefix: str = HEADER_PREFIX) -> Column:
    """``line`` itself when it starts with the header prefix, else ``rewritten``."""
    c = _col(line)
    return F.when(c.startswith(header_prefix), c).otherwise(rewritten)


def normalize_line(line: Column | str, index: int = 5, width: int = 10, header_prefix: str = HEADER_PREFIX) -> Column:
    """Header lines pass through; any other line gets its publish time cut.

    A single-expression form; ``operators.normalize.normalize_value`` gives the
    same result on a DataFrame while evaluating each regular expression once
    per line.
    """
    c = _col(line)
    return keep_header(c, truncate_field(c, index, width), header_prefix)


def fields_prefix(line: Column | str, count: int) -> Column:
    """The first ``count`` fields of a line with the comma after each ('' if fewer)."""
    return F.regexp_extract(_col(line), r"\A(?:" + FIELD + r",){" + str(count) + r"}+", 0)


def first_field(text: Column | str) -> Column:
    """The field at the start of ``text``."""
    return F.regexp_extract(_col(text), r"\A" + FIELD, 0)


def format_channel_report(channel: Column | str, total: Column | str) -> Column:
    """Render ``("<channel>",<total>)``: quoted key, no space, no escaping."""
    return F.concat(F.lit('("'), _col(channel), F.lit('",'), _col(total).cast("string"), F.lit(")"))


def format_date_report(date: Column | str, count: Column | str) -> Column:
    """Render ``(<date>, <count>)``: bare key, one space."""
    return F.concat(F.lit("("), _col(date), F.lit(", "), _col(count).cast("string"), F.lit(")"))
