"""Column expressions for CSV text whose quoted fields may run over several lines.

A field is quoted only if its first character is ``"``.  Within the quoting,
``""`` is one quote and a lone ``"`` ends it; what follows up to the comma
belongs to the field unchanged.  Any other quote is plain text.

Every repetition is possessive, so matching never backtracks and takes time in
proportion to the text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# What stands between the quotes of a quoted field.
INSIDE = r'(?:[^"]++|"")*+'

PLAIN_FIELD = r'[^",][^,]*+|'

CLOSED_FIELD = rf'(?:"{INSIDE}"[^,]*+|{PLAIN_FIELD})'

# A field whose quoting may run to the end of the text.
ANY_FIELD = rf'(?:"{INSIDE}(?:"[^,]*+)?+|{PLAIN_FIELD})'

OPEN_AT_END = rf'\A(?:{CLOSED_FIELD},)*+"{INSIDE}\z'


def leaves_open(text: Column, within_quotes: bool = False) -> Column:
    """Whether a quoted field is still open at the end of ``text``.

    The text starts a record, or goes on within a quoted field of an earlier line.
    """
    whole = F.concat(F.lit('"'), text) if within_quotes else text
    return F.when(text.contains('"'), whole.rlike(OPEN_AT_END)).otherwise(F.lit(within_quotes))


def quoted_fields(text: Column) -> Column:
    """The fields of a record as written, with their quotes."""
    return F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(f",({ANY_FIELD})"), 1)


def field_text(field: Column) -> Column:
    """What a field says: without its quoting, each ``""`` within it as one quote."""
    inside = F.regexp_extract(field, rf'\A"({INSIDE})', 1)
    after = F.substr(field, F.length(inside) + 3)
    return F.when(field.startswith('"'), F.concat(F.replace(inside, F.lit('""'), F.lit('"')), after)).otherwise(field)
