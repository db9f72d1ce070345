"""Header handling for line tables.

The ranking jobs treat the first line of the input as its header and drop
every line equal to it.  "First" means the smallest ``(export_file,
line_no)``.

Finding it costs two small jobs rather than a pass over the line texts: the
smallest key is found by a top-1 over the two key columns only, and the
line with that key is then read with an equality filter that Spark pushes
into the Parquet scan, so only the row groups that can hold it are read.
Only the one header string reaches the driver; it comes back as a literal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_ORDER = ("export_file", "line_no")


def first_line(lines: DataFrame, order: Sequence[str] = LINE_ORDER, value: str = "value",
               transform: Callable[[Column], Column] | None = None) -> str | None:
    """The text of the first line in ``order`` (None for an empty table).

    ``transform`` is applied to that one line inside Spark, e.g. to get the
    header as it reads after normalization.
    """
    first = lines.select(*order).orderBy(*order).limit(1).first()
    if first is None:
        return None
    match = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lit(first[c])) for c in order])
    text = F.col(value) if transform is None else transform(F.col(value))
    row = lines.where(match).select(text.alias("_header")).limit(1).first()
    return None if row is None else row["_header"]


def drop_header(lines: DataFrame, header: Column | str | None = None, value: str = "value") -> DataFrame:
    """Drop every line equal to the header.

    ``header`` is the header text; by default the first line of ``lines``.
    On an empty table nothing is dropped and nothing fails.
    """
    if header is None:
        header = first_line(lines, value=value)
        if header is None:
            return lines
    if isinstance(header, str):
        header = F.lit(header)
    return lines.where(~F.col(value).eqNullSafe(header))
