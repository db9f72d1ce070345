"""Small line tables and order-free comparison of rows."""

import datetime as dt

LINE_SCHEMA = "export_file string, line_no bigint, value string"


def line_table(spark, texts, export_file="f.csv"):
    """A line table with one row per text, numbered from 1."""
    return spark.createDataFrame([(export_file, i + 1, t) for i, t in enumerate(texts)], LINE_SCHEMA)


def normalize_value(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(normalize_value(x) for x in v)
    return v


def as_bag(rows):
    """Rows as a sorted list of comparable tuples (order-insensitive)."""
    return sorted(repr(tuple(normalize_value(x) for x in r)) for r in rows)
