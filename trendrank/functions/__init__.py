"""Column-level building blocks: the export CSV dialect and record typing."""

from trendrank.functions.fields import (
    BLANKS,
    DATE_SHAPE,
    FIELD,
    HEADER_PREFIX,
    SIGNED_DIGITS,
    clean_field,
    format_channel_report,
    format_date_report,
    is_date_shaped,
    join_fields,
    leading_fields_raw,
    normalize_line,
    parse_long,
    pick_field,
    split_fields,
    split_fields_raw,
    trim_field,
    truncate_field,
    keep_header,
    fields_prefix,
    first_field,
    unquote,
)

__all__ = [
    "BLANKS",
    "DATE_SHAPE",
    "FIELD",
    "HEADER_PREFIX",
    "SIGNED_DIGITS",
    "clean_field",
    "format_channel_report",
    "format_date_report",
    "is_date_shaped",
    "join_fields",
    "leading_fields_raw",
    "normalize_line",
    "parse_long",
    "pick_field",
    "split_fields",
    "split_fields_raw",
    "trim_field",
    "truncate_field",
    "keep_header",
    "fields_prefix",
    "first_field",
    "unquote",
]
