"""The publish-time cut as a DataFrame step that evaluates each regex once per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendrank.functions.fields import HEADER_PREFIX, fields_prefix, first_field


def normalize_value(df: DataFrame, column: str = "value", index: int = 5, width: int = 10,
                    header_prefix: str = HEADER_PREFIX) -> DataFrame:
    """Replace ``column`` of ``df`` by its normalized line (see ``functions.fields.normalize_line``).

    Staged as three projections so that the prefix match and the field match
    are each evaluated once per line and then reused; Spark keeps the stages
    apart because it does not duplicate non-trivial expressions.
    """
    cols = df.columns
    c = F.col(column)
    staged = df.select(*cols, fields_prefix(c, index).alias("_head"))
    after = F.substr(c, F.length("_head") + 1)
    staged = staged.select(*cols, "_head", first_field(after).alias("_target"))
    head, target = F.col("_head"), F.col("_target")
    rest = F.substr(c, F.length(head) + F.length(target) + 1)
    cut = F.concat(head, F.substr(target, F.lit(1), F.lit(width)), rest)
    has_field = head != F.lit("") if index > 0 else F.lit(True)
    value = (
        F.when(c.startswith(header_prefix), c)
        .when(has_field & (F.length(target) >= width), cut)
        .otherwise(c)
    )
    return staged.select(*[value.alias(column) if x == column else F.col(x) for x in cols])
