"""Forecasts of each trending video's views one day ahead.

The model is a linear regression of the next day's growth (the logarithm of the
ratio of its views to today's) on what is known today.  Its coefficients follow
from sums of products over all training rows.  Spark adds these up in every
task, so only one row of sums reaches the driver however large the history is.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendrank.operators.staging import stored

TEST_DAYS = 14

# Growth beyond this factor a day, up or down, comes from wrong counts and is cut to it.
LARGEST_GROWTH = float(np.log(10))

# Keeps the solution small where rows are few; without any, views are forecast to stay.
DAMPING = 1e-3


def _bounded(growth: Column) -> Column:
    return F.when(growth.isNotNull(), F.greatest(F.lit(-LARGEST_GROWTH), F.least(F.lit(LARGEST_GROWTH), growth)))


def daily_views(records: DataFrame) -> DataFrame:
    """One row per video and trending day, from the record with the greatest (export_file, line_no)."""
    return records.groupBy("video_id", "trending_day").agg(F.max_by("views", F.struct("export_file", "line_no")).alias("views"))


def growth_rows(daily: DataFrame) -> DataFrame:
    """Per video and day: the views of the next calendar day if known, the growth up to it, and the features of the day.

    A video's growth so far is taken from its record before, as the mean per
    day.  A window holds one row per trending day of a video.
    """
    order = Window.partitionBy("video_id").orderBy("trending_day")
    near = daily.select(
        "video_id", "trending_day", "views",
        F.lag("views").over(order).alias("_before"), F.lag("trending_day").over(order).alias("_day_before"),
        F.when(F.lead("trending_day").over(order) == F.date_add("trending_day", 1), F.lead("views").over(order)).alias("next_views"),
    )
    level = F.log(F.col("views").cast("double"))
    so_far = _bounded((level - F.log(F.col("_before").cast("double"))) / F.datediff("trending_day", "_day_before"))
    known = so_far.isNotNull().cast("double")
    features = F.array(known, F.coalesce(so_far, F.lit(0.0)), 1 - known, (1 - known) * level / 10)
    growth = _bounded(F.log(F.col("next_views").cast("double")) - level)
    return near.select("video_id", "trending_day", "views", "next_views", growth.alias("growth"), features.alias("features"))


def fit_growth(rows: DataFrame, size: int = 4) -> list[float]:
    """The coefficients that forecast ``growth`` from ``features`` (an array of ``size`` numbers) with the least squared error."""
    x = [F.col("features")[i] for i in range(size)]
    pairs = list(combinations_with_replacement(range(size), 2))
    sums = rows.where("growth is not null").agg(*[F.coalesce(F.sum(x[i] * x[j]), F.lit(0.0)) for i, j in pairs],
                                                *[F.coalesce(F.sum(v * F.col("growth")), F.lit(0.0)) for v in x]).first()
    products = np.zeros((size, size))
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total
    return np.linalg.solve(products + DAMPING * np.eye(size), np.array(sums[len(pairs):])).tolist()


def forecast_trending_views(records: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Forecasts for the last ``test_days`` calendar days and for the day after them.

    One row per video on two consecutive days of which the later is a test
    day, and one per video on the last day, for the day after, whose ``views``
    are null.  The model learns from pairs before the test days only.  Records
    with fewer than one view take no part.
    """
    daily = stored(daily_views(records), "daily-views")
    last = daily.agg(F.max("trending_day")).first()[0]
    first_test = F.date_sub(F.lit(last).cast("date"), test_days - 1)
    rows = growth_rows(daily.where("views >= 1")).withColumn("_next", F.date_add("trending_day", 1))
    weights = fit_growth(rows.where(F.col("_next") < first_test))
    expected = sum((F.col("features")[i] * weight for i, weight in enumerate(weights)), F.lit(0.0))
    wanted = rows.where((F.col("next_views").isNotNull() & (F.col("_next") >= first_test)) | (F.col("trending_day") == F.lit(last).cast("date")))
    return wanted.select("video_id", F.col("_next").alias("trending_day"), F.col("views").alias("previous_views"),
                         F.col("next_views").alias("views"), (F.col("views") * F.exp(_bounded(expected))).alias("predicted_views"))
