"""Rows in time order per key, with no task holding a whole key.

A plain window puts all rows of a key in one task. Here every key is cut into
slices of time, such as months, and a window sees one slice; what earlier slices
leave for it comes from one summary row per slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def month_number(at: str) -> Column:
    """Months since year 0 of a date or timestamp, to slice a timeline with."""
    return F.year(at) * 12 + F.month(at)


def with_neighbour(rows: DataFrame, keys: list[str], at: str, time_slice: str, value: Column, name: str,
                   following: bool = False) -> DataFrame:
    """Add ``name``: ``value`` of the row before this one in its key (or after it), NULL without one.

    ``keys``, ``at`` and ``time_slice`` are never NULL, no time repeats within a key, and
    ``value`` is a struct, so that a neighbour with NULL fields is still found.
    """
    towards = (lambda c: F.col(c).desc()) if following else (lambda c: F.col(c).asc())
    inside = Window.partitionBy(*keys, time_slice).orderBy(towards(at))
    along = Window.partitionBy(*keys).orderBy(towards(time_slice))
    edge = F.min_by(value, at) if following else F.max_by(value, at)
    carried = (rows.groupBy(*keys, time_slice).agg(edge.alias("_edge"))
                   .select(*keys, time_slice, F.lag("_edge").over(along).alias("_carried")))
    return (rows.withColumn("_inside", F.lag(value).over(inside)).join(carried, [*keys, time_slice])
                .select(*rows.columns, F.coalesce("_inside", "_carried").alias(name)))


def with_running_sums(rows: DataFrame, keys: list[str], order: list[Column], time_slice: str,
                      values: list[str]) -> DataFrame:
    """Replace each of ``values`` by its sum over all rows of the key up to and including this one.

    ``order`` must sort by time first; rows that tie in it may come either way.
    ``keys`` and ``time_slice`` are never NULL.
    """
    inside = (Window.partitionBy(*keys, time_slice).orderBy(*order)
                    .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    along = Window.partitionBy(*keys).orderBy(time_slice).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(*keys, time_slice).agg(*[F.sum(v).alias(f"_{v}") for v in values])
                   .select(*keys, time_slice,
                           *[F.coalesce(F.sum(f"_{v}").over(along), F.lit(0)).alias(f"_{v}") for v in values]))
    summed = rows.withColumns({v: F.sum(v).over(inside) for v in values}).join(earlier, [*keys, time_slice])
    return summed.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select(*rows.columns)
