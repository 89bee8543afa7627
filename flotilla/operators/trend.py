"""Period-over-period trend: running total and change from the previous period.

The input is already aggregated to one row per period (and group), so the
window sees at most periods x groups rows: months over the data's span, not
fact rows. With groups, the window is partitioned by group and runs in
parallel; without groups it runs over the short list of periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flotilla.functions.columns import exact_pct


def period_trend(periods: DataFrame, period_col: str, value_col: str,
                 group_cols: list[str] | None = None, total_name: str = "accumulated",
                 change_name: str = "change", pct_name: str = "change_pct") -> DataFrame:
    """Add a running total, the change from the previous row and that change in percent.

    * running total: sum of this and earlier rows' values, NULLs skipped
      (NULL only while every value so far is NULL); it never resets;
    * change: this value minus the previous row's, NULL on the first row or
      when either is NULL; a period with no row is simply skipped;
    * percent: change x 100 / previous value, exact, rounded once to 2
      places half away from zero; NULL when the change is NULL or the
      previous value is 0.
    """
    group_cols = group_cols or []
    order = Window.partitionBy(*group_cols).orderBy(F.col(period_col).asc_nulls_last())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    value_type = periods.schema[value_col].dataType.simpleString()
    previous = F.lag(value_col).over(order)
    return (periods
            .withColumn(total_name, F.sum(value_col).over(running).cast(value_type))
            .withColumn("_previous", previous)
            .withColumn(change_name, (F.col(value_col) - F.col("_previous")).cast(value_type))
            .withColumn(pct_name, exact_pct(F.col(change_name), F.col("_previous")))
            .drop("_previous"))
