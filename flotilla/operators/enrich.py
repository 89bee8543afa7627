"""Left-join enrichment with a dimension; Spark broadcasts it if its measured size allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def enrich(facts: DataFrame, dim: DataFrame, on: str, dim_cols: list[str]) -> DataFrame:
    """Add ``dim_cols`` of the matching ``dim`` row to every fact row.

    ``dim`` must hold at most one row per non-NULL ``on`` value, so the fact
    row count is kept: unmatched facts and NULL keys keep NULL attributes.
    """
    right = dim.where(F.col(on).isNotNull()).select(on, *dim_cols)
    return facts.join(right, on=on, how="left")
