"""Copy a source-database table into the raw layer, read in parallel key ranges.

The key's least and greatest values split it into ``num_ranges`` half-open
ranges, one reader task each. The first range also takes NULL keys and
everything below the least value, the last everything from its start
upwards, so no row is lost or read twice at the range edges even if rows
arrive between the bounds query and the reads.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(key: str, lo: int, hi: int, num_ranges: int) -> list[str]:
    """SQL predicates that split integer ``key`` into disjoint ranges covering every row."""
    if lo is None or hi is None:
        return ["1 = 1"]
    num_ranges = max(1, min(num_ranges, hi - lo + 1))
    step = (hi - lo + 1) / num_ranges
    bounds = [lo + int(round(i * step)) for i in range(1, num_ranges)]
    bounds = sorted(set(b for b in bounds if lo < b <= hi))
    if not bounds:
        return ["1 = 1"]
    preds = [f"{key} < {bounds[0]} OR {key} IS NULL"]
    for a, b in zip(bounds, bounds[1:]):
        preds.append(f"{key} >= {a} AND {key} < {b}")
    preds.append(f"{key} >= {bounds[-1]}")
    return preds


def database_snapshot(spark: SparkSession, url: str, table: str, key: str,
                      num_ranges: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` over JDBC in ``num_ranges`` parallel key ranges.

    The bounds come from one ``min``/``max`` query pushed to the database;
    each predicate becomes one partition of the read.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=props).first()
    preds = key_range_predicates(key, bounds["lo"], bounds["hi"], num_ranges)
    return spark.read.jdbc(url, table, predicates=preds, properties=props)


def range_split_read(source: DataFrame, key: str, num_ranges: int) -> DataFrame:
    """The same range split over a DataFrame source (for example a Parquet export).

    One scan is dealt into ``num_ranges`` ranges of the key, so the plan is as
    small for many ranges as for few.
    """
    return source.repartitionByRange(num_ranges, key)
