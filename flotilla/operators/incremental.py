"""Incremental selection by a high-water mark and key-based merges.

Parquet tables have no ``MERGE``. A merge is therefore computed as a
DataFrame (target rows whose key has no change, plus the changes) and written
to a new location; the previous version stays readable until the caller
switches to the new one, so a failed run never leaves a half-written table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flotilla.operators.dedup import latest_per_key

FIRST_MARK = dt.datetime(1900, 1, 1)


def high_water_mark(target: DataFrame, cursor: str) -> Column:
    """The target's greatest ``cursor``, or 1900-01-01 if it has none.

    Returned as a scalar subquery, evaluated once inside the consuming plan.
    """
    return F.coalesce(target.agg(F.max(cursor)).scalar(),
                      F.lit(FIRST_MARK).cast("timestamp_ntz"))


def incremental_filter(source: DataFrame, target: DataFrame | None, cursor: str,
                       lookback_days: int = 0, include_null_cursor: bool = False) -> DataFrame:
    """Rows of ``source`` an incremental run takes.

    With no target (the first run) every row is taken. Otherwise a row is
    taken when its cursor is at or after the target's mark minus the
    look-back. By default a NULL cursor never passes and an older one is
    missed; ``include_null_cursor`` and ``lookback_days`` re-read them.
    """
    if target is None:
        return source
    mark = high_water_mark(target, cursor)
    if lookback_days:
        mark = mark - F.make_dt_interval(F.lit(lookback_days))
    cond = F.col(cursor) >= mark
    if include_null_cursor:
        cond = cond | F.col(cursor).isNull()
    return source.where(cond)


def latest_change_per_key(changes: DataFrame, key: str, order_cols: list[str],
                          tie_break: list[str] | None = None) -> DataFrame:
    """One change per non-NULL key: greatest by ``order_cols`` then ``tie_break``, NULL last.

    Identical copies count once.
    """
    return latest_per_key(changes, key, order_cols, tie_break, keep_null_keys=False)


def merge_upsert(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in ``delta``, insert new keys, delete nothing.

    ``delta`` must hold one row per key (see :func:`latest_change_per_key`).
    The anti join and the union are both partitioned on the key.
    """
    delta = delta.select(*target.columns)
    kept = target.join(delta.select(key), on=key, how="left_anti")
    return kept.unionByName(delta)
