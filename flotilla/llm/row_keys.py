"""Numbers that tell rows apart and keep their order, for tables of any size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table


def with_ranks(rows: DataFrame, order: list[Column], folder: str, name: str = "place") -> DataFrame:
    """``rows`` with their place in the whole ``order``, from 1, in a column ``name``.

    Rows are sorted in ranges and stored; each range then begins after the rows
    of those before it, so no task sees more than one range.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # the id holds the number of the range and of the row in it
    stored = materialize_table(
        rows.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
            .withColumn(name, F.monotonically_increasing_id()), f"{folder}/sorted")
    part = F.shiftright(name, 33)
    sizes = stored.groupBy(part.alias("part")).count().orderBy("part").collect()
    before = np.append(0, np.cumsum([r["count"] for r in sizes])).tolist()
    starts = rows.sparkSession.createDataFrame(
        [(r.part, start) for r, start in zip(sizes, before)], "part long, start long")
    place = starts["start"] + stored[name].bitwiseAND((1 << 33) - 1) + 1
    return stored.join(F.broadcast(starts), part == starts["part"]).select(
        *[stored[c] for c in rows.columns], place.alias(name))


def with_row_keys(rows: DataFrame, id_column: str) -> tuple[DataFrame, str]:
    """``rows`` with a column of integers, each once and none null, in the order of the ids; and its name.

    If the ids are such integers themselves, that is their column. Otherwise rows are
    numbered by id, null ids last, and stored, so that each keeps its number.
    """
    count, ids = rows.agg(F.count("*"), F.count_distinct(id_column)).first()
    if count == ids:
        return rows, id_column
    key = "row_key"
    while key in rows.columns:
        key += "_"
    return with_ranks(rows, [F.asc_nulls_last(id_column)], new_run_dir(rows.sparkSession, "row-keys"), key), key


def grouped_by_row(find: Callable[[DataFrame], DataFrame], rows: DataFrame, id_column: str) -> DataFrame:
    """``find(rows)``, for ids that may be null or repeated, with ``kept``: whether a row is the first of its group.

    ``find`` needs an integer in ``id_column``, each once, and returns it with
    ``component_id``, the smallest id of its group. Here a group has the id of its first row.
    """
    keyed, key = with_row_keys(rows, id_column)
    found = find(keyed if key == id_column else keyed.withColumn(id_column, F.col(key)))
    found = found.withColumn("kept", F.col(id_column) == F.col("component_id"))
    if key == id_column:
        return found
    for column in (id_column, "component_id"):
        names = keyed.select(F.col(key).alias("_key"), F.col(id_column).alias("_name"))
        found = found.join(names, F.col(column) == F.col("_key")).withColumn(column, F.col("_name")).drop("_key", "_name")
    return found
