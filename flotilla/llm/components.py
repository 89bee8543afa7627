"""Connected components of a graph of any size, by alternating star steps.

Each step links every node's neighbours to the smallest of them, so long
chains shrink by half or more and end as stars around the smallest id. The
links are stored after each step; only their count and checksum reach the
driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    return (both.join(least, both["high"] == least["node"]).where("low > high")
                .select(F.col("low").alias("high"), F.least("node", "least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = (links.join(least, links["high"] == least["node"])
                  .select(F.col("low").alias("high"), F.col("least").alias("low")))
    own = least.select(F.col("node").alias("high"), F.col("least").alias("low"))
    return moved.where("high <> low").unionByName(own).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """``id`` and ``component_id``, the smallest id reachable, for every id in ``pairs``.

    ``pairs`` has two columns of ids; order, repeats, nulls and links of a node
    to itself don't matter. Ids that have no link to another are left out.
    """
    a, b = (F.col(f"`{c}`") for c in pairs.columns)
    folder = new_run_dir(pairs.sparkSession, "components")
    links = materialize_table(pairs.where(a != b).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), f"{folder}/0")
    state, step = None, 0
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or not now[0]:
            break
        state, step = now, step + 1
        links = materialize_table(_small_star(_large_star(links)), f"{folder}/{step}")
    found = links.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
    return found.unionByName(found.select(F.col("component_id").alias("id"), "component_id").distinct())
