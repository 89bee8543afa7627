"""Keep one row per business key.

The latest version of a key is the first row when ordered by a list of
columns, each greatest first with NULL last. It is written as
``row_number() = 1`` over a window partitioned by the key, which Spark plans
as a partial top-1 per key before the shuffle and a final one after it
(``WindowGroupLimit``). So:

* a key holding a third of all rows is cut to one row per input task
  before anything moves, and no task ever holds a whole hot key;
* columns that later steps do not read are pruned from the scan and the
  shuffle (an aggregate over a struct of all columns would carry them all).

Rows whose key is NULL are not versions of anything and all pass through.
Each gets a unique salt, so they stay spread over tasks instead of forming
one giant NULL group, and each is its own window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | Column, order_cols: list[str],
                   tie_break: list[str] | None = None, keep_null_keys: bool = True) -> DataFrame:
    """One row per non-NULL ``key``: the greatest by ``order_cols`` (NULL last).

    ``key`` may be an expression (for example a trimmed id). ``tie_break``
    columns, also greatest first, decide between rows that tie on every
    order column; leave it empty when such rows are copies. Rows with a NULL
    key pass through when ``keep_null_keys``, else they are dropped. The
    output has the columns of ``df`` in order.
    """
    key_col = F.col(key) if isinstance(key, str) else key
    columns = df.columns
    keyed = df.withColumn("_key", key_col)
    if keep_null_keys:
        salt = F.when(F.col("_key").isNull(), F.monotonically_increasing_id()).otherwise(F.lit(0))
    else:
        keyed = keyed.where(F.col("_key").isNotNull())
        salt = F.lit(0)
    keyed = keyed.withColumn("_salt", salt)
    order = [F.col(c).desc_nulls_last() for c in order_cols + list(tie_break or [])]
    window = Window.partitionBy("_key", "_salt").orderBy(*order)
    return (keyed.withColumn("_rn", F.row_number().over(window))
                 .where(F.col("_rn") == 1)
                 .select(*columns))
