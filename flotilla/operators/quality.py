"""Column tests: not-null, unique, accepted values and relationships.

Each check returns the violations as a DataFrame (empty means pass), and
:func:`evaluate_rules` turns a list of rules into one summary row per rule.
Checks never drop rows from the model they test.

Counting is done with aggregates that pre-aggregate on the map side:
all not-null and accepted-value rules of one model share a single pass,
the unique rule is one grouped count on the key, and the relationship rule
an anti join against the (small, size-checked) parent key set.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



@dataclass(frozen=True)
class Rule:
    """One declared column test of a model."""
    model: str
    column: str
    test: str  # not_null, unique, accepted_values or relationships
    values: tuple[str, ...] = field(default=())
    parent: str | None = None  # model name holding the parent key (relationships)
    parent_column: str | None = None


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def repeated_values(df: DataFrame, column: str, count_name: str = "total_records") -> DataFrame:
    """Non-NULL values of ``column`` found in more than one row, with their row counts."""
    return (df.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > 1))


def values_outside(df: DataFrame, column: str, values: list[str] | tuple[str, ...],
                   count_name: str = "total_records") -> DataFrame:
    """Non-NULL values of ``column`` outside ``values`` (exact comparison), with counts."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
              .groupBy(column).agg(F.count(F.lit(1)).alias(count_name)))


def orphans(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` has no parent row."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(keys.distinct(), column, "left_anti")


def _summary(model: str, column: str, test: str, failures) -> DataFrame:
    return failures.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                           F.lit(test).alias("test"),
                           F.col("failures").cast("long").alias("failures"))


def evaluate_rules(models: dict[str, DataFrame], rules: list[Rule]) -> DataFrame:
    """One row per rule: model, column_name, test, failures and status (pass or fail).

    failures: NULL rows (not_null); distinct repeated values (unique);
    distinct values outside the list (accepted_values); orphan rows
    (relationships).
    """
    parts = []
    by_model: dict[str, list[Rule]] = {}
    for r in rules:
        by_model.setdefault(r.model, []).append(r)
    for model, model_rules in by_model.items():
        df = models[model]
        single = [r for r in model_rules if r.test in ("not_null", "accepted_values")]
        if single:
            aggs = []
            for i, r in enumerate(single):
                c = F.col(r.column)
                if r.test == "not_null":
                    aggs.append(F.count_if(c.isNull()).alias(f"f{i}"))
                else:
                    aggs.append(F.count_distinct(
                        F.when(c.isNotNull() & ~c.isin(list(r.values)), c)).alias(f"f{i}"))
            # one scan answers all of them in one row, which then becomes a row for each
            results = [F.struct(F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"),
                                F.lit(r.test).alias("test"),
                                F.col(f"f{i}").cast("long").alias("failures"))
                       for i, r in enumerate(single)]
            parts.append(df.agg(*aggs).select(F.inline(F.array(*results))))
        for r in model_rules:
            if r.test == "unique":
                counted = repeated_values(df, r.column).agg(F.count(F.lit(1)).alias("failures"))
                parts.append(_summary(r.model, r.column, r.test, counted))
            elif r.test == "relationships":
                counted = orphans(df, r.column, models[r.parent], r.parent_column) \
                    .agg(F.count(F.lit(1)).alias("failures"))
                parts.append(_summary(r.model, r.column, r.test, counted))
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("status", F.when(F.col("failures") == 0, F.lit("pass"))
                          .otherwise(F.lit("fail")))
