"""Changes to stored fleet data: what moved in the mart between two runs, and loads taken back out.

Both compare two states of the landing tables. Of every id the latest row on each side of
the dividing time is enough for that, so each landing table is staged once, not twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.functions.columns import trim_spaces
from flotilla.operators.dedup import latest_per_key
from flotilla.plans import fleet_models as fm
from flotilla.schemas import KEY_COLUMN
from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table, materialize_tables, read_table

MART_COLUMNS = [*fm.ROAD_BUSINESS, *fm.GEO_COLUMNS]
LANDING_TABLES = {"road_assistance": "road_assistance_landing", "rentals": "rentals_landing"}
WITHDRAWN = "WITHDRAWN"
COPIES_AT_ONCE = 4096


def _time(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Every row as often as its positive column ``times`` says, without that column.

    Copies are made in two steps, so that no list of them grows with their number.
    """
    columns = [c for c in df.columns if c != times]
    last_block = ((F.col(times) - 1) / COPIES_AT_ONCE).cast("long")
    blocks = df.select("*", F.explode(F.sequence(F.lit(0).cast("long"), last_block)).alias("_block"))
    in_block = F.least(F.col(times) - F.col("_block") * COPIES_AT_ONCE, F.lit(COPIES_AT_ONCE))
    return blocks.select(*columns, F.explode(F.sequence(F.lit(1).cast("long"), in_block)).alias("_copy")).select(*columns)


def road_assistance_changes(landing: DataFrame, geo: DataFrame, previous_run: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """What turns the assistance mart of ``previous_run`` into that of ``as_of``.

    Rows with an id are inserts or updates, to be applied by that id. A centre's new
    attributes update all its events; a resend with equal values updates nothing. Rows
    without an id cannot be told apart, so copies are inserted or deleted until
    their number is right.
    """
    def centres(at: dt.datetime) -> DataFrame:
        return fm.stg_geo_distribution(geo.where(F.col("updated_at") <= _time(at))).where(F.col("cedi").isNotNull())

    rows = (fm.normalized_landing(landing.where(F.col("ingested_at") <= _time(as_of)), fm.ROAD_BUSINESS)
              .withColumn("is_new", F.col("ingested_at") > _time(previous_run)))
    side = F.when(F.col("auxilio_id").isNotNull(), F.struct("auxilio_id", "is_new"))
    event = F.struct(*fm.ROAD_BUSINESS)
    events = (latest_per_key(rows, side, fm.LANDING_ORDER, keep_null_keys=False)
              .groupBy("auxilio_id").agg(F.max(F.when(~F.col("is_new"), event)).alias("before"),
                                         F.max(F.when(F.col("is_new"), event)).alias("after"))
              .select("before", F.coalesce("after", "before").alias("after")))
    then = centres(previous_run).select(F.col("cedi").alias("_then"), F.struct(*fm.GEO_COLUMNS).alias("geo_before"))
    now = centres(as_of).select(F.col("cedi").alias("_now"), F.struct(*fm.GEO_COLUMNS).alias("geo_after"))
    placed = (events.join(then, F.col("before.cedi") == F.col("_then"), "left")
                    .join(now, F.col("after.cedi") == F.col("_now"), "left"))

    def mart_row(when: str) -> list[Column]:
        return [*[F.col(f"{when}.{c}").alias(c) for c in fm.ROAD_BUSINESS],
                *[F.col(f"geo_{when}.{c}").alias(c) for c in fm.GEO_COLUMNS]]

    change = (F.when(F.col("before").isNull(), F.lit("insert"))
               .when(~F.struct(*mart_row("before")).eqNullSafe(F.struct(*mart_row("after"))), F.lit("update")))
    with_id = placed.select(change.alias("change"), *mart_row("after")).where(F.col("change").isNotNull())

    # a row without an id counts once for the later mart and, if it was there, against the earlier one
    counts = F.array_compact(F.array(
        F.struct(F.lit(True).alias("later"), F.lit(1).alias("n")),
        F.when(~F.col("is_new"), F.struct(F.lit(False).alias("later"), F.lit(-1).alias("n")))))
    both = (centres(previous_run).withColumn("later", F.lit(False))
            .unionByName(centres(as_of).withColumn("later", F.lit(True))))
    without_id = (rows.where(F.col("auxilio_id").isNull()).select(*fm.ROAD_BUSINESS, F.inline(counts))
                      .join(both, ["cedi", "later"], "left")
                      .groupBy(*MART_COLUMNS).agg(F.sum("n").alias("n")).where(F.col("n") != 0)
                      .select(F.when(F.col("n") > 0, F.lit("insert")).otherwise(F.lit("delete")).alias("change"),
                              *MART_COLUMNS, F.abs("n").alias("times")))
    return with_id.unionByName(repeat_rows(without_id, "times"))


def _is_withdrawn(start: dt.datetime, end: dt.datetime) -> Column:
    return (F.col("ingested_at") >= _time(start)) & (F.col("ingested_at") < _time(end))


def withdrawn_keys(landing: DataFrame, dataset: str, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Ids whose current row was loaded from ``start`` to before ``end``, and what is left of them without it.

    An id is ``restored`` to the latest of its other rows, or ``removed`` if it has none.
    """
    rows = landing.select(trim_spaces(KEY_COLUMN[dataset]).alias("business_key"), *fm.LANDING_ORDER,
                          _is_withdrawn(start, end).alias("withdrawn"))
    side = F.when(F.col("business_key").isNotNull(), F.struct("business_key", "withdrawn"))
    stays = ~F.col("withdrawn")
    sides = (latest_per_key(rows, side, fm.LANDING_ORDER, keep_null_keys=False).groupBy("business_key")
             .agg(F.max(F.struct(*fm.LANDING_ORDER, "withdrawn")).alias("current"), F.bool_or(stays).alias("is_left"),
                  F.max(F.when(stays, F.col("source_file"))).alias("restored_file")))
    return sides.where("current.withdrawn").select(
        F.lit(dataset).alias("dataset_name"), "business_key",
        F.when(F.col("is_left"), F.lit("restored")).otherwise(F.lit("removed")).alias("outcome"),
        F.col("current.source_file").alias("withdrawn_file"), "restored_file")


def withdraw_from_manifest(manifest: DataFrame, withdrawn: DataFrame) -> DataFrame:
    """The manifest with the loads of ``withdrawn`` rows marked, so that their files can be loaded again.

    A load is known by dataset, file and batch; one that was recorded without a batch, by its file.
    """
    loads = withdrawn.select(F.col("dataset_name").alias("_dataset"), F.col("source_file").alias("_file"),
                             F.col("batch_id").alias("_batch")).distinct()
    same = ((F.col("load_status") == "SUCCESS") & (F.col("dataset_name") == F.col("_dataset"))
            & (F.col("source_file") == F.col("_file"))
            & (F.col("batch_id").isNull() | F.col("batch_id").eqNullSafe(F.col("_batch"))))
    return (manifest.join(loads, same, "left_anti")
            .unionByName(manifest.join(loads, same, "left_semi").withColumn("load_status", F.lit(WITHDRAWN))))


def withdraw_loads(landing: dict[str, DataFrame], manifest: DataFrame, start: dt.datetime, end: dt.datetime,
                   root: str) -> DataFrame:
    """Take everything loaded from ``start`` to before ``end`` out of the landing tables.

    Writes new versions below ``root`` and leaves the given tables as they are: ``landing/`` without the
    withdrawn rows, ``audit/`` with those rows and the manifest, ``staging/`` as it is now.
    Returns the ids whose current row is gone.
    """
    out = _is_withdrawn(start, end)
    tables = {}
    for dataset, rows in landing.items():
        name = LANDING_TABLES[dataset]
        tables[name] = (rows.where(~out), f"{root}/landing/{name}")
        tables[f"{name}_withdrawn"] = (rows.where(out), f"{root}/audit/{name}_withdrawn")
    stored = materialize_tables(tables)
    withdrawn = None
    for dataset in landing:
        loads = stored[f"{LANDING_TABLES[dataset]}_withdrawn"].select(F.lit(dataset).alias("dataset_name"), "source_file",
                                                                      "batch_id")
        withdrawn = loads if withdrawn is None else withdrawn.unionByName(loads)
    stage = {"road_assistance": fm.stg_road_assistance, "rentals": fm.stg_rentals}
    materialize_tables({"file_manifest": (withdraw_from_manifest(manifest, withdrawn), f"{root}/audit/file_manifest")}
                       | {d: (stage[d](stored[LANDING_TABLES[d]]), f"{root}/staging/stg_{d}") for d in landing})
    keys = [withdrawn_keys(rows, dataset, start, end) for dataset, rows in landing.items()]
    report = keys[0]
    for more in keys[1:]:
        report = report.unionByName(more)
    return report


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------

def road_assistance_changes_job(spark: SparkSession, tables_dir: str, previous_run: dt.datetime, as_of: dt.datetime,
                                out_path: str | None = None) -> DataFrame:
    """Store the changes of the assistance mart between two runs for those who keep a copy of it."""
    changes = road_assistance_changes(read_table(spark, tables_dir, "road_assistance_landing"),
                                      read_table(spark, tables_dir, "geo_distribution"), previous_run, as_of)
    return materialize_table(changes, out_path or f"{new_run_dir(spark, 'marts')}/fct_road_assistance_changes")


def delivery_withdrawal_job(spark: SparkSession, tables_dir: str, start: dt.datetime, end: dt.datetime,
                            root: str | None = None) -> DataFrame:
    """Withdraw the loads of a period from both landing tables."""
    landing = {dataset: read_table(spark, tables_dir, name) for dataset, name in LANDING_TABLES.items()}
    return withdraw_loads(landing, read_table(spark, tables_dir, "file_manifest"), start, end,
                          root or new_run_dir(spark, "withdrawal"))
