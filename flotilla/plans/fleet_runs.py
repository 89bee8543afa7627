"""Fleet builds: stage, enrich, publish and test the marts; the daily run.

A build writes every layer (staging, intermediate, mart) under a root folder
the caller names, then runs the declared tests on the stored tables and
appends one alert per failed test. Tests never drop rows or stop the build.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.plans import fleet_models as fm
from flotilla.plans import fleet_quality as fq
from flotilla.plans.fleet_ingest import LANDING_TABLE, ingest_deliveries
from flotilla.schemas import LANDING_SCHEMAS
from flotilla.session import new_run_dir, utc_now
from flotilla.sources import delivery as dv
from flotilla.sources.tables import (
    clustered_write, clustering_report, materialize_table, materialize_tables,
    path_exists, read_table)

def build_dataset(landing: DataFrame, geo: DataFrame, dataset: str, root: str,
                  as_of=None, alerts_path: str | None = None) -> DataFrame:
    """Stage, enrich and publish one dataset's mart under ``root``, then test it.

    Returns the stored mart. Failed tests of the dataset's models are
    appended to ``alerts_path`` (default ``<root>/audit/quality_alerts``),
    with messages in ``<root>/audit/alert_outbox``.
    """
    as_of = as_of or utc_now()
    if dataset == "road_assistance":
        names = ("stg_road_assistance", "int_road_assistance_enriched", "fct_road_assistance")
        stage, enrich, publish = (fm.stg_road_assistance, fm.int_road_assistance_enriched,
                                  fm.fct_road_assistance)
    else:
        names = ("stg_rentals", "int_rentals_enriched", "fct_rentals")
        stage, enrich, publish = fm.stg_rentals, fm.int_rentals_enriched, fm.fct_rentals
    stg_name, inter_name, mart_name = names
    # the two staging tables are independent, so they are written at once
    staged = materialize_tables({
        "stg_geo_distribution": (fm.stg_geo_distribution(geo),
                                 f"{root}/staging/stg_geo_distribution"),
        stg_name: (stage(landing), f"{root}/staging/{stg_name}"),
    })
    geo_stg, stg = staged["stg_geo_distribution"], staged[stg_name]
    inter = materialize_table(enrich(stg, geo_stg), f"{root}/intermediate/{inter_name}")
    mart = materialize_table(publish(inter), f"{root}/marts/{mart_name}")
    models = {"stg_geo_distribution": geo_stg, stg_name: stg, inter_name: inter, mart_name: mart}
    rules = [r for r in fq.QUALITY_RULES if r.model in models]
    suite = fq.quality_suite(models, rules)
    no_missing = suite.sparkSession.createDataFrame(
        [], "dataset_name string, expected_date date, expected_due_timestamp timestamp_ntz, "
            "expected_min_rows bigint")
    alerts = fq.quality_alerts(suite, no_missing, as_of)
    fq.record_alerts(alerts, as_of, alerts_path or f"{root}/audit/quality_alerts", f"{root}/audit/alert_outbox")
    return mart


def fct_road_assistance_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the assistance mart from landing, store every layer, test and alert."""
    return build_dataset(read_table(spark, tables_dir, "road_assistance_landing"),
                         read_table(spark, tables_dir, "geo_distribution"), "road_assistance",
                         new_run_dir(spark, "fleet"))


def fct_rentals_build_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the rentals mart from landing, store every layer, test and alert."""
    return build_dataset(read_table(spark, tables_dir, "rentals_landing"),
                         read_table(spark, tables_dir, "geo_distribution"), "rentals",
                         new_run_dir(spark, "fleet"))


def store_clustered_assistance(mart: DataFrame, path: str) -> DataFrame:
    """Store the assistance mart partitioned by event month, sorted by centre within it."""
    df = fm.with_assistance_month(mart)
    clustered_write(df, path, "assistance_month", ["cedi"])
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def clustered_fact_write_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The assistance mart laid out by month and centre, read back from storage."""
    path = f"{new_run_dir(spark, 'marts')}/fct_road_assistance_clustered"
    return store_clustered_assistance(fm.road_assistance_mart_from_tables(spark, tables_dir), path)


def clustering_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the clustered assistance mart's files overlap on event date and on centre."""
    stored = clustered_fact_write_job(spark, tables_dir)
    return clustering_report(stored, "fecha_auxilio").unionByName(
        clustering_report(stored, "cedi"))


def daily_run(files: DataFrame, manifest: DataFrame, road_landing: DataFrame,
              rentals_landing: DataFrame, geo: DataFrame, expected: DataFrame,
              root: str, as_of=None) -> DataFrame:
    """Ingest new deliveries, rebuild staging and marts, test, and raise alerts.

    ``road_landing`` and ``rentals_landing`` are the landing tables before
    the run; new rows are landed under ``root`` and added to them. Returns
    one summary row per stored table and alert type with its row count.
    """
    as_of = as_of or utc_now()
    spark = files.sparkSession
    load = ingest_deliveries(files, manifest, f"{root}/landing", as_of=as_of)
    landed = {}
    for dataset, table in LANDING_TABLE.items():
        cols = [f.name for f in LANDING_SCHEMAS[dataset].fields]
        before = (road_landing if dataset == "road_assistance" else rentals_landing).select(*cols)
        path = f"{root}/landing/{table}"
        landed[dataset] = (before.unionByName(spark.read.parquet(path).select(*cols))
                           if path_exists(spark, path) else before)
    history = manifest.unionByName(dv.manifest_rows(load))
    models = fq.store_models(landed["road_assistance"], landed["rentals"], geo, f"{root}/models")
    alerts = fq.quality_alerts(fq.quality_suite(models),
                               fq.missing_submissions(expected, history, as_of), as_of)
    alerts_path = f"{root}/audit/quality_alerts"
    fq.record_alerts(alerts, as_of, alerts_path, f"{root}/audit/alert_outbox")
    counts = [models[name].select(F.lit(name).alias("item"), F.lit("table").alias("kind"))
              for name in models]
    counts.append(spark.read.parquet(alerts_path)
                  .select(F.col("alert_type").alias("item"), F.lit("alerts").alias("kind")))
    counts.append(load.select(F.concat(F.lit("files_"), F.lower("load_status")).alias("item"),
                              F.lit("deliveries").alias("kind")))
    return (reduce(DataFrame.unionByName, counts)
            .groupBy("kind", "item").agg(F.count(F.lit(1)).alias("row_count")))


def fleet_daily_run_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """The whole fleet flow for one day over the given tables, in a fresh run folder."""
    def t(name):
        return read_table(spark, tables_dir, name)

    return daily_run(t("delivery_files"), t("file_manifest"), t("road_assistance_landing"),
                     t("rentals_landing"), t("geo_distribution"), t("expected_submissions"),
                     new_run_dir(spark, "daily"), as_of)
