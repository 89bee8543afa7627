"""Audit reports over the file manifest and the landing lineage columns.

They answer: which loads lost rows, which deliveries came in short, what
happened to each file date, which file contents were loaded more than once,
which files' rows landed twice, which events were resent with changes and
which events arrived in a later week's file than their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flotilla.functions.columns import count_where, trim_spaces
from flotilla.schemas import BUSINESS_SCHEMAS
from flotilla.sources.tables import read_table

LANDING_ORDER = ["ingested_at", "source_file", "source_row_number", "row_hash"]
# The week date a delivery file's name carries: <dataset>_<yyyyMMdd>_v<n>.csv
FILE_DATE_PATTERN = r"_([0-9]{8})_v[0-9]+\.csv$"


def reconcile_row_counts(manifest: DataFrame) -> DataFrame:
    """Loads whose loaded count differs from the expected one, and how much rejects explain."""
    gap = F.col("expected_rows") - F.col("loaded_rows")
    return (manifest.where(F.col("expected_rows").isNotNull() & F.col("loaded_rows").isNotNull()
                           & (F.col("expected_rows") != F.col("loaded_rows")))
                    .select("batch_id", "dataset_name", "source_file", "load_status",
                            "expected_rows", "loaded_rows", "rejected_rows",
                            gap.alias("gap_rows"),
                            (gap - F.coalesce("rejected_rows", F.lit(0))).alias("unexplained_rows")))


def successful_loads(manifest: DataFrame) -> DataFrame:
    """Per dataset and file date: number of ``SUCCESS`` loads and their loaded rows."""
    return (manifest.where(F.col("load_status") == "SUCCESS")
                    .groupBy("dataset_name", F.col("file_date").alias("expected_date"))
                    .agg(F.count(F.lit(1)).alias("successful_loads"),
                         F.coalesce(F.sum("loaded_rows"), F.lit(0)).cast("long")
                         .alias("loaded_rows_total")))


def under_volume_submissions(expected: DataFrame, manifest: DataFrame) -> DataFrame:
    """Delivered submissions whose successful loads hold fewer rows than the minimum.

    Loads are summed per dataset and date before the join, so the join sees
    one row per delivered date.
    """
    loads = successful_loads(manifest)
    return (expected.join(loads, ["dataset_name", "expected_date"], "inner")
                    .where(F.col("loaded_rows_total") < F.col("expected_min_rows"))
                    .select("dataset_name", "expected_date", "expected_min_rows",
                            "successful_loads", "loaded_rows_total"))


def load_history(manifest: DataFrame) -> DataFrame:
    """Attempts, row totals and latest status per dataset and file date.

    The latest status belongs to the attempt received last, then loaded last
    (NULL first), then with the greatest file name.
    """
    latest = F.max(F.struct("received_at", "loaded_at", "source_file", "load_status"))
    return (manifest.groupBy("dataset_name", "file_date")
                    .agg(F.count(F.lit(1)).alias("attempts"),
                         count_where(F.col("load_status") == "SUCCESS").alias("success_loads"),
                         F.coalesce(F.sum("loaded_rows"), F.lit(0)).cast("long")
                         .alias("loaded_rows_total"),
                         F.coalesce(F.sum("rejected_rows"), F.lit(0)).cast("long")
                         .alias("rejected_rows_total"),
                         F.min("received_at").alias("first_received_at"),
                         F.max("received_at").alias("last_received_at"),
                         latest.alias("_latest"))
                    .select("dataset_name", "file_date", "attempts", "success_loads",
                            "loaded_rows_total", "rejected_rows_total", "first_received_at",
                            "last_received_at", F.col("_latest.load_status").alias("latest_status")))


def repeated_checksum_loads(manifest: DataFrame) -> DataFrame:
    """File contents recorded more than once, with how each load was handled.

    The file-name list holds distinct names of one content, so it is bounded
    by how often a partner resent the same bytes.
    """
    return (manifest.groupBy("file_checksum")
                    .agg(F.count(F.lit(1)).alias("loads"),
                         count_where(F.col("load_status") == "SUCCESS").alias("success_loads"),
                         F.array_sort(F.collect_set("source_file")).alias("source_files"))
                    .where(F.col("loads") > 1))


def double_loaded_positions(landing: DataFrame, dataset_name: str) -> DataFrame:
    """Files of one landing table whose row positions were loaded more than once.

    Positions are counted per (file, row number) first, with map-side
    pre-aggregation, then rolled up per file.
    """
    per_position = (landing.groupBy("source_file", "source_row_number")
                           .agg(F.count(F.lit(1)).alias("n"))
                           .where(F.col("n") > 1))
    return (per_position.groupBy("source_file")
                        .agg(F.count(F.lit(1)).alias("positions"),
                             F.sum(F.col("n") - 1).cast("long").alias("extra_rows"))
                        .select(F.lit(dataset_name).alias("dataset_name"), "source_file",
                                "positions", "extra_rows"))


def double_loaded_rows(road_landing: DataFrame, rentals_landing: DataFrame) -> DataFrame:
    """:func:`double_loaded_positions` over both landing tables."""
    return (double_loaded_positions(road_landing, "road_assistance")
            .unionByName(double_loaded_positions(rentals_landing, "rentals")))


def _resends(landing: DataFrame, key: str, extra_aggs: list, extra_cols: list) -> DataFrame:
    keyed = landing.withColumn("_key", trim_spaces(key)).where(F.col("_key").isNotNull())
    winner = F.max(F.struct(*LANDING_ORDER, *[c for c in ["costo"] if c in landing.columns]))
    return (keyed.groupBy("_key")
                 .agg(F.count_distinct("row_hash").alias("versions"),
                      F.count_distinct("source_file").alias("files"),
                      winner.alias("_w"), *extra_aggs)
                 .where((F.col("versions") >= 2) & (F.col("files") >= 2))
                 .select(F.col("_key").alias(key), F.col("versions").cast("long"),
                         F.col("files").cast("long"), *extra_cols))


def assistance_resend_changes(landing: DataFrame) -> DataFrame:
    """Assistance ids sent again in later files with changed content.

    ``latest_file`` is the file of the version that staging keeps.
    """
    return _resends(landing, "auxilio_id",
                    [F.min("ingested_at").alias("first_ingested_at"),
                     F.max("ingested_at").alias("last_ingested_at")],
                    ["first_ingested_at", "last_ingested_at",
                     F.col("_w.source_file").alias("latest_file")])


def rental_resend_changes(landing: DataFrame) -> DataFrame:
    """Rental ids sent again in later files with changed content, such as corrected costs."""
    return _resends(landing, "alquiler_id",
                    [F.count_distinct("costo").alias("_costs")],
                    [(F.col("_costs") >= 2).alias("cost_changed"),
                     F.col("_w.costo").alias("latest_costo")])


def file_week(source_file: str | F.Column) -> F.Column:
    """Monday of the week named in a delivery file's name; NULL if it names no valid date."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    day = F.try_to_date(F.nullif(F.regexp_extract(c, FILE_DATE_PATTERN, 1), F.lit("")),
                        "yyyyMMdd")
    return F.trunc(day, "week")


def late_arrivals(landing: DataFrame) -> DataFrame:
    """Per landing file: rows, rows whose event week is before the file's week, and the delay.

    A weekly file normally carries the events of its own week (Monday to
    Sunday); an event from an earlier week is late by the whole weeks
    between the two Mondays. Events dated after the file's week are
    counted apart as ``future_rows``. A row without an event date, or in a
    file whose name names no week, is neither. Copies of one file row
    count once. Copies are collapsed on (file, row number), which spreads
    a large file over many tasks; the per-file counts then aggregate
    map-side.
    """
    rows = (landing.select("source_file", "source_row_number", "fecha_auxilio")
                   .dropDuplicates(["source_file", "source_row_number"]))
    weeks = F.floor(F.datediff(file_week("source_file"), F.trunc("fecha_auxilio", "week")) / 7)
    per_row = rows.select("source_file", weeks.cast("int").alias("weeks_late"))
    late = F.col("weeks_late") >= 1
    return (per_row.groupBy("source_file")
                   .agg(F.count(F.lit(1)).alias("total_rows"),
                        count_where(late).alias("late_rows"),
                        F.max(F.when(late, F.col("weeks_late"))).alias("max_weeks_late"),
                        count_where(F.col("weeks_late") < 0).alias("future_rows"))
                   .select("source_file", file_week("source_file").alias("file_week"),
                           "total_rows", "late_rows", "max_weeks_late", "future_rows")
                   .orderBy(F.col("file_week").asc_nulls_last(), "source_file"))


def landing_manifest_reconciliation(road_landing: DataFrame, rentals_landing: DataFrame,
                                    manifest: DataFrame) -> DataFrame:
    """Per file: rows that landed against rows that the manifest says were loaded.

    ``unknown_batch_rows`` landed with a batch id that no manifest row of the file has.
    Landing rows are counted per file and batch before anything is joined.
    """
    landed = (road_landing.select(F.lit("road_assistance").alias("dataset_name"), "source_file", "batch_id")
              .unionByName(rentals_landing.select(F.lit("rentals").alias("dataset_name"), "source_file", "batch_id"))
              .groupBy("dataset_name", "source_file", "batch_id").agg(F.count("*").alias("rows")))
    file = ["dataset_name", "source_file"]
    batches = (manifest.where(F.col("batch_id").isNotNull()).select(*file, "batch_id").distinct()
                       .withColumn("recorded", F.lit(True)))
    per_file = (landed.join(batches, [*file, "batch_id"], "left").groupBy(*file)
                .agg(F.sum("rows").alias("landed_rows"),
                     F.sum(F.when(F.col("recorded").isNull(), F.col("rows"))).alias("unknown_batch_rows")))
    success = F.col("load_status") == "SUCCESS"
    loads = manifest.groupBy(*file).agg(count_where(success).alias("success_loads"),
                                        F.sum(F.when(success, F.col("loaded_rows"))).alias("loaded_rows_total"))
    counts = ["landed_rows", "success_loads", "loaded_rows_total", "unknown_batch_rows"]
    gap = F.col("landed_rows") - F.col("loaded_rows_total")
    outcome = (F.when((F.col("landed_rows") > 0) & (F.col("success_loads") == 0), F.lit("unrecorded"))
                .when(gap == 0, F.lit("match")).when(gap < 0, F.lit("short")).otherwise(F.lit("excess")))
    return (per_file.join(loads, file, "full")
                    .select(*file, *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])
                    .withColumn("outcome", outcome))


def landing_column_profile(landing: DataFrame, dataset: str) -> DataFrame:
    """Rows, NULLs, distinct and new values of every business column in each landed file.

    A value is new in the first file that has it; files come in the order they were first
    loaded, then by name. Values compare as stored. Repeated loads of a row count once.
    Rows are counted per file and value first, so a common value is one row per file from then on.
    """
    first_loaded = landing.groupBy("source_file").agg(F.min("ingested_at").alias("loaded"))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                       for c in BUSINESS_SCHEMAS[dataset].names])
    counted = (landing.dropDuplicates(["source_file", "source_row_number"])
                      .select("source_file", F.inline(values))
                      .groupBy("source_file", "column_name", "value").agg(F.count("*").alias("n"))
                      .join(first_loaded, "source_file"))
    files_of_value = Window.partitionBy("column_name", "value").orderBy("loaded", "source_file")
    is_new = (F.row_number().over(files_of_value) == 1) & F.col("value").isNotNull()
    return (counted.withColumn("is_new", is_new).groupBy("source_file", "column_name")
                   .agg(F.sum("n").alias("file_rows"),
                        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
                        F.count("value").alias("distinct_values"), count_where(F.col("is_new")).alias("new_values"))
                   .select(F.lit(dataset).alias("dataset_name"), "*"))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------

def reconcile_row_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reconcile_row_counts(read_table(spark, tables_dir, "file_manifest"))


def under_volume_submissions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return under_volume_submissions(read_table(spark, tables_dir, "expected_submissions"),
                                    read_table(spark, tables_dir, "file_manifest"))


def load_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_history(read_table(spark, tables_dir, "file_manifest"))


def repeated_checksum_loads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_checksum_loads(read_table(spark, tables_dir, "file_manifest"))


def double_loaded_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return double_loaded_rows(read_table(spark, tables_dir, "road_assistance_landing"),
                              read_table(spark, tables_dir, "rentals_landing"))


def assistance_resend_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return assistance_resend_changes(read_table(spark, tables_dir, "road_assistance_landing"))


def rental_resend_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rental_resend_changes(read_table(spark, tables_dir, "rentals_landing"))


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals(read_table(spark, tables_dir, "road_assistance_landing"))


def landing_manifest_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_manifest_reconciliation(read_table(spark, tables_dir, "road_assistance_landing"),
                                           read_table(spark, tables_dir, "rentals_landing"),
                                           read_table(spark, tables_dir, "file_manifest"))


def landing_column_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (landing_column_profile(read_table(spark, tables_dir, "road_assistance_landing"), "road_assistance")
            .unionByName(landing_column_profile(read_table(spark, tables_dir, "rentals_landing"), "rentals")))
