"""Data-quality checks of the fleet flow and the alerts they raise.

Two families:

* raw checks over the landing and audit tables, run before any cleaning
  (duplicate ids, unknown centres, missing deliveries);
* the 39 declared column tests of the staged, enriched and mart models, run
  after the marts are built. They report; they never drop rows or block a build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.functions.columns import normalize_code
from flotilla.operators.quality import Rule, evaluate_rules, orphans, repeated_values, values_outside
from flotilla.plans import fleet_models as fm
from flotilla.schemas import ESTADO_VALUES, TERRITORY_VALUES
from flotilla.session import new_run_dir, utc_now
from flotilla.sources.tables import (
    append_rows, materialize_table, materialize_tables, read_table, replace_partitions)

# Declared column tests of the fleet models, by model.
QUALITY_RULES: list[Rule] = [
    Rule("stg_geo_distribution", "cedi", "not_null"),
    Rule("stg_geo_distribution", "cedi", "unique"),
    Rule("stg_geo_distribution", "territory", "not_null"),
    Rule("stg_geo_distribution", "territory", "accepted_values", tuple(TERRITORY_VALUES)),
    Rule("stg_geo_distribution", "logistic_operator", "not_null"),
    Rule("stg_road_assistance", "auxilio_id", "not_null"),
    Rule("stg_road_assistance", "auxilio_id", "unique"),
    Rule("stg_road_assistance", "placa", "not_null"),
    Rule("stg_road_assistance", "cedi", "not_null"),
    Rule("stg_road_assistance", "cedi", "relationships", parent="stg_geo_distribution",
         parent_column="cedi"),
    Rule("stg_road_assistance", "fecha_auxilio", "not_null"),
    Rule("stg_road_assistance", "estado", "not_null"),
    Rule("stg_road_assistance", "estado", "accepted_values", tuple(ESTADO_VALUES)),
    Rule("stg_rentals", "alquiler_id", "not_null"),
    Rule("stg_rentals", "alquiler_id", "unique"),
    Rule("stg_rentals", "cedi", "not_null"),
    Rule("stg_rentals", "cedi", "relationships", parent="stg_geo_distribution",
         parent_column="cedi"),
    Rule("stg_rentals", "tipo_vehiculo", "not_null"),
    Rule("stg_rentals", "fecha_inicio", "not_null"),
    Rule("stg_rentals", "costo", "not_null"),
    Rule("int_road_assistance_enriched", "auxilio_id", "not_null"),
    Rule("int_road_assistance_enriched", "auxilio_id", "unique"),
    Rule("int_road_assistance_enriched", "cedi", "not_null"),
    Rule("int_rentals_enriched", "alquiler_id", "not_null"),
    Rule("int_rentals_enriched", "alquiler_id", "unique"),
    Rule("int_rentals_enriched", "cedi", "not_null"),
    Rule("fct_road_assistance", "auxilio_id", "not_null"),
    Rule("fct_road_assistance", "auxilio_id", "unique"),
    Rule("fct_road_assistance", "placa", "not_null"),
    Rule("fct_road_assistance", "fecha_auxilio", "not_null"),
    Rule("fct_road_assistance", "estado", "not_null"),
    Rule("fct_road_assistance", "estado", "accepted_values", tuple(ESTADO_VALUES)),
    Rule("fct_road_assistance", "cedi", "not_null"),
    Rule("fct_rentals", "alquiler_id", "not_null"),
    Rule("fct_rentals", "alquiler_id", "unique"),
    Rule("fct_rentals", "fecha_inicio", "not_null"),
    Rule("fct_rentals", "costo", "not_null"),
    Rule("fct_rentals", "cedi", "not_null"),
    Rule("fct_rentals", "tipo_vehiculo", "not_null"),
]

# Declared not-null columns of the assistance mart, in declaration order.
FCT_ROAD_NOT_NULL = ["auxilio_id", "placa", "fecha_auxilio", "estado", "cedi"]

# Who gets a message about alerts unless a job names others.
ALERT_RECIPIENTS = ("fleet-operations",)


# ---------------------------------------------------------------------------
# Raw checks
# ---------------------------------------------------------------------------

def duplicate_ids(landing: DataFrame, key: str) -> DataFrame:
    """Non-NULL ids, exactly as stored, found in more than one landing row."""
    return repeated_values(landing, key).orderBy(F.col("total_records").desc(), F.col(key))


def unknown_cedi(landing: DataFrame, geo: DataFrame) -> DataFrame:
    """Landing rows whose normalised centre is in no master version, by raw spelling.

    A NULL centre is always unknown and forms one group.
    """
    known = (geo.select(normalize_code("cedi").alias("_code")).where(F.col("_code").isNotNull())
                .distinct())
    unknown = (landing.select("cedi", normalize_code("cedi").alias("_code"))
                      .join(known, "_code", "left_anti"))
    return (unknown.groupBy("cedi").agg(F.count(F.lit(1)).alias("total_records"))
                   .orderBy(F.col("total_records").desc(), F.col("cedi").asc_nulls_last()))


def missing_submissions(expected: DataFrame, manifest: DataFrame, as_of=None) -> DataFrame:
    """Required deliveries strictly past due with no successful load.

    A load counts when its status is exactly ``SUCCESS`` and it has a batch
    id. Repeated expected rows give repeated output rows.
    """
    as_of = as_of or utc_now()
    loaded = (manifest.where((F.col("load_status") == "SUCCESS") & F.col("batch_id").isNotNull())
                      .select("dataset_name", F.col("file_date").alias("expected_date"))
                      .distinct())
    due = expected.where((F.col("is_required") == F.lit(True))
                         & (F.col("expected_due_timestamp") < F.lit(as_of).cast("timestamp_ntz")))
    return (due.join(loaded, ["dataset_name", "expected_date"], "left_anti")
               .select("dataset_name", "expected_date", "expected_due_timestamp",
                       "expected_min_rows"))


# ---------------------------------------------------------------------------
# Model tests
# ---------------------------------------------------------------------------

def build_models(road_landing: DataFrame, rentals_landing: DataFrame,
                 geo: DataFrame) -> dict[str, DataFrame]:
    """All seven fleet models as lazy plans, keyed by model name."""
    geo_stg = fm.stg_geo_distribution(geo)
    stg_ra = fm.stg_road_assistance(road_landing)
    stg_al = fm.stg_rentals(rentals_landing)
    int_ra = fm.int_road_assistance_enriched(stg_ra, geo_stg)
    int_al = fm.int_rentals_enriched(stg_al, geo_stg)
    return {
        "stg_geo_distribution": geo_stg,
        "stg_road_assistance": stg_ra,
        "stg_rentals": stg_al,
        "int_road_assistance_enriched": int_ra,
        "int_rentals_enriched": int_al,
        "fct_road_assistance": fm.fct_road_assistance(int_ra),
        "fct_rentals": fm.fct_rentals(int_al),
    }


def store_models(road_landing: DataFrame, rentals_landing: DataFrame, geo: DataFrame,
                 root: str) -> dict[str, DataFrame]:
    """Build and write every model under ``root``, each from its stored predecessor.

    Staging is computed once per dataset; the enriched and mart layers read
    the stored staging tables. The models of one layer do not depend on each
    other, so each layer's tables are written concurrently. Returns scans of
    the stored tables.
    """
    def at(name, df):
        return df, f"{root}/{name}"

    staged = materialize_tables({
        "stg_geo_distribution": at("stg_geo_distribution", fm.stg_geo_distribution(geo)),
        "stg_road_assistance": at("stg_road_assistance", fm.stg_road_assistance(road_landing)),
        "stg_rentals": at("stg_rentals", fm.stg_rentals(rentals_landing)),
    })
    geo_stg = staged["stg_geo_distribution"]
    enriched = materialize_tables({
        "int_road_assistance_enriched": at(
            "int_road_assistance_enriched",
            fm.int_road_assistance_enriched(staged["stg_road_assistance"], geo_stg)),
        "int_rentals_enriched": at(
            "int_rentals_enriched", fm.int_rentals_enriched(staged["stg_rentals"], geo_stg)),
    })
    marts = materialize_tables({
        "fct_road_assistance": at(
            "fct_road_assistance", fm.fct_road_assistance(enriched["int_road_assistance_enriched"])),
        "fct_rentals": at("fct_rentals", fm.fct_rentals(enriched["int_rentals_enriched"])),
    })
    return {**staged, **enriched, **marts}


def not_null_violations(fct: DataFrame, columns: list[str] = FCT_ROAD_NOT_NULL) -> DataFrame:
    """One row per mart row and declared column that is NULL in it (a single pass)."""
    broken = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns]))
    return (fct.select(F.explode(broken).alias("column_name"), "auxilio_id", "placa", "cedi",
                       "fecha_auxilio", "estado"))


def accepted_values_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Values outside the declared domains, per model and column, with row counts."""
    checks = [r for r in QUALITY_RULES if r.test == "accepted_values"]
    parts = [values_outside(models[r.model], r.column, r.values)
             .select(F.lit(r.model).alias("model"), F.lit(r.column).alias("column_name"),
                     F.col(r.column).alias("value"), "total_records")
             for r in checks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def relationships_violations(models: dict[str, DataFrame]) -> DataFrame:
    """Staged rows whose non-NULL centre has no staged master row, per model and centre."""
    checks = [r for r in QUALITY_RULES if r.test == "relationships"]
    parts = [orphans(models[r.model], r.column, models[r.parent], r.parent_column)
             .groupBy(r.column).agg(F.count(F.lit(1)).alias("total_records"))
             .select(F.lit(r.model).alias("model"), F.col(r.column).alias("cedi"), "total_records")
             for r in checks]
    return parts[0].unionByName(parts[1])


def quality_suite(models: dict[str, DataFrame], rules: list[Rule] = QUALITY_RULES) -> DataFrame:
    """Every declared test with its failure count and pass/fail status."""
    return evaluate_rules(models, rules).select("model", "column_name", "test", "failures",
                                                "status")


def quality_alerts(suite: DataFrame, missing: DataFrame, as_of=None) -> DataFrame:
    """One alert per failed test and per missing delivery, stamped ``as_of``."""
    as_of = as_of or utc_now()
    raised = F.lit(as_of).cast("timestamp_ntz")
    tests = (suite.where(F.col("status") == "fail")
                  .select(F.lit("test_failure").alias("alert_type"),
                          F.concat_ws(".", "model", "column_name", "test").alias("subject"),
                          F.col("failures").cast("long").alias("failures"),
                          raised.alias("raised_at")))
    files = missing.select(F.lit("missing_submission").alias("alert_type"),
                           F.concat(F.col("dataset_name"), F.lit("/"),
                                    F.date_format("expected_date", "yyyy-MM-dd")).alias("subject"),
                           F.lit(1).cast("long").alias("failures"), raised.alias("raised_at"))
    return tests.unionByName(files)


def alert_outbox(alerts: DataFrame, recipients: list[str]) -> DataFrame:
    """One notification per recipient and alert type, for a mailer to send.

    Only counts travel: the alert rows themselves stay in the audit table.
    """
    per_type = alerts.groupBy("alert_type", "raised_at").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("failures").alias("failures"))
    return per_type.withColumn("recipient", F.explode(F.array(*[F.lit(r) for r in recipients])))


def record_alerts(alerts: DataFrame, as_of, alerts_path: str, outbox_path: str,
                  recipients: tuple[str, ...] = ALERT_RECIPIENTS) -> DataFrame:
    """Append alerts raised at ``as_of`` to the audit table and their messages to the outbox; returns them."""
    append_rows(alerts, alerts_path)
    raised = alerts.sparkSession.read.parquet(alerts_path).where(
        F.col("raised_at") == F.lit(as_of).cast("timestamp_ntz"))
    append_rows(alert_outbox(raised, list(recipients)), outbox_path)
    return raised


def alert_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Alerts raised at either of two times: new, resolved or continuing, with their failures at both."""
    none = F.lit(None).cast("long")
    both = (before.select("alert_type", "subject", F.col("failures").alias("failures_before"), none.alias("failures_now"))
            .unionByName(now.select("alert_type", "subject", none.alias("failures_before"),
                                    F.col("failures").alias("failures_now"))))
    state = (F.when(F.col("failures_before").isNull(), F.lit("new"))
              .when(F.col("failures_now").isNull(), F.lit("resolved")).otherwise(F.lit("continuing")))
    return (both.groupBy("alert_type", "subject")
                .agg(F.max("failures_before").alias("failures_before"), F.max("failures_now").alias("failures_now"))
                .select("alert_type", "subject", state.alias("state"), "failures_before", "failures_now"))


def alert_messages(changes: DataFrame, recipients: tuple[str, ...]) -> DataFrame:
    """One message per recipient and alert that is new or resolved."""
    return changes.where(F.col("state") != "continuing").withColumn(
        "recipient", F.explode(F.array(*[F.lit(r) for r in recipients])))


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------

def _landing(spark, d):
    return (read_table(spark, d, "road_assistance_landing"),
            read_table(spark, d, "rentals_landing"), read_table(spark, d, "geo_distribution"))


def _models(spark, d):
    ra, al, geo = _landing(spark, d)
    return build_models(ra, al, geo)


def missing_submissions_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return missing_submissions(read_table(spark, tables_dir, "expected_submissions"),
                               read_table(spark, tables_dir, "file_manifest"), as_of)


def duplicate_assistance_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_ids(read_table(spark, tables_dir, "road_assistance_landing"), "auxilio_id")


def duplicate_rental_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_ids(read_table(spark, tables_dir, "rentals_landing"), "alquiler_id")


def assistance_unknown_cedi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_cedi(read_table(spark, tables_dir, "road_assistance_landing"),
                        read_table(spark, tables_dir, "geo_distribution"))


def rentals_unknown_cedi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unknown_cedi(read_table(spark, tables_dir, "rentals_landing"),
                        read_table(spark, tables_dir, "geo_distribution"))


def not_null_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return not_null_violations(fm.road_assistance_mart_from_tables(spark, tables_dir))


def accepted_values_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return accepted_values_violations(_models(spark, tables_dir))


def relationships_violations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return relationships_violations(_models(spark, tables_dir))


def quality_suite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the models, then evaluate the declared tests on the stored tables."""
    stored = store_models(*_landing(spark, tables_dir), new_run_dir(spark, "models"))
    return quality_suite(stored)


def quality_alerts_job(spark: SparkSession, tables_dir: str, as_of=None,
                       alerts_path: str | None = None, outbox_path: str | None = None,
                       recipients: tuple[str, ...] = ALERT_RECIPIENTS) -> DataFrame:
    """Run the suite and the delivery check, append the alerts to the audit table, return them.

    A message for each recipient and type of alert goes to the outbox table.
    """
    as_of = as_of or utc_now()
    run = new_run_dir(spark, "quality")
    stored = store_models(*_landing(spark, tables_dir), f"{run}/models")
    alerts = quality_alerts(quality_suite(stored), missing_submissions_job(spark, tables_dir, as_of),
                            as_of)
    alerts_path = alerts_path or f"{run}/audit/quality_alerts"
    return record_alerts(alerts, as_of, alerts_path, outbox_path or f"{run}/audit/alert_outbox", recipients)


def alerts_known_at(spark: SparkSession, tables_dir: str, at, root: str) -> DataFrame:
    """The alerts of a moment, from the rows that had arrived by then; models are stored under ``root``."""
    def known(name: str, arrived: str) -> DataFrame:
        return read_table(spark, tables_dir, name).where(F.col(arrived) <= F.lit(at).cast("timestamp_ntz"))

    stored = store_models(known("road_assistance_landing", "ingested_at"), known("rentals_landing", "ingested_at"),
                          known("geo_distribution", "updated_at"), root)
    missing = missing_submissions(read_table(spark, tables_dir, "expected_submissions"),
                                  known("file_manifest", "received_at"), at)
    return quality_alerts(quality_suite(stored), missing, at)


def alert_notifications_job(spark: SparkSession, tables_dir: str, previous_run, as_of=None,
                            outbox_path: str | None = None,
                            recipients: tuple[str, ...] = ALERT_RECIPIENTS) -> DataFrame:
    """Compare the alerts of two times and put a message for each new or resolved one into the outbox.

    The messages of a pair of times are one partition of the outbox, so running
    the job again for the same pair writes the same messages instead of more.
    """
    as_of = as_of or utc_now()
    run = new_run_dir(spark, "notifications")
    changes = materialize_table(
        alert_changes(alerts_known_at(spark, tables_dir, previous_run, f"{run}/before"),
                      alerts_known_at(spark, tables_dir, as_of, f"{run}/now")), f"{run}/changes")
    period = F.lit(f"{previous_run:%Y%m%dT%H%M%S.%f}-{as_of:%Y%m%dT%H%M%S.%f}")
    replace_partitions(alert_messages(changes, recipients).withColumn("period", period),
                       outbox_path or f"{run}/outbox", "period")
    return changes
