"""Fleet models: staging, enrichment and marts of roadside assistance and rentals.

Flow per dataset, as one lazy plan::

    landing --normalise--> latest version per id --(left join, centre master)--> mart
    geo_distribution --normalise--> latest version per centre --^

The landing rows are shuffled once, on the business id, to keep the latest
version of each event; the staged centre master (one row per centre) is
broadcast to the join behind a row-count check, so the facts are not
shuffled a second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flotilla.functions.columns import month_start, normalize_code, trim_spaces
from flotilla.operators.dedup import latest_per_key
from flotilla.operators.enrich import enrich
from flotilla.schemas import NO_OPERATOR, NO_TERRITORY
from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table, materialize_view, read_table

GEO_COLUMNS = ["territory", "logistic_operator", "inspection_site"]
LANDING_ORDER = ["ingested_at", "source_file", "source_row_number", "row_hash"]

ROAD_BUSINESS = ["auxilio_id", "placa", "tipo_vehiculo", "cedi", "fecha_auxilio", "motivo",
                 "tiempo_atencion", "estado"]
RENTAL_BUSINESS = ["alquiler_id", "cedi", "tipo_vehiculo", "motivo_alquiler", "fecha_inicio",
                   "fecha_fin", "costo", "proveedor"]
STAGE_LINEAGE = ["batch_id", "source_file", "ingested_at"]


def normalize(df: DataFrame, trim_cols: list[str], code_cols: list[str]) -> DataFrame:
    """Trim spaces from ``trim_cols`` and also upper-case ``code_cols``; other columns as they are."""
    out = []
    for c in df.columns:
        if c in code_cols:
            out.append(normalize_code(c).alias(c))
        elif c in trim_cols:
            out.append(trim_spaces(c).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def _string_cols(df: DataFrame, names: list[str]) -> list[str]:
    return [f.name for f in df.schema.fields if f.name in names
            and f.dataType.simpleString() == "string"]


def stg_geo_distribution(geo: DataFrame) -> DataFrame:
    """Centre master staged: one current row per normalised centre code, no history.

    Strings lose outer spaces and the code is upper-cased. The newest
    ``updated_at`` wins; ties go to the greatest territory, operator and site
    (NULL last). Rows with a NULL code pass through. Nothing is dropped for
    failing a quality rule.
    """
    cols = ["cedi", *GEO_COLUMNS, "updated_at"]
    norm = normalize(geo.select(*cols), trim_cols=GEO_COLUMNS, code_cols=["cedi"])
    latest = latest_per_key(norm, "cedi", ["updated_at", *GEO_COLUMNS])
    return latest.select("cedi", *GEO_COLUMNS)


def normalized_landing(landing: DataFrame, business: list[str]) -> DataFrame:
    """Landing rows with trimmed ``business`` columns and upper-cased centre, all versions of an id included."""
    df = landing.select(*business, "batch_id", *LANDING_ORDER)
    return normalize(df, trim_cols=_string_cols(df, business), code_cols=["cedi"])


def _stage_landing(landing: DataFrame, business: list[str], key: str) -> DataFrame:
    latest = latest_per_key(normalized_landing(landing, business), key, LANDING_ORDER)
    return latest.select(*business, *STAGE_LINEAGE)


def stg_road_assistance(landing: DataFrame) -> DataFrame:
    """Assistance landing rows staged: trimmed, centre upper-cased, latest version per id.

    The surviving version of an id has the latest ``ingested_at``, then
    ``source_file``, ``source_row_number`` and ``row_hash`` (greatest first,
    NULL last); rows equal in file and row number are copies of one loaded
    line, so no further tie-break is needed. Rows with a NULL id all pass
    through. Values outside the accepted domains are kept; the quality suite
    reports them.
    """
    return _stage_landing(landing, ROAD_BUSINESS, "auxilio_id")


def stg_rentals(landing: DataFrame) -> DataFrame:
    """Rental landing rows staged like :func:`stg_road_assistance`, per ``alquiler_id``.

    A resent rental's later file wins, its cost and dates included.
    """
    return _stage_landing(landing, RENTAL_BUSINESS, "alquiler_id")


def int_road_assistance_enriched(stg: DataFrame, geo_stg: DataFrame) -> DataFrame:
    """Staged assistance rows with the centre's territory, operator and site.

    Rows with a NULL or unknown centre stay, with NULL geography.
    """
    return enrich(stg, geo_stg, "cedi", GEO_COLUMNS)


def int_rentals_enriched(stg: DataFrame, geo_stg: DataFrame) -> DataFrame:
    """Staged rentals with geography and ``dias_alquiler`` (end minus start, in days).

    A same-day return is 0, an end before the start is negative, a missing
    date gives NULL. Cost is not spread over the days.
    """
    return (enrich(stg, geo_stg, "cedi", GEO_COLUMNS)
            .withColumn("dias_alquiler", F.datediff("fecha_fin", "fecha_inicio").cast("int")))


def fct_road_assistance(enriched: DataFrame) -> DataFrame:
    """The assistance mart: business columns and the three geography columns."""
    return enriched.select(*ROAD_BUSINESS, *GEO_COLUMNS)


def fct_rentals(enriched: DataFrame) -> DataFrame:
    """The rentals mart: business columns, rental days and the geography columns."""
    return enriched.select(*RENTAL_BUSINESS, "dias_alquiler", *GEO_COLUMNS)


def road_assistance_mart(landing: DataFrame, geo: DataFrame) -> DataFrame:
    """Landing and centre master to assistance mart rows, as one lazy plan."""
    return fct_road_assistance(
        int_road_assistance_enriched(stg_road_assistance(landing), stg_geo_distribution(geo)))


def rentals_mart(landing: DataFrame, geo: DataFrame) -> DataFrame:
    """Landing and centre master to rentals mart rows, as one lazy plan."""
    return fct_rentals(int_rentals_enriched(stg_rentals(landing), stg_geo_distribution(geo)))


def agg_rentals_monthly(fct: DataFrame) -> DataFrame:
    """Monthly rental count and cost by territory, centre, vehicle type and reason.

    NULL is its own group in every grouping column and is not relabelled,
    NULL months included, so counts over this table equal counts over the mart.
    The cost is an exact decimal sum, NULL when every cost of the group is.
    """
    return (fct.groupBy(month_start("fecha_inicio").alias("rental_month"), "territory", "cedi",
                        "tipo_vehiculo", "motivo_alquiler")
               .agg(F.count(F.lit(1)).alias("total_rentals"),
                    F.sum("costo").cast("decimal(38,2)").alias("total_cost_cop")))


def mart_fleet_monthly(road: DataFrame, rentals: DataFrame) -> DataFrame:
    """Assistance and rentals of each centre and month side by side, from the two marts.

    Each mart is summed on its own first; a month and centre found in only one of
    them has counts of 0, and no mean or cost, for the other. Rows without a centre
    form one group, shared by both marts.
    """
    counted = F.col("estado").isNotNull() & (F.col("estado") != "cancelado")
    per_month = [month_start("fecha_auxilio").alias("month"), F.col("cedi")]
    assisted = road.where(F.col("fecha_auxilio").isNotNull()).groupBy(*per_month).agg(
        F.max("territory").alias("territory"), F.max("logistic_operator").alias("logistic_operator"),
        F.count_if(counted).alias("net_assistance"),
        F.count_distinct(F.when(counted, F.col("placa"))).alias("vehicles_assisted"),
        F.avg(F.when(F.col("estado") == "resuelto", F.col("tiempo_atencion"))).alias("avg_attention_minutes"))
    rented = rentals.where(F.col("fecha_inicio").isNotNull()).groupBy(
        month_start("fecha_inicio").alias("month"), "cedi").agg(
        F.max("territory").alias("territory"), F.max("logistic_operator").alias("logistic_operator"),
        F.count("*").alias("total_rentals"), F.sum("costo").cast("decimal(38,2)").alias("rental_cost_cop"))
    both = assisted.unionByName(rented, allowMissingColumns=True).groupBy("month", "cedi")
    # every figure comes from one of the two rows at most
    return both.agg(
        F.coalesce(F.max("territory"), F.lit(NO_TERRITORY)).alias("territory"),
        F.coalesce(F.max("logistic_operator"), F.lit(NO_OPERATOR)).alias("logistic_operator"),
        *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in ("net_assistance", "vehicles_assisted")],
        F.max("avg_attention_minutes").alias("avg_attention_minutes"),
        F.coalesce(F.max("total_rentals"), F.lit(0)).cast("long").alias("total_rentals"),
        F.max("rental_cost_cop").alias("rental_cost_cop"))


def with_assistance_month(fct: DataFrame) -> DataFrame:
    """The assistance mart with ``assistance_month`` (first day of the event month) in front."""
    return fct.select(month_start("fecha_auxilio").alias("assistance_month"), *fct.columns)


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------

def road_assistance_mart_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return road_assistance_mart(read_table(spark, tables_dir, "road_assistance_landing"),
                                read_table(spark, tables_dir, "geo_distribution"))


def rentals_mart_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rentals_mart(read_table(spark, tables_dir, "rentals_landing"),
                        read_table(spark, tables_dir, "geo_distribution"))


def stg_geo_distribution_job(spark: SparkSession, tables_dir: str,
                             out_path: str | None = None) -> DataFrame:
    """Stage the centre master and overwrite the staging table (a fresh run folder by default)."""
    out_path = out_path or f"{new_run_dir(spark, 'staging')}/stg_geo_distribution"
    stg = stg_geo_distribution(read_table(spark, tables_dir, "geo_distribution"))
    return materialize_table(stg, out_path)


def stg_road_assistance_job(spark: SparkSession, tables_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """Stage assistance landing rows and overwrite the staging table."""
    out_path = out_path or f"{new_run_dir(spark, 'staging')}/stg_road_assistance"
    stg = stg_road_assistance(read_table(spark, tables_dir, "road_assistance_landing"))
    return materialize_table(stg, out_path)


def stg_rentals_job(spark: SparkSession, tables_dir: str,
                    out_path: str | None = None) -> DataFrame:
    """Stage rental landing rows and overwrite the staging table."""
    out_path = out_path or f"{new_run_dir(spark, 'staging')}/stg_rentals"
    stg = stg_rentals(read_table(spark, tables_dir, "rentals_landing"))
    return materialize_table(stg, out_path)


def int_road_assistance_enriched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish staged assistance rows with centre geography as a view that stores nothing."""
    enriched = int_road_assistance_enriched(
        stg_road_assistance(read_table(spark, tables_dir, "road_assistance_landing")),
        stg_geo_distribution(read_table(spark, tables_dir, "geo_distribution")))
    return materialize_view(enriched, "int_road_assistance_enriched")


def int_rentals_enriched_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish staged rentals with centre geography and rental days as a view."""
    enriched = int_rentals_enriched(
        stg_rentals(read_table(spark, tables_dir, "rentals_landing")),
        stg_geo_distribution(read_table(spark, tables_dir, "geo_distribution")))
    return materialize_view(enriched, "int_rentals_enriched")


def agg_rentals_monthly_job(spark: SparkSession, tables_dir: str,
                            out_path: str | None = None) -> DataFrame:
    """Build the monthly rentals aggregate from landing and overwrite the aggregate table."""
    out_path = out_path or f"{new_run_dir(spark, 'marts')}/agg_rentals_monthly"
    agg = agg_rentals_monthly(rentals_mart_from_tables(spark, tables_dir))
    return materialize_table(agg, out_path)


def mart_fleet_monthly_job(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the monthly table of assistance and rentals per centre and overwrite the stored one."""
    out_path = out_path or f"{new_run_dir(spark, 'marts')}/mart_fleet_monthly"
    return materialize_table(mart_fleet_monthly(road_assistance_mart_from_tables(spark, tables_dir),
                                                rentals_mart_from_tables(spark, tables_dir)), out_path)
