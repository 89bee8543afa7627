"""Table schemas, CSV templates and value domains of the fleet and inspection data."""

from __future__ import annotations

from pyspark.sql import types as T

# Column order of the partner's CSV templates (one header line, comma separated).
ROAD_ASSISTANCE_TEMPLATE = [
    "auxilio_id", "placa", "tipo_vehiculo", "cedi", "fecha_auxilio", "motivo",
    "tiempo_atencion", "estado",
]
RENTALS_TEMPLATE = [
    "alquiler_id", "cedi", "tipo_vehiculo", "motivo_alquiler", "fecha_inicio",
    "fecha_fin", "costo", "proveedor",
]
TEMPLATES = {"road_assistance": ROAD_ASSISTANCE_TEMPLATE, "rentals": RENTALS_TEMPLATE}

# Accepted status values of a roadside-assistance event.
ESTADO_VALUES = ["resuelto", "en_proceso", "cancelado"]
# Accepted territories of a distribution centre.
TERRITORY_VALUES = ["Oriente", "Occidente"]

# Labels that reports give to missing values.
NO_TERRITORY = "Sin territorio"
NO_OPERATOR = "Sin operador"
NO_REASON = "Sin motivo informado"
NO_VEHICLE_TYPE = "Sin tipo informado"
NO_SUPPLIER = "Sin proveedor informado"
UNKNOWN_INSPECTION_TYPE = "unknown"

LINEAGE_FIELDS = [
    T.StructField("batch_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("source_row_number", T.LongType()),
    T.StructField("row_hash", T.StringType()),
    T.StructField("ingested_at", T.TimestampNTZType()),
]

ROAD_ASSISTANCE_BUSINESS = T.StructType([
    T.StructField("auxilio_id", T.StringType()),
    T.StructField("placa", T.StringType()),
    T.StructField("tipo_vehiculo", T.StringType()),
    T.StructField("cedi", T.StringType()),
    T.StructField("fecha_auxilio", T.DateType()),
    T.StructField("motivo", T.StringType()),
    T.StructField("tiempo_atencion", T.LongType()),
    T.StructField("estado", T.StringType()),
])
RENTALS_BUSINESS = T.StructType([
    T.StructField("alquiler_id", T.StringType()),
    T.StructField("cedi", T.StringType()),
    T.StructField("tipo_vehiculo", T.StringType()),
    T.StructField("motivo_alquiler", T.StringType()),
    T.StructField("fecha_inicio", T.DateType()),
    T.StructField("fecha_fin", T.DateType()),
    T.StructField("costo", T.DecimalType(18, 2)),
    T.StructField("proveedor", T.StringType()),
])
ROAD_ASSISTANCE_LANDING = T.StructType(ROAD_ASSISTANCE_BUSINESS.fields + LINEAGE_FIELDS)
RENTALS_LANDING = T.StructType(RENTALS_BUSINESS.fields + LINEAGE_FIELDS)
LANDING_SCHEMAS = {"road_assistance": ROAD_ASSISTANCE_LANDING, "rentals": RENTALS_LANDING}
BUSINESS_SCHEMAS = {"road_assistance": ROAD_ASSISTANCE_BUSINESS, "rentals": RENTALS_BUSINESS}
KEY_COLUMN = {"road_assistance": "auxilio_id", "rentals": "alquiler_id"}

FILE_MANIFEST = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("dataset_name", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("file_date", T.DateType()),
    T.StructField("file_version", T.StringType()),
    T.StructField("expected_rows", T.LongType()),
    T.StructField("loaded_rows", T.LongType()),
    T.StructField("rejected_rows", T.LongType()),
    T.StructField("file_checksum", T.StringType()),
    T.StructField("load_status", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("error_message", T.StringType()),
])

EXPECTED_SUBMISSIONS = T.StructType([
    T.StructField("dataset_name", T.StringType()),
    T.StructField("expected_date", T.DateType()),
    T.StructField("expected_due_timestamp", T.TimestampNTZType()),
    T.StructField("expected_min_rows", T.LongType()),
    T.StructField("is_required", T.BooleanType()),
])

GEO_DISTRIBUTION = T.StructType([
    T.StructField("cedi", T.StringType()),
    T.StructField("territory", T.StringType()),
    T.StructField("logistic_operator", T.StringType()),
    T.StructField("inspection_site", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

INSPECTIONS = T.StructType([
    T.StructField("inspection_id", T.LongType()),
    T.StructField("client_id", T.LongType()),
    T.StructField("inspector_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("scheduled_at", T.TimestampNTZType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("completed_at", T.TimestampNTZType()),
    T.StructField("metadata", T.StringType()),
])
INSPECTION_COLUMNS = [f.name for f in INSPECTIONS.fields]
INSPECTION_UPDATES = T.StructType(
    INSPECTIONS.fields + [T.StructField("changed_at", T.TimestampNTZType())])

QUARANTINE = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("dataset_name", T.StringType()),
    T.StructField("source_row_number", T.LongType()),
    T.StructField("reasons", T.ArrayType(T.StringType())),
    T.StructField("raw_line", T.StringType()),
])

QUALITY_ALERTS = T.StructType([
    T.StructField("alert_type", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("raised_at", T.TimestampNTZType()),
])

# Landing and audit tables that the ingestion jobs append to.
LANDING_AND_AUDIT_TABLES = {
    "road_assistance_landing": ROAD_ASSISTANCE_LANDING,
    "rentals_landing": RENTALS_LANDING,
    "file_manifest": FILE_MANIFEST,
    "expected_submissions": EXPECTED_SUBMISSIONS,
}
