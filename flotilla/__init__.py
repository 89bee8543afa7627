"""flotilla: fleet and inspection analytics on Apache Spark.

The package turns partner CSV deliveries (roadside assistance and truck
rentals) and the inspections source extract into typed landing tables,
staged and enriched models, marts, data-quality results and operational
reports. Every step is a function from DataFrames to a DataFrame; I/O sits
at the edges in :mod:`flotilla.sources`.

Layout
------
functions   column expressions (text normalisation, months, minutes, CSV fields)
operators   reusable relational building blocks (latest row per key, checked
            broadcast enrichment, period trends, merges, quality checks)
sources     table access, CSV delivery parsing and landing, stored tables
plans       the fleet and inspection models, reports and audits
streaming   Structured Streaming versions of ingestion, upserts and counters
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
