"""From raw documents to training sequences.

Junk goes first, so that it costs nothing later; then near-copies of whole
documents, then passages that many documents share; what is left is packed.
Each stage is stored before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flotilla.llm.minhash import keep_one_of_each_group
from flotilla.llm.packing import pack_corpus
from flotilla.llm.quality import keep_good_documents
from flotilla.llm.repeated_passages import drop_repeated_passages
from flotilla.session import new_run_dir
from flotilla.sources.tables import materialize_table, read_table

# Each function takes the session, the documents that are left and the folder of all tables.
STAGES = [
    ("keep good documents", keep_good_documents),
    ("keep one of each group of near-copies", keep_one_of_each_group),
    ("cut repeated passages", drop_repeated_passages),
    ("pack into sequences", pack_corpus),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; returns the stored sequences."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = materialize_table(stage(spark, docs, tables_dir), f"{folder}/{k}")
    return docs
