"""Deliveries that arrive as a stream, with a restart, on hand-written files."""

from __future__ import annotations

import datetime as dt

from flotilla.schemas import FILE_MANIFEST, TEMPLATES
from flotilla.streaming.upserts import read_stream_manifest, start_delivery_ingest

SCHEMA = "file_path string, dataset_name string, received_at timestamp_ntz, declared_rows bigint, content string"
HEAD = ",".join(TEMPLATES["rentals"]) + "\n"


def delivery(name, day, keys, head=HEAD):
    # made-up rentals for the test; the key "bad" comes with a cost that is no number
    lines = [f"{k},C1,camion,x,2024-01-01,2024-01-02,{'x' if k == 'bad' else 5},p\n" for k in keys]
    return f"in/{name}/rentals_20240101_v1.csv", "rentals", dt.datetime(2024, 1, day), None, head + "".join(lines)


def test_copies_and_restarts_load_every_file_once(spark, tmp_path):
    source, root, checkpoint = (str(tmp_path / x) for x in ("source", "landing", "checkpoint"))

    def arrive(files):
        spark.createDataFrame(files, SCHEMA).repartition(len(files)).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source)
        start_delivery_ingest(stream, spark.createDataFrame([], FILE_MANIFEST), root, checkpoint).awaitTermination()

    # the later copy comes first in the batch; it is the duplicate all the same
    arrive([delivery("later", 3, ["r1", "bad"]), delivery("first", 2, ["r1", "bad"]), delivery("header", 1, ["r1"], "x\n")])
    arrive([delivery("again", 9, ["r1", "bad"]), delivery("new", 8, ["r2"])])
    got = {r.file_path.split("/")[1]: (r.load_status, r.loaded_rows, r.rejected_rows)
           for r in read_stream_manifest(spark, root).collect()}
    assert got == {"first": ("SUCCESS", 1, 1), "later": ("DUPLICATE", 0, 0), "header": ("FAILED", 0, 1),
                   "again": ("DUPLICATE", 0, 0), "new": ("SUCCESS", 1, 0)}
    landed = spark.read.parquet(f"{root}/rentals_landing").collect()
    assert sorted((r.alquiler_id, r.source_file.split("/")[1]) for r in landed) == [("r1", "first"), ("r2", "new")]
    # all rows of one run carry one time
    assert len({r.ingested_at for r in landed}) == 2
    assert spark.read.parquet(f"{root}/row_quarantine").count() == 1
