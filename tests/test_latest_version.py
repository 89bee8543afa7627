"""Signed rows of ids that change version from one micro-batch to the next."""

from __future__ import annotations

from pyspark.sql import functions as F

from flotilla.streaming import latest_version as lv


def test_resends_replace_what_earlier_batches_counted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(lv, "FULL_EPOCHS", 2)

    def deltas(epoch, *rows):
        batch = spark.createDataFrame(list(rows), "id string, at long, file string, value string")
        found = lv.latest_version_deltas(batch, F.col("id"), ["at", "file"], ["value"], f"{tmp_path}/versions", epoch)
        return sorted((r.value or "", r.sign) for r in found.collect())

    assert deltas(0, ("a", 1, "f", "old"), ("a", 2, "f", "new"), ("b", 5, None, None), (None, 1, "f", "x"),
                  (None, 1, "f", "x")) == [("", 1), ("new", 1), ("x", 1), ("x", 1)]
    second = [("a", 1, "z", "late"), ("b", 5, "f", "named"), ("c", 1, "f", "c")]
    want = [("", -1), ("c", 1), ("named", 1)]
    assert deltas(1, *second) == want
    assert deltas(1, *second) == want  # a replayed epoch
    # the third table holds all ids again, and the fourth batch reads no earlier one
    assert deltas(2, ("c", 3, "f", None)) == [("", 1), ("c", -1)]
    assert deltas(3, ("a", 3, "f", "newer"), ("b", 5, "f", "same"), ("c", 4, "f", "d")) == [
        ("", -1), ("d", 1), ("new", -1), ("newer", 1)]


def test_no_python_runs_for_the_ids(spark, tmp_path):
    batch = spark.range(10).select(F.col("id").cast("string").alias("id"), F.lit(1).alias("at"), F.lit("v").alias("value"))
    for epoch in (0, 1):
        found = lv.latest_version_deltas(batch, F.col("id"), ["at"], ["value"], f"{tmp_path}/versions", epoch)
        assert "Python" not in found._jdf.queryExecution().toString()
        assert found.count() == (10 if epoch == 0 else 0)
