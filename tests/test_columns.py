"""Column expressions on hand-written edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from flotilla.functions.columns import exact_pct, inspection_type
from flotilla.plans.fleet_reports import approx_distinct_plates_by_month_cedi


def test_percentages_are_exact_at_any_size(spark):
    rows = [("1000000000000000000", "3"), ("1", "1000000000000000000"), ("1", "8"), ("-1", "800"), ("5", "0"),
            (None, "1"), ("-2", "-3"), ("1", "-16"), ("0.01", "3000000000000000000.01")]
    frame = spark.createDataFrame([tuple(x and Decimal(x) for x in r) for r in rows], "n decimal(28,2), d decimal(28,2)")
    got = [r[0] for r in frame.select(exact_pct("n", "d")).collect()]
    want = ["33333333333333333333.33", "0.00", "12.50", "-0.13", None, None, "66.67", "-6.25", "0.00"]
    assert got == [x and Decimal(x) for x in want]


def test_repeated_keys_do_not_hide_the_inspection_type(spark):
    # Made up for the test: repeated keys, a cut document and text after its end.
    rows = ['{"a": 1, "a": 2, "inspection_type": "brakes"}', '{"a": 1, "a": 2', '{"inspection_type": "x"} y',
            '{"a": {"b": 1, "b": 2}, "inspection_type": null}', '{"inspection_type": "tyres"}', None]
    frame = spark.createDataFrame([(r,) for r in rows], "v string")
    assert [r[0] for r in frame.select(inspection_type("v")).collect()] == [
        "brakes", "unknown", "unknown", "unknown", "tyres", "unknown"]


def test_only_valid_json_names_an_inspection_type(spark):
    # Made up for the test: documents that lenient parsers accept, each broken in one way.
    good = '{"inspection_type": "brakes"}'
    rows = ["{'inspection_type': 'brakes'}", '{"inspection_type": "bra\tkes"}', good + good, good + ", " + good,
            good + "]", good + "}", good + "], [" + good, good + ', "a": ' + good, "[" + good + "]", good + " x",
            '{"inspection_type": "brakes", "n": NaN}', '{"inspection_type": "brakes",}', '{"Inspection_Type": "brakes"}',
            '{"deep": ' + good + "}", '"brakes"', "", "null"]
    frame = spark.createDataFrame([(r,) for r in [*rows, good, f" {good} \n", '{"inspection_type": " a\\tb "}']], "v string")
    assert [r[0] for r in frame.select(inspection_type("v")).collect()] == (
        ["unknown"] * len(rows) + ["brakes", "brakes", " a\tb "])


def test_an_empty_plate_counts_as_one(spark):
    rows = [(dt.date(2024, 1, 5), "A", ""), (dt.date(2024, 1, 6), "A", ""), (dt.date(2024, 1, 5), "B", "X"),
            (dt.date(2024, 1, 5), "B", "")]
    frame = spark.createDataFrame(rows, "fecha_auxilio date, cedi string, placa string")
    got = {r.cedi: round(r.distinct_plates, 3) for r in approx_distinct_plates_by_month_cedi(frame).collect()}
    assert got == {"A": 1, "B": 2}
