"""Scalar expressions on hand-picked edge values (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dispatchlens.functions import (
    blank_to_null,
    elapsed_days,
    elapsed_hours,
    impute_delivery,
    latency_score,
    local_time,
    parse_ts,
    region_of,
    repaired_state,
    safe_ratio,
    valid_amounts,
)


def _one(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize(
    "start, end, days",
    [
        ("2018-01-01 23:00:00", "2018-01-02 01:00:00", 0.0),
        ("2018-01-10 00:00:00", "2018-01-09 12:00:00", 0.0),
        ("2018-01-10 00:00:00", "2018-01-08 12:00:00", -1.0),
        ("2018-01-31 09:00:00", "2018-03-01 08:59:59", 28.0),
        ("2018-01-01 00:00:00", None, None),
    ],
)
def test_elapsed_days_truncates_whole_periods(spark, start, end, days):
    got = _one(spark, [(start, end)], "a string, b string", elapsed_days(parse_ts("a"), parse_ts("b")))
    assert got == [days]


def test_elapsed_hours_exact(spark):
    got = _one(spark, [("2018-01-01 00:00:00", "2018-01-01 01:30:00")], "a string, b string",
               elapsed_hours(parse_ts("a"), parse_ts("b")))
    assert got == [1.5]


def test_blank_and_parse(spark):
    assert _one(spark, [("",), (None,), ("x",)], "s string", blank_to_null("s")) == [None, None, "x"]
    assert _one(spark, [("2018-02-29 00:00:00",)], "s string", parse_ts("s", strict=False)) == [None]


def test_local_time_follows_daylight_saving(spark):
    # São Paulo kept daylight saving in early 2018 (UTC-2) and not in mid 2018 (UTC-3)
    got = _one(spark, [("2018-01-15 12:00:00",), ("2018-07-15 12:00:00",)], "s string", local_time(parse_ts("s")))
    assert got == [dt.datetime(2018, 1, 15, 10, 0), dt.datetime(2018, 7, 15, 9, 0)]


def test_amount_rules_reject_nan_and_zero(spark):
    rows = [(10.0, 10.0), (10.0, 0.0), (float("nan"), 1.0), (1.0, float("nan")), (None, 1.0), (5.0, 6.0), (5.0, 1.0)]
    assert _one(spark, rows, "p double, f double", valid_amounts("p", "f")) == [True, False, False, False, False, False, True]


def test_ratio_and_score_guards(spark):
    rows = [(5.0, -10.0), (5.0, 0.0), (5.0, 10.0), (None, 10.0)]
    assert _one(spark, rows, "n double, d double", safe_ratio("n", "d")) == [None, None, 0.5, None]
    rows = [(-4.0, 9.0), (2.0, 9.0), (2.0, 0.0), (None, 9.0), (5.0, 2.0)]
    got = _one(spark, rows, "l double, e double", latency_score("l", "e"))
    assert got[0] == 1.0 and got[1] == pytest.approx(7 / 9) and got[2] is None and got[3] is None
    assert got[4] == pytest.approx(-1.5)


def test_fill_only_exact_delivered(spark):
    rows = [("delivered", None, "e"), ("Delivered", None, "e"), ("delivered ", None, "e"), ("delivered", "d", "e")]
    assert _one(spark, rows, "s string, d string, e string", impute_delivery("s", "d", "e")) == ["e", None, None, "d"]


def test_states_and_regions(spark):
    rows = [("sp",), (" SP",), ("XX",), (None,), ("AM",)]
    assert _one(spark, rows, "s string", repaired_state("s")) == ["SP", "SP", None, None, "AM"]
    assert _one(spark, rows, "s string", region_of(F.col("s"))) == [None, None, None, None, "north"]


def test_csv_null_tokens(spark, tmp_path):
    from dispatchlens.sources.exports import read_csv

    # made-up export with a pandas-style NA marker
    path = tmp_path / "t.csv"
    path.write_text('k,v\na,NA\nb,"x, ""y"""\nc,\n')
    rows = sorted(map(tuple, read_csv(spark, str(path), null_tokens=["NA"]).collect()))
    assert rows == [("a", None), ("b", 'x, "y"'), ("c", None)]
