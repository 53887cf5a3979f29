"""Satellite traces for one key: the repeatable change rule and the original rule."""

import datetime as dt

from pyspark.sql import functions as F

from vaultline.functions.keys import year_start
from vaultline.operators.satellites import latest_versions, satellite_changes, satellite_delta
from vaultline.plans.model import SAT_USER

SCHEMA = "user_pk string, user_hashdif string, phone string, effective_from date, load_date timestamp_ntz, record_source string"


def _row(code):
    """'A13' is value A loaded in 2013 (effective 1 February); 'B13@6' is effective in June."""
    value, rest = code[0], code[1:]
    year, month = (rest.split("@") + ["2"])[:2]
    y = 2000 + int(year)
    return ("k", value, value, dt.date(y, int(month), 1), dt.datetime(y, 1, 1), "src")


def _codes(rows):
    return sorted(f"{r.user_hashdif}{r.load_date.year - 2000}" for r in rows)


def _replay_changes(spark, source, runs):
    """Yearly runs under the repeatable rule; each replaces its load year's slice."""
    src = spark.createDataFrame([_row(c) for c in source], SCHEMA)
    stored = spark.createDataFrame([], SCHEMA)
    added = []
    for y in runs:
        year = 2000 + y
        batch = src.filter(F.year("load_date") == year)
        prior = stored.filter(F.year("load_date") < year)
        new = satellite_changes(batch, SAT_USER, prior).collect()
        before = stored.filter(F.year("load_date") == year).collect()
        added.append(_codes(r for r in new if r not in before))
        stored = stored.filter(F.year("load_date") != year).unionByName(spark.createDataFrame(new, SCHEMA))
        stored = spark.createDataFrame(stored.collect(), SCHEMA)
    return added


def _replay_original(spark, source, runs, bounded=True, start=()):
    src = spark.createDataFrame([_row(c) for c in source], SCHEMA)
    stored = spark.createDataFrame([_row(c) for c in start], SCHEMA)
    added = []
    for y in runs:
        delta = satellite_delta(src, stored, SAT_USER, year_start(2000 + y), bounded=bounded).collect()
        added.append(_codes(delta))
        stored = spark.createDataFrame(stored.collect() + delta, SCHEMA)
    return added


CASES = [
    # source, runs, original rule, repeatable rule
    (["A13", "A14"], [13, 14], [["A13"], []], [["A13"], []]),
    (["A13", "B14"], [13, 14, 14], [["A13"], ["B14"], ["A13"]], [["A13"], ["B14"], []]),
    (["A13", "B14", "A15"], [13, 14, 15, 16], [["A13"], ["B14"], ["A13", "A15"], ["B14"]], [["A13"], ["B14"], ["A15"], []]),
    (["A13", "A14", "B15"], [13, 14, 15, 16], [["A13"], [], ["B15"], ["A13", "A14"]], [["A13"], [], ["B15"], []]),
    (["A13@2", "B13@6", "A14"], [13, 14], [["A13", "B13"], []], [["A13", "B13"], ["A14"]]),
    (["A13", "A13"], [13], [["A13"]], [["A13"]]),
]


def test_repeatable_rule_traces(spark):
    for source, runs, _, expected in CASES:
        assert _replay_changes(spark, source, runs) == expected, source


def test_original_rule_traces(spark):
    for source, runs, expected, _ in CASES:
        assert _replay_original(spark, source, runs) == expected, source


def test_same_value_on_two_dates(spark):
    src = spark.createDataFrame([_row("A13@2"), _row("A13@6")], SCHEMA)
    assert len(satellite_changes(src, SAT_USER).collect()) == 1
    assert len(satellite_delta(src, src.limit(0), SAT_USER, year_start(2013)).collect()) == 2


def test_bounded_and_unbounded_rerun_of_an_old_year(spark):
    start = ["A13", "B14"]
    assert _replay_original(spark, start, [13], bounded=True, start=start) == [[]]
    assert _replay_original(spark, start, [13], bounded=False, start=start) == [["A13"]]


def test_null_hashdiff_is_appended_on_every_run(spark):
    row = ("k", None, None, dt.date(2013, 2, 1), dt.datetime(2013, 1, 1), "src")
    src = spark.createDataFrame([row], SCHEMA)
    first = satellite_delta(src, src.limit(0), SAT_USER, year_start(2013)).collect()
    second = satellite_delta(src, spark.createDataFrame(first, SCHEMA), SAT_USER, year_start(2014)).collect()
    assert len(first) == 1 and len(second) == 1


def test_latest_versions_keeps_ties_or_returns_one(spark):
    src = spark.createDataFrame([_row("A13@2"), _row("B13@6"), _row("A12")], SCHEMA)
    assert _codes(latest_versions(src, SAT_USER).collect()) == ["A13", "B13"]
    one = latest_versions(src, SAT_USER, ties=False).collect()
    assert len(one) == 1 and one[0].effective_from.month == 6
    as_of = latest_versions(src, SAT_USER, F.lit("2012-06-01 00:00:00").cast("timestamp_ntz")).collect()
    assert _codes(as_of) == ["A12"]
