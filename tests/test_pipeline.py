"""Warehouse runs: backfill equals yearly runs, re-runs change nothing, the original rule by brute force."""

from collections import Counter

from pyspark.sql import functions as F

from vaultline.jobs import common
from vaultline.plans.payment_vault import PaymentWarehouse
from vaultline.sources.storage import new_work_root


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_backfill_equals_yearly_runs_and_reruns_add_nothing(spark, small):
    staged = common.staging(spark, small)
    yearly = PaymentWarehouse(spark, new_work_root(spark, "yearly"))
    for y in range(2013, 2021):
        yearly.load_year(staged, y, report=False)
    one_pass = PaymentWarehouse(spark, new_work_root(spark, "one-pass"))
    one_pass.backfill(staged, 2013, 2020)
    for t in yearly.tables:
        assert _rows(yearly.vault_table(t)) == _rows(one_pass.vault_table(t)), t
    gained = yearly.load_year(staged, 2016)
    assert all(gained[t] == 0 for t in gained if not t.startswith("ods_")), gained


def test_empty_year_ends_empty(spark, small):
    pw = PaymentWarehouse(spark, new_work_root(spark, "empty-year"))
    staged = common.staging(spark, small)
    pw.backfill(staged, 2015, 2016)
    pw.load_year(staged.limit(0), 2016, report=False)
    assert pw.read("ods_payment").filter(F.col("period_year") == 2016).count() == 0
    assert pw.read("ods_payment").filter(F.col("period_year") == 2015).count() > 0


def _brute_force_original_rule(rows, years):
    """The original satellite rule, run year by year in plain Python."""
    stored = []
    for y in years:
        s = [r for r in rows if r[4].year <= y]
        keys = {r[0] for r in s}
        bound = max(r[4] for r in s)
        u = [r for r in stored if r[0] in keys and r[4] <= bound]
        newest = {}
        for r in u:
            newest[r[0]] = max(newest.get(r[0], r[4]), r[4])
        latest = {(r[0], r[1]) for r in u if r[4] == newest[r[0]]}
        stored += [r for r in set(s) if r[0] is None or r[1] is None or (r[0], r[1]) not in latest]
    return Counter(stored)
