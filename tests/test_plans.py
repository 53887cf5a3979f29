"""Plan checks: the warehouse jobs stay in the JVM and never multiply rows blindly."""

import pytest

from vaultline.jobs import common, mart
from vaultline.operators import outcomes
from vaultline.operators.vault import link_delta, link_rows
from vaultline.plans.model import LINK_ACCOUNT_BILLING_PAYMENT, LINK_ACCOUNT_PAY, SAT_PAY
from vaultline.plans.payment_vault import PaymentWarehouse, difference
from vaultline.sources.runs import Run
from vaultline.sources.storage import materialize


def _plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_payments_are_shuffled_once_before_they_are_summed(spark, small, capsys):
    plan = _plan(mart.vault_payments(spark, small).groupBy("user_pk").agg({"sum": "sum"}), capsys)
    shuffles = [line for line in plan.splitlines() if line.startswith("Arguments: hashpartitioning")]
    # The second one moves sums of customers.
    assert ["pay_pk" in s for s in shuffles] == [True, False], shuffles


def test_stored_links_are_cut_down_before_their_shuffle(spark, small, capsys):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        # By default Spark makes the filter for scans of 10 GB or more.
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
    }
    batch = materialize(common.loaded_batch(spark, small), "plan-batch")
    stored = materialize(link_rows(batch, LINK_ACCOUNT_PAY), "plan-link")
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        link_delta(batch.where("load_date >= '2016-01-01'"), stored, LINK_ACCOUNT_PAY).explain()
    finally:
        for name in settings:
            spark.conf.unset(name)
    lines = capsys.readouterr().out.splitlines()
    [filtered] = [k for k, line in enumerate(lines) if "might_contain" in line]
    depth = lines[filtered].index("+- ")
    scan = next(line for line in lines[filtered:] if line.find("+- FileScan") == depth + 3)
    assert "Exchange" in lines[filtered - 1] and "plan-link" in scan


def test_hashed_payments_are_not_sorted_by_year_to_be_written(spark, small, monkeypatch):
    split = []
    write = Run._write
    monkeypatch.setattr(Run, "_write", lambda run, name, *rest: (split.append(name), write(run, name, *rest)))
    pw = PaymentWarehouse(spark, common.work_root(spark, "unsorted"))
    run = pw.store.begin([2015, 2016, 2031])
    pw.write_stores(run, common.staging(spark, small))
    run.commit()
    assert split == ["ods_payment"]
    rows = [{r.period_year: r["count"] for r in pw.read(t).groupBy("period_year").count().collect()} for t in ("ods_payment", "ods_payment_hashed")]
    assert rows[0] == rows[1] and set(rows[0]) == {2015, 2016}


def test_payments_are_shuffled_without_hashes_that_follow_from_their_columns(spark, small, capsys):
    plan = _plan(mart.vault_payments(spark, small), capsys)
    lines = plan.splitlines()
    [moved] = [lines[k - 1] for k, line in enumerate(lines) if line.startswith("Arguments: hashpartitioning(pay_pk")]
    assert "pay_pk" in moved and "hashdif" not in moved and "user_pk" not in moved and "_newest" not in moved, moved


def test_tables_are_compared_by_fingerprints_of_their_rows(spark, small, capsys):
    batch = common.loaded_batch(spark, small)
    plan = _plan(difference(batch, batch.where("pay_date >= '2016-01-01'")), capsys)
    lines = plan.splitlines()
    [moved] = [lines[k - 1] for k, line in enumerate(lines) if line.startswith("Arguments: hashpartitioning")]
    assert moved.startswith("Input [3]") and "_row" in moved, moved


def test_payments_of_every_version_are_shuffled_once_for_their_link_and_once_for_their_history(spark, small, capsys):
    plan = _plan(mart.vault_payments(spark, small, every_version=True), capsys)
    lines = plan.splitlines()
    moved = [lines[k - 1] for k, line in enumerate(lines) if line.startswith("Arguments: hashpartitioning(pay_pk")]
    assert len(moved) == 2 and not any("hashdif" in columns or "user_pk" in columns for columns in moved), moved


def _stored_plans(monkeypatch, module):
    """Collects the shuffles of everything that a module stores from now on."""
    found = []

    def store(rows, label):
        plan = rows._jdf.queryExecution().executedPlan().toString().splitlines()
        found.append([line for line in plan if "Exchange hashpartitioning" in line])
        return materialize(rows, label)

    monkeypatch.setattr(module, "materialize", store)
    return found


def test_outcomes_of_payments_take_one_shuffle(spark, small, monkeypatch):
    shuffles = _stored_plans(monkeypatch, outcomes)
    outcomes.payment_outcomes(common.loaded_batch(spark, small), mart.checked_master(spark, small), LINK_ACCOUNT_PAY, SAT_PAY)
    [[moved]] = shuffles
    assert "pay_pk" in moved and "hashdif" not in moved
