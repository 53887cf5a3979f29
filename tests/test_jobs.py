"""Each job against the DuckDB SQL that states what it returns, over the same tables."""

import decimal

import duckdb
import pytest

from vaultline.jobs import mart, outcomes, profiling, staging

TABLES = ["stg_payment", "stg_payment_late", "mdm_user"]

MART = {
    "report_quarantine": (mart.report_quarantine, mart.REPORT_QUARANTINE_SQL),
    "payment_report": (mart.payment_report, mart.PAYMENT_REPORT_SQL),
    "build_payment_mart": (mart.build_payment_mart, mart.BUILD_PAYMENT_MART_SQL),
    "report_rollup": (mart.report_rollup, mart.REPORT_ROLLUP_SQL),
    "staging_to_report_bridge": (outcomes.staging_to_report_bridge, outcomes.STAGING_TO_REPORT_BRIDGE_SQL),
    "repair_quarantined_payments": (outcomes.repair_quarantined_payments, outcomes.REPAIR_QUARANTINED_PAYMENTS_SQL),
    "payment_report_by_run": (mart.payment_report_by_run, mart.PAYMENT_REPORT_BY_RUN_SQL),
}


def _norm(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, decimal.Decimal):
            return v.normalize()
        return v

    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


def _expected(base_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base_dir}/{t}.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(MART))
def test_mart_matches_its_sql(spark, small, name):
    job, sql = MART[name]
    assert _norm(job(spark, small).collect()) == _norm(_expected(small, sql))


def test_report_is_sorted_with_nulls_last(spark, small):
    rows = mart.payment_report(spark, small).collect()
    keys = [tuple((v is None, v) for v in r[:6]) for r in rows]
    assert keys == sorted(keys)


def test_report_totals_reconcile(spark, small):
    r = mart.reconcile_fact_report(spark, small).first()
    assert r.payments_total == r.report_total == r.fact_total
    assert r.report_rows == r.fact_rows


def test_mart_refuses_repeated_master_data(spark, odd):
    if not profiling.master_data_duplicates(spark, odd).count():
        pytest.skip("these tables repeat no customer")
    with pytest.raises(mart.mart.RepeatedMasterData):
        mart.payment_report(spark, odd).collect()


def test_the_last_run_publishes_the_current_report(spark, small):
    from pyspark.sql import functions as F

    last = mart.payment_report_by_run(spark, small).filter(F.col("run_year") == 2020).drop("run_year")
    assert _norm(last.collect()) == _norm(mart.payment_report(spark, small).collect())
