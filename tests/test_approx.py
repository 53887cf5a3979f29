"""Approximate statistics against exact values computed by DuckDB, and schema checks on input."""

import duckdb
import pytest

from vaultline.jobs import profiling
from vaultline.sources.tables import SchemaMismatch, read_staging

LOADED = "pay_date >= DATE '2013-01-01' AND pay_date < DATE '2021-01-01'"


def _exact(base_dir, sql):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW stg_payment AS SELECT * FROM '{base_dir}/stg_payment.parquet'")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_distinct_users_within_five_percent(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    exact = dict(_exact(base, f"SELECT year(pay_date), count(DISTINCT user_id) FROM stg_payment WHERE {LOADED} GROUP BY 1"))
    got = {r.year: r.users for r in profiling.approx_distinct_users_by_year(spark, base).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[y] - exact[y]) <= 0.05 * exact[y] for y in exact)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_quantiles_within_five_percent(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    rows = _exact(
        base,
        f"""SELECT year(pay_date), quantile_disc(CAST("sum" AS DOUBLE), [0.5, 0.9, 0.99])
            FROM stg_payment WHERE {LOADED} AND "sum" IS NOT NULL GROUP BY 1""",
    )
    exact = {y: q for y, q in rows}
    got = {r.year: (r.p50, r.p90, r.p99) for r in profiling.approx_payment_quantiles(spark, base).collect()}
    assert set(got) == set(exact)
    for y, qs in exact.items():
        for e, g in zip(qs, got[y]):
            assert abs(g - e) <= 0.05 * abs(e) + 1e-9, (y, e, g)


def test_heavy_users_are_found_with_their_share(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = _exact(
        base,
        f"""SELECT user_id, count(*) / (SELECT count(*) FROM stg_payment WHERE {LOADED})
            FROM stg_payment WHERE {LOADED} AND user_id IS NOT NULL GROUP BY 1""",
    )
    exact = dict(rows)
    got = {r.user_id: r.share for r in profiling.approx_heavy_users(spark, base).collect()}
    assert {u for u, s in exact.items() if s >= 0.01} <= set(got)
    assert all(exact[u] >= 0.009 and abs(got[u] - exact[u]) <= 0.001 for u in got)


def test_staging_with_a_different_schema_is_rejected(spark, tmp_path):
    # A made-up staging file whose amount column has the wrong type.
    spark.createDataFrame([(1, "PO", 1, "a", "p", "2016-01", None, 1.5)],
                          "user_id long, pay_doc_type string, pay_doc_num long, account string, phone string, "
                          "billing_period string, pay_date date, sum double").write.parquet(str(tmp_path / "stg_payment.parquet"))
    with pytest.raises(SchemaMismatch):
        read_staging(spark, str(tmp_path))
