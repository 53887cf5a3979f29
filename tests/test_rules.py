"""Warehouse rules on small made-up payments: corrections, orphans, billing years, re-runs."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultline.operators.vault import hub_rows
from vaultline.sources.tables import SchemaMismatch, read_declared
from vaultline.operators import mart
from vaultline.operators.satellites import latest_versions, satellite_changes
from vaultline.operators.staging import hash_payment_batch
from vaultline.operators.vault import hub_delta, hub_rows, link_rows
from vaultline.plans import model
from vaultline.plans.mart_store import MartStore
from vaultline.plans.payment_vault import PaymentWarehouse
from vaultline.sources.storage import new_work_root
from vaultline.sources.tables import MDM_USER_SCHEMA, STG_PAYMENT_SCHEMA


def _payment(user, num, period, day, amount, doc="PO", account="40800000000000000001", phone="555-000-0001"):
    # Made-up payment rows; the account and phone numbers are not real.
    return (user, doc, num, account, phone, period, day, Decimal(amount))


def _customer(user, district="North", registered=dt.datetime(2012, 3, 1)):
    # A made-up customer.
    return (user, "company", district, "prepaid", registered, False)


def _report(spark, payments, customers, every_version=False):
    staged = spark.createDataFrame(payments, STG_PAYMENT_SCHEMA)
    batch = hash_payment_batch(staged)
    history = satellite_changes(batch, model.SAT_PAY)
    versions = history if every_version else latest_versions(history, model.SAT_PAY, ties=False)
    flat = mart.payments_with_period(
        link_rows(batch, model.LINK_ACCOUNT_PAY),
        hub_rows(batch, model.HUB_BILLING_PERIOD),
        versions,
    )
    master = mart.stamp_master_data(spark.createDataFrame(customers, MDM_USER_SCHEMA))
    return mart.payment_report(flat, master).collect()


def test_a_corrected_payment_counts_once_at_its_current_amount(spark):
    rows = [
        _payment(1, 7, "2016-03", dt.date(2016, 3, 1), "10.00"),
        _payment(1, 7, "2016-03", dt.date(2016, 3, 9), "12.00"),
    ]
    customers = [_customer(1)]
    assert [r.payment_sum for r in _report(spark, rows, customers)] == [Decimal("12.00")]
    assert [r.payment_sum for r in _report(spark, rows, customers, every_version=True)] == [Decimal("22.00")]


def test_payments_of_customers_without_master_data_drop_out(spark):
    rows = [_payment(1, 1, "2016-03", dt.date(2016, 3, 1), "5.00"), _payment(2, 2, "2016-03", dt.date(2016, 3, 1), "7.00")]
    assert sum(r.payment_sum for r in _report(spark, rows, [_customer(1)])) == Decimal("5.00")


def test_billing_year_comes_from_the_period_and_bad_periods_are_quarantined(spark):
    rows = [
        _payment(1, 1, "2013-12", dt.date(2014, 1, 5), "1.00"),
        _payment(1, 2, "2013-7", dt.date(2013, 7, 5), "2.00"),
        _payment(1, 3, "2013-13", dt.date(2013, 7, 5), "4.00"),
    ]
    report = _report(spark, rows, [_customer(1)])
    assert [(r.year, r.payment_sum) for r in report] == [(2013, Decimal("3.00"))]


def test_first_sighting_survives_reruns(spark):
    staged = spark.createDataFrame(
        [_payment(1, 1, "2013-05", dt.date(2013, 5, 1), "1.00"), _payment(1, 2, "2014-05", dt.date(2014, 5, 1), "1.00")],
        STG_PAYMENT_SCHEMA,
    )
    pw = PaymentWarehouse(spark, new_work_root(spark, "first-sighting"))
    for year in (2013, 2013, 2014, 2014):
        pw.load_year(staged, year, report=False)
    hub = pw.vault_table("hub_user").collect()
    assert len(hub) == 1 and hub[0].load_date == dt.datetime(2013, 1, 1)


def test_hub_delta_skips_known_keys(spark):
    staged = spark.createDataFrame([_payment(1, 1, "2013-05", dt.date(2013, 5, 1), "1.00")], STG_PAYMENT_SCHEMA)
    batch = hash_payment_batch(staged)
    stored = hub_rows(batch, model.HUB_USER)
    assert hub_delta(batch, stored, model.HUB_USER).count() == 0


def test_publishing_twice_replaces_the_fact_and_keeps_ids(spark):
    report = spark.createDataFrame(
        [(2016, "company", None, "prepaid", 2014, False, Decimal("10.00")), (2016, "company", "north", "prepaid", 2014, True, Decimal("5.00"))],
        "year int, legal_type string, district string, billing_mode string, registration_year int, is_vip boolean, payment_sum decimal(28,2)",
    )
    store = MartStore(spark, new_work_root(spark, "mart-twice"))
    store.publish(report)
    first = sorted(tuple(r) for r in store.read_dimension("district").collect())
    store.publish(report)
    assert sorted(tuple(r) for r in store.read_dimension("district").collect()) == first
    assert store.read_fact().agg(F.sum("payment_sum")).first()[0] == Decimal("15.00")
    assert store.read_fact().count() == 2


def test_a_key_from_two_sources_is_one_hub_row_of_the_first(spark):
    batch = spark.createDataFrame(
        [("pk", "1", "2015-01-01", "late"), ("pk", "1", "2014-01-01", "first")],
        "user_pk string, user_key string, load_date string, record_source string",
    )
    assert [r.record_source for r in hub_rows(batch, model.HUB_USER).collect()] == ["first"]


def test_a_folder_with_one_mismatched_file_is_rejected(spark, work_dir):
    spark.range(3).write.parquet(f"{work_dir}/t")
    spark.range(3).selectExpr("id", "id as more").write.mode("append").parquet(f"{work_dir}/t")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{work_dir}/t", spark.range(1).schema)
    spark.range(3).write.parquet(f"{work_dir}/u")
    spark.range(3).selectExpr("cast(id as string) as id").write.mode("append").parquet(f"{work_dir}/u")
    with pytest.raises(SchemaMismatch):
        read_declared(spark, f"{work_dir}/u", spark.range(1).schema)
