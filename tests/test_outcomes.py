"""Outcomes and repairs of payments, groups of payers and erased customers, on rows made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from vaultline.operators import mart
from vaultline.operators.components import components
from vaultline.operators.outcomes import DOCUMENT, payment_outcomes, repaired, sole_payers
from vaultline.operators.staging import hash_payment_batch
from vaultline.plans import model
from vaultline.sources.tables import MDM_USER_SCHEMA, STG_PAYMENT_SCHEMA


def customers(spark, *ids):
    return spark.createDataFrame([(i, "company", "north", "prepaid", dt.datetime(2012, 1, 1), False) for i in ids], MDM_USER_SCHEMA)


def batch_of(spark, *rows):
    """Rows of (customer, document, account, billing period, day of January 2015, amount)."""
    rows = [(user, "PO", doc, account, None, period, dt.date(2015, 1, day), amount and Decimal(amount)) for user, doc, account, period, day, amount in rows]
    return hash_payment_batch(spark.createDataFrame(rows, STG_PAYMENT_SCHEMA))


def test_each_row_of_a_payment_has_one_outcome(spark):
    batch = batch_of(
        spark,
        (1, 1, "a", "2015-01", 1, "5.00"),  # superseded by the next day's
        *[(1, 1, "a", "2015-01", 2, "7.00")] * 3,
        *[(1, 2, "a", "2015-01", 1, None)] * 2,
        (1, 3, " ", "2015-01", 1, "1.00"),
        (None, 4, "a", "bad", 1, "2.00"),
        (9, 5, "a", "bad", 1, "3.00"),
        (1, 6, "a", "bad", 1, "4.00"),
    )
    found = payment_outcomes(batch, mart.stamp_master_data(customers(spark, 1)), model.LINK_ACCOUNT_PAY, model.SAT_PAY)
    summed = {row.outcome: (row.rows, row.amounts, row.total) for row in found.groupBy("outcome").agg(*[F.sum(c).alias(c) for c in ("rows", "amounts", "total")]).collect()}
    assert summed == {
        "superseded": (1, 1, 5),
        "repeat": (3, 2, 14),
        "reported": (2, 1, 7),
        "no_key": (1, 1, 1),
        "no_customer": (1, 1, 2),
        "no_master_data": (1, 1, 3),
        "bad_billing_period": (1, 1, 4),
    }


def test_payments_are_repaired_only_where_the_right_value_is_evident(spark):
    batch = batch_of(
        spark,
        (1, 1, "own", "2015-01", 1, "1.00"),
        (None, 2, "own", "2015-01", 1, "2.00"),  # the account's only customer
        (None, 3, "own", "03.2015", 1, "3.00"),  # both
        (1, 4, "shared", "2015-01", 1, "4.00"),
        (2, 5, "shared", "11.2015", 1, "5.00"),
        (None, 6, "shared", "2015-01", 1, "6.00"),  # two customers pay into this account
        (2, 7, "shared", "03.2015", 1, "7.00"),
        (1, 7, "shared", "2015-3", 1, "8.00"),  # the same document has that month already
        (2, 8, "shared", "13.2015", 1, "9.00"),
        (3, 9, "other", "2015-01", 1, "9.00"),  # no master data
    )
    master = mart.stamp_master_data(customers(spark, 1, 2))
    payments = mart.current_payments(batch, model.LINK_ACCOUNT_PAY, model.SAT_PAY, DOCUMENT)
    found = repaired(mart.unreported(payments, master), payments, sole_payers(batch, model.LINK_USER_ACCOUNT), master)
    rows = {(row.pay_doc_num_key, row.user_key, row.billing_period_key, row.repair) for row in found.collect()}
    assert rows == {("2", "1", "2015-01", "customer"), ("3", "1", "2015-03", "both"), ("5", "2", "2015-11", "billing_period")}


def test_components_follow_chains_and_leave_groups_apart(spark):
    chain = [(i, i + 1) for i in range(20, 40)]
    links = spark.createDataFrame([*chain, (7, 5), (5, 5), (9, 7), (3, 3)], "a long, b long")
    assert {tuple(row) for row in components(links).collect()} == {(i, 20) for i in range(20, 41)} | {(5, 5), (7, 5), (9, 5)}
    assert components(links.limit(0)).count() == 0
