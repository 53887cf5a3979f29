"""Jobs on payments between staging and the report: where they end up, and which can be repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.keys import billing_year
from vaultline.jobs import common
from vaultline.jobs.mart import REPORT_QUARANTINE_SQL, checked_master
from vaultline.jobs.sqlparts import HASHED_BATCH, LOADED, period_year, valid_period
from vaultline.operators import mart
from vaultline.operators.outcomes import DOCUMENT, payment_outcomes, repaired, sole_payers, tally
from vaultline.plans import model
from vaultline.plans.mart_store import MartStore
from vaultline.sources.storage import materialize


def staging_to_report_bridge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every staged row ends up, repeats included: rows and total by outcome, which add up to all of staging."""
    loaded = F.coalesce(F.year("pay_date").between(*common.PAYMENT_YEARS), F.lit(False))
    unloaded = tally(common.staging(spark, base_dir).where(~loaded), F.lit("not_loaded").alias("outcome"))
    found = payment_outcomes(common.loaded_batch(spark, base_dir), checked_master(spark, base_dir), model.LINK_ACCOUNT_PAY, model.SAT_PAY)
    total = F.when(F.sum("amounts") > 0, F.sum("total")).cast("decimal(28,2)").alias("total")
    return unloaded.unionByName(found).groupBy("outcome").agg(F.sum("rows").cast("long").alias("rows"), total)


def repair_quarantined_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repair quarantined payments whose customer or billing period is evident, and store the report with them.

    The quarantine keeps the others.  Returns the repaired payments.
    """
    store, master = MartStore(spark, common.work_root(spark, "repairs")), checked_master(spark, base_dir)
    batch, run_year = common.loaded_batch(spark, base_dir), common.PAYMENT_YEARS[1]
    payments = materialize(mart.current_payments(batch, model.LINK_ACCOUNT_PAY, model.SAT_PAY, DOCUMENT), "payments")
    left_out = materialize(mart.unreported(payments, master), "left-out")
    mended = materialize(repaired(left_out, payments, sole_payers(batch, model.LINK_USER_ACCOUNT), master), "repaired")

    store.write_quarantine(left_out.join(mended, "pay_pk", "left_anti"), run_year)
    # The report passes over the payments as they were before their repair.
    store.write_report(mart.payment_report(payments.unionByName(mended.drop("repair")), master), run_year)
    return mended.select(
        "pay_pk",
        F.col("user_key").cast("long").alias("user_id"),
        "billing_period_key",
        billing_year("billing_period_key").alias("year"),
        F.col("sum").cast("decimal(18,2)").alias("payment_sum"),
        "repair",
    )


LINKED = "account_key IS NOT NULL AND billing_period_key IS NOT NULL AND (pay_doc_type_key IS NOT NULL OR pay_doc_num_key IS NOT NULL)"

STAGING_TO_REPORT_BRIDGE_SQL = f"""
WITH keyed AS (
  SELECT pay_pk, "sum", payment_hashdif,
         first_value(payment_hashdif) OVER (PARTITION BY pay_pk ORDER BY load_date DESC, effective_from DESC, payment_hashdif DESC) AS current,
         row_number() OVER (PARTITION BY pay_pk, payment_hashdif) AS nth
  FROM {HASHED_BATCH} WHERE {LINKED})
SELECT outcome, count(*) AS rows, CAST(sum("sum") AS DECIMAL(28,2)) AS total
FROM (
  SELECT 'not_loaded' AS outcome, "sum" FROM stg_payment WHERE NOT coalesce({LOADED}, false)
  UNION ALL SELECT 'no_key', "sum" FROM {HASHED_BATCH} WHERE NOT ({LINKED})
  UNION ALL
  SELECT CASE WHEN payment_hashdif <> current THEN 'superseded' WHEN nth > 1 THEN 'repeat' ELSE coalesce(reason, 'reported') END, "sum"
  FROM keyed LEFT JOIN ({REPORT_QUARANTINE_SQL}) q USING (pay_pk)) o
GROUP BY outcome
"""

REPAIR_QUARANTINED_PAYMENTS_SQL = f"""
WITH k AS (
  SELECT DISTINCT pay_pk, account_key, pay_doc_type_key, pay_doc_num_key, billing_period_key FROM {HASHED_BATCH} WHERE {LINKED}),
sole AS (
  SELECT account_key, min(user_id) AS sole_payer FROM {HASHED_BATCH} WHERE user_key IS NOT NULL AND account_key IS NOT NULL
  GROUP BY account_key HAVING count(DISTINCT user_id) = 1),
months AS (
  SELECT k.*, right(billing_period_key, 4) || '-' || left(billing_period_key, 2) AS month FROM k
  WHERE regexp_full_match(billing_period_key, '(0[1-9]|1[0-2])[.][0-9]{{4}}')),
free AS (
  SELECT pay_pk, month FROM months m
  WHERE NOT EXISTS (
    SELECT 1 FROM k WHERE k.account_key = m.account_key AND k.pay_doc_type_key IS NOT DISTINCT FROM m.pay_doc_type_key
      AND k.pay_doc_num_key IS NOT DISTINCT FROM m.pay_doc_num_key AND k.billing_period_key IN (m.month, replace(m.month, '-0', '-')))),
r AS (
  SELECT q.pay_pk, coalesce(q.user_id, sole_payer) AS user_id, coalesce(month, q.billing_period_key) AS billing_period_key, payment_sum,
         CASE WHEN q.user_id IS NOT NULL THEN 'billing_period' WHEN month IS NULL THEN 'customer' ELSE 'both' END AS repair
  FROM ({REPORT_QUARANTINE_SQL}) q JOIN k USING (pay_pk) LEFT JOIN sole USING (account_key) LEFT JOIN free ON free.pay_pk = q.pay_pk)
SELECT pay_pk, user_id, billing_period_key, {period_year('billing_period_key')} AS year, payment_sum, repair
FROM r
WHERE coalesce({valid_period('billing_period_key')}, false)
  AND user_id IN (SELECT user_id FROM mdm_user
                  WHERE registered_at >= TIMESTAMP '2010-01-01 00:00:00' AND registered_at < TIMESTAMP '2021-01-01 00:00:00')
"""
