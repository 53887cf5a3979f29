"""Data-quality and profiling jobs over the raw inputs, and approximate statistics.

All are grouped aggregates with map-side combining, so a customer that makes a
third of all payments is reduced within each input partition before the
shuffle.  Exact repeats are removed with ``distinct`` where a job counts each
delivered payment once.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.keys import billing_month_text, billing_year, text_key, valid_billing_period
from vaultline.jobs import common
from vaultline.jobs.sqlparts import LOADED, period_year, valid_period
from vaultline.operators import mart
from vaultline.operators.components import components
from vaultline.sources.storage import materialize
from vaultline.sources.tables import PAYMENT_COLUMNS

PAYMENT_SELECT = ", ".join(f'"{c}"' if c == "sum" else c for c in PAYMENT_COLUMNS)


def _distinct_loaded(spark: SparkSession, base_dir: str) -> DataFrame:
    return common.distinct_payments(common.loaded_payments(spark, base_dir))


def orphan_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paying customers without master data, whose payments drop out of the report."""
    paid = _distinct_loaded(spark, base_dir).filter(F.col("user_id").isNotNull())
    per_user = paid.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.sum("sum").cast("decimal(28,2)").alias("total"),
        F.min("pay_date").alias("first_pay_date"),
        F.max("pay_date").alias("last_pay_date"),
    )
    known = common.master(spark, base_dir).select("user_id")
    return per_user.join(known, "user_id", "left_anti")


ORPHAN_PAYMENTS_SQL = f"""
SELECT user_id, count(*) AS payments, CAST(sum("sum") AS DECIMAL(28,2)) AS total,
       min(pay_date) AS first_pay_date, max(pay_date) AS last_pay_date
FROM (SELECT DISTINCT {PAYMENT_SELECT} FROM stg_payment WHERE {LOADED} AND user_id IS NOT NULL) p
WHERE user_id NOT IN (SELECT user_id FROM mdm_user)
GROUP BY user_id
"""


def master_data_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers occurring more than once in master data."""
    return mart.repeated_customers(common.master(spark, base_dir))


MASTER_DATA_DUPLICATES_SQL = """
SELECT user_id, count(*) AS rows FROM mdm_user GROUP BY user_id HAVING count(*) > 1
"""


def _valid_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    return _distinct_loaded(spark, base_dir).filter(valid_billing_period("billing_period"))


def billing_period_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How payments of each payment year spread over billing years."""
    rows = _valid_distinct(spark, base_dir)
    return rows.groupBy(
        F.year("pay_date").cast("int").alias("pay_year"),
        billing_year("billing_period").alias("billing_year"),
    ).agg(F.count(F.lit(1)).alias("payments"), F.sum("sum").cast("decimal(28,2)").alias("total"))


BILLING_PERIOD_LAG_SQL = f"""
SELECT CAST(year(pay_date) AS INTEGER) AS pay_year, {period_year('billing_period')} AS billing_year,
       count(*) AS payments, CAST(sum("sum") AS DECIMAL(28,2)) AS total
FROM (SELECT DISTINCT {PAYMENT_SELECT} FROM stg_payment WHERE {LOADED}) p
WHERE coalesce({valid_period('billing_period')}, false)
GROUP BY 1, 2
"""


def late_rows_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late-feed rows per payment year and arrival year, split into known and new documents."""
    late = common.late_feed(spark, base_dir)
    staged_docs = (
        common.staging(spark, base_dir)
        .select("pay_doc_type", "pay_doc_num")
        .filter(F.col("pay_doc_type").isNotNull() & F.col("pay_doc_num").isNotNull())
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    tagged = late.join(staged_docs, ["pay_doc_type", "pay_doc_num"], "left")
    has_doc = F.col("pay_doc_type").isNotNull() & F.col("pay_doc_num").isNotNull()
    return tagged.groupBy(
        F.year("pay_date").cast("int").alias("pay_year"),
        F.year("received_at").cast("int").alias("received_year"),
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(has_doc & F.col("_known").isNotNull(), 1)).alias("known"),
        F.count(F.when(has_doc & F.col("_known").isNull(), 1)).alias("new"),
    )


LATE_ROWS_BY_YEAR_SQL = """
SELECT CAST(year(pay_date) AS INTEGER) AS pay_year, CAST(year(received_at) AS INTEGER) AS received_year,
       count(*) AS rows,
       count(*) FILTER (WHERE pay_doc_type IS NOT NULL AND pay_doc_num IS NOT NULL AND known) AS known,
       count(*) FILTER (WHERE pay_doc_type IS NOT NULL AND pay_doc_num IS NOT NULL AND NOT known) AS new
FROM (
  SELECT l.*, EXISTS (SELECT 1 FROM stg_payment s
                      WHERE s.pay_doc_type = l.pay_doc_type AND s.pay_doc_num = l.pay_doc_num) AS known
  FROM stg_payment_late l) q
GROUP BY 1, 2
"""


def exact_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staged payment rows delivered more than once, identical in every column."""
    return (
        common.staging(spark, base_dir)
        .groupBy(*PAYMENT_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
    )


EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT {PAYMENT_SELECT}, count(*) AS copies FROM stg_payment
GROUP BY ALL HAVING count(*) > 1
"""


def monthly_billing_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments, payers and total per billing month, padded and unpadded spellings merged."""
    rows = _valid_distinct(spark, base_dir)
    return rows.groupBy(billing_month_text("billing_period").alias("billing_month")).agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("user_id").alias("payers"),
        F.sum("sum").cast("decimal(28,2)").alias("total"),
    )


MONTHLY_BILLING_TOTALS_SQL = f"""
SELECT {period_year('billing_period')} || '-' ||
       lpad(CAST(CAST(split_part(trim(billing_period, ' '), '-', 2) AS INTEGER) AS VARCHAR), 2, '0') AS billing_month,
       count(*) AS payments, count(DISTINCT user_id) AS payers, CAST(sum("sum") AS DECIMAL(28,2)) AS total
FROM (SELECT DISTINCT {PAYMENT_SELECT} FROM stg_payment WHERE {LOADED}) p
WHERE coalesce({valid_period('billing_period')}, false)
GROUP BY 1
"""


def _per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    return _distinct_loaded(spark, base_dir).filter(F.col("user_id").isNotNull())


def top_users_by_sum(spark: SparkSession, base_dir: str, top: int = 10) -> DataFrame:
    """The ten customers with the largest total payments (ties: smaller id first)."""
    totals = (
        _per_user(spark, base_dir)
        .groupBy("user_id")
        .agg(F.sum("sum").cast("decimal(28,2)").alias("total"), F.count(F.lit(1)).alias("payments"))
        .filter(F.col("total").isNotNull())
    )
    # A top-k report: Spark plans the ordered limit as a per-partition top-k, then a merge.
    best = totals.orderBy(F.col("total").desc(), F.col("user_id").asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("total").desc(), F.col("user_id").asc())).cast("int")
    )
    return ranked.select("rank", "user_id", "total", "payments")


TOP_USERS_BY_SUM_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, user_id) AS INTEGER) AS rank, user_id, total, payments
FROM (
  SELECT user_id, CAST(sum("sum") AS DECIMAL(28,2)) AS total, count(*) AS payments
  FROM (SELECT DISTINCT {PAYMENT_SELECT} FROM stg_payment WHERE {LOADED} AND user_id IS NOT NULL) p
  GROUP BY user_id HAVING sum("sum") IS NOT NULL
) t
ORDER BY total DESC, user_id
LIMIT 10
"""


def user_payment_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per paying customer: payments, accounts, first and last payment, total, phones."""
    return _per_user(spark, base_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct(text_key("account")).alias("accounts"),
        F.min("pay_date").alias("first_pay_date"),
        F.max("pay_date").alias("last_pay_date"),
        F.sum("sum").cast("decimal(28,2)").alias("total"),
        F.count_distinct("phone").alias("phones"),
    )


USER_PAYMENT_STATS_SQL = f"""
SELECT user_id, count(*) AS payments, count(DISTINCT NULLIF(trim(account, ' '), '')) AS accounts,
       min(pay_date) AS first_pay_date, max(pay_date) AS last_pay_date,
       CAST(sum("sum") AS DECIMAL(28,2)) AS total, count(DISTINCT phone) AS phones
FROM (SELECT DISTINCT {PAYMENT_SELECT} FROM stg_payment WHERE {LOADED} AND user_id IS NOT NULL) p
GROUP BY user_id
"""


def shared_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts paid into by two or more customers."""
    rows = _per_user(spark, base_dir).withColumn("account_key", text_key("account"))
    return (
        rows.filter(F.col("account_key").isNotNull())
        .groupBy("account_key")
        .agg(F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("payments"))
        .filter(F.col("users") >= 2)
    )


SHARED_ACCOUNTS_SQL = f"""
SELECT NULLIF(trim(account, ' '), '') AS account_key, count(DISTINCT user_id) AS users, count(*) AS payments
FROM (SELECT DISTINCT {PAYMENT_SELECT} FROM stg_payment WHERE {LOADED} AND user_id IS NOT NULL) p
WHERE NULLIF(trim(account, ' '), '') IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT user_id) >= 2
"""


def payer_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers tied together by shared accounts, directly or through others, as households and payment rings are.

    Each account ties its customers to the smallest one, so an account with very many customers stays cheap.
    """
    paid = common.loaded_payments(spark, base_dir).where("user_id is not null")
    paid = paid.select("user_id", text_key("account").alias("account_key")).where("account_key is not null").distinct()
    paid = materialize(paid, "account-payers")
    first = paid.groupBy("account_key").agg(F.min("user_id").alias("first"))
    groups = materialize(components(paid.join(first, "account_key").where("user_id <> first").selectExpr("user_id as a", "first as b")), "groups")
    # All customers of an account are in one group, so its first one tells which.
    accounts = first.join(groups, F.col("first") == F.col("id")).groupBy("component").agg(F.count("*").alias("accounts"))
    sizes = groups.groupBy("component").agg(F.count("*").alias("members")).join(accounts, "component")
    return groups.join(sizes, "component").select(F.col("id").alias("user_id"), F.col("component").alias("group_id"), "members", "accounts")


PAYER_GROUPS_SQL = f"""
WITH RECURSIVE paid AS (
  SELECT DISTINCT user_id, NULLIF(trim(account, ' '), '') AS account_key FROM stg_payment
  WHERE {LOADED} AND user_id IS NOT NULL AND NULLIF(trim(account, ' '), '') IS NOT NULL),
ties AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM paid a JOIN paid b USING (account_key) WHERE a.user_id <> b.user_id),
reached AS (
  SELECT a AS user_id, a AS other FROM ties
  UNION SELECT reached.user_id, ties.b FROM reached JOIN ties ON reached.other = ties.a),
grouped AS (SELECT user_id, min(other) AS group_id, count(*) AS members FROM reached GROUP BY user_id)
SELECT user_id, group_id, members, accounts
FROM grouped JOIN (SELECT group_id, count(DISTINCT account_key) AS accounts FROM grouped JOIN paid USING (user_id) GROUP BY group_id) s USING (group_id)
"""


def missed_billing_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of months for which nobody paid, between two paid months of an account."""
    paid = common.loaded_payments(spark, base_dir).where((F.col("sum") > 0) & valid_billing_period("billing_period"))
    month = F.concat(billing_month_text("billing_period"), F.lit("-01")).cast("date").alias("month")
    paid = paid.select(text_key("account").alias("account_key"), month).where("account_key is not null").distinct()
    following = F.lead("month").over(Window.partitionBy("account_key").orderBy("month"))
    return paid.withColumn("following", following).where("following > add_months(month, 1)").selectExpr(
        "account_key",
        "add_months(month, 1) as first_month",
        "add_months(following, -1) as last_month",
        "cast(months_between(following, month) as int) - 1 as months",
    )


MISSED_BILLING_MONTHS_SQL = f"""
WITH paid AS (
  SELECT DISTINCT NULLIF(trim(account, ' '), '') AS account_key,
         make_date({period_year('billing_period')}, CAST(split_part(trim(billing_period, ' '), '-', 2) AS INTEGER), 1) AS month
  FROM stg_payment
  WHERE {LOADED} AND "sum" > 0 AND coalesce({valid_period('billing_period')}, false) AND NULLIF(trim(account, ' '), '') IS NOT NULL)
SELECT account_key, CAST(month + INTERVAL 1 MONTH AS DATE) AS first_month, CAST(following - INTERVAL 1 MONTH AS DATE) AS last_month,
       CAST(date_diff('month', month, following) - 1 AS INTEGER) AS months
FROM (SELECT *, lead(month) OVER (PARTITION BY account_key ORDER BY month) AS following FROM paid) p
WHERE date_diff('month', month, following) > 1
"""


def account_payer_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who paid into each account from when to when: one row for each unbroken run of one customer."""
    paid = common.loaded_payments(spark, base_dir).where("user_id is not null")
    paid = paid.select(text_key("account").alias("account_key"), "pay_date", "user_id").where("account_key is not null").distinct()
    in_order = Window.partitionBy("account_key").orderBy("pay_date", "user_id")
    starts = paid.withColumn("before", F.lag("user_id").over(in_order)).where("before is null or before <> user_id")
    return starts.select("account_key", "user_id", F.col("pay_date").alias("valid_from"), F.lead("pay_date").over(in_order).alias("valid_to"))


ACCOUNT_PAYER_HISTORY_SQL = f"""
WITH paid AS (
  SELECT DISTINCT NULLIF(trim(account, ' '), '') AS account_key, pay_date, user_id FROM stg_payment
  WHERE {LOADED} AND user_id IS NOT NULL AND NULLIF(trim(account, ' '), '') IS NOT NULL),
starts AS (
  SELECT * FROM paid
  QUALIFY lag(user_id) OVER (PARTITION BY account_key ORDER BY pay_date, user_id) IS DISTINCT FROM user_id)
SELECT account_key, user_id, pay_date AS valid_from,
       lead(pay_date) OVER (PARTITION BY account_key ORDER BY pay_date, user_id) AS valid_to
FROM starts
"""


def district_name_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """District spellings that differ only by case, spaces or Unicode form.

    Spellings are counted in Spark first; only the distinct spellings (a
    handful of values) pass through the vectorised canonicalisation.
    """

    # Defined here so that it is shipped to the Python workers by value.
    def canonical(values: pd.Series) -> pd.Series:
        return values.map(
            lambda v: None if v is None else unicodedata.normalize("NFC", v).strip(" ").lower()
        )

    canon = F.pandas_udf(canonical, "string")
    spellings = (
        common.master(spark, base_dir)
        .filter(F.col("district").isNotNull())
        .groupBy("district")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return (
        spellings.withColumn("canonical", canon("district"))
        .groupBy("canonical")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("customers").cast("long").alias("customers"))
        .filter(F.col("spellings") >= 2)
    )


DISTRICT_NAME_VARIANTS_SQL = """
SELECT canonical, count(DISTINCT district) AS spellings, count(*) AS customers
FROM (SELECT district, lower(trim(nfc_normalize(district), ' ')) AS canonical
      FROM mdm_user WHERE district IS NOT NULL) d
GROUP BY canonical HAVING count(DISTINCT district) >= 2
"""


def approx_distinct_users_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct paying customers per payment year (HyperLogLog++, 2% target error)."""
    rows = common.loaded_payments(spark, base_dir).filter(F.col("user_id").isNotNull())
    return rows.groupBy(F.year("pay_date").cast("int").alias("year")).agg(
        F.approx_count_distinct("user_id", rsd=0.02).cast("double").alias("users")
    )


def approx_payment_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile payment per payment year."""
    rows = common.loaded_payments(spark, base_dir).filter(F.col("sum").isNotNull())
    q = F.percentile_approx(F.col("sum").cast("double"), [0.5, 0.9, 0.99], 20000)
    return (
        rows.groupBy(F.year("pay_date").cast("int").alias("year"))
        .agg(q.alias("q"))
        .select("year", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])
    )


def approx_heavy_users(spark: SparkSession, base_dir: str, threshold: float = 0.01) -> DataFrame:
    """Customers making at least ``threshold`` of all payments, with their share.

    Per-customer counts are exact and cheap (one partial row per customer per
    partition); the total is a scalar subquery, so no row reaches the driver.
    """
    rows = common.loaded_payments(spark, base_dir)
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select("user_id", (F.col("n") / total).cast("double").alias("share")).filter(
        F.col("share") >= threshold
    )
