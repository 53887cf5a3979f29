"""Jobs that load the payment vault: hubs, links, yearly runs, backfill and reloads."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.keys import year_start
from vaultline.jobs import common
from vaultline.jobs.sqlparts import HASHED_BATCH
from vaultline.operators.periods import select_period, select_years
from vaultline.operators.staging import hash_payment_batch, packed
from vaultline.operators.vault import HubSpec, LinkSpec, hub_delta, hub_rows, link_delta, link_rows
from vaultline.plans import model
from vaultline.plans.erasure import erase_customers, inactive_customers
from vaultline.plans.master_data import DELIVERED, STAMPED, MasterDataStore
from vaultline.plans.payment_vault import PaymentWarehouse, by_load_year, counts_frame, difference
from vaultline.sources.storage import Warehouse
from vaultline.sources.tables import PAYMENT_COLUMNS

ALL_YEARS = common.PAYMENT_YEARS


def build_table(spark: SparkSession, base_dir: str, spec: HubSpec | LinkSpec) -> DataFrame:
    """Build one hub or link from every loaded year in one pass, append-only, and read it back."""
    files, schema = Warehouse(spark, common.work_root(spark, spec.name)), model.schema_of(spec.columns)
    batch = packed(common.loaded_batch(spark, base_dir))
    stored = packed(files.read(spec.name, schema))
    delta = hub_delta(batch, stored, spec) if isinstance(spec, HubSpec) else link_delta(batch, stored, spec)
    files.append(spec.name, by_load_year(delta), "load_year")
    return files.read(spec.name, schema).drop("load_year")


def hub_user_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer hub over every loaded year: one row per customer key, first sighting."""
    return build_table(spark, base_dir, model.HUB_USER)


def hub_billing_period_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """The billing-period hub over every loaded year: one row per period key, first sighting."""
    return build_table(spark, base_dir, model.HUB_BILLING_PERIOD)


def link_user_account_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """The customer-account link over every loaded year."""
    return build_table(spark, base_dir, model.LINK_USER_ACCOUNT)


def link_account_billing_payment_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment link (account, document, billing period) over every loaded year."""
    return build_table(spark, base_dir, model.LINK_ACCOUNT_BILLING_PAYMENT)


def link_account_pay_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """The account-pay link (payer, account, billing period per payment) over every loaded year."""
    return build_table(spark, base_dir, model.LINK_ACCOUNT_PAY)


def yearly_hub_delta(spark: SparkSession, base_dir: str, spec: HubSpec, year: int) -> DataFrame:
    """Rows the run for ``year`` appends to a hub holding every key of earlier loaded years."""
    staged = common.staging(spark, base_dir)
    earlier = hub_rows(hash_payment_batch(select_years(staged, "pay_date", ALL_YEARS[0], year - 1)), spec)
    batch = hash_payment_batch(select_period(staged, "pay_date", year), load_date=year_start(year))
    return hub_delta(batch, earlier, spec)


def hub_user_delta(spark: SparkSession, base_dir: str, year: int = 2017) -> DataFrame:
    """Customer keys the run for ``year`` appends to the customer hub."""
    return yearly_hub_delta(spark, base_dir, model.HUB_USER, year)


def hub_account_delta(spark: SparkSession, base_dir: str, year: int = 2017) -> DataFrame:
    """Account keys the run for ``year`` appends to the account hub."""
    return yearly_hub_delta(spark, base_dir, model.HUB_ACCOUNT, year)


def vault_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and distinct keys of each hub and link after loading every payment year."""
    specs = (*model.HUBS, *model.LINKS)
    # Six tables read the batch; hashing their keys from the payments costs less than storing all hashes.
    batch = packed(common.loaded_batch(spark, base_dir))
    parts = []
    for spec in specs:
        rows = hub_rows(batch, spec) if isinstance(spec, HubSpec) else link_rows(batch, spec)
        parts.append(
            rows.agg(
                F.count(F.lit(1)).alias("rows"), F.count_distinct(spec.pk).alias("keys")
            ).select(F.lit(spec.name).alias("table_name"), "rows", "keys")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def new_keys_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers, accounts and billing periods first seen in each load year."""
    batch = common.loaded_batch(spark, base_dir)
    first_year = F.year(F.min("pay_date")).cast("int").alias("year")
    counts = []
    for key, name in (("user_key", "new_users"), ("account_key", "new_accounts"), ("billing_period_key", "new_periods")):
        firsts = batch.filter(F.col(key).isNotNull()).groupBy(key).agg(first_year)
        counts.append(firsts.groupBy("year").agg(F.count(F.lit(1)).alias(name)))
    years = spark.range(ALL_YEARS[0], ALL_YEARS[1] + 1).select(F.col("id").cast("int").alias("year"))
    out = years
    for c in counts:
        out = out.join(c, "year", "left")
    return out.select(
        "year", *[F.coalesce(F.col(n), F.lit(0)).cast("long").alias(n) for n in ("new_users", "new_accounts", "new_periods")]
    )


def load_payment_year(spark: SparkSession, base_dir: str, year: int = 2016) -> DataFrame:
    """Run the yearly load for ``year`` on a warehouse holding the runs of 2013 to ``year - 1``.

    Returns the rows each table gained (the two stores: rows held for the year).
    """
    pw = PaymentWarehouse(spark, common.work_root(spark, "load-year"))
    staged = common.staging(spark, base_dir)
    if year > ALL_YEARS[0]:
        pw.backfill(staged, ALL_YEARS[0], year - 1)
    return counts_frame(spark, pw.load_year(staged, year))


def load_payment_vault_v1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly runs 2013 to 2020 of the first-version warehouse; row count of each table."""
    pw = PaymentWarehouse(spark, common.work_root(spark, "vault-v1"), final=False)
    staged = common.staging(spark, base_dir)
    for y in range(ALL_YEARS[0], ALL_YEARS[1] + 1):
        pw.load_year(staged, y, report=False)
    return counts_frame(spark, pw.counts())


def backfill_payment_vault(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load 2013 to 2020 in one job; rows of each table per load year."""
    pw = PaymentWarehouse(spark, common.work_root(spark, "backfill"))
    pw.backfill(common.staging(spark, base_dir), *ALL_YEARS)
    return pw.rows_per_year()


def with_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging plus the payment columns of the late feed."""
    late = common.late_feed(spark, base_dir).select(*PAYMENT_COLUMNS)
    return common.staging(spark, base_dir).unionByName(late)


def reload_year_with_late_rows(spark: SparkSession, base_dir: str, year: int = 2016) -> DataFrame:
    """Re-run ``year`` with late and corrected payments on a fully loaded warehouse; row counts after."""
    pw = PaymentWarehouse(spark, common.work_root(spark, "reload"))
    pw.backfill(common.staging(spark, base_dir), *ALL_YEARS)
    pw.load_year(with_late_rows(spark, base_dir), year, report=False)
    return counts_frame(spark, pw.counts())


def compared(spark: SparkSession, before: PaymentWarehouse, after: PaymentWarehouse) -> DataFrame:
    """Rows kept, removed and added per table of ``after``; a table that ``before`` lacks counts as empty there."""
    parts = []
    for name in after.tables:
        new = after.vault_table(name)
        old = before.vault_table(name) if name in before.tables else new.limit(0)
        parts.append(difference(old, new).select(F.lit(name).alias("table_name"), "kept", "removed", "added"))
    return reduce(DataFrame.unionByName, parts)


def withdraw_payment_year(spark: SparkSession, base_dir: str, year: int = 2016) -> DataFrame:
    """Withdraw ``year`` from the fully loaded warehouse; rows kept, removed and added per table."""
    pw = PaymentWarehouse(spark, common.work_root(spark, "withdraw"))
    pw.backfill(common.staging(spark, base_dir), *ALL_YEARS)
    before = pw.opened()
    pw.withdraw_year(year)
    return compared(spark, before, pw.opened())


def upgrade_v1_warehouse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Turn the first-version warehouse of all years into the final one; rows kept, removed and added per table."""
    pw = PaymentWarehouse(spark, common.work_root(spark, "upgrade"), final=False)
    staged = common.staging(spark, base_dir)
    for y in range(ALL_YEARS[0], ALL_YEARS[1] + 1):
        pw.load_year(staged, y, report=False)
    before = pw.opened()
    return compared(spark, before, pw.upgrade().opened())


def load_two_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load staged and late payments as two sources of one warehouse; vault rows by the source that first delivered them."""
    pw = PaymentWarehouse(spark, common.work_root(spark, "two-sources"))
    sources = {"stg_payment": common.staging(spark, base_dir), "stg_payment_late": common.late_feed(spark, base_dir)}
    pw.load_sources(sources, range(ALL_YEARS[0], ALL_YEARS[1] + 1))
    now = pw.opened()
    vault = [spec.name for spec in (*now.hubs, *now.links, *now.satellites)]
    counted = [now.vault_table(t).groupBy(F.lit(t).alias("table_name"), "record_source").agg(F.count("*").alias("rows")) for t in vault]
    return reduce(DataFrame.unionByName, counted)


COMPARED_TABLES = [
    "hub_user",
    "hub_account",
    "hub_billing_period",
    "link_user_account",
    "link_account_billing_payment",
    "link_account_pay",
    "sat_user",
    "sat_pay",
]


def backfill_matches_yearly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare eight yearly runs in order with a one-pass backfill, table by table."""
    staged = common.staging(spark, base_dir)
    yearly = PaymentWarehouse(spark, common.work_root(spark, "yearly"))
    for y in range(ALL_YEARS[0], ALL_YEARS[1] + 1):
        yearly.load_year(staged, y, report=False)
    backfill = PaymentWarehouse(spark, common.work_root(spark, "one-pass"))
    backfill.backfill(staged, *ALL_YEARS)
    rows = []
    for t in COMPARED_TABLES:
        found = difference(yearly.vault_table(t), backfill.vault_table(t), ignored=None).first()
        rows.append((t, int(found.kept + found.removed), int(found.kept + found.added), int(found.removed + found.added)))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("yearly_rows", T.LongType()),
            T.StructField("backfill_rows", T.LongType()),
            T.StructField("differing", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def erase_inactive_customers(spark: SparkSession, base_dir: str, since: dt.date = dt.date(2016, 1, 1)) -> DataFrame:
    """Erase customers whose last payment is older than ``since`` from the whole warehouse; rows per table before and after."""
    pw = PaymentWarehouse(spark, common.work_root(spark, "erasure"))
    pw.backfill(common.staging(spark, base_dir), *ALL_YEARS)
    master = MasterDataStore(spark, pw.root)
    master.load_years(common.master(spark, base_dir), *common.MASTER_YEARS)

    def counts(name: str) -> DataFrame:
        customers = {table.name: master.tables.read(table).count() for table in (DELIVERED, STAMPED)}
        return counts_frame(spark, pw.counts() | customers).withColumnRenamed("rows", name)

    before = counts("rows_before")
    erase_customers(pw, inactive_customers(pw, since))
    return before.join(counts("rows_after"), "table_name")


def load_master_data_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly master-data runs 2010 to 2020; the stamped store afterwards."""
    store = MasterDataStore(spark, common.work_root(spark, "master-data"))
    store.load_years(common.master(spark, base_dir), *common.MASTER_YEARS)
    return store.read_stamped()


HUB_USER_FULL_SQL = f"""
SELECT user_pk, user_key, min(load_date) AS load_date, 'stg_payment' AS record_source
FROM {HASHED_BATCH} WHERE user_key IS NOT NULL GROUP BY user_pk, user_key
"""

HUB_BILLING_PERIOD_DELTA_SQL = f"""
SELECT billing_period_pk, billing_period_key, min(load_date) AS load_date, 'stg_payment' AS record_source
FROM {HASHED_BATCH} WHERE billing_period_key IS NOT NULL GROUP BY billing_period_pk, billing_period_key
"""

LINK_USER_ACCOUNT_DELTA_SQL = f"""
SELECT user_account_pk, user_pk, account_pk, user_key, account_key, min(load_date) AS load_date,
       'stg_payment' AS record_source
FROM {HASHED_BATCH} WHERE user_key IS NOT NULL AND account_key IS NOT NULL
GROUP BY user_account_pk, user_pk, account_pk, user_key, account_key
"""

LINK_ACCOUNT_BILLING_PAYMENT_DELTA_SQL = f"""
SELECT pay_pk, account_pk, payment_pk, billing_period_pk, min(load_date) AS load_date,
       'stg_payment' AS record_source
FROM {HASHED_BATCH}
WHERE account_key IS NOT NULL AND billing_period_key IS NOT NULL
  AND (pay_doc_type_key IS NOT NULL OR pay_doc_num_key IS NOT NULL)
GROUP BY pay_pk, account_pk, payment_pk, billing_period_pk
"""

LINK_ACCOUNT_PAY_DELTA_SQL = f"""
SELECT pay_pk, any_value(account_pk) AS account_pk, min(user_pk) FILTER (WHERE first_seen) AS user_pk,
       any_value(billing_period_pk) AS billing_period_pk, min(load_date) AS load_date,
       'stg_payment' AS record_source
FROM (
  SELECT *, load_date = min(load_date) OVER (PARTITION BY pay_pk) AS first_seen
  FROM {HASHED_BATCH}
  WHERE account_key IS NOT NULL AND billing_period_key IS NOT NULL AND user_key IS NOT NULL
    AND (pay_doc_type_key IS NOT NULL OR pay_doc_num_key IS NOT NULL)
) q
GROUP BY pay_pk
"""


def _yearly_delta_sql(pk: str, key: str) -> str:
    return f"""
SELECT {pk}, {key}, TIMESTAMP '2017-01-01 00:00:00' AS load_date, 'stg_payment' AS record_source
FROM {HASHED_BATCH}
WHERE pay_date >= DATE '2017-01-01' AND pay_date < DATE '2018-01-01' AND {key} IS NOT NULL
  AND {key} NOT IN (SELECT {key} FROM {HASHED_BATCH.replace(') b', ') e')}
                    WHERE pay_date < DATE '2017-01-01' AND {key} IS NOT NULL)
GROUP BY {pk}, {key}
"""


HUB_USER_DELTA_SQL = _yearly_delta_sql("user_pk", "user_key")
HUB_ACCOUNT_DELTA_SQL = _yearly_delta_sql("account_pk", "account_key")

NEW_KEYS_PER_YEAR_SQL = f"""
WITH b AS (SELECT * FROM {HASHED_BATCH}),
u AS (SELECT year(min(pay_date)) AS y FROM b WHERE user_key IS NOT NULL GROUP BY user_key),
a AS (SELECT year(min(pay_date)) AS y FROM b WHERE account_key IS NOT NULL GROUP BY account_key),
p AS (SELECT year(min(pay_date)) AS y FROM b WHERE billing_period_key IS NOT NULL GROUP BY billing_period_key)
SELECT CAST(yr AS INTEGER) AS year,
       (SELECT count(*) FROM u WHERE y = yr) AS new_users,
       (SELECT count(*) FROM a WHERE y = yr) AS new_accounts,
       (SELECT count(*) FROM p WHERE y = yr) AS new_periods
FROM range(2013, 2021) t(yr)
"""

LOAD_MASTER_DATA_YEAR_SQL = """
SELECT *, CASE WHEN user_id IS NULL THEN NULL ELSE
         md5(CAST(length(CAST(user_id AS VARCHAR)) AS VARCHAR) || ':' || CAST(user_id AS VARCHAR)) END AS user_pk,
       CAST(date_trunc('year', registered_at) AS TIMESTAMP) AS load_dt
FROM mdm_user
WHERE registered_at >= TIMESTAMP '2010-01-01 00:00:00' AND registered_at < TIMESTAMP '2021-01-01 00:00:00'
"""


def _count_sql(name: str, pk: str, where: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, count(DISTINCT {pk}) AS rows, count(DISTINCT {pk}) AS keys "
        f"FROM {HASHED_BATCH} WHERE {where}"
    )


_PAYMENT_LINK = (
    "account_key IS NOT NULL AND billing_period_key IS NOT NULL "
    "AND (pay_doc_type_key IS NOT NULL OR pay_doc_num_key IS NOT NULL)"
)

VAULT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    [
        _count_sql("hub_user", "user_pk", "user_key IS NOT NULL"),
        _count_sql("hub_account", "account_pk", "account_key IS NOT NULL"),
        _count_sql("hub_billing_period", "billing_period_pk", "billing_period_key IS NOT NULL"),
        _count_sql("link_user_account", "user_account_pk", "user_key IS NOT NULL AND account_key IS NOT NULL"),
        _count_sql("link_account_billing_payment", "pay_pk", _PAYMENT_LINK),
        _count_sql("link_account_pay", "pay_pk", _PAYMENT_LINK + " AND user_key IS NOT NULL"),
    ]
)
