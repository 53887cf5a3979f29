"""Jobs of the operational layer: yearly slices, load stamps, keys and hashes, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.keys import valid_billing_period, year_start
from vaultline.jobs import common
from vaultline.jobs.sqlparts import BUSINESS_KEYS, HASHED_BATCH, hash_diff, hash_key
from vaultline.operators import periods
from vaultline.operators.staging import (
    BUSINESS_KEYS as KEY_COLUMNS,
    derive_business_keys as derive_keys,
    hash_diff_columns,
    hash_key_columns,
    hash_payment_batch as hash_batch,
)
from vaultline.plans.master_data import ODS_MDM, ODS_MDM_SCHEMA, MasterDataStore
from vaultline.plans.model import schema_of
from vaultline.plans.payment_vault import HASHED, HASHED_SCHEMA, ODS
from vaultline.sources.storage import Warehouse, materialize
from vaultline.sources.tables import PAYMENT_COLUMNS

PAYMENT_SELECT = ", ".join(f'"{c}"' if c == "sum" else c for c in PAYMENT_COLUMNS)


def select_period(spark: SparkSession, base_dir: str, year: int = 2016) -> DataFrame:
    """One calendar year of staging by payment date, the yearly batch of the operational store."""
    return periods.select_period(common.staging(spark, base_dir), "pay_date", year)


SELECT_PERIOD_SQL = f"""
SELECT {PAYMENT_SELECT} FROM stg_payment
WHERE pay_date >= DATE '2016-01-01' AND pay_date < DATE '2017-01-01'
"""


def clear_period(spark: SparkSession, base_dir: str, year: int = 2016) -> DataFrame:
    """Store staging as the operational store, clear one year's slice, return the store."""
    wh = Warehouse(spark, common.work_root(spark, "clear-period"))
    store = periods.with_year(common.staging(spark, base_dir), "pay_date", "period_year")
    wh.overwrite(ODS, store, "period_year")
    schema = schema_of(PAYMENT_COLUMNS, "period_year")
    wh.clear_slice(ODS, schema, "period_year", year)
    return wh.read(ODS, schema).select(*PAYMENT_COLUMNS)


CLEAR_PERIOD_SQL = f"""
SELECT {PAYMENT_SELECT} FROM stg_payment
WHERE pay_date IS NULL OR pay_date < DATE '2016-01-01' OR pay_date >= DATE '2017-01-01'
"""


def replace_period(spark: SparkSession, base_dir: str, year: int = 2016) -> DataFrame:
    """Reload one year of the operational store from the late extract, twice, and return the store."""
    wh = Warehouse(spark, common.work_root(spark, "replace-period"))
    schema = schema_of(PAYMENT_COLUMNS, "period_year")
    store = periods.with_year(common.staging(spark, base_dir), "pay_date", "period_year")
    wh.overwrite(ODS, store, "period_year")
    extract = common.late_feed(spark, base_dir).select(*PAYMENT_COLUMNS)
    for _ in range(2):  # a second reload must leave the same store
        fresh = periods.with_year(periods.select_period(extract, "pay_date", year), "pay_date", "period_year")
        wh.replace_slices(ODS, fresh, "period_year", [year])
    return wh.read(ODS, schema).select(*PAYMENT_COLUMNS)


REPLACE_PERIOD_SQL = f"""
SELECT {PAYMENT_SELECT} FROM stg_payment
WHERE pay_date IS NULL OR pay_date < DATE '2016-01-01' OR pay_date >= DATE '2017-01-01'
UNION ALL
SELECT {PAYMENT_SELECT} FROM stg_payment_late
WHERE pay_date >= DATE '2016-01-01' AND pay_date < DATE '2017-01-01'
"""


def stamp_load(spark: SparkSession, base_dir: str, year: int = 2016) -> DataFrame:
    """One year of staging with the run's logical load time added."""
    rows = periods.select_period(common.staging(spark, base_dir), "pay_date", year)
    return periods.stamp_load(rows, year_start(year))


STAMP_LOAD_SQL = f"""
SELECT {PAYMENT_SELECT}, TIMESTAMP '2016-01-01 00:00:00' AS load_date FROM stg_payment
WHERE pay_date >= DATE '2016-01-01' AND pay_date < DATE '2017-01-01'
"""


def derive_business_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every staging row with its five business keys and validity date."""
    return derive_keys(common.staging(spark, base_dir))


DERIVE_BUSINESS_KEYS_SQL = f"""
SELECT {PAYMENT_SELECT}, {BUSINESS_KEYS}, pay_date AS effective_from FROM stg_payment
"""


def hash_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The six hub and link hash keys of every distinct business-key combination."""
    keys = derive_keys(common.staging(spark, base_dir)).select(*KEY_COLUMNS).distinct()
    hashes = hash_key_columns()
    order = ["user_pk", "account_pk", "billing_period_pk", "payment_pk", "user_account_pk", "pay_pk"]
    return keys.select(*KEY_COLUMNS, *[hashes[h].alias(h) for h in order])


HASH_KEYS_SQL = f"""
SELECT user_key, account_key, pay_doc_type_key, pay_doc_num_key, billing_period_key,
       {hash_key('user_key')} AS user_pk,
       {hash_key('account_key')} AS account_pk,
       {hash_key('billing_period_key')} AS billing_period_pk,
       {hash_key('pay_doc_type_key', 'pay_doc_num_key')} AS payment_pk,
       {hash_key('user_key', 'account_key')} AS user_account_pk,
       {hash_key('account_key', 'pay_doc_type_key', 'pay_doc_num_key', 'billing_period_key')} AS pay_pk
FROM (SELECT DISTINCT {BUSINESS_KEYS} FROM stg_payment) k
"""


def hash_diffs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Change fingerprints of every distinct (phone, pay_date, sum) payload."""
    payloads = common.staging(spark, base_dir).select("phone", "pay_date", "sum").distinct()
    diffs = hash_diff_columns()
    return payloads.select("phone", "pay_date", "sum", *[diffs[d].alias(d) for d in diffs])


HASH_DIFFS_SQL = f"""
SELECT phone, pay_date, "sum",
       {hash_diff('phone')} AS user_hashdif,
       {hash_diff('CAST(pay_date AS VARCHAR)', 'CAST("sum" AS VARCHAR)')} AS payment_hashdif
FROM (SELECT DISTINCT phone, pay_date, "sum" FROM stg_payment) p
"""


def hash_payment_batch(spark: SparkSession, base_dir: str, year: int = 2016) -> DataFrame:
    """One year's hashed batch, written as the year's slice of the hashed store and read back."""
    files = Warehouse(spark, common.work_root(spark, "hash-batch"))
    rows = periods.select_period(common.staging(spark, base_dir), "pay_date", year)
    batch = hash_batch(rows, load_date=year_start(year)).withColumn("period_year", F.lit(year))
    files.replace_slices(HASHED, batch, "period_year", [year])
    return files.read(HASHED, HASHED_SCHEMA).drop("period_year")


HASH_PAYMENT_BATCH_SQL = f"""
SELECT {PAYMENT_SELECT}, user_key, account_key, pay_doc_type_key, pay_doc_num_key, billing_period_key,
       record_source, user_pk, account_pk, billing_period_pk, payment_pk, pay_pk, user_account_pk,
       user_hashdif, payment_hashdif, effective_from, load_date
FROM {HASHED_BATCH}
WHERE pay_date >= DATE '2016-01-01' AND pay_date < DATE '2017-01-01'
"""


def select_master_year(spark: SparkSession, base_dir: str, year: int = 2015) -> DataFrame:
    """One registration year of master data, written as the year's slice of the master-data store."""
    wh = Warehouse(spark, common.work_root(spark, "master-year"))
    rows = periods.select_period(common.master(spark, base_dir), "registered_at", year)
    wh.replace_slices(ODS_MDM, rows.withColumn("period_year", F.lit(year)), "period_year", [year])
    return wh.read(ODS_MDM, ODS_MDM_SCHEMA).drop("period_year")


SELECT_MASTER_YEAR_SQL = """
SELECT * FROM mdm_user
WHERE registered_at >= TIMESTAMP '2015-01-01 00:00:00' AND registered_at < TIMESTAMP '2016-01-01 00:00:00'
"""


def stamp_master_data(spark: SparkSession, base_dir: str, year: int = 2015) -> DataFrame:
    """One registration year of master data with its customer hash key and load time."""
    store = MasterDataStore(spark, common.work_root(spark, "stamp-master"))
    store.load_year(common.master(spark, base_dir), year)
    return store.read_stamped().filter(F.year("registered_at") == year)


STAMP_MASTER_DATA_SQL = f"""
SELECT *, {hash_key('CAST(user_id AS VARCHAR)')} AS user_pk, TIMESTAMP '2015-01-01 00:00:00' AS load_dt
FROM mdm_user
WHERE registered_at >= TIMESTAMP '2015-01-01 00:00:00' AND registered_at < TIMESTAMP '2016-01-01 00:00:00'
"""


# Validation rules in the order they are checked; a row reports the first it fails.
VALIDATION_RULES = [
    "no_pay_date",
    "no_user",
    "no_account",
    "no_document",
    "bad_billing_period",
    "no_sum",
]


def validation_reason(df: DataFrame) -> F.Column:
    """The first rule a staged payment fails, or NULL when it passes all."""
    def blank(c: str) -> F.Column:
        return F.nullif(F.trim(F.col(c)), F.lit("")).isNull()

    return (
        F.when(F.col("pay_date").isNull(), "no_pay_date")
        .when(F.col("user_id").isNull(), "no_user")
        .when(blank("account"), "no_account")
        .when(blank("pay_doc_type") & F.col("pay_doc_num").isNull(), "no_document")
        .when(~valid_billing_period("billing_period"), "bad_billing_period")
        .when(F.col("sum").isNull(), "no_sum")
    )


def validate_staging_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Split staging into loadable rows and a quarantine table; return the quarantine."""
    wh = Warehouse(spark, common.work_root(spark, "validate"))
    staged = common.staging(spark, base_dir)
    # Both outputs come from one checked pass, materialised once.
    checked = materialize(staged.withColumn("reason", validation_reason(staged)), "validated")
    wh.overwrite("stg_payment_valid", checked.filter(F.col("reason").isNull()).drop("reason"))
    wh.overwrite("stg_payment_quarantine", checked.filter(F.col("reason").isNotNull()))
    return spark.read.parquet(wh.path("stg_payment_quarantine"))


VALIDATE_STAGING_PAYMENTS_SQL = f"""
SELECT * FROM (
  SELECT {PAYMENT_SELECT},
    CASE WHEN pay_date IS NULL THEN 'no_pay_date'
         WHEN user_id IS NULL THEN 'no_user'
         WHEN NULLIF(trim(account, ' '), '') IS NULL THEN 'no_account'
         WHEN NULLIF(trim(pay_doc_type, ' '), '') IS NULL AND pay_doc_num IS NULL THEN 'no_document'
         WHEN NOT coalesce(regexp_full_match(trim(billing_period, ' '), '[0-9]{{4}}-(0?[1-9]|1[0-2])'), false)
              THEN 'bad_billing_period'
         WHEN "sum" IS NULL THEN 'no_sum'
    END AS reason
  FROM stg_payment) v
WHERE reason IS NOT NULL
"""
