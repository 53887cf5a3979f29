"""Jobs of the payment mart: flat payments, the report, dimensions, fact and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vaultline.functions.keys import billing_year
from vaultline.jobs import common
from vaultline.operators import mart
from vaultline.operators.satellites import latest_versions, satellite_changes
from vaultline.operators.staging import packed, unpacked
from vaultline.operators.vault import hub_rows, link_rows
from vaultline.plans import model
from vaultline.plans.live_report import report_change
from vaultline.plans.mart_store import MartStore, dimensions_from_report
from vaultline.plans.payment_vault import PaymentWarehouse
from vaultline.plans.pipeline import warehouse_report
from vaultline.sources.storage import materialize
from vaultline.jobs.vault import with_late_rows


def vault_payments(spark: SparkSession, base_dir: str, every_version: bool = False) -> DataFrame:
    """Linked payments with their billing period and amount, built from every loaded year.

    By default each payment carries its current version; ``every_version``
    carries one row per history row, as the original report joined them.
    """
    if not every_version:
        return mart.current_payments(common.loaded_batch(spark, base_dir), model.LINK_ACCOUNT_PAY, model.SAT_PAY)
    # Three vault tables read the batch; hashing a payment's key again costs less than storing it.
    batch = packed(common.loaded_batch(spark, base_dir))
    payments = mart.payments_with_period(
        link_rows(batch, model.LINK_ACCOUNT_PAY),
        materialize(hub_rows(batch, model.HUB_BILLING_PERIOD), "billing-periods"),
        satellite_changes(batch, model.SAT_PAY),
    )
    return unpacked(payments)


def checked_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded master data with customer hash keys; fails if a customer repeats."""
    loaded = common.loaded_master(spark, base_dir)
    mart.require_unique_customers(loaded)
    return mart.stamp_master_data(loaded)


def reportable(spark: SparkSession, base_dir: str, store: MartStore) -> tuple[DataFrame, DataFrame]:
    """Payments and master data behind the report; ``store`` gets the payments that the report will leave out."""
    master = checked_master(spark, base_dir)
    payments = materialize(vault_payments(spark, base_dir), "payments")
    store.write_quarantine(mart.unreported(payments, master), common.PAYMENT_YEARS[1])
    return payments, master


def denormalize_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per payment with its billing year and the payer's segment."""
    return mart.denormalize(*reportable(spark, base_dir, MartStore(spark, common.work_root(spark, "denormalize"))))


def report_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments that the published report leaves out, with the reason, as the mart's store keeps them."""
    store = MartStore(spark, common.work_root(spark, "quarantine"))
    reportable(spark, base_dir, store)
    return store.read_quarantine(common.PAYMENT_YEARS[1])


def report(spark: SparkSession, base_dir: str, every_version: bool = False) -> DataFrame:
    master = checked_master(spark, base_dir)
    return mart.payment_report(vault_payments(spark, base_dir, every_version), master)


def payment_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """The published report, stored for the run (a re-run overwrites it) and read back sorted."""
    store = MartStore(spark, common.work_root(spark, "report"))
    store.write_report(mart.payment_report(*reportable(spark, base_dir, store)), run_year=common.PAYMENT_YEARS[1])
    return store.read_report(common.PAYMENT_YEARS[1])


def payment_report_every_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report counting every stored version of a payment, as the original join does."""
    return report(spark, base_dir, every_version=True)


def _dimension(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    store = MartStore(spark, common.work_root(spark, f"dim-{name}"))
    store.publish_dimension(name, materialize(report(spark, base_dir), "report"))
    return store.read_dimension(name)


def dim_billing_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing year dimension with stable surrogate ids."""
    return _dimension(spark, base_dir, "billing_year")


def dim_legal_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legal type dimension with stable surrogate ids."""
    return _dimension(spark, base_dir, "legal_type")


def dim_district(spark: SparkSession, base_dir: str) -> DataFrame:
    """District dimension with stable surrogate ids."""
    return _dimension(spark, base_dir, "district")


def dim_billing_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing mode dimension with stable surrogate ids."""
    return _dimension(spark, base_dir, "billing_mode")


def dim_registration_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registration year dimension with stable surrogate ids."""
    return _dimension(spark, base_dir, "registration_year")


def dimension_delta_literal(spark: SparkSession, base_dir: str, through_year: int = 2016) -> DataFrame:
    """District values a mart run adds under the original rule, where NULL never matches."""
    full = materialize(report(spark, base_dir), "report")
    members = mart.dimension_members(full, "district", "district_key")
    stored = mart.dimension_members(full.filter(F.col("year") <= through_year), "district", "district_key")
    return mart.dimension_delta(members, stored, "district_key", null_safe=False)


def assign_surrogate_keys(spark: SparkSession, base_dir: str, through_year: int = 2016) -> DataFrame:
    """Two district runs: report rows up to ``through_year``, then all; the dimension after both."""
    store = MartStore(spark, common.work_root(spark, "surrogate-keys"))
    full = materialize(report(spark, base_dir), "report")
    store.publish_dimension("district", full.filter(F.col("year") <= through_year))
    store.publish_dimension("district", full)
    return store.read_dimension("district")


def build_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact: the report's natural keys replaced by dimension ids; stored by overwrite."""
    store = MartStore(spark, common.work_root(spark, "fact"))
    full = materialize(report(spark, base_dir), "report")
    store.publish(full)
    return store.read_fact()


def build_fact_literal(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fact under the original equality rule: rows with a NULL key match no member."""
    full = materialize(report(spark, base_dir), "report")
    dims = dimensions_from_report(full)
    return mart.build_fact(full, dims, null_safe=False)


def reconcile_fact_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts and totals of flat payments, report and fact, and the quarantined count."""
    master = checked_master(spark, base_dir)
    payments = materialize(vault_payments(spark, base_dir), "payments")
    flat = mart.denormalize(payments, master)
    full = materialize(mart.payment_report(payments, master), "report")
    store = MartStore(spark, common.work_root(spark, "reconcile"))
    store.publish(full)
    fact = store.read_fact()
    _, quarantined = mart.split_valid_periods(payments)
    matched_quarantine = quarantined.join(master.select("user_pk"), "user_pk", "left_semi")

    def total(df: DataFrame, precision: int) -> F.Column:
        return df.agg(F.sum("payment_sum").cast(f"decimal({precision},2)")).scalar()

    def rows(df: DataFrame) -> F.Column:
        return df.agg(F.count(F.lit(1))).scalar()

    # The payments are read once; scalar subqueries add the rest to their row.
    counted = flat.agg(
        F.count(F.lit(1)).alias("payments"), F.sum("payment_sum").cast("decimal(28,2)").alias("payments_total")
    )
    return counted.select(
        "payments",
        "payments_total",
        rows(full).alias("report_rows"),
        total(full, 38).alias("report_total"),
        rows(fact).alias("fact_rows"),
        total(fact, 38).alias("fact_total"),
        rows(matched_quarantine).alias("quarantined"),
    )


def build_payment_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish report, dimensions and fact; return the fact joined back to its members."""
    store = MartStore(spark, common.work_root(spark, "mart"))
    store.publish(mart.payment_report(*reportable(spark, base_dir, store)))
    return store.fact_with_members()


def report_change_after_late_reload(spark: SparkSession, base_dir: str, year: int = 2016) -> DataFrame:
    """Report groups whose totals change when ``year`` is re-run with the late feed."""
    pw = PaymentWarehouse(spark, common.work_root(spark, "late-reload"))
    pw.backfill(common.staging(spark, base_dir), *common.PAYMENT_YEARS)
    master = checked_master(spark, base_dir)
    before = materialize(warehouse_report(pw, master), "report-before")
    pw.load_year(with_late_rows(spark, base_dir), year, report=False)
    after = warehouse_report(pw, master)
    return report_change(before, after)


def payment_report_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report as each yearly mart run 2013 to 2020 published it.

    A run in year R sees the payments loaded up to R at their newest version
    loaded up to R, and the customers registered up to R.  Each history row
    is valid for the runs from its load year until the next version's load
    year.  Payments are summed per customer, billing year and validity span;
    only these sums are expanded to the runs, at most eight.  The 2020 run
    equals ``payment_report``.
    """
    last = common.PAYMENT_YEARS[1]
    spec = model.SAT_PAY
    batch = packed(common.loaded_batch(spark, base_dir))
    history = satellite_changes(batch, spec)
    w = Window.partitionBy(spec.key).orderBy(*spec.history_order())
    spans = history.withColumn("valid_from", F.year("load_date")).withColumn(
        "valid_to", F.coalesce(F.year(F.lead("load_date").over(w)) - 1, F.lit(last))
    )
    valid_from, valid_to = F.col("valid_from"), F.col("valid_to")
    payments = mart.payments_with_period(
        link_rows(batch, model.LINK_ACCOUNT_PAY),
        materialize(hub_rows(batch, model.HUB_BILLING_PERIOD), "billing-periods"),
        spans.where(valid_to >= valid_from),
        carry=("valid_from", "valid_to"),
    )
    valid, _ = mart.split_valid_periods(payments)
    per_customer = valid.groupBy(
        "user_pk", "valid_from", "valid_to", billing_year("billing_period_key").alias("year")
    ).agg(F.sum("sum").alias("payment_sum"))
    per_run = unpacked(per_customer).withColumn("run_year", F.explode(F.sequence(valid_from, valid_to)))
    master = checked_master(spark, base_dir).select(
        "user_pk",
        "legal_type",
        "district",
        "billing_mode",
        F.year("registered_at").cast("int").alias("registration_year"),
        "is_vip",
    )
    joined = per_run.join(master, "user_pk").filter(F.col("registration_year") <= F.col("run_year"))
    return joined.groupBy("run_year", *mart.REPORT_GROUP).agg(
        F.sum("payment_sum").cast("decimal(28,2)").alias("payment_sum")
    ).select(F.col("run_year").cast("int").alias("run_year"), *mart.REPORT_GROUP, "payment_sum")


def report_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report with district subtotals per year, yearly subtotals and a grand total."""
    full = report(spark, base_dir)
    rolled = full.rollup("year", "district").agg(
        F.sum("payment_sum").cast("decimal(38,2)").alias("payment_sum"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(level.alias("level"), "year", "district", "payment_sum")


def _flat_sql(every_version: bool) -> str:
    """DuckDB SQL of the per-payment rows behind the report."""
    from vaultline.jobs.history import SAT_PAY_CHANGES_SQL
    from vaultline.jobs.sqlparts import HASHED_BATCH, hash_key, period_year, valid_period

    versions = (
        "SELECT pay_pk, \"sum\" FROM hist"
        if every_version
        else "SELECT pay_pk, \"sum\" FROM hist QUALIFY row_number() OVER (PARTITION BY pay_pk ORDER BY "
        "load_date DESC, effective_from DESC, payment_hashdif DESC, pay_doc_type DESC NULLS FIRST) = 1"
    )
    return f"""
WITH q AS (
  SELECT *, load_date = min(load_date) OVER (PARTITION BY pay_pk) AS first_seen FROM {HASHED_BATCH}
  WHERE account_key IS NOT NULL AND billing_period_key IS NOT NULL AND user_key IS NOT NULL
    AND (pay_doc_type_key IS NOT NULL OR pay_doc_num_key IS NOT NULL)),
link AS (SELECT pay_pk, min(user_pk) FILTER (WHERE first_seen) AS user_pk,
                any_value(billing_period_key) AS billing_period_key
         FROM q GROUP BY pay_pk),
hist AS ({SAT_PAY_CHANGES_SQL}),
v AS ({versions}),
m AS (SELECT *, {hash_key('CAST(user_id AS VARCHAR)')} AS user_pk FROM mdm_user
      WHERE registered_at >= TIMESTAMP '2010-01-01 00:00:00' AND registered_at < TIMESTAMP '2021-01-01 00:00:00')
SELECT link.pay_pk, m.user_id, link.billing_period_key, {period_year('link.billing_period_key')} AS year,
       m.legal_type, m.district, m.billing_mode, CAST(year(m.registered_at) AS INTEGER) AS registration_year,
       m.is_vip, v."sum" AS payment_sum
FROM link JOIN v USING (pay_pk) JOIN m USING (user_pk)
WHERE coalesce({valid_period('link.billing_period_key')}, false)
"""


def _report_sql(flat: str) -> str:
    return f"""
SELECT year, legal_type, district, billing_mode, registration_year, is_vip,
       CAST(sum(payment_sum) AS DECIMAL(28,2)) AS payment_sum
FROM ({flat}) f GROUP BY ALL
"""


def _dimension_sql(column: str, key: str, report: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {column} ASC NULLS LAST) AS BIGINT) AS id, {column} AS {key}
FROM (SELECT DISTINCT {column} FROM ({report}) r) d
"""


def _quarantine_sql() -> str:
    from vaultline.jobs.sqlparts import HASHED_BATCH, valid_period

    return f"""
WITH p AS (
  SELECT pay_pk, any_value(billing_period_key) AS billing_period_key,
         arg_min(user_id, (load_date, user_pk)) FILTER (WHERE user_key IS NOT NULL) AS user_id,
         max((load_date, effective_from, payment_hashdif, "sum"))[4] AS payment_sum
  FROM {HASHED_BATCH}
  WHERE account_key IS NOT NULL AND billing_period_key IS NOT NULL
    AND (pay_doc_type_key IS NOT NULL OR pay_doc_num_key IS NOT NULL)
  GROUP BY pay_pk)
SELECT * FROM (
  SELECT pay_pk, user_id, billing_period_key, payment_sum,
    CASE WHEN user_id IS NULL THEN 'no_customer'
         WHEN user_id NOT IN (SELECT user_id FROM mdm_user WHERE registered_at >= TIMESTAMP '2010-01-01 00:00:00'
                                AND registered_at < TIMESTAMP '2021-01-01 00:00:00') THEN 'no_master_data'
         WHEN NOT coalesce({valid_period('billing_period_key')}, false) THEN 'bad_billing_period' END AS reason
  FROM p) q
WHERE reason IS NOT NULL
"""


REPORT_QUARANTINE_SQL = _quarantine_sql()
DENORMALIZE_PAYMENTS_SQL = _flat_sql(every_version=False)
PAYMENT_REPORT_SQL = _report_sql(DENORMALIZE_PAYMENTS_SQL)
PAYMENT_REPORT_EVERY_VERSION_SQL = _report_sql(_flat_sql(every_version=True))
DIM_BILLING_YEAR_SQL = _dimension_sql("year", "billing_year_key", PAYMENT_REPORT_SQL)
DIM_LEGAL_TYPE_SQL = _dimension_sql("legal_type", "legal_type_key", PAYMENT_REPORT_SQL)
DIM_DISTRICT_SQL = _dimension_sql("district", "district_key", PAYMENT_REPORT_SQL)
DIM_BILLING_MODE_SQL = _dimension_sql("billing_mode", "billing_mode_key", PAYMENT_REPORT_SQL)
DIM_REGISTRATION_YEAR_SQL = _dimension_sql("registration_year", "registration_year_key", PAYMENT_REPORT_SQL)


def _fact_sql(equal: str) -> str:
    joins = "\n".join(
        f"JOIN ({_dimension_sql(column, f'{name}_key', PAYMENT_REPORT_SQL)}) d_{name} "
        f"ON r.{column} {equal} d_{name}.{name}_key"
        for name, column in mart.DIMENSIONS.items()
    )
    ids = ", ".join(f"d_{name}.id AS {name}_id" for name in mart.DIMENSIONS)
    return f"SELECT {ids}, r.is_vip, r.payment_sum FROM ({PAYMENT_REPORT_SQL}) r\n{joins}"


BUILD_FACT_SQL = _fact_sql("IS NOT DISTINCT FROM")
BUILD_FACT_LITERAL_SQL = _fact_sql("=")

BUILD_PAYMENT_MART_SQL = f"""
SELECT r.year, r.legal_type, r.district, r.billing_mode, r.registration_year, r.is_vip,
       {", ".join(f"d_{name}.id AS {name}_id" for name in mart.DIMENSIONS)}, r.payment_sum
FROM ({PAYMENT_REPORT_SQL}) r
""" + "\n".join(
    f"JOIN ({_dimension_sql(column, f'{name}_key', PAYMENT_REPORT_SQL)}) d_{name} "
    f"ON r.{column} IS NOT DISTINCT FROM d_{name}.{name}_key"
    for name, column in mart.DIMENSIONS.items()
)

DIMENSION_DELTA_LITERAL_SQL = f"""
SELECT DISTINCT district AS district_key FROM ({PAYMENT_REPORT_SQL}) r
WHERE NOT EXISTS (SELECT 1 FROM ({PAYMENT_REPORT_SQL}) s WHERE s.year <= 2016 AND s.district = r.district)
"""

ASSIGN_SURROGATE_KEYS_SQL = f"""
WITH r AS ({PAYMENT_REPORT_SQL}),
first AS (SELECT CAST(row_number() OVER (ORDER BY district ASC NULLS LAST) AS BIGINT) AS id, district
          FROM (SELECT DISTINCT district FROM r WHERE year <= 2016) d),
second AS (SELECT (SELECT coalesce(max(id), 0) FROM first)
                  + CAST(row_number() OVER (ORDER BY district ASC NULLS LAST) AS BIGINT) AS id, district
           FROM (SELECT DISTINCT district FROM r
                 WHERE district NOT IN (SELECT district FROM first WHERE district IS NOT NULL)
                   AND NOT (district IS NULL AND EXISTS (SELECT 1 FROM first WHERE district IS NULL))) d)
SELECT id, district AS district_key FROM first UNION ALL SELECT id, district FROM second
"""

REPORT_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping(year, district) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       year, district, CAST(sum(payment_sum) AS DECIMAL(38,2)) AS payment_sum
FROM ({PAYMENT_REPORT_SQL}) r
GROUP BY ROLLUP (year, district)
"""


def _by_run_sql() -> str:
    from vaultline.jobs.history import SAT_PAY_CHANGES_SQL
    from vaultline.jobs.sqlparts import HASHED_BATCH, hash_key, period_year, valid_period

    return f"""
WITH q AS (
  SELECT *, load_date = min(load_date) OVER (PARTITION BY pay_pk) AS first_seen FROM {HASHED_BATCH}
  WHERE account_key IS NOT NULL AND billing_period_key IS NOT NULL AND user_key IS NOT NULL
    AND (pay_doc_type_key IS NOT NULL OR pay_doc_num_key IS NOT NULL)),
link AS (SELECT pay_pk, min(user_pk) FILTER (WHERE first_seen) AS user_pk,
                any_value(billing_period_key) AS billing_period_key
         FROM q GROUP BY pay_pk),
hist AS ({SAT_PAY_CHANGES_SQL}),
runs AS (SELECT r.run_year, h.pay_pk, h."sum"
         FROM hist h, range(2013, 2021) r(run_year)
         WHERE h.load_date <= make_timestamp(CAST(r.run_year AS BIGINT), 1, 1, 0, 0, 0)
         QUALIFY row_number() OVER (PARTITION BY r.run_year, h.pay_pk ORDER BY h.load_date DESC,
                 h.effective_from DESC, h.payment_hashdif DESC, h.pay_doc_type DESC NULLS FIRST) = 1),
m AS (SELECT *, {hash_key('CAST(user_id AS VARCHAR)')} AS user_pk FROM mdm_user
      WHERE registered_at >= TIMESTAMP '2010-01-01 00:00:00' AND registered_at < TIMESTAMP '2021-01-01 00:00:00')
SELECT CAST(runs.run_year AS INTEGER) AS run_year, {period_year('link.billing_period_key')} AS year,
       m.legal_type, m.district, m.billing_mode, CAST(year(m.registered_at) AS INTEGER) AS registration_year,
       m.is_vip, CAST(sum(runs."sum") AS DECIMAL(28,2)) AS payment_sum
FROM link JOIN runs USING (pay_pk) JOIN m USING (user_pk)
WHERE coalesce({valid_period('link.billing_period_key')}, false) AND year(m.registered_at) <= runs.run_year
GROUP BY ALL
"""


PAYMENT_REPORT_BY_RUN_SQL = _by_run_sql()
