"""What becomes of staged payments on their way to the report, and repairs of those that it leaves out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_key
from vaultline.operators.mart import payment_rows, with_reason
from vaultline.operators.satellites import SatelliteSpec
from vaultline.operators.staging import packed, unpacked
from vaultline.operators.vault import LinkSpec
from vaultline.sources.storage import materialize

#: Parts of a payment's key besides its billing period.
DOCUMENT = ("account_key", "pay_doc_type_key", "pay_doc_num_key")
MONTH_FIRST = r"^(0[1-9]|1[0-2])\.[0-9]{4}\z"


def tally(rows: DataFrame, *by: Column | str) -> DataFrame:
    """Rows, how many have an amount, and the total of these."""
    total = F.coalesce(F.sum("sum"), F.lit(0)).cast("decimal(28,2)").alias("total")
    return rows.groupBy(*by).agg(F.count("*").alias("rows"), F.count("sum").alias("amounts"), total)


def payment_outcomes(batch: DataFrame, master: DataFrame, link: LinkSpec, satellite: SatelliteSpec) -> DataFrame:
    """Rows, amounts and total of a hashed batch by outcome: no_key, superseded, repeat, a reason or reported.

    Of each payment's rows, one of the current version counts, and the report
    has it or leaves it out for a reason.  Rows are dealt out by payment once,
    and combined there by version, then by payment.  Customers and billing
    periods are combined map-side first, so a busy customer fills no task.
    """
    version = ["load_date", "effective_from", satellite.hashdiff, "sum"]
    versions = payment_rows(packed(batch), link, satellite).groupBy(satellite.key, "billing_period_key", *version)
    versions = versions.agg(F.count("*").alias("rows"), F.min("payer").alias("payer"))
    payments = versions.groupBy(satellite.key, "billing_period_key").agg(
        F.min("payer").alias("payer"),
        F.max(F.struct(*version, "rows")).alias("newest"),
        F.sum("rows").alias("rows"),
        F.sum(F.expr("if(sum is null, 0, rows)")).alias("amounts"),
        F.coalesce(F.sum(F.expr("sum * rows")), F.lit(0)).alias("total"),
    )
    payments = materialize(payments.select("payer.user_pk", "billing_period_key", "newest.sum", F.col("newest.rows").alias("current"), "rows", "amounts", "total"), "outcomes")

    has, amount = "if(sum is null, 0, 1)", "coalesce(sum, 0)"
    spare = payments.selectExpr(
        f"""stack(2,
            'superseded', rows - current, amounts - current * {has}, total - current * {amount},
            'repeat', current - 1, (current - 1) * {has}, (current - 1) * {amount}) as (outcome, rows, amounts, total)"""
    ).where("rows > 0")
    spare = spare.groupBy("outcome").agg(*[F.sum(c).alias(c) for c in ("rows", "amounts", "total")])
    counted = with_reason(unpacked(tally(payments.select("user_pk", "billing_period_key", "sum"), "user_pk", "billing_period_key")), master)
    counted = counted.select(F.coalesce("reason", F.lit("reported")).alias("outcome"), "rows", "amounts", "total")
    return tally(batch.where(~satellite.qualifies()), F.lit("no_key").alias("outcome")).unionByName(spare).unionByName(counted)


def sole_payers(batch: DataFrame, link: LinkSpec) -> DataFrame:
    """Accounts that only one customer has ever paid into, with that customer, from the rows of a customer-account link."""
    paid = batch.where(link.qualifies()).groupBy("account_key").agg(F.min("user_key").alias("sole_payer"), F.max("user_key").alias("_last"))
    return paid.where("sole_payer = _last").drop("_last")


def repaired(left_out: DataFrame, payments: DataFrame, payers: DataFrame, master: DataFrame) -> DataFrame:
    """Those payments that the report left out and would have once repaired; ``repair`` says what was mended.

    A payment without a customer gets the only customer of its account.  A
    billing period written ``MM.YYYY`` becomes ``YYYY-MM``, unless ``payments``
    has another one of the same account and document for that month.  The
    payment's key stays as it is.  ``left_out`` has the columns of ``payments``,
    with the parts of the payment's key, and a reason.
    """
    year, month = F.substring("billing_period_key", 4, 4), F.substring("billing_period_key", 1, 2)
    evident = F.when(F.col("billing_period_key").rlike(MONTH_FIRST), F.concat(year, F.lit("-"), month))
    rows = left_out.withColumn("_period", evident)
    spellings = [hash_key(*DOCUMENT, p) for p in (F.col("_period"), F.concat(year, F.lit("-"), month.cast("int").cast("string")))]
    others = rows.where("_period is not null").select("pay_pk", F.explode(F.array(*spellings)).alias("_other"))
    taken = others.join(payments.select(F.col("pay_pk").alias("_other")), "_other").select("pay_pk", F.lit(True).alias("_taken")).distinct()

    rows = rows.join(taken, "pay_pk", "left").join(payers, "account_key", "left")
    rows = rows.withColumn("_period", F.expr("if(_taken, null, _period)")).withColumn("_payer", F.expr("if(reason = 'no_customer', sole_payer, null)"))
    repair = F.expr("case when _payer is null then if(_period is null, null, 'billing_period') when _period is null then 'customer' else 'both' end")
    mended = rows.withColumn("repair", repair).where("repair is not null")
    mended = mended.withColumn("user_key", F.coalesce("_payer", "user_key")).withColumn("billing_period_key", F.coalesce("_period", "billing_period_key"))
    mended = mended.withColumn("user_pk", hash_key("user_key")).select(*payments.columns, "repair")
    return with_reason(mended, master).where("reason is null").drop("reason")
