"""The payment mart: flatten the vault, aggregate, and publish a star schema.

Scale notes
    * Payments are joined to master data on ``user_pk``.  One customer can own
      a third of all payments, so the report first sums payments per
      (customer, billing year) with map-side combining, and only that small
      result meets master data.  The per-payment flat view relies on adaptive
      skew-join splitting for the same join.
    * Dimensions hold the distinct values of low-cardinality report columns.
      Their joins carry no hints; Spark broadcasts those it measures as small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions.keys import billing_year, hash_key, load_date_of, number_key, valid_billing_period
from vaultline.operators.satellites import SatelliteSpec
from vaultline.operators.staging import hash_diff_columns, hash_key_columns, packed, unpacked
from vaultline.operators.vault import LinkSpec
from vaultline.sources.storage import materialize

REPORT_KEYS = ["year", "legal_type", "district", "billing_mode", "registration_year"]
REPORT_GROUP = REPORT_KEYS + ["is_vip"]

# Dimension name -> the report column it encodes.
DIMENSIONS = {
    "billing_year": "year",
    "legal_type": "legal_type",
    "district": "district",
    "billing_mode": "billing_mode",
    "registration_year": "registration_year",
}



class RepeatedMasterData(ValueError):
    """Master data names a customer more than once; joining it would multiply payments."""


def stamp_master_data(master: DataFrame, load_dt: Column | None = None) -> DataFrame:
    """Master data with ``user_pk`` (hash of the customer id as text) and ``load_dt``.

    ``load_dt`` defaults to 1 January of the registration year, the logical
    time of the yearly run that loads the row.
    """
    stamp = load_dt if load_dt is not None else load_date_of("registered_at")
    return master.select(
        "*",
        hash_key(number_key("user_id")).alias("user_pk"),
        stamp.alias("load_dt"),
    )


def repeated_customers(master: DataFrame) -> DataFrame:
    """Customers that occur in two or more master-data rows, with their row count."""
    return (
        master.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )


def require_unique_customers(master: DataFrame) -> None:
    """Fail before anything is written if master data repeats a customer."""
    dup = repeated_customers(master).limit(1).collect()
    if dup:
        raise RepeatedMasterData(
            f"master data repeats user_id {dup[0]['user_id']} ({dup[0]['rows']} rows)"
        )


def payments_with_period(
    link_pay: DataFrame,
    hub_billing_period: DataFrame,
    versions: DataFrame,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Each linked payment with its billing period key and the amount of ``versions``.

    ``versions`` is one or more satellite rows per ``pay_pk``; passing every
    history row reproduces the original report's double counting.  ``carry``
    names further columns of ``versions`` to keep.  Pass the billing period hub
    as a stored table: Spark then knows that it is small and broadcasts it,
    instead of dealing all payments out by a hundred periods.
    """
    periods = hub_billing_period.select("billing_period_pk", "billing_period_key")
    return (
        link_pay.select("pay_pk", *[c for c in ("user_pk",) if c in link_pay.columns], "billing_period_pk")
        .join(versions.select("pay_pk", "sum", *carry), "pay_pk")
        .join(periods, "billing_period_pk")
    )


def payment_rows(batch: DataFrame, link: LinkSpec, satellite: SatelliteSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """The rows of each payment together, with its payer (NULL if none is known) and what its satellite compares.

    Payments are shuffled once, without the hashes that follow from their other
    columns.  ``carry`` names further parts of the payment's key to keep.
    """
    # The billing period is part of the payment's key, so it doesn't split its rows.
    keys = [satellite.key, "billing_period_key", *carry]
    rows = batch.filter(satellite.qualifies()).select(
        *keys, "load_date", "effective_from", "sum", F.when(link.qualifies(), F.col("user_key")).alias("user_key")
    )
    moved = rows.repartition(*keys).withColumn("pay_date", F.col("effective_from"))
    kinds, hashes = dict(batch.dtypes), hash_key_columns() | hash_diff_columns()
    user_pk, value = ((F.unhex(hashes[c]) if kinds[c] == "binary" else hashes[c]).alias(c) for c in ("user_pk", satellite.hashdiff))
    payer = F.when(F.col("user_key").isNotNull(), F.struct("load_date", user_pk, "user_key")).alias("payer")
    return moved.select(*keys, "load_date", "effective_from", value, "sum", payer)


def payment_facts(batch: DataFrame, link: LinkSpec, satellite: SatelliteSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """Each payment of a hashed batch with its first payer, NULL if none is known, and its newest amount.

    One aggregate per payment finds what its link and the newest row of its
    satellite hold.  ``carry`` names further parts of the payment's key to keep.
    """
    newest = F.struct("load_date", "effective_from", satellite.hashdiff, "sum")
    rows = payment_rows(batch, link, satellite, carry).groupBy(satellite.key, "billing_period_key", *carry)
    return rows.agg(F.min("payer").alias("payer"), F.max(newest).alias("newest"))


def current_payments(batch: DataFrame, link: LinkSpec, satellite: SatelliteSpec, carry: tuple[str, ...] = ()) -> DataFrame:
    """The facts of each payment as columns: payer, billing period, payment date and current amount."""
    facts = payment_facts(packed(batch), link, satellite, carry)
    pay_date = F.col("newest.effective_from").alias("pay_date")
    return unpacked(facts.select(satellite.key, "payer.user_pk", "payer.user_key", "billing_period_key", pay_date, "newest.sum", *carry))


def segments(master: DataFrame) -> DataFrame:
    """The customer columns that the report groups by."""
    year = F.year("registered_at").cast("int").alias("registration_year")
    return master.select("user_pk", "legal_type", "district", "billing_mode", year, "is_vip")


def with_reason(payments: DataFrame, master: DataFrame) -> DataFrame:
    """Payments with the first reason for which the report leaves them out, NULL for those it has."""
    known = master.select("user_pk", F.lit(True).alias("_known"))
    reason = (
        F.when(F.col("user_pk").isNull(), "no_customer")
        .when(F.col("_known").isNull(), "no_master_data")
        .when(~valid_billing_period("billing_period_key"), "bad_billing_period")
    )
    return payments.join(known, "user_pk", "left").withColumn("reason", reason).drop("_known")


def unreported(payments: DataFrame, master: DataFrame) -> DataFrame:
    """Payments that the report leaves out, with the first reason that applies."""
    return with_reason(payments, master).where("reason is not null")


def split_valid_periods(payments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(payments with a valid billing period, quarantined payments)."""
    ok = valid_billing_period("billing_period_key")
    return payments.filter(ok), payments.filter(~ok)


def denormalize(payments: DataFrame, master: DataFrame) -> DataFrame:
    """One row per payment with its billing year and the payer's segment."""
    valid, _ = split_valid_periods(payments)
    segment = master.select(
        "user_pk",
        "user_id",
        "legal_type",
        "district",
        "billing_mode",
        F.year("registered_at").cast("int").alias("registration_year"),
        "is_vip",
    )
    return valid.join(segment, "user_pk").select(
        "pay_pk",
        "user_id",
        "billing_period_key",
        billing_year("billing_period_key").alias("year"),
        "legal_type",
        "district",
        "billing_mode",
        "registration_year",
        "is_vip",
        F.col("sum").alias("payment_sum"),
    )


def payment_report(payments: DataFrame, master: DataFrame) -> DataFrame:
    """Sum of payments per billing year and customer segment, NULLs forming groups.

    Payments are summed per (customer, billing year) before the join to
    master data, so a hot customer is combined map-side instead of landing in
    one join task.  Sorted by the six columns ascending, NULLs last.
    """
    valid, _ = split_valid_periods(payments)
    per_customer = valid.groupBy("user_pk", billing_year("billing_period_key").alias("year")).agg(
        F.sum("sum").alias("payment_sum")
    )
    report = (
        per_customer.join(segments(master), "user_pk")
        .groupBy(*REPORT_GROUP)
        .agg(F.sum("payment_sum").cast("decimal(28,2)").alias("payment_sum"))
    )
    return report.orderBy(*[F.col(c).asc_nulls_last() for c in REPORT_GROUP])


def dimension_members(report: DataFrame, column: str, key_name: str) -> DataFrame:
    """Distinct values of one report column, NULL included, named ``key_name``."""
    return report.select(F.col(column).alias(key_name)).distinct()


def dimension_delta(
    members: DataFrame, dim: DataFrame, key_name: str, null_safe: bool = True
) -> DataFrame:
    """Members the dimension lacks.

    ``null_safe=False`` is the original equality rule: NULL equals nothing,
    so a NULL member is reported as new on every run.
    """
    stored = dim.select(F.col(key_name).alias("_member"))
    if null_safe:
        cond = F.col(key_name).eqNullSafe(F.col("_member"))
    else:
        cond = F.col(key_name) == F.col("_member")
    return members.join(stored, cond, "left_anti")


def assign_surrogate_keys(new_members: DataFrame, dim: DataFrame, key_name: str) -> DataFrame:
    """Give new members ids after the largest issued id, in value order with NULL last.

    Ids already issued never change.
    """
    base = dim.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long")).scalar()
    return number_members(new_members, key_name, base)


def number_members(members: DataFrame, key_name: str, base: Column | int = 0) -> DataFrame:
    """Number distinct members ``base + 1 ..`` in value order, NULL last.

    Members are range-partitioned in value order and stored once.  They are
    numbered within each partition and shifted by the member count of the
    partitions before it.
    """
    order = F.col(key_name).asc_nulls_last()
    base_col = base if isinstance(base, Column) else F.lit(int(base))
    ranged = materialize(members.repartitionByRange(order).withColumn("_part", F.spark_partition_id()), "members")
    local = ranged.withColumn("_n", F.row_number().over(Window.partitionBy("_part").orderBy(order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"),
    )
    return local.join(offsets, "_part").select(
        (base_col + F.col("_offset") + F.col("_n")).cast("long").alias("id"), key_name
    )


def build_fact(
    report: DataFrame, dims: dict[str, DataFrame], null_safe: bool = True
) -> DataFrame:
    """Swap the report's five natural keys for dimension ids; carry ``is_vip`` and the amount.

    ``null_safe=False`` reproduces the original equality rule, under which
    report rows with a NULL key match no member and drop out.
    """
    fact = report
    for name, column in DIMENSIONS.items():
        key_name = f"{name}_key"
        dim = dims[name].select(F.col("id").alias(f"{name}_id"), F.col(key_name))
        if null_safe:
            cond = F.col(column).eqNullSafe(F.col(key_name))
        else:
            cond = F.col(column) == F.col(key_name)
        fact = fact.join(dim, cond, "inner").drop(key_name)
    return fact.select(*[f"{n}_id" for n in DIMENSIONS], "is_vip", "payment_sum")
