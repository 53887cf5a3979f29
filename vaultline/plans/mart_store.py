"""The stored payment mart: report per run, append-only dimensions, overwritten fact.

``publish(report)`` runs the mart steps in order: store the report for the
run (overwriting a re-run), append new members to the five dimensions, then
overwrite the fact.  Dimension ids are never reissued, so re-running changes
no id and no total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.operators import mart
from vaultline.plans.layers import run_layer
from vaultline.sources.storage import Warehouse

REPORT = "payment_report"
FACT = "payment_fact"
QUARANTINE = "quarantined_payments"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("legal_type", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("billing_mode", T.StringType()),
        T.StructField("registration_year", T.IntegerType()),
        T.StructField("is_vip", T.BooleanType()),
        T.StructField("payment_sum", T.DecimalType(28, 2)),
        T.StructField("run_year", T.IntegerType()),
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("pay_pk", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("billing_period_key", T.StringType()),
        T.StructField("payment_sum", T.DecimalType(18, 2)),
        T.StructField("reason", T.StringType()),
        T.StructField("run_year", T.IntegerType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [T.StructField(f"{n}_id", T.LongType()) for n in mart.DIMENSIONS]
    + [T.StructField("is_vip", T.BooleanType()), T.StructField("payment_sum", T.DecimalType(28, 2))]
)

_KEY_TYPES = {"billing_year": T.IntegerType(), "registration_year": T.IntegerType()}


def dimension_schema(name: str) -> T.StructType:
    return T.StructType(
        [T.StructField("id", T.LongType()), T.StructField(f"{name}_key", _KEY_TYPES.get(name, T.StringType()))]
    )


def dimensions_from_report(report: DataFrame) -> dict[str, DataFrame]:
    """The five dimensions of a report built from scratch (ids 1..n, value order, NULL last)."""
    return {
        name: mart.number_members(mart.dimension_members(report, column, f"{name}_key"), f"{name}_key")
        for name, column in mart.DIMENSIONS.items()
    }


class MartStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.wh = Warehouse(spark, root)

    # report
    def write_report(self, report: DataFrame, run_year: int) -> None:
        rows = report.withColumn("run_year", F.lit(int(run_year)))
        self.wh.replace_slices(REPORT, rows, "run_year", [run_year])

    def read_report(self, run_year: int) -> DataFrame:
        stored = self.wh.read(REPORT, REPORT_SCHEMA).filter(F.col("run_year") == run_year).drop("run_year")
        return stored.orderBy(*[F.col(c).asc_nulls_last() for c in mart.REPORT_GROUP])

    # payments the report leaves out
    def write_quarantine(self, left_out: DataFrame, run_year: int) -> None:
        """Store unreported payments with their reasons; a re-run replaces them."""
        rows = left_out.select(
            "pay_pk",
            F.col("user_key").cast("long").alias("user_id"),
            "billing_period_key",
            F.col("sum").cast("decimal(18,2)").alias("payment_sum"),
            "reason",
            F.lit(int(run_year)).alias("run_year"),
        )
        self.wh.replace_slices(QUARANTINE, rows, "run_year", [run_year])

    def read_quarantine(self, run_year: int) -> DataFrame:
        return self.wh.read(QUARANTINE, QUARANTINE_SCHEMA).filter(F.col("run_year") == run_year).drop("run_year")

    # dimensions
    def read_dimension(self, name: str) -> DataFrame:
        return self.wh.read(f"dim_{name}", dimension_schema(name))

    def publish_dimension(self, name: str, report: DataFrame) -> None:
        """Append the report's new members of one dimension, numbered after the issued ids."""
        key = f"{name}_key"
        stored = self.read_dimension(name)
        members = mart.dimension_members(report, mart.DIMENSIONS[name], key)
        new = mart.dimension_delta(members, stored, key, null_safe=True)
        # The ids depend on the stored table being appended to; materialise first.
        numbered = mart.assign_surrogate_keys(new, stored, key).checkpoint()
        self.wh.append(f"dim_{name}", numbered)

    # fact
    def read_fact(self) -> DataFrame:
        return self.wh.read(FACT, FACT_SCHEMA)

    def publish(self, report: DataFrame, run_year: int = 2020) -> None:
        self.write_report(report, run_year)
        stored_report = self.read_report(run_year)
        run_layer([lambda n=n: self.publish_dimension(n, stored_report) for n in mart.DIMENSIONS])
        dims = {name: self.read_dimension(name) for name in mart.DIMENSIONS}
        self.wh.overwrite(FACT, mart.build_fact(stored_report, dims, null_safe=True))

    def fact_with_members(self) -> DataFrame:
        """The fact joined back to the natural keys of its five dimensions."""
        fact = self.read_fact()
        dims = {name: self.read_dimension(name) for name in mart.DIMENSIONS}
        for name in mart.DIMENSIONS:
            dim = dims[name].select(
                F.col("id").alias(f"{name}_id"), F.col(f"{name}_key").alias(mart.DIMENSIONS[name])
            )
            fact = fact.join(dim, f"{name}_id")
        return fact.select(
            *mart.REPORT_GROUP, *[f"{n}_id" for n in mart.DIMENSIONS], "payment_sum"
        )
