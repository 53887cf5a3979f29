"""Declared schemas of the warehouse inputs and schema-checked readers.

Inputs are always read with their declared schema, so a scan never infers
types from data and Catalyst can prune columns and push filters into Parquet.
A file whose footer schema disagrees with the declaration is rejected before
any row is read.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAYMENT_COLUMNS = [
    "user_id",
    "pay_doc_type",
    "pay_doc_num",
    "account",
    "phone",
    "billing_period",
    "pay_date",
    "sum",
]

STG_PAYMENT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("pay_doc_type", T.StringType()),
        T.StructField("pay_doc_num", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("billing_period", T.StringType()),
        T.StructField("pay_date", T.DateType()),
        T.StructField("sum", T.DecimalType(18, 2)),
    ]
)

STG_PAYMENT_LATE_SCHEMA = T.StructType(
    STG_PAYMENT_SCHEMA.fields + [T.StructField("received_at", T.TimestampNTZType())]
)

MDM_USER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("legal_type", T.StringType()),
        T.StructField("district", T.StringType()),
        T.StructField("billing_mode", T.StringType()),
        T.StructField("registered_at", T.TimestampNTZType()),
        T.StructField("is_vip", T.BooleanType()),
    ]
)

SCHEMAS = {
    "stg_payment": STG_PAYMENT_SCHEMA,
    "stg_payment_late": STG_PAYMENT_LATE_SCHEMA,
    "mdm_user": MDM_USER_SCHEMA,
}


class SchemaMismatch(ValueError):
    """Raised when an input file does not carry its declared schema."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name.lower(), f.dataType.simpleString()) for f in schema.fields]


def read_declared(spark: SparkSession, path: str, schema: T.StructType, check: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; reject files whose columns or types differ.

    The check merges the footers of all files, never reading rows: a column
    of another type or beyond the declared ones fails, in whichever file it is.
    """
    if check:
        try:
            found = spark.read.option("mergeSchema", True).parquet(path).schema
        except (PySparkException, Py4JJavaError) as exc:
            if "CANNOT_MERGE" not in str(exc):
                raise
            raise SchemaMismatch(f"{path}: its files differ in the type of a column") from exc
        if sorted(_shape(found)) != sorted(_shape(schema)):
            raise SchemaMismatch(
                f"{path}: expected {schema.simpleString()}, found {found.simpleString()}"
            )
    return spark.read.schema(schema).parquet(path)


def read_input(spark: SparkSession, base_dir: str, name: str, check: bool = True) -> DataFrame:
    """Read one of the named warehouse inputs from ``base_dir``."""
    return read_declared(spark, table_path(base_dir, name), SCHEMAS[name], check)


def read_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "stg_payment")


def read_late(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "stg_payment_late")


def read_master(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_input(spark, base_dir, "mdm_user")
