"""Inputs shared by the jobs: the loaded payment years and the hashed history.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds the input
tables as ``<name>.parquet``.  The scheduled warehouse loads payments of 2013
to 2020 and master data registered in 2010 to 2020.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.periods import select_years
from vaultline.operators.satellites import SatelliteSpec, satellite_changes
from vaultline.operators.staging import hash_payment_batch, packed, unpacked
from vaultline.sources.storage import new_work_root
from vaultline.sources.tables import PAYMENT_COLUMNS, read_late, read_master, read_staging

PAYMENT_YEARS = (2013, 2020)
MASTER_YEARS = (2010, 2020)


def staging(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_staging(spark, base_dir)


def late_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_late(spark, base_dir)


def master(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_master(spark, base_dir)


def loaded_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging rows the scheduled runs load: payment dates in 2013 to 2020."""
    return select_years(staging(spark, base_dir), "pay_date", *PAYMENT_YEARS)


def loaded_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hashed batch of every loaded year, each row stamped with its run's load time."""
    return hash_payment_batch(loaded_payments(spark, base_dir))


def loaded_master(spark: SparkSession, base_dir: str) -> DataFrame:
    """Master data the scheduled runs load: registrations in 2010 to 2020."""
    return select_years(master(spark, base_dir), "registered_at", *MASTER_YEARS)


def history(spark: SparkSession, base_dir: str, spec: SatelliteSpec) -> DataFrame:
    """A satellite's full history over every loaded year (repeatable rule, one pass)."""
    return unpacked(packed_history(spark, base_dir, spec))


def packed_history(spark: SparkSession, base_dir: str, spec: SatelliteSpec) -> DataFrame:
    """``history`` with its hashes as bytes, in the partitions in which Spark put its rows in order."""
    return satellite_changes(packed(loaded_batch(spark, base_dir)), spec)


def distinct_payments(df: DataFrame) -> DataFrame:
    """Staged payments with exact repeats counted once."""
    return df.select(*PAYMENT_COLUMNS).distinct()


def work_root(spark: SparkSession, label: str) -> str:
    return new_work_root(spark, label)


def year_col(c: str) -> F.Column:
    return F.year(F.col(c)).cast("int")
