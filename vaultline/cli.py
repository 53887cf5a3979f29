"""Command-line entry points for scheduled runs.

A scheduler calls one command per run, with the run year as its only
parameter; the input and warehouse folders come from the Spark settings
``spark.vaultline.input_dir`` and ``spark.vaultline.warehouse_dir`` (for
example ``spark-submit --conf spark.vaultline.input_dir=... -m vaultline
load-year 2016``).

Commands:

``load-year YEAR``
    The yearly payment-vault run.  Finishes any earlier run that stopped
    midway first, so a failed run is recovered by the next call.
``backfill FIRST LAST``
    Load many payment years in one job.
``resume``
    Finish every run that started but did not finish.
``load-master-year YEAR``
    The yearly master-data run.
``publish-mart YEAR``
    Build the report from the stored vault and master data, append new
    dimension members and overwrite the fact.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from vaultline.plans.mart_store import MartStore
from vaultline.plans.master_data import MasterDataStore
from vaultline.plans.payment_vault import PaymentWarehouse
from vaultline.plans.pipeline import publish
from vaultline.sources.tables import read_master, read_staging


def _folders(spark: SparkSession) -> tuple[str, str]:
    input_dir = spark.conf.get("spark.vaultline.input_dir", None)
    warehouse_dir = spark.conf.get("spark.vaultline.warehouse_dir", None)
    if not input_dir or not warehouse_dir:
        raise SystemExit("set spark.vaultline.input_dir and spark.vaultline.warehouse_dir")
    return input_dir, warehouse_dir.rstrip("/")


def run(argv: list[str], spark: SparkSession) -> dict:
    parser = argparse.ArgumentParser(prog="vaultline")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("load-year").add_argument("year", type=int)
    backfill = commands.add_parser("backfill")
    backfill.add_argument("first", type=int)
    backfill.add_argument("last", type=int)
    commands.add_parser("resume")
    commands.add_parser("load-master-year").add_argument("year", type=int)
    commands.add_parser("publish-mart").add_argument("year", type=int)
    args = parser.parse_args(argv)

    input_dir, warehouse_dir = _folders(spark)
    vault = PaymentWarehouse(spark, f"{warehouse_dir}/vault")
    if args.command == "load-year":
        vault.resume(read_staging(spark, input_dir))
        return vault.load_year(read_staging(spark, input_dir), args.year)
    if args.command == "backfill":
        vault.backfill(read_staging(spark, input_dir), args.first, args.last)
        return vault.counts()
    if args.command == "resume":
        return {"resumed": vault.resume(read_staging(spark, input_dir))}
    master_store = MasterDataStore(spark, f"{warehouse_dir}/master")
    if args.command == "load-master-year":
        master_store.load_year(read_master(spark, input_dir), args.year)
        return {"ods_mdm_hashed": master_store.read_stamped().count()}
    stamped = master_store.read_stamped()
    store = MartStore(spark, f"{warehouse_dir}/mart")
    publish(store, vault, stamped, args.year)
    return {"fact_rows": store.read_fact().count()}


def main() -> None:
    spark = SparkSession.builder.appName("vaultline").getOrCreate()
    print(run(sys.argv[1:], spark))


if __name__ == "__main__":
    main()
