"""Scheduled runs through the command-line entry point."""

from vaultline.cli import run
from vaultline.jobs import mart as mart_jobs
from vaultline.sources.storage import new_work_root


def test_yearly_commands_build_the_published_report(spark, small):
    spark.conf.set("spark.vaultline.input_dir", small)
    spark.conf.set("spark.vaultline.warehouse_dir", new_work_root(spark, "cli"))
    try:
        run(["backfill", "2013", "2019"], spark)
        gained = run(["load-year", "2020"], spark)
        assert gained["ods_payment"] > 0
        assert all(v == 0 for k, v in run(["load-year", "2020"], spark).items() if not k.startswith("ods_"))
        for year in range(2010, 2021):
            run(["load-master-year", str(year)], spark)
        assert run(["publish-mart", "2020"], spark)["fact_rows"] == mart_jobs.payment_report(spark, small).count()
    finally:
        spark.conf.unset("spark.vaultline.input_dir")
        spark.conf.unset("spark.vaultline.warehouse_dir")


def test_the_next_yearly_call_finishes_a_run_that_stopped(spark, small):
    from pyspark.sql import functions as F

    from vaultline.plans.payment_vault import ODS, PaymentWarehouse

    warehouse = new_work_root(spark, "cli-resume")
    spark.conf.set("spark.vaultline.input_dir", small)
    spark.conf.set("spark.vaultline.warehouse_dir", warehouse)
    try:
        run(["backfill", "2013", "2015"], spark)
        vault = PaymentWarehouse(spark, f"{warehouse}/vault")
        # A 2016 run that died after writing its operational slice.
        vault.store.begin([2016]).replace(vault.table(ODS), vault.read(ODS).limit(0), [2016])
        assert run(["resume"], spark) == {"resumed": [2016]}
        assert vault.incomplete_years() == []
        assert vault.read(ODS).filter(F.col("period_year") == 2016).count() > 0
    finally:
        spark.conf.unset("spark.vaultline.input_dir")
        spark.conf.unset("spark.vaultline.warehouse_dir")
