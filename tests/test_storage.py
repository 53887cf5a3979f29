"""How much the warehouse moves and stores for its hashes."""

import datetime as dt

from pyspark.sql import functions as F

from vaultline.jobs import common
from vaultline.operators.satellites import change_rows, satellite_changes
from vaultline.operators.staging import HASHES, packed, unpacked
from vaultline.plans.model import SAT_PAY
from vaultline.sources.storage import materialize


def test_packed_hashes_come_back_as_they_were(spark, small):
    batch = common.loaded_batch(spark, small)
    assert {kind for name, kind in packed(batch).dtypes if name in HASHES} == {"binary"}
    again = unpacked(packed(packed(batch)))
    assert again.dtypes == batch.dtypes and again.exceptAll(batch).isEmpty() and batch.exceptAll(again).isEmpty()


def test_stored_hashes_take_little_more_than_half_of_their_digits(spark):
    hashes = spark.range(50_000).select(F.md5(F.col("id").cast("string")).alias("pay_pk"))
    files = materialize(hashes, "hashes").inputFiles()
    stored = spark.read.format("binaryFile").load(files).agg(F.sum("length")).first()[0]
    assert stored < 50_000 * 32 * 0.7


def test_history_shuffles_its_rows_once(spark, small, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        satellite_changes(common.loaded_batch(spark, small), SAT_PAY).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in capsys.readouterr().out.splitlines() if line.startswith("Arguments: hashpartitioning")]
    # All rows of a payment are put in order where the first shuffle brings them.
    assert len(shuffles) == 1, shuffles


def test_changes_without_a_date_follow_one_another(spark):
    """Made-up rows: an equal moment without a validity date counts once."""
    row = ("p", "h", 1, "a", None, None, None, dt.datetime(2015, 1, 1), "s")
    rows = spark.createDataFrame([row, row], "pay_pk string, payment_hashdif string, pay_doc_num long, pay_doc_type string, pay_date date, sum decimal(18,2), effective_from date, load_date timestamp_ntz, record_source string")
    assert [tuple(r) for r in change_rows(rows, SAT_PAY).collect()] == [row]
    assert change_rows(rows, SAT_PAY, rows).count() == 0
