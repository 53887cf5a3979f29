import pytest
from pyspark.sql import functions as F

from vaultline.operators import mart
from vaultline.plans.mart_store import MartStore


def test_new_members_get_ids_after_existing_ones(spark):
    dim = spark.createDataFrame([(1, "north")], "id long, district_key string")
    members = spark.createDataFrame([("west",), ("east",), ("north",)], "district_key string")
    new = mart.dimension_delta(members, dim, "district_key")
    ids = {r.district_key: r.id for r in mart.assign_surrogate_keys(new, dim, "district_key").collect()}
    assert ids == {"east": 2, "west": 3}


def test_null_member_matches_itself_only_under_the_null_safe_rule(spark):
    dim = spark.createDataFrame([(1, None)], "id long, district_key string")
    members = spark.createDataFrame([(None,)], "district_key string")
    assert mart.dimension_delta(members, dim, "district_key", null_safe=True).count() == 0
    assert mart.dimension_delta(members, dim, "district_key", null_safe=False).count() == 1


def test_numbering_is_in_value_order_with_null_last(spark):
    members = spark.createDataFrame([(v,) for v in ["b", None, "a", "Z", "é"]], "k string")
    numbered = sorted(tuple(r) for r in mart.number_members(members, "k").collect())
    assert numbered == [(1, "Z"), (2, "a"), (3, "b"), (4, "é"), (5, None)]


def test_numbering_over_several_partitions_has_no_gaps(spark):
    members = spark.range(5_000).selectExpr("format_string('%05d', id) as k").repartition(7)
    numbered = mart.number_members(members, "k").collect()
    assert sorted((r.id, r.k) for r in numbered) == [(i + 1, f"{i:05d}") for i in range(5_000)]


def test_payments_with_invalid_periods_are_stored_in_quarantine(spark, work_dir):
    # Payments made up for this test.
    payments = spark.createDataFrame(
        [
            ("u", "1", "p1", "2019-03", 1),
            ("u", "1", "p2", "2019-13", 2),
            ("u", "1", "p3", "2019-03\n", 3),
            ("u", "1", "p4", None, 4),
            ("v", "2", "p5", "bad", 5),
            (None, None, "p6", "bad", None),
        ],
        "user_pk string, user_key string, pay_pk string, billing_period_key string, sum int",
    )
    left_out = mart.unreported(payments, spark.createDataFrame([("u",)], "user_pk string"))
    store = MartStore(spark, work_dir)
    store.write_quarantine(left_out, 2020)
    store.write_quarantine(left_out, 2020)
    assert sorted((r.pay_pk, r.user_id, r.payment_sum, r.reason) for r in store.read_quarantine(2020).collect()) == [
        ("p2", 1, 2, "bad_billing_period"),
        ("p3", 1, 3, "bad_billing_period"),
        ("p4", 1, 4, "bad_billing_period"),
        ("p5", 2, 5, "no_master_data"),
        ("p6", None, None, "no_customer"),
    ]


def test_fact_under_both_equality_rules(spark):
    report = spark.createDataFrame(
        [(2016, "company", None, "prepaid", 2014, False, 10), (2016, "company", "north", "prepaid", 2014, True, 5)],
        "year int, legal_type string, district string, billing_mode string, registration_year int, is_vip boolean, payment_sum int",
    ).withColumn("payment_sum", F.col("payment_sum").cast("decimal(28,2)"))
    from vaultline.plans.mart_store import dimensions_from_report

    dims = dimensions_from_report(report)
    assert mart.build_fact(report, dims, null_safe=True).count() == 2
    assert mart.build_fact(report, dims, null_safe=False).count() == 1


def test_repeated_master_data_fails_before_anything_is_written(spark):
    master = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "user_id long, district string")
    with pytest.raises(mart.RepeatedMasterData):
        mart.require_unique_customers(master)
