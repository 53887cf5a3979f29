from pyspark.sql import functions as F

from vaultline.functions.keys import (
    billing_month_text,
    billing_year,
    hash_diff,
    hash_key,
    text_key,
    valid_billing_period,
)


def _one(spark, expr, rows, schema="a string, b string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_hash_keys_keep_null_positions_and_separators_apart(spark):
    rows = [("a", None), (None, "a"), ("a;b", "c"), ("a", "b;c")]
    hashes = _one(spark, hash_key("a", "b"), rows)
    assert len(set(hashes)) == 4


def test_hash_key_is_null_only_when_every_part_is_null(spark):
    hashes = _one(spark, hash_key("a", "b"), [(None, None), ("x", None)])
    assert hashes[0] is None and hashes[1] is not None


def test_hash_diff_is_never_null(spark):
    assert _one(spark, hash_diff("a", "b"), [(None, None)])[0] is not None


def test_hash_is_md5_of_length_prefixed_parts(spark):
    import hashlib

    expected = hashlib.md5("1:a;~".encode()).hexdigest()
    assert _one(spark, hash_key("a", "b"), [("a", None)])[0] == expected


def test_phone_spellings_have_different_fingerprints(spark):
    # Made-up phone numbers in the two spellings staging uses.
    diffs = _one(spark, hash_diff("a"), [("555-123-4567", None), ("5551234567", None)])
    assert diffs[0] != diffs[1]


def test_text_keys_trim_spaces_blank_to_null_and_keep_case(spark):
    rows = [(" PO", None), ("po", None), ("", None), (" 2019-3 ", None), ("   ", None)]
    assert _one(spark, text_key("a"), rows) == ["PO", "po", None, "2019-3", None]


def test_billing_periods(spark):
    rows = [(v, None) for v in ["2019-3", " 2019-03 ", "2019-13", "03.2019", "n/a", "", None, "2019-0"]]
    assert _one(spark, valid_billing_period("a"), rows) == [True, True, False, False, False, False, False, False]
    assert _one(spark, billing_year("a"), rows)[:3] == [2019, 2019, None]
    assert _one(spark, billing_month_text("a"), rows)[:2] == ["2019-03", "2019-03"]


def test_decimal_and_date_payload_text(spark):
    df = spark.createDataFrame([("-12.50", "2016-02-01")], "s string, d string").select(
        F.col("s").cast("decimal(18,2)").cast("string"), F.col("d").cast("date").cast("string")
    )
    assert tuple(df.first()) == ("-12.50", "2016-02-01")
