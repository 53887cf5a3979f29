import datetime as dt

from vaultline.operators.periods import clear_period, select_period


def _rows(spark):
    values = [
        dt.datetime(2012, 12, 31),
        dt.datetime(2013, 1, 1),
        dt.datetime(2013, 12, 31, 23, 59, 59),
        dt.datetime(2014, 1, 1),
        None,
    ]
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t timestamp_ntz")


def test_select_period_takes_the_half_open_year(spark):
    assert sorted(r.i for r in select_period(_rows(spark), "t", 2013).collect()) == [1, 2]


def test_clear_period_keeps_other_years_and_null_times(spark):
    assert sorted(r.i for r in clear_period(_rows(spark), "t", 2013).collect()) == [0, 3, 4]


def test_year_filter_reaches_the_parquet_scan(spark, small, capsys):
    from vaultline.sources.tables import read_staging

    select_period(read_staging(spark, small), "pay_date", 2016).select("user_id").explain("formatted")
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(pay_date,2016-01-01)" in plan and "LessThan(pay_date,2017-01-01)" in plan
    read_schema = next(line for line in plan.splitlines() if line.startswith("ReadSchema"))
    assert "account" not in read_schema and "billing_period" not in read_schema
