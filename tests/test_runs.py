"""Runs: readers see all of a run or nothing, and reloading by changed keys equals loading everything anew."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vaultline.operators import mart
from vaultline.operators.staging import hash_payment_batch
from vaultline.plans import model
from vaultline.plans.layers import run_layer
from vaultline.plans.payment_vault import HASHED, ODS, PaymentWarehouse, difference
from vaultline.sources.runs import RunTables, Table
from vaultline.sources.storage import new_work_root
from vaultline.sources.tables import STG_PAYMENT_SCHEMA

YEARS = (2014, 2015, 2016, 2017)


def made_up_payments(seed, count=150):
    """Made-up payments of few customers, accounts and documents, so that keys recur in many years."""
    chance = random.Random(seed)
    return [
        (
            chance.choice([None, 1, 2, 3, 4, 5]),
            chance.choice(["PO", "CR", None]),
            chance.choice([None, *range(12)]),
            chance.choice(["a", "b", "c ", ""]),
            chance.choice(["555", "556", None]),
            chance.choice(["2015-01", "2016-2", "bad"]),
            dt.date(chance.choice(YEARS), chance.randrange(1, 4), chance.randrange(1, 4)),
            chance.choice([None, Decimal("1.00"), Decimal("2.00")]),
        )
        for _ in range(count)
    ]


def staged(spark, rows):
    return spark.createDataFrame(rows, STG_PAYMENT_SCHEMA)


def contents(warehouse):
    now = warehouse.opened()
    return dict(zip(now.tables, run_layer([lambda t=t: Counter(map(tuple, now.vault_table(t).collect())) for t in now.tables])))


def loaded(spark, rows, years=YEARS):
    warehouse = PaymentWarehouse(spark, new_work_root(spark, "runs"))
    warehouse.load_years(staged(spark, rows), list(years), report=False)
    return warehouse


def test_a_killed_run_leaves_the_old_state_at_every_step(spark, monkeypatch):
    rows = made_up_payments(1)
    warehouse = loaded(spark, rows)
    old, held = contents(warehouse), warehouse.opened()
    new = staged(spark, rows + made_up_payments(2, 40))

    class Killed(Exception):
        pass

    for step in ("write_stores", "write_vault", "correct_history"):
        own = getattr(PaymentWarehouse, step)

        def die_after(self, *args, own=own, **options):
            own(self, *args, **options)
            raise Killed

        with monkeypatch.context() as patched:
            patched.setattr(PaymentWarehouse, step, die_after)
            with pytest.raises(Killed):
                warehouse.load_year(new, 2015, report=False)
        assert contents(warehouse) == old
        assert warehouse.incomplete_years() == [2015]

    assert warehouse.resume(new) == [2015] and warehouse.incomplete_years() == []
    assert contents(warehouse) != old
    # A reader that had opened the tables before still sees them as they were.
    assert contents(held) == old


@pytest.mark.parametrize("seed", [3, 4])
def test_reloads_by_changed_keys_equal_a_full_rebuild(spark, seed):
    chance = random.Random(seed)
    rows = made_up_payments(seed)
    warehouse = loaded(spark, rows)
    for year in chance.sample(YEARS, 2):
        # Some of the year's rows go, and others come.
        rows = [r for r in rows if r[6].year != year or chance.random() < 0.8]
        rows += [r for r in made_up_payments(chance.random(), 60) if r[6].year == year]
        warehouse.load_year(staged(spark, rows), year, report=False)
    expected, found = contents(loaded(spark, rows)), contents(warehouse)
    for table in (ODS, HASHED, "sat_user", "sat_pay", "sat_payment"):
        assert found[table] == expected[table], table
    warehouse.compact()
    assert contents(warehouse) == found


def test_only_changed_keys_are_written_again(spark):
    rows = made_up_payments(5)
    warehouse = loaded(spark, rows)
    warehouse.load_year(staged(spark, [*rows, (5, "PO", 99, "z", "777", "2015-01", dt.date(2015, 3, 3), None)]), 2015, report=False)
    last = max(e.run for e in warehouse.store.entries())
    written = {t: spark.read.parquet(f"{warehouse.root}/{t}/run={last}") for t in ("sat_user", "sat_pay")}
    assert written["sat_user"].select("user_pk").distinct().count() == 1
    assert [r.pay_doc_num for r in written["sat_pay"].collect()] == [99]


def test_a_withdrawn_year_was_never_loaded(spark):
    rows = made_up_payments(6)
    warehouse = loaded(spark, rows)
    for _ in range(2):
        warehouse.withdraw_year(2015)
        assert contents(warehouse) == contents(loaded(spark, [r for r in rows if r[6].year != 2015]))
    assert warehouse.loaded_years() == [2014, 2016, 2017]


def test_late_rows_end_alike_in_any_order_and_batches(spark):
    rows, chance = made_up_payments(7), random.Random(7)
    late = [(*r, dt.datetime(chance.choice(YEARS), chance.randrange(1, 13), 5, 12)) for r in made_up_payments(8, 60)]
    schema = spark.createDataFrame([], STG_PAYMENT_SCHEMA).withColumn("received_at", F.lit(None).cast("timestamp_ntz")).schema
    states = []
    for parts in ([late], [late[40:], late[:20], late[20:40]]):
        warehouse = loaded(spark, rows)
        before = contents(warehouse)
        for k, part in enumerate(parts):
            for _ in range(2):  # the second time, the batch is a replay
                if run := warehouse.opened().store.begin_once(f"feed/{k}"):
                    warehouse.add_late_rows(run, spark.createDataFrame(part, schema), "late")
                    run.commit()
        states.append(contents(warehouse))
        for hub in ("hub_user", "hub_account", "link_account_pay"):
            assert not before[hub] - states[-1][hub]
    assert states[0] == states[1]
    assert sum(states[0][ODS].values()) == len(rows) + len(late)


def test_an_upgraded_warehouse_equals_the_final_version(spark):
    rows = made_up_payments(9)
    first = PaymentWarehouse(spark, new_work_root(spark, "first-version"), final=False)
    for year in YEARS:
        first.load_year(staged(spark, rows), year, report=False)
    expected = contents(loaded(spark, rows))
    assert contents(first.upgrade()) == expected
    assert contents(first.upgrade()) == expected


def test_tables_that_no_run_wrote_are_empty(spark, work_dir):
    table = Table("t", spark.range(1).selectExpr("id", "2015 as load_year").schema, key="id")
    assert RunTables(spark, work_dir).read(table).count() == 0
    run = RunTables(spark, work_dir).begin()
    run.add(table, spark.range(0).selectExpr("id", "2015 as load_year"))
    run.commit()
    assert RunTables(spark, work_dir).read(table).count() == 0


def test_sources_loaded_together_equal_one_table_and_name_who_came_first(spark):
    first, second = made_up_payments(10), made_up_payments(11)
    warehouse = PaymentWarehouse(spark, new_work_root(spark, "sources"))
    for _ in range(2):
        warehouse.load_sources({"a": staged(spark, first), "b": staged(spark, second)}, YEARS)
    alone, together = loaded(spark, first).opened(), loaded(spark, first + second).opened()
    now = warehouse.opened()
    for table in ("hub_user", "link_account_pay", "sat_user", "sat_payment"):
        found = now.vault_table(table)
        assert difference(together.vault_table(table), found).head()[1:] == (0, 0), table
        # Whatever the first source would have given by itself has its name.
        ours = found.where("record_source = 'a'").drop("record_source")
        assert table.startswith("sat") or ours.join(alone.vault_table(table).select(ours.columns[0], "load_date"), [ours.columns[0], "load_date"], "left_anti").count() == 0
