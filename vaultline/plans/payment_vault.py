"""The payment warehouse pipeline: yearly loads, one-pass backfill, reloads, late rows, withdrawal and resume.

A yearly run for year ``Y`` (logical load time ``Y-01-01 00:00:00``):

1. replaces ``Y``'s slice of ``ods_payment`` with the staging rows paid in ``Y``;
2. replaces ``Y``'s slice of ``ods_payment_hashed`` with that slice, keyed and hashed;
3. adds to each hub, then each link, the keys first seen in ``Y``;
4. adds to each satellite the changes of ``Y`` (repeatable rule), or the
   original rule's delta (first-version warehouse).

All of it becomes visible at once, when the run commits (see ``sources.runs``):
readers never see half a load, and a run that dies leaves the old state.  The
run log also says which years started and never finished, for ``resume``.

If later rows are stored already, only the satellite keys whose rows a run
changes are worked out anew, from the run's year on.  The others are neither
read nor written.  For scheduled runs the load time is a function of the payment
year, so many years can be loaded by one job (``backfill``) with exactly the
rows yearly runs in order would write.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.functions.keys import hash_diff, year_start
from vaultline.operators.periods import select_years, with_year
from vaultline.operators.satellites import SatelliteSpec, satellite_changes, satellite_delta, satellite_rows
from vaultline.operators.staging import HASHED_COLUMNS, RECORD_SOURCE, hash_payment_batch, packed, unpacked
from vaultline.operators.vault import HubSpec, LinkSpec, dealt, hub_delta, hub_rows, known_rows, link_delta, link_rows
from vaultline.plans import model
from vaultline.plans.layers import run_layer
from vaultline.sources.runs import ADDED, FINISHED, REPLACED, STARTED, WITHDRAWN, Run, RunTables, Table
from vaultline.sources.storage import materialize
from vaultline.sources.tables import PAYMENT_COLUMNS

ODS = "ods_payment"
HASHED = "ods_payment_hashed"

ODS_SCHEMA = model.schema_of(PAYMENT_COLUMNS, "period_year")
HASHED_SCHEMA = model.schema_of(HASHED_COLUMNS, "period_year")


class PaymentWarehouse:
    """The payment vault stored under one warehouse root.

    ``final=True`` is the final warehouse (three hubs, three links, customer,
    pay and payment satellites under the repeatable rule); ``final=False`` is
    the first version (two links, customer and payment satellites under the
    original bounded rule).
    """

    def __init__(self, spark: SparkSession, root: str, final: bool = True, store: RunTables | None = None):
        self.spark = spark
        self.store = store or RunTables(spark, root)
        self.root = root
        self.final = final
        self.hubs = model.HUBS
        self.links = model.LINKS if final else model.LINKS_V1
        self.satellites = model.SATELLITES if final else model.SATELLITES_V1

    # ----------------------------------------------------------------- tables
    @property
    def tables(self) -> list[str]:
        return [ODS, HASHED] + [s.name for s in (*self.hubs, *self.links, *self.satellites)]

    def table(self, name: str) -> Table:
        if name in (ODS, HASHED):
            return Table(name, ODS_SCHEMA if name == ODS else HASHED_SCHEMA, "period_year")
        for spec in (*self.hubs, *self.links, *self.satellites):
            if spec.name == name:
                key = spec.key if isinstance(spec, SatelliteSpec) else spec.pk
                return Table(name, model.schema_of(spec.columns), key=key)
        raise KeyError(name)

    def seen_by(self, store: RunTables) -> PaymentWarehouse:
        return PaymentWarehouse(self.spark, self.root, self.final, store)

    def opened(self) -> PaymentWarehouse:
        """The warehouse as it is now, for a reader of several tables: later runs don't change what it sees."""
        return self.seen_by(self.store.opened())

    def read(self, table: str) -> DataFrame:
        return self.store.read(self.table(table))

    def vault_table(self, table: str) -> DataFrame:
        """A table without the year column that splits its files."""
        return self.read(table).drop(self.table(table).year)

    def counts(self, tables: list[str] | None = None) -> dict[str, int]:
        names, now = list(tables or self.tables), self.opened()
        rows = run_layer([lambda t=t: now.read(t).count() for t in names])
        return dict(zip(names, rows))

    def loaded_years(self) -> list[int]:
        return sorted(y for y, event in self.store.years().items() if event == FINISHED)

    def incomplete_years(self) -> list[int]:
        return sorted(y for y, event in self.store.years().items() if event == STARTED)

    # ------------------------------------------------------------- operations
    def load_year(self, staging: DataFrame, year: int, report: bool = True) -> dict[str, int]:
        """One scheduled yearly run; returns rows gained per table (stores: rows held for the year)."""
        return self.load_years(staging, [year], yearly_stamp=True, report=report)

    def backfill(
        self, staging: DataFrame, first_year: int, last_year: int, report: bool = False
    ) -> dict[str, int]:
        """Load many years in one job, as yearly runs in ascending order would."""
        return self.load_years(staging, list(range(first_year, last_year + 1)), report=report)

    def resume(self, staging: DataFrame) -> list[int]:
        """Re-run every year whose last run started but never finished, in year order."""
        years = self.incomplete_years()
        for y in years:
            self.load_year(staging, y, report=False)
        return years

    def load_years(
        self, staging: DataFrame, years: list[int], yearly_stamp: bool = False, report: bool = True
    ) -> dict[str, int]:
        """Load ``years``; with ``report``, return rows gained per table (stores: rows held)."""
        before = self.opened()
        run = before.store.begin(set(map(int, years)))
        self.write_stores(run, staging, yearly_stamp)
        self.write_vault(run)
        run.commit()
        if not report:
            return {}

        after = self.opened()
        was, now = before.counts(), after.counts()
        held = {t: after.read(t).filter(F.col("period_year").isin(run.years)).count() for t in (ODS, HASHED)}
        return {t: held.get(t, now[t] - was[t]) for t in self.tables}

    def write_stores(self, run: Run, staging: DataFrame, yearly_stamp: bool = False) -> None:
        """Replace the run's years of the operational store, as delivered, and of its hashed copy."""
        years = run.years
        ods = with_year(select_years(staging, "pay_date", years[0], years[-1]), "pay_date", "period_year")
        run.replace(self.table(ODS), ods.filter(F.col("period_year").isin(years)), years)

        stored = self.seen_by(run.written()).read(ODS)
        load_date = year_start(years[0]) if yearly_stamp and len(years) == 1 else None

        # Hashed rows are wide; year by year they are written without being sorted by year first.
        def hash_year(year: int) -> None:
            rows = stored.filter(F.col("period_year") == year)
            run.replace_year(self.table(HASHED), hash_payment_batch(rows, load_date=load_date), year)

        run_layer([lambda y=year: hash_year(y) for year in years])

    def load_sources(self, sources: dict[str, DataFrame], years: Iterable[int]) -> None:
        """Load the years of several source systems together; vault rows name the source that first delivered them."""
        run = self.opened().store.begin(set(years))
        parts = [(name, select_years(rows.select(*PAYMENT_COLUMNS), "pay_date", run.years[0], run.years[-1])) for name, rows in sources.items()]
        for store, own in ((ODS, [rows for _, rows in parts]), (HASHED, [hash_payment_batch(rows, record_source=name) for name, rows in parts])):
            rows = with_year(reduce(DataFrame.unionByName, own), "pay_date", "period_year")
            run.replace(self.table(store), rows.filter(F.col("period_year").isin(run.years)), run.years)
        self.write_vault(run)
        run.commit()

    def write_vault(self, run: Run) -> None:
        """Bring hubs, links and satellites up to the hashed rows that a run has written."""
        before, batch = self.seen_by(run.tables), packed(self.seen_by(run.written()).vault_table(HASHED))
        run_layer([lambda s=spec: run.add(self.table(s.name), by_load_year(hub_delta(batch, packed(before.vault_table(s.name)), s))) for spec in self.hubs])
        run_layer([lambda s=spec: run.add(self.table(s.name), by_load_year(link_delta(batch, packed(before.vault_table(s.name)), s))) for spec in self.links])
        if not self.final:
            run_layer([lambda s=spec: [self.append_literal(run, s, y) for y in run.years] for spec in self.satellites])
            return

        first = run.years[0]
        if not any(e.table_name == HASHED and (e.event == ADDED or e.event == REPLACED and e.year >= first) for e in before.store.entries()):
            # Nothing later is stored, so the new changes follow the last ones.
            def extend(spec):
                prior = before.read(spec.name).filter(F.col("load_year") < first).drop("load_year")
                run.add(self.table(spec.name), by_load_year(satellite_changes(batch, spec, packed(prior))))

            run_layer([lambda s=spec: extend(s) for spec in self.satellites])
            return

        old = packed(before.read(HASHED).filter(F.col("period_year").isin(run.years)))
        run_layer([lambda s=spec: self.correct_history(run, s, changed_keys(old, batch, s), first) for spec in self.satellites])

    def correct_history(self, run: Run, spec: SatelliteSpec, keys: DataFrame, from_year: int) -> None:
        """Work out the history of some keys anew, from the load times of ``from_year`` on."""
        keys = materialize(keys, f"{spec.name}-keys")
        if keys.isEmpty():
            return
        now = self.seen_by(run.seen())
        rows = packed(now.vault_table(HASHED).filter(F.col("load_date") >= year_start(from_year))).join(keys, spec.key, "left_semi")
        prior = self.seen_by(run.tables).read(spec.name).filter(F.col("load_year") < from_year).drop("load_year")
        run.correct(self.table(spec.name), by_load_year(satellite_changes(rows, spec, packed(prior))), unpacked(keys), from_year)

    def append_literal(self, run: Run, spec: SatelliteSpec, year: int) -> None:
        """Add the original bounded rule's delta for the run at ``year``-01-01."""
        now = self.seen_by(run.seen())
        delta = satellite_delta(packed(now.vault_table(HASHED)), packed(now.vault_table(spec.name)), spec, year_start(year), bounded=True)
        run.add(self.table(spec.name), by_load_year(delta))

    def withdraw_year(self, year: int) -> None:
        """Leave every table as if ``year`` had never been loaded.

        A hub or link key first seen in that year takes its next sighting, or
        goes if there is none.
        """
        before = self.opened()
        run = before.store.begin()
        for store in (ODS, HASHED):
            run.replace(self.table(store), None, [year])
        run.entries.append(run.entry(WITHDRAWN, year=year))
        old = packed(before.read(HASHED).filter(F.col("period_year") == year))
        rest = packed(self.seen_by(run.seen()).vault_table(HASHED))

        def next_sightings(spec: HubSpec | LinkSpec) -> None:
            first_seen = packed(before.read(spec.name).filter(F.col("load_year") == year).select(spec.pk))
            rows = rest.join(first_seen, spec.pk, "left_semi")
            found = hub_rows(rows, spec) if isinstance(spec, HubSpec) else link_rows(rows, spec)
            run.correct(self.table(spec.name), by_load_year(found), unpacked(first_seen), year)

        run_layer([lambda s=spec: next_sightings(s) for spec in (*self.hubs, *self.links)])
        run_layer([lambda s=spec: self.correct_history(run, s, changed_keys(old, old.limit(0), s), year) for spec in self.satellites])
        run.commit()

    def add_late_rows(self, run: Run, rows: DataFrame, record_source: str) -> None:
        """Load payments outside the yearly schedule, with their ``received_at`` as load time.

        Keys that the yearly runs delivered stay as they are; those first seen
        in late rows keep their earliest arrival, in whatever order the rows
        come.  Satellites end as if all rows had been loaded in the order of
        their load times.
        """
        run.add(self.table(ODS), with_year(rows.select(*PAYMENT_COLUMNS), "pay_date", "period_year"))
        hashed = hash_payment_batch(rows, F.col("received_at"), record_source, carry=("received_at",)).drop("received_at")
        run.add(self.table(HASHED), with_year(hashed, "pay_date", "period_year"))
        batch = packed(self.seen_by(run.written()).vault_table(HASHED))
        first = batch.agg(F.min(F.year("load_date"))).head()[0]
        if first is None:
            return
        run_layer([lambda s=spec: self.add_first_sightings(run, s, batch) for spec in (*self.hubs, *self.links)])
        keys = {spec: batch.filter(spec.qualifies()).select(spec.key).distinct() for spec in self.satellites}
        run_layer([lambda s=spec: self.correct_history(run, s, keys[s], first) for spec in self.satellites])

    def add_first_sightings(self, run: Run, spec: HubSpec | LinkSpec, batch: DataFrame) -> None:
        """Add the keys of late rows that are new, or earlier than those that other late rows brought."""
        run.correct(self.table(spec.name), *earlier_sightings(batch, packed(self.seen_by(run.tables).vault_table(spec.name)), spec))

    def upgrade(self) -> PaymentWarehouse:
        """Turn a first-version warehouse into the final one, from its own stored rows; repeating it changes nothing."""
        final, before = PaymentWarehouse(self.spark, self.root), self.opened()
        run, batch = before.store.begin(), packed(before.vault_table(HASHED))
        years = before.loaded_years()

        def rebuild(spec: SatelliteSpec) -> None:
            run.replace(final.table(spec.name), by_load_year(satellite_changes(batch, spec)), years)

        new_links = [spec for spec in final.links if spec not in self.links]
        run_layer(
            [lambda s=spec: run.replace(final.table(s.name), by_load_year(link_rows(batch, s)), years) for spec in new_links]
            + [lambda s=spec: rebuild(s) for spec in final.satellites]
        )
        run.commit()
        return final

    def compact(self) -> None:
        """Fold corrections into the tables that have some, so that reading needs no join."""
        for name in self.tables:
            if any(e.table_name == name and e.event == "corrected" for e in self.store.entries()):
                self.store.compacted(self.table(name)).commit()

    def rows_per_year(self) -> DataFrame:
        """(table_name, load_year, rows) for every vault table and store that holds rows."""
        parts, now = [], self.opened()
        for t in self.tables:
            parts.append(
                now.read(t).groupBy(F.col(self.table(t).year).alias("load_year"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(t).alias("table_name"), "load_year", "rows")
            )
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def by_load_year(df: DataFrame) -> DataFrame:
    """Rows as their table stores them, with the year that splits its files."""
    return unpacked(df).withColumn("load_year", F.year("load_date").cast("int"))


def changed_keys(old: DataFrame, new: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Keys of a satellite whose rows differ between two states of the hashed store's slices."""
    sides = satellite_rows(old, spec).withColumn("_side", F.lit(1)).unionByName(satellite_rows(new, spec).withColumn("_side", F.lit(2)))
    return sides.groupBy(*spec.columns).agg(F.sum("_side").alias("_sides")).where("_sides <> 3").select(spec.key).distinct()


def earlier_sightings(batch: DataFrame, stored: DataFrame, spec: HubSpec | LinkSpec) -> tuple[DataFrame, DataFrame]:
    """First sightings of a batch that are new or earlier than a late stored one, and the keys they replace."""
    order = ["load_date", *getattr(spec, "chosen", ())]
    found = hub_rows(batch, spec) if isinstance(spec, HubSpec) else link_rows(batch, spec)
    known = known_rows(batch, stored, spec).select(spec.pk, F.struct(*order).alias("_stored"), (F.col("record_source") == RECORD_SOURCE).alias("_scheduled"))
    better = F.col("_stored").isNull() | ~F.col("_scheduled") & (F.struct(*order) < F.col("_stored"))
    rows = materialize(found.join(known, spec.pk, "left").where(better), f"{spec.name}-sightings")
    return by_load_year(rows.select(*spec.columns)), unpacked(rows.where("_stored is not null").select(spec.pk))


def difference(before: DataFrame, after: DataFrame, ignored: str | None = "record_source") -> DataFrame:
    """Rows in both tables, only before and only after, repeats counted singly: kept, removed, added.

    Rows are compared by a fingerprint of all their columns, which is a small part of what they hold.
    """
    row = F.unhex(hash_diff(*[c for c in before.columns if c != ignored])).alias("_row")
    sides = before.select(row, F.lit(1).alias("_was"), F.lit(0).alias("_is"))
    sides = sides.unionByName(after.select(row, F.lit(0).alias("_was"), F.lit(1).alias("_is")))
    counted = dealt(sides, "_row").agg(F.sum("_was").alias("was"), F.sum("_is").alias("now"))
    return counted.selectExpr(
        "coalesce(sum(least(was, now)), 0) as kept",
        "coalesce(sum(greatest(was - now, 0)), 0) as removed",
        "coalesce(sum(greatest(now - was, 0)), 0) as added",
    )


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """Per-table row counts as a (table_name, rows) DataFrame."""
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType())]
    )
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], schema)
