"""Stored tables that change by runs: all that a run writes becomes visible at once, when it commits.

A run writes into folders of its own, ``<table>/run=<run>/<year column>=<year>``,
and changes no stored file.  Committing adds one small file to the run log.  It
says what the run did: added rows to a table, replaced years of it, or corrected
keys.  Readers take their tables' state from the log, so they see all of a run
or nothing, and what they have opened stays as it is while others write.  A run
that dies leaves folders that no reader looks at.

Each row counts from its run on, until a later run replaces its year or corrects
its key.  Corrected keys are left out while reading; ``compacted`` folds them in.
One writer at a time is assumed, any number of readers.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.sources.storage import Warehouse, stored

LOG = "load_runs"
STARTED, FINISHED, WITHDRAWN = "started", "finished", "withdrawn"
ADDED, REPLACED, CORRECTED = "added", "replaced", "corrected"
LOG_SCHEMA = "run long, event string, table_name string, year int, source string"


@dataclass(frozen=True)
class Table:
    """A table that runs write: its columns, the year column that splits it, and the key that corrections name."""

    name: str
    schema: T.StructType
    year: str = "load_year"
    key: str | None = None


class RunTables:
    """The tables under one root.  With ``entries``, they stay as those log entries describe them."""

    def __init__(self, spark: SparkSession, root: str, entries: list[Row] | None = None):
        self.spark, self.files, self._entries = spark, Warehouse(spark, root), entries

    def entries(self) -> list[Row]:
        """The run log: a few rows for each run."""
        if self._entries is not None:
            return self._entries
        return self.files.read(LOG, LOG_SCHEMA).collect()

    def opened(self, entries: Iterable[Row] | None = None) -> RunTables:
        """These tables as they are now, or as ``entries`` describe them, whatever is written later."""
        return RunTables(self.spark, self.files.root, list(self.entries() if entries is None else entries))

    def begin(self, years: Iterable[int] = (), source: str | None = None) -> Run:
        """Start a run; ``years`` are noted as started, and as finished when the run commits."""
        last = max((e.run for e in self.entries()), default=0)
        run = Run(self, max(time.time_ns(), last + 1), sorted(years), source)
        if run.years:
            self.log([run.entry(STARTED, year=year) for year in run.years])
        return run

    def begin_once(self, source: str) -> Run | None:
        """Start the run of a delivery, such as a stream's micro-batch, unless a run has stored it already."""
        return None if any(e.source == source for e in self.entries()) else self.begin(source=source)

    def log(self, entries: list[Row]) -> None:
        # One file, which appears as a whole.
        self.files.append(LOG, self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1))

    def years(self) -> dict[int, str]:
        """The last event of each year that a run was begun for: started, finished or withdrawn."""
        marks = sorted((e.run, e.event != STARTED, e.event, e.year) for e in self.entries() if e.event in (STARTED, FINISHED, WITHDRAWN) and e.year)
        return {year: event for *_, event, year in marks}

    def read(self, table: Table) -> DataFrame:
        """The rows that count; its filters on run and year reach the file listing."""
        own = [e for e in self.entries() if e.table_name == table.name]
        stored = T.StructType([*table.schema.fields, T.StructField("run", T.LongType())])
        counts = F.col("run").isin(sorted({e.run for e in own}))
        newest = {e.year: e.run for e in sorted(own) if e.event == REPLACED}
        for year, run in newest.items():
            counts &= (F.col(table.year) != year) | (F.col("run") >= run)
        rows = self.files.read(table.name, stored).where(counts)
        if corrections := sorted({e.run for e in own if e.event == CORRECTED}):
            later = self.files.read(f"{table.name}_corrected", "key string, from_year int, run long")
            later = later.where(F.col("run").isin(corrections)).withColumnRenamed("run", "later_run")
            outdated = (F.col(table.key) == F.col("key")) & (F.col("run") < F.col("later_run")) & (F.col(table.year) >= F.col("from_year"))
            rows = rows.join(later, outdated, "left_anti")
        return rows.drop("run")

    def compacted(self, table: Table, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> Run:
        """A run, yet to be committed, that rewrites a table, so that reading it needs no corrections."""
        run = self.begin()
        run.rewrite(table, combine(self.read(table)))
        return run

    def outdated(self, table: Table) -> list[str]:
        """Folders of a table whose rows no longer count; some may not exist.

        Nothing here deletes them.  An operator can, once no reader has an older state open.
        """
        own = [e for e in self.entries() if e.table_name == table.name]
        newest = {e.year: e.run for e in sorted(own) if e.event == REPLACED}
        runs = sorted({e.run for e in own})
        return [f"{self.files.path(table.name)}/run={run}/{table.year}={year}" for year, last in newest.items() for run in runs if run < last]


@dataclass
class Run:
    """Writes to any number of tables that become visible together.  Its methods can be called by several threads."""

    tables: RunTables
    id: int
    years: list[int]
    source: str | None = None
    entries: list[Row] = field(default_factory=list)

    def entry(self, event: str, table: str | None = None, year: int | None = None) -> Row:
        return Row("run", "event", "table_name", "year", "source")(self.id, event, table, year, self.source)

    def _write(self, name: str, rows: DataFrame, *by: str) -> None:
        stored(rows).mode("append").partitionBy(*by).parquet(f"{self.tables.files.path(name)}/run={self.id}")

    def add(self, table: Table, rows: DataFrame) -> None:
        self._write(table.name, rows, table.year)
        self.entries.append(self.entry(ADDED, table.name))

    def replace(self, table: Table, rows: DataFrame | None, years: Iterable[int]) -> None:
        """Make ``years`` of the table hold exactly ``rows``, or nothing."""
        if rows is not None:
            self._write(table.name, rows, table.year)
        self.entries += [self.entry(REPLACED, table.name, int(year)) for year in years]

    def replace_year(self, table: Table, rows: DataFrame, year: int) -> None:
        """Make one year hold exactly ``rows``, which come without the year column, so Spark needn't sort them by it."""
        stored(rows).mode("append").parquet(f"{self.tables.files.path(table.name)}/run={self.id}/{table.year}={int(year)}")
        self.entries.append(self.entry(REPLACED, table.name, int(year)))

    def rewrite(self, table: Table, rows: DataFrame) -> None:
        """Make the whole table hold exactly ``rows``."""
        years = self.tables.read(table).select(table.year).distinct().collect()
        self.replace(table, rows, [row[0] for row in years])

    def correct(self, table: Table, rows: DataFrame, keys: DataFrame, from_year: int = 0) -> None:
        """Put ``rows`` in place of what ``keys``, a column of keys, had from ``from_year`` on."""
        self._write(table.name, rows, table.year)
        stored(keys.toDF("key").withColumn("from_year", F.lit(from_year))).mode("append").parquet(
            f"{self.tables.files.path(table.name)}_corrected/run={self.id}"
        )
        self.entries.append(self.entry(CORRECTED, table.name))

    def seen(self) -> RunTables:
        """The tables with this run's writes so far, as they will be once it commits."""
        return self.tables.opened([*self.tables.entries(), *self.entries])

    def written(self) -> RunTables:
        """Only what this run has written so far."""
        return self.tables.opened(self.entries)

    def commit(self) -> None:
        done = [self.entry(FINISHED, year=year) for year in self.years or [None]]
        self.tables.log([*self.entries, *done])
