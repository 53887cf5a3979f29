"""Parquet storage for the warehouse: year slices, append-only tables, work folders.

Tables live under one root folder, one sub-folder per table, partitioned by a
year column (``period_year`` for operational stores, ``load_year`` for the
vault and mart).  Parquet has no ``DELETE``, so "delete a year, insert a year"
is a Spark overwrite of that year's partition folder: the writer itself
replaces the folder, which is correct even when the new slice is empty (a
dynamic partition overwrite would keep the old rows in that case).

Writes are not atomic.  Every write here is repeatable, so a failed run is
recovered by running it again (see ``plans.payment_vault``).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import types as T


def shared_work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Work tables and checkpoints must survive the loss of an executor, so they
    go to the cluster's shared checkpoint folder, never to a machine-local one.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_work_root(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared work folder."""
    return f"{shared_work_dir(spark)}/vaultline-{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame) -> DataFrameWriter:
    """A writer that packs hashes, most of what the warehouse stores, into little more than half of their digits."""
    return df.write.option("compression", "zstd")


class Warehouse:
    """A set of Parquet tables under ``root``; each table knows its schema and year column."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """Read a table with its declared schema; a table never written reads as empty."""
        try:
            return self.spark.read.schema(schema).parquet(self.path(table))
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                # With a limit of no rows Spark sees that the table is empty, and leaves out joins with it.
                return self.spark.createDataFrame([], schema).limit(0)
            raise

    def count(self, table: str, schema: T.StructType) -> int:
        return self.read(table, schema).count()

    def replace_slices(
        self, table: str, df: DataFrame, part_col: str, years: list[int]
    ) -> None:
        """Make the ``years`` slices of ``table`` hold exactly the rows of ``df``.

        ``df`` must carry ``part_col`` and hold rows of ``years`` only.  Each
        requested slice is first replaced by an empty one (a schema-only file),
        then all rows are appended in one partitioned write, so one pass over
        ``df`` serves any number of years and a year without rows ends empty.
        """
        years = sorted(set(int(y) for y in years))
        if len(years) == 1:
            # One slice: a single overwrite of its folder, no separate clear.
            (
                stored(df.drop(part_col))
                .mode("overwrite")
                .parquet(f"{self.path(table)}/{part_col}={years[0]}")
            )
            return
        empty = self.spark.createDataFrame([], df.drop(part_col).schema)
        present = self.slices(table, part_col)
        for y in years:
            if y in present:
                empty.write.mode("overwrite").parquet(f"{self.path(table)}/{part_col}={y}")
        stored(df).mode("append").partitionBy(part_col).parquet(self.path(table))

    def slices(self, table: str, part_col: str) -> set[int]:
        """Year slices a table holds, from the listing of its files (no rows are read)."""
        try:
            files = self.spark.read.parquet(self.path(table)).inputFiles()
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return set()
            raise
        prefix = f"{part_col}="
        return {
            int(part[len(prefix):]) for f in files for part in f.split("/") if part.startswith(prefix)
        }

    def clear_slice(self, table: str, schema: T.StructType, part_col: str, year: int) -> None:
        """Replace one year slice by an empty one."""
        data_schema = T.StructType([f for f in schema.fields if f.name != part_col])
        empty = self.spark.createDataFrame([], data_schema)
        empty.write.mode("overwrite").parquet(f"{self.path(table)}/{part_col}={int(year)}")

    def append(self, table: str, df: DataFrame, part_col: str | None = None) -> None:
        writer = stored(df).mode("append")
        if part_col:
            writer = writer.partitionBy(part_col)
        writer.parquet(self.path(table))

    def overwrite(self, table: str, df: DataFrame, part_col: str | None = None) -> None:
        writer = stored(df).mode("overwrite")
        if part_col:
            writer = writer.partitionBy(part_col)
        writer.parquet(self.path(table))


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet work table in the shared work folder and read it back.

    Used where several consumers read one intermediate result: it is computed
    once, its lineage is cut (a lost executor re-reads files instead of
    recomputing), and each consumer reads only the columns it needs.
    """
    spark = df.sparkSession
    path = new_work_root(spark, label)
    stored(df).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
