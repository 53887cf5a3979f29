"""Reading the input tables and the public vocabulary files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.sources.tables import table_path


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file of ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def hashed_share(key: str | Column, share: float | Column) -> Column:
    """Whether a row belongs to a fixed share of all rows, chosen by the hash of its key."""
    return F.pmod(F.xxhash64(key), F.lit(1_000_000)) < F.lit(1_000_000) * share
