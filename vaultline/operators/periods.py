"""Calendar-year slices of a source: the unit of every scheduled load.

Filters are half-open ranges on the raw column (``c >= Jan 1 of y`` and
``c < Jan 1 of y+1``) rather than ``year(c) = y``, so Catalyst pushes them
into the Parquet scan and skips row groups by their min/max statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _bounds(df: DataFrame, time_col: str, first_year: int, last_year: int) -> tuple[Column, Column]:
    dtype = df.schema[time_col].dataType
    if isinstance(dtype, T.DateType):
        lo = F.lit(f"{first_year:04d}-01-01").cast("date")
        hi = F.lit(f"{last_year + 1:04d}-01-01").cast("date")
    else:
        lo = F.lit(f"{first_year:04d}-01-01 00:00:00").cast(dtype.simpleString())
        hi = F.lit(f"{last_year + 1:04d}-01-01 00:00:00").cast(dtype.simpleString())
    return lo, hi


def in_years(df: DataFrame, time_col: str, first_year: int, last_year: int) -> Column:
    """Predicate: ``time_col`` falls in ``first_year`` .. ``last_year`` (NULL never does)."""
    lo, hi = _bounds(df, time_col, first_year, last_year)
    c = F.col(time_col)
    return (c >= lo) & (c < hi)


def select_years(df: DataFrame, time_col: str, first_year: int, last_year: int) -> DataFrame:
    """Rows whose event time falls in a range of calendar years, repeats kept."""
    return df.filter(in_years(df, time_col, first_year, last_year))


def select_period(df: DataFrame, time_col: str, year: int) -> DataFrame:
    """One calendar year of a source; rows with a NULL time never qualify."""
    return select_years(df, time_col, year, year)


def clear_period(df: DataFrame, time_col: str, year: int) -> DataFrame:
    """Everything but one calendar year; rows with a NULL time always stay."""
    return df.filter(~F.coalesce(in_years(df, time_col, year, year), F.lit(False)))


def with_year(df: DataFrame, time_col: str, name: str) -> DataFrame:
    """Add the calendar year of ``time_col`` as an int partition column."""
    return df.withColumn(name, F.year(F.col(time_col)).cast("int"))


def stamp_load(df: DataFrame, as_of: Column, name: str = "load_date") -> DataFrame:
    """Add the run's logical load time (a constant zone-less timestamp)."""
    return df.withColumn(name, as_of)
