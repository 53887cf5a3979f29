"""Satellites: versioned attributes of a hub or link key.

Two change rules are provided.

``satellite_changes`` (the repeatable rule)
    Per key, order the distinct rows by ``load_date``, ``effective_from``,
    hash diff (and an optional tie-break), put the last row stored before the
    batch in front, and keep each batch row whose hash diff differs from its
    predecessor's.  Loading years one by one gives the same rows as one pass,
    and re-running a year adds nothing.

``satellite_delta`` (the original rule, kept to reproduce old loads)
    Compare every source row up to the run time with each key's newest stored
    rows (all ties kept) and append the distinct rows whose (key, hash diff)
    pair is not among them.  ``bounded=True`` ignores stored rows newer than
    the newest source row; ``bounded=False`` compares with the newest stored
    rows whatever their date.  Superseded values are re-inserted on every run
    under this rule, which is why the repeatable rule exists.

Scale: one key can have a great many rows, such as all payments without a
document number.  The repeatable rule therefore orders only a summary of such a
key's rows, one for each load time and validity date, and finds the changes by
a join that Spark can split.  Keys of single payments have few rows, which are
dealt out once and put in order.  The newest rows of a key are found by a grouped
maximum, or by a window group limit where one row is wanted.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.operators.staging import dealt_by_key
from vaultline.operators.vault import dealt


@dataclass(frozen=True)
class SatelliteSpec:
    """A satellite: parent key, hash diff, payload columns and qualifying rows.

    ``single`` names a column of the batch: where it is known, few rows share a key.
    """

    name: str
    key: str
    hashdiff: str
    payload: tuple[str, ...]
    required: tuple[str, ...] = ()
    any_of: tuple[str, ...] = ()
    tiebreak: tuple[str, ...] = ()
    single: str | None = None

    @property
    def columns(self) -> list[str]:
        return [self.key, self.hashdiff, *self.payload, "effective_from", "load_date", "record_source"]

    def qualifies(self) -> Column:
        cond = F.col(self.key).isNotNull()
        for c in self.required:
            cond = cond & F.col(c).isNotNull()
        if self.any_of:
            any_cond = F.lit(False)
            for c in self.any_of:
                any_cond = any_cond | F.col(c).isNotNull()
            cond = cond & any_cond
        return cond

    def history_order(self) -> list[Column]:
        return [
            F.col("load_date").asc(),
            F.col("effective_from").asc(),
            F.col(self.hashdiff).asc(),
            *[F.col(c).asc_nulls_last() for c in self.tiebreak],
        ]

    def history_order_desc(self) -> list[Column]:
        return [
            F.col("load_date").desc(),
            F.col("effective_from").desc(),
            F.col(self.hashdiff).desc(),
            *[F.col(c).desc_nulls_first() for c in self.tiebreak],
        ]


def satellite_rows(batch: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Distinct satellite rows of a hashed batch, restricted to qualifying rows."""
    return batch.filter(spec.qualifies()).select(*spec.columns).distinct()


def latest_versions(
    sat: DataFrame, spec: SatelliteSpec, as_of: Column | None = None, ties: bool = True
) -> DataFrame:
    """Newest rows per key, optionally as of a load time.

    ``ties=True`` keeps every row at the key's greatest ``load_date``;
    ``ties=False`` returns exactly one row, the last in history order.
    """
    rows = sat if as_of is None else sat.filter(F.col("load_date") <= as_of)
    if ties:
        newest = rows.groupBy(spec.key).agg(F.max("load_date").alias("load_date"))
        return rows.join(newest, [spec.key, "load_date"], "left_semi").select(*rows.columns)
    w = Window.partitionBy(spec.key).orderBy(*spec.history_order_desc())
    ranked = rows.withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def satellite_changes(
    batch: DataFrame, spec: SatelliteSpec, prior: DataFrame | None = None
) -> DataFrame:
    """History rows a batch adds under the repeatable change rule.

    ``batch`` is a hashed batch (any number of load years); ``prior`` is the
    satellite as stored before the batch's first load time, or ``None`` for
    an empty satellite.  Only the last prior row of each key takes part.
    """
    rows = batch.filter(spec.qualifies())

    def touched(rows: DataFrame) -> DataFrame | None:
        # Only keys of the batch need a predecessor: restrict the stored history
        # to them before looking for each key's last row.
        return None if prior is None else prior.select(*spec.columns).join(rows.select(spec.key).distinct(), on=spec.key, how="left_semi")

    if not spec.single:
        return change_rows(rows.select(*spec.columns), spec, touched(rows))
    few = rows.filter(F.col(spec.single).isNotNull())
    found = changes_in_order(dealt_by_key(few, spec.key, spec.columns), spec, touched(few))
    if spec.single in spec.required:
        return found
    many = rows.filter(F.col(spec.single).isNull())
    return found.unionByName(change_rows(many.select(*spec.columns), spec, touched(many)))


def changes_in_order(rows: DataFrame, spec: SatelliteSpec, prior: DataFrame | None = None) -> DataFrame:
    """As ``change_rows``, for keys with few rows each: all rows of a key are put in order by one task."""
    none = F.lit("").cast(rows.schema[spec.hashdiff].dataType)
    value = F.coalesce(spec.hashdiff, none).alias("_value")
    distinct = rows.withColumn("_value", value).groupBy(spec.key, "load_date", "effective_from", "_value").agg(*first_of_equals(spec))
    before = F.lag("_value").over(Window.partitionBy(spec.key).orderBy("load_date", "effective_from", "_value"))
    if prior is not None:
        last = prior.groupBy(spec.key).agg(F.max(F.struct("load_date", "effective_from", value)).alias("_last"))
        distinct, before = distinct.join(last, spec.key, "left"), F.coalesce(before, "_last._value")
    changes = distinct.withColumn("_before", before).where("_before is null or _before <> _value")
    return changes.withColumn(spec.hashdiff, F.nullif("_value", none)).select("*", "_first.*").select(*spec.columns)


def first_of_equals(spec: SatelliteSpec) -> list[Column]:
    """Of rows with one hash diff at one moment, the columns of the first, which stays."""
    nulls_last = [x for c in spec.tiebreak for x in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]
    known = (spec.key, "load_date", "effective_from", spec.hashdiff, *spec.tiebreak, "record_source")
    others = [c for c in spec.columns if c not in known]
    return [F.min(F.struct(*nulls_last, *others)).alias("_first"), F.min("record_source").alias("record_source")]


def change_rows(rows: DataFrame, spec: SatelliteSpec, prior: DataFrame | None = None) -> DataFrame:
    """The rows whose hash diff differs from their predecessor's in history order; repeated rows count once.

    The first row of a key follows the key's last ``prior`` row, and counts as a change if there is none.
    """
    moment = [spec.key, "load_date", "effective_from"]
    at = F.struct(*moment).alias("_at")
    none = F.lit("").cast(rows.schema[spec.hashdiff].dataType)
    value = F.coalesce(spec.hashdiff, none).alias("_value")
    others = [c for c in spec.columns if c not in (*moment, spec.hashdiff)]
    distinct = dealt(rows.select(at, value, *others), "_at", "_value").agg(*first_of_equals(spec))

    # Within a moment all hash diffs differ, so only its least one can repeat the moment before.
    moments = dealt(rows.select(*moment, value), *moment).agg(F.min("_value").alias("_least"), F.max("_value").alias("_most"))
    if prior is not None:
        last = prior.groupBy(spec.key).agg(F.max(F.struct("load_date", "effective_from", value)).alias("_last"))
        moments = moments.unionByName(
            last.select(spec.key, "_last.*").withColumnsRenamed({"_value": "_least"}).withColumn("_most", F.col("_least"))
        )
    before = F.lag("_most").over(Window.partitionBy(spec.key).orderBy("load_date", "effective_from"))
    repeats = moments.withColumn("_before", before).where("_least = _before").select(at, F.col("_least").alias("_value"))
    # Rows are joined as they were grouped, so only the repeats move; as a struct, a moment without a date equals itself.
    changes = distinct.join(repeats, ["_at", "_value"], "left_anti")
    return changes.select("_at.*", F.nullif("_value", none).alias(spec.hashdiff), "_first.*", "record_source").select(*spec.columns)


def satellite_delta(
    source: DataFrame,
    stored: DataFrame,
    spec: SatelliteSpec,
    as_of: Column,
    bounded: bool = True,
    repeats: bool = True,
) -> DataFrame:
    """Rows one run appends under the original rule (see module notes).

    ``source`` is the hashed store of every loaded year; no row is skipped,
    so a NULL key or hash diff never matches and is appended on every run.
    The original query joins stored rows to every matching source row; only
    the existence of a match matters, so a semi-join gives the same rows
    without multiplying them.  ``repeats=False`` says that no two rows of
    ``source`` are equal, which saves shuffling them to find out.
    """
    s = source.filter(F.col("load_date") <= as_of).select(*spec.columns)
    u = stored.select(spec.key, spec.hashdiff, "load_date").join(
        s.select(spec.key).distinct(), on=spec.key, how="left_semi"
    )
    if bounded:
        u = u.filter(F.col("load_date") <= s.agg(F.max("load_date")).scalar())
    latest = latest_versions(u, spec).select(spec.key, spec.hashdiff).distinct()
    return (s.distinct() if repeats else s).join(latest, on=[spec.key, spec.hashdiff], how="left_anti")


def changing_keys(source: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Keys whose rows differ in hash diff or load time.

    The original rule stores the rows of any other key once, on their first
    run, and matches them ever after.  Only rows without a key never match.
    """
    states = [spec.key, spec.hashdiff, "load_date"]
    # Dealt out by state, the rows of a customer with very many payments are split.
    distinct = source.where(F.col(spec.key).isNotNull()).select(*states).repartition(*states).distinct()
    return distinct.groupBy(spec.key).agg(F.count("*").alias("_states")).where("_states > 1").select(spec.key)


def with_changing(rows: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """``rows``, all of a key together, with ``changing``: whether the key is one of ``changing_keys``.

    Repeated rows of the other keys are left out.
    """
    state, of_key = F.struct(spec.hashdiff, "load_date"), Window.partitionBy(spec.key)
    nth = F.row_number().over(Window.partitionBy(*spec.columns).orderBy(spec.key))
    marked = rows.withColumns({"changing": F.min(state).over(of_key) != F.max(state).over(of_key), "_nth": nth})
    return marked.where("changing or _nth = 1").drop("_nth")


def values_on_days(sat: DataFrame, spec: SatelliteSpec, value: str, days: DataFrame) -> DataFrame:
    """For each (key, day) of ``days``, the last ``value`` of the key's history that was valid by that day.

    Rows without a value are passed over.  History and days are first reduced
    to one row per key and day, then read once in that order, so a key has at
    most as many rows as there are days.
    """
    last = F.max(F.struct("load_date", "effective_from", spec.hashdiff, value)).alias("_last")
    known = sat.filter(F.col(value).isNotNull()).groupBy(spec.key, F.col("effective_from").alias("day")).agg(last)
    asked = days.select(spec.key, "day", F.lit(True).alias("_asked"))
    merged = known.unionByName(asked, allowMissingColumns=True).groupBy(spec.key, "day").agg(F.max("_last").alias("_last"), F.max("_asked").alias("_asked"))
    by_then = F.max("_last").over(Window.partitionBy(spec.key).orderBy("day"))
    return merged.withColumn("_last", by_then).filter("_asked").select(spec.key, "day", f"_last.{value}")


def history_positions(sat: DataFrame, spec: SatelliteSpec) -> DataFrame:
    """Add ``version`` (1-based position in history order) and the next row's ``effective_from``."""
    w = Window.partitionBy(spec.key).orderBy(*spec.history_order())
    return sat.withColumn("version", F.row_number().over(w).cast("int")).withColumn(
        "next_effective_from", F.lead("effective_from").over(w)
    )
