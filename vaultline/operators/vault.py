"""Data Vault hubs and links: one row per business key or relationship, first sighting kept.

Hubs and links only grow.  A run's delta is the set of keys of the batch that
the stored table lacks, each stamped with its earliest ``load_date``.

Scale: the batch is first reduced to one row per key by a grouped ``min``.
Spark combines customers, accounts and periods map-side before the shuffle, so
a customer that makes a third of all payments costs one partial row per input
partition, not a hot task.  Payments hardly repeat, so their links are grouped
after the shuffle only.  The anti-join then meets one row per key on each side.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from vaultline.operators.staging import dealt_by_key


@dataclass(frozen=True)
class HubSpec:
    """A hub: its hash key, its business key and the table name."""

    name: str
    pk: str
    key: str

    @property
    def columns(self) -> list[str]:
        return [self.pk, self.key, "load_date", "record_source"]

    def qualifies(self) -> Column:
        return F.col(self.key).isNotNull()


@dataclass(frozen=True)
class LinkSpec:
    """A link: its hash key, the columns it carries and the rows that qualify.

    ``carried`` columns are functions of ``pk``; ``chosen`` columns are not,
    and take the value of the first sighting (earliest ``load_date``, then the
    smallest value).  A link with about one row per payment is ``per_payment``;
    others can have relationships that a great many payments share.
    """

    name: str
    pk: str
    carried: tuple[str, ...]
    required: tuple[str, ...]
    any_of: tuple[str, ...] = ()
    chosen: tuple[str, ...] = ()
    output: tuple[str, ...] = field(default=())
    per_payment: bool = False

    @property
    def columns(self) -> list[str]:
        if self.output:
            return list(self.output)
        return [self.pk, *self.carried, *self.chosen, "load_date", "record_source"]

    def qualifies(self) -> Column:
        cond = F.lit(True)
        for c in self.required:
            cond = cond & F.col(c).isNotNull()
        if self.any_of:
            any_cond = F.lit(False)
            for c in self.any_of:
                any_cond = any_cond | F.col(c).isNotNull()
            cond = cond & any_cond
        return cond


def dealt(rows: DataFrame, *keys: str) -> GroupedData:
    """``rows`` by ``keys`` that few rows share, dealt out before they are grouped.

    Combining them earlier would sort every input partition, and spill large
    ones to disk, only to find about as many groups as rows.
    """
    return rows.repartition(*keys).groupBy(*keys)


def first_seen(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per key with its earliest ``load_date`` and the source that delivered it then.

    The dates of each source come first: Spark finds these by hashing, without
    sorting the rows, and only they are left to be compared.
    """
    dates = rows.groupBy(*keys, "record_source").agg(F.min("load_date").alias("load_date"))
    return dates.groupBy(*keys).agg(F.min(F.struct("load_date", "record_source")).alias("_first")).select(*keys, "_first.*")


def hub_rows(batch: DataFrame, spec: HubSpec) -> DataFrame:
    """One row per key of the batch with its earliest ``load_date`` and the source that delivered it then."""
    return first_seen(batch.filter(spec.qualifies()), spec.pk, spec.key).select(*spec.columns)


def link_rows(batch: DataFrame, spec: LinkSpec) -> DataFrame:
    """One row per relationship of the batch with its first sighting and the source that delivered it then."""
    at_first = ["load_date", *spec.chosen]
    keys = [c for c in spec.columns if c not in (*at_first, "record_source")]
    rows = batch.filter(spec.qualifies())
    if not spec.per_payment:
        return first_seen(rows, *keys).select(*spec.columns)
    first = F.min(F.struct(*at_first)).alias("_first")
    source = F.min(F.struct("load_date", "record_source"))["record_source"].alias("record_source")
    found = dealt_by_key(rows, spec.pk, spec.columns).groupBy(*keys).agg(first, source)
    return found.select("*", "_first.*").select(*spec.columns)


def new_keys(candidates: DataFrame, stored: DataFrame, pk: str) -> DataFrame:
    """Candidate rows whose key the stored table lacks."""
    return candidates.join(stored.select(pk), on=pk, how="left_anti")


def hub_delta(batch: DataFrame, stored: DataFrame, spec: HubSpec) -> DataFrame:
    """Hub rows a run appends: keys of the batch not yet in the hub."""
    return new_keys(hub_rows(batch, spec), stored, spec.pk)


def known_rows(batch: DataFrame, stored: DataFrame, spec: HubSpec | LinkSpec) -> DataFrame:
    """Stored rows whose key occurs in the batch.

    The batch's keys come straight from its rows, so that Spark can make a Bloom
    filter of them and drop most stored rows in the scan, before their shuffle.
    """
    return stored.join(batch.filter(spec.qualifies()).select(spec.pk), spec.pk, "left_semi")


def link_delta(batch: DataFrame, stored: DataFrame, spec: LinkSpec) -> DataFrame:
    """Link rows a run appends: relationships of the batch not yet in the link."""
    return new_keys(link_rows(batch, spec), known_rows(batch, stored.select(spec.pk), spec), spec.pk)
