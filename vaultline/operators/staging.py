"""From raw payments to the hashed operational batch.

``derive_business_keys`` adds the five business keys and the validity date;
``hash_payment_batch`` adds the source tag, six hash keys, two hash diffs and
the load time.  Both are single projections: no shuffle, one code-generated
stage fused with the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions.keys import hash_diff, hash_key, load_date_of, number_key, text_key
from vaultline.sources.tables import PAYMENT_COLUMNS

RECORD_SOURCE = "stg_payment"

BUSINESS_KEYS = [
    "user_key",
    "account_key",
    "pay_doc_type_key",
    "pay_doc_num_key",
    "billing_period_key",
]

HASH_KEYS = [
    "user_pk",
    "account_pk",
    "billing_period_pk",
    "payment_pk",
    "pay_pk",
    "user_account_pk",
]

HASH_DIFFS = ["user_hashdif", "payment_hashdif"]

HASHES = {*HASH_KEYS, *HASH_DIFFS}

#: The columns that each hash of a batch follows from, but for hashes that rows are dealt out by.
HASHED_FROM = {
    "user_pk": ["user_key"],
    "account_pk": ["account_key"],
    "billing_period_pk": ["billing_period_key"],
    "payment_pk": ["pay_doc_type_key", "pay_doc_num_key"],
    "user_hashdif": ["phone"],
    "payment_hashdif": ["pay_date", "sum"],
}

HASHED_COLUMNS = (
    PAYMENT_COLUMNS
    + BUSINESS_KEYS
    + ["record_source"]
    + HASH_KEYS
    + HASH_DIFFS
    + ["effective_from", "load_date"]
)


def packed(rows: DataFrame) -> DataFrame:
    """Hashes as 16 bytes in place of 32 hex digits, in the same order: half as much to shuffle."""
    return rows.withColumns({c: F.unhex(c) for c, kind in rows.dtypes if c in HASHES and kind == "string"})


def unpacked(rows: DataFrame) -> DataFrame:
    """Packed hashes as the hex digits that tables store."""
    return rows.withColumns({c: F.lower(F.hex(c)) for c, kind in rows.dtypes if c in HASHES and kind == "binary"})


def dealt_by_key(batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``columns`` of a hashed batch, all rows of a ``key`` together.

    Hashes can't be compressed, so those that follow from other columns are
    worked out after the shuffle.
    """
    kinds, hashes = dict(batch.dtypes), hash_key_columns() | hash_diff_columns()
    later = {c for c in columns if c != key and c in HASHED_FROM and kinds.keys() >= set(HASHED_FROM[c])}
    moved = dict.fromkeys(x for c in columns for x in (HASHED_FROM[c] if c in later else [c]))
    rows = batch.select(*moved).repartition(key)
    return rows.select(*[(F.unhex(hashes[c]) if kinds[c] == "binary" else hashes[c]).alias(c) if c in later else c for c in columns])


def business_key_columns() -> dict[str, Column]:
    return {
        "user_key": number_key("user_id"),
        "account_key": text_key("account"),
        "pay_doc_type_key": text_key("pay_doc_type"),
        "pay_doc_num_key": number_key("pay_doc_num"),
        "billing_period_key": text_key("billing_period"),
    }


def derive_business_keys(payments: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """The raw columns, the five business keys and ``effective_from`` (= ``pay_date``).

    ``carry`` names further input columns to keep (e.g. an arrival time).
    """
    keys = business_key_columns()
    return payments.select(
        *PAYMENT_COLUMNS,
        *carry,
        *[keys[k].alias(k) for k in BUSINESS_KEYS],
        F.col("pay_date").alias("effective_from"),
    )


def hash_key_columns() -> dict[str, Column]:
    """The six hub and link keys over the business keys."""
    return {
        "user_pk": hash_key("user_key"),
        "account_pk": hash_key("account_key"),
        "billing_period_pk": hash_key("billing_period_key"),
        "payment_pk": hash_key("pay_doc_type_key", "pay_doc_num_key"),
        "pay_pk": hash_key("account_key", "pay_doc_type_key", "pay_doc_num_key", "billing_period_key"),
        "user_account_pk": hash_key("user_key", "account_key"),
    }


def hash_diff_columns() -> dict[str, Column]:
    """Fingerprints of the customer payload (phone) and the payment payload (date, amount)."""
    return {
        "user_hashdif": hash_diff("phone"),
        "payment_hashdif": hash_diff("pay_date", "sum"),
    }


def hash_payment_batch(
    payments: DataFrame,
    load_date: Column | None = None,
    record_source: str = RECORD_SOURCE,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """The 24-column hashed batch, one row per payment row, repeats kept.

    ``load_date`` defaults to 1 January of each row's ``pay_date`` year, the
    logical time of the scheduled run that loads it; a single yearly run
    passes its own constant instead.
    """
    keyed = derive_business_keys(payments, carry)
    hashes = {**hash_key_columns(), **hash_diff_columns()}
    return keyed.select(
        *carry,
        *PAYMENT_COLUMNS,
        *BUSINESS_KEYS,
        F.lit(record_source).alias("record_source"),
        *[hashes[h].alias(h) for h in HASH_KEYS + HASH_DIFFS],
        "effective_from",
        (load_date if load_date is not None else load_date_of("pay_date")).alias("load_date"),
    )
