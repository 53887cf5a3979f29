"""Business keys, hash keys and change fingerprints as Spark column expressions.

Every key is built from built-in functions so it stays inside whole-stage
code generation and gives the same value on every executor and in every run.

Business keys
    Numbers become their decimal text; texts are trimmed of spaces, a blank
    text becomes NULL, and case and Unicode form are kept as stored.

Hashes
    ``hash(parts)`` is the lower-case hex MD5 of the UTF-8 text that joins the
    parts with ``;``, each part written ``~`` when NULL and
    ``<character count>:<text>`` otherwise.  The length prefix keeps
    ``('a;b', 'c')`` and ``('a', 'b;c')`` apart, and the ``~`` marker keeps
    ``('a', NULL)`` and ``(NULL, 'a')`` apart.  A hash key is NULL when every
    part is NULL; a hash diff (payload fingerprint) never is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A billing period is four digits, a dash and a month 1..12 in one or two digits.
BILLING_PERIOD_PATTERN = r"^[0-9]{4}-(0?[1-9]|1[0-2])\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_key(c: Column | str) -> Column:
    """Raw text trimmed of spaces, blank as NULL, case kept."""
    return F.nullif(F.trim(_col(c)), F.lit(""))


def number_key(c: Column | str) -> Column:
    """A whole number as its decimal text."""
    return _col(c).cast("string")


def _encode(part: Column) -> Column:
    text = part.cast("string")
    # concat is NULL when the part is NULL, which then becomes the '~' marker.
    return F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~"))


def _fingerprint(parts: list[Column]) -> Column:
    return F.md5(F.concat_ws(";", *[_encode(p) for p in parts]))


def hash_key(*cols: Column | str) -> Column:
    """Deterministic hub or link key; NULL when every part is NULL."""
    parts = [_col(c) for c in cols]
    all_null = F.coalesce(*[p.cast("string") for p in parts]).isNull() if len(parts) > 1 else parts[0].isNull()
    return F.when(all_null, F.lit(None).cast("string")).otherwise(_fingerprint(parts))


def hash_diff(*cols: Column | str) -> Column:
    """Payload fingerprint for change detection; never NULL.

    Dates are written ``YYYY-MM-DD`` and decimals as plain text with their
    scale (``-12.50``), which is how both casts to string render them.
    """
    return _fingerprint([_col(c) for c in cols])


def valid_billing_period(c: Column | str) -> Column:
    """True when the trimmed period is ``YYYY-M`` or ``YYYY-MM`` with month 1..12."""
    return F.coalesce(F.trim(_col(c)).rlike(BILLING_PERIOD_PATTERN), F.lit(False))


def billing_year(c: Column | str) -> Column:
    """Year of a valid billing period; NULL for an invalid one."""
    t = F.trim(_col(c))
    return F.when(valid_billing_period(t), F.substring(t, 1, 4).cast("int"))


def billing_month_text(c: Column | str) -> Column:
    """A valid billing period as zero-padded ``YYYY-MM``; NULL for an invalid one."""
    t = F.trim(_col(c))
    month = F.substring_index(t, "-", -1).cast("int")
    return F.when(
        valid_billing_period(t),
        F.concat(F.substring(t, 1, 4), F.lit("-"), F.lpad(month.cast("string"), 2, "0")),
    )


def year_start(year: int) -> Column:
    """Midnight of 1 January of ``year`` as a zone-less timestamp literal."""
    return F.lit(f"{int(year):04d}-01-01 00:00:00").cast("timestamp_ntz")


def load_date_of(event: Column | str) -> Column:
    """Logical load time of a scheduled yearly run: 1 January of the event's year.

    A date cast to a zone-less timestamp does not depend on the session time zone.
    """
    return F.trunc(_col(event).cast("date"), "year").cast("timestamp_ntz")
