"""SQL fragments for the DuckDB queries that state what the jobs return.

They state the key and hash rules of ``vaultline.functions.keys`` in plain
SQL, so each job can be checked against a DuckDB query over the same
tables.  ``||`` is used wherever a part can be NULL, which behaves the same
in both engines.
"""

from __future__ import annotations


def text_key(col: str) -> str:
    return f"NULLIF(trim({col}, ' '), '')"


def number_key(col: str) -> str:
    return f"CAST({col} AS VARCHAR)"


def _encode(part: str) -> str:
    return f"CASE WHEN ({part}) IS NULL THEN '~' ELSE CAST(length({part}) AS VARCHAR) || ':' || ({part}) END"


def hash_diff(*parts: str) -> str:
    return "md5(" + " || ';' || ".join(_encode(p) for p in parts) + ")"


def hash_key(*parts: str) -> str:
    all_null = " AND ".join(f"({p}) IS NULL" for p in parts)
    return f"CASE WHEN {all_null} THEN NULL ELSE {hash_diff(*parts)} END"


# The five business keys of a payment row, as select items.
BUSINESS_KEYS = (
    f"{number_key('user_id')} AS user_key, "
    f"{text_key('account')} AS account_key, "
    f"{text_key('pay_doc_type')} AS pay_doc_type_key, "
    f"{number_key('pay_doc_num')} AS pay_doc_num_key, "
    f"{text_key('billing_period')} AS billing_period_key"
)

# Loaded payments: payment dates in 2013 to 2020.
LOADED = "pay_date >= DATE '2013-01-01' AND pay_date < DATE '2021-01-01'"

# The hashed batch of every loaded year, as a derived table named ``b``.
HASHED_BATCH = f"""(
  SELECT k.*,
         'stg_payment' AS record_source,
         {hash_key('user_key')} AS user_pk,
         {hash_key('account_key')} AS account_pk,
         {hash_key('billing_period_key')} AS billing_period_pk,
         {hash_key('pay_doc_type_key', 'pay_doc_num_key')} AS payment_pk,
         {hash_key('account_key', 'pay_doc_type_key', 'pay_doc_num_key', 'billing_period_key')} AS pay_pk,
         {hash_key('user_key', 'account_key')} AS user_account_pk,
         {hash_diff('phone')} AS user_hashdif,
         {hash_diff('CAST(pay_date AS VARCHAR)', 'CAST("sum" AS VARCHAR)')} AS payment_hashdif,
         pay_date AS effective_from,
         CAST(date_trunc('year', pay_date) AS TIMESTAMP) AS load_date
  FROM (SELECT *, {BUSINESS_KEYS} FROM stg_payment WHERE {LOADED}) k
) b"""

VALID_PERIOD = "regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-(0?[1-9]|1[0-2])')"


def valid_period(col: str) -> str:
    return VALID_PERIOD.format(c=col)


def period_year(col: str) -> str:
    return f"CAST(substr(trim({col}, ' '), 1, 4) AS INTEGER)"
