"""The payment warehouse model: hubs, links and satellites over the hashed batch.

Two versions exist.  The first-version warehouse has three hubs, two links
and the customer and payment satellites under the original change rule; the
final warehouse adds the account-pay link and the pay satellite and loads all
satellites under the repeatable change rule.
"""

from __future__ import annotations

from pyspark.sql import types as T

from vaultline.operators.satellites import SatelliteSpec
from vaultline.operators.vault import HubSpec, LinkSpec

HUB_USER = HubSpec("hub_user", "user_pk", "user_key")
HUB_ACCOUNT = HubSpec("hub_account", "account_pk", "account_key")
HUB_BILLING_PERIOD = HubSpec("hub_billing_period", "billing_period_pk", "billing_period_key")

LINK_USER_ACCOUNT = LinkSpec(
    "link_user_account",
    pk="user_account_pk",
    carried=("user_pk", "account_pk", "user_key", "account_key"),
    required=("user_key", "account_key"),
)

# A payment's link: account, document and billing period.  The account and the
# period must be known and the document must have a type or a number.
LINK_ACCOUNT_BILLING_PAYMENT = LinkSpec(
    "link_account_billing_payment",
    pk="pay_pk",
    carried=("account_pk", "payment_pk", "billing_period_pk"),
    required=("account_key", "billing_period_key"),
    any_of=("pay_doc_type_key", "pay_doc_num_key"),
    per_payment=True,
)

# The same payments carrying their payer; a payment paid under two customers in
# its first year keeps the smallest customer key.
LINK_ACCOUNT_PAY = LinkSpec(
    "link_account_pay",
    pk="pay_pk",
    carried=("account_pk", "billing_period_pk"),
    required=("account_key", "billing_period_key", "user_key"),
    any_of=("pay_doc_type_key", "pay_doc_num_key"),
    chosen=("user_pk",),
    output=("pay_pk", "account_pk", "user_pk", "billing_period_pk", "load_date", "record_source"),
    per_payment=True,
)

SAT_USER = SatelliteSpec("sat_user", key="user_pk", hashdiff="user_hashdif", payload=("phone",))

SAT_PAYMENT = SatelliteSpec(
    "sat_payment", key="payment_pk", hashdiff="payment_hashdif", payload=("pay_date", "sum"), single="pay_doc_num_key"
)

SAT_PAY = SatelliteSpec(
    "sat_pay",
    key="pay_pk",
    hashdiff="payment_hashdif",
    payload=("pay_doc_num", "pay_doc_type", "pay_date", "sum"),
    required=("account_key", "billing_period_key"),
    any_of=("pay_doc_type_key", "pay_doc_num_key"),
    tiebreak=("pay_doc_type",),
    single="billing_period_key",
)

HUBS = (HUB_USER, HUB_ACCOUNT, HUB_BILLING_PERIOD)
LINKS_V1 = (LINK_USER_ACCOUNT, LINK_ACCOUNT_BILLING_PAYMENT)
LINKS = (LINK_USER_ACCOUNT, LINK_ACCOUNT_BILLING_PAYMENT, LINK_ACCOUNT_PAY)
SATELLITES_V1 = (SAT_USER, SAT_PAYMENT)
SATELLITES = (SAT_USER, SAT_PAY, SAT_PAYMENT)

_STR = T.StringType()
_TS = T.TimestampNTZType()
_TYPES = {
    "user_id": T.LongType(),
    "pay_doc_num": T.LongType(),
    "pay_date": T.DateType(),
    "effective_from": T.DateType(),
    "sum": T.DecimalType(18, 2),
    "received_at": T.TimestampNTZType(),
    "late": T.IntegerType(),
    "load_date": _TS,
    "load_year": T.IntegerType(),
    "period_year": T.IntegerType(),
}


def schema_of(columns: list[str], part_col: str | None = "load_year") -> T.StructType:
    """Stored schema of a vault table: its columns plus the year partition column."""
    cols = list(columns) + ([part_col] if part_col else [])
    return T.StructType([T.StructField(c, _TYPES.get(c, _STR)) for c in cols])
