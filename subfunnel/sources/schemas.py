"""Declared schemas of the raw feeds.

A bill line carries the expiring bill (``prior_`` columns) beside its renewal
(``renewal_`` columns); both sides share one column list, so the subscription
schema is built from that list once per side.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Columns that describe one bill, present once per side of a subscription row.
BILL_SIDE_COLUMNS = [
    ("customer_id", "bigint"), ("bill_id", "bigint"), ("line_number", "int"), ("product_id", "bigint"),
    ("group", "string"), ("category", "string"), ("line", "string"), ("version", "string"),
    ("subline", "string"), ("country_code", "string"), ("country", "string"), ("region", "string"),
    ("customer_type", "string"), ("pillar_1", "boolean"), ("pillar_2", "boolean"),
    ("pillar_3", "boolean"), ("pillar_4", "boolean"), ("pillar_5", "boolean"),
    ("term_unit", "string"), ("term_qty", "int"), ("channel", "string"), ("currency", "string"),
    ("reseller_type", "string"), ("purchase_kind", "string"), ("bulk", "boolean"),
    ("refunded", "boolean"), ("payable", "boolean"), ("primary", "boolean"),
    ("revenue", "decimal(18,2)"), ("exclude_reason", "string"),
]

SUBSCRIPTION_HEAD = [
    ("resource_id", "string"), ("family", "string"), ("cancel_date", "date"), ("purchase_date", "date"),
    ("paid_through_date", "date"), ("billing_due_date", "date"), ("renewal_date", "date"),
    ("sequence_number", "int"), ("bill_type", "string"), ("timing", "string"),
    ("timing_monthly", "string"), ("auto_renew", "boolean"), ("free_receipt", "boolean"),
    ("on_time", "boolean"), ("expiry_qty", "int"), ("original_expiry_qty", "int"),
    ("renewal_qty", "int"), ("renewal_month_qty", "int"), ("expected_receipt", "decimal(18,2)"),
    ("renewal_receipt", "decimal(18,2)"), ("renewal_list_price", "decimal(18,2)"),
    ("renewal_revenue_cc", "decimal(18,2)"),
]


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


SUBSCRIPTIONS = (
    SUBSCRIPTION_HEAD
    + [(f"prior_{n}", t) for n, t in BILL_SIDE_COLUMNS]
    + [(f"renewal_{n}", t) for n, t in BILL_SIDE_COLUMNS]
    + [("loaded_at", "timestamp_ntz")]
)

SESSIONS = [
    ("session_id", "string"), ("activity_date", "date"), ("channel", "string"), ("device", "string"),
    ("region", "string"), ("customer_state", "string"), ("country", "string"), ("page_paths", "string"),
    ("business_unit", "string"), ("landing_group", "string"), ("session_cnt", "int"),
    ("advance_cnt", "int"), ("revenue_session_cnt", "int"), ("new_revenue_session_cnt", "int"),
    ("payment_codes", "string"), ("checkout_codes", "string"), ("cart_codes", "string"),
    ("click_codes", "string"), ("impression_codes", "string"), ("sales_eligible", "boolean"),
    ("exclude_reason", "string"), ("loaded_at", "timestamp_ntz"),
]

PURCHASES = [
    ("bill_id", "bigint"), ("line_number", "int"), ("activity_date", "date"), ("session_id", "string"),
    ("code", "string"), ("term_qty", "int"), ("term_unit", "string"), ("subline", "string"),
    ("trial_converted", "string"), ("units", "int"), ("revenue", "decimal(18,2)"), ("line", "string"),
    ("channel", "string"), ("exclude_reason", "string"), ("purchase_kind", "string"),
    ("refunded", "boolean"), ("charged_back", "boolean"),
]

CUSTOMER_HISTORY = [
    ("customer_id", "bigint"), ("snap_start", "date"), ("snap_end", "date"), ("multi_product", "boolean"),
    ("category_count", "int"), ("exclude_reason", "string"), ("source_type", "string"),
]

CUSTOMER_CURRENT = [("customer_id", "bigint"), ("multi_product", "boolean"), ("source_type", "string")]

MIGRATIONS = [
    ("customer_id", "bigint"), ("resource_id", "string"), ("family", "string"), ("bill_id", "bigint"),
    ("line_number", "int"), ("kind", "string"),
]

PRODUCTS = [
    ("product_id", "bigint"), ("fin_group", "string"), ("fin_category", "string"), ("fin_line", "string"),
    ("fin_subline", "string"), ("forecast_group", "string"), ("class", "string"), ("subclass", "string"),
    ("segment", "string"),
]

COUNTRY_MAP = [("country_code", "string"), ("subregion", "string")]
CODE_RANKING = [("code", "string"), ("rank", "int")]
CODE_GROUPS = [("code", "string"), ("code_group", "string")]

RUN_LOG = [
    ("dataset", "string"), ("max_date", "date"), ("expected_date", "date"), ("run_ts", "timestamp_ntz"),
    ("status", "string"), ("row_count", "bigint"), ("error", "string"),
]

INPUTS: dict[str, list[tuple[str, str]]] = {
    "subscriptions": SUBSCRIPTIONS,
    "sessions": SESSIONS,
    "purchases": PURCHASES,
    "customer_history": CUSTOMER_HISTORY,
    "customer_current": CUSTOMER_CURRENT,
    "migrations": MIGRATIONS,
    "products": PRODUCTS,
    "country_map": COUNTRY_MAP,
    "code_ranking": CODE_RANKING,
    "code_groups": CODE_GROUPS,
    "run_log": RUN_LOG,
}

# The columns a loaded bill line is reported with.
SUBSCRIPTION_REPORT_COLUMNS = [
    "prior_bill_id", "prior_line_number", "resource_id", "family", "prior_customer_id",
    "prior_product_id", "purchase_date", "paid_through_date", "billing_due_date", "cancel_date",
    "renewal_date", "renewal_bill_id", "renewal_line_number", "expected_receipt", "renewal_receipt",
    "prior_revenue", "renewal_revenue", "loaded_at",
]


def struct_type(columns: list[tuple[str, str]]) -> StructType:
    """The schema as a StructType (needs an active session to parse the types)."""
    return StructType.fromDDL(_ddl(columns))


def ddl(name: str) -> str:
    return _ddl(INPUTS[name])
