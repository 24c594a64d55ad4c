"""Column expressions shared by the jobs: labels, mappings, imputations and keys.

All are compositions of Spark built-ins, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Web plan names by lower-case subline; unmapped sublines keep their raw text.
PLAN_TYPES = {
    "starter": "Starter",
    "basic": "Basic",
    "standard": "Standard",
    "premium": "Premium",
    "tier 1 premium": "Premium",
    "commerce": "Commerce",
    "commerce plus": "Commerce Plus",
    "pro seo": "Marketing",
    "pro marketing": "Marketing",
}


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Case-insensitive many-to-one mapping; values without a mapping pass through."""
    c = col(c)
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, F.lower(c)), c)


def plan_type(subline: str | Column = "subline") -> Column:
    return recode(subline, PLAN_TYPES)


def classify_payment(revenue: str | Column = "revenue", converted: str | Column = "trial_converted") -> Column:
    """Free for no revenue, Free to Paid or Paid for positive revenue by the trial flag text, else NULL."""
    revenue, converted = col(revenue), col(converted)
    return (
        F.when(revenue.isNull() | (revenue == 0), F.lit("Free"))
        .when((revenue > 0) & (converted == "True"), F.lit("Free to Paid"))
        .when((revenue > 0) & (converted == "False"), F.lit("Paid"))
    )


def product_term(qty: str | Column = "term_qty", unit: str | Column = "term_unit") -> Column:
    """Quantity and unit joined by a space; NULL when either part is NULL."""
    return F.concat(col(qty).cast("string"), F.lit(" "), col(unit))


def term_unit(unit: str | Column) -> Column:
    """Year for the exact unit ``year``, Month for anything else, NULL included."""
    return F.when(col(unit) == "year", F.lit("Year")).otherwise(F.lit("Month"))


def term_qty(unit: str | Column, qty: str | Column) -> Column:
    """Half-year terms count 6 months and quarters 3; other terms keep their quantity."""
    unit = col(unit)
    return F.when(unit == "6-month", F.lit(6)).when(unit == "quarter", F.lit(3)).otherwise(col(qty))


def impute_region(region: str | Column, customer_type: str | Column) -> Column:
    """Fill a missing region from the raw customer type."""
    ctype = col(customer_type)
    fallback = F.when(ctype.isin("US Independent", "Partner"), F.lit("United States")).otherwise(
        F.lit("Rest of World (RoW)")
    )
    return F.coalesce(col(region), fallback)


def impute_customer_type(customer_type: str | Column, region: str | Column) -> Column:
    """Fill a missing customer type from the raw region; NULL when both are missing."""
    region = col(region)
    fallback = F.when(region == "United States", F.lit("US Independent")).when(
        region.isNotNull(), F.lit("International Independent")
    )
    return F.coalesce(col(customer_type), fallback)


def category_band(count: str | Column) -> Column:
    """Customer band by product categories held: 4+, 3, 2, and everything else."""
    count = col(count)
    return (
        F.when(count >= 4, F.lit("4 + Products"))
        .when(count == 3, F.lit("3 Products"))
        .when(count == 2, F.lit("2 Products"))
        .otherwise(F.lit("Not 2+ Product"))
    )


def first_true_label(pairs: Sequence[tuple[str | Column, str]], default: str | None = None) -> Column:
    """Label of the first flag that is true, in the given priority order."""
    expr = None
    for flag, label in pairs:
        expr = F.when(col(flag), F.lit(label)) if expr is None else expr.when(col(flag), F.lit(label))
    return expr.otherwise(F.lit(default))


def two_way_label(cond: Column, true_label: str, false_label: str) -> Column:
    """Two-valued label; an unknown condition takes the false side."""
    return F.when(cond, F.lit(true_label)).otherwise(F.lit(false_label))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """Double ratio that is NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def dimension_key(cols: Sequence[str | Column]) -> Column:
    """Stable MD5 key of a tuple of text values.

    Each value is written as its length, ``:`` and the text, and NULL as ``~``,
    joined by ``|``.  The length prefix makes the encoding unambiguous, so equal
    keys mean equal tuples and NULL differs from every text.
    """
    parts = [
        F.when(col(c).isNull(), F.lit("~")).otherwise(F.concat(F.length(col(c)).cast("string"), F.lit(":"), col(c)))
        for c in cols
    ]
    return F.md5(F.concat_ws("|", *parts))


# Ticket references written in comments: the comment opener, 'jira:' and an id
# such as ABC-123, case-insensitive.
LINE_COMMENT_TAG = r"(?i)--\s*jira:\s*([a-z]+-[0-9]+)"
BLOCK_COMMENT_TAG = r"(?i)/\*\s*jira:\s*([a-z]+-[0-9]+)"


def ticket_tag(text: str | Column) -> Column:
    """First ticket id in a line comment, else in a block comment, else NULL."""
    text = col(text)
    line = F.nullif(F.regexp_extract(text, LINE_COMMENT_TAG, 1), F.lit(""))
    block = F.nullif(F.regexp_extract(text, BLOCK_COMMENT_TAG, 1), F.lit(""))
    return F.coalesce(line, block)
