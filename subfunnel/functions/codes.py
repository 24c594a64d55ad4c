"""Tracking-code lists: splitting packed lists into tokens and pattern matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subfunnel.functions.columns import col

# Codes inside one funnel list are joined by these three characters.
CODE_SEPARATOR = "|~|"

# Funnel lists from the latest stage to the earliest, with the stage names used in reports.
FUNNEL_LISTS = [
    ("payment", "payment_codes"),
    ("checkout", "checkout_codes"),
    ("cart", "cart_codes"),
    ("click", "click_codes"),
    ("impression", "impression_codes"),
]


def literal_regex(text: str) -> str:
    """A Java regular expression matching ``text`` literally."""
    return "".join(ch if ch.isalnum() else "\\" + ch for ch in text)


def split_codes(c: str | Column, sep: str = CODE_SEPARATOR) -> Column:
    """Tokens of a packed list: split on the literal separator, empty tokens dropped.

    A NULL list gives an empty array.
    """
    parts = F.split(F.coalesce(col(c), F.lit("")), literal_regex(sep))
    return F.filter(parts, lambda t: t != F.lit(""))


def wrapped(c: str | Column, sep: str = CODE_SEPARATOR) -> Column:
    """The list with a separator on both ends; NULL counts as an empty list."""
    return F.concat(F.lit(sep), F.coalesce(col(c), F.lit("")), F.lit(sep))
