"""Join helpers: effective-dated lookups and size-checked broadcasts."""

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from subfunnel.operators.joins import checked_broadcast, count_unmapped, is_small, join_effective_dated

D = dt.date


def _plans(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(extended=True)
    return out.getvalue()


def test_effective_dated_mapping_applies_on_the_row_date(spark):
    # Made-up rows: tracking codes with dated group assignments.
    facts = spark.createDataFrame(
        [("a", D(2025, 1, 5)), ("a", D(2025, 2, 5)), ("a", D(2025, 3, 5)), ("b", D(2025, 1, 1)), (None, D(2025, 1, 1)),
         ("c", D(2025, 1, 1))],
        "code string, day date",
    )
    mapping = spark.createDataFrame(
        [("a", "search", D(2025, 1, 1), D(2025, 1, 31)), ("a", "social", D(2025, 2, 1), None),
         ("b", "email", None, D(2024, 12, 31)), ("c", "x", None, None), ("c", "y", D(2025, 1, 1), D(2025, 1, 1))],
        "m_code string, grp string, valid_from date, valid_to date",
    )
    joined = join_effective_dated(facts, mapping, "code", "day", "m_code")
    got = sorted((r.code or "", r.day, r.grp or "") for r in joined.collect())
    assert got == [
        ("", D(2025, 1, 1), ""),
        ("a", D(2025, 1, 5), "search"),
        ("a", D(2025, 2, 5), "social"),
        ("a", D(2025, 3, 5), "social"),
        ("b", D(2025, 1, 1), ""),
        ("c", D(2025, 1, 1), "x"),
        ("c", D(2025, 1, 1), "y"),
    ]
    stats = count_unmapped(joined, "code", "grp").first()
    assert (stats.unmapped_rows, stats.unmapped_keys) == (2, 1)
    # Past the broadcast bound the same join runs by shuffle.
    shuffled = join_effective_dated(facts, mapping, "code", "day", "m_code", max_rows=1)
    assert sorted((r.code or "", r.day, r.grp or "") for r in shuffled.collect()) == got


def test_broadcast_only_within_the_bound(spark):
    small = spark.range(5)
    assert is_small(small, 5) and not is_small(small, 4)
    lookup = spark.range(3).withColumnRenamed("id", "k")
    hinted = small.join(checked_broadcast(lookup, 3), small["id"] == F.col("k"))
    plain = small.join(checked_broadcast(lookup, 2), small["id"] == F.col("k"))
    assert "strategy=broadcast" in _plans(hinted)
    assert "strategy=broadcast" not in _plans(plain)
