"""Join helpers.

Lookups are broadcast only after their row count is checked against a bound;
past the bound the join is left to Spark, which shuffles both sides (and
splits skewed partitions when adaptive execution is on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is replicated to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows (reads at most one row more)."""
    return df.limit(max_rows + 1).count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its size is within the bound, else unchanged."""
    return F.broadcast(df) if is_small(df, max_rows) else df





def join_effective_dated(
    df: DataFrame,
    mapping: DataFrame,
    key: str,
    date_col: str,
    mapping_key: str,
    valid_from: str = "valid_from",
    valid_to: str = "valid_to",
    max_rows: int = BROADCAST_ROW_LIMIT,
) -> DataFrame:
    """Attach the mapping rows valid on each row's date; rows without one keep NULLs.

    A mapping row applies when its key equals the row's key and
    ``valid_from <= date <= valid_to``, a NULL bound being open.  The join is an
    equi-join on the key with the date test as a residual, so only rows of the
    same key are compared; the mapping is broadcast when its size is within the
    bound.  Overlapping validity periods give one row per valid mapping row.
    """
    m = checked_broadcast(mapping, max_rows)
    d = df[date_col]
    cond = (
        (df[key] == m[mapping_key])
        & (m[valid_from].isNull() | (m[valid_from] <= d))
        & (m[valid_to].isNull() | (d <= m[valid_to]))
    )
    return df.join(m, cond, "left")


def count_unmapped(joined: DataFrame, key: str, mapped: str) -> DataFrame:
    """Rows and distinct non-NULL keys that found no valid mapping (``mapped`` is NULL), in one row."""
    missing = F.col(mapped).isNull()
    return joined.agg(
        F.count_if(missing).alias("unmapped_rows"),
        F.count_distinct(F.when(missing, F.col(key))).alias("unmapped_keys"),
    )
