"""Ranked marketing attribution of web sessions and the site performance table.

A session carries five lists of tracking codes, one per funnel stage.  The
winning code of a session-day is the code of its own order when it bought;
otherwise the best-ranked code seen in any stage (rank outweighs stage);
otherwise ``Not attributed``.  The ranking is data (``code``, ``rank``), not a
chain of CASE arms, so the match is one join against it.

Joins and aggregations all key on (``session_id``, ``activity_date``), so the
inputs shuffle once on that key and the joins between them need no further
exchange.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from subfunnel.functions import codes as C
from subfunnel.functions.columns import PLAN_TYPES, classify_payment, plan_type, product_term
from subfunnel.operators.joins import checked_broadcast, join_effective_dated
from subfunnel.operators.ranking import global_row_number

SESSION_KEY = ["session_id", "activity_date"]

# Product lines whose new web purchases are attributed.
WEB_LINES = ("Websites and Marketing", "Website Builder")

NOT_ATTRIBUTED = "Not attributed"

TRAFFIC_DIMENSIONS = [
    "channel", "device", "region", "customer_state", "landing_group", "country", "page_paths", "business_unit",
]
PRODUCT_DIMENSIONS = ["order_code", "product_term", "plan_type", "payment_class"]

PERFORMANCE_COLUMNS = (
    ["activity_date"] + TRAFFIC_DIMENSIONS + ["winning_code", "stage"] + PRODUCT_DIMENSIONS
    + ["sessions", "session_cnt", "advance_sessions", "new_revenue_sessions", "purchase_sessions",
       "units", "revenue", "code_group"]
)


def _nulls_last(*cols: str) -> Column:
    """Struct ordering the columns ascending with NULLs after every value."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c)]
    return F.struct(*parts)


# ---------------------------------------------------------------------------
# Purchases


def new_web_purchases(purchases: DataFrame, lo: dt.date, hi: dt.date, lines=WEB_LINES) -> DataFrame:
    """New, kept web purchases of the attributed lines in ``[lo, hi]``; a NULL in any test drops the row."""
    return purchases.filter(
        F.col("activity_date").between(F.lit(lo), F.lit(hi))
        & F.col("line").isin(*lines)
        & (F.col("channel") == "Web")
        & F.col("exclude_reason").isNull()
        & (F.col("refunded") == F.lit(False))
        & (F.col("charged_back") == F.lit(False))
        & (F.col("purchase_kind") == "New Purchase")
    )


def session_purchases(purchases: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Units and revenue per (date, session, code, term, plan, payment class).

    ``purchase_session`` is 1 on one row per session id across all dates: the
    least code (NULL last), then term, plan and payment class, then the date.
    The choice is an aggregate of partial minima joined back, so a session id
    with very many rows (NULL included) is not gathered into one task.
    """
    keys = ["activity_date", "session_id", "code", "product_term", "plan_type", "payment_class"]
    rows = (
        new_web_purchases(purchases, lo, hi)
        .select(
            "activity_date", "session_id", "code",
            product_term().alias("product_term"),
            plan_type().alias("plan_type"),
            classify_payment().alias("payment_class"),
            "units", "revenue",
        )
        .groupBy(*keys)
        .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue").alias("revenue"))
    )
    order = _nulls_last("code", "product_term", "plan_type", "payment_class", "activity_date")
    ranked = rows.withColumn("_order", order)
    best = ranked.groupBy("session_id").agg(F.min("_order").alias("_best"))
    r, b = ranked.alias("r"), best.alias("b")
    return (
        r.join(b, F.col("r.session_id").eqNullSafe(F.col("b.session_id")), "left")
        .select(
            *[F.col(f"r.{k}") for k in keys],
            F.col("r.units"), F.col("r.revenue"),
            F.when(F.col("r._order") == F.col("b._best"), 1).otherwise(0).cast("int").alias("purchase_session"),
        )
    )


def order_codes(purchase_rows: DataFrame) -> DataFrame:
    """The least code of each session-day's purchase rows (NULL when all are NULL)."""
    return (
        purchase_rows.filter(F.col("session_id").isNotNull())
        .groupBy(*SESSION_KEY)
        .agg(F.min("code").alias("order_code"))
    )


# ---------------------------------------------------------------------------
# Sessions and touchpoints


def eligible_session_rows(sessions: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Sales-eligible, kept sessions with an id in ``[lo, hi]`` (filter only; no deduplication)."""
    return sessions.filter(
        F.col("activity_date").between(F.lit(lo), F.lit(hi))
        & (F.col("sales_eligible") == F.lit(True))
        & F.col("session_id").isNotNull()
        & F.col("exclude_reason").isNull()
    )


def eligible_sessions(sessions: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Eligible session rows, each repeated delivery kept once.

    The rows are hash-distributed on (session, date) before the whole-row
    deduplication; that distribution satisfies the deduplication and every
    later step keyed on the session-day (touchpoints, best code, the joins), so
    the session rows -- the widest input, with long page-path lists -- are
    shuffled once.  The key is nearly unique and never NULL here, so no
    partition is hot.
    """
    return eligible_session_rows(sessions, lo, hi).repartition(*SESSION_KEY).distinct()


def touchpoints(session_rows: DataFrame, sep: str = C.CODE_SEPARATOR) -> DataFrame:
    """One row per (session, day, stage, code) seen, with the stage's position (1 = payment)."""
    entries = [
        F.struct(F.lit(name).alias("stage"), F.lit(i + 1).alias("stage_order"), C.split_codes(column, sep).alias("codes"))
        for i, (name, column) in enumerate(C.FUNNEL_LISTS)
    ]
    return (
        session_rows.select(*SESSION_KEY, F.inline(F.array(*entries)))
        .select(*SESSION_KEY, "stage", "stage_order", F.explode("codes").alias("code"))
        .distinct()
    )


def touchpoint_explode(sessions: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    return touchpoints(eligible_session_rows(sessions, lo, hi)).select(*SESSION_KEY, "stage", "code")


def ranked_touchpoints(points: DataFrame, ranking: DataFrame) -> DataFrame:
    """Touchpoints whose code is ranked, with the rank (exact, case-sensitive match)."""
    rk = checked_broadcast(ranking.select("code", "rank"))
    return points.join(rk, "code")


def sessions_with_ranked_codes(sessions: DataFrame, ranking: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    points = touchpoints(eligible_session_rows(sessions, lo, hi))
    return ranked_touchpoints(points, ranking).groupBy(*SESSION_KEY).agg(F.min("rank").cast("int").alias("best_rank"))


# ---------------------------------------------------------------------------
# Attribution


def _exact_best(session_rows: DataFrame, ranking: DataFrame) -> DataFrame:
    """Per session-day, the best-ranked code found as a whole token, and its earliest-listed stage."""
    hits = ranked_touchpoints(touchpoints(session_rows), ranking)
    return hits.groupBy(*SESSION_KEY).agg(
        F.min(F.struct("rank", "stage_order", "stage", "code")).alias("best")
    ).select(*SESSION_KEY, F.col("best.code").alias("ranked_code"), F.col("best.stage").alias("ranked_stage"))


def _combine(keys: DataFrame, orders: DataFrame, ranked: DataFrame) -> DataFrame:
    return keys.join(orders, SESSION_KEY, "left").join(ranked, SESSION_KEY, "left").select(
        *SESSION_KEY,
        F.coalesce("order_code", "ranked_code", F.lit(NOT_ATTRIBUTED)).alias("winning_code"),
        F.when(F.col("order_code").isNotNull(), F.lit("order"))
        .when(F.col("ranked_code").isNotNull(), F.col("ranked_stage"))
        .otherwise(F.lit("Unknown"))
        .alias("stage"),
    )


def attribute_exact(session_rows: DataFrame, purchase_rows: DataFrame, ranking: DataFrame) -> DataFrame:
    """Winning code and stage per session-day with whole-token matching.

    ``session_rows`` are eligible sessions (repeats allowed); ``purchase_rows``
    are :func:`session_purchases` rows.
    """
    keys = session_rows.select(*SESSION_KEY).distinct()
    return _combine(keys, order_codes(purchase_rows), _exact_best(session_rows, ranking))


# Width, in the index of codes, of a code that matches texts of any width.
ANY_WIDTH = -1


def _like_best(session_rows: DataFrame, ranking: DataFrame, sep: str) -> DataFrame:
    """Best-ranked code per session-day under pattern matching of the wrapped lists.

    A ranked code ``c`` is found in list ``L`` when ``sep + L + sep`` matches ``'%' + sep + c + sep + '%'``: between two separators
    stands a text that ``c`` matches.  Without ``%`` that text is as wide as the code, and in any case it starts with the
    code's literal part before the first wildcard.  Width and literal start are the index: texts and codes meet in an
    equi-join on them, and only such candidates are tested with LIKE.
    """
    start = F.regexp_extract("code", r"^[^_%\\]*", 0)
    fixed = ~F.col("code").contains("%") & ~F.col("code").contains("\\")
    codes = ranking.select("code", "rank", start.alias("start"), F.when(fixed, F.length("code")).otherwise(ANY_WIDTH).alias("width"))
    # As many values as codes have lengths.
    shapes = codes.select("width", F.length("start")).distinct().collect()
    widths, lengths = sorted({w for w, _ in shapes}), sorted({n for _, n in shapes})
    longest = max([*widths, *lengths], default=0) + len(sep)
    after_separators = f"(?s)(?={C.literal_regex(sep)}(.{{0,{longest}}}))"
    lists = session_rows.select(*SESSION_KEY, F.explode(F.array_distinct(F.array(*[C.wrapped(c, sep) for _, c in C.FUNNEL_LISTS]))).alias("list"))
    texts = lists.distinct().select(
        *SESSION_KEY, "list", F.explode(F.array_distinct(F.regexp_extract_all("list", F.lit(after_separators), 1))).alias("text"))
    # A text has a width if another separator follows there.
    fits = [F.lit(w) if w == ANY_WIDTH else F.when(F.substring("text", w + 1, len(sep)) == sep, F.lit(w)) for w in widths or [ANY_WIDTH]]
    keyed = texts.select(*SESSION_KEY, "list", "text", F.explode(F.array_compact(F.array(*fits))).alias("width")).select(
        "*", F.explode(F.array_distinct(F.array(*[F.substring("text", 1, n) for n in lengths or [0]]))).alias("start"))
    pattern = F.concat(F.lit(f"%{sep}"), F.col("code"), F.lit(f"{sep}%"))
    found = F.when(F.col("width") == ANY_WIDTH, F.like(F.col("list"), pattern)).otherwise(
        F.like(F.substr("text", F.lit(1), F.col("width")), F.col("code")))
    return (
        keyed.join(checked_broadcast(codes), ["width", "start"])
        .filter(found)
        .groupBy(*SESSION_KEY)
        .agg(F.min(F.struct("rank", "code")).alias("best"))
        .select(*SESSION_KEY, F.col("best.code").alias("ranked_code"))
    )


def attribute_like(
    session_rows: DataFrame, purchase_rows: DataFrame, ranking: DataFrame, sep: str = C.CODE_SEPARATOR
) -> DataFrame:
    """Attribution with pattern matching: ranked codes found by LIKE in the wrapped lists,
    and the stage as the first wrapped list containing the winner by LIKE ``%code%``."""
    keys = session_rows.select(*SESSION_KEY).distinct()
    best = _like_best(session_rows, ranking, sep)
    lists = session_rows.select(*SESSION_KEY, *[c for _, c in C.FUNNEL_LISTS]).distinct()
    pattern = F.concat(F.lit("%"), F.col("ranked_code"), F.lit("%"))
    literal = ~(F.col("ranked_code").contains("_") | F.col("ranked_code").contains("%") | F.col("ranked_code").contains("\\"))
    stage_order = None
    for i, (_, column) in enumerate(C.FUNNEL_LISTS):
        w = C.wrapped(column, sep)
        # Without wildcards LIKE '%c%' is a substring test, which needs no pattern per row.
        hit = F.when(literal, w.contains(F.col("ranked_code"))).otherwise(F.like(w, pattern))
        stage_order = F.when(hit, F.lit(i + 1)) if stage_order is None else stage_order.when(hit, F.lit(i + 1))
    names = F.create_map(*[x for i, (name, _) in enumerate(C.FUNNEL_LISTS) for x in (F.lit(i + 1), F.lit(name))])
    staged = (
        lists.join(best, SESSION_KEY)
        .withColumn("stage_order", stage_order)
        .groupBy(*SESSION_KEY, "ranked_code")
        .agg(F.min("stage_order").alias("stage_order"))
        .select(
            *SESSION_KEY, "ranked_code",
            F.coalesce(F.try_element_at(names, F.col("stage_order")), F.lit("Unknown")).alias("ranked_stage"),
        )
    )
    return _combine(keys, order_codes(purchase_rows), staged)


def ranked_attribution(
    sessions: DataFrame, purchases: DataFrame, ranking: DataFrame, lo: dt.date, hi: dt.date, match: str = "exact"
) -> DataFrame:
    """One row per eligible session-day: winning code and stage."""
    rows = eligible_session_rows(sessions, lo, hi)
    bought = session_purchases(purchases, lo, hi)
    if match == "like":
        return attribute_like(rows, bought, ranking)
    return attribute_exact(rows, bought, ranking)


# ---------------------------------------------------------------------------
# Site performance


def site_performance(
    sessions: DataFrame,
    purchases: DataFrame,
    ranking: DataFrame,
    groups: DataFrame,
    lo: dt.date,
    hi: dt.date,
    match: str = "exact",
) -> DataFrame:
    """Attributed traffic and new-purchase results by date and 14 dimensions, with the code's group.

    Session measures are counted once per session-day: after the one-to-many
    join to purchase rows only the first row (by code, NULL last, then term,
    plan and payment class) keeps them.  Grouping uses raw values; NULL
    dimensions are shown as placeholders only afterwards, so NULL and a literal
    placeholder remain separate rows.
    """
    rows = eligible_sessions(sessions, lo, hi)
    bought = session_purchases(purchases, lo, hi)
    attributed = (
        attribute_like(rows, bought, ranking) if match == "like" else attribute_exact(rows, bought, ranking)
    )
    session_cols = SESSION_KEY + TRAFFIC_DIMENSIONS + ["session_cnt", "advance_cnt", "new_revenue_session_cnt"]
    joined = rows.select(*session_cols).join(
        bought.withColumnRenamed("code", "order_code"), SESSION_KEY, "left"
    )
    first = Window.partitionBy(*SESSION_KEY).orderBy(
        *[F.col(c).asc_nulls_last() for c in PRODUCT_DIMENSIONS + TRAFFIC_DIMENSIONS
          + ["session_cnt", "advance_cnt", "new_revenue_session_cnt", "units", "revenue", "purchase_session"]]
    )
    once = F.when(F.row_number().over(first) == 1, 1).otherwise(0)
    counted = joined.withColumn("_once", once).join(attributed, SESSION_KEY)

    dims = ["activity_date"] + TRAFFIC_DIMENSIONS + ["winning_code", "stage"] + PRODUCT_DIMENSIONS
    grouped = counted.groupBy(*dims).agg(
        F.count_distinct("session_id").alias("sessions"),
        F.sum(F.col("session_cnt") * F.col("_once")).cast("bigint").alias("session_cnt"),
        F.sum(F.col("advance_cnt") * F.col("_once")).cast("bigint").alias("advance_sessions"),
        F.sum(F.col("new_revenue_session_cnt") * F.col("_once")).cast("bigint").alias("new_revenue_sessions"),
        F.sum("purchase_session").cast("bigint").alias("purchase_sessions"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
    )
    filled = grouped.select(
        "activity_date",
        *[F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in TRAFFIC_DIMENSIONS],
        "winning_code", "stage",
        *[F.coalesce(F.col(c), F.lit("N/A")).alias(c) for c in PRODUCT_DIMENSIONS],
        "sessions", "session_cnt", "advance_sessions", "new_revenue_sessions", "purchase_sessions", "units", "revenue",
    )
    pairs = checked_broadcast(groups.select("code", "code_group").distinct())
    return filled.join(pairs, filled["winning_code"] == pairs["code"], "left").select(*PERFORMANCE_COLUMNS)


def unmapped_sublines(purchases: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Sublines of new web purchases without a plan name, NULL included, with their lines, units and revenue."""
    unknown = F.col("subline").isNull() | ~F.lower("subline").isin(*PLAN_TYPES)
    return new_web_purchases(purchases, lo, hi).filter(unknown).groupBy("subline").agg(
        F.count(F.lit(1)).alias("purchase_lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
    )


def effective_code_groups(attributed: DataFrame, history: DataFrame) -> DataFrame:
    """Each session's winning code with every group valid on its date, or NULL when none is."""
    spans = history.select("code", "code_group", "valid_from", "valid_to").distinct()
    return join_effective_dated(attributed, spans, "winning_code", "activity_date", "code").select(
        *SESSION_KEY, "winning_code", "code_group").distinct()


def codes_without_group(grouped: DataFrame) -> DataFrame:
    """Number of distinct winning codes with a session that has no valid group."""
    return grouped.filter(F.col("code_group").isNull() & (F.col("winning_code") != NOT_ATTRIBUTED)).agg(
        F.count_distinct("winning_code").alias("codes_without_group"))


# ---------------------------------------------------------------------------
# Ranking derived from purchases


def code_ranking(purchases: DataFrame, lo: dt.date, hi: dt.date, top_n: int | None = None) -> DataFrame:
    """Attribution priority derived from purchases.

    Codes that earned revenue come first by revenue, then the rest by units,
    ties by code.  With ``top_n`` the codes ranked past it fold into ``Other``.
    """
    per_code = (
        session_purchases(purchases, lo, hi)
        .filter(F.col("code").isNotNull())
        .groupBy("code")
        .agg(F.sum("revenue").cast("decimal(28,2)").alias("revenue"), F.sum("units").cast("bigint").alias("units"))
    )
    earning = F.coalesce(F.col("revenue") > 0, F.lit(False))
    order = [
        F.when(earning, 0).otherwise(1),
        F.when(earning, F.col("revenue")).desc_nulls_last(),
        F.when(~earning, F.col("units")).desc_nulls_last(),
        F.col("code").asc(),
    ]
    ranked = global_row_number(per_code, order, "rank").select("code", "rank", "revenue", "units")
    if top_n is None:
        return ranked
    head = ranked.filter(F.col("rank") <= top_n)
    tail = ranked.filter(F.col("rank") > top_n).agg(
        F.lit("Other").alias("code"),
        F.lit(top_n + 1).alias("rank"),
        F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
        F.sum("units").cast("bigint").alias("units"),
        F.count(F.lit(1)).alias("_n"),
    ).filter(F.col("_n") > 0).drop("_n")
    return head.unionByName(tail)


# ---------------------------------------------------------------------------
# Rolling refresh


def refresh_site_performance(
    sessions: DataFrame,
    purchases: DataFrame,
    ranking: DataFrame,
    groups: DataFrame,
    target: str,
    staging: str,
    as_of: dt.date,
    lookback: int = 16,
) -> DataFrame:
    """Recompute the last ``lookback + 1`` dates up to ``as_of`` and replace exactly those dates in ``target``.

    The recomputation is written to ``staging`` first; the target's window
    dates are then dropped and the staged rows appended, and statistics are
    refreshed on the written table.  Rows outside the window are untouched.
    Late rows dated before the window are not picked up; that is what a full
    rebuild is for.
    """
    from subfunnel import workspace
    from subfunnel.sources import sinks

    spark = sessions.sparkSession
    lo = as_of - dt.timedelta(days=lookback)
    fresh = site_performance(sessions, purchases, ranking, groups, lo, as_of)
    staged = workspace.materialise(fresh, staging)
    sinks.replace_date_range(staged, target, "activity_date", lo, as_of)
    window = [lo + dt.timedelta(days=i) for i in range(lookback + 1)]
    sinks.table_stats(spark, target, "activity_date", window)
    return spark.table(target).select(*PERFORMANCE_COLUMNS)
