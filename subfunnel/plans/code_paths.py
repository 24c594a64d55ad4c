"""How tracking codes share a visit: credit split among all codes seen, and each code's way through the funnel.

A visit is one eligible session on one day.  Everything keys on (session,
date), the distribution that the attribution already has, and the codes of a
visit stay together as one short array until the final sum per code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subfunnel.functions import codes as C
from subfunnel.plans.attribution import (
    NOT_ATTRIBUTED, SESSION_KEY, attribute_exact, eligible_session_rows, session_purchases, touchpoints,
)

# Funnel stages from the earliest to the latest; the order itself comes after the five lists of a session.
STAGES = [name for name, _ in reversed(C.FUNNEL_LISTS)] + ["order"]


def multi_touch_revenue(
    sessions: DataFrame, purchases: DataFrame, ranking: DataFrame, lo: dt.date, hi: dt.date
) -> DataFrame:
    """New-purchase revenue shared equally among the codes of each visit, beside the ranked attribution's credit.

    A visit's codes are those of its funnel lists and of its own order lines,
    each counted once.  Both revenue columns have the same total: the revenue of
    all visits.  Visits without codes go to one row of their own, which is always
    there.
    """
    rows = eligible_session_rows(sessions, lo, hi)
    bought = session_purchases(purchases, lo, hi)
    winners = attribute_exact(rows, bought, ranking).select(*SESSION_KEY, "winning_code")
    orders = bought.filter(F.col("session_id").isNotNull()).groupBy(*SESSION_KEY).agg(
        F.sum("revenue").alias("revenue"), F.collect_set("code").alias("order_codes"))
    seen = touchpoints(rows).groupBy(*SESSION_KEY).agg(F.collect_set("code").alias("seen_codes"))
    none = F.array().cast("array<string>")
    visits = winners.join(orders, SESSION_KEY, "left").join(seen, SESSION_KEY, "left").select(
        "winning_code", F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.array_union(F.coalesce("seen_codes", none), F.coalesce("order_codes", none)).alias("codes"))

    def credit(code: Column, visits: int, shared: Column, ranked: Column) -> Column:
        return F.struct(code.alias("code"), F.lit(visits).alias("visits"), shared.alias("shared"), ranked.alias("ranked"))

    revenue, nothing = F.col("revenue"), F.lit(0).cast("decimal(28,2)")
    codes = F.when(F.size("codes") > 0, F.col("codes")).otherwise(F.array(F.lit(NOT_ATTRIBUTED)))
    parts = F.transform(codes, lambda c: credit(c, 1, revenue.cast("double") / F.size(codes), nothing))
    winner = F.array(credit(F.col("winning_code"), 0, F.lit(0.0), revenue))
    empty = sessions.sparkSession.range(1).select(F.inline(F.array(credit(F.lit(NOT_ATTRIBUTED), 0, F.lit(0.0), nothing))))
    return visits.select(F.inline(F.concat(parts, winner))).unionByName(empty).groupBy("code").agg(
        F.sum("visits").cast("bigint").alias("visits"), F.sum("shared").alias("shared_revenue"),
        F.sum("ranked").cast("decimal(28,2)").alias("ranked_revenue"))


def code_funnel(sessions: DataFrame, purchases: DataFrame, lo: dt.date, hi: dt.date) -> DataFrame:
    """Per code and funnel stage: visits that saw it there, that saw it again later on, and that ordered with it.

    Each visit reduces a code to the set of stages it was seen at, so one pass
    answers for all stages and repeated rows change nothing.
    """
    rows = eligible_session_rows(sessions, lo, hi)
    position = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage")).cast("int")
    seen = touchpoints(rows).select(*SESSION_KEY, "code", position.alias("place"))
    ordered = session_purchases(purchases, lo, hi).filter("code IS NOT NULL").select(*SESSION_KEY, "code").join(
        rows.select(*SESSION_KEY).distinct(), SESSION_KEY, "left_semi").withColumn("place", F.lit(len(STAGES)))
    visits = seen.unionByName(ordered).groupBy(*SESSION_KEY, "code").agg(F.collect_set("place").alias("places"))
    steps = visits.select("code", F.explode("places").alias("place"), F.array_max("places").alias("last"))
    sums = steps.groupBy("code", "place").agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(F.col("last") > F.col("place")).alias("continued"),
        F.count_if(F.col("last") == len(STAGES)).alias("ordered"))
    return sums.select(
        "code", F.element_at(F.array(*[F.lit(s) for s in STAGES]), F.col("place")).alias("stage"),
        "visits", "continued", "ordered", (F.col("continued") / F.col("visits")).alias("continue_rate"),
        (F.col("ordered") / F.col("visits")).alias("order_rate"))
