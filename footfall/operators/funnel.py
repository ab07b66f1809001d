"""How many sessions get through a sequence of pages.

A session starts at a page view without a previous page and holds the device's other views until its
next start.  It reaches a step if it has views of all steps up to there whose times never
decrease; other pages may lie between.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.config import parsed_once
from footfall.functions.time import day_text
from footfall.operators.blocks import with_latest

HOUR_MS = 3_600_000


def session_steps(views: DataFrame, pages: Sequence[str]) -> DataFrame:
    """``mid, started, page_id, ts_ms``: views of ``pages`` and all session starts, each with its session.

    ``views`` has ``mid, ts_ms, page_id, is_entry``.  Other pages have a null ``page_id``; views
    before a device's first start belong to no session.
    """
    page = F.when(F.col("page_id").isin(*pages), F.col("page_id"))
    rows = views.select("mid", "ts_ms", page.alias("page_id"), "is_entry")
    rows = rows.filter(F.col("is_entry") | F.col("page_id").isNotNull()).distinct()
    start = F.when(F.col("is_entry"), F.col("ts_ms"))
    found = with_latest(rows, ["mid"], "ts_ms", HOUR_MS, start).withColumnRenamed("latest", "started")
    return found.filter(F.col("started").isNotNull()).select("mid", "started", "page_id", "ts_ms")


def sessions_reaching(views: DataFrame, pages: Sequence[str], tz: str = "UTC") -> DataFrame:
    """``dt, step, page_id, sessions`` for each day with a session start and each step, from 1.

    The earliest time at which a session can have reached a step follows from that of the step
    before, so each step is one join with the sessions still on the way and a minimum.
    """
    session = ["mid", "started"]
    steps = parsed_once(session_steps(views, pages))
    days = steps.select(day_text("started", tz).alias("dt")).distinct()
    counts = [days.select("dt", F.explode(F.sequence(F.lit(1), F.lit(len(pages)))).alias("step"), F.lit(0).alias("n"))]
    reached = None
    for number, page in enumerate(pages, 1):
        at_page = steps.filter(F.col("page_id") == page)
        if reached is not None:
            at_page = at_page.join(reached, session).filter(F.col("ts_ms") >= F.col("reached"))
        reached = parsed_once(at_page.groupBy(*session).agg(F.min("ts_ms").alias("reached")))
        counts.append(reached.select(day_text("started", tz).alias("dt"), F.lit(number).alias("step"), F.lit(1).alias("n")))
    total = reduce(DataFrame.unionByName, counts).groupBy("dt", "step").agg(F.sum("n").alias("sessions"))
    return total.select("dt", "step", F.get(F.array(*map(F.lit, pages)), F.col("step") - 1).alias("page_id"), "sessions")
