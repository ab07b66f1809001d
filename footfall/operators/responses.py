"""Which displayed items are acted on, and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import floor_div

DAY_MS = 86_400_000


def with_response(displays: DataFrame, actions: DataFrame, within_ms: int = DAY_MS) -> DataFrame:
    """Add ``acted``: whether the device acts on the item 0 to ``within_ms`` after its display.

    ``displays`` has ``mid, item, ts_ms``, ``actions`` has ``mid, item, action_ms``.  Time is cut into
    periods as long as the wait.  Any later action in the display's own period is in time, so the
    period's last action decides; in the next period, it is the first.  Actions shrink to these
    two times per device, item and period before they meet the displays, and no pairs are made.
    """
    keys = ["mid", "item", "_period"]
    period = floor_div("action_ms", within_ms)
    seen = actions.select("mid", "item", "action_ms", F.explode(F.array(period, period - 1)).alias("_period"))
    own = floor_div("action_ms", within_ms) == F.col("_period")
    bounds = seen.groupBy(*keys).agg(
        F.max(F.when(own, F.col("action_ms"))).alias("_last"), F.min(F.when(~own, F.col("action_ms"))).alias("_next")
    )
    in_time = (F.col("_last") >= F.col("ts_ms")) | (F.col("_next") - F.col("ts_ms") <= within_ms)
    return (
        displays.withColumn("_period", floor_div("ts_ms", within_ms)).join(bounds, keys, "left")
        .select(*displays.columns, F.coalesce(in_time, F.lit(False)).alias("acted"))
    )


def response_rates(displays: DataFrame) -> DataFrame:
    """``type, pos, displays, acted, acted_share`` of displays that :func:`with_response` has judged."""
    return displays.groupBy("type", "pos").agg(
        F.count("*").alias("displays"), F.count_if("acted").alias("acted"),
        (F.count_if("acted") / F.count("*")).alias("acted_share"),
    )
