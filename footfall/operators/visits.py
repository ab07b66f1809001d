"""First visits per day and device, verdicts, and stored visitor sets.

A first visit is a device's first session entry of a day in arrival order
(micro-batch of the append time, then partition, then offset).  An earlier
event time can lose to an earlier arrival, as in the streaming job.

Skew: one device can send a large share of all records.  The winner of each
``(dt, mid)`` comes from ``row_number() == 1``, which Spark plans with a
partial ``WindowGroupLimit`` before the shuffle, so at most one row per key
and map task crosses the network.  Per-entry outputs join the winners back on
the record position ``(partition, offset)``, which no key dominates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.keys import day_of_visitor_set_key, visitor_set_key

ARRIVAL_ORDER = ("batch_id", "partition", "offset")
EVENT_TIME_ORDER = ("ts_ms", "batch_id", "partition", "offset")
VISIT_KEY = ("dt", "mid")
POSITION = ("partition", "offset")
FIRST_VISIT_COLUMNS = ["dt", "hr", "mid", "ts_ms", "partition", "offset"]


def first_per_key(
    rows: DataFrame, keys: Sequence[str] = VISIT_KEY, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """The lowest-ordered row of each key, all of its columns kept."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def first_visits(entries: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per ``(dt, mid)``: its first session entry in ``order``."""
    return first_per_key(entries, VISIT_KEY, order)


def first_visits_by_event_time(entries: DataFrame) -> DataFrame:
    """One row per ``(dt, mid)``: its earliest event time, ties by arrival."""
    return first_per_key(entries, VISIT_KEY, EVENT_TIME_ORDER)


def distinct_positions(rows: DataFrame) -> DataFrame:
    """One row per record position of a single topic (copies landed twice once)."""
    return rows.dropDuplicates(list(POSITION))


def visit_verdicts(entries: DataFrame) -> DataFrame:
    """Every session entry labelled ``first`` or ``repeat``.

    Entries are deduplicated by position, then left-joined with the winners
    on the winner's position; a re-sent copy at another offset is a repeat.
    """
    winners = first_visits(entries).select(*POSITION, F.lit("first").alias("verdict"))
    return (
        distinct_positions(entries.select(*POSITION, *VISIT_KEY))
        .join(winners, list(POSITION), "left")
        .select(*POSITION, *VISIT_KEY, F.coalesce("verdict", F.lit("repeat")).alias("verdict"))
    )


def daily_visitor_pairs(entries: DataFrame) -> DataFrame:
    """The distinct ``(dt, mid)`` pairs among session entries."""
    return entries.select(*VISIT_KEY).distinct()


def stored_visitor_pairs(visitor_sets: DataFrame) -> DataFrame:
    """Stored set rows ``(set_key, member)`` as distinct ``(dt, mid)`` pairs."""
    return visitor_sets.select(
        day_of_visitor_set_key("set_key").alias("dt"), F.col("member").alias("mid")
    ).distinct()


def as_visitor_set_rows(pairs: DataFrame) -> DataFrame:
    """``(dt, mid)`` pairs as stored rows ``(set_key, member)``."""
    return pairs.select(visitor_set_key("dt").alias("set_key"), F.col("mid").alias("member"))


def new_visits(winners: DataFrame, stored_pairs: DataFrame) -> DataFrame:
    """First visits whose ``(dt, mid)`` the stored sets do not hold yet."""
    return winners.join(stored_pairs, list(VISIT_KEY), "left_anti")


def repeat_visits(entries: DataFrame, stored_pairs: DataFrame) -> DataFrame:
    """Session entries (each position once) whose pair the stored sets hold.

    The entry side can be skewed on a hot device; adaptive execution splits
    an oversized join partition (``spark.sql.adaptive.skewJoin.enabled``).
    """
    return distinct_positions(entries.select(*POSITION, *VISIT_KEY)).join(
        stored_pairs, list(VISIT_KEY), "left_semi"
    )


def union_visitor_sets(visitor_sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """Stored set rows merged with new pairs; merging twice changes nothing."""
    return (
        visitor_sets.select("set_key", "member")
        .unionByName(as_visitor_set_rows(pairs))
        .distinct()
    )


def reconcile_pairs(stored_pairs: DataFrame, computed_pairs: DataFrame) -> DataFrame:
    """Pairs found on one side only, tagged ``stored_only`` or ``computed_only``.

    Both sides go through one aggregation on ``(dt, mid)``.
    """
    tagged = stored_pairs.select(*VISIT_KEY, F.lit(1).alias("_side")).unionByName(
        computed_pairs.select(*VISIT_KEY, F.lit(2).alias("_side"))
    )
    sides = tagged.groupBy(*VISIT_KEY).agg(F.bit_or("_side").alias("_sides"))
    return sides.filter(F.col("_sides") != 3).select(
        *VISIT_KEY,
        F.when(F.col("_sides") == 1, F.lit("stored_only")).otherwise(F.lit("computed_only")).alias("side"),
    )


def earliest_in_order(rows: DataFrame, n: int, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """The ``n`` rows earliest in ``order`` (a top-k, not a sample)."""
    return rows.orderBy(*order).limit(n)
