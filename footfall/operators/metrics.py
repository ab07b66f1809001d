"""Activity counts and data-quality reports over classified log rows.

Distinct counts aggregate on ``(day, device)`` first: Spark's partial
aggregation collapses a hot device to one row per map task before the
shuffle, so a device sending a large share of all records costs no more
network than any other.  Counts of records (entries, rejects, arrivals) are
plain partial aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from footfall.functions.keys import day_of_visitor_set_key
from footfall.functions.time import day_text, utc_day_of_timestamp

# Relative standard deviation of the HyperLogLog++ sketch behind approximate
# daily counts: about 2**14 registers per day, a few kilobytes per group.
APPROX_RSD = 0.01


def dau_by_day(entries: DataFrame) -> DataFrame:
    """``dt, devices``: distinct devices with a session entry each day."""
    return entries.groupBy("dt").agg(F.count_distinct("mid").alias("devices"))


def daily_window_counts(visits: DataFrame) -> DataFrame:
    """``window_start, window_end, devices`` of first visits per day of event time, cut at UTC midnight."""
    counts = visits.groupBy(F.window(F.timestamp_millis("ts_ms"), "1 day")).agg(F.count(F.lit(1)).alias("devices"))
    return counts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "devices")


def dau_by_day_approx(entries: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """``dt, devices`` estimated with a HyperLogLog++ sketch per day.

    Memory per day is fixed by ``rsd``, whatever the number of devices, and
    sketches merge map-side, so no device list is ever shuffled.
    """
    return entries.groupBy("dt").agg(
        F.approx_count_distinct("mid", rsd).cast("long").alias("devices")
    )


def dau_by_hour(winners: DataFrame) -> DataFrame:
    """``dt, hr, devices``: first visits counted by the hour they happened."""
    return winners.groupBy("dt", "hr").agg(F.count(F.lit(1)).alias("devices"))


def hourly_active_devices(entries: DataFrame) -> DataFrame:
    """``dt, hr, devices``: distinct devices with an entry in each event hour."""
    return entries.groupBy("dt", "hr").agg(F.count_distinct("mid").alias("devices"))


def dau_by_account(entries: DataFrame) -> DataFrame:
    """``dt, accounts``: distinct logged-in accounts among each day's entries."""
    return (
        entries.filter(F.col("uid").isNotNull())
        .groupBy("dt")
        .agg(F.count_distinct("uid").alias("accounts"))
    )


def dau_from_start_logs(starts: DataFrame) -> DataFrame:
    """``dt, devices``: distinct devices with an app-start log each day."""
    return (
        starts.filter(F.col("mid").isNotNull())
        .groupBy("dt")
        .agg(F.count_distinct("mid").alias("devices"))
    )


def batch_entry_counts(entries: DataFrame) -> DataFrame:
    """``batch_id, entries``: session entries per 5-second micro-batch.

    ``entries`` must hold each record position once.
    """
    return entries.groupBy("batch_id").agg(F.count(F.lit(1)).alias("entries"))


def new_devices_by_day(entries: DataFrame) -> DataFrame:
    """``dt, new_devices``: devices whose first day with an entry is ``dt``."""
    first_day = entries.groupBy("mid").agg(F.min("dt").alias("dt"))
    return first_day.groupBy("dt").agg(F.count(F.lit(1)).alias("new_devices"))


def late_arrival_profile(timed: DataFrame) -> DataFrame:
    """``append_dt, lag_days, records``: days between event day and append day.

    ``timed`` must hold each record position once, with ``dt`` in UTC.
    """
    append_dt = utc_day_of_timestamp("append_time")
    return (
        timed.select(
            append_dt.alias("append_dt"),
            F.datediff(F.to_date(append_dt), F.to_date("dt")).alias("lag_days"),
        )
        .groupBy("append_dt", "lag_days")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def reject_summary(rejects: DataFrame) -> DataFrame:
    """``append_dt, reason, records``: rejected records by append day."""
    return (
        rejects.select(utc_day_of_timestamp("append_time").alias("append_dt"), "reason")
        .groupBy("append_dt", "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def stored_dau_by_day(visitor_sets: DataFrame) -> DataFrame:
    """``dt, devices``: the size of each stored per-day visitor set."""
    return (
        visitor_sets.select("set_key", "member")
        .distinct()
        .groupBy("set_key")
        .agg(F.count(F.lit(1)).alias("devices"))
        .select(day_of_visitor_set_key("set_key").alias("dt"), "devices")
    )


def late_devices_by_day(winners: DataFrame) -> DataFrame:
    """``dt, devices, late_devices`` from first visits carrying ``append_time``.

    A device-day is late when its first entry was appended on a later UTC
    day than the day it counts for.
    """
    late = utc_day_of_timestamp("append_time") > F.col("dt")
    return winners.groupBy("dt").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count(F.when(late, F.lit(1))).alias("late_devices"),
    )


RETENTION_DAYS = (1, 7, 30)


def retention(pairs: DataFrame) -> DataFrame:
    """``dt, devices`` and the share of a day's devices active again 1, 7 and 30 days later.

    ``pairs`` holds distinct ``day`` (a date) and ``member`` rows.  A share is
    null where the later day has no devices at all.  Each device's days are put in
    order once, and the later ones are looked up among them, so no row is copied or joined.
    """
    def followed(window: WindowSpec, gap: int) -> Column:
        """Whether ``window`` has a row exactly ``gap`` days later."""
        return F.count("*").over(window.orderBy(F.unix_date("day")).rangeBetween(gap, gap)) > 0

    of_device = Window.partitionBy("member")
    back = {gap: (F.col("member").isNotNull() & followed(of_device, gap)).alias(f"back_{gap}d") for gap in RETENTION_DAYS}
    days = pairs.select("day", *back.values()).groupBy("day").agg(
        F.count("*").alias("devices"), *(F.count_if(f"back_{gap}d").alias(f"back_{gap}d") for gap in RETENTION_DAYS)
    )
    # One row per day is left, so a single ordered pass is enough.
    shares = [
        F.when(followed(Window.partitionBy(), gap), F.col(f"back_{gap}d") / F.col("devices")).alias(f"share_{gap}d")
        for gap in RETENTION_DAYS
    ]
    return days.select(F.date_format("day", "yyyy-MM-dd").alias("dt"), "devices", *shares)


ROLLING_SPANS = (7, 30)


def rolling_devices(pairs: DataFrame, spans: tuple[int, ...] = ROLLING_SPANS) -> DataFrame:
    """``dt`` and ``devices_<n>d``: distinct devices of the ``n`` calendar days ending with each day.

    ``pairs`` holds distinct ``day`` (a date) and ``member`` rows.  An activity
    counts from its day until the span ends or the device's next activity takes
    over, so each adds one and takes one away, and running sums over the
    calendar give every count.  No row is copied per day of a span.
    """
    following = F.lead("day").over(Window.partitionBy("member").orderBy("day"))
    zeros = {f"devices_{n}d": 0 for n in spans}

    def change(at, active: int = 0, **counts: int):
        values = {**zeros, **counts}
        return F.struct(at.alias("at"), F.lit(active).alias("active"), *(F.lit(v).alias(k) for k, v in values.items()))

    begins = change(F.col("day"), 1, **{name: 1 for name in zeros})
    ends = [change(F.least(F.date_add("day", n), "following"), **{f"devices_{n}d": -1}) for n in spans]
    changes = pairs.withColumn("following", following).select(F.inline(F.array(begins, *ends)))
    per_date = changes.groupBy("at").agg(*(F.sum(c).alias(c) for c in ("active", *zeros)))
    # One row per calendar date is left, so a single ordered pass is enough.
    so_far = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    totals = per_date.select("at", "active", *(F.sum(c).over(so_far).alias(c) for c in zeros))
    return totals.filter("active > 0").select(F.date_format("at", "yyyy-MM-dd").alias("dt"), *zeros)


HOUR_MS = 3_600_000


def sessions(views: DataFrame) -> DataFrame:
    """``dt, sessions, views, single_page`` from page views ``mid, ts_ms, starts``.

    A view that ``starts`` opens a session of its device, which also holds the
    device's later views up to its next start; at equal times starts come first.
    Views before a device's first start belong to none.

    Views are ordered within one hour of one device only.  Each hour then hands
    the views before its first start to the device's latest earlier start, so a
    device that sends a large share of all views is never sorted in one task.
    """
    moments = views.groupBy("mid", F.expr(f"ts_ms div {HOUR_MS}").alias("hour"), "ts_ms").agg(
        F.count_if("starts").alias("started"), F.count_if(~F.col("starts")).alias("others")
    )
    in_hour = Window.partitionBy("mid", "hour").orderBy("ts_ms")
    opened = F.count_if(F.col("started") > 0).over(in_hour)
    runs = moments.withColumn("run", opened).groupBy("mid", "hour", "run").agg(
        F.sum("started").alias("started"), F.sum("others").alias("others")
    )
    in_session = F.when(F.col("run") > 0, F.col("others")).otherwise(0)
    hours = runs.groupBy("mid", "hour").agg(
        F.sum("started").alias("started"),
        F.sum(F.col("started") + in_session).alias("views"),
        # Of starts at one moment, all but the last have no other view.
        F.sum(F.when(F.col("run") > 0, F.col("started") - (F.col("others") > 0).cast("int")).otherwise(0)).alias("single"),
        (F.max_by("others", "run") == 0).alias("last_is_single"),
        F.sum(F.when(F.col("run") == 0, F.col("others")).otherwise(0)).alias("before"),
    )
    by_hour = Window.partitionBy("mid").orderBy("hour")
    hours = hours.withColumn("passed", F.sum("before").over(by_hour))
    later = by_hour.rowsBetween(1, Window.unboundedFollowing)
    until = F.coalesce(F.min(F.when(F.col("started") > 0, F.col("passed"))).over(later), F.max("passed").over(later), "passed")
    carried = hours.withColumn("carried", until - F.col("passed")).filter("started > 0")
    return carried.groupBy(day_text(F.col("hour") * HOUR_MS).alias("dt")).agg(
        F.sum("started").alias("sessions"),
        F.sum(F.col("views") + F.col("carried")).alias("views"),
        F.sum(F.col("single") - (F.col("last_is_single") & (F.col("carried") > 0)).cast("int")).alias("single_page"),
    )


def devices_by_segment(winners: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Devices per day for every subset of ``fields`` and each combination of its values.

    ``winners`` has one row per device and day.  ``split`` names the subset; the other fields are null.
    Devices are counted by all fields first, so only these counts are repeated for each subset.
    """
    counted = winners.groupBy("dt", *fields).agg(F.count("*").alias("n"))
    subsets = [subset for size in range(len(fields) + 1) for subset in combinations(fields, size)]
    split = F.concat_ws(",", *(F.when(F.grouping(name) == 0, name) for name in fields))
    sums = counted.groupingSets([["dt", *subset] for subset in subsets], "dt", *fields)
    return sums.agg(split.alias("split"), F.sum("n").alias("devices")).select("dt", "split", *fields, "devices")


def error_free_devices(records: DataFrame) -> DataFrame:
    """Per day and app version, the devices and how many of them reported no error.

    ``records`` has ``dt, ver, mid`` and ``failed``.  Each device is reduced to one flag first.
    """
    devices = records.groupBy("dt", "ver", "mid").agg(F.bool_or("failed").alias("failed"))
    return devices.groupBy("dt", "ver").agg(
        F.count("*").alias("devices"), F.count_if("failed").alias("error_devices"),
        (1 - F.count_if("failed") / F.count("*")).alias("error_free_share"),
    )
