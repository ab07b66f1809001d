"""Match app starts that came from an ad with the pages viewed after them, as a stream.

Whichever record arrives first waits in state for the other.  Records whose event time is more than a
day from their append time are left out, so event times are at most two days out of order and the
watermark can forget older rows without losing a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.time import floor_div
from footfall.operators import records as R
from footfall.operators import typed_logs
from footfall.streaming.jobs import start_parquet_sink

WINDOW_MS = 30 * 60_000
CLOCK_TOLERANCE_US = 86_400_000_000
# Twice the tolerance, and a little more: a row exactly at the watermark counts as late.
DISORDER = "48 hours 1 second"
KEPT = ["mid", "partition", "offset", "ts_ms", "time"]
MATCH_KEY = ["open_partition", "open_offset", "view_partition", "view_offset"]


def _side(rows: DataFrame, name: str, periods: Column, *more: Column) -> DataFrame:
    """One side of the join, its columns prefixed with ``name``."""
    columns = [F.col(c).alias(f"{name}_{c}") for c in KEPT]
    return rows.select(*columns, *more, F.explode(periods).alias(f"{name}_period"))


def ad_open_views(records: DataFrame) -> DataFrame:
    """``ad_id, mid``, both positions and ``delay_ms`` for each view up to 30 minutes after an opening.

    A record landed twice matches twice; :func:`read_ad_open_views` drops the copies.  State is keyed by
    device and half-hour, so a device with a large share of all records is spread over many tasks: an
    opening waits in its own half-hour and the next.
    """
    log = R.timed_records(R.log_rows(records)).filter(F.col("mid").isNotNull())
    ahead = F.unix_micros(F.timestamp_millis("ts_ms")) - F.unix_micros("append_time")
    log = log.filter(F.abs(ahead) <= CLOCK_TOLERANCE_US)
    period = floor_div("ts_ms", WINDOW_MS)
    # Every record moves the watermark, so state is forgotten even while no ad is opened.
    log = log.withColumn("time", F.timestamp_millis("ts_ms")).withWatermark("time", DISORDER)
    sections = typed_logs.with_sections(log, keep=KEPT)
    opened = sections.filter(F.col("start.open_ad_id").isNotNull())
    opens = _side(opened, "open", F.array(period, period + 1), F.col("start.open_ad_id").alias("ad_id"))
    views = _side(sections.filter(F.col("page").isNotNull()), "view", F.array(period))
    in_time = F.expr(f"view_time >= open_time AND view_time <= open_time + INTERVAL {WINDOW_MS // 60_000} MINUTES")
    same = (F.col("open_mid") == F.col("view_mid")) & (F.col("open_period") == F.col("view_period"))
    return opens.join(views, same & in_time).select(
        "ad_id", F.col("open_mid").alias("mid"), *MATCH_KEY, (F.col("view_ts_ms") - F.col("open_ts_ms")).alias("delay_ms")
    )


def start_ad_open_views(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write the matches of a record stream to ``path``; a restart on the same checkpoint loses and repeats none."""
    return start_parquet_sink(ad_open_views(records), path, checkpoint, trigger)


def read_ad_open_views(spark, path: str) -> DataFrame:
    """The matches written so far, each once, however often its records landed."""
    return spark.read.parquet(path).dropDuplicates(MATCH_KEY)
