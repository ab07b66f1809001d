"""How long pages are viewed: one stored summary per day and page, merged for longer periods.

A summary is a quantile sketch.  It stays at a few kilobytes however many views it covers, and
several merge into the sketch of all their views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources import sinks

# Quantiles are off by about 0.3 % of all views; periods with fewer views than this are nearly exact.
SKETCH_SIZE = 2048
SUMMARY_DATA = "page_id string, views bigint, durations binary"
SHARES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}


def write_summaries(views: DataFrame, path: str) -> None:
    """Summarise ``dt, page_id, during_ms`` rows; days written before are replaced, all others stay."""
    summaries = views.groupBy("dt", "page_id").agg(
        F.count("*").alias("views"), F.kll_sketch_agg_bigint("during_ms", SKETCH_SIZE).alias("durations")
    )
    sinks.write_table(summaries, path, ["dt"])


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, views, durations, dt``: the stored summary of each page and day."""
    return sinks.read_partitioned(spark, path, SUMMARY_DATA, ["dt"])


def weekly(summaries: DataFrame) -> DataFrame:
    """The summaries of each page's weeks, ``dt`` being their Monday."""
    monday = F.trunc(F.col("dt").cast("date"), "week").cast("string")
    return summaries.groupBy(monday.alias("dt"), "page_id").agg(
        F.sum("views").alias("views"), F.kll_merge_agg_bigint("durations", SKETCH_SIZE).alias("durations")
    )


def dwell_times(summaries: DataFrame) -> DataFrame:
    """``dt, page_id, views`` and the median, 90th and 99th percentile of the time on the page."""
    return summaries.select("dt", "page_id", "views", *(
        F.kll_sketch_get_quantile_bigint("durations", F.lit(share)).cast("double").alias(name)
        for name, share in SHARES.items()
    ))
