"""Reports on record positions: spans, ranges, lag, re-sent values and previews.

None of these read the log documents, only ``(topic, partition, offset,
append_time, value)``.  Minimum and maximum do not change when a record is
counted twice, so span and range reports aggregate the raw rows directly
and skip a deduplication shuffle; only counts of records deduplicate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import batch_of_timestamp
from footfall.operators.blocks import with_latest
from footfall.sources.topic import broadcast_if_small

ARRIVAL = ("batch_id", "partition", "offset")
OFFSETS_SORTED_TOGETHER = 1_000_000


def topic_end_offsets(records: DataFrame) -> DataFrame:
    """Per ``(topic, partition)``: retained span, record count, gaps, last append.

    ``records`` counts distinct offsets, so copies landed twice count once.
    """
    return (
        records.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("start_offset"),
            (F.max("offset") + 1).alias("end_offset"),
            F.count_distinct("offset").alias("records"),
            F.max("append_time").alias("last_append_time"),
        )
        .withColumn(
            "missing", F.col("end_offset") - F.col("start_offset") - F.col("records")
        )
        .select(
            "topic", "partition", "start_offset", "end_offset", "records", "missing",
            "last_append_time",
        )
    )


def offset_ranges(records: DataFrame, topic: str, batch_ms: int = 5_000) -> DataFrame:
    """Per micro-batch and partition: ``from_offset`` and exclusive ``until_offset``.

    Taken from every record of the topic, whatever its value, before any
    filter.
    """
    return (
        records.withColumn("batch_id", batch_of_timestamp("append_time", batch_ms))
        .groupBy("batch_id", "partition")
        .agg(F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))
        .select(F.lit(topic).alias("topic"), "batch_id", "partition", "from_offset", "until_offset")
    )


def consumer_lag(records: DataFrame, committed: DataFrame) -> DataFrame:
    """Per partition of ``records`` (one topic): how far a group trails the end.

    ``committed`` is the group's ``(partition, next_offset)``, one row per
    partition, broadcast after a size check.  ``unread_records`` counts
    distinct offsets at or after the committed one (all of them when the
    group never committed that partition).
    """
    c = broadcast_if_small(committed.select("partition", F.col("next_offset").alias("committed_offset")))
    joined = records.select("partition", "offset").join(c, "partition", "left")
    unread = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return (
        joined.groupBy("partition")
        .agg(
            (F.max("offset") + 1).alias("end_offset"),
            F.first("committed_offset", ignorenulls=True).alias("committed_offset"),
            F.count_distinct(F.when(unread, F.col("offset"))).alias("unread_records"),
        )
        .select(
            "partition", "end_offset", "committed_offset",
            (F.col("end_offset") - F.col("committed_offset")).alias("lag"),
            "unread_records",
        )
    )


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Values stored at two or more offsets of a partition (producer re-sends).

    Values are grouped by their length and SHA-256 digest, so the shuffle
    carries some forty bytes per record instead of whole values.
    """
    digest = F.unhex(F.sha2("value", 256)).alias("_digest")
    return (
        records.filter(F.col("value").isNotNull())
        .select("partition", "offset", F.length("value").alias("_length"), digest)
        .groupBy("partition", "_length", "_digest")
        .agg(F.sort_array(F.collect_set("offset")).alias("offsets"))
        .filter(F.size("offsets") >= 2)
        .select(
            "partition",
            F.element_at("offsets", 1).alias("first_offset"),
            F.size("offsets").cast("long").alias("copies"),
            "offsets",
        )
    )


def earliest_records(records: DataFrame, n: int, batch_ms: int = 5_000) -> DataFrame:
    """The first ``n`` distinct records in arrival order, values untouched.

    ``dense_rank() <= n`` over the arrival order plans as a partial
    ``WindowGroupLimit`` in every map task, so only the earliest rows of each
    task reach the single sorting task.  Copies of a record share their rank,
    so duplicates never push a record out of the top ``n``.
    """
    w = Window.orderBy(*ARRIVAL)
    ranked = records.withColumn("batch_id", batch_of_timestamp("append_time", batch_ms))
    top = ranked.withColumn("_rank", F.dense_rank().over(w)).filter(F.col("_rank") <= n)
    return top.dropDuplicates(["partition", "offset"]).drop("_rank")


def offset_gaps(records: DataFrame) -> DataFrame:
    """Ranges of offsets that are missing between a topic partition's first and last record.

    ``from_offset`` is the first missing one, ``until_offset`` the next that exists;
    ``after_time`` and ``before_time`` are the append times of the records on both sides.
    """
    key = ["topic", "partition"]
    spots = records.groupBy(*key, "offset").agg(F.min("append_time").alias("append_time"))
    spots = with_latest(spots, key, "offset", OFFSETS_SORTED_TOGETHER, F.struct("offset", "append_time"), strictly=True)
    return spots.filter(F.col("latest.offset") < F.col("offset") - 1).select(
        *key, (F.col("latest.offset") + 1).alias("from_offset"), F.col("offset").alias("until_offset"),
        F.col("latest.append_time").alias("after_time"), F.col("append_time").alias("before_time"),
    )
