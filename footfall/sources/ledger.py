"""The offset ledger: where each consumer group stands in each topic partition.

A ledger is an append-only table of writes ``(ledger_key, partition_field,
offset_value, committed_at)`` with ``ledger_key`` reading
``offset:<topic>:<group>`` and the two other fields as decimal text.  Each
commit writes one row per partition it read, all at one instant.  The current
value of a ``(topic, group, partition)`` is its **latest** write, not its
largest: a rewind or a correction moves it backwards.

The ledger holds one row per commit and partition, far fewer rows than the
topic; lookups return one row per partition and are the small side of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.keys import (
    decimal_int,
    decimal_long,
    ledger_key,
    ledger_key_group,
    ledger_key_topic,
    partition_offset_map,
    starting_offsets_json,
)

LEDGER_COLUMNS = ["ledger_key", "partition_field", "offset_value", "committed_at"]
WRITE_KEY = ["topic", "group_id", "partition"]


def ledger_writes(commits: DataFrame) -> DataFrame:
    """Typed ledger writes: ``topic, group_id, partition, next_offset, committed_at``.

    Identical rows count once.  A partition or offset that is not plain
    decimal digits, or out of range, reads as null; no row is dropped.
    """
    return (
        commits.select(*LEDGER_COLUMNS)
        .distinct()
        .select(
            ledger_key_topic("ledger_key").alias("topic"),
            ledger_key_group("ledger_key").alias("group_id"),
            decimal_int("partition_field").alias("partition"),
            decimal_long("offset_value").alias("next_offset"),
            "committed_at",
        )
    )


def current_offsets(writes: DataFrame) -> DataFrame:
    """The current view: per ``(topic, group_id, partition)`` its latest write.

    ``max_by`` over ``committed_at`` is a hash aggregate with map-side
    partial aggregation, so no group is gathered whole.
    """
    return writes.groupBy(*WRITE_KEY).agg(
        F.max_by("next_offset", "committed_at").alias("next_offset")
    )


def group_offsets(writes: DataFrame, topic: str, group: str) -> DataFrame:
    """``(partition, next_offset)`` of one group on one topic; empty if unknown."""
    mine = writes.filter((F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group)))
    return current_offsets(mine).select("partition", "next_offset")


def regressions(writes: DataFrame) -> DataFrame:
    """Writes whose value is smaller than the write just before on that key.

    The window runs per ``(topic, group_id, partition)``; a ledger key holds
    one row per commit, so its partitions stay small.
    """
    w = Window.partitionBy(*WRITE_KEY).orderBy("committed_at")
    with_prev = writes.withColumn("previous_offset", F.lag("next_offset").over(w))
    return with_prev.filter(F.col("next_offset") < F.col("previous_offset")).select(
        *WRITE_KEY, "committed_at", "previous_offset", "next_offset"
    )


def starting_offsets(current: DataFrame) -> DataFrame:
    """Per ``(topic, group_id)``: ``{"<topic>": {"<partition>": offset}}`` as JSON.

    The shape of a Kafka stream's ``startingOffsets`` option.  Each map holds
    one entry per written partition of one topic, so it stays small.
    """
    return (
        current.filter(F.col("partition").isNotNull() & F.col("next_offset").isNotNull())
        .groupBy("topic", "group_id")
        .agg(partition_offset_map("partition", "next_offset").alias("_offsets"))
        .select(
            "topic", "group_id",
            starting_offsets_json("topic", "_offsets").alias("starting_offsets"),
        )
    )


def as_ledger_rows(
    end_offsets: DataFrame, topic: str, group: str, committed_at
) -> DataFrame:
    """End offsets ``(partition, next_offset)`` as ledger rows for one commit."""
    return end_offsets.select(
        ledger_key(F.lit(topic), F.lit(group)).alias("ledger_key"),
        F.col("partition").cast("string").alias("partition_field"),
        F.col("next_offset").cast("string").alias("offset_value"),
        F.lit(committed_at).cast("timestamp").alias("committed_at"),
    )


def end_offsets_read(records_read: DataFrame) -> DataFrame:
    """Per partition read: the highest offset read plus one, the next to read."""
    return records_read.groupBy("partition").agg(
        (F.max("offset") + 1).alias("next_offset")
    )


def upsert(commits: DataFrame, run_rows: DataFrame) -> DataFrame:
    """The ledger with a run's writes appended; existing writes are kept.

    ``run_rows`` are ledger rows (see :func:`as_ledger_rows`) committed after
    every existing write, so they are the current values of the partitions
    they list, and unlisted partitions keep theirs.
    """
    return commits.select(*LEDGER_COLUMNS).unionByName(run_rows.select(*LEDGER_COLUMNS))


def latest_commit_time(commits: DataFrame) -> DataFrame:
    """One row: the latest ``committed_at`` of the ledger (null when empty)."""
    return commits.agg(F.max("committed_at").alias("last_committed_at"))


KAFKA_LATEST = -1
KAFKA_EARLIEST = -2


def resume_offsets_json(
    current: DataFrame,
    topic: str,
    group: str,
    partitions: DataFrame,
    default_position: str = "latest",
) -> DataFrame:
    """One row, ``starting_offsets``: where a new stream of ``group`` starts on ``topic``.

    ``partitions`` lists every ``partition`` of the topic (Kafka needs each
    one named).  Saved partitions start at their current offset, the others
    at ``default_position`` (``-1`` latest or ``-2`` earliest in the JSON).
    A query restarted on its checkpoint ignores this and resumes from the
    checkpoint, so the checkpoint stays the only authority once it exists.
    """
    if default_position not in ("latest", "earliest"):
        raise ValueError("default_position must be 'latest' or 'earliest'")
    default = KAFKA_LATEST if default_position == "latest" else KAFKA_EARLIEST
    saved = current.filter((F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group)))
    rows = (
        partitions.select("partition").distinct()
        .join(saved.select("partition", "next_offset"), "partition", "left")
        .select("partition", F.coalesce("next_offset", F.lit(default).cast("bigint")).alias("next_offset"))
    )
    return rows.agg(
        starting_offsets_json(F.lit(topic), partition_offset_map("partition", "next_offset")).alias(
            "starting_offsets"
        )
    )
