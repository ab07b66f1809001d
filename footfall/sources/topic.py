"""The log topic as rows of ``(topic, partition, offset, append_time, key, value)``.

The same columns come from a Kafka subscription (``format("kafka")``) or from
a landed table or folder of Parquet files.  Batch readers here take a
DataFrame of such rows; :mod:`footfall.streaming.sources` reads them as a
stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import batch_of_timestamp

RECORD_SCHEMA = (
    "topic string, partition int, offset bigint, append_time timestamp, "
    "key binary, value binary"
)
RECORD_KEY = ["topic", "partition", "offset"]

# A ledger or start-offset table has one row per topic partition; beyond this
# many rows it is joined by a shuffle instead of being broadcast.
SMALL_SIDE_ROWS = 100_000


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Landed topic records from Parquet."""
    return spread_small_scan(spark.read.parquet(path))


def spread_small_scan(df: DataFrame) -> DataFrame:
    """Spread a scan over every core when its files give fewer tasks than cores.

    Parsing JSON values is the costly step and runs where the scan's tasks
    run.  A Parquet row group is never split, so a small landing can give one
    task all the rows; it is then redistributed round-robin.  A large landing
    already has more splits than cores and is left as it is, so at scale this
    adds no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def topic_records(records: DataFrame, topic: str) -> DataFrame:
    """Rows of one topic; the equality filter reaches the Parquet scan."""
    return records.filter(F.col("topic") == F.lit(topic))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``: records landed twice once.

    Copies are whole-row identical, so any survivor is the record.
    """
    return records.dropDuplicates(RECORD_KEY)


def read_records_once(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Landed records of one topic, or of all, each position once.

    Positions landed more than once are found from positions alone; of their
    rows, the one that comes first by file and row number stays.  Copies are
    rare, so they are broadcast after a size check and no value is shuffled.
    Above that size the join shuffles.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    landed = spark.read.parquet(path)
    placed = (landed if topic is None else topic_records(landed, topic)).withColumn("_place", place)
    copied = (
        placed.groupBy(*RECORD_KEY)
        .agg(F.count("*").alias("_rows"), F.min("_place").alias("_kept"))
        .filter(F.col("_rows") > 1)
        .drop("_rows")
    )
    return (
        spread_small_scan(placed)
        .join(broadcast_if_small(copied), RECORD_KEY, "left")
        .filter(F.col("_kept").isNull() | (F.col("_place") == F.col("_kept")))
        .select("topic", "partition", "offset", "append_time", "key", "value")
    )


def with_batch_id(records: DataFrame, batch_ms: int = 5_000) -> DataFrame:
    """Add ``batch_id``, the micro-batch an append time falls in."""
    return records.withColumn("batch_id", batch_of_timestamp("append_time", batch_ms))


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_SIDE_ROWS) -> DataFrame:
    """Broadcast ``df`` only after checking it has at most ``max_rows`` rows.

    Otherwise it is returned as is and the join shuffles both sides (or AQE
    picks a broadcast at run time from measured sizes).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def records_from_offsets(
    records: DataFrame, starts: DataFrame, topic: str
) -> DataFrame:
    """Records of ``topic`` at or after each listed partition's start offset.

    ``starts`` has ``(partition, start_offset)``; unlisted partitions give
    nothing.  A start between two offsets begins at the next existing one.
    """
    s = broadcast_if_small(starts.select("partition", "start_offset"))
    return (
        topic_records(records, topic)
        .join(s, "partition", "inner")
        .filter(F.col("offset") >= F.col("start_offset"))
        .drop("start_offset")
    )


def records_resumed(
    records: DataFrame,
    saved: DataFrame,
    topic: str,
    default_position: str = "latest",
) -> DataFrame:
    """The records a resumed read of ``topic`` delivers.

    ``saved`` has ``(partition, start_offset)`` for the partitions the group
    has saved.  Those start there; the others use ``default_position``:
    ``latest`` delivers nothing already landed, ``earliest`` everything.
    """
    if default_position not in ("latest", "earliest"):
        raise ValueError("default_position must be 'latest' or 'earliest'")
    s = broadcast_if_small(saved.select("partition", "start_offset"))
    rows = topic_records(records, topic).join(s, "partition", "left")
    if default_position == "latest":
        keep = F.col("start_offset").isNotNull() & (F.col("offset") >= F.col("start_offset"))
    else:
        keep = F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))
    return rows.filter(keep).drop("start_offset")


def kafka_options(
    brokers: str, topic: str, starting_offsets: str | None = None
) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` on one topic.

    ``starting_offsets`` is the JSON map from
    :func:`footfall.operators.ledger.starting_offsets`; without it the read
    starts at the latest offsets.  Offsets are tracked by the query's
    checkpoint, never committed back to Kafka.
    """
    opts = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets or "latest",
        "failOnDataLoss": "false",
        "includeHeaders": "false",
    }
    return opts


def kafka_records(stream_or_batch: DataFrame) -> DataFrame:
    """Project Kafka source rows onto the record columns."""
    return stream_or_batch.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("append_time"),
        "key",
        "value",
    )
