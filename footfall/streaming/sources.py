"""The log topic as a streaming DataFrame of record rows.

A stream delivers ``(topic, partition, offset, append_time, key, value)``
rows, from Kafka or from Parquet files landed in a folder with the same
columns.  The file schema is declared, never inferred, so a stream starts
before its first file exists and a malformed file cannot change the types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.topic import RECORD_SCHEMA, kafka_options, kafka_records

# How long after reading a record its landed copies are recognised.
COPY_DELAY = "1 hour"


def topic_file_stream(
    spark: SparkSession, path: str, topic: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Records of ``topic`` from Parquet files arriving in ``path``.

    The topic filter is pushed into each micro-batch's file scan.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).filter(F.col("topic") == F.lit(topic))


def topic_kafka_stream(
    spark: SparkSession, brokers: str, topic: str, starting_offsets: str | None = None
) -> DataFrame:
    """Records of ``topic`` subscribed from Kafka, projected on the record columns.

    Without ``starting_offsets`` (a JSON map, see
    :func:`footfall.sources.ledger.starting_offsets`) a new query starts at
    the latest offsets; a restarted one always resumes from its checkpoint.
    """
    raw = spark.readStream.format("kafka").options(**kafka_options(brokers, topic, starting_offsets)).load()
    return kafka_records(raw)


def unique_positions(records: DataFrame, delay: str = COPY_DELAY) -> DataFrame:
    """Each record position once, with bounded state.

    Positions are forgotten ``delay`` after they were read.  The watermark is on
    the time of reading, so no record is ever late, in whatever order partitions
    are read.  A copy landed later than that passes; readers of the output drop it
    with :func:`footfall.sources.topic.distinct_records`.
    """
    return (
        records.withColumn("_read_at", F.current_timestamp())
        .withWatermark("_read_at", delay)
        .dropDuplicatesWithinWatermark(["topic", "partition", "offset"])
        .drop("_read_at")
    )
