"""Topic sources: Kafka options and projection, reads from offsets, resumed reads."""

from __future__ import annotations

import datetime as dt

from footfall.sources import topic

T = dt.datetime(2024, 3, 1)


def test_kafka_options_start_latest_unless_given():
    opts = topic.kafka_options("b:9092", "ODS_BASE_LOG")
    assert opts["subscribe"] == "ODS_BASE_LOG"
    assert opts["startingOffsets"] == "latest"
    assert opts["kafka.bootstrap.servers"] == "b:9092"
    given = topic.kafka_options("b:9092", "ODS_BASE_LOG", '{"ODS_BASE_LOG":{"0":5}}')
    assert given["startingOffsets"] == '{"ODS_BASE_LOG":{"0":5}}'


def test_kafka_rows_project_to_record_columns(spark):
    rows = spark.createDataFrame(
        [(b"k", b"v", "ODS_BASE_LOG", 0, 7, T, 0)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    out = topic.kafka_records(rows)
    assert out.columns == ["topic", "partition", "offset", "append_time", "key", "value"]
    assert tuple(out.first()) == ("ODS_BASE_LOG", 0, 7, T, b"k", b"v")


def _records(spark):
    rows = [("ODS_BASE_LOG", p, o, T, None, b"{}") for p in (0, 1, 2) for o in (10, 11, 13)]
    rows.append(("ODS_TEST_LOG", 0, 12, T, None, b"{}"))
    return spark.createDataFrame(rows, topic.RECORD_SCHEMA)


def test_from_offsets_inclusive_and_unlisted_partitions_empty(spark):
    starts = spark.createDataFrame([(0, 11), (1, 12)], "partition int, start_offset bigint")
    got = sorted((r["partition"], r["offset"]) for r in topic.records_from_offsets(_records(spark), starts, "ODS_BASE_LOG").collect())
    assert got == [(0, 11), (0, 13), (1, 13)]


def test_resumed_read_uses_default_for_unsaved_partitions(spark):
    saved = spark.createDataFrame([(0, 13)], "partition int, start_offset bigint")
    latest = topic.records_resumed(_records(spark), saved, "ODS_BASE_LOG", "latest")
    assert sorted((r["partition"], r["offset"]) for r in latest.collect()) == [(0, 13)]
    earliest = topic.records_resumed(_records(spark), saved, "ODS_BASE_LOG", "earliest")
    assert len(earliest.collect()) == 1 + 3 + 3


def test_copies_are_dropped_without_shuffling_values(spark, tmp_path):
    path = str(tmp_path / "landed")
    _records(spark).write.parquet(path)
    _records(spark).filter("offset > 10").write.mode("append").parquet(path)
    once = topic.read_records_once(spark, path, "ODS_BASE_LOG")
    assert sorted((r["partition"], r["offset"]) for r in once.collect()) == [(p, o) for p in (0, 1, 2) for o in (10, 11, 13)]
    plan = once._jdf.queryExecution().optimizedPlan().toString()
    assert "rightHint=(strategy=broadcast)" in plan
