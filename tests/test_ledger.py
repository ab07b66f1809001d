"""Offset ledger: latest write wins, upserts keep unlisted partitions, resume offsets."""

from __future__ import annotations

import datetime as dt
import json

from footfall.sources import ledger

T = dt.datetime(2024, 3, 1)


def _commits(spark, rows):
    return spark.createDataFrame(
        [(k, p, o, T + dt.timedelta(minutes=m)) for k, p, o, m in rows],
        "ledger_key string, partition_field string, offset_value string, committed_at timestamp",
    )


def test_latest_write_wins_even_when_smaller(spark):
    commits = _commits(spark, [
        ("offset:A:g", "0", "100", 1),
        ("offset:A:g", "0", "100", 1),   # repeated row
        ("offset:A:g", "0", "50", 2),    # rewind
        ("offset:A:g", "1", "7", 1),
        ("offset:A:h", "0", "9", 3),
        ("offset:A:g", "x", "5", 4),     # not a partition number
    ])
    writes = ledger.ledger_writes(commits)
    got = {r["partition"]: r["next_offset"] for r in ledger.group_offsets(writes, "A", "g").collect()}
    assert got == {None: 5, 0: 50, 1: 7}
    regs = ledger.regressions(writes).collect()
    assert [(r["partition"], r["previous_offset"], r["next_offset"]) for r in regs] == [(0, 100, 50)]
    assert ledger.group_offsets(writes, "A", "nobody").count() == 0


def test_upsert_keeps_unlisted_partitions(spark):
    commits = _commits(spark, [("offset:A:g", "0", "10", 1), ("offset:A:g", "1", "20", 1)])
    run = ledger.as_ledger_rows(
        spark.createDataFrame([(1, 25)], "partition int, next_offset bigint"), "A", "g", T + dt.timedelta(hours=1)
    )
    current = ledger.current_offsets(ledger.ledger_writes(ledger.upsert(commits, run)))
    assert sorted((r["partition"], r["next_offset"]) for r in current.collect()) == [(0, 10), (1, 25)]


def test_resume_offsets_name_every_partition(spark):
    commits = _commits(spark, [("offset:A:g", "0", "10", 1), ("offset:A:g", "2", "30", 1)])
    current = ledger.current_offsets(ledger.ledger_writes(commits))
    parts = spark.createDataFrame([(0,), (1,), (2,), (2,)], "partition int")
    latest = json.loads(ledger.resume_offsets_json(current, "A", "g", parts).first()[0])
    assert latest == {"A": {"0": 10, "1": -1, "2": 30}}
    earliest = json.loads(ledger.resume_offsets_json(current, "A", "g", parts, "earliest").first()[0])
    assert earliest == {"A": {"0": 10, "1": -2, "2": 30}}
    starts = ledger.starting_offsets(current).first()
    assert json.loads(starts["starting_offsets"]) == {"A": {"0": 10, "2": 30}}
