"""Retention over made-up visitor sets, against a plain count."""

from __future__ import annotations

import datetime as dt
import random

from footfall.operators import metrics
from footfall.plans import reports


def test_retention_matches_plain_count(spark, tmp_path):
    rng = random.Random(5)
    first = dt.date(2024, 1, 20)
    days = [first + dt.timedelta(days=n) for n in range(45) if n not in (9, 10)]
    pairs = {(day, f"m{rng.randrange(12)}") for day in days for _ in range(6)}
    rows = [(f"dau{day}", member) for day, member in sorted(pairs)]
    ignored = [("dau2024-02-31", "m1"), ("dau", "m1"), ("other2024-02-01", "m1"), ("dau2024-02-01\n", "x")]
    for name, part in (("visitor_sets", rows[50:] + ignored), ("visitor_archive", rows[:80])):
        spark.createDataFrame(part, "set_key string, member string").write.parquet(f"{tmp_path}/{name}.parquet")

    def share(day, gap):
        later = day + dt.timedelta(days=gap)
        if later not in days:
            return None
        members = {m for d, m in pairs if d == day}
        return sum((later, m) in pairs for m in members) / len(members)

    want = {(str(day), sum(d == day for d, _ in pairs), *(share(day, gap) for gap in (1, 7, 30))) for day in days}
    assert {tuple(r) for r in reports.dau_retention(spark, str(tmp_path)).collect()} == want


def test_retention_neither_copies_nor_joins_the_visitors(spark):
    pairs = spark.createDataFrame([(dt.date(2024, 1, 1), "m1")], "day date, member string")
    plan = metrics.retention(pairs)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Generate" not in plan
