"""Funnels, responses to displays, dwell times and gaps, against plain Python on made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from footfall.operators import dwell, funnel, positions, responses

PAGES = ["detail", "cart", "pay"]


def _reached(views):
    """Sessions per step, by walking through each device's views."""
    counts = defaultdict(int)
    for mid in {v[0] for v in views}:
        own = [v for v in views if v[0] == mid]
        starts = sorted({ts for _, ts, _, entry in own if entry})
        for start, end in zip(starts, [*starts[1:], float("inf")]):
            inside = sorted((ts, PAGES.index(p)) for _, ts, p, _ in own if start <= ts < end and p in PAGES)
            step = 0
            for _, page in inside:
                step += page == step
            for n in range(len(PAGES)):
                counts[n + 1] += n < step
    return dict(counts)


def test_funnel_equals_a_walk_through_each_session(spark):
    rng = random.Random(5)
    # Times over several blocks, many of them equal.
    views = [
        (rng.choice("ab"), rng.randrange(40) * 900_000, rng.choice([*PAGES, "home", None]), rng.random() < 0.2)
        for _ in range(300)
    ]
    rows = spark.createDataFrame(views + views[:50], "mid string, ts_ms bigint, page_id string, is_entry boolean")
    found = funnel.sessions_reaching(rows, PAGES).collect()
    assert {r["step"]: r["sessions"] for r in found} == _reached(views)
    assert {r["dt"] for r in found} == {"1970-01-01"}


def test_a_day_without_any_step_is_reported(spark):
    rows = spark.createDataFrame([("a", 5, "home", True)], "mid string, ts_ms bigint, page_id string, is_entry boolean")
    found = sorted(tuple(r) for r in funnel.sessions_reaching(rows, PAGES).collect())
    assert found == [("1970-01-01", 1, "detail", 0), ("1970-01-01", 2, "cart", 0), ("1970-01-01", 3, "pay", 0)]


def test_responses_equal_a_search_of_all_actions(spark):
    rng = random.Random(6)
    displays = [(rng.choice("ab"), rng.choice("xyz"), rng.randrange(100), i) for i in range(200)]
    actions = [(rng.choice("ab"), rng.choice("xyz"), rng.randrange(120)) for _ in range(25)]
    found = responses.with_response(
        spark.createDataFrame(displays, "mid string, item string, ts_ms bigint, id int"),
        spark.createDataFrame(actions, "mid string, item string, action_ms bigint"), within_ms=10,
    )
    want = {i: any(m == mid and x == item and 0 <= at - ts <= 10 for m, x, at in actions) for mid, item, ts, i in displays}
    assert {r["id"]: r["acted"] for r in found.collect()} == want
    assert len(set(want.values())) == 2


def test_gaps_reach_over_whole_blocks(spark, monkeypatch):
    monkeypatch.setattr(positions, "OFFSETS_SORTED_TOGETHER", 10)
    present = [0, 1, 3, 9, 10, 45, 45, 46, 60]
    rows = spark.createDataFrame([("t", 0, o) for o in present], "topic string, partition int, offset bigint")
    gaps = positions.offset_gaps(rows.selectExpr("*", "timestamp_seconds(offset) AS append_time"))
    assert sorted((r["from_offset"], r["until_offset"]) for r in gaps.collect()) == [(2, 3), (4, 9), (11, 45), (47, 60)]
    assert all(r["before_time"] > r["after_time"] for r in gaps.collect())
