"""Device-account components against a brute-force union-find, on made-up links."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from footfall.operators import components, metrics, persons


def _brute_components(links, devices):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d in devices:
        find(("m", d))
    for d, u in links:
        a, b = find(("m", d)), find(("u", u))
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for d in devices:
        groups.setdefault(find(("m", d)), []).append(d)
    return {d: min(ds) for ds in groups.values() for d in ds}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    devices = [f"d{i:03d}" for i in range(120)]
    links = [(rng.choice(devices), f"u{rng.randrange(60)}") for _ in range(150)]
    # a long chain d000 - u0 - d001 - u1 - ... to need several rounds
    links += [(devices[i], f"chain{i}") for i in range(30)] + [(devices[i + 1], f"chain{i}") for i in range(30)]
    rows = [(d, u) for d, u in links] + [(d, None) for d in devices] + [(None, "u999")]
    log = spark.createDataFrame(rows, "mid string, uid string")
    got = {r["mid"]: r["person_id"] for r in persons.device_persons(log).collect()}
    assert got == _brute_components(links, devices)


def test_person_dau_counts_people_once(spark):
    log = spark.createDataFrame(
        [("a", "1"), ("b", "1"), ("c", None)], "mid string, uid string"
    )
    people = persons.device_persons(log)
    entries = spark.createDataFrame(
        [("2024-03-01", "a"), ("2024-03-01", "b"), ("2024-03-01", "c"), ("2024-03-02", "b")],
        "dt string, mid string",
    )
    got = {r["dt"]: r["persons"] for r in persons.person_dau_by_day(entries, people).collect()}
    assert got == {"2024-03-01": 2, "2024-03-02": 1}


def test_approx_daily_devices_close_to_exact(spark):
    entries = spark.range(0, 20000).select(
        F.concat(F.lit("2024-03-0"), (F.col("id") % 3 + 1).cast("string")).alias("dt"),
        F.concat(F.lit("mid_"), (F.col("id") % 9000).cast("string")).alias("mid"),
    )
    exact = {r["dt"]: r["devices"] for r in metrics.dau_by_day(entries).collect()}
    approx = {r["dt"]: r["devices"] for r in metrics.dau_by_day_approx(entries).collect()}
    assert exact.keys() == approx.keys()
    for d in exact:
        assert abs(approx[d] - exact[d]) <= 0.05 * exact[d]


def test_long_shuffled_chain_is_one_component(spark):
    ids = list(range(2000))
    random.Random(3).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    labels = components.connected_labels(edges)
    assert labels.count() == 2000
    assert [r["label"] for r in labels.select("label").distinct().collect()] == [0]


def test_components_ignore_loops_nulls_and_accept_no_edges(spark):
    edges = spark.createDataFrame([(1, 1), (2, None), (4, 3), (3, 4)], "a long, b long")
    assert sorted(map(tuple, components.connected_labels(edges).collect())) == [(3, 3), (4, 3)]
    assert components.connected_labels(edges.limit(0)).isEmpty()
