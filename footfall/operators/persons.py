"""Merge one person's devices: connected components of the device-account graph.

Nodes are devices (``mid``) and accounts (``uid``); every record holding both
links them.  A person is a connected component, named by its smallest device
id in code point order (Spark compares strings by their UTF-8 bytes, which
orders them by code point).

The components come from :mod:`footfall.operators.components`.  Device nodes are
written ``m<mid>`` and account nodes ``u<uid>``: every component holds a device, and
``m`` sorts before ``u``, so the smallest node is the smallest device.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.components import connected_labels

DEVICE_TAG = "m"
ACCOUNT_TAG = "u"


def device_account_edges(log: DataFrame) -> DataFrame:
    """Distinct undirected edges ``(a, b)`` between tagged device and account nodes."""
    linked = log.filter(F.col("mid").isNotNull() & F.col("uid").isNotNull())
    return linked.select(
        F.concat(F.lit(DEVICE_TAG), "mid").alias("a"),
        F.concat(F.lit(ACCOUNT_TAG), "uid").alias("b"),
    ).distinct()


def device_nodes(log: DataFrame) -> DataFrame:
    """Distinct tagged device nodes ``node``."""
    return (
        log.filter(F.col("mid").isNotNull())
        .select(F.concat(F.lit(DEVICE_TAG), "mid").alias("node"))
        .distinct()
    )


def device_persons(log: DataFrame) -> DataFrame:
    """``mid, person_id``: each device with the smallest device of its person.

    ``log`` holds the usable records with ``mid`` and ``uid`` columns.  A
    device with no account is its own person.
    """
    labels = connected_labels(device_account_edges(log))
    devices = device_nodes(log).join(labels, "node", "left")
    return devices.select(
        F.expr("substring(node, 2)").alias("mid"),
        F.expr("substring(coalesce(label, node), 2)").alias("person_id"),
    )


def person_dau_by_day(entries: DataFrame, persons: DataFrame) -> DataFrame:
    """``dt, persons``: distinct persons among the devices of each day's entries.

    The entries are reduced to distinct ``(dt, mid)`` pairs before the join,
    so a hot device joins once per day.
    """
    pairs = entries.select("dt", "mid").distinct()
    return (
        pairs.join(persons, "mid", "left")
        .select("dt", F.coalesce("person_id", "mid").alias("person_id"))
        .groupBy("dt")
        .agg(F.count_distinct("person_id").alias("persons"))
    )
