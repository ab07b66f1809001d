"""Connected components of a graph given as an edge table, in few rounds.

Alternating *large-star* and *small-star* steps.  Edges point from the larger
node to the smaller.  A large-star step relinks the larger neighbours of every
node to the node's smallest neighbour; a small-star step relinks the smaller
neighbours.  Both keep every component connected, and the edges end as one star
per component around its smallest node.  Path lengths shrink geometrically, so
the rounds grow with the logarithm of the longest path and need no upper bound.

A node with very many edges would be one hot join key.  Edges therefore carry a
salt, and the table of smallest neighbours, one row per node, is copied once per
salt.  Every round ends in a checkpoint in the shared folder, so a lost executor
repeats at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.config import ensure_checkpoint_dir

SALTS = 8


def _relinked(edges: DataFrame, at: str) -> DataFrame:
    """Edges with ``least``, the smallest neighbour below the node in column ``at``, or null."""
    other = "lo" if at == "hi" else "hi"
    least = (
        edges.groupBy(F.col("hi").alias(at)).agg(F.min("lo").alias("least"))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    salted = edges.withColumn("salt", F.pmod(F.hash(other), F.lit(SALTS)))
    return salted.join(least, [at, "salt"], "left")


def _large_star(edges: DataFrame) -> DataFrame:
    return _relinked(edges, "lo").select("hi", F.coalesce("least", "lo").alias("lo")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    pairs = F.array(
        F.struct("hi", F.col("least").alias("lo")), F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    )
    linked = _relinked(edges, "hi").select(F.explode(pairs).alias("e")).select("e.hi", "e.lo")
    return linked.filter("hi != lo").distinct()


def connected_labels(edges: DataFrame) -> DataFrame:
    """``(node, label)``: every endpoint of ``edges`` with the smallest node of its component.

    ``edges`` has two columns of one orderable type.  Null endpoints and edges
    from a node to itself are ignored; repeated edges and either direction are
    fine.  An empty table gives an empty result.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
    edges = edges.filter("hi != lo").distinct().checkpoint()
    seen = None
    while True:
        mark = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if mark == seen or mark[0] == 0:
            break
        seen = mark
        edges = _small_star(_large_star(edges)).checkpoint()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("label")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("lo").alias("label")).distinct()
    )
