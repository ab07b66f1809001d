"""Nearest neighbours of vectors by a forest of hash prefixes.

Every vector has one hash string per tree.  A letter of the string names the axis of a random
rotation to which the vector lies closest, so strings of near vectors share long prefixes.  A tree is the
sorted array of its strings, and the rows below a prefix are a slice of it.

A search descends in every tree to the longest prefix that it shares with the query.  It then
ascends in all trees at the same time, a letter a step, until the slices hold enough rows, and
ranks these rows by their exact inner products.  Slices are always taken whole, so vectors that
crowd together cost time but are never cut off.

Rows and queries are dealt to cells of bounded size, each with a forest of its own; the best of
all cells are merged.  Each cell measures its recall on up to ``SAMPLE`` of its queries, against
all of its rows, and plants trees or ascends further until ``RECALL`` is reached.

Inner products, unlike angles, grow with the length of a row.  For hashing, rows get one more
component that makes them equally long, and queries a zero: the nearest direction is then that
of the largest inner product.

Defined cases: rows whose id or vector is null, and vectors that are zero, empty or hold null or
non-finite components, take no part.  Missing components of shorter vectors count as zero.  Of rows
that repeat an id, the one with the smallest vector counts.  Equal products rank by id.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import written

CELL_ROWS, CELL_QUERIES = 1 << 15, 1 << 15
LETTERS, LETTER_BITS = 4, 7
PLANTED, MOST_TREES = 16, 128
RECALL, SAMPLE = 0.95, 256


class Tree(NamedTuple):
    rotations: np.ndarray  # letters x components x axes
    strings: np.ndarray  # ascending
    rows: np.ndarray  # the row of each string


def _strings(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Hash strings of unit vectors, the first letter in the highest bits."""
    out = np.zeros(len(vectors), np.uint32)
    for rotation in rotations:
        along = vectors @ rotation
        axis = np.abs(along).argmax(1)
        letter = 2 * axis + (along[np.arange(len(along)), axis] > 0)
        out = out << np.uint32(LETTER_BITS) | letter.astype(np.uint32)
    return out


class Forest:
    """The rows of one cell."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float):
        self.ids, self.vectors, self.longest = ids, vectors, longest
        scaled = vectors / longest
        rest = np.sqrt(np.maximum(0, 1 - np.square(scaled).sum(1, keepdims=True)))
        self.directions = np.hstack((scaled, rest)).astype(np.float32)
        self.random = np.random.default_rng(11)
        self.trees: list[Tree] = []
        self.enough = 0

    def plant(self, trees: int) -> None:
        size = self.directions.shape[1]
        for _ in range(trees):
            turns = [np.linalg.qr(self.random.normal(size=(size, size)))[0] for _ in range(LETTERS)]
            rotations = np.stack(turns)[:, :, :1 << LETTER_BITS - 1].astype(np.float32)
            strings = _strings(self.directions, rotations)
            rows = np.argsort(strings, kind="stable")
            self.trees.append(Tree(rotations, strings[rows], rows.astype(np.int32)))

    def slices(self, queries: np.ndarray) -> np.ndarray:
        """Where the rows below each query's prefixes begin and end: depths x 2 x trees x queries."""
        directions = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        directions = np.pad(directions, ((0, 0), (0, 1))).astype(np.float32)
        out = np.zeros((LETTERS, 2, len(self.trees), len(queries)), np.int64)
        for number, tree in enumerate(self.trees):
            strings = _strings(directions, tree.rotations).astype(np.uint64)
            for depth in range(1, LETTERS + 1):
                open_bits = np.uint64((LETTERS - depth) * LETTER_BITS)
                prefixes = strings >> open_bits
                for side in (0, 1):
                    edge = (prefixes + np.uint64(side)) << open_bits
                    out[depth - 1, side, number] = np.searchsorted(tree.strings, edge.astype(np.uint32))
        return out

    def candidates(self, slices: np.ndarray, query: int, enough: int) -> np.ndarray:
        """Ascend from the longest prefixes until there are enough rows; the root has all."""
        sizes = (slices[:, 1, :, query] - slices[:, 0, :, query]).sum(1)
        depths = np.flatnonzero(sizes >= enough)
        if not len(depths):
            return np.arange(len(self.ids))
        chosen = np.zeros(len(self.ids), bool)
        for tree, start, end in zip(self.trees, *slices[depths[-1], :, :, query]):
            chosen[tree.rows[start:end]] = True
        return np.flatnonzero(chosen)

    def nearest(self, rows: np.ndarray, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` of some rows, without the query's own, and their inner products."""
        rows = rows[self.ids[rows] != query_id]
        if len(rows) > k:
            rough = self.vectors[rows] @ query
            least = np.partition(rough, len(rows) - k)[len(rows) - k]
            # Equal vectors may differ here by rounding; they are compared exactly below.
            rows = rows[rough >= least - 1e-12 * self.longest * np.linalg.norm(query)]
        scores = (self.vectors[rows] * query).sum(1)
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[best], scores[best]

    def fit(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> None:
        """Plant trees, and choose how many rows are enough, until the sample's recall suffices."""
        sample = np.unique(np.linspace(0, len(queries) - 1, SAMPLE).astype(int))
        every = np.arange(len(self.ids))
        truth = [self.nearest(every, query_ids[i], queries[i], k)[0] for i in sample]
        wanted = sum(map(len, truth))
        while len(self.trees) < MOST_TREES:
            self.plant(PLANTED)
            slices = self.slices(queries[sample])
            for share in (1024, 64, 8):
                self.enough = max(k + 1, len(self.ids) // share)
                found = sum(
                    np.isin(rows, self.candidates(slices, i, self.enough)).sum() for i, rows in enumerate(truth)
                )
                if found >= RECALL * wanted:
                    return
        self.enough = len(self.ids) + 1  # no prefix suffices: search from the root


def _matrix(vectors: pa.ChunkedArray, size: int) -> np.ndarray:
    arrays = vectors.combine_chunks()
    lengths = arrays.value_lengths().to_numpy()
    out = np.zeros((len(lengths), size))
    out[np.arange(size) < lengths[:, None]] = arrays.flatten().to_numpy()
    return out


def _norm(vector: str) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows of largest inner product for each query.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the rows to search for.
    """
    sound = (
        vectors.groupBy("vec_id").agg(F.min("embedding").alias("vector"), F.max(F.coalesce(is_query, F.lit(False))).alias("asks"))
        .withColumn("norm", _norm("vector"))
        .filter("vec_id IS NOT NULL AND norm > 0 AND norm < double('infinity')")
    )
    sound = written(sound, "vectors")
    rows, queries, size, longest = sound.agg(
        F.count("*"), F.count_if("asks"), F.max(F.size("vector")), F.max("norm")
    ).first()
    parts, groups = math.ceil(rows / CELL_ROWS), math.ceil(queries / CELL_QUERIES)

    def search(cell: pa.Table) -> pa.Table:
        asks = cell["asks"].to_numpy()
        ids, matrix = cell["vec_id"].to_numpy(), _matrix(cell["vector"], size)
        query_ids, wanted = ids[asks], matrix[asks]
        out = []
        if len(query_ids) and not asks.all():
            forest = Forest(ids[~asks], matrix[~asks], longest)
            forest.fit(query_ids, wanted, k)
            for start in range(0, len(wanted), 1024):
                slices = forest.slices(wanted[start:start + 1024])
                for i in range(slices.shape[-1]):
                    at = start + i
                    found = forest.candidates(slices, i, forest.enough)
                    out.append((query_ids[at], *forest.nearest(found, query_ids[at], wanted[at], k)))
        counts = [len(scores) for _, _, scores in out]
        joined = lambda arrays, kind: np.concatenate([np.zeros(0, kind), *arrays])
        return pa.table({
            "query_id": np.repeat(np.array([x[0] for x in out], np.int64), counts),
            "vec_id": joined([forest.ids[x[1]] for x in out], np.int64) if out else np.zeros(0, np.int64),
            "score": joined([x[2] for x in out], np.float64),
        })

    def dealt(df: DataFrame, asks: bool, own: int, others: int) -> DataFrame:
        """Each row in its own part, once for every part of the other side."""
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(max(own, 1))).cast("int")
        other = F.explode(F.sequence(F.lit(0), F.lit(max(others, 1) - 1)))
        return df.select("vec_id", "vector", F.lit(asks).alias("asks"), mine.alias("mine"), other.alias("other"))

    cells = dealt(sound, False, parts, groups).withColumnsRenamed({"mine": "part", "other": "group"}).unionByName(
        dealt(sound.filter("asks"), True, groups, parts).withColumnsRenamed({"mine": "group", "other": "part"})
    )
    found = cells.groupBy("part", "group").applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
