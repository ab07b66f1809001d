"""Reading documents, cutting lineage and cutting key ranges, shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.config import fresh_subdir

# A table of at most this many narrow rows may be broadcast: some tens of MB.
BROADCAST_ROWS = 1_000_000
# Shares into which the rows of a common key are dealt when a table is too large to broadcast.
SALTS = 16


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder beside the shared checkpoints and read it back.

    Cuts the lineage: a lost executor repeats only what follows, and a plan
    that uses the rows twice does not compute them twice.
    """
    path = fresh_subdir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, size: Column | None = None) -> DataFrame:
    """Mark a narrow table for broadcast if a count shows that it is small enough.

    ``size`` is what a row counts for, 1 if not given.  A larger table is
    returned as it is, and joins with it shuffle.
    """
    if size is None:
        total = df.limit(BROADCAST_ROWS + 1).count()
    else:
        total = df.agg(F.sum(size)).first()[0] or 0
    return F.broadcast(df) if total <= BROADCAST_ROWS else df


def matched(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` and ``text_key`` are in ``keys`` (``left_semi``) or not (``left_anti``).

    A row travels as one value, so that no column of it can clash with the keys.
    """
    keys = small(keys.select("doc_id", "text_key").distinct())
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("key") == F.col("text_key"))
    return rows.join(keys, same, how).select("row.*")


def looked_up(df: DataFrame, table: DataFrame, *keys: str) -> DataFrame:
    """Inner join with a narrow table that has each key once.

    A few keys may hold most rows of ``df``.  A small table is broadcast; a larger one is
    repeated for each of ``SALTS`` shares of the rows, so that no task gets all rows of a key.
    """
    if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(table), [*keys])
    share = F.pmod(F.xxhash64(*(F.col(f"`{name}`") for name in df.columns)), F.lit(SALTS))
    table = table.withColumn("_share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return df.withColumn("_share", share).join(table, [*keys, "_share"]).drop("_share")


def range_cuts(df: DataFrame, column: str, ranges: int) -> list[int]:
    """Up to ``ranges - 1`` ascending values that cut an integer column into even ranges."""
    shares = [i / ranges for i in range(1, ranges)]
    cuts = df.agg(F.percentile_approx(column, shares, 100 * ranges)).first()[0]
    return sorted(set(cuts or []))


def range_number(column: str, cuts: list[int]) -> Column:
    """How many of ``cuts`` are at most the column's value, by binary search; null counts as lowest."""
    if not cuts:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(cuts).bit_length()))]
    return F.coalesce(
        F.aggregate(
            F.array(*map(F.lit, steps)), F.lit(0),
            lambda at, step: F.when(
                F.get(F.lit(cuts), at + step - 1) <= F.col(column), at + step
            ).otherwise(at),
        ),
        F.lit(0),
    )
