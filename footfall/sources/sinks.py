"""Durable outputs: JSON lines per day, quarantine tables and visitor-set stores.

Every writer replaces only the partitions it writes (dynamic partition
overwrite), so rerunning a job, or replaying a micro-batch after a crash,
rewrites the same folders instead of adding repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import json as J

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "append_time", "reason", "value"]


def document_lines(winners: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``keep``, ``dt`` and ``line``: each row's whole document with ``dt`` and ``hr`` set.

    ``winners`` carries the document text in ``text``; every other member
    keeps its value at any depth.
    """
    line = J.put_fields("text", {"dt": F.col("dt"), "hr": F.col("hr")})
    return winners.select(*keep, "dt", line.alias("line"))


def _overwrite_partitions(df: DataFrame, partition_by: Sequence[str]):
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
    )


def _clustered(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Bring the rows of each partition folder together, in tasks sized by their data.

    A small folder gets one file; a large day is split over many writers.
    """
    return df.hint("rebalance", *cols)


def write_json_lines(
    lines: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("dt",),
) -> None:
    """Text files of JSON lines, one folder per value of ``partition_by``.

    ``lines`` holds ``line`` and the partition columns.
    """
    cols = list(partition_by)
    out = _clustered(lines.select(*cols, "line"), cols)
    _overwrite_partitions(out, cols).text(path)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """A Parquet table whose written partitions replace their previous content."""
    cols = list(partition_by)
    _overwrite_partitions(_clustered(df, cols), cols).parquet(path)


def ensure_table(spark, path: str, schema: str, partition_by: Sequence[str]) -> None:
    """Make a partitioned table readable before its first rows are written."""
    full = ", ".join([schema, *(f"{c} string" for c in partition_by)])
    spark.createDataFrame([], full).write.mode("append").partitionBy(*partition_by).parquet(path)


def read_partitioned(spark, path: str, schema: str, partition_text: Sequence[str]) -> DataFrame:
    """Read back a table written by these sinks, partition columns as text.

    Folder names such as ``dt=2024-03-04`` would otherwise be inferred as
    dates or numbers; ``schema`` gives the data columns and every name in
    ``partition_text`` is read as a string.
    """
    parts = ", ".join(f"{c} string" for c in partition_text)
    full = f"{schema}, {parts}" if parts else schema
    return spark.read.schema(full).parquet(path)


def read_json_lines(spark, path: str, partition_text: Sequence[str] = ("dt",)) -> DataFrame:
    """Read back JSON lines written by :func:`write_json_lines` as ``line`` and partitions."""
    parts = ", ".join(f"{c} string" for c in partition_text)
    return spark.read.schema(f"value string, {parts}").text(path).withColumnRenamed("value", "line")


def write_quarantine(rejects: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Rejected records with their reason and raw value, as Parquet.

    Only the partitions written now are replaced, so a rerun rewrites its own
    folders and leaves every other one as it was.
    """
    if not partition_by:
        raise ValueError("the quarantine is written per partition, such as append day or run")
    cols = [c for c in QUARANTINE_COLUMNS if c in rejects.columns] + [
        c for c in partition_by if c not in QUARANTINE_COLUMNS
    ]
    _overwrite_partitions(rejects.select(*cols), partition_by).parquet(path)
