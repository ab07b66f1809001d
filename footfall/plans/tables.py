"""The three stores the activity jobs work on, read from one folder of tables.

``raw_logs``
    the log topic as landed, ``(topic, partition, offset, append_time, key, value)``;
``offset_commits``
    the offset ledger's writes;
``visitor_sets``
    the stored per-day sets of seen devices, ``(set_key, member)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import DEFAULT_TOPIC
from footfall.operators.records import log_rows
from footfall.sources.topic import read_records, read_records_once, topic_records

RAW_LOGS = "raw_logs"
OFFSET_COMMITS = "offset_commits"
VISITOR_SETS = "visitor_sets"
VISITOR_ARCHIVE = "visitor_archive"


@dataclass(frozen=True)
class Tables:
    """A folder holding ``<name>.parquet`` for each store."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def raw_logs(self) -> DataFrame:
        return read_records(self.spark, self.path(RAW_LOGS))

    def offset_commits(self) -> DataFrame:
        return self.read(OFFSET_COMMITS)

    def visitor_sets(self) -> DataFrame:
        return self.read(VISITOR_SETS)

    def stored_days(self) -> DataFrame:
        """Distinct ``day, member`` of the live and the archived visitor sets; other keys are ignored."""
        sets = [self.read(name).select("set_key", "member") for name in (VISITOR_SETS, VISITOR_ARCHIVE)]
        stored = sets[0].unionByName(sets[1]).filter(F.col("set_key").rlike(r"^dau[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
        pairs = stored.select(F.substring("set_key", 4, 10).try_cast("date").alias("day"), "member")
        return pairs.filter("day IS NOT NULL").distinct()

    def topic(self, topic: str = DEFAULT_TOPIC) -> DataFrame:
        """The topic's records as landed, copies included."""
        return topic_records(self.raw_logs(), topic)

    def records(self, topic: str = DEFAULT_TOPIC) -> DataFrame:
        """The topic's records, each position once."""
        return read_records_once(self.spark, self.path(RAW_LOGS), topic)

    def log(self, topic: str = DEFAULT_TOPIC, tz: str = "UTC", dedup: bool = True) -> DataFrame:
        """Classified log rows of the topic (see :func:`log_rows`).

        ``dedup=False`` keeps records landed twice; use it only where every
        later step ignores whole-row copies (minimum, first-of-key, distinct).
        """
        rows = self.records(topic) if dedup else self.topic(topic)
        return log_rows(rows, tz)
