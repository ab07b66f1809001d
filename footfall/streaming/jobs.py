"""Streaming jobs: start functions and their micro-batch writers.

Every job takes a record stream (see :mod:`footfall.streaming.sources`), a
checkpoint folder and an output folder, and returns the started
``StreamingQuery``.  The default trigger is a 5-second processing-time
trigger; backfills and tests pass ``{"availableNow": True}``.

Restart safety comes from Spark's checkpoint: the planned offsets of a batch
are logged before it runs and its commit after its sink returns, and state
for batch ``n`` is rebuilt from version ``n - 1``.  A batch replayed after a
crash therefore sees the same records and the same state.  The writers make
their side effects idempotent on top of that: every output of batch ``n``
goes to folders keyed by ``n`` and replaces them, so a replay rewrites
instead of repeating.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall import DEFAULT_GROUP, DEFAULT_TOPIC
from footfall.config import parsed_once
from footfall.functions.time import batch_of_timestamp
from footfall.functions.keys import visitor_set_key
from footfall.operators import metrics, visits
from footfall.operators import records as R
from footfall.sources import ledger, sinks
from footfall.streaming import visits as V

PROCESSING_TIME = {"processingTime": "5 seconds"}
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
VISIT_DATA = "dt string, hr string, mid string, ts_ms bigint, partition int, offset bigint"
LEDGER_DATA = "ledger_key string, partition_field string, offset_value string, committed_at timestamp"
RUN_KEY = ["run", "batch_id"]
# Visitor sets lie in a folder per day, so that a micro-batch reads those of its own days.
SET_KEY = ["set_key", *RUN_KEY]
BATCH_COUNTS = ["records", "rejected", "entries", "first_visits"]
OBSERVED = "records read"


def use_rocksdb_state(spark) -> None:
    """Keep streaming state in RocksDB unless the session names a provider.

    Per-pair state grows with devices times days; RocksDB keeps it on local
    disk with changelog uploads to the checkpoint instead of in executor
    memory.  Takes effect for queries started afterwards on a new checkpoint.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append", name: str | None = None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or PROCESSING_TIME))


def start_parquet_sink(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None, partition_by=()
) -> StreamingQuery:
    """Append an append-mode stream to Parquet; the file sink's log makes it exactly once."""
    w = _start(df, checkpoint, trigger)
    if partition_by:
        w = w.partitionBy(*partition_by)
    return w.format("parquet").option("path", path).start()


class ChangelogWriter:
    """Write each update-mode micro-batch under ``batch_id=<n>``, replacing it on replay."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        sinks.write_table(rows, self.path, ["batch_id"])


def start_changelog(
    df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run an aggregating stream in update mode, logging every batch's changed rows."""
    return _start(df, checkpoint, trigger, "update").foreachBatch(ChangelogWriter(path)).start()


class IncrementWriter:
    """Count each batch of emitted first visits and store the counts per batch.

    Each pair is emitted once, so sums over batches are the totals.
    """

    def __init__(self, path: str, counts: Callable[[DataFrame], DataFrame]):
        self.path, self.counts = path, counts

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.counts(batch).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        sinks.write_table(rows, self.path, ["batch_id"])


def totals(increments: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """``values`` summed over every batch's increments."""
    return increments.groupBy(*keys).agg(*(F.sum(v).cast("bigint").alias(v) for v in values))


def _start_counts(counts: Callable[[DataFrame], DataFrame]) -> Callable[..., StreamingQuery]:
    def start(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        visits_found = V.keyed_first_visit_stream(records)
        return _start(visits_found, checkpoint, trigger, "update").foreachBatch(IncrementWriter(path, counts)).start()

    return start


# Counts of first visits, kept per batch as they arrive; a counted device never moves to another count.
# Each takes the records, the output folder, the checkpoint and the trigger.
start_late_data = _start_counts(metrics.late_devices_by_day)
start_hourly_first_visits = _start_counts(metrics.dau_by_hour)
start_running_dau = _start_counts(metrics.dau_by_day)
start_daily_windows = _start_counts(metrics.daily_window_counts)


class EntryBatchWriter:
    """Write each micro-batch's session entries and its rejected records under its number."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        kept = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        try:
            entries = R.session_entries(kept).select(*V.ENTRY_COLUMNS, "batch_id")
            sinks.write_table(entries, f"{self.out_dir}/entries", ["batch_id"])
            sinks.write_quarantine(R.rejected(kept), f"{self.out_dir}/quarantine", ["batch_id"])
        finally:
            kept.unpersist()


def start_session_entries(records: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Session entries as they arrive; records that cannot be used go to a quarantine with their reason."""
    log = R.log_rows(records).filter(F.col("is_entry") | F.col("reason").isNotNull())
    needed = log.select(*V.ENTRY_COLUMNS, "topic", "append_time", "reason", "is_entry", F.when(~F.col("is_entry"), F.col("value")).alias("value"))
    return _start(needed, checkpoint, trigger).foreachBatch(EntryBatchWriter(out_dir)).start()


def read_session_entries(spark, out_dir: str) -> DataFrame:
    """The entries written so far, each record position once, however much later a copy of it landed."""
    schema = "partition int, offset bigint, dt string, hr string, mid string, ts_ms bigint"
    stored = sinks.read_partitioned(spark, f"{out_dir.rstrip('/')}/entries", schema, ["batch_id"])
    return visits.distinct_positions(stored.select(*V.ENTRY_COLUMNS))


# What each micro-batch read -------------------------------------------------


def observed_counts(log: DataFrame) -> DataFrame:
    """``log`` with its records, rejects and session entries counted as they pass.

    The counts of a micro-batch come with the query's progress, at no cost of their own.
    """
    return log.observe(
        OBSERVED, F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected"), F.count_if("is_entry").alias("entries")
    )


def progress_counts(query: StreamingQuery) -> dict[int, dict[str, int]]:
    """Per recent micro-batch of a started query, what :func:`observed_counts` saw in it."""
    return {
        progress["batchId"]: progress["observedMetrics"][OBSERVED].asDict()
        for progress in query.recentProgress if OBSERVED in progress["observedMetrics"]
    }


def _interval_counts(batch: DataFrame) -> DataFrame:
    """``interval`` and ``BATCH_COUNTS`` of the tagged rows of one micro-batch, copies of a record once.

    The batch is read in one pass, as a second one would count its records twice in the progress.
    """
    visit = F.col("kind") == "visit"
    return batch.dropDuplicates(["kind", "partition", "offset"]).groupBy(batch_of_timestamp("append_time").alias("interval")).agg(
        F.count_if(~visit).alias("records"), F.count("reason").alias("rejected"),
        F.count_if("is_entry").alias("entries"), F.count_if(visit).alias("first_visits"),
    )


def start_batch_report(records: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Report what the daily-device stream does with the records of every 5-second interval.

    Counts are written with each micro-batch, under its number, so a replayed one replaces its own.
    """
    log = observed_counts(R.log_rows(records)).select("partition", "offset", "append_time", "reason", "is_entry")
    found = V.keyed_first_visit_stream(records).select("partition", "offset", "append_time")
    tagged = log.withColumn("kind", F.lit("record")).unionByName(
        found.withColumn("kind", F.lit("visit")), allowMissingColumns=True
    )
    return _start(tagged, checkpoint, trigger, "update").foreachBatch(IncrementWriter(path, _interval_counts)).start()


def read_batch_report(spark, path: str) -> DataFrame:
    """``batch_id`` (the 5-second interval of the append time) and its counts."""
    columns = ", ".join(f"{name} bigint" for name in ["interval", *BATCH_COUNTS])
    increments = sinks.read_partitioned(spark, path, columns, ["batch_id"]).drop("batch_id")
    return totals(increments, ["interval"], BATCH_COUNTS).withColumnRenamed("interval", "batch_id")


# The daily-device job ------------------------------------------------------


class FirstVisitBatchWriter:
    """One micro-batch of the daily-device job: output first, offsets last.

    The batch holds two kinds of rows from one read of the source:
    ``visit`` rows (first visits, already deduplicated by the query's state)
    and ``record`` rows (every record read, for quarantine and offsets).

    1. first visits go to ``first_visits/run=<id>/batch_id=<n>`` and, as JSON
       lines of the whole document with ``dt`` and ``hr`` set, to
       ``visits/dt=<day>/run=<id>/batch_id=<n>``;
    2. rejected records go to ``quarantine/run=<id>/batch_id=<n>``;
    3. the emitted pairs go to ``visitor_sets/set_key=<day>/run=<id>/batch_id=<n>``;
    4. only then one ledger write per partition read goes to
       ``ledger/run=<id>/batch_id=<n>``: the highest offset read plus one.

    A crash before step 4 replays the batch, which rewrites the same folders.
    If the checkpoint is lost as well, the batch has no ledger write: it does
    not count as emitted, and the next run reads its records again.
    ``seen`` holds ``dt, mid`` pairs that earlier runs emitted; they are not
    emitted again.  Only the days of the batch are looked up.
    ``run`` is the query id kept in the checkpoint: the same across restarts
    on one checkpoint, new for a new checkpoint, whose batch numbers start
    again at 0 and must not replace the earlier run's batches.
    """

    def __init__(
        self,
        out_dir: str,
        topic: str = DEFAULT_TOPIC,
        group: str = DEFAULT_GROUP,
        checkpoint: str | None = None,
        seen: DataFrame | None = None,
    ):
        self.out_dir = out_dir.rstrip("/")
        self.topic = topic
        self.group = group
        self.checkpoint = checkpoint
        self.seen = seen
        self._run: str | None = None

    def run_id(self, spark) -> str:
        """The query id recorded in the checkpoint's metadata file."""
        if self._run is None:
            if not self.checkpoint:
                raise ValueError("the writer needs the query's checkpoint folder")
            self._run = run_of_checkpoint(spark, self.checkpoint)
        return self._run

    def _tagged(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumns({
            "run": F.lit(self.run_id(df.sparkSession)),
            "batch_id": F.lit(batch_id).cast("bigint"),
        })

    def write_output(self, batch: DataFrame, batch_id: int) -> None:
        found = batch.filter(F.col("kind") == "visit")
        if self.seen is not None:
            days = [row["dt"] for row in found.select("dt").distinct().collect()]
            found = visits.new_visits(found, self.seen.filter(F.col("dt").isin(days)))
        found = self._tagged(found.select(*V.VISIT_COLUMNS), batch_id).persist()
        try:
            sinks.write_table(
                found.select(*V.VISIT_COLUMNS, *RUN_KEY), f"{self.out_dir}/first_visits", RUN_KEY
            )
            # The documents of new visits alone are fetched, by their position in the batch.
            texts = batch.filter("text IS NOT NULL").select("partition", "offset", "text")
            documents = found.join(texts, ["partition", "offset"]).dropDuplicates(["partition", "offset"])
            lines = sinks.document_lines(documents, keep=RUN_KEY)
            sinks.write_json_lines(lines, f"{self.out_dir}/visits", ["dt", *RUN_KEY])
            pairs = found.select(visitor_set_key("dt").alias("set_key"), F.col("mid").alias("member"), *RUN_KEY)
            sinks.write_table(pairs, f"{self.out_dir}/visitor_sets", SET_KEY)
        finally:
            found.unpersist()
        bad = self._tagged(
            batch.filter((F.col("kind") == "record") & F.col("reason").isNotNull())
            .dropDuplicates(["partition", "offset"])
            .select(*sinks.QUARANTINE_COLUMNS),
            batch_id,
        )
        sinks.write_quarantine(bad, f"{self.out_dir}/quarantine", RUN_KEY)

    def save_offsets(self, batch: DataFrame, batch_id: int) -> None:
        read = batch.filter(F.col("kind") == "record")
        rows = ledger.as_ledger_rows(
            ledger.end_offsets_read(read), self.topic, self.group, F.current_timestamp()
        )
        sinks.write_table(self._tagged(rows, batch_id), f"{self.out_dir}/ledger", RUN_KEY)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            self.write_output(kept, batch_id)
            self.save_offsets(kept, batch_id)
        finally:
            kept.unpersist()


def run_of_checkpoint(spark, checkpoint: str) -> str | None:
    """The query id in a checkpoint's metadata file, None where no query has started yet."""
    try:
        found = spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return found and found["id"]


class _EarlierRuns:
    """What the runs of a job other than ``run`` saved in its output folder.

    A run that restarts on its checkpoint leaves out its own writes: it may have
    to replay its last batch, and must then read and emit the same rows again.
    """

    def __init__(self, spark, out_dir: str, run: str | None):
        def saved(name: str, schema: str, key: list[str]) -> DataFrame:
            sinks.ensure_table(spark, f"{out_dir}/{name}", schema, key)
            rows = sinks.read_partitioned(spark, f"{out_dir}/{name}", schema, key)
            return rows.filter(~F.col("run").eqNullSafe(F.lit(run)))

        self.spark, self.run = spark, run
        self.given = f"{out_dir}/visitor_sets_given"
        self.ledger = saved("ledger", LEDGER_DATA, RUN_KEY)
        self.sets = saved("visitor_sets", "member string", SET_KEY)

    def next_offsets(self, commits: DataFrame | None, topic: str, group: str) -> DataFrame:
        """``partition, next_offset``: one row per partition of the topic."""
        writes = self.ledger.select(*ledger.LEDGER_COLUMNS)
        if commits is not None:
            writes = ledger.upsert(commits, writes)
        return parsed_once(ledger.group_offsets(ledger.ledger_writes(writes), topic, group))

    def pairs(self, visitor_sets: DataFrame | None) -> DataFrame:
        """``dt, mid`` pairs in the sets, with those of batches whose offsets were saved.

        Sets given from outside are dealt to folders per day once, when a run first starts.
        """
        sets = self.sets.join(self.ledger.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi").select("set_key", "member")
        if visitor_sets is not None:
            if self.run is None:
                sinks.write_table(visitor_sets.select("set_key", "member"), self.given, ["set_key"])
            given = sinks.read_partitioned(self.spark, self.given, "member string", ["set_key"])
            sets = sets.unionByName(given.select("set_key", "member"))
        return visits.stored_visitor_pairs(sets)


def dau_detail_rows(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """The daily-device job's stream: first visits and every record read, tagged by kind.

    Both branches read the same micro-batch of the one source.  Only the
    first-visit branch keeps state, one key per ``(dt, mid)``, and no document passes
    through it.  Of the other rows, entries keep their document and rejects their value.
    """
    log = R.log_rows(records, tz)
    found = (
        R.session_entries(log)
        .select(*V.VISIT_COLUMNS)
        .dropDuplicates(["dt", "mid"])
        .withColumn("kind", F.lit("visit"))
    )
    read = observed_counts(log).select(
        F.lit("record").alias("kind"), "topic", "partition", "offset", "append_time", "reason",
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        F.when(F.col("is_entry"), F.col("text")).alias("text"),
    )
    return found.unionByName(read, allowMissingColumns=True)


def start_dau_detail(
    records: DataFrame,
    out_dir: str,
    checkpoint: str,
    topic: str = DEFAULT_TOPIC,
    group: str = DEFAULT_GROUP,
    tz: str = "UTC",
    trigger: dict | None = None,
    writer: FirstVisitBatchWriter | None = None,
    commits: DataFrame | None = None,
    visitor_sets: DataFrame | None = None,
) -> StreamingQuery:
    """Start the daily-device job: first visits per day as JSON lines, quarantine, ledger.

    Restarting with the same ``checkpoint`` resumes where the last committed
    batch ended, with the per-day device state as it was then.  A new
    checkpoint continues from the ledger and the visitor sets that earlier runs
    saved in ``out_dir``, so no device-day is emitted twice.

    ``commits`` and ``visitor_sets`` are a ledger and sets from before the
    first run.  With ``commits``, partitions that no ledger names are not read;
    without, they are read from their first record.
    """
    spark = records.sparkSession
    w = writer or FirstVisitBatchWriter(out_dir, topic, group)
    w.checkpoint = w.checkpoint or checkpoint
    before = _EarlierRuns(spark, w.out_dir, run_of_checkpoint(spark, checkpoint))
    w.seen = before.pairs(visitor_sets)
    starts = before.next_offsets(commits, topic, group)
    records = records.join(starts, "partition", "left" if commits is None else "inner")
    records = records.filter(F.col("offset") >= F.coalesce("next_offset", F.lit(0))).drop("next_offset")
    return _start(dau_detail_rows(records, tz), checkpoint, trigger, name=None).foreachBatch(w).start()


def read_job_visits(spark, out_dir: str) -> DataFrame:
    """First visits written by the daily-device job, of every batch whose offsets were saved."""
    found = sinks.read_partitioned(spark, f"{out_dir.rstrip('/')}/first_visits", VISIT_DATA, RUN_KEY)
    saved = sinks.read_partitioned(spark, f"{out_dir.rstrip('/')}/ledger", LEDGER_DATA, RUN_KEY)
    return found.join(saved.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi").select(*V.VISIT_COLUMNS)


def read_job_lines(spark, out_dir: str) -> DataFrame:
    """``dt, line``: the JSON lines of every batch whose offsets were saved.

    A batch that a lost run wrote without saving its offsets was read again by the next run; its
    lines stay in a folder of their own and are left out here.
    """
    lines = sinks.read_json_lines(spark, f"{out_dir.rstrip('/')}/visits", ["dt", *RUN_KEY])
    saved = sinks.read_partitioned(spark, f"{out_dir.rstrip('/')}/ledger", LEDGER_DATA, RUN_KEY)
    return lines.join(saved.select(*RUN_KEY).distinct(), RUN_KEY, "left_semi").select("dt", "line")


def read_job_ledger(spark, out_dir: str) -> DataFrame:
    """The ledger writes of every batch the daily-device job saved."""
    return sinks.read_partitioned(
        spark,
        f"{out_dir.rstrip('/')}/ledger",
        LEDGER_DATA,
        RUN_KEY,
    )
