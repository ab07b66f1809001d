"""Streaming jobs on made-up records landed as files in several runs.

Each test lands records in arrival order over three runs of the same query
(``availableNow``), so every run restarts from the checkpoint of the last.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from footfall.operators import records as R
from footfall.operators import visits
from footfall.sources import ledger
from footfall.sources.topic import RECORD_SCHEMA
from footfall.streaming import jobs as SJ
from footfall.streaming import sources as SS

NOW = {"availableNow": True}
DAY = 86_400_000
T0 = 1709251200000  # 2024-03-01T00:00:00Z


def _doc(mid, ts, last=None, page=True):
    page_part = ""
    if page:
        page_part = ',"page":{"page_id":"p"%s}' % (',"last_page_id":"%s"' % last if last else "")
    return '{"common":{"mid":"%s"}%s,"ts":%d}' % (mid, page_part, ts)


def _batches():
    """Three landings of made-up records; partitions 0 and 1, offsets rising."""
    at = dt.datetime(2024, 3, 1, 1, 0, 0)
    first = [
        (0, 10, _doc("a", T0 + 5_000)),
        (1, 20, _doc("a", T0 + 1_000)),          # same batch, later partition: loses
        (0, 11, _doc("b", T0 + 9_000, last="home")),  # mid-session page: never an entry
        (0, 12, "{}{}"),                           # malformed
        (0, 12, "{}{}"),                           # landed twice
    ]
    second = [
        (0, 13, _doc("b", T0 + 60_000)),
        (1, 21, _doc("a", T0 + 2_000)),            # repeat of (day 1, a)
        (1, 22, _doc("a", T0 - 3 * DAY)),           # three days late: its own day
    ]
    third = [
        (0, 14, _doc("a", T0 + DAY + 1)),           # next day: new again
        (1, 23, _doc("c", T0 + 5, page=False)),     # no page
        (1, 24, None),                              # null value
    ]
    out = []
    for i, rows in enumerate([first, second, third]):
        stamp = at + dt.timedelta(hours=i)
        out.append([("ODS_BASE_LOG", p, o, stamp, None, v.encode() if v else None) for p, o, v in rows])
    return out


@pytest.fixture()
def landing(spark):
    base = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    source = f"{base}/source"
    spark.createDataFrame([], RECORD_SCHEMA).write.parquet(source)
    batches = [spark.createDataFrame(rows, RECORD_SCHEMA) for rows in _batches()]
    return base, source, batches


def _run(spark, source, batches, start):
    for b in batches:
        b.write.mode("append").parquet(source)
        start(SS.topic_file_stream(spark, source, "ODS_BASE_LOG")).awaitTermination()


def _all(batches):
    df = batches[0]
    for b in batches[1:]:
        df = df.unionByName(b)
    return df


def test_running_dau_and_daily_windows(spark, landing):
    base, source, batches = landing
    _run(spark, source, batches, lambda s: SJ.start_running_dau(
        s, f"{base}/dau", f"{base}/ck1", NOW))
    dau = SJ.totals(spark.read.parquet(f"{base}/dau"), ["dt"], ["devices"])
    assert dict((r["dt"], r["devices"]) for r in dau.collect()) == {
        "2024-02-27": 1, "2024-03-01": 2, "2024-03-02": 1}
    changes = spark.read.parquet(f"{base}/dau")
    assert changes.select("batch_id").distinct().count() == 3


def test_crash_between_output_and_offsets_neither_loses_nor_repeats(spark, landing):
    base, source, batches = landing
    out = f"{base}/job"

    class CrashOnce(SJ.FirstVisitBatchWriter):
        crashed = False

        def save_offsets(self, batch, batch_id):
            if batch_id == 1 and not CrashOnce.crashed:
                CrashOnce.crashed = True
                raise RuntimeError("made-up crash for the test")
            super().save_offsets(batch, batch_id)

    writer = CrashOnce(out)
    for b in batches:
        b.write.mode("append").parquet(source)
        for attempt in range(2):
            q = SJ.start_dau_detail(
                SS.topic_file_stream(spark, source, "ODS_BASE_LOG"), out, f"{base}/ck", trigger=NOW, writer=writer
            )
            try:
                q.awaitTermination()
                break
            except Exception:
                assert attempt == 0 and CrashOnce.crashed
    found = SJ.read_job_visits(spark, out)
    pairs = [(r["dt"], r["mid"]) for r in found.collect()]
    assert len(pairs) == len(set(pairs)) == 4
    saved = ledger.current_offsets(ledger.ledger_writes(SJ.read_job_ledger(spark, out)))
    assert dict((r["partition"], r["next_offset"]) for r in saved.collect()) == {0: 15, 1: 25}
    lines = spark.read.text(f"{out}/visits").count()
    assert lines == 4 == SJ.read_job_lines(spark, out).count()


def test_lines_of_a_lost_run_are_not_repeated(spark, landing):
    base, source, batches = landing
    out = f"{base}/job"

    class NeverSaved(SJ.FirstVisitBatchWriter):
        def save_offsets(self, batch, batch_id):
            raise RuntimeError("made-up crash for the test")

    _all(batches).write.mode("append").parquet(source)
    stream = SS.topic_file_stream(spark, source, "ODS_BASE_LOG")
    with pytest.raises(Exception):
        SJ.start_dau_detail(stream, out, f"{base}/lost", trigger=NOW, writer=NeverSaved(out)).awaitTermination()
    SJ.start_dau_detail(stream, out, f"{base}/new", trigger=NOW).awaitTermination()
    assert SJ.read_job_lines(spark, out).count() == SJ.read_job_visits(spark, out).count() == 4


def test_only_the_days_of_a_batch_are_looked_up(spark, tmp_path, capsys):
    sets = spark.createDataFrame([(f"dau2024-03-{day:02}", "a") for day in range(1, 10)], "set_key string, member string")
    earlier = SJ._EarlierRuns(spark, str(tmp_path), None).pairs(sets)
    plan = earlier.filter(F.col("dt").isin("2024-03-02", "2024-03-05"))
    assert sorted(r["dt"] for r in plan.collect()) == ["2024-03-02", "2024-03-05"]
    capsys.readouterr()
    plan.explain("formatted")
    pruned = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PartitionFilters")]
    assert pruned and all("2024-03-05" in line for line in pruned)


def test_a_copy_landed_much_later_counts_once_and_rejects_are_kept(spark, landing):
    base, source, batches = landing
    again = [*batches, batches[0]]

    def start(records):
        return SJ.start_session_entries(records, f"{base}/out", f"{base}/ck", trigger=NOW)

    _run(spark, source, again, start)
    log = R.log_rows(_all(batches))
    positions = lambda rows: sorted((r["partition"], r["offset"]) for r in rows.select("partition", "offset").collect())
    assert positions(SJ.read_session_entries(spark, f"{base}/out")) == positions(R.session_entries(log).distinct().dropDuplicates(["partition", "offset"]))
    stored = spark.read.parquet(f"{base}/out/quarantine")
    assert {(r["partition"], r["offset"], r["reason"]) for r in stored.collect()} == {
        (r["partition"], r["offset"], r["reason"]) for r in R.rejected(log).collect()
    }


def test_batches_report_what_they_read(spark, landing):
    base, source, batches = landing
    seen = {}

    def start(records):
        query = SJ.start_batch_report(records, f"{base}/report", f"{base}/ck", trigger=NOW)
        query.awaitTermination()
        seen.update(SJ.progress_counts(query))
        return query

    _run(spark, source, batches, start)
    log = R.log_rows(_all(batches))
    columns = ["records", "rejected", "entries"]

    def counted(rows):
        return rows.groupBy("batch_id").agg(F.count("*"), F.count("reason"), F.count_if("is_entry")).collect()

    wanted = counted(log.dropDuplicates(["partition", "offset"]))
    report = SJ.read_batch_report(spark, f"{base}/report").collect()
    assert {tuple(r)[:4] for r in report} == {tuple(r) for r in wanted}
    assert sum(r["first_visits"] for r in report) == 4
    assert sorted(tuple(counts[c] for c in columns) for counts in seen.values()) == sorted(tuple(r)[1:] for r in counted(log))


def test_new_checkpoint_continues_from_ledger_and_sets(spark, landing):
    base, source, batches = landing
    out = f"{base}/job"
    batches[0].write.mode("append").parquet(source)
    stream = SS.topic_file_stream(spark, source, "ODS_BASE_LOG", max_files_per_trigger=None)
    SJ.start_dau_detail(stream, out, f"{base}/ck-a", trigger=NOW).awaitTermination()
    first = SJ.read_job_visits(spark, out).count()
    # A second query on a fresh checkpoint numbers its batches from 0 again, and reads on where the first ended.
    batches[1].write.mode("append").parquet(source)
    stream = SS.topic_file_stream(spark, source, "ODS_BASE_LOG")
    SJ.start_dau_detail(stream, out, f"{base}/ck-b", trigger=NOW).awaitTermination()
    runs = spark.read.parquet(f"{out}/first_visits").select("run").distinct().count()
    assert runs == 2
    pairs = [(r["dt"], r["mid"]) for r in SJ.read_job_visits(spark, out).collect()]
    assert first == 1 and sorted(pairs) == [("2024-02-27", "a"), ("2024-03-01", "a"), ("2024-03-01", "b")]


def _landed(spark, groups, start):
    """Land groups of ``(partition, offset, hour, text)`` one after the other, running ``start`` after each."""
    source = tempfile.mkdtemp(prefix="stream-", dir="/tmp") + "/source"
    at = dt.datetime(2024, 3, 1)
    batches = [
        spark.createDataFrame(
            [("ODS_BASE_LOG", p, o, at + dt.timedelta(hours=h), None, text.encode()) for p, o, h, text in rows],
            RECORD_SCHEMA,
        )
        for rows in groups
    ]
    _run(spark, source, batches, start)
