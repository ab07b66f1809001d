"""Batch reports over a folder of tables, one function per report.

Each function takes a session and the folder holding ``raw_logs``,
``offset_commits`` and ``visitor_sets`` (see :class:`Tables`), builds one
logical plan and returns it unevaluated.  Parameters default to the app log
topic ``ODS_BASE_LOG``, the daily-device group ``dau_group`` and UTC days.

Records landed twice are whole-row copies.  Reports whose every step ignores
copies (first-of-key, distinct counts, minimum and maximum) skip
deduplication; reports that count or list records drop copies by position
after projecting to their own columns, and reports that return documents read
each position once, so no shuffle carries raw documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import DEFAULT_GROUP, DEFAULT_TOPIC
from footfall.config import parsed_once
from footfall.functions import json as J
from footfall.functions import time as T
from footfall.functions.keys import visitor_set_key
from footfall.operators import funnel, metrics, persons, positions, records, responses, typed_logs, visits
from footfall.plans.tables import Tables
from footfall.sources import ledger, topic as topic_src

FIRST_VISIT_COLUMNS = visits.FIRST_VISIT_COLUMNS
SEGMENTS = ("os", "ver", "ch", "area")
PURCHASE_PAGES = ("detail", "cart", "checkout", "pay")


def _log(t: Tables, topic: str, tz: str = "UTC") -> DataFrame:
    """Classified rows of every landed row of ``topic``, copies included."""
    return t.log(topic, tz, dedup=False)


def _once(rows: DataFrame) -> DataFrame:
    """Each record position once, after projecting to the output columns.

    Copies are whole-row identical, so their projected rows are too.
    Dropping them here shuffles only the report's columns, never the raw
    documents.
    """
    return rows.dropDuplicates(["partition", "offset"])


def _entries(t: Tables, topic: str, tz: str = "UTC") -> DataFrame:
    return records.session_entries(_log(t, topic, tz))


def _winners(t: Tables, topic: str, tz: str = "UTC") -> DataFrame:
    return visits.first_visits(_entries(t, topic, tz))


# Records, parsing and scalar functions -------------------------------------


def decode_value(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each record's value as UTF-8 text, with a validity flag; the key is ignored."""
    decoded = records.decode_value(Tables(spark, folder).records(topic))
    return decoded.select("partition", "offset", "text", "valid_utf8")


def parse_log(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Typed log rows of the records that are not malformed."""
    log = records.readable_records(_log(Tables(spark, folder), topic))
    return _once(log.select(
        "partition", "offset", "mid", "uid", "has_page", "page_id", "last_page_id",
        "has_start", "ts_ms",
    ))


def _one_object_rows(t: Tables, topic: str) -> DataFrame:
    return _log(t, topic).filter(F.col("one_object"))


def json_get_long(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The top-level ``ts`` of each one-object document as a 64-bit integer."""
    return _once(_one_object_rows(Tables(spark, folder), topic).select("partition", "offset", "ts_long"))


def json_get_object(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The ``page`` of each one-object document as a typed struct."""
    return _once(_one_object_rows(Tables(spark, folder), topic).select("partition", "offset", "page"))


def json_get_string(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """``common.mid`` and ``common.uid`` of each one-object document as text."""
    return _once(_one_object_rows(Tables(spark, folder), topic).select("partition", "offset", "mid", "uid"))


def _timed(t: Tables, topic: str, tz: str = "UTC") -> DataFrame:
    return records.timed_records(_log(t, topic, tz))


def enrich_dt_hr(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, tz: str = "UTC") -> DataFrame:
    """Event day and hour of every timed record, in ``tz``."""
    return _once(_timed(Tables(spark, folder), topic, tz).select("partition", "offset", "ts_ms", "dt", "hr"))


def millis_to_timestamp(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Event time of every timed record as a timestamp instant."""
    return _once(_timed(Tables(spark, folder), topic).select(
        "partition", "offset", "ts_ms", T.millis_to_timestamp("ts_ms").alias("event_time")
    ))


def format_date_hour(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, tz: str = "Asia/Shanghai"
) -> DataFrame:
    """``yyyy-MM-dd HH`` wall-clock text of every timed record in ``tz``."""
    return _once(_timed(Tables(spark, folder), topic).select(
        "partition", "offset", T.format_date_hour("ts_ms", tz).alias("date_hour")
    ))


def split_date_hour(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The UTC date-and-hour text of every timed record, split into day and hour."""
    timed = _timed(Tables(spark, folder), topic).withColumn("_dh", T.format_date_hour("ts_ms"))
    dt, hr = T.split_date_hour("_dh")
    return _once(timed.select("partition", "offset", dt.alias("dt"), hr.alias("hr")))


def json_put_fields(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every timed document with top-level ``dt`` and ``hr`` set."""
    timed = records.timed_records(Tables(spark, folder).log(topic))
    doc = J.put_fields("text", {"dt": F.col("dt"), "hr": F.col("hr")})
    return timed.select("partition", "offset", doc.alias("doc"))


def json_serialize(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every readable document rendered back to JSON text, members kept."""
    log = records.readable_records(Tables(spark, folder).log(topic))
    return log.select("partition", "offset", J.serialize("text").alias("json"))


def reject_summary(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Rejected records counted by append day and reason."""
    rejects = records.rejected(_log(Tables(spark, folder), topic))
    return metrics.reject_summary(_once(rejects.select("partition", "offset", "append_time", "reason")))


# Filters -------------------------------------------------------------------


def filter_page_events(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Timed records carrying a page object, even an empty one."""
    pages = records.page_events(_log(Tables(spark, folder), topic))
    return _once(pages.select("partition", "offset", "page_id", "last_page_id"))


def filter_session_entries(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, tz: str = "UTC"
) -> DataFrame:
    """Session entries, each record once, before any deduplication of devices."""
    return _once(_entries(Tables(spark, folder), topic, tz).select(
        "partition", "offset", "dt", "hr", "mid", "ts_ms"
    ))


def filter_start_events(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Timed app-start logs, with their device when they carry one."""
    starts = records.start_events(_log(Tables(spark, folder), topic))
    return _once(starts.select("partition", "offset", "dt", "mid"))


# First visits --------------------------------------------------------------


def first_visit_per_day(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, tz: str = "UTC"
) -> DataFrame:
    """Each device's first session entry of each day, in arrival order."""
    return _winners(Tables(spark, folder), topic, tz).select(*FIRST_VISIT_COLUMNS)


def first_visit_per_local_day(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, tz: str = "Asia/Shanghai"
) -> DataFrame:
    """The first visit per device and day, with days cut at local midnight of ``tz``."""
    return first_visit_per_day(spark, folder, topic, tz)


def first_visit_by_event_time(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each device's entry with the earliest event time of each day."""
    entries = _entries(Tables(spark, folder), topic)
    return visits.first_visits_by_event_time(entries).select(*FIRST_VISIT_COLUMNS)


def preview_first_visits(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, n: int = 1000) -> DataFrame:
    """The ``n`` first visits earliest in arrival order."""
    winners = _winners(Tables(spark, folder), topic)
    return visits.earliest_in_order(winners, n).select(*FIRST_VISIT_COLUMNS)


def preview_raw(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, n: int = 10) -> DataFrame:
    """The first ``n`` records of the topic in arrival order, values untouched."""
    rows = Tables(spark, folder).topic(topic)
    return positions.earliest_records(rows, n).select("partition", "offset", "value")


def visit_verdicts(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every session entry labelled ``first`` or ``repeat``.

    The entries feed both the winners and the labelled side, so their
    compact columns are parsed once and checkpointed.
    """
    entries = _entries(Tables(spark, folder), topic).select(*visits.ARRIVAL_ORDER, *visits.VISIT_KEY)
    return visits.visit_verdicts(parsed_once(entries))


def daily_visitor_set(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The distinct ``(dt, mid)`` pairs with a session entry."""
    return visits.daily_visitor_pairs(_entries(Tables(spark, folder), topic))


def concat_keys(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each active device-day with its visitor-set key ``dau<dt>``."""
    pairs = visits.daily_visitor_pairs(_entries(Tables(spark, folder), topic))
    return pairs.select("dt", "mid", visitor_set_key("dt").alias("set_key"))


# Counts --------------------------------------------------------------------


def dau_by_day(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, tz: str = "UTC") -> DataFrame:
    """Distinct devices with a session entry each day."""
    return metrics.dau_by_day(_entries(Tables(spark, folder), topic, tz))


def dau_by_day_approx(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Daily devices estimated with a fixed-size sketch per day."""
    return metrics.dau_by_day_approx(_entries(Tables(spark, folder), topic))


def dau_by_hour(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """First visits counted by day and hour; a day's hours sum to its devices."""
    return metrics.dau_by_hour(_winners(Tables(spark, folder), topic))


def hourly_active_devices(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Distinct devices with a session entry in each event hour."""
    return metrics.hourly_active_devices(_entries(Tables(spark, folder), topic))


def dau_by_account(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Distinct logged-in accounts among each day's session entries."""
    return metrics.dau_by_account(_entries(Tables(spark, folder), topic))


def dau_from_start_logs(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Distinct devices with an app-start log each day."""
    starts = records.start_events(_log(Tables(spark, folder), topic))
    return metrics.dau_from_start_logs(starts)


def batch_entry_counts(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Session entries per 5-second micro-batch, repeats included."""
    entries = _entries(Tables(spark, folder), topic).select("partition", "offset", "batch_id")
    return metrics.batch_entry_counts(_once(entries))


def new_devices_by_day(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Devices counted on the first day they have a session entry."""
    return metrics.new_devices_by_day(_entries(Tables(spark, folder), topic))


def late_devices_by_day(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per day, active devices and those whose first entry was appended on a later UTC day."""
    return metrics.late_devices_by_day(_winners(Tables(spark, folder), topic))


def late_arrival_profile(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Timed records by append day and whole days of lateness."""
    timed = _timed(Tables(spark, folder), topic).select("partition", "offset", "append_time", "dt")
    return metrics.late_arrival_profile(_once(timed))


def device_account_components(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Each device with the smallest device linked to it through shared accounts."""
    log = records.readable_records(_log(Tables(spark, folder), topic))
    return persons.device_persons(log)


def person_dau_by_day(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Distinct persons per day after merging devices that share accounts."""
    t = Tables(spark, folder)
    readable = records.readable_records(_log(t, topic)).select("mid", "uid", "is_entry", "dt")
    log = parsed_once(readable)
    people = persons.device_persons(log)
    return persons.person_dau_by_day(log.filter(F.col("is_entry")), people)


# Stored visitor sets -------------------------------------------------------


def stored_dau_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily devices as the stored visitor sets report them."""
    return metrics.stored_dau_by_day(Tables(spark, folder).visitor_sets())


def new_visits_anti_join(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """First visits whose device-day the stored visitor sets do not hold."""
    t = Tables(spark, folder)
    stored = visits.stored_visitor_pairs(t.visitor_sets())
    return visits.new_visits(_winners(t, topic), stored).select(*FIRST_VISIT_COLUMNS)


def repeat_visits_semi_join(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Session entries whose device-day the stored visitor sets already hold."""
    t = Tables(spark, folder)
    stored = visits.stored_visitor_pairs(t.visitor_sets())
    return visits.repeat_visits(_entries(t, topic), stored).select("partition", "offset", "dt", "mid")


def _read_positions(t: Tables, topic: str, group: str) -> DataFrame:
    saved = ledger.group_offsets(ledger.ledger_writes(t.offset_commits()), topic, group)
    return saved.select("partition", F.col("next_offset").alias("start_offset"))


def visitor_set_reconcile(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Device-days found only in the stored sets or only in the records the job read.

    The records read are those below each partition's saved position.
    """
    t = Tables(spark, folder)
    stops = topic_src.broadcast_if_small(
        _read_positions(t, topic, group).withColumnRenamed("start_offset", "_stop")
    )
    read = t.topic(topic).join(stops, "partition").filter(F.col("offset") < F.col("_stop")).drop("_stop")
    computed = visits.daily_visitor_pairs(records.session_entries(records.log_rows(read)))
    stored = visits.stored_visitor_pairs(t.visitor_sets())
    return visits.reconcile_pairs(stored, computed)


# Sources and the offset ledger ---------------------------------------------

SOURCE_COLUMNS = ["topic", "partition", "offset", "append_time", "value"]


def source_from_offsets(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, group: str = "dau_dev"
) -> DataFrame:
    """The topic's records from a group's saved per-partition offsets, inclusive."""
    t = Tables(spark, folder)
    starts = _read_positions(t, topic, group)
    return topic_src.records_from_offsets(t.records(topic), starts, topic).select(*SOURCE_COLUMNS)


def source_resume(
    spark: SparkSession,
    folder: str,
    topic: str = DEFAULT_TOPIC,
    group: str = DEFAULT_GROUP,
    default_position: str = "latest",
) -> DataFrame:
    """The records a resumed read delivers: saved offsets, else the default position."""
    t = Tables(spark, folder)
    saved = _read_positions(t, topic, group)
    return topic_src.records_resumed(t.records(topic), saved, topic, default_position).select(*SOURCE_COLUMNS)


def offsets_from_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct ledger write as typed offset rows."""
    return ledger.ledger_writes(Tables(spark, folder).offset_commits())


def offset_ledger_lookup(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, group: str = DEFAULT_GROUP
) -> DataFrame:
    """The next offset to read per partition for one topic and group."""
    return ledger.group_offsets(ledger.ledger_writes(Tables(spark, folder).offset_commits()), topic, group)


def offsets_to_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's current offsets as a starting-offsets JSON map per topic."""
    writes = ledger.ledger_writes(Tables(spark, folder).offset_commits())
    return ledger.starting_offsets(ledger.current_offsets(writes))


def ledger_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger writes that moved a partition's saved offset backwards."""
    return ledger.regressions(ledger.ledger_writes(Tables(spark, folder).offset_commits()))


def topic_end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Retained span, record count and gaps of every topic partition."""
    return positions.topic_end_offsets(Tables(spark, folder).raw_logs())


def offset_ranges(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Offset range per micro-batch and partition, before any filter."""
    return positions.offset_ranges(Tables(spark, folder).topic(topic), topic)


def consumer_lag(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, group: str = DEFAULT_GROUP
) -> DataFrame:
    """How far a group's saved position trails the end of each partition."""
    t = Tables(spark, folder)
    committed = ledger.group_offsets(ledger.ledger_writes(t.offset_commits()), topic, group)
    return positions.consumer_lag(t.topic(topic), committed)


def duplicate_deliveries(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Values stored at more than one offset of a partition."""
    return positions.duplicate_deliveries(Tables(spark, folder).topic(topic))


def dau_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention per day over the live and the archived visitor sets together."""
    return metrics.retention(Tables(spark, folder).stored_days())


def rolling_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly and monthly active devices, for each day with a stored visitor set."""
    return metrics.rolling_devices(Tables(spark, folder).stored_days())


def sessions_by_day(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Whole sessions per day, their page views, and how many had one page only.

    A view sent again with the same bytes counts once.
    """
    seen = records.page_events(_log(Tables(spark, folder), topic)).filter(F.col("mid").isNotNull())
    views = seen.select("mid", "ts_ms", F.col("last_page_id").isNull().alias("starts"), F.sha2("value", 256).alias("digest"))
    return metrics.sessions(views.distinct())


def purchase_funnel(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, pages: tuple[str, ...] = PURCHASE_PAGES
) -> DataFrame:
    """Of each day's sessions, how many get from a product page to the cart, to checkout and to payment."""
    views = records.page_events(_log(Tables(spark, folder), topic)).filter(F.col("mid").isNotNull())
    return funnel.sessions_reaching(views, pages)


def display_action_rates(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """How often an item shown to a device is acted on within a day, by kind and position of the display.

    A document sent more than once counts once.
    """
    log = records.timed_records(_log(Tables(spark, folder), topic)).filter(F.col("mid").isNotNull())
    log = log.withColumn("digest", F.sha2("value", 256))
    lists = typed_logs.with_sections(log, keep=("digest", "mid", "ts_ms")).select("digest", "mid", "ts_ms", *typed_logs.LISTS)
    lists = parsed_once(lists.filter((F.size("display") > 0) | (F.size("action") > 0)).dropDuplicates(["digest"]))
    displays = lists.select("mid", "ts_ms", F.inline("display")).filter(F.col("item").isNotNull())
    actions = lists.select("mid", F.inline("action")).withColumnRenamed("ts", "action_ms")
    actions = actions.filter(F.col("item").isNotNull() & (F.col("action_ms") >= 0))
    return responses.response_rates(responses.with_response(displays, actions))


def dau_by_segment(
    spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC, fields: tuple[str, ...] = SEGMENTS
) -> DataFrame:
    """Daily active devices by every combination of system, app version, channel and area, with all subtotals.

    A device counts with the fields of its first visit of the day, so each split adds up to the day's devices.
    """
    entries = records.session_entries(_log(Tables(spark, folder), topic))
    entries = records.with_common(entries, *fields).select(*FIRST_VISIT_COLUMNS, "batch_id", *fields)
    return metrics.devices_by_segment(visits.first_visits(entries), fields)


def release_health(spark: SparkSession, folder: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """For each day and app version, the share of active devices that reported no error."""
    log = records.timed_records(_log(Tables(spark, folder), topic)).filter(F.col("mid").isNotNull())
    log = typed_logs.with_sections(records.with_common(log, "ver"), keep=("dt", "mid", "ver"))
    return metrics.error_free_devices(log.select("dt", "mid", "ver", F.col("err").isNotNull().alias("failed")))
