"""The batch reports stated as DuckDB SQL over views of the same tables.

These state each report's result independently of the Spark plans, so the
tests can compare the two.  They read views ``raw_logs``, ``offset_commits``
and ``visitor_sets``, with the app log topic ``ODS_BASE_LOG``, the group
``dau_group`` and UTC days.  Every report over log records starts from
``LOG_ROWS``, a CTE chain that classifies each distinct record:

``rec``
    the topic's rows, identical rows once;
``doc``
    ``text`` (the value as UTF-8, null when invalid) and ``one_object``;
``fld``
    JSON member types and texts, read only for one-object documents;
``log``
    ``ts_ms``, ``reason``, ``is_entry``, ``dt``, ``hr`` and ``batch_id``.
"""

from __future__ import annotations

TOPIC_RECORDS = """
    SELECT DISTINCT topic, "partition", "offset", append_time, value
    FROM raw_logs WHERE topic = 'ODS_BASE_LOG'
"""


def log_rows_sql(records: str = TOPIC_RECORDS, recursive: bool = False) -> str:
    """The CTE chain over ``records``, a SELECT of distinct record rows.

    ``recursive`` opens the chain with ``WITH RECURSIVE`` so that a report
    can append a recursive CTE.
    """
    return (
        ("WITH RECURSIVE" if recursive else "WITH")
        + """ stored AS (
    SELECT DISTINCT CASE WHEN starts_with(set_key, 'dau') THEN substr(set_key, 4) END AS dt, member AS mid
    FROM visitor_sets
),
ledger AS (
    SELECT DISTINCT
        regexp_extract(ledger_key, '^[^:]*:(.*):[^:]*$', 1) AS topic,
        regexp_extract(ledger_key, '[^:]*$', 0) AS group_id,
        CASE WHEN regexp_full_match(partition_field, '[0-9]+') THEN try_cast(partition_field AS INTEGER) END AS "partition",
        CASE WHEN regexp_full_match(offset_value, '[0-9]+') THEN try_cast(offset_value AS BIGINT) END AS next_offset,
        committed_at
    FROM (SELECT DISTINCT * FROM offset_commits)
),
current_offsets AS (
    SELECT topic, group_id, "partition", arg_max(next_offset, committed_at) AS next_offset
    FROM ledger GROUP BY ALL
),
saved AS (
    SELECT "partition", next_offset FROM current_offsets
    WHERE topic = 'ODS_BASE_LOG' AND group_id = 'dau_group'
),
rec AS (""" + records + """),
doc AS (
    SELECT *, try(decode(value)) AS text FROM rec
),
obj AS (
    SELECT *, coalesce(text IS NOT NULL AND json_valid(text) AND try(json_type(text)) = 'OBJECT', false) AS one_object
    FROM doc
),
fld AS (
    SELECT *,
        CASE WHEN one_object THEN try(json_type(text, '$.page')) END AS page_type,
        CASE WHEN one_object THEN try(json_type(text, '$.ts')) END AS ts_type,
        CASE WHEN one_object THEN try(json_extract_string(text, '$.ts')) END AS ts_text,
        CASE WHEN one_object AND try(json_type(text, '$.common')) = 'OBJECT'
             THEN try(json_extract_string(text, '$.common.mid')) END AS mid,
        CASE WHEN one_object AND try(json_type(text, '$.common')) = 'OBJECT'
             THEN try(json_extract_string(text, '$.common.uid')) END AS uid,
        CASE WHEN one_object AND try(json_type(text, '$.page')) = 'OBJECT'
             THEN try(json_extract_string(text, '$.page.page_id')) END AS page_id,
        CASE WHEN one_object AND try(json_type(text, '$.page')) = 'OBJECT'
             THEN try(json_extract_string(text, '$.page.last_page_id')) END AS last_page_id,
        CASE WHEN one_object THEN coalesce(try(json_type(text, '$.start')), 'NULL') <> 'NULL' END AS has_start
    FROM obj
),
typed AS (
    SELECT *,
        CASE
            WHEN ts_type IN ('BIGINT', 'UBIGINT') THEN try_cast(ts_text AS BIGINT)
            WHEN ts_type = 'VARCHAR' AND regexp_full_match(ts_text, '-?[0-9]+') THEN try_cast(ts_text AS BIGINT)
        END AS ts_long,
        coalesce(page_type = 'OBJECT', false) AS has_page
    FROM fld
),
log AS (
    SELECT *,
        CASE
            WHEN text IS NULL OR NOT one_object OR coalesce(page_type NOT IN ('OBJECT', 'NULL'), false) THEN 'malformed'
            WHEN ts_ms IS NULL THEN 'bad_ts'
            WHEN has_page AND last_page_id IS NULL AND mid IS NULL THEN 'missing_mid'
        END AS reason,
        strftime(epoch_ms(ts_ms), '%Y-%m-%d') AS dt,
        strftime(epoch_ms(ts_ms), '%H') AS hr,
        strftime(epoch_ms(epoch_ms(append_time)), '%Y-%m-%d') AS append_dt,
        floor(epoch_ms(append_time) / 5000)::BIGINT AS batch_id
    FROM (
        SELECT *, CASE WHEN ts_long BETWEEN 0 AND 253402300799999 THEN ts_long END AS ts_ms FROM typed
    )
),
clf AS (
    SELECT *, reason IS NULL AND has_page AND last_page_id IS NULL AS is_entry FROM log
),
entries AS (
    SELECT * FROM clf WHERE is_entry
),
timed AS (
    SELECT * FROM clf WHERE reason IS NULL OR reason = 'missing_mid'
),
winners AS (
    SELECT * FROM entries
    QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY batch_id, "partition", "offset") = 1
)
"""
    )


LOG_ROWS = log_rows_sql()

VISIT_COLUMNS = 'dt, hr, mid, ts_ms, "partition", "offset"'

FIRST_VISIT_PER_DAY_SQL = LOG_ROWS + f"SELECT {VISIT_COLUMNS} FROM winners"

FIRST_VISIT_BY_EVENT_TIME_SQL = LOG_ROWS + f"""
SELECT {VISIT_COLUMNS} FROM entries
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts_ms, batch_id, "partition", "offset") = 1
"""

FIRST_VISIT_PER_SHANGHAI_DAY_SQL = LOG_ROWS + """
SELECT dt, hr, mid, ts_ms, "partition", "offset" FROM (
    SELECT * REPLACE (
        strftime(timezone('Asia/Shanghai', to_timestamp(ts_ms / 1000.0)), '%Y-%m-%d') AS dt,
        strftime(timezone('Asia/Shanghai', to_timestamp(ts_ms / 1000.0)), '%H') AS hr)
    FROM entries
)
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY batch_id, "partition", "offset") = 1
"""

DAU_BY_DAY_SQL = LOG_ROWS + "SELECT dt, count(DISTINCT mid) AS devices FROM entries GROUP BY dt"

DAU_BY_HOUR_SQL = LOG_ROWS + "SELECT dt, hr, count(*) AS devices FROM winners GROUP BY dt, hr"

HOURLY_ACTIVE_DEVICES_SQL = LOG_ROWS + "SELECT dt, hr, count(DISTINCT mid) AS devices FROM entries GROUP BY dt, hr"

DAU_BY_ACCOUNT_SQL = LOG_ROWS + """
SELECT dt, count(DISTINCT uid) AS accounts FROM entries WHERE uid IS NOT NULL GROUP BY dt
"""

DAU_FROM_START_LOGS_SQL = LOG_ROWS + """
SELECT dt, count(DISTINCT mid) AS devices FROM timed WHERE has_start AND mid IS NOT NULL GROUP BY dt
"""

BATCH_ENTRY_COUNTS_SQL = LOG_ROWS + "SELECT batch_id, count(*) AS entries FROM entries GROUP BY batch_id"

NEW_DEVICES_BY_DAY_SQL = LOG_ROWS + """
SELECT dt, count(*) AS new_devices FROM (SELECT mid, min(dt) AS dt FROM entries GROUP BY mid) GROUP BY dt
"""

DAILY_VISITOR_SET_SQL = LOG_ROWS + "SELECT DISTINCT dt, mid FROM entries"

CONCAT_KEYS_SQL = LOG_ROWS + "SELECT DISTINCT dt, mid, 'dau' || dt AS set_key FROM entries"

VISIT_VERDICTS_SQL = LOG_ROWS + """
SELECT e."partition", e."offset", e.dt, e.mid,
       CASE WHEN w."offset" IS NOT NULL THEN 'first' ELSE 'repeat' END AS verdict
FROM entries e LEFT JOIN winners w ON e."partition" = w."partition" AND e."offset" = w."offset"
"""

FILTER_SESSION_ENTRIES_SQL = LOG_ROWS + 'SELECT "partition", "offset", dt, hr, mid, ts_ms FROM entries'

FILTER_PAGE_EVENTS_SQL = LOG_ROWS + """
SELECT "partition", "offset", page_id, last_page_id FROM timed WHERE has_page
"""

FILTER_START_EVENTS_SQL = LOG_ROWS + 'SELECT "partition", "offset", dt, mid FROM timed WHERE has_start'

REJECT_RECORDS_SQL = LOG_ROWS + 'SELECT "partition", "offset", reason FROM clf WHERE reason IS NOT NULL'

TYPED_LOG_TABLES_SQL = LOG_ROWS + """,
objects AS (
    SELECT kind, "partition", "offset", 0 AS pos, dt, mid, json_extract(text, '$.' || kind) AS obj
    FROM timed, (VALUES ('page'), ('start'), ('err')) AS kinds(kind)
),
lists AS (
    SELECT kind, "partition", "offset", dt, mid, json_extract(text, '$.' || kind || 's') AS list
    FROM timed, (VALUES ('display'), ('action')) AS kinds(kind)
),
members AS (
    SELECT kind, "partition", "offset", dt, mid, list, unnest(range(json_array_length(list)::BIGINT)) AS pos
    FROM lists WHERE json_type(list) = 'ARRAY'
),
events AS (
    SELECT * FROM objects
    UNION ALL
    SELECT kind, "partition", "offset", pos, dt, mid, json_extract(list, '$[' || pos || ']') FROM members
)
SELECT kind, "partition", "offset", pos, dt, mid, json_extract_string(obj, '$.item') AS item
FROM events WHERE json_type(obj) = 'OBJECT'
"""

PURCHASE_FUNNEL_SQL = LOG_ROWS + """,
starts AS (SELECT DISTINCT mid, ts_ms AS started FROM entries),
seen AS (
    SELECT v.mid, started, page_id, ts_ms
    FROM (SELECT * FROM timed WHERE has_page AND mid IS NOT NULL) v
    ASOF JOIN starts s ON v.mid = s.mid AND v.ts_ms >= s.started
),
r1 AS (SELECT mid, started, min(ts_ms) AS at FROM seen WHERE page_id = 'detail' GROUP BY ALL),
r2 AS (SELECT mid, started, min(ts_ms) AS at FROM seen JOIN r1 USING (mid, started) WHERE page_id = 'cart' AND ts_ms >= r1.at GROUP BY ALL),
r3 AS (SELECT mid, started, min(ts_ms) AS at FROM seen JOIN r2 USING (mid, started) WHERE page_id = 'checkout' AND ts_ms >= r2.at GROUP BY ALL),
r4 AS (SELECT mid, started, min(ts_ms) AS at FROM seen JOIN r3 USING (mid, started) WHERE page_id = 'pay' AND ts_ms >= r3.at GROUP BY ALL),
reached AS (
    SELECT 1 AS step, * FROM r1 UNION ALL SELECT 2, * FROM r2 UNION ALL SELECT 3, * FROM r3 UNION ALL SELECT 4, * FROM r4
)
SELECT strftime(epoch_ms(s.started), '%Y-%m-%d') AS dt, p.step, p.page_id, count(r.step) AS sessions
FROM starts s CROSS JOIN (VALUES (1, 'detail'), (2, 'cart'), (3, 'checkout'), (4, 'pay')) AS p(step, page_id)
LEFT JOIN reached r ON r.mid = s.mid AND r.started = s.started AND r.step = p.step
GROUP BY ALL
"""

DISPLAY_ACTION_RATES_SQL = LOG_ROWS + """,
sent AS (SELECT DISTINCT text, mid, ts_ms FROM timed WHERE mid IS NOT NULL),
lists AS (
    SELECT mid, ts_ms, kind, json_extract(text, '$.' || kind) AS list
    FROM sent, (VALUES ('displays'), ('actions')) AS kinds(kind)
),
members AS (
    SELECT mid, ts_ms, kind, unnest(from_json(list, '["JSON"]')) AS obj FROM lists WHERE json_type(list) = 'ARRAY'
),
items AS (
    SELECT mid, ts_ms, kind, obj, json_extract_string(obj, '$.item') AS item
    FROM members WHERE json_type(obj) = 'OBJECT' AND json_extract_string(obj, '$.item') IS NOT NULL
),
acts AS (
    SELECT DISTINCT mid, item, json_extract_string(obj, '$.ts')::BIGINT AS at
    FROM items WHERE kind = 'actions' AND json_type(obj, '$.ts') IN ('BIGINT', 'UBIGINT')
),
judged AS (
    SELECT json_extract_string(obj, '$.type') AS type, try_cast(json_extract_string(obj, '$.pos') AS BIGINT) AS pos,
           EXISTS (SELECT 1 FROM acts a WHERE a.mid = i.mid AND a.item = i.item AND a.at BETWEEN i.ts_ms AND i.ts_ms + 86400000) AS acted
    FROM items i WHERE kind = 'displays'
)
SELECT type, pos, count(*) AS displays, count(*) FILTER (WHERE acted) AS acted, count(*) FILTER (WHERE acted) / count(*) AS acted_share
FROM judged GROUP BY ALL
"""

DAU_BY_SEGMENT_SQL = LOG_ROWS + """,
seg AS (
    SELECT dt, json_extract_string(text, '$.common.os') AS os, json_extract_string(text, '$.common.ver') AS ver,
           json_extract_string(text, '$.common.ch') AS ch, json_extract_string(text, '$.common.area') AS area
    FROM winners
)
SELECT dt, concat_ws(',', CASE WHEN grouping(os) = 0 THEN 'os' END, CASE WHEN grouping(ver) = 0 THEN 'ver' END,
                     CASE WHEN grouping(ch) = 0 THEN 'ch' END, CASE WHEN grouping(area) = 0 THEN 'area' END) AS split,
       os, ver, ch, area, count(*) AS devices
FROM seg GROUP BY dt, CUBE (os, ver, ch, area)
"""

RELEASE_HEALTH_SQL = LOG_ROWS + """,
seen AS (
    SELECT dt, mid, json_extract_string(text, '$.common.ver') AS ver, coalesce(json_type(text, '$.err') = 'OBJECT', false) AS failed
    FROM timed WHERE mid IS NOT NULL
)
SELECT dt, ver, count(DISTINCT mid) AS devices, count(DISTINCT mid) FILTER (WHERE failed) AS error_devices,
       1 - count(DISTINCT mid) FILTER (WHERE failed) / count(DISTINCT mid) AS error_free_share
FROM seen GROUP BY ALL
"""

OFFSET_GAPS_SQL = """
SELECT topic, "partition", previous + 1 AS from_offset, "offset" AS until_offset, after_time, append_time AS before_time
FROM (
    SELECT *, lag("offset") OVER w AS previous, lag(append_time) OVER w AS after_time
    FROM (SELECT DISTINCT topic, "partition", "offset", append_time FROM raw_logs)
    WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
) WHERE previous < "offset" - 1
"""

REJECT_SUMMARY_SQL = LOG_ROWS + """
SELECT append_dt, reason, count(*) AS records FROM clf WHERE reason IS NOT NULL GROUP BY ALL
"""

DECODE_VALUE_SQL = LOG_ROWS + """
SELECT "partition", "offset", text, CASE WHEN value IS NOT NULL THEN text IS NOT NULL END AS valid_utf8 FROM doc
"""

PARSE_LOG_SQL = LOG_ROWS + """
SELECT "partition", "offset", mid, uid, has_page, page_id, last_page_id, has_start, ts_ms
FROM clf WHERE reason IS NULL OR reason <> 'malformed'
"""

JSON_GET_LONG_SQL = LOG_ROWS + """
SELECT "partition", "offset", ts_long FROM clf WHERE one_object
"""

JSON_GET_STRING_SQL = LOG_ROWS + 'SELECT "partition", "offset", mid, uid FROM clf WHERE one_object'

ENRICH_DT_HR_SQL = LOG_ROWS + 'SELECT "partition", "offset", ts_ms, dt, hr FROM timed'

MILLIS_TO_TIMESTAMP_SQL = LOG_ROWS + 'SELECT "partition", "offset", ts_ms, epoch_ms(ts_ms) AS event_time FROM timed'

FORMAT_DATE_HOUR_SQL = LOG_ROWS + """
SELECT "partition", "offset",
       strftime(timezone('Asia/Shanghai', to_timestamp(ts_ms / 1000.0)), '%Y-%m-%d %H') AS date_hour
FROM timed
"""

SPLIT_DATE_HOUR_SQL = LOG_ROWS + 'SELECT "partition", "offset", dt, hr FROM timed'

LATE_ARRIVAL_PROFILE_SQL = LOG_ROWS + """
SELECT append_dt, (append_dt::DATE - dt::DATE)::INTEGER AS lag_days, count(*) AS records
FROM timed GROUP BY ALL
"""

STORED_DAU_BY_DAY_SQL = """
SELECT CASE WHEN starts_with(set_key, 'dau') THEN substr(set_key, 4) END AS dt, count(*) AS devices
FROM (SELECT DISTINCT set_key, member FROM visitor_sets) GROUP BY set_key
"""

NEW_VISITS_ANTI_JOIN_SQL = LOG_ROWS + f"""
SELECT {VISIT_COLUMNS} FROM winners w
WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.dt = w.dt AND s.mid = w.mid)
"""

REPEAT_VISITS_SEMI_JOIN_SQL = LOG_ROWS + """
SELECT "partition", "offset", dt, mid FROM entries e
WHERE EXISTS (SELECT 1 FROM stored s WHERE s.dt = e.dt AND s.mid = e.mid)
"""

VISITOR_SET_UNION_SQL = LOG_ROWS + """
SELECT set_key, member FROM visitor_sets
UNION
SELECT 'dau' || dt, mid FROM entries
"""

VISITOR_SET_RECONCILE_SQL = log_rows_sql(
    TOPIC_RECORDS.replace("SELECT DISTINCT", "SELECT DISTINCT r.", 1)
    .replace("FROM raw_logs WHERE", "FROM raw_logs r JOIN saved s ON r.\"partition\" = s.\"partition\" "
             "AND r.\"offset\" < s.next_offset WHERE", 1)
    .replace("topic, \"partition\", \"offset\", append_time, value", "topic, r.\"partition\", r.\"offset\", r.append_time, r.value", 1)
) + """
SELECT coalesce(s.dt, c.dt) AS dt, coalesce(s.mid, c.mid) AS mid,
       CASE WHEN c.mid IS NULL THEN 'stored_only' ELSE 'computed_only' END AS side
FROM stored s FULL JOIN (SELECT DISTINCT dt, mid FROM entries) c ON s.dt = c.dt AND s.mid = c.mid
WHERE s.mid IS NULL OR c.mid IS NULL
"""

TOPIC_END_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS start_offset, max("offset") + 1 AS end_offset,
       count(DISTINCT "offset") AS records,
       max("offset") + 1 - min("offset") - count(DISTINCT "offset") AS missing,
       max(append_time) AS last_append_time
FROM raw_logs GROUP BY topic, "partition"
"""

OFFSET_RANGES_SQL = """
SELECT 'ODS_BASE_LOG' AS topic, floor(epoch_ms(append_time) / 5000)::BIGINT AS batch_id, "partition",
       min("offset") AS from_offset, max("offset") + 1 AS until_offset
FROM raw_logs WHERE topic = 'ODS_BASE_LOG' GROUP BY ALL
"""

OFFSETS_FROM_MAP_SQL = LOG_ROWS + 'SELECT topic, group_id, "partition", next_offset, committed_at FROM ledger'

OFFSET_LEDGER_LOOKUP_SQL = LOG_ROWS + 'SELECT "partition", next_offset FROM saved'

LEDGER_REGRESSIONS_SQL = LOG_ROWS + """
SELECT topic, group_id, "partition", committed_at, previous_offset, next_offset FROM (
    SELECT *, lag(next_offset) OVER (PARTITION BY topic, group_id, "partition" ORDER BY committed_at) AS previous_offset
    FROM ledger
) WHERE next_offset < previous_offset
"""

CONSUMER_LAG_SQL = LOG_ROWS + """
SELECT r."partition", max(r."offset") + 1 AS end_offset, any_value(s.next_offset) AS committed_offset,
       max(r."offset") + 1 - any_value(s.next_offset) AS lag,
       count(DISTINCT CASE WHEN s.next_offset IS NULL OR r."offset" >= s.next_offset THEN r."offset" END) AS unread_records
FROM raw_logs r LEFT JOIN saved s ON r."partition" = s."partition"
WHERE r.topic = 'ODS_BASE_LOG' GROUP BY r."partition"
"""

SOURCE_RESUME_SQL = LOG_ROWS + """
SELECT r.topic, r."partition", r."offset", r.append_time, r.value
FROM rec r JOIN saved s ON r."partition" = s."partition" AND r."offset" >= s.next_offset
"""

SOURCE_FROM_OFFSETS_SQL = LOG_ROWS + """
SELECT r.topic, r."partition", r."offset", r.append_time, r.value
FROM rec r JOIN (SELECT "partition", next_offset FROM current_offsets
                 WHERE topic = 'ODS_BASE_LOG' AND group_id = 'dau_dev') s
  ON r."partition" = s."partition" AND r."offset" >= s.next_offset
"""

OFFSET_LEDGER_UPSERT_SQL = LOG_ROWS + """
, run AS (
    SELECT r."partition", max(r."offset") + 1 AS next_offset
    FROM rec r JOIN saved s ON r."partition" = s."partition" AND r."offset" >= s.next_offset
    GROUP BY r."partition"
)
SELECT c.topic, c.group_id, c."partition", coalesce(run.next_offset, c.next_offset) AS next_offset
FROM current_offsets c LEFT JOIN run
  ON c.topic = 'ODS_BASE_LOG' AND c.group_id = 'dau_group' AND c."partition" = run."partition"
"""

PREVIEW_RAW_SQL = LOG_ROWS + """
SELECT "partition", "offset", value FROM rec
ORDER BY floor(epoch_ms(append_time) / 5000), "partition", "offset" LIMIT 10
"""

PREVIEW_FIRST_VISITS_SQL = LOG_ROWS + f"""
SELECT {VISIT_COLUMNS} FROM winners ORDER BY batch_id, "partition", "offset" LIMIT 1000
"""

DUPLICATE_DELIVERIES_SQL = LOG_ROWS + """
SELECT "partition", min("offset") AS first_offset, count(*) AS copies, list("offset" ORDER BY "offset") AS offsets
FROM (SELECT DISTINCT "partition", "offset", value FROM rec WHERE value IS NOT NULL)
GROUP BY "partition", value HAVING count(*) >= 2
"""

DEVICE_COMPONENTS = log_rows_sql(recursive=True) + """
, linked AS (
    SELECT mid, uid FROM clf WHERE (reason IS NULL OR reason <> 'malformed') AND mid IS NOT NULL
),
nodes AS (
    SELECT DISTINCT 'm' || mid AS node FROM linked
    UNION SELECT DISTINCT 'u' || uid FROM linked WHERE uid IS NOT NULL
),
edges AS (
    SELECT DISTINCT 'm' || mid AS a, 'u' || uid AS b FROM linked WHERE uid IS NOT NULL
),
both_ways AS (SELECT a, b FROM edges UNION SELECT b, a FROM edges),
reach AS (
    SELECT node, node AS label FROM nodes
    UNION
    SELECT w.b, r.label FROM reach r JOIN both_ways w ON r.node = w.a
),
persons AS (
    SELECT substr(node, 2) AS mid, substr(min(label), 2) AS person_id
    FROM reach WHERE starts_with(node, 'm') GROUP BY node
)
"""

DEVICE_ACCOUNT_COMPONENTS_SQL = DEVICE_COMPONENTS + "SELECT mid, person_id FROM persons"

PERSON_DAU_BY_DAY_SQL = DEVICE_COMPONENTS + """
SELECT e.dt, count(DISTINCT coalesce(p.person_id, e.mid)) AS persons
FROM entries e LEFT JOIN persons p ON e.mid = p.mid GROUP BY e.dt
"""

LATE_DEVICES_BY_DAY_SQL = LOG_ROWS + """
SELECT dt, count(*) AS devices, count(*) FILTER (WHERE append_dt > dt) AS late_devices FROM winners GROUP BY dt
"""

STORED_DAYS = """WITH pairs AS (
    SELECT DISTINCT try_cast(substr(set_key, 4) AS DATE) AS day, member
    FROM (SELECT set_key, member FROM visitor_sets UNION ALL SELECT set_key, member FROM visitor_archive)
    WHERE regexp_full_match(set_key, 'dau[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(substr(set_key, 4) AS DATE) IS NOT NULL
)
"""

ROLLING_ACTIVE_DEVICES_SQL = STORED_DAYS + """
SELECT strftime(d.day, '%Y-%m-%d') AS dt,
    count(DISTINCT member) FILTER (WHERE p.day > d.day - 7) AS devices_7d, count(DISTINCT member) AS devices_30d
FROM (SELECT DISTINCT day FROM pairs) d JOIN pairs p ON p.day > d.day - 30 AND p.day <= d.day GROUP BY d.day
"""

SESSIONS_BY_DAY_SQL = LOG_ROWS + """,
seen AS (
    SELECT DISTINCT mid, ts_ms, last_page_id IS NULL AS starts, value FROM timed WHERE has_page AND mid IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE starts) OVER (
        PARTITION BY mid ORDER BY ts_ms, NOT starts, value ROWS UNBOUNDED PRECEDING
    ) AS session FROM seen
),
whole AS (
    SELECT strftime(epoch_ms(min(ts_ms)), '%Y-%m-%d') AS dt, count(*) AS views
    FROM numbered WHERE session > 0 GROUP BY mid, session
)
SELECT dt, count(*) AS sessions, sum(views)::BIGINT AS views, count(*) FILTER (WHERE views = 1) AS single_page
FROM whole GROUP BY dt
"""

QUARANTINED_RECORDS = """
    SELECT DISTINCT 'ODS_BASE_LOG' AS topic, "partition", "offset", append_time, value FROM quarantined_logs
"""

QUARANTINE_REPLAY_SQL = log_rows_sql(QUARANTINED_RECORDS) + f"""
SELECT {VISIT_COLUMNS} FROM winners w WHERE NOT EXISTS (
    SELECT 1 FROM (FROM visitor_sets UNION ALL FROM visitor_archive) v
    WHERE v.set_key = 'dau' || w.dt AND v.member = w.mid
)
"""

DAU_DAILY_CATCH_UP_SQL = LOG_ROWS + """,
backlog AS (
    SELECT c.* FROM clf c JOIN saved s ON c."partition" = s."partition" AND c."offset" >= s.next_offset
),
added AS (
    SELECT min(append_dt) AS run_dt FROM backlog b
    WHERE is_entry AND NOT EXISTS (SELECT 1 FROM stored v WHERE v.dt = b.dt AND v.mid = b.mid) GROUP BY dt, mid
)
SELECT append_dt AS run_dt, count(*) AS records, (SELECT count(*) FROM added a WHERE a.run_dt = b.append_dt) AS new_visits
FROM backlog b GROUP BY append_dt
"""

REPORT_SQL: dict[str, str] = {
    "rolling_active_devices": ROLLING_ACTIVE_DEVICES_SQL,
    "sessions_by_day": SESSIONS_BY_DAY_SQL,
    "late_devices_by_day": LATE_DEVICES_BY_DAY_SQL,
    "device_account_components": DEVICE_ACCOUNT_COMPONENTS_SQL,
    "person_dau_by_day": PERSON_DAU_BY_DAY_SQL,
    "first_visit_per_day": FIRST_VISIT_PER_DAY_SQL,
    "first_visit_by_event_time": FIRST_VISIT_BY_EVENT_TIME_SQL,
    "first_visit_per_local_day": FIRST_VISIT_PER_SHANGHAI_DAY_SQL,
    "dau_by_day": DAU_BY_DAY_SQL,
    "dau_by_hour": DAU_BY_HOUR_SQL,
    "hourly_active_devices": HOURLY_ACTIVE_DEVICES_SQL,
    "dau_by_account": DAU_BY_ACCOUNT_SQL,
    "dau_from_start_logs": DAU_FROM_START_LOGS_SQL,
    "batch_entry_counts": BATCH_ENTRY_COUNTS_SQL,
    "new_devices_by_day": NEW_DEVICES_BY_DAY_SQL,
    "daily_visitor_set": DAILY_VISITOR_SET_SQL,
    "concat_keys": CONCAT_KEYS_SQL,
    "visit_verdicts": VISIT_VERDICTS_SQL,
    "filter_session_entries": FILTER_SESSION_ENTRIES_SQL,
    "filter_page_events": FILTER_PAGE_EVENTS_SQL,
    "filter_start_events": FILTER_START_EVENTS_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "purchase_funnel": PURCHASE_FUNNEL_SQL,
    "dau_by_segment": DAU_BY_SEGMENT_SQL,
    "release_health": RELEASE_HEALTH_SQL,
    "display_action_rates": DISPLAY_ACTION_RATES_SQL,
    "decode_value": DECODE_VALUE_SQL,
    "parse_log": PARSE_LOG_SQL,
    "json_get_long": JSON_GET_LONG_SQL,
    "json_get_string": JSON_GET_STRING_SQL,
    "enrich_dt_hr": ENRICH_DT_HR_SQL,
    "millis_to_timestamp": MILLIS_TO_TIMESTAMP_SQL,
    "format_date_hour": FORMAT_DATE_HOUR_SQL,
    "split_date_hour": SPLIT_DATE_HOUR_SQL,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE_SQL,
    "stored_dau_by_day": STORED_DAU_BY_DAY_SQL,
    "new_visits_anti_join": NEW_VISITS_ANTI_JOIN_SQL,
    "repeat_visits_semi_join": REPEAT_VISITS_SEMI_JOIN_SQL,
    "topic_end_offsets": TOPIC_END_OFFSETS_SQL,
    "offset_ranges": OFFSET_RANGES_SQL,
    "offsets_from_map": OFFSETS_FROM_MAP_SQL,
    "offset_ledger_lookup": OFFSET_LEDGER_LOOKUP_SQL,
    "ledger_regressions": LEDGER_REGRESSIONS_SQL,
    "consumer_lag": CONSUMER_LAG_SQL,
    "source_resume": SOURCE_RESUME_SQL,
    "source_from_offsets": SOURCE_FROM_OFFSETS_SQL,
    "preview_raw": PREVIEW_RAW_SQL,
    "preview_first_visits": PREVIEW_FIRST_VISITS_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
}
