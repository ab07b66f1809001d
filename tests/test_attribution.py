"""Ad openings matched with later views over several runs of one query, on made-up records."""

from __future__ import annotations

import datetime as dt
import json

from footfall.sources.topic import RECORD_SCHEMA
from footfall.streaming import attribution
from footfall.streaming import jobs as SJ
from footfall.streaming import sources as SS

T0 = 1709251200000  # 2024-03-01T00:00:00Z
MINUTE, DAY = 60_000, 86_400_000


def _row(offset, mid, ts, appended=None, **document):
    at = dt.datetime.fromtimestamp((appended or ts) / 1000, dt.timezone.utc)
    text = json.dumps({"common": {"mid": mid}, "ts": ts, **document})
    return ("t", 0, offset, at, None, text.encode())


def test_matches_survive_restarts_in_either_order_and_state_is_forgotten(spark, tmp_path):
    start, page = {"start": {"open_ad_id": "7"}}, {"page": {}}
    landings = [
        [_row(1, "a", T0, **start), _row(2, "a", T0, **page), _row(3, "b", T0 + 31 * MINUTE, **page),
         _row(4, "a", T0 - 1, **page), _row(5, "c", T0, start={"open_ad_id": None}), _row(6, "c", T0, **page)],
        # The latest view that counts, one too late, a copy, and an opening that arrives after its view.
        [_row(10, "a", T0 + 30 * MINUTE, **page), _row(11, "a", T0 + 30 * MINUTE + 1, **page),
         _row(10, "a", T0 + 30 * MINUTE, **page), _row(12, "b", T0 + MINUTE, T0 + DAY, **start),
         _row(13, "a", T0 + MINUTE, T0 + 2 * DAY, **page)],
        [_row(20, "d", T0 + 9 * DAY, **page)],
        [_row(21, "d", T0 + 9 * DAY + 1, **page)],
    ]
    source, out, checkpoint = (str(tmp_path / name) for name in ("source", "out", "checkpoint"))
    SJ.use_rocksdb_state(spark)
    for rows in landings:
        spark.createDataFrame(rows, RECORD_SCHEMA).write.mode("append").parquet(source)
        query = attribution.start_ad_open_views(
            SS.topic_file_stream(spark, source, "t"), out, checkpoint, {"availableNow": True}
        )
        query.awaitTermination()
    found = attribution.read_ad_open_views(spark, out).collect()
    assert sorted((r["open_offset"], r["view_offset"], r["delay_ms"]) for r in found) == [
        (1, 2, 0), (1, 10, 30 * MINUTE), (12, 3, 30 * MINUTE)
    ]
    assert {(r["ad_id"], r["mid"]) for r in found} == {("7", "a"), ("7", "b")}
    # Only the two views of the last day still wait for an opening.
    assert query.recentProgress[-1]["stateOperators"][0]["numRowsTotal"] == 2
