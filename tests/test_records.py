"""Decoding, parsing, rejection reasons and session entries on hand-made records.

Every document below is made up for the test; together they cover the dirty
shapes a landed log topic holds.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json

import pytest
from pyspark.sql import functions as F

from footfall.functions import json as J
from footfall.functions import time as T
from footfall.operators import records as R
from footfall.sources.topic import RECORD_SCHEMA

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)
TS = 1709251339439  # 2024-03-01T00:02:19.439Z

# (offset, value, expected reason, expected is_entry, expected mid)
CASES = [
    (1, '{"common":{"mid":"m1","uid":"7"},"page":{"page_id":"home"},"ts":%d}' % TS, None, True, "m1"),
    (2, '{"common":{"mid":"m1"},"page":{"page_id":"a","last_page_id":"home"},"ts":%d}' % TS, None, False, "m1"),
    (3, '{"common":{"mid":"m2"},"page":{},"ts":"%d"}' % TS, None, True, "m2"),
    (4, '{"common":{"mid":"m3"},"page":{"last_page_id":null},"ts":%d}' % TS, None, True, "m3"),
    (5, '{"common":{"mid":"m4"},"page":{"last_page_id":""},"ts":%d}' % TS, None, False, "m4"),
    (6, '{"common":{"mid":123},"page":{},"ts":%d}' % TS, None, True, "123"),
    (7, '{"common":{"mid":" M5 "},"page":{},"ts":%d}' % TS, None, True, " M5 "),
    (8, '{"common":{"mid":""},"page":{},"ts":%d}' % TS, None, True, ""),
    (9, '{"common":{"mid":"m6"},"start":{"entry":"icon"},"ts":%d}' % TS, None, False, "m6"),
    (10, '{"page":{},"ts":%d}' % TS, R.MISSING_MID, False, None),
    (11, '{"common":null,"page":{},"ts":%d}' % TS, R.MISSING_MID, False, None),
    (12, '{"common":{"mid":null},"page":{},"ts":%d}' % TS, R.MISSING_MID, False, None),
    (13, '{"common":{},"page":{"last_page_id":"x"},"ts":%d}' % TS, None, False, None),
    (14, '{"common":{"mid":"m7"},"page":{}}', R.BAD_TS, False, "m7"),
    (15, '{"common":{"mid":"m7"},"page":{},"ts":"abc"}', R.BAD_TS, False, "m7"),
    (16, '{"common":{"mid":"m7"},"page":{},"ts":true}', R.BAD_TS, False, "m7"),
    (17, '{"common":{"mid":"m7"},"page":{},"ts":99999999999999999999}', R.BAD_TS, False, "m7"),
    (18, '{"common":{"mid":"m7"},"page":{},"ts":1.5e12}', R.BAD_TS, False, "m7"),
    (19, '{"common":{"mid":"m7"},"page":{},"ts":-5}', R.BAD_TS, False, "m7"),
    (20, '{"common":{"mid":"m8"},"page":7,"ts":%d}' % TS, R.MALFORMED, False, None),
    (21, '{"common":{"mid":"m8"},"page":"home","ts":%d}' % TS, R.MALFORMED, False, None),
    (22, '{"common":{"mid":"m8"},"page":[],"ts":%d}' % TS, R.MALFORMED, False, None),
    (23, '{"common":{"mid":"m8"},"page":true,"ts":%d}' % TS, R.MALFORMED, False, None),
    (24, '{"common":{"mid":"m9"},"page":null,"ts":%d}' % TS, None, False, "m9"),
    (25, "[1,2,3]", R.MALFORMED, False, None),
    (26, '"ODS"', R.MALFORMED, False, None),
    (27, "null", R.MALFORMED, False, None),
    (28, "{}{}", R.MALFORMED, False, None),
    (29, '{"common":{"mid":"m1"},"page":{},"ts":1', R.MALFORMED, False, None),
    (30, "", R.MALFORMED, False, None),
    (31, None, R.MALFORMED, False, None),
    (32, b"\xff\xfe{}", R.MALFORMED, False, None),
    (35, '{"common":{"mid":"m1"},"page":{},"ts":%d}]' % TS, R.MALFORMED, False, None),
    (36, '{"common":{"mid":"m1"},"page":{},"ts":%d}] junk {' % TS, R.MALFORMED, False, None),
    (37, '{"common":{"mid":"m1"},"page":{},"ts":"%d\\n"}' % TS, R.BAD_TS, False, "m1"),
    (33, '{"ts":%d,"page":{"page_id":"x"},"extra":{"a":[1,2]},"common":{"uid":"9","mid":"m10"}}' % TS, None, True, "m10"),
    (34, '{"common":{"mid":"m11"},"err":{"code":1,"msg":"trace\\n\\u4e2d"},"ts":%d}' % TS, None, False, "m11"),
]


def _records(spark, cases):
    rows = []
    for offset, value, *_ in cases:
        raw = value.encode("utf-8") if isinstance(value, str) else value
        rows.append(("ODS_BASE_LOG", 0, offset, T0 + dt.timedelta(seconds=offset), None, raw))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.fixture(scope="module")
def log(spark):
    return {r["offset"]: r for r in R.log_rows(_records(spark, CASES)).collect()}


@pytest.mark.parametrize("case", CASES, ids=[str(c[0]) for c in CASES])
def test_reason_entry_and_mid(log, case):
    offset, _value, reason, is_entry, mid = case
    row = log[offset]
    assert row["reason"] == reason
    assert bool(row["is_entry"]) == is_entry
    if reason != R.MALFORMED:
        assert row["mid"] == mid


def test_quoted_digit_ts_reads_as_number(log):
    assert log[3]["ts_ms"] == TS
    assert (log[3]["dt"], log[3]["hr"]) == ("2024-03-01", "00")


def test_valid_utf8_flag(spark):
    df = R.decode_value(_records(spark, CASES)).select("offset", "valid_utf8", "text")
    got = {r["offset"]: (r["valid_utf8"], r["text"]) for r in df.collect()}
    assert got[30] == (True, "")
    assert got[31] == (None, None)
    assert got[32] == (False, None)
    assert got[34][1].endswith("}")


def test_page_events_and_start_events(spark, log):
    parsed = R.log_rows(_records(spark, CASES))
    pages = {r["offset"] for r in R.page_events(parsed).collect()}
    starts = {r["offset"] for r in R.start_events(parsed).collect()}
    assert pages == {1, 2, 3, 4, 5, 6, 7, 8, 10, 11, 12, 13, 33}
    assert starts == {9}


def test_strict_mode_fails_on_reject(spark):
    df = R.fail_on_rejects(R.log_rows(_records(spark, CASES[19:20])))
    with pytest.raises(Exception, match="rejected record"):
        df.collect()


def test_json_get_long_accepts_signed_digits(spark):
    df = spark.createDataFrame([("12",), ("-3",), ("1.5",), ("x",), (None,), ("99999999999999999999",)], "v string")
    got = [r[0] for r in df.select(J.json_get_long("v")).collect()]
    assert got == [12, -3, None, None, None, None]


def test_put_fields_replaces_and_keeps_members(spark):
    doc = '{"dt":"old","a":{"b":[1,{"c":"\\u4e2d"}]},"n":1.25,"z":null}'
    df = spark.createDataFrame([(doc,)], "text string")
    out = df.select(J.put_fields("text", {"dt": F.lit("2024-03-01"), "hr": F.lit("07")}).alias("d"))
    parsed = out.select(
        F.get_json_object("d", "$.dt").alias("dt"),
        F.get_json_object("d", "$.hr").alias("hr"),
        F.get_json_object("d", "$.a.b[1].c").alias("c"),
        F.get_json_object("d", "$.n").alias("n"),
    ).first()
    assert tuple(parsed) == ("2024-03-01", "07", "中", "1.25")


def test_format_and_split_date_hour(spark):
    # 2024-03-01T16:30:00Z is 2024-03-02 00 in Asia/Shanghai.
    ms = 1709310600000
    df = spark.createDataFrame([(ms,)], "ms bigint")
    local = df.select(T.format_date_hour("ms", "Asia/Shanghai").alias("x")).first()["x"]
    assert local == "2024-03-02 00"
    d, h = T.split_date_hour(F.lit("2024-03-01 16"))
    assert tuple(df.select(d, h).first()) == ("2024-03-01", "16")


def test_day_edges_stay_in_their_day(spark):
    last_ms = 1709337599999  # 2024-03-01T23:59:59.999Z
    df = spark.createDataFrame([(last_ms,), (last_ms + 1,), (0,)], "ms bigint")
    got = [tuple(r) for r in df.select(T.day_text("ms"), T.hour_text("ms")).collect()]
    assert got == [("2024-03-01", "23"), ("2024-03-02", "00"), ("1970-01-01", "00")]


def test_put_fields_on_repeated_keys_appends_members(spark):
    # A made-up document repeating a key, which the variant parser refuses.
    df = spark.createDataFrame([('{"a":1,"a":2,"dt":"x"}',), ("{ }",)], "text string")
    out = [r[0] for r in df.select(J.put_fields("text", {"dt": F.lit("D"), "hr": F.lit("H")})).collect()]
    assert out[0] == '{"a":1,"a":2,"dt":"x","dt":"D","hr":"H"}'
    assert out[1] == '{"dt":"D","hr":"H"}'
    parsed = spark.createDataFrame([(out[0],)], "t string").select(
        F.from_json("t", "struct<a:int,dt:string,hr:string>").alias("p")).first()["p"]
    assert (parsed["a"], parsed["dt"], parsed["hr"]) == (2, "D", "H")


def test_serialize_keeps_what_a_variant_cannot_hold(spark):
    docs = ['{"a":1,\n"a":2}', '{"n":123456789012345678901234567890123456789012}', '{"b": [1, 2]}']
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "i int, doc string")
    got = [r["json"] for r in df.orderBy("i").select(J.serialize("doc").alias("json")).collect()]
    assert got == ['{"a":1, "a":2}', docs[1], '{"b":[1,2]}']


def test_put_fields_gives_one_line_and_keeps_long_numbers(spark):
    doc = '{"n":123456789012345678901234567890123456789012,\r\n"n":1}'
    df = spark.createDataFrame([(doc,)], "doc string")
    line = df.select(J.put_fields("doc", {"dt": F.lit("2024-03-01")}).alias("line")).first()["line"]
    assert "\n" not in line and "\r" not in line
    assert "123456789012345678901234567890123456789012" in line and '"dt":"2024-03-01"' in line


NUMBERS = ["1.50", "12345678901234567890.5", "1e3", "-0", "1E400", "1234567890123456789012.12345678901234567890"]


def test_numbers_read_as_text_keep_their_digits(spark):
    rows = [(n, '{"msg": "a \\"1.5\\" b 2.50", "common": {"uid": "1.50", "mid" : %s}, "x": [1.0, "9"]}' % n) for n in NUMBERS]
    read = J.text_as_written(J.parse_document("text")[0]["common"]["mid"], "text", "$.common.mid")
    other = J.text_as_written(J.parse_document("text")[0]["common"]["uid"], "text", "$.common.uid")
    for row in spark.createDataFrame(rows, "n string, text string").select("n", read.alias("mid"), other.alias("uid")).collect():
        assert (row["mid"], row["uid"]) == (row["n"], "1.50")


def test_rendered_documents_keep_the_value_of_every_number(spark):
    exact = lambda text: json.loads(text, parse_float=decimal.Decimal, parse_int=decimal.Decimal)
    rows = [('{"ts": 5, "a": {"b": [%s, "1e5 x"]}}' % n,) for n in NUMBERS]
    docs = spark.createDataFrame(rows, "text string")
    for row in docs.select("text", J.serialize("text").alias("same"), J.put_fields("text", {"dt": F.lit("d")}).alias("put")).collect():
        assert exact(row["same"]) == exact(row["text"])
        assert exact(row["put"]) == exact(row["text"]) | {"dt": "d"}
