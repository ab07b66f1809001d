"""Decode, parse, validate and classify log records.

:func:`log_rows` is the shared front of every job: one narrow pass that turns
raw topic rows into typed log rows with a rejection reason and a session-entry
flag.  Nothing here shuffles.

Rejection reasons, first that applies wins:

``malformed``
    value null, not valid UTF-8, not exactly one JSON object, or a ``page``
    member that is neither an object nor null;
``bad_ts``
    ``ts`` not a JSON integer or digit string within 0..253402300799999;
``missing_mid``
    a session entry whose ``common.mid`` is absent or null (only entries need
    a device id, so other records without one are kept).

A session entry is a record that is not rejected and whose ``page`` is an
object (even ``{}``) with ``last_page_id`` absent or null; ``""`` is not null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import json as J
from footfall.functions.time import batch_of_timestamp, day_text, hour_text

MALFORMED = "malformed"
BAD_TS = "bad_ts"
MISSING_MID = "missing_mid"
REASONS = (MALFORMED, BAD_TS, MISSING_MID)

RECORD_COLUMNS = ["topic", "partition", "offset", "append_time", "value"]


def decode_value(records: DataFrame) -> DataFrame:
    """Add ``text`` (the value as UTF-8 text) and ``valid_utf8``.

    ``text`` keeps every character as is and is null when the value is null
    or not valid UTF-8; ``valid_utf8`` is null for a null value.  The key is
    never read.
    """
    raw_text = F.col("value").cast("string")
    valid = F.is_valid_utf8(raw_text)
    return records.withColumns({"valid_utf8": valid, "text": F.when(valid, raw_text)})


def parse_log(decoded: DataFrame) -> DataFrame:
    """Parse ``text`` once and add the typed fields the jobs use.

    The parsed document goes through a one-row ``explode`` so that filters on
    its fields cannot be pushed below it and re-run the JSON parse.
    """
    with_doc = decoded.select(
        "*", F.explode(F.array(J.parse_document("text"))).alias("_doc")
    )
    d = F.get(F.col("_doc"), 0)
    page = d.getField("page")
    one_object = J.is_one_object("_doc")
    return with_doc.select(
        *[c for c in with_doc.columns if c != "_doc"],
        one_object.alias("one_object"),
        (one_object & J.page_is_not_object("text", page)).alias("page_not_object"),
        *(
            J.text_as_written(d.getField("common").getField(name), "text", f"$.common.{name}").alias(name)
            for name in ("mid", "uid")
        ),
        page.alias("page"),
        page.isNotNull().alias("has_page"),
        page.getField("page_id").alias("page_id"),
        page.getField("last_page_id").alias("last_page_id"),
        d.getField("start").isNotNull().alias("has_start"),
        J.json_get_long(d.getField("ts")).alias("ts_long"),
        J.event_millis(d.getField("ts")).alias("ts_ms"),
    )


def reason_of(parsed: DataFrame) -> Column:
    malformed = (
        F.col("text").isNull() | ~F.col("one_object") | F.col("page_not_object")
    )
    entry_shape = F.col("has_page") & F.col("last_page_id").isNull()
    return (
        F.when(malformed, F.lit(MALFORMED))
        .when(F.col("ts_ms").isNull(), F.lit(BAD_TS))
        .when(entry_shape & F.col("mid").isNull(), F.lit(MISSING_MID))
    )


def classify(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``reason``, ``is_entry``, ``dt`` and ``hr`` (in ``tz``)."""
    out = parsed.withColumn("reason", reason_of(parsed))
    ok = F.col("reason").isNull()
    return out.withColumns(
        {
            "is_entry": ok & F.col("has_page") & F.col("last_page_id").isNull(),
            "dt": day_text("ts_ms", tz),
            "hr": hour_text("ts_ms", tz),
        }
    )


def log_rows(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Raw topic rows to classified log rows (decode, parse, classify).

    Adds ``batch_id`` (the 5-second micro-batch of the append time), the
    parsed fields, ``reason``, ``is_entry``, ``dt`` and ``hr``.
    """
    decoded = decode_value(records).withColumn(
        "batch_id", batch_of_timestamp("append_time")
    )
    return classify(parse_log(decoded), tz)


def with_common(log: DataFrame, *names: str) -> DataFrame:
    """Add members of the document's ``common`` object, such as its app version, as text exactly as sent."""
    common = F.from_json("text", f"common struct<{','.join(f'{name}:string' for name in names)}>", J.STRICT_JSON)
    parsed = log.withColumn("_common", F.explode(F.array(common)))
    value = F.col("_common.common")
    return parsed.withColumns({
        name: J.text_as_written(value.getField(name), "text", f"$.common.{name}") for name in names
    }).drop("_common")


def rejected(log: DataFrame) -> DataFrame:
    """Records the job cannot use, each with its first reason."""
    return log.filter(F.col("reason").isNotNull())


def timed_records(log: DataFrame) -> DataFrame:
    """Records neither malformed nor ``bad_ts`` (``missing_mid`` ones kept)."""
    return log.filter(F.col("reason").isNull() | (F.col("reason") == MISSING_MID))


def readable_records(log: DataFrame) -> DataFrame:
    """Records that are not malformed."""
    return log.filter(F.col("reason").isNull() | (F.col("reason") != MALFORMED))


def page_events(log: DataFrame) -> DataFrame:
    """Page views: timed records carrying a page object, even ``{}``."""
    return timed_records(log).filter(F.col("has_page"))


def session_entries(log: DataFrame) -> DataFrame:
    """Page views with no previous page: the records a visit can start from."""
    return log.filter(F.col("is_entry"))


def start_events(log: DataFrame) -> DataFrame:
    """App-start logs: timed records whose ``start`` is present and not null."""
    return timed_records(log).filter(F.col("has_start"))


def fail_on_rejects(log: DataFrame) -> DataFrame:
    """Strict mode: the query fails on the first rejected record it meets."""
    return log.withColumn(
        "reason",
        F.when(
            F.col("reason").isNotNull(),
            F.raise_error(
                F.concat(
                    F.lit("rejected record "),
                    F.col("topic"),
                    F.lit("/"),
                    F.col("partition").cast("string"),
                    F.lit("/"),
                    F.col("offset").cast("string"),
                    F.lit(": "),
                    F.col("reason"),
                )
            ),
        ),
    )
