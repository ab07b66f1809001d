"""Text keys of the visitor sets and the offset ledger, and offset maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.time import col_of

VISITOR_KEY_PREFIX = "dau"
LEDGER_KEY_PREFIX = "offset"


def visitor_set_key(dt: Column | str) -> Column:
    """``dau`` immediately followed by the day, e.g. ``dau2024-03-04``."""
    return F.concat(F.lit(VISITOR_KEY_PREFIX), col_of(dt))


def day_of_visitor_set_key(set_key: Column | str) -> Column:
    """The day of a visitor-set key: the key without its leading ``dau``."""
    k = col_of(set_key)
    return F.when(k.startswith(VISITOR_KEY_PREFIX), k.substr(len(VISITOR_KEY_PREFIX) + 1, 1 << 30))


def ledger_key(topic: Column | str, group: Column | str) -> Column:
    """``offset:<topic>:<group>``."""
    return F.concat_ws(":", F.lit(LEDGER_KEY_PREFIX), col_of(topic), col_of(group))


def ledger_key_topic(key: Column | str) -> Column:
    """The topic of a ledger key: the text between its first and last colons."""
    return F.regexp_extract(col_of(key), r"^[^:]*:(.*):[^:]*$", 1)


def ledger_key_group(key: Column | str) -> Column:
    """The consumer group of a ledger key: the text after its last colon."""
    return F.substring_index(col_of(key), ":", -1)


def decimal_int(text: Column | str) -> Column:
    """Plain decimal digits as a 32-bit integer; anything else gives null."""
    t = col_of(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def decimal_long(text: Column | str) -> Column:
    """Plain decimal digits as a 64-bit integer; anything else gives null."""
    t = col_of(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("long"))


def partition_offset_map(partition: Column | str, offset: Column | str) -> Column:
    """Aggregate: ``map<string, bigint>`` of partition number text to offset.

    Meant for one topic's partitions, so its size is bounded by the topic's
    partition count.
    """
    entries = F.sort_array(F.collect_list(F.struct(col_of(partition).cast("string"), col_of(offset))))
    return F.map_from_entries(entries)


def starting_offsets_json(topic: Column | str, offsets_map: Column | str) -> Column:
    """``{"<topic>": {"<partition>": <offset>, ...}}``, the stream option shape."""
    return F.to_json(F.create_map(col_of(topic), col_of(offsets_map)))
