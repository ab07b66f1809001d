"""Log documents split into typed events: page views, displays, actions, starts, errors.

A document describes at most one page view, app start and error, each as an
object, and lists what the page displayed and what the user did.  Every such
object is one event; members of any other JSON type are none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.json import STRICT_JSON

# Each kind's member of the document and the typed fields of its objects.
OBJECTS = {
    "page": ("page", "item:string,item_type:string,page_id:string,last_page_id:string,during_ms:bigint"),
    "start": ("start", "item:string,entry:string,loading_ms:bigint,open_ad_id:string"),
    "err": ("err", "item:string,code:bigint,msg:string"),
}
LISTS = {
    "display": ("displays", "item:string,type:string,pos:bigint"),
    "action": ("actions", "item:string,action:string,ts:bigint"),
}
KINDS = {**OBJECTS, **LISTS}
EVENT_COLUMNS = ["partition", "offset", "pos", "dt", "mid"]


def with_sections(log: DataFrame, keep: Sequence[str] = ("partition", "offset", "dt", "mid")) -> DataFrame:
    """The columns ``keep`` of readable log rows, and a column for each kind.

    The column holds the kind's object, or its list with null for members
    that are not objects.
    """
    types = [f"{member}:struct<{fields}>" for member, fields in OBJECTS.values()]
    types += [f"{member}:array<struct<{fields}>>" for member, fields in LISTS.values()]
    parsed = log.select(
        *keep, "text",
        F.explode(F.array(F.from_json("text", f"struct<{','.join(types)}>", STRICT_JSON))).alias("_doc"),
    )
    section = lambda kind: F.col("_doc").getField(KINDS[kind][0])
    return parsed.select(
        *keep,
        *(section(kind).alias(kind) for kind in OBJECTS),
        *(F.coalesce(section(kind), _mixed_list(*LISTS[kind])).alias(kind) for kind in LISTS),
    )


def _mixed_list(member: str, fields: str) -> Column:
    """A list that the typed parse gives up because some members are not objects."""
    members = F.try_variant_get(F.try_parse_json("text"), f"$.{member}", "array<variant>")
    typed = F.transform(members, lambda x: F.when(
        F.schema_of_variant(x).startswith("OBJECT"), F.from_json(F.to_json(x), f"struct<{fields}>", STRICT_JSON)
    ))
    return F.when(F.get_json_object("text", f"$.{member}").startswith("["), typed)


def events(sections: DataFrame, kind: str) -> DataFrame:
    """The events of one kind: ``partition, offset, pos, dt, mid`` and the kind's own fields.

    ``pos`` is the place in the document's list, from 0.  A field that would
    share a name with these columns is prefixed with the kind.
    """
    if kind in LISTS:
        rows = sections.select("partition", "offset", "dt", "mid", F.posexplode(kind).alias("pos", "_event"))
    else:
        rows = sections.select("partition", "offset", "dt", "mid", F.lit(0).alias("pos"), F.col(kind).alias("_event"))
    names = [field.split(":")[0] for field in KINDS[kind][1].split(",")]
    return rows.filter(F.col("_event").isNotNull()).select(*EVENT_COLUMNS, *(
        F.col("_event").getField(name).alias(f"{kind}_{name}" if name in EVENT_COLUMNS else name) for name in names
    ))
