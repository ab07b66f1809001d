"""JSON expressions over log documents.

A log document is parsed once, as the first of two elements of a JSON array; the
second is a fixed end mark.  Spark's JSON reader stops after the first complete
value, so ``{}{}``, ``{"a":1}x`` or ``{}] x`` would otherwise parse as one object;
inside the array, text after the document is a syntax error, a third element, or
hides the end mark.  Fields are declared with the types the jobs need:

* ``ts`` as text, so that a quoted digit string survives and a JSON number
  reads as its digits;
* ``common`` as a struct of text fields, so a JSON number id reads as its
  digits and a ``common`` that is not an object reads as null;
* ``page`` as a struct; a ``page`` that is present but not an object also
  reads as null there, so :func:`page_is_not_object` looks at such rows again;
* ``start`` as text, since only its presence matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.time import MAX_EVENT_MS, col_of

PAGE_TYPE = (
    "struct<page_id:string,last_page_id:string,during_ms:bigint,"
    "item:string,item_type:string>"
)
COMMON_TYPE = "struct<mid:string,uid:string>"
DOCUMENT_TYPE = (
    f"array<struct<ts:string,common:{COMMON_TYPE},page:{PAGE_TYPE},start:string>>"
)

# Strict JSON: no single quotes, no NaN/Infinity (Spark allows both by default).
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


END_MARK = "end of document"


def parse_document(text: Column | str) -> Column:
    """The document parsed inside an array, before the end mark (see module docstring)."""
    wrapped = F.concat(F.lit("["), col_of(text), F.lit(f',{{"start":"{END_MARK}"}}]'))
    return F.from_json(wrapped, DOCUMENT_TYPE, STRICT_JSON)


def is_one_object(parsed: Column | str) -> Column:
    """True when the parsed array holds exactly one JSON object and the end mark."""
    parsed = col_of(parsed)
    ended = F.get(parsed, 1).getField("start") == END_MARK
    return F.coalesce((F.size(parsed) == 2) & F.get(parsed, 0).isNotNull() & ended, F.lit(False))


def page_is_not_object(text: Column | str, page: Column | str) -> Column:
    """True when ``page`` is present, not JSON null, and not an object.

    Rows whose typed page parsed as a struct are objects; only the others are
    looked at again with ``get_json_object``, which returns null for an absent
    or JSON-null member and the member's text otherwise.
    """
    return F.when(col_of(page).isNotNull(), F.lit(False)).otherwise(
        F.get_json_object(col_of(text), "$.page").isNotNull()
    )


def json_get_long(text_value: Column | str) -> Column:
    """A JSON member read as a signed 64-bit integer.

    ``text_value`` is the member as text (a JSON string unescaped, a number
    as written).  Accepts an integer or a string of ASCII digits with an
    optional leading minus; fractions, exponents, other text and values out
    of the 64-bit range give null.
    """
    v = col_of(text_value)
    return F.when(v.rlike(r"^-?[0-9]+\z"), v.try_cast("long"))


def _numbers_as_text(text: Column) -> Column:
    """The JSON text with every number outside of strings put in quotes."""
    skipped = r"""(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9\-]++)*+"""
    return F.regexp_replace(text, rf"\G({skipped})(-?[0-9][0-9.eE+\-]*)", '$1"$2"')


def text_as_written(value: Column | str, text: Column | str, path: str) -> Column:
    """A member read as text, with the digits of a JSON number as written.

    ``value`` is the parsed member and ``path`` its place in the document ``text``.  The
    parser normalises fractions, exponents and a negative zero, so ``1.50`` reads as ``1.5``; only documents
    with such a value are looked at again.
    """
    value = col_of(value)
    changed = value.rlike(r"^(0|\"-?Infinity\"|-?[0-9]+(\.[0-9]+([eE][+-]?[0-9]+)?|[eE][+-]?[0-9]+))\z")
    return F.when(changed, F.get_json_object(_numbers_as_text(col_of(text)), path)).otherwise(value)


def event_millis(ts_text: Column | str) -> Column:
    """The event time in epoch milliseconds, or null when out of range."""
    v = json_get_long(ts_text)
    return F.when((v >= 0) & (v <= MAX_EVENT_MS), v)


def put_fields(text: Column | str, fields: dict[str, Column]) -> Column:
    """Set top-level members of a JSON object text, replacing existing ones.

    The document becomes a ``map<string, variant>``: every other member keeps
    its value at any depth (nested objects, lists, Unicode text), then the new
    members are added and the map is rendered back to JSON text.
    """
    doc = _one_line(text)
    members = F.try_variant_get(_exact_variant(doc), "$", "map<string,variant>")
    names = F.array(*[F.lit(n) for n in fields])
    kept = F.map_filter(members, lambda k, _v: ~F.array_contains(names, k))
    added = F.create_map(
        *[x for name, value in fields.items() for x in (F.lit(name), value.cast("variant"))]
    )
    return F.coalesce(F.to_json(F.map_concat(kept, added)), _appended_fields(doc, fields))


def _appended_fields(doc: Column, fields: dict[str, Column]) -> Column:
    """The object text with the new members written after all others.

    For objects the variant parser refuses, such as one repeating a key:
    readers that keep the last of repeated keys then see the new values,
    and every other member stays as written.
    """
    members = F.regexp_replace(F.to_json(F.struct(*[v.alias(n) for n, v in fields.items()])), r"^\{|\}$", "")
    body = F.regexp_replace(doc, r"\}\s*$", "")
    empty = doc.rlike(r"^\s*\{\s*\}\s*$")
    text = F.concat(body, F.when(empty, F.lit("")).otherwise(F.lit(",")), members, F.lit("}"))
    return F.when(doc.rlike(r"^\s*\{[\s\S]*\}\s*$"), text)


def serialize(text: Column | str) -> Column:
    """Render a JSON document on one line, all members kept.

    The text is compact unless a member can only be kept as written.
    """
    doc = _one_line(text)
    as_written = F.when(is_one_object(parse_document(doc)), F.trim(doc))
    return F.coalesce(F.to_json(_exact_variant(doc)), as_written)


def _one_line(text: Column | str) -> Column:
    """The JSON text without line breaks, which can only stand between members."""
    return F.regexp_replace(col_of(text), r"[\r\n]+", " ")


def _exact_variant(doc: Column) -> Column:
    """The document as a variant, or null where that would change it.

    A variant holds no repeated keys, numbers of up to 38 digits, and rounds those with an
    exponent.  A decimal point counts as a digit here, and strings may look like numbers: such
    documents are only kept as written.
    """
    inexact = r"[0-9.]{39}|(^|[\s:,\[])-?[0-9][0-9.]*[eE][+-]?[0-9]"
    return F.when(~doc.rlike(inexact), F.try_parse_json(doc))
