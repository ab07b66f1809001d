"""Typed events of log documents whose members have unexpected JSON types."""

from __future__ import annotations

import json

import pytest

from footfall.operators import typed_logs


def _sections(spark, *documents):
    rows = [(0, i, "2024-03-01", "m", json.dumps(d)) for i, d in enumerate(documents)]
    schema = "partition int, offset bigint, dt string, mid string, text string"
    return typed_logs.with_sections(spark.createDataFrame(rows, schema))


@pytest.mark.parametrize("kind, member", [("display", "displays"), ("action", "actions")])
def test_list_members_keep_their_place_and_only_objects_count(spark, kind, member):
    lists = [[{"item": "a"}, {"item": 7}], [{"item": "b"}, 3, None, "{}", {}], [], {"item": "x"}, "[{}]", None]
    sections = _sections(spark, *({member: x} for x in lists))
    got = sorted((r["offset"], r["pos"], r["item"]) for r in typed_logs.events(sections, kind).collect())
    assert got == [(0, 0, "a"), (0, 1, "7"), (1, 0, "b"), (1, 4, None)]


@pytest.mark.parametrize("kind", sorted(typed_logs.OBJECTS))
def test_only_objects_are_events(spark, kind):
    sections = _sections(spark, {kind: {}}, {kind: {"item": "a", "code": "x"}}, {kind: None}, {kind: [{}]}, {kind: "{}"}, {})
    got = sorted((r["offset"], r["pos"], r["item"]) for r in typed_logs.events(sections, kind).collect())
    assert got == [(0, 0, None), (1, 0, "a")]
