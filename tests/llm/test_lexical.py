"""Ranked search against scores of all documents, computed one by one."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, queries, k):
    counted = [(doc_id, Counter(_terms(text))) for doc_id, text in docs if doc_id is not None]
    counted = [(doc_id, terms) for doc_id, terms in counted if terms]
    total, holders = sum(c.total() for _, c in counted), Counter(t for _, c in counted for t in c)
    out = set()
    for item_id, text in set(queries):
        scores = []
        for doc_id, terms in counted:
            size = 25 + 75 * terms.total() * len(counted) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * holders[t] + 1)))
                * (1_000_000_000 * terms[t] // (1000 * terms[t] + 8 * size))
                for t in _terms(text) if t in terms
            )
            scores.append((-score, doc_id))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("all_terms", [False, True])
def test_search_equals_scoring_every_document(spark, tmp_path, monkeypatch, all_terms):
    monkeypatch.setattr(lexical, "BLOCK", 4)
    random = np.random.default_rng(3)
    words = [f"Wört{i}" if i % 3 else f"T{i}" for i in range(300)]

    def text(length):
        return random.choice([" ", ", ", "-", "\n"]).join(words[min(int(i), 299)] for i in random.pareto(0.7, length))

    docs = [(i, text(int(random.integers(1, 80)))) for i in range(600)]
    docs += [(1000, docs[5][1]), (1001, docs[5][1]), (1002, None), (1003, ""), (1004, "?!"), (None, docs[5][1]), (1005, "t0 " * 70_000)]
    queries = [(i, text(12)) for i in range(40)] + [(50, docs[5][1]), (50, docs[5][1]), (51, None), (52, "unknown"), (53, "T0 t0")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, terms int").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    lexical.write_index(table, f"{tmp_path}/index", None if all_terms else lexical.wanted_terms(items))
    found = {tuple(row) for row in lexical.search(spark, f"{tmp_path}/index", items, 10).collect()}
    assert found == _ranked(docs, queries, 10)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    lexical.write_index(docs, f"{tmp_path}/one", lexical.wanted_terms(items.limit(0)))
    assert lexical.search(spark, f"{tmp_path}/one", items.limit(0)).isEmpty()
    lexical.write_index(docs.limit(0), f"{tmp_path}/none", lexical.wanted_terms(items))
    assert lexical.search(spark, f"{tmp_path}/none", items).isEmpty()


def test_blocks_unpack_to_what_was_packed():
    docs = np.array([0, 5, 70_000, 2, 3, 9_000_000])
    counts, terms = np.array([1, 300, 2, 1, 1, 70_000]), np.array([1, 1, 1, 9, 9, 9], np.uint64)
    names, sizes, blocks, data = lexical.packed(terms, docs, counts, np.ones(9_000_001, np.int64))
    assert names.tolist() == [1, 9] and sizes.tolist() == [3, 3]
    assert [x.tolist() for x in lexical.unpacked(blocks, data)] == [docs.tolist(), counts.tolist()]
