"""Repeated runs of lines against a search of all runs, and very long documents."""

from __future__ import annotations

import numpy as np

from footfall.llm import line_dedup


def _without_repeats(docs, least):
    """Cut every line inside a run of ``least`` words whose first occurrence lies apart and earlier."""
    lines = [[(i, line.strip()) for i, line in enumerate((text or "").split("\n")) if line.strip()] for text in docs]
    runs = {}
    for doc, own in enumerate(lines):
        for start in range(len(own)):
            for end in range(start + 1, len(own) + 1):
                run = tuple(line for _, line in own[start:end])
                if sum(len(line.split()) for line in run) >= least:
                    runs.setdefault(run, []).append((doc, start, end))
    cut = [set() for _ in docs]
    for places in runs.values():
        first = min(places)
        for doc, start, end in places:
            if doc != first[0] or start >= first[2]:
                after = lines[doc][end][0] if end < len(lines[doc]) else lines[doc][end - 1][0] + 1
                cut[doc].update(range(lines[doc][start][0], after))
    return [
        "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone) if gone else text
        for text, gone in zip(docs, cut)
    ]


def test_equal_to_comparing_all_runs(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "RUN_WORDS", 9)
    random = np.random.default_rng(8)
    lines = ["", "a", "b", "c d", "e f g", " h  i j k", "l m n o p q r s t u"]
    docs = ["\n".join(lines[i] for i in random.integers(0, 7, random.integers(1, 25))) for _ in range(60)]
    docs += [docs[7] + "\n" + docs[8], docs[7], "\n".join(["a"] * 40), None, ""]
    rows = [(i, text, i) for i, text in enumerate(docs)]
    table = spark.createDataFrame([*rows, rows[-4], rows[-4]], "doc_id long, text string, _id int")
    out = line_dedup.without_repeats(table)
    assert out.columns == ["doc_id", "text", "_id", "lines_cut"] and out.count() == len(rows) + 2
    found = {row["doc_id"]: row["text"] for row in out.collect()}
    assert [found[i] for i in range(len(docs))] == _without_repeats(docs, 9)


def test_long_documents_of_short_lines(spark):
    long = "\n".join(f"{i} x" for i in range(100_000))
    rows = [(1, long), (2, "own line\n" + long), (3, "\n".join(["same"] * 1000))]
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: long, 2: "own line", 3: "\n".join(["same"] * 50)}


def test_empty_table(spark):
    assert line_dedup.without_repeats(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
