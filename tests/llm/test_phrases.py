"""Collocations against counts of all runs of words, taken one by one."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from footfall.llm import phrases


def _collocations(rows, most):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    found = {}
    for (lang, *words), a in counts.items():
        if a < 10 or len(words) < 2:
            continue
        cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
        found[lang, *words] = (-score, -a, " ".join(words).encode(), l, r)
    for (lang, *words), (_, a, *_) in list(found.items()):
        for part in (words[:2], words[1:]) if len(words) == 3 else ():
            if 100 * -a >= 50 * counts[lang, *part]:
                found.pop((lang, *part), None)
    out = set()
    for lang in totals:
        best = sorted(row for (own, *_), row in found.items() if own == lang)[:most]
        out |= {(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("most", [2000, 40])
def test_equal_to_counting_every_run(spark, monkeypatch, most):
    monkeypatch.setattr(phrases, "PERIOD", 5)
    monkeypatch.setattr(phrases, "COUNTED_TOGETHER", 500)
    random = np.random.default_rng(2)
    words = ["The", "of", "New", "York", "city", "élan", "vital", *(f"w{i}" for i in range(60))]

    def text(length):
        gaps = random.choice([" ", " ", " ", "\t", " ", ", ", ".\n", "  ", "\r\n"], length)
        return "".join(words[min(int(i), 66)] + gap for i, gap in zip(random.pareto(0.5, length), gaps))

    rows = [(text(int(n)), lang) for n in random.integers(0, 60, 150) for lang in ("en", "fr", None)]
    rows += [(rows[3][0] + " Statue of Liberty", "en")] * 30 + [("again " * 5000, "en"), (None, "en"), ("", None), ("?!.", "de"), ("one", "es")]
    docs = spark.createDataFrame([(t, lang, 1, "x") for t, lang in rows], "text string, lang string, n long, word string")
    found = [tuple(row) for row in phrases.collocations(docs.repartition(3), most).collect()]
    assert set(found) == _collocations(rows, most) and len(found) == len(set(found)) > 50


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert phrases.collocations(docs).isEmpty()
