"""A text's language does not depend on the texts around it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from footfall.llm import language


def test_same_result_alone_and_among_others(spark):
    learnt = [("the and of that with " * 30, "en"), ("der und von dass mit ich " * 30, "de"), ("le et de que avec je " * 30, "fr")]
    model = language.train(spark.createDataFrame(learnt * 5, "text string, lang string"))
    texts = ["i", "de", "th", "", "mit", "é", "que je", "a", None, "I", "und der"]

    def results(order):
        table = spark.createDataFrame([(i, texts[i]) for i in order], "doc_id long, text string").coalesce(1)
        return {r["doc_id"]: (r["lang_pred"], r["score"], r["fit"]) for r in language.predict(table, model).collect()}

    together = results(range(len(texts)))
    assert together == results(reversed(range(len(texts))))
    for i in range(len(texts)):
        assert results([i])[i] == together[i]


def test_trigrams_end_with_their_text():
    texts = pa.array(["ab", "", "c", "defg"])
    alone = [language._trigrams(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)])) for t in texts.to_pylist()]
    data = np.frombuffer(b"abcdefg", np.uint8)
    assert np.concatenate(alone).tolist() == language._trigrams(data, np.array([0, 2, 2, 3, 7])).tolist()
