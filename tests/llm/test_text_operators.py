"""The text operators on small made-up tables: nulls, empty and repeated texts, ties."""

from __future__ import annotations

import os
import sys
import zlib
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.llm import (
    bpe, decontamination, fingerprints, language, line_dedup, near_dedup, pii, token_counts, wavelet,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"w{a}{b}" for a in "abcdefghij" for b in "klmnopqrst"]
PASSAGE = " ".join(WORDS[:60])


def _vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    near = " ".join([WORDS[0], "changed", *WORDS[2:60], *WORDS[:40]])
    rows = [
        (5, PASSAGE + " " + " ".join(WORDS[:40]), "en"), (3, near, "en"), (3, near, "en"),
        (7, None, None), (8, "", "en"), (9, " \n\t ", "en"), (10, "two words", "en"), (None, "two words", None),
        (11, "new start\n" + PASSAGE + "\n\nown end", "en"), (12, PASSAGE + "\nother end", "en"),
    ]
    return spark.createDataFrame([(i, t, lang, None, 1) for i, t, lang in rows], SCHEMA)


def _by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_near_duplicates(spark, docs):
    rows = _by_id(near_dedup.near_duplicates(docs))
    assert rows[5]["component_id"] == rows[3]["component_id"] == 3
    assert [rows[i]["n_shingles"] for i in (7, 8, 9, 10)] == [0, 0, 0, 1]
    assert rows[None]["component_id"] == 10 and rows[8]["component_id"] == 8
    kept = near_dedup.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [3, 7, 8, 9, 10]  # 11 and 12 hold little beside the passage
    assert near_dedup.near_duplicates(docs.limit(0)).isEmpty()


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    # A chain of texts, each near the next only, so that no centre links them all.
    base = [f"x{i}" for i in range(300)]
    texts = [" ".join([f"y{i}" for i in range(4 * n)] + base[4 * n:]) for n in range(12)]
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", 3)
    found = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}


def test_near_copies_are_dropped_from_four_fifths_on(spark):
    # 96 shingles each; 2 changed words leave 86 of 106 in common, 3 leave 81 of 111.
    def changed(*places):
        return " ".join("other" if i in places else word for i, word in enumerate(WORDS))

    docs = spark.createDataFrame([(1, changed()), (2, changed(30, 60)), (3, changed(20, 50, 80))], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.deduplicated(spark, docs, "").collect()} == {1, 3}
    assert {r["component_id"] for r in near_dedup.near_duplicates(docs, 85).collect()} == {1, 2, 3}


def test_passages_are_found_despite_changed_words(spark, docs):
    item = PASSAGE.upper().replace(WORDS[20].upper(), "other").replace(" ", ", ")
    tests = spark.createDataFrame([(1, item), (1, item), (2, "two words"), (3, None)], "item_id long, text string")
    found = decontamination.contaminated(docs, tests)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, 1) for i in (3, 5, 11, 12)}
    clean = decontamination.clean_documents(docs, tests)
    assert clean.columns == docs.columns and clean.count() == 5
    assert decontamination.contaminated(docs, tests.limit(0)).isEmpty()


def test_any_three_changed_words_of_thirteen_leave_a_hit(spark):
    changes = [set(places) for n in range(4) for places in combinations(range(13), n)]
    texts = [" ".join(f"other{i}" if i in places else WORDS[i] for i in range(13)) for places in changes]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tests = spark.createDataFrame([(1, " ".join(WORDS[:13]))], "item_id long, text string")
    found = _by_id(decontamination.contaminated(docs, tests))
    assert len(found) == len(changes)
    for number, places in enumerate(changes):
        same = [i for i in range(13) if i not in places]
        row = found[number]
        assert (row["same_words"], row["first_word"], row["last_word"]) == (len(same), same[0], same[-1])


def test_later_copies_of_runs_are_cut(spark, docs):
    out = line_dedup.without_repeats(docs)
    texts = {(r["doc_id"], r["lines_cut"]): r["text"] for r in out.collect()}
    assert out.count() == docs.count()
    assert texts[12, 1] == "other end" and texts[11, 0].startswith("new start") and texts[7, 0] is None


def test_runs_of_several_short_lines(spark):
    lines = [" ".join(WORDS[i:i + 9]) for i in range(0, 90, 9)]
    texts = ["a\n" + "\n".join(lines[:7]) + "\nb", "c\n\n" + "\n".join(lines[:7]), "\n".join(lines[:3]) + "\nd"]
    out = _by_id(line_dedup.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [out[i]["text"] for i in range(3)] == [texts[0], "c\n", texts[2]]


def test_white_space_around_lines_does_not_hide_copies(spark):
    lines = [" ".join(WORDS[i:i + 9]) for i in range(0, 54, 9)]
    texts = ["\n".join(lines) + "\na", "\r\n".join(lines) + "\r\nb", "\t" + "\t \n\t".join(lines) + "\nc"]
    short = "\r\n".join(["x y", *lines[:5], ""])  # 47 words, too few to cut
    rows = [*enumerate(texts), (3, short), (4, short)]
    out = _by_id(line_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")))
    assert [out[i]["text"] for i in range(5)] == [texts[0], "b", "c", short, short]


def test_fingerprints(spark, docs):
    table = fingerprints.with_fingerprint(docs, "text", "a")
    other = table.filter("doc_id = 5").select(F.col("a").alias("b")).limit(1)
    rows = _by_id(table.crossJoin(other).select(
        "doc_id", "a", fingerprints.resemblance("a", "b").alias("like"),
        fingerprints.containment("a", "b").alias("inside"), fingerprints.distinct_shingles(F.col("a")).alias("n"),
    ))
    assert rows[5]["like"] == 1 and rows[5]["n"] == 60 and rows[8]["like"] == 0
    assert 0.8 < rows[3]["like"] < 1 and 0.9 < rows[3]["inside"] < 1 and rows[7]["a"] == []


def test_bpe_equals_the_library(spark, docs):
    odd = ["<|endoftext|>", "I'll  go\n\n 12 é漢字 😀 <|endoftext|>x", "a" * 500, "\x1c \x85　z", "", "thththing"]
    reference = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json"))
    table = spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string")
    for row in bpe.encoded(table, _vocabulary("byte_bpe_50k.json")).collect():
        assert row["ids"] == reference.encode(odd[row["doc_id"]], add_special_tokens=False).ids
        assert row["decoded"] == odd[row["doc_id"]]
    assert bpe.encoding_digests(docs, _vocabulary("byte_bpe_50k.json")).count() == docs.count()


def test_wavelet_matrix_answers_like_the_plain_ids():
    ids = np.random.default_rng(1).integers(0, 37, 3000).astype(np.uint16)
    matrix = wavelet.WaveletMatrix.from_bytes(wavelet.WaveletMatrix.of(ids, 6).to_bytes())
    assert (matrix.ids() == ids).all()
    for token in (0, 5, 36, 63):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places) and matrix.count(token, 1000) == (places < 1000).sum()
        assert all(matrix.find(token, n) == place for n, place in enumerate(places[:20]))
    assert all(matrix[i] == ids[i] for i in range(0, 3000, 101))


def test_shards_return_every_document(spark, docs, tmp_path):
    wavelet.write_shards(docs, _vocabulary("word_bpe_49k.json"), str(tmp_path / "ids"))
    rows = wavelet.read_documents(spark, str(tmp_path / "ids")).orderBy("start").collect()
    assert [r["doc_id"] for r in rows] == [None, 3, 3, 5, 7, 8, 9, 10, 11, 12]
    assert [r["start"] for r in rows[1:]] == list(np.cumsum([r["n_tokens"] for r in rows])[:-1])
    assert rows[4]["ids_crc32"] == zlib.crc32(np.array([1], "<u4").tobytes())


def test_languages(spark):
    texts = {"en": "the thing is that they were with her", "de": "der hund und die katze schlafen nicht", "fr": "les chats ne sont pas dans la maison"}
    rows = [(i, text, lang) for i, (lang, text) in enumerate(texts.items())] * 3 + [(7, None, "en"), (8, "12 !", "en"), (9, "x", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = _by_id(language.predict(table, language.train(table)))
    assert [found[i]["lang_pred"] for i in range(3)] == list(texts)
    assert found[7]["lang_pred"] == found[8]["lang_pred"] == language.UNKNOWN
    assert _by_id(language.predict(table, language.train(table.limit(0))))[0]["lang_pred"] == language.UNKNOWN


def test_texts_in_no_language_are_dropped(spark):
    clean = "the thing is that they were with her and the dog"
    # Made-up noise, each with letters.
    noise = ["#$ 12 %% 77 ++ a " + "== 9 ** (4) " * 9, "qzxj vkqw xzzp jqkx wvqz pxkj " * 5]
    rows = [(1, clean, "en")] * 500 + [(2, "der hund und die katze schlafen nicht", "de")] * 500
    rows += [(3, clean + " 4165 10.0.0.1", None), (4, noise[0], None), (5, noise[1], None), (6, "12 !", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.identified(spark, docs, "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 3} and kept.count() == 1001


def test_texts_stay_where_no_language_was_learnt(spark):
    rows = [(1, "the thing is that they were with her", None), (2, "12 !", None), (3, None, None), (4, "", None)]
    for more in ([], [(5, "der hund und die katze", "de")]):
        docs = spark.createDataFrame(rows + more, "doc_id long, text string, lang string")
        kept = [r["doc_id"] for r in corpus_pipeline.identified(spark, docs, "").collect()]
        assert sorted(kept) == [1] + [r[0] for r in more]


def test_code_words_differ_in_half_their_bits():
    for n in (2, 4, 7, 20):
        codes = language.code_words(n)
        assert all((codes[i] != codes[j]).sum() * 2 >= codes.shape[1] for i in range(n) for j in range(i))


def test_personal_data(spark):
    # Made-up addresses, numbers and passwords.
    text = "é mail a.b@c.example.org, 10.0.0.255 or 10.0.0.256; 4111 1111 1111 1111 +1 (555) 010-9999 password=9f8e7d6c5b4a39281706"
    table = spark.createDataFrame([(i, text) for i in range(9)] + [(10, None), (11, "room 12345678 is free")], "doc_id long, text string")
    rows = _by_id(pii.personal_data(table))
    pick = lambda kind: [text[s["start"]:s["end"]] for s in rows[0][kind]]
    assert pick("email") == ["a.b@c.example.org"] and pick("ip") == ["10.0.0.255"]
    assert pick("card") == ["4111 1111 1111 1111"] and pick("phone") == ["+1 (555) 010-9999"]
    assert pick("secret") == ["9f8e7d6c5b4a39281706"] and rows[10]["secret"] == rows[11]["secret"] == []


def test_edited_counts_equal_a_new_encoding(spark):
    text = "The quick brown fox, it's 42.\n" * 60
    edits = [(0, 3, "A"), (500, 900, ""), (4, 4, " \n "), (5000, 6000, "end"), (0, 10**6, "x y")]
    table = spark.createDataFrame([(1, text, edits), (2, None, None)], "doc_id long, text string, edits array<struct<start:int,end:int,text:string>>")
    rows = _by_id(token_counts.counted_edits(table, _vocabulary("byte_bpe_50k.json")))
    reference, after = Tokenizer.from_file(_vocabulary("byte_bpe_50k.json")), []
    for start, end, new in edits:
        text = text[:start] + new + text[end:]
        after.append(len(reference.encode(text).ids))
    assert rows[1]["tokens_after"] == after and rows[2]["edited_tokens"] == 0


def test_a_few_new_pieces_are_tokenized_without_arrays(monkeypatch):
    texts = ["unwonted", " antidisestablishmentarianism", "a", "\u00e9\u00e8", " \u4e16\u754c", "xqzzv"]
    together = bpe.SpeculativeBpe(_vocabulary("byte_bpe_50k.json"))
    together.learn({*texts, *map(str, range(100, 200))})
    alone = bpe.SpeculativeBpe(_vocabulary("byte_bpe_50k.json"))
    monkeypatch.setattr(alone, "_judged", None)
    alone.learn(set(texts))
    assert [alone.known[text] for text in texts] == [together.known[text] for text in texts]


def test_words_that_differ_in_case_or_punctuation_are_encoded_once(monkeypatch):
    words = wavelet.WordTokenizer(_vocabulary("word_bpe_49k.json"))
    encoded, encode = [], words._encode_words
    monkeypatch.setattr(words, "_encode_words", lambda new: (encoded.extend(new), encode(new)))
    texts = [
        "Xylograph, xylograph. XYLOGRAPH", "A<|ENDOFTEXT|> b<|endoftext|>, The", "It's, DOGS'. a's.", "J̌A, H̱.",
        "ΑΣ, Σ.", "İI, Été!", "a1, b_, _ , ...", "\x01a, b\x01.",
    ]
    assert words.encode(texts) == [ids.tobytes() for ids in words._ids(texts)]
    assert [word for word in encoded if "xylo" in word.lower()] == ["xylograph"]


def test_known_words_are_looked_up_by_the_column():
    words = wavelet.WordTokenizer(_vocabulary("word_bpe_49k.json"))
    # Made-up words, 8,000 different ones.
    text = " ".join(f"{one}{other}{end}" for one in WORDS[:80] for other in WORDS[:25] for end in ("", ".", ",", "é"))
    first, calls = words.encode([text]), []
    sys.setprofile(lambda frame, event, _: calls.append(frame.f_code.co_name) if event == "call" else None)
    try:
        again = words.encode([text])
    finally:
        sys.setprofile(None)
    assert again == first == [words._ids([text])[0].tobytes()] and len(calls) < 1000


def test_words_of_letters_go_straight_to_the_model(monkeypatch):
    words = wavelet.WordTokenizer(_vocabulary("word_bpe_49k.json"))
    texts = [chr(at) + more for at in range(0x21, 0x250) for more in ("", "a", "é", "zq")]
    assert words.encode(texts) == [ids.tobytes() for ids in words._ids(texts)]
    prepared, ids = [], words._ids
    monkeypatch.setattr(words, "_ids", lambda texts: (prepared.extend(texts), ids(texts))[1])
    words.encode(["Xylograph, straßen été ñandú 42"])
    assert not any(letter.isalpha() for text in prepared for letter in text)
