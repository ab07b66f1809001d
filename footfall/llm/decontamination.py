"""Find passages of test sets in training documents, tolerating changed words.

Spaced seeds: each mask covers ten words but looks at only five of them, so a
changed word that falls on an ignored place does not hide the passage.  The hashes
of all masked windows of the documents are joined with those of the test items.
Around every hit, each 13 aligned words that hold it are then compared one by one, and
the overlap counts if at least 10 of them agree.  Whichever 3 of 13 words are changed,
some mask looks at none of them, so every such overlap has a hit.

Words are runs of letters and digits, in lower case, so case, spacing and
punctuation do not matter.  Items of fewer than 13 words cannot be told from
chance and match nothing.  Null and empty texts match nothing; rows that repeat a
document or an item give one result per pair of ids.
"""

from __future__ import annotations

from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import documents, small

MASKS = ("1100101001", "1000110011", "1011100001", "1001001101")
SPAN = 10
OVERLAP_WORDS = 13
SAME_WORDS = 10
# A hit may begin at any of the first places of an overlap.
BEFORE = OVERLAP_WORDS - SPAN


def word_codes(text: str) -> Column:
    """One 64-bit hash per word of the column ``text``; no words for null."""
    words = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+")
    return F.transform(F.array_remove(words, ""), lambda word: F.xxhash64(word))


def _seeds(texts: DataFrame, id_column: str) -> DataFrame:
    """``seed`` of every masked window, with the window's place and the text's codes."""
    places = texts.select(id_column, "codes", F.posexplode("codes").alias("place", "code"))
    places = places.filter(F.col("place") <= F.size("codes") - SPAN)
    seeds = [
        F.xxhash64(F.lit(number), *(
            F.get("codes", F.col("place") + i) for i, looked_at in enumerate(mask) if looked_at == "1"
        ))
        for number, mask in enumerate(MASKS)
    ]
    return places.select(id_column, "codes", "place", F.explode(F.array(*seeds)).alias("seed"))


def contaminated(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """``doc_id, item_id, same_words, first_word, last_word``: test passages found in documents.

    ``docs`` has ``doc_id`` and ``text``, ``tests`` has ``item_id`` and ``text``.
    ``same_words`` is the best agreement within 13 words; the last two columns
    are the first and last word in the document that agree, as word numbers from 0.
    """
    items = tests.filter("item_id IS NOT NULL").select("item_id", word_codes("text").alias("codes"))
    items = items.filter(F.size("codes") >= OVERLAP_WORDS).distinct()
    item_seeds = _seeds(items, "item_id").select(
        "seed", "item_id", F.col("place").alias("item_place"), F.xxhash64("codes").alias("item_key")
    ).distinct()
    hits = _seeds(docs.select("doc_id", word_codes("text").alias("codes")), "doc_id").join(
        small(item_seeds), "seed"
    )
    # The words of all overlaps that hold the hit; a place before the text is null.
    near = [F.get("codes", F.when(F.col("place") + i >= 0, F.col("place") + i)) for i in range(-BEFORE, OVERLAP_WORDS)]
    hits = hits.select("doc_id", "place", "item_id", "item_key", "item_place", F.array(*near).alias("near")).distinct()
    by_item = items.select("item_id", F.xxhash64("codes").alias("item_key"), F.col("codes").alias("item_codes"))
    same = [
        F.coalesce(
            F.get("near", F.lit(i + BEFORE))
            == F.get("item_codes", F.when(F.col("item_place") + i >= 0, F.col("item_place") + i)),
            F.lit(False),
        ).cast("int")
        for i in range(-BEFORE, OVERLAP_WORDS)
    ]
    overlaps = F.transform(F.sequence(F.lit(0), F.lit(BEFORE)), lambda i: F.struct(
        (F.col("place") - BEFORE + i).alias("start"), F.slice("same", i + 1, OVERLAP_WORDS).alias("same")
    ))
    checked = hits.join(small(by_item), ["item_id", "item_key"]).select(
        "doc_id", "item_id", "place", F.array(*same).alias("same")
    ).select("doc_id", "item_id", F.inline(overlaps)).withColumn("same_words", F.aggregate("same", F.lit(0), add))
    return (
        checked.filter(F.col("same_words") >= SAME_WORDS)
        .groupBy("doc_id", "item_id")
        .agg(
            F.max("same_words").alias("same_words"),
            F.min(F.col("start") + F.array_position("same", 1) - 1).cast("int").alias("first_word"),
            F.max(F.col("start") + OVERLAP_WORDS - F.array_position(F.reverse("same"), 1)).cast("int").alias("last_word"),
        )
    )


def clean_documents(docs: DataFrame, tests: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose document holds no passage of ``tests``.

    Rows without a document id are judged together.
    """
    found = contaminated(docs, tests).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(small(found), docs["doc_id"].eqNullSafe(F.col("_found")), "left_anti")


def test_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the ``benchmark`` table, with the item."""
    return contaminated(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
