"""Document fingerprints: bottom-k sketches of word shingles.

A text's fingerprint is the 128 smallest distinct hashes of its 5-word shingles.
Fingerprints of parts merge into that of the whole, and two fingerprints estimate
how alike their texts are, how much of one lies in the other, and how many
distinct shingles each has.  Everything is a column expression.

Words are runs without white space, in lower case.  A text of fewer than 5 words
has one shingle, its whole word sequence; null, empty and blank texts have an
empty fingerprint, and two empty fingerprints are alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import documents, range_cuts, range_number

SHINGLE_WORDS = 5
SIZE = 128
RANGES = 400


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add the column ``name``, the fingerprint of the column ``text``: ascending hashes."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[ \t-\r]+"), "")
    codes = F.transform(words, lambda word: F.xxhash64(word))
    shingles = F.when(
        F.size("_codes") >= SHINGLE_WORDS,
        F.transform(
            F.sequence(F.lit(0), F.size("_codes") - SHINGLE_WORDS),
            lambda at: F.xxhash64(*(F.get("_codes", at + i) for i in range(SHINGLE_WORDS))),
        ),
    ).when(F.size("_codes") > 0, F.array(F.xxhash64("_codes"))).otherwise(F.array().cast("array<bigint>"))
    sketch = F.slice(F.sort_array(F.array_distinct("_shingles")), 1, SIZE)
    return (
        docs.withColumn("_codes", codes).withColumn("_shingles", shingles)
        .withColumn(name, sketch).drop("_codes", "_shingles")
    )


def merged(a: str, b: str) -> Column:
    """The fingerprint of two texts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, SIZE)


def resemblance(a: str, b: str) -> Column:
    """Estimated share of shingles that two texts have in common, 0 to 1."""
    union = merged(a, b)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(F.array_union(a, b)) == 0, 1.0).otherwise(
        shared / F.greatest(F.least(F.size(F.array_union(a, b)), F.lit(SIZE)), F.lit(1))
    )


def distinct_shingles(a: Column) -> Column:
    """Estimated number of distinct shingles; exact below the fingerprint's size."""
    share = F.element_at(a, -1).cast("double") / 2.0**64 + 0.5
    return F.when(F.size(a) < SIZE, F.size(a).cast("double")).otherwise((SIZE - 1) / share)


def containment(a: str, b: str) -> Column:
    """Estimated share of ``a``'s shingles that ``b`` has too; 1 if ``a`` has none."""
    shared = resemblance(a, b) * distinct_shingles(merged(a, b))
    own = distinct_shingles(F.col(a))
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(shared / own, F.lit(1.0)))


def _as_text(sketch: str) -> Column:
    return F.array_join(F.transform(sketch, lambda value: F.lower(F.hex(value))), " ")


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id, text, sketch`` with ``next_text, next_sketch`` of the next document by id.

    The last document is followed by the first.  Equal ids go by text.  Documents
    are dealt by ranges of ids, so their texts move once; the first document of
    each range, at most 400 in all, is looked up for the range before.
    """
    cuts = range_cuts(docs, "doc_id", RANGES)
    docs = docs.select("doc_id", "text", range_number("doc_id", cuts).alias("range"))
    heads = docs.groupBy("range").agg(F.min(F.struct("doc_id", "text")).alias("head"))
    around = Window.orderBy("range")
    heads = heads.select(
        F.coalesce(F.lag("range").over(around), F.max("range").over(around.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing))).alias("range"),
        F.col("head.text").alias("head_text"),
    )
    heads = with_fingerprint(heads, "head_text", "head_sketch")
    inside = Window.partitionBy("range").orderBy("doc_id", "text")
    docs = with_fingerprint(docs.repartition("range"), "text", "sketch").withColumns({
        "last": F.lead(F.lit(False), 1, True).over(inside),
        "next_text": F.lead("text").over(inside),
        "next_sketch": F.lead("sketch").over(inside),
    })
    return docs.join(heads, "range").select(
        "doc_id", "text", "sketch",
        F.when(F.col("last"), F.col("head_text")).otherwise(F.col("next_text")).alias("next_text"),
        F.when(F.col("last"), F.col("head_sketch")).otherwise(F.col("next_sketch")).alias("next_sketch"),
    )


def edited_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The copy's last half is replaced by as many characters of the next document.
    """
    docs = with_next(documents(spark, folder).withColumn("text", F.coalesce("text", F.lit(""))))
    half = F.floor(F.length("text") / 2).cast("int")
    docs = docs.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half)
    ))
    docs = with_fingerprint(docs, "edited", "edited_sketch")
    return docs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        _as_text("sketch").alias("fingerprint"),
        _as_text("edited_sketch").alias("edited_fingerprint"),
        resemblance("sketch", "edited_sketch").alias("near_edited"),
        resemblance("sketch", "next_sketch").alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("distinct_shingles"),
    )
