"""Delete later copies of repeated runs of lines.

Each document is a sequence of line ids, its non-blank lines hashed without the white space at
both ends, so line ends and indents of any kind do not matter.  The suffixes of all sequences are ranked by
prefix doubling: their ranks by 1, 2, 4, ... lines, each from pairs of the ranks before.  A
suffix that shares no prefix with another one needs no rank and drops out, so the work shrinks
to what is repeated.

A repeated passage matters from 50 words on.  For every line, the shortest run of 50 words that begins
there, and the shortest one that ends there, is named by the ranks of its first and its last 1, 2,
4, ... lines, which overlap.  Suffixes with the same name are an interval of the suffix array with
the run as common prefix.  Every longer repeat is a chain of such intervals, so deleting all but the
first place of each deletes maximal repeated runs everywhere but where they first occur.  Places that
overlap the first one stay: of a line repeated without end, one run of 50 words is left.

Defined cases: order is that of document id, then text; nulls come first.  Rows that repeat both
id and text are one document.  Blank lines do not interrupt a run; those after a deleted
line go with it, but for the last of a text.  Null and empty texts are returned unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import documents, looked_up, small, written

RUN_WORDS = 50
# Non-blank lines have a word each, so no run of 50 words needs ranks by 2 ** 6 lines.
LEVELS = 6
WHITE_SPACE = " \t\r\v\f"


def _key() -> Column:
    """What tells documents apart, in the order in which they count as earlier."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_key"))


def _shortest_run(at: Column, forward: bool) -> Column:
    """How many lines from a place on, or up to it, have 50 words; null if there are too few."""

    def words(level: Column, lines: Column, taken: Column) -> Column:
        begin = at + taken if forward else at - taken - lines + 1
        return F.get(F.get("words", level), F.when(begin >= 0, begin))

    def lengthen(run: Column, level: Column) -> Column:
        lines = F.call_function("shiftleft", F.lit(1), level)
        total = run["words"] + words(level, lines, run["lines"])
        longer = F.struct((run["lines"] + lines).alias("lines"), total.alias("words"))
        return F.when(F.coalesce(total < RUN_WORDS, F.lit(False)), longer).otherwise(run)

    nothing = F.struct(F.lit(0).alias("lines"), F.lit(0).alias("words"))
    levels = F.array(*map(F.lit, reversed(range(LEVELS))))
    # The longest run below 50 words; one more line completes it, unless the text ends first.
    return F.aggregate(levels, nothing, lengthen, lambda run: F.when(
        words(F.lit(0), F.lit(1), run["lines"]).isNotNull(), run["lines"] + 1
    ))


def _lines(docs: DataFrame) -> DataFrame:
    """``doc, place, line`` of every non-blank line, and the runs of 50 words from it on and up to it.

    ``ahead`` and ``behind`` hold a run's first ``place``, its ``lines``, and the numbers of its ``first`` and ``last``
    line in the text, with the blank lines before the next one.
    """
    lines = F.transform(
        F.split(F.coalesce("text", F.lit("")), "\n"),
        lambda line, number: F.struct(F.trim(line, F.lit(WHITE_SPACE)).alias("line"), number.alias("number")),
    )
    table = docs.select(_key().alias("doc"), F.filter(lines, lambda x: x["line"].rlike(r"\S")).alias("lines"))
    table = table.filter(F.size("lines") > 0).select(
        "doc", F.col("lines.number").alias("numbers"), F.transform("lines", lambda x: F.xxhash64(x["line"])).alias("ids"),
        F.transform("lines", lambda x: F.size(F.split(x["line"], r"\s+"))).alias("w0"),
    )
    for level in range(LEVELS - 1):  # words of 2, 4, ... lines
        words, half = f"w{level}", 1 << level
        table = table.withColumn(
            f"w{level + 1}", F.transform(words, lambda count, at: count + F.get(words, at + half))
        )
    # Exploding one row keeps the arrays from being made again for every line.
    words = F.explode(F.array(F.array(*(f"w{level}" for level in range(LEVELS))))).alias("words")
    table = table.select("doc", "numbers", "ids", words)

    def run(at: Column, forward: bool) -> Column:
        lines = _shortest_run(at, forward)
        begin = at if forward else at - lines + 1
        last = F.coalesce(F.get("numbers", begin + lines) - 1, F.get("numbers", begin + lines - 1))
        return F.struct(begin.alias("place"), lines.alias("lines"), F.get("numbers", begin).alias("first"), last.alias("last"))

    found = F.transform("ids", lambda line, at: F.struct(
        line.alias("line"), run(at, True).alias("ahead"), run(at, False).alias("behind")
    ))
    return table.select("doc", F.posexplode(found).alias("place", "x")).select("doc", "place", "x.*")


def _ranked(prefixes: DataFrame, keys: list[str]) -> DataFrame:
    """Number the prefixes that occur more than once, in their order."""
    repeated = prefixes.groupBy(*keys).agg(F.count("*").alias("n")).filter("n > 1").select(*keys)
    ordered = repeated.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return written(ordered.withColumn("rank", F.monotonically_increasing_id()), "ranks")


def suffix_ranks(lines: DataFrame) -> DataFrame:
    """``doc, place, level, rank``: ranks of suffixes by their first ``2 ** level`` lines.

    ``lines`` has ``doc, place, line``.  Suffixes whose prefix occurs nowhere else have no row.
    """
    ranks = written(looked_up(lines, _ranked(lines, ["line"]), "line").select("doc", "place", "rank"), "suffixes")
    found = [ranks]
    for level in range(1, LEVELS):
        after = ranks.select("doc", (F.col("place") - (1 << level - 1)).alias("place"), F.col("rank").alias("tail"))
        pairs = written(ranks.withColumnRenamed("rank", "head").join(after, ["doc", "place"]), "pairs")
        ranks = looked_up(pairs, _ranked(pairs, ["head", "tail"]), "head", "tail").select("doc", "place", "rank")
        ranks = written(ranks, "suffixes")
        found.append(ranks)
    return reduce(DataFrame.unionByName, (table.withColumn("level", F.lit(level)) for level, table in enumerate(found)))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """``doc, first, last``: line numbers of later copies of repeated 50-word runs."""
    lines = written(_lines(docs), "lines")
    common = _ranked(lines, ["line"]).select("line")
    # Rows that repeat a document repeat its lines; one of each is left.
    lines = written(looked_up(lines, common, "line").dropDuplicates(["doc", "place"]), "lines")
    ranks = suffix_ranks(lines.select("doc", "place", "line"))

    level = F.floor(F.log2(F.col("lines") + 0.5)).cast("int")
    runs = lines.select("doc", F.explode(F.array("ahead", "behind")).alias("run")).select("doc", "run.*")
    runs = runs.filter("lines IS NOT NULL").distinct().withColumn("level", level)
    end = F.col("place") + F.col("lines") - F.call_function("shiftleft", F.lit(1), F.col("level"))
    runs = (
        runs.withColumn("end", end)
        .join(ranks.withColumnRenamed("rank", "head"), ["doc", "place", "level"])
        .join(ranks.withColumnsRenamed({"rank": "tail", "place": "end"}), ["doc", "end", "level"])
        .select("doc", "place", "lines", "first", "last", "head", "tail")
    )
    runs = written(runs, "runs")
    place, name = F.struct("doc", "place"), ["lines", "head", "tail"]
    intervals = written(
        runs.groupBy(*name).agg(F.min(place).alias("origin"), F.max(place).alias("final"))
        .filter("origin != final").select(*name, "origin"), "intervals"
    )
    apart = (F.col("doc") != F.col("origin.doc")) | (F.col("place") >= F.col("origin.place") + F.col("lines"))
    return looked_up(runs, intervals, *name).filter(apart).select("doc", "first", "last")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with later copies of repeated runs cut from ``text``, and ``lines_cut`` added."""
    cuts = (
        repeated_runs(docs).distinct().select("doc", F.explode(F.sequence("first", "last")).alias("line"))
        .groupBy("doc").agg(F.collect_set("line").alias("cut"))
    )
    cuts = small(written(cuts, "cuts"), F.size("cut"))
    # The row travels as one value, so that no column of it can clash with those added here.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_key"))
    same = F.col("row.doc_id").eqNullSafe(F.col("doc.doc_id")) & (F.col("text_key") == F.col("doc.text_key"))
    rows = rows.join(cuts, same, "left").withColumn("lines", F.when(F.col("cut").isNotNull(), F.split("row.text", "\n")))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    left = F.array_join(F.transform(kept, lambda number: F.get("lines", number)), "\n")
    text = F.when(F.col("cut").isNotNull(), left).otherwise(F.col("row.text")).alias("text")
    return rows.select(
        *(text if name == "text" else F.col("row").getField(name).alias(name) for name in docs.columns if name != "lines_cut"),
        F.coalesce(F.when(F.col("cut").isNotNull(), F.size("cut")), F.lit(0)).alias("lines_cut"),
    )


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after later copies of repeated line runs are deleted."""
    return without_repeats(documents(spark, folder)).select(
        "doc_id", "lines_cut", F.length("text").alias("chars_left"), "text"
    )
