"""Collocations: word pairs and triples that occur together more often than apart.

Texts are cut by prefix-free parsing.  Wherever the hash of two neighbouring words is a multiple of
``PERIOD``, a chunk ends, and the next one begins with the same two words.  Cuts depend on the words
alone, so repeated passages yield the same chunks, and the chunks with their numbers of occurrences form a
dictionary of all texts.  Phrases are counted inside each different chunk once, times its occurrences.
Every run of three words lies in one chunk; shorter runs inside the two words that chunks share are
counted in the earlier one only.

A phrase is no more frequent than its parts.  So words are counted first, then pairs of frequent
words, then triples of frequent pairs.  A bitmap of fixed size tells which parts may be frequent: it can
let through too many phrases, which only costs time, but never loses one.

A phrase scores by ``a * a / (l * r)``: its count ``a`` against those of its two parts at the cut where
this is lowest.  A pair is dropped if one triple around it has half of its occurrences or more.

Each language counts for itself; a null one is ``und``.  A to Z are lower-cased.  Phrases lie between two
marks of ``.,;:!?`` or line ends.  Null and empty texts hold no words; repeated rows count as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.llm.tables import documents, looked_up, small, written
from footfall.llm.words import Block, mixed, slices, word_blocks

PERIOD = 32
SHARED = 2  # words that a chunk shares with the one before
LEAST_COUNT = 10
COVERED_PERCENT = 50
SCALE = 1_000_000
# Bits of the map of parts that may be frequent: 8 MB.
BITS = 1 << 26
# Shares of a language in which its best phrases are found first.
SHARES = 64
COUNTED_TOGETHER = 1 << 20

_MARKS = b".,;:!?\n\x0b\x0c\r"
_FIRST = ord("\r")  # begins the first chunk of a text; texts themselves hold it no longer
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[list(_MARKS)] = ord("\n")
_WORD_BYTES = np.ones(256, bool)
_WORD_BYTES[[*b" \t", *_MARKS]] = False


def _cut(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first and last word of each chunk, and whether it begins a text."""
    filled = block.counts > 0
    heads, tails = block.bounds[:-1][filled], block.bounds[1:][filled] - 1
    cuts = np.zeros(len(block.hashes), bool)
    cuts[1:] = mixed(block.hashes[:-1] * np.uint64(3) + block.hashes[1:]) % np.uint64(PERIOD) == 0
    cuts[heads] = False
    cuts[tails] = True
    lasts = np.flatnonzero(cuts)
    begins = np.isin(lasts, tails[:-1]) if len(tails) else np.zeros(0, bool)
    begins = np.append(True, begins[:-1])[:len(lasts)]
    firsts = np.append(0, lasts[:-1] - 1)[:len(lasts)]
    firsts[begins] = heads
    return firsts, lasts, begins


def _chunks_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text"), _WORD_BYTES):
            firsts, lasts, begins = _cut(block)
            if not len(firsts):
                continue
            texts = np.searchsorted(block.bounds, firsts, "right") - 1
            data, starts, ends = _marked(_PLAIN[block.data], block.starts[firsts], block.ends[lasts], begins)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(texts + block.first)), slices(data, starts, ends)], ["lang", "chunk"]
            )


def _marked(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Put the mark before each first chunk, and move all places behind it."""
    places = starts[begins]
    data = np.insert(data, places, np.uint8(_FIRST))
    return data, starts + np.searchsorted(places, starts, "right") - begins, ends + np.searchsorted(places, ends, "left")


def dictionary(docs: DataFrame) -> DataFrame:
    """``lang, chunk, n``: every different chunk of the texts, and how often it occurs."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return docs.mapInArrow(_chunks_of, "lang string, chunk string").groupBy("lang", "chunk").agg(F.count("*").alias("n"))


def _runs(batch: pa.RecordBatch, words: int) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of chunks: the hashes of its words, where runs of words begin, and how often each occurs."""
    times, languages = batch.column("n").to_numpy(), batch.column("lang_key").to_numpy().view(np.uint64)
    for block in word_blocks(batch.column("chunk"), _WORD_BYTES):
        if not len(block.hashes):
            continue
        chunks = np.repeat(np.arange(len(block.counts)), block.counts)
        place = np.arange(len(chunks)) - np.repeat(block.bounds[:-1], block.counts)
        marks = np.append(0, np.cumsum((block.data == ord("\n")) | (block.data == _FIRST)))
        inside = np.zeros(len(chunks), bool)  # whether the next word follows in the same piece
        inside[:-1] = (marks[block.ends[:-1]] == marks[block.starts[1:]]) & (chunks[1:] == chunks[:-1])
        heads = block.bounds[:-1][block.counts > 0]
        first = np.zeros(len(block.counts), bool)
        first[chunks[heads]] = block.data[np.maximum(block.starts[heads] - 1, 0)] == _FIRST
        chosen = first[chunks] | (place >= SHARED + 1 - words)
        for step in range(words - 1):
            chosen[:len(chosen) - step] &= inside[step:]
            chosen[len(chosen) - step:] = False
        begins = np.flatnonzero(chosen)
        yield block, mixed(block.hashes ^ languages[block.first + chunks]), begins, times[block.first + chunks[begins]]


def _counted(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each different key, and the sum of its times."""
    order = np.argsort(keys, kind="stable")
    begins = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0)[:len(keys)])
    return order[begins], np.add.reduceat(times[order], begins) if len(keys) else times


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, words, begins, times in _runs(batch, 1):
            chosen, sums = _counted(words[begins], times)
            at = begins[chosen]
            texts = block.first + np.searchsorted(block.bounds, at, "right") - 1
            yield pa.RecordBatch.from_arrays([
                batch.column("lang").take(pa.array(texts)), slices(block.data, block.starts[at], block.ends[at]),
                pa.array(words[at].view(np.int64)), pa.array(sums),
            ], ["lang", "word", "a", "n"])


def _bit(parts: np.ndarray) -> np.ndarray:
    """The bit of a word, or of two words side by side."""
    out = parts[0] if len(parts) == 1 else parts[0] ^ parts[1] >> np.uint64(23)
    return (out & np.uint64(BITS - 1)).astype(np.int64)


def _bitmap(parts: DataFrame, columns: list[str]) -> np.ndarray:
    """Mark the bits of all rows; made in parts by the executors, of fixed size in all."""
    bit = F.col(columns[0])
    if len(columns) > 1:
        bit = bit.bitwiseXOR(F.shiftrightunsigned(columns[1], 23))
    bit = bit.bitwiseAND(F.lit(BITS - 1)) + 1  # buckets and their bits are counted from 1
    blocks = parts.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    ).toArrow()
    out = np.zeros((BITS >> 15, 1 << 12), np.uint8)
    for bucket, bits in zip(blocks["bucket"].to_pylist(), blocks["bits"].to_pylist()):
        out[bucket - 1] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _phrases_of(frequent: np.ndarray, words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the runs of some words of which both ends, a word shorter, may be frequent."""
    names = ["a", "b", "c"][:words]

    def summed(held: list[np.ndarray]) -> pa.RecordBatch:
        *parts, times = np.concatenate(held, 1)
        keys = parts[0]
        for part in parts[1:]:
            keys = mixed(keys * np.uint64(3) + part)
        chosen, sums = _counted(keys, times.view(np.int64))
        return pa.RecordBatch.from_arrays([*(pa.array(part[chosen].view(np.int64)) for part in parts), pa.array(sums)], [*names, "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for _, hashes, begins, times in _runs(batch, words):
                parts = np.stack([hashes[begins + i] for i in range(words)])
                bits = _bit(parts[:-1]), _bit(parts[1:])
                low, high = (frequent[bit >> 3] >> (bit & 7) & 1 for bit in bits)
                chosen = (low & high).astype(bool)
                held.append(np.vstack((parts[:, chosen], times[chosen].view(np.uint64))))
                if sum(x.shape[1] for x in held) >= COUNTED_TOGETHER:
                    yield summed(held)
                    held = []
        if held:
            yield summed(held)

    return run


def _score(left: str, right: str) -> Column:
    """``SCALE * a * a / (l * r)``, rounded down, without rounding on the way."""
    exact = lambda name: F.col(name).cast("decimal(19,0)")
    return F.call_function("div", F.lit(SCALE).cast("decimal(7,0)") * exact("n") * exact("n"), exact(left) * exact(right))


def collocations(docs: DataFrame, most: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``most`` best phrases of each language.

    ``docs`` has ``text`` and ``lang``.  ``a`` counts the phrase, ``l`` and ``r`` its two parts, and ``n``
    all words of the language.
    """
    chunks = written(dictionary(docs), "chunks").withColumn("lang_key", F.xxhash64("lang"))
    words = written(
        chunks.mapInArrow(_words_of, "lang string, word string, a long, n long")
        .groupBy("lang", "word", "a").agg(F.sum("n").alias("n")), "words"
    )
    enough = F.col("n") >= LEAST_COUNT
    common = words.filter(enough)

    def counted(parts: DataFrame, names: list[str]) -> DataFrame:
        frequent = _bitmap(parts, names[:-1])
        schema = ", ".join(f"{name} long" for name in [*names, "n"])
        found = chunks.mapInArrow(_phrases_of(frequent, len(names)), schema)
        return written(found.groupBy(*names).agg(F.sum("n").alias("n")).filter(enough), "phrases")

    pairs = counted(common, ["a", "b"])
    triples = counted(pairs, ["a", "b", "c"])

    first = common.select("lang", "a", F.col("n").alias("l1"))
    covered = (
        triples.select("a", "b", "n").unionByName(triples.select(F.col("b").alias("a"), F.col("c").alias("b"), "n"))
        .groupBy("a", "b").agg(F.max("n").alias("around"))
    )
    twos = (
        pairs.join(covered, ["a", "b"], "left").filter(F.coalesce(100 * F.col("around") < COVERED_PERCENT * F.col("n"), F.lit(True)))
        .select("a", "b", F.lit(None).cast("long").alias("c"), "n")
    )
    twos = looked_up(looked_up(twos, first, "a"), common.select(F.col("a").alias("b"), F.col("n").alias("r")), "b")
    twos = twos.select("lang", "a", "b", "c", "n", F.col("l1").alias("l"), "r", _score("l1", "r").alias("score"))
    threes = looked_up(triples, first, "a")
    threes = looked_up(threes, pairs.toDF("b", "c", "r1"), "b", "c")
    threes = looked_up(threes, pairs.withColumnRenamed("n", "l2"), "a", "b")
    threes = looked_up(threes, common.select(F.col("a").alias("c"), F.col("n").alias("r2")), "c")
    cut = lambda number: F.struct(
        _score(f"l{number}", f"r{number}").alias("score"), F.lit(number).alias("cut"),
        F.col(f"l{number}").alias("l"), F.col(f"r{number}").alias("r"),
    )
    threes = threes.withColumn("cut", F.least(cut(1), cut(2))).select("lang", "a", "b", "c", "n", "cut.l", "cut.r", "cut.score")

    # Texts decide between phrases of equal score and count, so they are fetched for these alone.
    order = [F.desc("score"), F.desc("n")]
    best = twos.unionByName(threes).withColumn("share", F.pmod(F.hash("a", "b", "c"), F.lit(SHARES)))
    for group in (["lang", "share"], ["lang"]):
        best = best.withColumn("rank", F.rank().over(Window.partitionBy(*group).orderBy(*order))).filter(F.col("rank") <= most)
    best = written(best.drop("share"), "best")
    used = small(best.select(F.explode(F.array("a", "b", "c")).alias("a")).distinct())
    names = small(written(common.join(used, "a").select("a", "word"), "names"))
    for part in "abc":
        best = best.join(names.select(F.col("a").alias(part), F.col("word").alias(f"word_{part}")), part, "left")
    phrase = F.concat_ws(" ", "word_a", "word_b", "word_c")
    totals = words.groupBy("lang").agg(F.sum("n").alias("words"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase")).alias("rank")
    return (
        best.withColumn("phrase", phrase).select("lang", place, "phrase", F.col("n").alias("a"), "l", "r", "score")
        .filter(F.col("rank") <= most).join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("words").alias("n"), "score")
    )


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of each language over all documents."""
    return collocations(documents(spark, folder))
