"""Near-duplicate documents by one-permutation MinHash.

Every text becomes the set of its 5-word shingles.  One hash function deals the
shingles to bins and keeps the smallest of each; bins left empty copy a filled
bin found along a fixed probe order (optimal densification).  Bands of bins name
buckets, and texts that share a bucket are candidates.

Pairs stay few because every bucket first links its members only to its smallest
one, a star.  Candidates are confirmed on their full shingle sets, and confirmed
links are merged into components.  A bucket that still holds several components
could hide a link between two members of which neither is the centre; such
buckets are compared whole, in blocks of bounded size.  Members of different
components that look alike by their sketches are confirmed on the spot, and only
links that join components leave the block.

Defined cases: texts are compared by their set of shingles, so repeated rows and
texts with equal sets fall together; a text of fewer than 5 words has its whole
word sequence as its one shingle; a null, empty or blank text has no shingle and
is its own component.  Component ids ignore null document ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.tables import documents, matched, small, written
from footfall.llm.words import mixed, shingle_sets, word_blocks
from footfall.operators.components import connected_labels

SHINGLE_WORDS = 5
BANDS, ROWS = 24, 5
BINS = BANDS * ROWS
# A link needs 100 * shared >= percent * all shingles of both texts; this is the usual percent.
# At 85 %, one pair in a million shares no band; at 80 %, one in 14,000.
LINK_PERCENT = 85
BLOCK_MEMBERS = 1000

_PROBES = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)


def _sketches(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Smallest hash per bin of each set, densified; sets hold sorted distinct hashes."""
    out = np.zeros((len(counts), BINS), np.uint64)
    filled = np.zeros((len(counts), BINS), bool)
    text = np.repeat(np.arange(len(counts)), counts)
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    slot = text * BINS + bins
    first = np.flatnonzero(np.diff(slot, prepend=-1))
    out.reshape(-1)[slot[first]] = hashes[first]
    filled.reshape(-1)[slot[first]] = True
    gaps, bins = np.nonzero(~filled & (counts > 0)[:, None])
    for step in range(BINS):
        if len(gaps) == 0:
            break
        source = _PROBES[bins, step]
        found = filled[gaps, source]
        out[gaps[found], bins[found]] = out[gaps[found], source[found]]
        gaps, bins = gaps[~found], bins[~found]
    return out


def _band_names(sketches: np.ndarray) -> np.ndarray:
    names = np.arange(1, BANDS + 1, dtype=np.uint64) + np.zeros((len(sketches), 1), np.uint64)
    for row in range(ROWS):
        names = mixed(names * np.uint64(0x9E3779B97F4A7C15) + sketches[:, row::ROWS])
    return names


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in word_blocks(batch.column("text")):
            hashes, counts = shingle_sets(block, SHINGLE_WORDS)
            ends = np.concatenate(([0], np.cumsum(counts)))
            sums = np.concatenate(([np.uint64(0)], np.cumsum(mixed(hashes + np.uint64(1)), dtype=np.uint64)))
            keys = mixed((sums[ends[1:]] - sums[ends[:-1]]) ^ counts.astype(np.uint64))
            sketches = _sketches(hashes, counts)
            # A sketch's bins, bands side by side, two bytes each.
            short = sketches.astype(np.uint16)
            names = _band_names(sketches).view(np.int64)
            rows = slice(block.first, block.first + len(counts))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id")[rows],
                batch.column("text_key")[rows],
                pa.array(counts, pa.int64()),
                pa.array(keys.view(np.int64)),
                pa.ListArray.from_arrays(
                    pa.array(np.arange(len(counts) + 1, dtype=np.int32) * BANDS), pa.array(names.reshape(-1))
                ),
                pa.array([row.tobytes() for row in short], pa.binary()),
            ], ["doc_id", "text_key", "n_shingles", "set_key", "bands", "sketch"])


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("set_key")
        for block in word_blocks(batch.column("text")):
            hashes, counts = shingle_sets(block, SHINGLE_WORDS)
            ends = np.concatenate(([0], np.cumsum(counts)))
            yield pa.RecordBatch.from_arrays([
                keys[block.first:block.first + len(counts)],
                pa.array([hashes[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary()),
            ], ["set_key", "shingles"])


def _sketch_share(percent: int) -> float:
    """Share of equal bins from which two sketches may belong to linked texts.

    It lies 3.6 standard deviations below the similarity that a link needs.
    """
    share = percent / 100
    return share - 3.6 * (share * (1 - share) / BINS) ** 0.5


def _similar(one: np.ndarray, other: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= percent * (len(one) + len(other) - shared)


def _linked(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            keep.append(_similar(*(np.frombuffer(x.as_buffer(), np.uint64) for x in (one, other)), percent))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of set keys whose full sets are similar enough."""
    one = sets.select(F.col("set_key").alias("a"), F.col("shingles").alias("shingles_a"))
    other = sets.select(F.col("set_key").alias("b"), F.col("shingles").alias("shingles_b"))
    return pairs.join(one, "a").join(other, "b").mapInArrow(lambda batches: _linked(batches, percent), "a long, b long")


def _block_links(block: pa.Table, percent: int) -> tuple[list[int], list[int]]:
    """Links that join different components within one block."""
    keys, parts = block["set_key"].to_numpy(), block["part"].to_numpy()
    groups = np.array(block["label"].to_pylist(), np.int64)
    low, high, band = (block[c][0].as_py() for c in ("low", "high", "band"))
    sketches = np.frombuffer(b"".join(block["sketch"].to_pylist()), np.uint16).reshape(-1, BINS)
    sets = [np.frombuffer(x, np.uint64) for x in block["shingles"].to_pylist()]
    a, b = [], []
    for i in np.flatnonzero(parts == low):
        others = np.flatnonzero((groups != groups[i]) & (parts == high) & ((keys > keys[i]) | (low != high)))
        same = sketches[others] == sketches[i]
        close = same.mean(1) >= _sketch_share(percent)
        others, same = others[close], same[close]
        # A pair meets in every band it shares; it counts in the first one only.
        first = same.reshape(-1, BANDS, ROWS).all(2).argmax(1) == band
        for other in others[first]:
            if groups[other] != groups[i] and _similar(sets[i], sets[other], percent):
                a.append(int(keys[i]))
                b.append(int(keys[other]))
                groups[groups == groups[other]] = groups[i]
    return a, b


def _across(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Apply ``_block_links`` to each run of rows with the same block; blocks come in order."""
    held: list[pa.RecordBatch] = []

    def emit(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        ids = rows["block"].to_numpy()
        starts = np.flatnonzero(np.diff(ids, prepend=ids[0] ^ 1))
        for start, end in zip(starts, [*starts[1:], len(ids)]):
            a, b = _block_links(rows.slice(start, end - start), percent)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    for batch in batches:
        if batch.num_rows == 0:
            continue
        ids = batch.column("block").to_numpy()
        if held and held[-1].column("block")[-1].as_py() != ids[0]:
            yield from emit(pa.Table.from_batches(held))
            held = []
        last = int(np.flatnonzero(ids != ids[-1])[-1]) + 1 if (ids != ids[-1]).any() else 0
        if last:
            yield from emit(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield from emit(pa.Table.from_batches(held))


def _remaining_links(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links across components within buckets of three or more sets."""
    placed = (
        members.filter("members > 2").join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("label", F.coalesce("label", "set_key"))
    )
    open_buckets = placed.groupBy("bucket").agg(F.min("label").alias("x"), F.max("label").alias("y"))
    placed = placed.join(open_buckets.filter("x != y").select("bucket"), "bucket").join(sets, "set_key")
    parts = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    blocks = (
        placed.withColumn("part", F.pmod(F.hash("set_key"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
        .withColumn("block", F.xxhash64("bucket", "low", "high"))
        .select("block", "low", "high", "part", "band", "set_key", "label", "sketch", "shingles")
    )
    return blocks.repartition("block").sortWithinPartitions("block").mapInArrow(
        lambda batches: _across(batches, percent), "a long, b long"
    )


def near_duplicates(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, winner`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.
    Texts are linked if they share ``percent`` of their shingles or more.
    ``component_id`` is the smallest id reachable over links, ``text_key`` a
    hash of the text, and ``winner`` marks the rows of the one document that
    stands for its component.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = written(docs.mapInArrow(
        _signed, "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>, sketch binary"
    ), "signed")
    sets = signed.filter("n_shingles > 0").dropDuplicates(["set_key"])
    buckets = sets.select("set_key", F.posexplode("bands").alias("band", "bucket"))
    centres = buckets.groupBy("bucket").agg(F.min("set_key").alias("centre"), F.count("*").alias("members"))
    members = written(buckets.join(centres.filter("members > 1"), "bucket"), "buckets")

    # Full sets of one document for each candidate set.
    candidates = members.select("set_key").distinct()
    chosen = signed.join(candidates, "set_key").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("doc")
    ).select("set_key", "doc.*").withColumnRenamed("doc_id", "chosen_id")
    whole = written(
        docs.join(small(chosen), ["text_key"]).filter(F.col("doc_id").eqNullSafe(F.col("chosen_id")))
        .dropDuplicates(["set_key"]).select("set_key", "text")
        .mapInArrow(_whole_sets, "set_key long, shingles binary"), "sets"
    )
    stars = members.filter("set_key != centre").select(F.col("centre").alias("a"), F.col("set_key").alias("b"))
    links = written(_confirmed(stars.distinct(), whole, percent), "links")
    labels = connected_labels(links)
    sketched = sets.select("set_key", "sketch").join(whole, "set_key")
    rest = written(_remaining_links(members, labels, sketched, percent), "links")
    if not rest.isEmpty():
        labels = connected_labels(links.unionByName(rest))

    rows = signed.select("doc_id", "text_key", "n_shingles", "set_key")
    best = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("best")
    by_set = (
        rows.filter("n_shingles > 0").groupBy("set_key").agg(best)
        .join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("label", F.coalesce("label", "set_key"))
    )
    named = written(
        by_set.select("set_key", "label").join(by_set.groupBy("label").agg(F.min("best").alias("best")), "label")
        .select("set_key", "best"), "components"
    )
    return rows.join(named, "set_key", "left").select(
        "doc_id", "text_key", "n_shingles",
        F.when(F.col("best").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("component_id"),
        F.when(F.col("best").isNull(), True).otherwise(
            F.col("best.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("best.text_key") == F.col("text_key"))
        ).alias("winner"),
    )


def one_of_each(docs: DataFrame, percent: int = LINK_PERCENT) -> DataFrame:
    """The rows of ``docs``, with one document left of each near-duplicate component.

    The smallest document id stays; of rows that repeat it with the same text, one.
    """
    rows = written(near_duplicates(docs, percent), "near")
    out = matched(docs, rows.filter("NOT winner"), "left_anti")
    repeated = rows.filter("winner").groupBy("doc_id", "text_key").count().filter("count > 1")
    if not repeated.isEmpty():
        copies = matched(out, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
        out = matched(out, repeated, "left_anti").unionByName(copies)
    return out


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, and whether it is the one to keep."""
    return near_duplicates(documents(spark, folder), 85).select(
        "doc_id", "n_shingles", "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
    )
