"""Ranked search for words: Block-Max MaxScore over compressed posting lists.

The index is cut into segments, each made by one task from the documents that it reads, so no text
is shuffled.  A segment holds, for every term, the documents with the term in ascending order, in
blocks of ``BLOCK`` postings packed in as few bytes as they need.  Each block tells its last
document, its highest term count and its shortest document, which together bound what any
posting in it can score.

A query takes its lists in order of their bounds, highest first, and adds up scores until the
bounds of the lists left cannot lift a new document into the best ``k``.  These lists are not
essential: they only add to documents already found.  Block bounds reject most of these
documents, and only blocks with a document still in question are unpacked.  The best of all
segments are merged.

A term is a run of letters, digits and non-ASCII characters, A to Z in lower case.  The score of a
document is a sum over the terms of the query, repeats included, of ``weight * impact``:
``weight`` falls with the number of documents that hold the term, ``impact`` rises with its count in the
document and falls with the document's length.  All of it is integer arithmetic, so results are exact.

Defined cases: documents without an id are left out; null and empty texts have no terms and are
never found.  Repeated documents rank each for itself.  Queries that repeat id and text are
one.  Queries without a term that occurs find nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.config import fresh_subdir
from footfall.llm.tables import documents
from footfall.llm.words import word_blocks

BLOCK = 128
SEGMENT_DOCS, SEGMENT_POSTINGS = 1 << 16, 1 << 22
# Queries sent to all segments at once, and terms up to which an index may be made for given queries only.
QUERIES_AT_ONCE, WANTED_TERMS = 10_000, 1_000_000

TERM_BYTES = np.zeros(256, bool)
for _first, _last in ("09", "AZ", "az", "\x80\xff"):
    TERM_BYTES[ord(_first):ord(_last) + 1] = True

_SEGMENT = (
    "doc_ids array<long>, lengths array<int>, terms array<long>, counts array<int>, blocks binary, data binary"
)
_BLOCKS = np.dtype([
    ("first", "<i4"), ("last", "<i4"), ("most", "<i4"), ("shortest", "<i4"),
    ("size", "<i4"), ("gap_bytes", "u1"), ("count_bytes", "u1"), ("start", "<i8"),
])


def _width(values: np.ndarray) -> np.ndarray:
    """How many bytes each value needs."""
    return 1 + (values > 0xFF) + (values > 0xFFFF) + (values > 0xFFFFFF)


def packed(terms: np.ndarray, docs: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct terms, their numbers of postings, blocks and bytes, from postings in order of term and document."""
    if not len(terms):
        return terms, np.zeros(0, np.int32), np.zeros(0, _BLOCKS), np.zeros(0, np.uint8)
    begins = np.flatnonzero(np.append(True, terms[1:] != terms[:-1]))
    sizes = np.diff(np.append(begins, len(terms)))
    within = np.arange(len(terms)) - np.repeat(begins, sizes)
    starts = np.flatnonzero(within % BLOCK == 0)
    blocks = np.zeros(len(starts), _BLOCKS)
    blocks["size"] = np.diff(np.append(starts, len(terms)))
    blocks["first"], blocks["last"] = docs[starts], docs[starts + blocks["size"] - 1]
    gaps = np.diff(docs, prepend=0)
    gaps[starts] = 0
    blocks["most"] = np.maximum.reduceat(counts, starts)
    blocks["shortest"] = np.minimum.reduceat(lengths[docs], starts)
    blocks["gap_bytes"], blocks["count_bytes"] = _width(np.maximum.reduceat(gaps, starts)), _width(blocks["most"])
    record = blocks["gap_bytes"].astype(np.int64) + blocks["count_bytes"]
    blocks["start"] = np.cumsum(record * blocks["size"]) - record * blocks["size"]
    whole = np.stack((gaps, counts), 1).astype("<u4").view(np.uint8)  # four bytes of each, lowest first
    place = np.arange(4)
    needed = np.hstack((place < blocks["gap_bytes"][:, None], place < blocks["count_bytes"][:, None]))
    return terms[begins], sizes.astype(np.int32), blocks, whole[np.repeat(needed, blocks["size"], 0)]


def unpacked(blocks: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents and term counts of some blocks."""
    sizes = blocks["size"]
    ends = np.cumsum(sizes)
    within = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - sizes, sizes)
    gap_bytes, count_bytes = np.repeat(blocks["gap_bytes"], sizes), np.repeat(blocks["count_bytes"], sizes)
    at = np.repeat(blocks["start"], sizes) + within * (gap_bytes.astype(np.int64) + count_bytes)

    def read(at: np.ndarray, width: np.ndarray) -> np.ndarray:
        values = data[at].astype(np.int64)
        for byte in range(1, int(width.max(initial=0))):
            more = width > byte
            values[more] |= data[at[more] + byte].astype(np.int64) << 8 * byte
        return values

    steps = np.cumsum(read(at, gap_bytes))
    before = steps[ends - sizes]  # a block's first gap is 0
    return steps - np.repeat(before - blocks["first"], sizes), read(at + gap_bytes, count_bytes)


def _segments(batches: Iterator[pa.RecordBatch], wanted: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    ids, lengths, postings, held = [], [], [], 0

    def segment() -> pa.RecordBatch:
        docs, terms, counts = map(np.concatenate, zip(*postings))
        order = np.argsort(terms, kind="stable")
        sizes = np.concatenate(lengths)
        names, numbers, blocks, data = packed(terms[order], docs[order], counts[order], sizes)
        one = lambda values, kind: pa.array([values], pa.list_(kind))
        return pa.RecordBatch.from_arrays([
            one(np.concatenate(ids), pa.int64()), one(sizes, pa.int32()), one(names.view(np.int64), pa.int64()),
            one(numbers, pa.int32()), pa.array([blocks.tobytes()]), pa.array([data.tobytes()]),
        ], ["doc_ids", "lengths", "terms", "counts", "blocks", "data"])

    for batch in batches:
        names = batch.column("doc_id").to_numpy()
        for block in word_blocks(batch.column("text"), TERM_BYTES):
            terms, doc = block.hashes, np.repeat(np.arange(len(block.counts)), block.counts)
            if wanted is not None:
                chosen = wanted[np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)] == terms
                terms, doc = terms[chosen], doc[chosen]
            order = np.lexsort((terms, doc))
            terms, doc = terms[order], doc[order]
            begins = np.flatnonzero(np.append(True, (terms[1:] != terms[:-1]) | (doc[1:] != doc[:-1]))[:len(terms)])
            before = sum(map(len, ids))
            postings.append((before + doc[begins], terms[begins], np.diff(np.append(begins, len(terms)))))
            ids.append(names[block.first:block.first + len(block.counts)])
            lengths.append(block.counts)
            held += len(begins)
            if held >= SEGMENT_POSTINGS or before >= SEGMENT_DOCS:
                yield segment()
                ids, lengths, postings, held = [], [], [], 0
    if ids:
        yield segment()


def write_index(docs: DataFrame, path: str, wanted: np.ndarray | None = None) -> None:
    """Index ``doc_id, text`` below ``path``: all terms, or only those with the given ascending hashes."""
    docs.filter("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(
        lambda batches: _segments(batches, wanted), _SEGMENT
    ).write.parquet(path)


class Corpus(NamedTuple):
    """What scores need to know of all documents."""

    documents: int  # with a term at least
    terms: int  # with repeats

    def impact(self, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A term's share in a document's score, by its count there and the document's terms."""
        size = 25 + (75 * lengths.astype(np.int64) * self.documents) // self.terms
        return (1_000_000_000 * counts.astype(np.int64)) // (1000 * counts.astype(np.int64) + 8 * size)


class Postings(NamedTuple):
    """One term's list in a segment, for one query."""

    weight: int
    blocks: np.ndarray
    bounds: np.ndarray  # the highest score within each block


class Segment:
    def __init__(self, row: dict, corpus: Corpus):
        self.corpus = corpus
        self.doc_ids, self.lengths, self.terms, counts = (
            row[name].values.to_numpy() for name in ("doc_ids", "lengths", "terms", "counts")
        )
        self.terms = self.terms.view(np.uint64)
        self.blocks = np.frombuffer(row["blocks"].as_buffer(), _BLOCKS)
        self.data = np.frombuffer(row["data"].as_buffer(), np.uint8)
        self.ends = np.cumsum(-(-counts // BLOCK))
        self.bounds = corpus.impact(self.blocks["most"], self.blocks["shortest"])

    def _lists(self, terms: np.ndarray, weights: np.ndarray) -> list[Postings]:
        """The query's lists, lowest bound first."""
        found = []
        for term, weight in zip(terms, weights.tolist()):
            at = int(np.searchsorted(self.terms, term))
            if weight > 0 and at < len(self.terms) and self.terms[at] == term:
                blocks = slice(self.ends[at - 1] if at else 0, self.ends[at])
                found.append(Postings(weight, self.blocks[blocks], self.bounds[blocks] * weight))
        return sorted(found, key=lambda postings: postings.bounds.max())

    def _scores(self, postings: Postings, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        docs, counts = unpacked(blocks, self.data)
        return docs, postings.weight * self.corpus.impact(counts, self.lengths[docs])

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents, more where scores are equal."""
        lists = self._lists(terms, weights)
        below = np.cumsum([0, *(postings.bounds.max() for postings in lists)])  # what the lists up to each can add
        scores, least = np.zeros(len(self.doc_ids), np.int64), 1
        kth = lambda values: int(np.partition(values, len(values) - k)[len(values) - k]) if len(values) >= k else 0
        while lists and below[len(lists)] >= least:
            postings = lists.pop()
            docs, added = self._scores(postings, postings.blocks)
            scores[docs] += added
            least = max(least, kth(scores))
        found = np.flatnonzero(scores)
        while lists:
            postings = lists.pop()
            found = found[scores[found] + below[len(lists) + 1] >= least]
            block = np.searchsorted(postings.blocks["last"], found)
            bounds = np.append(postings.bounds, 0)[block]
            open_ = (bounds > 0) & (scores[found] + bounds + below[len(lists)] >= least)
            chosen = np.unique(block[open_])
            if len(chosen):
                docs, added = self._scores(postings, postings.blocks[chosen])
                inside = np.isin(docs, found[open_], assume_unique=True)
                scores[docs[inside]] += added[inside]
                least = max(least, kth(scores[found]))
        found = found[scores[found] >= least]
        return self.doc_ids[found], scores[found]


def _query_terms(queries: DataFrame) -> DataFrame:
    """``item_id, text_key, term, times`` for every distinct term of every query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column("text"), TERM_BYTES):
                rows = pa.array(block.first + np.repeat(np.arange(len(block.counts)), block.counts))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item_id").take(rows), batch.column("text_key").take(rows), pa.array(block.hashes.view(np.int64))],
                    ["item_id", "text_key", "term"],
                )

    texts = queries.select("item_id", "text", F.xxhash64("text").alias("text_key")).dropDuplicates(["item_id", "text_key"])
    return texts.mapInArrow(split, "item_id long, text_key long, term long").groupBy("item_id", "text_key", "term").agg(
        F.count("*").alias("times")
    )


def search(spark: SparkSession, path: str, queries: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents of the index for each query.

    ``queries`` has ``item_id`` and ``text``.
    """
    segments = spark.read.schema(_SEGMENT).parquet(path)
    numbers = segments.select(
        F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + (x > 0).cast("long")).alias("documents"),
        F.aggregate("lengths", F.lit(0).cast("long"), lambda n, x: n + x).alias("terms"),
    )
    corpus = Corpus(*(x or 0 for x in numbers.agg(F.sum("documents"), F.sum("terms")).first()))
    terms = _query_terms(queries)
    # Only numbers leave the segments here, first added up within each task.
    frequencies = segments.select(F.explode(F.arrays_zip("terms", "counts")).alias("x")).groupBy(
        F.col("x.terms").alias("term")
    ).agg(F.sum("x.counts").alias("holders"))
    weight = F.floor(1000 * F.log((2 * F.lit(corpus.documents) + 2) / (2 * F.col("holders") + 1)))
    asked = terms.join(frequencies, "term").groupBy("item_id", "text_key").agg(
        F.collect_list(F.struct("term", (F.col("times") * weight).alias("weight"))).alias("terms")
    )

    def best(batches: Iterator[pa.RecordBatch], wanted: list) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = Segment({name: batch.column(name)[row] for name in batch.schema.names}, corpus)
                for item_id, text_key, hashes, weights in wanted:
                    docs, scores = segment.best(hashes, weights, k)
                    yield pa.RecordBatch.from_arrays([
                        pa.array([item_id] * len(docs), pa.int64()), pa.array([text_key] * len(docs), pa.int64()),
                        pa.array(docs), pa.array(scores),
                    ], ["item_id", "text_key", "doc_id", "score"])

    schema = "item_id long, text_key long, doc_id long, score long"
    found = spark.createDataFrame([], schema)
    for group in batched(asked.toLocalIterator(), QUERIES_AT_ONCE):
        wanted = [
            (row["item_id"], row["text_key"], np.array([x["term"] for x in row["terms"]], np.int64).view(np.uint64),
             np.array([x["weight"] for x in row["terms"]], np.int64))
            for row in group
        ]
        found = found.unionByName(segments.mapInArrow(lambda batches, wanted=wanted: best(batches, wanted), schema))
    order = Window.partitionBy("item_id", "text_key").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score"
    )


def wanted_terms(queries: DataFrame) -> np.ndarray | None:
    """The ascending hashes of all terms of the queries, or none if they are too many to send to every task."""
    terms = _query_terms(queries).select("term").distinct().limit(WANTED_TERMS + 1).toArrow()["term"].to_numpy()
    return np.sort(terms.view(np.uint64)) if 0 < len(terms) <= WANTED_TERMS else None


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for every item of ``benchmark``."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    path = fresh_subdir(spark, "lexical-index")
    write_index(documents(spark, folder), path, wanted_terms(items))
    return search(spark, path, items)
