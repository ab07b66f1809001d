"""Token ids of documents in wavelet-matrix shards.

A wavelet matrix keeps a sequence of ids as one bit-plane per binary digit.  The
highest digits come first; before the next plane the sequence is regrouped, zeros
before ones, in stable order.  With the number of ones before each block of bits,
a shard answers from its compressed form which id stands at a place, how often an
id occurs before it, and where its n-th occurrence is.

Shards are rows of a Parquet table, so Spark's committed writes protect them and any
store that Spark reads can hold them.  Documents lie in ascending order of id (then
text); a shard holds whole documents, about a million ids.  Null texts are empty, and
every document ends in an end id, so none is without ids.
"""

from __future__ import annotations

import os
import re
import string
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from footfall.config import fresh_subdir
from footfall.llm.tables import documents, range_cuts, range_number

END_ID = 1
SHARD_IDS = 1 << 20
RANGES = 400
# Words whose ids one worker remembers, some 160 bytes each.
REMEMBERED = 1_000_000
# Bytes of text encoded at once: the more, the fewer different words there are to look up.
TOGETHER = 16 << 20
# New words are encoded in runs of this many, with a mark between them that is one token.
RUN = 1000
MARK = "\x01"
# Words of small letters that show how a tokenizer treats them.
PROBES = ["a", "the", string.ascii_lowercase, string.ascii_lowercase[::-1], "don", "xylographically", "été", "straße", "ñandú", "łódź"]
# Letters up to here have one lower case and never join with what follows.
_BEYOND_LATIN = re.compile("[\u0250-\U0010ffff]")
# The bytes of letters, as byte-level models spell them.
_BYTE_LEVEL = ByteLevel(add_prefix_space=False, use_regex=False)
_BYTE_LETTERS = {at: _BYTE_LEVEL.pre_tokenize_str(chr(at))[0][0] for at in range(0x80, 0x250)}
# Those beyond, and the one letter before them whose lower case is two characters.
_NOT_LATIN = "[\u0130\u0250-\U0010ffff]"
_HEADER = struct.Struct("<4sIQ")
_BLOCK = 512


class WaveletMatrix:
    """A sequence of ids in succinct form."""

    def __init__(self, length: int, planes: list[np.ndarray]):
        self.length, self.planes = length, planes  # planes: packed bits, highest digit first
        self.zeros, self.ranks = [], []
        for plane in planes:
            ones = np.bitwise_count(np.pad(plane, (0, -len(plane) % (_BLOCK // 8)))).reshape(-1, _BLOCK // 8).sum(1)
            self.ranks.append(np.concatenate(([0], np.cumsum(ones))))
            self.zeros.append(length - int(self.ranks[-1][-1]))

    @classmethod
    def of(cls, ids: np.ndarray, digits: int) -> WaveletMatrix:
        planes = []
        for digit in reversed(range(digits)):
            ones = (ids >> digit & 1).astype(bool)
            planes.append(np.packbits(ones))
            # By places, as choosing by a mask takes twice as long.
            ids = np.concatenate((ids.take(np.flatnonzero(~ones)), ids.take(np.flatnonzero(ones))))
        return cls(len(ids), planes)

    def to_bytes(self) -> bytes:
        return _HEADER.pack(b"WMX1", len(self.planes), self.length) + b"".join(p.tobytes() for p in self.planes)

    @classmethod
    def from_bytes(cls, data: bytes) -> WaveletMatrix:
        magic, digits, length = _HEADER.unpack_from(data)
        if magic != b"WMX1":
            raise ValueError("not a wavelet matrix")
        planes = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        return cls(length, list(planes.reshape(digits, -1)) if length else [planes] * digits)

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        block = end // _BLOCK
        rest = np.unpackbits(self.planes[level][block * _BLOCK // 8:(end + 7) // 8], count=end - block * _BLOCK)
        return int(self.ranks[level][block]) + int(rest.sum())

    def __getitem__(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.length:
            raise IndexError(place)
        found = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[place >> 3]) >> (7 - (place & 7)) & 1
            ones = self._ones(level, place)
            place = self.zeros[level] + ones if bit else place - ones
            found = found << 1 | bit
        return found

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of an id before ``end`` lie after the last plane."""
        start = 0
        for level in range(len(self.planes)):
            ones = self._ones(level, start), self._ones(level, end)
            if token >> (len(self.planes) - 1 - level) & 1:
                start, end = (self.zeros[level] + x for x in ones)
            else:
                start, end = start - ones[0], end - ones[1]
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """Occurrences of an id before a place, or in all."""
        if token >> len(self.planes):
            return 0
        start, end = self._range(token, self.length if end is None else end)
        return end - start

    def find(self, token: int, number: int) -> int:
        """The place of an id's occurrence ``number``, from 0."""
        if not 0 <= number < self.count(token):
            raise IndexError(number)
        place = self._range(token, self.length)[0] + number
        for level in reversed(range(len(self.planes))):
            bit = token >> (len(self.planes) - 1 - level) & 1
            bits = np.unpackbits(self.planes[level], count=self.length)
            place = int(np.flatnonzero(bits == bit)[place - (self.zeros[level] if bit else 0)])
        return place

    def ids(self) -> np.ndarray:
        """The whole sequence, by undoing one regrouping after the other."""
        out = np.zeros(self.length, np.uint32 if len(self.planes) > 16 else np.uint16)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            ones = np.unpackbits(plane, count=self.length).view(bool)
            before = np.empty_like(out)
            before[np.flatnonzero(~ones)] = out[:zeros]
            before[np.flatnonzero(ones)] = out[zeros:] | out.dtype.type(1 << digit)
            out = before
        return out


class WordTokenizer:
    """Ids of whole texts for a tokenizer that drops white space and never crosses it.

    If it also ignores the case of A to Z and parts letters from punctuation, words that
    differ in these alone are encoded once.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.digits = (self.tokenizer.get_vocab_size(with_added_tokens=True) - 1).bit_length()
        self.dtype = np.dtype(np.uint16 if self.digits <= 16 else np.uint32)
        self.known: dict[str, bytes] = {}
        self.mark = self._ids([MARK])[0]
        if len(self.mark) != 1:
            raise ValueError(f"the vocabulary has no single token for {MARK!r}")
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        whole, letters, rest = self._ids(["The,", "the", ","])
        # No added token may lie in letters, or in letters and the punctuation behind them.
        self.parted = whole.tolist() == [*letters, *rest] and not any(x.rstrip(string.punctuation).isalpha() for x in added)
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.last = np.zeros(1 << self.digits, bool)  # whether an id ends a word
        self.last[[at for token, at in self.tokenizer.get_vocab().items() if suffix and token.endswith(suffix)]] = True
        # Whether words of small letters reach the model whole, so that it can be asked without the steps before.
        ids = self._model_ids(PROBES)
        self.plain = self.last[ids].sum() == len(PROBES) and ids.tolist() == np.concatenate(self._ids(PROBES)).tolist()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        codes = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(code.ids, self.dtype) for code in codes]

    def _model_ids(self, words: list[str]) -> np.ndarray:
        """The ids of words of small letters one after the other, straight from the model."""
        tokenize = self.tokenizer.model.tokenize
        spelt = [word if word.isascii() else word.translate(_BYTE_LETTERS) for word in words]
        return np.array([token.id for word in spelt for token in tokenize(word)], self.dtype)

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """The ids of different words, of which those alike but for case and punctuation are encoded once."""
        if not self.parted:
            return self._remembered(words)
        letters = pc.ascii_rtrim(words, characters=string.punctuation)
        # Other words stay whole, as parting them or their case could change their ids.
        parted = pc.and_not(pc.utf8_is_alpha(letters), pc.match_substring_regex(letters, _NOT_LATIN))
        _, ends, data = words.buffers()
        ends = np.frombuffer(ends, np.int64)[words.offset:][:len(words) + 1]
        sizes = pc.binary_length(pc.if_else(parted, letters, words)).to_numpy()
        # Every word becomes two values, its letters and the punctuation behind them.
        cuts = np.append(np.column_stack((ends[:-1], ends[:-1] + sizes)), ends[-1])
        parts = pa.Array.from_buffers(pa.large_string(), 2 * len(words), [None, pa.py_buffer(cuts), data])
        parts = pc.if_else(pa.array(np.repeat(parted.to_numpy(zero_copy_only=False), 2)), pc.utf8_lower(parts), parts)
        return _joined(_for_each(parts, self._remembered), np.arange(0, 2 * len(words) + 1, 2))

    def _remembered(self, words: pa.Array) -> pa.Array:
        """The ids of different words, encoded unless they are remembered."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        words = words.to_numpy(zero_copy_only=False).tolist()
        self._encode_words(set(words).difference(self.known))
        return pa.array(list(map(self.known.__getitem__, words)), pa.large_binary())

    def _encode_words(self, words: set[str]) -> None:
        if self.plain:
            letters = [word for word in words if word.isalpha() and word.islower() and not _BEYOND_LATIN.search(word)]
            ids = self._model_ids(letters)
            self._remember(letters, ids, np.flatnonzero(self.last[ids]) + 1)
            words = words.difference(letters)
        marked = [word for word in words if MARK in word]
        self.known.update((word, ids.tobytes()) for word, ids in zip(marked, self._ids(marked)))
        plain = list(words.difference(marked))
        runs = [plain[at:at + RUN] for at in range(0, len(plain), RUN)]
        for run, ids in zip(runs, self._ids([f" {MARK} ".join(run) for run in runs])):
            marks = ids == self.mark
            ends = np.append(np.flatnonzero(marks), len(ids)) - np.arange(len(run))
            self._remember(run, ids[~marks], ends)

    def _remember(self, words: list[str], ids: np.ndarray, ends: np.ndarray) -> None:
        """Keep the ids of each word, which end at ``ends``."""
        data, cuts = ids.tobytes(), pairwise([0, *(ends * ids.itemsize).tolist()])
        self.known.update((word, data[a:b]) for word, (a, b) in zip(words, cuts, strict=True))

    def encode(self, texts: pa.Array | list[str]) -> list[bytes]:
        """The ids of each text as packed integers."""
        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        return _joined(_for_each(words.values, self._word_ids), words.offsets.to_numpy()).to_pylist()


def _for_each(values: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """What ``encode`` gives for each value; it gets every different value once."""
    places = values.dictionary_encode()
    return encode(places.dictionary).take(places.indices)


def _joined(values: pa.Array, cuts: np.ndarray) -> pa.Array:
    """The values from each of ``cuts`` to the next, joined into one."""
    _, ends, data = values.buffers()
    ends = np.frombuffer(ends, np.int64)[cuts]
    return pa.Array.from_buffers(values.type, len(cuts) - 1, [None, pa.py_buffer(ends), data or pa.py_buffer(b"")])


@lru_cache(maxsize=2)
def tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker and file."""
    # Spark runs a task on every core, so threads of the tokenizer would only compete.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokenizer(path)


def _shards(batches: Iterator[pa.RecordBatch], digits: int, dtype: np.dtype) -> Iterator[pa.RecordBatch]:
    """Close a shard once it is full, or when the id range ends."""
    ids, names, lengths, total, current, number = [], [], [], 0, None, 0

    def shard() -> pa.RecordBatch:
        data = WaveletMatrix.of(np.frombuffer(b"".join(ids), dtype), digits).to_bytes()
        return pa.RecordBatch.from_arrays([
            pa.array([current], pa.int32()), pa.array([number], pa.int32()),
            pa.array([total], pa.int64()), pa.array([names], pa.list_(pa.int64())),
            pa.array([lengths], pa.list_(pa.int64())), pa.array([data], pa.binary()),
        ], ["range", "shard", "n_ids", "doc_ids", "lengths", "data"])

    for batch in batches:
        for in_range, doc_id, data in zip(*(batch.column(c).to_pylist() for c in ("range", "doc_id", "ids"))):
            if names and (in_range != current or total >= SHARD_IDS):
                yield shard()
                number = number + 1 if in_range == current else 0
                ids, names, lengths, total = [], [], [], 0
            current = in_range
            ids.append(data)
            names.append(doc_id)
            lengths.append(len(data) // dtype.itemsize)
            total += lengths[-1]
    if names:
        yield shard()


def write_shards(docs: DataFrame, vocabulary: str, path: str) -> None:
    """Encode ``docs`` (``doc_id, text``) and write their shards below ``path``."""
    digits, dtype = tokenizer(vocabulary).digits, tokenizer(vocabulary).dtype
    end = np.array([END_ID], dtype).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, TOGETHER * batch.num_rows // (batch.column("text").nbytes + 1))
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                ids = tokenizer(vocabulary).encode(part.column("text").fill_null(""))
                yield pa.RecordBatch.from_arrays([
                    part.column("range"), part.column("doc_id"), part.column("text_key"),
                    pa.array([x + end for x in ids], pa.binary()),
                ], ["range", "doc_id", "text_key", "ids"])

    docs = docs.select(
        range_number("doc_id", range_cuts(docs, "doc_id", RANGES)).alias("range"), "doc_id",
        F.xxhash64("text").alias("text_key"), "text",
    )
    (
        docs.mapInArrow(encode, "range int, doc_id long, text_key long, ids binary")
        .repartition("range").sortWithinPartitions("range", "doc_id", "text_key")
        .mapInArrow(
            lambda batches: _shards(batches, digits, dtype),
            "range int, shard int, n_ids long, doc_ids array<long>, lengths array<long>, data binary",
        )
        .write.option("compression", "zstd").parquet(path)
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the shards below ``path``.

    ``start`` counts the ids of all documents before, ``ids_crc32`` covers the ids
    as little-endian 32-bit integers.
    """
    shards = spark.read.parquet(path)
    sizes = shards.select("range", "shard", "n_ids")
    # A few hundred ranges are summed in one place, the shards of a range each in their own.
    ranges = sizes.groupBy("range").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("range")) - F.col("n")
    inside = F.sum("n_ids").over(Window.partitionBy("range").orderBy("shard")) - F.col("n_ids")
    starts = sizes.withColumn("inside", inside).join(ranges.select("range", before.alias("before")), "range")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = WaveletMatrix.from_bytes(row["data"]).ids().astype("<u4")
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["range"]] * len(ends), pa.int32()), pa.array([row["shard"]] * len(ends), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()), pa.array(begins), pa.array(row["lengths"], pa.int64()),
                    pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)], pa.int64()),
                ], ["range", "shard", "doc_id", "begin", "n_tokens", "ids_crc32"])

    rows = shards.select("range", "shard", "doc_ids", "lengths", "data").mapInArrow(
        decode, "range int, shard int, doc_id long, begin long, n_tokens long, ids_crc32 long"
    )
    start = (F.col("before") + F.col("inside") + F.col("begin")).alias("start")
    return rows.join(starts, ["range", "shard"]).select("doc_id", start, "n_tokens", "ids_crc32")


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to shards, and read their places and checksums back."""
    path = fresh_subdir(spark, "token-ids")
    write_shards(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return read_documents(spark, path)
