"""Byte-level BPE encoding by speculation, and decoding.

A text is split into pieces, and each new piece is tokenized once per batch:

1. *Speculate*: take the longest vocabulary entry at every position.
2. *Verify*: such a proposal is the true encoding exactly if each adjacent pair of
   its tokens is what the pair's own bytes encode to.  The pairs of all new pieces are
   packed into one array and checked together; a pair is judged once and remembered.
3. Only pieces with an incompatible pair go through exact merging.

Encodings equal those of the ``tokenizers`` library for the same file, special
tokens in a text included.  A null text is empty and has no tokens.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.tables import documents

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# Pieces and pairs remembered within a task, some 400 bytes each; beyond that it starts afresh.
REMEMBERED = 200_000
# Texts encoded at once.
TOGETHER = 200
# Up to this many new pieces are tokenized one by one, which is faster than with arrays.
FEW = 50
# Pieces of up to this many bytes are merged by looking through all their pairs.
SHORT = 64
_NO_MERGE = 1 << 62


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class SpeculativeBpe:
    """Encoder and decoder for one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        as_bytes = lambda entry: bytes(letters[c] for c in entry)
        vocab = {as_bytes(entry): number for entry, number in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.values = dict(map(reversed, vocab.items())) | {i: t.encode() for t, i in self.special.items()}
        # Rank and result of a merge in one integer, so that the smallest is the earliest merge.
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            one, other = map(as_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self.merges[vocab[one], vocab[other]] = rank << 32 | vocab[one + other]
        self.vocab = vocab
        self.of_byte = [vocab[bytes([byte])] for byte in range(256)]
        # The longest entry that begins with each three bytes; all others have two bytes at most.
        self.longest: dict[bytes, int] = {}
        for entry in vocab:
            if len(entry) > 2:
                self.longest[entry[:3]] = max(self.longest.get(entry[:3], 0), len(entry))
        self.forget()
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def forget(self) -> None:
        """Drop what was learnt from texts, so that an idle worker holds the vocabulary alone."""
        self.known: dict[str, tuple[int, ...]] = {}
        self.compatible: dict[int, bool] = {}
        pa.default_memory_pool().release_unused()

    def merged(self, data: bytes) -> list[int]:
        """Exact encoding: apply the earliest merge, leftmost first, until none is left."""
        tokens = list(map(self.of_byte.__getitem__, data))
        return self._merged_short(tokens) if len(tokens) <= SHORT else self._merged_long(tokens)

    def _merged_short(self, tokens: list[int]) -> list[int]:
        merge = self.merges.get
        offers = [merge(pair, _NO_MERGE) for pair in zip(tokens, tokens[1:])]
        while offers and (best := min(offers)) != _NO_MERGE:
            at = offers.index(best)
            tokens[at] = best & 0xFFFFFFFF
            del tokens[at + 1], offers[at]
            if at:
                offers[at - 1] = merge((tokens[at - 1], tokens[at]), _NO_MERGE)
            if at < len(offers):
                offers[at] = merge((tokens[at], tokens[at + 1]), _NO_MERGE)
        return tokens

    def _merged_long(self, tokens: list[int]) -> list[int]:
        """The same with a queue of merges, so that time grows little faster than length."""
        after, before = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        merges, queue = self.merges, []

        def offer(left: int) -> None:
            right = after[left]
            if right < len(tokens) and (found := merges.get((tokens[left], tokens[right]))) is not None:
                queue.append((found >> 32, left, tokens[left], tokens[right], found & 0xFFFFFFFF))

        for left in range(len(tokens) - 1):
            offer(left)
        heapq.heapify(queue)
        while queue:
            _, left, one, other, both = heapq.heappop(queue)
            right = after[left]
            if tokens[left] != one or right >= len(tokens) or tokens[right] != other:
                continue  # one of the two has been merged meanwhile
            tokens[left], tokens[right], after[left] = both, -1, after[right]
            if after[right] < len(tokens):
                before[after[right]] = left
            for place in (before[left], left):
                if place >= 0:
                    start = len(queue)
                    offer(place)
                    if len(queue) > start:
                        heapq.heappush(queue, queue.pop())
        return [token for token in tokens if token >= 0]

    def proposed(self, data: bytes) -> list[int]:
        """The longest vocabulary entry at each position."""
        tokens, at, vocab, longest = [], 0, self.vocab.get, self.longest.get
        while at < len(data):
            entry = data[at:at + longest(data[at:at + 3], 2)]
            while (token := vocab(entry)) is None:
                entry = entry[:-1]
            tokens.append(token)
            at += len(entry)
        return tokens

    def _judged(self, pairs: np.ndarray) -> np.ndarray:
        """Whether each pair of tokens, packed in 64 bits, is the encoding of its own bytes."""
        different, places = np.unique(pairs, return_inverse=True)
        return np.fromiter(map(self._is_compatible, different.tolist()), bool, len(different))[places]

    def _fits(self, tokens: list[int]) -> bool:
        """Whether all adjacent pairs of a proposal are the encodings of their own bytes."""
        # A token with nothing on its right is judged alone.
        pairs = zip(tokens, tokens[1:] if len(tokens) > 1 else [-1])
        return all(self._is_compatible(left << 32 | (right + 1)) for left, right in pairs)

    def _is_compatible(self, pair: int) -> bool:
        found = self.compatible.get(pair)
        if found is None:
            tokens = [pair >> 32, *([(pair & 0xFFFFFFFF) - 1] if pair & 0xFFFFFFFF else [])]
            found = self.compatible[pair] = self.merged(b"".join(map(self.values.__getitem__, tokens))) == tokens
        return found

    def learn(self, pieces: set[str]) -> None:
        """Tokenize pieces not seen before."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        if len(self.compatible) > REMEMBERED:
            self.compatible = {}
        new = [piece for piece in pieces if piece not in self.known]
        if not new:
            return
        data = [piece.encode() for piece in new]
        tokens = [self.proposed(x) for x in data]
        if len(new) <= FEW:
            self.known.update(
                (piece, tuple(proposal if self._fits(proposal) else self.merged(x)))
                for piece, x, proposal in zip(new, data, tokens)
            )
            return
        counts = np.fromiter(map(len, tokens), np.int64, len(tokens))
        flat = np.fromiter(chain.from_iterable(tokens), np.int64, counts.sum())
        ends = np.cumsum(counts)
        right = np.append(flat[1:], -1)
        right[(ends - 1)[counts > 1]] = flat[(ends - 1)[counts > 1]]
        left = flat.copy()
        left[(ends - 1)[counts > 1]] = flat[(ends - 2)[counts > 1]]  # the last pair once more
        right[(ends - 1)[counts == 1]] = -1
        fits = np.logical_and.reduceat(self._judged(left << 32 | (right + 1)), ends - counts)
        self.known.update(
            (piece, tuple(proposal if fit else self.merged(x)))
            for piece, x, proposal, fit in zip(new, data, tokens, fits.tolist())
        )

    def pieces(self, text: str) -> list[str]:
        """The text cut where no merge can cross; special tokens are pieces of their own."""
        if self._special is None or not self._special.search(text):
            return PIECES.findall(text)
        return [
            piece for part in self._special.split(text)
            for piece in ([part] if part in self.special else PIECES.findall(part))
        ]

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text; new pieces of many texts are learnt together."""
        cut = [self.pieces(text) for text in texts]
        self.learn(set().union(*cut).difference(self.special))
        for pieces in cut:
            if self._special is not None and not self.special.keys().isdisjoint(pieces):
                yield [t for p in pieces for t in ((self.special[p],) if p in self.special else self.known[p])]
            else:
                yield list(chain.from_iterable(map(self.known.__getitem__, pieces)))

    def counts(self, texts: list[str]) -> list[int]:
        """How many tokens each text has."""
        cut = [self.pieces(text) for text in texts]
        self.learn(set().union(*cut).difference(self.special))
        one = dict.fromkeys(self.special, (0,))
        if one and any(not one.keys().isdisjoint(pieces) for pieces in cut):
            return [sum(len(one.get(p) or self.known[p]) for p in pieces) for pieces in cut]
        return [sum(map(len, map(self.known.__getitem__, pieces))) for pieces in cut]

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.values.__getitem__, ids)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(path: str) -> SpeculativeBpe:
    """One encoder per worker and file, so that its tasks read the vocabulary once."""
    return SpeculativeBpe(path)


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, decoded`` of every row: token ids, and the text they decode to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            for start in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(start, TOGETHER)
                ids = list(bpe.encode(part.column("text").fill_null("").to_pylist()))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(map(bpe.decode, ids), pa.string()),
                ], ["doc_id", "ids", "decoded"])
        bpe.forget()

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")


def encoding_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256`` of every row.

    The ids are hashed as decimal numbers joined by commas, where they arise, so
    they need not leave the worker.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        names = {number: str(number) for number in bpe.values}
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            texts = batch.column("text")
            rows = [
                (len(ids), sha(",".join(map(names.__getitem__, ids))), sha(bpe.decode(ids)))
                for start in range(0, len(texts), TOGETHER)
                for ids in bpe.encode(texts[start:start + TOGETHER].fill_null("").to_pylist())
            ]
            counts, ids, texts = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )
        bpe.forget()

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_encodings(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return encoding_digests(documents(spark, folder), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
