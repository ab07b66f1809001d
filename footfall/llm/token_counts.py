"""Token counts of documents that are edited, without encoding them anew.

A text is cut into segments where no token can cross: before white space that follows
something else.  The segments are the leaves of a tree whose inner nodes hold the
characters and tokens below them.  An edit finds its leaves by their character sums,
re-encodes only those, plus a neighbour if the edit removed the white space that
separated them, and updates the sums on the way up.

Edits are applied in order, each to the result of the one before.  Positions beyond the
text mean its end, an end before the start means an empty range, and null edits or a null
text count as none.  Counts equal those of encoding the whole edited text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from footfall.llm.bpe import TOGETHER, SpeculativeBpe, encoder

# Characters of a leaf: at least this many, then up to the next white space.
LEAF_CHARS = 256
_LEAVES = regex.compile(r"(?s).{%d,}?(?<=\P{White_Space})(?=\p{White_Space})|.+" % LEAF_CHARS)
_SPACE = regex.compile(r"\p{White_Space}")


def segments(text: str) -> list[str]:
    """The leaves of a text; an empty text has one empty leaf."""
    return _LEAVES.findall(text) or [""]


class TokenTree:
    """Segments of one text with their characters and tokens summed in a binary tree."""

    def __init__(self, leaves: list[str], counts: list[int], bpe: SpeculativeBpe):
        self.bpe, self.encoded_chars = bpe, 0
        self._build(leaves, counts)

    @classmethod
    def of_texts(cls, texts: list[str], bpe: SpeculativeBpe) -> Iterator[TokenTree]:
        """One tree per text; the leaves of all texts are encoded together."""
        cut = list(map(segments, texts))
        counts = iter(bpe.counts([leaf for leaves in cut for leaf in leaves]))
        return (cls(leaves, list(islice(counts, len(leaves))), bpe) for leaves in cut)

    def _build(self, leaves: list[str], counts: list[int]) -> None:
        self.leaves = leaves
        self.first = 1 << (len(self.leaves) - 1).bit_length()  # place of the first leaf
        self.chars, self.tokens = [0] * (2 * self.first), [0] * (2 * self.first)
        self.chars[self.first:self.first + len(leaves)] = map(len, leaves)
        self.tokens[self.first:self.first + len(leaves)] = counts
        for at in reversed(range(1, self.first)):
            self._sum(at)
        self.encoded_chars += self.chars[1]

    def _rebuild(self, text: str) -> None:
        leaves = segments(text)
        self._build(leaves, self.bpe.counts(leaves))

    def _sum(self, at: int) -> None:
        self.chars[at] = self.chars[2 * at] + self.chars[2 * at + 1]
        self.tokens[at] = self.tokens[2 * at] + self.tokens[2 * at + 1]

    @property
    def text(self) -> str:
        return "".join(self.leaves)

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def _leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds a character, and the characters before that leaf."""
        at, before = 1, 0
        while at < self.first:
            at *= 2
            if place - before >= self.chars[at]:
                before += self.chars[at]
                at += 1
        return at - self.first, before

    def edit(self, start: int, end: int, new: str) -> None:
        """Replace the characters from ``start`` to ``end`` by ``new``."""
        start = min(max(start, 0), self.chars[1])
        end = min(max(end, start), self.chars[1])
        if self.chars[1] == 0:
            self._rebuild(new)
            return
        low, before = self._leaf(min(start, self.chars[1] - 1))
        high, _ = self._leaf(max(end - 1, min(start, self.chars[1] - 1)))
        old = "".join(self.leaves[low:high + 1])
        text = old[:start - before] + new + old[end - before:]
        # Leaves stay apart only where white space follows something else.
        while low > 0 and not (text and _SPACE.match(text[0])):
            low -= 1
            text = self.leaves[low] + text
        while high + 1 < len(self.leaves) and (not text or _SPACE.match(text[-1])):
            high += 1
            text += self.leaves[high]
        if len(text) > 16 * LEAF_CHARS + 2 * len(old):
            self._rebuild("".join((*self.leaves[:low], text, *self.leaves[high + 1:])))
            return
        self.leaves[low:high + 1] = [text] + [""] * (high - low)
        self.encoded_chars += len(text)
        changed = set()
        for leaf in range(low, high + 1):
            at = leaf + self.first
            self.chars[at] = len(self.leaves[leaf])
            self.tokens[at] = self.bpe.counts([text])[0] if leaf == low else 0
            changed.add(at // 2)
        while changed and max(changed) > 0:
            for at in changed:
                self._sum(at)
            changed = {at // 2 for at in changed if at > 1}


def counted_edits(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token counts before and after the edits of each document.

    ``docs`` has ``doc_id``, ``text`` and ``edits``, an array of ``start, end, text``.
    The result has ``doc_id``, ``n_tokens``, ``edited_tokens``, ``tokens_after`` each
    edit, ``edited_chars``, and ``encoded_again``, the characters that edits re-encoded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        parts = (batch.slice(at, TOGETHER) for batch in batches for at in range(0, batch.num_rows, TOGETHER))
        for batch in parts:
            rows = []
            trees = TokenTree.of_texts(batch.column("text").fill_null("").to_pylist(), bpe)
            for tree, edits in zip(trees, batch.column("edits")):
                n_tokens, encoded, after = tree.n_tokens, tree.encoded_chars, []
                for edit in edits.as_py() or []:
                    if edit is not None:
                        tree.edit(edit["start"] or 0, edit["end"] or 0, edit["text"] or "")
                        after.append(tree.n_tokens)
                rows.append((n_tokens, tree.n_tokens, after, tree.chars[1], tree.encoded_chars - encoded))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                ["doc_id", "n_tokens", "edited_tokens", "tokens_after", "edited_chars", "encoded_again"],
            )

    return docs.select("doc_id", "text", "edits").mapInArrow(
        run, "doc_id long, n_tokens long, edited_tokens long, tokens_after array<long>, "
        "edited_chars long, encoded_again long"
    )
