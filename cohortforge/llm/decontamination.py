"""Finding benchmark items that leaked into training texts, word for word or edited.

An item and a text are aligned by Smith-Waterman over their words (match +1, mismatch and gap -1); the score is that of
the best local alignment over the item's number of words. An alignment must also score ``LEAST_WORDS`` at least, so
that two or three common words in a row are no leak of a short item. For the same reason ``LEAST_CONTENT`` of the item's words
other than the commonest ones of its language must stand in the aligned stretch: "is one of the most" alone says nothing about where it is from.

Only places where such an alignment can be are aligned, and none of them is left out: an alignment of score ``s`` has at
most one run of matches more than it has edits, so ``s - 1`` pairs of neighbouring words at least are the same in both,
and with an item of ``n`` words it spans ``2 * n - s`` words of the text at most. Where a text has fewer of the item's pairs
that close together, the item isn't there. And whichever ``s - 2`` of its pairs are left out, one of the others stands in every
match: so the commonest are left out at first, and only around the rest are all pairs counted. What is found in a text therefore
doesn't depend on the other texts.

The items are taken in blocks of at most ``BLOCK_CHARS`` characters, each sent along with the tasks, so texts are
never shuffled and any number of items can be tested. Words are compared in lower case.

Rows: null or empty texts match nothing, neither do items of fewer than ``LEAST_WORDS`` words. Equal items each match.
Other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .html_text import COMMON_WORDS
from .arrow_text import BYTE_BASE, WORD_BASE, RollingHash, Words, ship_by_value, text_slices, windows

LEAST_WORDS = 4
LEAST_SCORE = 0.4
LEAST_CONTENT = 0.5
BLOCK_CHARS = 4_000_000
PAIRS_AT_ONCE = 2_000_000
"""Pairs of words shared by a slice of texts and some items that are held at once, which bounds a task's memory."""


def _blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[int | None, str]]]:
    block, chars = [], 0
    for item, text in items.select(F.col(id_col).cast("long"), text_col).where(F.col(text_col).isNotNull()).toLocalIterator():
        if block and chars + len(text) > BLOCK_CHARS:
            yield block
            block, chars = [], 0
        block.append((item, text))
        chars += len(text)
    if block:
        yield block


def _lookup(sorted_values: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of those ``values`` that are among ``sorted_values``, and where they stand there."""
    # A table over the lowest 16 bits sorts out nearly all other values at once.
    maybe = np.zeros(1 << 16, dtype=bool)
    maybe[sorted_values & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(maybe[values & np.uint64(0xFFFF)])
    place = np.minimum(np.searchsorted(sorted_values, values[at]), len(sorted_values) - 1)
    hit = sorted_values[place] == values[at]
    return at[hit], place[hit]


def _ranges(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``begin : begin + count``, one range after the other."""
    return np.repeat(begin - np.cumsum(count) + count, count) + np.arange(count.sum())


def smith_waterman(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Score of the best local alignment of two word sequences, and the end of its words in ``text``; the first of equals."""
    steps = np.arange(len(text) + 1)
    above, best, best_end = np.zeros(len(text) + 1, dtype=np.int64), 0, 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(above[:-1] + np.where(text == word, 1, -1), above[1:] - 1)
        row = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        at = int(row.argmax())
        if row[at] > best:
            best, best_end = int(row[at]), at
        above = row
    return best, best_end


class _Items:
    """Items of ``LEAST_WORDS`` words or more, and the distinct pairs of neighbouring words of each."""

    def __init__(self, block: list[tuple[int | None, str]], least_score: float):
        words = Words(pc.utf8_lower(pa.array([x for _, x in block], pa.large_string())), RollingHash(BYTE_BASE))
        long_enough = np.flatnonzero(np.diff(words.first) >= LEAST_WORDS)
        self.ids = [block[i][0] for i in long_enough]
        self.words = [words.hash[words.first[i] : words.first[i + 1]] for i in long_enough]
        self.length = np.diff(words.first)[long_enough]
        common = Words(pa.array([" ".join(sorted(COMMON_WORDS))], pa.large_string()), RollingHash(BYTE_BASE)).hash
        self.content = [np.setdiff1d(w, common) for w in self.words]
        self.least = np.maximum(np.ceil(least_score * self.length - 1e-9).astype(np.int64), LEAST_WORDS)
        self.span = np.maximum(2 * self.length - self.least, 0)
        at, owner = windows(np.concatenate(([0], np.cumsum(self.length))), 2)
        joined = np.concatenate([*self.words, np.empty(0, dtype=np.uint64)])
        self.pairs, pair = np.unique(RollingHash(WORD_BASE).spans(joined, at, at + 2), return_inverse=True)
        own, self.times = np.unique(owner * len(self.pairs) + pair, return_counts=True)
        self.owner, self.pair = np.divmod(own, len(self.pairs))

    def holds_content(self, which: int, text: np.ndarray) -> bool:
        """Whether enough of an item's own words stand in a stretch of text."""
        content = self.content[which]
        return np.isin(content, text).sum() >= LEAST_CONTENT * len(content)

    def _rare(self, often: np.ndarray, edge: np.ndarray) -> np.ndarray:
        """Which pairs of each item to look for at first: all but the commonest, of which no match can consist."""
        order = np.lexsort((-often[self.pair], self.owner))
        upto = np.cumsum(self.times[order])
        before = np.concatenate(([0], upto))[edge[self.owner[order]]]
        rare = np.empty(len(order), dtype=bool)
        rare[order] = upto - before > self.least[self.owner[order]] - 2
        return rare

    def places(self, words: Words, pair_hash: np.ndarray, at: np.ndarray, text: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Text, item, and the first and last word of every stretch where the item may stand. ``pair_hash`` belongs to
        the pairs of words that start at ``at`` in ``text``."""
        hit, pair = _lookup(self.pairs, pair_hash)
        order = np.argsort(pair, kind="stable")
        hit, pair = hit[order], pair[order]
        often = np.bincount(pair, minlength=len(self.pairs))
        begin = np.cumsum(often) - often
        # Texts stand further apart than two spans, and so do items.
        apart = 2 * int(self.span.max()) + 1
        text_at = words.first + np.arange(len(words.first)) * apart
        total = int(text_at[-1]) + apart
        hit_at = at[hit] + text[hit] * apart
        placed = pair * total + hit_at
        edge = np.searchsorted(self.owner, np.arange(len(self.ids) + 1))
        rare = self._rare(often, edge)
        upto = np.concatenate(([0], np.cumsum(np.where(rare, often[self.pair], 0))))[edge]
        start = end = 0
        while end < len(self.ids):
            # All pairs of an item together; each is at most once at a word of the texts.
            start, end = end, max(end + 1, int(np.searchsorted(upto, upto[end] + PAIRS_AT_ONCE, "right")) - 1)
            some = edge[start] + np.flatnonzero(rare[edge[start] : edge[end]])
            place = np.sort(np.repeat(self.owner[some], often[self.pair[some]]) * total + hit_at[_ranges(begin[self.pair[some]], often[self.pair[some]])])
            if not len(place):
                continue
            # Around these, all pairs of the item.
            item = place // total
            new = np.flatnonzero(np.diff(place, prepend=-total) > 2 * self.span[item])
            item, low = item[new], place[new]
            high = place[np.append(new[1:], len(place)) - 1]
            pairs = edge[item + 1] - edge[item]
            own = self.pair[_ranges(edge[item], pairs)] * total
            reach = self.span[item]
            low, high = np.maximum(low - item * total - reach, 0), high - item * total + reach
            first = np.searchsorted(placed, own + np.repeat(low, pairs))
            count = np.searchsorted(placed, own + np.repeat(high, pairs), "right") - first
            place = np.sort(np.repeat(np.repeat(item, pairs), count) * total + hit_at[_ranges(first, count)])
            item = place // total
            full = np.arange(len(place)) + self.least[item] - 2
            inside = full < len(place)
            first = np.flatnonzero(inside)[place[full[inside]] - place[inside] <= self.span[item[inside]] - 2]
            item, place = item[first], place[first]
            # Stretches that overlap are aligned as one.
            new = np.flatnonzero(np.diff(place, prepend=-total) > 2 * self.span[item])
            for a, b in zip(new, np.append(new[1:], len(place)) - 1):
                which = int(item[a])
                low, high, span = int(place[a]) - which * total, int(place[b]) - which * total, int(self.span[which])
                doc = int(np.searchsorted(text_at, low, "right")) - 1
                yield doc, which, max(int(words.first[doc]), low - doc * apart - span), min(int(words.first[doc + 1]), high - doc * apart + span)


def _matches(items: _Items, into: str):
    span_type = pa.list_(pa.struct([("item_id", pa.int64()), ("score", pa.float64()), ("end_word", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        over_bytes, over_words = RollingHash(BYTE_BASE), RollingHash(WORD_BASE)
        for part in text_slices(batches, "__text"):
            words = Words(pc.utf8_lower(part.column("__text")), over_bytes)
            at, text = windows(words.first, 2)
            found: dict[int, dict[int, tuple[int, int]]] = {}
            for doc, which, a, b in items.places(words, over_words.spans(words.hash, at, at + 2), at, text) if len(at) else ():
                score, end = smith_waterman(items.words[which], words.hash[a:b])
                own = found.setdefault(doc, {})
                begin = max(a, a + end - int(items.span[which]))
                if score >= items.least[which] and score > own.get(which, (0, 0))[0] and items.holds_content(which, words.hash[begin : a + end]):
                    own[which] = score, a + end - int(words.first[doc])
            result = [[{"item_id": items.ids[w], "score": s / len(items.words[w]), "end_word": e} for w, (s, e) in sorted(found.get(d, {}).items())] for d in range(part.num_rows)]
            names = part.schema.names
            before = part.column(names.index(into)).to_pylist()
            yield part.set_column(names.index(into), into, pa.array([x + y for x, y in zip(before, result)], span_type))

    return run


def benchmark_matches(
    docs: DataFrame,
    items: DataFrame,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    least_score: float = LEAST_SCORE,
    into: str = "matches",
) -> DataFrame:
    """``docs`` with an array column ``into`` of the items found in each text: ``item_id``, ``score`` (0 to 1) and
    ``end_word``, the number of words of the text up to the end of the best alignment, the first if several are equal."""
    nothing = F.array().cast("array<struct<item_id:long,score:double,end_word:int>>")
    out = docs.withColumnRenamed(text_col, "__text").withColumn(into, nothing)
    for block in _blocks(items, item_id_col, item_text_col):
        own = _Items(block, least_score)
        if own.ids:
            out = out.mapInArrow(_matches(own, into), out.schema)
    return out.withColumnRenamed("__text", text_col)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document and benchmark item found in it, with the alignment's score."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = benchmark_matches(docs, read_table(spark, source_dir, "benchmark"))
    return found.select("doc_id", F.inline("matches"))


ship_by_value(__name__)
