"""Removing passages that occur earlier in the corpus.

A window is ``window`` consecutive words of one text. Every word covered by a window whose word sequence
also starts earlier (in a text with a smaller id, or earlier in the same text) is removed.

The windows' rolling hashes are compared where their *seed* leads them: the smallest hash among the
five-word sequences inside the window. Equal windows have equal seeds, and neighbouring windows mostly
share theirs, so one row carries a run of about eight windows through the shuffle instead of one.
Repeats inside one slice of the input are resolved before the shuffle, so a passage that a third of all
texts share sends one row per slice, not one per text. Rows of a seed are then read in order of id and
position, and a window seen before is a repeat; a task keeps only the windows of the seed it is reading.
Five words that very many texts share, each followed by words of its own, would make one seed of as many windows. Such seeds
are found first, and their windows are dealt out by their whole hashes instead. The tasks know them by the first bits of
their hashes, which takes 8 MB at most; a seed that shares these bits with one is dealt out too, which changes no result.

Rows: null or empty texts have no words and stay. A null id counts as smaller than any other. Rows with
the same id and text are one document: what is removed from one is removed from each. Texts shorter than
a window lose nothing. Other columns pass through unchanged. Ids must be whole numbers or strings of such; others raise an error.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from .arrow_text import BYTE_BASE, WORD_BASE, RollingHash, Words, ship_by_value, text_slices, windows

SEED_WORDS = 5
HASH_BYTES = 6
"""Bytes of each window's hash that are sent; windows are only compared with others of the same 64-bit seed."""

COMMON_WINDOWS = 1_000_000
"""Seeds of about this many windows and more are common. A task holds the windows of one seed, some 50 bytes each."""
MARK_BITS = 26
"""Common seeds are marked in a bitmap by this many of their first bits, in pieces of ``PIECE_BITS``."""
PIECE_BITS = 15
COUNTED_BITS = 7
"""To find common seeds, one window in ``2 ** COUNTED_BITS`` is counted. What is removed doesn't depend on it."""

_RUNS = "seed long, id long, text_key long, start int, n int, hashes binary"


def _runs_of_true(flags: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of neighbouring true flags with one owner."""
    at = np.flatnonzero(flags)
    if not len(at):
        return at, at
    cut = np.flatnonzero((np.diff(at) > 1) | (owner[at[1:]] != owner[at[:-1]]))
    return at[np.concatenate(([0], cut + 1))], at[np.concatenate((cut, [len(at) - 1]))]


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def _first_seen(keys: np.ndarray) -> np.ndarray:
    """For each key the index where it first stands."""
    _, first, inverse = np.unique(keys, return_index=True, return_inverse=True)
    return first[inverse]


def _hashed_windows(words: Words, over_words: RollingHash, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First word, text, hash and seed of every window."""
    at, text = windows(words.first, window)
    if not len(at):
        return at, text, np.empty(0, np.uint64), np.empty(0, np.uint64)
    seed_words = min(SEED_WORDS, window)
    every = np.arange(len(words.hash) - seed_words + 1)
    seed = _sliding_min(over_words.spans(words.hash, every, every + seed_words), window - seed_words + 1)[at]
    return at, text, over_words.spans(words.hash, at, at + window), seed


def _counted_seeds(window: int):
    """How many of a slice's counted windows have each seed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        over_bytes, over_words = RollingHash(BYTE_BASE), RollingHash(WORD_BASE)
        for part in text_slices(batches):
            _, _, whole, seed = _hashed_windows(Words(part.column("text"), over_bytes), over_words, window)
            own, counts = np.unique(seed[whole >> np.uint64(64 - COUNTED_BITS) == 0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(counts.astype(np.int64))], names=["seed", "n"])

    return run


def common_seeds(texts: DataFrame, window: int, least: int = COMMON_WINDOWS) -> dict[int, bytes]:
    """The bitmap of seeds that about ``least`` windows have, without its empty pieces: each piece's number and bits."""
    counts = texts.mapInArrow(_counted_seeds(window), "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    mark = F.shiftrightunsigned("seed", 64 - MARK_BITS)
    common = counts.where(F.col("n") >= least / 2**COUNTED_BITS).select(mark.alias("mark"))
    pieces = common.groupBy(F.shiftright("mark", PIECE_BITS).alias("piece")).agg(F.bitmap_construct_agg(F.col("mark") % 2**PIECE_BITS).alias("bits"))
    # At most 2 ** (MARK_BITS - PIECE_BITS) pieces of 4 KB.
    return {r.piece: bytes(r.bits) for r in pieces.collect()}


def _is_common(seed: np.ndarray, pieces: dict[int, bytes]) -> np.ndarray:
    """Which seeds have their mark in the bitmap."""
    numbers = np.array(sorted(pieces), dtype=np.int64)
    bits = np.frombuffer(b"".join(pieces[n] for n in numbers), dtype=np.uint8).reshape(len(numbers), -1)
    mark = (seed >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    piece, place = mark >> PIECE_BITS, mark % 2**PIECE_BITS
    row = np.minimum(np.searchsorted(numbers, piece), len(numbers) - 1)
    return (numbers[row] == piece) & (bits[row, place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1)


def _window_runs(window: int, common: dict[int, bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        over_bytes, over_words = RollingHash(BYTE_BASE), RollingHash(WORD_BASE)
        for part in text_slices(batches):
            ids = part.column("id").fill_null(-(1 << 63)).to_numpy(zero_copy_only=False)
            keys = part.column("text_key").to_numpy(zero_copy_only=False)
            order = np.lexsort((keys, ids))
            same = np.zeros(len(order), dtype=bool)
            same[1:] = (ids[order[1:]] == ids[order[:-1]]) & (keys[order[1:]] == keys[order[:-1]])
            order = order[~same]
            ids, keys = ids[order], keys[order]
            words = Words(part.column("text").take(pa.array(order)), over_bytes)
            at, text, whole, seed = _hashed_windows(words, over_words, window)
            if not len(at):
                continue
            if common:
                seed = np.where(_is_common(seed, common), whole, seed)
            repeated = _first_seen(whole) != np.arange(len(whole))
            offset = (at - words.first[text]).astype(np.int32)

            low, high = _runs_of_true(repeated, text)
            new = np.concatenate(([True], (seed[1:] != seed[:-1]) | (text[1:] != text[:-1]) | repeated[:-1])) & ~repeated
            begin = np.flatnonzero(new)
            counts = np.add.reduceat((~repeated).astype(np.int32), begin) if len(begin) else np.empty(0, np.int32)
            packed = whole[~repeated].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES]
            bounds = np.concatenate(([0], np.cumsum(counts))).astype(np.int32) * HASH_BYTES
            hashes = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(bounds.tobytes()), pa.py_buffer(packed.tobytes())])
            nothing = pa.nulls(len(low), pa.binary())
            rows = np.concatenate((text[begin], text[low]))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate((seed[begin], whole[low])).view(np.int64)),
                    pa.array(ids[rows]),
                    pa.array(keys[rows]),
                    pa.array(np.concatenate((offset[begin], offset[low]))),
                    pa.array(np.concatenate((counts, offset[high] - offset[low] + window)).astype(np.int32)),
                    pa.concat_arrays([hashes, nothing]),
                ],
                names=["seed", "id", "text_key", "start", "n", "hashes"],
            )

    return run


def _repeated_runs(window: int):
    """Spans to remove, from rows sorted by seed, id, text key and start."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # What is known of the last seed: the first occurrence of each of its windows.
        known = {"seed": None}
        for batch in batches:
            seed, ids, keys, start, n = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            done = batch.column(5).is_null().to_numpy(zero_copy_only=False)
            out = [(ids[done], keys[done], start[done], start[done] + n[done])]
            seed, ids, keys, start, n = (x[~done] for x in (seed, ids, keys, start, n))
            if len(seed):
                packed = b"".join(batch.column(5).drop_null().to_pylist())
                hashes = np.zeros((len(packed) // HASH_BYTES, 8), dtype=np.uint8)
                hashes[:, :HASH_BYTES] = np.frombuffer(packed, dtype=np.uint8).reshape(-1, HASH_BYTES)
                hashes = hashes.view(np.uint64).ravel()
                shared = np.zeros(len(seed), dtype=bool)
                shared[1:] = seed[1:] == seed[:-1]
                shared[:-1] |= shared[1:]
                shared |= (seed == seed[-1]) | (seed == known["seed"])
                row = np.repeat(np.arange(len(seed)), n)
                place = start[row] + np.arange(len(row)) - (np.cumsum(n) - n)[row]
                keep = shared[row]
                row, place, hashes = row[keep], place[keep], hashes[keep]
                now = [seed[row], ids[row], keys[row], place, hashes]
                old = 0
                if known["seed"] == seed[0]:
                    old = len(known["columns"][0])
                    now = [np.concatenate(x) for x in zip(known["columns"], now)]
                first = _first_seen(now[4] ^ (now[0].view(np.uint64) << np.uint64(8 * HASH_BYTES)))
                own = np.arange(len(first))
                again = (first != own) & np.any([x[first] != x for x in now[1:4]], axis=0)
                last = (now[0] == seed[-1]) & (first == own)
                known = {"seed": seed[-1], "columns": [x[last] for x in now]}
                again, (_, ids, keys, place, _) = again[old:], [x[old:] for x in now]
                low, high = _runs_of_true(again, row)
                out.append((ids[low], keys[low], place[low], place[high] + window))
            ids, keys, start, end = (np.concatenate(x) for x in zip(*out))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(keys), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                names=["id", "text_key", "start", "end"],
            )

    return run


def repeated_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, common_windows: int = COMMON_WINDOWS
) -> DataFrame:
    """Word spans ``[start, end)`` to remove: ``id``, ``text_key`` (a hash of the text), ``spans``.

    Spans of one text may overlap; texts without repeats have no row. Seeds of about
    ``common_windows`` windows and more are split.
    """
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")
    )
    runs = texts.mapInArrow(_window_runs(window, common_seeds(texts.select("text"), window, common_windows)), _RUNS)
    ordered = runs.repartition("seed").sortWithinPartitions("seed", "id", "text_key", "start")
    spans = ordered.mapInArrow(_repeated_runs(window), "id long, text_key long, start int, end int")
    return spans.groupBy("id", "text_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _cut(keep_layout: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace each text by its kept words joined by one space, and count its words."""
    for batch in batches:
        texts, spans = batch.column("__text").to_pylist(), batch.column("__spans").to_pylist()
        kept, total, removed = [], [], []
        for text, own in zip(texts, spans):
            words = (text or "").encode().split()
            total.append(len(words))
            if own:
                drop = np.zeros(len(words) + 1, dtype=np.int32)
                for span in own:
                    drop[span["start"]] += 1
                    drop[span["end"]] -= 1
                words = [words[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0)]
            removed.append(total[-1] - len(words))
            kept.append(text if keep_layout and len(words) == total[-1] else b" ".join(words).decode())
        rest = [i for i, name in enumerate(batch.schema.names) if name not in ("__text", "__spans")]
        yield pa.RecordBatch.from_arrays(
            [batch.column(i) for i in rest] + [pa.array(kept, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
            names=[batch.schema.names[i] for i in rest] + ["__kept", "__n_words", "__n_removed"],
        )


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20, keep_layout: bool = False
) -> DataFrame:
    """``docs`` with ``text_col`` reduced to its kept words, joined by one space, followed by the columns
    ``__n_words`` and ``__n_removed``. With ``keep_layout`` a text that loses nothing stays as it is."""
    spans = repeated_spans(docs, id_col, text_col, window).select(
        F.col("id").alias("__id"), F.col("text_key").alias("__key"), F.col("spans").alias("__spans")
    )
    # A null id travels as the smallest number.
    number = F.coalesce(F.col(id_col).cast("long"), F.lit(-(1 << 63)))
    joined = docs.withColumn("__number", number).withColumn("__text_key", F.xxhash64(text_col)).join(
        spans, (F.col("__number") == F.col("__id")) & (F.col("__text_key") == F.col("__key")), "left"
    )
    others = [c for c in docs.columns if c != text_col]
    rows = joined.select(*[F.col(f"`{c}`") for c in others], F.col(text_col).alias("__text"), "__spans")
    schema = rows.select(*[f"`{c}`" for c in others], F.col("__text").alias("__kept"), F.lit(0).cast("long").alias("__n_words"), F.lit(0).cast("long").alias("__n_removed")).schema
    cut = rows.mapInArrow(partial(_cut, keep_layout), schema)
    return cut.select(*[F.col("__kept").alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns], "__n_words", "__n_removed")


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its number of words, of removed words, and a digest of what is kept."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id",
        F.col("__n_words").alias("n_words"),
        F.col("__n_removed").alias("n_removed"),
        F.sha2(F.col("text"), 256).alias("kept_sha256"),
    )


ship_by_value(__name__)
