"""Near duplicates by SimHash: texts whose 64-bit fingerprints differ in few bits, and their groups.

A fingerprint bit is 1 if it is set in more than half of the hashes of the text's word shingles. Texts with
equal fingerprints are one node of the search. Of ``bits + 2`` blocks of a fingerprint, two fingerprints within
``bits`` differing bits share at least two, so each fingerprint is sent once for every pair of blocks, and
those that share a pair form one binary trie over the remaining bits. The trie is joined with itself: pairs
of nodes are taken down together, differing bits add up, and a pair is left as soon as they exceed
``bits``. A fingerprint has at most 2,080 neighbours within two bits, so the links grow with the number
of distinct fingerprints, however large a group of near copies is; a task holds the distinct
fingerprints of the trie it is reading.

Rows: null and empty texts have fingerprint zero and are linked like any other; texts shorter than a shingle
count as one shingle. A null id belongs to a group but never names it unless the group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..staging import Workspace
from ..tables import read_table
from .arrow_text import ship_by_value, text_slices
from .components import connected_components

HASH_SEED = 42
PAIRS_AT_ONCE = 1 << 20
"""Node pairs taken down a trie together, which bounds a task's memory."""

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _fingerprint(text: str, shingle: int) -> int:
    words = text.encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:-1] + 1))[: len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends[size - 1 :].tolist())), dtype="<u8", count=len(starts)
    )
    set_bits = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        set_bits += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > len(hashes), bitorder="little").view("<i8")[0])


def _fingerprints(shingle: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "__text"):
            prints = [_fingerprint(x, shingle) for x in part.column("__text").to_pylist()]
            yield part.set_column(part.schema.get_field_index("__text"), "__fingerprint", pa.array(prints, pa.int64()))

    return run


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3) -> DataFrame:
    """``id`` and 64-bit ``fingerprint`` (as a signed long) of every row."""
    rows = docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("__text"))
    schema = rows.select("__id", F.lit(0).cast("long").alias("__fingerprint")).schema
    return rows.mapInArrow(_fingerprints(shingle), schema).select(F.col("__id").alias("id"), F.col("__fingerprint").alias("fingerprint"))


def _trie_pairs(prints: np.ndarray, low: np.ndarray, high: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of ``prints`` within ``most`` differing bits.

    Each trie is a range ``low : high`` of ``prints``, sorted and distinct. A node is the range of those that agree in
    their leading bits; ``a == b`` marks a node paired with itself.
    """
    todo = [(0, low, high, low, high, np.zeros(len(low), dtype=np.int64))]
    while todo:
        depth, a, a_end, b, b_end, errors = todo.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            todo += [(depth, *(x[:half] for x in (a, a_end, b, b_end, errors))), (depth, *(x[half:] for x in (a, a_end, b, b_end, errors)))]
            continue
        if depth == 64:
            yield a, b
            continue
        ones = np.concatenate(([0], np.cumsum((prints >> np.uint64(63 - depth)) & np.uint64(1)).astype(np.int64)))
        a_mid, b_mid = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        own = a == b
        pairs = [(a, a_mid, b, b_mid, errors), (a_mid, a_end, b_mid, b_end, errors), (a, a_mid, b_mid, b_end, errors + 1)]
        pairs.append(tuple(x[~own] for x in (a_mid, a_end, b, b_mid, errors + 1)))
        a, a_end, b, b_end, errors = (np.concatenate(x) for x in zip(*pairs))
        # A single fingerprint paired with itself has nothing more to give.
        live = (a < a_end) & (b < b_end) & (errors <= most) & ~((a == b) & (a_end - a == 1))
        if live.any():
            todo.append((depth + 1, *(x[live] for x in (a, a_end, b, b_end, errors))))


def _near_pairs(most: int):
    """Links between fingerprints of one trie, from rows sorted by ``trie``, then unsigned fingerprint."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(trie: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
            low = np.flatnonzero(np.concatenate(([True], trie[1:] != trie[:-1])))
            high = np.concatenate((low[1:], [len(trie)]))
            more = high - low > 1
            for a, b in _trie_pairs(prints, low[more], high[more], most):
                yield pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (a, b)], names=["a", "b"])

        for batch in batches:
            trie, order = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(2))
            if not len(trie):
                continue
            held.append((trie, order.view(np.uint64) ^ np.uint64(1 << 63)))
            if trie[0] == trie[-1]:
                continue
            trie, prints = (np.concatenate(x) for x in zip(*held))
            cut = int(np.flatnonzero(trie != trie[-1])[-1]) + 1
            held = [(trie[cut:], prints[cut:])]
            yield from links(trie[:cut], prints[:cut])
        if held:
            yield from links(*(np.concatenate(x) for x in zip(*held)))

    return run


def near_links(prints: DataFrame, bits: int = 2) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints that differ in at most ``bits`` bits; a pair may come more than once."""
    blocks = bits + 2
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    masks = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = [
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(masks[x] | masks[y])).cast("long")))
        for i, (x, y) in enumerate(combinations(range(blocks), 2))
    ]
    # Flipping the sign bit makes Spark's order of signed numbers the order of the unsigned ones.
    order = F.col("fingerprint").bitwiseXOR(F.lit(-(1 << 63)).cast("long"))
    rows = prints.select("fingerprint").distinct().select(F.explode(F.array(*keys)).alias("trie"), order.alias("order"))
    return rows.repartition("trie").sortWithinPartitions("trie", "order").mapInArrow(_near_pairs(bits), "a long, b long")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, bits: int = 2) -> DataFrame:
    """``id``, ``fingerprint`` and ``component`` (the smallest id reachable over links) of every row."""
    workspace = Workspace.fresh(docs.sparkSession, "simhash")
    prints = workspace.write(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("id").alias("least"))
    links = connected_components(near_links(prints, bits), workspace.sub("components"))
    joined = nodes.join(links, nodes.fingerprint == links.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("group")
    )
    groups = joined.groupBy("group").agg(F.min("least").alias("component"))
    classes = joined.join(groups, "group").select("fingerprint", "component")
    return prints.join(classes, "fingerprint").select("id", "fingerprint", "component")


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, bits: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group. Rows with equal ids stay or go together; rows
    without an id stay."""
    groups = near_duplicate_groups(docs, id_col, text_col, shingle, bits)
    gone = groups.where("id <> component").select(F.col("id").alias("__gone")).distinct()
    return docs.join(gone, F.col(id_col) == F.col("__gone"), "left_anti")


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id in its group of near duplicates."""
    docs = read_table(spark, source_dir, "documents")
    return near_duplicate_groups(docs).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )


ship_by_value(__name__)
