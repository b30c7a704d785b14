"""Finding for each name of one table the most similar name of another, despite typos and another order of words."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..staging import Workspace

LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
NAMES_CUT_PER_TASK = 8_192
"""Names that one task cuts into pieces. That takes far longer than reading them, so their size in bytes says little."""

NAMES_PER_TASK = 1_024
CANDIDATES_PER_TASK = 65_536
"""Names and candidates that one task compares; both are held in memory, with about 150 bytes each."""


def name_pieces(name: Column) -> Column:
    """The distinct three-character pieces of a name's words, in lower case, each word with two blanks before and one after it.

    Words are runs of letters and digits of any script.
    """
    words = F.regexp_extract_all(F.lower(name), F.lit(f"{LETTER_OR_DIGIT}+"), F.lit(0))
    cut = lambda word: F.transform(F.sequence(F.lit(1), F.length(word) + 1), lambda i: F.substr(F.concat(F.lit("  "), word, F.lit(" ")), i, F.lit(3)))
    return F.array_distinct(F.flatten(F.transform(words, cut)))


def piece_text(name: Column) -> Column:
    """A name's pieces in order as one text, three characters each: equal for names that have the same pieces."""
    return F.array_join(F.sort_array(name_pieces(name)), "")


def _codes(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Every piece of ``texts`` as a number, one text after the other, and how many each text has."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), dtype="<u4").astype(np.int64).reshape(-1, 3)
    return points[:, 0] << 42 | points[:, 1] << 21 | points[:, 2], texts.str.len().to_numpy() // 3


def _best_of_block(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
    """For each row of ``asked`` the most similar row of ``known``, by counting shared pieces in lists of their holders."""
    if asked.empty or known.empty:
        return pd.DataFrame({"pieces": [], "id": [], "similarity": []})
    known = known.sort_values("id", ignore_index=True)
    codes, sizes = _codes(known["pieces"])
    order = np.argsort(codes, kind="stable")
    holders = np.repeat(np.arange(len(known)), sizes)[order]
    pieces, starts = np.unique(codes[order], return_index=True)
    ends = np.append(starts[1:], len(holders))

    wanted, counts = _codes(asked["pieces"])
    at = np.minimum(np.searchsorted(pieces, wanted), len(pieces) - 1)
    found = pieces[at] == wanted
    rows, last = [], 0
    for text, n in zip(asked["pieces"], counts.tolist()):
        own = at[last : last + n][found[last : last + n]]
        last += n
        if len(own):
            shared = np.bincount(np.concatenate([holders[starts[k] : ends[k]] for k in own.tolist()]), minlength=len(known))
            similarity = shared / (n + sizes - shared)
            best = int(similarity.argmax())  # the first of equals, which has the smallest id
            rows.append((text, known["id"][best], similarity[best]))
    return pd.DataFrame(rows, columns=["pieces", "id", "similarity"])


def _spread(names: DataFrame) -> DataFrame:
    """The rows dealt by ``name`` to as many tasks as it takes to cut them, however few files they come from."""
    return names.repartition(1 + names.count() // NAMES_CUT_PER_TASK, "name")


def most_similar(names: DataFrame, candidates: DataFrame, ws: Workspace) -> DataFrame:
    """Every distinct ``name`` of ``names`` with the ``id`` of the most similar row of ``candidates`` (``id``, ``name``).

    ``similarity`` is the number of pieces in both names divided by the number in either; the smallest ``id`` of equals is taken.
    Names that share no piece with any candidate have a null ``id`` and similarity 0.

    The result is exact. Names with the same pieces are searched once, and not at all if a candidate has just these. The others
    are compared with all candidates, a block of names with a block of candidates in each task.
    """
    # Each distinct name is cut once. The test for a word is on the name, as one on its pieces would have them cut twice.
    worded = candidates.select(F.col("id").cast("long").alias("id"), "name").filter(F.lower("name").rlike(LETTER_OR_DIGIT))
    cut = _spread(worded).groupBy("name").agg(F.min("id").alias("id")).select("id", piece_text(F.col("name")).alias("pieces"))
    known = ws.write(cut.groupBy("pieces").agg(F.min("id").alias("id")), "candidates")
    asked = ws.write(_spread(names.select("name")).distinct().withColumn("pieces", piece_text(F.col("name"))), "asked")
    open_ = ws.write(asked.filter("pieces != ''").select("pieces").distinct().join(known, "pieces", "left_anti"), "searched")

    parts = 1 + open_.count() // NAMES_PER_TASK
    blocks = 1 + known.count() // CANDIDATES_PER_TASK
    dealt = lambda n: F.pmod(F.xxhash64("pieces"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # A number of partitions that is given is kept: the rows are few, but their comparison is long. Four for each pair of blocks
    # keep most pairs from sharing one.
    left = open_.select("pieces", dealt(parts).alias("part"), every(blocks).alias("block")).repartition(4 * parts * blocks, "part", "block")
    right = known.select("id", "pieces", dealt(blocks).alias("block"), every(parts).alias("part")).repartition(4 * parts * blocks, "part", "block")
    found = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(_best_of_block, "pieces string, id long, similarity double")
    best = found.groupBy("pieces").agg(F.max(F.struct("similarity", (-F.col("id")).alias("less"))).alias("best"))
    matched = best.select("pieces", (-F.col("best.less")).alias("id"), "best.similarity").unionByName(known.withColumn("similarity", F.lit(1.0)))
    return asked.join(matched, "pieces", "left").select("name", "id", F.coalesce("similarity", F.lit(0.0)).alias("similarity"))


cloudpickle.register_pickle_by_value(sys.modules[__name__])
