"""Document fingerprints from chains of content words that follow common words, and the near duplicates they show.

Common words (articles, prepositions, pronouns) stand everywhere in running text but rarely in the same place of two different texts.
A *signature* is a common word with the next ``CHAIN`` words that aren't common. Texts with few common words, such as
tables, get signatures too: every eighth content word, picked by its hash, also starts one. A text's fingerprint is the set of its
signatures' hashes, and two texts are as alike as the Jaccard similarity of their sets.

:func:`near_duplicates` compares sets only within ranges of similar size, and only those that share one of their rarest
signatures; both tests leave out no pair above the threshold. Among the sets that share a signature, each is first compared with
one leader only. After that only sets of different groups are compared, so thousands of slightly different copies cost one
comparison each, not one a pair.

Rows: null and empty texts have an empty fingerprint and are alike only to each other. Texts without any letter have one
signature, the whole text. Null ids belong to a group but name one only if it has no other.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..staging import Workspace
from .components import connected_components
from .html_text import COMMON_WORDS

CHAIN = 2


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def signatures(text: Column) -> Column:
    """The sorted distinct signature hashes of a text."""
    common = lambda word: word.isin(*sorted(COMMON_WORDS))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")

    def from_words(all_words: Column) -> Column:
        paired = F.transform(all_words, lambda w, i: F.struct(w.alias("word"), F.when(i > 0, F.get(all_words, i - 1)).alias("before")))
        content = F.filter(paired, lambda p: ~common(p["word"]))
        return _let(content, lambda c: from_content(all_words, c))

    def from_content(all_words: Column, content: Column) -> Column:
        chain = lambda i: [F.get(content, i + k)["word"] for k in range(1, CHAIN)]
        found = F.transform(
            content,
            lambda p, i: F.when(common(p["before"]), F.hash(p["before"], p["word"], *chain(i))).when(F.hash(p["word"]) % 8 == 0, F.hash(p["word"], *chain(i))),
        )
        # Too short for any chain: the words themselves.
        return _let(F.filter(found, lambda h: h.isNotNull()), lambda f: F.when(F.size(f) > 0, f).otherwise(F.transform(all_words, lambda w: F.hash(w))))

    found = F.array_sort(F.array_distinct(_let(words, from_words)))
    whole = F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<int>")).otherwise(F.array(F.hash(text)))
    return _let(found, lambda f: F.when(F.size(f) > 0, f).otherwise(whole))


def fingerprint(signature_set: Column) -> Column:
    """The set as a string, equal for equal sets."""
    return F.array_join(signature_set.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty ones are alike."""
    return _let(
        F.size(F.array_intersect(a, b)), lambda shared: F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))
    )


def _alike(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose sets are at least ``threshold`` alike."""
    one, other = (nodes.select(F.col("node").alias(x), F.col("set").alias(f"{x}_set")) for x in "ab")
    return pairs.join(one, "a").join(other, "b").where(likeness(F.col("a_set"), F.col("b_set")) >= threshold).select("a", "b")


def near_links(nodes: DataFrame, threshold: float, workspace: Workspace) -> DataFrame:
    """Pairs (``a``, ``b``) of alike sets that connect the same ``nodes`` (``node``, ``set``) as all such pairs would."""
    each = nodes.select("node", F.size("set").alias("n"), F.explode("set").alias("signature"))
    rarity = each.groupBy("signature").agg(F.count("*").alias("holders"))
    rare_first = F.array_sort(F.collect_list(F.struct("holders", "signature")))
    # Two sets at least ``threshold`` alike share a signature among the first (1 - threshold) of each.
    needed = F.col("n") - F.ceil(F.col("n") * threshold - 1e-9) + 1
    keys = each.join(rarity.where("holders > 1"), "signature").groupBy("node", "n").agg(rare_first.alias("order"), F.count("*").alias("shared"))
    # Signatures that no other set holds are the rarest and take their places without a row.
    kept = F.slice("order", 1, F.greatest(F.lit(0), needed - (F.col("n") - F.col("shared"))).cast("int"))
    size_range = F.floor(F.log(F.col("n").cast("double")) / math.log(1 / threshold) + 1e-9)
    keys = keys.select("node", size_range.alias("own"), F.explode(kept).alias("key"))
    # A bucket is a signature and a range of sizes, with the sets of the range below as well.
    bucket = ["signature", "range"]
    members = keys.select("node", "own", F.col("key.signature").alias("signature"), F.explode(F.array(F.col("own"), F.col("own") + 1)).alias("range"))
    members = workspace.write(members, "members")

    leaders = members.groupBy(*bucket).agg(F.min("node").alias("a"))
    to_leaders = members.join(leaders, bucket).where("node <> a").select("a", F.col("node").alias("b")).distinct()
    links = workspace.write(_alike(to_leaders, nodes, threshold), "links-to-leaders")
    groups = connected_components(links, workspace.sub("leaders")).withColumnRenamed("component", "found")
    placed = workspace.write(members.join(groups, "node", "left").withColumn("group", F.coalesce("found", "node")).drop("found"), "placed")

    sizes = placed.groupBy(*bucket, "group").agg(F.count("*").alias("size"))
    largest = sizes.groupBy(*bucket).agg(F.max_by("group", F.struct("size", "group")).alias("largest"), F.count("*").alias("groups"))
    mixed = placed.join(largest.where("groups > 1"), bucket)
    # Of two sets in different groups, one at least is outside the bucket's largest.
    outside = mixed.where("group <> largest").select(*bucket, F.col("node").alias("x"), F.col("group").alias("x_group"), F.col("own").alias("x_own"))
    between = outside.join(mixed, bucket).where("x_group <> group and (x_own = range or own = range)")
    return links.union(_alike(between.select(F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct(), nodes, threshold))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``id`` and ``component`` of every row: the smallest id reachable over pairs of texts at least ``threshold`` alike."""
    workspace = Workspace.fresh(docs.sparkSession, "spot-signatures")
    prints = docs.select(F.col(id_col).alias("id"), signatures(F.coalesce(F.col(text_col), F.lit(""))).alias("set"))
    prints = workspace.write(prints.withColumn("node", F.xxhash64("set")), "prints")
    nodes = workspace.write(prints.groupBy("node").agg(F.first("set").alias("set"), F.min("id").alias("least")), "nodes")
    links = near_links(nodes, threshold, workspace)
    groups = connected_components(links, workspace.sub("components")).withColumnRenamed("node", "__node")
    grouped = nodes.join(groups, nodes.node == F.col("__node"), "left").select("node", "least", F.coalesce("component", "node").alias("group"))
    least = grouped.groupBy("group").agg(F.min("least").alias("component"))
    return prints.select("id", "node").join(grouped.join(least, "group").select("node", "component"), "node").select("id", "component")
