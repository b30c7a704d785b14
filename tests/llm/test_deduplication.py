"""Repeated passages, near copies and similar texts against brute force. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import xxhash
from pyspark.sql import functions as F

from cohortforge.llm import spot_signatures
from cohortforge.llm.components import connected_components
from cohortforge.llm.simhash import keep_one_per_group, near_duplicate_groups, near_links
from cohortforge.llm.spot_signatures import likeness, near_duplicates, signatures
from cohortforge.llm.substring_dedup import _is_common, common_seeds, remove_repeats, repeated_spans
from cohortforge.staging import Workspace

from .helpers import documents, odd_documents, sentence


def _cut(texts, window):
    seen, out = set(), []
    for text in texts:
        words = (text or "").split()
        drop = [False] * len(words)
        for s in range(len(words) - window + 1):
            key = tuple(words[s : s + window])
            if key in seen:
                drop[s : s + window] = [True] * window
            seen.add(key)
        out.append(" ".join(w for w, d in zip(words, drop) if not d))
    return out


def test_repeats_are_cut_as_by_brute_force(spark):
    rng = random.Random(1)
    passages = [sentence(rng, n) for n in (5, 20, 21, 60)]
    texts = [" ".join(rng.choice([sentence(rng, rng.randrange(1, 30)), rng.choice(passages)]) for _ in range(6)) for _ in range(120)]
    texts += [texts[5], "a b " * 50, "a b " * 30, "", None, "z " * 200]
    for window in (3, 20):
        got = remove_repeats(documents(spark, texts).repartition(7), window=window).orderBy("doc_id").collect()
        assert [r.text for r in got] == _cut(texts, window)
        assert all(r["__n_removed"] == r["__n_words"] - len(r.text.split()) for r in got)


def test_common_seeds_are_split_without_a_change(spark):
    rng = random.Random(2)
    # Every text holds the same six words between words of its own, and some hold the same passage.
    passage = sentence(rng, 30)
    texts = [f"{sentence(rng, 25)} in the middle of the night {sentence(rng, 25)} {passage if i % 3 else ''}" for i in range(200)]
    docs = documents(spark, texts).repartition(5)
    assert len(common_seeds(docs.select("text"), 20, least=200)) > 0
    # The seeds found are those of so many windows, and few others share their first bits.
    seeds = np.random.default_rng(1).integers(0, 2**64, 10_000, dtype=np.uint64)
    marks = {int(x) >> 38 for x in seeds[:100]}
    pieces = {p: sum(1 << (m % 2**15) for m in marks if m >> 15 == p).to_bytes(4096, "little") for p in {m >> 15 for m in marks}}
    assert [int(x) >> 38 in marks for x in seeds] == list(_is_common(seeds, pieces))
    find = lambda least: sorted((r.id, sorted({i for s in r.spans for i in range(s.start, s.end)})) for r in repeated_spans(docs, common_windows=least).collect())
    assert find(1) == find(200) == find(10**9) and len(find(1)) > 100


def test_repeats_in_odd_rows(spark):
    got = remove_repeats(odd_documents(spark), keep_layout=True)
    rows = Counter((r.doc_id, (r.text or "")[:30]) for r in got.collect())
    assert rows[(3, " \n\t ")] == 1 and rows[(4, "x")] == 2 and rows[(None, "one two three")] == 1
    assert rows[(7, "")] == 1 and got.columns[:9] == odd_documents(spark).columns
    assert remove_repeats(odd_documents(spark).limit(0)).count() == 0


def _components(nodes, near):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if near(a, b):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {n: find(n) for n in nodes}


def test_fingerprint_links_equal_all_pairs_within_the_distance(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(50)}
    for x in list(prints)[:20]:
        for _ in range(15):
            prints.add(x ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 4))))
    signed = [int(np.uint64(x).astype(np.int64)) for x in prints]
    table = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    for bits in (1, 2, 3):
        got = {frozenset(r) for r in near_links(table, bits).collect()}
        mask = (1 << 64) - 1
        assert got == {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= bits}


def test_near_copies_group_and_one_stays(spark):
    rng = random.Random(6)
    base = sentence(rng, 400)
    texts = [base, sentence(rng, 400), base.upper(), base + " end", None, "", "a b"]
    groups = {r.id: r.component for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert groups == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 4, 6: 6}
    shingle = near_duplicate_groups(documents(spark, ["A b"])).first().fingerprint
    assert shingle % (1 << 64) == xxhash.xxh64_intdigest(b"a b", seed=42)
    assert sorted(r.doc_id for r in keep_one_per_group(documents(spark, texts)).collect()) == [0, 1, 4, 6]


def test_near_copies_in_odd_rows(spark):
    kept = Counter(r.doc_id for r in keep_one_per_group(odd_documents(spark)).collect())
    assert kept == {None: 1, 1: 1, 4: 2, 5: 2, 6: 1, 8: 1}
    assert near_duplicate_groups(odd_documents(spark).limit(0)).count() == 0


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 163)] + [(1, i) for i in range(2, 40)] + [(9, 5), (500, 500), (300, 301), (301, 300)]
    table = spark.createDataFrame(edges, "a long, b long")
    got = {r.node: r.component for r in connected_components(table, Workspace.fresh(spark, "components")).collect()}
    assert got == {**{i: 100 for i in range(100, 164)}, **{i: 1 for i in range(1, 40)}, 300: 300, 301: 300}


def test_similar_texts_equal_all_pairs_above_the_threshold(spark):
    rng = random.Random(8)
    common = ["the", "of", "and", "der", "la"]
    texts = []
    for _ in range(12):
        words = [rng.choice(common) if rng.random() < 0.4 else rng.choice("abcdefghij") * rng.randrange(2, 9) for _ in range(150)]
        for edits in (0, 2, 5, 9):
            changed = list(words)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = "changed"
            texts.append(" ".join(changed))
    texts += [None, "", "!!!", "!!!", "one"]
    docs = documents(spark, texts)
    sets = {r.doc_id: set(r.s) for r in docs.select("doc_id", signatures(F.coalesce("text", F.lit(""))).alias("s")).collect()}
    near = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    got = {r.id: r.component for r in near_duplicates(docs).collect()}
    assert got == _components(sorted(sets), near)
    assert 15 < len(set(got.values())) < len(texts)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_many_slightly_different_copies_are_not_compared_pair_by_pair(spark):
    rng = random.Random(9)
    # Signatures are of letters only.
    word = lambda: "".join(rng.choices("bcdfghjklm", k=7))
    base = [rng.choice(["the", "of", "and"]) if i % 2 else word() for i in range(400)]
    copies = [" ".join(base[:i] + [f"changed{chr(97 + i % 26)}{chr(97 + i // 26)}"] + base[i + 1 :]) for i in range(300)]
    docs = documents(spark, copies + [" ".join(word() for _ in range(200)) for _ in range(20)])
    nodes = docs.select(signatures(F.col("text")).alias("set")).distinct().withColumn("node", F.xxhash64("set"))
    workspace = Workspace.fresh(spark, "copies")
    nodes = workspace.write(nodes, "nodes")
    many = nodes.count()
    assert many > 200 and many - 25 < spot_signatures.near_links(nodes, 0.8, workspace).count() < many**2 / 8
    assert Counter(r.component for r in near_duplicates(docs).collect())[0] == 300


def test_likeness_of_small_sets(spark):
    row = spark.sql("select array(1, 2, 3) a, array(2, 3, 4) b, cast(array() as array<int>) e").select(likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("e")), likeness(F.col("e"), F.col("e"))).first()
    assert tuple(row) == (0.5, 0.0, 1.0)
