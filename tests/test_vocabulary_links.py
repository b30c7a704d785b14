"""Replaced concepts, similar names and shared members against plain Python. All inputs are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from cohortforge.operators.overlap import shared_members
from cohortforge.operators.replacement import current_concepts, replacement_links
from cohortforge.operators import similar_names
from cohortforge.operators.similar_names import most_similar
from cohortforge.staging import Workspace


def test_current_concepts_follow_chains_of_any_length(spark):
    rng = random.Random(9)
    valid = {i: i > 900 for i in range(1000)}
    links = [(i, i + 1) for i in range(200)] + [(200, 950), (301, 302), (302, 303), (303, 301), (304, 301), (400, 5000), (401, 401), (402, 950), (402, 940)]
    links += [(i, rng.randrange(500, 1000)) for i in range(500, 900)]
    chosen = {}
    for a, b in links:
        chosen[a] = min(b, chosen.get(a, b))
    expected = {}
    for i in valid:
        at, seen = i, set()
        while at is not None and at not in seen and not valid.get(at, False):
            seen.add(at)
            at = chosen.get(at)
        expected[i] = at if valid.get(at) else None
    concept = spark.createDataFrame([(i, None if v else "U") for i, v in valid.items()], "concept_id long, invalid_reason string")
    table = spark.createDataFrame(links, "concept_id long, replaced_by long")
    got = current_concepts(concept, table, Workspace.fresh(spark, "chains")).collect()
    assert {r.concept_id: r.current_concept_id for r in got} == expected and len(got) == 1000
    assert current_concepts(concept, table.limit(0), Workspace.fresh(spark, "no-chains")).where("current_concept_id = concept_id").count() == 99


def test_replacement_links_come_from_the_vocabulary(spark):
    rows = [(1, 2, "Concept replaced by", None), (1, 3, "Maps to", None), (4, 5, "Concept replaced by", "D")]
    table = spark.createDataFrame(rows, "concept_id_1 long, concept_id_2 long, relationship_id string, invalid_reason string")
    assert [tuple(r) for r in replacement_links(table).collect()] == [(1, 2)]


def pieces(name):
    return {f"  {w} "[i : i + 3] for w in re.findall(r"[^\W_]+", (name or "").lower()) for i in range(len(w) + 1)}


def test_most_similar_equals_comparing_every_pair(spark):
    rng = random.Random(8)
    words = ["heart", "failure", "acute", "chronic", "of", "the", "left", "atrium", "Atrial", "fibrilation", "fibrillation", "ÉTAT", "x", "10"]
    name = lambda: rng.choice([" ", ", ", "-"]).join(rng.choices(words, k=rng.randrange(1, 6)))
    candidates = [(i, name()) for i in range(300)] + [(900, None), (901, "..."), (902, "")]
    names = [name() for _ in range(200)] + [None, "?!", "", "qqq", "Fibrillation; atrial"]
    found = most_similar(
        spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame(candidates, "id long, name string"), Workspace.fresh(spark, "names")
    )
    expected = set()
    for n in set(names):
        scores = [(-len(pieces(n) & pieces(c)) / len(pieces(n) | pieces(c)), i) for i, c in candidates if pieces(n) & pieces(c)]
        best, i = min(scores, default=(0.0, None))
        expected.add((n, i, -best))
    assert {tuple(r) for r in found.collect()} == expected


def test_names_are_compared_in_blocks_of_bounded_size(spark, monkeypatch):
    """Names share most of their pieces here, so that looking up pieces would pair nearly all of them."""
    monkeypatch.setattr(similar_names, "NAMES_PER_TASK", 30)
    monkeypatch.setattr(similar_names, "CANDIDATES_PER_TASK", 40)
    rng = random.Random(3)
    name = lambda: " ".join(rng.choices(["chronic", "chronical", "kidney", "kidneys", "disease", "diseased", "stage"], k=4))
    candidates, names = [(i, name()) for i in range(150)], {name() for _ in range(120)}
    found = most_similar(
        spark.createDataFrame([(n,) for n in names], "name string"), spark.createDataFrame(candidates, "id long, name string"), Workspace.fresh(spark, "blocks")
    )
    best = lambda n: min((-len(pieces(n) & pieces(c)) / len(pieces(n) | pieces(c)), i) for i, c in candidates)
    assert {(r.name, -r.similarity, r.id) for r in found.collect()} == {(n, *best(n)) for n in names}


def test_names_of_one_file_are_cut_by_several_tasks(spark, monkeypatch):
    """The task that cuts a name stands here for the name's pieces."""
    monkeypatch.setattr(similar_names, "NAMES_CUT_PER_TASK", 50, raising=False)
    monkeypatch.setattr(similar_names, "piece_text", lambda name: F.lpad(F.spark_partition_id().cast("string"), 3, "0"))
    rows = spark.range(400).select("id", F.concat(F.lit("name "), "id").alias("name")).coalesce(1)
    ws = Workspace.fresh(spark, "one-file")
    most_similar(rows.select("name"), rows, ws)
    assert ws.read("candidates").count() > 4 and ws.read("asked").select("pieces").distinct().count() > 4


def test_shared_members_are_exact_for_small_groups_and_close_for_large(spark):
    ranges = {1: (0, 40_000), 2: (10_000, 60_000), 3: (39_000, 39_500), 4: (0, 900), 5: (59_999, 61_000), 6: (10_000, 60_000)}
    rows = spark.createDataFrame([(g, a, b) for g, (a, b) in ranges.items()], "group int, a int, b int")
    members = rows.select("group", F.explode(F.sequence("a", F.col("b") - 1)).alias("member"))
    got = {(r.first, r.second): r for r in shared_members(members, sample=4096).collect()}
    for a in ranges:
        for b in range(a + 1, 7):
            n = max(0, min(ranges[a][1], ranges[b][1]) - max(ranges[a][0], ranges[b][0]))
            sizes = [ranges[g][1] - ranges[g][0] for g in (a, b)]
            estimate = got[a, b].n_both if (a, b) in got else 0
            assert abs(estimate - n) <= (0.05 * (sum(sizes) - n) if max(sizes) >= 8192 else 0) and (n or not estimate)
