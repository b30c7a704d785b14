"""Runs of repeating words against a plain search of every start and period. All texts are made up for the tests."""

import random

from cohortforge.llm.periodic_runs import collapse_runs, run_digests

from .helpers import documents, odd_documents


def plain_runs(words, least):
    out = set()
    for q in range(1, len(words) // 2 + 1):
        start = 0
        while start + q < len(words):
            end = start + q
            while end < len(words) and words[end] == words[end - q]:
                end += 1
            if end - start >= max(least, 2 * q) and (start == 0 or words[start - 1] != words[start - 1 + q]):
                if not any(all(words[i] == words[i - p] for i in range(start + p, end)) for p in range(1, q)):
                    out.add((start, end - start, q))
            start += 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _texts(rng):
    out = []
    for _ in range(250):
        words = []
        while len(words) < rng.randrange(1, 120):
            part = [rng.choice("abc"[: rng.randrange(1, 4)]) for _ in range(rng.randrange(1, 30))]
            words += part * rng.choice([1, 1, 2, 3, 9])
            if rng.random() < 0.3:
                words += words[-rng.randrange(1, 40) :]
        out.append(words)
    return out


def test_runs_equal_a_plain_search(spark):
    texts = _texts(random.Random(5))
    texts += [["a"] * 80, ["a"] * 11, ["a"] * 12, (["a", "b"] * 9 + ["a"]) * 3, ((["a"] * 20 + ["b"]) * 3 + ["c"]) * 2]
    got = {r.doc_id: r for r in collapse_runs(documents(spark, ["\t".join(w) for w in texts])).collect()}
    for i, words in enumerate(texts):
        runs = plain_runs(words, 12)
        assert [(r.start, r.length, r.period) for r in got[i].runs] == runs, words
        assert got[i].collapsed == plain_collapse(words, runs)


def test_long_and_odd_texts(spark):
    rng = random.Random(6)
    phrase = [f"w{rng.randrange(999)}" for _ in range(17_000)]
    texts = [" ".join(["so"] * 200_000), " ".join(["x"] + phrase * 3 + ["y"])]
    one, other = collapse_runs(documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in one.runs] == [(0, 200_000, 1)] and one.collapsed == "so"
    assert [tuple(r) for r in other.runs if r.length > 99] == [(1, 51_000, 17_000)] and other.collapsed.split() == ["x", *phrase, "y"]
    odd = collapse_runs(odd_documents(spark))
    assert odd.count() == 11 and odd.where("runs is null or collapsed is null").count() == 0 and "size" in odd.columns
    assert run_digests(odd_documents(spark)).where("runs_sha256 is null or collapsed_sha256 is null").count() == 0
    assert collapse_runs(odd_documents(spark).limit(0)).count() == 0
