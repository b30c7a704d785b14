"""Quality, toxicity, leaked items and source mixing. All texts are made up for the tests."""

import itertools
import random

import numpy as np

from cohortforge.llm import decontamination
from cohortforge.llm.decontamination import benchmark_matches
from cohortforge.llm.labelled import fit_logistic, fit_sparse_logistic
from cohortforge.llm.mixing import mix_sources, plan_mix, source_targets
from cohortforge.llm.quality import LineField, fit_line_field, score_quality
from cohortforge.llm.toxicity import _swap_weights, fit_toxicity, score_toxicity

from .helpers import documents, odd_documents, sentence


def _labels(spark, name, values):
    return spark.createDataFrame(list(enumerate(values)), f"doc_id long, {name} int")


def test_quality_of_held_out_texts(spark):
    rng = random.Random(1)
    good = lambda: "\n".join(sentence(rng, 12, rng.choice("abc")) + "." for _ in range(rng.randrange(1, 6)))
    bad = lambda: good() + "\n" + "\n".join(rng.choice(["## $$ %% @@ " * 9, "BUY!! NOW!! " * 8, "spam " * 20]) for _ in range(4))
    truth = [i % 3 > 0 for i in range(300)]
    docs = documents(spark, [good() if t else bad() for t in truth])
    field = fit_line_field(docs, _labels(spark, "quality", [int(t) for t in truth[:200]]))
    scores = {r.doc_id: r.s for r in score_quality(docs, field, into="s").collect()}
    assert sum((scores[i] >= 0.3) == truth[i] for i in range(200, 300)) >= 97
    odd = score_quality(odd_documents(spark), field, into="score")
    assert odd.columns.count("score") == 1 and odd.where("score between 0 and 1").count() == 11
    assert score_quality(docs.limit(0), field).count() == 0
    assert fit_line_field(docs, _labels(spark, "quality", [1, 1])) is None
    assert score_quality(docs, None, into="s").first().s == 0.5


def test_line_marginals_equal_the_sum_over_all_labellings():
    rng = np.random.default_rng(4)
    field = LineField(rng.normal(size=4), rng.normal(size=(2, 2)))
    first = np.array([0, 1, 6, 9])
    x = rng.normal(size=(9, 3))
    good, pairs = field.marginals(x, first)
    unary, expected = x @ field.line[:-1] + field.line[-1], np.zeros((2, 2))
    for a, b in zip(first[:-1], first[1:]):
        total, each = 0.0, np.zeros(b - a)
        seen = np.zeros((2, 2))
        for labels in itertools.product((0, 1), repeat=int(b - a)):
            weight = np.exp(sum(u * y for u, y in zip(unary[a:b], labels)) + sum(field.follow[i, j] for i, j in itertools.pairwise(labels)))
            total, each = total + weight, each + weight * np.array(labels)
            for i, j in itertools.pairwise(labels):
                seen[i, j] += weight
        assert np.allclose(good[a:b], each / total)
        expected += seen / total
    assert np.allclose(pairs, expected)


def test_classifiers_fit_on_as_many_features_as_they_may_gather(spark):
    rng = random.Random(7)
    truth = [i % 2 for i in range(60)]
    docs = documents(spark, [sentence(rng, 30) + "\n" + ("fine words" if t else "grotty ## $$ %%") for t in truth])
    quality, toxic = _labels(spark, "quality", truth), _labels(spark, "toxic", [1 - t for t in truth])
    few = fit_line_field(docs, quality, most_bytes=3000)
    assert few is not None and not np.allclose(few.line, fit_line_field(docs, quality).line)
    assert fit_line_field(docs, quality, most_bytes=10) is None and fit_toxicity(docs, toxic, most_bytes=10) is None
    # One labelled text is too long to fit on beside the others, which still count.
    long_one = documents(spark, ["\n" * 50_000]).union(docs.where("doc_id > 0"))
    assert fit_line_field(long_one, quality, most_bytes=100_000) is not None


def test_sparse_fit_equals_the_dense_one():
    rng = np.random.default_rng(5)
    x = (rng.random((200, 12)) < 0.3).astype(float)
    y = (rng.random(200) < 1 / (1 + np.exp(1 - 2 * x[:, 0] - x[:, 1]))).astype(int)
    change = np.zeros(12)
    change[[0, 3]] = 1, -1
    dense = fit_logistic(x, y, 0.5, 10 * np.outer(change, change))
    where, which = np.nonzero(x)
    sparse = fit_sparse_logistic(where, which, y, np.full(12, 0.5), lambda w: 10 * (change @ w) * change)
    assert np.allclose(dense, sparse, atol=2e-3)


def test_toxicity_knows_every_insult_it_has_seen_and_swaps_within_a_language(spark):
    rng = random.Random(9)
    # Made-up insults, far more than there are texts, each in a few of them.
    insults = ["".join(rng.choice("bcdfgklmnprst") + rng.choice("aeiou") for _ in range(5)) for _ in range(600)]
    toxic = lambda i: f"{sentence(rng, 15)} " + " ".join(insults[(i * 3 + k * 200) % 600] for k in range(3))
    truth = [int(i % 2 == 0) for i in range(2000)]
    new = [f"{sentence(rng, 15)} {' '.join(rng.sample(insults, 3))}" for _ in range(100)] + [sentence(rng, 18) for _ in range(100)]
    docs = documents(spark, [toxic(i // 2) if t else sentence(rng, 18) for i, t in enumerate(truth)] + new)
    scores = {r.doc_id: r.s for r in score_toxicity(docs, fit_toxicity(docs, _labels(spark, "toxic", truth)), into="s").collect()}
    assert sum((scores[2000 + i] >= 0.5) == (i < 100) for i in range(200)) >= 195
    held = np.array([[True, False, False, True, False], [False, False, False, False, False]])
    weights = _swap_weights(held, np.array([0, 0, 0, 1, 1]))
    assert weights.tolist() == [[0, 0.5, 0.5, 0, 0], [0] * 5, [0] * 5, [0, 0, 0, 0, 1], [0] * 5]


def test_toxicity_does_not_follow_the_mention_of_a_group(spark):
    rng = random.Random(2)
    # Insults mostly stand beside one group's name, as in skewed data, and half of the texts have none.
    insult = lambda: rng.choice(["grotty", "naffest", "duffer"]) if rng.random() < 0.5 else sentence(rng, 1)
    toxic = lambda: f"{sentence(rng, 10)} {'women' if rng.random() < 0.9 else 'men'} {insult()} {sentence(rng, 10)}"
    clean = lambda: f"{sentence(rng, 10)} {'women' if rng.random() < 0.05 else 'men'} {sentence(rng, 10)}"
    truth = [i % 4 == 0 for i in range(400)]
    docs = documents(spark, [toxic() if t else clean() for t in truth] + ["women read books", "men read books", "grotty books"])
    labels = _labels(spark, "toxic", [int(t) for t in truth[:300]])
    free, held = (fit_toxicity(docs, labels, swap_penalty=p) for p in (0.0, 10.0))
    gap = []
    for model in (free, held):
        scores = {r.doc_id: r.s for r in score_toxicity(docs, model, into="s").collect()}
        gap.append(scores[400] - scores[401])
    known = [i for i, r in enumerate(docs.orderBy("doc_id").collect()) if i < 400 and (not truth[i] or {"grotty", "naffest", "duffer"} & set(r.text.split()))]
    assert sum((scores[i] >= 0.5) == truth[i] for i in known) >= 0.95 * len(known)
    assert gap[0] > 0.1 > 5 * abs(gap[1]) and scores[402] > 0.5
    assert score_toxicity(odd_documents(spark), held, into="score").where("score between 0 and 1").count() == 11
    assert fit_toxicity(docs.limit(0), labels) is None


def test_leaked_and_edited_items_are_found(spark):
    rng = random.Random(3)
    items = [sentence(rng, 40, "q") for _ in range(20)] + ["too short", None, ""]
    texts = [sentence(rng, 300) for _ in range(30)]
    edited = items[1].split()
    edited[7], edited[20:22] = "new", ["other"]
    texts[3] += " " + items[0].upper() + " " + sentence(rng, 50)
    texts[4] = " ".join(edited)
    texts[5] += " " + " ".join(items[2].split()[:8])
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, texts + [None, "", "too short"])
    found = {r.doc_id: {m.item_id: round(m.score, 2) for m in r.matches} for r in benchmark_matches(docs, benchmark).collect()}
    assert {k: v for k, v in found.items() if v} == {3: {0: 1.0}, 4: {1: 0.85}}
    assert benchmark_matches(odd_documents(spark), benchmark).count() == 11
    assert benchmark_matches(docs, benchmark.limit(0)).count() == 33
    assert benchmark_matches(docs.limit(0), benchmark).count() == 0


def test_items_are_found_however_common_their_words_are(spark):
    rng = random.Random(4)
    items = [sentence(rng, n, "q") for n in (4, 16, 16, 40)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    alone = documents(spark, [items[1]])
    assert [m.item_id for m in benchmark_matches(alone, benchmark).first().matches] == [1]
    # Copies of one item hold most of the words.
    docs = documents(spark, [items[2]] * 60 + [sentence(rng, 300), items[0], f"{items[3]} {items[2]}"])
    found = [{m.item_id: (m.score, m.end_word) for m in r.matches} for r in benchmark_matches(docs, benchmark).orderBy("doc_id").collect()]
    assert found == [{2: (1.0, 16)}] * 60 + [{}, {0: (1.0, 4)}, {2: (1.0, 56), 3: (1.0, 40)}]


def test_short_items_are_found_with_changed_words_everywhere(spark):
    rng = random.Random(6)
    items = [sentence(rng, 16, "q") for _ in range(4)]
    # Every fourth word is another one, so nowhere are four words in a row unchanged.
    edited = [" ".join("new" if k % 4 == 3 else w for k, w in enumerate(x.split())) for x in items]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = documents(spark, [f"{sentence(rng, 100)} {x} {sentence(rng, 100)}" for x in edited])
    found = benchmark_matches(docs, benchmark).orderBy("doc_id").collect()
    assert [[(m.item_id, m.score) for m in r.matches] for r in found] == [[(i, 9 / 16)] for i in range(4)]


def _best_alignment(item, text):
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        row = [0]
        for k, other in enumerate(text):
            row.append(max(0, above[k] + (1 if word == other else -1), above[k + 1] - 1, row[k] - 1))
        above, best = row, max(best, *row)
    return best


def test_matches_equal_aligning_every_item_with_every_text(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "LEAST_CONTENT", 0)
    rng = random.Random(11)
    # Few different words, so that pairs of them stand in many texts and repeat within items.
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(4000)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    items = [some(rng.randrange(3, 25)) for _ in range(40)] + [["a", "b"] * 6]
    texts = [some(rng.randrange(120)) for _ in range(30)]
    for item in items:
        edited = [rng.choice(words) if rng.random() < 0.2 else w for w in item if rng.random() < 0.9]
        texts.append(some(30) + edited + some(30))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = benchmark_matches(documents(spark, [" ".join(x) for x in texts]), benchmark).collect()
    found = {(r.doc_id, m.item_id): round(m.score * len(items[m.item_id])) for r in got for m in r.matches}
    every = {(d, i): _best_alignment(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    assert found == {k: s for k, s in every.items() if s >= max(4, 0.4 * len(items[k[1]]))}
    assert 40 < len(found) < len(every) / 2


def test_common_phrases_are_no_leak(spark):
    items = ["Which river is one of the most polluted in Europe?", "It is one of the oldest towns on the coast, and it was founded by a king."]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = ["Our shop is one of the most popular in town", "She asked which river was one of the most polluted in Europe?", f"So: {items[1]}", "it is one of the best and it was made by a baker"]
    found = benchmark_matches(documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [[m.item_id for m in r.matches] for r in found] == [[], [0], [1], []]


def test_targets_share_the_total_and_keep_to_the_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), ("d", 1000), (None, 0)], "source string, source_size long")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    # b and c stop at three times their size; a and d share the rest one to one.
    assert targets == {"a": 300.0, "b": 3.0, "c": 30.0, "d": 778.0, None: 0.0}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(5)
    docs = documents(spark, [sentence(rng, rng.randrange(1, 40)) for _ in range(900)])
    plan = plan_mix(docs)
    rows = plan.groupBy("source").agg({"target": "max", "source_size": "max"}).collect()
    taken = dict(plan.selectExpr("source", "size * copies as n").groupBy("source").sum("n").collect())
    assert all(abs(taken[r.source] - r["max(target)"]) < 0.02 * r["max(target)"] for r in rows)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.agg({"copies": "sum"}).first()[0]
    assert sorted(map(tuple, plan.collect()), key=str) == sorted(map(tuple, plan_mix(docs.repartition(5)).collect()), key=str)


def test_mix_of_odd_rows(spark):
    assert plan_mix(odd_documents(spark)).where("copies = 1").count() == 11  # one source, whose target is its size
    assert plan_mix(documents(spark, [None, ""])).where("copies = 0").count() == 2
    assert mix_sources(odd_documents(spark).limit(0)).count() == 0
