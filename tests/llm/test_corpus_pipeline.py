"""The corpus pipeline over a small folder of made-up documents."""

import random

import corpus_pipeline
import pytest
from cohortforge.staging import Workspace

from .helpers import sentence

PROSE = "the {} is not far from the {} and it was built by the {} of the town, who {} it for all of us."


def corpus(spark, rng):
    """Good prose, junk, a copy, a passage shared by two documents, and a leaked item."""
    prose = lambda n: "\n".join(PROSE.format(*sentence(rng, 4).split()).capitalize() for _ in range(n))
    item = sentence(rng, 20, "q")
    good = [prose(rng.randrange(4, 9)) for _ in range(60)]
    shared = prose(5)
    texts = good + [good[3], f"{prose(4)}\n{shared}", f"{prose(4)}\n{shared}", f"{prose(3)}\n{item}\n{prose(3)}"]
    junk = ["\n".join("$$ >> " + sentence(rng, 2, "#") for _ in range(8)) for _ in range(60)]
    docs = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate(texts + junk)]
    place = Workspace.fresh(spark, "corpus-input")
    place.write(spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"), "documents.parquet")
    place.write(spark.createDataFrame([(i, int(i < len(texts)), 0) for i, *_ in docs], "doc_id long, quality int, toxic int"), "labels.parquet")
    place.write(spark.createDataFrame([(0, item)], "item_id long, text string"), "benchmark.parquet")
    return place.root, len(texts)


def test_every_stage_takes_effect_and_a_failed_run_goes_on(spark, monkeypatch):
    folder, n_good = corpus(spark, random.Random(1))
    calls, stages = [], corpus_pipeline.STAGES

    def counted(name, stage):
        def run(*args):
            calls.append(name)
            if name == "source mixing" and calls.count(name) == 1:
                raise RuntimeError("lost")
            return stage(*args)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s) for s in stages])
    place = Workspace.fresh(spark, "corpus-output")
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, folder, place.root)
    kept = [{r.doc_id: r.text for r in place.read(f"stage-{n}").collect()} for n in range(4)]
    assert set(kept[0]) == set(range(n_good))
    assert set(kept[0]) - set(kept[1]) == {60}
    assert kept[2][61] == kept[1][61] and len(kept[2][62]) < len(kept[1][62])
    assert set(kept[2]) - set(kept[3]) == {63}
    mixed = corpus_pipeline.run(spark, folder, place.root)
    assert {r.doc_id for r in mixed.collect()} <= set(kept[3]) and "copy" in mixed.columns
    assert calls == [name for name, _ in stages] + ["source mixing"]


def test_an_empty_corpus_gives_an_empty_mix(spark):
    folder, _ = corpus(spark, random.Random(2))
    empty = Workspace.fresh(spark, "corpus-empty")
    for table in ("documents", "labels", "benchmark"):
        rows = spark.read.parquet(f"{folder}/{table}.parquet")
        empty.write(rows.limit(0), f"{table}.parquet")
    assert corpus_pipeline.run(spark, empty.root).count() == 0
