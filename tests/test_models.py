"""Model jobs: held-out discrimination on a planted signal, and matching checked by brute force.

The persons, labels and scores here are made up for the test.
"""

import math
import random
from statistics import stdev

from pyspark.sql import functions as F

from cohortforge.plans import models, raw
from cohortforge.staging import Workspace


def test_risk_model_separates_a_planted_signal_on_holdout(spark):
    rng = random.Random(5)
    head_rows, tall_rows = [], []
    for p in range(1, 601):
        label = 1 if rng.random() < 0.3 else 0
        head_rows.append((p, 1950 + p % 40, "FEMALE" if p % 2 else "MALE", label))
        if label == 1 or rng.random() < 0.1:
            tall_rows.append((p, "condition_signal", 1.0))
        if rng.random() < 0.5:
            tall_rows.append((p, "condition_noise", 1.0))
        tall_rows.append((p, "measurement_lab", rng.gauss(10 + 3 * label, 1.0)))
    head = spark.createDataFrame(head_rows, "person_id bigint, year_of_birth int, gender string, target_ecg_afib int")
    tall = spark.createDataFrame(tall_rows, "subject_id bigint, feature_name string, feature_value double")
    names = ["condition_noise", "condition_signal", "measurement_lab"]
    scored = models.risk_model_scores(models.feature_vectors(tall, head, names))
    holdout = scored.filter(F.col("split") == "holdout")
    rows = holdout.select("target_ecg_afib", "score").collect()
    pos = [r.score for r in rows if r.target_ecg_afib == 1]
    neg = [r.score for r in rows if r.target_ecg_afib == 0]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert scored.count() == 600
    assert auc > 0.9


def test_matching_leaves_no_close_case_and_control(spark):
    rng = random.Random(9)
    rows = []
    for s in range(1, 801):
        label = 1 if rng.random() < 0.25 else 0
        score = min(0.99, max(0.01, rng.betavariate(2 + 3 * label, 5)))
        rows.append((s, label, score))
    scored = spark.createDataFrame(rows, "subject_id bigint, target_ecg_afib int, score double")
    pairs = models.match_on_score(scored, Workspace.fresh(spark, "matching-test"), caliper_sd=0.2, passes=4).collect()

    logits = {s: math.log((p + 1e-12) / (1 - p + 1e-12)) for s, _, p in rows}
    width = 0.2 * stdev(logits.values())
    label = {s: y for s, y, _ in rows}
    used = [s for p in pairs for s in (p.case_subject_id, p.control_subject_id)]
    assert len(set(used)) == len(used)
    for p in pairs:
        assert label[p.case_subject_id] == 1 and label[p.control_subject_id] == 0
        assert abs(logits[p.case_subject_id] - logits[p.control_subject_id]) <= width
    left = set(logits) - set(used)
    gaps = [abs(logits[a] - logits[b]) for a in left if label[a] for b in left if not label[b]]
    assert min(gaps) > 0.75 * width
    assert {p.matching_pass for p in pairs} > {1}


def test_matching_and_validation_take_all_patients(spark, sf0001, monkeypatch):
    expected = raw.latest_admission_all(spark, sf0001).count()
    # A sample of five stands for one that is smaller than the population.
    monkeypatch.setattr(raw.cohort_ops, "sample_patients", lambda patients, n, seed: patients.select("subject_id").limit(5))
    monkeypatch.setattr(models, "model_validation", lambda train, raw_matrix, labs: raw_matrix)
    monkeypatch.setattr(raw.RawCohort, "stage_filtered", raw.RawCohort.matrix)
    monkeypatch.setattr(models, "propensity_scores", lambda filtered, labs: filtered)
    monkeypatch.setattr(models, "match_on_score", lambda scored, ws: scored)
    assert expected > 5
    assert models.afib_model_validation(spark, sf0001).count() == expected
    assert models.propensity_score_matching(spark, sf0001).count() == expected
