"""Models on the feature matrices: phenotype risk, cross-route validation, propensity matching.

Training and scoring use Spark ML, so both run as distributed passes over the
matrix (the optimiser aggregates gradients across partitions). Feature
columns are renamed to positional names before assembly, which keeps names
with dots or spaces out of the ML column resolver. Absent conditions count as
0; missing numeric values are imputed with the training mean and flagged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AFIB_ROOT
from ..operators import pivot as pivot_ops
from ..operators import vocabulary as vocab_ops
from ..operators.features import LAB_PANEL, panel_name
from ..operators.ranking import number_in_groups
from ..staging import Workspace
from ..tables import Tables
from .omop import OmopCohort
from .raw import RawCohort

LABEL = "target_ecg_afib"

def holdout_flag(key: str, seed: int = 17, folds: int = 5) -> F.Column:
    """Deterministic one-in-``folds`` holdout by a hash of the key."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(folds)) == 0


def numeric_design(
    df: DataFrame, indicator_cols: list[str], numeric_cols: list[str], without_values: set[str] = frozenset()
) -> tuple[DataFrame, list[str], list[str]]:
    """Positional feature columns: indicators with null as 0, numerics plus a missing flag.

    Returns the frame (built in one projection, however many features), the
    numeric columns still to impute, and every feature column for the assembler.
    """
    extra, features, to_impute = [], [], []
    for i, c in enumerate(indicator_cols):
        extra.append(F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(0.0)).alias(f"_ind{i}"))
        features.append(f"_ind{i}")
    for i, c in enumerate(numeric_cols):
        if c in without_values:
            continue
        extra += [F.col(f"`{c}`").cast("double").alias(f"_num{i}"), F.col(f"`{c}`").isNull().cast("double").alias(f"_miss{i}")]
        features += [f"_num{i}", f"_miss{i}"]
        to_impute.append(f"_num{i}")
    return df.select("*", *extra), to_impute, features


def columns_without_values(df: DataFrame, cols: list[str]) -> set[str]:
    """Those of ``cols`` that are null in every row; they have no mean to impute and tell a model nothing."""
    if not cols:
        return set()
    counts = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    return {c for c, n in zip(cols, counts) if not n}


def logistic_pipeline(to_impute: list[str], features: list[str], reg: float = 0.01) -> Pipeline:
    stages = []
    if to_impute:
        stages.append(Imputer(strategy="mean", inputCols=to_impute, outputCols=to_impute))
    stages.append(VectorAssembler(inputCols=features, outputCol="_features", handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="_features", labelCol=LABEL, maxIter=50, regParam=reg))
    return Pipeline(stages=stages)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Model output with ``score`` = probability of the positive class."""
    return model.transform(df).withColumn("score", vector_to_array("probability")[1])


def auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve, or None when only one class is present."""
    counts = scored.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(LABEL)).alias("pos")).first()
    if not counts["n"] or not counts["pos"] or counts["pos"] == counts["n"]:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol=LABEL, metricName="areaUnderROC")
    return float(evaluator.evaluate(scored.withColumn(LABEL, F.col(LABEL).cast("double"))))


# --- phenotype risk model on the coded-event matrix --------------------------


def feature_vectors(tall: DataFrame, head: DataFrame, names: list[str]) -> DataFrame:
    """One dense feature vector per person of ``head``, built from the tall features.

    The vector holds every condition indicator (absent = 0), every
    measurement value (absent = 0) with a flag for its presence, then birth
    year with its missing flag and a female flag. It is assembled from the
    person's entries, so no plan is as wide as the feature list, and stored
    sparse: most persons lack most features.
    """
    conditions = [n for n in names if n.startswith("condition_")]
    ordered = conditions + [n for n in names if not n.startswith("condition_")]
    n, c = len(ordered), len(conditions)
    per_person = pivot_ops.feature_map(tall, ordered).withColumnRenamed("subject_id", "person_id")
    dense = pivot_ops.dense_values(F.coalesce(F.col("_m"), pivot_ops.no_entries()), n)
    values = F.transform("_dense", lambda v: F.coalesce(v, F.lit(0.0)))
    flags = F.transform(F.slice("_dense", c + 1, max(n - c, 0)), lambda v: v.isNotNull().cast("double"))
    person = F.array(
        F.coalesce(F.col("year_of_birth").cast("double"), F.lit(0.0)),
        F.col("year_of_birth").isNull().cast("double"),
        F.coalesce((F.lower(F.col("gender")) == "female").cast("double"), F.lit(0.0)),
    )
    rows = head.join(per_person, "person_id", "left").withColumn("_dense", dense)
    whole = rows.select("person_id", LABEL, array_to_vector(F.concat(values, flags, person)).alias("_whole"))
    return VectorAssembler(inputCols=["_whole"], outputCol="_features").transform(whole).drop("_whole")


def risk_model_scores(vectors: DataFrame) -> DataFrame:
    """Train on four folds of the feature vectors, score every person."""
    design = vectors.withColumn("_holdout", holdout_flag("person_id")).persist()
    lr = LogisticRegression(featuresCol="_features", labelCol=LABEL, maxIter=50, regParam=0.01)
    model = lr.fit(design.filter(~F.col("_holdout")))
    scored = model.transform(design).withColumn("score", vector_to_array("probability")[1])
    return scored.select(
        "person_id", LABEL,
        F.when(F.col("_holdout"), F.lit("holdout")).otherwise(F.lit("train")).alias("split"),
        "score", F.col("prediction").cast("int").alias("prediction"),
    )


def afib_risk_model(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Phenotype risk score for every person of the coded-event matrix.

    The model sees the matrix's features as one vector per person, built
    from the staged tall table and the matrix head.
    """
    c = OmopCohort(Tables(spark, source_dir), Workspace.fresh(spark, "risk-model"), root)
    c.stage_patient_index()
    c.stage_target_labels()
    tall = c.stage_tall_features()
    names = pivot_ops.discover_feature_names(tall)
    return risk_model_scores(feature_vectors(tall, c.matrix_head(), names))


# --- validating a coded-event model on the raw-extract cohort ----------------


def shared_lab_features(
    measurement: DataFrame, concept: DataFrame, patient_index: DataFrame, lab_concepts: DataFrame, panel: dict[int, str] = LAB_PANEL
) -> DataFrame:
    """Per person, the latest value up to the index date of each panel lab.

    ``lab_concepts`` names the measurement concepts of each lab item. Returns
    one row per person with one column per panel name.
    """
    valid = vocab_ops.valid_concepts(concept).select(F.col("concept_id").alias("measurement_concept_id"))
    of_panel = lab_concepts.filter(F.col("itemid").isin(list(panel))).select("measurement_concept_id", panel_name("itemid", panel).alias("feature_name"))
    lookup = of_panel.join(valid, "measurement_concept_id").distinct()
    idx = patient_index.filter(F.col("index_date").isNotNull()).select("person_id", "index_date")
    history = (
        measurement.filter(F.col("value_as_number").isNotNull())
        .select("person_id", "measurement_concept_id", "measurement_date", "value_as_number")
        .join(lookup, "measurement_concept_id")
        .join(idx, "person_id")
        .filter(F.col("measurement_date") <= F.col("index_date"))
    )
    latest = history.groupBy("person_id", "feature_name").agg(
        F.max(F.struct("measurement_date", "value_as_number")).alias("_last")
    )
    tall = latest.select(F.col("person_id").alias("subject_id"), "feature_name", F.col("_last.value_as_number").alias("feature_value"))
    return pivot_ops.pivot_features(tall, pivot_ops.byte_order(panel.values()))


def model_validation(train: DataFrame, validation: DataFrame, labs: list[str]) -> DataFrame:
    """Fit on four fifths of ``train`` over the shared lab columns; report AUC on the held-out fifth and on ``validation``."""
    held_out = holdout_flag("subject_id")
    fitted, rest = train.filter(~held_out), train.filter(held_out)
    empty = columns_without_values(fitted, labs)
    design, to_impute, features = numeric_design(fitted, [], labs, empty)
    spark = train.sparkSession

    def counts(df):
        r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(LABEL)).alias("pos")).first()
        return int(r["n"]), int(r["pos"] or 0)

    aucs = [None, None]
    if features and design.count():
        model = logistic_pipeline(to_impute, features).fit(design)
        aucs = [auc(score(model, numeric_design(df, [], labs, empty)[0])) for df in (rest, validation)]
    return spark.createDataFrame(
        [(*counts(train), aucs[0], *counts(validation), aucs[1])],
        "train_rows bigint, train_positives bigint, holdout_auc double, "
        "validation_rows bigint, validation_positives bigint, validation_auc double",
    )


def afib_model_validation(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Train on the coded-event cohort's panel labs, report discrimination on the whole raw cohort."""
    t = Tables(spark, source_dir)
    ws = Workspace.fresh(spark, "model-validation")
    omop = OmopCohort(t, ws.sub("omop"), root)
    index = omop.stage_patient_index()
    labels = omop.stage_target_labels()
    wide = shared_lab_features(t["measurement"], t["concept"], index, t["lab_concept_map"])
    train = ws.write(labels.join(wide, "subject_id", "left"), "train")
    raw_matrix = RawCohort(t, ws.sub("raw"), full_population=True).run()
    return model_validation(train, raw_matrix, pivot_ops.byte_order(LAB_PANEL.values()))


# --- propensity score matching on the raw-extract cohort ---------------------


def propensity_scores(filtered: DataFrame, labs: list[str]) -> DataFrame:
    """Probability of being a case from age, gender and the panel labs."""
    base = filtered.withColumn("_female", (F.col("gender") == "F").cast("double"))
    numeric = ["age"] + labs
    design, to_impute, features = numeric_design(base, ["_female"], numeric, columns_without_values(base, numeric))
    model = logistic_pipeline(to_impute, features).fit(design)
    return score(model, design).select("subject_id", LABEL, "score")


def match_on_score(scored: DataFrame, ws: Workspace, caliper_sd: float = 0.2, passes: int = 4, parts: int = 64) -> DataFrame:
    """1:1 case-control pairs whose scores' logits differ by at most a caliper of ``caliper_sd`` standard deviations.

    Scores are cut into bins one caliper wide; inside a bin every case is paired with a distinct control until one
    side runs out. Those left over are tried again in the next pass, whose bins begin ``1 / passes`` of a caliper further on.
    In the end no case and control closer than ``1 - 1 / passes`` calipers are both left over. Each pass is a written table.
    """
    eps = 1e-12
    logit = F.log((F.col("score") + eps) / (F.lit(1.0) - F.col("score") + eps))
    left = ws.write(scored.select("subject_id", LABEL, "score").withColumn("_logit", logit), "scored")
    sd = left.agg(F.stddev_samp("_logit")).first()[0] or 0.0
    width = caliper_sd * sd if sd > 0 else 1.0
    found = []
    for i in range(passes):
        binned = left.withColumn("_bin", F.floor(F.col("_logit") / F.lit(width) + F.lit(i / passes)))
        part = F.pmod(F.xxhash64("subject_id"), F.lit(parts))
        ranked = number_in_groups(binned, ["_bin", LABEL], part, ["_logit", "subject_id"], "_rank")
        side = lambda label, name: ranked.filter(F.col(LABEL) == label).select(
            "_bin", "_rank", F.col("subject_id").alias(f"{name}_subject_id"), F.col("score").alias(f"{name}_score")
        )
        pairs = side(1, "case").join(side(0, "control"), ["_bin", "_rank"]).select(
            F.lit(i + 1).alias("matching_pass"), "case_subject_id", "control_subject_id", "case_score", "control_score"
        )
        found.append(ws.write(pairs, f"pairs-{i}"))
        if i + 1 < passes:
            taken = found[-1].select(F.explode(F.array("case_subject_id", "control_subject_id")).alias("subject_id"))
            left = ws.write(left.join(taken, "subject_id", "left_anti"), f"left-{i}")
    return reduce(DataFrame.union, found)


def propensity_score_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """All raw-cohort cases matched 1:1 to controls on the propensity of being a case."""
    c = RawCohort(Tables(spark, source_dir), Workspace.fresh(spark, "propensity"), full_population=True)
    c.run()
    filtered = c.stage_filtered()
    labs = pivot_ops.byte_order(set(LAB_PANEL.values()))
    return match_on_score(propensity_scores(filtered, labs), c.ws.sub("matching"))

