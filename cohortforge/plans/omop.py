"""The coded-event route: phenotype by concept hierarchy, matrix, profile.

:class:`OmopCohort` runs the route stage by stage. Each stage writes its
result to the workspace and later stages read the written table, so any
stage can be rerun alone and a lost executor never forces a recompute from
the raw events. The job functions at the bottom take ``(spark, source_dir)``
and build the stages in a fresh workspace under the session's shared folder.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from .. import AFIB_ROOT
from ..operators import cohort as cohort_ops
from ..operators import features as feature_ops
from ..operators import hierarchy, overlap
from ..operators import pivot as pivot_ops
from ..operators import profile as profile_ops
from ..operators import replacement
from ..operators import sketches
from ..operators import vocabulary as vocab_ops
from ..sources.vocabulary_store import read_vocabulary_table
from ..staging import Workspace
from ..tables import Tables

MATRIX_HEAD = ["person_id", "index_date", "year_of_birth", "gender", "target_ecg_afib"]

VALUES_PER_TASK = 1_000_000
VALUES_PER_FILE = 4_000_000
"""Persons times columns, most of them null, that one file of the stored matrix stands for."""


class OmopCohort:
    """Cases, controls, labels, features and the wide matrix for one phenotype root."""

    def __init__(self, tables: Mapping[str, DataFrame], workspace: Workspace | None = None, root: int = AFIB_ROOT):
        self.t = tables
        self.ws = workspace
        self.root = root

    # -- lazily composed pieces ----------------------------------------------
    def concept_set(self) -> DataFrame:
        return vocab_ops.phenotype_concept_set(self.t["concept"], self.t["concept_ancestor"], self.root)

    def phenotype_events(self) -> DataFrame:
        return cohort_ops.phenotype_events(self.t["condition_occurrence"], self.concept_set())

    def cases(self) -> DataFrame:
        return cohort_ops.case_index(self.phenotype_events())

    def controls(self, cases: DataFrame | None = None) -> DataFrame:
        cases = cases if cases is not None else self.cases()
        return cohort_ops.control_index(self.t["person"], self.t["visit_occurrence"], cases)

    def index_plan(self) -> DataFrame:
        cases = self.cases()
        return cohort_ops.patient_index(cases, self.controls(cases))

    def condition_features(self, index: DataFrame) -> DataFrame:
        return feature_ops.condition_features(
            self.t["condition_occurrence"], self.t["concept"], self.t["concept_ancestor"], index, self.root
        )

    def latest_measurements(self, index: DataFrame) -> DataFrame:
        return feature_ops.latest_measurements(self.t["measurement"], self.t["concept"], index)

    def tall_plan(self, index: DataFrame) -> DataFrame:
        return feature_ops.tall_features(self.condition_features(index), self.latest_measurements(index))

    # -- staged stages --------------------------------------------------------
    def _workspace(self) -> Workspace:
        if self.ws is None:
            raise RuntimeError("this stage writes a table; construct OmopCohort with a workspace")
        return self.ws

    def stage_patient_index(self) -> DataFrame:
        return self._workspace().write(self.index_plan(), "patient_index")

    def patient_index(self) -> DataFrame:
        return self._workspace().read("patient_index")

    def stage_target_labels(self) -> DataFrame:
        return self._workspace().write(cohort_ops.target_labels(self.patient_index()), "target_labels")

    def target_labels(self) -> DataFrame:
        return self._workspace().read("target_labels")

    def stage_tall_features(self) -> DataFrame:
        return self._workspace().write(self.tall_plan(self.patient_index()), "tall_features")

    def tall_features(self) -> DataFrame:
        return self._workspace().read("tall_features")

    def matrix_head(self) -> DataFrame:
        """Person, index date, birth year, gender name and label: the first five matrix columns."""
        person = self.t["person"].select("person_id", "year_of_birth", "gender_concept_id")
        head = person.join(self.patient_index().select("person_id", "index_date"), "person_id")
        head = vocab_ops.decode_concepts(
            head, self.t["concept"], "gender_concept_id", "gender", required=False, valid_only=True
        )
        labels = self.target_labels().select(F.col("subject_id").alias("person_id"), "target_ecg_afib")
        head = head.join(labels, "person_id", "left")
        return head.select(
            "person_id",
            "index_date",
            "year_of_birth",
            "gender",
            F.coalesce(F.col("target_ecg_afib"), F.lit(0)).alias("target_ecg_afib"),
        )

    def stage_matrix(self, max_columns: int | None = None) -> DataFrame:
        """The wide matrix with one column per feature name found in the tall table.

        It is stored as one JSON object per person, which names only the columns in which that person has a value. So
        writing it takes as long as there are values, not persons times columns.
        """
        tall, head, ws = self.tall_features(), self.matrix_head(), self._workspace()
        names = pivot_ops.discover_feature_names(tall, max_columns)
        labels = pivot_ops.column_labels(names)
        ws.write(pivot_ops.label_table(ws.spark, names, labels), "omop_feature_matrix_columns")
        files = 1 + head.count() * (len(names) + len(MATRIX_HEAD)) // VALUES_PER_FILE
        objects = pivot_ops.feature_objects(tall, names, labels).withColumnRenamed("subject_id", "person_id")
        rows = head.join(objects, "person_id", "left").repartition(files, "person_id")
        ws.write_lines(rows.select(pivot_ops.joined_objects(F.to_json(F.struct(*MATRIX_HEAD)), F.col("_object"))), "omop_feature_matrix")
        return self.matrix()

    def stage_selected_matrix(
        self, names: list[str] | None = None, k: int = 100, max_columns: int = pivot_ops.DEFAULT_MAX_COLUMNS
    ) -> DataFrame:
        """The matrix restricted to ``names`` (default: the ``k`` most widely held features).

        It is returned unwritten: its columns are named exactly as listed, and names that differ only in case
        can't be stored in one Parquet table.
        """
        tall = self.tall_features()
        if names is None:
            names = pivot_ops.top_features_by_persons(tall, k)
        pivot_ops.check_width(names, max_columns)
        return self._assemble(tall, names, list(names))

    def _assemble(self, tall: DataFrame, names: list[str], labels: list[str]) -> DataFrame:
        """The five head columns, then one column per feature, for every person of the head.

        The narrow rows (head plus one feature map per person) are spread over
        enough tasks that each makes about ``VALUES_PER_TASK`` values: filling
        many columns is CPU-bound per column, and adaptive execution
        would otherwise pack the small narrow input into a single task.
        """
        per_person = pivot_ops.feature_map(tall, names).withColumnRenamed("subject_id", "person_id")
        head = self.matrix_head()
        tasks = max(1, head.count() * (len(names) + len(MATRIX_HEAD)) // VALUES_PER_TASK)
        spread = head.join(per_person, "person_id", "left").repartition(tasks, "person_id")
        return pivot_ops.expand_map(spread, MATRIX_HEAD, labels)

    def matrix(self) -> DataFrame:
        """The stored matrix, with its columns in order."""
        ws = self._workspace()
        labels = [r["label"] for r in ws.read("omop_feature_matrix_columns").orderBy("_slot").collect()]
        schema = StructType([*self.matrix_head().schema.fields, *(StructField(label, DoubleType()) for label in labels)])
        return ws.read_lines("omop_feature_matrix", schema)

    def run(self) -> DataFrame:
        """All stages in order; returns the stored matrix."""
        self.stage_patient_index()
        self.stage_target_labels()
        self.stage_tall_features()
        return self.stage_matrix()


def omop_profile(matrix: DataFrame, concept: DataFrame, root: int = AFIB_ROOT) -> DataFrame:
    """Birth-year, gender and label summary of a coded-event matrix, with concept ids."""
    continuous = profile_ops.continuous_summary(matrix, [("Demographics", "Year of Birth", "year_of_birth")])
    demographics = profile_ops.categorical_summary(matrix, [("Demographics", "Gender", F.col("gender"), True)])
    target = profile_ops.categorical_summary(
        matrix, [("Target / Outcome", "Atrial Fibrillation (Target)", F.col("target_ecg_afib"), False)]
    )
    lookup = vocab_ops.standard_name_lookup(concept)
    rows = profile_ops.stack_summaries(
        profile_ops.attach_concept_ids(continuous, lookup),
        profile_ops.attach_concept_ids(demographics, lookup),
        profile_ops.attach_concept_ids(target, lookup, F.lit(root).cast("bigint")),
    )
    cols = ["variable_role", "variable_name", "omop_concept_id", "data_type", "category_value",
            "metric_mean_or_count", "metric_sd_or_proportion"]
    return profile_ops.order_profile(rows.select(*cols))


# --- jobs: (spark, source_dir) -> DataFrame ----------------------------------


def _cohort(spark: SparkSession, source_dir: str, root: int, name: str) -> OmopCohort:
    return OmopCohort(Tables(spark, source_dir), Workspace.fresh(spark, name), root)


def phenotype_concept_set(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Valid descendants of the phenotype root, as ``(concept_id, concept_name)``."""
    return OmopCohort(Tables(spark, source_dir), root=root).concept_set()


def phenotype_events(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Condition records coded with a valid descendant of the root."""
    return OmopCohort(Tables(spark, source_dir), root=root).phenotype_events()


def case_index(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Each case's earliest valid phenotype diagnosis date."""
    return OmopCohort(Tables(spark, source_dir), root=root).cases()


def control_index(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Each non-case person's latest visit date (null without visits)."""
    return OmopCohort(Tables(spark, source_dir), root=root).controls()


def patient_index(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Cases and controls with index date and flag, written as the first stage table."""
    return _cohort(spark, source_dir, root, "patient-index").stage_patient_index()


def vocabulary_update_impact(
    spark: SparkSession, source_dir: str, store_dir: str, old_version: str, new_version: str, root: int = AFIB_ROOT
) -> DataFrame:
    """Persons whose case status or index date differs between two versions of a vocabulary store.

    The patient index is built from each version. A person missing from one of the two has nulls there.
    """

    def index(version: str, side: str) -> DataFrame:
        given = {name: read_vocabulary_table(spark, store_dir, name, version) for name in ("concept", "concept_ancestor")}
        cohort = OmopCohort(Tables(spark, source_dir, given), Workspace.fresh(spark, f"patient-index-{side}"), root)
        return cohort.stage_patient_index().select(
            "person_id", F.col("is_target").alias(f"{side}_is_target"), F.col("index_date").alias(f"{side}_index_date")
        )

    both = index(old_version, "old").join(index(new_version, "new"), "person_id", "full")
    same = F.col("old_is_target").eqNullSafe(F.col("new_is_target")) & F.col("old_index_date").eqNullSafe(F.col("new_index_date"))
    return both.filter(~same).select("person_id", "old_is_target", "new_is_target", "old_index_date", "new_index_date")


def target_labels(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Binary label per indexed person, staged after the patient index."""
    c = _cohort(spark, source_dir, root, "target-labels")
    c.stage_patient_index()
    return c.stage_target_labels()


def first_visit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest visit start date of each person."""
    return cohort_ops.first_visit(Tables(spark, source_dir)["visit_occurrence"])


def latest_measurements(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Latest value per person and valid measurement concept up to the index date."""
    c = OmopCohort(Tables(spark, source_dir), root=root)
    return c.latest_measurements(c.index_plan())


def condition_features(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Non-target conditions up to the index date as indicator rows."""
    c = OmopCohort(Tables(spark, source_dir), root=root)
    return c.condition_features(c.index_plan())


def tall_features(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Long-format features, written as a stage table after the patient index."""
    c = _cohort(spark, source_dir, root, "tall-features")
    c.stage_patient_index()
    return c.stage_tall_features()


def omop_feature_matrix(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """The wide coded-event matrix; every stage is written as a table on the way."""
    return _cohort(spark, source_dir, root, "omop-matrix").run()


def omop_feature_matrix_selected(
    spark: SparkSession, source_dir: str, root: int = AFIB_ROOT, names: list[str] | None = None, k: int = 100
) -> DataFrame:
    """The matrix restricted to a feature list (default: the 100 most widely held)."""
    c = _cohort(spark, source_dir, root, "omop-matrix-selected")
    c.stage_patient_index()
    c.stage_target_labels()
    c.stage_tall_features()
    return c.stage_selected_matrix(names, k)


def case_reconciliation(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Case counts at the index, label and matrix stages, in one row.

    Matrix rows are exactly the rows of its head (person joined to the
    index), so the matrix count reads the head and never builds the feature
    columns.
    """
    c = _cohort(spark, source_dir, root, "case-reconciliation")
    c.stage_patient_index()
    c.stage_target_labels()
    return profile_ops.case_counts(c.patient_index(), c.target_labels(), c.matrix_head())


def standard_name_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-cased standard concept names with their smallest concept id."""
    return vocab_ops.standard_name_lookup(Tables(spark, source_dir)["concept"])


def omop_cohort_profile(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Summary of the coded-event matrix with concept ids for categories.

    The profile reads birth year, gender and label only: the matrix head,
    which has the matrix's rows without its feature columns.
    """
    tables = Tables(spark, source_dir)
    c = OmopCohort(tables, Workspace.fresh(spark, "omop-profile"), root)
    c.stage_patient_index()
    c.stage_target_labels()
    return omop_profile(c.matrix_head(), tables["concept"], root)


def measurements_near_first_visit(spark: SparkSession, source_dir: str, days: int = 2) -> DataFrame:
    """Measurements from each person's first visit up to two days later, named."""
    t = Tables(spark, source_dir)
    return feature_ops.measurements_near_first_visit(
        t["measurement"], cohort_ops.first_visit(t["visit_occurrence"]), t["concept"], days
    )


FIRST_ADMISSION_ORDER = ["person_id", "measurement_date", "measurement_name", "value_as_number", "unit", "first_adm_date"]


def first_admission_measurements(spark: SparkSession, source_dir: str, n: int = 50) -> DataFrame:
    """The first ``n`` measurements near the first visit in a total order."""
    near = measurements_near_first_visit(spark, source_dir).drop("measurement_id")
    out = feature_ops.preview_in_order(near, FIRST_ADMISSION_ORDER, n)
    return out.select("person_id", "measurement_name", "measurement_date", "value_as_number", "unit", "first_adm_date")


def multi_phenotype_case_index(spark: SparkSession, source_dir: str, roots: list[int] | None = None) -> DataFrame:
    """Earliest valid diagnosis per person under every root of a list (default: every inner node)."""
    t = Tables(spark, source_dir)
    root_df = None
    if roots is not None:
        root_df = spark.createDataFrame([(int(r),) for r in roots], "root_concept_id bigint")
    return cohort_ops.multi_phenotype_case_index(t["condition_occurrence"], t["concept"], t["concept_ancestor"], root_df)


def approx_feature_coverage(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """Approximate distinct persons per feature name of the staged tall table."""
    c = _cohort(spark, source_dir, root, "feature-coverage")
    c.stage_patient_index()
    return sketches.feature_coverage(c.stage_tall_features())


def concept_ancestor_closure(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hierarchy closure rebuilt from its direct links, to any depth."""
    ca = Tables(spark, source_dir)["concept_ancestor"]
    ws = Workspace.fresh(spark, "closure")
    return hierarchy.closure_from_links(hierarchy.direct_links(ca), hierarchy.self_links(ca), ws)


def risk_set_control_sampling(
    spark: SparkSession, source_dir: str, root: int = AFIB_ROOT, k: int = 4, seed: int = 42
) -> DataFrame:
    """Up to ``k`` controls per case, drawn from the persons at risk on the case's index date."""
    from ..operators import riskset

    c = _cohort(spark, source_dir, root, "risk-set")
    index = c.stage_patient_index()
    cases = index.filter(F.col("is_target") == 1).select("person_id", "index_date")
    return riskset.risk_set_controls(c.t["person"], c.t["visit_occurrence"], cases, c.ws.sub("risk_set"), k, seed)


def feature_event_attrition(spark: SparkSession, source_dir: str, root: int = AFIB_ROOT) -> DataFrame:
    """How many conditions and measurements the coded features use, and why they leave out the others."""
    c = _cohort(spark, source_dir, root, "attrition")
    index = c.stage_patient_index()
    return feature_ops.event_fates(c.t["condition_occurrence"], c.t["measurement"], c.t["concept"], c.t["concept_ancestor"], index, root)


def phenotype_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many persons share each pair of phenotypes of the hierarchy, estimated where both are common.

    Pairs of which one lies below the other are left out, as they overlap by definition.
    """
    index = Workspace.fresh(spark, "phenotype-overlap").write(multi_phenotype_case_index(spark, source_dir), "case_index")
    shared = overlap.shared_members(index.select(F.col("root_concept_id").alias("group"), F.col("person_id").alias("member")))
    pairs = shared.withColumnsRenamed({"first": "first_concept_id", "second": "second_concept_id"})
    related = Tables(spark, source_dir)["concept_ancestor"].select(
        F.least("ancestor_concept_id", "descendant_concept_id").alias("first_concept_id"),
        F.greatest("ancestor_concept_id", "descendant_concept_id").alias("second_concept_id"),
    )
    return pairs.join(related, ["first_concept_id", "second_concept_id"], "left_anti")


def current_concepts(spark: SparkSession, source_dir: str, links: DataFrame) -> DataFrame:
    """Every concept with the valid one that stands for it, by following ``links`` (``concept_id``, ``replaced_by``)."""
    return replacement.current_concepts(Tables(spark, source_dir)["concept"], links, Workspace.fresh(spark, "current-concepts"))


def case_index_with_replacements(spark: SparkSession, source_dir: str, links: DataFrame, root: int = AFIB_ROOT) -> DataFrame:
    """Cases and index dates when old diagnoses count under the concepts that replace their retired ones."""
    c = OmopCohort(Tables(spark, source_dir), root=root)
    return replacement.case_index_by_current_concept(c.t["condition_occurrence"], current_concepts(spark, source_dir, links), c.concept_set())
