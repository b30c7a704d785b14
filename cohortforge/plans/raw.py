"""The raw-extract route: phenotype by diagnosis title, lab-panel matrix, profile.

:class:`RawCohort` runs the route stage by stage over hospital extracts:
sample patients, index each at their latest admission, label by diagnosis
codes whose title matches a phrase, take the latest panel lab inside a
lookback, pivot, append demographics and filter. Every stage is written to
the workspace and read back by the next. With ``full_population=True`` the
sample is replaced by every patient.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cohort as cohort_ops
from ..operators import features as feature_ops
from ..operators import pivot as pivot_ops
from ..operators import profile as profile_ops
from ..operators import sketches
from ..operators import vocabulary as vocab_ops
from ..operators.features import LAB_PANEL
from ..staging import Workspace
from ..tables import Tables

DEFAULT_PHRASE = "atrial fibrillation"


class RawCohort:
    """Index, labels, lab features and the matrix of a raw-extract cohort."""

    def __init__(
        self,
        tables: Mapping[str, DataFrame],
        workspace: Workspace | None = None,
        *,
        n: int = 10000,
        seed: int = 42,
        phrase: str = DEFAULT_PHRASE,
        panel: dict[int, str] = LAB_PANEL,
        days: int = 180,
        full_population: bool = False,
    ):
        self.t = tables
        self.ws = workspace
        self.n, self.seed, self.phrase, self.panel, self.days = n, seed, phrase, panel, days
        self.full_population = full_population

    def _workspace(self) -> Workspace:
        if self.ws is None:
            raise RuntimeError("this stage writes a table; construct RawCohort with a workspace")
        return self.ws

    # -- lazily composed pieces ----------------------------------------------
    def population(self) -> DataFrame:
        patients = self.t["patients"]
        if self.full_population:
            return patients.select("subject_id")
        return cohort_ops.sample_patients(patients, self.n, self.seed)

    def index_plan(self) -> DataFrame:
        return cohort_ops.latest_admission(self.t["admissions"], self.population())

    def codes(self) -> DataFrame:
        return vocab_ops.codes_by_title(self.t["d_icd_diagnoses"], self.phrase)

    def diagnosed(self, index: DataFrame) -> DataFrame:
        return cohort_ops.diagnosed_by_index(self.t["diagnoses_icd"], self.t["admissions"], index, self.codes())

    def feature_names(self) -> list[str]:
        return pivot_ops.byte_order(set(self.panel.values()))

    # -- staged stages --------------------------------------------------------
    def stage_cohort_index(self) -> DataFrame:
        return self._workspace().write(self.index_plan(), "cohort_index")

    def cohort_index(self) -> DataFrame:
        return self._workspace().read("cohort_index")

    def stage_target_labels(self) -> DataFrame:
        index = self.cohort_index()
        return self._workspace().write(cohort_ops.flag_cohort(index, self.diagnosed(index)), "target_labels")

    def target_labels(self) -> DataFrame:
        return self._workspace().read("target_labels")

    def stage_tall_features(self) -> DataFrame:
        tall = feature_ops.raw_tall_features(self.t["labevents"], self.cohort_index(), self.panel, self.days)
        return self._workspace().write(tall, "tall_features")

    def tall_features(self) -> DataFrame:
        return self._workspace().read("tall_features")

    def stage_matrix(self) -> DataFrame:
        """Index, label and one column per panel lab (the whole panel, even labs nobody has)."""
        names = self.feature_names()
        wide = pivot_ops.pivot_features(self.tall_features(), names)
        labels = self.target_labels()
        matrix = (
            self.cohort_index()
            .select("subject_id", "index_date")
            .join(labels, "subject_id", "left")
            .join(wide, "subject_id", "left")
            .select(
                "subject_id",
                "index_date",
                F.coalesce(F.col("target_ecg_afib"), F.lit(0)).alias("target_ecg_afib"),
                *[F.col(f"`{c}`") for c in names],
            )
        )
        return self._workspace().write(matrix, "feature_matrix")

    def matrix(self) -> DataFrame:
        return self._workspace().read("feature_matrix")

    def stage_filtered(self, criteria: Column | None = None) -> DataFrame:
        """The matrix with ``gender`` and ``age`` appended and the criteria applied."""
        enriched = cohort_ops.attach_demographics(self.matrix(), self.t["patients"])
        return self._workspace().write(cohort_ops.apply_criteria(enriched, criteria), "filtered_feature_matrix")

    def run(self) -> DataFrame:
        """Index, labels, tall features and the matrix; returns the stored matrix."""
        self.stage_cohort_index()
        self.stage_target_labels()
        self.stage_tall_features()
        return self.stage_matrix()


def raw_profile(filtered: DataFrame, panel: dict[int, str] = LAB_PANEL) -> DataFrame:
    """Age and lab means and SDs, gender and label counts of a filtered raw matrix."""
    labs = pivot_ops.byte_order(set(panel.values()))
    continuous = profile_ops.continuous_summary(
        filtered, [("Demographics", "Anchor Age", "age")] + [("Lab Feature", name, name) for name in labs]
    )
    categorical = profile_ops.categorical_summary(
        filtered, [("Demographics", "Gender", F.col("gender"), True)] + profile_ops.target_variables(filtered)
    )
    rows = profile_ops.stack_summaries(continuous, categorical).select(*profile_ops.PROFILE_COLUMNS)
    return profile_ops.order_profile(rows)


# --- jobs: (spark, source_dir) -> DataFrame ----------------------------------


def _cohort(spark: SparkSession, source_dir: str, name: str, **kw) -> RawCohort:
    return RawCohort(Tables(spark, source_dir), Workspace.fresh(spark, name), **kw)


def icd_codes_by_title(spark: SparkSession, source_dir: str, phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Diagnosis codes whose title contains the phrase, ignoring case."""
    return vocab_ops.codes_by_title(Tables(spark, source_dir)["d_icd_diagnoses"], phrase)


def sample_patients(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Seeded uniform sample of ``n`` patients, drawn before any join to admissions."""
    return cohort_ops.sample_patients(Tables(spark, source_dir)["patients"], n, seed)


def raw_cohort_index(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Latest admission of each sampled patient, written as the cohort's first stage."""
    return _cohort(spark, source_dir, "raw-index", n=n, seed=seed).stage_cohort_index()


def latest_admission_all(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest admission of every admitted patient, without sampling."""
    return RawCohort(Tables(spark, source_dir), full_population=True).index_plan()


def diagnosed_by_index(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42,
                       phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """Cohort members with a phrase-matched diagnosis in an admission begun by their index time."""
    c = _cohort(spark, source_dir, "raw-diagnosed", n=n, seed=seed, phrase=phrase)
    return c.diagnosed(c.stage_cohort_index())


def raw_target_labels(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42,
                      phrase: str = DEFAULT_PHRASE) -> DataFrame:
    """1 if diagnosed with the phenotype by the index time, else 0, written as a stage."""
    c = _cohort(spark, source_dir, "raw-labels", n=n, seed=seed, phrase=phrase)
    c.stage_cohort_index()
    return c.stage_target_labels()


def lab_panel_events(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42, days: int = 180) -> DataFrame:
    """Numeric panel results of cohort members inside the lookback, each lab event once."""
    c = _cohort(spark, source_dir, "raw-panel-events", n=n, seed=seed, days=days)
    return feature_ops.lab_panel_events(c.t["labevents"], c.stage_cohort_index(), c.panel, days)


def raw_tall_features(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42, days: int = 180) -> DataFrame:
    """Latest numeric value per cohort member and panel lab, written as a stage."""
    c = _cohort(spark, source_dir, "raw-tall", n=n, seed=seed, days=days)
    c.stage_cohort_index()
    return c.stage_tall_features()


def lab_latest_all_items(spark: SparkSession, source_dir: str, days: int = 180) -> DataFrame:
    """Latest numeric result of every lab item per admitted patient inside the lookback."""
    t = Tables(spark, source_dir)
    index = RawCohort(t, full_population=True).index_plan()
    return feature_ops.latest_labs_in_window(t["labevents"], index, days)


def raw_feature_matrix(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Index, label and the four panel labs per sampled patient."""
    return _cohort(spark, source_dir, "raw-matrix", n=n, seed=seed).run()


def raw_feature_matrix_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw matrix over every admitted patient instead of a sample."""
    return _cohort(spark, source_dir, "raw-matrix-full", full_population=True).run()


def filtered_feature_matrix(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """The raw matrix with gender and age appended, keeping ages of at least 0."""
    c = _cohort(spark, source_dir, "raw-filtered", n=n, seed=seed)
    c.run()
    return c.stage_filtered()


def filtered_feature_matrix_full(spark: SparkSession, source_dir: str) -> DataFrame:
    """The full-population raw matrix with demographics and the default criteria."""
    c = _cohort(spark, source_dir, "raw-filtered-full", full_population=True)
    c.run()
    return c.stage_filtered()


def raw_cohort_profile(spark: SparkSession, source_dir: str, n: int = 10000, seed: int = 42) -> DataFrame:
    """Profile of the filtered sampled raw matrix."""
    return raw_profile(filtered_feature_matrix(spark, source_dir, n, seed))


def raw_population_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the filtered full-population raw matrix."""
    return raw_profile(filtered_feature_matrix_full(spark, source_dir))


def approx_lab_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and median per lab item over the whole lab table."""
    return sketches.lab_quantiles(Tables(spark, source_dir)["labevents"])
