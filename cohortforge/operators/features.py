"""Feature operators: point-in-time history, latest values and lab windows.

Every feature is computed only from events on or before the person's index
time. "Latest value" picks are grouped ``max`` over ``struct(time, value)``:
the later time wins and, on equal times, the larger value, which makes the
result independent of row order and partitioning. The aggregate is combined
map-side, so heavy-tailed persons and hot concepts are reduced before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import AFIB_ROOT
from ..functions.keys import within_days_after, within_lookback
from .vocabulary import concept_names, decode_concepts, descendant_ids

# The four lab items of the raw-extract panel, by item id, with their feature names.
LAB_PANEL = {
    51301: "White Blood Cells",
    51277: "RDW",
    51249: "MCHC",
    51006: "Urea Nitrogen",
}

TALL_COLUMNS = ["subject_id", "feature_name", "feature_value"]


def events_up_to_index(events: DataFrame, index: DataFrame, time_col: str, key: str = "person_id") -> DataFrame:
    """Events of indexed persons dated on or before their index date (the index day counts).

    An equi-join on the person with the time bound as a residual; persons
    with a null index date contribute nothing.
    """
    idx = index.filter(F.col("index_date").isNotNull()).select(F.col("person_id").alias(key), "index_date")
    return events.join(idx, key).filter(F.col(time_col) <= F.col("index_date"))


def events_in_lookback(events: DataFrame, index: DataFrame, time_col: str, days: int, key: str = "subject_id") -> DataFrame:
    """Events from ``days`` before up to the index time, both ends included."""
    return events.join(index.select(key, "index_date"), key).filter(within_lookback(time_col, "index_date", days))


def events_after_anchor(
    events: DataFrame, anchors: DataFrame, time_col: str, anchor_col: str, days: int, key: str = "person_id"
) -> DataFrame:
    """Events dated from the anchor date up to ``days`` later, both ends included."""
    return events.join(anchors.select(key, anchor_col), key).filter(within_days_after(time_col, anchor_col, days))


def exclude_target_events(
    events: DataFrame, concept_ancestor: DataFrame, root: int = AFIB_ROOT, concept_col: str = "condition_concept_id"
) -> DataFrame:
    """Drop events coded with any concept linked below the root, to keep the label out of the features."""
    return events.join(descendant_ids(concept_ancestor, root, concept_col), concept_col, "left_anti")


def select_lab_panel(labevents: DataFrame, panel: dict[int, str] = LAB_PANEL) -> DataFrame:
    """Numeric results of the panel items, named by the panel; the item filter reaches the scan."""
    return labevents.filter(F.col("valuenum").isNotNull() & F.col("itemid").isin(list(panel))).withColumn(
        "feature_name", panel_name("itemid", panel)
    )


def condition_features(
    condition_occurrence: DataFrame,
    concept: DataFrame,
    concept_ancestor: DataFrame,
    patient_index: DataFrame,
    root: int = AFIB_ROOT,
) -> DataFrame:
    """Valid, non-target conditions on or before the index date as ``condition_<name> = 1.0``.

    Records are counted per (person, concept) before the concept lookup and
    expanded back afterwards, so repeated records still give repeated rows
    while the vocabulary join sees one row per pair. Concepts linked to the
    root by any closure row are excluded to prevent target leakage.
    """
    history = events_up_to_index(
        condition_occurrence.select("person_id", "condition_concept_id", "condition_start_date"),
        patient_index, "condition_start_date",
    )
    counted = history.groupBy("person_id", "condition_concept_id").agg(F.count(F.lit(1)).alias("_n"))
    counted = exclude_target_events(counted, concept_ancestor, root)
    names = concept_names(concept, "condition_concept_id", "concept_name", valid_only=True)
    named = counted.join(names, "condition_concept_id")
    return named.select(
        F.col("person_id").alias("subject_id"),
        F.concat(F.lit("condition_"), F.col("concept_name")).alias("feature_name"),
        F.explode(F.array_repeat(F.lit(1.0), F.col("_n").cast("int"))).alias("feature_value"),
    )


def latest_measurements(measurement: DataFrame, concept: DataFrame, patient_index: DataFrame) -> DataFrame:
    """Latest non-null value per person and valid measurement concept up to the index date.

    Returns ``(subject_id, measurement_concept_id, feature_name, feature_value)``
    with ``feature_name = 'measurement_' || concept_name``. Units are ignored.
    Values are reduced to the largest of each day before the join to the
    index, which spreads a heavy person over many tasks, and to one row per
    pair before the concept lookup.
    """
    daily = (
        measurement.filter(F.col("value_as_number").isNotNull())
        .groupBy("person_id", "measurement_concept_id", "measurement_date")
        .agg(F.max("value_as_number").alias("_value"))
    )
    history = events_up_to_index(daily, patient_index, "measurement_date")
    latest = history.groupBy("person_id", "measurement_concept_id").agg(F.max_by("_value", "measurement_date").alias("_last"))
    names = concept_names(concept, "measurement_concept_id", "concept_name", valid_only=True)
    return latest.join(names, "measurement_concept_id").select(
        F.col("person_id").alias("subject_id"),
        "measurement_concept_id",
        F.concat(F.lit("measurement_"), F.col("concept_name")).alias("feature_name"),
        F.col("_last").alias("feature_value"),
    )


def tall_features(conditions: DataFrame, measurements: DataFrame) -> DataFrame:
    """Condition indicators stacked on latest measurement values, in long form."""
    return conditions.select(*TALL_COLUMNS).unionByName(measurements.select(*TALL_COLUMNS))


def measurements_near_first_visit(
    measurement: DataFrame, first_visits: DataFrame, concept: DataFrame, days: int = 2
) -> DataFrame:
    """Measurements dated from the first visit up to ``days`` later, with concept and unit names.

    The window is on dates, so two days span three calendar days. The
    measurement concept must exist (deprecated ones are kept); the unit name
    is null when the unit id is null or unknown.
    """
    near = events_after_anchor(
        measurement.select(
            "measurement_id", "person_id", "measurement_concept_id", "measurement_date", "value_as_number", "unit_concept_id"
        ),
        first_visits, "measurement_date", "first_adm_date", days,
    )
    named = decode_concepts(
        near, concept, "measurement_concept_id", "measurement_name", required=True, valid_only=False
    )
    with_unit = decode_concepts(
        named, concept, "unit_concept_id", "unit", required=False, valid_only=False
    )
    return with_unit.select(
        "measurement_id", "person_id", "measurement_name", "measurement_date", "value_as_number", "unit", "first_adm_date"
    )


def preview_in_order(df: DataFrame, order: list[str], n: int = 50) -> DataFrame:
    """The first ``n`` rows in a total order, all columns ascending with nulls last."""
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in order]).limit(n)


# --- raw-extract route -------------------------------------------------------


def panel_name(itemid: str = "itemid", panel: dict[int, str] = LAB_PANEL):
    """Feature name of a panel item id, as a literal map lookup evaluated in the JVM."""
    pairs = []
    for item, name in panel.items():
        pairs += [F.lit(item).cast("bigint"), F.lit(name)]
    return F.create_map(*pairs)[F.col(itemid)]


def _labs_in_window(labevents: DataFrame, index: DataFrame, days: int, items: list[int] | None) -> DataFrame:
    labs = labevents.filter(F.col("valuenum").isNotNull())
    if items is not None:
        labs = labs.filter(F.col("itemid").isin(items))
    return events_in_lookback(
        labs.select("labevent_id", "subject_id", "itemid", "charttime", "valuenum"), index, "charttime", days
    )


def lab_panel_events(
    labevents: DataFrame, cohort_index: DataFrame, panel: dict[int, str] = LAB_PANEL, days: int = 180
) -> DataFrame:
    """Numeric panel results of cohort members from ``days`` before up to the index time.

    One row per distinct ``labevent_id``; re-delivered copies collapse. The
    item filter reaches the Parquet scan. Copies share their subject, so the
    de-duplication keys on (subject, event) and reuses the join's partitioning.
    """
    panel_labs = select_lab_panel(labevents, panel).select(
        "labevent_id", "subject_id", "feature_name", "charttime", "valuenum"
    )
    labs = events_in_lookback(panel_labs, cohort_index, "charttime", days)
    return labs.dropDuplicates(["subject_id", "labevent_id"]).select(
        "labevent_id", "subject_id", "feature_name", "charttime", "valuenum"
    )


def latest_labs_in_window(
    labevents: DataFrame, index: DataFrame, days: int = 180, items: list[int] | None = None
) -> DataFrame:
    """Latest numeric result per subject and item inside the lookback.

    Returns ``(subject_id, itemid, charttime, feature_value)``; the latest
    charttime wins and, on equal times, the larger value. Re-delivered rows
    change nothing.
    """
    labs = _labs_in_window(labevents, index, days, items)
    latest = labs.groupBy("subject_id", "itemid").agg(F.max(F.struct("charttime", "valuenum")).alias("_last"))
    return latest.select(
        "subject_id", "itemid", F.col("_last.charttime").alias("charttime"), F.col("_last.valuenum").alias("feature_value")
    )


def raw_tall_features(
    labevents: DataFrame, cohort_index: DataFrame, panel: dict[int, str] = LAB_PANEL, days: int = 180
) -> DataFrame:
    """Latest numeric value per cohort member and panel lab within the lookback."""
    latest = latest_labs_in_window(labevents, cohort_index, days, list(panel))
    return latest.select("subject_id", panel_name("itemid", panel).alias("feature_name"), "feature_value")


# --- what the coded features leave out ----------------------------------------


def event_fates(
    condition_occurrence: DataFrame,
    measurement: DataFrame,
    concept: DataFrame,
    concept_ancestor: DataFrame,
    patient_index: DataFrame,
    root: int = AFIB_ROOT,
) -> DataFrame:
    """How many records of each table the coded features use, and why they leave out the others.

    Each record has the first fate that applies: ``no index``, ``after index`` (or undated), ``unknown concept``, ``retired concept``,
    ``target`` (conditions), ``no value`` and ``superseded`` (measurements), or ``used``. Of the values that could be a person's latest
    of a concept one is used, so records are counted for each person and concept and never put in order.
    """
    index = patient_index.filter(F.col("index_date").isNotNull()).select("person_id", "index_date")
    target = descendant_ids(concept_ancestor, root).distinct().withColumn("_target", F.lit(True))
    known = concept.select("concept_id", F.col("invalid_reason").isNotNull().alias("_retired")).join(target, "concept_id", "left")

    def counted(events: DataFrame, table: str, date: str, own_fate) -> DataFrame:
        # The concept's fate is settled once for each person and concept.
        dated = events.join(index, "person_id", "left").withColumn(
            "_early", F.when(F.col("index_date").isNull(), "no index").when(~F.coalesce(F.col(date) <= F.col("index_date"), F.lit(False)), "after index")
        )
        pairs = dated.groupBy("person_id", "concept_id", "_early", "_empty").agg(F.count(F.lit(1)).alias("_n")).join(known, "concept_id", "left")
        fate = (
            F.when(F.col("_early").isNotNull(), F.col("_early"))
            .when(F.col("_retired").isNull(), "unknown concept")
            .when(F.col("_retired"), "retired concept")
            .otherwise(own_fate)
        )
        return pairs.select(F.lit(table).alias("table_name"), "person_id", fate.alias("fate"), "_n")

    conditions = counted(
        condition_occurrence.select("person_id", F.col("condition_concept_id").alias("concept_id"), "condition_start_date", F.lit(False).alias("_empty")),
        "condition_occurrence", "condition_start_date", F.when(F.col("_target"), "target").otherwise("used"),
    )
    values = counted(
        measurement.select("person_id", F.col("measurement_concept_id").alias("concept_id"), "measurement_date", F.col("value_as_number").isNull().alias("_empty")),
        "measurement", "measurement_date", F.when(F.col("_empty"), "no value").otherwise("used"),
    )
    one = F.struct(F.lit("used").alias("fate"), F.lit(1).cast("long").alias("_n"))
    others = F.struct(F.lit("superseded").alias("fate"), (F.col("_n") - 1).alias("_n"))
    split = F.when(F.col("fate") == "used", F.array(one, others)).otherwise(F.array(F.struct("fate", "_n")))
    measurements = values.select("table_name", "person_id", F.inline(split)).filter(F.col("_n") > 0)
    persons = conditions.unionByName(measurements).groupBy("table_name", "fate", "person_id").agg(F.sum("_n").alias("_n"))
    return persons.groupBy("table_name", "fate").agg(F.sum("_n").alias("n_rows"), F.count("person_id").alias("n_persons"))
