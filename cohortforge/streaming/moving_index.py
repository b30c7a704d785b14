"""Latest labs at a patient's latest admission, kept current while both labs and admissions arrive.

A new admission moves the index date, and with it the lookback: a lab that counted may fall out of it, and one that came after
the old admission may count now. So a result once given can change or be taken back, which a streaming aggregate can't do.

For each patient the state holds the index and the panel results from the start of the lookback on. Older ones are dropped, because the
index only moves forward, however late rows arrive. Repeated rows change nothing.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from .. import schemas
from ..operators.features import LAB_PANEL, panel_name
from ..staging import Workspace
from .changelog import ChangelogTable, run_update_stream
from .jobs import table_stream

_DAY = 86_400_000_000
_OUTPUT = "subject_id long, itemid long, index_visit_id long, index_date timestamp_ntz, feature_value double"
_STATE = "index_date long, index_visit_id long, items array<long>, times array<long>, values array<double>"


def panel_and_admissions(labs: DataFrame, admissions: DataFrame, panel: dict[int, str]) -> DataFrame:
    """Both streams as one: panel results, and admissions (``hadm_id`` not 0)."""
    none = F.lit(0).cast("long")
    results = labs.filter(F.col("valuenum").isNotNull() & F.col("itemid").isin(list(panel)))
    stays = admissions.select("subject_id", none.alias("itemid"), F.col("admittime").alias("at"), F.lit(None).cast("double").alias("value"), "hadm_id")
    return results.select("subject_id", "itemid", F.col("charttime").alias("at"), F.col("valuenum").alias("value"), none.alias("hadm_id")).union(stays)


def _update(days: int):
    def latest(index: int | None, results: dict[tuple[int, int], float]) -> dict[int, float]:
        """Each item's last value in the lookback."""
        if index is None:
            return {}
        return {item: results[item, t] for item, t in sorted(k for k in results if index - days * _DAY <= k[1] <= index)}

    def run(key: tuple, parts: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        index, visit, items, times, values = state.get if state.exists else (None, None, [], [], [])
        results = dict(zip(zip(items, times), values))
        before, given = (index, visit), latest(index, results)
        for part in parts:
            at = part["at"].astype("datetime64[us]").astype("int64")
            for item, t, value, hadm in zip(part["itemid"].tolist(), at.tolist(), part["value"].tolist(), part["hadm_id"].tolist()):
                if hadm:
                    index, visit = max((t, hadm), (index, visit)) if index is not None else (t, hadm)
                else:
                    results[item, t] = max(value, results.get((item, t), value))
        if index is not None:
            results = {k: v for k, v in results.items() if k[1] >= index - days * _DAY}
        state.update((index, visit, [item for item, _ in results], [t for _, t in results], list(results.values())))
        now = latest(index, results)
        # A null value takes back what was given before.
        changed = [item for item in {**given, **now} if before != (index, visit) or now.get(item) != given.get(item)]
        if changed:
            n = len(changed)
            yield pd.DataFrame({
                "subject_id": [key[0]] * n, "itemid": changed, "index_visit_id": [visit] * n, "index_date": [pd.Timestamp(index, unit="us")] * n,
                "feature_value": pd.Series([now.get(item) for item in changed], dtype="float64"),
            })

    return run


def current_lab_updates(labs: DataFrame, admissions: DataFrame, panel: dict[int, str] = LAB_PANEL, days: int = 180) -> DataFrame:
    """Changes of each patient's latest panel labs over a lab stream and an admission stream; a null value takes one back."""
    events = panel_and_admissions(labs, admissions, panel)
    return events.groupBy("subject_id").applyInPandasWithState(_update(days), _OUTPUT, _STATE, "update", GroupStateTimeout.NoTimeout)


def streaming_current_labs(
    spark: SparkSession, source_dir: str, panel: dict[int, str] = LAB_PANEL, days: int = 180, workspace: Workspace | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The panel labs of every admitted patient at their latest admission, while admissions and labs arrive as streams."""
    ws = workspace or Workspace.fresh(spark, "stream-current-labs")
    labs = table_stream(spark, source_dir, "labevents", schemas.LABEVENTS, max_files_per_trigger)
    admissions = table_stream(spark, source_dir, "admissions", schemas.RAW_EXTRACTS["admissions"], max_files_per_trigger)
    sink = ChangelogTable(spark, ws.path("current_labs"), ["subject_id", "itemid"])
    run_update_stream(current_lab_updates(labs, admissions, panel, days), sink, ws.path("checkpoint"))
    return sink.current().filter(F.col("feature_value").isNotNull()).select(
        "subject_id", "index_visit_id", "index_date", panel_name("itemid", panel).alias("feature_name"), "feature_value"
    )


cloudpickle.register_pickle_by_value(sys.modules[__name__])
