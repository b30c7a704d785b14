"""Session helpers: a sensible local session and the shared work folder.

Jobs that stage tables or keep streaming state need a folder every executor
can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; the helpers here read it from the session and never
fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app_name: str = "cohortforge") -> SparkSession:
    """Build (or reuse) a local session tuned for the small-scale runs.

    Adaptive execution stays on so Spark picks broadcast joins only after it
    has measured the real size of a join side, and splits skewed partitions.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises ``RuntimeError`` when the session names none: staging tables or
    stream checkpoints on a machine-local folder would be lost with the
    executor that wrote them.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the whole cluster"
        )
    return base.rstrip("/")


def new_run_id(prefix: str) -> str:
    """A sortable, unique name for one run of a job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{prefix}-{stamp}-{uuid.uuid4().hex[:8]}"
