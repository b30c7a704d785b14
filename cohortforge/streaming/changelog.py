"""Result tables kept current by a stream, with exactly-once batch writes.

A streaming aggregate in update mode emits, per micro-batch, only the keys
whose value changed. :class:`ChangelogTable` appends each batch under its own
``batch_id=N`` folder, overwriting that folder if the batch is replayed after
a failure, so a restart from the checkpoint never counts a batch twice. The
current table is the latest entry per key, resolved with one grouped
aggregate that is combined map-side.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


class ChangelogTable:
    """An append-only log of per-batch updates, read back as the latest row per key."""

    def __init__(self, spark: SparkSession, root: str, keys: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def _latest_snapshot(self) -> int | None:
        try:
            row = self.spark.read.parquet(f"{self.root}/_snapshots").agg(F.max("upto")).first()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise
        return None if row is None else row[0]

    def current(self) -> DataFrame:
        """The latest logged row of every key.

        Reads the newest snapshot, if any, plus only the batches logged after
        it; the ``batch_id`` filter prunes older batch folders at the scan.
        """
        log = self.spark.read.parquet(self.root)
        upto = self._latest_snapshot()
        if upto is not None:
            snapshot = self.spark.read.parquet(f"{self.root}/_snapshots/upto={upto}").withColumn(
                "batch_id", F.lit(upto).cast(log.schema["batch_id"].dataType)
            )
            log = snapshot.unionByName(log.filter(F.col("batch_id") > upto))
        values = [c for c in log.columns if c not in self.keys and c != "batch_id"]
        latest = log.groupBy(*self.keys).agg(F.max(F.struct("batch_id", *values)).alias("_latest"))
        return latest.select(*self.keys, *[F.col(f"_latest.{c}").alias(c) for c in values])

    def compact(self) -> int | None:
        """Write the current table as a snapshot up to the newest logged batch; returns that batch id.

        Later reads start from the snapshot. Batch folders are left in place:
        removing them is the job of the table's retention policy.
        """
        newest = self.spark.read.parquet(self.root).agg(F.max("batch_id")).first()[0]
        if newest is None or newest == self._latest_snapshot():
            return newest
        self.current().write.mode("overwrite").parquet(f"{self.root}/_snapshots/upto={newest}")
        return newest


def run_update_stream(
    aggregated: DataFrame, sink: ChangelogTable, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate in update mode into ``sink`` until the input is drained."""
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(sink.write_batch)
        .option("checkpointLocation", checkpoint)
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_append_stream(rows: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    """Append a stream to a Parquet table whose commit log makes every batch land once."""
    query = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query
