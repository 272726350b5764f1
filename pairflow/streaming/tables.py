"""Result tables of streaming micro-batches: plain Parquet tables with a partition per batch.

A batch that is replayed after a restart replaces its own partition with the same rows, so
updates are neither lost nor applied twice.  The current state is one aggregate over the
partitions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairflow.sources.files import exists

BATCH = "_batch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
CHANGES_ONLY = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def into_table(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes each batch as one partition of the table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))
    return write


def current_rows(spark: SparkSession, path: str, schema: str, keys: list[str], order: str | None = None) -> DataFrame:
    """Every key's row with the greatest ``order``, or that of the latest batch."""
    if not exists(path):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, {BATCH} long").parquet(path)
    others = [c for c in rows.columns if c not in (*keys, BATCH)]
    rank = F.struct(order, BATCH) if order else F.col(BATCH)
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), rank).alias("r")).select(*keys, "r.*")


def run_until_caught_up(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None] | str,
                        output_mode: str = "update", name: str | None = None) -> None:
    """Process everything available now in micro-batches, then stop.

    ``sink`` is a ``foreachBatch`` function, or a path to which files are appended.  The
    checkpoint holds offsets, commits and operator state, so a later run resumes where this
    one stopped.  State is kept on disk (RocksDB) unless the session names a state store:
    that of a job that drops repeats grows with all rows it has seen.  A batch then saves
    its changes, not the state files that they touch.
    """
    conf = stream.sparkSession.conf
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    writer = writer.format("parquet").option("path", sink) if isinstance(sink, str) else writer.foreachBatch(sink)
    if name:
        writer = writer.queryName(name)
    own = {}
    if "HDFSBackedStateStoreProvider" in conf.get(STATE_STORE):
        own = {STATE_STORE: ROCKS_DB, CHANGES_ONLY: "true"}
    before = {setting: conf.get(setting, None) for setting in own}
    try:
        for setting, value in own.items():
            conf.set(setting, value)
        writer.start().awaitTermination()
    finally:
        for setting, value in before.items():
            conf.set(setting, value) if value else conf.unset(setting)
