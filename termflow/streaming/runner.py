"""Running streaming queries and keeping their per-batch output idempotent.

Outputs written from ``foreachBatch`` go to ``<folder>/batch_id=<n>``, replaced
as a whole when batch ``n`` runs again after a failure, so a replayed batch
never leaves a second copy.  Readers combine the batches: either all of them
(appends) or the latest row per key (updates).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def _moved_on(progress) -> bool:
    """Whether a batch took the source further, with rows or past a stretch without any."""
    return any(source.startOffset != source.endOffset for source in progress.sources)


def run_at_interval(writer: DataStreamWriter, checkpoint: str, interval: str) -> StreamingQuery:
    """Start the query and process what is new once per ``interval`` (such as ``5 seconds``) until it is stopped."""
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=interval).start()


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; raises if the query failed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def run_all_batches(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Run micro-batches back to back until the source has nothing new, then stop.

    For sources that cap each batch themselves: every trigger admits one
    capped batch, and the query stops once all available rows are processed.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime="0 seconds").start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def run_until_drained(
    build: Callable[[], DataStreamWriter],
    checkpoint: str,
    capped: bool = False,
    restart_each_batch: bool = False,
) -> int:
    """Process everything the source has, resuming from ``checkpoint``; returns the number of starts.

    Built-in sources drain in one start (``availableNow`` honours their own
    batch limits).  A ``capped`` Python source admits one capped batch per
    trigger and drains in one start as well, unless ``restart_each_batch``
    asks to stop after every batch and start again from the checkpoint.
    """
    if not capped:
        run_available(build(), checkpoint)
        return 1
    if not restart_each_batch:
        run_all_batches(build(), checkpoint)
        return 1
    runs = 0
    while True:
        query = run_available(build(), checkpoint)
        runs += 1
        if not any(_moved_on(p) for p in query.recentProgress):
            return runs


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write the output of one micro-batch, replacing an earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{folder}/batch_id={batch_id}")


def batch_exists(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def batch_ids(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the batches that wrote output to ``folder``."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/batch_id=*")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    return sorted(int(status.getPath().getName().split("=", 1)[1]) for status in found)


def has_earlier_batches(spark: SparkSession, folder: str, batch_id: int) -> bool:
    """Whether ``folder`` holds output of a batch before ``batch_id``."""
    return any(b < batch_id for b in batch_ids(spark, folder))


def read_batch(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """The output of one batch (empty when the batch wrote no rows)."""
    return spark.read.schema(schema).parquet(f"{folder}/batch_id={batch_id}")


def read_latest(spark: SparkSession, folder: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The latest row per key over all batch outputs of ``folder``."""
    single = len(batch_ids(spark, folder)) <= 1
    return latest_per_key(read_batches(spark, folder, schema), keys, single_batch=single)


def read_batches(spark: SparkSession, folder: str, schema: str, before: int | None = None) -> DataFrame:
    """All batch outputs of ``folder`` with their ``batch_id`` (empty if none yet).

    ``before`` keeps only batches with a smaller id: the output that existed
    before the given batch ran.
    """
    if not batch_exists(spark, folder):
        return spark.createDataFrame([], f"{schema}, batch_id int")
    df = spark.read.schema(f"{schema}, batch_id int").parquet(folder)
    if before is not None:
        df = df.where(F.col("batch_id") < before)
    return df


def latest_per_key(log: DataFrame, keys: Sequence[str], single_batch: bool = False) -> DataFrame:
    """The row of the highest ``batch_id`` for every key, without ``batch_id``.

    Planned as an aggregate (partial ``max_by`` per task, then per key), so
    a hot key costs one partial row per task.  ``single_batch`` states that
    the log holds one batch, whose rows are then already one per key.
    """
    if single_batch:
        return log.drop("batch_id")
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col("_v")[c].alias(c) for c in values])
