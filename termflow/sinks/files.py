"""Result delivery: text and key/value files, per-partition files, copies and side effects."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from termflow.session import ship_to_executors
from termflow.sources.paths import file_system


def rows_for_caller(df: DataFrame) -> Iterator[Row]:
    """Hand every row to the caller, holding one partition at a time."""
    return df.toLocalIterator()


def write_text_lines(df: DataFrame, folder: str) -> None:
    """One line per row of a single string column into a new folder of part files.

    Fails if the folder exists, so earlier output is never mixed in.
    """
    (only,) = df.columns
    df.select(F.col(only).cast("string")).write.mode("errorifexists").option("lineSep", "\n").text(folder)


def write_key_value_lines(df: DataFrame, key: str, value: str, folder: str, partitions: int | None = None) -> None:
    """``key<TAB>value`` lines into a new folder, keys sorted within each file.

    Rows are hash-partitioned by key, so each key lands in exactly one file,
    and sorted within each partition (no global sort is needed).
    """
    parts = df.repartition(partitions, key) if partitions else df.repartition(key)
    lines = parts.sortWithinPartitions(key).select(
        F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("line")
    )
    lines.write.mode("errorifexists").option("lineSep", "\n").text(folder)


def copy_dataset(spark: SparkSession, df: DataFrame, target: str, fmt: str = "parquet") -> DataFrame:
    """Copy rows and schema to a new location in parallel and verify the row counts.

    The source is read once for the copy and counted once more; the copy is
    read back and counted.  A mismatch raises, so a partial copy is never
    reported as done.
    """
    df.write.mode("errorifexists").format(fmt).save(target)
    copy = spark.read.format(fmt).load(target)
    source_rows, copy_rows = df.count(), copy.count()
    if source_rows != copy_rows:
        raise RuntimeError(f"copy has {copy_rows} rows, source {source_rows}")
    return copy.select(*df.columns)


def partition_files(df: DataFrame, folder: str) -> int:
    """Each partition writes all its rows to one Parquet file of its own in ``folder``.

    The file of partition ``i`` is written under a temporary name and then
    moved to ``part-<i>.parquet``, so a retried partition replaces its file
    instead of adding a second copy.  Returns the number of files written.
    """
    import pyarrow.parquet as pq
    from pyspark import TaskContext

    ship_to_executors(df.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ctx = TaskContext.get()
        pid = ctx.partitionId()
        fs, root = file_system(folder)
        fs.create_dir(root, recursive=True)
        final = f"{root}/part-{pid:05d}.parquet"
        tmp = f"{root}/_tmp-{pid:05d}-{ctx.attemptNumber()}-{ctx.taskAttemptId()}.parquet"
        rows = 0
        writer = None
        for b in batches:
            if writer is None:
                writer = pq.ParquetWriter(tmp, b.schema, filesystem=fs)
            writer.write_batch(b)
            rows += b.num_rows
        if writer is None:
            return
        writer.close()
        fs.move(tmp, final)
        yield pa.RecordBatch.from_arrays([pa.array([pid], pa.int32()), pa.array([rows], pa.int64())], names=["part", "rows"])

    return len(df.mapInArrow(write, "part int, rows bigint").collect())


def shared_total(df: DataFrame, column: str) -> tuple[int, int]:
    """Visit every row on the executors, adding ``column`` to a shared total.

    Accumulator updates made inside an action are applied once per
    successful task, so retried tasks are not counted twice.  Null values add
    nothing.
    """
    spark = df.sparkSession
    ship_to_executors(spark)
    total = spark.sparkContext.accumulator(0)
    rows = spark.sparkContext.accumulator(0)

    def visit(row: Row) -> None:
        value = row[0]
        if value is not None:
            total.add(int(value))
        rows.add(1)

    df.select(column).foreach(visit)
    return total.value, rows.value
