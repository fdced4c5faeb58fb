"""Reading the named Parquet tables of a data folder, in batch or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in ``data_dir`` (one ``<name>.parquet`` entry)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of a table; later projections and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def _stream_glob(path: str) -> str:
    # The file stream source needs a directory or a glob; a one-character
    # class turns a single file (or a folder) into a glob matching exactly it.
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of a table with the file source.

    New files that appear in a table folder arrive as new micro-batches; the
    schema is taken from the existing files, so it is fixed for the stream.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_stream_glob(path))
