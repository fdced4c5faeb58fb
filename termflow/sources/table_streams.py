"""Replayable, partitioned stream sources over Parquet tables.

Two user sources for ``spark.readStream``, written with the Python data
source API.  Both plan micro-batches from Parquet footers only (row counts and
column statistics), so the Spark driver never reads table data, and both
replay any offset range exactly, which is what checkpointed restarts need.

``seq_range``
    Positions the stream by an integer sequence column, such as the capture
    number of a socket log.  Each micro-batch covers a range of sequence
    numbers, split into several partitions of about as many rows; rows
    repeating a sequence number fall into one partition and are delivered
    once.  Numbers may have gaps of any width: they cost no batch and no task.

``table_log``
    Treats the table as an append-only log, like a message-queue partition:
    the offset of a row is its position in the order in which files were first
    seen, and within its file.  A batch never takes more than ``maxRowsPerBatch`` rows.

Register them with :func:`register_table_streams` before use.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

from termflow.session import fresh_path
from termflow.sources import paths
from termflow.sources.paths import file_system

# Rows that one task of ``seq_range`` is meant to deliver at most.
ROWS_PER_PARTITION = 1_000_000


def _parquet_files(path: str) -> list[str]:
    import pyarrow.fs as pafs

    fs, root = file_system(path)
    if fs.get_file_info(root).type == pafs.FileType.File:
        return [path]
    prefix = path.rstrip("/")
    return sorted(
        f"{prefix}{f.path.removeprefix(root.rstrip('/'))}"
        for f in fs.get_file_info(pafs.FileSelector(root, recursive=True))
        if f.type == pafs.FileType.File and not os.path.basename(f.path).startswith(("_", "."))
    )


def _open(path: str):
    import pyarrow.parquet as pq

    fs, root = file_system(path)
    return pq.ParquetFile(root, filesystem=fs)


def _microsecond_schema(schema):
    """Timestamps in microseconds; nanosecond ones (such as INT96) are UTC instants."""
    import pyarrow as pa

    fields = []
    for f in schema:
        if pa.types.is_timestamp(f.type) and f.type.unit != "us":
            f = f.with_type(pa.timestamp("us", tz=f.type.tz or "UTC"))
        fields.append(f)
    return pa.schema(fields)


def _to_microseconds(table):
    target = _microsecond_schema(table.schema)
    return table if target.equals(table.schema) else table.cast(target)


def _spark_schema(path: str, columns: list[str] | None = None) -> StructType:
    from pyspark.sql.pandas.types import from_arrow_schema

    first = _parquet_files(path)[0]
    schema = from_arrow_schema(_microsecond_schema(_open(first).schema_arrow))
    return StructType([schema[name] for name in columns]) if columns else schema


class _Range(InputPartition):
    def __init__(self, files: list[str], column: str, low: int, high: int):
        super().__init__((low, high))
        self.files = files
        self.column = column
        self.low = low
        self.high = high


def _even_cuts(spans: list[tuple[int, int, int]], start: int, end: int, parts: int) -> list[int]:
    """Borders that cut the numbers above ``start`` and up to ``end`` into ranges of about as many rows.

    ``spans`` has the first and last number and the rows of each row group,
    whose numbers are taken as evenly spread.
    """
    import numpy as np

    lows, highs, rows = (np.array(values) for values in zip(*spans, strict=True))
    density = rows / (highs - lows + 1.0)
    lows, highs = np.maximum(lows - 1, start), np.minimum(highs, end)
    places = np.unique(np.concatenate([lows, highs]))
    change = np.zeros(len(places))
    np.add.at(change, np.searchsorted(places, lows), density)
    np.subtract.at(change, np.searchsorted(places, highs), density)
    before = np.concatenate([[0.0], np.cumsum(np.cumsum(change)[:-1] * np.diff(places))])
    inner = np.interp(before[-1] * np.arange(1, parts) / parts, before, places - start)
    return sorted({start, end, *(min(end, start + round(x)) for x in inner.tolist())})


class SeqRangeReader(DataSourceStreamReader):
    """Offsets are ``{"seq": s}``: every row with sequence number <= s was delivered."""

    def __init__(self, path: str, column: str, max_span: int, num_partitions: int):
        self.path = path
        self.column = column
        self.max_span = max_span
        self.num_partitions = max(1, num_partitions)
        self.cursor: int | None = None
        # First and last number and rows of every row group, by file, for all files seen so far.
        self.spans: dict[str, list[tuple[int, int, int]]] = {}

    def _held(self) -> list[tuple[int, int, int]]:
        """The spans of all row groups; reads the footers of new files only."""
        for f in _parquet_files(self.path):
            if f not in self.spans:
                self.spans[f] = self._spans_of(f)
        return [span for spans in self.spans.values() for span in spans]

    def _spans_of(self, name: str) -> list[tuple[int, int, int]]:
        meta = _open(name).metadata
        idx = meta.schema.to_arrow_schema().get_field_index(self.column)
        groups = [meta.row_group(rg) for rg in range(meta.num_row_groups)]
        found = [(group.column(idx).statistics, group.num_rows) for group in groups]
        if any(stats is None or not stats.has_min_max for stats, _ in found):
            raise ValueError(f"no statistics for {self.column} in {name}")
        return [(int(stats.min), int(stats.max), rows) for stats, rows in found]

    def initialOffset(self) -> dict:
        return {"seq": min((low for low, _, _ in self._held()), default=0) - 1}

    def latestOffset(self) -> dict:
        held = self._held()
        high = max((high for _, high, _ in held), default=0)
        start = self.cursor if self.cursor is not None else min((low for low, _, _ in held), default=0) - 1
        if self.max_span <= 0:
            return {"seq": high}
        # A batch begins at the next number that a row group can hold, past any gap.
        first = min((max(low, start + 1) for low, last, _ in held if last > start), default=start + 1)
        return {"seq": min(high, first - 1 + self.max_span)}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        a, b = int(start["seq"]), int(end["seq"])
        self.cursor = b
        held = [span for span in self._held() if span[1] > a and span[0] <= b]
        if b <= a or not held:
            return []
        n = max(self.num_partitions, -(-sum(rows for _, _, rows in held) // ROWS_PER_PARTITION))
        ranges = [(low, high, self._files_with(low, high)) for low, high in pairwise(_even_cuts(held, a, b, n))]
        return [_Range(files, self.column, low, high) for low, high, files in ranges if files]

    def _files_with(self, low: int, high: int) -> list[str]:
        """Files that may hold a number above ``low`` and up to ``high``."""
        return sorted(f for f, spans in self.spans.items() if any(last > low and first <= high for first, last, _ in spans))

    def read(self, partition: _Range) -> Iterator:
        import numpy as np
        import pyarrow as pa

        groups, numbers = [], []
        for name in partition.files:
            file = _open(name)
            column = file.schema_arrow.get_field_index(partition.column)
            for i in range(file.num_row_groups):
                stats = file.metadata.row_group(i).column(column).statistics
                if stats.max > partition.low and stats.min <= partition.high:
                    seqs = file.read_row_group(i, columns=[partition.column]).column(0).to_numpy()
                    rows = np.flatnonzero((seqs > partition.low) & (seqs <= partition.high))
                    groups.append((file, i, rows))
                    numbers.append(seqs[rows])
        if not groups:
            return
        # Copies share the sequence number; the first row of each is delivered.
        delivered = np.zeros(sum(map(len, numbers)), bool)
        delivered[np.unique(np.concatenate(numbers), return_index=True)[1]] = True
        at = 0
        for file, i, rows in groups:
            kept = rows[delivered[at : at + len(rows)]]
            at += len(rows)
            first = 0
            for batch in file.iter_batches(row_groups=[i]) if len(kept) else ():
                here = kept[np.searchsorted(kept, first) : np.searchsorted(kept, first + len(batch))] - first
                first += len(batch)
                if len(here):
                    yield from _to_microseconds(pa.Table.from_batches([batch]).take(here)).to_batches()

    def commit(self, end: dict) -> None:
        self.cursor = int(end["seq"])


class SeqRangeSource(DataSource):
    """Options: ``path``, ``column`` (default ``seq``), ``maxSeqsPerBatch``, ``numPartitions``."""

    @classmethod
    def name(cls) -> str:
        return "seq_range"

    def schema(self) -> StructType:
        return _spark_schema(self.options["path"])

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return SeqRangeReader(
            self.options["path"],
            self.options.get("column", "seq"),
            int(self.options.get("maxSeqsPerBatch", "0")),
            int(self.options.get("numPartitions", "4")),
        )


class _Slice(InputPartition):
    def __init__(self, pieces: list[tuple[str, int, int, int]]):
        super().__init__(len(pieces))
        # (file, row group, first row in group, rows to take)
        self.pieces = pieces


class TableLogReader(DataSourceStreamReader):
    """Offsets are ``{"row": n}``: the first n rows of the log were delivered.

    The order of files is kept in the folder ``file_list``: files are written
    down when they are first seen, so one that arrives later follows all
    earlier ones whatever its name, also after a restart.
    """

    def __init__(self, path: str, max_rows: int, partition_rows: int, file_list: str, columns: list[str] | None = None):
        self.path = path
        self.columns = columns
        self.file_list = file_list
        self.max_rows = max_rows
        self.partition_rows = max(1, partition_rows)
        self.cursor: int | None = None
        self._groups: list[tuple[str, int, int]] = []
        self._seen: set[str] = set()

    def _ordered_files(self) -> list[str]:
        import pyarrow.fs as pafs

        fs, root = file_system(self.file_list)
        fs.create_dir(root, recursive=True)
        lists = sorted(f.path for f in fs.get_file_info(pafs.FileSelector(root)) if f.path.endswith(".json"))
        known = []
        for path in lists:
            with fs.open_input_stream(path) as stream:
                known += json.loads(stream.read())
        new = sorted(set(_parquet_files(self.path)) - set(known))
        if new:
            # Under another name until it is complete.
            name = f"{root}/{len(lists):09d}"
            with fs.open_output_stream(f"{name}.part") as stream:
                stream.write(json.dumps(new).encode())
            fs.move(f"{name}.part", f"{name}.json")
        return known + new

    def _index(self) -> list[tuple[str, int, int]]:
        for f in self._ordered_files():
            if f in self._seen:
                continue
            meta = _open(f).metadata
            for rg in range(meta.num_row_groups):
                self._groups.append((f, rg, meta.row_group(rg).num_rows))
            self._seen.add(f)
        return self._groups

    def initialOffset(self) -> dict:
        return {"row": 0}

    def latestOffset(self) -> dict:
        total = sum(n for _, _, n in self._index())
        start = self.cursor or 0
        return {"row": min(total, start + self.max_rows) if self.max_rows > 0 else total}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        a, b = int(start["row"]), int(end["row"])
        self.cursor = b
        parts: list[InputPartition] = []
        current: list[tuple[str, int, int, int]] = []
        current_rows = 0
        offset = 0
        for f, rg, n in self._index():
            lo, hi = max(a, offset), min(b, offset + n)
            if lo < hi:
                # What a batch takes of a row group is read by one task, in one pass.
                current.append((f, rg, lo - offset, hi - lo))
                current_rows += hi - lo
            offset += n
            if current_rows >= self.partition_rows:
                parts.append(_Slice(current))
                current, current_rows = [], 0
            if offset >= b:
                break
        if current:
            parts.append(_Slice(current))
        return parts

    def read(self, partition: _Slice) -> Iterator:
        import pyarrow as pa

        for f, rg, first, count in partition.pieces:
            at, end = 0, first + count
            for batch in _open(f).iter_batches(row_groups=[rg], columns=self.columns):
                rows = batch.slice(max(0, first - at), max(0, min(end - at, len(batch)) - max(0, first - at)))
                if len(rows):
                    table = pa.Table.from_batches([rows])
                    yield from _to_microseconds(table.select(self.columns) if self.columns else table).to_batches()
                at += len(batch)
                if at >= end:
                    break

    def commit(self, end: dict) -> None:
        self.cursor = int(end["row"])


class TableLogSource(DataSource):
    """Options: ``path``, ``fileList``, ``maxRowsPerBatch``, ``partitionRows``, ``columns`` (a JSON list; default all)."""

    @classmethod
    def name(cls) -> str:
        return "table_log"

    def schema(self) -> StructType:
        return _spark_schema(self.options["path"], self._columns())

    def _columns(self) -> list[str] | None:
        return json.loads(self.options.get("columns", "null"))

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return TableLogReader(
            self.options["path"],
            int(self.options.get("maxRowsPerBatch", "0")),
            int(self.options.get("partitionRows", "50000")),
            self.options["fileList"],
            self._columns(),
        )


def register_table_streams(spark: SparkSession) -> None:
    """Make ``seq_range`` and ``table_log`` available to ``spark.readStream.format``."""
    import sys

    from pyspark import cloudpickle

    # The planning process of a Python source does not see files added with
    # addPyFile, so the source classes travel by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(paths)
    spark.dataSource.register(SeqRangeSource)
    spark.dataSource.register(TableLogSource)


def seq_range_stream(
    spark: SparkSession, path: str, column: str = "seq", max_per_batch: int = 0, partitions: int = 4
) -> DataFrame:
    """The table at ``path`` as a stream in ascending ``column``, each value delivered once.

    ``max_per_batch`` caps the span of sequence numbers per micro-batch (0: no cap).
    """
    register_table_streams(spark)
    return (
        spark.readStream.format("seq_range")
        .option("path", path)
        .option("column", column)
        .option("maxSeqsPerBatch", str(max_per_batch))
        .option("numPartitions", str(partitions))
        .load()
    )


def table_log_stream(
    spark: SparkSession, path: str, max_rows_per_batch: int = 0, file_list: str | None = None, columns: list[str] | None = None
) -> DataFrame:
    """The table at ``path`` as an append-only log, at most ``max_rows_per_batch`` rows per batch.

    ``file_list`` is the folder that keeps the order of files; a job that is
    started again from its checkpoint must name the same one.  Only ``columns``
    are read (default: all).
    """
    register_table_streams(spark)
    return (
        spark.readStream.format("table_log")
        .option("columns", json.dumps(columns))
        .option("path", path)
        .option("fileList", file_list or fresh_path(spark, "file-list"))
        .option("maxRowsPerBatch", str(max_rows_per_batch))
        .load()
    )
