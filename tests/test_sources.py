"""The replayable stream sources: batch caps, exact delivery, copies delivered once."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq

from termflow.sources import table_streams
from termflow.sources.table_streams import seq_range_stream, table_log_stream
from termflow.streaming.runner import run_until_drained


def _collect_batches(stream, checkpoint, restart_each_batch=False):
    sizes, rows = [], []

    def keep(batch, batch_id):
        got = batch.collect()
        sizes.append(len(got))
        rows.extend(tuple(r) for r in got)

    def writer():
        return stream.writeStream.foreachBatch(keep)

    run_until_drained(writer, checkpoint, capped=True, restart_each_batch=restart_each_batch)
    return sizes, rows


def test_table_log_caps_batches_and_delivers_every_row(spark, scratch):
    table = os.path.join(scratch, "log.parquet")
    os.makedirs(table)
    # Two files of small row groups; rows repeat on purpose.
    pq.write_table(pa.table({"n": list(range(10)) + [3, 3]}), os.path.join(table, "a.parquet"), row_group_size=4)
    pq.write_table(pa.table({"n": list(range(10, 15))}), os.path.join(table, "b.parquet"), row_group_size=2)
    sizes, rows = _collect_batches(table_log_stream(spark, table, 5), os.path.join(scratch, "ck"))
    assert max(sizes) <= 5 and sum(sizes) == 17
    assert sorted(r[0] for r in rows) == sorted(list(range(15)) + [3, 3])


def test_seq_range_delivers_each_sequence_once_across_restarts(spark, scratch):
    table = os.path.join(scratch, "seq.parquet")
    os.makedirs(table)
    # Unordered sequence numbers with copies, in two files.
    pq.write_table(pa.table({"seq": [5, 1, 9, 1, 3], "v": ["e", "a", "i", "a", "c"]}), os.path.join(table, "a.parquet"))
    pq.write_table(pa.table({"seq": [2, 9, 8, 4], "v": ["b", "i", "h", "d"]}), os.path.join(table, "b.parquet"))
    stream = seq_range_stream(spark, table, "seq", max_per_batch=3, partitions=2)
    sizes, rows = _collect_batches(stream, os.path.join(scratch, "ck"), restart_each_batch=True)
    assert sorted(rows) == [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (5, "e"), (8, "h"), (9, "i")]
    assert len(sizes) >= 3


def test_each_footer_is_read_once_and_only_needed_files_are_opened(scratch, monkeypatch):
    for i in range(3):
        pq.write_table(pa.table({"seq": range(10 * i, 10 * i + 10)}), os.path.join(scratch, f"{i}.parquet"))
    opened = []
    real = table_streams._open
    monkeypatch.setattr(table_streams, "_open", lambda path: opened.append(os.path.basename(path)) or real(path))
    reader = table_streams.SeqRangeReader(scratch, "seq", 5, 1)
    start = reader.initialOffset()
    assert sorted(opened) == ["0.parquet", "1.parquet", "2.parquet"]
    end = reader.latestOffset()
    (part,) = reader.partitions(start, end)
    pq.write_table(pa.table({"seq": [40]}), os.path.join(scratch, "3.parquet"))
    assert reader.latestOffset() == {"seq": 9}
    assert sorted(opened) == ["0.parquet", "1.parquet", "2.parquet", "3.parquet"]
    assert [os.path.basename(f) for f in part.files] == ["0.parquet"]
    assert [x for batch in reader.read(part) for x in batch.column(0).to_pylist()] == [0, 1, 2, 3, 4]


def test_a_batch_reads_a_row_group_in_one_task(scratch):
    pq.write_table(pa.table({"n": range(200_000)}), os.path.join(scratch, "log.parquet"), row_group_size=150_000)
    reader = table_streams.TableLogReader(os.path.join(scratch, "log.parquet"), 0, 10_000, os.path.join(scratch, "files"))
    parts = reader.partitions({"row": 70_001}, {"row": 160_000})
    assert [p.pieces[0][1:] for p in parts] == [(0, 70_001, 79_999), (1, 0, 10_000)]
    read = [x for part in parts for batch in reader.read(part) for x in batch.column(0).to_pylist()]
    assert read == list(range(70_001, 160_000))


def test_seq_range_steps_over_wide_gaps(spark, scratch):
    table = os.path.join(scratch, "seq.parquet")
    far = 10**13
    numbers = [1, 2, 2, 3, 40, far, far + 1, 3 * far]
    pq.write_table(pa.table({"seq": numbers}), table, row_group_size=5)
    reader = table_streams.SeqRangeReader(table, "seq", 0, 4)
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert len(parts) <= 4
    assert sorted(x for p in parts for b in reader.read(p) for x in b.column(0).to_pylist()) == sorted(set(numbers))
    # The stretch from 11 to 20 has no row, which must not end a job that restarts after every batch.
    stream = seq_range_stream(spark, table, "seq", max_per_batch=10, partitions=2)
    pq.write_table(pa.table({"seq": numbers[:6]}), table, row_group_size=5)
    sizes, rows = _collect_batches(stream, os.path.join(scratch, "ck"), restart_each_batch=True)
    assert sorted(r[0] for r in rows) == [1, 2, 3, 40, far]
    assert len(sizes) < 10


def test_seq_range_deals_rows_evenly(scratch):
    table = os.path.join(scratch, "seq.parquet")
    pq.write_table(pa.table({"seq": [*range(1000), *range(10**9, 10**9 + 1000)]}), table, row_group_size=1000)
    reader = table_streams.SeqRangeReader(table, "seq", 0, 4)
    parts = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert [sum(len(b) for b in reader.read(p)) for p in parts] == [500, 500, 500, 500]
