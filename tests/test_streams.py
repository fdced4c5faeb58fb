"""Stream jobs on tiny made-up tables with known answers, late rows and restarts."""

from __future__ import annotations

import datetime
import os

import pyarrow.parquet as pq
import pytest

from termflow.streaming import queue_ingest, search_windows

UTC = datetime.timezone.utc
T0 = datetime.datetime(2024, 1, 1, tzinfo=UTC)


def at(seconds: float) -> datetime.datetime:
    return T0 + datetime.timedelta(seconds=seconds)


# Made-up captures: (seq, seconds after T0, line).  Seq 2 is captured twice.
CAPTURES = [(1, 1, "a b a"), (2, 5, "b c"), (2, 5, "b c"), (3, 12, "d"), (4, 41, "a")]
LATE = [(5, 3, "e")]


def write_search_log(spark, folder: str, batches: list[list[tuple]]) -> None:
    """One Parquet file per batch in ``search_log.parquet``; later batches get newer files."""
    table = os.path.join(folder, "search_log.parquet")
    for i, rows in enumerate(batches):
        df = spark.createDataFrame([(s, at(t), line) for s, t, line in rows], "seq bigint, sent_ts timestamp, line string")
        df.coalesce(1).write.mode("append").parquet(table)
        for name in os.listdir(table):
            path = os.path.join(table, name)
            if name.endswith(".parquet") and os.path.getmtime(path) > 2_000_000:
                os.utime(path, (1_000_000 + i * 100, 1_000_000 + i * 100))


@pytest.fixture()
def captures(spark, scratch):
    write_search_log(spark, scratch, [CAPTURES])
    return scratch


def _by_end(rows, value):
    out = {}
    for r in rows:
        out.setdefault(int((r["window_end"] - T0.replace(tzinfo=None)).total_seconds()), []).append(value(r))
    return {k: sorted(v) for k, v in out.items()}


def test_window_top_tokens(spark, captures):
    rows = search_windows.window_top_tokens(spark, captures, print_rows=False).collect()
    got = _by_end(rows, lambda r: (r["rnk"], r["token"], r["cnt"]))
    assert got[5] == [(1, "a", 2), (2, "b", 1)]
    assert got[10] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
    assert got[15] == got[20] == [(1, "a", 2), (2, "b", 2), (3, "c", 1)]
    assert got[25] == [(1, "b", 1), (2, "c", 1), (3, "d", 1)]
    assert got[30] == [(1, "d", 1)]
    assert 35 not in got and 40 not in got
    for end in (45, 50, 55, 60):
        assert got[end] == [(1, "a", 1)]


def test_window_totals_include_empty_windows(spark, captures):
    rows = search_windows.window_token_totals(spark, captures).collect()
    got = {int((r["window_end"] - T0.replace(tzinfo=None)).total_seconds()): r["total"] for r in rows}
    assert got == {5: 3, 10: 5, 15: 6, 20: 6, 25: 3, 30: 1, 35: None, 40: None, 45: 1, 50: 1, 55: 1, 60: 1}


def test_window_distinct(spark, captures):
    rows = search_windows.window_distinct_tokens(spark, captures).collect()
    got = {int((r["window_end"] - T0.replace(tzinfo=None)).total_seconds()): r["n_tokens"] for r in rows}
    assert got == {5: 2, 10: 3, 15: 4, 20: 4, 25: 3, 30: 1, 45: 1, 50: 1, 55: 1, 60: 1}


def test_late_rows_in_a_later_batch_update_their_windows(spark, scratch):
    write_search_log(spark, scratch, [CAPTURES, LATE])
    one_pass = search_windows.window_top_tokens(spark, scratch, print_rows=False).collect()
    two_batches = search_windows.window_top_tokens(spark, scratch, print_rows=False, max_files=1).collect()
    assert sorted(map(tuple, one_pass)) == sorted(map(tuple, two_batches))
    got = _by_end(two_batches, lambda r: (r["rnk"], r["token"], r["cnt"]))
    assert got[5] == [(1, "a", 2), (2, "b", 1), (3, "e", 1)]


def write_queue(spark, folder: str, rows: list[tuple]) -> None:
    # Made-up envelopes: one copy of message m2, one body that is not UTF-8.
    data = [
        (mid, "query_log", "TagA", None, body, 0, i, at(t), at(t), 0)
        for i, (mid, t, body) in enumerate(rows)
    ]
    spark.createDataFrame(
        data,
        "msg_id string, topic string, tag string, msg_key string, body binary, queue_id int, "
        "queue_offset bigint, born_ts timestamp, store_ts timestamp, reconsume_times int",
    ).coalesce(1).write.parquet(os.path.join(folder, "queue_messages.parquet"))


def test_batch_interval_counts_in_capped_batches(spark, captures):
    one = sorted(map(tuple, search_windows.batch_interval_counts(spark, captures).collect()))
    capped = sorted(map(tuple, search_windows.batch_interval_counts(spark, captures, max_seqs=1).collect()))
    assert one == capped
    start0 = T0.replace(tzinfo=None)
    assert one == sorted([
        (start0, "a", 2), (start0, "b", 1),
        (start0 + datetime.timedelta(seconds=5), "b", 1), (start0 + datetime.timedelta(seconds=5), "c", 1),
        (start0 + datetime.timedelta(seconds=10), "d", 1), (start0 + datetime.timedelta(seconds=40), "a", 1),
    ])


def test_landing_keeps_first_delivery_across_batches(spark, scratch):

    # Made-up envelopes: m1 redelivered in the same batch and again later, m2
    # copied, m3 not UTF-8, m4 on another topic.
    rows = [
        ("m1", "query_log", b"u a", 0, 10, 0),
        ("m1", "query_log", b"u a", 0, 11, 1),
        ("m2", "query_log", b"", 1, 12, 0),
        ("m2", "query_log", b"", 1, 12, 0),
        ("m3", "query_log", b"\xffz", 2, 13, 0),
        ("m4", "click_log", b"{}", 3, 14, 0),
        ("m1", "query_log", b"u a", 0, 15, 1),
    ]
    data = [
        (mid, topic, "TagA", None, bytearray(body), 0, off, at(ts), at(ts), rc)
        for mid, topic, body, off, ts, rc in rows
    ]
    path = os.path.join(scratch, "queue.parquet")
    spark.createDataFrame(
        data,
        "msg_id string, topic string, tag string, msg_key string, body binary, queue_id int, "
        "queue_offset bigint, born_ts timestamp, store_ts timestamp, reconsume_times int",
    ).coalesce(1).write.parquet(path)
    work = os.path.join(scratch, "landing")
    stream = queue_ingest.queue_stream(spark, path, 2)
    queue_ingest.land_topic(spark, stream, work, capped=True)
    landed, quarantined = queue_ingest.landed_messages(spark, work), queue_ingest.quarantined_messages(spark, work)
    got = sorted((r.msg_id, r.line, r.store_ts) for r in landed.collect())
    assert got == [("m1", "u a", at(10).replace(tzinfo=None)), ("m2", "", at(12).replace(tzinfo=None))]
    assert [r.msg_id for r in quarantined.collect()] == ["m3"]
    assert spark.read.parquet(f"{work}/landed").select("batch_id").distinct().count() >= 2


def test_first_delivery_lands_in_any_order(spark, scratch):
    # Made-up redeliveries that are read before the first delivery, in batches of one row, with other days and bodies.
    day = 86_400
    rows = [
        ("m1", b"again", 2 * day, 2), ("m2", b"\xff", day, 1), ("m3", b"fine", day, 1), ("m4", b"only again", day, 1),
        ("m1", b"once more", day, 1), ("m1", b"first", 5, 0), ("m2", b"good", 6, 0), ("m3", b"\xfe", 7, 0), ("m1", b"late", 3 * day, 3),
    ]
    schema = (
        "msg_id string, topic string, tag string, msg_key string, body binary, queue_id int, "
        "queue_offset bigint, born_ts timestamp, store_ts timestamp, reconsume_times int"
    )
    path = os.path.join(scratch, "queue.parquet")
    data = [(m, "query_log", None, None, bytearray(b), 0, i, at(t), at(t), n) for i, (m, b, t, n) in enumerate(rows)]
    spark.createDataFrame(data, schema).coalesce(1).write.parquet(path)
    work = os.path.join(scratch, "landing")
    queue_ingest.land_topic(spark, queue_ingest.queue_stream(spark, path, 1), work, capped=True)
    got = {r.msg_id: (r.line, r.born_ts) for r in queue_ingest.landed_messages(spark, work).collect()}
    naive = {m: at(t).replace(tzinfo=None) for m, t in [("m1", 5), ("m2", 6), ("m4", day)]}
    assert got == {"m1": ("first", naive["m1"]), "m2": ("good", naive["m2"]), "m4": ("only again", naive["m4"])}
    assert [(r.msg_id, bytes(r.body)) for r in queue_ingest.quarantined_messages(spark, work).collect()] == [("m3", b"\xfe")]


def test_subscription_matching(spark):
    from termflow.streaming.queue_ingest import subscription_matches

    # Made-up subscriptions, including a list with an empty element and a disabled one.
    subs = spark.createDataFrame(
        [("all", "t1", " * ", True), ("ab", "t1", "A || B", True), ("odd", "t1", "A || ", True), ("off", "t1", "*", False)],
        "group_name string, topic string, sub_expression string, enabled boolean",
    )
    msgs = spark.createDataFrame(
        [("m1", "t1", "A"), ("m2", "t1", "B"), ("m3", "t1", ""), ("m4", "t1", None), ("m5", "t2", "A"), ("m6", "t1", "a")],
        "msg_id string, topic string, tag string",
    )
    got = sorted((r.group_name, r.msg_id) for r in subscription_matches(msgs, subs).collect())
    assert got == [
        ("ab", "m1"), ("ab", "m2"),
        ("all", "m1"), ("all", "m2"), ("all", "m3"), ("all", "m4"), ("all", "m6"),
        ("odd", "m1"),
    ]


def _random_queue_files(spark, folder: str, seed: int, files: int, span: float = 120) -> None:
    """Made-up search messages over ``span`` seconds, cut into ``files`` files in arrival order."""
    import random

    rng = random.Random(seed)
    words = ["a", "b", "c", "", "u1", "u2", "Ab"]
    rows = []
    for i in range(120):
        born = rng.uniform(0, span)
        line = " ".join(rng.choice(words) for _ in range(rng.randint(1, 3)))
        rows.append((f"m{i}", born, line.encode()))
    rows += [rows[3], rows[10]]  # copies
    table = os.path.join(folder, "queue_messages.parquet")
    cut = sorted(rng.sample(range(1, len(rows)), files - 1)) + [len(rows)]
    start = 0
    for i, end in enumerate(cut):
        part = rows[start:end]
        start = end
        data = [
            (mid, "query_log", "TagA", f"k{int(t) % 3}" if int(t) % 4 else None, bytearray(body), 0, j, at(t), at(t), 0)
            for j, (mid, t, body) in enumerate(part)
        ]
        spark.createDataFrame(
            data,
            "msg_id string, topic string, tag string, msg_key string, body binary, queue_id int, "
            "queue_offset bigint, born_ts timestamp, store_ts timestamp, reconsume_times int",
        ).coalesce(1).write.mode("append").parquet(table)
        for name in os.listdir(table):
            path = os.path.join(table, name)
            if name.endswith(".parquet") and os.path.getmtime(path) > 2_000_000:
                os.utime(path, (1_000_000 + i * 100, 1_000_000 + i * 100))


def test_search_windows_same_in_any_number_of_batches(spark, scratch):
    import random

    rng = random.Random(7)
    # Made-up captures with late rows: send times are not in capture order.
    rows = [(i, rng.uniform(0, 90), " ".join(rng.choice(["x", "y", "", "z"]) for _ in range(rng.randint(0, 3)))) for i in range(100)]
    rows.append(rows[5])
    write_search_log(spark, scratch, [rows[:30], rows[30:70], rows[70:]])
    for job in (search_windows.window_top_tokens, search_windows.window_token_counts):
        kwargs = {"print_rows": 0} if job is search_windows.window_top_tokens else {}
        one = sorted(map(tuple, job(spark, scratch, **kwargs).collect()))
        several = sorted(map(tuple, job(spark, scratch, max_files=1, **kwargs).collect()))
        assert one == several
    one = sorted(map(tuple, search_windows.window_token_totals(spark, scratch).collect()), key=repr)
    several = sorted(map(tuple, search_windows.window_token_totals(spark, scratch, max_files=1).collect()), key=repr)
    assert one == several


def queue_stream_of(spark, folder):
    from termflow.sources.tables import read_table_stream

    return read_table_stream(spark, folder, "queue_messages")


# Made-up captures whose numbers jump, as after the merge of two logs.
FAR = 10**13
JUMPING = [(1, 1, "a b"), (FAR, 2, "a"), (FAR, 2, "a"), (FAR + 1, 7, "c")]


def test_interval_counts_over_a_gap(spark, scratch):
    write_search_log(spark, scratch, [JUMPING])
    got = sorted((r.token, r.cnt) for r in search_windows.batch_interval_counts(spark, scratch).collect())
    assert got == [("a", 2), ("b", 1), ("c", 1)]


def test_landing_keeps_no_state(spark, scratch):
    write_queue(spark, scratch, [("m1", 1, bytearray(b"a")), ("m1", 1, bytearray(b"a")), ("m2", 2, bytearray(b"b"))])
    work = os.path.join(scratch, "landing")
    assert sorted(r.line for r in queue_ingest.landed_search_messages(spark, scratch, work).collect()) == ["a", "b"]
    assert not os.path.exists(f"{work}/checkpoint/state")


def test_topic_counts_go_on_without_state(spark, scratch):
    write_queue(spark, scratch, [("m1", 1, bytearray(b"a")), ("m1", 1, bytearray(b"a")), ("m2", 2, bytearray(b"b"))])
    work = os.path.join(scratch, "counts")
    for _ in range(2):
        assert [r.n for r in queue_ingest.topic_counts_bounded(spark, scratch, 2, work).collect()] == [3]
    assert not os.path.exists(f"{work}/checkpoint/state")
