"""Stream jobs over search lines and queue messages, on a few hand-written rows each."""

from __future__ import annotations

import datetime

import pytest

from termflow.streaming import queue_ingest, search_windows

START = datetime.datetime(2024, 1, 1)
ENVELOPE = (
    "msg_id string, topic string, tag string, msg_key string, body binary, queue_id int, "
    "queue_offset bigint, born_ts timestamp, store_ts timestamp, reconsume_times int"
)


def at(seconds):
    return START + datetime.timedelta(seconds=seconds)


def second(ts):
    return round((ts - START).total_seconds())


@pytest.fixture()
def searches(spark, scratch):
    # Made-up captures; sequence number 2 is captured twice and one line has no term.
    rows = [(1, 1, "ann x"), (2, 2, "bob y"), (2, 2, "bob y"), (3, 3, "ann y"), (4, 21, "ann")]
    frame = spark.createDataFrame([(s, at(t), line) for s, t, line in rows], "seq bigint, sent_ts timestamp, line string")
    frame.coalesce(1).write.parquet(f"{scratch}/search_log.parquet")
    return scratch


@pytest.fixture()
def messages(spark, scratch):
    # Made-up messages: c1 is delivered twice and c2 is not UTF-8.
    rows = [
        ("s1", "query_log", "A", "k1", b"ann x"), ("s2", "query_log", None, None, b"bob y"),
        ("c1", "click_log", "B", "k1", b'{"user":"ann"}'), ("c1", "click_log", "B", "k1", b'{"user":"ann"}'),
        ("c2", "click_log", "A", None, b"\xff"),
    ]
    full = [(m, t, tag, key, bytearray(body), 0, i, at(i), at(i), 0) for i, (m, t, tag, key, body) in enumerate(rows)]
    spark.createDataFrame(full, ENVELOPE).coalesce(1).write.parquet(f"{scratch}/queue_messages.parquet")
    subscriptions = [("all", "query_log", "*", True), ("some", "click_log", "B || C", True), ("off", "click_log", "*", False)]
    spark.createDataFrame(subscriptions, "group_name string, topic string, sub_expression string, enabled boolean").write.parquet(
        f"{scratch}/subscriptions.parquet"
    )
    return scratch


def test_top_terms_leave_users_out(spark, searches):
    rows = search_windows.window_top_terms(spark, searches).collect()
    got = sorted((second(r[0]), *r[1:]) for r in rows)
    assert got == [(end, *entry) for end in (5, 10, 15, 20) for entry in ((1, "y", 2), (2, "x", 1))]


def test_sql_report_ranks_within_the_window_total(spark, searches):
    rows = search_windows.window_sql_report(spark, searches).collect()
    got = sorted((second(r.window_end), r.rnk, r.item, r["count"], r.window_total) for r in rows)
    early = [(end, *entry, 6) for end in (5, 10, 15, 20) for entry in ((1, "ann", 2), (2, "y", 2), (3, "bob", 1))]
    assert got == early + [(end, 1, "ann", 1, 1) for end in (25, 30, 35, 40)]


def test_interval_counts_of_one_batch_are_read_without_a_shuffle(spark, searches):
    counts = search_windows.batch_interval_counts(spark, searches)
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()


def test_messages_go_to_subscribed_groups_once(spark, messages):
    got = sorted(tuple(r) for r in queue_ingest.routed_messages(spark, messages).collect())
    assert [r[:2] for r in got] == [("all", "s1"), ("all", "s2"), ("some", "c1")]


def test_clicks_are_decoded_and_kept_once(spark, messages):
    got = [tuple(r) for r in queue_ingest.clicks_table(spark, messages).collect()]
    assert [(r[0], r[1], r[2]) for r in got] == [("c1", "k1", '{"user":"ann"}')]


def test_topic_counts_add_up_over_small_batches(spark, messages):
    got = {r.topic: r.n for r in queue_ingest.topic_counts_bounded(spark, messages, max_rows=2).collect()}
    assert got == {"query_log": 2, "click_log": 3}
