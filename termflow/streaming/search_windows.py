"""Streaming word counts over captured search lines: per batch interval and per sliding window.

The stream is ``search_log`` read with the file source (or any stream with
``seq, sent_ts, line``).  Copies of a capture share ``seq``; Spark's
deduplication state drops them across micro-batches.  Every row counts
however late it arrives: no watermark drops anything.

Each micro-batch adds its counts per 5-second pane and token to a pane log
(one folder per batch, replaced on replay).  Windows touched by the batch are
then recomputed from the whole log, so a late row updates exactly the windows
it falls into; outputs are logged per batch and read back as the latest row
per key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.functions import field, split_keep_empty
from termflow.operators.ordering import top_k_per_group
from termflow.operators.windows import index_time, pane_counts, pane_day, short_window_counts, with_day
from termflow.session import fresh_path
from termflow.sources.table_streams import seq_range_stream
from termflow.sources.tables import read_table_stream, table_path
from termflow.streaming.runner import (
    batch_ids,
    has_earlier_batches,
    latest_per_key,
    read_batch,
    read_batches,
    read_latest,
    run_until_drained,
    write_batch,
)

SLIDE_SECONDS = 5
WINDOW_SECONDS = 20
# Name of the per-window (item, count) table the SQL report queries.
WINDOW_TABLE = "search_window_items"

BatchHandler = Callable[[SparkSession, DataFrame, int], None]
PANE_LOG_SCHEMA = "pane bigint, token string, cnt bigint, day bigint"


def capture_tokens(captures: DataFrame, deduplicate: bool = True) -> DataFrame:
    """``(sent_ts, token)`` for every space-separated token of distinct captures.

    ``deduplicate`` drops repeated ``seq`` values with Spark's deduplication
    state; a source that already delivers each ``seq`` once does not need it.
    """
    distinct = captures.dropDuplicates(["seq"]) if deduplicate else captures
    return distinct.select("sent_ts", F.explode(split_keep_empty("line")).alias("token"))


def capture_terms(captures: DataFrame) -> DataFrame:
    """``(sent_ts, token)`` holding the term (field 1) of distinct captures that have one."""
    return (
        captures.dropDuplicates(["seq"])
        .select("sent_ts", field("line", 1).alias("token"))
        .where(F.col("token").isNotNull())
    )


class PaneJob:
    """A stream of ``(ts, token)`` kept as pane counts, with handlers for touched windows."""

    def __init__(self, spark: SparkSession, work: str, slide: int = SLIDE_SECONDS, window: int = WINDOW_SECONDS):
        if window % slide:
            raise ValueError("window length must be a multiple of the slide")
        self.spark = spark
        self.work = work
        self.slide = slide
        self.n = window // slide
        self.panes = f"{work}/panes"

    def window_counts(self, batch_id: int, touched_panes: DataFrame) -> DataFrame:
        """``(idx, token, cnt)`` for every window touched by the batch, from the whole log.

        On the first batch every window is touched, so the log is used whole.
        """
        n = self.n
        if not has_earlier_batches(self.spark, self.panes, batch_id):
            first = read_batch(self.spark, self.panes, batch_id, PANE_LOG_SCHEMA).drop("day")
            return short_window_counts(first, "token", n)
        affected = touched_panes.select(
            F.explode(F.sequence(F.col("pane") + 1, F.col("pane") + n)).alias("idx")
        ).distinct()
        needed = affected.select(F.explode(F.sequence(F.col("idx") - n, F.col("idx") - 1)).alias("pane")).distinct()
        span = touched_panes.agg(F.min("pane").alias("lo"), F.max("pane").alias("hi")).first()
        days = (pane_day(span["lo"] - n, self.slide), pane_day(span["hi"] + n, self.slide))
        log = (
            read_batches(self.spark, self.panes, PANE_LOG_SCHEMA)
            .where((F.col("batch_id") <= batch_id) & F.col("day").between(*days))
            .join(needed.hint("merge"), "pane", "left_semi")
            .groupBy("pane", "token")
            .agg(F.sum("cnt").alias("cnt"))
        )
        return short_window_counts(log, "token", n).join(affected.hint("merge"), "idx", "left_semi")

    def run(self, tokens: DataFrame, on_batch: BatchHandler, capped: bool = False) -> None:
        slide = self.slide

        def handle(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            write_batch(with_day(pane_counts(batch, "sent_ts", "token", slide), slide), self.panes, batch_id, ["day"])
            touched = read_batch(spark, self.panes, batch_id, PANE_LOG_SCHEMA).select("pane").distinct()
            on_batch(spark, touched, batch_id)

        def writer():
            return tokens.writeStream.foreachBatch(handle)

        run_until_drained(writer, f"{self.work}/checkpoint", capped)

    def window_end(self, idx: Column | str = "idx") -> Column:
        return index_time(idx, self.slide).alias("window_end")


def _search_stream(spark: SparkSession, data_dir: str, max_files: int | None = None) -> DataFrame:
    return read_table_stream(spark, data_dir, "search_log", max_files_per_trigger=max_files)


def batch_interval_counts(
    spark: SparkSession, data_dir: str, interval: int = SLIDE_SECONDS, max_seqs: int = 0, work: str | None = None
) -> DataFrame:
    """Token counts per ``interval``-second batch of send time, from a stream of captures.

    Captures are read in ``seq`` order with the ``seq_range`` source, which
    delivers every ``seq`` once; ``max_seqs`` caps the sequence numbers per
    micro-batch (0: everything available in one batch).
    """
    job = PaneJob(spark, work or fresh_path(spark, "search-batch-counts"), slide=interval, window=interval)
    captures = seq_range_stream(spark, table_path(data_dir, "search_log"), "seq", max_seqs)
    job.run(capture_tokens(captures, deduplicate=False), lambda *_: None, capped=max_seqs > 0)
    counts = read_batches(spark, job.panes, PANE_LOG_SCHEMA)
    if len(batch_ids(spark, job.panes)) > 1:
        # One batch has a single count per interval and token already.
        counts = counts.groupBy("pane", "token").agg(F.sum("cnt").alias("cnt"))
    return counts.select(index_time("pane", interval).alias("batch_start"), "token", "cnt")


def window_token_counts(spark: SparkSession, data_dir: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    """Occurrences of every token in every 20 s window sliding by 5 s that holds it."""
    job = PaneJob(spark, work or fresh_path(spark, "search-window-counts"))
    out = f"{job.work}/counts"

    def on_batch(spark: SparkSession, touched: DataFrame, batch_id: int) -> None:
        counts = job.window_counts(batch_id, touched)
        write_batch(counts.select(job.window_end(), "token", "cnt"), out, batch_id)

    job.run(capture_tokens(_search_stream(spark, data_dir, max_files)), on_batch)
    log = read_batches(spark, out, "window_end timestamp, token string, cnt bigint")
    return latest_per_key(log, ["window_end", "token"], single_batch=len(batch_ids(spark, out)) <= 1).select("window_end", "token", "cnt")


def _window_top(
    spark: SparkSession, tokens: DataFrame, label: str, k: int, key_name: str, print_rows: bool, work: str | None
) -> DataFrame:
    job = PaneJob(spark, work or fresh_path(spark, label))
    out = f"{job.work}/top"

    def on_batch(spark: SparkSession, touched: DataFrame, batch_id: int) -> None:
        counts = job.window_counts(batch_id, touched)
        top = top_k_per_group(counts, ["idx"], [F.desc("cnt"), F.asc("token")], k)
        write_batch(top.select(job.window_end(), "rnk", F.col("token").alias(key_name), "cnt"), out, batch_id)
        if print_rows:
            changed = read_batch(spark, out, batch_id, f"window_end timestamp, rnk int, {key_name} string, cnt bigint")
            for row in changed.orderBy("window_end", "rnk").toLocalIterator():
                print(*row)

    job.run(tokens, on_batch)
    log = read_batches(spark, out, f"window_end timestamp, rnk int, {key_name} string, cnt bigint")
    return latest_per_key(log, ["window_end", "rnk"], single_batch=len(batch_ids(spark, out)) <= 1).select("window_end", "rnk", key_name, "cnt")


def window_top_tokens(
    spark: SparkSession, data_dir: str, k: int = 3, print_rows: bool = True, max_files: int | None = None, work: str | None = None
) -> DataFrame:
    """Hot search terms: the ``k`` commonest tokens of every 20 s window sliding by 5 s.

    Prints the top tokens of the windows each micro-batch changes.
    """
    tokens = capture_tokens(_search_stream(spark, data_dir, max_files))
    return _window_top(spark, tokens, "search-window-top", k, "token", print_rows, work)


def window_top_terms(spark: SparkSession, data_dir: str, k: int = 3, work: str | None = None) -> DataFrame:
    """The ``k`` commonest search terms (field 1 of each line) per 20 s window sliding by 5 s."""
    tokens = capture_terms(_search_stream(spark, data_dir))
    return _window_top(spark, tokens, "search-window-terms", k, "term", False, work)


WINDOW_REPORT_SQL = f"""
SELECT window_end, rnk, item, `count`, window_total FROM (
  SELECT * FROM (
    SELECT window_end, item, `count`,
           CAST(row_number() OVER (PARTITION BY window_end ORDER BY `count` DESC, item) AS INT) AS rnk
    FROM {WINDOW_TABLE})
  WHERE rnk <= 3)
JOIN (SELECT window_end, sum(`count`) AS window_total FROM {WINDOW_TABLE} GROUP BY window_end) USING (window_end)
"""


def window_sql_report(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Per 20 s window sliding by 5 s: the window's (item, count) table as a view, total and top three by SQL."""
    job = PaneJob(spark, work or fresh_path(spark, "search-window-report"))
    out = f"{job.work}/report"

    def on_batch(spark: SparkSession, touched: DataFrame, batch_id: int) -> None:
        table = job.window_counts(batch_id, touched).select(
            job.window_end(), F.col("token").alias("item"), F.col("cnt").alias("count")
        )
        table.createOrReplaceTempView(WINDOW_TABLE)
        write_batch(table.sparkSession.sql(WINDOW_REPORT_SQL), out, batch_id)

    job.run(capture_tokens(_search_stream(spark, data_dir)), on_batch)
    log = read_batches(
        spark, out, "window_end timestamp, rnk int, item string, `count` bigint, window_total bigint"
    )
    return latest_per_key(log, ["window_end", "rnk"], single_batch=len(batch_ids(spark, out)) <= 1).select("window_end", "rnk", "item", "count", "window_total")


def window_distinct_tokens(spark: SparkSession, data_dir: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    """Number of different tokens in every 20 s window sliding by 5 s that holds one."""
    job = PaneJob(spark, work or fresh_path(spark, "search-window-distinct"))
    out = f"{job.work}/distinct"

    def on_batch(spark: SparkSession, touched: DataFrame, batch_id: int) -> None:
        counts = job.window_counts(batch_id, touched)
        distinct = counts.groupBy("idx").agg(F.count(F.lit(1)).alias("n_tokens"))
        write_batch(distinct.select(job.window_end(), "n_tokens"), out, batch_id)

    job.run(capture_tokens(_search_stream(spark, data_dir, max_files)), on_batch)
    log = read_batches(spark, out, "window_end timestamp, n_tokens bigint")
    return latest_per_key(log, ["window_end"], single_batch=len(batch_ids(spark, out)) <= 1)


def window_token_totals(spark: SparkSession, data_dir: str, max_files: int | None = None, work: str | None = None) -> DataFrame:
    """Tokens in every 20 s window sliding by 5 s, from the first to the last non-empty one.

    Windows without tokens in between get a null total.
    """
    job = PaneJob(spark, work or fresh_path(spark, "search-window-total"))
    out = f"{job.work}/total"

    def on_batch(spark: SparkSession, touched: DataFrame, batch_id: int) -> None:
        counts = job.window_counts(batch_id, touched)
        write_batch(counts.groupBy("idx").agg(F.sum("cnt").alias("total")), out, batch_id)

    job.run(capture_tokens(_search_stream(spark, data_dir, max_files)), on_batch)
    totals = read_latest(spark, out, "idx bigint, total bigint", ["idx"])
    bounds = totals.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "window_end timestamp, total bigint")
    grid = spark.range(bounds["lo"], bounds["hi"] + 1).select(F.col("id").alias("idx"))
    return grid.join(totals.hint("merge"), "idx", "left").select(job.window_end(), "total")


# Reference SQL (DuckDB) for the results above, over a view named search_log.
_CAPTURE_TOKENS_SQL = """
SELECT sent_ts, unnest(CASE WHEN line = '' THEN ['']
  WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
  ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS token
FROM (SELECT DISTINCT seq, sent_ts, line FROM search_log)
"""

_CAPTURE_TERMS_SQL = """
SELECT sent_ts, (CASE WHEN line = '' THEN ['']
  WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
  ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END)[2] AS token
FROM (SELECT DISTINCT seq, sent_ts, line FROM search_log)
"""


def _window_counts_sql(tokens_sql: str) -> str:
    return f"""
SELECT idx, token, count(*)::BIGINT AS cnt FROM (
  SELECT (floor(epoch_us(sent_ts) / 5000000)::BIGINT + i) AS idx, token
  FROM ({tokens_sql}), range(1, 5) r(i) WHERE token IS NOT NULL) GROUP BY idx, token
"""


BATCH_INTERVAL_COUNTS_SQL = f"""
SELECT make_timestamp(floor(epoch_us(sent_ts) / 5000000)::BIGINT * 5000000) AS batch_start, token,
       count(*)::BIGINT AS cnt FROM ({_CAPTURE_TOKENS_SQL}) GROUP BY 1, 2
"""

WINDOW_TOKEN_COUNTS_SQL = f"""
SELECT make_timestamp(idx * 5000000) AS window_end, token, cnt FROM ({_window_counts_sql(_CAPTURE_TOKENS_SQL)})
"""

WINDOW_TOP_TOKENS_SQL = f"""
SELECT make_timestamp(idx * 5000000) AS window_end, rnk::INTEGER AS rnk, token, cnt FROM (
  SELECT idx, token, cnt, row_number() OVER (PARTITION BY idx ORDER BY cnt DESC, token) AS rnk
  FROM ({_window_counts_sql(_CAPTURE_TOKENS_SQL)})) WHERE rnk <= 3
"""

WINDOW_TOP_TERMS_SQL = f"""
SELECT make_timestamp(idx * 5000000) AS window_end, rnk::INTEGER AS rnk, token AS term, cnt FROM (
  SELECT idx, token, cnt, row_number() OVER (PARTITION BY idx ORDER BY cnt DESC, token) AS rnk
  FROM ({_window_counts_sql(_CAPTURE_TERMS_SQL)})) WHERE rnk <= 3
"""

WINDOW_SQL_REPORT_SQL = f"""
SELECT make_timestamp(idx * 5000000) AS window_end, rnk::INTEGER AS rnk, token AS item, cnt AS count,
       total::BIGINT AS window_total FROM (
  SELECT idx, token, cnt, row_number() OVER (PARTITION BY idx ORDER BY cnt DESC, token) AS rnk,
         sum(cnt) OVER (PARTITION BY idx) AS total
  FROM ({_window_counts_sql(_CAPTURE_TOKENS_SQL)})) WHERE rnk <= 3
"""

WINDOW_DISTINCT_TOKENS_SQL = f"""
SELECT make_timestamp(idx * 5000000) AS window_end, count(*)::BIGINT AS n_tokens
FROM ({_window_counts_sql(_CAPTURE_TOKENS_SQL)}) GROUP BY idx
"""

WINDOW_TOKEN_TOTALS_SQL = f"""
WITH t AS (SELECT idx, sum(cnt)::BIGINT AS total FROM ({_window_counts_sql(_CAPTURE_TOKENS_SQL)}) GROUP BY idx)
SELECT make_timestamp(g.idx * 5000000) AS window_end, t.total
FROM (SELECT unnest(range((SELECT min(idx) FROM t), (SELECT max(idx) FROM t) + 1)) AS idx) g
LEFT JOIN t ON g.idx = t.idx
"""
