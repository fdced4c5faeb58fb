"""Consuming the message queue: landing, routing to subscriptions and per-batch transforms.

The queue is read as a stream of envelopes ``(msg_id, topic, tag, msg_key,
body, queue_id, queue_offset, born_ts, store_ts, reconsume_times)``, either
with the file source over a topic folder or with the ``table_log`` source,
which caps the rows of a micro-batch like a broker's per-trigger offset limit.
Offsets are checkpointed with every batch, so a restart resumes where the
last committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.functions import is_utf8, utf8_text
from termflow.session import fresh_path
from termflow.sources.table_streams import table_log_stream
from termflow.sources.tables import read_table, read_table_stream, table_path
from termflow.streaming.runner import (
    batch_ids,
    read_batch,
    read_batches,
    run_available,
    run_until_drained,
    write_batch,
)

SEARCH_TOPIC = "query_log"
CLICK_TOPIC = "click_log"
# Messages per micro-batch taken from the queue.
MAX_MESSAGES_PER_BATCH = 100_000

_DELIVERY_SCHEMA = "queue_id int, queue_offset bigint, born_ts timestamp, store_ts timestamp, reconsume_times int"
LANDED_SCHEMA = f"msg_id string, tag string, msg_key string, line string, {_DELIVERY_SCHEMA}"
TOPIC_COUNTS_SCHEMA = "topic string, n bigint"
QUARANTINE_SCHEMA = f"msg_id string, topic string, tag string, msg_key string, body binary, {_DELIVERY_SCHEMA}"


def queue_stream(
    spark: SparkSession, path: str, max_rows_per_batch: int = MAX_MESSAGES_PER_BATCH, work: str | None = None
) -> DataFrame:
    """The queue table at ``path`` as a stream of at most ``max_rows_per_batch`` rows per batch.

    ``work`` is the folder of the job that reads it, which keeps the order of files.
    """
    return table_log_stream(spark, path, max_rows_per_batch, work and f"{work}/files")


def land_topic(spark: SparkSession, messages: DataFrame, work: str, topic: str = SEARCH_TOPIC, capped: bool = False) -> None:
    """Land the messages of ``topic`` below ``work``, decoded as UTF-8; quarantine undecodable ones.

    Every delivery of a message is appended as it comes, so a batch costs the
    same however many came before: it keeps no state and reads no earlier output.
    :func:`landed_messages` and :func:`quarantined_messages` choose the first
    delivery of each message.  Each batch writes a sub-folder of its own,
    replaced on replay.  ``capped`` tells a source that limits its batches
    itself.
    """
    deliveries = messages.where(F.col("topic") == topic)

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = is_utf8("body")
        batch = batch.persist()
        try:
            lines = batch.where(good).withColumn("line", utf8_text("body"))
            write_batch(lines.select(*_names(LANDED_SCHEMA)), f"{work}/landed", batch_id)
            write_batch(batch.where(~good).select(*_names(QUARANTINE_SCHEMA)), f"{work}/quarantine", batch_id)
        finally:
            batch.unpersist()

    run_until_drained(lambda: deliveries.writeStream.foreachBatch(handle), f"{work}/checkpoint", capped=capped)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _first_deliveries(spark: SparkSession, work: str) -> DataFrame:
    """The first delivery of every message below ``work``, with a ``line`` if decodable, else with its ``body``."""
    landed = read_batches(spark, f"{work}/landed", LANDED_SCHEMA)
    quarantined = read_batches(spark, f"{work}/quarantine", QUARANTINE_SCHEMA)
    every = landed.unionByName(quarantined, allowMissingColumns=True).drop("batch_id")
    rest = F.struct(*[c for c in every.columns if c != "msg_id"])
    return every.groupBy("msg_id").agg(F.min_by(rest, "reconsume_times").alias("_first")).select("msg_id", "_first.*")


def landed_messages(spark: SparkSession, work: str) -> DataFrame:
    """One row per message landed below ``work`` whose first delivery is valid UTF-8."""
    return _first_deliveries(spark, work).where(F.col("line").isNotNull()).select(*_names(LANDED_SCHEMA))


def quarantined_messages(spark: SparkSession, work: str) -> DataFrame:
    """The messages below ``work`` whose first delivery is not valid UTF-8, with their envelopes."""
    return _first_deliveries(spark, work).where(F.col("line").isNull()).select(*_names(QUARANTINE_SCHEMA))


def landed_search_messages(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Land the search topic from its first offset, 100,000 messages per batch at most."""
    work = work or fresh_path(spark, "queue-landing")
    land_topic(spark, queue_stream(spark, table_path(data_dir, "queue_messages"), MAX_MESSAGES_PER_BATCH, work), work, capped=True)
    return landed_messages(spark, work).drop("reconsume_times")


def topic_counts_bounded(spark: SparkSession, data_dir: str, max_rows: int = MAX_MESSAGES_PER_BATCH, work: str | None = None) -> DataFrame:
    """Running count of rows per topic, taking at most ``max_rows`` rows per micro-batch.

    Each batch adds its rows to the counts that the batch before it wrote, one
    row per topic, so its cost does not depend on how much came before.
    """
    work = work or fresh_path(spark, "queue-topic-counts")
    topics = table_log_stream(spark, table_path(data_dir, "queue_messages"), max_rows, f"{work}/files", ["topic"])
    out = f"{work}/counts"

    def add(batch: DataFrame, batch_id: int) -> None:
        counts = batch.select("topic", F.lit(1).cast("bigint").alias("n"))
        if batch_id > 0:
            counts = counts.unionByName(read_batch(batch.sparkSession, out, batch_id - 1, TOPIC_COUNTS_SCHEMA))
        # One task for the few rows of a capped batch; a shuffle would take longer than the counting.
        write_batch(counts.coalesce(1).groupBy("topic").agg(F.sum("n").alias("n")), out, batch_id)

    run_until_drained(lambda: topics.writeStream.foreachBatch(add), f"{work}/checkpoint", capped=True)
    done = batch_ids(spark, out)
    return read_batch(spark, out, done[-1], TOPIC_COUNTS_SCHEMA) if done else spark.createDataFrame([], TOPIC_COUNTS_SCHEMA)


def subscription_matches(messages: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """``(group_name, msg_id, topic, tag)`` for every enabled subscription a message matches.

    ``*`` selects every tag of the topic, null and empty ones included;
    otherwise the expression lists tags separated by ``||`` (spaces around a
    tag ignored), compared exactly, and never selects a null or empty tag.
    """
    subs = subscriptions.where(F.col("enabled")).select(
        "group_name",
        F.col("topic").alias("sub_topic"),
        (F.trim(F.col("sub_expression")) == "*").alias("all_tags"),
        F.transform(F.split("sub_expression", r"\|\|"), lambda t: F.trim(t)).alias("tags"),
    )
    listed = (F.col("tag") != "") & F.coalesce(F.array_contains("tags", F.col("tag")), F.lit(False))
    cond = (F.col("topic") == F.col("sub_topic")) & (F.col("all_tags") | listed)
    return messages.join(subs, cond).select("group_name", "msg_id", "topic", "tag")


def routed_messages(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Route queue messages to consumer groups by topic and tag filter, as a stream.

    A message goes to every group with an enabled subscription that selects it.
    """
    subs = read_table(spark, data_dir, "subscriptions")
    work = work or fresh_path(spark, "queue-routing")
    stream = read_table_stream(spark, data_dir, "queue_messages").dropDuplicates(["msg_id"])
    routed = subscription_matches(stream, subs)
    run_available(routed.writeStream.format("parquet").option("path", f"{work}/routed"), f"{work}/checkpoint")
    return spark.read.schema("group_name string, msg_id string, topic string, tag string").parquet(f"{work}/routed")


def clicks_table(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Each micro-batch: keep click messages with a UTF-8 body, decode them and append them to a table.

    The file sink commits each batch in its log, so a replayed batch adds no
    rows twice; deduplication state keeps one row per message id.
    """
    work = work or fresh_path(spark, "queue-clicks")
    stream = read_table_stream(spark, data_dir, "queue_messages")

    def clicks(batch: DataFrame) -> DataFrame:
        return batch.where((F.col("topic") == CLICK_TOPIC) & is_utf8("body")).select(
            "msg_id", "msg_key", utf8_text("body").alias("body_text"), "born_ts"
        )

    table = stream.transform(clicks).dropDuplicates(["msg_id"])
    run_available(table.writeStream.format("parquet").option("path", f"{work}/clicks"), f"{work}/checkpoint")
    return spark.read.schema("msg_id string, msg_key string, body_text string, born_ts timestamp").parquet(
        f"{work}/clicks"
    )


# Reference SQL (DuckDB) over views queue_messages and subscriptions.
LANDED_SEARCH_MESSAGES_SQL = """
SELECT msg_id, tag, msg_key, decode(body) AS line, queue_id, queue_offset, born_ts, store_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_id ORDER BY reconsume_times, store_ts, queue_offset) AS r
  FROM queue_messages WHERE topic = 'query_log')
WHERE r = 1 AND try(decode(body)) IS NOT NULL
"""

TOPIC_COUNTS_SQL = "SELECT topic, count(*)::BIGINT AS n FROM queue_messages GROUP BY topic"

ROUTED_MESSAGES_SQL = """
WITH m AS (SELECT msg_id, any_value(topic) AS topic, any_value(tag) AS tag FROM queue_messages GROUP BY msg_id),
s AS (SELECT group_name, topic, trim(sub_expression) = '*' AS all_tags,
             list_transform(string_split(sub_expression, '||'), lambda x: trim(x)) AS tags
      FROM subscriptions WHERE enabled)
SELECT s.group_name, m.msg_id, m.topic, m.tag FROM m JOIN s ON m.topic = s.topic
WHERE s.all_tags OR list_contains(s.tags, m.tag)
"""

CLICKS_TABLE_SQL = """
SELECT msg_id, any_value(msg_key) AS msg_key, any_value(decode(body)) AS body_text, any_value(born_ts) AS born_ts
FROM queue_messages WHERE topic = 'click_log' AND try(decode(body)) IS NOT NULL GROUP BY msg_id
"""
