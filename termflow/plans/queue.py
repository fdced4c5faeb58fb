"""Batch jobs over message-queue envelopes (``queue_messages``, ``subscriptions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termflow.functions import is_utf8, split_keep_empty, utf8_text
from termflow.operators.keyed import count_by_key, count_distinct_keys
from termflow.sinks.files import rows_for_caller
from termflow.sources.tables import read_table

SEARCH_TOPIC = "query_log"


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "queue_messages")


def search_messages(messages: DataFrame, topic: str = SEARCH_TOPIC) -> DataFrame:
    """One row per message of ``topic`` with a UTF-8 body, adding its decoded ``line``.

    Copies and redeliveries share ``msg_id`` and count once.
    """
    return (
        messages.where((F.col("topic") == topic) & is_utf8("body"))
        .dropDuplicates(["msg_id"])
        .withColumn("line", utf8_text("body"))
    )


# DuckDB forms: decoded bodies of distinct search messages, and their tokens.
SEARCH_LINES_SQL = """
SELECT msg_id, any_value(born_ts) AS born_ts, any_value(try(decode(body))) AS line FROM queue_messages
WHERE topic = 'query_log' AND try(decode(body)) IS NOT NULL GROUP BY msg_id
"""

SEARCH_TOKENS_SQL = f"""
SELECT msg_id, born_ts, unnest(CASE WHEN line = '' THEN ['']
  WHEN regexp_replace(line, ' +$', '') = '' THEN []::VARCHAR[]
  ELSE string_split(regexp_replace(line, ' +$', ''), ' ') END) AS token FROM ({SEARCH_LINES_SQL})
"""


def messages_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per producer key, a null key forming its own group."""
    return count_by_key(_messages(spark, data_dir), "msg_key")


MESSAGES_PER_KEY_SQL = "SELECT msg_key, count(*)::BIGINT AS n FROM queue_messages GROUP BY msg_key"


def distinct_producer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of distinct producer keys, null counting as one."""
    return count_distinct_keys(_messages(spark, data_dir), "msg_key")


DISTINCT_PRODUCER_KEYS_SQL = "SELECT count(*)::BIGINT AS n FROM (SELECT DISTINCT msg_key FROM queue_messages)"


def message_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the message table, copies and redeliveries included."""
    return _messages(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


MESSAGE_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM queue_messages"


def decoded_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte length, UTF-8 text and code-point length of every payload; null text if not UTF-8."""
    text = utf8_text("body")
    return _messages(spark, data_dir).select(
        "msg_id",
        F.length("body").alias("n_bytes"),
        text.alias("text"),
        F.char_length(text).alias("n_chars"),
    )


DECODED_PAYLOADS_SQL = """
SELECT msg_id, octet_length(body)::INTEGER AS n_bytes, try(decode(body)) AS text,
       length(try(decode(body)))::INTEGER AS n_chars FROM queue_messages
"""


def redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message ids seen on more than one row, with how many of those rows were redeliveries."""
    return (
        _messages(spark, data_dir)
        .groupBy("msg_id")
        .agg(
            F.min("topic").alias("topic"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_if(F.col("reconsume_times") > 0).alias("n_redelivered"),
        )
        .where(F.col("n_rows") > 1)
    )


REDELIVERED_MESSAGES_SQL = """
SELECT msg_id, min(topic) AS topic, count(*)::BIGINT AS n_rows,
       count_if(reconsume_times > 0)::BIGINT AS n_redelivered
FROM queue_messages GROUP BY msg_id HAVING count(*) > 1
"""


def heavy_hitter_tokens(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Tokens making up at least ``share`` of all search tokens, with their counts.

    Counts are exact: a partially aggregated count per token, filtered
    against the total, which comes from the same aggregate as a scalar
    subquery.  Exact counts meet any error bound an approximate sketch would
    be held to.
    """
    lines = search_messages(_messages(spark, data_dir))
    counts = (
        lines.select(F.explode(split_keep_empty("line")).alias("token"))
        .groupBy("token")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    total = counts.agg(F.sum("cnt")).scalar()
    return counts.where(F.col("cnt") >= F.lit(share) * total).select(
        "token", F.col("cnt").cast("double").alias("est_cnt")
    )


HEAVY_HITTER_TOKENS_SQL = f"""
WITH c AS (SELECT token, count(*) AS cnt FROM ({SEARCH_TOKENS_SQL}) GROUP BY token)
SELECT token, cnt::DOUBLE AS est_cnt FROM c WHERE cnt >= 0.01 * (SELECT sum(cnt) FROM c)
"""


def subscription_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute the caller-held (group, topic) pairs of all subscriptions as a table."""
    subs = read_table(spark, data_dir, "subscriptions").select("group_name", "topic")
    pairs = [(r.group_name, r.topic) for r in rows_for_caller(subs)]
    return spark.createDataFrame(pairs, "group_name string, topic string")


SUBSCRIPTION_PAIRS_SQL = "SELECT group_name, topic FROM subscriptions"
