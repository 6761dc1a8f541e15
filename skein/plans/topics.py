"""Topic-record and reader-group jobs over a folder of input tables.

The stored ``topic_records`` and ``group_offsets`` tables are read-only, so
jobs that publish or commit do so into stores under the session's checkpoint
folder that take those tables as their base.  Each run gets fresh stores, so a
run never sees another run's appends.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from skein.operators import positions as pos
from skein.operators import records as rec
from skein.operators import tables as tb
from skein.operators.publish import publish
from skein.session import scratch_path
from skein.sources.stores import CommitLog, TopicStore
from skein.sources.tables import read_table

DEFAULT_TOPIC = "sms.inbound"
DEFAULT_GROUP = "catalogue-sync"
DEFAULT_BATCH = 100
WINDOW_START = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)
WINDOW_LENGTH = dt.timedelta(days=14)

# Expected-result SQL (DuckDB dialect, input tables as views under their own names)
# stating what the topic queries return with their default parameters; the
# tests compare each query with it.
_CURRENT_POSITIONS = """
SELECT group_id, topic, "partition", next_offset FROM (
  SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                               ORDER BY committed_at DESC, next_offset DESC) AS rn
  FROM group_offsets)
WHERE rn = 1
"""

DECODED_RECORDS_SQL = """
SELECT topic, decode(key) AS key, decode(value) AS value, "partition", "offset",
       "timestamp", timestamp_type AS timestampType
FROM topic_records
"""

FIRST_100_SMS_RECORDS_SQL = """
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset"
FROM topic_records WHERE topic = 'sms.inbound'
ORDER BY "offset", "partition" LIMIT 100
"""

SMS_RECORDS_FIRST_HALF_OF_APRIL_SQL = """
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset", "timestamp"
FROM topic_records
WHERE topic = 'sms.inbound'
  AND "timestamp" >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2025-04-15 00:00:00+00'
"""

VISIBLE_TOPICS_SQL = "SELECT DISTINCT topic FROM topic_records WHERE NOT starts_with(topic, '_')"

PARTITION_END_OFFSETS_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset,
       count(*) AS records
FROM topic_records GROUP BY topic, "partition"
"""

SMS_TOPIC_WORDS_SQL = """
SELECT "partition", "offset", word FROM (
  SELECT "partition", "offset",
         unnest(regexp_split_to_array(decode(value), '--|[ =<>"''./?!{}$,|:]')) AS word
  FROM topic_records WHERE topic = 'sms.inbound' AND decode(value) <> '')
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
"""

CURRENT_POSITIONS_SQL = _CURRENT_POSITIONS

NEXT_RECORD_PER_POSITION_SQL = f"""
SELECT p.group_id, p.topic, p."partition", p.next_offset, r."offset",
       decode(r.key) AS key, decode(r.value) AS value, r."timestamp"
FROM ({_CURRENT_POSITIONS}) p
JOIN topic_records r
  ON r.topic = p.topic AND r."partition" = p."partition" AND r."offset" = p.next_offset
"""

RETRY_DUPLICATES_SQL = """
SELECT a.topic, a."partition", a."offset", b."offset" AS repeats_offset,
       decode(a.key) AS key, decode(a.value) AS value
FROM topic_records a
JOIN topic_records b
  ON a.topic = b.topic AND a."partition" = b."partition" AND b."offset" = a."offset" - 1
 AND a.key IS NOT DISTINCT FROM b.key AND a.value = b.value
"""

PARTITION_END_OFFSETS_BY_SQL_FUNCTION_SQL = """
SELECT topic, "partition", max("offset") + 1 AS end_offset
FROM topic_records GROUP BY topic, "partition"
"""

POSITION_LAG_SQL = f"""
SELECT p.group_id, p.topic, p."partition", p.next_offset,
       (SELECT count(*) FROM topic_records r
        WHERE r.topic = p.topic AND r."partition" = p."partition"
          AND r."offset" >= p.next_offset) AS lag
FROM ({_CURRENT_POSITIONS}) p
"""

_SMS_STARTS = f"""
SELECT e."partition", coalesce(p.next_offset, e.first_offset) AS start
FROM (SELECT "partition", min("offset") AS first_offset FROM topic_records
      WHERE topic = 'sms.inbound' GROUP BY 1) e
LEFT JOIN (SELECT * FROM ({_CURRENT_POSITIONS})
           WHERE group_id = 'catalogue-sync' AND topic = 'sms.inbound') p
  ON p."partition" = e."partition"
"""

SMS_BATCH_RESUMED_BY_CATALOGUE_SYNC_SQL = f"""
SELECT decode(r.key) AS key, decode(r.value) AS value, r."partition", r."offset"
FROM topic_records r JOIN ({_SMS_STARTS}) s ON r."partition" = s."partition"
WHERE r.topic = 'sms.inbound' AND r."offset" >= s.start
ORDER BY r."offset", r."partition" LIMIT 100
"""

SMS_POSITIONS_BEFORE_AND_AFTER_REPLAY_SQL = f"""
WITH before AS (
  SELECT "partition", next_offset AS before_offset FROM ({_CURRENT_POSITIONS})
  WHERE group_id = 'catalogue-sync' AND topic = 'sms.inbound'),
replay AS (
  SELECT "partition", "offset" FROM topic_records WHERE topic = 'sms.inbound'
  ORDER BY "offset", "partition" LIMIT 100),
after AS (SELECT "partition", max("offset") + 1 AS after_offset FROM replay GROUP BY 1)
SELECT 'sms.inbound' AS topic, coalesce(b."partition", a."partition") AS "partition",
       b.before_offset, a.after_offset
FROM before b FULL OUTER JOIN after a ON b."partition" = a."partition"
"""


def records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "topic_records")


def commits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "group_offsets")


def topic_store(spark: SparkSession, root: str) -> TopicStore:
    """A fresh writable store over the stored records."""
    return TopicStore(spark, scratch_path(spark, "topic-store"), base=records(spark, root))


def commit_log(spark: SparkSession, root: str) -> CommitLog:
    """A fresh writable commit log over the stored commits."""
    return CommitLog(spark, scratch_path(spark, "commit-log"), base=commits(spark, root))


def decode_records(spark: SparkSession, root: str) -> DataFrame:
    """Every stored record with text key and value."""
    return rec.decode_records(records(spark, root))


def consume_first_n(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, n: int = DEFAULT_BATCH) -> DataFrame:
    """The first ``n`` records of ``topic`` by (offset, partition)."""
    return rec.consume_first_n(records(spark, root), topic, n)


def consume_for(
    spark: SparkSession,
    root: str,
    topic: str = DEFAULT_TOPIC,
    start: dt.datetime = WINDOW_START,
    duration: dt.timedelta = WINDOW_LENGTH,
) -> DataFrame:
    """Records of ``topic`` stamped within ``[start, start + duration)``."""
    return rec.consume_for(records(spark, root), topic, start, duration)


def list_topics(spark: SparkSession, root: str, hide_internal: bool = True) -> DataFrame:
    """Topics holding records, internal ones hidden by default."""
    return rec.list_topics(records(spark, root), hide_internal)


def topic_end_offsets(spark: SparkSession, root: str) -> DataFrame:
    """First offset, end offset and record count per topic partition."""
    return rec.topic_end_offsets(records(spark, root))


def topic_word_extraction(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Words of a topic's messages minus stop words, with partition and offset."""
    return rec.topic_words(records(spark, root), read_table(spark, root, "stop_words"), topic)


def next_record_per_position(spark: SparkSession, root: str) -> DataFrame:
    """For every reader-group position, the record it will read next, if stored."""
    return pos.next_records(pos.current_positions(commits(spark, root)), records(spark, root))


def retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Records repeating the key and value of the previous offset: producer retries."""
    return rec.retry_duplicates(records(spark, root))


def scalar_udf(spark: SparkSession, root: str, function: str = "plus_one", view: str = "records") -> DataFrame:
    """End offset per topic partition, computed in SQL with a registered function.

    ``function(x)`` is a typed SQL function returning ``x + 1`` (null stays
    null); the records are exposed under the session view ``view``.
    """
    tb.register_increment(spark, function)
    records(spark, root).select("topic", "partition", "offset").createOrReplaceTempView(tb.quote_identifier(view))
    return spark.sql(
        f"SELECT topic, partition, {tb.quote_identifier(function)}(max(offset)) AS end_offset "
        f"FROM {tb.quote_identifier(view)} GROUP BY topic, partition"
    )


def group_positions(spark: SparkSession, root: str) -> DataFrame:
    """Each group's current position per topic partition, from the commit log."""
    return pos.current_positions(commits(spark, root))


def group_lag(spark: SparkSession, root: str) -> DataFrame:
    """Unread records per group position."""
    return pos.group_lag(pos.current_positions(commits(spark, root)), records(spark, root))


def consume_resume(
    spark: SparkSession,
    root: str,
    group: str = DEFAULT_GROUP,
    topic: str = DEFAULT_TOPIC,
    n: int = DEFAULT_BATCH,
    policy: str = "earliest",
) -> DataFrame:
    """Read up to ``n`` records of ``topic`` from ``group``'s positions and commit."""
    return pos.consume_resume(
        records(spark, root), commit_log(spark, root), group, topic, n, policy, scratch_path(spark, "consume")
    )


def reset_and_replay(
    spark: SparkSession,
    root: str,
    group: str = DEFAULT_GROUP,
    topic: str = DEFAULT_TOPIC,
    n: int = DEFAULT_BATCH,
    policy: str = "earliest",
) -> DataFrame:
    """Delete ``group``'s positions on ``topic``, replay ``n`` records, compare positions."""
    return pos.reset_and_replay(
        records(spark, root), commit_log(spark, root), group, topic, n, policy, scratch_path(spark, "replay")
    )


def publish_values(spark: SparkSession, root: str) -> DataFrame:
    """Append every outbox message's value to its topic with a null key."""
    return publish(topic_store(spark, root), read_table(spark, root, "outbox_messages"), keyed=False)


def publish_keyed(spark: SparkSession, root: str) -> DataFrame:
    """Append every outbox message, key and value, to its topic in id order."""
    return publish(topic_store(spark, root), read_table(spark, root, "outbox_messages"), keyed=True)
