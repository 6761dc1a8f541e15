"""Streaming jobs over a folder of input tables.

A topic is streamed from a topic store under the session's checkpoint folder:
the job first copies the topic's stored records into the store (only that
topic, read with the filter pushed into the scan), so that the file-source
stream sees them as its backlog and later appends as new data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.positions import current_positions
from skein.operators.publish import publish
from skein.operators.records import of_topic
from skein.session import scratch_path
from skein.sources.stores import StoredTopics, TopicStore
from skein.sources.tables import read_table, table_path
from skein.streaming import streams as st

DEFAULT_TOPIC = "sms.inbound"

# Expected-result SQL (DuckDB dialect, input tables as views under their own names)
# for the drained streams on the default topic; the tests compare with it.
SMS_TOPIC_DECODED_SQL = """
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset", "timestamp",
       timestamp_type AS timestampType
FROM topic_records WHERE topic = 'sms.inbound'
"""

SMS_TOPIC_VALUES_SQL = "SELECT decode(value) AS value FROM topic_records WHERE topic = 'sms.inbound'"

SMS_TOPIC_STREAM_WORDS_SQL = """
SELECT "partition", "offset", word FROM (
  SELECT "partition", "offset",
         unnest(regexp_split_to_array(decode(value), '--|[ =<>"''./?!{}$,|:]')) AS word
  FROM topic_records WHERE topic = 'sms.inbound' AND decode(value) <> '')
WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)
"""

LATEST_PROBE_PER_KEY_SQL = """
SELECT decode(key) AS key, decode(value) AS value, "partition", "offset", "timestamp",
       count(*) OVER (PARTITION BY key) AS records
FROM topic_records WHERE topic = 'probe.sensor' AND key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
"""

HOURLY_PROBES_SQL = """
WITH probes AS (
  SELECT "timestamp", CASE WHEN json_valid(decode(value)) THEN decode(value) END AS j
  FROM topic_records WHERE topic = 'probe.sensor')
SELECT date_trunc('hour', "timestamp") AS hour, count(*) AS readings, avg(CAST(j ->> '$.cpu' AS DOUBLE)) AS avg_cpu,
       min(CAST(j ->> '$.battery' AS BIGINT)) AS min_battery
FROM probes
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.uuid') IN ('BIGINT', 'UBIGINT')
  AND json_type(j, '$.battery') IN ('BIGINT', 'UBIGINT') AND json_type(j, '$.cpu') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
GROUP BY 1
"""

BUSY_SENDERS_SQL = """
SELECT decode(a.key) AS key, CAST(a."timestamp" AS DATE) AS day, count(*) AS messages
FROM topic_records a LEFT JOIN topic_records b
  ON a.topic = b.topic AND a."partition" = b."partition" AND b."offset" = a."offset" - 1 AND a.key = b.key AND a.value = b.value
WHERE a.topic = 'sms.inbound' AND a.key IS NOT NULL AND b.topic IS NULL
GROUP BY 1, 2 HAVING count(*) > 3
"""

SILENT_PHONES_SQL = """
WITH probes AS (SELECT * FROM topic_records WHERE topic = 'probe.sensor'),
     messages AS (SELECT * FROM topic_records WHERE topic = 'sms.inbound')
SELECT decode(m.key) AS key, m."partition", m."offset", m."timestamp"
FROM messages m
WHERE m.key IS NOT NULL
  AND m."timestamp" + INTERVAL 30 HOUR < (SELECT max("timestamp") FROM messages)
  AND m."timestamp" + INTERVAL 30 HOUR < (SELECT max("timestamp") FROM probes)
  AND NOT EXISTS (SELECT 1 FROM probes p
                  WHERE p.key = m.key AND p."timestamp" BETWEEN m."timestamp" AND m."timestamp" + INTERVAL 24 HOUR)
"""


def topic_backlog(spark: SparkSession, root: str, topic: str) -> TopicStore:
    """A fresh topic store holding the stored records of ``topic``."""
    store = TopicStore(spark, scratch_path(spark, "stream-store"))
    store.import_records(of_topic(read_table(spark, root, "topic_records"), topic))
    return store


def stored_topics(spark: SparkSession, root: str) -> StoredTopics:
    """The stored record table as a source of streams."""
    return StoredTopics(spark, table_path(root, "topic_records"))


def stream_read(
    spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, group_id: str | None = None
) -> DataFrame:
    """A topic drained as a stream from its earliest offset.

    ``group_id`` only names the run's folders; a stream leaves the group's
    positions alone.
    """
    return st.stream_read(stored_topics(spark, root), topic, label=group_id or "stream")


def stream_probe_hourly(
    spark: SparkSession, root: str, topic: str = "probe.sensor", quarantine: str | None = None
) -> DataFrame:
    """Hourly processor load and battery of a probe topic, read as a stream; late messages count."""
    quarantine = quarantine or scratch_path(spark, "invalid-probes")
    return st.stream_probe_hourly(stored_topics(spark, root), topic, quarantine)


def stream_collect(
    spark: SparkSession,
    root: str,
    topic: str = DEFAULT_TOPIC,
    seconds: float | None = None,
    label: str = "collect",
) -> DataFrame:
    """A topic stream run for ``seconds`` (None: until drained), stopped, collected."""
    return st.stream_read(stored_topics(spark, root), topic, seconds, label=label)


def stream_map(
    spark: SparkSession,
    root: str,
    topic: str = DEFAULT_TOPIC,
    fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """A topic stream mapped by ``fn`` on the executors (default: each record's value)."""
    return st.stream_map(stored_topics(spark, root), topic, fn)


def stream_start_position(
    spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, policy: str = "earliest", state_path: str | None = None
) -> DataFrame:
    """A stream on a topic started by policy, or resumed if ``state_path`` holds an earlier run's state."""
    return st.stream_start_position(stored_topics(spark, root), topic, policy, state_path)


def stream_console(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC, seconds: float = 5.0) -> DataFrame:
    """Print a topic stream's micro-batches for a while; report the batches run."""
    return st.stream_console(stored_topics(spark, root), topic, seconds)


def stream_restart_resume(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Stream a topic, stop, publish its outbox messages, restart, stop."""
    store = topic_backlog(spark, root, topic)
    outbox = read_table(spark, root, "outbox_messages").where(F.col("topic") == F.lit(topic))
    return st.stream_restart_resume(store, topic, lambda: publish(store, outbox, keyed=True))


def publish_stream_roundtrip(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Publish a topic's outbox messages to a fresh store and stream them back.

    Streams keep their progress in checkpoints only, so the reader-group
    positions of the stored commit log are the same before and after.
    """
    store = TopicStore(spark, scratch_path(spark, "roundtrip-store"))
    outbox = read_table(spark, root, "outbox_messages")
    commits = read_table(spark, root, "group_offsets")
    return st.publish_stream_roundtrip(
        store, outbox, topic, "earliest", positions=lambda: current_positions(commits).where(F.col("topic") == topic)
    )


def stream_extract_words(spark: SparkSession, root: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Words minus stop words of a topic read as a stream."""
    return st.stream_extract_words(stored_topics(spark, root), topic, read_table(spark, root, "stop_words"))


def stream_latest_by_key(
    spark: SparkSession, root: str, topic: str = "probe.sensor", table: str | None = None, progress: str | None = None
) -> DataFrame:
    """The latest message of each key of a topic, kept as a table while the topic is streamed.

    Pass the ``table`` and ``progress`` folders of an earlier run to go on from there.
    """
    table, progress = table or scratch_path(spark, "latest-by-key"), progress or scratch_path(spark, "latest-progress")
    return st.stream_latest_by_key(stored_topics(spark, root), topic, table, progress)


def stream_busy_senders(
    spark: SparkSession,
    root: str,
    topic: str = DEFAULT_TOPIC,
    limit: int = 3,
    alerts: str | None = None,
    state: str | None = None,
) -> DataFrame:
    """Senders with more than ``limit`` messages on a topic in one day, each published as an alert.

    Pass the ``alerts`` and ``state`` folders of an earlier run to go on from there.
    """
    known = TopicStore(spark, alerts or scratch_path(spark, "alerts"), base=read_table(spark, root, "topic_records"))
    return st.stream_busy_senders(stored_topics(spark, root), topic, known, state or scratch_path(spark, "busy-senders"), limit)


def stream_silent_phones(
    spark: SparkSession,
    root: str,
    messages: str = DEFAULT_TOPIC,
    probes: str = "probe.sensor",
    limit: dt.timedelta = dt.timedelta(hours=24),
    lateness: dt.timedelta = dt.timedelta(hours=6),
) -> DataFrame:
    """SMS messages after which the sender's phone sent no sensor probe in time, a sign of tampering."""
    return st.stream_silent_phones(
        stored_topics(spark, root), messages, probes, scratch_path(spark, "silent-phones"), limit, lateness
    )
