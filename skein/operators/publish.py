"""Publishing outbox messages to topics as records with consecutive offsets.

Offsets are assigned per (topic, partition): new records continue from the
partition's end offset (its largest offset + 1, or 0), in ascending message id
order.  Numbering goes through ``number_within`` so that one busy partition is
split over many tasks instead of one.  Messages already present in the store
(by message id) are skipped, so a rerun of the same publish writes nothing
twice and skips nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.functions.sizing import bounded_values, broadcast_written
from skein.functions.text import utf8_bytes
from skein.operators.numbering import number_within
from skein.operators.records import RECORD_COLUMNS
from skein.sources.stores import TopicStore

CREATE_TIME = 0


def format_messages(spark: SparkSession, fmt: str, start: int, stop: int, step: int = 1) -> DataFrame:
    """Messages formatted from the numbers of ``[start, stop)`` by ``step``.

    ``fmt`` is a Java format string such as ``Message-%05d``.  The numbers come
    from ``spark.range``, so a long range is generated in parallel; ``msg_id``
    is the number itself, which gives the publishing order.
    """
    if step <= 0:
        raise ValueError("step must be positive")
    numbers = spark.range(start, stop, step)
    return numbers.select(F.col("id").alias("msg_id"), F.format_string(fmt, F.col("id")).alias("value"))


def assign_offsets(messages: DataFrame, records: DataFrame) -> DataFrame:
    """Record rows (plus ``msg_id``) for messages ``topic, partition, msg_id, key, value``.

    ``key`` and ``value`` are bytes here.  The end offsets are one small row per
    existing (topic, partition), aggregated map-side from the records.
    """
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + F.lit(1)).alias("end_offset"))
    numbered = number_within(messages, ["topic", "partition"], "msg_id")
    with_end = numbered.join(broadcast_written(ends, "end-offsets"), on=["topic", "partition"], how="left")
    return with_end.select(
        "topic",
        "partition",
        (F.coalesce(F.col("end_offset"), F.lit(0)) + F.col("seq")).cast("bigint").alias("offset"),
        "key",
        "value",
        F.current_timestamp().alias("timestamp"),
        F.lit(CREATE_TIME).cast("int").alias("timestamp_type"),
        "msg_id",
    )


def publish(store: TopicStore, outbox: DataFrame, keyed: bool = True) -> DataFrame:
    """Append outbox messages to their topics; return the records appended.

    With ``keyed`` the message key becomes the record key (null stays null);
    without it every record has a null key.
    """
    topics = bounded_values(outbox, "topic")
    published = store.appended().select("topic", "msg_id").where(F.col("msg_id").isNotNull())
    records = store.records()
    if topics is not None:
        # Only the target topics matter, both for messages already published
        # and for end offsets: the filter prunes the other topics' directories.
        published = published.where(F.col("topic").isin(topics))
        records = records.where(F.col("topic").isin(topics))
    new = outbox.join(published.select("msg_id"), on="msg_id", how="left_anti")
    messages = new.select(
        "topic",
        F.col("partition").cast("int").alias("partition"),
        "msg_id",
        (utf8_bytes("key") if keyed else F.lit(None).cast("binary")).alias("key"),
        utf8_bytes("value").alias("value"),
    )
    segment = store.append(assign_offsets(messages, records))
    return store.segment(segment).select(*RECORD_COLUMNS)
