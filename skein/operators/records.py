"""Topic records: decoding, bounded reads, listings, end offsets and retry repeats.

A record table has one row per message: ``topic, partition, offset, key,
value, timestamp, timestamp_type``, with key and value as bytes.  Every
operator filters on ``topic`` first, so the predicate reaches the Parquet scan
(and prunes whole directories in a store partitioned by topic).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.sizing import broadcast_if_small, broadcast_written
from skein.functions.text import TOKEN_DELIMITERS, split_tokens, utf8_text
from skein.operators.text import remove_words
from skein.session import scratch_path

# Offsets counted together in the first step of finding where n records end.
OFFSETS_PER_BLOCK = 65_536

RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type"]
RECORD_DDL = (
    "topic string, partition int, offset bigint, key binary, value binary, "
    "timestamp timestamp, timestamp_type int"
)


def decode_records(records: DataFrame) -> DataFrame:
    """Key and value as UTF-8 text, with topic, partition, offset and time columns."""
    return records.select(
        "topic",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "partition",
        "offset",
        "timestamp",
        F.col("timestamp_type").alias("timestampType"),
    )


def decoded_messages(records: DataFrame) -> DataFrame:
    """The consumer view of records: text key and value, partition, offset."""
    return records.select(
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "partition",
        "offset",
    )


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic, compared exactly and case-sensitively."""
    return records.where(F.col("topic") == F.lit(topic))


def _reach(counts: DataFrame, key: str, n: int) -> tuple[int, int] | None:
    """The first ``key`` at which the running sum of ``rows`` reaches ``n``, and the sum before it."""
    running = F.sum("rows").over(Window.orderBy(key))
    found = counts.select(key, "rows", running.alias("total")).where(F.col("total") >= n).orderBy(key).first()
    return (found[key], found["total"] - found["rows"]) if found else None


def take_first(candidates: DataFrame, n: int, starts: DataFrame | None = None) -> DataFrame:
    """The ``n`` records with the smallest (offset, partition), in that order.

    ``candidates`` are one topic's records; ``starts`` (partition, start), when
    given, drops records before each partition's start and of partitions it
    does not list.  Records per block of offsets, then per offset, tell where
    the n-th record lies; only that offset and partition reach the driver, and
    the result is a plain filter on them.  A prefix of every partition is
    taken, so ``max(offset) + 1`` per partition is a safe position to commit.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    if n == 0:
        return candidates.where(F.lit(False))
    wanted = candidates
    if starts is not None:
        low = starts.agg(F.min("start")).first()[0]
        begin = starts.select(F.col("partition").alias("_partition"), F.col("start").alias("_start"))
        wanted = (
            candidates.where(F.col("offset") >= F.lit(low if low is not None else 0))
            .join(broadcast_if_small(begin), F.col("partition") == F.col("_partition"))
            .where(F.col("offset") >= F.col("_start"))
            .drop("_partition", "_start")
        )
    block = F.floor(F.col("offset") / F.lit(OFFSETS_PER_BLOCK))
    rows = F.count(F.lit(1)).alias("rows")
    in_block = _reach(wanted.groupBy(block.alias("block")).agg(rows), "block", n)
    if in_block is not None:
        low, before = in_block[0] * OFFSETS_PER_BLOCK, in_block[1]
        inside = wanted.where((F.col("offset") >= F.lit(low)) & (F.col("offset") < F.lit(low + OFFSETS_PER_BLOCK)))
        cut, more = _reach(inside.groupBy("offset").agg(rows), "offset", n - before)
        at_cut = inside.where(F.col("offset") == F.lit(cut)).select("partition")
        last = at_cut.orderBy("partition").limit(n - before - more).agg(F.max("partition")).first()[0]
        wanted = wanted.where(F.col("offset") <= F.lit(cut)).where(
            (F.col("offset") < F.lit(cut)) | (F.col("partition") <= F.lit(last))
        )
    return wanted.orderBy(F.col("offset").asc(), F.col("partition").asc())


def consume_first_n(records: DataFrame, topic: str, n: int) -> DataFrame:
    """The first ``n`` records of a topic from its beginning, with no reader group."""
    return decoded_messages(take_first(of_topic(records, topic), n))


def consume_for(records: DataFrame, topic: str, start: dt.datetime, duration: dt.timedelta) -> DataFrame:
    """Records of a topic whose timestamp lies in ``[start, start + duration)``."""
    if duration <= dt.timedelta(0):
        raise ValueError("duration must be positive")
    end = start + duration
    window = of_topic(records, topic).where(
        (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(end))
    )
    return window.select(
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
        "partition",
        "offset",
        "timestamp",
    )


def list_topics(records: DataFrame, hide_internal: bool = True) -> DataFrame:
    """Topics holding records; names starting with '_' hidden on request."""
    topics = records.select("topic")
    if hide_internal:
        topics = topics.where(~F.col("topic").startswith("_"))
    return topics.distinct()


def topic_end_offsets(records: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset, end offset (last + 1), record count."""
    return records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        (F.max("offset") + F.lit(1)).alias("end_offset"),
        F.count(F.lit(1)).alias("records"),
    )


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Records that repeat the key and value of the record at the previous offset.

    A retried send leaves such a pair.  One shuffle brings the records of each
    block of offsets together, as hashes of key and value; a block's last
    record is also sent to the next block, so no pair is cut.  The payloads are
    then read for the matches alone, so a hash collision is never reported.
    """
    key = ["topic", "partition", "offset"]
    block = F.floor(F.col("offset") / F.lit(OFFSETS_PER_BLOCK))
    ends_block = F.pmod("offset", F.lit(OFFSETS_PER_BLOCK)) == OFFSETS_PER_BLOCK - 1
    blocks = F.when(ends_block, F.array(block, block + 1)).otherwise(F.array(block))
    hashed = records.select(*key, F.xxhash64("key", "value").alias("h"), F.explode(blocks).alias("block"))
    previous = Window.partitionBy("topic", "partition", "block").orderBy("offset").rangeBetween(-1, -1)
    repeats = hashed.withColumn("before", F.first("h").over(previous)).where(F.col("h") == F.col("before"))
    wanted = repeats.select(*key).distinct().select(
        "topic", "partition", F.col("offset").alias("retry"), F.explode(F.array(F.col("offset") - 1, "offset")).alias("offset")
    )
    path = scratch_path(records.sparkSession, "retry-payloads")
    payloads = records.select(*key, "key", "value").join(broadcast_written(wanted, "retries"), key)
    payloads.write.parquet(path)
    pairs = records.sparkSession.read.schema(payloads.schema).parquet(path)
    first = pairs.where(F.col("offset") < F.col("retry")).select(
        "topic", "partition", "retry", F.col("key").alias("first_key"), F.col("value").alias("first_value")
    )
    same = F.col("key").eqNullSafe(F.col("first_key")) & (F.col("value") == F.col("first_value"))
    again = pairs.where(F.col("offset") == F.col("retry")).join(first, ["topic", "partition", "retry"]).where(same)
    return again.select(
        "topic",
        "partition",
        "offset",
        (F.col("offset") - F.lit(1)).alias("repeats_offset"),
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )


def record_words(
    records: DataFrame,
    stop_words: DataFrame,
    pattern: str = TOKEN_DELIMITERS,
) -> DataFrame:
    """Words of each record's value read as one line, minus stop words.

    Empty values are skipped; one row per remaining token with its record's
    partition and offset.  Narrow: no shuffle.
    """
    text = utf8_text("value")
    lines = records.select("partition", "offset", text.alias("line")).where(F.col("line") != F.lit(""))
    tokens = lines.select("partition", "offset", F.explode(split_tokens(F.col("line"), pattern)).alias("word"))
    return remove_words(tokens, stop_words)


def topic_words(records: DataFrame, stop_words: DataFrame, topic: str = "sms.inbound") -> DataFrame:
    """Words of one topic's messages, minus stop words."""
    return record_words(of_topic(records, topic), stop_words)
