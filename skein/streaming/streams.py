"""Structured Streaming over the topic store.

Streams read the store's Parquet folder with the file source, decode records
as the batch operators do, and write to a Parquet sink whose checkpoint keeps
the progress.  Every run gets its own checkpoint and output folder unless the
caller passes them in to resume, and every query is stopped in ``finally``.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skein.functions.sizing import broadcast_if_small
from skein.functions.text import utf8_text
from skein.operators.positions import NoPositionError
from skein.operators.publish import assign_offsets, publish
from skein.operators.records import decode_records, of_topic, record_words, topic_end_offsets
from skein.session import path_exists, scratch_path
from skein.sources.stores import TopicStore

log = logging.getLogger(__name__)

DECODED_COLUMNS = ["key", "value", "partition", "offset", "timestamp", "timestampType"]


def decoded_stream(store: TopicStore, topic: str) -> DataFrame:
    """One topic of the store as a stream of decoded records."""
    return decode_records(store.stream(topic)).select(*DECODED_COLUMNS)


def run_to_table(
    stream: DataFrame,
    out_path: str,
    checkpoint: str,
    seconds: float | None = None,
) -> StreamingQuery:
    """Write ``stream`` to a Parquet table, then stop.

    With ``seconds`` None the query drains what is available and ends
    (``availableNow``); otherwise it runs micro-batches back to back for that
    long.  The query is stopped in every case and a failure is re-raised.
    """
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if seconds is None else writer.trigger(processingTime="0 seconds")
    query = writer.start()
    try:
        if seconds is None:
            query.awaitTermination()
        else:
            query.awaitTermination(seconds)
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream to {out_path} failed: {error}")
    return query


def read_table_output(spark: SparkSession, out_path: str, stream: DataFrame) -> DataFrame:
    """Rows committed by the Parquet sink (its log skips partial files)."""
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).parquet(out_path)


def collect_stream(
    stream: DataFrame,
    seconds: float | None = None,
    out_path: str | None = None,
    checkpoint: str | None = None,
    label: str = "stream",
) -> DataFrame:
    """Run a stream into a fresh table (or the given one) and return its rows.

    ``label`` only names the run's scratch folders (any text works; characters
    other than letters, digits, '-' and '_' are replaced), so it never reaches
    SQL or a query name.
    """
    spark = stream.sparkSession
    tag = re.sub(r"[^A-Za-z0-9_-]", "_", label) or "stream"
    out_path = out_path or scratch_path(spark, f"{tag}-out")
    checkpoint = checkpoint or scratch_path(spark, f"{tag}-checkpoint")
    run_to_table(stream, out_path, checkpoint, seconds)
    return read_table_output(spark, out_path, stream)


def stream_read(store: TopicStore, topic: str, seconds: float | None = None, label: str = "stream") -> DataFrame:
    """All records of ``topic`` read as a stream from the earliest offset.

    The store keeps no reader-group positions for streams: progress lives only
    in the stream's checkpoint.
    """
    return collect_stream(decoded_stream(store, topic), seconds, label=label)


def stream_map(
    store: TopicStore,
    topic: str,
    fn: Callable[[DataFrame], DataFrame] | None = None,
    seconds: float | None = None,
) -> DataFrame:
    """Collect a topic stream after applying ``fn`` to its rows (default: the value).

    ``fn`` maps the decoded stream to another DataFrame, so the per-row work
    runs on the executors before the sink, not on the driver afterwards.
    """
    fn = fn or (lambda df: df.select("value"))
    return collect_stream(fn(decoded_stream(store, topic)), seconds)


def start_stream(store: TopicStore, topic: str, policy: str, state_path: str) -> DataFrame:
    """A decoded stream of ``topic`` that starts by ``policy`` on its first run.

    On the first start the policy is resolved and saved at ``state_path``:
    'earliest' reads the backlog; 'latest' captures each partition's end offset
    now and keeps only records at or after it, also after restarts; 'none'
    fails.  Once state exists, a restart resumes from the checkpoint and the
    policy no longer matters.
    """
    spark = store.spark
    if not path_exists(spark, state_path):
        if policy == "none":
            raise NoPositionError(f"no saved position for a stream on {topic!r} and the start policy is 'none'")
        if policy not in ("earliest", "latest"):
            raise ValueError(f"unknown start policy {policy!r}")
        ends = topic_end_offsets(of_topic(store.records(), topic)).select("partition", "end_offset")
        if policy == "earliest":
            ends = ends.where(F.lit(False))
        ends.write.parquet(state_path)
    ends = spark.read.parquet(state_path)
    stream = decoded_stream(store, topic)
    return (
        stream.join(broadcast_if_small(ends), on="partition", how="left")
        .where(F.col("offset") >= F.coalesce(F.col("end_offset"), F.lit(0)))
        .select(*DECODED_COLUMNS)
    )


def stream_start_position(store: TopicStore, topic: str, policy: str, state_path: str | None = None) -> DataFrame:
    """Drain a stream on ``topic`` and return the rows of this run.

    The first run starts by ``policy``.  ``state_path`` keeps the start offsets
    and the stream's progress, so a later run with it returns only new records.
    Each run has an output of its own with one folder per micro-batch; a batch
    that is repeated after a failure replaces its folder.
    """
    spark = store.spark
    state_path = state_path or scratch_path(spark, "stream-start")
    out_path = scratch_path(spark, "stream-run")
    stream = start_stream(store, topic, policy, f"{state_path}/start")

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/batch-{batch_id}")

    writer = stream.writeStream.foreachBatch(keep).option("checkpointLocation", f"{state_path}/progress")
    _run(writer.trigger(availableNow=True).start(), f"stream on {topic!r}")
    if not path_exists(spark, out_path):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).option("recursiveFileLookup", "true").parquet(out_path)


def _run(query: StreamingQuery, what: str, seconds: float | None = None, done: Callable[[], bool] | None = None) -> None:
    """Wait until ``query`` ends, ``seconds`` pass or ``done`` holds; stop it and raise its error."""
    deadline = None if seconds is None else time.monotonic() + seconds
    try:
        while query.isActive and (deadline is None or time.monotonic() < deadline) and not (done and done()):
            query.awaitTermination(0.2)
    finally:
        query.stop()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"{what} failed: {error}")


def stream_console(
    store: TopicStore,
    topic: str,
    seconds: float = 5.0,
    rows: int = 50,
    stop_when_drained: bool = True,
) -> DataFrame:
    """Print the first ``rows`` rows of each micro-batch of a topic, untruncated, for ``seconds``.

    With ``stop_when_drained`` the query also stops as soon as it has caught up
    with its source.  Returns one row per micro-batch that ran: its id and
    input row count.  Only the printed rows reach the driver.
    """
    spark = store.spark
    batches: dict[int, int] = {}

    def show(batch: DataFrame, batch_id: int) -> None:
        print(f"Batch {batch_id}")
        batch.show(rows, truncate=False)
        batches[batch_id] = batch.count()

    query = (
        decoded_stream(store, topic)
        .writeStream.foreachBatch(show)
        .option("checkpointLocation", scratch_path(spark, "console-checkpoint"))
        .trigger(processingTime="0 seconds")
        .start()
    )
    drained = (lambda: _caught_up(query)) if stop_when_drained else None
    _run(query, f"console stream on {topic!r}", seconds, drained)
    return spark.createDataFrame(sorted(batches.items()), "batch_id bigint, input_rows bigint")


def _caught_up(query: StreamingQuery) -> bool:
    """True once a batch has run and the source reports nothing more to read."""
    status = query.status
    return bool(query.recentProgress) and not status["isDataAvailable"] and not status["isTriggerActive"]


def stream_restart_resume(store: TopicStore, topic: str, append: Callable[[], object]) -> DataFrame:
    """Stream ``topic`` into a table, stop, ``append()`` records, restart, stop.

    Both runs share one checkpoint and one output table, so the second run
    writes only the records appended in between.
    """
    spark = store.spark
    out_path = scratch_path(spark, "restart-out")
    checkpoint = scratch_path(spark, "restart-checkpoint")
    stream = decoded_stream(store, topic)
    run_to_table(stream, out_path, checkpoint)
    append()
    run_to_table(decoded_stream(store, topic), out_path, checkpoint)
    return read_table_output(spark, out_path, stream)


def stream_extract_words(store: TopicStore, topic: str, stop_words: DataFrame) -> DataFrame:
    """Words minus stop words of a topic read as a stream, written to a table."""
    words = record_words(store.stream(topic), stop_words)
    return collect_stream(words)


def publish_stream_roundtrip(
    store: TopicStore,
    outbox: DataFrame,
    topic: str,
    policy: str = "earliest",
    positions: Callable[[], DataFrame] | None = None,
) -> DataFrame:
    """Publish messages to ``topic``, then stream the topic back from ``policy``.

    The start policy is resolved after publishing, so 'earliest' returns every
    published record and 'latest' none.  ``positions``, when given, reports the
    reader-group positions before and after; a stream commits none, so both
    reports stay as they were.
    """
    spark = store.spark
    before_path = scratch_path(spark, "roundtrip-positions")
    if positions:
        positions().write.parquet(before_path)
    publish(store, outbox.where(F.col("topic") == F.lit(topic)), keyed=True)
    state = scratch_path(spark, "roundtrip-start")
    rows = collect_stream(start_stream(store, topic, policy, state))
    if positions:
        before, after = spark.read.parquet(before_path), positions()
        changed = before.exceptAll(after).unionByName(after.exceptAll(before)).limit(1).count()
        if changed:
            raise AssertionError("a stream changed reader-group positions")
    return rows


def probe_values(value: str) -> Column:
    """(cpu, battery) of a probe message; null unless it is one JSON object with sound members.

    ``uuid`` and ``battery`` must be whole numbers and ``cpu`` a number; other
    members do not matter.  The parser stops at the end of a value, so the text is
    parsed inside an array and inside an object: only a lone value is sound in both.
    """
    text = utf8_text(value)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

    def listed(kind: str) -> Column:
        return F.from_json(
            F.concat(F.lit("["), text, F.lit("]")), f"array<struct<uuid {kind}, battery {kind}, cpu {kind}>>", strict
        )

    # As numbers, strings are refused; as text, whole numbers of any length can be told.
    numbers, written = listed("double"), F.get(listed("string"), F.lit(0))
    member = F.from_json(F.concat(F.lit('{"probe":'), text, F.lit("}")), "probe struct<uuid string>", strict)
    number = F.get(numbers, F.lit(0))
    sound = (F.size(numbers) == 1) & member["probe"]["uuid"].isNotNull() & number["cpu"].isNotNull()
    for whole in ("uuid", "battery"):
        sound = sound & number[whole].isNotNull() & written[whole].rlike(r"\A-?[0-9]+\z")
    return F.when(sound, F.struct(number["cpu"].alias("cpu"), written["battery"].try_cast("bigint").alias("battery")))


def stream_probe_hourly(store: TopicStore, topic: str, quarantine: str) -> DataFrame:
    """Valid probe messages per UTC hour: count, mean processor load, lowest battery.

    Each micro-batch writes its own hourly sums, and the result adds them up, so
    a message counts however late it comes and no state is kept.  Invalid
    messages go unchanged to the table ``quarantine``.  A repeated batch
    replaces its folders.
    """
    spark = store.spark
    sums = scratch_path(spark, "probe-hours")
    schema = "hour timestamp, readings bigint, cpu double, min_battery bigint"

    def add(batch: DataFrame, batch_id: int) -> None:
        judged = batch.withColumn("_probe", probe_values("value"))
        hour = F.timestamp_seconds(F.floor(F.unix_seconds("timestamp") / 3600) * 3600).alias("hour")
        valid = judged.where(F.col("_probe").isNotNull()).groupBy(hour)
        valid.agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("_probe.cpu").alias("cpu"),
            F.min("_probe.battery").alias("min_battery"),
        ).write.mode("overwrite").parquet(f"{sums}/batch-{batch_id}")
        invalid = judged.where(F.col("_probe").isNull()).drop("_probe")
        invalid.write.mode("overwrite").parquet(f"{quarantine}/batch-{batch_id}")

    writer = store.stream(topic).writeStream.foreachBatch(add)
    writer = writer.option("checkpointLocation", scratch_path(spark, "probe-progress"))
    _run(writer.trigger(availableNow=True).start(), f"probe stream on {topic!r}")
    if not path_exists(spark, sums):
        spark.createDataFrame([], schema).write.parquet(sums)
    hours = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(sums)
    return hours.groupBy("hour").agg(
        F.sum("readings").alias("readings"),
        (F.sum("cpu") / F.sum("readings")).alias("avg_cpu"),
        F.min("min_battery").alias("min_battery"),
    )


def stream_latest_by_key(
    store: TopicStore, topic: str, table: str, progress: str, max_files_per_batch: int = 1000
) -> DataFrame:
    """Keep the table of each key's latest message at ``table`` up to date, and return it.

    The latest message has the greatest timestamp, then partition, then offset.
    Every micro-batch is merged with the table as the batch before left it, into
    a version of its own: a repeated batch writes the same version again, and
    readers never see half a table.  A later call with the same ``progress``
    goes on where this one stopped.
    """
    spark = store.spark
    schema = "key string, latest struct<timestamp timestamp, partition int, offset bigint, value string>, records bigint"

    def version(n: int) -> str:
        return f"{table}/version={n}"

    def merge(batch: DataFrame, batch_id: int) -> None:
        seen = decode_records(batch).where(F.col("key").isNotNull()).select(
            "key", F.struct("timestamp", "partition", "offset", "value").alias("latest"), F.lit(1).cast("bigint").alias("records")
        )
        if batch_id:
            seen = seen.union(spark.read.schema(schema).parquet(version(batch_id - 1)))
        kept = seen.groupBy("key").agg(F.max("latest").alias("latest"), F.sum("records").alias("records"))
        kept.write.mode("overwrite").parquet(version(batch_id))

    writer = store.stream(topic, max_files_per_batch).writeStream.foreachBatch(merge).option("checkpointLocation", progress)
    _run(writer.trigger(availableNow=True).start(), f"latest messages of {topic!r}")
    if path_exists(spark, table):
        versions = spark.read.schema(f"{schema}, version int").parquet(table)
        last = versions.agg(F.max("version")).first()[0]
        kept = spark.read.schema(schema).parquet(version(last)) if last is not None else versions
    else:
        kept = spark.createDataFrame([], schema)
    return kept.select("key", "latest.value", "latest.partition", "latest.offset", "latest.timestamp", "records")


def _drain_to_batches(stream: DataFrame, path: str, progress: str, what: str) -> DataFrame:
    """Drain a stream into one folder per micro-batch under ``path`` and return all rows there.

    ``stream`` is a plan over single micro-batches, as its rows are written as they
    come.  A repeated batch replaces its folder.
    """
    spark = stream.sparkSession

    def keep(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch-{batch_id}")

    _run(stream.writeStream.foreachBatch(keep).option("checkpointLocation", progress).trigger(availableNow=True).start(), what)
    if not path_exists(spark, path):
        return spark.createDataFrame([], stream.schema)
    return spark.read.schema(stream.schema).option("recursiveFileLookup", "true").parquet(path)


def stream_busy_senders(store: TopicStore, topic: str, alerts: TopicStore, state: str, limit: int = 3) -> DataFrame:
    """(key, day, messages) of senders with more than ``limit`` messages on a UTC day.

    Retries, which repeat the key and value of the record before them, do not
    count.  The stream keeps a narrow row per record under ``state``, so a late
    record counts on its own day and a retry is known even when the two records
    came in different micro-batches.  Each row is published once to the topic
    'alerts' of the store ``alerts``.  A later call with the same ``state`` and
    ``alerts`` goes on from there.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int")).alias("day")
    narrow = store.stream(topic).where(F.col("key").isNotNull()).select(
        "partition", "offset", "key", F.sha2("value", 256).alias("digest"), day
    )
    records = _drain_to_batches(narrow, f"{state}/records", f"{state}/progress", f"busy senders of {topic!r}")
    repeated = records.select("partition", (F.col("offset") + 1).alias("offset"), "key", "digest")
    counted = records.join(repeated, ["partition", "offset", "key", "digest"], "left_anti")
    busy = counted.groupBy(utf8_text("key").alias("key"), "day").agg(F.count(F.lit(1)).alias("messages"))
    path = scratch_path(store.spark, "busy-senders")
    busy.where(F.col("messages") > limit).write.parquet(path)
    busy = store.spark.read.schema(busy.schema).parquet(path)

    published = of_topic(alerts.records(), "alerts")
    # The text leaves out the count, which may still grow.
    text = F.to_json(F.struct(F.lit(topic).alias("busy_on"), F.col("day").cast("string").alias("day")))
    new = busy.select(F.col("key").cast("binary").alias("key"), text.cast("binary").alias("value"))
    new = new.join(published.select("key", "value"), ["key", "value"], "left_anti").select(
        F.lit("alerts").alias("topic"), F.lit(0).alias("partition"), F.xxhash64("key", "value").alias("msg_id"), "key", "value"
    )
    alerts.import_records(assign_offsets(new, published))
    return busy


def stream_silent_phones(
    store: TopicStore, messages: str, probes: str, state: str, limit: dt.timedelta, lateness: dt.timedelta
) -> DataFrame:
    """Messages whose sender's phone sent no probe from then until ``limit`` later.

    A message is judged once both topics hold a record stamped more than ``limit``
    plus ``lateness`` after it.  Time is cut into slices of length ``limit``: the
    probes that can answer a message lie in its own slice or the next, so the last
    probe of the one and the first of the other decide, and the stream keeps no more
    than these two per key and slice.
    """
    allowed = limit // dt.timedelta(microseconds=1)
    wait = allowed + lateness // dt.timedelta(microseconds=1)
    width = max(allowed, 1)
    moment = F.unix_micros("timestamp")
    rows = decoded_stream(store, messages).select(
        "key", "partition", "offset", "timestamp", (moment - F.pmod(moment, F.lit(width))).alias("slice")
    )
    sent = _drain_to_batches(rows, f"{state}/messages", f"{state}/messages-progress", f"messages of {messages!r}")

    ends = "key string, slice bigint, first bigint, last bigint"
    spark = store.spark

    def shrink(batch: DataFrame, batch_id: int) -> None:
        at = decode_records(batch).select("key", moment.alias("at")).withColumn("slice", F.col("at") - F.pmod("at", F.lit(width)))
        ends_of = at.groupBy("key", "slice").agg(F.min("at").alias("first"), F.max("at").alias("last"))
        ends_of.write.mode("overwrite").parquet(f"{state}/probes/batch-{batch_id}")

    writer = store.stream(probes).writeStream.foreachBatch(shrink).option("checkpointLocation", f"{state}/probes-progress")
    _run(writer.trigger(availableNow=True).start(), f"probes of {probes!r}")
    seen = spark.createDataFrame([], ends)
    if path_exists(spark, f"{state}/probes"):
        seen = spark.read.schema(ends).option("recursiveFileLookup", "true").parquet(f"{state}/probes")

    latest = [sent.agg(F.max(moment)).first()[0], seen.agg(F.max("last")).first()[0]]
    judged = sent.where(F.col("key").isNotNull() & (moment + wait < (F.lit(None) if None in latest else min(latest))))
    nothing = F.lit(None).cast("bigint")
    own = seen.select("key", "slice", "last", nothing.alias("next"))
    after = seen.select("key", F.col("slice") - width, nothing, "first")
    near = own.union(after).groupBy("key", "slice").agg(F.max("last").alias("last"), F.min("next").alias("next"))
    answered = (F.col("last") >= moment) | (F.col("next") <= moment + allowed)
    silent = judged.join(near, ["key", "slice"], "left").where(~F.coalesce(answered, F.lit(False)))
    return silent.select("key", "partition", "offset", "timestamp")
