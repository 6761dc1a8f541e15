"""Streams over the topic store: drained results, start policies, restarts."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skein.operators import records as rec
from skein.operators.positions import NoPositionError
from skein.operators.publish import publish
from skein.plans import streams as plans
from skein.sources.tables import read_table
from skein.streaming import streams as st

TOPIC = "sms.inbound"


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def batch_decode(spark, root, topic=TOPIC):
    records = rec.of_topic(read_table(spark, root, "topic_records"), topic)
    return rec.decode_records(records).select(*st.DECODED_COLUMNS)


def test_drained_stream_equals_batch_decode(spark, small_root):
    assert rows(plans.stream_read(spark, small_root)) == rows(batch_decode(spark, small_root))


def test_latest_reads_only_later_arrivals(spark, small_root, tmp_path):
    store = plans.topic_backlog(spark, small_root, TOPIC)
    state = str(tmp_path / "state")
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "ck")
    first = st.start_stream(store, TOPIC, "latest", state)
    st.run_to_table(first, out, checkpoint)
    assert st.read_table_output(spark, out, first).count() == 0
    outbox = read_table(spark, small_root, "outbox_messages").where(F.col("topic") == TOPIC)
    added = publish(store, outbox)
    # On restart the saved start wins, whatever the policy says.
    st.run_to_table(st.start_stream(store, TOPIC, "none", state), out, checkpoint)
    got = st.read_table_output(spark, out, first)
    assert rows(got.select("partition", "offset")) == rows(added.select("partition", "offset"))


def test_none_policy_fails_on_a_fresh_stream(spark, small_root, tmp_path):
    store = plans.topic_backlog(spark, small_root, TOPIC)
    with pytest.raises(NoPositionError):
        st.stream_start_position(store, TOPIC, "none", str(tmp_path / "state"))


def test_restart_reads_each_record_once(spark, small_root):
    got = plans.stream_restart_resume(spark, small_root)
    keys = [(r.partition, r.offset) for r in got.collect()]
    outbox = read_table(spark, small_root, "outbox_messages").where(F.col("topic") == TOPIC).count()
    assert len(keys) == len(set(keys)) == batch_decode(spark, small_root).count() + outbox


def test_stream_words_equal_batch_words(spark, small_root):
    records = read_table(spark, small_root, "topic_records")
    batch = rec.topic_words(records, read_table(spark, small_root, "stop_words"), TOPIC)
    assert rows(plans.stream_extract_words(spark, small_root)) == rows(batch)


def test_stream_map_keeps_values(spark, small_root):
    got = rows(plans.stream_map(spark, small_root))
    assert got == rows(batch_decode(spark, small_root).select("value"))


def test_console_reports_its_batches(spark, small_root):
    report = plans.stream_console(spark, small_root, seconds=3)
    assert report.agg(F.sum("input_rows")).first()[0] == batch_decode(spark, small_root).count()


def test_kafka_option_mapping():
    from skein.sources import kafka

    opts = kafka.source_options("h:9092", "t", policy="latest")
    assert opts["startingOffsets"] == "latest" and opts["subscribe"] == "t" and "kafka.group.id" not in opts
    assert kafka.source_options("h:9092", "t", group_id="g")["kafka.group.id"] == "g"
    with pytest.raises(NoPositionError):
        kafka.source_options("h:9092", "t", policy="none")
    assert kafka.sink_options("h:9092")["kafka.acks"] == "all"


def test_roundtrip_of_nine_messages(spark, tmp_path):
    from skein.operators.publish import format_messages
    from skein.sources.stores import TopicStore

    outbox = format_messages(spark, "Message-%05d", 1, 10).select(
        "msg_id",
        F.lit("first-case").alias("topic"),
        F.lit(0).alias("partition"),
        F.lit(None).cast("string").alias("key"),
        "value",
    )
    earliest = st.publish_stream_roundtrip(TopicStore(spark, str(tmp_path / "a")), outbox, "first-case", "earliest")
    got = sorted((r.offset, r.value, r.key, r.partition) for r in earliest.collect())
    assert got == [(i, f"Message-{i + 1:05d}", None, 0) for i in range(9)]
    latest = st.publish_stream_roundtrip(TopicStore(spark, str(tmp_path / "b")), outbox, "first-case", "latest")
    assert latest.count() == 0


def test_roundtrip_job_leaves_positions(spark, small_root):
    got = plans.publish_stream_roundtrip(spark, small_root)
    outbox = read_table(spark, small_root, "outbox_messages").where(F.col("topic") == TOPIC)
    assert rows(got.select("value")) == rows(outbox.select("value"))


def test_timed_run_returns_correct_rows(spark, small_root):
    got = rows(plans.stream_collect(spark, small_root, seconds=20, label="first-case; DROP"))
    want = rows(batch_decode(spark, small_root))
    assert not (got - want)
    assert sum(got.values()) > 0


def test_topic_directory_names_follow_spark(spark, tmp_path):
    from skein.sources.stores import TopicStore, partition_dir_name

    # Topic names made up for the test, with characters Spark escapes.
    names = ["a/b", "x=y", "c:d", "sms.inbound", "odd}name"]
    store = TopicStore(spark, str(tmp_path / "store"))
    rows = spark.createDataFrame(
        [(n, 0, 0, None, b"v", None, 0) for n in names],
        "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestamp_type int",
    )
    store.import_records(rows)
    segment = next(p for p in (tmp_path / "store").iterdir() if p.name.startswith("segment="))
    assert sorted(p.name for p in segment.iterdir()) == sorted(f"topic={partition_dir_name(n)}" for n in names)
    for name in names:
        got = st.collect_stream(st.decoded_stream(store, name))
        assert got.count() == 1


def test_kafka_rows_map_to_record_columns(spark):
    import datetime as dt

    from skein.operators.records import RECORD_COLUMNS
    from skein.sources import kafka

    # A frame shaped like the Kafka source's output, made up for the test.
    t0 = dt.datetime(2025, 3, 1)
    rows = spark.createDataFrame(
        [(b"k", b"v", "t", 0, 5, t0, 0), (None, b"w", "t", 1, 7, t0, 1)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int",
    )
    records = kafka.as_record_table(rows)
    assert records.columns == RECORD_COLUMNS
    decoded = rec.decode_records(records).orderBy("offset").collect()
    assert [(r.key, r.value, r.timestampType) for r in decoded] == [("k", "v", 0), (None, "w", 1)]


def test_kafka_start_policies_and_target_partition():
    from unittest.mock import MagicMock

    from skein.sources import kafka

    assert "startingOffsets" not in kafka.source_options("h:9092", "t", policy="none", restart=True)
    with pytest.raises(ValueError, match="earliest"):
        kafka.read_topic(None, "h:9092", "t", policy="latest")
    records = MagicMock(columns=["topic", "partition", "key", "value"])
    kafka.write_records(records, "h:9092")
    records.select.assert_called_once_with("key", "value", "topic", "partition")


def test_probe_messages_must_be_one_sound_object(spark):
    from skein.streaming.streams import probe_values

    good = '{"uuid":1,"battery":7,"cpu":3.5}'
    cases = {
        good: (3.5, 7),
        f" {good}\n": (3.5, 7),
        '{"battery":7,"cpu":3,"uuid":1,"x":[{}]}': (3.0, 7),
        good[:-1] + ',"x":1,"x":2}': (3.5, 7),
        good.replace("1", "1" * 41): (3.5, 7),
        good.replace('"', "'"): None,
        **dict.fromkeys(
            [f"{good} x", f"{good},{good}", f"{good}] }}", f"{good}}}", f"[{good}]", "", "null", "{}", good[:-1],
             good.replace("7", "7.5"), good.replace("7", '"7"'), good.replace("3.5", "null"), good.replace("3.5", "NaN")]
        ),
    }
    rows = spark.createDataFrame([(c.encode(),) for c in cases], "value binary")
    got = rows.select(rows.value.cast("string").alias("text"), probe_values("value").alias("probe")).collect()
    assert {r.text: r.probe and tuple(r.probe) for r in got} == cases


def test_hourly_probes_and_set_aside_messages_add_up(spark, odd_root, tmp_path):
    from skein.plans import streams as jobs
    from skein.sources.tables import read_table

    hours = jobs.stream_probe_hourly(spark, odd_root, quarantine=f"{tmp_path}/invalid")
    invalid = spark.read.option("recursiveFileLookup", "true").parquet(f"{tmp_path}/invalid").count()
    total = read_table(spark, odd_root, "topic_records").where("topic = 'probe.sensor'").count()
    assert (hours.agg({"readings": "sum"}).first()[0] or 0) + invalid == total > 0


def test_the_table_of_latest_messages_goes_on_after_a_stop(spark, tmp_path):
    from skein.sources.stores import TopicStore
    from skein.streaming.streams import stream_latest_by_key

    def records(*rows):
        schema = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestamp_type int"
        return spark.createDataFrame(
            [("t", p, o, k, f"{p}-{o}".encode(), dt.datetime(2025, 3, 1, hour), 0) for p, o, k, hour in rows], schema
        )

    store = TopicStore(spark, f"{tmp_path}/store")
    store.import_records(records((0, 1, b"a", 5), (1, 7, b"a", 5), (0, 2, None, 9)))
    store.import_records(records((0, 3, b"b", 1), (0, 4, b"a", 4)))

    def latest():
        rows = stream_latest_by_key(store, "t", f"{tmp_path}/table", f"{tmp_path}/progress", max_files_per_batch=1).collect()
        return {r.key: (r.value, r.records) for r in rows}

    assert latest() == {"a": ("1-7", 3), "b": ("0-3", 1)}
    store.import_records(records((2, 0, b"b", 1), (2, 1, b"c", 0)))
    assert latest() == latest() == {"a": ("1-7", 3), "b": ("2-0", 2), "c": ("2-1", 1)}


RECORDS = "topic string, partition int, offset bigint, key binary, value binary, timestamp timestamp, timestamp_type int"


def test_busy_senders_are_alerted_once_whatever_the_batches(spark, tmp_path):
    from skein.sources.stores import TopicStore

    def records(*rows):
        return spark.createDataFrame([("t", 0, o, k, v, dt.datetime(2025, 3, day, 23, 59), 0) for o, k, v, day in rows], RECORDS)

    store, alerts = TopicStore(spark, f"{tmp_path}/store"), TopicStore(spark, f"{tmp_path}/alerts")
    store.import_records(records((0, b"a", b"x", 1), (2, b"a", b"y", 1), (3, b"a", b"x", 2), (4, None, b"x", 1), (5, None, b"z", 1)))

    def busy():
        rows = st.stream_busy_senders(store, "t", alerts, f"{tmp_path}/state", limit=1).collect()
        return {(r.key, r.day.day): r.messages for r in rows}

    assert busy() == {("a", 1): 2}
    # A retry of the first record, and late records for both days.
    store.import_records(records((1, b"a", b"x", 1), (6, b"a", b"w", 1), (7, b"a", b"v", 2)))
    assert busy() == busy() == {("a", 1): 3, ("a", 2): 2}
    sent = alerts.records().orderBy("offset").collect()
    assert [(r.topic, r.offset, bytes(r.key)) for r in sent] == [("alerts", 0, b"a"), ("alerts", 1, b"a")]


def test_silent_phones_at_the_ends_of_the_time_limit(spark, tmp_path):
    from skein.sources.stores import TopicStore

    start, hour = dt.datetime(2025, 3, 1, 5), dt.timedelta(hours=1)
    tick = dt.timedelta(microseconds=1)
    sent = [(b"a", start), (b"b", start), (b"c", start), (b"d", start), (None, start), (b"e", start + 8 * hour), (b"a", start + 9 * hour)]
    seen = [(b"a", start), (b"b", start + 2 * hour), (b"c", start + 2 * hour + tick), (b"d", start - tick), (b"x", start + 11 * hour)]
    rows = [(topic, 0, i, k, b"", at, 0) for topic, side in (("m", sent), ("p", seen)) for i, (k, at) in enumerate(side)]
    store = TopicStore(spark, f"{tmp_path}/store")
    for row in rows[::-1]:
        store.import_records(spark.createDataFrame([row], RECORDS))

    def silent(name, limit, lateness):
        found = st.stream_silent_phones(store, "m", "p", f"{tmp_path}/{name}", limit, lateness)
        return {r.key for r in found.collect()}

    assert silent("two hours", 2 * hour, hour) == {"c", "d"}
    assert silent("at once", 0 * hour, hour) == {"b", "c", "d"}
    assert silent("too early", 2 * hour, 7 * hour) == set()
    assert st.stream_silent_phones(store, "m", "none", f"{tmp_path}/none", hour, hour).count() == 0
