"""Topic records, publishing, reader-group positions and lag."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skein.operators import positions as pos
from skein.operators import records as rec
from skein.operators.numbering import number_within
from skein.operators.publish import format_messages, publish
from skein.plans import topics as plans
from skein.sources.stores import CommitLog, TopicStore
from skein.sources.tables import read_table

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def nine_messages(spark, tmp_path, topic="first-case"):
    """A one-partition topic holding Message-00001 .. Message-00009 at offsets 0..8."""
    store = TopicStore(spark, str(tmp_path / "store"))
    outbox = format_messages(spark, "Message-%05d", 1, 10).select(
        "msg_id",
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.lit(None).cast("string").alias("key"),
        "value",
        F.current_timestamp().alias("created_at"),
    )
    publish(store, outbox, keyed=False)
    return store


def test_generated_messages_publish_in_order(spark, tmp_path):
    records = rec.decoded_messages(nine_messages(spark, tmp_path).records()).orderBy("offset").collect()
    assert [(r.key, r.value, r.partition, r.offset) for r in records] == [
        (None, f"Message-{i:05d}", 0, i - 1) for i in range(1, 10)
    ]


def test_padded_format_on_the_right(spark):
    values = [r.value for r in format_messages(spark, "Message-%-5s", 1, 11).collect()]
    assert values[0] == "Message-1    " and all(len(v) == 13 for v in values)


def test_resume_scenario(spark, tmp_path):
    store = nine_messages(spark, tmp_path)
    records, log, topic = store.records(), CommitLog(spark, str(tmp_path / "commits")), "first-case"
    out = iter(range(100))

    def run(group, n, policy):
        got = pos.consume_resume(records, log, group, topic, n, policy, str(tmp_path / f"run{next(out)}"))
        return sorted(r.offset for r in got.collect())

    def position(group):
        rows = pos.current_positions(log.commits()).where(F.col("group_id") == group).collect()
        return {r.partition: r.next_offset for r in rows}

    assert run("g1", 4, "earliest") == [0, 1, 2, 3] and position("g1") == {0: 4}
    assert run("g1", 4, "latest") == [4, 5, 6, 7] and position("g1") == {0: 8}
    assert run("g1", 0, "earliest") == [] and position("g1") == {0: 8}
    assert run("g1", 4, "earliest") == [8] and position("g1") == {0: 9}
    replay = pos.reset_and_replay(records, log, "g1", topic, 2, "earliest", str(tmp_path / "reset"))
    assert [tuple(r) for r in replay.collect()] == [(topic, 0, 9, 2)]
    assert run("g2", 4, "latest") == [] and position("g2") == {0: 9}
    with pytest.raises(pos.NoPositionError):
        run("g3", 4, "none")
    assert position("g3") == {}


def test_repeated_runs_return_every_record_once(spark, small_root, tmp_path):
    records = read_table(spark, small_root, "topic_records")
    log = CommitLog(spark, str(tmp_path / "commits"), base=read_table(spark, small_root, "group_offsets"))
    seen = []
    for i in range(6):
        got = pos.consume_resume(records, log, "fresh-group", "sms.inbound", 7, "earliest", str(tmp_path / f"r{i}"))
        seen += [(r.partition, r.offset) for r in got.collect()]
    assert len(seen) == len(set(seen)) == min(42, rec.of_topic(records, "sms.inbound").count())


def test_positions_pick_latest_commit_then_largest_offset(spark):
    # Commit rows made up for the test.
    commits = spark.createDataFrame(
        [
            ("g", "t", 0, 5, T0, None),
            ("g", "t", 0, 3, T0 + dt.timedelta(hours=1), None),
            ("g", "t", 1, 7, T0, None),
            ("g", "t", 1, 9, T0, ""),
            ("g", "t", 1, 9, T0, ""),
            ("G", "t", 0, 1, T0, None),
        ],
        "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp, metadata string",
    )
    got = {(r.group_id, r.partition): r.next_offset for r in pos.current_positions(commits).collect()}
    assert got == {("g", 0): 3, ("g", 1): 9, ("G", 0): 1}


def test_group_lag_matches_brute_force(spark, odd_root, monkeypatch):
    monkeypatch.setattr(pos, "LAG_BLOCK", 16)
    records = read_table(spark, odd_root, "topic_records")
    positions = pos.current_positions(read_table(spark, odd_root, "group_offsets"))
    offsets: dict[tuple, list[int]] = {}
    for r in records.select("topic", "partition", "offset").collect():
        offsets.setdefault((r.topic, r.partition), []).append(r.offset)
    want = {
        (p.group_id, p.topic, p.partition): sum(o >= p.next_offset for o in offsets.get((p.topic, p.partition), []))
        for p in positions.collect()
    }
    got = {(r.group_id, r.topic, r.partition): r.lag for r in pos.group_lag(positions, records).collect()}
    assert got == want


def test_numbering_splits_a_hot_key(spark):
    rows = [("hot", i * 3) for i in range(2000)] + [(f"k{i % 7}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, o bigint")
    got = number_within(df, ["k"], "o", slices=8)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("k").orderBy("o")) - 1)
    assert Counter(map(tuple, got.select("k", "o", "seq").collect())) == Counter(map(tuple, want.collect()))


def test_publish_continues_offsets_and_is_idempotent(spark, small_root, tmp_path):
    records = read_table(spark, small_root, "topic_records")
    outbox = read_table(spark, small_root, "outbox_messages")
    store = TopicStore(spark, str(tmp_path / "store"), base=records)
    added = publish(store, outbox, keyed=True)
    assert added.count() == outbox.count()
    ends = {(r.topic, r.partition): r.end_offset for r in rec.topic_end_offsets(records).collect()}
    by_part: dict[tuple, list] = {}
    ids = store.appended().select("topic", "partition", "offset", "msg_id")
    for r in added.join(ids, ["topic", "partition", "offset"]).collect():
        by_part.setdefault((r.topic, r.partition), []).append((r.offset, r.msg_id))
    for key, items in by_part.items():
        items.sort()
        start = ends.get(key, 0)
        assert [o for o, _ in items] == list(range(start, start + len(items)))
        assert [m for _, m in items] == sorted(m for _, m in items)
    again = publish(store, outbox, keyed=True)
    assert again.count() == 0
    assert store.records().count() == records.count() + outbox.count()


def test_publish_values_has_null_keys(spark, small_root):
    values = plans.publish_values(spark, small_root)
    assert values.where(F.col("key").isNotNull()).count() == 0
    assert values.where(F.col("timestamp_type") != 0).count() == 0


def test_new_partition_starts_at_zero(spark, tmp_path):
    store = TopicStore(spark, str(tmp_path / "store"))
    outbox = spark.createDataFrame(
        [(5, "new", 3, "k", "a", T0), (2, "new", 3, None, "b", T0)],
        "msg_id bigint, topic string, partition int, key string, value string, created_at timestamp",
    )
    got = [(r.offset, r.key, r.value) for r in publish(store, outbox).orderBy("offset").collect()]
    assert got == [(0, None, b"b"), (1, b"k", b"a")]


def test_list_topics(spark, small_root):
    records = read_table(spark, small_root, "topic_records")
    shown = {r.topic for r in rec.list_topics(records).collect()}
    every = {r.topic for r in rec.list_topics(records, hide_internal=False).collect()}
    assert "_audit" in every and "_audit" not in shown and {"alerts", "Alerts"} <= shown


def test_consume_for_is_half_open(spark):
    records = spark.createDataFrame(
        [("t", 0, i, None, b"v", T0 + dt.timedelta(minutes=i), 0) for i in range(5)], rec.RECORD_DDL
    )
    got = rec.consume_for(records, "t", T0 + dt.timedelta(minutes=1), dt.timedelta(minutes=3))
    assert sorted(r.offset for r in got.collect()) == [1, 2, 3]


def test_consume_first_n_takes_a_prefix_of_every_partition(spark, small_root):
    records = read_table(spark, small_root, "topic_records")
    got = rec.consume_first_n(records, "sms.inbound", 37).collect()
    assert len(got) == 37
    assert [(r.offset, r.partition) for r in got] == sorted((r.offset, r.partition) for r in got)
    topic = rec.of_topic(records, "sms.inbound")
    for part in {r.partition for r in got}:
        taken = sorted(r.offset for r in got if r.partition == part)
        first = sorted(r.offset for r in topic.where(F.col("partition") == part).collect())[: len(taken)]
        assert taken == first
    assert rec.consume_first_n(records, "sms.inbound", 0).count() == 0


@pytest.mark.parametrize("partitions", [60, 200])
def test_take_first_over_many_partitions_equals_a_plain_model(spark, partitions):
    """Staggered first offsets, gaps and one lagging partition."""
    rows = [(p, p * 3 + o + (o > 4) * 7) for p in range(partitions) for o in range(10)] + [(partitions, 70_000 + i) for i in range(5)]
    records = spark.createDataFrame(rows, "partition int, offset bigint").repartition(7)
    starts = [(p, p * 3 + p % 4) for p in range(partitions + 1)]
    start_of = dict(starts)
    started = sorted((o, p) for p, o in rows if o >= start_of[p])
    for n in (0, 1, 33, partitions * 5, len(started), len(started) + 9):
        got = [(r.offset, r.partition) for r in rec.take_first(records, n).collect()]
        assert got == sorted((o, p) for p, o in rows)[:n]
        frame = spark.createDataFrame(starts, "partition int, start bigint")
        assert [(r.offset, r.partition) for r in rec.take_first(records, n, frame).collect()] == started[:n]



def test_new_commits_win_over_future_dated_ones(spark, tmp_path):
    future = dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    base = spark.createDataFrame(
        [("g", "t", 0, 50, future, None)],
        "group_id string, topic string, partition int, next_offset bigint, committed_at timestamp, metadata string",
    )
    log = CommitLog(spark, str(tmp_path / "commits"), base=base)
    position_ddl = "group_id string, topic string, partition int, next_offset bigint"
    commit = spark.createDataFrame([("g", "t", 0, 7)], position_ddl)
    log.append(commit)
    assert [r.next_offset for r in pos.current_positions(log.commits()).collect()] == [7]


@pytest.mark.parametrize("limit", [0, 1000])
def test_next_records_with_and_without_literal_filters(spark, odd_root, limit):
    records = read_table(spark, odd_root, "topic_records")
    positions = pos.current_positions(read_table(spark, odd_root, "group_offsets"))
    got = pos.next_records(positions, records, max_filters=limit)
    stored = {(r.topic, r.partition, r.offset) for r in records.select("topic", "partition", "offset").collect()}
    want = {
        (p.group_id, p.topic, p.partition)
        for p in positions.collect()
        if (p.topic, p.partition, p.next_offset) in stored
    }
    rows = got.collect()
    assert {(r.group_id, r.topic, r.partition) for r in rows} == want and len(rows) == len(want)
    assert all(r.offset == r.next_offset for r in rows)


def test_retry_duplicates_need_adjacent_equal_records(spark):
    # Records made up for the test: a retry, a repeat across a gap, null keys,
    # equal values under different keys, a repeat in another partition, and
    # retries on both sides of a border between blocks of offsets.
    rows = [
        ("t", 0, 0, b"k", b"v"),
        ("t", 0, 1, b"k", b"v"),
        ("t", 0, 3, b"k", b"v"),
        ("t", 0, 4, None, b"w"),
        ("t", 0, 5, None, b"w"),
        ("t", 0, 6, b"x", b"w"),
        ("t", 1, 7, b"x", b"w"),
        ("u", 0, 2, b"k", b"v"),
        *[("v", 0, rec.OFFSETS_PER_BLOCK + i, b"k", b"v") for i in (-2, -1, 0, 1)],
    ]
    t0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame([(*r[:3], r[3], r[4], t0, 0) for r in rows], rec.RECORD_DDL)
    got = sorted((r.topic, r.partition, r.offset, r.repeats_offset) for r in rec.retry_duplicates(records).collect())
    border = rec.OFFSETS_PER_BLOCK
    assert got == [("t", 0, 1, 0), ("t", 0, 5, 4), *[("v", 0, border + i, border + i - 1) for i in (-1, 0, 1)]]
