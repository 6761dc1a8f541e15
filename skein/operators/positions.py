"""Reader-group positions: current positions, lag, resumable reads and resets.

A position is the next offset a group will read on a (topic, partition).  The
commit log may hold many commits per position; the current one is the commit
with the latest ``committed_at`` (the larger ``next_offset`` on a tie).  A
commit with a null ``next_offset`` is a deletion.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skein.functions.sizing import broadcast_written
from skein.operators.records import decoded_messages, of_topic, take_first, topic_end_offsets
from skein.sources.stores import CommitLog

POLICIES = ("earliest", "latest", "none")
POSITION_KEY = ["group_id", "topic", "partition"]

# Offsets per block when counting records at or after a position: positions
# are matched to whole blocks by their counts, and to single records only in
# their own block, so no position is paired with more than this many records.
LAG_BLOCK = 1 << 16


class NoPositionError(RuntimeError):
    """Raised under the 'none' policy when a partition has no saved position."""


def current_positions(commits: DataFrame) -> DataFrame:
    """Each group's current next offset per topic and partition.

    Two hash aggregates, each with map-side partial aggregation: the largest
    offset per (position, commit time), then the offset of the latest commit
    time.  Commit times are unique per position after the first step, so the
    pick is exact; a deletion (null offset) wins only when it is the latest.
    """
    per_time = commits.groupBy(*POSITION_KEY, "committed_at").agg(F.max("next_offset").alias("next_offset"))
    latest = per_time.groupBy(*POSITION_KEY).agg(F.max_by("next_offset", "committed_at").alias("next_offset"))
    return latest.where(F.col("next_offset").isNotNull())


def _block(column: str) -> F.Column:
    """floor(column / LAG_BLOCK) in exact long arithmetic, negatives included."""
    return F.expr(f"({column} - pmod({column}, {LAG_BLOCK})) div {LAG_BLOCK}")


def group_lag(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Records not yet read per position: those at or after ``next_offset``.

    Records are counted per (topic, partition, offset block) with map-side
    partial counts.  A running sum over that small block table, from the top
    block down, gives the records in all blocks above each position's block;
    single records are compared with a position only inside its own block, so
    no position is ever paired with a whole partition.
    """
    block_key = ["topic", "partition", "block"]
    pos = positions.select(*POSITION_KEY, "next_offset", _block("next_offset").alias("block"))
    recs = records.select("topic", "partition", "offset", _block("offset").alias("block"))
    counts = recs.groupBy(*block_key).agg(F.count(F.lit(1)).alias("n"))

    # Every block holding records or a position, with its record count (0 for
    # position-only blocks), and the records in the blocks strictly above it.
    blocks = counts.unionByName(pos.select(*block_key, F.lit(0).cast("bigint").alias("n"))).groupBy(*block_key).agg(
        F.sum("n").alias("n")
    )
    downward = Window.partitionBy("topic", "partition").orderBy(F.col("block").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    above = blocks.select(*block_key, (F.sum("n").over(downward) - F.col("n")).alias("above"))

    r = recs.alias("r")
    inside = (
        r.join(
            broadcast_written(pos, "positions").alias("q"),
            (F.col("r.topic") == F.col("q.topic"))
            & (F.col("r.partition") == F.col("q.partition"))
            & (F.col("r.block") == F.col("q.block"))
            & (F.col("r.offset") >= F.col("q.next_offset")),
        )
        .groupBy(*[F.col(f"q.{k}") for k in POSITION_KEY])
        .agg(F.count(F.lit(1)).alias("inside"))
    )
    return (
        pos.join(above, on=block_key, how="left")
        .join(inside, on=POSITION_KEY, how="left")
        .select(
            *POSITION_KEY,
            "next_offset",
            (F.coalesce("above", F.lit(0)) + F.coalesce("inside", F.lit(0))).cast("bigint").alias("lag"),
        )
    )


def next_records(positions: DataFrame, records: DataFrame, max_filters: int = 1_000) -> DataFrame:
    """The record each position reads next: positions joined on ``next_offset = offset``.

    An inner equi-join on (topic, partition) and the differently named offset
    keys; both ``next_offset`` and ``offset`` stay in the result.  Offsets are
    unique per partition, so each position meets at most one record.  When the
    positions are few, their topics, partitions and offsets are also pushed
    into the record scan as literal sets, so Parquet statistics skip row groups
    outside them; the join then keeps the exact matches.
    """
    wanted = positions.select(*POSITION_KEY, "next_offset")
    keys = wanted.select("topic", "partition", "next_offset").distinct().limit(max_filters + 1).collect()
    recs = records
    if len(keys) <= max_filters:
        # Compact literal sets: Catalyst evaluates them as hash-set lookups and
        # the Parquet scan receives the topic values and the offset range.
        recs = records.where(
            F.col("topic").isin(sorted({k["topic"] for k in keys}))
            & F.col("partition").isin(sorted({k["partition"] for k in keys}))
            & F.col("offset").isin(sorted({k["next_offset"] for k in keys}))
        )
    r = recs.select("topic", "partition", "offset", "key", "value", "timestamp").alias("r")
    p = broadcast_written(wanted, "positions").alias("p")
    joined = r.join(
        p,
        (F.col("r.topic") == F.col("p.topic"))
        & (F.col("r.partition") == F.col("p.partition"))
        & (F.col("r.offset") == F.col("p.next_offset")),
        "inner",
    )
    return joined.select(
        "p.group_id",
        "p.topic",
        "p.partition",
        "p.next_offset",
        "r.offset",
        F.col("r.key").cast("string").alias("key"),
        F.col("r.value").cast("string").alias("value"),
        "r.timestamp",
    )


def start_offsets(
    records: DataFrame,
    positions: DataFrame,
    group: str,
    topic: str,
    policy: str,
) -> DataFrame:
    """Per partition of ``topic``: where ``group`` starts reading, and why.

    Columns: partition, start, end_offset, has_position.  A saved position wins;
    otherwise the first offset under 'earliest', the end offset under 'latest'.
    Under 'none' a partition without a position raises NoPositionError.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}, got {policy!r}")
    ends = topic_end_offsets(of_topic(records, topic)).select("partition", "first_offset", "end_offset")
    saved = positions.where((F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic))).select(
        "partition", "next_offset"
    )
    joined = ends.join(saved, on="partition", how="left")
    if policy == "none":
        missing = joined.where(F.col("next_offset").isNull()).select("partition").limit(1).collect()
        if missing:
            raise NoPositionError(
                f"group {group!r} has no saved position on {topic!r} partition "
                f"{missing[0]['partition']} and the start policy is 'none'"
            )
    fallback = F.col("first_offset") if policy == "earliest" else F.col("end_offset")
    return joined.select(
        "partition",
        F.coalesce(F.col("next_offset"), fallback).alias("start"),
        "end_offset",
        F.col("next_offset").isNotNull().alias("has_position"),
    )


def consume_resume(
    records: DataFrame,
    log: CommitLog,
    group: str,
    topic: str,
    n: int,
    policy: str,
    out_path: str,
) -> DataFrame:
    """Read up to ``n`` records from a group's positions, write them, then commit.

    The returned records are written to ``out_path`` before any position moves,
    so a failure in between repeats records rather than losing them.  Each
    partition that returned records commits its largest returned offset + 1;
    under 'latest', partitions without a saved position also commit the end
    offset captured at the start; every other position stays as it was.
    """
    spark = records.sparkSession
    starts_path = f"{out_path}/_starts"
    start_offsets(records, current_positions(log.commits()), group, topic, policy).write.parquet(starts_path)
    starts = spark.read.parquet(starts_path)

    taken_rows = take_first(of_topic(records, topic), n, starts.select("partition", "start"))
    decoded_messages(taken_rows).write.parquet(f"{out_path}/records")
    taken = spark.read.parquet(f"{out_path}/records")

    moved = taken.groupBy("partition").agg((F.max("offset") + F.lit(1)).alias("next_offset"))
    commits = moved
    if policy == "latest":
        captured = starts.where(~F.col("has_position")).join(moved, on="partition", how="left_anti").select(
            "partition", F.col("end_offset").alias("next_offset")
        )
        commits = moved.unionByName(captured)
    log.append(commits.select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"), "partition", "next_offset"))
    return taken


def reset_and_replay(
    records: DataFrame,
    log: CommitLog,
    group: str,
    topic: str,
    n: int,
    policy: str,
    out_path: str,
) -> DataFrame:
    """Show a group's positions on a topic, delete them, consume, show them again.

    Returns one row per partition with a position before or after:
    ``topic, partition, before_offset, after_offset``.
    """
    spark = records.sparkSession
    mine = (F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic))
    before_path = f"{out_path}/_before"
    current_positions(log.commits()).where(mine).write.parquet(before_path)
    before = spark.read.parquet(before_path)
    log.tombstone(before)
    consume_resume(records, log, group, topic, n, policy, f"{out_path}/replay")
    after_path = f"{out_path}/_after"
    current_positions(log.commits()).where(mine).write.parquet(after_path)
    after = spark.read.parquet(after_path)
    return (
        before.select("partition", F.col("next_offset").alias("before_offset"))
        .join(after.select("partition", F.col("next_offset").alias("after_offset")), on="partition", how="full_outer")
        .select(F.lit(topic).alias("topic"), "partition", "before_offset", "after_offset")
    )
