"""Kafka topics through Spark's Kafka source and sink.

The jobs in this library work on record tables with the Kafka source's own
columns, so a Kafka-backed deployment only swaps the read and write ends for
these functions.  The Kafka connector must be on the class path
(``spark-sql-kafka-0-10``); without it the read or write fails when started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators.positions import NoPositionError

# Start policies and the value each takes in the source's startingOffsets.
STARTING_OFFSETS = {"earliest": "earliest", "latest": "latest"}


def source_options(
    servers: str,
    topic: str,
    policy: str = "earliest",
    group_id: str | None = None,
    extra: dict[str, str] | None = None,
    restart: bool = False,
) -> dict[str, str]:
    """Options for reading one topic.

    Spark's Kafka source keeps progress in the stream checkpoint and does not
    commit reader-group offsets, so a group id is opt-in only (for broker-side
    quotas or ACLs).  'none' has no startingOffsets value: only a ``restart``,
    a stream whose checkpoint exists, may run under that policy.
    """
    if policy == "none" and not restart:
        raise NoPositionError(f"a new stream on {topic!r} has no saved position and the start policy is 'none'")
    if policy != "none" and policy not in STARTING_OFFSETS:
        raise ValueError(f"unknown start policy {policy!r}")
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "failOnDataLoss": "true",
    }
    if policy != "none":
        options["startingOffsets"] = STARTING_OFFSETS[policy]
    if group_id:
        options["kafka.group.id"] = group_id
    options.update(extra or {})
    return options


def sink_options(servers: str, topic: str | None = None, extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for writing records; without ``topic`` each row's topic column is used."""
    options = {"kafka.bootstrap.servers": servers, "kafka.acks": "all"}
    if topic:
        options["topic"] = topic
    options.update(extra or {})
    return options


def as_record_table(kafka_rows: DataFrame) -> DataFrame:
    """The Kafka source's rows in the record-table column names."""
    return kafka_rows.select(
        "topic",
        "partition",
        "offset",
        "key",
        "value",
        "timestamp",
        F.col("timestampType").alias("timestamp_type"),
    )


def read_topic(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """A batch read of a topic, from its earliest offset, as a record table."""
    options = source_options(servers, topic, **kwargs)
    if options.get("startingOffsets") != "earliest":
        raise ValueError("a batch read starts at the earliest offset; other policies are for streams")
    return as_record_table(spark.read.format("kafka").options(**options).load())


def stream_topic(spark: SparkSession, servers: str, topic: str, **kwargs) -> DataFrame:
    """A stream of a topic as a record table."""
    return as_record_table(spark.readStream.format("kafka").options(**source_options(servers, topic, **kwargs)).load())


def write_records(records: DataFrame, servers: str, topic: str | None = None) -> None:
    """Append records to Kafka: to one topic, or each row's own, and to the row's partition if it names one."""
    columns = ["key", "value"] + ([] if topic else ["topic"]) + (["partition"] if "partition" in records.columns else [])
    records.select(*columns).write.format("kafka").options(**sink_options(servers, topic)).save()
