"""Append-only stores for topic records and reader-group commits, on Parquet.

Both stores pair an optional read-only base table with a folder of appended
Parquet files.  Nothing is rewritten in place: publishing adds a segment of
records, committing adds commit rows, and deleting a group's positions adds
tombstones (commits with a null ``next_offset``).  Every append is one Spark
write job, which either commits all its files or none, so a lost executor
causes a task retry, not a half-written segment.

The topic store is partitioned by ``segment`` and ``topic``: a batch reader of
one topic prunes the other topics' directories, a stream of one topic lists
only that topic's directories, and a file-source stream picks up each new
segment exactly once.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skein.operators.records import RECORD_COLUMNS, RECORD_DDL
from skein.session import path_exists

STORED_RECORD_DDL = RECORD_DDL + ", msg_id bigint, segment string"

# Characters Spark escapes as %XX in partition directory names: the control
# characters U+0001 to U+001F and U+007F, and " # % ' * / : = ? \ { [ ] ^
_ESCAPED_IN_PATHS = {chr(c) for c in range(0x01, 0x20)} | {chr(0x7F)} | set("\"#%'*/:=?\\{[]^")
# Characters with a meaning in Hadoop path globs.
_GLOB_CHARS = set("*?[]{}\\")


def partition_dir_name(value: str) -> str:
    """``value`` escaped the way Spark names a partition directory."""
    return "".join(f"%{ord(c):02X}" if c in _ESCAPED_IN_PATHS else c for c in value)


COMMIT_COLUMNS = ["group_id", "topic", "partition", "next_offset", "committed_at", "metadata"]
COMMIT_DDL = (
    "group_id string, topic string, partition int, next_offset bigint, "
    "committed_at timestamp, metadata string"
)


class TopicStore:
    """Topic records: a read-only base plus appended segments under ``path``.

    Appended rows carry the ``msg_id`` of the message they came from, which
    makes publishing idempotent: a message already in the store is skipped.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base
        self.schema = StructType.fromDDL(STORED_RECORD_DDL)

    def appended(self) -> DataFrame:
        """Every appended row, with its ``msg_id`` and ``segment``."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def records(self) -> DataFrame:
        """Base and appended records, as a record table."""
        added = self.appended().select(*RECORD_COLUMNS)
        if self.base is None:
            return added
        return self.base.select(*RECORD_COLUMNS).unionByName(added)

    def segment(self, segment: str) -> DataFrame:
        """The records appended by one ``append`` call."""
        return self.appended().where(F.col("segment") == F.lit(segment)).select(*RECORD_COLUMNS)

    def append(self, rows: DataFrame) -> str:
        """Append record rows (record columns plus ``msg_id``) as a new segment."""
        segment = uuid.uuid4().hex
        (
            rows.select(*RECORD_COLUMNS, F.col("msg_id").cast("bigint"))
            .withColumn("segment", F.lit(segment))
            .write.mode("append")
            .partitionBy("segment", "topic")
            .parquet(self.path)
        )
        return segment

    def import_records(self, records: DataFrame) -> str:
        """Copy existing records (no message id) into the folder as a segment."""
        return self.append(records.select(*RECORD_COLUMNS).withColumn("msg_id", F.lit(None).cast("bigint")))

    def stream(self, topic: str | None = None, max_files_per_batch: int = 1000) -> DataFrame:
        """The appended records as a stream.

        Each micro-batch takes at most ``max_files_per_batch`` new files, so a
        large backlog is drained in bounded batches (also under
        ``availableNow``), each committed to the checkpoint on its own.
        """
        reader = (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", max_files_per_batch)
            .option("basePath", self.path)
        )
        folder = partition_dir_name(topic) if topic is not None else None
        if folder is not None and not (_GLOB_CHARS & set(folder)):
            # List only this topic's directories in every segment.
            stream = reader.parquet(f"{self.path}/segment=*/topic={folder}")
        else:
            stream = reader.parquet(self.path)
        if topic is not None:
            stream = stream.where(F.col("topic") == F.lit(topic))
        return stream.select(*RECORD_COLUMNS)


class StoredTopics:
    """A stored record table read as streams where it lies, without a copy.

    ``path`` is a Parquet folder or a single Parquet file.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def records(self) -> DataFrame:
        return self.spark.read.schema(RECORD_DDL).parquet(self.path)

    def stream(self, topic: str, max_files_per_batch: int = 1000) -> DataFrame:
        """One topic's records; each micro-batch takes at most ``max_files_per_batch`` files."""
        reader = self.spark.readStream.schema(RECORD_DDL).option("maxFilesPerTrigger", max_files_per_batch)
        folder, path = self.path, self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        if path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isFile():
            # A file stream watches folders, so the file is picked by name.
            folder, name = self.path.rsplit("/", 1)
            reader = reader.option("pathGlobFilter", name)
        return reader.parquet(folder).where(F.col("topic") == F.lit(topic)).select(*RECORD_COLUMNS)


class CommitLog:
    """Reader-group commits: a read-only base log plus appended commits."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base
        self.schema = StructType.fromDDL(COMMIT_DDL)
        self._last_micros: int | None = None

    def commits(self) -> DataFrame:
        added = (
            self.spark.read.schema(self.schema).parquet(self.path)
            if path_exists(self.spark, self.path)
            else self.spark.createDataFrame([], self.schema)
        )
        if self.base is None:
            return added
        return self.base.select(*COMMIT_COLUMNS).unionByName(added)

    def _commit_micros(self) -> int:
        """Commit time in microseconds since the epoch, later than every logged commit.

        Wall-clock time, raised past the log's latest ``committed_at`` when the
        log holds later times, so the newest commit always wins.
        """
        now = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1_000_000)
        latest = self.commits().agg(F.max(F.unix_micros("committed_at"))).first()[0]
        floor = max(latest or 0, self._last_micros or 0) + 1
        self._last_micros = max(now, floor)
        return self._last_micros

    def append(self, positions: DataFrame, metadata: str | None = None) -> None:
        """Append commits: ``group_id, topic, partition, next_offset`` rows."""
        (
            positions.select(
                "group_id",
                "topic",
                F.col("partition").cast("int"),
                F.col("next_offset").cast("bigint"),
                F.timestamp_micros(F.lit(self._commit_micros())).alias("committed_at"),
                F.lit(metadata).cast("string").alias("metadata"),
            )
            .write.mode("append")
            .parquet(self.path)
        )

    def tombstone(self, positions: DataFrame) -> None:
        """Delete positions: append commits with a null ``next_offset``."""
        self.append(positions.withColumn("next_offset", F.lit(None).cast("bigint")), metadata="deleted")
