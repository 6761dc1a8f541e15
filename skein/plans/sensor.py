"""Phone-sensor probe jobs over a folder of input tables: conversion, snapshots,
views, schema reports, required-field checks, layout and user code."""

from __future__ import annotations

import datetime as dt
import logging
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from skein.functions.text import TOKEN_DELIMITERS
from skein.operators import readings as rd
from skein.operators import tables as tb
from skein.session import path_exists, scratch_path
from skein.sources.files import (
    read_csv,
    restore_snapshot,
    schema_rows,
    write_csv,
    write_parquet,
    write_snapshot,
)
from skein.sources.tables import read_table

log = logging.getLogger(__name__)

IDENTITY_COLUMNS = ["user_id", "uuid", "version", "time_stemp"]
IDENTITY_SCHEMA = "user_id string, uuid bigint, version string, time_stemp timestamp"
REQUIRED_FIELDS = ("uuid", "user_id", "time_stemp")

# Expected-result SQL (DuckDB dialect, input tables as views under their own names)
# stating what the probe queries return; the tests compare each query with it.
PROBE_ROWS_WITHOUT_CORES_SQL = """
SELECT uuid, user_id, version, time_stemp, received_at, cpu_total, battery_level, battery_temp,
       memory_free, screen_on, traffic_rx, wifi_ssid, app_label
FROM sensor_readings
"""

PROBE_IDENTITY_SQL = "SELECT user_id, uuid, version, time_stemp FROM sensor_readings"

PROBE_ROWS_WITH_IDENTITY_SQL = """
SELECT * FROM sensor_readings
WHERE uuid IS NOT NULL AND user_id IS NOT NULL AND time_stemp IS NOT NULL
"""

PROBE_ROWS_SQL = "SELECT * FROM sensor_readings"

PROBE_CORE_FREQUENCIES_SQL = """
SELECT uuid, CAST(generate_subscripts(core_freqs, 1) - 1 AS INTEGER) AS core,
       unnest(core_freqs) AS mhz
FROM sensor_readings
"""

SMS_TOKENS_PER_LINE_SQL = """
SELECT line_id,
       CAST(len(list_filter(regexp_split_to_array(value, '--|[ =<>"''./?!{}$,|:]'), lambda x: x <> ''))
            AS BIGINT) AS tokens
FROM sms_lines
"""

SCREEN_SESSIONS_SQL = """
WITH lit AS (
  SELECT DISTINCT ON (uuid) user_id, time_stemp, traffic_rx
  FROM sensor_readings WHERE screen_on AND user_id IS NOT NULL),
marked AS (
  SELECT *, time_stemp - lag(time_stemp) OVER (PARTITION BY user_id ORDER BY time_stemp) > INTERVAL 30 MINUTE AS opens
  FROM lit),
numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY user_id ORDER BY time_stemp) AS session FROM marked)
SELECT user_id, min(time_stemp) AS started_at, max(time_stemp) AS ended_at, count(*) AS readings,
       CAST(sum(traffic_rx) AS BIGINT) AS traffic_rx
FROM numbered GROUP BY user_id, session
"""

WIFI_ENCOUNTERS_SQL = """
WITH seen AS (SELECT DISTINCT uuid, user_id, wifi_ssid, time_stemp FROM sensor_readings
              WHERE user_id IS NOT NULL AND trim(wifi_ssid, ' ') <> '')
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS encounters, count(DISTINCT a.wifi_ssid) AS networks,
       min(least(a.time_stemp, b.time_stemp)) AS first_at, max(greatest(a.time_stemp, b.time_stemp)) AS last_at
FROM seen a JOIN seen b ON a.wifi_ssid = b.wifi_ssid AND a.user_id < b.user_id
 AND b.time_stemp BETWEEN a.time_stemp - INTERVAL 10 MINUTE AND a.time_stemp + INTERVAL 10 MINUTE
GROUP BY ALL
"""

LOADED_READINGS_SQL = """
SELECT *, CAST(time_stemp AS DATE) AS measured_on FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY uuid) = 1
"""

TRAFFIC_ANOMALIES_SQL = """
WITH r AS (SELECT DISTINCT ON (uuid) uuid, user_id, time_stemp, traffic_rx FROM sensor_readings WHERE user_id IS NOT NULL),
u AS (SELECT user_id, median(traffic_rx) AS usual FROM r GROUP BY user_id),
s AS (SELECT user_id, usual, median(abs(traffic_rx - usual)) AS spread FROM r JOIN u USING (user_id) GROUP BY user_id, usual)
SELECT uuid, user_id, time_stemp, traffic_rx, usual, (traffic_rx - usual) / nullif(spread, 0) AS score
FROM r JOIN s USING (user_id) WHERE traffic_rx > usual + 50 * spread
"""


def sensor(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sensor_readings")


def sensor_csv_to_parquet(spark: SparkSession, root: str, files: int = 1) -> DataFrame:
    """Whole conversion job: probe rows as CSV with a header, then Parquet, read back.

    The CSV is read under the declared types of the probe table (one pass; an
    inferred schema costs a second pass over the files and can narrow types).
    The Parquet output has ``files`` files, one by default.
    """
    rows = sensor(spark, root).drop("core_freqs")
    csv_path = scratch_path(spark, "sensor-csv")
    write_csv(rows, csv_path)
    parsed = read_csv(spark, csv_path, schema=rows.schema)
    parquet_path = scratch_path(spark, "sensor-parquet")
    write_parquet(parsed, parquet_path, files=files)
    return spark.read.parquet(parquet_path)


def sensor_snapshot_roundtrip(spark: SparkSession, root: str, schema: str = IDENTITY_SCHEMA) -> DataFrame:
    """Save the four identity columns as a snapshot and restore them by name."""
    path = scratch_path(spark, "sensor-snapshot")
    write_snapshot(sensor(spark, root).select(*IDENTITY_COLUMNS), path)
    return restore_snapshot(spark, path, schema)


def sensor_sql_view(spark: SparkSession, root: str, view: str = "t2", preview: int = 10) -> DataFrame:
    """The identity columns under a session view, selected back with SQL."""
    result = tb.query_view(spark, sensor(spark, root).select(*IDENTITY_COLUMNS), view)
    result.show(preview, truncate=False)
    return result


def schema_report(spark: SparkSession, root: str) -> DataFrame:
    """Field position, name, type and nullability of the stored probe table."""
    return schema_rows(spark, sensor(spark, root))


def declared_sensor_schema(stored: StructType, required=REQUIRED_FIELDS) -> StructType:
    """The stored schema with the required identity fields declared non-null."""
    return StructType(
        [StructField(f.name, f.dataType, nullable=f.name not in required) for f in stored.fields]
    )


def validate_required_fields(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Rows whose identity fields are all set; the rest go to the table ``quarantine``.

    Only the rejected rows are written.  The accepted ones are a filter on the
    probe table, under a schema that declares the identity fields non-null.
    """
    rows = sensor(spark, root)
    accepted, rejected = tb.split_required(rows, declared_sensor_schema(rows.schema))
    quarantine = quarantine or scratch_path(spark, "sensor-quarantine")
    rejected.write.parquet(quarantine)
    n_rejected = spark.read.parquet(quarantine).count()
    log.info("required fields: accepted=%d rejected=%d quarantine=%s", rows.count() - n_rejected, n_rejected, quarantine)
    return accepted


def repartition_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The probe table rewritten as ``n`` files and read back."""
    path = scratch_path(spark, "sensor-spread")
    tb.spread_rows(sensor(spark, root), n).write.parquet(path)
    return spark.read.parquet(path)


def core_frequencies(row: dict):
    """One (uuid, core, mhz) tuple per listed core; none for a missing list."""
    for core, mhz in enumerate(row["core_freqs"] or []):
        yield (row["uuid"], core, mhz)


def map_rows(spark: SparkSession, root: str) -> DataFrame:
    """User code yielding zero or more rows per probe row: one row per CPU core."""
    rows = sensor(spark, root).select("uuid", "core_freqs")
    return tb.map_rows(rows, core_frequencies, "uuid bigint, core int, mhz int")


def compile_delimiters():
    """Per-partition set-up: the token delimiter pattern, compiled once."""
    return re.compile(TOKEN_DELIMITERS)


def count_tokens(pattern, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Non-empty tokens per line, using the partition's compiled pattern."""
    counts = [
        sum(1 for t in pattern.split(v) if t) if v else 0 for v in batch.column("value").to_pylist()
    ]
    return pa.RecordBatch.from_arrays(
        [batch.column("line_id"), pa.array(counts, type=pa.int64())], names=["line_id", "tokens"]
    )


def map_partitions(spark: SparkSession, root: str) -> DataFrame:
    """User code with per-partition set-up: token counts per SMS line."""
    lines = read_table(spark, root, "sms_lines").select("line_id", "value")
    return tb.map_partitions(lines, compile_delimiters, count_tokens, "line_id bigint, tokens bigint")


def screen_sessions(spark: SparkSession, root: str, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Each user's sessions of phone use: screen-on readings at most ``gap`` apart."""
    return rd.screen_sessions(sensor(spark, root), gap)


def traffic_anomalies(spark: SparkSession, root: str, k: float = 50) -> DataFrame:
    """Readings with far more received traffic than is usual for their user."""
    return rd.traffic_anomalies(sensor(spark, root), k)


def device_clusters(spark: SparkSession, root: str, k: int = 5, seed: int = 1) -> DataFrame:
    """Phone users in ``k`` clusters of similar load, battery and memory."""
    return rd.device_clusters(sensor(spark, root), k, seed)


def apps_used_together(spark: SparkSession, root: str, min_share: float = 0.001) -> DataFrame:
    """Sets of apps that phone users often use in one session."""
    return rd.apps_used_together(sensor(spark, root), min_share)


def active_users(spark: SparkSession, root: str) -> DataFrame:
    """Phone users active in each hour, day and month, from mergeable hourly summaries."""
    return rd.active_users(sensor(spark, root))


def wifi_encounters(spark: SparkSession, root: str, window: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """Phone users who were on the same Wi-Fi network at most ``window`` apart."""
    return rd.wifi_encounters(sensor(spark, root), window)


def _midnight(day: Column) -> Column:
    """The moment at which a UTC day begins."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def sensor_incremental_load(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Sensor uploads loaded month by month into one table without copies, partitioned by day."""
    rows = sensor(spark, root)
    path = path or scratch_path(spark, "readings-by-day")
    received = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    month = F.trunc(received, "month")
    for batch in sorted(r["month"] for r in rows.select(month.alias("month")).distinct().collect()):
        # A range of the stored column lets the scan skip the files and row groups of other months.
        in_month = F.col("received_at") >= _midnight(F.lit(batch))
        in_month &= F.col("received_at") < _midnight(F.add_months(F.lit(batch), 1))
        rd.load_readings(rows.where(in_month), path)
    schema = StructType([*rows.schema, StructField("measured_on", DateType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
