"""SMS probe jobs over a folder of input tables: typed records and their senders' phones."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skein.operators.contacts import contact_ranks
from skein.operators.readings import with_latest_reading
from skein.operators.sms import SMS_HEADER, parse_sms_lines
from skein.session import scratch_path
from skein.sources.tables import read_table

log = logging.getLogger(__name__)

# Expected-result SQL (DuckDB dialect, input tables as views under their own names)
# stating what the jobs return; the tests compare each job with it.
_FIELD = """([^",]*|"(?:[^"]|"")*")"""
_NAMES = ["user_id", "uuid", "version", "address", "contact_id", "date", "body", "type"]
_PLAIN = ", ".join(
    f"""CASE WHEN f.{n} LIKE '"%' THEN replace(f.{n}[2:-2], '""', '"') ELSE f.{n} END AS {n}""" for n in _NAMES
)

SMS_RECORDS_SQL = f"""
SELECT line_id, user_id, TRY_CAST(uuid AS BIGINT) AS uuid, nullif(version, '') AS version,
       nullif(address, '') AS address, nullif(contact_id, '') AS contact_id,
       try_strptime(date, '%Y-%m-%dT%H:%M:%S') AS date, body, TRY_CAST(type AS INTEGER) AS type
FROM (
  SELECT line_id, {_PLAIN} FROM (
    SELECT line_id, regexp_extract(value, '^{",".join([_FIELD] * 8)}$', {_NAMES}) AS f
    FROM sms_lines
    WHERE value <> '{SMS_HEADER}' AND regexp_full_match(value, '{",".join([_FIELD] * 8)}')))
WHERE user_id <> '' AND regexp_full_match(uuid, '[0-9]+') AND regexp_full_match(type, '[0-9]+')
  AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
  AND TRY_CAST(uuid AS BIGINT) IS NOT NULL AND TRY_CAST(type AS INTEGER) IS NOT NULL
  AND try_strptime(date, '%Y-%m-%dT%H:%M:%S') IS NOT NULL
"""

SMS_WITH_PHONE_STATE_SQL = f"""
WITH sms AS ({SMS_RECORDS_SQL}), matched AS (
  SELECT s.line_id, max(struct_pack(t := r.time_stemp, u := r.uuid)) AS latest
  FROM sms s JOIN sensor_readings r ON r.user_id = s.user_id AND r.time_stemp <= s.date
  GROUP BY s.line_id)
SELECT s.line_id, s.user_id, s.date, r.uuid AS reading_uuid, r.time_stemp, r.app_label, r.battery_level, r.screen_on
FROM sms s LEFT JOIN matched m ON m.line_id = s.line_id
LEFT JOIN (SELECT DISTINCT ON (uuid) * FROM sensor_readings) r ON r.uuid = m.latest.u
"""


def parse_sms_records(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Typed SMS records from raw probe lines; other lines go to the table ``quarantine``."""
    records, rejected = parse_sms_lines(read_table(spark, root, "sms_lines"))
    quarantine = quarantine or scratch_path(spark, "sms-quarantine")
    rejected.write.parquet(quarantine)
    log.info("SMS lines that are no records: %s", quarantine)
    return records


def sms_device_context(spark: SparkSession, root: str) -> DataFrame:
    """Every SMS record with the latest sensor reading of its sender's phone up to then."""
    records, _ = parse_sms_lines(read_table(spark, root, "sms_lines"))
    return with_latest_reading(records, read_table(spark, root, "sensor_readings"))


def central_contacts(spark: SparkSession, root: str) -> DataFrame:
    """Phone users and SMS contacts ranked by how central they are among those who write with each other."""
    records, _ = parse_sms_lines(read_table(spark, root, "sms_lines"))
    return contact_ranks(records)
