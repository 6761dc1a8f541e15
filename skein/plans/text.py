"""SMS text jobs over a folder of input tables.

Jobs described as reading "the SMS files" first write each stored file's lines
as one text file under the session's checkpoint folder and read them back with
the text source; the others scan the stored line table directly.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from skein.operators import text as tx
from skein.operators.tables import persisted
from skein.session import scratch_path
from skein.sources.files import copy_text, read_lines, write_csv, write_grouped_lines
from skein.sources.tables import read_table

log = logging.getLogger(__name__)

# The word job's default stop list for probe CSV lines.
PROBE_STOP_WORDS = ["dependency", "dependencies"]

# Expected-result SQL (DuckDB dialect, input tables as views under their own names)
# stating what the text queries return; the tests compare each query with it.
_TOKENS = """
SELECT word FROM (
  SELECT unnest(regexp_split_to_array(value, '--|[ =<>"''./?!{}$,|:]')) AS word
  FROM sms_lines WHERE value <> '')
WHERE word <> ''
"""

SMS_TOKENS_SQL = _TOKENS

SMS_TOKENS_WITHOUT_STOP_WORDS_SQL = f"""
SELECT word FROM ({_TOKENS}) WHERE word NOT IN (SELECT word FROM stop_words)
"""

SMS_WORD_COUNTERS_SQL = f"""
SELECT (SELECT count(*) FROM sms_lines) AS lines,
       (SELECT count(*) FROM sms_lines WHERE value = '') AS empty_lines,
       (SELECT count(*) FROM ({_TOKENS})) AS tokens,
       (SELECT count(*) FROM ({_TOKENS}) WHERE word IN (SELECT word FROM stop_words)) AS removed
"""

SMS_WORD_FREQUENCIES_SQL = f"""
SELECT word, count(*) AS count
FROM ({_TOKENS}) WHERE word NOT IN (SELECT word FROM stop_words)
GROUP BY word
"""

SMS_LOWER_LINES_SQL = "SELECT lower(value) AS value FROM sms_lines"

SMS_LINES_PER_INITIAL_SQL = """
SELECT substring(lower(value), 1, 1) AS initial, count(*) AS lines
FROM sms_lines GROUP BY 1
"""

SMS_HELLO_LINES_SQL = "SELECT value FROM sms_lines WHERE starts_with(value, 'Hello')"

SMS_NON_EMPTY_LINES_SQL = "SELECT value FROM sms_lines WHERE length(value) > 0"

SMS_DISTINCT_LINES_SQL = "SELECT DISTINCT value FROM sms_lines"

SMS_LINE_VALUES_SQL = "SELECT value FROM sms_lines"


def export_sms_files(spark: SparkSession, root: str) -> str:
    """Write each SMS file's lines, in order, as one text file (a folder of ordered parts)."""
    dest = scratch_path(spark, "sms-files")
    write_grouped_lines(read_table(spark, root, "sms_lines"), dest)
    return dest


def sms_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sms_lines").select("value")


def stop_words(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stop_words")


def tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty tokens of every SMS line, case and repeats kept."""
    return tx.tokenize(sms_lines(spark, root))


def extract_words(spark: SparkSession, root: str) -> DataFrame:
    """Whole word job on the SMS files: tokens minus stop words, with counters.

    The tokens are kept as a written table for their two uses, a preview of 20
    and a full count (read from the Parquet footers); the four counters come
    from one aggregate over the same lines and are checked against the count.
    """
    lines = read_lines(spark, export_sms_files(spark, root))
    stops = stop_words(spark, root)
    kept_path = scratch_path(spark, "sms-words")
    tx.extract_words(lines, stops).write.parquet(kept_path)
    words = spark.read.parquet(kept_path)
    words.show(20, truncate=False)
    kept = words.count()
    counters = tx.text_counters(lines, stops).first()
    log.info(
        "word job: lines=%d empty=%d tokens=%d removed=%d kept=%d",
        counters.lines, counters.empty_lines, counters.tokens, counters.removed, kept,
    )
    if counters.tokens - counters.removed != kept:
        raise AssertionError(f"tokens {counters.tokens} - removed {counters.removed} != kept {kept}")
    return words


def text_counters(spark: SparkSession, root: str) -> DataFrame:
    """The word job's four counters in one row."""
    return tx.text_counters(sms_lines(spark, root), stop_words(spark, root))


def word_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each word left after stop-word removal."""
    return tx.word_frequencies(tx.extract_words(sms_lines(spark, root), stop_words(spark, root)))


def lowercase_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every SMS line lower-cased."""
    return tx.lowercase_lines(sms_lines(spark, root))


def sms_initial_report(spark: SparkSession, root: str) -> DataFrame:
    """Lower-cased SMS file lines counted per first character, with the total.

    The lower-cased lines are kept (persisted, then released) for their two
    uses, the total count and the per-initial report; the small report is
    written under the checkpoint folder and its sum is checked against the
    total.
    """
    lines = read_lines(spark, export_sms_files(spark, root))
    report_path = scratch_path(spark, "sms-initials")
    with persisted(tx.lowercase_lines(lines)) as lowered:
        total = lowered.count()
        tx.lines_by_initial(lowered).write.parquet(report_path)
    report = spark.read.parquet(report_path)
    summed = report.agg({"lines": "sum"}).first()[0] or 0
    log.info("sms lines: total=%d", total)
    if summed != total:
        raise AssertionError(f"lines per initial sum to {summed}, expected {total}")
    return report


def filter_prefix(spark: SparkSession, root: str, prefix: str = "Hello") -> DataFrame:
    """SMS lines starting with ``prefix``, case-sensitively."""
    return tx.filter_prefix(sms_lines(spark, root), prefix)


def filter_non_empty(spark: SparkSession, root: str) -> DataFrame:
    """SMS lines of at least one character."""
    return tx.filter_non_empty(sms_lines(spark, root))


def distinct_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct SMS lines."""
    return tx.distinct_lines(sms_lines(spark, root))


def text_scan(spark: SparkSession, root: str) -> DataFrame:
    """SMS files written one text file per stored file, then read as lines."""
    return read_lines(spark, export_sms_files(spark, root))


def text_copy(spark: SparkSession, root: str) -> DataFrame:
    """Copy the SMS text files into a new folder of part files; read the copy."""
    source = export_sms_files(spark, root)
    return copy_text(spark, source, scratch_path(spark, "sms-copy"))


def sensor_line_words(spark: SparkSession, root: str, stop_list: list[str] | None = None) -> DataFrame:
    """The word job on the probe CSV read as text lines, minus the probe stop list."""
    sensor = read_table(spark, root, "sensor_readings").drop("core_freqs")
    export = scratch_path(spark, "sensor-csv")
    # Without header lines and null marks the words depend on the rows alone, not on the number of files.
    write_csv(sensor, export, options={"header": "false", "nullValue": ""})
    lines = read_lines(spark, export)
    stops = spark.createDataFrame([(w,) for w in (stop_list or PROBE_STOP_WORDS)], "word string")
    return tx.extract_words(lines, stops)
