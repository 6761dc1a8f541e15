"""Catalogue jobs over a folder of input tables.

Each function takes ``(spark, root)``, where ``root`` holds the tables as
``<name>.parquet``, and returns the job's result as a DataFrame.  Jobs that the
catalogue team runs on CSV exports first write the stored table out as such
files under the session's checkpoint folder, then read them back the way the
exports are read in production.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.operators import catalogue as cat
from skein.operators.records import of_topic
from skein.session import scratch_path
from skein.sources.files import read_csv, read_lines, write_csv, write_grouped_lines, write_parquet
from skein.sources.tables import read_table

log = logging.getLogger(__name__)

# Expected-result SQL (DuckDB dialect, input tables as views under their own names)
# stating what the catalogue queries return; the tests compare each query with it.

# A raw line split quote-blind: trailing commas removed, then split at commas.
_QUOTE_BLIND_FIELDS = "string_split(regexp_replace(value, ',+$', ''), ',')"
_KEPT = "(len(f) >= 6 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS INTEGER) IS NOT NULL)"

DISTINCT_GENRES_PER_PUBLISHER_SQL = """
SELECT publisher, count(DISTINCT genre) AS genres
FROM game_catalogue
GROUP BY publisher
"""

NAMED_GAMES_PER_PUBLISHER_GENRE_SQL = """
SELECT publisher, genre, count(name) AS games
FROM game_catalogue
GROUP BY publisher, genre
ORDER BY publisher NULLS FIRST, games NULLS FIRST, genre NULLS FIRST
"""

ROWS_PER_PUBLISHER_SQL = """
SELECT publisher, count(*) AS games
FROM game_catalogue
GROUP BY publisher
"""

QUOTE_BLIND_GAMES_SQL = f"""
SELECT try_cast(f[1] AS INTEGER) AS rank, f[2] AS name, f[6] AS publisher, f[5] AS genre
FROM (SELECT {_QUOTE_BLIND_FIELDS} AS f FROM catalogue_lines)
WHERE {_KEPT}
"""

QUOTE_BLIND_FIELDS_SQL = f"""
SELECT unnest({_QUOTE_BLIND_FIELDS}) AS field
FROM catalogue_lines
WHERE regexp_replace(value, ',+$', '') <> ''
"""

PARSED_LINES_PER_PUBLISHER_SQL = f"""
SELECT f[6] AS publisher, count(*) AS games
FROM (SELECT {_QUOTE_BLIND_FIELDS} AS f FROM catalogue_lines)
WHERE {_KEPT}
GROUP BY f[6]
"""

LINES_KEPT_PER_FILE_SQL = f"""
SELECT file_name,
       count(*) AS lines,
       count(*) FILTER (WHERE kept) AS parsed,
       count(*) FILTER (WHERE NOT kept) AS rejected,
       count(*) FILTER (WHERE NOT kept) = 1 AS clean
FROM (SELECT file_name, {_KEPT} AS kept
      FROM (SELECT file_name, {_QUOTE_BLIND_FIELDS} AS f FROM catalogue_lines))
GROUP BY file_name
"""

BEST_SELLERS_SQL = """
SELECT genre, CAST("position" AS INTEGER) AS "position", name, sales, platforms FROM (
  SELECT *, rank() OVER (PARTITION BY genre ORDER BY sales DESC) AS "position" FROM (
    SELECT genre, name, round(sum(global_sales), 2) AS sales, count(DISTINCT platform) AS platforms
    FROM (SELECT DISTINCT * FROM game_catalogue WHERE name IS NOT NULL AND genre IS NOT NULL)
    GROUP BY genre, name))
WHERE "position" <= 10
"""

SALES_SUBTOTALS_SQL = """
SELECT genre, platform, year, grouping(genre) = 1 AS all_genres, grouping(platform) = 1 AS all_platforms,
       grouping(year) = 1 AS all_years, count(*) AS games, round(sum(global_sales), 6) AS sales
FROM (SELECT DISTINCT * FROM game_catalogue) GROUP BY CUBE (genre, platform, year)
"""

CATALOGUE_AFTER_CHANGES_SQL = """
WITH changes AS (
  SELECT TRY_CAST(regexp_extract(decode(value), '[0-9]+') AS BIGINT) AS rank,
         decode(value) LIKE '%delete' AS gone, "timestamp", "partition", "offset"
  FROM topic_records
  WHERE topic = 'catalogue.changes' AND regexp_full_match(decode(value), 'rank=[0-9]+;op=(upsert|delete)')),
latest AS (SELECT DISTINCT ON (rank) rank, gone FROM changes ORDER BY rank, "timestamp" DESC, "partition" DESC, "offset" DESC)
SELECT * FROM game_catalogue g WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.rank = g.rank AND l.gone)
"""


def genres_per_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Flagship report: distinct genres per publisher, from the catalogue as CSV.

    Steps: export the catalogue table as CSV files with a header line, load them
    with the CSV reader, count named games per (publisher, genre), deliver that
    report sorted (written as Parquet next to the export), and count the genres
    of those pairs per publisher.
    """
    export = scratch_path(spark, "catalogue-export")
    write_csv(read_table(spark, root, "game_catalogue"), export)
    games = read_csv(spark, export, schema=cat.GAME_SCHEMA)
    pairs = cat.games_by_publisher_genre(games)
    sorted_report = scratch_path(spark, "publisher-genre-report")
    cat.sort_publisher_genre_report(pairs).write.parquet(sorted_report)
    return cat.genres_per_publisher(spark.read.parquet(sorted_report))


def games_by_publisher_genre(spark: SparkSession, root: str) -> DataFrame:
    """Named games per publisher and genre, sorted by publisher, games, genre."""
    games = read_table(spark, root, "game_catalogue")
    return cat.sort_publisher_genre_report(cat.games_by_publisher_genre(games))


def games_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows per publisher, repeated rows included."""
    return cat.games_by_publisher(read_table(spark, root, "game_catalogue"))


def parse_games(spark: SparkSession, root: str) -> DataFrame:
    """Raw catalogue lines parsed quote-blind into (rank, name, publisher, genre)."""
    return cat.parse_game_lines(read_table(spark, root, "catalogue_lines"))


def explode_fields(spark: SparkSession, root: str) -> DataFrame:
    """One row per comma-separated field of every raw catalogue line."""
    return cat.explode_fields(read_table(spark, root, "catalogue_lines"))


def export_catalogue_files(spark: SparkSession, root: str) -> str:
    """Write each catalogue export's lines, in order, as one file (a folder of ordered parts)."""
    dest = scratch_path(spark, "catalogue-files")
    write_grouped_lines(read_table(spark, root, "catalogue_lines"), dest)
    return dest


def catalogue_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Whole line job: text files to quote-blind games, counted per publisher.

    The text is parsed once into a small table of lines per publisher, which
    gives the report and the parsed and rejected line counts.  Together they
    must equal the raw lines of the exports, so none was lost on the way.
    """
    raw = read_table(spark, root, "catalogue_lines").count()
    path = scratch_path(spark, "publisher-lines")
    cat.lines_by_publisher(read_lines(spark, export_catalogue_files(spark, root))).write.parquet(path)
    groups = spark.read.parquet(path)
    games = {r["kept"]: r["games"] for r in groups.groupBy("kept").agg(F.sum("games").alias("games")).collect()}
    parsed, rejected = games.get(True, 0), games.get(False, 0)
    log.info("catalogue lines: raw=%d parsed=%d rejected=%d", raw, parsed, rejected)
    if parsed != raw - rejected:
        raise AssertionError(f"parsed games {parsed} != raw lines {raw} - rejected {rejected}")
    return groups.where("kept").select("publisher", "games")


def catalogue_line_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per export file: lines, parsed, rejected and whether only the header was lost."""
    return cat.line_reconciliation(read_table(spark, root, "catalogue_lines"))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue export files read as CSV (quotes honoured) into typed game rows."""
    return cat.parse_catalogue_csv(spark, export_catalogue_files(spark, root))


def catalogue_csv_to_parquet(spark: SparkSession, root: str, files: int = 1) -> DataFrame:
    """Catalogue CSV exports converted to a Parquet table and read back."""
    dest = scratch_path(spark, "catalogue-parquet")
    write_parquet(csv_scan(spark, root), dest, files=files)
    return spark.read.parquet(dest)


def catalogue_inferred_types(spark: SparkSession, root: str) -> DataFrame:
    """The narrowest type that fits each column of the catalogue CSV exports.

    The exports are loaded as one table with those types; ``filled`` counts its
    values per column.
    """
    records = cat.read_catalogue_csv(spark, export_catalogue_files(spark, root), malformed=True)
    types = cat.infer_types(records)
    path = scratch_path(spark, "catalogue-typed")
    cat.with_types(records, types).write.parquet(path)
    table = spark.read.parquet(path)
    filled = table.agg(*[F.count(c).alias(c) for c in table.columns]).first()
    names = cat.CATALOGUE_HEADER.split(",")
    rows = [(i + 1, names[i], types[c], filled[c]) for i, c in enumerate(table.columns)]
    return spark.createDataFrame(rows, "position int, name string, type string, filled bigint")


def best_sellers_per_genre(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The ``n`` best-selling titles of each genre over all platforms, ties included."""
    return cat.best_sellers(read_table(spark, root, "game_catalogue"), n)


def apply_catalogue_changes(
    spark: SparkSession, root: str, topic: str = "catalogue.changes", quarantine: str | None = None
) -> DataFrame:
    """The game catalogue after the deletes and upserts of a change topic.

    The new catalogue is written as a table, and messages that are no changes
    go to the table ``quarantine``.
    """
    changes, malformed = cat.split_changes(of_topic(read_table(spark, root, "topic_records"), topic))
    quarantine = quarantine or scratch_path(spark, "malformed-changes")
    malformed.write.parquet(quarantine)
    log.info("malformed catalogue changes: %s", quarantine)
    path = scratch_path(spark, "changed-catalogue")
    cat.apply_changes(read_table(spark, root, "game_catalogue"), changes).write.parquet(path)
    return spark.read.parquet(path)


def sales_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Worldwide sales by genre, platform and year, with every subtotal and the grand total."""
    totals = cat.sales_subtotals(read_table(spark, root, "game_catalogue"))
    return totals.withColumn("sales", F.round("sales", 6))


def merge_publisher_names(spark: SparkSession, root: str) -> DataFrame:
    """Every spelling of a publisher mapped to its main one."""
    return cat.merge_publisher_names(read_table(spark, root, "game_catalogue"))
