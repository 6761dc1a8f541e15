"""Video-game catalogue: line parsing, CSV records and publisher reports.

Two parsers exist on purpose.  ``parse_game_lines`` is quote-blind: it splits a
raw line at every comma, so a quoted comma shifts the later fields, and keeps a
line when at least six fields survive and the first is a strict 32-bit
integer.  ``parse_catalogue_csv`` is the quote-aware CSV path with full record
validation.

All reports are grouped counts: each aggregates map-side before its shuffle,
so a publisher holding a large share of the rows costs one partial row per
task, not one task holding all of its rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructField, StructType

from skein.functions.sizing import broadcast_written
from skein.functions.text import split_fields, strict_int, utf8_text

# Header of a catalogue CSV export.
CATALOGUE_HEADER = (
    "Rank,Name,Platform,Year,Genre,Publisher,NA_Sales,EU_Sales,JP_Sales,Other_Sales,Global_Sales"
)
CATALOGUE_COLUMNS = [c.lower() for c in CATALOGUE_HEADER.split(",")]
SALES_COLUMNS = ["na_sales", "eu_sales", "jp_sales", "other_sales", "global_sales"]

GAME_SCHEMA = StructType(
    [
        StructField("rank", IntegerType()),
        StructField("name", StringType()),
        StructField("platform", StringType()),
        StructField("year", IntegerType()),
        StructField("genre", StringType()),
        StructField("publisher", StringType()),
    ]
    + [StructField(c, DoubleType()) for c in SALES_COLUMNS]
)

# A written decimal number: optional sign, digits with an optional fraction.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
YEAR_DIGITS = r"\A[0-9]+\z"

# A line the CSV reader takes for empty: nothing but blanks and control characters.
BLANK_LINE = r"\A[\x00-\x20]+\z"

# The text of a change message: a rank and what happened to it.
CATALOGUE_CHANGE = r"\Arank=([0-9]+);op=(upsert|delete)\z"

# Positions of the quote-blind split: rank, name, genre, publisher.
RANK_FIELD, NAME_FIELD, GENRE_FIELD, PUBLISHER_FIELD = 0, 1, 4, 5
MIN_FIELDS = 6


def _line_parse(value: Column) -> tuple[Column, Column]:
    """(fields, kept) for a raw line under the quote-blind rule."""
    fields = split_fields(value)
    kept = (F.size(fields) >= MIN_FIELDS) & strict_int(F.get(fields, RANK_FIELD)).isNotNull()
    return fields, kept


def line_is_game(value: str | Column = "value") -> Column:
    """True when the quote-blind parser keeps the line."""
    v = F.col(value) if isinstance(value, str) else value
    return _line_parse(v)[1]


def parse_game_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Raw catalogue lines to (rank, name, publisher, genre); bad lines dropped.

    A narrow map and filter: no shuffle.  Field text is kept exactly, empty
    strings included.
    """
    fields, kept = _line_parse(F.col(value_col))
    parsed = lines.select(fields.alias("f"), kept.alias("kept")).where("kept")
    return parsed.select(
        strict_int(F.get("f", RANK_FIELD)).alias("rank"),
        F.get("f", NAME_FIELD).alias("name"),
        F.get("f", PUBLISHER_FIELD).alias("publisher"),
        F.get("f", GENRE_FIELD).alias("genre"),
    )


def explode_fields(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """One row per comma-separated field, trailing empty fields dropped."""
    return lines.select(F.explode(split_fields(F.col(value_col))).alias("field"))


def games_by_publisher(games: DataFrame) -> DataFrame:
    """Rows per publisher, repeats and unnamed games included."""
    return games.groupBy("publisher").agg(F.count(F.lit(1)).alias("games"))


def games_by_publisher_genre(games: DataFrame) -> DataFrame:
    """Named games per (publisher, genre) pair, null being a value of its own."""
    return games.groupBy("publisher", "genre").agg(F.count("name").alias("games"))


def sort_publisher_genre_report(report: DataFrame) -> DataFrame:
    """Ascending by publisher, games, genre, nulls first (the report's order)."""
    return report.orderBy(
        F.col("publisher").asc_nulls_first(),
        F.col("games").asc_nulls_first(),
        F.col("genre").asc_nulls_first(),
    )


def genres_per_publisher(publisher_genre: DataFrame) -> DataFrame:
    """Distinct non-null genres per publisher, from the (publisher, genre) report.

    Counting the non-null genres of the pair groups equals counting distinct
    genres on the raw rows; the pair table is already small, so the second
    shuffle moves one row per pair.
    """
    return publisher_genre.groupBy("publisher").agg(F.count("genre").alias("genres"))


def best_sellers(games: DataFrame, n: int = 10) -> DataFrame:
    """Each genre's titles in the first ``n`` places by sales over all platforms.

    Equal sales share a place, so a genre can have more than ``n`` rows.
    Repeated rows count once; rows without a name or genre are left out.
    """
    named = games.where(F.col("name").isNotNull() & F.col("genre").isNotNull()).distinct()
    titles = (
        named.groupBy("genre", "name", "platform")
        .agg(F.sum("global_sales").alias("sales"))
        .groupBy("genre", "name")
        .agg(F.round(F.sum("sales"), 2).alias("sales"), F.count("platform").alias("platforms"))
    )
    place = F.rank().over(Window.partitionBy("genre").orderBy(F.col("sales").desc()))
    return (
        titles.withColumn("position", place)
        .where(F.col("position") <= F.lit(n))
        .select("genre", "position", "name", "sales", "platforms")
    )


def split_changes(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changes, malformed) of a change topic's records; malformed ones are unchanged.

    A rank too large for a 64-bit integer is a sound change of no game: null.
    """
    text = utf8_text("value")
    sound = F.coalesce(text.rlike(CATALOGUE_CHANGE), F.lit(False))
    changes = records.where(sound).select(
        F.regexp_extract(text, CATALOGUE_CHANGE, 1).try_cast("bigint").alias("rank"),
        F.regexp_extract(text, CATALOGUE_CHANGE, 2).alias("op"),
        F.struct("timestamp", "partition", "offset").alias("at"),
    )
    return changes, records.where(~sound)


def apply_changes(games: DataFrame, changes: DataFrame) -> DataFrame:
    """``games`` without the ranks whose latest change is a delete."""
    latest = changes.groupBy("rank").agg(F.max_by("op", "at").alias("op"))
    deleted = latest.where(F.col("op") == "delete").select(F.col("rank").alias("_rank"))
    return games.join(
        broadcast_written(deleted, "deleted-ranks"), games["rank"].cast("bigint") == F.col("_rank"), "left_anti"
    )


def line_reconciliation(lines: DataFrame, file_col: str = "file_name", value_col: str = "value") -> DataFrame:
    """Per file: lines, parsed, rejected, and whether only one line was lost."""
    kept = line_is_game(value_col)
    per_file = lines.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(kept).alias("parsed"),
    )
    rejected = F.col("lines") - F.col("parsed")
    return per_file.select(
        F.col(file_col).alias("file_name"),
        "lines",
        "parsed",
        rejected.alias("rejected"),
        (rejected == F.lit(1)).alias("clean"),
    )


def lines_by_publisher(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """(kept, publisher, games): lines per publisher; rejected lines are one group without any."""
    fields, kept = _line_parse(F.col(value_col))
    kept = F.coalesce(kept, F.lit(False))
    parsed = lines.select(kept.alias("kept"), F.when(kept, F.get(fields, PUBLISHER_FIELD)).alias("publisher"))
    return parsed.groupBy("kept", "publisher").agg(F.count(F.lit(1)).alias("games"))


# Options for reading catalogue exports: RFC 4180 quoting ("" inside quotes is
# one quote), no trimming, records with the wrong field count dropped.  The
# null marker is a character that cannot occur in text, so empty fields stay
# empty strings until the rules below decide.  Header lines are removed by
# content (every record equal to the header), not by position, because an
# export may be stored as several ordered part files and may repeat its
# header mid-file.
CATALOGUE_CSV_OPTIONS = {
    "header": "false",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "enforceSchema": "true",
}

_RAW_SCHEMA = StructType([StructField(c, StringType()) for c in CATALOGUE_COLUMNS])


def read_catalogue_csv(spark: SparkSession, path: str, malformed: bool = False) -> DataFrame:
    """Raw string records of the catalogue CSV files under ``path``, headers removed.

    With ``malformed``, records of another length are kept: missing fields are
    null and surplus ones are ignored.  A line of only blanks is then a record
    too; the CSV reader skips such lines, so they are read as text.
    """
    raw = (
        spark.read.options(**CATALOGUE_CSV_OPTIONS)
        .option("mode", "PERMISSIVE" if malformed else "DROPMALFORMED")
        .option("recursiveFileLookup", "true")
        .schema(_RAW_SCHEMA)
        .csv(path)
    )
    header_fields = CATALOGUE_HEADER.split(",")
    is_header = F.lit(True)
    for column, text in zip(CATALOGUE_COLUMNS, header_fields):
        is_header = is_header & (F.col(column) == F.lit(text))
    records = raw.where(~F.coalesce(is_header, F.lit(False)))
    if malformed:
        lines = spark.read.option("recursiveFileLookup", "true").text(path)
        blank = lines.where(F.col("value").rlike(BLANK_LINE)).withColumnRenamed("value", CATALOGUE_COLUMNS[0])
        records = records.unionByName(blank, allowMissingColumns=True)
    return records


def validate_catalogue_records(raw: DataFrame) -> DataFrame:
    """Typed game rows from raw CSV string records; invalid records dropped.

    Kept: rank a strict 32-bit integer, year digits or 'N/A' (null), every
    sales field a decimal number.  A record equal to the header is dropped with
    the rest because its rank is not a number.  Empty name, genre or publisher
    become null; every other text field keeps its text, an empty one staying
    the empty string (Spark's CSV reader returns null for an empty field).
    """
    rank = strict_int("rank")
    year_ok = (F.col("year") == F.lit("N/A")) | F.col("year").rlike(YEAR_DIGITS)
    year = F.when(F.col("year") == F.lit("N/A"), F.lit(None).cast("int")).otherwise(F.col("year").try_cast("int"))
    sales_ok = [F.col(c).rlike(DECIMAL_NUMBER) for c in SALES_COLUMNS]
    valid = rank.isNotNull() & year_ok & ((F.col("year") == F.lit("N/A")) | year.isNotNull())
    for ok in sales_ok:
        valid = valid & ok
    return raw.where(valid).select(
        rank.alias("rank"),
        F.nullif(F.col("name"), F.lit("")).alias("name"),
        F.coalesce(F.col("platform"), F.lit("")).alias("platform"),
        year.alias("year"),
        F.nullif(F.col("genre"), F.lit("")).alias("genre"),
        F.nullif(F.col("publisher"), F.lit("")).alias("publisher"),
        *[F.col(c).cast("double").alias(c) for c in SALES_COLUMNS],
    )


def parse_catalogue_csv(spark: SparkSession, path: str) -> DataFrame:
    """Quote-aware read of catalogue CSV files into typed game rows."""
    return validate_catalogue_records(read_catalogue_csv(spark, path))


def infer_types(records: DataFrame) -> dict[str, str]:
    """The narrowest of int, bigint, double and string for each column of text.

    Every non-empty value must fit, blanks around a number aside.  A column
    without values is a string.
    """

    def misfits(column: str, data_type: str) -> Column:
        number = F.trim(F.nullif(F.col(column), F.lit("")))
        if data_type == "double":
            return ~number.rlike(DECIMAL_NUMBER)
        return ~(number.rlike(r"\A[+-]?[0-9]+\z") & number.try_cast(data_type).isNotNull())

    numeric = ["int", "bigint", "double"]
    counts = records.agg(
        *[F.count(F.nullif(F.col(c), F.lit(""))).alias(c) for c in records.columns],
        *[F.count_if(misfits(c, t)).alias(f"{c}:{t}") for c in records.columns for t in numeric],
    ).first()
    return {
        c: next((t for t in numeric if counts[c] and not counts[f"{c}:{t}"]), "string") for c in records.columns
    }


def with_types(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """Columns of text as the given types; empty values are null."""

    def typed(column: str, data_type: str) -> Column:
        value = F.nullif(F.col(column), F.lit(""))
        return (value if data_type == "string" else F.trim(value).try_cast(data_type)).alias(column)

    return records.select(*[typed(c, t) for c, t in types.items()])


def sales_subtotals(games: DataFrame) -> DataFrame:
    """Games and worldwide sales by genre, platform and year, with every subtotal.

    A column that is summed over is null and flagged, which tells a subtotal
    from games whose genre or year is unknown.  Repeated rows count once.
    """
    by = {"genre": "all_genres", "platform": "all_platforms", "year": "all_years"}
    totals = games.distinct().cube(*by).agg(
        *[F.grouping(column).cast("boolean").alias(flag) for column, flag in by.items()],
        F.count(F.lit(1)).alias("games"),
        F.sum("global_sales").alias("sales"),
    )
    # An empty catalogue still has a grand total in Spark; there is nothing to report.
    return totals.where("games > 0")


def plain_form(names: pd.Series) -> pd.Series:
    """Names without differences of case, width or outer blanks."""

    def plain(name: str) -> str:
        folded = unicodedata.normalize("NFKC", name).casefold()
        return unicodedata.normalize("NFKC", folded).strip(" ")

    return names.map(plain)


def merge_publisher_names(games: DataFrame) -> DataFrame:
    """Every spelling of a publisher with its main spelling and number of games.

    Spellings of one plain form are one publisher, named as in most of its rows,
    on a tie by the first spelling in code point order.  Rows are counted first,
    so only distinct spellings are compared.
    """
    spellings = games.where(F.col("publisher").isNotNull()).groupBy("publisher").agg(F.count(F.lit(1)).alias("games"))
    plain = spellings.withColumn("_plain", F.pandas_udf(plain_form, "string")("publisher"))
    usual = Window.partitionBy("_plain").orderBy(F.desc("games"), "publisher")
    return plain.select("publisher", F.first("publisher").over(usual).alias("main_name"), "games")
