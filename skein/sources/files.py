"""Text, CSV and Parquet files: export, read, copy and round trip.

Writers never coalesce the upstream plan into one task: when few output files
are wanted they repartition, so reading and parsing stay parallel and only the
final write is narrowed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# CSV options for a lossless round trip of typed rows: blanks are kept, a null
# is written as a NUL character, which text does not hold, so it differs from
# the empty string (written as "") and from any word; and
# timestamps keep microseconds and their zone.
LOSSLESS_CSV = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


# Most lines of one group written by a single task (one part file).
LINES_PER_PART = 1_000_000


def write_grouped_lines(
    lines: DataFrame,
    dest: str,
    group_col: str = "file_name",
    order_col: str = "line_no",
    value_col: str = "value",
    lines_per_part: int = LINES_PER_PART,
    slices: int | None = None,
) -> None:
    """Write each group's lines, in order, as one text file (a folder) under ``dest``.

    Lines are cut into chunks of ``lines_per_part`` consecutive line numbers
    and range-partitioned on (group, chunk) over ``slices`` tasks (default: the
    session's shuffle partitions).  Range partitioning never splits a chunk,
    so a group of ordinary size is written whole, as one part file; a group
    holding a large share of all lines becomes several ordered part files in
    its folder, written in parallel, whose names follow the line order.
    """
    n = slices or int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk = F.floor(F.col(order_col) / F.lit(lines_per_part)).cast("long")
    (
        lines.select(group_col, order_col, value_col)
        .withColumn("_chunk", chunk)
        .repartitionByRange(n, F.col(group_col), F.col("_chunk"))
        .sortWithinPartitions(group_col, order_col)
        .drop(order_col, "_chunk")
        .write.mode("errorifexists")
        .partitionBy(group_col)
        .text(dest)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every text file under ``path``, empty lines included.

    Directories are read recursively; the column is ``value``.
    """
    return spark.read.option("recursiveFileLookup", "true").text(path)


def copy_text(spark: SparkSession, source: str, dest: str) -> DataFrame:
    """Copy the lines of the text files under ``source`` to part files in ``dest``.

    Fails, writing nothing, when ``dest`` already exists.  Returns the copy read
    back.
    """
    read_lines(spark, source).write.mode("errorifexists").text(dest)
    return spark.read.text(dest)


def write_csv(df: DataFrame, dest: str, files: int | None = None, options: dict | None = None) -> None:
    """Write ``df`` as CSV with a header line, losslessly (see LOSSLESS_CSV)."""
    out = df.repartition(files) if files else df
    out.write.mode("errorifexists").options(**{**LOSSLESS_CSV, **(options or {})}).csv(dest)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    options: dict | None = None,
) -> DataFrame:
    """Read CSV files with a header line.

    Quoted values may span lines (a text value holding a line break), so each
    file is parsed whole by one task; exports written by ``write_csv`` are many
    part files, so the read stays parallel.  With a schema the data is read in
    one pass; without one, types are inferred, which costs an extra pass.
    """
    reader = spark.read.options(**{**LOSSLESS_CSV, "multiLine": "true", **(options or {})})
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def write_parquet(df: DataFrame, dest: str, files: int | None = 1) -> None:
    """Write ``df`` as Parquet into ``dest``, as ``files`` files when given."""
    out = df.repartition(files) if files else df
    out.write.mode("errorifexists").parquet(dest)


def write_snapshot(df: DataFrame, dest: str) -> None:
    """Save rows without loss (names, types, nulls, microseconds) as Parquet."""
    df.write.mode("errorifexists").parquet(dest)


def restore_snapshot(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Reload a snapshot under a caller-supplied schema.

    Parquet binds columns by name, so a supplied name missing from the snapshot
    would silently come back as nulls; that is refused here instead.
    """
    wanted = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    stored = {f.name for f in spark.read.parquet(path).schema.fields}
    missing = [f.name for f in wanted.fields if f.name not in stored]
    if missing:
        raise ValueError(f"snapshot at {path} has no column(s) {missing}; stored: {sorted(stored)}")
    return spark.read.schema(wanted).parquet(path)


def schema_rows(spark: SparkSession, df: DataFrame) -> DataFrame:
    """One row per top-level field: position, name, SQL type name, nullability."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), bool(f.nullable))
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "position int, name string, type string, nullable boolean")
