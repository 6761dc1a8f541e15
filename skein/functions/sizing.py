"""Size checks for the small side of a join or a literal lookup list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import scratch_path

# Largest lookup list inlined into an expression (Catalyst turns a long IN list
# into a hash-set lookup).  Larger lists are joined instead.
MAX_INLINE_VALUES = 10_000

# Largest row count handed to a broadcast hash join without a shuffle.  The
# frames checked this way are narrow (a few key and offset columns), so the
# bound keeps a broadcast to tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_values(df: DataFrame, column: str, limit: int | None = None) -> list | None:
    """The distinct non-null values of ``column`` if there are at most ``limit``.

    Returns None when the column holds more, so the caller can fall back to a
    join.  At most ``limit + 1`` values (default MAX_INLINE_VALUES) ever reach
    the driver.
    """
    limit = MAX_INLINE_VALUES if limit is None else limit
    rows = (
        df.select(F.col(column).alias("v"))
        .where(F.col("v").isNotNull())
        .distinct()
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        return None
    return [r["v"] for r in rows]


def broadcast_written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as a table, then marked for broadcast if it is small.

    For a computed frame: both the size check and the join read the table, so
    the work behind it runs once.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return broadcast_if_small(df.sparkSession.read.schema(df.schema).parquet(path))


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it has at most ``limit`` rows.

    Above the bound the frame is returned unmarked and the planner picks a
    shuffle join (adaptive execution may still broadcast it at run time).
    """
    limit = MAX_BROADCAST_ROWS if limit is None else limit
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df
