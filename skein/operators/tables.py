"""Table basics: required fields, layout, views, and user code per row or partition."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _ship_by_value(*fns: Callable) -> None:
    """Pickle the packages defining ``fns`` by value, so executors need not install them."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])
    for fn in fns:
        package = (getattr(fn, "__module__", None) or "").split(".")[0]
        module = sys.modules.get(package)
        if module is not None and package not in ("builtins", "__main__"):
            cloudpickle.register_pickle_by_value(module)


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` for the actions run inside the block, then release it.

    Blocks that spill to disk under memory pressure; blocks on a lost executor
    are recomputed from the plan.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()


def required_ok(required: Iterable[str]) -> Column:
    """True when every required column is non-null (never null itself)."""
    ok = F.lit(True)
    for name in required:
        ok = ok & F.col(name).isNotNull()
    return ok


def with_declared_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast ``df`` to the declared column types, in the declared order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _placeholder(data_type: DataType) -> Column:
    """A non-null literal of ``data_type``."""
    if isinstance(data_type, NumericType):
        return F.lit(0).cast(data_type)
    if isinstance(data_type, StringType):
        return F.lit("")
    if isinstance(data_type, BooleanType):
        return F.lit(False)
    if isinstance(data_type, BinaryType):
        return F.lit(b"")
    if isinstance(data_type, (TimestampType, TimestampNTZType, DateType)):
        return F.lit(0).cast("timestamp").cast(data_type)
    raise TypeError(f"no placeholder for required field type {data_type.simpleString()}")


def split_required(df: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) rows for a schema whose non-nullable fields are required.

    Accepted rows have every required field set and carry the declared
    non-nullable schema: each required column is wrapped in a coalesce whose
    placeholder can never be taken, since the filter already removed nulls.
    Rejected rows are returned unchanged.  Empty or blank strings are values,
    not nulls.
    """
    typed = with_declared_schema(df, schema)
    ok = required_ok([f.name for f in schema.fields if not f.nullable])
    accepted = typed.where(ok).select(
        *[
            F.col(f.name) if f.nullable else F.coalesce(F.col(f.name), _placeholder(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )
    return accepted, typed.where(~ok)


def spread_rows(df: DataFrame, n: int) -> DataFrame:
    """Lay rows out over ``n`` partitions; 1 merges without a shuffle.

    Round-robin repartitioning balances the partitions; Spark sorts rows
    locally first, so a retried task sends the same rows to the same places.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    return df.coalesce(1) if n == 1 else df.repartition(n)


def quote_identifier(name: str) -> str:
    """``name`` as one quoted SQL identifier, backticks doubled."""
    return "`" + name.replace("`", "``") + "`"


def query_view(spark: SparkSession, df: DataFrame, view: str) -> DataFrame:
    """Register ``df`` as a session view named ``view`` and select all of it in SQL.

    The name is only ever used as a quoted identifier, never spliced into SQL
    text, so names such as 'first-case' work.
    """
    if not view:
        raise ValueError("view name must not be empty")
    quoted = quote_identifier(view)
    df.createOrReplaceTempView(quoted)
    return spark.sql(f"SELECT * FROM {quoted}")


def register_increment(spark: SparkSession, name: str) -> None:
    """Register a SQL function ``name(x BIGINT) -> x + 1``; null gives null.

    A SQL-bodied function is inlined by the analyzer, so it runs as generated
    JVM code with no Python worker; overflow raises under ANSI arithmetic.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {quote_identifier(name)}(x BIGINT) RETURNS BIGINT RETURN x + 1")


def map_rows(df: DataFrame, fn: Callable[[dict], Iterable[tuple]], schema: StructType | str) -> DataFrame:
    """Apply ``fn`` to every row; it yields zero, one or many output tuples.

    Rows reach Python in Arrow batches and leave as Arrow batches.  This is the
    path for opaque user code; expressible logic belongs in Column expressions.
    """
    _ship_by_value(fn)
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(out_schema)
    names = [f.name for f in out_schema.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [out for rec in batch.to_pylist() for out in fn(rec)]
            columns = list(zip(*rows)) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), type=arrow_schema.field(i).type) for i, c in enumerate(columns)],
                schema=arrow_schema,
            )

    return df.mapInArrow(run, out_schema)


def map_partitions(
    df: DataFrame,
    setup: Callable[[], object],
    fn: Callable[[object, pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Run ``setup`` once per partition and ``fn(resource, batch)`` on its batches.

    The resource (a connection, a compiled pattern, a model) is shared by all
    rows of the partition and closed afterwards if it has a ``close`` method.
    """
    _ship_by_value(setup, fn)
    out_schema = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        resource = setup()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            close = getattr(resource, "close", None)
            if callable(close):
                close()

    return df.mapInArrow(run, out_schema)
