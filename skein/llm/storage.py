"""Tables written between the steps of one run, and filters by row."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.functions.sizing import broadcast_if_small
from skein.session import scratch_path

ROWS_PER_BATCH = 10_000


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the session's shared checkpoint folder and read it back.

    Later uses read the same rows whatever happens to the executors, and none
    of them repeats the work that made the rows.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_buckets(blobs: DataFrame, buckets: int, work: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """``work`` applied to all rows of each bucket; the first column numbers the buckets from 0.

    Every bucket is one task, however few bytes its packed rows have.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if gathered := list(batches):
            yield from work(pa.Table.from_batches(gathered)).to_batches(max_chunksize=ROWS_PER_BATCH)

    return blobs.repartitionById(buckets, F.col(blobs.columns[0]).cast("int")).mapInArrow(whole, schema)


def without_rows(docs: DataFrame, gone: DataFrame, key: Column) -> DataFrame:
    """``docs`` except rows whose ``key`` is in ``gone``, a table of one column; null keys stay.

    The keys are broadcast only after their number was checked, so texts are
    shuffled only when there are too many for that.
    """
    return docs.join(broadcast_if_small(gone.toDF("_gone")), key == F.col("_gone"), "left_anti")
