"""From raw documents to balanced training shards.

Each stage takes (spark, docs, root) and returns the documents it keeps, with
the same columns; the last adds each document's shard and slot.  Null texts and
languages count as empty and unknown, null sources as one source, and rows without
a doc_id are told apart by their texts.  Other columns pass through whatever their
names; only ``shard`` and ``slot`` are replaced.  An empty table stays empty.
"""

from pyspark.sql import DataFrame, SparkSession

from skein.llm import benchmarks, mixing, quality, sharding, simhash
from skein.llm.storage import written
from skein.sources.tables import read_table

SHARDS = 8


def quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are too short, repetitive or far from their language."""
    return quality.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that quote a benchmark text."""
    return benchmarks.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats documents of scarce sources, at most twice each, so that weights get more even; none is dropped."""
    return mixing.repeat_documents(docs)


def shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Deals the documents to shards even in bytes, tokens and rows."""
    return sharding.shard_documents(docs, SHARDS)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("source mixing", source_mixing),
    ("shards", shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root``, writing each stage's result."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
