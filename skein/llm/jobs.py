"""The corpus operators applied to whole tables: f(spark, root) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skein.llm import (
    benchmarks, line_overlap, mixing, neighbours, quality, repeats, secrets, sharding, simhash, token_alignment, warc,
)
from skein.llm.storage import written
from skein.session import scratch_path
from skein.sources.tables import read_table

SHARDS = 8


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts, distance from the language and verdict of every document."""
    return quality.judge(read_table(spark, root, "documents"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every use of a document in the tempered mixture of sources, with its place in it."""
    mixed = mixing.mix(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "source", "epoch", "position", mixing.count_tokens(F.col("text")).alias("n_tokens"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard and slot of every document, with shards even in bytes, tokens and rows."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    dealt = sharding.assign_shards(docs, SHARDS).select(
        "doc_id",
        sharding.document_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
    )
    numbered = sharding.number_within(dealt, ["shard"], "doc_id", "slot")
    return numbered.select(*dealt.columns, "slot", F.lit(None).cast("int").alias("grown_shard"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to web archives and read back, with its length and digest."""
    path = scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, root, "pages"), path)
    responses = written(
        warc.read_pages(spark, path).select(
            "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest"
        ),
        "archived-responses",
    )
    revisits = warc.read_revisits(spark, path).join(
        responses.select(F.col("page_id").alias("refers_to"), "payload_digest", "payload_bytes").distinct(),
        ["refers_to", "payload_digest"],
        "left",
    )
    return responses.select("*", F.lit("response").alias("record_type"), F.lit(None).cast("long").alias("refers_to")).union(
        revisits.select("page_id", "payload_bytes", "payload_digest", F.lit("revisit"), "refers_to")
    )


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """The benchmark passages every document quotes, as counts and item ids."""
    docs, benchmark = read_table(spark, root, "documents"), read_table(spark, root, "benchmark")
    return benchmarks.contamination_report(docs, benchmark).drop("matches")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of earlier documents."""
    return repeats.remove_repeats(read_table(spark, root, "documents")).drop("kept")


def overlapping_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lines each document repeats in blocks from an earlier document."""
    return line_overlap.line_report(read_table(spark, root, "documents"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and places, scanned into a fresh ledger."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scanned = secrets.scan_versions(docs, scratch_path(spark, "secret-ledger"))

    def count(kind: str):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    base = F.filter("findings", lambda f: f["kind"].isin("assign", "access", "hex"))
    return scanned.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(secrets.spans_text(base), 256).alias("base_sha256"),
        secrets.spans_text(F.col("findings")).alias("spans"),
    )


def aligned_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary lie on every document.

    ``tokenizers`` is a folder with ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model``,
    by default the one that the environment variable TOKENIZER_DIR names.
    """
    files = []
    for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"):
        with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name), "rb") as file:
            files.append(file.read())
    aligned = token_alignment.align_tokens(read_table(spark, root, "documents"), *files, digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth embedding."""
    vectors = read_table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
