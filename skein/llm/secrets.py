"""Scanning every version of every file for secrets, each content and rule only once.

Texts are addressed by their SHA-256.  A ledger remembers which contents were
scanned with which version of which rule; a run scans only what is missing
there and then joins the findings back to all paths that ever held the content.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.llm.storage import written
from skein.session import path_exists


class Rule(NamedTuple):
    kind: str
    version: int
    pattern: str
    group: int  # the group whose length counts
    least: int  # characters that group must have


# A private key up to its END line or, where that is missing, to the end of its base64 text.
KEY_BLOCK = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----|(?:\s*+[A-Za-z0-9+/]{16,}+=*+)*+(?:\s*+[A-Za-z0-9+/]++=++)?)"
)
RULES = [
    Rule("assign", 1, r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
    Rule("key_block", 2, KEY_BLOCK, 0, 1),
]
# The ledger names the rule of each finding with its version; a scan returns those of its own rules.
LEDGER = "blob_id string, rules array<string>, findings array<struct<start:bigint,end:bigint,rule:string>>"
FINDINGS = "array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def _name(rule: Rule) -> str:
    return f"{rule.kind}@{rule.version}"


def find_secrets(blobs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """(blob_id, findings) of blobs (blob_id, text, rules) that have any, by their listed rules.

    A match's place follows from the lengths of the pieces between matches, so
    offsets count code points and matches never overlap within a rule.
    """
    found = None
    for rule in rules:
        pattern = F.lit(rule.pattern)
        hits = (
            blobs.where(F.array_contains("rules", _name(rule)) & F.col("text").rlike(rule.pattern))
            .select(
                "blob_id",
                F.posexplode(
                    F.arrays_zip(
                        F.split("text", rule.pattern, -1).alias("between"),
                        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"),
                    )
                ).alias("i", "hit"),
            )
            .select("blob_id", "i", "hit.*")
        )
        sofar = Window.partitionBy("blob_id").orderBy("i")
        end = F.sum(F.length("between") + F.coalesce(F.length("match"), F.lit(0))).over(sofar)
        spans = (
            hits.withColumn("end", end)
            .where(F.length("value") >= rule.least)
            .select("blob_id", F.struct((F.col("end") - F.length("match")).alias("start"), "end",
                                        F.lit(_name(rule)).alias("rule")).alias("finding"))
        )
        found = spans if found is None else found.union(spans)
    return found.groupBy("blob_id").agg(F.collect_list("finding").alias("findings"))


def update_ledger(versions: DataFrame, ledger: str, rules: list[Rule] = RULES) -> None:
    """Scan what the ledger lacks of ``versions`` (blob_id, text) and append it there.

    An append is one atomic write, so a failed run leaves the ledger as it was.
    """
    spark = versions.sparkSession
    wanted = F.array(*[F.lit(_name(r)) for r in rules])
    blobs = versions.groupBy("blob_id").agg(F.first("text").alias("text"))
    if path_exists(spark, ledger):
        known = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob_id")
        known = known.agg(F.flatten(F.collect_set("rules")).alias("known"))
        blobs = blobs.join(known, "blob_id", "left").withColumn(
            "rules", F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>")))
        )
    else:
        blobs = blobs.withColumn("rules", wanted)
    todo = blobs.where(F.size("rules") > 0)
    # Suspicious texts are few; the others only need to be remembered as scanned.
    any_rule = "|".join(f"(?:{r.pattern})" for r in rules)
    held = todo.select("blob_id", "rules", F.when(F.col("text").rlike(any_rule), F.col("text")).alias("text"))
    held = written(held, "unseen-blobs")
    found = find_secrets(held.where("text is not null"), rules)
    held.drop("text").join(found, "blob_id", "left").select(
        "blob_id", "rules", F.coalesce("findings", F.array()).alias("findings")
    ).write.mode("append").parquet(ledger)


def scan_versions(files: DataFrame, ledger: str, rules: list[Rule] = RULES) -> DataFrame:
    """``files`` (any columns, with ``text``) without the text, plus blob_id and ``findings``.

    ``findings`` is sorted by start, then by the rules' order; it is empty for a
    clean text.  Findings of rules or versions not in ``rules`` stay in the ledger
    but are left out.  A null text is empty.  Repeated rows each get the findings.
    """
    spark = files.sparkSession
    versions = files.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("blob_id", F.sha2("text", 256))
    update_ledger(versions.select("blob_id", "text"), ledger, rules)
    rank = F.array_position(F.array(*[F.lit(_name(r)) for r in rules]), F.col("found.rule")).cast("int")
    kind = F.substring_index("found.rule", "@", 1)
    hits = (
        spark.read.schema(LEDGER).parquet(ledger)
        .select(F.col("blob_id").alias("_blob"), F.explode("findings").alias("found"))
        .where(rank > 0)
        .select("_blob", F.struct("found.start", rank.alias("rank"), kind.alias("kind"), "found.end").alias("finding"))
        .groupBy("_blob")
        .agg(F.sort_array(F.collect_set("finding")).alias("findings"))
    )
    joined = versions.drop("text", "findings").join(hits, F.col("blob_id") == F.col("_blob"), "left").drop("_blob")
    return joined.withColumn("findings", F.coalesce("findings", F.array().cast(FINDINGS)))


def spans_text(findings: Column) -> Column:
    """Findings as kind:start:end, comma-joined."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
