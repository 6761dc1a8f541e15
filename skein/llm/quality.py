"""Quality rules for documents: counts of words and repeats, and divergence from the language.

A document is compared with its language as a whole: the shares of character
classes and of common words in the document against the same shares over every
document of that language, by Jensen-Shannon distance.  Without a common language
of its own it is compared with the nearest one.  Shouted text, tables of symbols
or number dumps lie far from ordinary prose.  Short documents have too
few words for stable shares, so they are not judged by distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skein.llm.storage import without_rows, written

WHITESPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"

# Frequent function words of English, French, German and Spanish.
COMMON_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was",
    "le", "la", "les", "des", "et", "un", "une", "que", "dans", "pour",
    "der", "die", "und", "den", "das", "von", "zu", "mit", "ist", "nicht",
    "el", "los", "las", "del", "y", "se", "por", "con", "para", "de",
]

N_CLASSES = 7
MIN_WORDS = 50
MIN_WORDS_FOR_DISTANCE = 100
MAX_CLASS_DISTANCE = 0.2
MAX_WORD_DISTANCE = 0.27
# A language needs this share of all words to serve as a reference, which also
# bounds the reference table to a thousand rows.
MIN_LANGUAGE_SHARE = 0.001


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than blank, tab and line breaks."""
    return F.array_remove(F.split(text, WHITESPACE + "+"), "")


def with_repeated_window_words(docs: DataFrame, words: str, out: str) -> DataFrame:
    """Adds ``out``: words inside three-word windows found at least twice in the same text.

    The windows are sorted by hash, so equal ones lie side by side.  Every step
    is a column of its own: an expression inside a lambda would be computed
    anew for each element.
    """
    all_words = F.col(words)
    window = F.transform(
        all_words,
        lambda w, i: F.struct(F.xxhash64(w, F.get(all_words, i + 1), F.get(all_words, i + 2)).alias("h"), i.alias("i")),
    )
    ordered = F.col("_ordered")
    repeated = F.filter(
        ordered,
        lambda x, i: (F.get(ordered, i - 1)["h"] == x["h"]) | (F.get(ordered, i + 1)["h"] == x["h"]),
    )
    covered = F.flatten(F.transform("_repeated", lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))
    return (
        docs.withColumn("_ordered", F.sort_array(F.slice(window, 1, F.greatest(F.size(words) - 2, F.lit(0)))))
        .withColumn("_repeated", repeated)
        .withColumn(out, F.size(F.array_distinct(covered)).cast("long"))
        .drop("_ordered", "_repeated")
    )


def _sum(counts: str | Column) -> Column:
    return F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with its word, symbol, line and repeat counts and two histograms.

    ``class_counts`` has capitals, other letters, digits, blanks, full stops and
    commas, other ASCII punctuation, and the rest; ``common_counts`` has each
    common word and then all other words.  Both are arrays of longs.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # Letters and blanks go in one pass; the few characters left are cheap to tell apart.
    docs = (
        docs.withColumn("_text", text)
        .withColumn("_words", words_of(F.col("_text")))
        .withColumn("_found", F.filter("_words", lambda w: w.isin(COMMON_WORDS)))
        .withColumn("_marks", F.regexp_replace("_text", r"[\p{L}\x20\x09-\x0D]+", ""))
        .withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", F.regexp_count("_marks", F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_capitals", F.length(F.regexp_replace("_text", r"\P{Lu}+", "")))
        .withColumn("_digits", F.regexp_count("_marks", F.lit(r"\p{Nd}")))
        .withColumn("_stops", F.regexp_count("_marks", F.lit(r"[.,]")))
        .withColumn("_punctuation", F.regexp_count("_marks", F.lit(r"[\p{Punct}&&[^.,]]")))
    )
    letters = F.col("word_chars") - F.length("_marks")
    classes = [
        F.col("_capitals"),
        letters - F.col("_capitals"),
        F.col("_digits"),
        F.length("_text") - F.col("word_chars"),
        F.col("_stops"),
        F.col("_punctuation"),
        F.length("_marks") - F.col("_digits") - F.col("_stops") - F.col("_punctuation"),
    ]
    common = [F.size("_found") - F.size(F.array_remove("_found", w)) for w in COMMON_WORDS]
    docs = docs.withColumn("class_counts", F.array(*[c.cast("long") for c in classes])).withColumn(
        "common_counts", F.array(*[c.cast("long") for c in common], F.col("n_words") - F.size("_found"))
    )
    return with_repeated_window_words(docs, "_words", "n_repeat_words").drop(
        "_text", "_words", "_found", "_marks", "_lines", "_capitals", "_digits", "_stops", "_punctuation"
    )


def language_references(measured: DataFrame) -> DataFrame:
    """(_lang, _class_ref, _word_ref): shares over all documents of each common language."""
    sizes = {"class_counts": N_CLASSES, "common_counts": len(COMMON_WORDS) + 1}
    sums = (
        measured.groupBy(F.col("lang").alias("_lang"))
        .agg(*[F.sum(F.get(name, F.lit(i))).alias(f"{name}{i}") for name, n in sizes.items() for i in range(n)])
        .select("_lang", *[F.array(*[f"{name}{i}" for i in range(n)]).alias(name) for name, n in sizes.items()])
        .select("*", _sum("class_counts").alias("_chars"), _sum("common_counts").alias("_n"))
    )
    least = sums.agg(F.sum("_n") * MIN_LANGUAGE_SHARE).scalar()
    return sums.where((F.col("_n") >= least) & F.col("_lang").isNotNull()).select(
        "_lang", _shares("class_counts", "_chars").alias("_class_ref"), _shares("common_counts", "_n").alias("_word_ref")
    )


def _shares(counts: str, total: str) -> Column:
    return F.transform(counts, lambda c: c / F.greatest(F.col(total), F.lit(1)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (0 to 1) of two arrays of shares."""

    def term(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(F.lit(0.0))

    parts = F.zip_with(p, q, lambda a, b: (term(a, b) + term(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, lang, its counts, distances and the verdict ``kept``.

    The counts are n_words, word_chars, n_symbols, n_dup_lines and
    n_repeat_words (long); ``base_failed`` tells whether they alone reject the
    document.  A null text counts as empty and fails.  Documents whose language
    is null or too rare for a reference get the distances from the nearest
    reference.  Common words of a rare language are not those of its neighbours,
    so such a document is judged by character classes only.  Documents under
    MIN_WORDS_FOR_DISTANCE words are judged by the counts alone.  Texts are read
    once; both the references and the verdicts come from the written counts.
    """
    measured = written(measure(docs.select("doc_id", "lang", "text")).drop("text"), "document-counts")
    references = written(language_references(measured), "language-references")
    ref = F.struct("_class_ref", "_word_ref")
    own = references.select("_lang", F.array(ref).alias("_own"))
    every = references.agg(F.collect_list(ref)).scalar()
    classes, words = F.col("_classes"), F.col("_common")
    words_comparable = F.col("_own").isNotNull() | F.col("lang").isNull()

    def distances(ref: Column) -> Column:
        return F.struct(
            jensen_shannon(classes, ref["_class_ref"]).alias("class_distance"),
            jensen_shannon(words, ref["_word_ref"]).alias("word_distance"),
        )

    def with_excess(d: Column) -> Column:
        excess = F.greatest(d["class_distance"] / MAX_CLASS_DISTANCE, F.when(words_comparable, d["word_distance"] / MAX_WORD_DISTANCE))
        return F.struct(excess.alias("excess"), d["class_distance"].alias("class_distance"), d["word_distance"].alias("word_distance"))

    judged = (
        measured.join(F.broadcast(own), F.col("lang") == F.col("_lang"), "left")
        .withColumn("_chars", _sum("class_counts"))
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .withColumn("_classes", _shares("class_counts", "_chars"))
        .withColumn("_common", _shares("common_counts", "n_words"))
        .withColumn("_refs", F.coalesce("_own", every))
        .withColumn("_distances", F.transform("_refs", distances))
        .withColumn("_nearest", F.array_min(F.transform("_distances", with_excess)))
        .withColumn("class_distance", F.col("_nearest.class_distance"))
        .withColumn("word_distance", F.col("_nearest.word_distance"))
    )
    far = (F.col("n_words") >= MIN_WORDS_FOR_DISTANCE) & (
        (F.col("class_distance") > MAX_CLASS_DISTANCE) | (words_comparable & (F.col("word_distance") > MAX_WORD_DISTANCE))
    )
    return judged.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))).drop(
        "class_counts", "common_counts", "_chars", "_lang", "_own", "_classes", "_common", "_refs", "_distances", "_nearest"
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with all their columns.

    Each row is judged by its own text and language, whether or not its doc_id
    is null or repeated.
    """
    row = F.xxhash64("doc_id", "lang", "text")
    judged = judge(docs.select(row.alias("doc_id"), "lang", "text"))
    return without_rows(docs, written(judged.where("not kept").select("doc_id"), "rejected"), row)
