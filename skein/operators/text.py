"""Text lines: tokens, stop words, counters, case folding and line filters.

The token path is narrow (no shuffle): split, explode and a stop-word test.
The stop-word list is inlined as a hash-set lookup when its distinct size is
within a checked bound, and joined otherwise.  Counters are aggregates, not
accumulators, so a retried task cannot count twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.functions.sizing import bounded_values
from skein.functions.text import TOKEN_DELIMITERS, first_char, lowercase, split_tokens


def tokenize(lines: DataFrame, value_col: str = "value", pattern: str = TOKEN_DELIMITERS) -> DataFrame:
    """One row per non-empty token of every line, case and repeats kept."""
    return lines.select(F.explode(split_tokens(F.col(value_col), pattern)).alias("word"))


def remove_words(tokens: DataFrame, stop_words: DataFrame, word_col: str = "word", stop_col: str = "word") -> DataFrame:
    """Drop tokens equal, exactly and case-sensitively, to a stop word."""
    values = bounded_values(stop_words, stop_col)
    if values is not None:
        return tokens.where(~F.col(word_col).isin(values)) if values else tokens
    lookup = stop_words.select(F.col(stop_col).alias(word_col)).where(F.col(word_col).isNotNull()).distinct()
    return tokens.join(lookup, on=word_col, how="left_anti")


def extract_words(
    lines: DataFrame,
    stop_words: DataFrame,
    value_col: str = "value",
    pattern: str = TOKEN_DELIMITERS,
    stop_col: str = "word",
) -> DataFrame:
    """The word job: skip empty lines, tokenise, drop stop words; one row per token."""
    non_empty = lines.where(F.col(value_col) != F.lit(""))
    return remove_words(tokenize(non_empty, value_col, pattern), stop_words, stop_col=stop_col)


def text_counters(
    lines: DataFrame,
    stop_words: DataFrame,
    value_col: str = "value",
    pattern: str = TOKEN_DELIMITERS,
    stop_col: str = "word",
) -> DataFrame:
    """One row: lines, empty lines, tokens before removal, tokens removed.

    A single narrow pass with a partial aggregate: token counts come from the
    sizes of per-line token arrays, so nothing is exploded.
    """
    value = F.col(value_col)
    values = bounded_values(stop_words, stop_col)
    if values is not None:
        # Split each line once; both token counters read the same array.
        per_line = lines.select(
            (value == F.lit("")).alias("empty"),
            split_tokens(value, pattern).alias("tokens"),
        )
        tokens = F.col("tokens")
        removed = F.size(F.filter(tokens, lambda t: t.isin(values))) if values else F.lit(0)
        return per_line.agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("empty")).alias("empty_lines"),
            F.coalesce(F.sum(F.size(tokens)), F.lit(0)).cast("bigint").alias("tokens"),
            F.coalesce(F.sum(removed), F.lit(0)).cast("bigint").alias("removed"),
        )
    # Large stop list: one row per token (or one null row for a line without
    # tokens), joined to the list; the first row of each line counts the line.
    lookup = stop_words.select(F.col(stop_col).alias("word")).where(F.col("word").isNotNull()).distinct()
    exploded = lines.select(
        (value == F.lit("")).alias("empty"),
        F.posexplode_outer(split_tokens(value, pattern)).alias("pos", "word"),
    )
    marked = exploded.join(lookup.withColumn("stop", F.lit(True)), on="word", how="left")
    first = F.col("pos").isNull() | (F.col("pos") == F.lit(0))
    return marked.agg(
        F.count_if(first).alias("lines"),
        F.count_if(first & F.col("empty")).alias("empty_lines"),
        F.count("word").alias("tokens"),
        F.count("stop").alias("removed"),
    )


def word_frequencies(words: DataFrame, word_col: str = "word") -> DataFrame:
    """Occurrences per distinct word, compared exactly."""
    return words.groupBy(F.col(word_col).alias("word")).agg(F.count(F.lit(1)).alias("count"))


def lowercase_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Each line lower-cased by Unicode rules, independent of locale."""
    return lines.select(lowercase(value_col).alias("value"))


def lines_by_initial(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines per first code point; the empty line has initial ''."""
    return lines.groupBy(first_char(F.col(value_col)).alias("initial")).agg(
        F.count(F.lit(1)).alias("lines")
    )


def filter_prefix(lines: DataFrame, prefix: str = "Hello", value_col: str = "value") -> DataFrame:
    """Lines starting with the literal ``prefix``, case-sensitively."""
    return lines.where(F.col(value_col).startswith(F.lit(prefix))).select(F.col(value_col).alias("value"))


def filter_non_empty(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines of at least one character; blank lines survive."""
    return lines.where(F.length(F.col(value_col)) > 0).select(F.col(value_col).alias("value"))


def distinct_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Distinct lines, compared exactly (map-side de-duplication, then one shuffle)."""
    return lines.select(F.col(value_col).alias("value")).distinct()
