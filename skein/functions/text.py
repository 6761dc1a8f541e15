"""Column expressions for line and token handling.

Everything here is a plain Catalyst expression, so it runs inside whole-stage
generated code with no Python worker involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token delimiters of the word job: a double hyphen, the space U+0020, and each
# of the single characters = < > " ' . / ? ! { } $ , | :
# The alternation lists "--" first, so it is taken before any single character.
# Tab, ';', a single '-', brackets, backslash and non-breaking space are not
# delimiters.
TOKEN_DELIMITERS = r"(?:--|[ =<>\"'./?!{}$,|:])"

# A strict signed integer: optional sign, ASCII digits only, nothing else.
# \A and \z anchor at the true ends, unlike ^ and $ which accept a final
# line terminator.
STRICT_INTEGER = r"\A[+-]?[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(line: str | Column, pattern: str = TOKEN_DELIMITERS) -> Column:
    """Array of the non-empty tokens of ``line`` split at ``pattern``.

    Case and every non-delimiter character are kept.  An empty line gives an
    empty array.
    """
    parts = F.split(_col(line), pattern, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def trim_trailing_commas(line: str | Column) -> Column:
    """The line without its trailing commas (the trailing empty fields)."""
    return F.regexp_replace(_col(line), r",+\z", "")


def split_fields(line: str | Column) -> Column:
    """Fields of a comma-separated line, quote-blind.

    Splits at every comma, keeps inner empty fields and drops trailing empty
    ones.  A line that is empty or holds only commas gives an empty array.
    """
    trimmed = trim_trailing_commas(line)
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, ",", -1)
    )


def strict_int(text: str | Column) -> Column:
    """Parse a signed 32-bit integer written as an optional sign and digits.

    Blanks, decimal points and out-of-range values give null.  Spark's own
    cast would accept surrounding blanks, hence the pattern guard.
    """
    c = _col(text)
    return F.when(c.rlike(STRICT_INTEGER), c.try_cast("int"))


def first_char(text: str | Column) -> Column:
    """The first Unicode code point of a string, or '' for the empty string.

    Spark strings index by code point, so a character outside the basic plane
    is never cut in half.
    """
    return F.substring(_col(text), 1, 1)


# The only letters whose lower case depends on the JVM's default locale in
# Java's String.toLowerCase (Turkish, Azeri and Lithuanian rules), and their
# lower case in every other locale.  Capital I with dot above maps to plain i,
# its simple (single code point) lower case.
LOCALE_SENSITIVE_UPPER = "IJĮÌÍĨİ"
LOCALE_NEUTRAL_LOWER = "ijįìíĩi"


def lowercase(text: str | Column) -> Column:
    """Unicode lower case that does not depend on the executors' default locale.

    Spark's ``lower`` follows the JVM default locale, so a Turkish locale turns
    'I' into a dotless 'ı'.  The locale-sensitive capitals are translated first,
    which leaves ``lower`` nothing locale-dependent to do.
    """
    return F.lower(F.translate(_col(text), LOCALE_SENSITIVE_UPPER, LOCALE_NEUTRAL_LOWER))


def utf8_text(raw: str | Column) -> Column:
    """Bytes read as UTF-8 text; null stays null."""
    return _col(raw).cast("string")


def utf8_bytes(text: str | Column) -> Column:
    """UTF-8 bytes of a string; null stays null."""
    return F.encode(_col(text), "UTF-8")
