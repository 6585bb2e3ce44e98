"""Tokenising feed lines and reading numbers out of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A feed line is split on every run of characters other than ASCII letters,
# digits, the double quote, the dot and the hyphen, i.e. of [^a-zA-Z0-9".-].
# The class is written as the ranges of those separator characters: the same
# set, which Java's regex engine matches several times faster than the
# negated form.  Leading and trailing separators leave an empty first or last
# token (Spark's split keeps them).
FEED_SEPARATOR = r'[\x00-\x21\x23-\x2C/\x3A-\x40\x5B-\x60\x7B-\x{10FFFF}]+'

# A finite decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# An integer: optional minus sign followed by digits only.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def feed_tokens(line: Column | str) -> Column:
    """Array of the line's tokens, indexed from 0."""
    return F.split(F.col(line) if isinstance(line, str) else line, FEED_SEPARATOR, -1)


def unquote(token: Column) -> Column:
    """Drop the first and last character, whatever they are."""
    return token.substr(F.lit(2), F.length(token) - 2)


def decimal_or_null(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def integer_or_null(text: Column) -> Column:
    """The text as a bigint when it is an optional minus and digits, else null
    (also null when the number does not fit in 64 bits)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))
