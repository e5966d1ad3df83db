"""Column functions for numbers and id lists that the feeds send as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, no exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
# A base-10 integer token.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_decimal_text(col: Column) -> Column:
    """True when the text, with white space trimmed, is a decimal number; false for null."""
    return F.coalesce(strip_space(col).rlike(DECIMAL_PATTERN), F.lit(False))


def decimal_or_null(col: Column) -> Column:
    """The text read as a double; empty, null, 'n/a' or other unparsable text gives null."""
    trimmed = strip_space(col)
    return F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))


def id_tokens(col: Column) -> Column:
    """Split id text on runs of white space, ignoring leading and trailing white space."""
    trimmed = strip_space(col)
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"\s+"))


def tokens_as_ids(tokens: Column) -> Column:
    """The tokens as BIGINT when every one is a base-10 integer, else null."""
    all_ints = F.forall(tokens, lambda t: t.rlike(INTEGER_PATTERN))
    return F.when(all_ints, F.transform(tokens, lambda t: t.try_cast("bigint")))
