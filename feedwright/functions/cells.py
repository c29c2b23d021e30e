"""Cell-level text rules of the feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedwright.config import NULL_WORDS


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquote(c: str | Column) -> Column:
    """Unwrap a cell wrapped in double quotes and halve its doubled quotes.

    A cell that is not wrapped (no quote at both ends) is returned unchanged.
    """
    c = _col(c)
    wrapped = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    inner = F.substring(c, F.lit(2), F.length(c) - 2)
    return F.when(wrapped, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(c)


def null_word(c: str | Column, null_words: tuple[str, ...] = NULL_WORDS) -> Column:
    """NULL when the text is one of the null words (exact match), else the text."""
    c = _col(c)
    return F.when(~c.isin(*null_words), c)


def clean_cell(c: str | Column, null_words: tuple[str, ...] = NULL_WORDS) -> Column:
    """Unquote, then map null words to NULL. No trimming or case change."""
    return null_word(unquote(c), null_words)


# White-space characters removed around codes: space, tab, line feed, carriage
# return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"


def rtrim_spaces(c: str | Column) -> Column:
    """Remove trailing space characters only (tabs and other whitespace stay)."""
    return F.rtrim(_col(c))


def strip_whitespace(c: str | Column) -> Column:
    """Remove surrounding white space (spaces, tabs and the other ASCII white space)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))
