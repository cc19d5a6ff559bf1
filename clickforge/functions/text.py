"""Tokenising expressions with the splitting rules of the text jobs.

``split_tokens`` follows the classic ``String.split`` rule that the token
counts are defined by: every delimiter separates two tokens, leading and inner
empty tokens stay, trailing empty tokens are dropped, an empty line gives one
empty token and a line made only of delimiters gives none.  Spark's ``split``
keeps trailing empty tokens, so they are stripped first.

All expressions are built-in Column expressions and stay inside whole-stage
code generation.  A one-character delimiter avoids regular expressions
entirely: trailing delimiters go with ``rtrim`` and the split pattern is the
bare character, which the JVM splits without a regex engine.  Parsers refer
to these expressions several times per row, so their cost matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_REGEX_META = set(".$|()[]{}^?*+\\")


def _quoted(delimiter: str) -> str:
    """A regular expression matching the delimiter literally."""
    if len(delimiter) == 1:
        return "\\" + delimiter if delimiter in _REGEX_META else delimiter
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def strip_trailing(line: Column, delimiter: str) -> Column:
    """``line`` without the delimiters at its end."""
    if len(delimiter) == 1:
        return F.rtrim(line, F.lit(delimiter))
    return F.regexp_replace(line, f"(?:{_quoted(delimiter)})+$", "")


def split_tokens(line: Column | str, delimiter: str = " ") -> Column:
    """Tokens of ``line`` split on every occurrence of ``delimiter``."""
    line = F.col(line) if isinstance(line, str) else line
    stripped = strip_trailing(line, delimiter)
    return (F.when(line == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, _quoted(delimiter), -1)))


def code_points(line: Column | str) -> Column:
    """The Unicode code points of ``line`` as one-character strings.

    An empty line gives an empty array.
    """
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line == "", F.array().cast("array<string>")).otherwise(F.split(line, "", -1))


def is_blank(line: Column | str) -> Column:
    """True for an empty line or one made only of white space."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_like(line, F.lit(r"^\s*$"))


def is_digits(value: Column) -> Column:
    """True when the text is one or more ASCII digits (null is not)."""
    return F.coalesce((F.length(value) > 0) & (F.translate(value, "0123456789", "") == ""),
                      F.lit(False))
