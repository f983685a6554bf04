"""Tokenizer column expressions.

Both tokenizers follow the JVM's ``String.split`` rules, which the corpus
statistics are defined by:

* the line is lower-cased with full Unicode case mapping (``İ`` becomes ``i``
  plus a combining dot, a word-final ``Σ`` becomes ``ς``);
* an empty line gives one empty token;
* otherwise trailing separators are dropped; if nothing is left the line
  gives no tokens, else it is split at every single separator, keeping
  leading and inner empty tokens.

Everything is a built-in Spark expression, so tokenizing stays inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words removed before counting words: exact, lower-case tokens.
STOP_WORDS = ("the", "is", "are", "a", "an")

# Separator characters, and the pattern matching one of them: a single space,
# or for the dehyphenated tokenizer a comma or a space.
SPACE_SEPARATOR = (" ", " ")
COMMA_OR_SPACE_SEPARATOR = (", ", "[, ]")


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_full(line: Column | str) -> Column:
    """Lower-case with full Unicode case mapping (the JVM's ``toLowerCase``)."""
    return F.lower(_as_col(line))


def split_tokens(text: Column, separator: tuple[str, str]) -> Column:
    """Split already-normalized ``text`` with the JVM's empty-token rules.

    ``separator`` gives the separator characters and a regular expression
    matching one of them.  Only those characters are stripped from the end,
    so a carriage return at the end of a line stays part of the last token.
    """
    chars, pattern = separator
    stripped = F.rtrim(text, F.lit(chars))
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def space_tokens(line: Column | str) -> Column:
    """Tokens of a line split at single spaces after lower-casing."""
    return split_tokens(lower_full(line), SPACE_SEPARATOR)


def dehyphenated_tokens(line: Column | str) -> Column:
    """Tokens after lower-casing, deleting every ``-`` and splitting at commas and spaces."""
    text = F.replace(lower_full(line), F.lit("-"), F.lit(""))
    return split_tokens(text, COMMA_OR_SPACE_SEPARATOR)


def is_stop_word(token: Column | str, stop_words: tuple[str, ...] = STOP_WORDS) -> Column:
    """True for tokens exactly equal to a stop word; punctuation makes a token differ."""
    return _as_col(token).isin(list(stop_words))


def code_point_length(text: Column | str) -> Column:
    """Number of Unicode code points (Spark's ``length`` counts characters)."""
    return F.length(_as_col(text)).cast("int")
