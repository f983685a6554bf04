"""Reading numbers stored as text.

Inputs keep every field as text.  A field counts as a number only when,
after surrounding white space is removed, it is an optional sign, digits and
an optional fraction; anything else (``n/a``, empty, NULL, ``1e3``, ``12f``)
reads as NULL instead of failing the job.  Spark's own cast is more lenient
than that, so the text is checked against the pattern first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_TEXT = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"
INTEGER_PREFIX = r"^[+-]?[0-9]+$"


def decimal_text_to_double(text: Column | str) -> Column:
    """The number in ``text`` as a double, or NULL if it is not a decimal number."""
    c = F.col(text) if isinstance(text, str) else text
    digits = F.regexp_extract(c, DECIMAL_TEXT, 1)
    return F.when(c.rlike(DECIMAL_TEXT), digits.cast("double"))


def numerically_below(text: Column | str, bound: float) -> Column:
    """True when ``text`` reads as a decimal number below ``bound``; NULL and non-numbers are false."""
    return F.coalesce(decimal_text_to_double(text) < F.lit(float(bound)), F.lit(False))


def leading_int(text: Column | str) -> Column:
    """The text before the first space read as a 32-bit integer, else NULL.

    ``45 runs`` gives 45, ``-`` and ``Runs`` give NULL, and a value that
    overflows an int gives NULL.
    """
    c = F.col(text) if isinstance(text, str) else text
    head = F.substring_index(c, " ", 1)
    return F.when(head.rlike(INTEGER_PREFIX), head.try_cast("int"))
