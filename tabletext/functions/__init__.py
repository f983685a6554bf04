"""Column expressions built from Spark's own functions (no Python UDFs)."""

from tabletext.functions.matches import match_result, match_year, normalize_key, opponent, plays_in, venue
from tabletext.functions.numbers import decimal_text_to_double, leading_int, numerically_below
from tabletext.functions.sampling import in_hash_sample, key_hash32
from tabletext.functions.text import STOP_WORDS, dehyphenated_tokens, is_stop_word, lower_full, space_tokens

__all__ = [
    "STOP_WORDS",
    "decimal_text_to_double",
    "dehyphenated_tokens",
    "in_hash_sample",
    "is_stop_word",
    "key_hash32",
    "leading_int",
    "lower_full",
    "match_result",
    "match_year",
    "normalize_key",
    "numerically_below",
    "opponent",
    "plays_in",
    "space_tokens",
    "venue",
]
