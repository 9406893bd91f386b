"""Column expressions: tolerant parsing, label cleaning, similarity scores and derived figures."""

from tamis.functions.dates import parse_month_date
from tamis.functions.derive import (
    complement_ratio,
    delay_category,
    row_sum,
    safe_ratio,
    season,
)
from tamis.functions.numbers import parse_decimal
from tamis.functions.similarity import char_tokens, overlap_score, pair_score, sorted_words
from tamis.functions.text import (
    WHITESPACE_CLASS,
    clean_spelling,
    collapse_whitespace,
    is_valid_spelling,
    normalize_label,
    null_missing_words,
    strip_whitespace,
)

__all__ = [
    "WHITESPACE_CLASS", "char_tokens", "clean_spelling", "collapse_whitespace", "complement_ratio",
    "delay_category", "is_valid_spelling", "normalize_label", "null_missing_words", "overlap_score",
    "pair_score", "parse_decimal", "parse_month_date", "row_sum", "safe_ratio", "season",
    "sorted_words", "strip_whitespace",
]
