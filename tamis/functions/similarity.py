"""Order-free character-overlap score of two labels, as native array expressions.

score(a, b): sort each string's words and join them with one space (a2, b2); with t = len(a2) + len(b2),
the score is 100 when t = 0, else floor(200 * c / t) where c is the size of the multiset intersection
of the characters of a2 and b2, spaces included. Treating the k-th occurrence of a character as its own
token turns the multiset intersection into a plain set intersection, which Spark evaluates natively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamis.functions.text import WHITESPACE_CLASS

TOKEN_SEPARATOR = "\u0001"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sorted_words(c: Column | str) -> Column:
    """Words split on white space, sorted by code point, joined with one space."""
    words = F.filter(F.split(_col(c), f"{WHITESPACE_CLASS}+"), lambda w: F.length(w) > 0)
    return F.array_join(F.array_sort(words), " ")


def char_tokens(c: Column | str) -> Column:
    """Array of (character, occurrence number) tokens, unique within the string."""
    # The outer array binds the characters, so that they are split once and not again for each of them.
    return F.element_at(F.transform(
        F.array(F.regexp_extract_all(_col(c), F.lit("(?s)."), 0)),
        lambda chars: F.transform(
            chars,
            lambda ch, i: F.concat(
                ch,
                F.lit(TOKEN_SEPARATOR),
                F.size(F.filter(F.slice(chars, F.lit(1), i + 1), lambda x: x == ch)).cast("string"),
            ),
        ),
    ), 1)


def overlap_score(tokens_a: Column, tokens_b: Column) -> Column:
    """Score from two token arrays (see the module docstring)."""
    common = F.size(F.array_intersect(tokens_a, tokens_b))
    total = F.size(tokens_a) + F.size(tokens_b)
    return F.when(total == 0, F.lit(100)).otherwise(F.floor((common * 200) / total)).cast("int")


def pair_score(a: Column | str, b: Column | str) -> Column:
    """Score of two strings; symmetric, anagrams score 100."""
    return overlap_score(char_tokens(sorted_words(a)), char_tokens(sorted_words(b)))
