"""Text expressions: missing-value words, white space, label normalisation, station spelling cleanup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class of the characters Python's str.isspace() treats as white space, so that trimming and
# collapsing behave like str.strip() / re.sub(r"\s+", ...) rather than Spark's space-only trim.
WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"

# Missing-value words of the export reader: a field equal to one of them (exactly, case-sensitively)
# is read as null. These are the default NA strings of the pandas CSV reader.
MISSING_VALUE_WORDS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Station spelling cleanup: characters confused in hand-entered data and their replacement
# ("1"->"I", "3"->"E", "4"->"A", "5"->"S", "8"->"B", "@"->"A"), characters deleted outright
# (apostrophe, backtick, hyphen), abbreviations expanded, and placeholder spellings that are not names.
CONFUSABLE_FROM = "13458@"
CONFUSABLE_TO = "IEASBA"
DELETED_CHARACTERS = "'`-"
ABBREVIATIONS = {"ST ": "SAINT "}
INVALID_SPELLINGS = ["", "0", "NAN", "NONE", "NULL", "N/A", "NA"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_missing_words(c: Column | str, words: list[str] | None = None) -> Column:
    """The value, or null when it equals one of the missing-value words."""
    c = _col(c)
    return F.when(~c.isin(words if words is not None else MISSING_VALUE_WORDS), c)


# The same white space as a plain set of characters, for trimming with btrim.
WHITESPACE_CHARACTERS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def strip_whitespace(c: Column | str) -> Column:
    """Remove Unicode white space at both ends (as Python's str.strip)."""
    return F.call_function("btrim", _col(c), F.lit(WHITESPACE_CHARACTERS))


def collapse_whitespace(c: Column | str) -> Column:
    """Replace each run of white space by a single space."""
    return F.regexp_replace(_col(c), f"{WHITESPACE_CLASS}+", " ")


def normalize_label(c: Column | str) -> Column:
    """Trim Unicode white space and upper-case; inner spaces and accents are kept."""
    return F.upper(strip_whitespace(c))


def clean_spelling(c: Column | str) -> Column:
    """Reduce a station value to its cleaned spelling.

    Trim and upper-case, replace confusable characters, delete apostrophes, backticks and hyphens,
    collapse white space, trim again, then expand abbreviations by plain substring replacement
    (no word boundary: 'BREST GARE' becomes 'BRESAINT GARE').
    """
    s = F.translate(normalize_label(c), CONFUSABLE_FROM + DELETED_CHARACTERS, CONFUSABLE_TO)
    s = strip_whitespace(collapse_whitespace(s))
    for short, full in ABBREVIATIONS.items():
        s = F.replace(s, F.lit(short), F.lit(full))
    return s


def is_valid_spelling(cleaned: Column | str) -> Column:
    """False for placeholder spellings such as '', '0' or 'NAN'; null for null input."""
    return ~_col(cleaned).isin(INVALID_SPELLINGS)
