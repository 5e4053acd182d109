"""Text column helpers: hashtags, tokens, case folding and punctuation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A hashtag starts at the start of the text or right after an ASCII white-space character
# (space, tab, LF, VT, FF, CR) and is one or more '#' followed by the longest run of ASCII
# letters, digits, '-' or '_'. Group 1 is the tag itself.
HASHTAG_PATTERN = r"(?:^|[ \t\n\x0B\f\r])(#+[A-Za-z0-9_-]+)"

UPPER_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER_ASCII = "abcdefghijklmnopqrstuvwxyz"

# Characters removed by ``normalize_word(strip_punctuation=True)``: , . ! ? ; and the double quote.
PUNCTUATION = ',.!?;"'


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only; every other character is kept as is."""
    return F.translate(_col(c), UPPER_ASCII, LOWER_ASCII)


def extract_hashtags(text) -> Column:
    """Hashtags of ``text`` in order, ASCII lower-cased, their '#'s kept; [] for null text."""
    tags = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(HASHTAG_PATTERN), 1)
    return F.transform(tags, ascii_lower)


def hashtag_words(text) -> Column:
    """``extract_hashtags`` with every '#' removed: '##MtGox' gives 'mtgox'."""
    return F.transform(extract_hashtags(text), lambda t: F.replace(t, F.lit("#"), F.lit("")))


def tokenize(text, keep_empty: bool = False) -> Column:
    """Split at the space character only; tabs, CR and LF stay inside tokens.

    Empty tokens are dropped unless ``keep_empty``; then the result matches a split that keeps
    leading and inner empty tokens but drops trailing ones (all-space text gives none).
    """
    t = F.coalesce(_col(text), F.lit(""))
    if keep_empty:
        trimmed = F.regexp_replace(t, " +$", "")
        return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, " "))
    return F.filter(F.split(t, " "), lambda x: x != "")


def split_list_field(c) -> Column:
    """A space-separated list field: null for null or the literal 'N/A', else its non-empty pieces."""
    c = _col(c)
    return F.when(c.isNull() | (c == "N/A"), F.lit(None).cast("array<string>")).otherwise(
        F.filter(F.split(c, " "), lambda x: x != ""))


def normalize_word(word, strip_punctuation: bool = False) -> Column:
    """Unicode lower case; optionally remove the characters , . ! ? ; and \"."""
    w = F.lower(_col(word))
    if strip_punctuation:
        w = F.translate(w, PUNCTUATION, "")
    return w


def strip_ws(c) -> Column:
    """Trim surrounding ASCII white space (space, tab, LF, VT, FF, CR)."""
    return F.regexp_replace(_col(c), r"^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$", "")


def nth_field(line, n: int = 4) -> Column:
    """Field ``n`` (0-based) of a line cut at every comma, quotes ignored; null if too few."""
    return F.get(F.split(_col(line), ","), n)
