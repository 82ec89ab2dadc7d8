"""Text normalization and tokenization as Spark column expressions.

Lyrics are lower-cased with the full Unicode mapping (Spark's ``lower``), each
maximal run of non-letters becomes one space, and the result is trimmed.  A
letter is a Basic Multilingual Plane character of Unicode category L; digits,
apostrophes, combining marks and anything above U+FFFF separate words.

Kept tokens are the words of the clean text that are at least ``min_len``
characters long and not stop words, in text order with repeats.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed English stop list (127 words) that the catalogue jobs remove,
# in its original order.
STOP_WORDS: tuple[str, ...] = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any",
    "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor",
    "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can",
    "will", "just", "don", "should", "now",
)

# Shortest word the catalogue jobs keep.
MIN_WORD_LENGTH = 4

# One run of characters that are not BMP letters (Java regex syntax).
NON_LETTER_RUN = r"[\P{L}\x{10000}-\x{10FFFF}]+"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(text: Column | str) -> Column:
    """Lower-case, turn each run of non-letters into one space, trim.

    Null stays null; letterless text gives ''.
    """
    return F.trim(F.regexp_replace(F.lower(as_column(text)), NON_LETTER_RUN, " "))


def words(clean: Column | str) -> Column:
    """Split normalized text on single spaces; '' gives an empty array."""
    return F.filter(F.split(as_column(clean), " "), lambda w: w != "")


def _stop_list(stop_words: Iterable[str], min_len: int) -> list[str]:
    # Words shorter than min_len are removed by the length test anyway, so
    # only the longer ones need to be in the membership test.
    return sorted({w for w in stop_words if len(w) >= max(min_len, 1)})


def keep_words(word_array: Column, min_len: int = MIN_WORD_LENGTH,
               stop_words: Iterable[str] = STOP_WORDS,
               extra_stop: Column | None = None) -> Column:
    """Filter an array of words by length and stop list, keeping order.

    ``extra_stop`` is an optional ``array<string>`` column of further words
    to drop (for example a user's custom list attached to every row).
    """
    stops = _stop_list(stop_words, min_len)

    def keep(w: Column) -> Column:
        cond = F.length(w) >= F.lit(max(min_len, 1))
        if stops:
            cond = cond & ~w.isin(*stops)
        if extra_stop is not None:
            cond = cond & ~F.coalesce(F.array_contains(extra_stop, w), F.lit(False))
        return cond

    return F.filter(word_array, keep)


def kept_tokens(text: Column | str, min_len: int = MIN_WORD_LENGTH,
                stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Kept tokens of raw text: normalize, split, drop short and stop words."""
    return keep_words(F.split(normalize(text), " "), min_len, stop_words)


def tokens_of_clean(clean: Column | str, min_len: int = MIN_WORD_LENGTH,
                    stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Kept tokens of already-normalized text."""
    return keep_words(F.split(as_column(clean), " "), min_len, stop_words)


def stop_words_removed(clean: Column | str,
                       stop_words: Iterable[str] = STOP_WORDS) -> Column:
    """Words of normalized text minus the stop list, with no length filter."""
    return keep_words(F.split(as_column(clean), " "), 1, stop_words)


def tsv_safe(text: Column | str) -> Column:
    """Replace tabs, carriage returns and line feeds by single spaces."""
    return F.regexp_replace(as_column(text), r"[\t\r\n]", " ")


def song_key(singer: Column | str, song: Column | str) -> Column:
    """``singer|song`` with a null part read as ''."""
    return F.concat(F.coalesce(as_column(singer), F.lit("")), F.lit("|"),
                    F.coalesce(as_column(song), F.lit("")))
