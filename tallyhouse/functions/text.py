"""Tokenization and normalization of booking text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    substr,
    transform,
    trim,
    url_decode,
    when,
)

# ASCII transliterations of the German umlauts and sharp s.
UMLAUT_SPELLINGS = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss"}

_PUNCTUATION = r"[^\p{L}\p{Nd}]+"


def extract_words(text: Column, min_length: int) -> Column:
    """Extract distinct words (maximal runs of Unicode letters) of at least ``min_length`` characters."""
    return array_distinct(
        regexp_extract_all(text, lit(rf"\p{{L}}{{{min_length},}}+"), 0)
    )


def booking_words() -> Column:
    """Extract the words in counterparty and purpose that are long enough to be keywords."""
    return extract_words(concat_ws(" ", "counterparty", "purpose"), 4)


def substrings(text: Column, length: int) -> Column:
    """Return the distinct character n-grams of a given length, or an empty array if the text is shorter."""
    starts = sequence(lit(1), F.length(text) - length + 1)
    ngrams = transform(starts, lambda start: substr(text, start, lit(length)))
    return when(F.length(text) >= length, array_distinct(ngrams)).otherwise(array())


def transliterate_umlauts(text: Column) -> Column:
    """Lowercase the text and transliterate umlauts and sharp s to ASCII."""
    transliterated = lower(text)
    for letter, replacement in UMLAUT_SPELLINGS.items():
        transliterated = replace(transliterated, lit(letter), lit(replacement))
    return transliterated


def fold_spelling(text: Column) -> Column:
    """Apply ``transliterate_umlauts`` and collapse runs of spaces and non-breaking spaces into one space."""
    return regexp_replace(transliterate_umlauts(text), r"[ \xA0]+", " ")


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and keep only letters and digits. Null becomes an empty string."""
    return coalesce(regexp_replace(lower(text), _PUNCTUATION, ""), lit(""))


def normalize_name(text: Column | str) -> Column:
    """Normalize a name to lowercase alphanumeric tokens separated by single spaces."""
    return trim(regexp_replace(lower(text), _PUNCTUATION, " "))


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in a path. Unlike form decoding, this preserves plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
