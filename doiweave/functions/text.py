"""Text normalisation."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    encode,
    lit,
    lower,
    nullif,
    regexp_replace,
    split,
    translate,
    trim,
)


def default_empty(text: Column | str) -> Column:
    """Replace null with ``''``, the only representation of a missing value in the corpus."""
    return coalesce(text, lit(""))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def strip_text(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including non-breaking spaces."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def strip_ascii(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace only."""
    return btrim(text, lit(string.whitespace))


def lower_ascii(text: Column | str) -> Column:
    """Lowercase the letters A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalise_title(title: Column | str) -> Column:
    """Lowercase a title and separate its words with single spaces, treating punctuation as a separator."""
    return trim(regexp_replace(lower(title), r"[^\p{L}\p{Nd}]++", " "))


def title_words(title: Column | str) -> Column:
    """Split the result of :func:`normalise_title` into an array of words, preserving their order."""
    return array_remove(split(normalise_title(title), " "), "")


def utf8_byte_length(text: Column | str) -> Column:
    """Return the UTF-8 bytes that the CSV sink writes for a value, treating null as ``''``."""
    return encode(default_empty(text), "UTF-8")
