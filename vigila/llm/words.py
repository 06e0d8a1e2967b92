"""Column expressions for words compared without regard to A-Z case."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay.  Texts of ASCII only take the faster built-in."""
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
             .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def folded_words(text: Column) -> Column:
    """The words of ``plain_words`` at the same places, but with all letters folded to upper case.

    Equal plain words stay equal and some others become equal, so this much faster form finds
    candidates that ``plain_words`` then confirms.
    """
    return F.array_remove(F.split(F.upper(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"), "")


def plain_words(text: Column) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters; null and blank texts have none."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BREAKS), "")
