"""Text cleaning. Functions operate on Unicode code points and do not implicitly trim or normalize."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    greatest,
    least,
    lit,
    lower,
    position,
    regexp_replace,
    replace,
    sha2,
    substring,
    translate,
    trim,
    when,
)

from arpent.functions.columns import ColumnOrName, column

# Accented letters replaced in slugs, keyed by their ASCII replacement.
ACCENTS_BY_LETTER = {
    "a": "àáâãäåāăą",
    "c": "çćĉč",
    "e": "æèéêëēĕėęě",
    "h": "ḩ",
    "i": "ìíîïĩīĭ",
    "n": "ñ",
    "o": "òóôõöøōŏő",
    "s": "ßş",
    "u": "ùúûüũūŭů",
    "y": "ý",
}
ACCENTED = "".join(ACCENTS_BY_LETTER.values())
UNACCENTED = "".join(
    plain * len(accented) for plain, accented in ACCENTS_BY_LETTER.items()
)

# Labels for the three character classes.
DIGIT = "chiffre"
LETTER = "lettre"
OTHER = "autre caractère"


def slug(text: ColumnOrName) -> Column:
    """Slugify text: lowercase, strip accents and replace each interior run of ``[^a-z0-9-]`` with a hyphen."""
    normalized = translate(lower(text), ACCENTED, UNACCENTED)
    return replace(
        trim(regexp_replace(normalized, "[^a-z0-9-]+", " ")), lit(" "), lit("-")
    )


def classify_character(character: ColumnOrName) -> Column:
    """Classify a character as an ASCII digit, an ASCII letter or other (including null)."""
    character = column(character)
    is_letter = character.between("A", "Z") | character.between("a", "z")
    return (
        when(character.between("0", "9"), DIGIT)
        .when(is_letter, LETTER)
        .otherwise(OTHER)
    )


def extract_by_marker(text: ColumnOrName, marker: Column, start: Column) -> Column:
    """Return the substring at ``start`` whose length is the 1-based position of ``marker``.

    Position 0 is before the first character, so ``start=0`` returns exactly the text preceding the marker.
    Returns an empty string if the marker is not found.
    """
    marker_pos = position(marker, text)
    return substring(
        text, greatest(start, lit(1)), marker_pos + least(start - 1, lit(0))
    )


def to_storage_name(text: ColumnOrName) -> Column:
    """Sanitize text into a folder or table name, keeping distinct inputs distinct.

    Simple lowercase identifiers are unchanged. Any other text (e.g. empty, long, accented or mixed-case)
    is reduced to a sanitized prefix followed by two underscores and a hash.
    """
    text = column(text)
    prefix = substring(regexp_replace(lower(text), "[^a-z0-9]+", "_"), 1, 40)
    is_safe = text.rlike(r"\A[a-z][a-z0-9_]{0,63}\z") & ~text.contains("__")
    return when(is_safe, text).otherwise(
        concat(prefix, lit("__"), substring(sha2(text, 256), 1, 24))
    )
