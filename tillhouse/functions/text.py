"""Column expressions that normalise names, addresses and identifiers for matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    java_method,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    regexp_substr,
    replace,
    sort_array,
    soundex,
    split,
    substring,
    trim,
    upper,
    when,
)

NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{Nd}]+"
ADDRESS_ABBREVIATIONS = {"rd": "road", "st": "street", "apt": "apartment"}
PAN_LENGTH = 10
PHONE_DIGITS = 10


def normalise_nfc(text: Column) -> Column:
    """Normalise text to Unicode NFC."""
    return _normalise_unicode(text, "compose")


def soundex_code(column: str) -> Column:
    """Return the American Soundex code of a lower-case name, ignoring accents; null if no a-z."""
    letters = regexp_replace(_normalise_unicode(col(column), "decompose"), "[^a-z]", "")
    return nullif(soundex(letters), lit(""))


def clean_text(column: str) -> Column:
    """Normalise to lower-case, single-spaced words, preserving accents; null if no words."""
    return _trim_to_null(_normalise_words(column, " "))


def clean_address(column: str) -> Column:
    """Normalise like ``clean_text`` and expand common address abbreviations."""
    # Pad each word with its own spaces so that whole words can be replaced without a regex.
    address = concat(lit(" "), _normalise_words(column, "  "), lit(" "))
    for abbreviation, expansion in ADDRESS_ABBREVIATIONS.items():
        address = replace(address, lit(f" {abbreviation} "), lit(f" {expansion} "))
    return _trim_to_null(replace(address, lit("  "), lit(" ")))


def word_set(column: str) -> Column:
    """Return a sorted array of distinct words, or null if there are none."""
    return sort_array(array_distinct(split(clean_text(column), " ")))


def clean_email(column: str) -> Column:
    return when(col(column).contains("@"), lower(trim(column)))


def clean_pan(column: str) -> Column:
    """Trim and upper-case a PAN (personal tax ID); null if the length is invalid."""
    pan = upper(trim(column))
    return when(length(pan) == PAN_LENGTH, pan)


def clean_phone(column: str) -> Column:
    """Extract the last ten digits. Shorter numbers and placeholders like 0000000000 become null."""
    digits = substring(
        regexp_replace(column, "[^0-9]", ""), -PHONE_DIGITS, PHONE_DIGITS
    )
    return regexp_substr(digits, lit(rf"^(?!(.)\1*$).{{{PHONE_DIGITS}}}"))


def clean_pincode(column: str) -> Column:
    """Return the postal code if it is exactly six digits, otherwise null."""
    return regexp_substr(column, lit(r"\A[0-9]{6}\z"))


def _normalise_unicode(text: Column, method: str) -> Column:
    """Normalise non-ASCII text with Spark's bundled ICU library, as there is no built-in for it."""
    result = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit(method), text, lit(False)
    )
    return when(octet_length(text) > length(text), result).otherwise(text)


def _normalise_words(column: str, separator: str) -> Column:
    return regexp_replace(
        lower(normalise_nfc(col(column))), NON_WORD_PATTERN, separator
    )


def _trim_to_null(text: Column) -> Column:
    return nullif(trim(text), lit(""))
