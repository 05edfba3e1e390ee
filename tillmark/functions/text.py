"""Text normalization and validation expressions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_size,
    coalesce,
    lit,
    nullif,
    regexp_replace,
    split,
    translate,
    trim,
    when,
)

from tillmark.functions.columns import ColumnOrName, as_column

# Characters treated as whitespace: space, tab, carriage return, line feed and no-break space.
_WHITESPACE_CHARS = r" \t\r\n\xA0"
_EMAIL_PATTERN = r"\A[^@ ]++@[^@. ]++(?:\.[^@. ]++)++\z"


def null_if_empty(text: ColumnOrName) -> Column:
    return nullif(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def is_digits(text: ColumnOrName, min_length: int, max_length: int) -> Column:
    """Return whether ``text`` is only ASCII digits (no trailing newline) within the length range."""
    return as_column(text).rlike(rf"\A[0-9]{{{min_length},{max_length}}}\z")


def squeeze_spaces(text: ColumnOrName) -> Column:
    """Collapse consecutive whitespace to one space and trim; null if the result is empty."""
    return null_if_empty(trim(regexp_replace(text, f"[{_WHITESPACE_CHARS}]+", " ")))


def word_count(normalized_text: ColumnOrName) -> Column:
    """Count the words in text normalized by :func:`squeeze_spaces`; 0 for null."""
    return coalesce(array_size(split(normalized_text, " ")), lit(0))


def clean_email(text: ColumnOrName) -> Column:
    """Trim and lowercase an email address; null unless it has the form ``name@label.label``."""
    trimmed = squeeze_spaces(text)
    return when(trimmed.rlike(_EMAIL_PATTERN), ascii_lower(trimmed))


def normalize_country_code(text: ColumnOrName) -> Column:
    """Trim and uppercase a country code, defaulting to ``UNKNOWN`` if it is missing."""
    return coalesce(null_if_empty(ascii_upper(trim(text))), lit("UNKNOWN"))
