"""Text normalisation and surrogate keys. Trimming removes only spaces; tabs and accents are preserved."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean(text: Column | str) -> Column:
    """Trim the text and convert empty strings to null."""
    trimmed = F.trim(text)
    return F.when(trimmed != "", trimmed)


def trimmed_upper(text: Column | str) -> Column:
    """Trim and upper-case the text, preserving empty strings."""
    return F.upper(F.trim(text))


def canonical(text: Column | str) -> Column:
    """Clean and upper-case the text, so that values differing only in case or padding compare equal."""
    return F.upper(clean(text))


def strip_label(text: Column, label: str) -> Column:
    """Lower-case the text and remove a lower-case label or unit, such as ``status:`` or ``kw``."""
    return F.replace(F.lower(text), F.lit(label))


def surrogate_key(first_col: Column | str, *other_cols: Column | str) -> Column:
    """Return the MD5 hex digest of the columns concatenated with ``|``, or null if any of them is null."""
    parts = [first_col]
    for col in other_cols:
        parts += [F.lit("|"), col]
    return F.md5(F.concat(*parts))
