"""Pseudonymization and national id number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Position (1-based) of the two-digit birth year inside a national id number,
# and the pivot that splits two-digit years between the 1900s (above it) and
# the 2000s (at or below it).
BIRTH_YEAR_POSITION = 11
CENTURY_PIVOT = 37


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pseudonymize(c: Column | str, salt: str | None = None) -> Column:
    """SHA-256 of the value's UTF-8 bytes as 64 lower-case hex characters; NULL stays NULL.

    Without a salt the digest is reproducible by anyone holding the clear
    value, so it is a pseudonym, not anonymization.  A secret salt prevents
    dictionary reversal of short values such as phone numbers.
    """
    v = _col(c)
    if salt:
        v = F.when(v.isNotNull(), F.concat(F.lit(salt), v))
    return F.sha2(v, 256)


def id_birth_year(c: Column | str, position: int = BIRTH_YEAR_POSITION) -> Column:
    """Two-digit birth year from an id number, as bigint.

    NULL when the id is NULL, too short, or the two characters are not both
    ASCII digits.  The text is used as stored: no trimming, so a padded id
    shifts and fails the digit test rather than yielding a wrong year.
    """
    s = F.substring(_col(c), position, 2)
    return F.when(s.rlike("^[0-9]{2}$"), s.cast("bigint"))


def age_from_birth_year(yy: Column, as_of_year: int, pivot: int = CENTURY_PIVOT) -> Column:
    """Age in whole years as of ``as_of_year``, ignoring birthdays; may be negative."""
    return F.when(yy > F.lit(pivot), F.lit(as_of_year - 1900) - yy).otherwise(F.lit(as_of_year - 2000) - yy)
