"""Phone number handling for matching and masking, as native regex expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# National dialling rules of the market: country code, the leading digit of a
# mobile number written without its trunk prefix, and the trunk prefix itself.
COUNTRY_CODE = "62"
MOBILE_LEAD = "8"
TRUNK_PREFIX = "0"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def digits_only(c: Column | str) -> Column:
    """Remove every character other than ASCII 0-9 (full-width digits go too)."""
    return F.regexp_replace(_col(c), "[^0-9]", "")


def normalize_phone(c: Column | str) -> Column:
    """National form of a phone number: digits only, then '62…' becomes '0…'
    and '8…' becomes '08…'.  Idempotent; NULL stays NULL; text without digits
    becomes ''."""
    d = digits_only(c)
    return (F.when(d.startswith(COUNTRY_CODE),
                   F.concat(F.lit(TRUNK_PREFIX), d.substr(F.lit(len(COUNTRY_CODE) + 1), F.length(d))))
             .when(d.startswith(MOBILE_LEAD), F.concat(F.lit(TRUNK_PREFIX), d))
             .otherwise(d))


def mask_phone_digits(c: Column | str, prefixes: tuple[str, ...] = (MOBILE_LEAD, COUNTRY_CODE), width: int = 4) -> Column:
    """Hide ``width`` digits of every run of digits that looks like a phone number.

    They are the digits after the right-most of the ``prefixes`` that has enough digits behind it; a run without one stays
    as it is.  Text length never changes.
    """
    upto = f"([0-9]*(?:{'|'.join(prefixes)}))"
    return F.regexp_replace(_col(c), f"{upto}[0-9]{{{width}}}", "$1" + "x" * width)
