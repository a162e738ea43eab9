"""SHA-256 fingerprints (lowercase hex) for listings and page content."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobloom.schemas import LISTING_FIELDS

UNIT_SEPARATOR = "\x1f"


def content_fingerprint(text: Column | str) -> Column:
    """Hash the text's UTF-8 bytes. Null input returns null."""
    return F.sha2(text, 256)


def listing_fingerprint(*fields: Column | str, separator: str = "") -> Column:
    """Hash the given fields, defaulting to the title, company, location and URL columns.

    Without a separator, ``("ab", "c")`` and ``("a", "bc")`` collide, but stored keys use that format.
    """
    return F.sha2(F.concat_ws(separator, *(fields or LISTING_FIELDS)), 256)


def looks_like_fingerprint(text: Column | str) -> Column:
    return F.rlike(text, F.lit(r"\A[0-9a-f]{64}\z"))
