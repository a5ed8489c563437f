"""Text keys: comparisons that ignore letter case and accents, and email checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode collation comparing base letters only: 'José@x' equals 'jose@X'.
CASE_ACCENT_INSENSITIVE = "UNICODE_CI_AI"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def folded(c) -> Column:
    """The string under a case- and accent-insensitive collation, for =, joins,
    grouping and ``contains``. Values are unchanged; only comparisons differ."""
    return F.collate(_col(c), CASE_ACCENT_INSENSITIVE)


def plain(c) -> Column:
    """The string under the default collation: equal only if written alike."""
    return F.collate(_col(c), "UTF8_BINARY")


def invalid_email(c="email") -> Column:
    """NULL, exactly empty, or without '@'. Nothing is trimmed."""
    e = _col(c)
    return e.isNull() | (e == F.lit("")) | ~e.contains("@")


def normalized_op(c="op") -> Column:
    """Change-feed operation, trimmed and lower-cased."""
    return F.lower(F.trim(_col(c)))


def digits_only(c) -> Column:
    return F.regexp_replace(_col(c), r"[^0-9]", "")
